"""Property tests of the key assignment and the merge on generated small tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from craftmart.operators.keys import dense_rank_ids
from craftmart.operators.merge import upsert

# Short made-up names with case, accent and space variants, plus NULL.
NAMES = st.one_of(st.none(), st.sampled_from(["a", "A", "b", " a", "é", "ж", "ab", ""]))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=st.lists(st.tuples(NAMES, st.integers(0, 3)), max_size=30, unique=True),
       start=st.integers(0, 1000), parts=st.integers(1, 6))
def test_ids_are_start_plus_rank(spark, rows, start, parts):
    df = spark.createDataFrame(rows, "name string, n int").repartition(parts)
    got = {(r["name"], r["n"]): r["id"] for r in dense_rank_ids(df, "id", ["name", "n"], start).collect()}
    w = Window.orderBy(F.col("name").asc_nulls_first(), F.col("n").asc_nulls_first())
    want = {(r["name"], r["n"]): r["id"] for r in df.withColumn("id", F.row_number().over(w) + start).collect()}
    assert got == want


@SETTINGS
@given(target_keys=st.lists(NAMES, max_size=8, unique=True),
       source=st.dictionaries(NAMES, st.integers(0, 9), max_size=8))
def test_upsert_keeps_ids_and_numbers_new_keys_densely(spark, target_keys, source):
    target = spark.createDataFrame([(i + 1, k, -1) for i, k in enumerate(target_keys)], "id long, key string, v int")
    src = spark.createDataFrame(list(source.items()), "key string, v int")
    out = {r["id"]: (r["key"], r["v"]) for r in upsert(target, src, ["key"], ["v"], "id").collect()}
    # Every target row keeps its id; a non-NULL key found in the source takes the source value.
    for i, k in enumerate(target_keys):
        expected = source[k] if k is not None and k in source else -1
        assert out[i + 1] == (k, expected)
    # Source keys without a match (NULL never matches) become new rows numbered after the greatest id.
    fresh = sorted((k for k in source if k is None or k not in target_keys), key=lambda k: (k is not None, k or ""))
    new_ids = sorted(i for i in out if i > len(target_keys))
    assert new_ids == list(range(len(target_keys) + 1, len(target_keys) + 1 + len(fresh)))
    assert [out[i][0] for i in new_ids] == fresh
