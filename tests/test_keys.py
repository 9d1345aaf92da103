"""Dense surrogate keys against a brute-force rank."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from craftmart.operators.keys import dense_rank_ids, id_set, in_id_set

# Made-up names, including accents, Cyrillic, case and space variants, and NULLs.
NAMES = ["anna", "Anna", " anna", "Ånna", "Юлия", "zoe", None, "bob", "Bob ", "émile", "", "Ω"]


def brute(df, start):
    w = Window.orderBy(F.col("name").asc_nulls_first(), F.col("n").asc_nulls_first())
    return {(r["name"], r["n"]): r["id"] for r in df.withColumn("id", F.row_number().over(w) + start).collect()}


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_ids_equal_global_rank_whatever_the_partitioning(spark, parts):
    rows = [(name, n) for name in NAMES for n in (None, 1, 2)]
    df = spark.createDataFrame(rows, "name string, n int").repartition(parts)
    got = {(r["name"], r["n"]): r["id"] for r in dense_rank_ids(df, "id", ["name", "n"], 100).collect()}
    assert got == brute(df, 100)
    assert sorted(got.values()) == list(range(101, 101 + len(rows)))


def test_empty_input_gives_no_ids(spark):
    df = spark.createDataFrame([], "name string, n int")
    assert dense_rank_ids(df, "id", ["name", "n"], 5).count() == 0


def test_many_rows_across_partitions(spark):
    df = spark.range(5000).select(F.concat(F.lit("k"), (F.col("id") * 7919 % 5000).cast("string")).alias("name"),
                                  F.lit(1).alias("n")).repartition(7)
    got = {(r["name"], r["n"]): r["id"] for r in dense_rank_ids(df, "id", ["name", "n"], 0).collect()}
    assert got == brute(df, 0)


def test_an_id_set_tells_its_ids_from_all_others(spark):
    some = [-65, -1, 0, 1, 63, 64, 2**40, 2**63 - 1]
    ids = id_set(spark.createDataFrame([(i,) for i in [*some, *some, None]], "id long"), "id")
    rows = spark.createDataFrame([(i,) for i in [*some, -64, -2, 2, 62, 65, 2**40 + 1, None]], "id long")
    assert sorted(r.id for r in in_id_set(rows, "id", ids).collect()) == some
    assert {r.id for r in in_id_set(rows, "id", ids, found=False).collect()} == {-64, -2, 2, 62, 65, 2**40 + 1, None}
