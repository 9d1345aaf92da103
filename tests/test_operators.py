"""Generic operators: rule checks, appends, partitioning independence."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from craftmart.operators import keys
from craftmart.plans import report
from craftmart.sources import tables
from tests.fixtures import T2, star_frames
from tests.util import rows_sorted, stop_while_writing

DECIMALS = {"amount": ("raw_amount", 4, 2)}


def _frame(spark):
    rows = [(1, "a", Decimal("12.345")), (1, "a", Decimal("1.00")), (2, None, Decimal("99.995")), (3, "c", None)]
    return spark.createDataFrame(rows, "k int, name string, raw_amount decimal(10,3)")


def test_append_rows_renames_and_keeps_earlier_rows(spark, scratch):
    location = f"{scratch}/log.parquet"
    spark.createDataFrame([(1, "x")], "id int, top_product_category string").write.parquet(location)
    tables.append_rows(spark.createDataFrame([(2, "y")], "id int, top_product_type string"), location,
                       {"top_product_type": "top_product_category"})
    assert sorted(tuple(r) for r in spark.read.parquet(location).collect()) == [(1, "x"), (2, "y")]


def test_materialize_never_overwrites(spark, scratch):
    location = f"{scratch}/t.parquet"
    tables.materialize(spark.createDataFrame([(1,)], "a int"), location)
    again = tables.materialize(spark.createDataFrame([(2,)], "a int"), location)
    assert [r["a"] for r in again.collect()] == [1]


def test_materialize_redoes_only_its_own_unfinished_table(spark, scratch, monkeypatch):
    one, two = spark.createDataFrame([(1,)], "a int"), spark.createDataFrame([(2,)], "a int")
    one.write.parquet(f"{scratch}/foreign.parquet")
    os.remove(f"{scratch}/foreign.parquet/_SUCCESS")
    with pytest.raises(Exception, match="already exists"):
        tables.materialize(two, f"{scratch}/foreign.parquet")
    stop_while_writing(monkeypatch, "own")
    with pytest.raises(RuntimeError, match="stopped"):
        tables.materialize(one, f"{scratch}/own.parquet")
    monkeypatch.undo()
    assert [r["a"] for r in tables.materialize(two, f"{scratch}/own.parquet").collect()] == [2]
    assert sum(name.startswith("_own.parquet.unfinished") for name in os.listdir(scratch)) == 1


def test_a_table_written_in_two_steps_commits_after_the_second(spark, scratch):
    location, complete = f"{scratch}/t.parquet", []

    def more(written):
        complete.append(tables.is_complete(spark, location))
        return written.select(F.col("a") + 1)

    got = tables.materialize_with_more(spark.createDataFrame([(1,), (5,)], "a int"), lambda w: more(w).toDF("a"), location)
    assert sorted(r.a for r in got.collect()) == [1, 2, 5, 6]
    assert complete == [False] and tables.is_complete(spark, location)


def test_a_large_group_is_numbered_by_several_tasks(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") < 19_000, 1).otherwise(F.col("id")).alias("g"), (F.col("id") * 7919 % 20_000).alias("v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = keys.number_within(rows, ["g"], [F.desc("v")], "n")
        tasks = numbered.where("g = 1").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = sorted((r.v for r in rows.where("g = 1").collect()), reverse=True)
    assert [r.v for r in numbered.where("g = 1").orderBy("n").collect()] == want
    assert {r.n for r in numbered.where("g <> 1").collect()} == {1}
    assert tasks > 1


@pytest.mark.parametrize("partitions", ["1", "3", "17"])
def test_report_does_not_depend_on_partitioning(spark, partitions):
    star = star_frames(spark, T2)
    expected = rows_sorted(report.customer_report(star))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        shuffled = {k: v.repartition(int(partitions)) for k, v in star.items()}
        assert rows_sorted(report.customer_report(shuffled)) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_results_do_not_depend_on_the_session_time_zone(spark):
    import datetime as dt

    from craftmart.plans import incremental
    star = star_frames(spark, T2)
    before = spark.conf.get("spark.sql.session.timeZone")
    expected = rows_sorted(report.customer_report(star))
    expected_delta = incremental.delta_lines(star, dt.datetime(2024, 3, 2)).count()
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert rows_sorted(report.customer_report(star)) == expected
        assert incremental.delta_lines(star, dt.datetime(2024, 3, 2)).count() == expected_delta
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
