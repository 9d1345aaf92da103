"""Incremental refresh: equal to a full rebuild, idempotent and restartable."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from craftmart import schemas
from craftmart.functions import columns as C
from craftmart.operators import keys
from craftmart.plans import incremental, report
from craftmart.sources import tables
from tests.fixtures import EXPECTED_T2, T1, T2, report_tuple, star_frames, write_log, write_star
from tests.util import rows_sorted, stop_while_writing


def _without_id(df):
    return rows_sorted(df.select(*schemas.REPORT_COLUMNS))


def _built(spark, scratch):
    star1 = write_star(spark, f"{scratch}/star1", star_frames(spark, T1))
    star2 = write_star(spark, f"{scratch}/star2", star_frames(spark, T2))
    first = tables.Warehouse(f"{scratch}/first")
    incremental.first_mart_build(spark, star1, first)
    return star1, star2, first


def test_first_build_logs_newest_stamp_and_numbers_rows(spark, scratch):
    _, _, first = _built(spark, scratch)
    mart = spark.read.parquet(first.path("customer_report_datamart"))
    assert sorted(r["id"] for r in mart.collect()) == [1, 2, 3]
    log = spark.read.parquet(first.path("load_log")).collect()
    assert [(r["id"], r["load_dttm"]) for r in log] == [(1, T1)]


def test_refresh_equals_full_rebuild_and_keeps_ids(spark, scratch):
    _, star2, first = _built(spark, scratch)
    prior = {(r["customer_id"], r["report_period"]): r["id"]
             for r in spark.read.parquet(first.path("customer_report_datamart")).collect()}
    out = tables.Warehouse(f"{scratch}/refresh")
    mart = incremental.refresh_mart(spark, star2, first.path("customer_report_datamart"), first.path("load_log"), out)
    rows = mart.collect()
    assert sorted(report_tuple(r) for r in rows) == sorted(EXPECTED_T2)
    ids = {(r["customer_id"], r["report_period"]): r["id"] for r in rows}
    assert all(ids[k] == v for k, v in prior.items())
    assert len(set(ids.values())) == len(ids)
    log = spark.read.parquet(out.path("load_log")).orderBy("id").collect()
    assert [(r["id"], r["load_dttm"]) for r in log] == [(1, T1), (2, T2)]


def test_rerun_and_restart_give_the_same_mart_and_one_log_row(spark, scratch):
    _, star2, first = _built(spark, scratch)
    args = (star2, first.path("customer_report_datamart"), first.path("load_log"))
    done = tables.Warehouse(f"{scratch}/done")
    mart = rows_sorted(incremental.refresh_mart(spark, *args, done))
    assert rows_sorted(incremental.refresh_mart(spark, *args, done)) == mart
    stopped = tables.Warehouse(f"{scratch}/stopped")
    spark.read.parquet(done.path("customer_report_datamart")).write.parquet(stopped.path("customer_report_datamart"))
    assert rows_sorted(incremental.refresh_mart(spark, *args, stopped)) == mart
    assert spark.read.parquet(stopped.path("load_log")).count() == 2


def test_empty_delta_changes_neither_mart_nor_log(spark, scratch):
    star1, _, first = _built(spark, scratch)
    log = write_log(spark, f"{scratch}/later_log", [(1, dt.date(2024, 3, 2))])
    out = tables.Warehouse(f"{scratch}/empty")
    mart = incremental.refresh_mart(spark, star1, first.path("customer_report_datamart"), log, out)
    assert rows_sorted(mart) == rows_sorted(
        spark.read.parquet(first.path("customer_report_datamart")))
    assert spark.read.parquet(out.path("load_log")).count() == 1
    assert spark.read.parquet(out.path("delta")).count() == 0


def test_stamp_equal_to_mark_is_not_in_the_delta(spark):
    star = star_frames(spark, T1)
    mark = dt.datetime(2024, 3, 1, 10, 0, 0)
    assert incremental.delta_lines(star, mark).count() == 0
    assert incremental.delta_lines(star, mark - dt.timedelta(microseconds=1)).count() == 5


def test_mark_reads_dates_only(spark):
    log = spark.createDataFrame([(1, dt.date(2024, 6, 15)), (2, dt.date(2024, 1, 1)), (3, dt.date(2024, 6, 15))],
                                schemas.LOAD_LOG)
    assert incremental.mark_value(tables.read_log_frame(log)) == dt.datetime(2024, 6, 15)
    empty = spark.createDataFrame([], schemas.LOAD_LOG)
    assert incremental.mark_value(tables.read_log_frame(empty)) == dt.datetime(1900, 1, 1)


def test_incremental_equals_rebuild_on_sample_warehouse(spark, data_dir, scratch):
    root = str(data_dir / "sf0.01")
    star = tables.read_star(spark, tables.Warehouse(root))
    log_location = f"{root}/load_log.parquet"
    mark = C.stamp_literal(incremental.mark_value(tables.read_log(spark, log_location)))
    lines = report.measure_lines(star).where(
        ~C.after(F.col("order_load_dttm"), mark) & ~C.after(F.col("craftsman_load_dttm"), mark)
        & ~C.after(F.col("products_load_dttm"), mark))
    people = report.customer_attributes(star).where(~C.after(F.col("customer_load_dttm"), mark))
    rows = report.finalize_report(incremental.mart_valid(report.report_raw(star, lines=lines, customers=people)))
    prior_location = f"{scratch}/prior.parquet"
    keys.dense_rank_ids(rows, "id", schemas.MART_KEY, 0).select(*schemas.MART_COLUMNS).write.parquet(prior_location)
    refreshed = incremental.refresh_mart(spark, tables.Warehouse(root), prior_location, log_location,
                                         tables.Warehouse(f"{scratch}/refresh"))
    rebuilt = incremental.first_mart_build(spark, tables.Warehouse(root), tables.Warehouse(f"{scratch}/rebuild"))
    assert _without_id(refreshed) == _without_id(rebuilt)
    assert incremental.mart_drift(refreshed, rebuilt).count() == 0


def test_first_build_fails_before_writing_when_a_value_is_too_wide(spark, scratch):
    from decimal import Decimal
    frames = star_frames(spark, T1)
    frames["d_product"] = frames["d_product"].withColumn(
        "product_price", F.lit(Decimal("999999999.99")).cast("decimal(15,2)"))
    star = write_star(spark, f"{scratch}/wide", frames)
    out = tables.Warehouse(f"{scratch}/wide-out")
    with pytest.raises(ValueError, match="platform_money"):
        incremental.first_mart_build(spark, star, out)
    assert not tables.exists(spark, out.root)


def test_a_heavy_touched_customer_is_split(spark, scratch):
    # A made-up customer 1 with nearly all orders, and settings that call a few kilobytes skewed.
    star = star_frames(spark, T2)
    order = star["f_order"].where("order_id = 1").drop("order_id")
    many = spark.range(60_000).select((F.col("id") + 100).alias("order_id")).crossJoin(F.broadcast(order))
    star["f_order"].unionByName(many.select(*star["f_order"].columns)).repartition(8).write.parquet(f"{scratch}/facts")
    star["f_order"] = spark.read.parquet(f"{scratch}/facts")
    settings = {"spark.sql.files.maxPartitionBytes": "64k", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    touched = spark.createDataFrame([(1,), (3,)], "customer_id long")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        raw = incremental.report_for_customers(star, touched)
        rows = {(r["customer_id"], r["report_period"]): r["count_order"] for r in raw.collect()}
        plan = raw._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert rows == {(1, "2024-01"): 60_002, (1, "2024-02"): 2, (1, "2024-03"): 1, (3, "2024-03"): 1}
    assert re.search(r"SortMergeJoin\(skew=true\) \[customer_id\S+ \[customer_id\S+ LeftSemi", plan)


def test_report_rows_bring_their_ids_from_the_mart(spark):
    mart = spark.createDataFrame([(7, 1, "2024-01"), (8, 2, "2024-01")], "id long, customer_id long, report_period string")
    raw = incremental.report_for_customers(star_frames(spark, T2), spark.createDataFrame([(1,)], "customer_id long"), mart=mart)
    rows = report.finalize_report(raw, keep=["id"]).collect()
    assert {r["report_period"]: r["id"] for r in rows} == {"2024-01": 7, "2024-02": None, "2024-03": None}


def test_a_first_build_joins_the_facts_once(spark, scratch, monkeypatch):
    star = write_star(spark, f"{scratch}/star", star_frames(spark, T1))
    reads, write = [], tables.materialize
    monkeypatch.setattr(tables, "materialize", lambda df, location: reads.append(any("f_order" in f for f in df.inputFiles())) or write(df, location))
    incremental.first_mart_build(spark, star, tables.Warehouse(f"{scratch}/mart"))
    assert sum(reads) == 1 and not reads[1]


def test_a_refresh_stopped_while_writing_the_mart_completes(spark, scratch, monkeypatch):
    _, star2, first = _built(spark, scratch)
    args = (star2, first.path("customer_report_datamart"), first.path("load_log"))
    want = rows_sorted(incremental.refresh_mart(spark, *args, tables.Warehouse(f"{scratch}/whole")))
    out = tables.Warehouse(f"{scratch}/killed")
    stop_while_writing(monkeypatch, "customer_report_datamart")
    with pytest.raises(RuntimeError, match="stopped"):
        incremental.refresh_mart(spark, *args, out)
    monkeypatch.undo()
    assert tables.exists(spark, out.path("customer_report_datamart")) and not tables.exists(spark, out.path("load_log"))
    assert rows_sorted(incremental.refresh_mart(spark, *args, out)) == want
    assert spark.read.parquet(out.path("load_log")).count() == 2


def test_refresh_with_the_category_of_all_months_and_a_dated_mark(spark, scratch):
    star1 = star_frames(spark, T1)
    star2 = write_star(spark, f"{scratch}/star2", star_frames(spark, T2))
    rows = lambda star: report.finalize_report(incremental.mart_valid(report.report_raw(star, category_scope="customer")))
    prior = f"{scratch}/prior.parquet"
    keys.dense_rank_ids(rows(star1), "id", schemas.MART_KEY).select(*schemas.MART_COLUMNS).write.parquet(prior)
    log = write_log(spark, f"{scratch}/log", [(1, dt.date(2024, 3, 2))])
    out = tables.Warehouse(f"{scratch}/out")
    now = dt.datetime(2024, 3, 9, 1)
    mart = incremental.refresh_mart(spark, star2, prior, log, out, category_scope="customer", dated_mark=now)
    assert _without_id(mart) == _without_id(rows(star_frames(spark, T2)))
    assert {r.top_product_category for r in mart.where("customer_id = 1").collect()} == {"textile"}
    assert [tuple(r) for r in spark.read.parquet(out.path("load_log")).orderBy("id").collect()] == [(1, dt.date(2024, 3, 2)), (2, T2.date())]


def test_mart_changes_are_checked_and_written(spark, scratch):
    _, _, first = _built(spark, scratch)
    mart = spark.read.parquet(first.path("customer_report_datamart"))
    changes = mart.where("customer_id = 2").drop("id").withColumn("count_order", F.lit(9).cast("long"))
    out = tables.Warehouse(f"{scratch}/apply")
    incremental.write_mart_changes(mart, changes, out)
    written = spark.read.parquet(out.path("customer_report_datamart"))
    assert {r["id"]: r["count_order"] for r in written.collect()} == {r["id"]: 9 if r["customer_id"] == 2 else r["count_order"] for r in mart.collect()}
    for bad in (changes.unionAll(changes), changes.withColumn("customer_name", F.lit(None).cast("string"))):
        refused = tables.Warehouse(f"{scratch}/refused-{bad.count()}")
        with pytest.raises(ValueError, match="duplicate_key|null:customer_name"):
            incremental.write_mart_changes(mart, bad, refused)
        assert not tables.exists(spark, refused.path("customer_report_datamart"))


def test_rows_that_break_a_rule_go_to_quarantine(spark, scratch):
    star = star_frames(spark, T2)
    star["d_customer"] = star["d_customer"].withColumn("customer_address", F.expr("nullif(customer_address, 'Street 2')"))
    out = tables.Warehouse(f"{scratch}/rules")
    found = incremental.quarantine_violations(report.report_raw(star), out)
    assert [tuple(r) for r in found.collect()] == [(2, "2024-01", "null:customer_address")]
    assert [r["customer_id"] for r in spark.read.parquet(out.path("quarantine")).collect()] == [2]


def test_a_mark_is_read_as_precisely_as_it_was_logged(spark):
    stamp = dt.datetime(2024, 6, 30, 4, 5, 6)
    log = spark.createDataFrame([(1, stamp)], "id int, load_dttm timestamp_ntz")
    assert incremental.latest_mark(log) == stamp
    assert incremental.latest_mark(log.limit(0)) == incremental.FLOOR


def test_few_changed_ids_are_found_without_shuffling_facts(spark, scratch, monkeypatch):
    # Made-up customers with an old stamp; only the few of the small star were stamped after the mark.
    star = star_frames(spark, T1)
    old = star["d_customer"].where("customer_id = 1")
    many = spark.range(100, 20_000).select(F.col("id").alias("customer_id")).crossJoin(F.broadcast(old.drop("customer_id")))
    many = many.withColumn("load_dttm", C.stamp_literal(T1 - dt.timedelta(days=1)))
    star["d_customer"] = star["d_customer"].unionByName(many.withColumn("customer_address", F.sha2(F.col("customer_id").cast("string"), 256)))
    star = tables.read_star(spark, write_star(spark, f"{scratch}/star", star))
    plans = []
    delta_lines = incremental.delta_lines

    def seen(*args):
        flagged = delta_lines(*args)
        plans.append(flagged._jdf.queryExecution().sparkPlan().toString())
        return flagged

    monkeypatch.setattr(incremental, "delta_lines", seen)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    try:
        written = incremental.write_delta(star, T1 - dt.timedelta(microseconds=1), f"{scratch}/delta.parquet")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert written.count() == delta_lines(star, T1 - dt.timedelta(microseconds=1)).count()
    assert len(re.findall(r"BroadcastHashJoin \[\w+_id#\d+L?\], \[\w+_id#\d+L?\], LeftOuter", plans[0])) == 3


def test_many_changed_ids_are_found_without_shuffling_facts(spark, scratch):
    # Made-up customers, all stamped after the mark; a list of their ids would not fit the limit.
    star = star_frames(spark, T1)
    one = star["d_customer"].where("customer_id = 1").drop("customer_id")
    star["d_customer"] = spark.range(1, 20_000).select(F.col("id").alias("customer_id")).crossJoin(F.broadcast(one))
    star = tables.read_star(spark, write_star(spark, f"{scratch}/star", star))
    mark = T1 - dt.timedelta(microseconds=1)
    changed = {c: tables.materialize(ids, f"{scratch}/{c}.parquet") for c, ids in incremental.changed_ids(star, mark).items()}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    try:
        plan = incremental.delta_lines(star, mark, changed)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"BroadcastHashJoin \[\w+_id#\d+L?\], \[\w+_id#\d+L?\], LeftOuter", plan)) == 3


def test_mart_rows_of_unchanged_customers_are_not_joined(spark, scratch, monkeypatch):
    from craftmart.operators import merge
    _, _, first = _built(spark, scratch)
    mart = spark.read.parquet(first.path("customer_report_datamart"))
    one = mart.agg(F.min("customer_id")).first()[0]
    changes = mart.where(F.col("customer_id") == one).withColumn("count_order", F.lit(99).cast("long"))
    joined, in_id_set = set(), merge.in_id_set

    def seen(*args, **options):
        rows = in_id_set(*args, **options)
        joined.update(r.customer_id for r in rows.collect() if options.get("found", True))
        return rows

    monkeypatch.setattr(merge, "in_id_set", seen)
    want = rows_sorted(mart.withColumn("count_order", F.when(F.col("customer_id") == one, 99).otherwise(F.col("count_order"))))
    assert mart.select("customer_id").distinct().count() > 1
    for change in (incremental.apply_mart_changes, incremental.update_mart_rows):
        joined.clear()
        assert rows_sorted(change(mart, changes)) == want
        assert joined == {one}


def test_lines_of_touched_customers_are_joined_once(spark, scratch):
    star = tables.read_star(spark, write_star(spark, f"{scratch}/star", star_frames(spark, T2)))
    touched = spark.createDataFrame([(1,), (3,)], "customer_id long")
    raw = incremental.report_for_customers(star, touched, write_lines=True)
    assert not [f for f in raw.inputFiles() if "/f_order.parquet/" in f]
    assert rows_sorted(raw) == rows_sorted(incremental.report_for_customers(star, touched))
