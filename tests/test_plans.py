"""Plan shape: built-in expressions only, no cross products, filters reaching the scans."""

import datetime as dt

from craftmart import schemas
from craftmart.plans import incremental, repair, report, warehouse
from craftmart.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_uses_no_python_and_no_cross_product(spark, data_dir):
    star = tables.read_star(spark, tables.Warehouse(str(data_dir / "sf0.01")))
    text = plan_text(report.customer_report(star))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_report_aggregates_partially_before_shuffling(spark, data_dir):
    star = tables.read_star(spark, tables.Warehouse(str(data_dir / "sf0.01")))
    text = report.customer_report(star)._jdf.queryExecution().executedPlan().toString()
    assert "partial_percentile" in text and "partial_mode" in text


def test_delta_filters_reach_the_dimension_scans(spark, data_dir):
    star = tables.read_star(spark, tables.Warehouse(str(data_dir / "sf0.01")))
    df = incremental.delta_lines(star, dt.datetime(2024, 6, 15))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(load_dttm), GreaterThan(load_dttm," in text


def test_a_preview_judges_the_source_orders_once(spark, data_dir):
    wh = tables.Warehouse(str(data_dir / "sf0.01"))
    df = warehouse.load_preview(tables.read_sources(spark, wh), tables.read_star(spark, wh))
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    whole_orders = [line for line in lines if "Aggregate [" in line and "order_created_date#" in line and "craftsman_address#" in line]
    assert len(whole_orders) == 1


def test_few_repeated_keys_are_found_without_another_shuffle_of_the_rows(spark, data_dir):
    fact = tables.read_star(spark, tables.Warehouse(str(data_dir / "sf0.01")))["f_order"]
    text = plan_text(repair.replaced_ids(fact, "order_id", schemas.FACT_BUSINESS_KEY))
    assert "BroadcastHashJoin" in text and "Exchange hashpartitioning" not in text
