"""Each job against the reference SQL stating its result, on the sample warehouses."""

import pytest

from craftmart import jobs
from craftmart.plans import audit_sql, incremental_sql, repair_sql, report_sql, warehouse_sql
from tests.conftest import duck_for
from tests.util import assert_same, rows_sorted

CASES = [
    (jobs.customer_report, report_sql.CUSTOMER_REPORT_SQL),
    (jobs.order_lines, report_sql.ORDER_LINES_SQL),
    (jobs.customer_report_month, report_sql.CUSTOMER_REPORT_MONTH_SQL),
    (jobs.customer_report_one_row, report_sql.CUSTOMER_REPORT_ONE_ROW_SQL),
    (jobs.monthly_spend, report_sql.MONTHLY_SPEND_SQL),
    (jobs.monthly_order_count, report_sql.MONTHLY_ORDER_COUNT_SQL),
    (jobs.monthly_avg_price, report_sql.MONTHLY_AVG_PRICE_SQL),
    (jobs.median_completion_days, report_sql.MEDIAN_COMPLETION_DAYS_SQL),
    (jobs.status_counts, report_sql.STATUS_COUNTS_SQL),
    (jobs.category_frequency, report_sql.CATEGORY_FREQUENCY_SQL),
    (jobs.craftsman_frequency, report_sql.CRAFTSMAN_FREQUENCY_SQL),
    (jobs.top_category_per_month, report_sql.TOP_CATEGORY_PER_MONTH_SQL),
    (jobs.top_category_per_customer, report_sql.TOP_CATEGORY_PER_CUSTOMER_SQL),
    (jobs.top_craftsman_per_customer, report_sql.TOP_CRAFTSMAN_PER_CUSTOMER_SQL),
    (jobs.rank_categories, report_sql.RANK_CATEGORIES_SQL),
    (jobs.number_craftsmen, report_sql.NUMBER_CRAFTSMEN_SQL),
    (jobs.reconcile_report_totals, report_sql.RECONCILE_REPORT_TOTALS_SQL),
    (jobs.enforce_mart_schema, report_sql.ENFORCE_MART_SCHEMA_SQL),
    (jobs.orphan_orders, audit_sql.ORPHAN_ORDERS_SQL),
    (jobs.duplicate_order_facts, audit_sql.DUPLICATE_ORDER_FACTS_SQL),
    (jobs.dimension_key_duplicates, audit_sql.DIMENSION_KEY_DUPLICATES_SQL),
    (jobs.status_profile, audit_sql.STATUS_PROFILE_SQL),
    (jobs.audit_counts, audit_sql.AUDIT_COUNTS_SQL),
    (jobs.reopened_periods, incremental_sql.REOPENED_PERIODS_SQL),
    (jobs.read_watermark, incremental_sql.READ_WATERMARK_SQL),
    (jobs.changed_rows_since_mark, incremental_sql.CHANGED_ROWS_SINCE_MARK_SQL),
    (jobs.extract_delta, incremental_sql.EXTRACT_DELTA_SQL),
    (jobs.max_load_stamps, incremental_sql.MAX_LOAD_STAMPS_SQL),
    (jobs.advance_watermark, incremental_sql.ADVANCE_WATERMARK_SQL),
    (jobs.advance_watermark_daily, incremental_sql.ADVANCE_WATERMARK_DAILY_SQL),
    (jobs.restrict_to_keys, incremental_sql.RESTRICT_TO_KEYS_SQL),
    (jobs.first_mart_build, incremental_sql.FIRST_MART_BUILD_SQL),
    (jobs.stage_distinct_orders, warehouse_sql.STAGE_DISTINCT_ORDERS_SQL),
    (jobs.stage_distinct_customers, warehouse_sql.STAGE_DISTINCT_CUSTOMERS_SQL),
    (jobs.extract_customers, warehouse_sql.EXTRACT_CUSTOMERS_SQL),
    (jobs.extract_craftsmen, warehouse_sql.EXTRACT_CRAFTSMEN_SQL),
    (jobs.extract_products, warehouse_sql.EXTRACT_PRODUCTS_SQL),
    (jobs.conflicting_natural_keys, warehouse_sql.CONFLICTING_NATURAL_KEYS_SQL),
    (jobs.join_source_customers, warehouse_sql.JOIN_SOURCE_CUSTOMERS_SQL),
    (jobs.rejected_source_rows, warehouse_sql.REJECTED_SOURCE_ROWS_SQL),
    (jobs.load_preview, warehouse_sql.LOAD_PREVIEW_SQL),
    (jobs.upsert_customers, warehouse_sql.UPSERT_CUSTOMERS_SQL),
    (jobs.upsert_craftsmen, warehouse_sql.UPSERT_CRAFTSMEN_SQL),
    (jobs.upsert_products, warehouse_sql.UPSERT_PRODUCTS_SQL),
    (jobs.assign_surrogate_keys, warehouse_sql.ASSIGN_SURROGATE_KEYS_SQL),
    (jobs.resolve_order_keys, warehouse_sql.RESOLVE_ORDER_KEYS_SQL),
    (jobs.build_order_facts, warehouse_sql.BUILD_ORDER_FACTS_SQL),
    (jobs.merge_order_facts, warehouse_sql.MERGE_ORDER_FACTS_SQL),
    (jobs.merge_order_facts_four_key, warehouse_sql.MERGE_ORDER_FACTS_FOUR_KEY_SQL),
    (jobs.load_source, warehouse_sql.LOAD_SOURCE_SQL),
    (jobs.replay_load, warehouse_sql.REPLAY_LOAD_SQL),
    (jobs.load_source_in_place, warehouse_sql.LOAD_SOURCE_IN_PLACE_SQL),
    (jobs.near_match_customers, warehouse_sql.NEAR_MATCH_CUSTOMERS_SQL),
    (jobs.overwritten_values, warehouse_sql.OVERWRITTEN_VALUES_SQL),
    (jobs.repair_star, repair_sql.REPAIR_STAR_SQL),
    (jobs.settle_order_versions, repair_sql.SETTLE_ORDER_VERSIONS_SQL),
    (jobs.craftsman_report, report_sql.CRAFTSMAN_REPORT_SQL),
    (jobs.customer_cohorts, report_sql.CUSTOMER_COHORTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def warehouse_dir(request, data_dir):
    folder = data_dir / request.param
    if not folder.exists():
        pytest.skip(f"no {request.param} sample")
    return folder


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, warehouse_dir, job, sql):
    assert_same(job(spark, str(warehouse_dir)), duck_for(warehouse_dir), sql)


def test_replay_inserts_nothing_new(spark, data_dir):
    root = str(data_dir / "sf0.01")
    first = jobs.load_source(spark, root)
    replay = jobs.replay_load(spark, root)
    key = ["order_id", "product_id", "craftsman_id", "customer_id", "order_created_date", "order_completion_date",
           "order_status"]
    assert rows_sorted(first.select(*key)) == rows_sorted(replay.select(*key))
    restamped = replay.where(f"load_dttm = TIMESTAMP_NTZ '{jobs.REPEAT_RUN.isoformat(sep=' ')}'").count()
    assert restamped == first.where(f"load_dttm = TIMESTAMP_NTZ '{jobs.NEXT_RUN.isoformat(sep=' ')}'").count()


def test_approximate_median_is_near_the_middle_rank(spark, data_dir):
    root = data_dir / "sf0.01"
    con = duck_for(root)
    got = {(r[0], r[1]): r[2] for r in jobs.approx_median_completion_days(spark, str(root)).collect()}
    sql = ("WITH " + report_sql.ORDER_LINES_CTE +
           " SELECT customer_id, report_period, list_sort(list(days) FILTER (WHERE days IS NOT NULL)) FROM lines"
           " GROUP BY ALL")
    for cust, period, values in con.execute(sql).fetchall():
        value = got[(cust, period)]
        if not values:
            assert value is None
            continue
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == value]
        assert ranks and min(abs(i - (n + 1) / 2) for i in ranks) <= max(1, 0.01 * n)


def test_approximate_distinct_customers_within_five_percent(spark, data_dir):
    root = data_dir / "sf0.01"
    con = duck_for(root)
    got = {r[0]: r[1] for r in jobs.approx_distinct_customers_per_month(spark, str(root)).collect()}
    exact = dict(con.execute("WITH " + report_sql.ORDER_LINES_CTE +
                             " SELECT report_period, COUNT(DISTINCT customer_id) FROM lines GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for period, n in exact.items():
        assert got[period] == n if n < 100 else abs(got[period] - n) <= 0.05 * n
