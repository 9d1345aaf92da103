"""The customer report on a small hand-worked star."""

import pytest
from pyspark.sql import functions as F

from craftmart.plans import report
from tests.fixtures import EXPECTED_T1, EXPECTED_T2, T1, T2, report_tuple, star_frames


@pytest.mark.parametrize("upto,expected", [(T1, EXPECTED_T1), (T2, EXPECTED_T2)])
def test_report_matches_hand_worked_rows(spark, upto, expected):
    rows = report.customer_report(star_frames(spark, upto)).collect()
    assert sorted(report_tuple(r) for r in rows) == sorted(expected)


def test_half_cent_rounds_away_from_zero(spark):
    row = report.customer_report(star_frames(spark, T1)).where("customer_id = 1 AND report_period = '2024-01'").first()
    assert str(row["platform_money"]) == "2.01" and str(row["avg_price_order"]) == "10.03"


def test_customer_columns_are_current_dimension_values(spark):
    star = star_frames(spark, T2)
    star["d_customer"] = star["d_customer"].withColumn(
        "customer_address", F.when(F.col("customer_id") == 1, "Moved").otherwise(F.col("customer_address")))
    rows = report.customer_report(star).where("customer_id = 1").collect()
    assert {r["customer_address"] for r in rows} == {"Moved"}


def test_orphan_fact_drops_out(spark):
    star = star_frames(spark, T2)
    extra = spark.createDataFrame([(99, 1, 7, 1, None, None, "done", T2)], star["f_order"].schema)
    star["f_order"] = star["f_order"].unionByName(extra)
    rows = report.customer_report(star).collect()
    assert sorted(report_tuple(r) for r in rows) == sorted(EXPECTED_T2)


def test_one_row_shape_uses_latest_month(spark):
    rows = {r["customer_id"]: r for r in report.customer_report_one_row(star_frames(spark, T2)).collect()}
    assert rows[1]["report_period"] == "2024-03"
    assert rows[1]["top_product_category"] == "textile"
    assert rows[2]["report_period"] == "2024-01"


def test_month_report_keeps_overall_craftsman(spark):
    rows = report.customer_report(star_frames(spark, T2), period="2024-01").collect()
    assert sorted(report_tuple(r) for r in rows) == sorted(e for e in EXPECTED_T2 if e[1] == "2024-01")


def test_literal_report_keeps_at_most_one_month_per_customer(spark):
    rows = report.customer_report_literal(star_frames(spark, T2)).collect()
    ids = [r["customer_id"] for r in rows]
    assert len(ids) == len(set(ids))


def test_overflow_is_an_error(spark):
    from decimal import Decimal
    star = star_frames(spark, T1)
    star["d_product"] = star["d_product"].withColumn(
        "product_price", F.lit(Decimal("1000000000.00")).cast("decimal(15,2)"))
    with pytest.raises(Exception, match="platform_money"):
        report.customer_report(star).collect()


def test_median_interpolates(spark):
    from craftmart import schemas
    from tests.fixtures import CRAFTSMEN, PRODUCTS, customers, D
    facts = [(i, 1, 1, 1, D(2024, 5, 1), D(2024, 5, 1 + d), "done", T1) for i, d in enumerate([1, 2, 4, 10], 1)]
    star = {"d_customer": spark.createDataFrame(customers(), schemas.D_CUSTOMER),
            "d_craftsman": spark.createDataFrame(CRAFTSMEN, schemas.D_CRAFTSMAN),
            "d_product": spark.createDataFrame(PRODUCTS, schemas.D_PRODUCT),
            "f_order": spark.createDataFrame(facts, schemas.F_ORDER)}
    row = report.customer_report(star).first()
    assert str(row["median_time_order_completed"]) == "3.0"


def test_category_scope_customer_uses_all_months(spark):
    rows = report.customer_report(star_frames(spark, T2), category_scope="customer").collect()
    assert {(r["customer_id"], r["top_product_category"]) for r in rows} == {
        (1, "textile"), (2, "ceramics"), (3, "ceramics")}


def test_fee_rate_is_a_parameter(spark):
    from decimal import Decimal
    row = report.customer_report(star_frames(spark, T1), fee_rate=Decimal("0.2")).where(
        "customer_id = 1 AND report_period = '2024-01'").first()
    assert str(row["platform_money"]) == "4.01"


def test_unknown_category_scope_is_rejected(spark):
    with pytest.raises(ValueError):
        report.customer_report(star_frames(spark, T1), category_scope="year")


def test_presented_report_is_sorted_with_undated_months_last(spark):
    star = star_frames(spark, T2)
    undated = star["f_order"].where("order_id = 4").withColumn("order_id", F.lit(50).cast("long")).withColumn("order_created_date", F.lit(None).cast("date"))
    star["f_order"] = star["f_order"].unionByName(undated)
    rows = [(r["report_period"], r["customer_id"]) for r in report.order_report(report.customer_report(star)).collect()]
    assert rows == [("2024-01", 1), ("2024-01", 2), ("2024-02", 1), ("2024-03", 1), ("2024-03", 3), (None, 2)]


def test_cohorts_follow_customers_from_their_first_month(spark):
    rows = [tuple(r)[:6] for r in report.customer_cohorts(star_frames(spark, T2)).orderBy("cohort", "report_period").collect()]
    assert rows == [("2024-01", "2024-01", 0, 2, 2, 4), ("2024-01", "2024-02", 1, 2, 1, 2), ("2024-01", "2024-03", 2, 2, 1, 1), ("2024-03", "2024-03", 0, 1, 1, 1)]
