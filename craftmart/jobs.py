"""Runnable jobs: each takes a Spark session and a warehouse root folder.

The root holds one Parquet table per name (``src_customers``,
``src_craft_orders``, ``d_customer``, ``d_craftsman``, ``d_product``,
``f_order``, ``load_log``).  Jobs that write take an ``out`` folder; when
none is given they use a fresh folder under the session's
``spark.checkpoint.dir``, the shared location the cluster names.  Every job
returns a DataFrame; writing jobs return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from craftmart.operators import staging
from craftmart.plans import audit, incremental, repair, report, warehouse
from craftmart.sources import tables

# Run time of the next source batch of the marketplace warehouse.
NEXT_RUN = dt.datetime(2024, 7, 1, 3, 0, 0)
# Run time of a repeated delivery of that batch, one day later.
REPEAT_RUN = dt.datetime(2024, 7, 2, 3, 0, 0)
# The month a monthly close reports on.
CLOSE_PERIOD = "2024-06"


def _star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return tables.read_star(spark, tables.Warehouse(root))


def _sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return tables.read_sources(spark, tables.Warehouse(root))


def _log(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_log(spark, tables.Warehouse(root).path("load_log"))


def _out(spark: SparkSession, out: str | None, label: str) -> tables.Warehouse:
    return tables.Warehouse(out or tables.new_run_location(spark, label))


def _mark(spark: SparkSession, root: str) -> dt.datetime:
    return incremental.mark_value(_log(spark, root))


# ---------------------------------------------------------------------------
# Report


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    return report.order_lines(_star(spark, root))


def customer_report(spark: SparkSession, root: str) -> DataFrame:
    return report.customer_report(_star(spark, root))


def order_report(spark: SparkSession, root: str) -> DataFrame:
    return report.order_report(report.customer_report(_star(spark, root)))


def customer_report_month(spark: SparkSession, root: str, period: str = CLOSE_PERIOD) -> DataFrame:
    return report.customer_report(_star(spark, root), period=period)


def customer_report_one_row(spark: SparkSession, root: str) -> DataFrame:
    return report.customer_report_one_row(_star(spark, root))


def customer_report_literal(spark: SparkSession, root: str) -> DataFrame:
    return report.customer_report_literal(_star(spark, root))


def craftsman_report(spark: SparkSession, root: str) -> DataFrame:
    return report.craftsman_report(_star(spark, root))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return report.customer_cohorts(_star(spark, root))


def monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    return report.monthly_spend(_star(spark, root))


def monthly_order_count(spark: SparkSession, root: str) -> DataFrame:
    return report.monthly_order_count(_star(spark, root))


def monthly_avg_price(spark: SparkSession, root: str) -> DataFrame:
    return report.monthly_avg_price(_star(spark, root))


def median_completion_days(spark: SparkSession, root: str) -> DataFrame:
    return report.median_completion_days(_star(spark, root))


def approx_median_completion_days(spark: SparkSession, root: str) -> DataFrame:
    return report.approx_median_completion_days(_star(spark, root))


def approx_distinct_customers_per_month(spark: SparkSession, root: str) -> DataFrame:
    return report.approx_distinct_customers_per_month(_star(spark, root))


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    return report.status_counts(_star(spark, root))


def category_frequency(spark: SparkSession, root: str) -> DataFrame:
    return report.category_frequency(_star(spark, root))


def craftsman_frequency(spark: SparkSession, root: str) -> DataFrame:
    return report.craftsman_frequency(_star(spark, root))


def top_category_per_month(spark: SparkSession, root: str) -> DataFrame:
    return report.top_category_per_month(_star(spark, root))


def top_category_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return report.top_category_per_customer(_star(spark, root))


def top_craftsman_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return report.top_craftsman_per_customer(_star(spark, root))


def rank_categories(spark: SparkSession, root: str) -> DataFrame:
    return report.rank_categories(_star(spark, root))


def number_craftsmen(spark: SparkSession, root: str) -> DataFrame:
    return report.number_craftsmen(_star(spark, root))


def reconcile_report_totals(spark: SparkSession, root: str) -> DataFrame:
    return report.reconcile_report_totals(_star(spark, root))


def enforce_mart_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rule violations of the report rows, computed before rounding; the rows go to quarantine under ``out``."""
    return incremental.quarantine_violations(report.report_raw(_star(spark, root)), _out(spark, out, "enforce"))


# ---------------------------------------------------------------------------
# Audits


def orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    return audit.orphan_orders(_star(spark, root))


def duplicate_order_facts(spark: SparkSession, root: str) -> DataFrame:
    return audit.duplicate_order_facts(_star(spark, root)["f_order"])


def dimension_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return audit.dimension_key_duplicates(_star(spark, root))


def status_profile(spark: SparkSession, root: str) -> DataFrame:
    return audit.status_profile(_star(spark, root)["f_order"])


def audit_counts(spark: SparkSession, root: str) -> DataFrame:
    wh = tables.Warehouse(root)
    names = ["src_customers", "src_craft_orders", "d_customer", "d_craftsman", "d_product", "f_order", "load_log"]
    return tables.audit_counts({n: spark.read.parquet(wh.path(n)) for n in names})


def reopened_periods(spark: SparkSession, root: str) -> DataFrame:
    return audit.reopened_periods(_star(spark, root), _mark(spark, root))


# ---------------------------------------------------------------------------
# Repairs


def repair_star(spark: SparkSession, root: str, out: str | None = None, run_ts: dt.datetime = NEXT_RUN) -> DataFrame:
    return repair.repair_star(spark, _star(spark, root), _out(spark, out, "repair"), run_ts)


def settle_order_versions(spark: SparkSession, root: str, out: str | None = None, run_ts: dt.datetime = NEXT_RUN) -> DataFrame:
    return repair.settle_order_versions(spark, _star(spark, root), _out(spark, out, "settle"), run_ts)


# ---------------------------------------------------------------------------
# Bookmark and delta


def read_watermark(spark: SparkSession, root: str) -> DataFrame:
    return incremental.read_watermark(_log(spark, root))


def changed_rows_since_mark(spark: SparkSession, root: str) -> DataFrame:
    return incremental.changed_rows_since_mark(_star(spark, root), _mark(spark, root))


def extract_delta(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Select the changed lines and write them as the delta table for later stages."""
    return incremental.write_delta(_star(spark, root), _mark(spark, root), _out(spark, out, "delta").path("delta"))


def max_load_stamps(spark: SparkSession, root: str) -> DataFrame:
    return incremental.max_load_stamps(incremental.delta_lines(_star(spark, root), _mark(spark, root)))


def advance_watermark(spark: SparkSession, root: str) -> DataFrame:
    log = _log(spark, root)
    delta = incremental.delta_lines(_star(spark, root), incremental.mark_value(log))
    return incremental.advance_watermark(log, delta)


def advance_watermark_daily(spark: SparkSession, root: str, now: dt.datetime = NEXT_RUN) -> DataFrame:
    log = _log(spark, root)
    delta = incremental.delta_lines(_star(spark, root), incremental.mark_value(log))
    return incremental.advance_watermark_daily(log, delta, now)


def restrict_to_keys(spark: SparkSession, root: str) -> DataFrame:
    return incremental.restrict_to_keys(_star(spark, root), incremental.touched_customers(extract_delta(spark, root)))


def first_mart_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return incremental.first_mart_build(spark, tables.Warehouse(root), _out(spark, out, "first-mart-build"))


# ---------------------------------------------------------------------------
# Loading


def stage_distinct_orders(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_distinct(_sources(spark, root)["src_craft_orders"])


def stage_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_distinct(_sources(spark, root)["src_customers"])


def extract_customers(spark: SparkSession, root: str) -> DataFrame:
    src = _sources(spark, root)["src_customers"]
    return staging.extract_dimension(src, ["customer_name", "customer_address", "customer_birthday", "customer_email"])


def extract_craftsmen(spark: SparkSession, root: str) -> DataFrame:
    src = _sources(spark, root)["src_craft_orders"]
    return staging.extract_dimension(src, ["craftsman_name", "craftsman_address", "craftsman_birthday", "craftsman_email"])


def extract_products(spark: SparkSession, root: str) -> DataFrame:
    src = _sources(spark, root)["src_craft_orders"]
    return staging.extract_dimension(src, ["product_name", "product_description", "product_type", "product_price"])


def conflicting_natural_keys(spark: SparkSession, root: str) -> DataFrame:
    src = _sources(spark, root)
    return warehouse.conflicting_natural_keys(src["src_customers"], src["src_craft_orders"])


def join_source_customers(spark: SparkSession, root: str) -> DataFrame:
    src = _sources(spark, root)
    return warehouse.join_source_customers(src["src_craft_orders"], src["src_customers"])


def rejected_source_rows(spark: SparkSession, root: str) -> DataFrame:
    src = _sources(spark, root)
    return warehouse.rejected_source_rows(src["src_customers"], src["src_craft_orders"])


def load_preview(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.load_preview(_sources(spark, root), _star(spark, root))


def _upsert_job(spark: SparkSession, root: str, entity: str, out: str | None, run_ts: dt.datetime) -> DataFrame:
    """Merge one dimension; writes the staged keys, with the reason of each rejected one, and the next dimension."""
    table, _, _, _, source_name = warehouse.DIMENSIONS[entity]
    wh = _out(spark, out, f"upsert-{entity}")
    staged = tables.materialize(warehouse.staged_dimension(entity, _sources(spark, root)[source_name]), wh.path(f"staged_{entity}"))
    return tables.materialize(warehouse.merge_dimension(entity, _star(spark, root)[table], staged, run_ts), wh.path(table))


def upsert_customers(spark: SparkSession, root: str, out: str | None = None, run_ts: dt.datetime = NEXT_RUN) -> DataFrame:
    return _upsert_job(spark, root, "customer", out, run_ts)


def upsert_craftsmen(spark: SparkSession, root: str, out: str | None = None, run_ts: dt.datetime = NEXT_RUN) -> DataFrame:
    return _upsert_job(spark, root, "craftsman", out, run_ts)


def upsert_products(spark: SparkSession, root: str, out: str | None = None, run_ts: dt.datetime = NEXT_RUN) -> DataFrame:
    return _upsert_job(spark, root, "product", out, run_ts)


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ids the next load gives to the customer keys it inserts."""
    return warehouse.new_customer_keys(_star(spark, root)["d_customer"], _sources(spark, root)["src_customers"])


def resolve_order_keys(spark: SparkSession, root: str) -> DataFrame:
    src = _sources(spark, root)
    return warehouse.resolved_order_counts(src["src_craft_orders"], src["src_customers"], _star(spark, root))


def build_order_facts(spark: SparkSession, root: str, out: str | None = None, run_ts: dt.datetime = NEXT_RUN) -> DataFrame:
    """Merge the dimensions (written under ``out``), then stage the batch's facts.

    A source customer id that names several people takes the smallest customer id among them.
    """
    orders, _ = warehouse.merge_and_judge(_sources(spark, root), _star(spark, root), _out(spark, out, "build-facts"), run_ts)
    return warehouse.staged_order_facts(orders, [r for r in warehouse.ORDER_REASONS if r != "ambiguous_customer"])


def merge_order_facts(spark: SparkSession, root: str, out: str | None = None, run_ts: dt.datetime = NEXT_RUN) -> DataFrame:
    src, star = _sources(spark, root), _star(spark, root)
    wh = _out(spark, out, "merge-facts")
    staged = warehouse.resolve_order_keys(src["src_craft_orders"], src["src_customers"], star).distinct()
    staged = tables.materialize(staged, wh.path("staged_facts"))
    fact = warehouse.merge_order_facts(star["f_order"], staged, run_ts)
    return tables.materialize(fact, wh.path("f_order"))


def merge_order_facts_four_key(spark: SparkSession, root: str, out: str | None = None,
                               run_ts: dt.datetime = NEXT_RUN) -> DataFrame:
    src, star = _sources(spark, root), _star(spark, root)
    wh = _out(spark, out, "merge-facts-four-key")
    staged = warehouse.resolve_order_keys(src["src_craft_orders"], src["src_customers"], star).distinct()
    staged = tables.materialize(staged, wh.path("staged_facts"))
    fact = warehouse.merge_order_facts_four_key(star["f_order"], staged, run_ts)
    return tables.materialize(fact, wh.path("f_order"))


def load_source(spark: SparkSession, root: str, out: str | None = None, run_ts: dt.datetime = NEXT_RUN) -> DataFrame:
    wh = tables.Warehouse(root)
    return warehouse.load_source(spark, wh, wh, _out(spark, out, "load"), run_ts).fact(spark)


def load_source_in_place(spark: SparkSession, root: str, out: str | None = None, run_ts: dt.datetime = NEXT_RUN) -> DataFrame:
    """Load the batch so that an order whose status changed updates its fact."""
    wh = tables.Warehouse(root)
    return warehouse.load_source(spark, wh, wh, _out(spark, out, "load-in-place"), run_ts, in_place=True).fact(spark)


def near_match_customers(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.near_match_customers(_sources(spark, root)["src_customers"], _star(spark, root)["d_customer"])


def overwritten_values(spark: SparkSession, root: str, history: str | None = None, run_ts: dt.datetime = NEXT_RUN) -> DataFrame:
    """Append the values that the next load overwrites to the table ``history``; returns the new rows.

    A rerun with the same run time does not append them again.
    """
    sources, star = _sources(spark, root), _star(spark, root)
    parts = [warehouse.overwritten_values(e, star[d[0]], warehouse.staged_dimension(e, sources[d[4]]), run_ts)
             for e, d in warehouse.DIMENSIONS.items()]
    name = f"load={run_ts:%Y-%m-%dT%H-%M-%S}"
    return tables.materialize(parts[0].unionByName(parts[1]).unionByName(parts[2]),
                              f"{history or tables.new_run_location(spark, 'overwritten')}/{name}")


def replay_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the batch at ``NEXT_RUN``, then the same batch again at ``REPEAT_RUN``."""
    wh = tables.Warehouse(root)
    base = _out(spark, out, "replay")
    first = warehouse.load_source(spark, wh, wh, base.sub("first"), NEXT_RUN)
    second = warehouse.load_source(spark, wh, first.star, base.sub("second"), REPEAT_RUN)
    return second.fact(spark)


def load_and_refresh(spark: SparkSession, root: str, mart_location: str, log_location: str,
                     out: str | None = None, run_ts: dt.datetime = NEXT_RUN) -> DataFrame:
    wh = tables.Warehouse(root)
    return incremental.load_and_refresh(spark, wh, wh, mart_location, log_location,
                                        _out(spark, out, "load-and-refresh"), run_ts)


def refresh_mart(spark: SparkSession, root: str, mart_location: str, log_location: str,
                 out: str | None = None) -> DataFrame:
    return incremental.refresh_mart(spark, tables.Warehouse(root), mart_location, log_location,
                                    _out(spark, out, "refresh"))


def refresh_mart_all_months(spark: SparkSession, root: str, mart_location: str, log_location: str,
                            out: str | None = None, now: dt.datetime = NEXT_RUN) -> DataFrame:
    """Refresh a mart whose favourite category spans all months, with a mark kept as a date."""
    return incremental.refresh_mart(spark, tables.Warehouse(root), mart_location, log_location,
                                    _out(spark, out, "refresh-all-months"), category_scope="customer", dated_mark=now)
