"""The monthly customer report and its parts.

Plan shape.  The report never shuffles whole order lines by customer: the
fact table is joined to the product dimension (for price and type) and
semi-joined to the craftsman dimension, then every per-customer-month
measure is one ``groupBy(customer_id, report_period)`` whose aggregates all
combine partially on the map side (sums, counts, ``median`` and
``mode``, whose buffers hold at most the distinct days or categories of a
group).  A customer with a third of all orders therefore becomes a few
partial rows per map task, not one giant task.  The favourite craftsman is
counted per (customer, craftsman) before the pick, since a customer can use
arbitrarily many craftsmen.  Customer attributes are
joined afterwards to the aggregated rows, which also drops facts whose
customer is missing; the join order leaves the choice between broadcast and
sort-merge to adaptive execution, which sees real sizes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from craftmart import schemas
from craftmart.functions import columns as C
from craftmart.operators import keys, ranking

KEY = ["customer_id", "report_period"]
# The columns of the order lines that a report over all months reads.
LINE_COLUMNS = [*KEY, "craftsman_id", "product_price", "product_type", "days", "order_status",
                "order_load_dttm", "craftsman_load_dttm", "products_load_dttm"]


def _facts(star: dict[str, DataFrame], customers: DataFrame | None = None, spread: bool = True) -> DataFrame:
    fact = star["f_order"].select(
        "order_id", "customer_id", "craftsman_id", "product_id",
        "order_created_date", "order_completion_date", "order_status",
        F.col("load_dttm").alias("order_load_dttm"),
    )
    if customers is not None and spread:
        # The second key undoes the grouping by customer that a shuffled semi join leaves.  It lets adaptive
        # execution split a heavy customer in that join, and keeps the later aggregation partial on the map side.
        fact = fact.join(customers, "customer_id", "left_semi").repartition("order_id")
    elif customers is not None:
        fact = keys.in_id_set(fact, "customer_id", keys.write_id_set(customers, "customer_id"))
    return fact


def measure_lines(star: dict[str, DataFrame], customers: DataFrame | None = None, spread: bool = True) -> DataFrame:
    """Order lines without customer attributes: facts with product price and type,
    restricted to facts whose craftsman exists, plus days, period and stamps.

    ``customers`` optionally limits the facts to some distinct customer ids (a
    semi join, applied before any other join).  ``spread`` then deals the facts out
    by order; lines that are written before they are aggregated do not need it.
    """
    fact = _facts(star, customers, spread)
    products = star["d_product"].select(
        "product_id", "product_price", "product_type", F.col("load_dttm").alias("products_load_dttm"))
    craftsmen = star["d_craftsman"].select("craftsman_id", F.col("load_dttm").alias("craftsman_load_dttm"))
    return (fact.join(products, "product_id").join(craftsmen, "craftsman_id")
            .withColumn("days", C.completion_days(F.col("order_completion_date"), F.col("order_created_date")))
            .withColumn("report_period", C.report_period(F.col("order_created_date"))))


def customer_attributes(star: dict[str, DataFrame]) -> DataFrame:
    return star["d_customer"].select(*schemas.CUSTOMER_COLUMNS, F.col("load_dttm").alias("customer_load_dttm"))


def order_lines(star: dict[str, DataFrame]) -> DataFrame:
    """Each fact joined to its customer, craftsman and product, with days and period."""
    lines = measure_lines(star).join(customer_attributes(star), "customer_id")
    return lines.select(
        "order_id", *schemas.CUSTOMER_COLUMNS, "craftsman_id", "product_id", "product_price", "product_type",
        "order_created_date", "order_completion_date", "order_status", "days", "report_period")


def _with_customer_exists(df: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    return df.join(star["d_customer"].select("customer_id"), "customer_id", "left_semi")


def _status_counts() -> list:
    status = F.col("order_status")
    return [
        F.count_if(status == "created").alias("count_order_created"),
        F.count_if(status == "in progress").alias("count_order_in_progress"),
        F.count_if(status == "delivery").alias("count_order_delivery"),
        F.count_if(status == "done").alias("count_order_done"),
        F.count_if(status != "done").alias("count_order_not_done"),
    ]


def monthly_measures(lines: DataFrame) -> DataFrame:
    """Every per-customer-month measure in one aggregation, unrounded.

    ``money`` is exact (``DECIMAL(25,2)``); the median is the interpolated
    50th percentile of the non-NULL days; the favourite category is the most
    frequent non-NULL type, ties to the lowest value by code point.  The
    newest stamps of the group ride along for the refresh bookmark.
    """
    return lines.groupBy(*KEY).agg(
        F.sum("product_price").alias("money"),
        F.count(F.lit(1)).alias("count_order"),
        F.count("product_price").alias("n_priced"),
        F.median("days").alias("median_days"),
        F.mode("product_type", True).alias("top_product_category"),
        *_status_counts(),
        F.max("order_load_dttm").alias("max_order_load"),
        F.max("craftsman_load_dttm").alias("max_craftsman_load"),
        F.max("products_load_dttm").alias("max_product_load"),
    )


def favourite_craftsmen(lines: DataFrame) -> DataFrame:
    """Each customer's most used craftsman over all months, ties to the lowest id.

    Counted per (customer, craftsman) first, so a customer with very many
    craftsmen is spread over many tasks; the pick is then a minimum that
    combines partially, holding one row per customer and task.
    """
    freq = ranking.frequency(lines, ["customer_id"], "craftsman_id")
    top = ranking.top_per_group(freq, ["customer_id"], "craftsman_id")
    return top.select("customer_id", F.col("craftsman_id").alias("top_craftsman_id"))


RAW_COLUMNS = [
    *schemas.CUSTOMER_COLUMNS, "money", "platform_raw", "count_order", "avg_raw", "median_days",
    "top_product_category", "top_craftsman_id", "count_order_created", "count_order_in_progress",
    "count_order_delivery", "count_order_done", "count_order_not_done", "report_period",
    "max_order_load", "max_craftsman_load", "max_product_load", "customer_load_dttm",
]


def favourite_categories(lines: DataFrame) -> DataFrame:
    """Each customer's most frequent non-NULL product type over all months, ties to the lowest."""
    freq = ranking.frequency(lines, ["customer_id"], "product_type")
    top = ranking.top_per_group(freq, ["customer_id"], "product_type")
    return top.select("customer_id", F.col("product_type").alias("top_product_category"))


def report_raw(star: dict[str, DataFrame], lines: DataFrame | None = None,
               customers: DataFrame | None = None, period: str | None = None,
               category_scope: str = "period", fee_rate: Decimal = C.PLATFORM_FEE_RATE,
               mart: DataFrame | None = None) -> DataFrame:
    """The report before rounding, one row per customer and month.

    ``lines`` defaults to all :func:`measure_lines` of the star; ``customers``
    defaults to the customer dimension (its attributes are copied to each row,
    and facts of unknown customers drop out here).  With ``period`` only that
    month's measures are computed, while the favourite craftsman still spans
    every month.  ``category_scope`` is ``"period"`` (favourite category of
    each month) or ``"customer"`` (over all the customer's months);
    ``fee_rate`` is the platform's share of spend.  With ``mart``, each row also has
    the ``id`` of its customer-month there, NULL for a new one.
    """
    if category_scope not in ("period", "customer"):
        raise ValueError(f"category_scope must be 'period' or 'customer', not {category_scope!r}")
    if lines is None:
        lines = measure_lines(star)
    if customers is None:
        customers = customer_attributes(star)
    month_lines = lines
    if period is not None:
        start = dt.date.fromisoformat(period + "-01")
        end = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        month_lines = lines.where((F.col("order_created_date") >= F.lit(start))
                                  & (F.col("order_created_date") < F.lit(end)))
    measures = monthly_measures(month_lines)
    if mart is not None:
        # Joined here, where the measures still lie by customer and month and have few columns.
        measures = measures.join(mart.select(*KEY, "id"), KEY, "left")
    if category_scope == "customer":
        measures = measures.drop("top_product_category").join(favourite_categories(lines), "customer_id", "left")
    raw = (measures.join(favourite_craftsmen(lines), "customer_id")
           .join(customers, "customer_id")
           .withColumn("platform_raw", C.platform_fee(F.col("money"), fee_rate))
           .withColumn("avg_raw", F.try_divide(F.col("money"), F.col("n_priced"))))
    if period is not None:
        raw = raw.where(F.col("report_period") == period)
    return raw.select(*RAW_COLUMNS, *(["id"] if mart is not None else []))


# Each rounded mart column: (raw column, precision, scale).
DECIMAL_OUTPUTS = {
    "customer_money": ("money", 15, 2),
    "platform_money": ("platform_raw", 10, 2),
    "avg_price_order": ("avg_raw", 10, 2),
    "median_time_order_completed": ("median_days", 10, 1),
}


def finalize_report(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Round each decimal once, half away from zero, into its declared type; the columns ``keep`` follow as they are.

    A value too wide for its type raises an error instead of turning NULL.
    """
    rounded = {name: C.checked_decimal(F.col(src), p, s, name).alias(name)
               for name, (src, p, s) in DECIMAL_OUTPUTS.items()}
    return raw.select(*[rounded.get(name, F.col(name).cast(dtype).alias(name))
                        for name, dtype in schemas.REPORT_FIELDS], *keep)


def customer_report(star: dict[str, DataFrame], period: str | None = None, category_scope: str = "period",
                    fee_rate: Decimal = C.PLATFORM_FEE_RATE) -> DataFrame:
    """The monthly customer report: 18 columns per customer and month."""
    return finalize_report(report_raw(star, period=period, category_scope=category_scope, fee_rate=fee_rate))


def order_report(report: DataFrame) -> DataFrame:
    """The report sorted for presentation: by month (NULL last), then customer."""
    return report.orderBy(F.asc_nulls_last("report_period"), F.asc("customer_id"))


def customer_report_one_row(star: dict[str, DataFrame]) -> DataFrame:
    """One row per customer: its latest month's report row, with the favourite
    category taken over all months.  A NULL period sorts below every other."""
    report = customer_report(star, category_scope="customer")
    latest = (report.groupBy("customer_id")
              .agg(F.max_by(F.struct(*[c for c in schemas.REPORT_COLUMNS if c != "customer_id"]),
                            F.coalesce(F.col("report_period"), F.lit(""))).alias("r"))
              .select("customer_id", "r.*"))
    return latest.select(*schemas.REPORT_COLUMNS)


def customer_report_literal(star: dict[str, DataFrame]) -> DataFrame:
    """The compatibility report: at most one row per customer, chosen by a joint ranking.

    Every customer's months are crossed with its category and craftsman
    counts, the combinations are numbered by descending craftsman count, row 1
    is kept, and it survives only if its category ranks first.  So at most one
    month appears per customer, and a customer whose first row carries a losing
    category has no row.  Ties are broken by ascending craftsman id, then
    period, then category (NULLs first).  Row 1 of that order is found with
    aggregates, without forming the cross product.
    """
    lines = measure_lines(star)
    cat = ranking.frequency(lines, ["customer_id"], "product_type", "n_type")
    craft = ranking.frequency(lines, ["customer_id"], "craftsman_id", "n_craft")
    first_craft = (craft.groupBy("customer_id")
                   .agg(F.min(F.struct((-F.col("n_craft")).alias("neg"), "craftsman_id")).alias("b"))
                   .select("customer_id", F.col("b.craftsman_id").alias("top_craftsman_id")))
    first_cat = (cat.groupBy("customer_id")
                 .agg(F.min(F.struct(F.col("product_type").isNotNull().alias("nn"), "product_type", "n_type")).alias("b"),
                      F.max("n_type").alias("best_n"))
                 .where(F.col("b.n_type") == F.col("best_n"))
                 .select("customer_id", F.col("b.product_type").alias("top_product_category")))
    measures = monthly_measures(lines)
    first_period = (measures.groupBy("customer_id")
                    .agg(F.min(F.struct(F.col("report_period").isNotNull().alias("nn"), "report_period")).alias("b"))
                    .select("customer_id", F.col("b.report_period").alias("report_period")))
    same_period = [F.col("m.customer_id") == F.col("p.customer_id"), F.col("m.report_period").eqNullSafe(F.col("p.report_period"))]
    kept = (measures.alias("m").join(first_period.alias("p"), same_period, "left_semi")
            .drop("top_product_category")
            .join(first_cat, "customer_id").join(first_craft, "customer_id")
            .join(customer_attributes(star), "customer_id")
            .withColumn("platform_raw", C.platform_fee(F.col("money")))
            .withColumn("avg_raw", F.try_divide(F.col("money"), F.col("n_priced"))))
    return finalize_report(kept.select(*RAW_COLUMNS))


def craftsman_report(star: dict[str, DataFrame]) -> DataFrame:
    """Each craftsman's months: sales, the platform's fee, customers reached, completion time and best category.

    The measures combine partially on the map side; the craftsman's name joins the aggregated rows.
    """
    key = ["craftsman_id", "report_period"]
    m = _with_customer_exists(measure_lines(star), star).groupBy(*key).agg(
        F.sum("product_price").alias("sales"), F.count(F.lit(1)).alias("count_order"), F.count_distinct("customer_id").alias("count_customer"),
        F.median("days").alias("median_days"), F.mode("product_type", True).alias("top_product_category"),
        F.count_if(F.col("order_status") == "done").alias("count_order_done"), F.count_if(F.col("order_status") != "done").alias("count_order_not_done"))
    return m.join(star["d_craftsman"].select("craftsman_id", *schemas.CRAFTSMAN_KEY), "craftsman_id").select(
        *key, *schemas.CRAFTSMAN_KEY, C.checked_decimal(F.col("sales"), 15, 2, "total_sales").alias("total_sales"),
        C.checked_decimal(C.platform_fee(F.col("sales")), 15, 2, "platform_money").alias("platform_money"), "count_order", "count_customer",
        C.checked_decimal(F.col("median_days"), 10, 1, "median_time_order_completed").alias("median_time_order_completed"),
        "top_product_category", "count_order_done", "count_order_not_done")


def customer_cohorts(star: dict[str, DataFrame]) -> DataFrame:
    """How many customers of each month of first orders come back in each later month, and what they spend.

    Lines are summed per customer and month first, so the window over a customer holds one row per month.
    """
    lines = measure_lines(star).where("order_created_date is not null")
    months = _with_customer_exists(lines.groupBy(*KEY).agg(F.sum("product_price").alias("money"), F.count(F.lit(1)).alias("n")), star)
    months = months.withColumn("cohort", F.min("report_period").over(Window.partitionBy("customer_id")))
    size = months.where("report_period = cohort").groupBy("cohort").agg(F.count(F.lit(1)).alias("n_cohort"))
    active = months.groupBy("cohort", "report_period").agg(
        F.count(F.lit(1)).alias("n_active"), F.sum("n").alias("count_order"), F.sum("money").cast("decimal(25,2)").alias("customer_money"))
    first_day = lambda c: F.to_date(F.concat(c, F.lit("-01")))
    since = F.months_between(first_day("report_period"), first_day("cohort")).cast("int")
    return active.join(size, "cohort").select("cohort", "report_period", since.alias("months_since"), "n_cohort", "n_active", "count_order", "customer_money")


# ---------------------------------------------------------------------------
# Parts of the report, each over all lines of the star.  Facts of unknown
# customers are dropped after a map-side-combined aggregation, never by a
# semi join ahead of a per-customer aggregation: a shuffled semi join would
# leave the lines partitioned by customer and put a heavy customer's lines in
# one task.


def monthly_spend(star: dict[str, DataFrame]) -> DataFrame:
    m = _with_customer_exists(measure_lines(star).groupBy(*KEY).agg(F.sum("product_price").alias("money")), star)
    return m.select(*KEY, C.checked_decimal(F.col("money"), 15, 2, "customer_money").alias("customer_money"),
                    C.checked_decimal(C.platform_fee(F.col("money")), 10, 2, "platform_money").alias("platform_money"))


def monthly_order_count(star: dict[str, DataFrame]) -> DataFrame:
    m = measure_lines(star).groupBy(*KEY).agg(F.count(F.lit(1)).alias("count_order"))
    return _with_customer_exists(m, star).select(*KEY, "count_order")


def monthly_avg_price(star: dict[str, DataFrame]) -> DataFrame:
    m = measure_lines(star).groupBy(*KEY).agg(
        F.try_divide(F.sum("product_price"), F.count("product_price")).alias("avg_raw"))
    return _with_customer_exists(m, star).select(
        *KEY, C.checked_decimal(F.col("avg_raw"), 10, 2, "avg_price_order").alias("avg_price_order"))


def median_completion_days(star: dict[str, DataFrame]) -> DataFrame:
    m = measure_lines(star).groupBy(*KEY).agg(F.median("days").alias("median_days"))
    return _with_customer_exists(m, star).select(
        *KEY, C.checked_decimal(F.col("median_days"), 10, 1, "median_time_order_completed")
        .alias("median_time_order_completed"))


def approx_median_completion_days(star: dict[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    """A value of the group near its middle rank (GK sketch, rank error at most n / accuracy)."""
    m = measure_lines(star).groupBy(*KEY).agg(
        F.percentile_approx("days", 0.5, accuracy).alias("approx_median_days"))
    return _with_customer_exists(m, star).select(*KEY, F.col("approx_median_days").cast("int"))


def status_counts(star: dict[str, DataFrame]) -> DataFrame:
    m = measure_lines(star).groupBy(*KEY).agg(*_status_counts())
    return _with_customer_exists(m, star)


def category_frequency(star: dict[str, DataFrame]) -> DataFrame:
    """Orders per customer, month and product type; the NULL type counts 0."""
    freq = ranking.frequency(measure_lines(star), KEY, "product_type")
    return _with_customer_exists(freq, star).select(*KEY, "product_type", "n_orders")


def craftsman_frequency(star: dict[str, DataFrame]) -> DataFrame:
    """Orders per customer and craftsman over all months."""
    freq = ranking.frequency(measure_lines(star), ["customer_id"], "craftsman_id")
    return _with_customer_exists(freq, star).select("customer_id", "craftsman_id", "n_orders")


def top_category_per_month(star: dict[str, DataFrame]) -> DataFrame:
    top = ranking.top_per_group(category_frequency(star), KEY, "product_type")
    return top.select(*KEY, F.col("product_type").alias("top_product_category"), "n_orders")


def top_category_per_customer(star: dict[str, DataFrame]) -> DataFrame:
    freq = _with_customer_exists(ranking.frequency(measure_lines(star), ["customer_id"], "product_type"), star)
    top = ranking.top_per_group(freq, ["customer_id"], "product_type")
    return top.select("customer_id", F.col("product_type").alias("top_product_category"), "n_orders")


def top_craftsman_per_customer(star: dict[str, DataFrame]) -> DataFrame:
    top = ranking.top_per_group(craftsman_frequency(star), ["customer_id"], "craftsman_id")
    return top.select("customer_id", F.col("craftsman_id").alias("top_craftsman_id"), "n_orders")


def rank_categories(star: dict[str, DataFrame]) -> DataFrame:
    return ranking.rank_by_count(category_frequency(star), KEY, "n_orders", "category_rank")


def number_craftsmen(star: dict[str, DataFrame]) -> DataFrame:
    return ranking.number_by_count(craftsman_frequency(star), ["customer_id"], "n_orders",
                                   "craftsman_id", "craftsman_number")


def reconcile_report_totals(star: dict[str, DataFrame]) -> DataFrame:
    """Spend and order counts per month, from the lines and from the report."""
    per_customer = _with_customer_exists(
        measure_lines(star).groupBy(*KEY).agg(F.sum("product_price").alias("m"), F.count(F.lit(1)).alias("n")), star)
    lines = (per_customer.groupBy("report_period")
             .agg(F.sum("m").cast("decimal(25,2)").alias("lines_money"), F.sum("n").alias("lines_count")))
    rep = (customer_report(star).groupBy("report_period")
           .agg(F.sum("customer_money").cast("decimal(25,2)").alias("report_money"),
                F.sum("count_order").alias("report_count"),
                F.count(F.lit(1)).alias("n_customers")))
    joined = lines.join(rep, lines["report_period"].eqNullSafe(rep["report_period"]), "full_outer")
    return joined.select(
        F.coalesce(lines["report_period"], rep["report_period"]).alias("report_period"),
        "lines_money", "report_money", "lines_count",
        F.coalesce("report_count", F.lit(0)).cast("bigint").alias("report_count"),
        F.coalesce("n_customers", F.lit(0)).cast("bigint").alias("n_customers"))


def approx_distinct_customers_per_month(star: dict[str, DataFrame], lg_config_k: int = 14) -> DataFrame:
    """HLL sketch estimate of distinct customers per month (relative error about 0.8%).

    The sketch keeps exact coupon lists while a period has few customers, so small
    counts come out exact; sketches merge on the map side.
    """
    pairs = _with_customer_exists(measure_lines(star).select(*KEY).distinct(), star)
    return pairs.groupBy("report_period").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("double").alias("approx_customers"))
