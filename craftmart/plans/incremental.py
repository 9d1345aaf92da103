"""Keeping the customer mart current from a load-time bookmark.

A refresh reads the bookmark (the mark) once, selects the order lines whose
fact or any dimension row was stamped after it, and recomputes every month
of each customer touched by such a line from that customer's full history.
Medians and favourites cannot be patched from old mart values, and one new
order can change the favourite craftsman of every month, so whole customers
are recomputed.

The delta is found without joining the whole star first: each dimension is
filtered on its own stamp (the filter reaches the Parquet scan), the small
changed sets flag the facts that point at them, and only flagged facts are
joined to the dimensions.  The recomputation reads only the touched
customers' facts, through a semi join applied before any other join.

Jobs write to locations other than those they read, mart before log, and a
step whose output already committed is not redone, so a refresh stopped
between the mart write and the log append finishes on a rerun with the same
mart and one log row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from craftmart import schemas
from craftmart.functions import columns as C
from craftmart.operators import checks, keys, merge
from craftmart.plans import report, warehouse
from craftmart.sources import tables

MART_TABLE = "customer_report_datamart"
STAMPS = ["order_load_dttm", "customer_load_dttm", "craftsman_load_dttm", "products_load_dttm"]
REQUIRED = [c for c in schemas.REPORT_COLUMNS if c not in schemas.MART_NULLABLE]
# Where each required mart column lives in the unrounded report.
REQUIRED_RAW = {c: report.DECIMAL_OUTPUTS[c][0] if c in report.DECIMAL_OUTPUTS else c for c in REQUIRED}
FLOOR = dt.datetime(1900, 1, 1)


def read_watermark(log: DataFrame) -> DataFrame:
    """One row: the greatest logged mark at 00:00:00, or 1900-01-01 when none is logged."""
    return log.agg(F.coalesce(F.max(F.to_date("load_dttm")).cast("timestamp_ntz"),
                              C.stamp_literal(FLOOR)).alias("mark"))


def mark_value(log: DataFrame) -> dt.datetime:
    """The mark as one value on the driver, read once per refresh."""
    return read_watermark(log).first()["mark"]


def latest_mark(log: DataFrame) -> dt.datetime:
    """The greatest logged mark as precise as it was logged, so that a refresh does not redo its last batch."""
    return log.agg(F.coalesce(F.max("load_dttm"), C.stamp_literal(FLOOR)).alias("mark")).first()["mark"]


def changed_rows_since_mark(star: dict[str, DataFrame], mark: dt.datetime) -> DataFrame:
    """Every warehouse row stamped after the mark, per table (filters reach the scans)."""
    m = C.stamp_literal(mark)
    parts = [star[t].where(F.col("load_dttm") > m)
             .select(F.lit(t).alias("table_name"), F.col(first).alias("row_id"), "load_dttm")
             for t, first in (("d_customer", "customer_id"), ("d_craftsman", "craftsman_id"),
                              ("d_product", "product_id"), ("f_order", "order_id"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


DELTA_COLUMNS = [
    "order_id", *schemas.CUSTOMER_COLUMNS, "product_id", "product_price", "product_type",
    "diff_order_date", "order_status", "craftsman_id", "report_period",
    "order_load_dttm", "craftsman_load_dttm", "customer_load_dttm", "products_load_dttm",
]


def changed_ids(star: dict[str, DataFrame], mark: dt.datetime) -> dict[str, DataFrame]:
    """The :func:`keys.id_set` of each dimension's rows stamped after the mark, by id column."""
    m = C.stamp_literal(mark)
    return {id_col: keys.id_set(star[table].where(F.col("load_dttm") > m), id_col)
            for table, id_col in (("d_customer", "customer_id"), ("d_craftsman", "craftsman_id"), ("d_product", "product_id"))}


def delta_lines(star: dict[str, DataFrame], mark: dt.datetime, changed: dict[str, DataFrame] | None = None) -> DataFrame:
    """Order lines whose fact, customer, craftsman or product was stamped after the mark.

    ``changed`` defaults to the :func:`changed_ids`.
    """
    m = C.stamp_literal(mark)
    changed = changed or changed_ids(star, mark)
    fact = star["f_order"]
    flagged = fact
    for id_col, ids in changed.items():
        flagged = keys.flag_ids(flagged, id_col, ids, f"_chg_{id_col}")
    candidates = flagged.where(C.after(F.col("load_dttm"), m) | F.greatest(*[F.col(f"_chg_{c}") for c in changed])).select(*fact.columns)
    lines = report.measure_lines({**star, "f_order": candidates}).join(report.customer_attributes(star), "customer_id")
    return lines.select(*[F.col("days").alias(c) if c == "diff_order_date" else F.col(c) for c in DELTA_COLUMNS])


def write_delta(star: dict[str, DataFrame], mark: dt.datetime, location: str) -> DataFrame:
    """Write the :func:`delta_lines`.

    The changed ids are written first, so that Spark knows their size: while they are few, no fact is
    shuffled to find those that point at them.
    """
    scratch = tables.new_run_location(star["f_order"].sparkSession, "changed")
    changed = changed_ids(star, mark)
    written = tables.materialize_all([(rows, f"{scratch}/{id_col}.parquet") for id_col, rows in changed.items()])
    return tables.materialize(delta_lines(star, mark, dict(zip(changed, written))), location)


def max_load_stamps(delta: DataFrame) -> DataFrame:
    """Exactly one row: the newest stamp of each kind among the delta lines (NULL when none)."""
    return delta.agg(
        F.max("order_load_dttm").alias("max_order_load"),
        F.max("craftsman_load_dttm").alias("max_craftsman_load"),
        F.max("customer_load_dttm").alias("max_customer_load"),
        F.max("products_load_dttm").alias("max_product_load"),
    )


def advance_watermark(log: DataFrame, delta: DataFrame) -> DataFrame:
    """The log after appending the newest stamp of the delta, at full precision.

    Nothing is appended for an empty delta, so the mark never jumps past rows
    that have not been read.
    """
    stamps = max_load_stamps(delta)
    newest = stamps.select(C.latest_stamp(*[F.col(c) for c in stamps.columns]).alias("load_dttm"))
    row = (newest.where(F.col("load_dttm").isNotNull())
           .select((_last_log_id(log) + 1).cast("int").alias("id"), "load_dttm"))
    return log.select("id", F.col("load_dttm").cast("timestamp_ntz")).unionByName(row)


def _last_log_id(log: DataFrame):
    """The greatest logged id (0 for an empty log), as a scalar subquery column."""
    return log.select(F.coalesce(F.max("id"), F.lit(0))).scalar()


def advance_watermark_daily(log: DataFrame, delta: DataFrame, now: dt.datetime) -> DataFrame:
    """The date-granular mark: the date of the newest dimension stamp in the
    delta, each missing kind replaced by the current time; fact stamps ignored."""
    t = C.stamp_literal(now)
    stamps = delta.agg(*[F.coalesce(F.max(c), t).alias(c)
                         for c in ("craftsman_load_dttm", "customer_load_dttm", "products_load_dttm")])
    newest = stamps.select(F.to_date(F.greatest(*[F.col(c) for c in stamps.columns])).alias("load_dttm"))
    row = newest.select((_last_log_id(log) + 1).cast("int").alias("id"), "load_dttm")
    return log.select("id", F.to_date("load_dttm").alias("load_dttm")).unionByName(row)


def touched_customers(delta: DataFrame) -> DataFrame:
    return delta.select("customer_id").distinct()


def mart_customers(mart: DataFrame) -> DataFrame:
    return mart.select("customer_id").distinct()


def affected_customers(delta: DataFrame, mart: DataFrame) -> DataFrame:
    """Changed customers already in the mart, each once however many delta lines it has."""
    return touched_customers(delta).join(mart_customers(mart), "customer_id", "left_semi")


def new_customers(delta: DataFrame, mart: DataFrame) -> DataFrame:
    return touched_customers(delta).join(mart_customers(mart), "customer_id", "left_anti")


def flag_existing(delta: DataFrame, mart: DataFrame) -> DataFrame:
    """Each delta line once, with whether its customer has any mart row."""
    known = mart_customers(mart).withColumn("in_mart", F.lit(True))
    return (delta.select("order_id", "customer_id").join(known, "customer_id", "left")
            .select("order_id", "customer_id", F.coalesce("in_mart", F.lit(False)).alias("in_mart")))


def _written_keys(customers: DataFrame) -> DataFrame:
    """The distinct customer ids, written as a table, so that Spark knows their size before it joins facts to them."""
    return tables.materialize(customers.select("customer_id").distinct(),
                              f"{tables.new_run_location(customers.sparkSession, 'customers')}/customers.parquet")


def restrict_to_keys(star: dict[str, DataFrame], customers: DataFrame) -> DataFrame:
    """Every line of the given customers, of any period and stamp, each once."""
    known = customers.join(star["d_customer"].select("customer_id"), "customer_id", "left_semi")
    return report.measure_lines(star, customers=_written_keys(known)).select("order_id", "customer_id", "report_period")


def written_lines(lines: DataFrame) -> DataFrame:
    """What the report needs of some order lines, written once: its favourites and its measures read them separately."""
    needed = lines.select(*report.LINE_COLUMNS)
    return tables.materialize(needed, f"{tables.new_run_location(lines.sparkSession, 'lines')}/lines.parquet")


def report_for_customers(star: dict[str, DataFrame], customers: DataFrame, write_lines: bool = False, **options) -> DataFrame:
    """The unrounded report of some customers over their full history.

    The ids filter the facts before any other join.  Their number does not
    change the plan: adaptive execution broadcasts them while they are small,
    and otherwise shuffles both sides and splits heavy customers.  With
    ``write_lines``, the customers' lines are joined once and written, instead
    of once for the favourites and once for the measures.  ``options`` are those
    of :func:`report.report_raw`.
    """
    keys_ = _written_keys(customers)
    lines = report.measure_lines(star, customers=keys_, spread=not write_lines)
    if write_lines:
        lines = written_lines(lines)
    attrs = report.customer_attributes(star).join(keys_, "customer_id", "left_semi")
    return report.report_raw(star, lines=lines, customers=attrs, **options)


def mart_valid(raw: DataFrame) -> DataFrame:
    """Unrounded report rows the mart accepts: no NULL outside the median."""
    return raw.where(~checks.any_null(list(REQUIRED_RAW.values())))


def mart_quarantine(raw: DataFrame) -> DataFrame:
    """Unrounded report rows breaking the mart's required values."""
    return raw.where(checks.any_null(list(REQUIRED_RAW.values())))


def write_checked(raw: DataFrame, location: str) -> DataFrame:
    """Write an unrounded report as an intermediate table, and return it.

    The same pass counts the values that do not fit their declared decimals;
    any such value is an error, raised before a mart is written.
    """
    seen = Observation("widths")
    counts = [F.count_if(~C.fits_decimal(F.col(src), p, s)).alias(name) for name, (src, p, s) in report.DECIMAL_OUTPUTS.items()]
    written = tables.materialize(raw.observe(seen, *counts), location)
    wide = {k: v for k, v in seen.get.items() if v}
    if wide:
        raise ValueError(f"report values too wide for the mart's decimals: {wide}")
    return written


def quarantine_violations(raw: DataFrame, out: tables.Warehouse) -> DataFrame:
    """Check an unrounded report against the mart's rules before a write.

    Writes the report, its violations and the rows that break a rule (unrounded,
    as ``quarantine``) under ``out``; returns the violations, one row per report row and rule.
    """
    rows = tables.materialize(raw, out.path("report"))
    found = tables.materialize(checks.rule_violations(rows, schemas.MART_KEY, REQUIRED_RAW, report.DECIMAL_OUTPUTS), out.path("violations"))
    broken = found.select(*schemas.MART_KEY).distinct().alias("b")
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"b.{k}")) for k in schemas.MART_KEY]
    tables.materialize(rows.alias("r").join(broken, same, "left_semi"), out.path("quarantine"))
    return found


def report_new_customers(star: dict[str, DataFrame], delta: DataFrame, mart: DataFrame) -> DataFrame:
    """Mart rows for changed customers not yet in the mart, from their full history."""
    raw = report_for_customers(star, new_customers(delta, mart), write_lines=True)
    return report.finalize_report(mart_valid(raw))


def report_existing_customers(star: dict[str, DataFrame], delta: DataFrame, mart: DataFrame) -> DataFrame:
    """Recomputed mart rows for affected customers already in the mart, every month."""
    raw = report_for_customers(star, affected_customers(delta, mart), write_lines=True)
    return report.finalize_report(mart_valid(raw))


def apply_mart_changes(mart: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert on (customer_id, report_period): changed rows keep their ids, new rows get new ones."""
    return merge.upsert_rows(mart.select(*schemas.MART_COLUMNS), changes.select(*schemas.REPORT_COLUMNS),
                             schemas.MART_KEY, "id", within="customer_id")


def write_mart_changes(mart: DataFrame, changes: DataFrame, out: tables.Warehouse) -> DataFrame:
    """Check the changes against the mart's rules, then write the mart after :func:`apply_mart_changes`.

    A NULL in a required column or a repeated customer-month is an error, and no mart is written.
    """
    changes = tables.materialize(changes, out.path("changes"))
    checks.enforce_schema(changes, schemas.MART_KEY, {c: c for c in REQUIRED}, {})
    return tables.materialize(apply_mart_changes(mart, changes), out.path(MART_TABLE))


def update_mart_rows(mart: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite known customer-months with recomputed values; never insert."""
    cols = [c for c in schemas.REPORT_COLUMNS if c not in schemas.MART_KEY]
    return merge.update_from(mart.select(*schemas.MART_COLUMNS), changes.select(*schemas.REPORT_COLUMNS),
                             schemas.MART_KEY, cols, within="customer_id")


def append_mart_rows(mart: DataFrame, rows: DataFrame) -> DataFrame:
    """Insert report rows of new customers with ids after the mart's greatest id."""
    return merge.append_with_ids(mart.select(*schemas.MART_COLUMNS), rows.select(*schemas.REPORT_COLUMNS),
                                 schemas.MART_KEY, "id")


def replace_customers(mart: DataFrame, changes: DataFrame, customers: DataFrame) -> DataFrame:
    """The mart with every row of ``customers`` replaced by ``changes``, which give each row's ``id`` in the mart.

    A (customer_id, report_period) already in the mart keeps its id; a new one, whose id is NULL,
    gets one above the mart's greatest; rows of other customers are untouched.
    """
    mart = mart.select(*schemas.MART_COLUMNS)
    kept = mart.join(customers.select("customer_id").distinct(), "customer_id", "left_anti").select(*schemas.MART_COLUMNS)
    reused = changes.where(F.col("id").isNotNull())
    fresh = keys.assign_surrogate_keys(changes.where(F.col("id").isNull()).drop("id"), mart, "id", schemas.MART_KEY)
    return kept.unionByName(reused.select(*schemas.MART_COLUMNS)).unionByName(fresh.select(*schemas.MART_COLUMNS))


def mart_drift(mart: DataFrame, rebuild: DataFrame) -> DataFrame:
    """Customer-months where a mart and a full rebuild disagree: insert, delete or update."""
    others = [c for c in schemas.REPORT_COLUMNS if c not in schemas.MART_KEY]
    a = mart.select(*schemas.REPORT_COLUMNS).withColumn("_in_mart", F.lit(True)).alias("a")
    b = rebuild.select(*schemas.REPORT_COLUMNS).withColumn("_in_rebuild", F.lit(True)).alias("b")
    on = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in schemas.MART_KEY]
    joined = a.join(b, on, "full_outer")
    same = F.lit(True)
    for c in others:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    change = (F.when(F.col("_in_mart").isNull(), "insert").when(F.col("_in_rebuild").isNull(), "delete")
              .when(~same, "update"))
    return joined.select(*[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in schemas.MART_KEY],
                         change.alias("change")).where(F.col("change").isNotNull())


def _newest_stamp(raw: DataFrame) -> DataFrame:
    return raw.agg(F.max(C.latest_stamp(*[F.col(c) for c in
                                          ("max_order_load", "max_craftsman_load", "max_product_load",
                                           "customer_load_dttm")])).alias("load_dttm"))


def first_mart_build(spark: SparkSession, star_wh: tables.Warehouse, out: tables.Warehouse) -> DataFrame:
    """:func:`build_mart` over the star in a warehouse folder."""
    return build_mart(spark, tables.read_star(spark, star_wh), out)


def build_mart(spark: SparkSession, star: dict[str, DataFrame], out: tables.Warehouse) -> DataFrame:
    """Build the mart from scratch over the whole star.

    Writes under ``out``: empty typed mart and log (the reset), then the mart
    (ids 1..n in ascending customer and month), the quarantine of report rows
    with a NULL outside the median, and finally the log with one row holding
    the newest stamp of any line.  Fails before writing the mart if a value is
    too wide for its declared decimal.
    """
    raw = write_checked(report.report_raw(star, lines=written_lines(report.measure_lines(star))), f"{tables.new_run_location(spark, 'report')}/report.parquet")
    init = tables.init_mart(spark, out.sub("init").root)
    empty_mart = spark.read.parquet(init.path(MART_TABLE))
    empty_log = tables.read_log(spark, init.path("load_log"))
    mart = append_mart_rows(empty_mart, report.finalize_report(mart_valid(raw)))
    written, _ = tables.materialize_all([(mart, out.path(MART_TABLE)),
                                         (report.finalize_report(mart_quarantine(raw)), out.path("quarantine"))])
    newest = _newest_stamp(raw).where(F.col("load_dttm").isNotNull())
    log = empty_log.unionByName(newest.select(F.lit(1).cast("int").alias("id"), "load_dttm"))
    tables.materialize(log, out.path("load_log"))
    return written


def refresh_mart(spark: SparkSession, star_wh: tables.Warehouse, mart_location: str, log_location: str,
                 out: tables.Warehouse, category_scope: str = "period", dated_mark: dt.datetime | None = None) -> DataFrame:
    """One incremental cycle; writes delta, mart, quarantine and log under ``out``.

    The mart, ids aside, equals a full rebuild over the current star; rows of
    customers without changes keep their values and ids.  ``category_scope`` is
    that of :func:`report.report_raw` and must be the same in every refresh of a
    mart.  With ``dated_mark``, the current time, marks are read and logged as
    dates (see :func:`advance_watermark_daily`).
    """
    star = tables.read_star(spark, star_wh)
    log = tables.read_log(spark, log_location)
    mark = mark_value(log) if dated_mark else latest_mark(log)
    delta = write_delta(star, mark, out.path("delta"))
    if not (tables.is_complete(spark, out.path(MART_TABLE)) and tables.is_complete(spark, out.path("quarantine"))):
        mart = spark.read.parquet(mart_location)
        touched = touched_customers(delta)
        raw = write_checked(report_for_customers(star, touched, write_lines=True, category_scope=category_scope, mart=mart),
                            f"{tables.new_run_location(spark, 'report')}/report.parquet")
        changes = report.finalize_report(mart_valid(raw), keep=["id"])
        tables.materialize_all([(replace_customers(mart, changes, touched), out.path(MART_TABLE)),
                                (report.finalize_report(mart_quarantine(raw)), out.path("quarantine"))])
    advanced = advance_watermark_daily(log, delta, dated_mark) if dated_mark else advance_watermark(log, delta)
    tables.materialize(advanced, out.path("load_log"))
    return spark.read.parquet(out.path(MART_TABLE))


def load_and_refresh(spark: SparkSession, source: tables.Warehouse, star_wh: tables.Warehouse,
                     mart_location: str, log_location: str, out: tables.Warehouse,
                     run_ts: dt.datetime) -> DataFrame:
    """Scheduled run: load one batch into a new star, then refresh the mart over it."""
    loaded = warehouse.load_source(spark, source, star_wh, out.sub("star"), run_ts)
    return refresh_mart(spark, loaded.star, mart_location, log_location, out.sub("refresh"))
