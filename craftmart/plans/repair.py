"""Cleaning up what earlier loads left behind: repeated dimension rows, repeated facts and old order versions.

Every removed id is written with the id that replaces it, so that systems which stored
the old id can follow.  Groups of repeats are found by one aggregation per table; only
their few keys are joined back, never the whole table with itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from craftmart import schemas
from craftmart.functions.columns import stamp_literal
from craftmart.plans import incremental
from craftmart.sources import tables

DIMENSION_IDS = {"d_customer": "customer_id", "d_craftsman": "craftsman_id", "d_product": "product_id"}
ORDER_KEY = ["product_id", "craftsman_id", "customer_id", "order_created_date"]


def replaced_ids(rows: DataFrame, id_col: str, key: Sequence[str]) -> DataFrame:
    """``removed_id, kept_id`` for rows equal on ``key`` (NULL equal to NULL): all but the smallest id go.

    The repeated keys are written first, so that Spark knows their size: while they are few, the rows are not
    shuffled again to find those that have them.
    """
    repeated = rows.groupBy(*key).agg(F.min(id_col).alias("kept_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    repeated = tables.materialize(repeated, f"{tables.new_run_location(rows.sparkSession, 'repeated')}/{id_col}.parquet").alias("g")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"g.{c}")) for c in key]
    return (rows.alias("r").join(repeated, same).where(F.col(f"r.{id_col}") != F.col("kept_id"))
            .select(F.col(f"r.{id_col}").alias("removed_id"), "kept_id"))


def follow(fact: DataFrame, replaced: dict[str, DataFrame]) -> DataFrame:
    """Facts with each id column of ``replaced`` pointing at the rows that stay, and ``_moved`` where one changed."""
    moved = F.lit(False)
    for id_col, ids in replaced.items():
        fact = fact.join(ids.select(F.col("removed_id").alias(id_col), F.col("kept_id").alias(f"_{id_col}")), id_col, "left")
        moved = moved | F.col(f"_{id_col}").isNotNull()
    return fact.withColumn("_moved", moved).select(
        *[F.coalesce(f"_{c}", c).alias(c) if c in replaced else c for c in schemas.FACT_COLUMNS], "_moved")


def merge_facts(fact: DataFrame, key: Sequence[str], run_ts: dt.datetime) -> DataFrame:
    """One fact for each group equal on ``key``, with its smallest order id.

    Completion date and status, unless in ``key``, are those of the greatest pair (NULL lowest).  A fact
    that was merged or moved is stamped ``run_ts``; others keep their stamp.
    """
    rest = [c for c in schemas.FACT_BUSINESS_KEY if c not in key]
    merged = fact.groupBy(*key).agg(
        F.min("order_id").alias("order_id"), F.max(F.struct(F.lit(0), *rest)).alias("_last"), F.max("load_dttm").alias("_stamp"),
        ((F.count(F.lit(1)) > 1) | F.max("_moved")).alias("_changed"))
    stamp = F.when(F.col("_changed"), stamp_literal(run_ts)).otherwise(F.col("_stamp")).alias("load_dttm")
    return merged.select("order_id", *key, *[F.col(f"_last.{c}") for c in rest], stamp).select(*schemas.FACT_COLUMNS)


def repair_star(spark: SparkSession, star: dict[str, DataFrame], out: tables.Warehouse, run_ts: dt.datetime) -> DataFrame:
    """Merge dimension rows that differ only in id and stamp, then facts that have become equal; returns the facts.

    Writes the repaired star and, for each table, ``removed_<table>`` with the replaced ids under ``out``, then
    rebuilds the mart under ``out/mart``.  Repairing the result again changes nothing.
    """
    replaced = {}
    for table, id_col in DIMENSION_IDS.items():
        same = [c for c in star[table].columns if c not in (id_col, "load_dttm")]
        replaced[id_col] = tables.materialize(replaced_ids(star[table], id_col, same), out.path(f"removed_{table}"))
        kept = star[table].join(replaced[id_col].select(F.col("removed_id").alias(id_col)), id_col, "left_anti")
        tables.materialize(kept.select(*star[table].columns), out.path(table))
    dims = {table: spark.read.parquet(out.path(table)) for table in DIMENSION_IDS}
    return _write_facts(spark, follow(star["f_order"], replaced), schemas.FACT_BUSINESS_KEY, dims, out, run_ts)


def settle_order_versions(spark: SparkSession, star: dict[str, DataFrame], out: tables.Warehouse, run_ts: dt.datetime) -> DataFrame:
    """Merge the facts that one order left behind as its status changed; returns the facts.

    Facts equal on product, craftsman, customer and creation date are versions of one order.  Writes ``f_order`` and
    ``removed_f_order`` under ``out`` and rebuilds the mart under ``out/mart``.
    """
    return _write_facts(spark, follow(star["f_order"], {}), ORDER_KEY, star, out, run_ts)


def _write_facts(spark: SparkSession, fact: DataFrame, key: Sequence[str], dims: dict[str, DataFrame], out: tables.Warehouse,
                 run_ts: dt.datetime) -> DataFrame:
    written, _ = tables.materialize_all([(merge_facts(fact, key, run_ts), out.path("f_order")),
                                         (replaced_ids(fact, "order_id", key), out.path("removed_f_order"))])
    incremental.build_mart(spark, {**dims, "f_order": written}, out.sub("mart"))
    return written
