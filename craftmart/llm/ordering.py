"""Numbering rows inside groups of any size, without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from craftmart.sources import tables

LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row's place in its partition here


def contents(rows: DataFrame, record: str = "record") -> Column:
    """A hash of each row of ``rows`` once its columns are in the struct ``record``; maps, which have no hash, are left out."""
    return F.xxhash64(*[F.col(record)[name] for name, kind in rows.dtypes if "map<" not in kind])


def with_places(rows: DataFrame, groups: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` laid out by (groups, order) with each row's partition ``_part`` and place ``_pos`` in it.

    The result must be written or checkpointed before :func:`number_placed` reads it.
    """
    keys = [F.col(c).asc_nulls_first() for c in [*groups, *order]]
    return (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
            .withColumn("_part", F.spark_partition_id())
            .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(LOW_BITS))))


def number_placed(placed: DataFrame, groups: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: each row's gapless number from 0 in its group, in the laid-out order.

    A group that spans partitions has one small row per partition in the offset table, so a group
    holding a third of all rows is numbered by many tasks.  Group columns must not be null.
    """
    runs = placed.groupBy(*groups, "_part").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = runs.select(*groups, "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (placed.join(shifts, [*groups, "_part"])
            .withColumn(name, (F.col("_pos") + F.col("_shift")).cast("long")).drop("_part", "_pos", "_shift"))


def number_within(rows: DataFrame, groups: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """``rows`` with ``name``, the gapless number from 0 of each row in its group by ``order``.

    Pass narrow rows (ids, not texts): they are checkpointed once.
    """
    return number_placed(tables.reliable_checkpoint(with_places(rows, groups, order)), groups, name)
