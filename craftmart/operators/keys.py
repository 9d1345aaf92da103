"""Dense, stable surrogate keys computed in parallel.

New ids are ``start + rank`` in a total order of the rows' natural keys.  A
global ``row_number()`` would run in one task, and ``monotonically_increasing_id``
alone depends on partitioning, so the rank is assembled from parts instead:

1. range-partition the rows on the order and sort within partitions;
2. checkpoint that layout to the shared checkpoint folder, so every later read
   (and any recomputation after a lost executor) sees the same partitions;
3. count rows per partition -- one small row per partition -- and turn the
   counts into running offsets;
4. id = start + offset of the row's partition + its position in the partition.

The result does not depend on how the input was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from craftmart.sources import tables


def _order_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def _placed(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` laid out in ``order``, each with its partition ``_part`` and its place ``_pos`` there."""
    laid_out = tables.reliable_checkpoint(rows.repartitionByRange(*order).sortWithinPartitions(*order))
    placed = laid_out.withColumn("_part", F.spark_partition_id())
    return placed.withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33))


def dense_rank_ids(rows: DataFrame, id_col: str, order_by: Sequence[str | Column], start: int | Column = 0) -> DataFrame:
    """Add ``id_col`` = ``start`` + 1-based rank of each row in ``order_by`` (NULLs first).

    The order must be total over ``rows`` (the natural key is unique there).
    ``start`` is usually the greatest existing id.
    """
    placed = _placed(rows, _order_columns(order_by))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: small by construction, so broadcasting it is safe.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (start_col + F.col("_offset") + F.col("_pos") + 1).cast("long"))
            .drop("_part", "_pos", "_offset"))


def number_within(rows: DataFrame, groups: Sequence[str], order_by: Sequence[str | Column], name: str) -> DataFrame:
    """Add ``name``: the 1-based number of each row in its group by ``order_by``.

    ``row_number()`` would sort each group in one task.  Here a large group spans
    several partitions of the layout; each gets the group's rows before it as an
    offset, so the group is numbered by as many tasks.  Group columns must not be NULL.
    """
    placed = _placed(rows, _order_columns([*groups, *order_by]))
    runs = placed.groupBy(*groups, "_part").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = runs.select(*groups, "_part", (F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return placed.join(shifts, [*groups, "_part"]).select(*rows.columns, (F.col("_pos") + F.col("_shift")).cast("int").alias(name))


def max_id(df: DataFrame, id_col: str) -> int:
    """Greatest id of a table, 0 when it is empty (one value to the driver)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_surrogate_keys(new: DataFrame, existing: DataFrame, id_col: str,
                          order_by: Sequence[str | Column]) -> DataFrame:
    """Ids for rows being inserted: greatest existing id + rank in ``order_by``."""
    return dense_rank_ids(new, id_col, order_by, max_id(existing, id_col))


def id_set(rows: DataFrame, id_col: str) -> DataFrame:
    """The distinct ids of a table, a bit each: 64 neighbouring ids share a row ``_block_id, _bits``.

    Dense ids by the million then stay small enough to broadcast, where a list of them would shuffle the table
    it is joined to.  Write the set first, so that Spark knows its size (see :func:`write_id_set`).
    """
    return (rows.where(F.col(id_col).isNotNull()).groupBy(F.shiftright(id_col, 6).alias("_block_id"))
            .agg(F.expr(f"bit_or(shiftleft(1L, cast({id_col} & 63 as int)))").alias("_bits")))


def write_id_set(rows: DataFrame, id_col: str) -> DataFrame:
    return tables.materialize(id_set(rows, id_col), f"{tables.new_run_location(rows.sparkSession, 'ids')}/ids.parquet")


def flag_ids(rows: DataFrame, id_col: str, ids: DataFrame, name: str) -> DataFrame:
    """Add ``name``: whether a row's id is in an :func:`id_set` (not so for a NULL id)."""
    bit = F.getbit("_bits", F.col(id_col).bitwiseAND(F.lit(63)).cast("int"))
    return (rows.withColumn("_block_id", F.shiftright(id_col, 6)).join(ids, "_block_id", "left")
            .select(*rows.columns, F.coalesce(bit == 1, F.lit(False)).alias(name)))


def in_id_set(rows: DataFrame, id_col: str, ids: DataFrame, found: bool = True) -> DataFrame:
    """The rows whose id is in an :func:`id_set`, or with ``found=False`` the others."""
    return flag_ids(rows, id_col, ids, "_found").where(F.col("_found") == found).drop("_found")
