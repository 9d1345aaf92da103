"""Interleaving sources so that every stretch of the output keeps the target weights.

Rows of a source are scheduled in half blocks.  Of two sources, each half block is released and due by its
source's weight: the k-th one has the window from (k - 1/2) / weight to (k + 1/2) / weight.  Taking the one due
first gives every half block a slot that a formula states, so no plan is made and any row is placed by itself.

More than two sources are paired in a tree: sources of like weight first, then the lighter groups with the
heavier ones.  A group takes slots like a source, and hands them on to its two members.  Each member's error
counts for a source only by the source's part of it, so every source stays less than two half blocks, one
block, from its exact weight, however long the output is and however many sources there are.

When a source ends, its slots stay empty and close up: the others keep their weights among each other.
No row is dropped or repeated.  Only DataFrame and SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from craftmart.llm import ordering
from craftmart.sources import tables

BLOCK_ROWS = 64
HEAVIEST = 1 << 36  # weights are whole numbers up to this, so that sums of them are exact
UNNAMED_SHARE = 0.001


def source_shares(sizes: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.7) -> DataFrame:
    """The weight of each source as a whole number from 1 to ``HEAVIEST``: ``source, share``.

    Without ``weights``, a source weighs its row count to the power ``exponent``, which lifts small
    sources.  A source that ``weights`` leaves out, or gives nothing, weighs a thousandth of all that they give.
    """
    if weights is None:
        weight: Column = F.pow(F.col("n"), F.lit(exponent))
    else:
        least = UNNAMED_SHARE * sum(weights.values()) or 1.0
        given = [F.lit(x) for name, w in weights.items() if w > 0 for x in (name, float(w))]
        weight = F.coalesce(F.try_element_at(F.create_map(*given), F.col("source")), F.lit(least)) if given else F.lit(least)
    weighed = sizes.select("source", weight.alias("weight"))
    heaviest = weighed.agg(F.max("weight").alias("heaviest"))  # one row
    share = F.round(F.lit(float(HEAVIEST)) * F.col("weight") / F.col("heaviest")).cast("long")
    return weighed.join(F.broadcast(heaviest)).select("source", F.greatest(F.lit(1).cast("long"), share).alias("share"))


def pairings(shares: DataFrame) -> DataFrame:
    """``source, path``: the pairs that each source is in, from its own up to that of all sources.

    A pair gives the weight ``own`` of the member with the source, that of both (``whole``), and whether the
    member is the ``first``, which goes before the other when both are due at once.
    """
    leaves = ordering.number_within(shares.withColumn("level", F.length(F.bin("share"))), ["level"], ["source"], "rank")
    # Levels are lengths of bounded numbers, so there are at most 37.
    levels = leaves.groupBy("level").agg(F.sum("share").alias("own"), F.length(F.bin(F.max("rank"))).alias("height"), F.max("rank").alias("last"))
    up = Window.orderBy("level")
    levels = levels.withColumn("whole", F.sum("own").over(up.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    heavier = F.collect_list(F.struct((F.col("whole") - F.col("own")).alias("own"), "whole", F.lit(False).alias("first")))
    levels = levels.select("level", F.when(F.col("last") > 0, F.col("height")).otherwise(0).alias("height"), F.concat(
        F.array(F.struct("own", "whole", F.lit(True).alias("first"))), heavier.over(up.rowsBetween(1, Window.unboundedFollowing))).alias("above"))
    # Within a level, neighbours pair up, then the pairs, until one group is left.
    nodes = (leaves.join(F.broadcast(levels), "level").select("source", "level", "share", "rank", "above", F.explode(F.sequence(F.lit(0), "height")).alias("step"))
             .withColumn("node", F.expr("shiftright(rank, step)")).drop("rank"))
    sums = nodes.groupBy("level", "step", "node").agg(F.sum("share").alias("weight"))
    grown = nodes.join(sums, ["level", "step", "node"]).groupBy("source").agg(
        F.array_sort(F.collect_list(F.struct("step", "weight", (F.col("node") % 2 == 0).alias("first")))).alias("grown"), F.first("above").alias("above"))
    within = F.transform("grown", lambda x: F.struct(x["weight"].alias("own"), F.coalesce(F.get("grown", x["step"] + 1)["weight"], x["weight"]).alias("whole"), x["first"].alias("first")))
    return grown.select("source", F.filter(F.concat(within, "above"), lambda pair: pair["own"] < pair["whole"]).alias("path"))


def slot(turn: Column, path: Column) -> Column:
    """The slot among all sources of a source's ``turn`` (from 0): in each pair, the one due first goes first."""
    def among_both(turn: Column, pair: Column) -> Column:
        due = (turn + 0.5) * pair["whole"] / pair["own"]
        return F.when(pair["first"], F.ceil(due) - 1).otherwise(F.floor(due))

    return F.aggregate(path, turn.cast("long"), among_both)


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", weights: dict[str, float] | None = None,
        exponent: float = 0.7, block_rows: int = BLOCK_ROWS, keep: tuple[str, ...] = ()) -> DataFrame:
    """The place of every row in the mix: ``doc_id, source, block, slot, position`` (from 0, gapless), and the columns ``keep``.

    Within a source, rows come in a fixed pseudorandom order.  A null source counts as one named ''.  Rows with a
    null or repeated id each get a place of their own; an empty table gives no rows.  Blocks of one row cannot be
    halved: two sources then stay within one row of their weights, more sources within two.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"), *keep)
    numbered = ordering.number_within(rows.withColumn("draw", F.xxhash64("doc_id")), ["source"], ["draw", "doc_id"], "n")
    sizes = rows.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    # Written as a table, so that Spark knows its size and broadcasts it only if it is small.
    paths = tables.materialize(pairings(source_shares(sizes, weights, exponent)), f"{tables.new_run_location(docs.sparkSession, 'mix')}/paths.parquet")
    placed = numbered.join(paths, "source").select(
        "doc_id", "source", *keep, "n", F.floor(F.col("n") / block_rows).alias("block"),
        slot(F.floor(F.col("n") / max(1, block_rows // 2)), F.col("path")).alias("slot"))
    return ordering.number_within(placed, [], ["slot", "source", "n"], "position").drop("n")


def in_mixed_order(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """``docs`` with its rows in mixed order, from partition to partition and within each; columns unchanged.

    Every row stays, once.  Rows that share both id and source, null ones too, stand together at the first one's place.
    """
    # Wrapped, the columns cannot clash with those used here.
    rows = docs.select(F.struct("*").alias("record"), F.col(id_col).alias("doc_id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"))
    places = mix(docs, id_col, source_col, **options).groupBy(F.col("doc_id").alias("id"), F.col("source").alias("name")).agg(F.min("position").alias("position"))
    # Rows at the same place are told apart by their contents, so that many of them do not end in one task.
    placed = rows.join(places, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("source") == F.col("name"))).withColumn("contents", ordering.contents(docs))
    return placed.repartitionByRange("position", "contents").sortWithinPartitions("position", "contents").select("record.*")
