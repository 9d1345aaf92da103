"""Exact duplicates, with the most frequent texts split off before the shuffle.

Misra-Gries counters over the digests of each partition, merged across partitions, name every
digest that may hold more than 1/(k+1) of the rows.  Their exact sizes are then counted (with map-side
combining); those verified winners, at most k of them, are broadcast, and their rows get their group
without moving.  The remaining digests are rare, so an ordinary shuffle by digest stays even.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from craftmart.llm import ordering
from craftmart.sources import tables

COUNTERS = 1000


def normalised(text: Column) -> Column:
    """Text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text, as lowercase hex."""
    return F.sha2(normalised(text).cast("binary"), 256)


def misra_gries(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """At most ``k`` (digest, count) rows; any digest in over 1/(k+1) of the rows is among them."""
    kept: dict[str, int] = {}
    for batch in batches:
        for x in pc.value_counts(batch.column(0)).to_pylist():
            kept[x["values"]] = kept.get(x["values"], 0) + x["counts"]
        if len(kept) > k:
            cut = int(np.partition(np.fromiter(kept.values(), np.int64), -k - 1)[-k - 1])
            kept = {digest: n - cut for digest, n in kept.items() if n > cut}
    yield pa.RecordBatch.from_arrays([pa.array(list(kept), pa.string()), pa.array(list(kept.values()), pa.int64())],
                                     names=["digest", "n"])


def frequent_digests(rows: DataFrame, k: int = COUNTERS) -> DataFrame:
    """At most ``k`` digests of ``rows`` (column ``digest``), among them all in over 1/(k+1) of the rows."""
    counters = rows.select("digest").mapInArrow(lambda batches: misra_gries(batches, k), "digest string, n long")
    top = counters.groupBy("digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "digest").limit(k + 1)
    # Taking away the (k+1)th count merges the partitions' counters into one set of k.
    lowest = Window.orderBy(F.desc("n"), "digest").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cut = F.when(F.count(F.lit(1)).over(lowest) > k, F.min("n").over(lowest)).otherwise(F.lit(0))
    return top.withColumn("cut", cut).where(F.col("n") > F.col("cut")).select("digest")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = COUNTERS) -> DataFrame:
    """Every row's group of equal texts: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they match after white space is normalised; null counts as empty.  The
    smallest id of a group stays; a null id comes after all others.  If the staying id is null or repeated, every
    row of the group with it is marked ``kept``.  Other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    rows = tables.reliable_checkpoint(docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest")))
    group = [F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    winners = tables.reliable_checkpoint(
        rows.join(F.broadcast(frequent_digests(rows, k)), "digest", "left_semi").groupBy("digest").agg(*group))
    split = rows.join(F.broadcast(winners), "digest", "left")  # at most k rows
    heavy = split.where(F.col("group_size").isNotNull())
    same = Window.partitionBy("digest")
    rare = split.where(F.col("group_size").isNull()).select("doc_id", "digest").select(
        "digest", "doc_id", F.min("doc_id").over(same).alias("keep_id"), F.count(F.lit(1)).over(same).alias("group_size"))
    return heavy.select(*rare.columns).unionByName(rare).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts, columns unchanged.

    The smallest id stays, a null id only where the group has no other.  Of several rows with that id, a hash of
    their contents decides.
    """
    def key(digest: Column, doc_id: Column) -> Column:
        return F.concat_ws(" ", digest, doc_id.cast("string")).alias("key")  # a null id adds nothing

    kept = duplicate_groups(docs, id_col, text_col).where("kept").select(key(F.col("text_sha256"), F.col("doc_id")))
    # Wrapped, the columns cannot clash with those used here.
    rows = docs.select(key(text_digest(F.col(text_col)), F.col(id_col)), F.struct("*").alias("record")).join(kept, "key", "left_semi")
    return rows.groupBy("key").agg(F.min_by("record", ordering.contents(docs)).alias("record")).select("record.*")
