"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

Each text is a multiset of five-word shingles.  BagMinHash signs it so that two signatures agree at a
place with exactly the probability of the multisets' similarity: every shingle draws random points in
time from Poisson processes, one for each dyadic strip of weight; a point at height h counts for a text that
has the shingle more than h times; and each place of the signature keeps its first point.  Points come
in order of time and stop as soon as no later one can be first, so frequent shingles cost little more.

Bands of the signature bring likely pairs together, and the exact multiset overlap decides each pair.
Texts with equal multisets share one signature row.  All others that share a band are compared, each with each: a
matrix product counts what a block of texts has in common, so that large groups can be compared in full.  What leaves
a block is one row per linked text, not one per link.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from craftmart.llm import arrays
from craftmart.llm.components import components
from craftmart.sources import tables

PLACES, BAND = 64, 4
SIMILAR = 0.8
BLOCK_ROWS, BLOCK_CHARS = 1024, 1 << 22
CELLS = 1 << 23


def bag_min_hash(items: np.ndarray, counts: np.ndarray, places: int = PLACES) -> np.ndarray:
    """The signature of a non-empty multiset: for each place, the hash of the point that comes first there."""
    strips = [np.where(counts > low, width, 0) for low, width in _strips(int(counts.max()))]
    owner = np.concatenate([np.flatnonzero(s) for s in strips])
    level = np.repeat(np.arange(len(strips)), [np.count_nonzero(s) for s in strips])
    width = np.maximum(1 << np.maximum(level - 1, 0), 1).astype(np.float64)
    low = np.where(level == 0, 0, width)
    keys, most = arrays.mix(items[owner] + level.astype(np.uint64), 1), counts[owner]
    until = places * (log(places) + 5) / float(counts.sum())
    while True:
        time, place, name = _points(keys, width, low, most, until, places)
        order = np.argsort(-time, kind="stable")
        first = np.full(places, np.inf)
        first[place[order]] = time[order]
        if np.isfinite(first).all():
            out = np.zeros(places, np.uint64)
            out[place[order]] = name[order]
            return out
        until *= 2


def _strips(most: int) -> list[tuple[int, int]]:
    """Lower ends and widths of the strips [0,1), [1,2), [2,4), [4,8) ... that weights up to ``most`` reach."""
    return [(0, 1)] + [(1 << k, 1 << k) for k in range((most - 1).bit_length())]


def _points(keys, width, low, most, until: float, places: int):
    """Each strip's points up to time ``until``: when, at which place, and the point's own hash."""
    found, now, number, many = [], np.zeros(len(keys)), 0, 2
    while len(keys):
        names = arrays.mix(keys[:, None] + np.arange(number, number + many, dtype=np.uint64), 2)
        steps = -np.log(arrays.uniform(names)) / width[:, None]
        steps[:, 0] += now
        times = np.cumsum(steps, axis=1)
        other = arrays.mix(names, 3)
        height = low[:, None] + np.floor(((other >> np.uint64(32)) / 2.0**32) * width[:, None])
        on = (times <= until) & (height < most[:, None])
        found.append((times[on], (other[on] & np.uint64(0xFFFFFFFF)).astype(np.int64) % places, names[on]))
        more = times[:, -1] <= until
        keys, width, low, most, now = keys[more], width[more], low[more], most[more], times[more, -1]
        number, many = number + many, min(many * 2, 512)
    return tuple(np.concatenate(x) for x in zip(*found))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.text_slices(batches, "text"):
        digests, bands = [], []
        for found in arrays.shingle_lists(batch.column("text")):
            items, counts = np.unique(found, return_counts=True)
            named = arrays.mix(items + arrays.mix(counts.astype(np.uint64), 4), 5)
            digests.append(np.array([named.sum(), arrays.mix(named, 6).sum()], np.uint64).tobytes())
            if len(items):
                rows = bag_min_hash(items, counts).reshape(-1, BAND)
                key = np.arange(len(rows), dtype=np.uint64)
                for i in range(BAND):
                    key = arrays.mix(key + rows[:, i], 8)
                bands.append(key.view(np.int64))
            else:
                bands.append(np.zeros(0, np.int64))
        ends = np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.binary()),
                                          pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands))),
                                          pc.binary_length(batch.column("text")).cast(pa.int64())],
                                         names=["doc_id", "digest", "bands", "size"])


def in_common(bags: list[np.ndarray]) -> np.ndarray:
    """How many items each two of the multisets have in common, repeats counted."""
    items, owner = np.concatenate(bags), np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    order = np.lexsort((owner, items))
    items, owner = items[order], owner[order]
    # The second, third ... time that a text has an item counts as an item of its own.
    begins = np.concatenate([[True], (items[1:] != items[:-1]) | (owner[1:] != owner[:-1])])[: len(items)]
    at = np.arange(len(items))
    times = at - np.maximum.accumulate(np.where(begins, at, 0))
    column, held = np.unique(arrays.mix(items + arrays.mix(times.astype(np.uint64), 9), 10), return_inverse=True, return_counts=True)[1:]
    shared = held[column] > 1
    owner, column = owner[shared], (np.cumsum(held > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total, step = np.zeros((len(bags), len(bags)), np.float32), max(1, CELLS // len(bags))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        start, stop = np.searchsorted(column, [first, first + step])
        has = np.zeros((len(bags), min(step, int(column[-1]) + 1 - first)), np.float32)
        has[owner[start:stop], column[start:stop] - first] = 1
        total += has @ has.T
    return total.astype(np.int64)


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that a chain of links reaches."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        front = np.array([i]) if root[i] < 0 else np.zeros(0, np.int64)
        while len(front):
            root[front] = i
            front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
    return root


def _links(rows: list[dict], least: float) -> list[tuple[int, int, int]]:
    """``doc_id, root, n_links`` of the texts linked within one block, or between two blocks, of a band's group."""
    block, bands = np.array([r["block"] for r in rows]), np.array([r["bands"] for r in rows])
    # Texts that share an earlier band are compared there.
    new = ~np.eye(len(rows), dtype=bool)
    for i in range(rows[0]["place"]):
        new &= bands[:, i, None] != bands[:, i]
    if rows[0]["low"] != rows[0]["high"]:
        new &= block[:, None] != block
    if not new.any():
        return []
    bags = list(arrays.shingle_lists(pa.array([r["text"] for r in rows])))
    sizes, both = np.array([len(b) for b in bags]), in_common(bags)
    linked = new & (both / (sizes[:, None] + sizes - both) >= least)
    root, degree = _roots(linked), linked.sum(axis=1)
    return [(rows[i]["doc_id"], rows[root[i]]["doc_id"], int(degree[i])) for i in np.flatnonzero(degree)]


def _compared(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """The links of each run of rows with the same ``band, low, high``."""
    def table(found):
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 3)], names=["doc_id", "root", "n_links"])

    rows, key = [], None
    for batch in arrays.text_slices(batches, "text"):
        found = []
        for row in batch.to_pylist():
            if (row["band"], row["low"], row["high"]) != key:
                found += _links(rows, least) if rows else []
                rows, key = [], (row["band"], row["low"], row["high"])
            rows.append(row)
        yield table(found)
    yield table(_links(rows, least) if rows else [])


def _meetings(signed: DataFrame) -> DataFrame:
    """``doc_id, band, place, block, low, high``: where each text meets the others of its bands.

    A large group is cut into blocks, and any two blocks meet once.  Groups of one are left out, and so is a
    group with the same texts as one of an earlier band.
    """
    rows = signed.select("doc_id", "size", F.posexplode("bands").alias("place", "band"))
    groups = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"), F.bit_xor(F.xxhash64("doc_id")).alias("texts"),
                                      F.min("place").alias("place"), F.sum("size").alias("chars")).where("n > 1")
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("chars") / BLOCK_CHARS))
    groups = groups.groupBy("n", "first", "texts").agg(F.min(F.struct("place", "band", blocks.alias("blocks"))).alias("g")).select("g.band", "g.blocks")
    met = rows.join(groups, "band").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    met = met.select("doc_id", "band", "place", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    return met.select("doc_id", "band", "place", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = SIMILAR) -> DataFrame:
    """``doc_id, class_id, n_links`` for every row: near copies share the class of their smallest id.

    Two texts are linked when the weighted Jaccard similarity of their five-word shingles is ``least`` or
    more; a class is a chain of links.  ``n_links`` counts the different texts that a text is linked to.  A text
    of under five words is one shingle.  Null and empty texts equal each other.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = tables.reliable_checkpoint(texts.mapInArrow(_signed, "doc_id long, digest binary, bands array<long>, size long"))
    firsts = signed.groupBy("digest").agg(F.min("doc_id").alias("first"))
    members = tables.reliable_checkpoint(signed.select("doc_id", "digest").join(firsts, "digest").select("doc_id", "first"))
    firsts = signed.join(members.where("doc_id = first").select("doc_id"), "doc_id", "left_semi")
    # Written as a table, so that its size is known.
    met = tables.materialize(_meetings(firsts), f"{tables.new_run_location(docs.sparkSession, 'near')}/meetings")
    key = ["band", "low", "high"]
    rows = met.join(firsts.select("doc_id", "bands"), "doc_id").join(texts, "doc_id").repartition(*key).sortWithinPartitions(*key)
    links = tables.reliable_checkpoint(rows.mapInArrow(lambda batches: _compared(batches, least), "doc_id long, root long, n_links long"))
    groups = components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    degree = links.groupBy(F.col("doc_id").alias("id")).agg(F.sum("n_links").alias("n_links"))
    known = groups.join(degree, "id", "left").withColumnRenamed("id", "first")
    return members.join(known, "first", "left").select(
        "doc_id", F.coalesce("group", "first").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = SIMILAR) -> DataFrame:
    """``docs`` with exactly one row of each class of near copies, columns unchanged.

    The smallest id stays, a null id only where the class has no other, and of several rows with that id any one.
    """
    # Ids may be null or repeated, so rows are told apart by a number that is written with them.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.struct("*").alias("record"))
    rows = tables.materialize(numbered, f"{tables.new_run_location(docs.sparkSession, 'near')}/rows.parquet")
    classes = near_duplicates(rows.select("row", F.col("record")[text_col].alias("text")), "row", "text", least).select(F.col("doc_id").alias("row"), "class_id").join(rows.select("row", "id"), "row")
    kept = classes.groupBy("class_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("row")).select("row")
    return rows.join(kept, "row", "left_semi").select("record.*")
