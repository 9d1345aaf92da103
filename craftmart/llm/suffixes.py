"""Removing long byte strings that occur more than once, by a suffix array built column by column.

A string of ``LENGTH`` bytes counts as repeated when it starts at two places of the corpus.

1. Every such string is filed under one of its own ``GRAM``-byte grams, its *anchor*, chosen by the gram's
   hash alone; equal strings therefore meet under the same anchor.  Neighbouring strings mostly share their anchor,
   so a text becomes a few hundred-byte runs.  Grams that are frequent in the corpus are chosen last.  A
   string around an edit then lies under a rare gram, and what remains under a frequent one is
   the unedited text, equal everywhere: even a family with a third of all documents gives few different runs.
2. Equal runs are counted by digest.  All strings in a run that occurs twice are repeated, and those
   of a run alone under its anchor are not.  Only the rest needs a comparison of text.
3. The rest is sorted as a suffix array (:func:`repeated_starts`), in tasks that hold whole anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from craftmart.llm import arrays
from craftmart.sources import tables

LENGTH = 400
GRAM = 32
RUN = 400  # most strings in one run
FREQUENT = 4096
SEGMENT = 1 << 17
SYMBOL = 50  # bytes in one letter of the suffix array: it divides LENGTH
SORTED_BYTES = 1 << 20
TOP = np.uint64(62)


def span_reduce(x: np.ndarray, width: int, least: bool) -> np.ndarray:
    """Minimum (or maximum) of each ``width`` neighbours, by doubling."""
    pick, size = np.minimum if least else np.maximum, 1
    while size * 2 <= width:
        x, size = pick(x[:-size], x[size:]), size * 2
    return pick(x[: len(x) - (width - size)], x[width - size:]) if size < width else x


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each place on, by doubling."""
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    total, factor, size = arrays.BYTE_VALUES[data], 0x9E3779B97F4A7C15, 1
    while size < GRAM:
        total = total[:-size] * np.uint64(factor) + total[size:]
        factor, size = factor * factor % (1 << 64), size * 2
    return arrays.mix(total)


def rank_grams(grams: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Hashes in the order in which they may become anchors: sampled rare ones, sampled frequent ones, others."""
    sampled = (grams & np.uint64(3)) == 0
    known = np.zeros(1 << 16, bool)
    known[frequent >> np.uint64(48)] = True
    maybe = np.flatnonzero(sampled & known[grams >> np.uint64(48)])
    rank = np.where(sampled, np.uint64(0), np.uint64(2))
    rank[maybe[np.isin(grams[maybe], frequent)]] = 1
    return (grams >> np.uint64(2)) | (rank << TOP)


def runs(data: np.ndarray, ends: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: first start, number of starts, anchor, and whether the anchor recurs nearby.

    ``ends`` has, for each place in ``data``, where its text ends.
    """
    places = len(data) - LENGTH + 1
    if places <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, bool))
    grams = rank_grams(gram_hashes(data), frequent)
    anchor = span_reduce(grams, LENGTH - GRAM + 1, True)
    whole = np.arange(places) + LENGTH <= ends[:places]
    change = np.ones(places, bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | ~whole[:-1]
    begin = np.flatnonzero(change & whole)
    stop = np.flatnonzero(np.concatenate([(change | ~whole)[1:], [True]]) & whole) + 1
    parts = -(-(stop - begin) // RUN)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(begin, parts) + number * RUN
    count = np.minimum(np.repeat(stop, parts) - start, RUN)
    # A gram is an anchor if it is the least of some string around it.  Two equal ones less than a string
    # apart can mean that the text repeats itself inside a run.
    inside = np.concatenate([np.zeros(LENGTH - GRAM, np.uint64), np.where(whole, anchor, 0), np.zeros(LENGTH - GRAM, np.uint64)])
    chosen = np.flatnonzero(grams == span_reduce(inside, LENGTH - GRAM + 1, False))
    chosen = chosen[np.argsort(grams[chosen], kind="stable")]
    again = (grams[chosen[1:]] == grams[chosen[:-1]]) & (np.diff(chosen) < LENGTH)
    return start, count, anchor[start], np.isin(anchor[start], grams[chosen[1:]][again])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, int, int]]:
    """Text in pieces of ``SEGMENT`` starts, each with the bytes that its last strings reach into."""
    for batch in arrays.text_slices(batches, "text"):
        data, offsets = arrays.flat(batch.column("text"))
        for low in range(0, max(0, len(data) - LENGTH + 1), SEGMENT):
            yield batch, data, offsets, low, min(len(data), low + SEGMENT + LENGTH - 1)


def _frequent_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """At most ``FREQUENT`` sampled grams with counts, among them each in over one of ``FREQUENT`` places."""
    kept, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for _, data, _, low, high in _segments(batches):
        grams = gram_hashes(data[low:high])
        new, n = np.unique(grams[(grams & np.uint64(3)) == 0], return_counts=True)
        both, at = np.unique(np.concatenate([kept, new]), return_inverse=True)
        total = np.bincount(at, np.concatenate([counts, n]), len(both)).astype(np.int64)
        cut = np.partition(total, -FREQUENT - 1)[-FREQUENT - 1] if len(total) > FREQUENT else 0
        kept, counts = both[total > cut], total[total > cut] - cut
    yield pa.RecordBatch.from_arrays([pa.array(kept.view(np.int64)), pa.array(counts)], names=["gram", "n"])


def frequent_grams(texts: DataFrame) -> np.ndarray:
    """The corpus's most frequent sampled grams: at most ``FREQUENT``, whatever its size."""
    found = texts.mapInArrow(_frequent_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    top = found.where("n > 1").orderBy(F.desc("n"), "gram").limit(FREQUENT).select("gram").collect()
    return np.sort(np.array([row["gram"] for row in top], np.int64).view(np.uint64))


def _text_runs(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets, low, high in _segments(batches):
        ends = np.repeat(offsets[1:], np.diff(offsets))[low:high] - low
        start, count, anchor, loops = runs(data[low:high], ends, frequent)
        view = memoryview(data)
        digest = [xxhash.xxh3_128_digest(view[a:b]) for a, b in zip((start + low).tolist(), (start + low + count + LENGTH - 1).tolist())]
        doc = np.searchsorted(offsets, start + low, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(doc)), batch.column("row").take(pa.array(doc)), pa.array(start + low - offsets[doc]), pa.array(count, pa.int32()),
             pa.array(anchor.view(np.int64)), pa.array(digest, pa.binary()), pa.array(loops)],
            names=["doc_id", "row", "start", "n", "anchor", "digest", "loops"])


def repeated_starts(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, which of its places start a string of ``LENGTH`` bytes that also starts at another place of ``texts``.

    All suffixes are sorted column by column.  A letter is ``SYMBOL`` bytes, so each text is read in ``SYMBOL``
    phases.  Every round puts one more letter before each phase's last suffix.  The new suffix's place among
    the sorted ones follows from that letter, the Burrows-Wheeler symbol of the old suffix, and from the
    old suffix's place.  The common prefixes with both neighbours are updated at once.
    """
    width = SYMBOL
    # A byte after each text keeps its last, incomplete letters apart from the next text.
    data = np.frombuffer(b"".join([t + b"\0" for t in texts]), np.uint8)
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.repeat(np.cumsum(sizes) - 1, sizes)
    left = (ends - np.arange(len(data))) // width  # whole letters from each place on
    letter = -1 - np.arange(len(data))
    full = np.flatnonzero(left)
    letter[full] = np.unique(arrays.span_hashes(data, full, full + width), return_inverse=True)[1] + 1
    by_round = np.argsort(left, kind="stable")
    bounds = np.searchsorted(left[by_round], np.arange(left.max() + 2))
    depth = LENGTH // width

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Letters that two suffixes share from the start, up to ``depth``."""
        shared, on = np.zeros(len(a), np.int8), np.arange(len(a))
        for step in range(0, depth * width, width):
            on = on[letter[a[on] + step] == letter[b[on] + step]]
            shared[on] += 1
        return shared

    suffix = by_round[: bounds[1]]  # in sorted order; at first those without a whole letter
    key = np.arange(len(suffix))  # first letter, then the place of the suffix after it
    shared = np.zeros(len(suffix), np.int8)  # letters in common with the suffix before
    place = np.zeros(len(data), np.int64)
    place[suffix] = key
    for j in range(1, len(bounds) - 1):
        new = by_round[bounds[j]: bounds[j + 1]]
        new_key = (letter[new] << 32) | place[new + width]
        order = np.argsort(new_key)
        new, new_key = new[order], new_key[order]
        before = np.searchsorted(key, new_key)
        moved = np.cumsum(np.bincount(before, minlength=len(key) + 1))[:-1]
        both = np.insert(key, before, new_key)
        rest = both & 0xFFFFFFFF
        key = both + np.where(both >> 32, moved[rest], 0)
        suffix, shared = np.insert(suffix, before, new), np.insert(shared, before, 0)
        at = before + np.arange(len(new))
        place[new] = at
        shared[at] = common(suffix[at - 1], new)
        after = at[at + 1 < len(suffix)] + 1
        shared[after] = common(suffix[after - 1], suffix[after])
    again = np.zeros(len(data), bool)
    same = np.flatnonzero(shared == depth)
    again[suffix[same]] = again[suffix[same - 1]] = True
    stops = np.cumsum(sizes)
    return [again[stop - size: stop - LENGTH] for stop, size in zip(stops.tolist(), sizes.tolist())]


def stretches(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _compared(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Starts that are not repeated, of the runs that occur once; a suffix array takes whole anchors."""
    def sort(held: list[dict]) -> pa.RecordBatch:
        rows = []
        for piece, again in zip(held, repeated_starts([p["piece"] for p in held])):
            if piece["single"]:
                rows += [{"doc_id": piece["doc_id"], "row": piece["row"], "start": piece["start"] + a, "stop": piece["start"] + b}
                         for a, b in zip(*(x.tolist() for x in stretches(~again)))]
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    held, size = [], 0
    for _, group in groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["anchor"]):
        if size > SORTED_BYTES:
            yield sort(held)
            held, size = [], 0
        group = list(group)
        held += group
        size += sum(len(p["piece"]) for p in group)
    if held:
        yield sort(held)


def _pieces(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in arrays.text_slices(batches, "text"):
        rows = []
        for row in batch.to_pylist():
            text = row["text"].encode()
            rows += [{"doc_id": row["doc_id"], "row": row["row"], "start": p["start"], "anchor": p["anchor"], "single": p["single"],
                      "piece": text[p["start"]: p["start"] + p["n"] + LENGTH - 1]} for p in row["wanted"]]
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _cut(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in arrays.text_slices(batches, "text"):
        rows = []
        for row in batch.to_pylist():
            text = np.frombuffer(row["text"].encode(), np.uint8)
            steps = np.zeros(len(text) + 1, np.int64)
            if len(text) >= LENGTH:
                again = np.ones(len(text) - LENGTH + 1, bool)
                for place in row["single"] or []:
                    again[place["start"]: place["stop"]] = False
                first, last = stretches(again)
                np.add.at(steps, first, 1)
                np.add.at(steps, last + LENGTH - 1, -1)
            covered = steps[:-1].cumsum() > 0
            spans = [{"start": a, "stop": b} for a, b in zip(*(x.tolist() for x in stretches(covered)))]
            rows.append({"doc_id": row["doc_id"], "n_bytes": len(text), "kept": text[~covered].tobytes(), "spans": spans})
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without its repeated bytes: ``doc_id, n_bytes, kept, spans``.

    ``kept`` has the remaining UTF-8 bytes, which may start or end inside a character; ``spans`` has the removed
    ones as ``(start, stop)``.  A byte goes if any string of ``LENGTH`` bytes around it also starts elsewhere,
    in the same text or another.  A null text counts as empty.  Repeated rows and null ids stay: every row is a
    text of its own, and rows with one id and one text remove each other's bytes like other copies.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("row"))
    id_field = docs.schema["doc_id"]
    id_type, id_arrow = id_field.dataType.simpleString(), to_arrow_type(id_field.dataType)
    own = (F.col("row") == F.col("r")) & F.col("doc_id").eqNullSafe(F.col("d"))
    long_enough = docs.where(F.octet_length("text") >= LENGTH)
    frequent = frequent_grams(long_enough.select("text"))

    found = long_enough.mapInArrow(lambda batches: _text_runs(batches, frequent),
                                   f"doc_id {id_type}, row long, start long, n int, anchor long, digest binary, loops boolean")
    counted = found.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "row", "start", "n")).alias("at"), F.max("loops").alias("loops"))
    variants = counted.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants"))
    single = F.col("copies") == 1
    known = tables.reliable_checkpoint(counted.join(variants, "anchor").select("at.*", "anchor", single.alias("single"), (
        (F.col("variants") > 1) | (F.col("loops") & single)).alias("open")).where(F.col("single") | F.col("open")))

    by_text = [F.col("doc_id").alias("d"), F.col("row").alias("r")]
    wanted = known.where("open").groupBy(*by_text).agg(F.collect_list(F.struct("start", "n", "anchor", "single")).alias("wanted"))
    piece = pa.schema([("doc_id", id_arrow), ("row", pa.int64()), ("start", pa.int64()), ("anchor", pa.int64()), ("single", pa.bool_()), ("piece", pa.binary())])
    pieces = docs.join(wanted, own).select("doc_id", "row", "text", "wanted").mapInArrow(
        lambda batches: _pieces(batches, piece), f"doc_id {id_type}, row long, start long, anchor long, single boolean, piece binary")
    place = pa.schema([("doc_id", id_arrow), ("row", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])
    compared = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        lambda batches: _compared(batches, place), f"doc_id {id_type}, row long, start long, stop long")

    alone = known.where(~F.col("open")).select("doc_id", "row", "start", (F.col("start") + F.col("n")).alias("stop"))
    single = alone.unionByName(compared).groupBy(*by_text).agg(F.collect_list(F.struct("start", "stop")).alias("single"))
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    result = pa.schema([("doc_id", id_arrow), ("n_bytes", pa.int64()), ("kept", pa.binary()), ("spans", pa.list_(span))])
    return docs.join(single, own, "left").select("doc_id", "text", "single").mapInArrow(
        lambda batches: _cut(batches, result), f"doc_id {id_type}, n_bytes long, kept binary, spans array<struct<start: long, stop: long>>")
