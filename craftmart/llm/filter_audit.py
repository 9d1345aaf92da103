"""How a chain of document filters interacts: what each filter removes in every order of the chain.

A document that fails some of the filters is removed by the first of these in the chain.  Which one that
is depends on the order, so one document has an outcome for every order and step: 600 for five filters.
All of them are kept in one wide integer, with a field of 64 bits for each outcome.  A document's
integer depends only on which filters it fails, so there are few different ones, and adding up
integers adds up all outcomes at once.  No field can run over into the next below 2**64 documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from craftmart.sources import tables

FIELD = 64
HELD_PARTS = 1000
WHITE_SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text alone, by letter: true where the text fails.

    A: under 50 words.  B: under 65 % of the words differ.  C: over 5 % of the characters are capitals A to Z.
    D: a symbol that rarely occurs in prose.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": F.size(words) < 50, "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
            "C": capitals * 100 > F.length(text) * 5, "D": text.rlike("[#$%&*|]")}


def outcomes(filters: str) -> list[int]:
    """The wide integer of each combination of failed filters (bit i: the i-th letter fails).

    Field 0 counts the document itself; each further field is one step of one order, in the order of
    ``itertools.permutations``, and holds 1 where that step removes the document.
    """
    packed = []
    for mask in range(1 << len(filters)):
        total = 1
        for i, order in enumerate(permutations(range(len(filters)))):
            step = next((s for s, f in enumerate(order) if mask >> f & 1), None)
            if step is not None:
                total += 1 << FIELD * (1 + i * len(filters) + step)
        packed.append(total)
    return packed


def unpack(total: int, filters: str) -> np.ndarray:
    """Rows of ``COUNTS`` for every order and step, from the sum of a part's integers (all, good and toxic documents)."""
    orders = np.array(list(permutations(range(len(filters)))))
    lanes = np.frombuffer(total.to_bytes(3 * (1 + orders.size) * FIELD // 8, "little"), "<u8").astype(np.int64).reshape(3, -1)
    removed, good, toxic = lanes[:, 1:].reshape(3, *orders.shape)
    fails, alone, shapley = np.zeros((3, len(filters)), np.int64)
    fails[orders[:, 0]] = removed[:, 0]  # a filter at the head of the chain removes all that fail it,
    alone[orders[:, -1]] = removed[:, -1]  # and one at its end only those that pass all others
    np.add.at(shapley, orders, removed)
    kept = lanes[0, 0] - removed.cumsum(axis=1)
    return np.stack([kept, removed, fails[orders] - removed, alone[orders], good, toxic, shapley[orders]], axis=-1).reshape(orders.size, -1)


def _added(batches: Iterator[pa.RecordBatch], filters: str) -> Iterator[pa.RecordBatch]:
    """The sum of integers of each part in this task, as bytes."""
    packed, lane = outcomes(filters), FIELD * (1 + len(filters) * len(list(permutations(filters))))
    sums: dict[str, int] = {}

    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array(
            [x.to_bytes(3 * lane // 8, "little") for x in sums.values()], pa.binary())], names=["part", "total"])

    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by(["part", "mask", "good", "toxic"]).aggregate([([], "count_all")])
        for row in counts.to_pylist():
            one = packed[row["mask"]]
            wide = one + (one << lane if row["good"] else 0) + (one << 2 * lane if row["toxic"] else 0)
            sums[row["part"]] = sums.get(row["part"], 0) + wide * row["count_all"]
        if len(sums) > HELD_PARTS:
            yield flush()
            sums.clear()
    yield flush()


def _unpacked(batches: Iterator[pa.RecordBatch], filters: str) -> Iterator[pa.RecordBatch]:
    """Each part's counts; its integers come one after another, so that only one sum is held."""
    names = ["".join(order) for order in permutations(filters)]
    rows = (row for batch in batches for row in zip(batch.column("part").to_pylist(), batch.column("total").to_pylist()))
    for part, same in groupby(rows, key=lambda row: row[0]):
        counts = unpack(sum(int.from_bytes(total, "little") for _, total in same), filters)
        steps = np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(names))
        yield pa.RecordBatch.from_arrays([pa.array([part] * len(steps)), pa.array(np.repeat(names, len(filters)).tolist()), pa.array(steps),
                                          *map(pa.array, counts.T.copy())], names=["part", "filter_order", "step", *COUNTS])


def count_outcomes(failed: DataFrame, filters: str) -> DataFrame:
    """``part, filter_order, step`` and ``COUNTS`` from rows of ``part, mask, good, toxic``.

    ``mask`` has bit i set where the document fails the i-th of ``filters``.
    """
    sums = failed.select("part", "mask", "good", "toxic").mapInArrow(lambda batches: _added(batches, filters), "part string, total binary")
    schema = ", ".join(["part string, filter_order string, step int", *[f"{c} long" for c in COUNTS]])
    return sums.repartition("part").sortWithinPartitions("part").mapInArrow(lambda batches: _unpacked(batches, filters), schema)


def audit(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What the five filters A to E do in every order, for each value of ``part_col`` (null: empty).

    E removes a text that a row with a smaller id also has, over the whole table.  Rows with one id and
    one text do not remove each other, and a row without id counts as a later copy.  ``labels`` says which
    documents are good (``quality`` 1) and toxic (``toxic`` 1); several rows for an id count as one.  An
    empty table gives no rows.
    """
    text = F.col(text_col)
    alone = text_failures(text)
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(alone.values())), F.lit(0))
    rows = tables.reliable_checkpoint(docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), mask.alias("mask"),
        F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)).alias("digest")))
    # A frequent text is one row here, and its many rows are told apart by their own ids, so no key is hot.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    failed = rows.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left").select(
        "part", (F.col("mask") + F.when(F.col("first").isNull(), 1 << len(alone)).otherwise(0)).alias("mask"),
        (F.coalesce("good", F.lit(0)) == 1).alias("good"), (F.coalesce("toxic", F.lit(0)) == 1).alias("toxic"))
    return count_outcomes(failed, "".join(alone) + "E")
