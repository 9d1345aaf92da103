"""Document fingerprints that tell how two versions differ.

A text is cut into short paragraphs, at line ends and sentence ends.  Its fingerprint is an invertible Bloom
lookup table of their hashes: each hash is added to three of the table's cells, which keep a count, a sum and a
checksum.  Subtracting two tables cancels what the texts share.  Cells left with one hash reveal it; taking
it out of its other cells reveals more, until the difference is known.  If the difference is too large for
the table, a table of four times the size is tried.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from craftmart.llm import arrays

CELLS = 24
CUTS = np.isin(np.arange(256), [10, 33, 46, 63, 124])  # line end ! . ? |


def paragraphs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct paragraph hashes of all texts: which text, and the hash, in order."""
    data, offsets = arrays.flat(texts)
    cuts = np.unique(np.concatenate([offsets, np.flatnonzero(CUTS[data]) + 1]))
    starts, ends = cuts[:-1], cuts[1:]
    owner, found = np.searchsorted(offsets, starts, "right") - 1, arrays.span_hashes(data, starts, ends)
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], found[new]


def _places(owner: np.ndarray, found: np.ndarray, cells: int) -> np.ndarray:
    """The three cells of each hash, one in each third of its text's table."""
    third = cells // 3
    return np.stack([owner * cells + i * third + (arrays.mix(found, 20 + i) % np.uint64(third)).astype(np.int64) for i in range(3)])


def tables_of(owner: np.ndarray, found: np.ndarray, n: int, cells: int = CELLS) -> np.ndarray:
    """The tables of ``n`` texts as rows ``count, sum, checksum`` (modulo 2^64) over all their cells."""
    out = np.zeros((3, n * cells), np.uint64)
    for place in _places(owner, found, cells):
        for row, value in zip(out, (np.ones(len(found), np.uint64), found, arrays.mix(found, 30))):
            np.add.at(row, place, value)
    return out


def peel(left: np.ndarray, n: int, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many hashes only the first and only the second version has, and whether all were recovered.

    ``left`` is the difference of the two versions' tables; it is used up.
    """
    only, minus = np.zeros((2, n), np.int64), np.uint64(2**64 - 1)
    look = np.flatnonzero(left.any(axis=0))
    while len(look):
        count, total, check = left[:, look]
        found = np.where(count == minus, -total, total)
        pure = ((count == 1) & (check == arrays.mix(found, 30))) | ((count == minus) & (-check == arrays.mix(found, 30)))
        owner, found, side = look[pure] // cells, found[pure], (count[pure] == minus).astype(np.int64)
        order = np.lexsort((found, owner))
        new = np.ones(len(order), bool)
        new[1:] = (found[order][1:] != found[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        owner, found, side = owner[order][new], found[order][new], side[order][new]
        if not len(found):
            break
        np.add.at(only, (side, owner), 1)
        sign = np.where(side == 0, minus, np.uint64(1))
        places = _places(owner, found, cells)
        for place in places:
            for row, value in zip(left, (np.ones(len(found), np.uint64), found, arrays.mix(found, 30))):
                np.add.at(row, place, value * sign)
        look = np.unique(places)
    return only[0], only[1], ~left.any(axis=0).reshape(n, cells).any(axis=1)


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Shared paragraphs as a part of all, for each of ``n`` pairs; 1 if both are empty."""
    out, open_, cells = np.ones(n), np.arange(n), CELLS
    size = np.bincount(a[0], minlength=n)
    while len(open_):
        number = np.full(n, -1)
        number[open_] = np.arange(len(open_))
        (x, xs), (y, ys) = (((number[o])[number[o] >= 0], f[number[o] >= 0]) for o, f in (a, b))
        left = tables_of(x, xs, len(open_), cells) - tables_of(y, ys, len(open_), cells)
        gone, come, done = peel(left, len(open_), cells)
        every = size[open_] + come
        out[open_[done]] = np.where(every > 0, (size[open_] - gone) / np.maximum(every, 1), 1.0)[done]
        open_, cells = open_[~done], cells * 4
    return out


def written(owner: np.ndarray, found: np.ndarray, n: int) -> list[str]:
    """Each text's table as a string; equal texts have equal strings."""
    count, total, check = tables_of(owner, found, n)
    rows = np.zeros((n, CELLS), np.dtype([("count", "<u4"), ("sum", "<u8"), ("check", "<u4")]))
    for name, values in (("count", count), ("sum", total), ("check", check & np.uint64(0xFFFFFFFF))):
        rows[name] = values.reshape(n, CELLS)
    return [base64.b64encode(row.tobytes()).decode() for row in rows]


def _compared(batches: Iterator[pa.RecordBatch], kept: list[str], text: str, others: dict[str, str]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.text_slices(batches, text):
        n, own = batch.num_rows, paragraphs(batch.column(text))
        columns = {name: batch.column(name) for name in kept} | {"fingerprint": pa.array(written(*own, n))}
        for name, other in others.items():
            theirs = paragraphs(batch.column(other).fill_null(""))
            columns |= {f"{name}_fingerprint": pa.array(written(*theirs, n)), f"near_{name}": pa.array(likeness(own, theirs, n))}
        yield pa.RecordBatch.from_pydict(columns)


def compare_versions(rows: DataFrame, text: str, others: dict[str, str], keep: list[str]) -> DataFrame:
    """Fingerprint each row's ``text`` and compare it with its other versions.

    ``others`` maps a name to the column that holds that version; it adds ``<name>_fingerprint`` and
    ``near_<name>`` (0 to 1).  ``keep`` names the columns to carry along.  Null texts count as empty.
    """
    schema = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep] + ["fingerprint string"]
    schema += [x for name in others for x in (f"`{name}_fingerprint` string", f"`near_{name}` double")]
    return rows.select(*keep, text, *others.values()).mapInArrow(lambda batches: _compared(batches, keep, text, others), ", ".join(schema))
