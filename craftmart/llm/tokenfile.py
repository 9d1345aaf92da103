"""Token ids of a corpus as binary files with near-minimal document boundaries.

A file holds the ids of consecutive documents in one array, and two Elias-Fano sequences: where each
document ends, and the document ids.  Elias-Fano keeps the low bits of each value as they are and the
high bits in unary, about 2 + log2(range / count) bits a value instead of 64, and still finds any
boundary directly (:meth:`EliasFano.select`).

Layout, little-endian: magic, then for each section its length as a 64-bit integer and its bytes:
ends, document ids, token ids (16-bit if all fit, else 32-bit; the header byte says which).
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from craftmart.llm import arrays
from craftmart.sources import tables

MAGIC = b"EFTOKEN1"
FILE_IDS = 1 << 24
CACHED_WORDS = 1_000_000
READ_ROWS = 4096
NULL_ID = -(1 << 63)  # stands for a null id in a file


class EliasFano:
    """A non-decreasing sequence of 64-bit unsigned integers.

    In memory, one running count for each 256 bits of the high part leads :meth:`select` to the right place.
    """

    BLOCK_BYTES = 32

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        self.blocks = np.pad(high, (0, -len(high) % self.BLOCK_BYTES)).reshape(-1, self.BLOCK_BYTES)
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.blocks).sum(axis=1, dtype=np.int64))])

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(0, int(int(values[-1]) // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        high = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        unary = np.zeros(int(high[-1]) + 1 if n else 0, np.uint8)
        unary[high] = 1
        return cls(n, low_bits, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"), np.packbits(unary, bitorder="little"))

    def select(self, index: np.ndarray) -> np.ndarray:
        """The values at ``index``, each found through the running counts of set bits."""
        index = np.asarray(index, np.int64)
        block = np.searchsorted(self.ones, index, "right") - 1
        inside = np.unpackbits(self.blocks[block], axis=1, bitorder="little").cumsum(axis=1, dtype=np.uint16)
        bit = (inside == (index - self.ones[block] + 1)[:, None]).argmax(axis=1)
        value = (block * 8 * self.BLOCK_BYTES + bit - index).astype(np.uint64) << np.uint64(self.low_bits)
        at = index[:, None] * self.low_bits + np.arange(self.low_bits)
        low = ((self.low[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(np.uint64) if self.low_bits else np.zeros((len(index), 0), np.uint64)
        return value + (low << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)

    def to_bytes(self) -> bytes:
        return np.array([self.n, self.low_bits, len(self.low)], "<u8").tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        n, low_bits, size = (int(x) for x in np.frombuffer(data, "<u8", 3))
        return cls(n, low_bits, np.frombuffer(data, np.uint8, size, 24), np.frombuffer(data, np.uint8, -1, 24 + size))


def pack(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One file's bytes.  ``doc_ids`` ascend; negative ones are kept by their distance from the first."""
    first = int(doc_ids[0]) if len(doc_ids) else 0
    wide = bool(len(ids)) and int(ids.max()) > 0xFFFF
    parts = [EliasFano.of(np.cumsum(lengths)).to_bytes(), np.array([first], "<i8").tobytes()
             + EliasFano.of((np.asarray(doc_ids, np.int64) - first).astype(np.uint64)).to_bytes(), ids.astype("<u4" if wide else "<u2").tobytes()]
    return MAGIC + bytes([4 if wide else 2]) + b"".join(len(p).to_bytes(8, "little") + p for p in parts)


def unpack(data: bytes) -> tuple[int, EliasFano, EliasFano, np.ndarray]:
    """The first document id, each one's distance from it, the documents' ends in the id array, and the id array."""
    if data[:8] != MAGIC:
        raise ValueError("not a token file")
    parts, at = [], 9
    for _ in range(3):
        size = int.from_bytes(data[at: at + 8], "little")
        parts.append(memoryview(data)[at + 8: at + 8 + size])
        at += 8 + size
    return int(np.frombuffer(parts[1], "<i8", 1)[0]), EliasFano.from_bytes(parts[1][8:]), EliasFano.from_bytes(parts[0]), np.frombuffer(parts[2], f"<u{data[8]}")


class Encoder:
    """The ids of a byte-level tokenizer, looked up word by word.

    Such a tokenizer never joins a space that a word follows with what comes before it, so a text can
    be cut there.  The tokenizer encodes each new word once; the table then gives the repeats.
    """

    CUT, WIDE_GAP = re.compile(r"(?= \S)"), re.compile(r" (?:\s|$)")
    JOINED = 100

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        self.line_end = self.encode(["\n"])[0]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids straight from the tokenizer, as little-endian unsigned 32-bit integers."""
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: set[str]) -> None:
        """Encode new words that follow a space, many at a time with line ends between them."""
        plain = [w for w in words if w.isprintable()]
        joined = [plain[i: i + self.JOINED] for i in range(0, len(plain), self.JOINED)]
        for part, ids in zip(joined, self.encode(["".join([f" {w}\n" for w in part]) for part in joined])):
            split = ids.split(self.line_end)
            if len(split) == len(part) + 1 and len(ids) == sum(map(len, split)) + 4 * len(part):
                self.known.update(zip(part, split))
        rest = [w for w in words if w not in self.known]
        self.known.update(zip(rest, self.encode([f" {w}" for w in rest])))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        cut = [t.split(" ") if not self.WIDE_GAP.search(t) else self.wide(t) for t in texts]
        starts = self.encode([words[0] for words in cut])
        seen = set().union(*[words[1:] for words in cut])
        self.learn(seen.difference(self.known))
        encoded = [start + b"".join(map(self.known.__getitem__, words[1:])) for start, words in zip(starts, cut)]
        if len(self.known) > CACHED_WORDS:  # most words are rare; the common ones are among those just seen
            self.known = {word: self.known[word] for word in seen}
        return encoded

    def wide(self, text: str) -> list[str]:
        """A text with wider gaps, cut only before a space that a word follows."""
        first, *rest = [w for w in self.CUT.split(text) if w] or [""]
        return [first, *[w[1:] for w in rest]] if first[:1] != " " or len(first) < 2 or first[1].isspace() else ["", first[1:], *[w[1:] for w in rest]]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def _store(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(location) if ":/" in location else (fs.LocalFileSystem(), location)


def _write_file(location: str, name: str, data: bytes) -> str:
    """Write under another name first, so that a lost or repeated task leaves no half file."""
    store, folder = _store(location)
    store.create_dir(folder, recursive=True)
    with store.open_output_stream(draft := f"{folder}/.{name}-{uuid.uuid4().hex}") as out:
        out.write(data)
    store.move(draft, f"{folder}/{name}")
    return f"{location}/{name}"


def _files(batches: Iterator[pa.RecordBatch], tokenizer: str, location: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part, number = TaskContext.get().partitionId(), 0
    docs, texts, size = [], [], 0

    def flush() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(texts), "<u4")
        path = _write_file(location, f"part-{part:06d}-{number:04d}.tokens", pack(np.array(docs), np.array([len(x) // 4 for x in texts]), ids))
        return pa.RecordBatch.from_pylist([{"path": path, "first_doc": docs[0], "n_docs": len(docs), "n_tokens": len(ids)}])

    end = np.array([end_id], "<u4").tobytes()
    for batch in arrays.text_slices(batches, "text"):
        encoded = encoder(tokenizer).encode_all(batch.column("text").to_pylist())
        docs += batch.column("doc_id").to_pylist()
        texts += [x + end for x in encoded]
        size += sum(map(len, encoded)) // 4
        if size >= FILE_IDS:
            yield flush()
            docs, texts, size, number = [], [], 0, number + 1
    if docs:
        yield flush()


def write_tokens(docs: DataFrame, tokenizer: str, location: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and write token files under ``location``, in ascending id order.

    Returns one row per file: ``path, first_doc, n_docs, n_tokens, start`` (ids in all files before it).
    ``tokenizer`` is a byte-level tokenizer file that every executor can read.  Each document's ids end
    with ``end_id``; a null text counts as empty.  Documents with a null id come first and read back with one;
    repeated ids are kept, side by side.  An empty table writes no file.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NULL_ID)).alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = tables.reliable_checkpoint(ordered.mapInArrow(
        lambda batches: _files(batches, tokenizer, location, end_id), "path string, first_doc long, n_docs long, n_tokens long"))
    before = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            store, name = _store(path)
            with store.open_input_stream(name) as file:
                first, distances, ends, ids = unpack(file.read())
            last = 0
            for i in range(0, ends.n, READ_ROWS):
                index = np.arange(i, min(i + READ_ROWS, ends.n))
                docs, stops = distances.select(index).astype(np.int64) + first, ends.select(index).astype(np.int64)
                starts, last = np.concatenate([[last], stops[:-1]]), int(stops[-1])
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts.tolist(), stops.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(docs, mask=docs == NULL_ID), pa.array(starts + start), pa.array(stops - starts), pa.array(sums, pa.int64())],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_documents(files: DataFrame) -> DataFrame:
    """Each document in the token files: ``doc_id, start, n_tokens, ids_crc32``, with its end id."""
    # With a stated number of partitions, the short list of paths is not merged into one task.
    return files.select("path", "start").repartition(max(1, files.count()), "path").mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
