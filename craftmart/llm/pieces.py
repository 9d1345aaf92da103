"""SentencePiece encoding with seeded merge-dropout, and its lossless decoding.

A merge-type model joins neighbouring symbols, best-scored pair first, from an agenda of candidates.
Merge-dropout skips some candidates, so that a training run sees varied segmentations of the same words.
Here a keyed hash of (seed, document, place, merged piece) decides which, so the same seed gives the same
pieces on any cluster and after any restart, and another seed gives others.  Without dropout the
pieces are those of the library.

No piece continues past a space, so the words of many texts are merged side by side in arrays; very
long words go through the agenda one by one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from craftmart.llm import arrays

NONE = np.int64(1 << 30)
LONG_WORD = 64
SLICE_BYTES = 1 << 18


class Pieces:
    """A merge-type SentencePiece model with byte fallback and no text normalisation."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        ids = {names[i]: i for i in plain}
        self.of_byte = np.zeros(256, np.int32)
        self.bytes_of = np.full(size, b"", object)
        for i in range(size):
            if model.is_byte(i):
                self.of_byte[int(names[i][3:5], 16)] = i
                self.bytes_of[i] = bytes([int(names[i][3:5], 16)])
        self.of_char = np.full(0x110000, -1, np.int32)
        for i in plain:
            self.bytes_of[i] = names[i].replace("▁", " ").encode()
            if len(names[i]) == 1:
                self.of_char[ord(names[i])] = i
        # A space is the piece for it; the mark that stands for spaces inside the model is spelled in bytes.
        self.of_char[0x20], self.of_char[0x2581] = self.of_char[0x2581], -1
        order = np.unique([-model.get_score(i) for i in range(size)], return_inverse=True)[1]
        self.rank = np.append(order, NONE).astype(np.int64)
        pairs = {(ids[n[:k]] * size + ids[n[k:]]): ids[n] for n in ids for k in range(1, len(n)) if n[:k] in ids and n[k:] in ids}
        self.size, self.mask = size, (1 << 20) - 1
        self.keys, self.merged = np.full(self.mask + 1, -1, np.int64), np.full(self.mask + 1, -1, np.int32)
        for key, piece in pairs.items():
            slot = key * 0x9E3779B1 >> 12 & self.mask
            while self.keys[slot] >= 0:
                slot = slot + 1 & self.mask
            self.keys[slot], self.merged[slot] = key, piece

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of pieces makes, or -1."""
        key = np.where((left < 0) | (right < 0), np.int64(-2), left.astype(np.int64) * self.size + right)
        slot = key * 0x9E3779B1 >> 12 & self.mask
        found = self.keys[slot]
        out = np.where(found == key, self.merged[slot], np.int32(-1))
        open_ = np.flatnonzero((found != key) & (found >= 0) & (key >= 0))
        while len(open_):
            slot[open_] = slot[open_] + 1 & self.mask
            found = self.keys[slot[open_]]
            hit = found == key[open_]
            out[open_[hit]] = self.merged[slot[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out

    def encode(self, texts: list[str], draws: np.ndarray, dropout: float) -> list[np.ndarray]:
        """Piece ids of each text.  ``draws`` holds a 64-bit hash for each text that keys its dropout."""
        spelled = [f" {t}" if t else "" for t in texts]
        lengths = np.array([len(t) for t in spelled], np.int64)
        chars = np.frombuffer("".join(spelled).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(lengths)
        if not len(chars):
            return [np.zeros(0, np.int32)] * len(texts)
        place = np.arange(len(chars)) - np.repeat(ends - lengths, lengths)
        key = np.repeat(draws, lengths) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        space = chars == 32
        first = (space & ~np.concatenate([[False], space[:-1]])) | (place == 0)
        ids, alive = self.of_char[chars], np.ones(len(chars), bool)
        starts = np.flatnonzero(first)
        self._merge(ids, alive, key, starts, np.diff(np.append(starts, len(ids))), int(dropout * 2**32))
        sizes = alive.astype(np.int64)
        unknown = np.flatnonzero(alive & (ids < 0))
        spelling = [chr(c).encode() for c in chars[unknown].tolist()]
        sizes[unknown] = [len(b) for b in spelling]
        out = np.repeat(ids, sizes)
        if len(unknown):
            out[out < 0] = self.of_byte[np.frombuffer(b"".join(spelling), np.uint8)]
        return np.split(out, np.cumsum(sizes)[ends[:-1] - 1] if ends[0] else np.concatenate([[0], np.cumsum(sizes)])[ends[:-1]])

    def _candidates(self, left: np.ndarray, right: np.ndarray, key: np.ndarray, dropout: int) -> np.ndarray:
        """Merged pieces of the pairs, -1 where there is none or the keyed hash skips it."""
        piece = self.merge_of(left, right)
        if dropout:
            draw = (key + piece.astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
            draw = (draw ^ (draw >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            piece[(draw >> np.uint64(32)) < dropout] = -1
        return piece

    def _merge(self, ids: np.ndarray, alive: np.ndarray, key: np.ndarray, starts: np.ndarray, lengths: np.ndarray, dropout: int) -> None:
        for start, length in zip(starts[lengths > LONG_WORD].tolist(), lengths[lengths > LONG_WORD].tolist()):
            self.agenda(ids[start: start + length], alive[start: start + length], key[start: start + length], dropout)
        words = (lengths > 1) & (lengths <= LONG_WORD)
        lengths = lengths[words]
        at = np.flatnonzero(np.repeat(True, lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(starts[words], lengths)
        own = ids[at]
        pair = np.full(len(at), -1, np.int32)
        last = np.zeros(len(at), bool)
        last[np.cumsum(lengths) - 1] = True
        inner = np.flatnonzero(~last)
        pair[inner] = self._candidates(own[inner], own[inner + 1], key[at[inner]], dropout)
        while len(lengths):
            order = self.rank[pair] << 32 | np.arange(len(at))
            best = np.minimum.reduceat(order, np.cumsum(lengths) - lengths)
            live = best < NONE << 32
            i = best[live] & 0xFFFFFFFF
            own[i] = ids[at[i]] = pair[i]
            alive[at[i + 1]] = False
            last[i] = last[i + 1]
            keep = np.repeat(live, lengths)
            keep[i + 1] = False
            i = (np.cumsum(keep) - 1)[i]
            at, own, pair, last = at[keep], own[keep], pair[keep], last[keep]
            lengths = lengths[live] - 1
            pair[i[last[i]]] = -1
            before = i[i > 0] - 1
            changed = np.concatenate([i[~last[i]], before[~last[before]]])
            pair[changed] = self._candidates(own[changed], own[changed + 1], key[at[changed]], dropout)

    def agenda(self, ids: np.ndarray, alive: np.ndarray, key: np.ndarray, dropout: int) -> None:
        """Merge one word in place: take the best candidate from a heap, and add those it gives rise to."""
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        first = self._candidates(ids[:-1], ids[1:], key[:-1], dropout)
        heap = [(int(self.rank[p]), i, i + 1, int(ids[i]), int(ids[i + 1]), int(p)) for i, p in enumerate(first) if p >= 0]
        heapq.heapify(heap)
        while heap:
            _, i, j, left, right, piece = heapq.heappop(heap)
            if not (alive[i] and j < n and alive[j] and after[i] == j and ids[i] == left and ids[j] == right):
                continue
            ids[i], alive[j] = piece, False
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    p = int(self._candidates(ids[a: a + 1], ids[b: b + 1], key[a: a + 1], dropout)[0])
                    if p >= 0:
                        heapq.heappush(heap, (int(self.rank[p]), a, b, int(ids[a]), int(ids[b]), p))

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 bytes of the text that the pieces spell."""
        return b"".join(self.bytes_of[ids].tolist())[1:]


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    return Pieces(path)


def _encoded(batches: Iterator[pa.RecordBatch], model: str, dropout: float, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in arrays.text_slices(batches, "_text", SLICE_BYTES):
        texts = batch.column("_text").to_pylist()
        draws = arrays.mix(batch.column("_key").to_numpy().view(np.uint64), seed)
        ids = pieces(model).encode(texts, draws, dropout)
        same = [pieces(model).decode(x) == t.encode() for x, t in zip(ids, texts)]
        ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
        kept = [i for i, name in enumerate(batch.schema.names) if name not in ("_text", "_key")]
        yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in kept], lists, pa.array(same)],
                                         names=[*[batch.schema.names[i] for i in kept], "pieces", "lossless"])


def encode_pieces(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0, keep: tuple[str, ...] = ("doc_id",),
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of each row with its ``pieces`` (ids) and ``lossless``: whether they decode to the text.

    ``dropout`` is the share of candidate merges skipped.  A null or empty text has no pieces.  ``model``
    is a file that every executor can read.
    """
    rows = docs.select(*keep, F.col(text_col).alias("_text"), F.xxhash64(id_col).alias("_key"))
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(lambda batches: _encoded(batches, model, dropout, seed), f"{schema}, pieces array<int>, lossless boolean")


def _decoded(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("pieces")
        texts = [pieces(model).decode(x.values.to_numpy(zero_copy_only=False)).decode() if x.is_valid else "" for x in lists]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """The texts (``doc_id, text``) of encoded rows; no pieces give an empty text."""
    return encoded.select("doc_id", "pieces").mapInArrow(lambda batches: _decoded(batches, model), "doc_id long, text string")
