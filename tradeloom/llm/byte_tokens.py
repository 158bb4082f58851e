"""Byte-level BPE encoding and decoding by a tree of joins.

Encodings form a monoid: the empty list is its identity, and two encodings join into that of both texts together.
A piece of text is cut into halves down to single bytes, and neighbours join up the tree.  A join re-encodes a window
around the seam and widens it until both of its edges are stable.  An edge is stable when the two tokens that meet there,
encoded together, come out as the same two tokens: merges happen in one fixed order, so none crosses such an edge in any
longer text either, and tokens beyond it stay as they are.  Decoding concatenates the tokens' bytes up the tree.

A split pattern cuts texts into pieces first; merges never cross pieces, so their encodings join without a window.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import text_arrays as A

#: Contractions, then runs of letters, digits or other signs with the blank before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer pieces are not remembered, which bounds the memory of a task.
REMEMBERED_BYTES = 64
REMEMBERED = 1 << 18


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and ranks of a rank file: one base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines.splitlines() if line)}


class ByteBpe:
    """Encoder and decoder of one vocabulary, which must hold every single byte."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        self.ranks, self.token = ranks, {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(split).findall
        self._seam = lru_cache(REMEMBERED)(self._pair)
        self._part = lru_cache(REMEMBERED)(self.encode_piece)
        self._known = lru_cache(REMEMBERED)(self._packed)

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Merge neighbours in order of rank, leftmost first, until no two form a token."""
        n, rank = len(data), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n))
        agenda = [(r, i, i + 2) for i in range(n - 1) if (r := rank(data[i:i + 2])) is not None]
        heapq.heapify(agenda)
        while agenda:
            _, i, end = heapq.heappop(agenda)
            middle = after[i]
            if middle < 0 or middle >= n or after[middle] != end:
                continue  # one of the two has merged with another neighbour
            after[i], after[middle] = end, -1
            if end < n:
                before[end] = i
                if (r := rank(data[i:after[end]])) is not None:
                    heapq.heappush(agenda, (r, i, after[end]))
            if i and (r := rank(data[before[i]:end])) is not None:
                heapq.heappush(agenda, (r, before[i], end))
        out, i = [], 0
        while i < n:
            out.append(self.ranks[data[i:after[i]]])
            i = after[i]
        return tuple(out)

    def _pair(self, left: int, right: int) -> tuple[int, ...]:
        return self._merge(self.token[left] + self.token[right])

    def _stable(self, left: int, right: int) -> bool:
        return self._seam(left, right) == (left, right)

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two encoded texts put together."""
        if not left or not right:
            return left + right
        a, b = len(left) - 1, 1
        window = self._seam(left[a], right[0])
        while True:
            # Where the window's outer token is the old one, its edge lies inside an encoding and is stable.
            grow_left = a > 0 and window[0] != left[a] and not self._stable(left[a - 1], window[0])
            grow_right = b < len(right) and window[-1] != right[b - 1] and not self._stable(window[-1], right[b])
            if not grow_left and not grow_right:
                return [*left[:a], *window, *right[b:]]
            size = len(left) - a + b  # doubling keeps the work of all windows near that of the last one
            a, b = max(a - size * grow_left, 0), min(b + size * grow_right, len(right))
            window = self._merge(self.decode(left[a:] + right[:b]))

    def encode_piece(self, data: bytes) -> list[int]:
        """Encode text that merges may cross anywhere."""
        if len(data) < 2:
            return [self.ranks[data]] if data else []
        half = len(data) // 2
        encode = self._part if len(data) <= 16 else self.encode_piece
        return self.join(encode(data[:half]), encode(data[half:]))

    def _packed(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.ranks.get(data)  # a piece that is a token stays one, even if merges would not form it
        return np.array(self.encode_piece(data) if whole is None else [whole], "<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        known, packed = self._known, self._packed
        return np.frombuffer(b"".join([known(p) if len(p) <= REMEMBERED_BYTES else packed(p) for p in self.pieces(text)]), "<u4")

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


def encode_documents(docs: DataFrame, rank_file: bytes, keep_ids: bool = True) -> DataFrame:
    """``doc_id``, ``ids`` (if kept), ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` per row of ``docs``.

    Whole texts are encoded without special tokens; a null text is an empty one and has no ids.  Other columns are
    ignored, and repeated rows give repeated results.  The digests are those of the ids as little-endian unsigned 32-bit
    integers and of the bytes decoded from them."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)  # of the vocabulary's size
    fields = "doc_id long, " + "ids array<int>, " * keep_ids + "n_tokens long, ids_sha256 string, decoded_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(read_ranks(shared.value))
        for part in A.slices(batches):
            rows = []
            for text in part.column("text"):
                ids = bpe.encode(text.as_py() or "")
                kept = {"ids": ids.astype(np.int32)} if keep_ids else {}
                rows.append(kept | {"n_tokens": len(ids), "ids_sha256": hashlib.sha256(ids).hexdigest(),
                                    "decoded_sha256": hashlib.sha256(bpe.decode(ids.tolist())).hexdigest()})
            types = {"ids": pa.list_(pa.int32()), "n_tokens": pa.int64()}
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id")} | {
                name: pa.array([r[name] for r in rows], types.get(name, pa.string())) for name in rows[0]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, fields)
