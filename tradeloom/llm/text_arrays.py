"""Array views of Arrow text columns.

Operators that count words or n-grams work on the UTF-8 bytes of many texts at once: numpy finds and
hashes all words of a slice in a few passes, with no Python object per word.  ``slices`` keeps the
working set small however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space and the controls tab to carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNSTEP = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Texts(NamedTuple):
    """The bytes of all texts of a slice, and where each text starts (one more entry than texts)."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a slice in text order: byte ranges and the index of the text each lies in."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of at most ``max_bytes`` of text (a longer text stands alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = _offsets(batch.column(column))[1:]
        first = 0
        while first < batch.num_rows:
            base = ends[first - 1] if first else _offsets(batch.column(column))[0]
            last = max(int(np.searchsorted(ends, base + max_bytes, side="right")), first + 1)
            yield batch.slice(first, last - first)
            first = last


def _offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)


def texts(column: pa.Array) -> Texts:
    """The column's bytes and offsets; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    offsets = _offsets(column)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None and len(raw) else np.zeros(0, np.uint8)
    return Texts(data, offsets - offsets[0])


def words(t: Texts, separators: np.ndarray = SPACES) -> Words:
    """Maximal runs of bytes that are not separators; no word crosses from one text to the next."""
    n = len(t.data)
    inside = np.zeros(n + 2, dtype=bool)
    np.logical_not(separators[t.data], out=inside[1:n + 1])
    first = np.zeros(n + 2, dtype=bool)
    first[t.offsets + 1] = True
    start = np.flatnonzero(inside[1:n + 1] & (~inside[:n] | first[1:n + 1]))
    end = np.flatnonzero(inside[1:n + 1] & (~inside[2:] | first[2:])) + 1
    return Words(start, end, np.searchsorted(t.offsets, start, side="right") - 1)


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums of a polynomial over ``values`` modulo 2^64, from which ``range_hash`` reads."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _power("up", len(values)), out=out[1:])
    return out


def range_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range's content, independent of where the range lies."""
    raw = (prefix[end] - prefix[start]) * _power("down", len(prefix))[start]
    return mix(raw + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of the SplitMix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(which: str, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        steps = np.full((n >> 20) + 1 << 20, _STEP if which == "up" else _UNSTEP)
        steps[0] = 1
        _powers[which] = np.cumprod(steps)
    return _powers[which][:n]


def sums(per_item: np.ndarray, item_text: np.ndarray, n_texts: int) -> np.ndarray:
    """Sum a value per item into its text."""
    return np.bincount(item_text, weights=per_item, minlength=n_texts).astype(np.int64)


def range_sums(per_byte: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count true bytes of every text."""
    total = np.zeros(len(per_byte) + 1, np.int64)
    np.cumsum(per_byte, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
