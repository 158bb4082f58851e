"""Document fingerprints by winnowing.

All runs of ``GRAM`` characters are hashed; of every ``WINDOW`` consecutive hashes the smallest is kept
with its position, the rightmost if several are equal.  Two texts that share a passage of at least
``GRAM + WINDOW - 1`` characters therefore share a fingerprint entry, wherever the passage stands.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import text_arrays as A

#: Small, so that also a short text with few unchanged words shares entries with its edited copy.
GRAM = 5
WINDOW = 2


class Print(NamedTuple):
    """Kept hashes (32 bits) and their positions (characters from the start), by position."""

    hashes: np.ndarray
    positions: np.ndarray

    def pairs(self) -> bytes:
        """All (hash, position) pairs, 4 bytes each, little-endian."""
        return np.stack([self.hashes, self.positions], axis=1).astype("<u4").tobytes()

    def text(self) -> str:
        """Base64 of all pairs."""
        return base64.b64encode(self.pairs()).decode()

    def digest(self) -> str:
        """SHA-256 of all pairs."""
        return hashlib.sha256(self.pairs()).hexdigest()


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> Print:
    """The fingerprint of a text; one shorter than ``gram`` is a single gram, an empty one has no entry."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    n = len(points)
    if not n:
        return Print(np.zeros(0, np.uint32), np.zeros(0, np.uint32))
    gram = min(gram, n)
    start = np.arange(n - gram + 1)
    hashes = A.range_hash(A.prefix_hash(points), start, start + gram) >> np.uint64(32)
    low = (hashes << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - start.astype(np.uint64))  # the rightmost of equals is least
    width, window = 1, min(window, len(low))
    while width < window:
        step = min(width, window - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    low = low[np.concatenate([[True], low[1:] != low[:-1]])]
    return Print((low >> np.uint64(32)).astype(np.uint32), (np.uint64(0xFFFFFFFF) - (low & np.uint64(0xFFFFFFFF))).astype(np.uint32))


def likeness(a: Print, b: Print) -> float:
    """Shared share of the distinct kept hashes of both (1 if both are empty)."""
    x, y = np.unique(a.hashes), np.unique(b.hashes)
    both = np.concatenate([x, y])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared) if len(both) else 1.0


def with_successor(docs: DataFrame, n_parts: int | None = None) -> DataFrame:
    """Deal documents out so that each task holds a run of them in descending ``doc_id`` order.

    Returns ``part``, ``extra``, ``doc_id`` and ``text``, sorted within partitions.  A task's last row is a copy
    (``extra`` is true) of the document after its run; after the very last document comes the first.  Only
    ids are read to place the cuts, and the driver sees one id per partition; texts move once.  Null ids
    come last; equal ids follow the order of their texts."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    n = n_parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], 100 * n)).first()[0] or []
    cuts = sorted(set(cuts))
    # A binary search: how many cuts are at most doc_id.
    steps = F.array(*[F.lit(1 << k) for k in range(len(cuts).bit_length() - 1, -1, -1)] or [F.lit(0)])
    table = F.lit(cuts) if cuts else F.array().cast("array<bigint>")
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at))
    placed = docs.withColumn("part", F.when(F.col("doc_id").isNull(), len(cuts)).otherwise(len(cuts) - below))
    heads = dict(placed.groupBy("part").agg(F.max("doc_id")).collect())
    filled = sorted(heads)
    before = {p: filled[i - 1] for i, p in enumerate(filled)}
    head = F.lit([heads.get(p) if heads.get(p) is not None else -1 for p in range(len(cuts) + 1)])
    back = F.lit([before.get(p, p) for p in range(len(cuts) + 1)])
    is_head = F.get(head, F.col("part")).eqNullSafe(F.col("doc_id"))
    if None in heads.values():  # a run of null ids alone
        is_head = is_head | (F.col("doc_id").isNull() & F.col("part").isin([p for p, h in heads.items() if h is None]))
    own = F.struct(F.col("part").alias("part"), F.lit(False).alias("extra"))
    copy = F.struct(F.get(back, F.col("part")).alias("part"), F.lit(True).alias("extra"))
    dealt = placed.select("doc_id", "text", F.explode(F.when(is_head, F.array(own, copy)).otherwise(F.array(own))).alias("to"))
    return (dealt.select("to.part", "to.extra", "doc_id", "text").repartitionById(len(cuts) + 1, F.col("part").cast("int"))
            .sortWithinPartitions("extra", F.desc_nulls_last("doc_id"), "text"))


def compare_with_successor(docs: DataFrame, gram: int = GRAM, window: int = WINDOW, keep_entries: bool = True) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare.

    The edited text has its last third replaced by the beginning of the next document (descending
    ``doc_id``).  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``.  The fingerprints take several times the texts' space; without ``keep_entries``
    their columns hold digests of them.  A null text is an empty one; a document alone follows itself."""
    shown = Print.text if keep_entries else Print.digest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for part in A.slices(batches):
            rows = []
            for doc_id, text, extra in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(),
                                           part.column("extra").to_pylist(), strict=True):
                text = text or ""
                here = (doc_id, text, winnow(text, gram, window))
                if last:
                    rows.append(_row(*last, text, here[2], gram, window, shown))
                if extra:  # rows after it are further documents with the same id
                    last = None
                    break
                last = here
            yield pa.RecordBatch.from_pylist(rows, _OUT)
            if last is None:
                return

    return with_successor(docs).mapInArrow(run, _SCHEMA)


_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")
_OUT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                  ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _row(doc_id: int | None, text: str, own: Print, after: str, after_print: Print, gram: int, window: int,
         shown: Callable[[Print], str]) -> dict:
    cut = len(text) // 3
    edited = text[:len(text) - cut] + after[:cut]
    edited_print = winnow(edited, gram, window)
    return {"doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
            "fingerprint": shown(own), "edited_fingerprint": shown(edited_print),
            "near_edited": likeness(own, edited_print), "near_next": likeness(own, after_print)}
