"""Quality rules: word and line statistics, then a likelihood ratio against trusted text.

Two multinomials over hashed n-grams of four bytes are fitted: one on trusted documents, one on the
whole corpus.  A document's score is the mean log ratio of the two over its own n-grams, so length does not
matter, and every document is kept or dropped by one fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import text_arrays as A

GRAM_BYTES = 4
N_BUCKETS = 1 << 16
#: Log ratios are whole numbers of this fraction, so sums do not depend on how texts are batched.
SCALE = 1 << 16
#: Trusted documents that the target multinomial is fitted on, at most.
MAX_TRUSTED = 20_000
#: Mean log ratio per n-gram below which a document is dropped.
MIN_RATIO = -0.25
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, log_ratio double")


def trusted_ids(labels: DataFrame, max_trusted: int = MAX_TRUSTED) -> DataFrame:
    """Ids of documents labelled as good, at most ``max_trusted``, chosen by a hash of the id."""
    return (labels.where(F.col("quality") == 1).select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted))


def fit_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of trusted to corpus probability for every n-gram bucket, in steps of 1 / ``SCALE``.

    Corpus counts come from all documents.  ``trusted`` is bounded by ``trusted_ids`` and therefore
    broadcast; each task returns one count per bucket, which Spark sums.  One is added to every trusted count, and
    as much in proportion to every corpus count, so n-grams too rare to tell have a ratio near zero."""
    flagged = (docs.select("doc_id", "text")
               .join(F.broadcast(trusted.withColumn("trusted", F.lit(True))), "doc_id", "left")
               .select("text", F.coalesce("trusted", F.lit(False)).alias("trusted")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, target = np.zeros(N_BUCKETS, np.int64), np.zeros(N_BUCKETS, np.int64)
        for part in A.slices(batches):
            t = A.texts(part.column("text"))
            grams, whole = _grams(t)
            good = np.repeat(part.column("trusted").to_numpy(zero_copy_only=False), np.diff(t.offsets))[:len(grams)]
            corpus += np.bincount(grams[whole], minlength=N_BUCKETS)
            target += np.bincount(grams[whole & good], minlength=N_BUCKETS)
        used = np.flatnonzero(corpus)
        yield pa.RecordBatch.from_pydict({"bucket": used.astype(np.int32), "corpus": corpus[used], "target": target[used]})

    rows = (flagged.mapInArrow(count, "bucket int, corpus long, target long")
            .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toArrow())
    corpus, target = np.zeros(N_BUCKETS), np.zeros(N_BUCKETS)
    at = rows.column("bucket").to_numpy()
    corpus[at], target[at] = rows.column("corpus").to_numpy(), rows.column("target").to_numpy()
    if not target.sum():
        return np.zeros(N_BUCKETS, np.int64)
    corpus += corpus.sum() / target.sum()
    target += 1
    return np.round(SCALE * (np.log(target / target.sum()) - np.log(corpus / corpus.sum()))).astype(np.int64)


def judge(docs: DataFrame, ratios: np.ndarray, min_ratio: float = MIN_RATIO, min_words: int = MIN_WORDS,
          max_repeat_percent: int = MAX_REPEAT_PERCENT) -> DataFrame:
    """Statistics and verdict for every document (columns of ``SCHEMA``).

    Words are runs of characters other than space and the controls tab to carriage return.  A null or
    empty text has no words: its counts are 0, ``log_ratio`` is 0 and it fails the base rules.  Repeated
    rows are judged alike; other columns of ``docs`` are ignored."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in A.slices(batches):
            t = A.texts(part.column("text"))
            n = part.num_rows
            w = A.words(t)
            prefix = A.prefix_hash(t.data)
            hashes = A.range_hash(prefix, w.start, w.end)
            n_words = np.bincount(w.text, minlength=n)
            heads = (t.data & 0xC0) != 0x80
            heads &= ~A.SPACES[t.data]
            repeats = _repeated_words(hashes, w.text, n)
            failed = (n_words < min_words) | (100 * repeats > max_repeat_percent * n_words)
            grams, whole = _grams(t)
            length = np.diff(t.offsets)
            ratio = A.range_sums(np.where(whole, ratios[grams], 0), t.offsets) / (SCALE * np.maximum(length - GRAM_BYTES + 1, 1))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_words": n_words, "word_chars": A.range_sums(heads, t.offsets),
                "n_symbols": A.range_sums(_SYMBOLS[t.data], t.offsets), "n_dup_lines": _repeated_lines(t, prefix, w),
                "n_repeat_words": repeats, "base_failed": failed, "kept": ~failed & (ratio >= min_ratio), "log_ratio": ratio})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCHEMA)


def _grams(t: A.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the n-gram that starts at each byte, and whether it ends within the same text."""
    data = np.concatenate([t.data, np.zeros(GRAM_BYTES - 1, np.uint8)]).astype(np.uint32)
    n = len(t.data)
    packed = data[:n] | data[1:n + 1] << np.uint32(8) | data[2:n + 2] << np.uint32(16) | data[3:n + 3] << np.uint32(24)
    whole = np.ones(n + GRAM_BYTES, bool)
    start, end = (x[t.offsets[1:] > t.offsets[:-1]] for x in (t.offsets[:-1], t.offsets[1:]))
    for k in range(1, GRAM_BYTES):
        whole[np.maximum(end - k, start)] = False
    return ((packed * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64), whole[:n]


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur more than once; and is it not the first of its kind in sorted order?"""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def _repeated_words(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Words that lie in a three-word window which its text holds twice or more."""
    if len(hashes) < 3:
        return np.zeros(n_texts, np.int64)
    whole = np.flatnonzero(text[2:] == text[:-2])
    windows = A.mix(A.mix(hashes[whole] * np.uint64(5) + hashes[whole + 1]) * np.uint64(3) + hashes[whole + 2])
    twice, _ = _again(A.mix(windows + text[whole].astype(np.uint64)))
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[whole[twice] + k] = True
    return A.sums(covered, text, n_texts)


def _repeated_lines(t: A.Texts, prefix: np.ndarray, w: A.Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    n = len(t.offsets) - 1
    breaks = np.flatnonzero(t.data == 0x0A)
    start = np.union1d(t.offsets[:-1], breaks + 1)
    start = start[start < len(t.data)]
    if not len(start):
        return np.zeros(n, np.int64)
    text = np.searchsorted(t.offsets, start, side="right") - 1
    after = np.append(breaks, len(t.data))
    end = np.minimum(after[np.searchsorted(after, start)], t.offsets[text + 1])
    full = np.searchsorted(w.start, end) > np.searchsorted(w.start, start)
    start, end, text = start[full], end[full], text[full]
    _, later = _again(A.mix(A.range_hash(prefix, start, end) + text.astype(np.uint64)))
    return A.sums(later, text, n)
