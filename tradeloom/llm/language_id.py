"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams (one to three letters, with a blank at word ends) in
order of frequency.  A document's profile is compared with each language's by out-of-place distance: the
sum of how far each n-gram's rank is from its rank in the language, or the profile length if it is
missing there.  The nearest language wins.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.llm import text_arrays as A

PROFILE_SIZE = 300
UNDETERMINED = "und"
#: Text worked on at once: small enough for the processor's cache.
SLICE_BYTES = 1 << 18
_GRAM_BITS = np.uint64(40)
_GRAM_MASK = np.uint64((1 << 40) - 1)


class Profiles(NamedTuple):
    """``grams`` (sorted), and for each of them its rank in every language of ``langs``."""

    langs: list[str]
    grams: np.ndarray
    ranks: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of 40 bits of all n-grams in a slice, and the text that each lies in."""
    lowered = pc.utf8_lower(column.fill_null("") if column.null_count else column)
    lengths = pc.utf8_length(lowered).to_numpy().astype(np.int64)
    points = np.frombuffer(("\n".join(lowered.to_pylist()) + "\n\n").encode("utf-32-le"), np.uint32)
    text = np.repeat(np.arange(len(lengths)), lengths + 1)
    points = np.where(_letters()[points], points, 0).astype(np.uint64)
    a, b, c = points[:-2], points[1:-1], points[2:]
    text = np.append(text, len(lengths))[:len(a) + 1]
    one, two, three = a != 0, (a | b) != 0, b != 0
    b21, b42 = np.uint64(21), np.uint64(42)
    packed = np.concatenate([a[one], (np.uint64(1) << np.uint64(63)) | (a[two] << b21) | b[two],
                             ((a << b42) | (b << b21) | c)[three] + np.uint64(1)])
    owner = np.concatenate([text[:-1][one], np.where(one, text[:-1], text[1:])[two], text[1:][three]])
    return (packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(24), owner


def _counted(owner: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (owner, n-gram) with their counts, sorted by owner."""
    keys = np.sort((owner.astype(np.uint64) << _GRAM_BITS) | grams)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    keys_at = keys[first]
    return (keys_at >> _GRAM_BITS).astype(np.int64), keys_at & _GRAM_MASK, np.diff(np.append(first, len(keys)))


def learn(docs: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles from all rows of ``docs`` (``text``, ``lang``) with both set.

    Tasks count n-grams per language over their whole input and Spark sums the counts; only each
    language's ``size`` most frequent n-grams reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for part in A.slices(batches, max_bytes=SLICE_BYTES):
            grams, owner = _grams(part.column("text"))
            names = pc.dictionary_encode(part.column("lang"))
            which, gram, n = _counted(names.indices.to_numpy()[owner], grams)
            for i, lang in enumerate(names.dictionary.to_pylist()):
                old, old_n = total.get(lang, (np.zeros(0, np.uint64), np.zeros(0)))
                both, at = np.unique(np.concatenate([old, gram[which == i]]), return_inverse=True)
                total[lang] = both, np.bincount(at, np.concatenate([old_n, n[which == i]]), len(both))
        for lang, (gram, n) in total.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(gram), pa.string()),
                                              "gram": gram.astype(np.int64), "n": n.astype(np.int64)})

    known = docs.select("text", F.col("lang").cast("string")).where("text is not null and lang is not null")
    ranked = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= size)  # in this form tasks drop the rest early
            .select("lang", "gram", (F.col("rank") - 1).alias("rank")).collect())
    langs = sorted({r.lang for r in rows})
    grams = np.unique(np.array([r.gram for r in rows], np.uint64))
    ranks = np.full((len(grams) + 1, len(langs)), size, np.int64)  # the last row stands for unknown n-grams
    for r in rows:
        ranks[np.searchsorted(grams, np.uint64(r.gram)), langs.index(r.lang)] = r.rank
    return Profiles(langs, grams, ranks)


def predict(docs: DataFrame, profiles: Profiles, size: int = PROFILE_SIZE) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (1 less the share of the greatest distance) per document.

    Only the text decides.  Null texts and texts without a letter are ``und`` with score 0, as is every
    text when no language was learned; of equally near languages the first by name is taken."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in A.slices(batches, max_bytes=SLICE_BYTES):
            name, near = nearest(part.column("text"), profiles, size)
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "lang_pred": pa.array(name, pa.string()), "score": near})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, lang_pred string, score double")


def with_language(docs: DataFrame, profiles: Profiles, column: str = "lang", size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with the string column ``column`` set to the language of ``text``; no row moves between tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in A.slices(batches, max_bytes=SLICE_BYTES):
            at = part.schema.get_field_index(column)
            yield part.set_column(at, column, pa.array(nearest(part.column("text"), profiles, size)[0], pa.string()))

    return docs.withColumn(column, F.lit(None).cast("string")).mapInArrow(run, docs.withColumn(column, F.lit("")).schema)


def nearest(column: pa.Array, profiles: Profiles, size: int) -> tuple[list[str], np.ndarray]:
    """The nearest language and its score for every text of an Arrow column."""
    n = len(column)
    grams, owner = _grams(column)
    owner, gram, count = _counted(owner, grams)
    if not len(owner) or not profiles.langs:
        return [UNDETERMINED] * n, np.zeros(n)
    order = np.lexsort((gram, -count, owner))
    owner, gram = owner[order], gram[order]
    rank = np.arange(len(owner)) - np.searchsorted(owner, np.arange(n))[owner]
    top = rank < size
    owner, gram, rank = owner[top], gram[top], rank[top]
    at = np.minimum(np.searchsorted(profiles.grams, gram), len(profiles.grams) - 1)
    at = np.where(profiles.grams[at] == gram, at, len(profiles.grams))
    known = profiles.ranks[at]
    off = np.where(known == size, size, np.abs(known - rank[:, None]))
    distance = np.stack([np.bincount(owner, off[:, i], n) for i in range(len(profiles.langs))], axis=1)
    used = np.bincount(owner, minlength=n)
    best = distance.argmin(axis=1)
    score = np.where(used > 0, 1 - distance.min(axis=1) / (np.maximum(used, 1) * size), 0.0)
    return [profiles.langs[b] if u else UNDETERMINED for b, u in zip(best, used, strict=True)], score
