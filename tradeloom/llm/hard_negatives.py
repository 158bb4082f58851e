"""Hard-negative mining: rows of other labels that score close to an anchor's positives.

A score is the inner product of two vectors of whole numbers (components times 256, rounded down).  Every vector is stored
with a summary: cut into segments, it keeps each segment's mean and deviation.  For two segments of one length, the
inner product is that of the means, plus or minus at most the product of the deviations, so summaries bound a score from
both sides.  Coarse segments are tried first, then fine ones; only pairs whose bounds reach into a wanted range are scored.

Anchors are taken in blocks of at most about ``BLOCK``, whose vectors every task holds, against all rows of the stored
table.  Tasks send on only their best rows per anchor, and each block's result is written before the next begins.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.session import job_dir

BLOCK = 4096
#: Components of a segment, coarse and fine; vectors are filled up with zeros to whole coarse segments.
SEGMENTS = (16, 4)
#: Pairs of rows and anchors that are bounded at a time, and candidates kept before they are ranked.
PAIRS = 1 << 20

STORED = "vec_id long, label int, vector array<int>, summary array<double>"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Anchors(NamedTuple):
    """A block of anchors with the score ranges they look for (one column per range)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    summaries: np.ndarray
    low: np.ndarray
    high: np.ndarray


def summarise(vectors: np.ndarray) -> np.ndarray:
    """Per row and segment size: all means, then all deviations, both scaled so that plain products bound a score."""
    parts = []
    for size in SEGMENTS:
        cut = vectors.reshape(len(vectors), -1, size)
        mean = cut.mean(2)
        parts += [mean * math.sqrt(size), np.sqrt(((cut - mean[:, :, None]) ** 2).sum(2))]
    return np.concatenate(parts, 1)


def _levels(summaries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Means and deviations of every segment size."""
    share = [1 / s for s in SEGMENTS for _ in range(2)]
    ends = np.cumsum([round(summaries.shape[1] * x / sum(share)) for x in share])[:-1]
    parts = np.split(summaries, ends, axis=1)
    return list(zip(parts[::2], parts[1::2], strict=True))


def store(rows: DataFrame, folder: str) -> DataFrame:
    """Write usable rows (no null or non-finite value) as whole numbers with summaries; returns the stored table.

    Shorter vectors count as filled up with zeros.  Components are cut to a size at which all scores are exact in a double
    (for vectors of 64 components, to about 46,000)."""
    usable = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(math.inf), F.lit(False))))
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = -(-max(longest, 1) // SEGMENTS[0]) * SEGMENTS[0]
    limit = math.isqrt(2**53 // width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            size = column.value_lengths().to_numpy(zero_copy_only=False)
            vectors = np.zeros((len(size), width))
            vectors[np.arange(width) < size[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
            vectors = np.clip(np.floor(vectors * 256), -limit, limit)
            lists = lambda a, kind: pa.array(list(a.astype(kind)), pa.list_(pa.from_numpy_dtype(kind)))
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "label": batch.column("label"),
                                              "vector": lists(vectors, np.int32), "summary": lists(summarise(vectors), np.float64)})

    usable.mapInArrow(run, STORED).write.parquet(folder)
    return rows.sparkSession.read.schema(STORED).parquet(folder)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(anchor: np.ndarray, vec_id: np.ndarray, score: np.ndarray, block: Anchors, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Which candidates are among an anchor's ``keep`` best of any range, and the least score that still counts in each range.

    Of candidates with one anchor and id, the best counts."""
    order = np.lexsort((-score, vec_id, anchor))
    order = order[np.append(True, (np.diff(anchor[order]) != 0) | (np.diff(vec_id[order]) != 0))[:len(order)]]
    order = order[np.lexsort((vec_id[order], -score[order], anchor[order]))]
    chosen, floor = np.zeros(len(anchor), bool), block.low.copy()
    for k in range(block.low.shape[1]):
        some = order[(score[order] >= block.low[anchor[order], k]) & (score[order] <= block.high[anchor[order], k])]
        first = np.searchsorted(anchor[some], anchor[some])
        rank = np.arange(len(some)) - first
        chosen[some[rank < keep]] = True
        last = some[rank == keep - 1]
        floor[anchor[last], k] = score[last]
    return chosen, floor


def search(batches: Iterator[pa.RecordBatch], block: Anchors, same_label: bool, keep: int) -> Iterator[pa.RecordBatch]:
    """The ``keep`` best rows of every anchor and range among ``batches``, with an equal or a different label."""
    found = [np.zeros(0, np.int64)] * 3
    floor, waiting, levels = block.low, [], _levels(block.summaries)

    def settle() -> None:
        nonlocal found, floor, waiting
        found = [np.concatenate(x) for x in zip(found, *waiting, strict=True)]
        chosen, floor = _best(*found, block, keep)
        found, waiting = [x[chosen] for x in found], []

    step = max(PAIRS // max(len(block.ids), 1), 1)
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            ids, labels = (part.column(c).to_numpy() for c in ("vec_id", "label"))
            open_ = (labels[:, None] == block.labels) == same_label
            open_ &= ids[:, None] != block.ids
            least, most = floor.min(1) - 0.5, block.high.max(1) + 0.5  # scores are whole, so half of one outweighs rounding
            for (mean, spread), (a_mean, a_spread) in zip(_levels(_matrix(part.column("summary"))), levels, strict=True):
                centre, radius = mean @ a_mean.T, spread @ a_spread.T
                open_ &= (centre + radius >= least) & (centre - radius <= most)
            row, anchor = np.flatnonzero(open_.any(1)), np.flatnonzero(open_.any(0))
            if not len(row):
                continue
            exact = _matrix(part.column("vector"))[row] @ block.vectors[anchor].T
            inside = np.zeros(exact.shape, bool)
            for k in range(floor.shape[1]):
                inside |= (exact >= floor[anchor, k]) & (exact <= block.high[anchor, k])
            r, a = np.nonzero(inside & open_[np.ix_(row, anchor)])
            waiting.append((anchor[a], ids[row[r]], exact[r, a].astype(np.int64)))
            if sum(len(w[0]) for w in waiting) > max(PAIRS // 8, len(found[0])):
                settle()
    settle()
    yield pa.RecordBatch.from_pydict({"anchor_id": block.ids[found[0]], "vec_id": found[1], "score": found[2]})


def _ranked(found: DataFrame, group: list[str], keep: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def _mine_block(stored: DataFrame, anchors: pa.Table, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    spark = stored.sparkSession

    def look(block: Anchors, same_label: bool, keep: int) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)
        found = stored.mapInArrow(lambda batches: search(batches, shared.value, same_label, keep), "anchor_id long, vec_id long, score long")
        return found.groupBy("anchor_id", "vec_id").agg(F.max("score").alias("score"))

    column = lambda name: anchors.column(name).combine_chunks()
    n = anchors.num_rows
    block = Anchors(column("vec_id").to_numpy(), column("label").to_numpy(), _matrix(column("vector")), _matrix(column("summary")),
                    np.full((n, 1), -math.inf), np.full((n, 1), math.inf))
    best = _ranked(look(block, True, positives), ["anchor_id"], positives).toPandas()  # at most ``positives`` rows an anchor
    place = np.searchsorted(block.ids, best["anchor_id"])
    lows, highs = np.full((n, positives), math.inf), np.full((n, positives), -math.inf)
    lows[place, best["rank"] - 1] = -(-low * best["score"] // 100)
    highs[place, best["rank"] - 1] = high * best["score"] // 100
    pairs = spark.createDataFrame(best.rename(columns={"vec_id": "positive_id", "score": "positive_score"}).drop(columns="rank"),
                                  "anchor_id long, positive_id long, positive_score long")
    near = look(block._replace(low=lows, high=highs), False, negatives).join(F.broadcast(pairs), "anchor_id").where(
        (F.col("score") * 100 >= F.col("positive_score") * low) & (F.col("score") * 100 <= F.col("positive_score") * high))
    return _ranked(near, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For every anchor and each of its best ``positives`` rows of the same label: the best ``negatives`` rows of other labels
    that score between ``low`` and ``high`` percent of the positive.

    ``rows`` have ``vec_id, label, embedding``; other columns are ignored.  Rows with a null or non-finite value take no part.
    Ties go to the smaller id.  Rows that repeat an id count once, with the best score any of them has; of repeated anchors the
    least row counts.  An anchor without positives, and a positive without negatives in range, give no row."""
    spark = rows.sparkSession
    folder = job_dir(spark, "hard_negatives")
    stored = store(rows, posixpath.join(folder, "vectors"))
    anchors = stored.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector", "summary")).alias("row")).select("vec_id", "row.*")
    blocks = -(-anchors.count() // BLOCK)
    for i in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).orderBy("vec_id").toArrow()
        if block.num_rows:
            _mine_block(stored, block, positives, negatives, low, high).write.parquet(posixpath.join(folder, "found", f"block={i}"))
    return _found(spark, folder, blocks)


def _found(spark: SparkSession, folder: str, blocks: int) -> DataFrame:
    if not blocks:
        return spark.createDataFrame([], RESULT)
    return spark.read.schema(RESULT).parquet(posixpath.join(folder, "found")).select(*[c.split()[0] for c in RESULT.split(", ")])
