"""Near-copy groups by SimHash.

Every document gets a 64-bit SimHash of its word shingles.  Two fingerprints link when they differ in
at most ``MAX_BITS`` bits, and documents joined by links form one group.

Links are found among distinct fingerprints.  A fingerprint is cut into six blocks; if at most three
bits differ, three blocks agree, so both fingerprints meet under one of 20 keys.  Within a key, a table of
Hamming distances to reference fingerprints decides first: a distance that differs by more than
``MAX_BITS`` in any coordinate rules the pair out, and only the survivors are compared bit by bit.  Each
task returns a spanning forest of its links, never all pairs.  A key that more than ``CROWDED``
fingerprints share is refined by the blocks left free, which leaves 16 free bits and so at most 65,536
fingerprints under any refined key.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import text_arrays as A
from tradeloom.session import shared_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
CROWDED = 4096
HASH_SEED = 42
#: Reference fingerprints: pseudo-random 64-bit values.
PIVOTS = A.mix(np.arange(1, 17, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document.

    Letters A-Z are lower-cased; words are separated by space and the controls tab to carriage return.
    Repeated shingles count each time; a shorter text is one shingle; a text without words (or null) has
    fingerprint zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in A.slices(batches):
            out = np.fromiter((simhash(x, shingle_words) for x in part.column("text").cast(pa.binary()).to_pylist()),
                              np.uint64, part.num_rows)
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "fingerprint": out.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit i is set when it is set in more than half of the shingles' XXH64 values."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(itertools.accumulate(len(x) + 1 for x in found))
    starts = [0, *ends[:-1]]
    n = max(len(found) - shingle_words + 1, 1)
    last = ends[min(shingle_words, len(found)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts[:n], last, strict=True)), np.uint64, n)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 255):  # so many rows fit sums of one byte
        ones += np.add.reduce(bits[i:i + 255], axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def _blocks(bits: list[int], n: int) -> list[int]:
    """Masks of ``n`` blocks of nearly equal size that together cover the given bit positions."""
    return [sum(1 << int(b) for b in part) for part in np.array_split(np.array(bits), n)]


def _kept_masks(bits: list[int]) -> list[int]:
    """Masks of which at least one shows no difference if at most three of the given bits differ."""
    return [sum(c) for c in itertools.combinations(_blocks(bits, 6), 3)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _keyed(fps: DataFrame, masks: Column) -> DataFrame:
    return fps.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value"))


def links(fps: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """A spanning forest (``a``, ``b``) of the links among distinct fingerprints (column ``fingerprint``)."""
    masks = _kept_masks(list(range(64)))
    keyed = _keyed(fps, F.array(*[F.lit(_signed(m)) for m in masks]))
    shared = keyed.groupBy("mask", "value").count().where("count > 1")
    met = keyed.join(shared, ["mask", "value"])
    finer = {m: _kept_masks([b for b in range(64) if not m >> b & 1]) for m in masks}
    refine = F.create_map(*[x for m in masks for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(m | f)) for f in finer[m]]))])
    rows = (met.where(F.col("count") <= crowded).select("mask", "value", "fingerprint")
            .unionByName(_keyed(met.where(F.col("count") > crowded).select("fingerprint", "mask"), refine[F.col("mask")])
                         .select("mask", "value", "fingerprint")))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(_signed(int(PIVOTS[0])))))
    return (rows.withColumn("near", near.cast("int")).repartition("mask", "value")
            .sortWithinPartitions("mask", "value", "near").mapInArrow(_compare, "a long, b long"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within equal keys; rows come sorted by key and by distance to the first pivot."""
    names = ("mask", "value", "fingerprint", "near")
    carry = [np.zeros(0, np.int64)] * 4
    for batch in batches:
        for first in range(0, batch.num_rows, 100_000):
            part = batch.slice(first, 100_000)
            mask, value, fp, near = (np.concatenate([c, part.column(n).to_numpy().astype(np.int64)]) for c, n in zip(carry, names, strict=True))
            group = np.cumsum(np.concatenate([[0], (mask[1:] != mask[:-1]) | (value[1:] != value[:-1])]))
            order = group * 128 + near
            end = np.searchsorted(order, order + MAX_BITS, side="right")
            bits = fp.view(np.uint64)
            table = np.bitwise_count(bits[:, None] ^ PIVOTS[None, :]).astype(np.int8)
            left, right = [], []
            i, step = np.arange(len(fp)), 1
            while len(i := i[i + step < end[i]]):
                j = i + step
                close = np.abs(table[i] - table[j]).max(axis=1) <= MAX_BITS
                a, b = i[close], j[close]
                same = np.bitwise_count(bits[a] ^ bits[b]) <= MAX_BITS
                left.append(fp[a[same]])
                right.append(fp[b[same]])
                if sum(map(len, left)) > 1_000_000:
                    left, right = ([x] for x in _forest(np.concatenate(left), np.concatenate(right)))
                step += 1
            if left:
                a, b = _forest(np.concatenate(left), np.concatenate(right))
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})
            rest = order >= order[-1] - MAX_BITS
            rest &= group == group[-1]
            carry = [x[rest] for x in (mask, value, fp, near)]


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every node to the smallest node it is connected with."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        if (root == before).all() and (root[left] == root[right]).all():
            break
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``root`` (the smallest connected node) for every node with an edge (``a``, ``b``).

    Alternates two steps until nothing moves: each node links its larger neighbours, then its smaller
    ones, to the smallest node it knows.  Every round is checkpointed to the shared folder, and a node
    with very many neighbours is only ever an aggregate or one side of a join that Spark can split."""
    shared_dir(edges.sparkSession)
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    seen = None
    for _ in range(max_rounds):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        now = small.select("e.*").where("a <> b").distinct().checkpoint()
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, crowded: int = CROWDED) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the document itself included.
    Repeated rows give repeated results; a null ``doc_id`` never names a group unless all ids in it are
    null; other columns of ``docs`` are ignored."""
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    fps = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(fps, crowded)).select(F.col("node").alias("fingerprint"), "root")
    placed = fps.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(first, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
