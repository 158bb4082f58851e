import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradeloom.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>, score int, vector string, summary string"


def brute(rows, is_anchor, positives, negatives, low, high):
    """Every pair scored in plain Python; of rows with one id the best counts."""
    good = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = max(len(v) for *_, v in good)
    good = [(i, label, v + [0] * (width - len(v))) for i, label, v in good]
    anchors = {}
    for i, label, v in sorted(good):
        if is_anchor(i):
            anchors.setdefault(i, (label, v))
    out = []
    for a, (label, v) in anchors.items():
        same, other = {}, {}
        for i, its, w in good:
            if i != a:
                side, score = same if its == label else other, sum(x * y for x, y in zip(v, w))
                side[i] = max(score, side.get(i, score))
        best = lambda side: sorted(side.items(), key=lambda x: (-x[1], x[0]))
        for p, top in best(same)[:positives]:
            inside = [(i, s) for i, s in best(other) if low * top <= 100 * s <= high * top]
            out += [(a, p, k + 1, i, top, s) for k, (i, s) in enumerate(inside[:negatives])]
    return sorted(out)


def as_float32(rows):
    return [(i, label, v and [x if x is None else float(np.float32(x)) for x in v], *rest) for i, label, v, *rest in rows]


def vectors(n, labels, seed, width=20):
    rnd = random.Random(seed)
    centres = [[rnd.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    return [(i, rnd.randrange(labels), [rnd.choice((0.5, 1)) * c + rnd.gauss(0, 0.3) for c in rnd.choice(centres)], 1, "x", None) for i in range(n)]


@pytest.mark.parametrize("block", [4096, 7])
def test_equals_scoring_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(H, "BLOCK", block)
    monkeypatch.setattr(H, "PAIRS", 640)  # many small slices, so that thresholds of earlier ones take effect
    rows = vectors(600, 3, 1)
    rows += [(1000 + i, 0, rows[5][2], 1, "x", None) for i in range(12)]  # ties
    rows += [rows[20], rows[33], (40, 1, rows[41][2], 1, "x", None)]  # repeated ids
    rows += [(None, 1, [1.0], 1, "x", None), (2000, None, [1.0], 1, "x", None), (2020, 1, None, 1, "x", None), (2040, 1, [], 1, "x", None),
             (2060, 1, [1.0, None], 1, "x", None), (2080, 1, [math.nan, 1.0], 1, "x", None), (2100, 1, [math.inf], 1, "x", None), (2120, 2, [3.0, -1.0], 1, "x", None)]
    rows = as_float32(rows)
    got = H.mine(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 20 == 0)
    expected = brute(rows, lambda i: i % 20 == 0, 5, 10, 30, 90)
    assert len(expected) > 500
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_bounds_hold_and_tell_pairs_apart():
    rnd = np.random.default_rng(2)
    a, b = np.floor(rnd.normal(0, 60, (200, 32))), np.floor(rnd.normal(0, 60, (150, 32)) + np.repeat([[50], [-50]], 75, 0))
    exact = a @ b.T
    width = []
    for (mean, spread), (b_mean, b_spread) in zip(H._levels(H.summarise(a)), H._levels(H.summarise(b))):
        centre, radius = mean @ b_mean.T, spread @ b_spread.T
        assert (np.abs(exact - centre) <= radius + 1e-6).all()
        width.append(radius.mean())
    assert width[1] < width[0]


def test_without_rows_or_partners(spark):
    for rows in ([], [(0, 1, [1.0, 2.0], 1, "x", None)], [(0, None, [1.0], 1, "x", None)]):
        assert H.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect() == []
