import re
from collections import defaultdict

from odd_rows import DOC_SCHEMA, documents
from pyspark.sql import functions as F

from tradeloom.llm import source_mixing as M


def targets(sizes, weights, share, epochs):
    """Fill by weight, cap, and share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > epochs * sizes[s]}
        if not over:
            return out | {s: weight[s] * level for s in open_}
        for s in over:
            out[s] = epochs * sizes[s]
            left -= out[s]
        open_ -= over
    return out


def test_sources_meet_their_targets(spark):
    docs = documents(spark)
    size = lambda t: len(re.findall("[^\x20\x09-\x0d]+", t or ""))
    sizes = defaultdict(int)
    for r in docs.collect():
        sizes[r.source] += size(r.text)
    want = targets(sizes, M.WEIGHTS, M.SHARE, M.MAX_EPOCHS)
    got = M.mix(docs, carry=["doc_id", "source", "text", "size"]).collect()
    assert len(got) == docs.count()
    taken = defaultdict(int)
    for r in got:
        assert r["size"] == size(r.doc.text) and 0 <= r.taken <= 2 * r["size"]
        assert r.source_size == sizes[r.doc.source] and abs(r.target - want[r.doc.source]) < 1e-6 * r.target + 1e-9
        taken[r.doc.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert sorted(got) == sorted(M.mix(docs.repartition(5), carry=["doc_id", "source", "text", "size"]).collect())


def test_complete_epochs_come_first_and_quality_counts(spark):
    docs = spark.createDataFrame([(i, ("word " if i % 2 else "w#% ") * 10, "s") for i in range(2000)], "doc_id long, text string, source string")
    got = M.mix(docs, share=1.25, weights=[1]).collect()
    assert all(r["size"] <= r.taken <= 2 * r["size"] for r in got)
    twice = [r.doc.doc_id % 2 for r in got if r.taken == 20]
    assert 499 <= len(twice) <= 500 and sum(twice) > 270


def test_key_ranges_stay_small_for_any_quality(spark):
    key = -F.log(1 - F.rand(5)) / F.when(F.col("id") % 3 == 0, 0.1).when(F.col("id") % 3 == 1, 0.17).otherwise(25.0)
    ranges = spark.range(1_000_000).select(key.alias("key")).groupBy(M.key_range(F.col("key")).alias("range")).agg(
        F.count("*").alias("n"), F.min("key").alias("least"), F.max("key").alias("most")).orderBy("range").collect()
    assert max(r.n for r in ranges) < 2 * 1_000_000 / M.KEY_RANGES
    assert all(a.most < b.least for a, b in zip(ranges, ranges[1:]))


def test_a_given_quality_decides_who_is_taken(spark):
    docs = spark.createDataFrame([(i, "word " * 10, "s", 9.0 if i % 2 else 0.5) for i in range(2000)], "doc_id long, text string, source string, trust double")
    got = M.mix(docs, share=0.25, weights=[1], quality=F.col("trust")).where("taken > 0").collect()
    assert 500 <= len(got) <= 501 and sum(r.doc.doc_id % 2 for r in got) > 440


def test_empty_tables(spark):
    assert M.mix(spark.createDataFrame([], DOC_SCHEMA)).count() == 0
    empty = spark.createDataFrame([(1, None, None), (2, "", "a")], "doc_id long, text string, source string")
    assert {(r["size"], r.taken) for r in M.mix(empty).collect()} == {(0, 0)}
