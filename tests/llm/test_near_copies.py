import random

import pytest
import xxhash
from odd_rows import DOC_SCHEMA, documents, texts
from pyspark.sql import functions as F

from tradeloom.llm import near_copies as N


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest member reachable over links of at most three bits, by comparing all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_fingerprints_and_groups_equal_all_pairs(spark):
    docs = documents(spark)
    prints = {r.doc_id: plain_simhash(r.text) for r in docs.collect()}
    got = N.near_copy_groups(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == prints
    assert all(len(r.fingerprint) == 16 for r in got)
    assert {r.doc_id: r.component_id for r in got} == groups(prints)
    assert len({i for i in groups(prints).values()}) < len(prints)


@pytest.mark.parametrize("crowded", [2, 4096])
def test_links_connect_what_all_pairs_connect(spark, crowded):
    rnd = random.Random(5)
    found = set()
    for _ in range(25):
        x = rnd.getrandbits(64)
        for _ in range(rnd.choice([1, 3, 12])):
            found.add(x)
            for _ in range(rnd.choice([1, 3, 4, 5])):
                x ^= 1 << rnd.randrange(64)
    prints = {(f - (1 << 64) if f >> 63 else f): f for f in found}
    fps = spark.createDataFrame([(i,) for i in prints], "fingerprint long")
    roots = {r.node: r.root for r in N.components(N.links(fps, crowded)).collect()}
    assert {i: roots.get(i, i) for i in prints} == groups(prints)


def test_long_chain_becomes_one_component(spark):
    edges = spark.range(200).select(((F.col("id") * 37) % 199).alias("a"), (((F.col("id") + 1) * 37) % 199).alias("b"))
    assert {r.root for r in N.components(edges).collect()} == {0}


def test_empty_and_null_ids(spark):
    assert N.near_copy_groups(spark.createDataFrame([], DOC_SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "one two three four"), (7, "one two three four"), (None, "alone")], "doc_id long, text string")
    assert sorted((r.doc_id or -1, r.component_id) for r in N.near_copy_groups(docs).where("component_id is not null").collect()) == [(-1, 7), (7, 7)]
    assert len(texts()) > 40
