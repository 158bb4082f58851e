import base64
import hashlib
import random

import pytest
from odd_rows import DOC_SCHEMA, documents, texts

from tradeloom.llm import winnowing as W
from tradeloom.llm.corpus_jobs import edited_copy_likeness


def plain_positions(text, gram, window):
    """Positions chosen by looking at every window on its own."""
    gram = min(gram, len(text))
    value = {p: W.winnow(text[p:p + gram], gram, 1).hashes[0] for p in range(len(text) - gram + 1)}
    window = min(window, len(value))
    return sorted({min(range(s, s + window), key=lambda p: (value[p], -p)) for s in range(len(value) - window + 1)})


@pytest.mark.parametrize("text", ["abcabcabcabcabcabc", "aaaaaaaaaaaaaaa", "short", "x", "Größe und Maß, 漢字漢字 🙂🙂🙂 end"])
def test_kept_positions(text):
    assert W.winnow(text, 4, 5).positions.tolist() == plain_positions(text, 4, 5)


def test_shared_passages_share_an_entry():
    rnd = random.Random(2)
    word = lambda n: "".join(rnd.choice("abcdefgh ") for _ in range(n))
    for _ in range(50):
        passage = word(W.GRAM + W.WINDOW - 1)
        a, b = W.winnow(word(rnd.randrange(300)) + passage + word(200)), W.winnow(word(500) + passage)
        assert set(a.hashes) & set(b.hashes)


def test_short_texts_are_like_their_edited_copies():
    rnd = random.Random(3)
    word = lambda n: "".join(rnd.choice("abcdefgh ") for _ in range(n))
    for n in range(8, 80):
        for _ in range(10):
            text = word(n)
            edited = text[:n - n // 3] + word(n // 3)
            assert W.likeness(W.winnow(text), W.winnow(edited)) > 0, (text, edited)


def test_digests_stand_for_entries(spark):
    docs = documents(spark, ["one text of some words", None], repeat=False)
    whole, short = ({r.doc_id: r for r in W.compare_with_successor(docs, keep_entries=x).collect()} for x in (True, False))
    for i, r in whole.items():
        assert short[i].fingerprint == hashlib.sha256(base64.b64decode(r.fingerprint)).hexdigest()
        assert short[i].edited_fingerprint == hashlib.sha256(base64.b64decode(r.edited_fingerprint)).hexdigest()
        assert short[i].near_edited == r.near_edited


def test_job_returns_the_fingerprints_themselves(spark, scratch):
    docs = documents(spark, ["one text of some words", "another text of other words", None], repeat=False)
    docs.write.parquet(scratch + "/documents.parquet")
    texts_by_id = {r.doc_id: r.text or "" for r in docs.collect()}
    got = {r.doc_id: r.fingerprint for r in edited_copy_likeness(spark, scratch).collect()}
    assert got == {i: W.winnow(text).text() for i, text in texts_by_id.items()}


@pytest.mark.parametrize("n_parts", [1, 4, 40])
def test_every_document_meets_its_successor(spark, n_parts):
    made = [t for t in texts() if t is None or len(t) < 3000]
    docs = documents(spark, made, repeat=False)
    spark.conf.set("spark.sql.shuffle.partitions", n_parts)
    got = {r.doc_id: r for r in W.compare_with_successor(docs).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", 4)
    assert len(got) == len(made)
    for i, text in enumerate(made):
        text, after = text or "", made[i - 1] or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        r = got[i * 3]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (W.winnow(text).text(), W.winnow(edited).text())
        assert r.near_next == W.likeness(W.winnow(text), W.winnow(after)) and 0 <= r.near_edited <= 1


def test_repeated_null_and_missing_rows(spark):
    assert W.compare_with_successor(spark.createDataFrame([], DOC_SCHEMA)).count() == 0
    assert W.compare_with_successor(documents(spark)).count() == documents(spark).count()
    docs = spark.createDataFrame([(None, "abc"), (1, "abcdef"), (None, "xyz")], "doc_id long, text string")
    assert W.compare_with_successor(docs).count() == 3
    alone = W.compare_with_successor(docs.where("doc_id = 1")).first()
    assert alone.near_next == 1 and alone.edited_sha256 == hashlib.sha256(b"abcdab").hexdigest()
    assert W.compare_with_successor(docs.where("doc_id is null")).count() == 2
