import re
from collections import Counter

from odd_rows import DOC_SCHEMA, documents, texts

from tradeloom.llm import quality_rules as Q

WORD = re.compile("[^\x20\x09-\x0d]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    seen, lines = set(), 0
    for line in text.split("\n"):
        lines += bool(WORD.search(line)) and line in seen
        seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    n = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(covered), failed


def test_statistics_equal_a_plain_reading(spark):
    docs = documents(spark, texts() + ["#a $b\n" * 30, "x <&> y | z"])
    labels = spark.createDataFrame([(0, 1), (3, 0), (9, None)], "doc_id long, quality int")
    got = Q.judge(docs, Q.fit_ratios(docs, Q.trusted_ids(labels))).collect()
    by_id = {r.doc_id: r.text for r in docs.collect()}
    assert len(got) == docs.count()
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(by_id[r.doc_id]), by_id[r.doc_id]
        assert not (r.base_failed and r.kept)


def test_texts_unlike_the_trusted_ones_are_dropped(spark):
    clean = ["plain words about %s and other things that people write of in the evening %d " % (w, i) * 9 for i, w in enumerate(["rain", "corn", "sea", "wood"] * 5)]
    good = [" ".join(f"{w}{i}" for i, w in enumerate(t.split())) for t in clean]
    junk = [" ".join(f"{w}%%##" for w in t.split()) for t in good[:4]]
    docs = documents(spark, good + junk, repeat=False)
    labels = spark.createDataFrame([(i * 3, 1) for i in range(0, 20, 2)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in Q.judge(docs, Q.fit_ratios(docs, Q.trusted_ids(labels))).collect()}
    assert [kept[i * 3] for i in range(24)] == [True] * 20 + [False] * 4


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOC_SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    ratios = Q.fit_ratios(none, Q.trusted_ids(labels))
    assert Q.judge(none, ratios).count() == 0
    assert {r.log_ratio for r in Q.judge(documents(spark), ratios).collect()} == {0.0}
