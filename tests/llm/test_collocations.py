import random
import re
from collections import Counter

import numpy as np
import pytest
from odd_rows import DOC_SCHEMA, documents

from tradeloom.llm import collocations as C


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute(rows, least, best):
    """The definition read plainly, with Python's whole numbers."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        f = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            f.update(tuple(words[i:i + k]) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    out = []
    for lang, f in counts.items():
        n, found = totals[lang], []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        for p, a in candidates.items():
            if p not in held:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(found)[:best], 1)]
    return sorted(out)


def made_up(seed, n=300):
    rnd = random.Random(seed)
    vocabulary = ["the", "The", "of", "new", "york", "city", "in", "São", "漢字", "x\xa0y", "a"] + [f"w{i}" for i in range(40)]
    phrases = ["new york city hall now", "of the", "in\tthe  end", "são paulo", "a a a a a a a"]
    piece = lambda: " ".join(rnd.choice(phrases) if rnd.random() < 0.3 else rnd.choice(vocabulary) for _ in range(rnd.randrange(12)))
    return ["".join(piece() + rnd.choice([". ", ", ", "\n", "\r\n", "?", " - ", "\x0b"]) for _ in range(rnd.randrange(15))) for _ in range(n)]


@pytest.mark.parametrize("slots, share", [(1 << 24, 1000), (8, 1000), (1 << 24, 4)])
def test_equals_the_plain_definition(spark, monkeypatch, slots, share):
    """Also with slots that many pairs share, and with nothing or nearly everything routed by more words."""
    monkeypatch.setattr(C, "SLOTS", slots)
    monkeypatch.setattr(C, "HOT_SHARE", share)
    monkeypatch.setattr(C, "SORTED_ROWS", 500)
    docs = documents(spark, made_up(1) + ["", None, " . ", "new york city hall now"] + ["same words here again and again"] * 60)
    rows = [(r.lang, r.text) for r in docs.collect()]
    for least, best in ((8, 2000), (30, 5)):
        expected = brute(rows, least, best)
        assert len(expected) > 8
        assert sorted(tuple(r) for r in C.mine(docs, least, best).collect()) == expected


def test_quicksort_counts_starts():
    rnd = np.random.default_rng(3)
    words = rnd.integers(0, 4, (3000, 4)).astype(np.int32)
    words[np.arange(4) >= rnd.integers(1, 5, 3000)[:, None]] = -1
    weight = rnd.integers(1, 4, 3000)
    expected = Counter()
    for w, n in zip(words.tolist(), weight.tolist()):
        for k in range(1, 5):
            if w[k - 1] >= 0:
                expected[tuple(w[:k])] += n
    found = {tuple(words[row, :depth].tolist()): n for row, depth, n in C.sort_suffixes(words, weight, 40)}
    assert found == {k: n for k, n in expected.items() if n >= 40}


def test_no_documents(spark):
    assert C.mine(spark.createDataFrame([], DOC_SCHEMA)).collect() == []
    assert C.mine(documents(spark, ["", None, "one two"])).collect() == []
