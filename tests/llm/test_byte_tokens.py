import hashlib
import random

import pytest
import tiktoken
from odd_rows import DOC_SCHEMA, documents, texts

from tradeloom.llm import byte_tokens as B
from tradeloom.llm.corpus_jobs import byte_ranks


@pytest.fixture(scope="module")
def rank_file():
    return byte_ranks()


@pytest.fixture(scope="module")
def bpe(rank_file):
    return B.ByteBpe(B.read_ranks(rank_file))


@pytest.fixture(scope="module")
def library(rank_file):
    return tiktoken.Encoding("own", pat_str=B.SPLIT, mergeable_ranks=B.read_ranks(rank_file), special_tokens={})


def test_ids_equal_the_library(bpe, library):
    rnd = random.Random(4)
    alphabet = "   abcdeethinginga'srelvd\n\t 0129.,--==éß漢\x85\x1c🙂"
    made = [t or "" for t in texts()] + ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(80))) for _ in range(5000)]
    made += ["a" * 30000, "=-" * 5000, "the" * 4000, " " * 5000 + "x", "I'll we're 'tis"]
    for text in made:
        ids = bpe.encode(text).tolist()
        assert ids == library.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_joins_form_a_monoid(bpe):
    rnd = random.Random(5)
    some = lambda: bytes(rnd.choice(b"aaabethings ing==--\xc3\xa9") for _ in range(rnd.randrange(24)))
    for _ in range(5000):
        a, b, c = (bpe.encode_piece(some()) for _ in range(3))
        assert bpe.join(a, []) == bpe.join([], a) == a
        together = bpe.join(bpe.join(a, b), c)
        assert together == bpe.join(a, bpe.join(b, c)) == list(bpe._merge(bpe.decode(a + b + c)))


def test_documents(spark, rank_file, library):
    docs = documents(spark)
    by_id = {r.doc_id: r.text or "" for r in docs.collect()}
    got = B.encode_documents(docs, rank_file).collect()
    assert len(got) == docs.count()
    for r in got:
        ids = library.encode_ordinary(by_id[r.doc_id])
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (r.ids, r.n_tokens, r.ids_sha256) == (ids, len(ids), hashlib.sha256(packed).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(by_id[r.doc_id].encode()).hexdigest()
    assert B.encode_documents(spark.createDataFrame([], DOC_SCHEMA), rank_file, keep_ids=False).count() == 0


def test_incomplete_vocabulary():
    with pytest.raises(ValueError):
        B.ByteBpe({b"a": 0})
