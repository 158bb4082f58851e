import hashlib
import random

import pyarrow as pa
import pytest
from odd_rows import DOC_SCHEMA, documents, texts

from tradeloom.llm import piece_tokens as P
from tradeloom.llm.corpus_jobs import piece_model


@pytest.fixture(scope="module")
def model():
    return piece_model()


def test_ids_equal_the_library(model):
    rnd = random.Random(3)
    alphabet = "  ▁▁abcdefghijklmnopqrstuvwxyzéß漢\n\t\x00🙂0123.,<>" + "the" * 9
    made = [t or "" for t in texts()] + ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(60))) for _ in range(3000)]
    table, library = P.merges(model), P.processor(model)
    ids, corrected = P.encode(pa.array(made), table, library)
    assert [x.tolist() for x in ids] == library.encode(made)
    assert corrected.sum() == 0


def test_digests(spark, model):
    docs = documents(spark)
    library = P.processor(model)
    by_id = {r.doc_id: library.encode(r.text or "") for r in docs.collect()}
    got = P.encode_documents(docs, model).collect()
    assert len(got) == docs.count()
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for r in got:
        ids = by_id[r.doc_id]
        assert (r.ids, r.n_tokens, r.ids_sha256, r.decoded_sha256) == (ids, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
    assert P.encode_documents(spark.createDataFrame([], DOC_SCHEMA), model, keep_ids=False).count() == 0
