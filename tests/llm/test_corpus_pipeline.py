from odd_rows import DOC_SCHEMA, documents
from pyspark.sql import functions as F

import corpus_pipeline as C
from tradeloom.llm import piece_tokens
from tradeloom.llm.corpus_jobs import piece_model


def test_stages_take_odd_rows_and_keep_the_columns(spark):
    docs = documents(spark)
    for source in (docs, docs.where("false"), spark.createDataFrame([], DOC_SCHEMA)):
        for name, stage in C.STAGES[:-1]:
            assert stage(spark, source, "").columns == C.COLUMNS, name
        assert "n_tokens" in C.encode(spark, source, "").columns


def test_decisions_take_effect(spark):
    # The password is made up for the test.
    made = ["the cat sat on the mat and looked at the dog " * 3, "12 34", None, "the cat sat on the mat and looked at the dog " * 3, "le chat est sur la table, password=abcdefgh12"]
    docs = documents(spark, made, repeat=False)
    known = C.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in known.collect()) == [0, 9, 12]
    single = C.keep_one_of_near_copies(spark, known, "")
    assert sorted(r.doc_id for r in single.collect()) == [0, 12]
    masked = {r.doc_id: r for r in C.mask_secrets(spark, single, "").collect()}
    assert masked[12].text == "le chat est sur la table, [secret]" and masked[12].n_chars == 34
    assert {r.doc_id for r in C.mix_sources(spark, single, "").collect()} == {0, 12}


def test_texts_without_letters_go_whatever_is_labelled(spark):
    docs = documents(spark, ["12 34", "Größe", None, "漢字", "", "- 5 -"], repeat=False)
    for labelled in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        assert sorted(r.doc_id for r in C.keep_known_languages(spark, labelled, "").collect()) == [3, 9]


def test_one_row_of_each_group_stays(spark):
    cat, dog = "the cat sat on the mat and looked at the dog " * 3, "a dog ran over the field behind our old house " * 3
    rows = [(7, cat), (7, cat), (None, cat), (9, cat), (None, dog), (None, dog), (None, "one more text without an id"), (7, "another text with the same id")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    got = [(r.doc_id, r.text) for r in C.keep_one_of_near_copies(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(7, cat), (None, dog), *rows[-2:]], key=str)


def test_encoded_documents_carry_their_ids(spark):
    made = ["the cat sat on the mat", "Größe 漢字", "", None]
    library = piece_tokens.processor(piece_model())
    got = {r.doc_id: r.ids for r in C.encode(spark, documents(spark, made, repeat=False), "").collect()}
    assert got == {i * 3: library.encode(text or "") for i, text in enumerate(made)}


def test_whole_run(spark, small):
    got = C.run(spark, small)
    assert got.count() > 100 and got.where("n_corrected > 0").count() == 0
