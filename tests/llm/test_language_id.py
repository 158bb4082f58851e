from odd_rows import DOC_SCHEMA, documents
from pyspark.sql import functions as F

from tradeloom.llm import language_id as L
from tradeloom.llm.corpus_jobs import document_languages


def test_held_out_documents_are_told_apart(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    got = document_languages(spark, small)
    assert got.count() == docs.count()
    right = got.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    assert got.where("score < 0 or score > 1").count() == 0


def test_texts_without_letters_are_undetermined(spark):
    docs = documents(spark, ["the cat and the dog " * 5, "le chat et le chien " * 5, None, "", "12 + 34 = 46 !", "the cat", "le chat", "ß", "x" * 9000])
    got = {r.doc_id: r.lang_pred for r in L.predict(docs, L.learn(docs)).collect()}
    assert [got[i * 3] for i in (2, 3, 4)] == ["und"] * 3
    assert got[15] == "fr" or got[15] == "en"
    assert "und" not in {got[0], got[3], got[21], got[24]}


def test_a_text_does_not_change_with_its_neighbours(spark):
    docs = documents(spark)
    profiles = L.learn(docs)
    alone = documents(spark, ["A b"], repeat=False)
    many = documents(spark, ["A b", "", "zz top", None, "q"], repeat=False)
    one = L.predict(alone, profiles).first()
    assert one in L.predict(many, profiles).collect()


def test_empty_tables(spark):
    none = L.learn(spark.createDataFrame([], DOC_SCHEMA))
    assert none.langs == []
    assert {r.lang_pred for r in L.predict(documents(spark), none).collect()} == {"und"}
    assert L.with_language(documents(spark), L.learn(documents(spark))).columns == documents(spark).columns
