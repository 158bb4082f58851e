"""Corpus jobs: the operators of this subpackage applied to whole stored tables.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds ``documents``, ``pages`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm import byte_tokens, collocations, language_id, near_copies, page_text, piece_tokens, quality_rules, secret_scan, source_mixing, toxicity, warc_bundles, winnowing
from tradeloom.session import job_dir
from tradeloom.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
#: Rules whose findings are also reported on their own.
BASE_KINDS = ("assign", "access", "hex")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents by a hash of the id, kept from learning; false for null."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def _vocabulary(path: str | None, name: str) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_model(path: str | None = None) -> bytes:
    """The SentencePiece vocabulary's content; by default from the folder that ``TOKENIZER_DIR`` names."""
    return _vocabulary(path, PIECE_MODEL)


def byte_ranks(path: str | None = None) -> bytes:
    """The byte-level vocabulary's content; by default from the folder that ``TOKENIZER_DIR`` names."""
    return _vocabulary(path, BYTE_RANKS)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, read the archives back and list the records."""
    folder = job_dir(spark, "page_archive")
    warc_bundles.write_bundles(read_table(spark, data_dir, "pages"), folder)
    return warc_bundles.read_bundles(spark, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and a keep or drop verdict for every document; the trusted text is what labels call good."""
    docs = read_table(spark, data_dir, "documents")
    trusted = quality_rules.trusted_ids(read_table(spark, data_dir, "labels"))
    return quality_rules.judge(docs, quality_rules.fit_ratios(docs, trusted))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_copies.near_copy_groups(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the two thirds that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = language_id.predict(docs, language_id.learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def edited_copy_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return winnowing.compare_with_successor(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return source_mixing.mix(read_table(spark, data_dir, "documents")).select("doc.doc_id", "size", "source_size", "target", "taken")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract(read_table(spark, data_dir, "pages"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels of the two thirds that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    model = toxicity.fit(toxicity.labelled_sample(docs, labels))
    return toxicity.score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's piece ids and of the text decoded from them."""
    return piece_tokens.encode_documents(read_table(spark, data_dir, "documents"), piece_model(), keep_ids=False)


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and their places."""
    found = secret_scan.secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"), job_dir(spark, "secret_ledger"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_digest(base), 256).alias("base_sha256"), _digest(F.col("spans")).alias("spans"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language that occur together most beyond what their parts suggest."""
    return collocations.mine(read_table(spark, data_dir, "documents"))


def document_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's byte-level ids and of the text decoded from them."""
    return byte_tokens.encode_documents(read_table(spark, data_dir, "documents"), byte_ranks(), keep_ids=False)
