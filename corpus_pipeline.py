"""From raw documents to tokens: five stages, each written as Parquet before the next reads it.

1. ``language_id``: documents whose language cannot be told go.
2. ``near_copies``: of each group of near copies one row stays, that with the smallest id.
3. ``secret_scan``: secrets in texts are masked.
4. ``source_mixing``: documents are repeated or left out so that sources meet their share of words.
5. ``piece_tokens``: what is left is encoded.

All stages but the last return the columns of ``documents``.  Every stage learns from its own input only.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm import language_id, near_copies, piece_tokens, secret_scan, source_mixing
from tradeloom.llm.corpus_jobs import piece_model
from tradeloom.session import job_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is missing or has no letter.

    Profiles are learned from all labelled documents.  Without any there is nothing to compare with, and every text with a letter passes."""
    profiles = language_id.learn(docs)
    if not profiles.langs:
        return docs.select(*COLUMNS).where(F.col("text").rlike(r"\p{L}"))
    found = language_id.with_language(docs.select(*COLUMNS), profiles, "found")
    return found.where(F.col("found") != language_id.UNDETERMINED).select(*COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row of each near-copy group: the smallest id's, and of several with that id the one whose hash is least.

    Groups are formed over hashes of id and text, since ids may repeat or be missing."""
    rows = docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("row"))
    groups = near_copies.near_copy_groups(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id").distinct()
    ids = rows.groupBy("row").agg(F.min("doc_id").alias("doc_id"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    first = groups.join(ids, "row").groupBy("component_id").agg(F.min(order).alias("first")).select("first.row")
    return rows.join(first, "row", "left_semi").dropDuplicates(["row"]).select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by a mask; documents stay."""
    found = secret_scan.secrets(docs, job_dir(spark, "secret_ledger"), carry=("text", "lang", "source"))
    text = secret_scan.redact(F.col("text"), F.col("spans"))
    return found.select("doc_id", text.alias("text"), "lang", "source", F.length(text).cast("long").alias("n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents to meet the sources' shares; one at a budget's edge stays whole."""
    mixed = source_mixing.mix(docs, carry=COLUMNS)
    copies = F.ceil(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    return mixed.where("taken > 0").select("doc", F.explode(F.array_repeat(F.lit(0), copies))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document: ``doc_id``, its token ids, their count and digests."""
    return piece_tokens.encode_documents(docs, piece_model())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("piece_tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = spark.read.parquet(posixpath.join(sf_dir, "documents.parquet"))
    folder = job_dir(spark, "corpus_pipeline")
    for i, (name, stage) in enumerate(STAGES):
        path = posixpath.join(folder, f"{i}_{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
