"""Mixing sources to target weights.

Each source gets a budget of words.  Complete epochs (every document once) come first; what is left of the
budget is filled by weighted sampling without replacement: each document draws an exponential key whose
rate is its quality weight, and documents are taken in key order until the budget is spent.

Order and running sums need no single task per source: keys fall into ranges, ranges are summed first, and only
documents within one range are sorted together.  Ranges are equally wide in the logarithm of the key.  An exponential key's
logarithm is spread alike for every rate, with at most 1/e of all keys per unit, so ranges stay small whatever the weights are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_EPOCHS = 2
#: A range of keys holds no more than one in so many documents of a source, give or take chance.
KEY_RANGES = 4096
WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: Column) -> Column:
    """Words separated by space and the controls tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: Column, size: Column) -> Column:
    """A sampling weight from 0.1 to 1: lower the more markup-like symbols a text has per word."""
    symbols = F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0))
    return F.greatest(F.lit(0.1), 1 - symbols / (3.0 * F.greatest(size, F.lit(1))))


def key_range(key: Column) -> Column:
    """The range of an exponential key; ranges rise with keys."""
    return F.floor(F.log(F.greatest(key, F.lit(1e-300))) * (KEY_RANGES / math.e))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add each source's ``target`` to ``source`` and ``source_size`` (one row per source).

    Sources in code-point order (null last) take the weights in turn and split ``share`` times all words by
    weight.  No target exceeds ``max_epochs`` times its source; the excess goes to the others by weight.  With
    sources sorted by cap per weight, the common level is the greatest one that any prefix of capped sources
    leaves for the rest.  The windows here run over one row per source."""
    named = Window.orderBy(F.asc_nulls_last("source"))
    filled = Window.orderBy("_ratio", F.asc_nulls_last("source"))
    every = Window.partitionBy()
    turns = F.array(*[F.lit(float(w)) for w in weights])
    return (sizes.withColumn("_weight", F.get(turns, (F.row_number().over(named) - 1) % len(weights)))
            .withColumn("_cap", F.col("source_size") * float(max_epochs)).withColumn("_ratio", F.col("_cap") / F.col("_weight"))
            .withColumn("_all", F.sum("source_size").over(every) * float(share))
            .withColumn("_level", (F.col("_all") - F.sum("_cap").over(filled.rowsBetween(Window.unboundedPreceding, 0)) + F.col("_cap"))
                        / F.sum("_weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("target", F.when(F.col("_all") >= F.sum("_cap").over(every), F.col("_cap"))
                        .otherwise(F.least("_cap", F.max("_level").over(every) * F.col("_weight"))))
            .select("source", "source_size", "target"))


def mix(docs: DataFrame, carry: Sequence[str] = ("doc_id",), seed: int = 0, weights: Sequence[float] = WEIGHTS,
        share: float = SHARE, max_epochs: float = MAX_EPOCHS, quality: Column | None = None) -> DataFrame:
    """How many words the mix takes from every document.

    ``quality`` is a positive weight per document, such as a model's score; by default it is ``text_quality``.

    Returns ``doc`` (a struct of the ``carry`` columns), ``size``, ``source_size``, ``target`` and ``taken`` (words, repeats
    counted).  The document at the budget's edge gives only the words that still fit, so a source meets its
    target to the word.  Keys are hashes of id and text: reruns agree, and rows equal in both are
    interchangeable.  Null and empty texts have size 0 and are never taken."""
    size = word_count(F.col("text"))
    unit = (F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND((1 << 53) - 1) + 0.5) / float(1 << 53)
    rows = docs.select(F.struct(*carry).alias("doc"), F.col("source").cast("string").alias("source"), size.alias("size"),
                       (-F.log(unit)).alias("_draw"), (text_quality(F.col("text"), size) if quality is None else quality).alias("_quality"))
    rows = rows.withColumn("_key", F.col("_draw") / F.col("_quality")).select(
        "doc", "size", "_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"),
        key_range(F.col("_key")).alias("_range"))
    ranges = rows.groupBy("_source", "_range").agg(F.sum("size").alias("_words"))
    sources = (ranges.groupBy("_source").agg(F.sum("_words").alias("source_size"))
               .withColumn("source", F.when(F.col("_source") != "", F.substring("_source", 2, 1 << 30))))
    targets = source_targets(sources.select("source", "source_size"), weights, share, max_epochs).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"), "source_size", "target")
    before = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    budgets = (ranges.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0))).drop("_words")
               .join(targets, "_source"))
    inside = Window.partitionBy("_source", "_range").orderBy("_key", "size").rowsBetween(Window.unboundedPreceding, 0)
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    left = F.round(F.col("target") - epochs * F.col("source_size")) - F.col("_before") - F.col("_upto") + F.col("size")
    return (rows.withColumn("_upto", F.sum("size").over(inside)).join(budgets, ["_source", "_range"])
            .select("doc", "size", "source_size", "target",
                    (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", left))).cast("long").alias("taken")))
