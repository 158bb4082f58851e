"""Health of the live feeds: when one of them fell silent, and whether the others did too."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SILENCE_SECONDS = 30
_DAY = 86_400_000_000


def outages(records: DataFrame, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Every stretch of more than ``silence_seconds`` between two successive records (``topic``, ``timestamp``) of a topic.

    ``live_topics`` counts the other topics with a record strictly inside it; none points to a general outage.

    Records are first reduced to the ends of slots as long as the silence: no gap lies within a slot, so only slots and not
    records are put in order.  A topic has no record inside a gap exactly if one of its own gaps covers it, counting the time
    before its first and after its last record; such gaps are looked up day by day."""
    width, at = silence_seconds * 1_000_000, F.unix_micros("timestamp")
    slots = records.select("topic", at.alias("at")).groupBy("topic", F.call_function("div", F.col("at") - F.pmod("at", F.lit(width)), F.lit(width)).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"))
    in_order = Window.partitionBy("topic").orderBy("slot")
    gaps = slots.select("topic", F.lag("last").over(in_order).alias("start"), F.col("first").alias("end")).where(F.col("end") - F.col("start") > width)

    bounds = slots.groupBy("topic").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    whole = bounds.agg(F.min("first").alias("least"), F.max("last").alias("most"), F.count("*").alias("topics"))
    edges = bounds.crossJoin(F.broadcast(whole)).select("topic", F.explode(F.array(  # one row: the ends of all records
        F.struct(F.col("least").alias("start"), F.col("first").alias("end")), F.struct(F.col("last").alias("start"), F.col("most").alias("end")))).alias("e"))
    day = lambda c: F.floor(F.col(c) / _DAY)
    silent = gaps.unionByName(edges.select("topic", "e.*").where("start < end")).select(
        F.col("topic").alias("other"), F.col("start").alias("from"), F.col("end").alias("to"), F.explode(F.sequence(day("start"), day("end"))).alias("day"))
    covered = gaps.withColumn("day", day("start")).join(silent, "day").where(
        (F.col("other") != F.col("topic")) & (F.col("from") <= F.col("start")) & (F.col("to") >= F.col("end")))
    covered = covered.groupBy("topic", "start").agg(F.count_distinct("other").alias("silent"))
    return gaps.join(covered, ["topic", "start"], "left").crossJoin(F.broadcast(whole.select("topics"))).select(
        "topic", F.timestamp_micros("start").alias("silent_from"), F.timestamp_micros("end").alias("silent_until"),
        ((F.col("end") - F.col("start")) / 1e6).alias("seconds"), (F.col("topics") - 1 - F.coalesce("silent", F.lit(0))).cast("int").alias("live_topics"))
