"""Ticker poll responses and order-book frames: relays, instrument catalog, listing history, health.

Ticker bodies look like ``{"code": "0", "msg": "", "data": [{"instType", "instId", ...}, ...]}``;
only ``data[].instType`` and ``data[].instId`` are read.  Order-book frames are forwarded whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeloom.functions import is_decimal_text, utc_day
from tradeloom.operators.ingest import is_whole_json

OK_STATUS = 200
INSTRUMENT_TYPES = ("SPOT", "SWAP", "FUTURES", "OPTION")
TICKER_BODY = T.StructType([T.StructField("data", T.ArrayType(T.MapType(T.StringType(), T.StringType())))])


def with_listing(responses: DataFrame) -> DataFrame:
    """Adds ``_data``: the body's data array (elements as maps), null unless the body is JSON with
    a data array."""
    return responses.withColumn("_data", F.when(is_whole_json("body"), F.from_json("body", TICKER_BODY)["data"]))


def relay_snapshots(responses: DataFrame) -> DataFrame:
    """Successful polls (status 200, body is JSON), bodies unchanged; failed polls are dropped."""
    return responses.where((F.col("status") == OK_STATUS) & is_whole_json("body")) \
        .select("fetched_at", "inst_type", "body")


def latest_listings(responses: DataFrame, types=INSTRUMENT_TYPES) -> DataFrame:
    """Per requested instrument type, the latest successful poll with a data array (ties: the
    smallest body), one row per data element in order: inst_type, position, instType, instId."""
    ok = with_listing(responses).where(
        (F.col("status") == OK_STATUS) & F.col("_data").isNotNull() & F.col("inst_type").isin(*types))
    w = Window.partitionBy("inst_type").orderBy(F.col("fetched_at").desc(), F.col("body").asc())
    latest = ok.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return latest.select("inst_type", F.posexplode("_data").alias("position", "_e")).select(
        "inst_type", "position", F.col("_e")["instType"].alias("instType"), F.col("_e")["instId"].alias("instId"))


def listing_history(responses: DataFrame) -> DataFrame:
    """Per (instType, instId) ever listed by a successful poll: first and last poll time and the
    number of polls listing it (a body listing it twice counts once; repeated polls count)."""
    ok = with_listing(responses).where((F.col("status") == OK_STATUS) & F.col("_data").isNotNull())
    pairs = F.array_distinct(F.transform(
        F.col("_data"), lambda e: F.struct(e["instType"].alias("instType"), e["instId"].alias("instId"))))
    listed = ok.select("fetched_at", F.explode(pairs).alias("_p")).select(
        "fetched_at", "_p.instType", "_p.instId")
    return (listed.where(F.col("instType").isNotNull() & F.col("instId").isNotNull())
            .groupBy("instType", "instId")
            .agg(F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
                 F.count(F.lit(1)).alias("polls")))


def quotes(responses: DataFrame) -> DataFrame:
    """Last prices by poll: ``inst_type``, ``fetched_at``, ``instId``, ``last``.

    Of polls equal in type and time only the one with the smallest body counts, and of an instrument quoted twice in a body
    the first numeric quote."""
    polls = (with_listing(responses).where((F.col("status") == OK_STATUS) & F.col("_data").isNotNull())
             .groupBy("inst_type", "fetched_at").agg(F.min("body").alias("body")))
    quoted = with_listing(polls).select("inst_type", "fetched_at", F.posexplode("_data").alias("position", "_e")).select(
        "inst_type", "fetched_at", "position", F.col("_e")["instId"].alias("instId"),
        F.when(is_decimal_text(F.col("_e")["last"]), F.col("_e")["last"].try_cast("double")).alias("last"))
    return (quoted.where("instId is not null and last is not null").groupBy("inst_type", "fetched_at", "instId")
            .agg(F.min_by("last", "position").alias("last")))


def swap_premium(responses: DataFrame) -> DataFrame:
    """Every swap quote beside its pair's latest spot quote at or before it.

    Both kinds of quotes run through one window per pair, so nothing is joined."""
    ending = "-SWAP"
    swap = (F.col("inst_type") == "SWAP") & F.col("instId").endswith(ending)
    both = quotes(responses).where(swap | (F.col("inst_type") == "SPOT")).withColumn("_swap", swap).withColumn(
        "pair", F.when(swap, F.expr(f"left(instId, length(instId) - {len(ending)})")).otherwise(F.col("instId")))
    so_far = Window.partitionBy("pair").orderBy("fetched_at", "_swap").rowsBetween(Window.unboundedPreceding, 0)
    spot = F.last(F.when(~F.col("_swap"), F.struct("last", "fetched_at")), ignorenulls=True).over(so_far)
    premium = (F.col("last") - F.col("_spot.last")) / F.col("_spot.last") * 100
    return both.withColumn("_spot", spot).where("_swap").select(
        "fetched_at", "instId", "pair", F.col("last").alias("swap_last"), F.col("_spot.last").alias("spot_last"),
        F.col("_spot.fetched_at").alias("spot_at"), F.when(F.col("_spot.last") != 0, premium).alias("premium_pct"))


def poll_status(responses: DataFrame) -> DataFrame:
    """Per instrument type, UTC day and HTTP status: polls, polls with a data array, and listed
    instruments (duplicates counted)."""
    parsed = with_listing(responses)
    return parsed.groupBy("inst_type", utc_day("fetched_at").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.col("_data")).alias("with_data"),
        F.coalesce(F.sum(F.when(F.col("_data").isNotNull(), F.size(F.col("_data")).cast("long"))),
                   F.lit(0).cast("long"))
        .alias("instruments"))


def relay_frames(records: DataFrame) -> DataFrame:
    """Order-book records whose value is JSON of any shape, forwarded whole."""
    return records.where(is_whole_json("value"))
