"""Taker orders put back together from their fills, and how far each moved the price.

The exchange reports one trade per maker that an order meets, all at the same millisecond."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions import integer_text_to_long, is_decimal_text
from tradeloom.functions.scalars import MILLIS_THRESHOLD
from tradeloom.operators import ingest as I

AFTER_MS = 60_000


def fills(elements: DataFrame) -> DataFrame:
    """Typed fills (``instance, time, side, tradeId, price, size``) of frame elements, each trade once.

    Elements with a missing field, or whose price or size is no number above 0, are left out.  ``time`` is in epoch milliseconds."""
    messages = I.trade_messages(elements.withColumn("_ts", integer_text_to_long(F.col("_e")["ts"])), keep=("_ts", "timestamp"))
    number = lambda c: F.when(is_decimal_text(c), F.col(c).try_cast("double"))
    typed = messages.where("date is not null and tradeId is not null and instance is not null and side is not null").select(
        "instance", "tradeId", F.struct("timestamp", "partition", "offset", "position").alias("arrival"), "side",
        F.when(F.col("_ts") > MILLIS_THRESHOLD, F.col("_ts")).otherwise(F.col("_ts") * 1000).alias("time"),
        number("price").alias("price"), number("size").alias("size")).where("price > 0 and size > 0")
    first = F.min_by(F.struct("time", "side", "price", "size"), "arrival").alias("fill")
    return typed.groupBy("instance", "tradeId").agg(first).select("instance", "tradeId", "fill.*")


def order_impact(trades: DataFrame, after_ms: int = AFTER_MS) -> DataFrame:
    """One row per taker order (fills equal in instrument, time and side): size, value, slippage while it filled, and the
    price move up to ``after_ms`` later.

    The latest price at a moment is looked up within stretches of ``after_ms``.  The order's own fills are no older than that, so
    a stretch needs only its own prices and the last one of the stretch before, and busy instruments spread over many tasks."""
    orders = trades.groupBy("instance", "time", "side").agg(
        F.count("*").alias("fills"), F.sum("size").alias("size"), F.sum(F.col("price") * F.col("size")).alias("value"),
        F.min_by("price", "tradeId").alias("first_price"), F.max_by("price", "tradeId").alias("last_price"))
    stretch = lambda t: F.floor(t / after_ms)
    prices = trades.groupBy("instance", "time").agg(F.max_by("price", "tradeId").alias("price")).withColumn("stretch", stretch(F.col("time")))
    carried = prices.groupBy("instance", "stretch").agg(F.max("time").alias("time"), F.max_by("price", "time").alias("price")).withColumn("stretch", F.col("stretch") + 1)
    asked = orders.withColumn("order", F.struct(*orders.columns)).select("instance", (F.col("time") + after_ms).alias("time"), "order").withColumn("stretch", stretch(F.col("time")))
    rows = prices.unionByName(carried).unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("instance", "stretch").orderBy("time", F.col("order").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("price_after", F.last("price", ignorenulls=True).over(so_far)).where("order is not null").select("order.*", "price_after")
    change = lambda new, old: (F.col(new) - F.col(old)) / F.col(old) * 100
    return found.select("instance", F.timestamp_millis("time").alias("order_time"), "side", "fills", "size", "value", "first_price", "last_price",
                        change("last_price", "first_price").alias("slippage_pct"), "price_after", change("price_after", "last_price").alias("move_pct"))
