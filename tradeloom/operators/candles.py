"""OHLCV candles, buy/sell imbalance and the 14-candle RSI over typed trades.

Plan shape: one hash aggregate per (instance, bucket) with a map-side partial aggregate, then one
window pass per instance ordered by time.  The window runs over candles, not trades, so a hot
instrument costs one task over its candles (525,600 a year for minute candles).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions import (bucket_start_seconds, exact_order_key, round_half_even_2, utc_day)

MINUTE = 60
HOUR = 3600
RSI_PERIOD = 14

CANDLE_COLUMNS = ["instance", "time_interval_start", "open", "high", "low", "close", "volume",
                  "total_buy", "total_sell", "buy_vs_sell_percent", "rsi_14"]


def imbalance_pct(total_buy: Column, total_sell: Column, volume: Column) -> Column:
    """(buy - sell) / volume * 100 in doubles, rounded half to even to 2 places; null for no volume."""
    pct = (total_buy.cast("double") - total_sell.cast("double")) / volume.cast("double") * F.lit(100.0)
    return F.when(volume != 0, round_half_even_2(pct))


def ohlcv(trades: DataFrame, bucket: Column, bucket_name: str = "time_interval_start",
          with_count: bool = False, mergeable: bool = False) -> DataFrame:
    """Candles per (instance, bucket): open/close by event time, high/low, volume, side volumes.

    Open and close are the prices of the trades with the least and greatest (date, tradeId): trades
    inside one second tie on time, and the trade id breaks the tie.  Repeated rows count each time.
    Side volumes count sides that are exactly 'buy' or 'sell'; other sides count in volume only.
    ``mergeable`` adds the places of open and close in that order, which ``merge_candles`` needs."""
    order = exact_order_key("date", "tradeId")
    zero = F.lit(0).cast("decimal(38,16)")
    aggs = [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").alias("volume"),
        F.sum(F.when(F.col("side") == "buy", F.col("size")).otherwise(zero)).alias("total_buy"),
        F.sum(F.when(F.col("side") == "sell", F.col("size")).otherwise(zero)).alias("total_sell"),
    ]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("trades"))
    if mergeable:
        aggs += [F.min(order).alias("open_at"), F.max(order).alias("close_at")]
    candles = trades.groupBy("instance", bucket.alias(bucket_name)).agg(*aggs)
    return candles.withColumn(
        "buy_vs_sell_percent",
        imbalance_pct(F.col("total_buy"), F.col("total_sell"), F.col("volume")))


def merge_candles(parts: DataFrame, bucket_name: str = "time_interval_start", extra: Sequence[Column] = ()) -> DataFrame:
    """Candles of all trades from mergeable candles of disjoint sets of them, with ``extra`` aggregates."""
    merged = parts.groupBy("instance", bucket_name).agg(
        F.min_by("open", "open_at").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "close_at").alias("close"),
        *[F.sum(c).cast("decimal(38,16)").alias(c) for c in ("volume", "total_buy", "total_sell")], *extra)
    return merged.withColumn(
        "buy_vs_sell_percent",
        imbalance_pct(F.col("total_buy"), F.col("total_sell"), F.col("volume")))


def time_candles(trades: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Candles on epoch-aligned UTC buckets of ``seconds``."""
    return ohlcv(trades, bucket_start_seconds("date", seconds))


def daily_candles(trades: DataFrame) -> DataFrame:
    """Candles per UTC calendar day, with the number of trades."""
    return ohlcv(trades, utc_day("date"), "day", with_count=True)


def with_rsi(candles: DataFrame, period: int = RSI_PERIOD, edge: str = "zero",
             time_col: str = "time_interval_start") -> DataFrame:
    """Add ``rsi_14``: 100 - 100 / (1 + avg_gain / avg_loss) over this candle and up to
    ``period - 1`` preceding candles of the instance (simple means, shorter frames at the start,
    empty buckets not filled); 100 when avg_loss is 0; rounded half to even to 2 places.

    ``edge="zero"`` treats the close before the first candle as 0, so the first candle gains its
    whole price (this inflates the first RSIs of each instance); ``edge="null"`` gives the first
    candle no gain and no loss."""
    w = Window.partitionBy("instance").orderBy(time_col)
    prev_close = F.lag("close", 1).over(w)
    if edge == "zero":
        prev_close = F.coalesce(prev_close, F.lit(0).cast("decimal(18,4)"))
    elif edge != "null":
        raise ValueError("edge must be 'zero' or 'null'")
    change = F.col("close") - prev_close
    zero = F.lit(0).cast("decimal(19,4)")
    frame = w.rowsBetween(-(period - 1), 0)
    steps = candles.withColumn("_change", change).select(
        "*",
        F.when(F.col("_change") > 0, F.col("_change")).otherwise(zero).alias("_gain"),
        F.when(F.col("_change") < 0, -F.col("_change")).otherwise(zero).alias("_loss"))
    means = steps.select(
        "*",
        (F.sum("_gain").over(frame).cast("double") / F.count(F.lit(1)).over(frame)).alias("_avg_gain"),
        (F.sum("_loss").over(frame).cast("double") / F.count(F.lit(1)).over(frame)).alias("_avg_loss"))
    rsi = F.when(F.col("_avg_loss") == 0, F.lit(100.0)).otherwise(
        round_half_even_2(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("_avg_gain") / F.col("_avg_loss"))))
    return means.withColumn("rsi_14", rsi).drop("_change", "_gain", "_loss", "_avg_gain", "_avg_loss")


def with_wilder_rsi(candles: DataFrame, period: int = RSI_PERIOD, time_col: str = "time_interval_start") -> DataFrame:
    """Add ``rsi_14`` with Wilder's smoothing: plain means of the first ``period`` gains and losses, then each new one
    enters with weight ``1 / period``.  Earlier candles have none.

    Each average needs the one before, which no window function offers, so an instrument's candles stream through one task
    in time order; it holds two numbers, however long the series is."""
    by_time = Window.partitionBy("instance").orderBy(time_col)
    steps = (candles.withColumn("_change", (F.col("close") - F.lag("close").over(by_time)).cast("double"))
             .repartition("instance").sortWithinPartitions("instance", time_col))
    out = steps.withColumn("_gain", F.lit(None).cast("double")).withColumn("_loss", F.lit(None).cast("double"))

    def smooth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        instance, n, gain, loss = None, 0, 0.0, 0.0
        for batch in batches:
            gains, losses = [], []
            for name, change in zip(batch.column("instance").to_pylist(), batch.column("_change").to_pylist(), strict=True):
                if change is None or name != instance:
                    instance, n, gain, loss = name, 0, 0.0, 0.0
                if change is not None:
                    n += 1
                    old = 1 if n <= period else period - 1  # sums until the period is full
                    gain, loss = old * gain + max(change, 0.0), old * loss + max(-change, 0.0)
                    if n >= period:
                        gain, loss = gain / period, loss / period
                gains.append(gain if n >= period else None)
                losses.append(loss if n >= period else None)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(gains, pa.float64()), pa.array(losses, pa.float64())], [*batch.schema.names, "_gain", "_loss"])

    rsi = F.when(F.col("_loss") == 0, F.lit(100.0)).otherwise(round_half_even_2(100.0 - 100.0 / (1.0 + F.col("_gain") / F.col("_loss"))))
    return steps.mapInArrow(smooth, out.schema).withColumn("rsi_14", rsi).drop("_change", "_gain", "_loss")


def ohlc_rsi(trades: DataFrame, seconds: int = MINUTE, period: int = RSI_PERIOD,
             edge: str = "zero") -> DataFrame:
    """The candle view: candles per instance and bucket with imbalance and RSI."""
    return with_rsi(time_candles(trades, seconds), period, edge).select(*CANDLE_COLUMNS)
