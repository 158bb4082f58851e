"""Which new signals will reverse: chances learned from how earlier signals of the same kind ended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.operators.candles import RSI_PERIOD
from tradeloom.operators.signals import classify, with_lookahead

#: Candles after which a signal counts as decided.
HORIZON = 5
#: Weight of the overall share of reversals in each kind's own share, in signals.
PRIOR = 50
KIND = ("moves", "last_move")


def reversal_forecast(candles: DataFrame, split: Column) -> DataFrame:
    """The chance that each signal at or after ``split`` reverses within 5 candles: ``instance, signal_time, signal_type, outcome,
    probability``.

    ``candles`` carry ``rsi_14``.  A quiet instrument's RSI turns extreme by a single trade, and its price then stays where it is,
    while a busy one's goes on moving.  So signals are told apart by how many of the candles behind the RSI changed the close, and by
    whether the latest did so in the signal's direction.  Each of these few kinds has the share of reversals among its signals
    decided before ``split``, drawn towards the share among all of them where it has few.

    ``outcome`` is 'unknown' while later candles are missing.  ``probability`` is null if no signal was decided before ``split``."""
    by_time = Window.partitionBy("instance").orderBy("time_interval_start")
    step = F.coalesce(F.signum(F.col("close") - F.lag("close").over(by_time)), F.lit(0.0))
    history = candles.withColumn("_step", step).select(
        "*", F.count_if(F.col("_step") != 0).over(by_time.rowsBetween(1 - RSI_PERIOD, 0)).alias("moves"),
        F.lead("time_interval_start", HORIZON).over(by_time).alias("decided_at"))
    signals = classify(with_lookahead(history, edge="null")).select(
        "instance", "signal_time", "signal_type", F.col(f"success_{HORIZON}_periods").alias("outcome"), "decided_at", "moves",
        F.when(F.col("signal_type") == "overbought", F.col("_step")).otherwise(-F.col("_step")).cast("int").alias("last_move"))

    kinds = signals.where(F.col("decided_at") < split).groupBy(*KIND).agg(
        F.count_if(F.col("outcome") == "success").alias("reversed"), F.count(F.lit(1)).alias("decided"))
    # One more signal of either outcome keeps the share off 0 and 1, which no number of signals proves.
    share = kinds.agg(F.when(F.sum("decided") > 0, (F.sum("reversed") + 1) / (F.sum("decided") + 2))).scalar()
    chance = (F.coalesce("reversed", F.lit(0)) + PRIOR * share) / (F.coalesce("decided", F.lit(0)) + PRIOR)
    # At most 45 kinds: 0 to 14 moves, each with 3 directions.
    return (signals.where(F.col("signal_time") >= split).join(F.broadcast(kinds), list(KIND), "left")
            .select("instance", "signal_time", "signal_type", "outcome", chance.alias("probability")))
