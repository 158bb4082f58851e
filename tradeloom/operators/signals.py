"""The RSI signal study: what price and RSI did after an overbought or oversold candle.

Look-ahead columns are ``lead`` over the same per-instance time window the RSI used, so candles of
every type (neutral included) count as later candles; the extreme-RSI filter comes after the
window functions.  Reports on top of the study are plain aggregations over its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions import round_half_even_2, truncated_pct_change

HORIZONS = (1, 3, 5, 10)
OUTCOME_HORIZONS = (1, 3, 5)
RSI_CHANGE_HORIZONS = (1, 5)
OVERBOUGHT = 70.0
OVERSOLD = 30.0
REVERT_LEVEL = 50.0
# Overbought/oversold threshold pairs compared by the threshold sweep.
THRESHOLD_PAIRS = ((60, 40), (70, 30), (80, 20))


def _period_name(k: int) -> str:
    return "1_period" if k == 1 else f"{k}_periods"


SIGNAL_COLUMNS = (
    ["instance", "signal_time", "signal_price", "signal_rsi", "signal_type", "high", "low", "volume",
     "buy_vs_sell_percent"]
    + [f"next_{k}_close" for k in HORIZONS]
    + [f"change_{_period_name(k)}_pct" for k in HORIZONS]
    + [f"next_{k}_rsi" for k in HORIZONS]
    + [f"rsi_change_{_period_name(k)}" for k in RSI_CHANGE_HORIZONS]
    + [f"success_{_period_name(k)}" for k in OUTCOME_HORIZONS]
    + ["time_to_revert_60_40"])


def with_lookahead(candles: DataFrame, edge: str = "zero",
                   time_col: str = "time_interval_start") -> DataFrame:
    """Add next_k_close and next_k_rsi for k in 1, 3, 5, 10 (all leads share one window operator).

    ``edge="zero"``: a close past the last candle is 0 (so the return is -100 and an overbought
    tail signal counts as a success, which skews success rates); ``edge="null"``: it is null and
    the outcome is 'unknown'.  A missing RSI is always null."""
    w = Window.partitionBy("instance").orderBy(time_col)
    cols = []
    for k in HORIZONS:
        nxt = F.lead("close", k).over(w)
        if edge == "zero":
            nxt = F.coalesce(nxt, F.lit(0).cast("decimal(18,4)"))
        cols.append(nxt.alias(f"next_{k}_close"))
    for k in HORIZONS:
        cols.append(F.lead("rsi_14", k).over(w).alias(f"next_{k}_rsi"))
    return candles.select("*", *cols)


def signal_type(rsi: Column, upper: Column | float = OVERBOUGHT, lower: Column | float = OVERSOLD) -> Column:
    upper = upper if isinstance(upper, Column) else F.lit(float(upper))
    lower = lower if isinstance(lower, Column) else F.lit(float(lower))
    return (F.when(rsi > upper, F.lit("overbought"))
            .when(rsi < lower, F.lit("oversold"))
            .otherwise(F.lit("neutral")))


def outcome(kind: Column, close: Column, nxt: Column) -> Column:
    """'success' when the price reversed (fell after overbought, rose after oversold), 'unknown'
    when there is no later close, otherwise 'failure' (an unchanged price fails)."""
    return (F.when((kind == "overbought") & (nxt < close), F.lit("success"))
            .when((kind == "oversold") & (nxt > close), F.lit("success"))
            .when(nxt.isNull(), F.lit("unknown"))
            .otherwise(F.lit("failure")))


def time_to_revert(kind: Column, level: float = REVERT_LEVEL) -> Column:
    """First horizon whose RSI is back at the level (<= after overbought, >= after oversold)."""
    expr = None
    for side, cmp in (("overbought", lambda c: c <= F.lit(level)), ("oversold", lambda c: c >= F.lit(level))):
        for k in HORIZONS:
            cond = (kind == side) & cmp(F.col(f"next_{k}_rsi"))
            label = F.lit(_period_name(k))
            expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit("more_than_10"))


def classify(lookahead: DataFrame, upper: Column | float = OVERBOUGHT,
             lower: Column | float = OVERSOLD) -> DataFrame:
    """Keep extreme-RSI candles of a look-ahead frame and add the outcome columns."""
    kind = signal_type(F.col("rsi_14"), upper, lower)
    signals = (lookahead.where(F.col("rsi_14").isNotNull())
               .withColumn("signal_type", kind)
               .where(F.col("signal_type").isin("overbought", "oversold")))
    cols = [
        F.col("time_interval_start").alias("signal_time"),
        F.col("close").alias("signal_price"),
        F.col("rsi_14").alias("signal_rsi"),
    ]
    cols += [truncated_pct_change(F.col(f"next_{k}_close"), F.col("close")).alias(f"change_{_period_name(k)}_pct")
             for k in HORIZONS]
    cols += [round_half_even_2(F.col(f"next_{k}_rsi") - F.col("rsi_14")).alias(f"rsi_change_{_period_name(k)}")
             for k in RSI_CHANGE_HORIZONS]
    cols += [outcome(F.col("signal_type"), F.col("close"), F.col(f"next_{k}_close")).alias(f"success_{_period_name(k)}")
             for k in OUTCOME_HORIZONS]
    cols.append(time_to_revert(F.col("signal_type")).alias("time_to_revert_60_40"))
    return signals.select("*", *cols)


def signal_analysis(candles: DataFrame, edge: str = "zero", upper: float = OVERBOUGHT,
                    lower: float = OVERSOLD) -> DataFrame:
    """The signal study over a candle view (which must carry ``rsi_14``)."""
    return classify(with_lookahead(candles, edge), upper, lower).select(*SIGNAL_COLUMNS)


def success_rates(signals: DataFrame) -> DataFrame:
    """Per instance and signal type: counts of success/failure/unknown at 1, 3, 5 candles and the
    success rate among decided outcomes."""
    aggs = [F.count(F.lit(1)).alias("signals")]
    for k in OUTCOME_HORIZONS:
        col = F.col(f"success_{_period_name(k)}")
        for label in ("success", "failure", "unknown"):
            aggs.append(F.count(F.when(col == label, F.lit(1))).alias(f"{label}_{k}"))
    out = signals.groupBy("instance", "signal_type").agg(*aggs)
    cols = ["instance", "signal_type", "signals"]
    for k in OUTCOME_HORIZONS:
        decided = F.col(f"success_{k}") + F.col(f"failure_{k}")
        rate = F.when(decided > 0, F.col(f"success_{k}").cast("double") / decided.cast("double"))
        cols += [f"success_{k}", f"failure_{k}", f"unknown_{k}", rate.alias(f"success_rate_{k}")]
    return out.select(*cols)


def revert_distribution(signals: DataFrame) -> DataFrame:
    """Per instance, signal type and time-to-revert bucket: number of signals."""
    return (signals.groupBy("instance", "signal_type", "time_to_revert_60_40")
            .agg(F.count(F.lit(1)).alias("signals")))


def return_summary(signals: DataFrame) -> DataFrame:
    """Per instance and signal type: mean price change at each horizon (nulls ignored)."""
    return signals.groupBy("instance", "signal_type").agg(
        *[F.avg(f"change_{_period_name(k)}_pct").alias(f"avg_change_{k}_pct") for k in HORIZONS])


def backtest(signals: DataFrame) -> DataFrame:
    """Trade the signals: buy when oversold, sell at the next overbought signal, one position per instrument at a time.

    Only signals whose type differs from the one before can act, and these alternate, so each purchase is followed by its
    sale.  ``equity`` multiplies the results of an instrument's closed purchases so far."""
    by_time = Window.partitionBy("instance").orderBy("signal_time")
    turns = signals.withColumn("_before", F.lag("signal_type").over(by_time)).where("_before is null or _before <> signal_type")
    trades = turns.select(
        "instance", "signal_type", "signal_time", F.col("signal_time").alias("entry_time"), F.col("signal_price").alias("entry_price"),
        F.lead("signal_time").over(by_time).alias("exit_time"), F.lead("signal_price").over(by_time).alias("exit_price"))
    paid, got = F.col("entry_price").cast("double"), F.col("exit_price").cast("double")
    growth = F.when(paid != 0, got / paid)
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    return trades.where("signal_type = 'oversold'").select(
        "instance", "entry_time", "entry_price", "exit_time", "exit_price", F.when(paid != 0, (got - paid) / paid * 100).alias("return_pct"),
        F.coalesce(F.product(growth).over(so_far), F.lit(1.0)).alias("equity"))


def threshold_sweep(candles: DataFrame, pairs=THRESHOLD_PAIRS, edge: str = "zero") -> DataFrame:
    """Reversal rates for several overbought/oversold threshold pairs in one pass.

    The look-ahead window runs once; each candle is then paired with the few threshold pairs (a
    literal array, not a join) before classification and a single aggregation."""
    pair_array = F.array(*[F.struct(F.lit(u).alias("upper"), F.lit(lo).alias("lower")) for u, lo in pairs])
    extreme = (F.col("rsi_14") > F.lit(float(min(u for u, _ in pairs)))) | \
        (F.col("rsi_14") < F.lit(float(max(lo for _, lo in pairs))))
    swept = with_lookahead(candles, edge).where(extreme).withColumn("_pair", F.explode(pair_array))
    swept = swept.select("*", F.col("_pair.upper").alias("upper"), F.col("_pair.lower").alias("lower"))
    signals = classify(swept, F.col("upper").cast("double"), F.col("lower").cast("double"))
    one, five = F.col("success_1_period"), F.col("success_5_periods")
    out = signals.groupBy("upper", "lower", "instance", "signal_type").agg(
        F.count(F.lit(1)).alias("signals"),
        F.count(F.when(one == "success", F.lit(1))).alias("success_1"),
        F.count(F.when(five == "success", F.lit(1))).alias("success_5"),
        F.count(F.when(one.isin("success", "failure"), F.lit(1))).alias("_decided_1"),
        F.count(F.when(five.isin("success", "failure"), F.lit(1))).alias("_decided_5"))
    return out.select(
        F.col("upper").cast("int"), F.col("lower").cast("int"), "instance", "signal_type", "signals",
        "success_1", "success_5",
        F.when(F.col("_decided_1") > 0, F.col("success_1") / F.col("_decided_1")).alias("success_rate_1"),
        F.when(F.col("_decided_5") > 0, F.col("success_5") / F.col("_decided_5")).alias("success_rate_5"))
