"""Jobs over the stored trades table: candle views, the RSI signal study and its reports.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the ``trades`` table, and returns a
DataFrame.  SQL constants next to some jobs state the same results in plain SQL over a view
named ``trades``; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions import utc_day
from tradeloom.operators import candles as C
from tradeloom.operators import signals as S
from tradeloom.operators.forecasts import reversal_forecast
from tradeloom.operators.lead_lag import lead_lag
from tradeloom.session import use_utc
from tradeloom.sources import read_trades

CANDLE_VIEW = "ohlc_rsi_candles"
SIGNAL_VIEW = "rsi_signal_analysis"
DEFAULT_SINCE = "2025-10-09 13:00:00"
DEFAULT_INSTRUMENT = "ETH-USDT"


def _since(t: str):
    return F.to_timestamp(F.lit(f"{t}+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def _candles(spark: SparkSession, data_dir: str, seconds: int, edge: str, view: str | None) -> DataFrame:
    use_utc(spark)
    candles = C.ohlc_rsi(read_trades(spark, data_dir), seconds, edge=edge)
    if view:
        candles.createOrReplaceTempView(view)
        candles = spark.table(view)
    return candles


def ohlc_rsi_candles(spark: SparkSession, data_dir: str, seconds: int = C.MINUTE,
                     edge: str = "zero", view: str | None = CANDLE_VIEW) -> DataFrame:
    """One-minute OHLCV candles with side volumes, imbalance and 14-candle RSI for every
    instrument, registered as a named view and ordered by instrument and time."""
    return _candles(spark, data_dir, seconds, edge, view).orderBy("instance", "time_interval_start")


def rsi_signal_analysis(spark: SparkSession, data_dir: str, seconds: int = C.MINUTE,
                        edge: str = "zero", candle_view: str | None = CANDLE_VIEW,
                        view: str | None = SIGNAL_VIEW) -> DataFrame:
    """For every overbought (RSI > 70) or oversold (RSI < 30) candle: the price and RSI 1, 3, 5 and
    10 candles later, returns, RSI changes, reversal outcomes and time back to RSI 50.  Built as a
    named view on top of the candle view; only the result is sorted."""
    signals = S.signal_analysis(_candles(spark, data_dir, seconds, edge, candle_view), edge=edge)
    if view:
        signals.createOrReplaceTempView(view)
        signals = spark.table(view)
    return signals.orderBy("instance", "signal_time")


def rsi_signal_analysis_null_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signal study with missing neighbours unknown instead of zero: the first candle has no
    gain or loss, and closes past the end are null (outcome 'unknown')."""
    return rsi_signal_analysis(spark, data_dir, edge="null", candle_view=None, view=None)


def candles_since(spark: SparkSession, data_dir: str, t: str = DEFAULT_SINCE) -> DataFrame:
    """Candle view rows strictly after ``t`` (UTC); earlier candles still feed RSI, so the filter
    sits above the window functions."""
    candles = ohlc_rsi_candles(spark, data_dir, view=None)
    return candles.where(F.col("time_interval_start") > _since(t))


def instrument_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each instrument's minute returns go with every other's 0 to 10 minutes later."""
    use_utc(spark)
    return lead_lag(C.time_candles(read_trades(spark, data_dir)))


def signals_since(spark: SparkSession, data_dir: str, t: str = DEFAULT_SINCE) -> DataFrame:
    """Signal study rows strictly after ``t`` (UTC), all windows over the full history."""
    signals = rsi_signal_analysis(spark, data_dir, candle_view=None, view=None)
    return signals.where(F.col("signal_time") > _since(t))


def _instrument_trades(spark: SparkSession, data_dir: str, instrument: str) -> DataFrame:
    # Every window is per instrument, so filtering first is exact; the filter reaches the scan.
    return read_trades(spark, data_dir).where(F.col("instance") == F.lit(instrument))


def instrument_ohlc_rsi(spark: SparkSession, data_dir: str, instrument: str = DEFAULT_INSTRUMENT) -> DataFrame:
    """The candle view of one instrument (exact match), without the instrument column."""
    use_utc(spark)
    candles = C.ohlc_rsi(_instrument_trades(spark, data_dir, instrument))
    return candles.drop("instance").orderBy("time_interval_start")


def instrument_rsi_signals(spark: SparkSession, data_dir: str, instrument: str = DEFAULT_INSTRUMENT) -> DataFrame:
    """The signal study of one instrument, without the instrument column."""
    use_utc(spark)
    candles = C.ohlc_rsi(_instrument_trades(spark, data_dir, instrument))
    return S.signal_analysis(candles).drop("instance").orderBy("signal_time")


def ohlc_rsi_candles_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly candles with imbalance and 14-candle RSI for every instrument."""
    return ohlc_rsi_candles(spark, data_dir, seconds=C.HOUR, view=None)


def rsi_signals_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signal study on hourly candles."""
    return rsi_signal_analysis(spark, data_dir, seconds=C.HOUR, candle_view=None, view=None)


def _signals(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return S.signal_analysis(C.ohlc_rsi(read_trades(spark, data_dir)))


def signal_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often overbought and oversold signals reversed at 1, 3 and 5 candles."""
    return S.success_rates(_signals(spark, data_dir))


def signal_revert_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many signals returned to RSI 50 within 1, 3, 5 or 10 candles."""
    return S.revert_distribution(_signals(spark, data_dir))


def signal_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price change after signals at each horizon."""
    return S.return_summary(_signals(spark, data_dir))


def signal_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reversal rates for thresholds 60/40, 70/30 and 80/20."""
    use_utc(spark)
    return S.threshold_sweep(C.ohlc_rsi(read_trades(spark, data_dir)))


def wilder_rsi_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signal study with Wilder-smoothed RSI, to compare with the simple means of the candle view."""
    use_utc(spark)
    return S.signal_analysis(C.with_wilder_rsi(C.time_candles(read_trades(spark, data_dir))))


def rsi_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What buying oversold and selling overbought instruments would have earned, purchase by purchase."""
    return S.backtest(_signals(spark, data_dir))


def signal_reversal_forecast(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    """How likely each signal since ``split`` (UTC) is to reverse, learned from the signals before it; by default those since
    the start of the day before the latest trade's."""
    use_utc(spark)
    trades = read_trades(spark, data_dir)
    start = _since(split) if split else trades.agg(F.date_sub(utc_day(F.max("date")), 1).cast("timestamp")).scalar()
    return reversal_forecast(C.ohlc_rsi(trades, edge="null"), start)


def ohlcv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLCV candles with side volumes, imbalance and trade count per instrument."""
    use_utc(spark)
    return C.daily_candles(read_trades(spark, data_dir)).select(
        "instance", "day", "open", "high", "low", "close", "volume", "total_buy", "total_sell",
        "buy_vs_sell_percent", "trades")


def count_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the stored trades table (repeats counted): the load check."""
    return read_trades(spark, data_dir).agg(F.count(F.lit(1)).alias("trade_count"))


def duplicate_trades_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades stored more than once, with the number of copies."""
    trades = read_trades(spark, data_dir)
    return (trades.groupBy("instance", "tradeId").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def approx_distinct_trades_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trade ids per instrument and UTC day (HyperLogLog++, mergeable partial
    sketches, so repeated loads do not raise it and the cost is one pass)."""
    trades = read_trades(spark, data_dir)
    return (trades.groupBy("instance", utc_day("date").alias("day"))
            .agg(F.approx_count_distinct("tradeId", rsd).alias("distinct_trades")))


# --- Reference SQL (DuckDB) over a view named `trades` -------------------------------------------

# Daily candles with trade counts.
OHLCV_DAILY_SQL = """
WITH c AS (
  SELECT instance, (date AT TIME ZONE 'UTC')::DATE AS day,
         arg_min(price, (epoch_us(date), tradeId)) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, (epoch_us(date), tradeId)) AS close, sum(size) AS volume,
         sum(CASE WHEN side = 'buy' THEN size ELSE 0 END) AS total_buy,
         sum(CASE WHEN side = 'sell' THEN size ELSE 0 END) AS total_sell, count(*) AS trades
  FROM trades GROUP BY 1, 2
)
SELECT instance, day, open, high, low, close, volume, total_buy, total_sell,
       CASE WHEN volume <> 0 THEN round_even((total_buy::DOUBLE - total_sell::DOUBLE) / volume::DOUBLE * 100 * 100, 0) / 100 + 0.0 END AS buy_vs_sell_percent,
       trades
FROM c
"""

# Row count of the trades table.
COUNT_TRADES_SQL = "SELECT count(*) AS trade_count FROM trades"

# Trades stored more than once.
DUPLICATE_TRADES_REPORT_SQL = ("SELECT instance, tradeId, count(*) AS copies FROM trades "
                               "GROUP BY instance, tradeId HAVING count(*) > 1")
