import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import duck_rows, norm, rows_of
from tradeloom.operators import candles as C
from tradeloom.operators import signals as S
from tradeloom.plans import trade_analytics as TA

ORACLE = [
    ("ohlcv_daily", TA.OHLCV_DAILY_SQL), ("count_trades", TA.COUNT_TRADES_SQL),
    ("duplicate_trades_report", TA.DUPLICATE_TRADES_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", ORACLE)
def test_matches_sql(spark, data_root, scale, name, sql):
    data_dir = f"{data_root}/{scale}"
    df = getattr(TA, name)(spark, data_dir)
    cols, expected = duck_rows(data_dir, ["trades"], sql)
    assert df.columns == cols
    assert rows_of(df) == expected


def candles_by_hand(data_dir, seconds=60):
    """The candle view by a plain loop over each instrument's trades."""
    series = defaultdict(lambda: defaultdict(list))
    for t in pq.read_table(f"{data_dir}/trades.parquet").to_pylist():
        at = t["date"].replace(tzinfo=dt.timezone.utc)
        start = dt.datetime.fromtimestamp(at.timestamp() // seconds * seconds, dt.timezone.utc)
        series[t["instance"]][start].append((at, t["tradeId"], t["price"], t["size"], t["side"]))
    out = []
    for instance, candles in series.items():
        last, steps = 0, []
        for start, trades in sorted(candles.items()):
            trades.sort()
            prices = [t[2] for t in trades]
            bought, sold = (sum((t[3] for t in trades if t[4] == side), Decimal(0)) for side in ("buy", "sell"))
            volume = sum(t[3] for t in trades)
            steps = [*steps[-13:], prices[-1] - last]
            last = prices[-1]
            up, down = (float(sum(max(s * x, 0) for x in steps)) / len(steps) for s in (1, -1))
            out.append((instance, start, prices[0], max(prices), min(prices), last, volume, bought, sold,
                        round((float(bought) - float(sold)) / float(volume) * 100 * 100) / 100 if volume else None,
                        round((100 - 100 / (1 + up / down)) * 100) / 100 if down else 100.0))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_candles_equal_a_plain_loop(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    expected = lambda rows: sorted((tuple(map(norm, r)) for r in rows), key=repr)
    minutes = candles_by_hand(data_dir)
    assert rows_of(TA.ohlc_rsi_candles(spark, data_dir)) == expected(minutes)
    since = dt.datetime(2025, 10, 9, 13, tzinfo=dt.timezone.utc)
    assert rows_of(TA.candles_since(spark, data_dir, "2025-10-09 13:00:00")) == expected(r for r in minutes if r[1] > since)
    assert rows_of(TA.instrument_ohlc_rsi(spark, data_dir, "ETH-USDT")) == expected(r[1:] for r in minutes if r[0] == "ETH-USDT")
    assert rows_of(TA.ohlc_rsi_candles_1h(spark, data_dir)) == expected(candles_by_hand(data_dir, 3600))


def test_views_are_registered_and_ordered(spark, small):
    df = TA.rsi_signal_analysis(spark, small)
    assert spark.catalog.tableExists("ohlc_rsi_candles") and spark.catalog.tableExists("rsi_signal_analysis")
    keys = [(r.instance, r.signal_time) for r in df.collect()]
    assert keys == sorted(keys)


def _candles(spark, closes):
    start = dt.datetime(2024, 1, 1)
    rows = [("X", start + dt.timedelta(minutes=i), Decimal(c), Decimal(c), Decimal(c), Decimal(c))
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "instance string, time_interval_start timestamp, open decimal(18,4), "
                                       "high decimal(18,4), low decimal(18,4), close decimal(18,4)")


CLOSES = list(range(100, 84, -1)) + [95, 105, 115, 115]


def test_rsi_zero_edge(spark):
    rsi = [r.rsi_14 for r in C.with_rsi(_candles(spark, CLOSES)).orderBy("time_interval_start").collect()]
    assert rsi == [100, 99.01, 98.04, 97.09, 96.15, 95.24, 94.34, 93.46, 92.59, 91.74, 90.91, 90.09,
                   89.29, 88.5, 0, 0, 43.48, 62.5, 73.17, 75]


def test_rsi_null_edge(spark):
    rsi = [r.rsi_14 for r in C.with_rsi(_candles(spark, CLOSES), edge="null").orderBy("time_interval_start").collect()]
    assert rsi == [100] + [0] * 15 + [43.48, 62.5, 73.17, 75]


def _signals(spark, edge):
    candles = C.with_rsi(_candles(spark, CLOSES), edge=edge).select(
        "*", F.lit(None).cast("decimal(38,16)").alias("volume"), F.lit(None).cast("double").alias("buy_vs_sell_percent"))
    rows = S.signal_analysis(candles, edge=edge).orderBy("signal_time").collect()
    start = dt.datetime(2024, 1, 1)
    return {int((r.signal_time - start).total_seconds() // 60): r for r in rows}


def test_signal_rows_zero_edge(spark):
    sig = _signals(spark, "zero")
    assert len(sig) == 18 and 16 not in sig and 17 not in sig
    expect = {
        0: ("overbought", 99, -1.0, ("success",) * 3, "more_than_10"),
        4: ("overbought", 95, -1.04, ("success",) * 3, "10_periods"),
        9: ("overbought", 90, -1.09, ("success",) * 3, "5_periods"),
        13: ("overbought", 86, -1.14, ("success", "failure", "failure"), "1_period"),
        15: ("oversold", 95, 11.76, ("success", "success", "failure"), "3_periods"),
        18: ("overbought", 115, 0.0, ("failure", "success", "success"), "more_than_10"),
        19: ("overbought", 0, -100.0, ("success",) * 3, "more_than_10"),
    }
    for row, (kind, nxt, chg, outcomes, revert) in expect.items():
        r = sig[row]
        assert (r.signal_type, r.next_1_close, r.change_1_period_pct) == (kind, Decimal(nxt), chg)
        assert (r.success_1_period, r.success_3_periods, r.success_5_periods) == outcomes
        assert r.time_to_revert_60_40 == revert


def test_signal_tail_null_edge(spark):
    r = _signals(spark, "null")[19]
    assert r.next_1_close is None and r.change_1_period_pct is None
    assert (r.success_1_period, r.success_3_periods, r.success_5_periods) == ("unknown",) * 3
    assert r.time_to_revert_60_40 == "more_than_10"


def test_open_close_follow_event_time_not_arrival(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(t + dt.timedelta(seconds=10), 1, Decimal(101), Decimal(1), "buy"),
            (t + dt.timedelta(seconds=50), 2, Decimal(105), Decimal(2), "sell"),
            (t + dt.timedelta(seconds=50), 3, Decimal(103), Decimal(3), "buy"),
            (t + dt.timedelta(seconds=5), 4, Decimal(99), Decimal(4), "buy")]
    trades = spark.createDataFrame(
        [(d, "OKX", i, "X", p, s, side, "trade") for d, i, p, s, side in rows],
        "date timestamp, exchange string, tradeId bigint, instance string, price decimal(18,4), "
        "size decimal(38,16), side string, type string")
    c = C.time_candles(trades).first()
    assert (c.open, c.high, c.low, c.close) == (Decimal(99), Decimal(105), Decimal(99), Decimal(103))
    assert (c.volume, c.total_buy, c.total_sell, c.buy_vs_sell_percent) == (Decimal(10), Decimal(8), Decimal(2), 60.0)


def test_threshold_sweep_agrees_with_success_rates(spark, small):
    sweep = {(r.instance, r.signal_type): r for r in TA.signal_threshold_sweep(spark, small).collect()
             if (r.upper, r.lower) == (70, 30)}
    rates = {(r.instance, r.signal_type): r for r in TA.signal_success_rates(spark, small).collect()}
    assert sweep.keys() == rates.keys()
    for k, r in rates.items():
        assert (sweep[k].signals, sweep[k].success_1, sweep[k].success_5) == (r.signals, r.success_1, r.success_5)
        assert sweep[k].success_rate_1 == r.success_rate_1


def test_approx_distinct_within_error(spark, small):
    approx = {(r.instance, r.day): r.distinct_trades for r in TA.approx_distinct_trades_daily(spark, small).collect()}
    _, exact = duck_rows(small, ["trades"], "SELECT instance, (date AT TIME ZONE 'UTC')::DATE, "
                                            "count(DISTINCT tradeId) FROM trades GROUP BY ALL")
    assert len(approx) == len(exact)
    for inst, day, n in exact:
        assert abs(approx[(inst, day)] - n) <= max(1, 0.08 * n)


def _plain_signals(candles, edge):
    """The signal study worked out candle by candle."""
    out = {}
    by_instance = {}
    for c in candles:
        by_instance.setdefault(c.instance, []).append(c)
    r2 = lambda x: None if x is None else round(x * 100) / 100
    for name, run in by_instance.items():
        run.sort(key=lambda c: c.time_interval_start)
        for i, c in enumerate(run):
            if c.rsi_14 is None or 30 <= c.rsi_14 <= 70:
                continue
            high = c.rsi_14 > 70
            later = {k: run[i + k] if i + k < len(run) else None for k in (1, 3, 5, 10)}
            close = {k: x.close if x else (Decimal(0) if edge == "zero" else None) for k, x in later.items()}
            rsi = {k: x.rsi_14 if x else None for k, x in later.items()}
            change = {k: None if x is None or not c.close else int((x - c.close) * 10000 / c.close) / 100 for k, x in close.items()}
            won = {k: "unknown" if close[k] is None else "success" if (close[k] < c.close if high else close[k] > c.close) else "failure"
                   for k in (1, 3, 5)}
            back = next((k for k in (1, 3, 5, 10) if rsi[k] is not None and (rsi[k] <= 50 if high else rsi[k] >= 50)), None)
            revert = "more_than_10" if back is None else f"{back}_period{'s' * (back > 1)}"
            moved = [None if rsi[k] is None else r2(rsi[k] - c.rsi_14) for k in (1, 5)]
            out[name, c.time_interval_start] = ("overbought" if high else "oversold", *close.values(), *change.values(), *rsi.values(),
                                                *moved, *won.values(), revert)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("edge", ["zero", "null"])
def test_signals_equal_a_candle_by_candle_reading(spark, data_root, scale, edge):
    data_dir = f"{data_root}/{scale}"
    candles = TA.ohlc_rsi_candles(spark, data_dir, edge=edge, view=None).collect()
    study = TA.rsi_signal_analysis(spark, data_dir) if edge == "zero" else TA.rsi_signal_analysis_null_edge(spark, data_dir)
    got = {(r.instance, r.signal_time): (
        r.signal_type, r.next_1_close, r.next_3_close, r.next_5_close, r.next_10_close, r.change_1_period_pct, r.change_3_periods_pct,
        r.change_5_periods_pct, r.change_10_periods_pct, r.next_1_rsi, r.next_3_rsi, r.next_5_rsi, r.next_10_rsi, r.rsi_change_1_period,
        r.rsi_change_5_periods, r.success_1_period, r.success_3_periods, r.success_5_periods, r.time_to_revert_60_40) for r in study.collect()}
    assert got == _plain_signals(candles, edge)


def test_reports_count_the_signals(spark, small):
    signals = TA.rsi_signal_analysis(spark, small).collect()
    total = TA.signal_revert_distribution(spark, small).agg(F.sum("signals")).first()[0]
    assert total == len(signals)
    assert {(r.instance, r.signal_type) for r in TA.signal_success_rates(spark, small).collect()} == {(r.instance, r.signal_type) for r in signals}


def test_signal_study_sorts_only_its_result(spark, small):
    plan = TA.rsi_signal_analysis(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning") == 1
