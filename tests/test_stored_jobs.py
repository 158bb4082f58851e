import datetime as dt
import json

from helpers import rows_of
from tradeloom.operators import candles as C
from tradeloom.operators import ingest as I
from tradeloom.operators import signals as S
from tradeloom.operators import tickers as TK
from tradeloom.plans import catalog_jobs as CJ
from tradeloom.plans import storage_jobs as SJ
from tradeloom.plans import trade_analytics as TA
from tradeloom.sources import TICKER_RESPONSE_SCHEMA, read_trades

T0 = dt.datetime(2025, 10, 10, 10, 0, 0)


def test_migrated_trades_are_unchanged(spark, small):
    assert rows_of(SJ.migrate_trade_timestamps(spark, small, table="trades_ms")) == rows_of(read_trades(spark, small))


def test_wilder_rsi_equals_plain_loop(spark, small):
    got = C.with_wilder_rsi(C.time_candles(read_trades(spark, small))).orderBy("instance", "time_interval_start").collect()
    series = {}
    for r in got:
        series.setdefault(r.instance, []).append(r)
    for candles in series.values():
        closes = [float(r.close) for r in candles]
        steps = [b - a for a, b in zip(closes, closes[1:])]
        assert all(r.rsi_14 is None for r in candles[:14])
        if len(candles) > 14:
            gain, loss = (sum(max(s * x, 0) for x in steps[:14]) / 14 for s in (1, -1))
            for i, r in enumerate(candles[14:], 14):
                if i > 14:
                    gain, loss = (13 * gain + max(steps[i - 1], 0)) / 14, (13 * loss + max(-steps[i - 1], 0)) / 14
                assert abs(r.rsi_14 - (100 if loss == 0 else 100 - 100 / (1 + gain / loss))) < 0.0051
    assert TA.wilder_rsi_signals(spark, small).columns == S.SIGNAL_COLUMNS


def test_backtest_holds_one_position(spark, small):
    signals = TA._signals(spark, small).orderBy("instance", "signal_time").collect()
    expected, held, equity = [], {}, {}
    for s in signals:
        if s.signal_type == "oversold" and s.instance not in held:
            held[s.instance] = s
        elif s.signal_type == "overbought" and s.instance in held:
            buy = held.pop(s.instance)
            if buy.signal_price:
                equity[s.instance] = equity.get(s.instance, 1.0) * float(s.signal_price) / float(buy.signal_price)
            expected.append((s.instance, buy.signal_time, s.signal_time, round(equity.get(s.instance, 1.0), 9)))
    expected += [(i, b.signal_time, None, round(equity.get(i, 1.0), 9)) for i, b in held.items()]
    got = [(r.instance, r.entry_time, r.exit_time, round(r.equity, 9)) for r in TA.rsi_strategy_backtest(spark, small).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr) and got


def test_swap_premium_takes_latest_spot_quote(spark, small):
    # Ticker polls made up for the test.
    body = lambda *quotes: json.dumps({"code": "0", "data": [{"instId": i, "last": p} for i, p in quotes]})
    rows = [(T0, "SPOT", 200, body(("A-USDT", "10"), ("A-USDT", "99"), ("B-USDT", "0"))),
            (T0 + dt.timedelta(minutes=1), "SPOT", 200, body(("B-USDT", ""))),
            (T0 + dt.timedelta(minutes=1), "SWAP", 200, body(("A-USDT-SWAP", "11"), ("B-USDT-SWAP", "1"), ("C-USDT-SWAP", "1"), ("A-USD", "1"))),
            (T0 - dt.timedelta(minutes=1), "SWAP", 200, body(("A-USDT-SWAP", "11"))),
            (T0, "SWAP", 500, "error")]
    got = {(r.fetched_at, r.pair): (r.spot_last, r.spot_at, r.premium_pct)
           for r in TK.swap_premium(spark.createDataFrame(rows, TICKER_RESPONSE_SCHEMA)).collect()}
    later = T0 + dt.timedelta(minutes=1)
    assert got == {(later, "A-USDT"): (10.0, T0, 10.0), (later, "B-USDT"): (0.0, T0, None), (later, "C-USDT"): (None, None, None),
                   (T0 - dt.timedelta(minutes=1), "A-USDT"): (None, None, None)}
    assert CJ.swap_spot_premium(spark, small).count() > 0
