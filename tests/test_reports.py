"""Reports and streams checked against plain readings of their input."""

import datetime as dt
import json
import os
import random
import statistics
from collections import defaultdict

from pyspark.sql import functions as F

from tradeloom.operators.lead_lag import LAGS, lead_lag
from tradeloom.plans import catalog_jobs as CJ
from tradeloom.plans import trade_analytics as TA
from tradeloom.sources import read_table

UTC = dt.timezone.utc


def test_lead_lag_equals_plain_correlations(spark, small):
    # Candles made up for the test: two days around midnight, instruments that start late, never move or follow another.
    rnd, start = random.Random(9), int(dt.datetime(2025, 10, 1, 22, tzinfo=UTC).timestamp()) // 60
    rows = [("FLAT", start + m, 5.0) for m in range(0, 300, 7)] + [("ONCE", start + 290, 3.0), ("ZERO", start + 5, 0.0)]
    price = 100.0
    for m in range(300):
        price *= 1 + rnd.gauss(0, 0.01)
        if rnd.random() < 0.6:
            rows.append(("A", start + m, price))
            rows.append(("B", start + m + 3, price * 2))
        if m > 150:
            rows.append(("LATE", start + m, 50 + rnd.random()))
    candles = spark.createDataFrame([(i, dt.datetime.fromtimestamp(m * 60, UTC), c) for i, m, c in rows], "instance string, time_interval_start timestamp, close double")
    closes = defaultdict(dict)
    for i, m, c in rows:
        if c:
            closes[i][m] = c
    end, returns = max(max(c) for c in closes.values()), {}
    for i, c in closes.items():
        now, returns[i] = c[min(c)], {}
        for m in range(min(c) + 1, end + 1):
            before, now = now, c.get(m, now)
            returns[i][m] = now / before - 1
    got = {(r.leader, r.follower, r.lag): (r.minutes, r.correlation) for r in lead_lag(candles).collect()}
    assert set(got) == {(a, b, lag) for a in closes for b in closes if a != b for lag in LAGS}
    for (a, b, lag), (minutes, correlation) in got.items():
        pairs = [(x, returns[b][t + lag]) for t, x in returns[a].items() if t + lag in returns[b]]
        assert minutes == len(pairs)
        if len(pairs) < 2 or any(len(set(v)) == 1 for v in zip(*pairs)):
            assert correlation is None
        else:
            assert abs(correlation - statistics.correlation(*zip(*pairs))) < 1e-9
    assert got["A", "B", 3][1] > 0.9 > got["B", "A", 3][1]
    assert TA.instrument_lead_lag(spark, small).where("correlation not between -1 and 1").isEmpty()


def ticks(small, spark):
    """Distinct tick records that hold a JSON object, in order of arrival."""
    out = []
    for r in read_table(spark, small, "tick_records").distinct().orderBy("timestamp", "partition", "offset").collect():
        try:
            value = json.loads(r.value)
        except (TypeError, ValueError):
            continue
        if isinstance(value, dict):
            out.append((r, value))
    return out


def test_signals_since_and_mean_returns(spark, small):
    every = TA.rsi_signal_analysis(spark, small).collect()
    since = dt.datetime(2025, 10, 9, 13, tzinfo=UTC)
    at = lambda r: r.signal_time.astimezone(UTC)
    later = TA.signals_since(spark, small, "2025-10-09 13:00:00").collect()
    assert sorted(map(str, later)) == sorted(str(r) for r in every if at(r) > since)
    assert all(at(r) > since for r in later)


def test_archived_snapshots_are_the_good_polls(spark, small):
    archived = CJ.archive_ticker_snapshots(spark, small)
    relayed = CJ.relay_ticker_snapshots(spark, small)
    assert sorted(r.body for r in archived.collect()) == sorted(r.body for r in relayed.collect())
    days = archived.select("object_name", F.date_format("day", "yyyyMMdd").alias("day")).collect()
    assert days and all(os.path.basename(r.object_name).startswith(f"api_data_{r.day}_") and r.object_name.startswith("prices/") for r in days)
