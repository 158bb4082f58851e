import datetime as dt

import pytest

from helpers import rows_of
from tradeloom.operators import hopping as H
from tradeloom.operators import ticks as K
from tradeloom.sources import RECORD_SCHEMA, distinct_records, read_records

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def tick_records(spark):
    """Tick messages made up for the test: arrival order differs from trade time, a copy lands twice,
    and some values are broken or miss fields."""
    vals = [
        (10, 0, 1, '{"ts": 1704067210000, "instId": "X", "px": 101, "sz": 1}'),
        (50, 0, 2, '{"ts": 1704067250000, "instId": "X", "px": 105, "sz": 2}'),
        (50, 1, 1, '{"ts": 1704067250000, "instId": "X", "px": 103, "sz": 3}'),
        (55, 0, 3, '{"ts": 1704067205000, "instId": "X", "px": 99, "sz": 4}'),
        (56, 0, 4, '{"ts": 1704067206, "instId": "X", "sz": 1}'),
        (57, 0, 5, '{"instId": "X", "px": "oops", "sz": 1}'),
        (58, 0, 6, 'pong'),
        (59, 0, 7, '{"ts": 1704067209000, "instId": "Y", "px": 7.35, "sz": 0.5}'),
        (400, 2, 1, '{"ts": 1704067600000, "px": 1, "sz": 1}'),
    ]
    rows = [("ticks", p, o, T0 + dt.timedelta(seconds=s), v) for s, p, o, v in vals]
    rows.append(rows[1])
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_tick_candles_open_close_by_arrival(spark):
    ticks = K.dashboard_ticks(K.parse_ticks(tick_records(spark).distinct()))
    got = {r.instId: r for r in K.tick_candles(ticks).collect()}
    x = got["X"]
    assert (x.open, x.close, x.high, x.low) == (101.0, 0.0, 105.0, 0.0)
    assert x.volume == 11.0
    assert got["Y"].open == round(7.35 / 0.1) * 0.1


@pytest.mark.parametrize("size,advance", [(60, 1), (300, 1), (60, 5), (120, 10)])
def test_pane_plan_equals_expansion(spark, size, advance):
    ticks = H.hopping_ticks(tick_records(spark).distinct())
    a = H.hopping_candles(ticks, size, advance)
    b = H.hopping_candles_by_expansion(ticks, size, advance)
    assert rows_of(a) == rows_of(b)
    n = size // advance
    assert a.where("instId = 'X'").count() >= n
    for r in a.collect():
        if r.open is not None:
            assert r.low <= r.open <= r.high and r.low <= r.close <= r.high


@pytest.mark.parametrize("preset", ["1m", "1h", "1d"])
def test_pane_plan_equals_expansion_on_tables(spark, small, preset):
    p = H.PRESETS[preset]
    ticks = H.hopping_ticks(distinct_records(read_records(spark, small, "tick_records"))).cache()
    a = H.hopping_candles(ticks, p.size_seconds, p.advance_seconds)
    b = H.hopping_candles_by_expansion(ticks, p.size_seconds, p.advance_seconds)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("width", [1000, 45_000, 77_777, 300_000, 3_600_000])
def test_candles_of_any_width(spark, small, width):
    ticks = K.dashboard_ticks(K.parse_ticks(distinct_records(read_records(spark, small, "tick_records"))))
    widths = ticks.select("instId").distinct().crossJoin(
        spark.createDataFrame([(width,), (60_000,)], "width_ms bigint"))
    got = K.candles_by_width(ticks, widths).where(f"width_ms = {width}").drop("width_ms")
    assert rows_of(got.select(*K.TICK_CANDLE_COLUMNS)) == rows_of(K.tick_candles(ticks, width))


def test_series_width_comes_from_the_request(spark):
    # Dashboard requests made up for the test.
    payloads = ['{"intervalMs": 1000, "targets": [{}]}', '{"intervalMs": "1000", "targets": [{}]}',
                '{"intervalMs": -5, "targets": [{}]}', '{"intervalMs": 1.5, "targets": [{}]}', '{"targets": [{}]}']
    reqs = spark.createDataFrame([(i, T0, p) for i, p in enumerate(payloads)],
                                 "request_id bigint, received_at timestamp, payload string")
    got = {r.request_id: r.width_ms for r in K.series_targets(reqs).collect()}
    assert got == {0: 1000, 1: 300_000, 2: 300_000, 3: 300_000, 4: 300_000}


def test_a_series_is_built_once_for_all_its_requests(spark):
    candles = K.tick_candles(K.dashboard_ticks(K.parse_ticks(tick_records(spark))))
    targets = spark.createDataFrame([(i, 0, t) for i, t in enumerate("XXXYZ")], "request_id bigint, position int, target string")
    answers = K.answer_series(targets, candles)
    got = {r.request_id: r.datapoints for r in answers.collect()}
    assert got[0] == got[1] == got[2] != got[3] and got[0] and got[3] and got[4] == []
    plan = answers._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftOuter") < plan.index("transform(")  # below the join, not for each of its rows


@pytest.mark.parametrize("every", [7, 60, 600])
def test_revision_counts_equal_counted_windows(spark, every):
    ticks = H.hopping_ticks(tick_records(spark).distinct())
    presets = [H.HoppingPreset("a", 60, 1), H.HoppingPreset("b", 120, 10)]
    expected = {}
    for p in presets:
        seen = {}
        for r in sorted(ticks.collect(), key=lambda r: r.t_ms):
            pane, n = r.t_ms // (p.advance_seconds * 1000), p.windows_per_tick
            for w in range(pane - n + 1, pane + 1):
                seen.setdefault((r.instId, w), set()).add(r.t_ms // (every * 1000))
        for batches in seen.values():
            for b in batches:
                count = expected.setdefault((p.name, b * every), [0, 0])
                count[0] += 1
                count[1] += b > min(batches)
    got = {(r.preset, r.b): [r.emitted, r.revised] for r in H.revision_counts(ticks, every, presets)
           .selectExpr("preset", "unix_seconds(batch_start) b", "emitted", "revised").collect()}
    assert got == expected
