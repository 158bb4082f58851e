"""JSON types and odd numbers in made-up messages."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from tradeloom.operators import hopping as H
from tradeloom.operators import ingest as I
from tradeloom.operators import tickers as TK
from tradeloom.operators import ticks as K
from tradeloom.sources import RECORD_SCHEMA, TICKER_RESPONSE_SCHEMA, stream_records
from tradeloom.streaming import live_candles as LC

GOOD = {"date": "2025-10-11 03:36:48", "exchange": "OKX", "tradeId": 7, "instance": "A-B", "price": "1.5", "size": "2", "side": "buy", "type": "trade"}


def records(spark, values):
    at = dt.datetime(2025, 10, 11, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([("t", 0, i, at, v) for i, v in enumerate(values)], RECORD_SCHEMA)


@pytest.mark.parametrize("change, reason, price", [
    ({}, None, "1.5"), ({"price": "e5"}, "bad_value", None), ({"price": "1e-500"}, None, "0"), ({"price": "0e99999999999"}, None, "0"),
    ({"price": "1e500"}, "bad_value", None), ({"price": "1.5\n"}, "bad_value", None), ({"instance": 7}, "bad_value", None),
    ({"price": None}, "missing_field", None), ({"price": ".5e1"}, None, "5"), ({"price": "1.634e+01"}, None, "16.34"), ({"side": True}, "bad_value", None),
])
def test_trade_messages(spark, change, reason, price):
    row = I.type_trade_messages(records(spark, [json.dumps(GOOD | change)])).first()
    assert row.reason == reason
    assert reason or row.price == Decimal(price)


#: Texts that start with a JSON value but are not one, made up for the test.
BROKEN = ["%s x", "%spong", "%s]", "%s] and more", "%s}", "%s,", "%s <html>", '%s,"b":2', "%s%s"]


def test_text_after_an_object_is_no_json(spark):
    rows = I.type_trade_messages(records(spark, [b.replace("%s", json.dumps(GOOD)) for b in BROKEN] + ["[]", None])).collect()
    assert len(rows) == 11 and {r.reason for r in rows} == {"not_json"}


def test_one_json_value(spark):
    good = ['{"a":1}', ' {"a":"]}"} ', "5", '"it\'s"', "null", "[]", '{"a":1,"a":2}', "-1.5e3"]
    bad = [b.replace("%s", '{"a":1}') for b in BROKEN] + ["5 6", "1,2", "1] , [2", "", " ", "}", "pong", '{"a":', "{a:1}", "{'a':1}", None]
    rows = records(spark, good + bad).withColumn("whole", I.is_whole_json("value")).collect()
    assert {r.value for r in rows if r.whole} == set(good)
    assert TK.relay_frames(records(spark, good + bad)).count() == len(good)


def test_ticker_bodies_with_text_after_them_are_no_listing(spark):
    body = '{"code":"0","data":[{"instType":"SPOT","instId":"A-B","last":"1"}]}'
    at = dt.datetime(2025, 10, 11, tzinfo=dt.timezone.utc)
    polls = spark.createDataFrame([(at, "SPOT", 200, b.replace("%s", body)) for b in BROKEN], TICKER_RESPONSE_SCHEMA)
    for rows in (TK.latest_listings(polls), TK.listing_history(polls), TK.quotes(polls), TK.relay_snapshots(polls)):
        assert rows.count() == 0
    assert TK.poll_status(polls).first().with_data == 0


#: Ticks with numbers that overflow where they are not expected, made up for the test.
EXTREME_TICKS = ['{"ts": 1760054402412, "instId": "A", "px": 2.0, "sz": 1e25}', '{"ts": 1760054402412000000, "instId": "A", "px": 3.0, "sz": 0.5}',
                 '{"ts": -9000000000000000000, "instId": "A", "px": 4.0, "sz": 0.25}', '{"ts": 1760054402412, "instId": "A", "px": 5.0, "sz": 2}']


def test_extreme_ticks_stop_no_candles(spark, scratch):
    rows = records(spark, EXTREME_TICKS)
    for preset in H.PRESETS.values():
        by_record = H.hopping_candles(H.hopping_ticks(rows), preset.size_seconds, preset.advance_seconds)
        assert {(r.low, r.high, r.volume) for r in by_record.collect()} == {(2.0, 5.0, 1e25 + 2.75)}
    by_event = H.hopping_candles(H.hopping_ticks(rows, "event"), 60, 1).collect()
    assert {(r.low, r.high, r.volume) for r in by_event} == {(2.0, 5.0, 1e25 + 2), (3.0, 3.0, 0.5)} and len(by_event) == 120
    assert max(r.ws for r in by_event) == 1760054402412000000 // 1000 * 1000
    ticks = K.dashboard_ticks(K.parse_ticks(rows))
    assert sorted((r.ws, r.volume) for r in K.tick_candles(ticks).collect()) == [(1760054400000, 1e25 + 2), (1760054402412000000 // 300000 * 300000, 0.5)]
    assert K.delay_quantiles(K.parse_ticks(rows)).first().ticks == 3

    rows.coalesce(1).write.parquet(scratch + "/landing")
    stream = lambda: stream_records(spark, scratch + "/landing", "x", glob="*.parquet")
    LC.live_tick_candles(stream(), scratch + "/tumbling").awaitTermination()
    assert LC.candle_table(spark, scratch + "/tumbling").count() == 2
    LC.live_hopping_candles(stream(), scratch + "/hopping", ["1m"]).awaitTermination()
    assert {r.volume for r in LC.hopping_table(spark, scratch + "/hopping").collect()} == {1e25 + 2.75}


def test_frame_elements_without_a_price_are_rejected(spark):
    frame = lambda **x: json.dumps({"arg": {"channel": "trades", "instId": "A-B"}, "data": [
        {"instId": "A-B", "tradeId": "1", "px": "2", "sz": "3", "side": "buy", "ts": "1760054409740"} | x]})
    subscriptions = spark.createDataFrame([("trades", "A-B", "t")], "channel string, inst_id string, topic string")
    rows = records(spark, [frame(), frame(px=None), frame(px="e5"), frame(sz="1e-500"), frame(px="2\n")])
    typed = I.type_trade_message_rows(I.trade_messages(I.subscribed_trade_elements(I.parse_frames(rows), subscriptions)))
    assert {r.offset: r._ok for r in typed.collect()} == {0: True, 1: False, 2: False, 3: True, 4: False}
    assert typed.where("_ok and (_price is null or _size is null)").count() == 0


def test_json_of_another_shape_is_parsed(spark):
    rows = I.parse_frames(records(spark, ["[]", "5", '{"data": {"a": 1}}', "pong", '{"data": [', None])).collect()
    assert {r.offset: r._parsed for r in rows} == {0: True, 1: True, 2: True, 3: False, 4: False, 5: False}


def test_tick_fields_of_another_type_are_null(spark):
    values = ['{"ts": 5, "instId": "A", "px": 1.5, "sz": 2}', '{"ts": "5", "instId": 7, "px": "101", "sz": "NaN"}', '{"ts": 5.5, "px": true, "side": {}}']
    rows = [(r.ts, r.instId, r.px, r.sz, r.side) for r in K.parse_ticks(records(spark, values)).orderBy("offset").collect()]
    assert rows == [(5, "A", 1.5, 2.0, None), (None,) * 5, (None,) * 5]
