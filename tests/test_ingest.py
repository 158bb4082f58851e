import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from tradeloom.operators import ingest as I
from tradeloom.sources import RECORD_SCHEMA

T0 = dt.datetime(2024, 1, 1, 0, 0, 5)
# Exchange frames made up for the test, with the faults the producer must survive.
FRAMES = [
    '{"arg":{"channel":"trades","instId":"ETH-USDT"},"data":[{"ts":"1704067200999","tradeId":"7","instId":"ETH-USDT","px":"1.23459","sz":"2","side":"sell"}]}',
    '{"arg":{"channel":"trades","instId":"ETH-USDT"},"data":[{"ts":"1704067200","tradeId":"8","instId":"ETH-USDT","px":"1.23459","sz":"2"}]}',
    '{"arg":{"channel":"trades","instId":"ETH-USDT"},"data":[{"ts":"1704067200","tradeId":"9","instId":"ETH-USDT","px":"1.5","sz":"2","side":null}]}',
    '{"arg":{"channel":"trades","instId":"ETH-USDT"},"data":[{"ts":"x","tradeId":"12.5","instId":"ETH-USDT","px":"1.5","sz":"2","side":"buy"}]}',
    '{"arg":{"channel":"trades","instId":"ETH-USDT"},"data":[{}]}',
    '{"event":"subscribe"}',
    '{"arg":{"channel":"trades","instId":"ETH-USDT"},"data":[]}',
    '{"arg":{"channel":"trades","instId":"DOGE-USDT"},"data":[{"ts":"1704067200","tradeId":"1","instId":"DOGE-USDT","px":"1","sz":"1"}]}',
    'pong',
    '{"data":[',
]


def frames_df(spark):
    rows = [("ws-frames", 0, i, T0, v) for i, v in enumerate(FRAMES)]
    rows.append(rows[0])  # a landed copy of the first record
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def subs_df(spark):
    return spark.createDataFrame([("trades", "ETH-USDT", "trades"), ("books", "BTC-USDT", "books")],
                                 "channel string, inst_id string, topic string")


def test_trade_messages_from_frames(spark):
    frames = I.parse_frames(frames_df(spark).distinct())
    msgs = {r.offset: r for r in I.trade_messages(I.subscribed_trade_elements(frames, subs_df(spark))).collect()}
    assert sorted(msgs) == [0, 1, 2, 3, 4]
    assert (msgs[0].date, msgs[0].price, msgs[0].side, msgs[0].tradeId) == ("2024-01-01 00:00:00", "1.23459", "sell", 7)
    assert (msgs[1].date, msgs[1].side) == ("2024-01-01 00:00:00", "buy")
    assert msgs[2].side is None
    assert (msgs[3].date, msgs[3].tradeId) == (None, None)
    typed = {r.offset: r for r in I.type_trade_message_rows(
        I.trade_messages(I.subscribed_trade_elements(frames, subs_df(spark)))).collect()}
    assert typed[0]._ok and typed[0]._price == Decimal("1.2345")
    assert not typed[2]._ok and not typed[3]._ok and not typed[4]._ok


def test_ticks_from_frames_use_defaults(spark):
    frames = I.parse_frames(frames_df(spark).distinct())
    ticks = {r.offset: r for r in I.tick_messages(I.subscribed_trade_elements(frames, subs_df(spark))).collect()}
    empty = ticks[4]
    assert (empty.ts, empty.instId, empty.px, empty.sz, empty.side) == (
        int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), "BTC-USDT", 0.0, 0.0, "buy")
    assert ticks[3]._bad and not ticks[0]._bad


def _land(table, folder, name):
    pq.write_table(table, os.path.join(folder, name))
