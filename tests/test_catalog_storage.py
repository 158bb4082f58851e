import datetime as dt

from tradeloom.operators import tickers as TK
from tradeloom.plans import storage_jobs as SJ
from tradeloom.sources import TICKER_RESPONSE_SCHEMA

T0 = dt.datetime(2025, 10, 10, 10, 0, 0)


def responses(spark):
    # Ticker poll responses made up for the test.
    rows = [
        (T0, "SPOT", 200, '{"code":"0","data":[{"instType":"SPOT","instId":"A-USDT"},{"instType":"SPOT","instId":"A-USDT"}]}'),
        (T0, "SWAP", 200, '{"code":"0","data":[{"instType":"SWAP","instId":"A-USDT-SWAP"}]}'),
        (T0, "FUTURES", 500, '<html>error</html>'),
        (T0, "OPTION", 200, '{"code":"50011","msg":"too many requests"}'),
        (T0 - dt.timedelta(days=1), "SPOT", 200, '{"code":"0","data":[{"instType":"SPOT","instId":"OLD-USDT"}]}'),
        (T0, "SWAP", 504, None),
    ]
    return spark.createDataFrame(rows, TICKER_RESPONSE_SCHEMA)


def test_catalog_takes_latest_poll_per_type_and_keeps_duplicates(spark):
    rows = sorted((r.inst_type, r.position, r.instId) for r in TK.latest_listings(responses(spark)).collect())
    assert rows == [("SPOT", 0, "A-USDT"), ("SPOT", 1, "A-USDT"), ("SWAP", 0, "A-USDT-SWAP")]


def test_listing_history_counts_polls(spark):
    hist = {(r.instType, r.instId): r for r in TK.listing_history(responses(spark)).collect()}
    assert hist[("SPOT", "A-USDT")].polls == 1
    assert hist[("SPOT", "OLD-USDT")].last_seen == T0 - dt.timedelta(days=1)


def test_relay_keeps_error_bodies_with_status_200(spark):
    kept = [(r.inst_type, r.body[:12]) for r in TK.relay_snapshots(responses(spark)).collect()]
    assert ("OPTION", '{"code":"500') in kept and len(kept) == 4


def test_poll_status(spark):
    got = {(r.inst_type, r.status): (r.polls, r.with_data, r.instruments)
           for r in TK.poll_status(responses(spark)).collect() if r.day == T0.date()}
    assert got[("SPOT", 200)] == (1, 1, 2) and got[("FUTURES", 500)] == (1, 0, 0)
    assert got[("SWAP", 504)] == (1, 0, 0)


def test_retention_keeps_seven_days(spark, small):
    recs = SJ.all_records(spark, small)
    latest = recs.agg({"timestamp": "max"}).first()[0]
    kept = SJ.retain_recent_records(spark, small)
    assert kept.where(kept.timestamp < latest - dt.timedelta(days=7)).count() == 0
    assert kept.count() == recs.where(recs.timestamp >= latest - dt.timedelta(days=7)).count()
