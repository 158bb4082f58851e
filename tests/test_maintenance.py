"""Stored tables that are kept in order in place, and the feed, order and book reports."""

import datetime as dt
import json
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from helpers import rows_of
from tradeloom.operators import ingest as I
from tradeloom.operators import order_book as OB
from tradeloom.operators.feeds import outages
from tradeloom.plans import catalog_jobs as CJ
from tradeloom.plans import storage_jobs as SJ
from tradeloom.sources import RECORD_SCHEMA, distinct_records, read_trades
from tradeloom.sources import tables as ST

UTC = dt.timezone.utc
START = dt.datetime(2025, 10, 1, tzinfo=UTC)


def files(table):
    return sorted(os.path.relpath(os.path.join(d, f), table) for d, _, names in os.walk(table) for f in names if f.endswith(".parquet"))


def location(spark, table):
    return [
        r.data_type for r in spark.sql(f"DESCRIBE FORMATTED {table}").collect() if r.col_name == "Location"][0].removeprefix("file:")


def test_repair_keeps_each_trade_once_and_in_order(spark, small):
    given = read_trades(spark, small)
    report = SJ.repair_trades_table(spark, small, "repaired")
    totals = report.agg(F.sum("rows_before"), F.sum("rows_after"), F.sum("excess_volume")).first()
    once = given.dropDuplicates(["instance", "tradeId"])
    volume = lambda t: t.agg(F.sum("size")).first()[0]
    assert tuple(totals) == (given.count(), once.count(), volume(given) - volume(once)) and totals[0] > totals[1]
    table = spark.table("tradeloom.repaired")
    assert rows_of(table.select(*given.columns)) == rows_of(once)
    folder = location(spark, "tradeloom.repaired")
    stored = files(folder)
    last = defaultdict(lambda: dt.datetime.min)
    for name in stored:  # files are named in their order
        for r in spark.read.parquet(os.path.join(folder, name)).select("date").collect():
            assert r.date >= last[name.split("/")[0]]
            last[name.split("/")[0]] = r.date
    again = SJ.repair_trades_table(spark, small, "repaired")
    assert again.where("rows_before != rows_after or excess_volume != 0").isEmpty() and files(folder) == stored
    day = table.agg(F.min("day")).first()[0]
    table.where(F.col("day") == F.lit(day)).limit(5).write.insertInto("tradeloom.repaired")  # a load that repeats trades
    assert SJ.repair_table(spark, "tradeloom.repaired").agg(F.sum(F.col("rows_before") - F.col("rows_after"))).first()[0] == 5
    assert [f for f in files(folder) if f not in stored] and all(f in stored for f in files(folder) if not f.startswith(f"day={day}"))


def test_repair_works_whatever_overwrite_mode_the_session_has(spark, small):
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "static")
    try:
        SJ.repair_trades_table(spark, small, "repaired_static")
        assert spark.conf.get(mode).lower() == "static"
    finally:
        spark.conf.set(mode, before)
    given = read_trades(spark, small)
    assert rows_of(spark.table("tradeloom.repaired_static").select(*given.columns)) == rows_of(given.dropDuplicates(["instance", "tradeId"]))


def test_repair_neither_needs_nor_sets_the_overwrite_mode_of_the_session(spark, small, monkeypatch):
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "static")
    try:
        with monkeypatch.context() as m:  # as if another job of the session put its own mode back at once
            m.setattr(type(spark.conf), "set", lambda *_: None)
            report = SJ.repair_trades_table(spark, small, "repaired_beside_others")
            totals = report.agg(F.sum("rows_before"), F.sum("rows_after")).first()
    finally:
        spark.conf.set(mode, before)
    given = read_trades(spark, small)
    assert tuple(totals) == (given.count(), given.dropDuplicates(["instance", "tradeId"]).count()) and totals[0] > totals[1]


def test_repeated_records_are_found_by_key(spark, monkeypatch):
    rows = [("t", i % 3, i, START, "x" * i) for i in range(50)]
    records = spark.createDataFrame(rows + rows[:7] + rows[:2], RECORD_SCHEMA)
    assert rows_of(distinct_records(records)) == rows_of(spark.createDataFrame(rows, RECORD_SCHEMA))
    monkeypatch.setattr(ST, "MAX_REPEATED", 3)
    assert rows_of(distinct_records(records)) == rows_of(spark.createDataFrame(rows, RECORD_SCHEMA))


def test_outages_equal_a_plain_reading(spark, small):
    rnd = random.Random(7)
    rows = [(topic, START + dt.timedelta(seconds=round(rnd.uniform(0, 90_000), 2))) for topic, n in (("a", 2500), ("b", 900), ("c", 40), ("d", 1)) for _ in range(n)]
    rows += rows[:9]
    got = {(r.topic, r.silent_from.astimezone(UTC)): (r.silent_until.astimezone(UTC), r.seconds, r.live_topics)
           for r in outages(spark.createDataFrame(rows, "topic string, timestamp timestamp"), 30).collect()}
    times = defaultdict(list)
    for topic, at in sorted(set(rows)):
        times[topic].append(at)
    expected = {(t, a): (b, (b - a).total_seconds(), sum(any(a < x < b for x in times[o]) for o in times if o != t))
                for t in times for a, b in zip(times[t], times[t][1:]) if (b - a).total_seconds() > 30}
    assert got == expected and len({v[2] for v in got.values()}) > 2
    assert CJ.feed_outages(spark, small).where("seconds <= 30 or live_topics not between 0 and 3").isEmpty()


def replay(changes):
    """Books by applying all changes one after the other."""
    books, out = {}, {}
    for c in sorted(changes, key=lambda c: (c.instId, c.at)):
        if c.action == "snapshot":
            books[c.instId] = {"asks": {}, "bids": {}}
        if c.instId not in books:
            continue
        book = books[c.instId]
        for side in book:
            for price, size, *_ in c[side] or []:
                try:
                    book[side][float(price)] = float(size)
                except ValueError:
                    pass
        if c.ts and c.ts.isdigit():
            asks, bids = ({p: s for p, s in book[x].items() if s} for x in ("asks", "bids"))
            ask, bid = min(asks, default=None), max(bids, default=None)
            spread = None if ask is None or bid is None or not ask + bid else (ask - bid) / (ask + bid) * 200
            out[c.instId, int(c.ts) // 60_000] = (bid, bids.get(bid), ask, asks.get(ask), spread, sum(bids.values()), sum(asks.values()))
    return {k: tuple(None if x is None else float(f"{x:.9g}") for x in v) for k, v in out.items()}


def history(rows):
    return {(r.instId, int(r.minute.replace(tzinfo=UTC).timestamp()) // 60): tuple(None if x is None else float(f"{x:.9g}") for x in r[2:]) for r in rows}


def test_book_history_equals_a_replay(spark, data_root):
    # Frames made up for the test: late and missing times, several snapshots, crossed and empty sides.
    rnd, values = random.Random(8), ["pong", None]
    for inst in ("A", "B", "C"):
        for seq in range(1, 120):
            side = lambda: [[str(rnd.randrange(95, 105)), rnd.choice(["0", "0", "1.5", "2", "x"]), "0", "1"] for _ in range(3)]
            ts = rnd.choice([str(1760000000000 + seq * 20_000 + rnd.randrange(-90_000, 90_000)), "x", None] if seq % 5 == 0 else [str(1760000000000 + seq * 20_000)])
            values.append(json.dumps({"arg": {"instId": inst}, "action": "snapshot" if seq in (7, 50, 51, 90) and inst != "C" else "update",
                                      "data": [{"asks": side(), "bids": side(), "seqId": seq, "prevSeqId": seq - 1, "ts": ts}]}))
    rnd.shuffle(values)
    rows = [("books", 0, i, START + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    changes = OB.book_changes(spark.createDataFrame(rows + rows[:30], RECORD_SCHEMA))
    got = history(OB.book_history(changes).withColumn("minute", F.col("minute").cast("timestamp_ntz")).collect())
    assert got == replay(changes.collect()) and len(got) > 60
    small = os.path.join(data_root, "sf0.01")
    got = history(CJ.order_book_history(spark, small).withColumn("minute", F.col("minute").cast("timestamp_ntz")).collect())
    assert got == replay(CJ._book_changes(spark, small).collect()) and got
