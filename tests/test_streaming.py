import datetime as dt
import os

import pyarrow.parquet as pq

from helpers import rows_of
from tradeloom.sources import RECORD_SCHEMA, stream_records
from tradeloom.streaming import archives as A
from tradeloom.streaming import live_candles as LC


def _split_landing(small, scratch, name, parts=2):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    table = pq.read_table(f"{small}/{name}.parquet")
    step = table.num_rows // parts + 1
    files = []
    for i in range(parts):
        path = os.path.join(landing, f"{name}-{i}.parquet")
        files.append((path, table.slice(i * step, step)))
    return landing, files


def test_late_ticks_count_only_within_the_grace(spark, scratch):
    # Made-up ticks: the first candle ends at 300 s; records arrive 10 s, 890 s and 910 s after the epoch.
    tick = lambda offset, at, px: ("ticks", 0, offset, dt.datetime.fromtimestamp(at, dt.timezone.utc),
                                   f'{{"ts": 1000000000000, "instId": "A-B", "px": {px}, "sz": 1}}')
    end = 1_000_000_200  # the candle of ts 10^12 ms runs from 999,999,900 s to 1,000,000,200 s
    rows = [tick(1, end - 100, 5.0), tick(2, end + 590, 7.0), tick(3, end + 610, 9.0)]
    tables = []
    for n, parts in enumerate([[rows], [rows[2:], rows[:2]]]):
        landing = os.path.join(scratch, f"late-{n}")
        for i, part in enumerate(parts):
            spark.createDataFrame(part, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
            LC.late_tick_candles(stream_records(spark, landing, "x", glob="*.parquet"), os.path.join(scratch, f"out-{n}")).awaitTermination()
        tables.append(rows_of(LC.candle_table(spark, os.path.join(scratch, f"out-{n}"))))
    assert tables[0] == tables[1] == [("A-B", 999_999_900_000, 5.0, 7.0, 5.0, 7.0, 2.0)]


def test_orderbook_archive_writes_each_frame_once(spark, small, scratch):
    landing, files = _split_landing(small, scratch, "book_records")
    root = os.path.join(scratch, "archive")
    for path, part in files:
        pq.write_table(part, path)
        A.archive_frames(stream_records(spark, landing, "book_records", glob="book_records-*.parquet"),
                         root).awaitTermination()
    archived = A.read_frame_archive(spark, root)
    keys = archived.select("topic", "partition", "offset")
    assert keys.distinct().count() == archived.count() > 0
    assert all(r.object_name.startswith("orderbook/api_data_") for r in archived.collect())
