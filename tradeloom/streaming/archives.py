"""Raw archives: ticker snapshots and order-book frames kept whole as day-partitioned JSON lines.

Each archived message becomes one JSON line whose ``object_name`` is
``<prefix>api_data_<yyyyMMdd_HHmmss_ffffff>.json`` (UTC), rather than one object per message.  The
archives are checkpointed streams; every micro-batch is written under its batch id (a replayed
batch replaces its own files) and order-book records that an earlier batch has archived are left out, so each
frame is written once across restarts.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradeloom.functions import archive_object_name, utc_day
from tradeloom.operators import tickers as TK
from tradeloom.sources import RECORD_KEY
from tradeloom.streaming.seen_records import SeenRecords
from tradeloom.streaming.sinks import read_output, write_batch

PRICES_PREFIX = "prices/"
ORDERBOOK_PREFIX = "orderbook/"

SNAPSHOT_ARCHIVE_SCHEMA = T.StructType([
    T.StructField("object_name", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("body", T.StringType()),
])
FRAME_ARCHIVE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("object_name", T.StringType()),
    T.StructField("day", T.DateType()), T.StructField("value", T.StringType()),
])


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def archive_snapshots(responses: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Archive successful ticker snapshots under ``<root>/prices`` (JSON lines, by day)."""
    out = posixpath.join(root, "prices")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = TK.relay_snapshots(batch).select(
            archive_object_name(PRICES_PREFIX, "fetched_at").alias("object_name"),
            utc_day("fetched_at").alias("day"), "body")
        write_batch(rows, out, batch_id, ["day"], fmt="json")

    return _start(responses, handle, posixpath.join(root, "checkpoint"), available_now)


def archive_frames(records: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Archive well-formed order-book frames under ``<root>/orderbook`` (JSON lines, by day)."""
    out, seen = posixpath.join(root, "orderbook"), SeenRecords(posixpath.join(root, "seen"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = TK.relay_frames(seen.fresh(batch, batch_id)).select(
            *RECORD_KEY, archive_object_name(ORDERBOOK_PREFIX, "timestamp").alias("object_name"),
            utc_day("timestamp").alias("day"), "value").distinct()
        write_batch(rows, out, batch_id, ["day"], fmt="json")

    return _start(records, handle, posixpath.join(root, "checkpoint"), available_now)


def _read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    file_schema = T.StructType([f for f in schema.fields if f.name != "day"]
                               + [T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType())])
    df = read_output(spark, path, schema=file_schema, fmt="json")
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())


def read_snapshot_archive(spark: SparkSession, root: str) -> DataFrame:
    return _read_json(spark, posixpath.join(root, "prices"), SNAPSHOT_ARCHIVE_SCHEMA)


def read_frame_archive(spark: SparkSession, root: str) -> DataFrame:
    return _read_json(spark, posixpath.join(root, "orderbook"), FRAME_ARCHIVE_SCHEMA)
