"""Readers for the stored tables and the landed message-log records.

Record tables (``trade_records``, ``frame_records``, ``tick_records``, ``book_records``) carry the
columns of a message-log source: ``topic, partition, offset, timestamp, value``.  The same schema is
used for batch reads and for streaming reads, so every row-level transform serves both.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

RECORD_KEY = ["topic", "partition", "offset"]
#: Keys of repeated records that are sent to every task.
MAX_REPEATED = 100_000

TRADE_SCHEMA = T.StructType([
    T.StructField("date", T.TimestampType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("tradeId", T.LongType()),
    T.StructField("instance", T.StringType()),
    T.StructField("price", T.DecimalType(18, 4)),
    T.StructField("size", T.DecimalType(38, 16)),
    T.StructField("side", T.StringType()),
    T.StructField("type", T.StringType()),
])

TRADE_COLUMNS = [f.name for f in TRADE_SCHEMA.fields]

TICKER_RESPONSE_SCHEMA = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("inst_type", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SERIES_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

SUBSCRIPTION_SCHEMA = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("inst_id", T.StringType()),
    T.StructField("topic", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table as a DataFrame (Parquet; filters and projections reach the scan)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trades").select(*TRADE_COLUMNS)


def read_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed record table, batch."""
    return read_table(spark, data_dir, name).select(*RECORD_SCHEMA.fieldNames())


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """A table's files as a file stream with a fixed schema (nothing inferred).

    Files named ``glob`` (default ``<name>.parquet``) in ``data_dir`` are read; files that land
    there later are picked up by later micro-batches, and the stream's checkpoint records which
    files were already read, so a restart neither loses nor repeats a file."""
    reader = (spark.readStream.schema(schema).format("parquet")
              .option("pathGlobFilter", glob or f"{name}.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(data_dir)


def stream_records(spark: SparkSession, data_dir: str, name: str,
                   max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """A landed record table as a stream, from the earliest record."""
    return stream_table(spark, data_dir, name, RECORD_SCHEMA, max_files_per_trigger, glob)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: rows equal in (topic, partition, offset) are landed copies of one record.

    Copies are few, so they are looked for among the keys alone, and only their text is shuffled.  Should there be more than
    ``MAX_REPEATED``, all rows are compared whole."""
    counted = records.groupBy(*RECORD_KEY).agg(F.count("*").alias("copies")).where("copies > 1").select(*RECORD_KEY)
    repeated = counted.limit(MAX_REPEATED + 1).collect()
    if not repeated:
        return records
    if len(repeated) > MAX_REPEATED:
        return records.distinct()
    keys = F.broadcast(records.sparkSession.createDataFrame(repeated, counted.schema))
    return records.join(keys, RECORD_KEY, "left_anti").unionByName(records.join(keys, RECORD_KEY, "left_semi").distinct())
