"""Table maintenance: record retention, repair, truncation before a full reload, timestamp migration.

Jobs change catalog tables in place; the files in ``data_dir`` are inputs and are never modified.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions import utc_day
from tradeloom.session import job_dir, use_utc
from tradeloom.sources import RECORD_SCHEMA, managed_table, overwrite_days, read_records, read_trades, replace_stored

RECORD_TABLES = ("trade_records", "frame_records", "tick_records", "book_records")
RETENTION = dt.timedelta(days=7)


def all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four landed record tables as one frame."""
    frames = [read_records(spark, data_dir, t) for t in RECORD_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def retained(records: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Records whose timestamp is at or after ``as_of`` minus seven days; ``as_of`` defaults to the
    latest record timestamp (one scalar aggregate, then a literal filter that prunes partitions)."""
    as_of = as_of or records.agg(F.max("timestamp")).first()[0]
    return records if as_of is None else records.where(F.col("timestamp") >= F.lit(as_of - RETENTION))


def retain_recent_records(spark: SparkSession, data_dir: str, table: str | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """The last seven days (before ``as_of``, default the latest record) of all raw message records, repeats kept.

    They are kept in the day-partitioned table ``table``, which is filled with the landed records if it doesn't exist, and
    from which every run drops what has expired since."""
    use_utc(spark)
    landed = retained(all_records(spark, data_dir), as_of).withColumn("day", utc_day("timestamp"))
    return drop_expired(spark, managed_table(landed, table or _new_name("records"), ["day"]), as_of).select(*RECORD_SCHEMA.names)


def _new_name(kind: str) -> str:
    """A table name for callers that name none."""
    return f"{kind}_{uuid.uuid4().hex[:8]}"


def drop_expired(spark: SparkSession, table: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Drop expired records from a day-partitioned table in place.

    Expired days go as whole partitions, files included.  Only the day in which the retention begins is written anew, and only
    if it still holds expired records."""
    records = spark.table(table)
    as_of = as_of or records.agg(F.max("timestamp")).first()[0]
    if as_of is None:
        return records
    first = F.lit(as_of - RETENTION)
    days = records.select("day").distinct().select("day", (F.col("day") < utc_day(first)).alias("expired"), (F.col("day") == utc_day(first)).alias("edge")).collect()
    gone = [d.day for d in days if d.expired]
    for edge in (d.day for d in days if d.edge):
        rows = records.where(F.col("day") == F.lit(edge))
        if not rows.where(F.col("timestamp") < first).isEmpty():
            kept = rows.where(F.col("timestamp") >= first)
            if kept.isEmpty():
                gone.append(edge)
            else:
                overwrite_days(kept, table)
    if gone:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(f"PARTITION (day = DATE '{d}')" for d in gone))
    return spark.table(table)


def truncate_trades(spark: SparkSession, table: str) -> DataFrame:
    """Empty an existing trades table in place before a full reload, keeping its schema; returns the table."""
    spark.sql(f"TRUNCATE TABLE {table}")
    return spark.table(table)


#: Table property with the time of the newest file after the last repair.
REPAIRED = "tradeloom.repaired_ms"


def repair_trades_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Put the stored trades table ``table`` in order after many loads, and report per instrument and day what copies had distorted.

    The table is filled with the given trades if it doesn't exist."""
    use_utc(spark)
    dated = read_trades(spark, data_dir).withColumn("day", utc_day("date"))
    return repair_table(spark, managed_table(dated, table or _new_name("trades"), ["day"]))


def repair_table(spark: SparkSession, table: str) -> DataFrame:
    """Keep each trade of a day-partitioned table once, and each day's trades in order of time.

    Copies of a trade share its time, hence its day.  Only days that got files since the last repair are written, in place, so a
    second repair changes nothing."""
    modified = F.max(F.unix_millis("_metadata.file_modification_time")).alias("newest")
    files = spark.table(table).groupBy("day").agg(modified).collect()  # a row a day
    properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    days = [f.day for f in files if f.newest > int(properties.get(REPAIRED, -1))]
    before = posixpath.join(job_dir(spark, "repairs"), "before")
    _day_totals(spark.table(table)).write.parquet(before)
    if days:
        once = spark.table(table).where(F.col("day").isin(days)).dropDuplicates(["day", "instance", "tradeId"])
        overwrite_days(once.repartitionByRange("day", "date").sortWithinPartitions("day", "date", "instance", "tradeId"), table)
        newest = spark.table(table).agg(modified).first().newest
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{REPAIRED}' = '{newest}')")
    after = _day_totals(spark.table(table)).select("instance", "day", F.col("rows").alias("rows_after"), F.col("volume").alias("kept"))
    return spark.read.parquet(before).join(after, ["instance", "day"]).select(
        "instance", "day", F.col("rows").alias("rows_before"), "rows_after", (F.col("volume") - F.col("kept")).cast("decimal(38,16)").alias("excess_volume"),
        "first_trade", "last_trade")


def _day_totals(trades: DataFrame) -> DataFrame:
    return trades.groupBy("instance", "day").agg(F.count("*").alias("rows"), F.sum("size").alias("volume"), F.min("date").alias("first_trade"), F.max("date").alias("last_trade"))


def to_millisecond_time(trades: DataFrame) -> DataFrame:
    """Trades with ``date`` truncated to whole milliseconds (UTC)."""
    return trades.withColumn("date", F.date_trunc("millisecond", F.col("date")))


def migrate_trade_timestamps(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Re-type trade time as millisecond-precision UTC: write the table to a new location, then
    let the stored table ``table`` stand for it; returns the migrated table."""
    use_utc(spark)
    return replace_stored(to_millisecond_time(read_trades(spark, data_dir)), table or _new_name("trades"))

