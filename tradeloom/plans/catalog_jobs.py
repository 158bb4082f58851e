"""Jobs over ticker polls and order-book frames: relays, catalog, listing history, poll health and
the day-partitioned raw archives.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds ``ticker_responses`` and ``book_records``.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import order_book as OB
from tradeloom.operators import tickers as TK
from tradeloom.operators.feeds import SILENCE_SECONDS, outages
from tradeloom.session import job_dir, use_utc
from tradeloom.sources import (TICKER_RESPONSE_SCHEMA, distinct_records, read_records, read_table,
                               stream_records, stream_table)
from tradeloom.streaming import archives as A


def relay_ticker_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful ticker poll bodies, written unchanged as messages; failed polls dropped."""
    return _relay(TK.relay_snapshots(read_table(spark, data_dir, "ticker_responses")), "prices")


def relay_orderbook_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every well-formed order-book frame (any JSON shape) written whole as a message, once per record."""
    return _relay(TK.relay_frames(distinct_records(read_records(spark, data_dir, "book_records"))), "orderbook")


def order_book_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every instrument's full order book as it stood after its last archived frame."""
    return OB.books_of(_book_changes(spark, data_dir))


def order_book_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every instrument's best prices, spread and resting volume, minute by minute."""
    return OB.book_history(_book_changes(spark, data_dir))


def _book_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changes of all archived frames, parsed once and stored."""
    use_utc(spark)
    folder = job_dir(spark, "book_changes")
    OB.book_changes(read_records(spark, data_dir, "book_records")).write.parquet(folder)
    return spark.read.parquet(folder)


def feed_outages(spark: SparkSession, data_dir: str, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Every stretch in which a live feed fell silent, and how many others went on."""
    use_utc(spark)
    tables = [read_records(spark, data_dir, t).select("topic", "timestamp") for t in ("trade_records", "frame_records", "tick_records", "book_records")]
    return outages(reduce(DataFrame.unionByName, tables), silence_seconds)


def _relay(messages: DataFrame, topic: str) -> DataFrame:
    """Write messages that already are JSON text to a folder named for ``topic``, and return them as stored."""
    folder = posixpath.join(job_dir(messages.sparkSession, "relays"), topic)
    messages.write.parquet(folder)
    return messages.sparkSession.read.parquet(folder)


def swap_spot_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each perpetual swap traded above or below its spot pair at every ticker poll."""
    use_utc(spark)
    return TK.swap_premium(read_table(spark, data_dir, "ticker_responses"))


def instrument_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exchange's instruments of all four types from the latest successful polls."""
    return TK.latest_listings(read_table(spark, data_dir, "ticker_responses"))


def instrument_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each instrument was first and last seen listed, and by how many polls."""
    return TK.listing_history(read_table(spark, data_dir, "ticker_responses"))


def ticker_poll_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of the ticker polls per instrument type, UTC day and status."""
    use_utc(spark)
    return TK.poll_status(read_table(spark, data_dir, "ticker_responses"))


def archive_ticker_snapshots(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Stream successful ticker snapshots into a day-partitioned JSON-lines archive under
    ``prices/``, each named by its poll time; returns the archived rows."""
    use_utc(spark)
    root = job_dir(spark, "archive_ticker_snapshots", run_id)
    stream = stream_table(spark, data_dir, "ticker_responses", TICKER_RESPONSE_SCHEMA)
    A.archive_snapshots(stream, root).awaitTermination()
    return A.read_snapshot_archive(spark, root)


def archive_orderbook_frames(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Stream well-formed order-book frames into a day-partitioned JSON-lines archive under
    ``orderbook/``, each frame once, named by arrival time; returns the archived rows."""
    use_utc(spark)
    root = job_dir(spark, "archive_orderbook_frames", run_id)
    A.archive_frames(stream_records(spark, data_dir, "book_records"), root).awaitTermination()
    return A.read_frame_archive(spark, root)
