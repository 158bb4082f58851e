"""Live candle streams over the tick topic.

* ``live_tick_candles``: the dashboard's five-minute candles.  Every micro-batch merges its ticks into the candles
  they belong to and logs those; the candle table is the latest revision per key (readable while the stream
  runs).  Candles are never closed.
* ``live_hopping_candles``: hopping candles for any set of presets.  Each micro-batch aggregates its new
  records into one-second panes, logs them under its batch id, and re-runs the pane plan for the windows
  that hold one of them, over all panes logged so far.  There is no state and no watermark: panes of different
  batches merge on reading, however late a tick is.
* ``late_tick_candles``: tumbling candles on the trade time that leave out ticks recorded later than a
  grace period after their candle's end.

Landed copies of a record count once, across batches and restarts: the offsets seen so far are kept as ranges.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeloom.operators import hopping as H
from tradeloom.operators import ticks as K
from tradeloom.streaming.seen_records import SeenRecords
from tradeloom.streaming.sinks import BATCH_COL, latest_revision, read_output, read_output_or_empty, write_batch

FINE_PANE_SECONDS = 1
HOPPING_VALUE_COLUMNS = ["high", "low", "open", "close", "volume"]


def _start(records: DataFrame, handler, root: str, available_now: bool) -> StreamingQuery:
    writer = records.writeStream.foreachBatch(handler).option("checkpointLocation", posixpath.join(root, "checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def live_tick_candles(records: DataFrame, root: str, width_ms: int = K.CANDLE_MS,
                      available_now: bool = True, grace_ms: int | None = None) -> StreamingQuery:
    """Maintain the dashboard's tumbling candles; changed candles go to ``<root>/changelog``.

    With ``grace_ms``, ticks recorded later than that after their candle's end are left out."""
    changelog, seen = posixpath.join(root, "changelog"), SeenRecords(posixpath.join(root, "seen"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        ticks = K.dashboard_ticks(K.parse_ticks(seen.fresh(batch.distinct(), batch_id)))
        if grace_ms is not None:
            end = F.col("ts") - F.pmod(F.col("ts"), F.lit(width_ms)) + F.lit(width_ms)
            ticks = ticks.where(F.unix_millis("timestamp") - F.lit(grace_ms) <= end)
        changed = K.partial_tick_candles(ticks, width_ms).withColumn("day", _day("ws")).persist()
        try:
            days = [r.day for r in changed.select("day").distinct().collect()]
            log = read_output(batch.sparkSession, changelog)
            parts = changed.drop("day")
            if log is not None:
                earlier = log.where(F.col("day").isin(days) & (F.col(BATCH_COL) < batch_id)).join(changed, ["instId", "ws", "day"], "left_semi")
                parts = parts.unionByName(latest_revision(earlier, ["instId", "ws"], [c for c in parts.columns if c not in ("instId", "ws")]))
            write_batch(K.merge_tick_candles(parts).withColumn("day", _day("ws")), changelog, batch_id, ["day"])
        finally:
            changed.unpersist()

    return _start(records, handle, root, available_now)


def _day(ms: str) -> Column:
    """Days since the epoch, of milliseconds."""
    return F.call_function("div", F.col(ms) - F.pmod(F.col(ms), F.lit(86_400_000)), F.lit(86_400_000))


def candle_table(spark: SparkSession, root: str, keys: Sequence[str] = ("instId", "ws"),
                 values: Sequence[str] = ("open", "high", "low", "close", "volume")) -> DataFrame | None:
    """The latest revision of every candle in a changelog (None before the first batch)."""
    log = read_output(spark, posixpath.join(root, "changelog"))
    if log is None:
        return None
    return latest_revision(log, list(keys), list(values))


def live_hopping_candles(records: DataFrame, root: str, presets: Sequence[str],
                         available_now: bool = True) -> StreamingQuery:
    """Maintain hopping candles for ``presets`` (keys of ``hopping.PRESETS``) from one stream.

    No tick is too late: a batch adds its own partial panes, and panes merge on reading."""
    pane_log, changelog = (posixpath.join(root, x) for x in ("panes", "changelog"))
    seen = SeenRecords(posixpath.join(root, "seen"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ticks = H.hopping_ticks(seen.fresh(batch, batch_id)).distinct()
        changed = H.panes(ticks, FINE_PANE_SECONDS).withColumn("day", F.floor(F.col("p") / F.lit(86400)).cast("long"))
        changed.persist()
        try:
            write_batch(changed, pane_log, batch_id, ["day"])
            # Every preset's blocks are at most a day long, so the panes any revised window needs
            # lie within a day of a changed pane: read and merge them once for all presets.
            days = changed.select(F.explode(F.array(F.col("day") - 1, F.col("day"), F.col("day") + 1))
                                  .alias("day")).distinct()
            # Only this batch's panes keep their tick count, so that only windows holding one of them are emitted.
            new = F.when(F.col(BATCH_COL) == batch_id, F.col("n"))
            log = read_output_or_empty(spark, pane_log, changed.withColumn(BATCH_COL, F.lit(0)).schema)
            current = H.merge_panes(log.withColumn("n", new).join(days, "day", "left_semi")).persist()
            for name in presets:
                preset = H.PRESETS[name]
                n, adv = preset.windows_per_tick, preset.advance_seconds
                block_seconds = n * adv
                touched = changed.select("instId", F.floor(F.col("p") / F.lit(block_seconds)).cast("long").alias("b"))
                groups = touched.select("instId", F.col("b").alias("g")).unionByName(
                    touched.select("instId", (F.col("b") - 1).alias("g"))).distinct()
                # Panes of blocks g and g + 1 for every touched group g.
                needed_blocks = groups.select("instId", F.col("g").alias("b")).unionByName(
                    groups.select("instId", (F.col("g") + 1).alias("b"))).distinct()
                relevant = (current.withColumn("b", F.floor(F.col("p") / F.lit(block_seconds)).cast("long"))
                            .join(needed_blocks, ["instId", "b"], "left_semi").drop("b"))
                coarse = H.coarsen_panes(relevant, FINE_PANE_SECONDS, adv)
                windows = H.hopping_from_panes(coarse, preset.size_seconds, adv, groups=groups)
                write_batch(windows.withColumn("preset", F.lit(name)), changelog, batch_id, ["preset"])
            current.unpersist()
        finally:
            changed.unpersist()

    return _start(records, handle, root, available_now)


def hopping_table(spark: SparkSession, root: str) -> DataFrame | None:
    """Latest revision of every (preset, instId, ws) hopping candle."""
    log = read_output(spark, posixpath.join(root, "changelog"))
    if log is None:
        return None
    return latest_revision(log, ["preset", "instId", "ws"], HOPPING_VALUE_COLUMNS)


def late_tick_candles(records: DataFrame, root: str, grace_ms: int = 600_000, width_ms: int = K.CANDLE_MS,
                      available_now: bool = True) -> StreamingQuery:
    """Tumbling candles on the trade time (``ts``) that late ticks revise only within a grace period.

    A tick counts when it was recorded no later than ``grace_ms`` after its candle's end.  The rule looks at
    the tick alone, so the candles do not depend on how records fall into batches."""
    return live_tick_candles(records, root, width_ms, available_now, grace_ms)
