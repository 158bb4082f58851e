"""Numeric tick messages: parsing, dashboard candles, series answers and arrival-delay quantiles.

A tick message is a flat JSON object ``{ts, exchange, instId, px, sz, side, type}`` whose keys may
be absent.  ``ts`` is epoch milliseconds or seconds.  Arrival order is the record order
``(timestamp, partition, offset)``; open and close of the dashboard candles follow it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeloom.functions import epoch_to_millis, field_or_default, integer_text_to_long, round_to_tick
from tradeloom.operators.ingest import json_kind, with_parsed_object
from tradeloom.sources import RECORD_KEY

CANDLE_MS = 300_000
PRICE_STEP = 0.1
DEFAULT_TARGET = "BTC-USDT"
TICK_CANDLE_COLUMNS = ["instId", "ws", "open", "high", "low", "close", "volume"]

SERIES_PAYLOAD = T.StructType([
    T.StructField("targets", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    T.StructField("range", T.MapType(T.StringType(), T.StringType())),
])


def parse_ticks(records: DataFrame) -> DataFrame:
    """Records with the tick fields typed: ``ts`` (long), ``exchange``, ``instId``, ``px``, ``sz``
    (double), ``side``; an absent field or one of another JSON type (a number sent as text, say) is null.  Adds ``_m`` (the parsed
    object, null when the value is not a JSON object) and presence flags ``_has_*``."""
    parsed = with_parsed_object(records)
    m = F.col("_m")

    def text(key: str) -> Column:
        return F.when(json_kind("_v", key) == "STRING", m[key]).alias(key)

    def number(key: str) -> Column:
        return F.when(json_kind("_v", key).rlike("^(BIGINT|DECIMAL|DOUBLE)"), m[key].try_cast("double")).alias(key)

    return parsed.select(
        *records.columns, "_m",
        F.when(json_kind("_v", "ts") == "BIGINT", integer_text_to_long(m["ts"])).alias("ts"),
        text("exchange"), text("instId"), number("px"), number("sz"), text("side"),
        F.map_contains_key(m, F.lit("ts")).alias("_has_ts"),
        F.map_contains_key(m, F.lit("px")).alias("_has_px"),
        F.map_contains_key(m, F.lit("sz")).alias("_has_sz"))


def dashboard_ticks(parsed: DataFrame, step: float = PRICE_STEP) -> DataFrame:
    """Ticks as the live dashboard folds them: ``ts`` defaults to the record time (epoch ms) and is
    normalised to milliseconds, ``px`` (default 0) is snapped to the tick grid, ``sz`` defaults to 0.
    Ticks without instrument text, or with a present px/sz/ts that is not a number, are skipped."""
    ok = (F.col("_m").isNotNull() & F.col("instId").isNotNull()
          & ~(F.col("_has_px") & F.col("px").isNull())
          & ~(F.col("_has_sz") & F.col("sz").isNull())
          & ~(F.col("_has_ts") & F.col("ts").isNull()))
    ts = F.when(F.col("_has_ts"), F.col("ts")).otherwise(F.unix_millis("timestamp"))
    return parsed.where(ok).select(
        *RECORD_KEY, "timestamp", "instId",
        epoch_to_millis(ts).alias("ts"),
        round_to_tick(F.when(F.col("_has_px"), F.col("px")).otherwise(F.lit(0.0)), step).alias("px"),
        F.when(F.col("_has_sz"), F.col("sz")).otherwise(F.lit(0.0)).alias("sz")).where(F.col("ts").isNotNull())


def arrival_order() -> Column:
    return F.struct("timestamp", "partition", "offset")


def tick_candles(ticks: DataFrame, width_ms: int = CANDLE_MS) -> DataFrame:
    """Tumbling candles per (instId, ws = ts - ts mod width): open/close by arrival, high/low, volume.

    Candles are never closed: a tick of any lateness lands in its candle, and becomes its close
    when it arrived last."""
    ws = F.col("ts") - F.pmod(F.col("ts"), F.lit(width_ms))
    return ticks.groupBy("instId", ws.alias("ws")).agg(
        F.min_by("px", arrival_order()).alias("open"),
        F.max("px").alias("high"),
        F.min("px").alias("low"),
        F.max_by("px", arrival_order()).alias("close"),
        F.sum("sz").alias("volume")).select(*TICK_CANDLE_COLUMNS)


def partial_tick_candles(ticks: DataFrame, width_ms: int = CANDLE_MS) -> DataFrame:
    """Tumbling candles of some ticks that ``merge_tick_candles`` can join with those of others."""
    ws, arrival = F.col("ts") - F.pmod(F.col("ts"), F.lit(width_ms)), F.struct("timestamp", "partition", "offset", "px")
    return ticks.groupBy("instId", ws.alias("ws")).agg(
        F.min(arrival).alias("first"), F.max(arrival).alias("last"), F.max("px").alias("high"), F.min("px").alias("low"), F.sum("sz").alias("volume"))


def merge_tick_candles(parts: DataFrame) -> DataFrame:
    """One row per candle, still mergeable, with ``open`` and ``close``."""
    merged = parts.groupBy("instId", "ws").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"),
                                               F.min("low").alias("low"), F.sum("volume").alias("volume"))
    return merged.select("*", F.col("first.px").alias("open"), F.col("last.px").alias("close"))


def candles_by_width(ticks: DataFrame, widths: DataFrame) -> DataFrame:
    """Tumbling candles of several widths at once: for every row (instId, width_ms) of ``widths``, the rows of
    ``tick_candles`` with that width.

    Ticks are first merged into panes of a minute, a second or a millisecond, the longest that divides a width, so
    that only panes and not ticks are repeated for every width asked of an instrument."""
    width = F.col("width_ms")
    wanted = widths.select("instId", "width_ms", F.when(width % 60_000 == 0, 60_000).when(width % 1_000 == 0, 1_000)
                           .otherwise(1).cast("long").alias("pane_ms")).distinct()

    def merged(rows: DataFrame, ms: str, first: Column, last: Column, high: str, low: str, volume: str) -> DataFrame:
        start = F.col("ts") - F.pmod(F.col("ts"), F.col(ms))
        return rows.groupBy("instId", ms, start.alias("start")).agg(
            F.min(first).alias("first"), F.max(last).alias("last"), F.max(high).alias("high"),
            F.min(low).alias("low"), F.sum(volume).alias("volume")).withColumnRenamed("start", "ts")

    arrival = F.struct("timestamp", "partition", "offset", "px")
    panes = merged(ticks.join(wanted.select("instId", "pane_ms").distinct(), "instId"), "pane_ms", arrival, arrival, "px", "px", "sz")
    candles = merged(panes.join(wanted, ["instId", "pane_ms"]), "width_ms", F.col("first"), F.col("last"), "high", "low", "volume")
    return candles.select("instId", "width_ms", F.col("ts").alias("ws"), F.col("first.px").alias("open"), "high", "low",
                          F.col("last.px").alias("close"), "volume")


def series_targets(requests: DataFrame) -> DataFrame:
    """One row per request and ``targets`` element, in list order: (request_id, position, target,
    range_from_ms, range_to_ms, width_ms).  A missing target name means 'BTC-USDT'; names are kept exactly
    as sent.  ``width_ms`` is the payload's ``intervalMs``, or five minutes unless that is a positive integer.
    Payloads that are not JSON with a targets list give no rows."""
    parsed = requests.withColumn("_p", F.from_json("payload", SERIES_PAYLOAD)).withColumn("_v", F.try_parse_json("payload"))
    rng = F.col("_p.range")
    iso = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX"
    interval = F.when(json_kind("_v", "intervalMs") == "BIGINT", F.try_variant_get("_v", "$.intervalMs", "bigint"))
    return parsed.select(
        "request_id",
        F.unix_millis(F.try_to_timestamp(rng["from"], F.lit(iso))).alias("range_from_ms"),
        F.unix_millis(F.try_to_timestamp(rng["to"], F.lit(iso))).alias("range_to_ms"),
        F.when(interval > 0, interval).otherwise(F.lit(CANDLE_MS)).cast("long").alias("width_ms"),
        F.posexplode("_p.targets").alias("position", "_t")
    ).select("request_id", "position",
             field_or_default("_t", "target", F.lit(DEFAULT_TARGET)).alias("target"),
             "range_from_ms", "range_to_ms", "width_ms")


def _with_ms(candles: DataFrame) -> DataFrame:
    """Candles with their start in milliseconds (``ms``)."""
    return candles.withColumn("ms", F.when(F.col("ws") > F.lit(10**12), F.col("ws")).otherwise(F.col("ws") * F.lit(1000)))


def _points() -> Column:
    """A group's candles, oldest first, as (ms, [open, high, low, close, volume]) structs."""
    return F.sort_array(F.collect_list(F.struct("ms", F.array("open", "high", "low", "close", "volume").alias("ohlcv"))))


def _answer(targets: DataFrame, points: DataFrame, keys: list[str]) -> DataFrame:
    """Each requested target with the ``points`` of its ``keys`` as one-entry maps {ms: [o, h, l, c, v]}; empty if none.

    The maps are made before the join: once for a series, however many requests ask for it."""
    series = points.select(*keys, F.transform("points", lambda p: F.create_map(p["ms"], p["ohlcv"])).alias("datapoints"))
    return targets.join(series, keys, "left").select(
        "request_id", "position", "target",
        F.coalesce("datapoints", F.array().cast("array<map<bigint,array<double>>>")).alias("datapoints"))


def answer_series(targets: DataFrame, candles: DataFrame) -> DataFrame:
    """Each requested target with all its candles as datapoints; empty for unknown names.

    When ``candles`` have a ``width_ms``, a target gets those of its own width.  Candles are grouped before the join,
    so a target joins one row instead of fanning out one row per candle."""
    keys = ["target", "width_ms"] if "width_ms" in candles.columns else ["target"]
    points = _with_ms(candles).withColumnRenamed("instId", "target").groupBy(*keys).agg(_points().alias("points"))
    return _answer(targets, points, keys)


def answer_series_in_range(targets: DataFrame, candles: DataFrame) -> DataFrame:
    """As ``answer_series`` with only the candles from < ms <= to; empty without a readable range.

    Each distinct range is answered once.  It meets candles day by day, so neither an instrument's whole history nor
    all requests for a popular instrument come together in one task."""
    def day(ms: Column) -> Column:
        return F.floor(ms / F.lit(86_400_000))

    keys = ["target", "range_from_ms", "range_to_ms"]
    lo, hi = F.col("range_from_ms"), F.col("range_to_ms")
    asked = targets.where(lo < hi).select(*keys).distinct().withColumn("day", F.explode(F.sequence(day(lo), day(hi))))
    dated = _with_ms(candles).withColumnRenamed("instId", "target").withColumn("day", day(F.col("ms")))
    inside = asked.join(dated, ["target", "day"]).where((F.col("ms") > lo) & (F.col("ms") <= hi))
    return _answer(targets, inside.groupBy(*keys).agg(_points().alias("points")), keys)


def delay_quantiles(parsed: DataFrame, quantiles=(0.5, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """Per instrument: tick count, approximate arrival-delay quantiles and the exact maximum delay.

    delay = record time (epoch ms) - ts (normalised to ms).  The quantile sketch is mergeable, so
    the aggregation is partial on the map side and never gathers an instrument's delays."""
    ticks = parsed.where(F.col("_m").isNotNull() & F.col("instId").isNotNull() & F.col("ts").isNotNull())
    delay = (F.unix_millis("timestamp") - epoch_to_millis(F.col("ts"))).alias("delay")
    q = F.percentile_approx("delay", list(quantiles), accuracy)
    out = ticks.select("instId", delay).where("delay is not null").groupBy("instId").agg(
        F.count(F.lit(1)).alias("ticks"), q.alias("_q"), F.max("delay").alias("max_ms"))
    names = ["p50_ms", "p99_ms", "p999_ms"]
    return out.select("instId", "ticks", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)],
                      F.col("max_ms").cast("long").alias("max_ms"))
