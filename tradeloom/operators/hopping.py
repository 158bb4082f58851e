"""Hopping-window OHLCV candles: windows of ``size`` starting at every multiple of ``advance``.

Each tick falls in N = size / advance windows (60 to 8,640 for the presets), so expanding ticks
into windows (what ``window()`` does) costs N rows per tick.  This module uses a pane plan instead,
whose work is linear in the input plus the output:

1. Ticks are aggregated into panes of width ``advance`` (p = floor(t / advance)): max, min, first
   and last price by arrival, volume and tick count.  All of these merge associatively.
2. Panes are grouped into blocks of N panes (b = floor(p / N)).  The window starting at pane
   w = bN + i covers the suffix of block b from offset i and the prefix of block b + 1 up to offset
   i - 1.  Every pane row is therefore sent to its own block's group (as a suffix contributor at
   offset i) and to the previous block's group (as a prefix contributor at offset j + 1).
3. Within a group the panes a window covers change only at the offsets where a pane leaves the suffix or joins
   the prefix.  Two running-aggregate passes over these changes (ascending and descending offsets, both evaluated
   incrementally) give the values between one change and the next, which are then repeated for every window there.

Groups are keyed by (instrument, block), so one hot instrument still spreads over many tasks, and a
group holds at most 2N changes.  Volumes are summed as decimals so results do not depend on the
order in which partial sums meet; only sizes too large for that are summed apart, as doubles.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradeloom.functions import epoch_to_millis
from tradeloom.operators.ticks import parse_ticks

HOPPING_COLUMNS = ["instId", "ws", "high", "low", "open", "close", "volume"]
VOLUME_TYPE = "decimal(38,18)"
#: Sizes from here on are summed as doubles.  A decimal holds the sum of 10^11 smaller ones.
LARGE_SIZE = 1e9


@dataclass(frozen=True)
class HoppingPreset:
    name: str
    size_seconds: int
    advance_seconds: int

    @property
    def windows_per_tick(self) -> int:
        return self.size_seconds // self.advance_seconds


# The seven live candle tables: window size and advance.
PRESETS = {
    "1m": HoppingPreset("1m", 60, 1),
    "5m": HoppingPreset("5m", 300, 1),
    "15m": HoppingPreset("15m", 900, 1),
    "30m": HoppingPreset("30m", 1800, 1),
    "1h": HoppingPreset("1h", 3600, 5),
    "4h": HoppingPreset("4h", 14400, 10),
    "1d": HoppingPreset("1d", 86400, 10),
}


def hopping_ticks(records: DataFrame, time: str = "record") -> DataFrame:
    """Ticks for hopping candles: JSON-object records with instrument text, placed at ``t_ms``
    (epoch milliseconds) by record time (``time="record"``) or by the message's ``ts`` normalised
    to milliseconds (``time="event"``; ticks without one are skipped).  Price and size
    that are absent or not numbers are null and skipped by their aggregates."""
    parsed = parse_ticks(records).where(F.col("_m").isNotNull() & F.col("instId").isNotNull())
    if time == "record":
        t_ms = F.unix_millis("timestamp")
    elif time == "event":
        t_ms = epoch_to_millis(F.col("ts"))
    else:
        raise ValueError("time must be 'record' or 'event'")
    return parsed.select("instId", t_ms.alias("t_ms"), "px", "sz", "timestamp", "topic", "partition", "offset").where("t_ms is not null")


def _pane(seconds: Column | int) -> Column:
    """The number of a tick's pane, in whole numbers: times in nanoseconds are too large for a double."""
    t, width = F.col("t_ms"), (seconds if isinstance(seconds, Column) else F.lit(seconds)) * 1000
    return F.call_function("div", t - F.pmod(t, width), width)


def _volumes() -> list[Column]:
    """Sums of ordinary and of very large sizes."""
    large = F.abs("sz") >= LARGE_SIZE
    return [F.sum(F.when(~large, F.col("sz")).cast(VOLUME_TYPE)).alias("vol"), F.sum(F.when(large, F.col("sz"))).alias("big")]


def _arrival_px() -> Column:
    """(arrival order, price) for ticks that carry a price; null otherwise, so min/max skip it."""
    return F.when(F.col("px").isNotNull(), F.struct("timestamp", "partition", "offset", "px"))


def panes(ticks: DataFrame, advance_seconds: int) -> DataFrame:
    """Per (instId, pane): high, low, first/last (arrival, px), volume and tick count."""
    return ticks.groupBy("instId", _pane(advance_seconds).alias("p")).agg(
        F.max("px").alias("hi"), F.min("px").alias("lo"),
        F.min(_arrival_px()).alias("first"), F.max(_arrival_px()).alias("last"),
        *_volumes(), F.count(F.lit(1)).alias("n"))


def _finish(df: DataFrame) -> DataFrame:
    return df.select(
        "instId", "ws", "high", "low",
        F.col("first.px").alias("open"), F.col("last.px").alias("close"),
        _sum(F.col("vol").cast("double"), F.col("big")).alias("volume"))


def _sum(a: Column, b: Column) -> Column:
    """The sum of two values that may be missing; null if both are."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def hopping_candles(ticks: DataFrame, size_seconds: int, advance_seconds: int) -> DataFrame:
    """Hopping candles of ``size_seconds`` every ``advance_seconds`` (size a multiple of advance):
    one row per instId and window start holding a tick; ``ws`` in epoch milliseconds."""
    if size_seconds % advance_seconds:
        raise ValueError("window size must be a multiple of the advance")
    return hopping_from_panes(panes(ticks, advance_seconds), size_seconds, advance_seconds)


def merge_panes(parts: DataFrame) -> DataFrame:
    """One row per (instId, pane) from partial panes of the same width."""
    return parts.groupBy("instId", "p").agg(
        F.max("hi").alias("hi"), F.min("lo").alias("lo"), F.min("first").alias("first"),
        F.max("last").alias("last"), F.sum("vol").cast(VOLUME_TYPE).alias("vol"), F.sum("big").alias("big"), F.sum("n").alias("n"))


def coarsen_panes(fine: DataFrame, fine_seconds: int, advance_seconds: int) -> DataFrame:
    """Merge panes of ``fine_seconds`` into panes of ``advance_seconds`` (a multiple of it)."""
    factor = advance_seconds // fine_seconds
    if factor == 1:
        return fine
    return merge_panes(fine.withColumn("p", F.floor(F.col("p") / F.lit(factor)).cast("long")))


def hopping_from_panes(pane_rows: DataFrame, size_seconds: int, advance_seconds: int,
                       groups: DataFrame | None = None) -> DataFrame:
    """The pane plan over pane aggregates (instId, p, hi, lo, first, last, vol, big, n).

    Windows are produced where a pane has a tick count ``n``; panes whose count is null add their values to these
    windows but ask for none themselves.  With ``groups`` (instId, g), only windows starting in those blocks are
    produced; the panes of blocks g and g + 1 must then be present."""
    n = size_seconds // advance_seconds
    values = F.struct("hi", "lo", "first", "last", "vol", "big", "n")
    block, offset = F.floor(F.col("p") / F.lit(n)).cast("long"), F.pmod(F.col("p"), F.lit(n))
    # A pane leaves the windows of its own block, and joins those of the block before, after its offset.
    changes = pane_rows.select("instId", (offset + 1).alias("i"), values.alias("pane"), F.explode(F.array(
        F.struct(block.alias("g"), F.lit(False).alias("joins")),
        F.struct((block - 1).alias("g"), F.lit(True).alias("joins")))).alias("c")).select("instId", "c.*", "i", "pane")
    if groups is not None:
        changes = changes.join(groups.select("instId", "g").distinct(), ["instId", "g"], "left_semi")
    group = Window.partitionBy("instId", "g")
    ascending = group.orderBy(F.col("i").asc(), F.col("joins").asc())
    descending = group.orderBy(F.col("i").desc(), F.col("joins").desc())
    leaving, joining = F.when(~F.col("joins"), F.col("pane")), F.when(F.col("joins"), F.col("pane"))
    scanned = changes.select(
        "instId", "g", "i", leaving.alias("leaving"),
        F.lag("i").over(ascending).alias("before"), F.lead("i", 1, n).over(ascending).alias("next"),
        _merged(joining, ascending.rowsBetween(Window.unboundedPreceding, 0)).alias("joined"),
        _merged(leaving, descending.rowsBetween(Window.unboundedPreceding, -1)).alias("staying"))
    # Windows from this change to the next; the group's first change also stands for the windows before it.
    spans = F.array(
        F.struct(F.col("i").alias("start"), F.col("next").alias("end"), F.col("joined").alias("part")),
        F.struct(F.when(F.col("before").isNull(), F.lit(0)).cast("long").alias("start"), F.col("i").alias("end"),
                 F.col("leaving").alias("part")))
    held = scanned.select("instId", "g", "staying", F.explode(spans).alias("s")).where(
        (F.col("s.start") < F.col("s.end")) & (F.col("staying.n").isNotNull() | F.col("s.part.n").isNotNull()))
    a, b = F.col("staying"), F.col("s.part")
    candles = held.select(
        "instId", "g", F.greatest(a["hi"], b["hi"]).alias("high"), F.least(a["lo"], b["lo"]).alias("low"),
        F.least(a["first"], b["first"]).alias("first"), F.greatest(a["last"], b["last"]).alias("last"),
        _sum(a["vol"], b["vol"]).cast(VOLUME_TYPE).alias("vol"), _sum(a["big"], b["big"]).alias("big"), F.explode(F.sequence("s.start", F.col("s.end") - 1)).alias("i"))
    return _finish(candles.withColumn("ws", (F.col("g") * n + F.col("i")) * F.lit(advance_seconds * 1000)))


def _merged(pane: Column, window: WindowSpec) -> Column:
    """The panes of a window merged into one; a struct of nulls when there is none."""
    return F.struct(F.max(pane["hi"]).over(window).alias("hi"), F.min(pane["lo"]).over(window).alias("lo"),
                    F.min(pane["first"]).over(window).alias("first"), F.max(pane["last"]).over(window).alias("last"),
                    F.sum(pane["vol"]).over(window).cast(VOLUME_TYPE).alias("vol"), F.sum(pane["big"]).over(window).alias("big"), F.sum(pane["n"]).over(window).alias("n"))


def revision_counts(ticks: DataFrame, every_seconds: int, presets: Iterable[HoppingPreset] = PRESETS.values()) -> DataFrame:
    """How many candles a stream triggered every ``every_seconds`` emits and revises, per preset and micro-batch.

    A micro-batch is the ticks recorded in one such interval.  ``emitted`` counts the windows that hold one of its
    ticks, ``revised`` those that also hold an earlier batch's.  Windows are counted, not built: a pane reaches N
    windows, less those that the pane before it reaches too, so the distance between panes is enough."""
    sizes = F.array(*[F.struct(F.lit(p.name).alias("preset"), F.lit(p.windows_per_tick).cast("long").alias("reach"),
                               F.lit(p.advance_seconds).cast("long").alias("advance")) for p in presets])
    key = ["preset", "instId", "batch"]
    seen = (ticks.select("instId", "t_ms", _pane(every_seconds).alias("batch"), F.explode(sizes).alias("s"))
            .select("s.preset", "instId", "batch", "s.reach", _pane(F.col("s.advance")).alias("p")).distinct())
    gap = F.col("p") - F.lag("p").over(Window.partitionBy(*key).orderBy("p"))
    batches = (seen.withColumn("new", F.least("reach", gap)).groupBy(*key, "reach")
               .agg(F.sum("new").alias("emitted"), F.min("p").alias("first_p"), F.max("p").alias("last_p")))
    since = F.col("first_p") - F.lag("last_p").over(Window.partitionBy("preset", "instId").orderBy("batch"))
    revised = F.greatest(F.lit(0), F.coalesce(F.col("reach") - since, F.lit(0)))
    return (batches.withColumn("revised", revised).groupBy("preset", "batch")
            .agg(F.sum("emitted").alias("emitted"), F.sum("revised").alias("revised"))
            .select("preset", F.timestamp_seconds(F.col("batch") * every_seconds).alias("batch_start"), "emitted", "revised"))


def hopping_candles_by_expansion(ticks: DataFrame, size_seconds: int, advance_seconds: int) -> DataFrame:
    """The same candles by expanding every tick into its N windows (cost N rows per tick).

    Kept as the plain statement of the result: it checks the pane plan and suits small N."""
    n = size_seconds // advance_seconds
    p = _pane(advance_seconds)
    expanded = ticks.select("*", F.explode(F.sequence(p - F.lit(n - 1), p)).alias("w"))
    out = expanded.groupBy("instId", (F.col("w") * F.lit(advance_seconds * 1000)).alias("ws")).agg(
        F.max("px").alias("high"), F.min("px").alias("low"),
        F.min(_arrival_px()).alias("first"), F.max(_arrival_px()).alias("last"),
        *_volumes())
    return _finish(out)
