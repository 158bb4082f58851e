"""Order books rebuilt from archived frames.

A frame is ``{"arg": {"instId"}, "action": "snapshot" | "update", "data": [{"seqId", "prevSeqId", "asks", "bids"}]}``,
each side a list of ``[price, size, unused, orders]`` as text.  A snapshot replaces the whole book, an update
replaces single price levels, and size 0 removes a level.

Only the last entry of a price level matters, so a book is one aggregate per level: updates need not be
replayed one after the other, and a busy instrument spreads over its levels.  Landed copies of a record change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions import integer_text_to_long, is_decimal_text
from tradeloom.operators.ingest import with_parsed_object

BOOK_COLUMNS = ["instId", "side", "price", "size", "orders", "level", "complete"]
HISTORY_COLUMNS = ["instId", "minute", "best_bid", "bid_size", "best_ask", "ask_size", "spread_pct", "bid_total", "ask_total"]
BOOK_DATA = ("array<struct<seqId: bigint, prevSeqId: bigint, ts: string, "
             "asks: array<array<string>>, bids: array<array<string>>>>")


def book_changes(records: DataFrame) -> DataFrame:
    """One row per data element of every frame: ``instId``, ``action``, the element's fields and ``at``, its place in
    the order of changes (``seqId``, then arrival)."""
    def part(path: str, kind: str) -> Column:
        return F.try_variant_get("_v", path, kind)

    frames = with_parsed_object(records).select(
        "timestamp", "partition", "offset", part("$.arg.instId", "string").alias("instId"),
        part("$.action", "string").alias("action"), F.posexplode(part("$.data", BOOK_DATA)).alias("element", "d"))
    return frames.where(F.col("instId").isNotNull() & F.col("action").isin("snapshot", "update")).select(
        "instId", "action", "d.*", F.struct("d.seqId", "timestamp", "partition", "offset", "element").alias("at"))


def since_last_snapshot(changes: DataFrame) -> DataFrame:
    """Each instrument's last snapshot and the updates after it; instruments without a snapshot are left out.

    The starts, a row an instrument, go to every task, so that a busy instrument's changes need not meet in one."""
    starts = changes.where("action = 'snapshot'").groupBy("instId").agg(F.max("at").alias("start"))
    return changes.join(F.broadcast(starts), "instId").where(F.col("at") >= F.col("start"))


def level_entries(changes: DataFrame, *keep: str) -> DataFrame:
    """One row per entry of every change: ``instId, side, at, entry, price, size, orders``; entries without numbers are skipped."""
    def numeric(i: int) -> Column:
        return F.when(is_decimal_text(F.get("e", F.lit(i))), F.get("e", F.lit(i)).try_cast("double"))

    sides = F.array(F.struct(F.lit("ask").alias("side"), F.col("asks").alias("entries")),
                    F.struct(F.lit("bid").alias("side"), F.col("bids").alias("entries")))
    return (changes.select("instId", "at", *keep, F.explode(sides).alias("s"))
            .select("instId", "at", *keep, "s.side", F.posexplode("s.entries").alias("entry", "e"))
            .select("instId", "side", "at", "entry", *keep, numeric(0).alias("price"), numeric(1).alias("size"),
                    F.get("e", F.lit(3)).try_cast("bigint").alias("orders")).where("price is not null and size is not null"))


def price_levels(changes: DataFrame) -> DataFrame:
    """The remaining levels: per instrument, side and price the last entry, unless its size is 0."""
    last = F.max_by(F.struct("size", "orders"), F.struct("at", "entry")).alias("last")
    return (level_entries(changes).groupBy("instId", "side", "price").agg(last)
            .select("instId", "side", "price", "last.*").where("size != 0"))


def completeness(changes: DataFrame) -> DataFrame:
    """Per instrument, whether the change before every update is there too (``complete``)."""
    named = F.array(F.struct(F.col("seqId").alias("id"), F.lit(True).alias("present")),
                    F.struct(F.col("prevSeqId").alias("id"), F.lit(False).alias("present")))
    ids = changes.select("instId", F.explode(F.when(F.col("action") == "update", named)
                                             .otherwise(F.slice(named, 1, 1))).alias("n")).select("instId", "n.*")
    found = ids.groupBy("instId", "id").agg(F.bool_or("present").alias("present"),
                                            F.bool_or(~F.col("present")).alias("needed"))
    return found.groupBy("instId").agg(
        F.bool_and(~F.col("needed") | (F.col("present") & F.col("id").isNotNull())).alias("complete"))


def order_books(records: DataFrame) -> DataFrame:
    """Every instrument's book after its last frame, ``level`` 1 being the best price of a side."""
    return books_of(book_changes(records))


def books_of(all_changes: DataFrame) -> DataFrame:
    """``order_books`` of parsed changes, which are read several times and best stored before."""
    changes = since_last_snapshot(all_changes)
    best_first = F.when(F.col("side") == "ask", F.col("price")).otherwise(-F.col("price"))
    ranked = price_levels(changes).withColumn(
        "level", F.row_number().over(Window.partitionBy("instId", "side").orderBy(best_first)))
    return ranked.join(completeness(changes), "instId").select(*BOOK_COLUMNS)


def book_history(changes: DataFrame) -> DataFrame:
    """Best prices, spread and resting volume of every instrument, minute by minute.

    A minute's book is that after the last change whose ``ts`` lies in it; changes without a readable ``ts`` count, but mark no
    minute.  Every snapshot replaces the whole book, and changes before the first one are left out.

    Marked changes are numbered per instrument.  A price level's entry then stands from the next mark until the level changes
    again or the next snapshot comes, so levels are followed apart from each other and no book is replayed."""
    ts = integer_text_to_long("ts")
    moments = changes.select("instId", "at", "action", F.when((ts >= 0) & (ts < 253_402_300_800_000), F.floor(ts / 60_000)).alias("minute")).distinct()
    in_order = Window.partitionBy("instId").orderBy("at")
    moments = moments.withColumn("book", F.max(F.when(F.col("action") == "snapshot", F.col("at"))).over(in_order)).where("book is not null")
    last_at = F.max("at").over(Window.partitionBy("instId", "minute"))
    moments = moments.withColumn("marks", F.col("minute").isNotNull() & (F.col("at") == last_at))
    earlier = F.sum(F.col("marks").cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    moments = moments.select("instId", "at", "book", "marks", "minute", (F.coalesce(earlier, F.lit(0)) + 1).alias("mark"))

    marks = moments.where("marks").select("instId", "mark", "minute", "book")
    ends = marks.groupBy("instId", "book").agg(F.max("mark").alias("end"))
    placed = changes.join(moments.select("instId", "at", "book", "mark").join(ends, ["instId", "book"]), ["instId", "at"])
    level = ["instId", "book", "end", "side", "price"]
    steps = level_entries(placed, "book", "end", "mark").groupBy(*level, "mark").agg(F.max_by("size", F.struct("at", "entry")).alias("size"))
    until = F.lead("mark").over(Window.partitionBy(*level).orderBy("mark")) - 1
    standing = steps.withColumn("until", F.coalesce(until, "end")).where("size != 0 and mark <= until").select(
        "instId", "side", "price", "size", F.explode(F.sequence("mark", "until")).alias("mark"))

    of = lambda side, c: F.when(F.col("side") == side, F.col(c))
    books = standing.groupBy("instId", "mark").agg(
        F.max(of("bid", "price")).alias("best_bid"), F.max_by("size", of("bid", "price")).alias("bid_size"),
        F.min(of("ask", "price")).alias("best_ask"), F.min_by("size", of("ask", "price")).alias("ask_size"),
        F.sum(of("bid", "size")).alias("bid_total"), F.sum(of("ask", "size")).alias("ask_total"))
    both = F.col("best_ask") + F.col("best_bid")
    return (marks.join(books, ["instId", "mark"], "left").withColumn("minute", F.timestamp_seconds(F.col("minute") * 60))
            .withColumn("spread_pct", F.when(both != 0, (F.col("best_ask") - F.col("best_bid")) / both * 200))
            .na.fill(0.0, ["bid_total", "ask_total"]).select(*HISTORY_COLUMNS))
