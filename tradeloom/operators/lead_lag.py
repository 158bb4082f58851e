"""Which instruments move first: correlations between one's minute returns and another's some minutes later."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAGS = (0, 1, 3, 5, 10)
DAY_MINUTES = 1440
_SUMS = ("x", "xx", "y", "yy", "xy")


def lead_lag(candles: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """One row per ordered pair of instruments and lag: ``leader, follower, lag, minutes, correlation``.

    An instrument's price in a minute is its latest close up to then, closes of 0 left out.  Its return is known from the minute
    after its first close to the last minute of any candle.  ``correlation`` is Pearson's over the minutes in which the leader's
    return and the follower's ``lag`` minutes later are known; null for less than two, or if either never varies.

    Only minutes with a new close have a return other than 0.  They are gathered by day, and a day's sums for all pairs are
    products of matrices with a row a minute and a column an instrument; days are then added up.  The instruments themselves
    are sent to every task: their pairs are the result, so their number is small."""
    minute = F.call_function("div", F.unix_seconds("time_interval_start"), F.lit(60))
    closes = candles.where("close != 0").select("instance", minute.alias("minute"), F.col("close").cast("double").alias("close"))
    before = F.lag("close").over(Window.partitionBy("instance").orderBy("minute"))
    returns = closes.select("instance", "minute", F.coalesce(F.col("close") / before - 1, F.lit(0.0)).alias("r"))
    known = closes.groupBy("instance").agg(F.min("minute").alias("first"), F.max("minute").alias("last")).orderBy("instance").toArrow()
    names, first = known["instance"].to_pylist(), known["first"].to_numpy()
    last = int(max(known["last"].to_pylist(), default=0))
    place = {name: i for i, name in enumerate(names)}
    longest = max(lags)

    def add_up(day: pa.Table) -> pa.Table:
        start = day["day"][0].as_py() * DAY_MINUTES
        r = np.zeros((DAY_MINUTES + longest, len(names)))
        r[day["minute"].to_numpy() - start, [place[x] for x in day["instance"].to_pylist()]] = day["r"].to_numpy()
        at = start + np.arange(len(r))[:, None]
        there = ((at > first) & (at <= last)).astype(float)
        out = []
        for lag in lags:
            x, has_x = r[:DAY_MINUTES], there[:DAY_MINUTES]
            y, has_y = r[lag:DAY_MINUTES + lag], there[lag:DAY_MINUTES + lag]
            minutes = last - lag - np.maximum(first[:, None] + 1, first + 1 - lag) + 1
            sums = (x.T @ has_y, (x * x).T @ has_y, has_x.T @ y, has_x.T @ (y * y), x.T @ y)
            leader, follower = np.nonzero(~np.eye(len(names), dtype=bool))
            out.append(pa.table({
                "leader": pa.array(names).take(pa.array(leader)), "follower": pa.array(names).take(pa.array(follower)),
                "lag": pa.array(np.full(len(leader), lag), pa.int32()), "minutes": np.maximum(minutes, 0)[leader, follower].astype(np.int64),
                **{name: s[leader, follower] for name, s in zip(_SUMS, sums, strict=True)}}))
        return pa.concat_tables(out)

    # A follower's return early in a day also answers a leader's late on the day before.
    day = F.call_function("div", F.col("minute"), F.lit(DAY_MINUTES))
    days = F.when(F.col("minute") % DAY_MINUTES < longest, F.array(day, day - 1)).otherwise(F.array(day))
    parts = returns.withColumn("day", F.explode(days)).groupBy("day").applyInArrow(
        add_up, "leader string, follower string, lag int, minutes long, " + ", ".join(f"{s} double" for s in _SUMS))
    total = parts.groupBy("leader", "follower", "lag").agg(F.max("minutes").alias("minutes"), *[F.sum(s).alias(s) for s in _SUMS])

    def spread(of: str) -> F.Column:
        """n² times the variance; null where it is nothing but rounding."""
        value = F.col("minutes") * F.col(of * 2) - F.col(of) * F.col(of)
        return F.when(value > F.col("minutes") * F.col(of * 2) * 1e-12, value)

    together = F.col("minutes") * F.col("xy") - F.col("x") * F.col("y")
    correlation = together / F.sqrt(spread("x")) / F.sqrt(spread("y"))
    return total.select("leader", "follower", "lag", "minutes",
                        F.when(F.col("minutes") > 1, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)) + F.when(correlation.isNotNull(), 0.0)).alias("correlation"))
