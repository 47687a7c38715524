"""Sliding-window smoothing of ticks, shared by batch backfills and streams.

Each tick falls in the two epoch-aligned windows ``[s, s + size)`` with
``s`` a multiple of ``slide``.  Per window and key the aggregate keeps the
window's first rank/symbol/name (from its earliest tick, nulls kept) and the
mean of each measure over its non-null values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.schemas import Feed

WINDOW_SIZE = "10 seconds"
WINDOW_SLIDE = "5 seconds"
WATERMARK_DELAY = "60 seconds"
TICK_ORDER = ("timestamp", "partition", "offset")


def window_aggregate(
    ticks: DataFrame,
    feed: Feed,
    time_col: str = "timestamp",
    order_cols: Sequence[str] = TICK_ORDER,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """Window rows: window_start, window_end, key and the aggregated fields.

    ``order_cols`` decides which tick is a window's first; it must make the
    order total so the result does not depend on arrival order.  Works on
    batch and streaming inputs (add a watermark to a stream beforehand).
    """
    first = F.min_by(F.struct(*feed.firsts), F.struct(*order_cols)).alias("_first")
    means = [F.avg(c).alias(c) for c in feed.means]
    agg = ticks.groupBy(F.window(time_col, size, slide).alias("window"), feed.key).agg(first, *means)
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        feed.key,
        *[F.col(f"_first.{c}") if c in feed.firsts else F.col(c) for c in feed.window_fields],
    )


def without_window(windows: DataFrame) -> DataFrame:
    """Window rows without their bounds, as stores without window columns hold them."""
    return windows.drop("window_start", "window_end")


def closed_windows(windows: DataFrame, messages: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Windows a watermark of ``delay_seconds`` has closed by the end of the topic.

    The watermark is the newest record time of any message minus the delay,
    read as a scalar subquery rather than a join.
    """
    newest = messages.select(F.max("timestamp")).scalar()
    return windows.filter(F.col("window_end") <= newest - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS"))


def window_tick_counts(ticks: DataFrame, feed: Feed, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Ticks per window and key, and how many of them carry a usable price."""
    priced = F.col("priceUsd").isNotNull() & ~F.isnan("priceUsd")
    agg = ticks.groupBy(F.window("timestamp", size, slide).alias("window"), feed.key).agg(
        F.count("*").alias("ticks"), F.count_if(priced).alias("priced_ticks"))
    return agg.select(F.col("window.start").alias("window_start"), feed.key, "ticks", "priced_ticks")
