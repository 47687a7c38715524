"""Rebuilding stored windows from the topic they were made from."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.schemas import Feed
from tickwise.operators.audits import WATERMARK_SECONDS
from tickwise.sources.store import BACKFILL_BATCH_ID, document_ids, within


def covered_span(messages: DataFrame) -> tuple[int, int] | None:
    """The time in microseconds whose windows a topic covers whole and a watermark has closed; None for an empty topic."""
    first, last = messages.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    return None if first is None else (first, last - WATERMARK_SECONDS * 1_000_000)


def rebuilt(windows: DataFrame) -> DataFrame:
    """Windows as rows of a store, marked as backfilled."""
    return windows.withColumns({"batch_id": F.lit(BACKFILL_BATCH_ID).cast("bigint"), "_id": document_ids(int(time.time()))})


def repaired(store: DataFrame, windows: DataFrame, feed: Feed, span: tuple[int, int] | None) -> DataFrame:
    """``store`` with the rows of covered windows replaced by those of ``windows``.

    Of other windows stored more than once only the newest document stays.  Rows that lack
    a bound of their window cannot be matched and all stay as they are.
    """
    bounded = F.col("window_start").isNotNull() & F.col("window_end").isNotNull()
    covered = F.lit(False) if span is None else within(*span)
    rows = F.struct(*store.columns)
    kept = (store.filter(bounded & ~covered).groupBy(feed.key, "window_start").agg(F.max_by(rows, "_id").alias("_row"))
            .select("_row.*"))
    return (store.filter(~bounded).unionByName(kept)
            .unionByName(rebuilt(windows.filter(covered)).select(*store.columns)))
