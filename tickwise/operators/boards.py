"""Boards: one row per instrument from the stored window rows.

The store is append-only and its document id orders rows by insertion
time.  The dashboard reads the newest N rows of the whole store (not per
key), keeps one row per key, and sorts by rank.  Within those N rows the
row it keeps per key is the *oldest* one; ``pick="newest"`` keeps the
newest instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.schemas import Feed


def newest_rows(store: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows with the greatest document id.

    The ids alone are read first.  The ``n``-th greatest then bounds the scan of the
    other columns, so that Parquet statistics skip row groups written earlier.
    """
    oldest = nth_newest_id(store, n)
    rows = store if oldest is None else store.filter(F.col("_id") >= oldest)
    return rows.orderBy(F.desc("_id")).limit(n)


def nth_newest_id(store: DataFrame, n: int) -> str | None:
    """The ``n``-th greatest document id; None when the store has fewer."""
    ids = store.select("_id").orderBy(F.desc("_id")).limit(n).agg(F.count("_id"), F.min("_id")).first()
    return ids[1] if ids[0] == n else None


def visible_at(store: DataFrame, refreshed_at: dt.datetime) -> DataFrame:
    """Store rows inserted at or before ``refreshed_at``, in whole seconds.

    A document id starts with its second in hex, so this is a plain comparison of
    ids, which reaches the Parquet scan.
    """
    return store.filter(F.col("_id") < f"{int(refreshed_at.timestamp()) + 1:08x}")


def by_rank(board: DataFrame, feed: Feed) -> DataFrame:
    """Rank ascending with null first; ties broken by key, null first."""
    return board.orderBy(F.asc_nulls_first("rank"), F.asc_nulls_first(feed.key))


def one_row_per_key(rows: DataFrame, feed: Feed, fields: list[str], pick: str = "oldest",
                    group_cols: list[str] | None = None) -> DataFrame:
    """Per key (null is a key), ``fields`` from its oldest or newest row by ``_id``."""
    if pick not in ("oldest", "newest"):
        raise ValueError("pick must be 'oldest' or 'newest'")
    chooser = F.min_by if pick == "oldest" else F.max_by
    groups = [*(group_cols or []), feed.key]
    chosen = rows.groupBy(*groups).agg(chooser(F.struct(*fields), F.col("_id")).alias("_row"))
    return chosen.select(*groups, *[F.col(f"_row.{f}").alias(f) for f in fields])


def board(store: DataFrame, feed: Feed, n: int | None, pick: str = "oldest") -> DataFrame:
    """The dashboard board over the newest ``n`` rows (all rows when ``n`` is None)."""
    rows = store if n is None else newest_rows(store, n)
    fields = [f for f in feed.board if f != feed.key]
    out = one_row_per_key(rows, feed, fields, pick).select(*feed.board)
    return by_rank(out, feed)


def current_state(store: DataFrame, feed: Feed) -> DataFrame:
    """Latest stored state of every key in the whole store, with its window_end.

    ``max_by`` is combined map-side, so a key holding a large share of the
    rows is reduced inside each task before the shuffle.
    """
    fields = [f for f in feed.board if f != feed.key] + ["window_end"]
    out = one_row_per_key(store, feed, fields, pick="newest").select(feed.key, *fields)
    return by_rank(out, feed)


def rank_census(store: DataFrame, n: int) -> DataFrame:
    """Rows per rank value among the newest ``n`` store rows, null rank first."""
    return (newest_rows(store, n).groupBy("rank").agg(F.count("*").alias("rows"))
            .orderBy(F.asc_nulls_first("rank")))


def compact(rows: DataFrame, feed: Feed) -> DataFrame:
    """One row per (key, window_start), the greatest ``_id`` winning.

    Rows whose window bounds are missing cannot be matched and all survive.
    Applying it again to its own output changes nothing.
    """
    matched = F.col("window_start").isNotNull() & F.col("window_end").isNotNull()
    cols = rows.columns
    keyed = rows.withColumn("_unmatched", F.when(~matched, F.col("_id")))
    won = keyed.groupBy(feed.key, "window_start", "_unmatched").agg(
        F.max_by(F.struct(*cols), F.col("_id")).alias("_row"))
    return won.select(*[F.col(f"_row.{c}").alias(c) for c in cols])
