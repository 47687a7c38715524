"""Replaying the dashboard: boards as the store stood at each refresh.

A store row is visible at a refresh once its insertion second (encoded in
its document id) is at most the refresh time.  The board at a refresh is
built from the newest ``n`` visible rows.  Replaying thousands of refreshes
must not pair every store row with every refresh, so the replay works in
three bounded steps:

1. Within one insertion second, only the ``n`` newest rows can ever be among
   the newest ``n`` visible rows, because a refresh sees whole seconds.  A
   per-second top-n (a window group limit, applied before the shuffle)
   shrinks the store to at most ``n`` rows per second.
2. Those candidates get consecutive positions in document-id order from a
   running count over seconds, and each refresh gets its cut: the position
   of the last candidate it can see.  One running sum over seconds and
   refreshes together gives both; it runs per day with a small carry from
   the days before, so no step orders the whole time span in one task.
3. A refresh needs positions ``(cut - n, cut]``: at most two buckets of
   width ``n``.  An equi-join on the bucket number (the refresh side is
   small) fetches exactly those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.schemas import ASSETS, Feed
from tickwise.functions.times import id_insert_second
from tickwise.operators.boards import nth_newest_id, visible_at
from tickwise.operators.prefix import running_sums
from tickwise.operators.pricing import screen_and_rescale
from tickwise.session import materialize

ASSET_BOARD_ROWS = 300
HISTORY_LENGTH = 10
SECONDS_PER_DAY = 86_400


def running_counts(per_second: DataFrame, refreshes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Running candidate counts over seconds, and each refresh's cut.

    Seconds (with their candidate count) and refreshes (counting 0) form one
    event table ordered by (second, seconds before refreshes).  A single
    running sum, computed per day with a carry from earlier days, gives each
    second its inclusive count ``_upto`` and each refresh its ``_cut``: the
    candidates inserted at or before its second.  Refreshes tied in one
    second add nothing, so their order among themselves does not matter.
    The event table is written once to the workspace and read back.
    """
    seconds = per_second.select(
        (F.col("_sec") * 2).alias("_ord"), F.col("_cnt").alias("_v"), "_sec",
        F.lit(None).cast("bigint").alias("refresh_id"), F.lit(None).cast("timestamp").alias("refreshed_at"))
    refs = refreshes.select(
        (F.unix_seconds("refreshed_at") * 2 + 1).alias("_ord"), F.lit(0).cast("bigint").alias("_v"),
        F.lit(None).cast("bigint").alias("_sec"), "refresh_id", "refreshed_at")
    events = running_sums(seconds.unionByName(refs), "_ord", ["_v"], ["_upto"], bucket_width=2 * SECONDS_PER_DAY)
    # One row per second or refresh: small, read twice below, so write it once.
    events = materialize(events, "replay-events")
    prefix = events.filter(F.col("_sec").isNotNull()).select("_sec", "_upto")
    cuts = events.filter(F.col("_sec").isNull()).select("refresh_id", "refreshed_at", F.col("_upto").alias("_cut"))
    return prefix, cuts


def latest_refreshes(refreshes: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` refreshes latest by (refreshed_at, refresh_id)."""
    return refreshes.orderBy(F.desc("refreshed_at"), F.desc("refresh_id")).limit(keep)


def latest_snapshots(snapshots: DataFrame, keep: int) -> DataFrame:
    """The same for recorded refreshes, which hold their time as ``snapshot_ts``."""
    return snapshots.orderBy(F.desc("snapshot_ts"), F.desc("refresh_id")).limit(keep)


def rows_for(store: DataFrame, refreshes: DataFrame, n: int = ASSET_BOARD_ROWS) -> DataFrame:
    """The store rows that boards at ``refreshes`` can hold, as a range of document ids.

    It reaches from the ``n``-th newest row at the first refresh to the newest at the last.
    """
    first, last = refreshes.agg(F.min("refreshed_at"), F.max("refreshed_at")).first()
    if first is None:
        return store.limit(0)
    oldest = nth_newest_id(visible_at(store, first), n)
    rows = visible_at(store, last)
    return rows if oldest is None else rows.filter(F.col("_id") >= oldest)


def board_replay(store: DataFrame, refreshes: DataFrame, feed: Feed, n: int,
                 pick: str = "oldest") -> DataFrame:
    """Per refresh, the board over its newest ``n`` visible store rows.

    Columns: refresh_id, refreshed_at, the feed's board columns.
    """
    if pick not in ("oldest", "newest"):
        raise ValueError("pick must be 'oldest' or 'newest'")
    fields = [f for f in feed.board if f != feed.key]
    rows = store.select("_id", *feed.board).withColumn("_sec", id_insert_second(F.col("_id")))

    newest_first = Window.partitionBy("_sec").orderBy(F.desc("_id"))
    cand = rows.withColumn("_rn", F.row_number().over(newest_first)).filter(F.col("_rn") <= n)

    # Candidates per second are min(rows, n); counting raw ids combines map-side.
    per_second = rows.groupBy("_sec").agg(F.least(F.count("*"), F.lit(n)).alias("_cnt"))
    prefix, cuts = running_counts(per_second, refreshes)

    lo = F.greatest(F.col("_cut") - n + 1, F.lit(1))
    hi = F.col("_cut")

    def bucket_of(pos):
        return F.floor((pos - 1) / n).cast("bigint")

    wanted = cuts.filter(hi > 0).select(
        "refresh_id", "refreshed_at", lo.alias("_lo"), hi.alias("_hi"),
        F.explode(F.sequence(bucket_of(lo), bucket_of(hi))).alias("_bucket"))

    positioned = (cand.join(prefix, "_sec")
                  .withColumn("_pos", F.col("_upto") - F.col("_rn") + 1)
                  .withColumn("_bucket", bucket_of(F.col("_pos"))))
    # Positions are unique and follow document-id order, so the oldest (or
    # newest) row of a key is its smallest (or largest) position: a hash
    # aggregate over slim rows, after which the fields are fetched by position.
    slim = positioned.select("_pos", "_bucket", feed.key)
    visible = slim.join(wanted, "_bucket").filter(F.col("_pos").between(F.col("_lo"), F.col("_hi")))
    pick_pos = F.min("_pos") if pick == "oldest" else F.max("_pos")
    chosen = visible.groupBy("refresh_id", "refreshed_at", feed.key).agg(pick_pos.alias("_pos"))
    fields_by_pos = positioned.select("_pos", *fields)
    return chosen.join(fields_by_pos, "_pos").select("refresh_id", "refreshed_at", *feed.board)


def asset_board_replay(store: DataFrame, refreshes: DataFrame, n: int = ASSET_BOARD_ROWS,
                       pick: str = "oldest", keep_boundary: bool = False) -> DataFrame:
    """Per refresh, the screened and rescaled asset board, stamped with its time.

    Columns: refresh_id, snapshot_ts, the asset board columns, divisor.
    """
    boards = board_replay(store, refreshes, ASSETS, n, pick)
    scaled = screen_and_rescale(boards, keep_boundary)
    return scaled.select("refresh_id", F.col("refreshed_at").alias("snapshot_ts"), *ASSETS.board, "divisor")


def history_order(descending: bool = False) -> list:
    """Row order of the history: time, unscaled rows first, rank, id."""
    if not descending:
        return [F.asc("snapshot_ts"), F.asc(F.col("divisor") != 1), F.asc_nulls_first("rank"),
                F.asc_nulls_first("id"), F.asc("refresh_id")]
    return [F.desc("snapshot_ts"), F.desc(F.col("divisor") != 1), F.desc_nulls_last("rank"),
            F.desc_nulls_last("id"), F.desc("refresh_id")]


def label_count(history: DataFrame) -> DataFrame:
    """Distinct symbols of the history, null counting as one value; 0 when empty."""
    has_null = F.max(F.when(F.col("symbol").isNull(), 1).otherwise(0))
    return history.agg(
        (F.count_distinct("symbol") + F.coalesce(has_null, F.lit(0))).cast("bigint").alias("labels"))


def latest_slice(history: DataFrame, mode: str = "positional") -> DataFrame:
    """The rows the dashboard's latest-value panels show, with ``pos`` from 1.

    ``positional``: the last U history rows in reverse, U being the number of
    distinct labels; empty when U equals the row count, as the dashboard
    did.  ``snapshot``: exactly the newest snapshot's rows.  U and the row
    count are read as two scalars; the slice itself is a distributed top-U,
    and only those U rows are numbered in one window.
    """
    newest_first = history_order(descending=True)
    if mode == "snapshot":
        picked = latest_snapshot(history)
    elif mode == "positional":
        counts = history.agg(F.count("*").alias("rows"), label_count(history).scalar().alias("labels")).first()
        if counts["labels"] >= counts["rows"]:
            return history.limit(0).select(F.lit(0).alias("pos"), *history.columns)
        picked = history.orderBy(*newest_first).limit(int(counts["labels"]))
    else:
        raise ValueError("mode must be 'positional' or 'snapshot'")
    return picked.select(F.row_number().over(Window.orderBy(*newest_first)).alias("pos"), *history.columns)


def latest_snapshot(history: DataFrame) -> DataFrame:
    """The rows of the newest refresh, by (snapshot_ts, refresh_id), that has rows."""
    newest = history.select(F.max(F.struct("snapshot_ts", "refresh_id"))).scalar()
    return history.filter(F.struct("snapshot_ts", "refresh_id") == newest)


def tier_changes(replay: DataFrame) -> DataFrame:
    """Ids whose price tier differs from their previous replayed snapshot."""
    w = Window.partitionBy("id").orderBy("snapshot_ts", "refresh_id")
    prev = replay.filter(F.col("id").isNotNull()).select(
        "id", "refresh_id", "snapshot_ts", F.lag("divisor").over(w).alias("from_divisor"),
        F.col("divisor").alias("to_divisor"))
    return prev.filter(F.col("from_divisor").isNotNull() & (F.col("from_divisor") != F.col("to_divisor")))
