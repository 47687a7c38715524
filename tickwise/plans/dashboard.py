"""The dashboard's data: replayed boards, the shared asset history, panels.

The dashboard refreshes every 10 seconds: it reads both boards once, adds
the rescaled asset board, stamped with the refresh time, to a history that
keeps the last 10 refreshes, and derives eight chart datasets.  Here the
history is a table with a manifest, so it survives restarts and is
shared by every reader, and past refreshes can be replayed from the store
and the refresh log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.schemas import ASSETS, EXCHANGES, REFRESH_LOG_SCHEMA
from tickwise.operators import boards, history, panels, pricing
from tickwise.plans.stores import EXCHANGE_BOARD_ROWS
from tickwise.session import run_folder
from tickwise.sources import tables
from tickwise.sources.manifest import all_folders, publish, read_kind
from tickwise.streaming.window_stream import file_pattern

HISTORY_COLUMNS = ["refresh_id", "snapshot_ts", *ASSETS.board, "divisor"]
HISTORY_SCHEMA = ("id string, rank smallint, symbol string, name string, supply double, "
                  "marketCapUsd double, volumeUsd24Hr double, priceUsd double, changePercent24Hr double, "
                  "vwap24Hr double, divisor int, snapshot_ts timestamp, refresh_id bigint")
REFRESH_SCHEMA = "snapshot_ts timestamp, refresh_id bigint"


def append_snapshots(stamped: DataFrame, refreshes: DataFrame, history_dir: str, keep: int = history.HISTORY_LENGTH) -> None:
    """Add stamped boards, and their refreshes, to the history table, which then holds the ``keep`` latest refreshes.

    A refresh already in the table is skipped, so adding it again, or again after a
    failure, changes nothing.  Refreshes are recorded separately so that an empty board still
    takes a place in the history.  Boards and refreshes are replaced together in one
    step, and older data is deleted once no reader can still use it.
    """
    spark = stamped.sparkSession
    known = read_kind(spark, history_dir, "refreshes", REFRESH_SCHEMA)
    listed = history.latest_snapshots(known.unionByName(
        refreshes.select("snapshot_ts", "refresh_id").join(known.select("refresh_id"), "refresh_id", "left_anti")), keep)
    boards_before = read_kind(spark, history_dir, "boards", HISTORY_SCHEMA)
    rows = boards_before.unionByName(stamped.join(known.select("refresh_id"), "refresh_id", "left_anti"))
    publish(spark, history_dir, refreshes=listed.coalesce(1),
            boards=rows.join(F.broadcast(listed.select("refresh_id")), "refresh_id", "left_semi").coalesce(1))


def read_history(spark: SparkSession, history_dir: str, keep: int = history.HISTORY_LENGTH) -> DataFrame:
    """The history: boards of the ``keep`` latest refreshes, oldest first."""
    kept = history.latest_snapshots(read_kind(spark, history_dir, "refreshes", REFRESH_SCHEMA), keep).select("refresh_id")
    rows = read_kind(spark, history_dir, "boards", HISTORY_SCHEMA)
    return rows.join(kept, "refresh_id", "left_semi").select(*HISTORY_COLUMNS)


def asset_board_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rescaled asset board as the store stood at every logged refresh."""
    return history.asset_board_replay(tables.asset_store(spark, data_dir), tables.refresh_log(spark, data_dir))


def exchange_board_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exchange board (newest 200 rows) as the store stood at every logged refresh."""
    boards_at = history.board_replay(tables.exchange_store(spark, data_dir), tables.refresh_log(spark, data_dir),
                                     EXCHANGES, EXCHANGE_BOARD_ROWS)
    return boards_at.select("refresh_id", F.col("refreshed_at").alias("snapshot_ts"), *EXCHANGES.board)


def build_history(spark: SparkSession, store: DataFrame, refresh_log: DataFrame, history_dir: str,
                  keep: int = history.HISTORY_LENGTH) -> DataFrame:
    """Replay the last ``keep`` refreshes into the history table and read it."""
    refs = history.latest_refreshes(refresh_log, keep)
    stamped = history.asset_board_replay(history.rows_for(store, refs), refs)
    append_snapshots(stamped, refs.select("refresh_id", F.col("refreshed_at").alias("snapshot_ts")), history_dir, keep)
    return read_history(spark, history_dir, keep)


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asset history: rescaled boards of the last 10 refreshes."""
    return build_history(spark, tables.asset_store(spark, data_dir), tables.refresh_log(spark, data_dir),
                         run_folder(spark, "asset-history"))


def run_live_history(spark: SparkSession, store: DataFrame, refresh_source: str, history_dir: str, checkpoint_path: str,
                     max_files_per_trigger: int = 1000) -> DataFrame:
    """Keep the history table current from a log of refreshes that is read as a stream, and return it once the log is drained.

    A rerun with the same checkpoint resumes where the last run stopped.
    """
    log = (spark.readStream.schema(REFRESH_LOG_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
           .parquet(file_pattern(spark, refresh_source)))

    def add(batch: DataFrame, _: int) -> None:
        build_history(batch.sparkSession, store, batch.persist(), history_dir)
        batch.unpersist()

    (log.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(add)
     .trigger(availableNow=True).start().awaitTermination())
    return read_history(spark, history_dir)


def live_history_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every logged refresh, whether the live history lists it, with how many rows, and whether any are still on disk."""
    base = run_folder(spark, "live-history")
    listed = run_live_history(spark, tables.asset_store(spark, data_dir), tables.table_path(data_dir, "refresh_log"),
                              f"{base}/table", f"{base}/checkpoint")
    refreshes = read_kind(spark, f"{base}/table", "refreshes", REFRESH_SCHEMA).select("refresh_id", F.lit(True).alias("listed"))
    rows = listed.groupBy("refresh_id").agg(F.count("*").alias("listed_rows"))
    on_disk = spark.read.schema(HISTORY_SCHEMA).parquet(*all_folders(spark, f"{base}/table")).filter("id is not null or divisor is not null")
    return (tables.refresh_log(spark, data_dir).select("refresh_id", F.col("refreshed_at").alias("snapshot_ts"))
            .join(refreshes, "refresh_id", "left").join(rows, "refresh_id", "left")
            .join(on_disk.select("refresh_id", F.lit(True).alias("on_disk")).distinct(), "refresh_id", "left")
            .select("refresh_id", "snapshot_ts", *(F.coalesce(c, F.lit(d)).alias(c) for c, d in (
                ("listed", False), ("listed_rows", 0), ("on_disk", False)))).withColumn("listed_rows", F.col("listed_rows").cast("bigint")))


def latest_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the latest-value panels show, as the dashboard sliced them."""
    return history.latest_slice(snapshot_history(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly the rows of the newest snapshot in the history."""
    return history.latest_snapshot(snapshot_history(spark, data_dir))


def history_label_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rescaled labels in the history."""
    return history.label_count(snapshot_history(spark, data_dir))


def tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset ids whose price tier changed between replayed snapshots."""
    return history.tier_changes(asset_board_replay(spark, data_dir))


def asset_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line dataset: rescaled price per label over the history."""
    return panels.asset_price_series(snapshot_history(spark, data_dir))


def asset_market_cap_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pie dataset: market-cap share per name in the latest slice."""
    return panels.market_cap_share(latest_slice(spark, data_dir))


def asset_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar dataset: 24-hour volume per latest-slice row."""
    return panels.slice_column(latest_slice(spark, data_dir), "volumeUsd24Hr")


def asset_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar dataset: 24-hour change in percent per latest-slice row."""
    return panels.slice_column(latest_slice(spark, data_dir), "changePercent24Hr")


def asset_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar dataset: 24-hour VWAP in dollars per latest-slice row."""
    return panels.slice_column(latest_slice(spark, data_dir), "vwap24Hr")


def market_cap_share_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-cap share per name within every replayed snapshot."""
    return panels.market_cap_share_by_snapshot(asset_board_replay(spark, data_dir))


def _long(df: DataFrame, panel: str, label: str, value: str, pos: str | None = None,
          ts: str | None = None, share: str | None = None) -> DataFrame:
    return df.select(
        F.lit(panel).alias("panel"),
        (F.col(pos) if pos else F.lit(None)).cast("int").alias("pos"),
        F.col(label).cast("string").alias("label"),
        (F.col(ts) if ts else F.lit(None)).cast("timestamp").alias("snapshot_ts"),
        F.col(value).cast("double").alias("value"),
        (F.col(share) if share else F.lit(None)).cast("double").alias("share_pct"),
    )


def _held(board: DataFrame) -> DataFrame:
    """A board, of some hundred rows at most, as a table in the plan itself, so that no refresh leaves files behind."""
    return board.sparkSession.createDataFrame(board.collect(), board.schema)


def refresh_dashboard(spark: SparkSession, asset_store: DataFrame, exchange_store: DataFrame,
                      history_dir: str, refresh_id: int, refreshed_at: dt.datetime,
                      keep: int = history.HISTORY_LENGTH) -> dict[str, DataFrame]:
    """One timed refresh: read both boards once, advance the history, build panels.

    Each board is computed once, and the eight datasets are derived from those copies
    and the history table.
    """
    ex_board = _held(boards.board(exchange_store, EXCHANGES, EXCHANGE_BOARD_ROWS))
    as_board = _held(boards.board(asset_store, ASSETS, history.ASSET_BOARD_ROWS))
    filled = panels.fill_board(ex_board)
    stamp = F.lit(refreshed_at).cast("timestamp")
    stamped = pricing.screen_and_rescale(as_board).select(
        F.lit(refresh_id).cast("bigint").alias("refresh_id"), stamp.alias("snapshot_ts"),
        *ASSETS.board, "divisor")
    refresh = spark.range(1).select(F.lit(refresh_id).cast("bigint").alias("refresh_id"),
                                    stamp.alias("snapshot_ts"))
    append_snapshots(stamped, refresh, history_dir, keep)
    hist = read_history(spark, history_dir, keep)
    latest = history.latest_slice(hist)
    return {
        "exchange_market_share": panels.exchange_market_share(filled),
        "exchange_volume": panels.exchange_volume(filled),
        "exchange_trading_pairs": panels.exchange_trading_pairs(filled),
        "asset_price_series": panels.asset_price_series(hist),
        "asset_market_cap_share": panels.market_cap_share(latest),
        "asset_volume": panels.slice_column(latest, "volumeUsd24Hr"),
        "asset_change": panels.slice_column(latest, "changePercent24Hr"),
        "asset_vwap": panels.slice_column(latest, "vwap24Hr"),
    }


def panels_long(datasets: dict[str, DataFrame]) -> DataFrame:
    """The eight panel datasets stacked in one long table."""
    parts = [
        _long(datasets["exchange_market_share"], "exchange_market_share", "name", "percentTotalVolume",
              share="share_pct"),
        _long(datasets["exchange_volume"], "exchange_volume", "name", "volumeUsd"),
        _long(datasets["exchange_trading_pairs"], "exchange_trading_pairs", "name", "tradingPairs"),
        _long(datasets["asset_price_series"], "asset_price_series", "symbol", "priceUsd", ts="snapshot_ts"),
        _long(datasets["asset_market_cap_share"], "asset_market_cap_share", "name", "marketCapUsd",
              share="share_pct"),
        _long(datasets["asset_volume"], "asset_volume", "name", "volumeUsd24Hr", pos="pos"),
        _long(datasets["asset_change"], "asset_change", "name", "changePercent24Hr", pos="pos"),
        _long(datasets["asset_vwap"], "asset_vwap", "name", "vwap24Hr", pos="pos"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest logged refresh, run live over the store as it then stood.

    The nine refreshes before it are replayed into a fresh history first,
    so the refresh sees the same history the dashboard had.
    """
    log = tables.refresh_log(spark, data_dir)
    asset_store = tables.asset_store(spark, data_dir)
    last = history.latest_refreshes(log, 1).first()
    history_dir = run_folder(spark, "dashboard-history")
    at, rid = F.lit(last["refreshed_at"]).cast("timestamp"), F.lit(last["refresh_id"]).cast("bigint")
    earlier = log.filter((F.col("refreshed_at") < at) | ((F.col("refreshed_at") == at) & (F.col("refresh_id") < rid)))
    build_history(spark, asset_store, earlier, history_dir, history.HISTORY_LENGTH - 1)
    at = last["refreshed_at"]
    datasets = refresh_dashboard(
        spark, boards.visible_at(asset_store, at), boards.visible_at(tables.exchange_store(spark, data_dir), at),
        history_dir, last["refresh_id"], at)
    return panels_long(datasets)
