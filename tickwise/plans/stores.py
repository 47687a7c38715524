"""Jobs over the stored window rows: boards, current state, compaction, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.schemas import ASSETS, EXCHANGES, Feed
from tickwise.operators import audits, boards, panels, pricing, repair
from tickwise.operators.decode import decode_messages
from tickwise.operators.history import ASSET_BOARD_ROWS, SECONDS_PER_DAY
from tickwise.operators.windows import window_aggregate
from tickwise.session import run_folder
from tickwise.sources import tables
from tickwise.sources.store import day_dir, read_days, read_store, replace_windows, write_version

ADHOC_BOARD_ROWS = 200
EXCHANGE_BOARD_ROWS = 200
RANK_CENSUS_ROWS = 73


def newest_asset_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 300 most recently inserted asset store rows."""
    return boards.newest_rows(tables.asset_store(spark, data_dir), ASSET_BOARD_ROWS)


def newest_exchange_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 most recently inserted exchange store rows."""
    return boards.newest_rows(tables.exchange_store(spark, data_dir), EXCHANGE_BOARD_ROWS)


def asset_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's asset board: newest 300 rows, one per id, by rank."""
    return boards.board(tables.asset_store(spark, data_dir), ASSETS, ASSET_BOARD_ROWS)


def asset_board_adhoc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad-hoc asset board over the newest 200 rows."""
    return boards.board(tables.asset_store(spark, data_dir), ASSETS, ADHOC_BOARD_ROWS)


def exchange_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exchange board: newest 200 rows, one per exchangeId, by rank."""
    return boards.board(tables.exchange_store(spark, data_dir), EXCHANGES, EXCHANGE_BOARD_ROWS)


def exchange_rank_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rank among the newest 73 exchange store rows."""
    return boards.rank_census(tables.exchange_store(spark, data_dir), RANK_CENSUS_ROWS)


def asset_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored state of every asset id."""
    return boards.current_state(tables.asset_store(spark, data_dir), ASSETS)


def exchange_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored state of every exchangeId."""
    return boards.current_state(tables.exchange_store(spark, data_dir), EXCHANGES)


def upsert_compacted(spark: SparkSession, incoming: DataFrame, feed: Feed, table_path: str) -> DataFrame:
    """Merge store rows into the compacted table at ``table_path``.

    The table is kept as numbered versions partitioned by the day of
    ``window_start``; a reader takes each day's newest version.  An upsert
    reads only the days its rows touch, compacts them with the incoming rows
    and writes those days as a new version, so its cost follows the
    increment, not the table.  When the touched days would come out with
    exactly the rows they already hold nothing is written, so a rerun leaves
    the table unchanged.  Nothing is overwritten or deleted.  Returns the
    table's current contents.
    """
    schema = feed.store_schema
    day = F.floor(F.unix_seconds("window_start") / SECONDS_PER_DAY).cast("bigint")
    touched = {day_dir(r[0]) for r in incoming.select(day.alias("day")).distinct().collect()}
    if not touched:
        return read_days(spark, table_path, schema) or spark.createDataFrame([], schema)
    current = read_days(spark, table_path, schema, touched)
    merged = boards.compact(incoming if current is None else current.unionByName(incoming), feed)
    if current is not None:
        a = merged.select("_id").withColumn("_new", F.lit(True))
        b = current.select("_id").withColumn("_old", F.lit(True))
        if a.join(b, "_id", "full_outer").filter(F.col("_new").isNull() | F.col("_old").isNull()).isEmpty():
            return read_days(spark, table_path, schema)
    write_version(merged.withColumn("day", day), table_path, "day")
    return read_days(spark, table_path, schema)


def asset_store_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asset store compacted to one row per id and window."""
    return upsert_compacted(spark, tables.asset_store(spark, data_dir), ASSETS,
                            run_folder(spark, "asset-store-compact"))


def exchange_store_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exchange store compacted to one row per exchangeId and window."""
    return upsert_compacted(spark, tables.exchange_store(spark, data_dir), EXCHANGES,
                            run_folder(spark, "exchange-store-compact"))


def store_replay_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rows written more than once by replayed micro-batches."""
    a = audits.store_replay_duplicates(tables.asset_store(spark, data_dir), ASSETS)
    e = audits.store_replay_duplicates(tables.exchange_store(spark, data_dir), EXCHANGES)
    return a.unionByName(e)


def store_write_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from window end to insertion, per feed."""
    a = audits.store_write_delay(tables.asset_store(spark, data_dir), ASSETS.name)
    e = audits.store_write_delay(tables.exchange_store(spark, data_dir), EXCHANGES.name)
    return a.unionByName(e)


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and minute, seconds from the newest stored window to the newest record on the topic."""
    a = audits.feed_freshness(tables.asset_messages(spark, data_dir), tables.asset_store(spark, data_dir), ASSETS.name)
    e = audits.feed_freshness(tables.exchange_messages(spark, data_dir), tables.exchange_store(spark, data_dir), EXCHANGES.name)
    return a.unionByName(e)


def store_batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and insertion span per stored batch id, per feed."""
    a = audits.store_batch_sizes(tables.asset_store(spark, data_dir), ASSETS.name)
    e = audits.store_batch_sizes(tables.exchange_store(spark, data_dir), EXCHANGES.name)
    return a.unionByName(e)


def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each asset and exchange held which rank, over all stored windows."""
    a = audits.rank_periods(tables.asset_store(spark, data_dir), ASSETS)
    e = audits.rank_periods(tables.exchange_store(spark, data_dir), EXCHANGES)
    return a.unionByName(e)


def store_topic_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored windows that disagree with the topics they were made from."""
    def faults(messages: DataFrame, store: DataFrame, feed: Feed) -> DataFrame:
        return audits.window_faults(window_aggregate(decode_messages(messages, feed), feed), store, messages, feed)

    a = faults(tables.asset_messages(spark, data_dir), tables.asset_store(spark, data_dir), ASSETS)
    e = faults(tables.exchange_messages(spark, data_dir), tables.exchange_store(spark, data_dir), EXCHANGES)
    return a.unionByName(e)


def asset_store_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asset store with every window that its topic covers rebuilt, and what the topic no longer covers kept."""
    messages, path = tables.asset_messages(spark, data_dir), run_folder(spark, "asset-store-repair")
    windows, span = window_aggregate(decode_messages(messages, ASSETS), ASSETS), repair.covered_span(messages)
    replace_windows(spark, path, ASSETS.store_schema,
                    lambda _: repair.repaired(tables.asset_store(spark, data_dir), windows, ASSETS, span), span)
    return read_store(spark, path, ASSETS.window_store_schema)


def store_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and key: window starts missing between its first and last stored window."""
    a = audits.store_gaps(tables.asset_store(spark, data_dir), ASSETS)
    e = audits.store_gaps(tables.exchange_store(spark, data_dir), EXCHANGES)
    return a.unionByName(e)


def exchange_board_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exchange board with nulls replaced by zero, as the panels get it."""
    return panels.fill_board(exchange_board(spark, data_dir))


def screen_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asset board without wrapped copies and assets under 50 dollars."""
    return pricing.screen_assets(asset_board(spark, data_dir))


def rescale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screened asset prices divided by their tier's divisor, labelled."""
    return pricing.rescale_prices(pricing.screen_assets(asset_board(spark, data_dir)))


def exchange_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pie dataset: each exchange name's share of volume (at least 1 percent)."""
    return panels.exchange_market_share(exchange_board_filled(spark, data_dir))


def exchange_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar dataset: volume of exchanges ranked 20 or better."""
    return panels.exchange_volume(exchange_board_filled(spark, data_dir))


def exchange_trading_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar dataset: trading pairs of exchanges ranked 20 or better."""
    return panels.exchange_trading_pairs(exchange_board_filled(spark, data_dir))
