"""Jobs over the two message topics: decoding, windows, audits, backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.payloads import decode_record
from tickwise.functions.schemas import ASSETS, EXCHANGES, Feed
from tickwise.functions.times import hour_of
from tickwise.operators import audits, decode, prices, repair
from tickwise.operators import windows as win
from tickwise.operators.windows import closed_windows, window_aggregate
from tickwise.session import run_folder
from tickwise.sources import tables
from tickwise.sources.manifest import read_manifest
from tickwise.sources.store import read_store, replace_windows


def _both_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.asset_messages(spark, data_dir).unionByName(tables.exchange_messages(spark, data_dir))


def message_payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of both topics with its payload as text."""
    return decode.message_text(_both_topics(spark, data_dir))


def decode_asset_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset messages decoded into typed ticks."""
    return decode.decode_messages(tables.asset_messages(spark, data_dir), ASSETS)


def decode_exchange_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange messages decoded into typed ticks."""
    return decode.decode_messages(tables.exchange_messages(spark, data_dir), EXCHANGES)


def split_messages(spark: SparkSession, messages: DataFrame, feed: Feed, out_dir: str) -> tuple[str, str]:
    """Write a topic's messages in one pass to a clean and a quarantine table.

    Returns the two table paths.  Quarantined rows carry their ``reason``.
    ``out_dir`` must not already hold this feed's tables.
    """
    classified = decode.classify_messages(messages, feed).withColumn(
        "lane", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")))
    base = f"{out_dir.rstrip('/')}/{feed.name}"
    classified.write.partitionBy("lane").parquet(base)
    return f"{base}/lane=clean", f"{base}/lane=quarantine"


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot become usable ticks, with the reason."""
    out = run_folder(spark, "quarantine")
    parts = []
    for feed in (ASSETS, EXCHANGES):
        _, bad_path = split_messages(spark, tables.messages(spark, data_dir, feed.name), feed, out)
        bad = tables.read_or_empty(spark, bad_path, "topic string, partition int, offset bigint, "
                                                    "timestamp timestamp, reason string, value binary")
        parts.append(bad)
    return parts[0].unionByName(parts[1]).select("topic", "partition", "offset", "timestamp", "reason", "value")


def decode_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per topic and declared field over well-formed messages."""
    a = decode.decode_null_profile(tables.asset_messages(spark, data_dir), ASSETS)
    e = decode.decode_null_profile(tables.exchange_messages(spark, data_dir), EXCHANGES)
    return a.unionByName(e)


def repeated_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads published more than once per topic."""
    return audits.repeated_payloads(_both_topics(spark, data_dir))


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, offset gaps, time range and disorder per topic partition."""
    return audits.topic_partition_audit(_both_topics(spark, data_dir))


def late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages older than a newer one already seen in their partition."""
    return audits.late_ticks(_both_topics(spark, data_dir))


def approx_late_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate lateness percentiles of late messages per topic."""
    return audits.late_lag_quantiles(audits.late_ticks(_both_topics(spark, data_dir)))


def asset_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per asset id, with share of the topic and time range."""
    return audits.message_counts(tables.asset_messages(spark, data_dir), ASSETS)


def exchange_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per exchangeId, with share of the topic and time range."""
    return audits.message_counts(tables.exchange_messages(spark, data_dir), EXCHANGES)


def approx_distinct_assets_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and approximate distinct asset ids per hour."""
    messages = tables.asset_messages(spark, data_dir)
    ticks = messages.select("timestamp", decode_record(F.col("value").cast("string"), ASSETS).getField("id").alias("id"))
    return audits.distinct_keys_per_hour(ticks, ASSETS)


def asset_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 10 s / 5 s windows of asset ticks per id."""
    return window_aggregate(decode_asset_messages(spark, data_dir), ASSETS)


def exchange_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 10 s / 5 s windows of exchange ticks per exchangeId."""
    return window_aggregate(decode_exchange_messages(spark, data_dir), EXCHANGES)


def closed_asset_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset windows a 60 s watermark has closed by the end of the topic."""
    return closed_windows(asset_windows(spark, data_dir), tables.asset_messages(spark, data_dir))


def closed_exchange_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange windows a 60 s watermark has closed by the end of the topic."""
    return closed_windows(exchange_windows(spark, data_dir), tables.exchange_messages(spark, data_dir))


def window_tick_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks and priced ticks per asset window and id."""
    return win.window_tick_counts(decode_asset_messages(spark, data_dir), ASSETS)


def backfill_windows(spark: SparkSession, messages: DataFrame, feed: Feed, store_path: str) -> DataFrame:
    """Rebuild a store from a whole retained topic in one batch, and return it.

    A store that no stream has filled then holds exactly the topic's windows, the last
    ones included, since the input is complete.  In a streamed store only the windows that the topic covers
    are rebuilt, and the stream goes on with the later ones.  Readers see the old or the
    new store, and a rerun leaves the same one.
    """
    windows = window_aggregate(decode.decode_messages(messages, feed), feed)
    if any(f.last >= 0 for f in read_manifest(spark, store_path).folders):
        span = repair.covered_span(messages)
        replace_windows(spark, store_path, feed.store_schema, lambda store: repair.repaired(store, windows, feed, span), span)
    else:
        replace_windows(spark, store_path, feed.store_schema, lambda _: repair.rebuilt(windows), None)
    return read_store(spark, store_path, feed.window_store_schema)


def asset_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asset store rebuilt from the whole asset topic."""
    return backfill_windows(spark, tables.asset_messages(spark, data_dir), ASSETS,
                            run_folder(spark, "asset-store-backfill"))


def exchange_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exchange store rebuilt from the whole exchange topic."""
    return backfill_windows(spark, tables.exchange_messages(spark, data_dir), EXCHANGES,
                            run_folder(spark, "exchange-store-backfill"))


TICK_TABLE_PARTITION = "hour"


def write_tick_table(messages: DataFrame, feed: Feed, path: str) -> DataFrame:
    """Decode a topic once into a typed Parquet table partitioned by UTC hour.

    JSON parsing is the costliest step of every topic report; reports,
    windows and backfills over a large retained topic can read this table's
    columns (with hour pruning) instead of parsing payloads again.  Returns
    the written table.
    """
    ticks = decode.decode_messages(messages, feed).withColumn(TICK_TABLE_PARTITION, hour_of(F.col("timestamp")))
    ticks.write.partitionBy(TICK_TABLE_PARTITION).parquet(path)
    schema = ticks.schema
    return messages.sparkSession.read.schema(schema).parquet(path)


def asset_tick_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asset topic decoded once into an hour-partitioned tick table."""
    return write_tick_table(tables.asset_messages(spark, data_dir), ASSETS, run_folder(spark, "asset-ticks"))


def write_price_bars(ticks: DataFrame, path: str) -> DataFrame:
    """Write the ticks' price bars as a history table partitioned by UTC day, and return it."""
    bars = prices.price_bars(ticks)
    bars.withColumn("day", F.floor(F.unix_seconds("minute") / 86_400)).write.partitionBy("day").parquet(path)
    return ticks.sparkSession.read.schema(bars.schema).parquet(path).select(*bars.columns)


def asset_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening, highest, lowest and closing price of every asset and minute, kept as a table."""
    return write_price_bars(decode_asset_messages(spark, data_dir), run_folder(spark, "asset-price-bars"))


def asset_price_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility of every asset's minute returns and its deepest fall from a peak."""
    return prices.price_risk(prices.price_bars(decode_asset_messages(spark, data_dir)))
