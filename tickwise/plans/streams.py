"""The streaming jobs run over landed topic files until the topic is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.schemas import ASSETS, EXCHANGES, Feed
from tickwise.session import run_folder
from tickwise.sources import tables
from tickwise.sources.manifest import read_kind
from tickwise.sources.store import read_store
from tickwise.streaming.window_stream import print_windows, read_topic, start_live_state, start_preview, start_window_store


def run_window_store(spark: SparkSession, topic_source: str, feed: Feed, store_path: str,
                     checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain a topic through the store query and return the store.

    Rerunning with the same checkpoint resumes where the last run stopped,
    so windows are neither lost nor written twice.
    """
    topic = read_topic(spark, topic_source, max_files_per_trigger=max_files_per_trigger)
    query = start_window_store(spark, topic, feed, store_path, checkpoint_path, trigger={"availableNow": True})
    query.awaitTermination()
    return read_store(spark, store_path, feed.window_store_schema)


def _stream_job(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    base = run_folder(spark, f"{feed.name}-window-stream")
    source = tables.table_path(data_dir, "asset_messages" if feed is ASSETS else "exchange_messages")
    return run_window_store(spark, source, feed, f"{base}/store", f"{base}/checkpoint")


def asset_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asset streaming job; returns the store it appended to."""
    return _stream_job(spark, data_dir, ASSETS)


def exchange_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exchange streaming job; returns the store it appended to."""
    return _stream_job(spark, data_dir, EXCHANGES)


def _preview_job(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    base = run_folder(spark, f"{feed.name}-window-preview")
    changes = f"{base}/changes"

    def show_and_keep(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            print_windows(batch, batch_id)
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(changes)
        finally:
            batch.unpersist()

    source = tables.table_path(data_dir, "asset_messages" if feed is ASSETS else "exchange_messages")
    query = start_preview(read_topic(spark, source), feed, checkpoint_path=f"{base}/checkpoint",
                          trigger={"availableNow": True}, sink=show_and_keep)
    query.awaitTermination()
    return tables.read_or_empty(spark, changes, feed.window_store_schema)


def asset_window_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asset preview over the landed topic: each printed change, by trigger."""
    return _preview_job(spark, data_dir, ASSETS)


def exchange_window_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exchange preview over the landed topic: each printed change, by trigger."""
    return _preview_job(spark, data_dir, EXCHANGES)


def run_live_state(spark: SparkSession, topic_source: str, feed: Feed, table_path: str, checkpoint_path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain a topic into the live table of newest messages and return it; a rerun resumes where this one ended."""
    topic = read_topic(spark, topic_source, max_files_per_trigger=max_files_per_trigger)
    start_live_state(topic, feed, table_path, checkpoint_path, trigger={"availableNow": True}).awaitTermination()
    return read_kind(spark, table_path, "state", T.StructType([*feed.record.fields, T.StructField("timestamp", T.TimestampType())]))


def live_asset_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest message of every asset, kept current from the topic."""
    base = run_folder(spark, "live-asset-state")
    return run_live_state(spark, tables.table_path(data_dir, "asset_messages"), ASSETS, f"{base}/table", f"{base}/checkpoint")
