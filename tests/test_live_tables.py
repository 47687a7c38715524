"""Stores and live tables that are rebuilt, merged and trimmed while a stream goes on."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tickwise.functions.schemas import ASSETS, MESSAGE_SCHEMA
from tickwise.operators.audits import window_faults
from tickwise.plans import dashboard, stores, streams, topics
from tickwise.sources import tables
from tickwise.streaming.window_stream import DroppedRows, read_topic, start_window_store

from .test_streaming import T0, _write_batches

KEYS = ["window_start", "id"]


def prices(df):
    return {(r.window_start, r.id): r.priceUsd for r in df.collect()}


def test_stream_backfill_and_stream_again(spark, scratch_dir):
    """The stream misses a late tick, the backfill puts it right, and later windows come once."""
    source, store, checkpoint = (f"{scratch_dir}/{x}" for x in ("topic", "store", "checkpoint"))
    _write_batches(spark, source, [[(-20, 1.0), (1, 10.0)], [(100, 1.0)], [(101, 1.0)], [(2, 20.0)], [(140, 2.0)]])
    streamed = streams.run_window_store(spark, f"{source}/*/*.parquet", ASSETS, store, checkpoint, max_files_per_trigger=1)
    assert prices(streamed)[(T0, "k")] == 10.0
    windows = streamed.count()

    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{source}/*")
    for _ in range(2):
        rebuilt = topics.backfill_windows(spark, messages, ASSETS, store)
        assert prices(rebuilt)[(T0, "k")] == 15.0
        assert rebuilt.count() == rebuilt.select(*KEYS).distinct().count() == windows

    _write_batches(spark, f"{scratch_dir}/more", [[(300, 5.0)], [(400, 6.0)]])
    for folder in ("batch-000", "batch-001"):
        os.rename(f"{scratch_dir}/more/{folder}", f"{source}/later-{folder}")
    after = streams.run_window_store(spark, f"{source}/*/*.parquet", ASSETS, store, checkpoint, max_files_per_trigger=1)
    assert after.count() == after.select(*KEYS).distinct().count()
    expected = topics.window_aggregate(topics.decode.decode_messages(spark.read.schema(MESSAGE_SCHEMA).parquet(f"{source}/*"), ASSETS), ASSETS)
    closed = expected.where(F.col("window_end") <= F.lit(T0 + dt.timedelta(seconds=340)))
    assert prices(after) == prices(closed)


def test_live_history(spark, small_dir):
    rows = dashboard.live_history_bound(spark, small_dir).collect()
    log = tables.refresh_log(spark, small_dir)
    assert len(rows) == log.count()
    listed = {r.refresh_id: r.listed_rows for r in rows if r.listed}
    want = dashboard.snapshot_history(spark, small_dir).groupBy("refresh_id").count().collect()
    assert len(listed) == 10 and {k: v for k, v in listed.items() if v} == {r[0]: r[1] for r in want}
    assert all(r.on_disk for r in rows if r.listed_rows) and sum(r.on_disk for r in rows) <= 20


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_repaired_store_has_no_faults(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    messages, store = tables.asset_messages(spark, data_dir), tables.asset_store(spark, data_dir)
    repaired = stores.asset_store_repair(spark, data_dir)
    numbered = repaired.withColumn("_id", F.lpad(F.monotonically_increasing_id().cast("string"), 24, "0"))
    assert window_faults(topics.asset_windows(spark, data_dir), numbered, messages, ASSETS).isEmpty()
    unbounded = "window_start is null or window_end is null"
    assert repaired.where(unbounded).count() == store.where(unbounded).count()


def test_dropped_rows_of_a_long_run(spark, scratch_dir):
    """More triggers than the query's own progress remembers."""
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", 3)
    batches = [[(1, 1.0)], [(500, 1.0)], *([(2, 1.0)] for _ in range(8)), [(501, 1.0)], [(502, 1.0)], [(503, 1.0)]]
    _write_batches(spark, f"{scratch_dir}/topic", batches)
    dropped = DroppedRows()
    spark.streams.addListener(dropped)
    topic = read_topic(spark, f"{scratch_dir}/topic/*/*.parquet", max_files_per_trigger=1)
    query = start_window_store(spark, topic, ASSETS, f"{scratch_dir}/store", f"{scratch_dir}/checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    time.sleep(2)
    spark.streams.removeListener(dropped)
    spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert dropped.of(query) == 8 * 2 - 2
