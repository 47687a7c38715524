"""The streaming window job: late data, restarts and replayed batches."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from tickwise.functions.schemas import ASSETS, MESSAGE_SCHEMA
from tickwise.plans import streams, topics
from tickwise.sources.store import read_store, write_batch
from tickwise.streaming.window_stream import (
    DroppedRows,
    read_topic,
    start_preview,
    start_window_store,
)

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def _write_batches(spark, folder, batches):
    """One Parquet file per batch of (seconds after T0, price) ticks, in order.

    The ticks are made up for the test.
    """
    offset = 0
    for i, ticks in enumerate(batches):
        rows = []
        for sec, price in ticks:
            payload = json.dumps({"id": "k", "rank": 1, "symbol": "K", "name": "Kay", "priceUsd": price}).encode()
            rows.append(("market.assets", 0, offset, T0 + dt.timedelta(seconds=sec), 0, None, payload))
            offset += 1
        path = f"{folder}/batch-{i:03d}"
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(path)
        time.sleep(0.05)
    return [f"{folder}/batch-{i:03d}" for i in range(len(batches))]


def _store_prices(spark, path):
    rows = read_store(spark, path, ASSETS.window_store_schema).collect()
    return {int((r["window_start"] - T0).total_seconds()): r["priceUsd"] for r in rows}, rows


def test_late_ticks_follow_the_previous_watermark(spark, scratch_dir):
    batches = [[(1, 10.0), (6, 20.0)], [(72, 30.0)], [(73, 40.0)], [(2, 99.0), (7, 50.0)], [(200, 1.0)]]
    _write_batches(spark, f"{scratch_dir}/src", batches)
    store, cp = f"{scratch_dir}/store", f"{scratch_dir}/cp"
    topic = read_topic(spark, f"{scratch_dir}/src/*/*.parquet", max_files_per_trigger=1)
    dropped = DroppedRows()
    spark.streams.addListener(dropped)
    query = start_window_store(spark, topic, ASSETS, store, cp, trigger={"availableNow": True})
    query.awaitTermination()
    time.sleep(2)
    spark.streams.removeListener(dropped)
    # The late ticks at 2 s and 7 s fall in two already closed windows; rows are
    # merged per window before the state store, so two rows are dropped.
    assert dropped.of(query) == 2
    prices, rows = _store_prices(spark, store)
    assert prices == {-5: 10.0, 0: 15.0, 5: 35.0, 65: 35.0, 70: 35.0}
    by_end = sorted(rows, key=lambda r: r["window_end"])
    ids = [r["batch_id"] for r in by_end]
    assert ids == sorted(ids) and min(ids) >= 0


def test_restart_resumes_without_loss_or_duplicates(spark, scratch_dir):
    src = f"{scratch_dir}/topic"
    first = [[(s, float(s)) for s in range(0, 40)], [(s, float(s)) for s in range(40, 120)]]
    _write_batches(spark, src, first)
    store, cp = f"{scratch_dir}/store", f"{scratch_dir}/cp"
    topic = f"{src}/*/*.parquet"
    assert streams.run_window_store(spark, topic, ASSETS, store, cp, max_files_per_trigger=1).count() > 0
    more = f"{src}/batch-900"
    rows = [("market.assets", 0, 10_000 + s, T0 + dt.timedelta(seconds=s), 0, None,
             json.dumps({"id": "k", "priceUsd": float(s)}).encode()) for s in range(120, 300)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(more)
    resumed = streams.run_window_store(spark, topic, ASSETS, store, cp).collect()

    one_shot = streams.run_window_store(spark, topic, ASSETS, f"{scratch_dir}/store2", f"{scratch_dir}/cp2").collect()
    def key(r):
        return (r["window_start"], r["id"])

    assert len({key(r) for r in resumed}) == len(resumed)
    assert sorted((key(r), r["priceUsd"]) for r in resumed) == sorted((key(r), r["priceUsd"]) for r in one_shot)


def test_replayed_batch_replaces_its_rows(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    windows = topics.asset_windows(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001").limit(50)
    write_batch(windows, 7, store)
    write_batch(windows, 7, store)
    write_batch(windows.limit(10), 8, store)
    got = read_store(spark, store, ASSETS.window_store_schema)
    assert got.filter(F.col("batch_id") == 7).count() == 50
    assert got.count() == 60


def test_fresh_checkpoint_on_a_filled_store_is_refused(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    write_batch(topics.asset_windows(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001").limit(5), 0, store)
    topic = read_topic(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001/asset_messages.parquet")
    with pytest.raises(ValueError):
        start_window_store(spark, topic, ASSETS, store, f"{scratch_dir}/new-cp", trigger={"availableNow": True})


def test_stream_store_equals_closed_windows(spark, small_dir):
    stream = streams.asset_window_stream(spark, small_dir)
    closed = topics.closed_asset_windows(spark, small_dir)
    cols = closed.columns
    assert stream.select(*cols).exceptAll(closed).isEmpty()
    assert closed.exceptAll(stream.select(*cols)).isEmpty()
    ex = streams.exchange_window_stream(spark, small_dir)
    ex_closed = topics.closed_exchange_windows(spark, small_dir)
    assert ex.select(*ex_closed.columns).exceptAll(ex_closed).isEmpty()
    assert ex_closed.exceptAll(ex.select(*ex_closed.columns)).isEmpty()


def test_preview_emits_every_window_of_a_single_batch(spark, small_dir):
    changes = streams.asset_window_preview(spark, small_dir)
    windows = topics.asset_windows(spark, small_dir)
    assert changes.select(*windows.columns).exceptAll(windows).isEmpty()
    assert windows.exceptAll(changes.select(*windows.columns)).isEmpty()


def test_update_mode_reemits_changed_windows(spark, scratch_dir):
    batches = [[(1, 10.0), (6, 20.0)], [(72, 30.0)], [(73, 40.0)], [(2, 99.0), (7, 50.0)], [(200, 1.0)]]
    _write_batches(spark, f"{scratch_dir}/src", batches)
    changes = f"{scratch_dir}/changes"

    def keep(batch, batch_id):
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(changes)

    topic = read_topic(spark, f"{scratch_dir}/src/*/*.parquet", max_files_per_trigger=1)
    start_preview(topic, ASSETS, checkpoint_path=f"{scratch_dir}/cp", trigger={"availableNow": True},
                  sink=keep).awaitTermination()
    got = {}
    for r in spark.read.parquet(changes).collect():
        got.setdefault(r["batch_id"], {})[int((r["window_start"] - T0).total_seconds())] = r["priceUsd"]
    assert [got.get(b, {}) for b in range(5)] == [
        {-5: 10.0, 0: 15.0, 5: 20.0}, {65: 30.0, 70: 30.0}, {65: 35.0, 70: 35.0}, {5: 35.0}, {195: 1.0, 200: 1.0}]


def test_feed_job_runs_preview_and_store_together(spark, small_dir, scratch_dir):
    from tickwise.streaming.window_stream import start_feed_job
    seen = []
    queries = start_feed_job(spark, f"{small_dir}/asset_messages.parquet", ASSETS, f"{scratch_dir}/store",
                             f"{scratch_dir}/cp", preview=True, trigger={"availableNow": True},
                             preview_sink=lambda df, bid: seen.append(df.count()))
    for q in queries:
        q.awaitTermination()
    assert len(queries) == 2 and sum(seen) == topics.asset_windows(spark, small_dir).count()
    stored = read_store(spark, f"{scratch_dir}/store", ASSETS.window_store_schema)
    assert stored.count() == topics.closed_asset_windows(spark, small_dir).count()


def test_streamed_store_feeds_the_boards(spark, small_dir, scratch_dir):
    from tickwise.operators import boards
    stored = streams.run_window_store(spark, f"{small_dir}/asset_messages.parquet", ASSETS,
                                      f"{scratch_dir}/store", f"{scratch_dir}/cp", max_files_per_trigger=1)
    as_store = read_store(spark, f"{scratch_dir}/store", ASSETS.store_schema)
    assert as_store.count() == stored.count()
    assert as_store.select("_id").distinct().count() == as_store.count()
    assert as_store.filter(~F.col("_id").rlike("^[0-9a-f]{24}$")).isEmpty()
    board = boards.board(as_store, ASSETS, 300)
    assert 0 < board.count() <= 300
