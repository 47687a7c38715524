"""Price bars and their risk, store faults and the live table, against results worked out by hand."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tickwise.functions.schemas import ASSETS, MESSAGE_SCHEMA
from tickwise.operators import audits, decode, prices
from tickwise.operators.windows import window_aggregate
from tickwise.plans import streams, topics
from tickwise.sources import tables

T0 = dt.datetime(2026, 3, 1, 12, 0)


def messages(spark, *ticks):
    """Made-up asset messages from (second, id, price), in order of arrival."""
    return spark.createDataFrame([
        ("market.assets", 0, n, T0 + dt.timedelta(seconds=second), 0, None, json.dumps({"id": id, "priceUsd": price}).encode())
        for n, (second, id, price) in enumerate(ticks)], MESSAGE_SCHEMA)


def test_bars_by_record_time(spark, scratch_dir):
    topic = messages(spark, (0, "a", 5.0), (59, "a", 2.0), (60, "a", 8.0), (30, "a", 9.0), (0, "a", 6.0), (1, "a", None),
                     (2, "a", float("nan")), (3, "a", float("inf")), (4, None, 1.0), (200, "b", -1.0))
    bars = topics.write_price_bars(decode.decode_messages(topic, ASSETS), f"{scratch_dir}/bars")
    minute = dt.timedelta(minutes=1)
    assert sorted(map(tuple, bars.collect())) == [
        ("a", T0, 5.0, 9.0, 2.0, 2.0, 4), ("a", T0 + minute, 8.0, 8.0, 8.0, 8.0, 1),
        ("b", T0 + 3 * minute, -1.0, -1.0, -1.0, -1.0, 1)]


def test_risk_skips_gaps_in_returns_only(spark):
    closes = {0: 100.0, 1: 110.0, 2: 99.0, 5: 55.0, 6: 60.5, 7: 0.0}
    bars = spark.createDataFrame([("a", T0 + dt.timedelta(minutes=m), c) for m, c in closes.items()] + [("b", T0, 3.0)],
                                 "id string, minute timestamp, close double")
    a, b = prices.price_risk(bars).orderBy("id").collect()
    returns = [math.log(1.1), math.log(0.9), math.log(1.1)]
    mean = sum(returns) / 3
    assert (a.bars, a.returns) == (5, 3)
    assert a.volatility == pytest.approx(math.sqrt(sum((r - mean) ** 2 for r in returns) / 2))
    assert a.max_drawdown_pct == pytest.approx(50)
    assert tuple(b) == ("b", 1, 0, None, 0.0)


def test_each_kind_of_store_fault(spark):
    topic = messages(spark, (0, "a", 5.0), (5, "a", 7.0), (12, None, 1.0), (100, "z", 1.0))
    expected = window_aggregate(decode.decode_messages(topic, ASSETS), ASSETS)
    good = expected.withColumn("_id", F.lit("1"))
    at = F.col("window_start") == F.lit(T0)
    store = (good.where(~at | F.col("id").isNull()).where("id is null or window_start != timestamp'2026-03-01 12:00:05'")
             .unionByName(good.where(at).withColumn("priceUsd", F.lit(6.1)).withColumn("name", F.lit("x")))
             .unionByName(good.where(at).withColumn("id", F.lit("ghost")))
             .unionByName(good.where(at).withColumn("_id", F.lit("0")).withColumn("rank", F.lit(3).cast("short"))))
    faults = audits.window_faults(expected, store, topic, ASSETS).orderBy("window_start", "key_value").collect()
    assert [tuple(r) for r in faults] == [
        ("assets", T0, "a", "different", ["name", "priceUsd"]), ("assets", T0, "ghost", "unexpected", None),
        ("assets", T0 + dt.timedelta(seconds=5), "a", "missing", None)]


def test_live_table_is_the_newest_message_across_restarts(spark, scratch_dir):
    topic, table, state = (f"{scratch_dir}/{x}" for x in ("topic", "table", "state"))

    def run():
        rows = streams.run_live_state(spark, topic, ASSETS, table, state, max_files_per_trigger=1).collect()
        return sorted((r.id, r.priceUsd, (r.timestamp - T0).seconds) for r in rows)

    messages(spark, (10, "a", 1.0), (20, "a", None), (5, None, 1.0)).coalesce(1).write.parquet(topic)
    assert run() == [("a", None, 20)]
    messages(spark, (15, "a", 3.0), (1, "late", 4.0)).coalesce(1).write.mode("append").parquet(topic)
    assert run() == [("a", None, 20), ("late", 4.0, 1)]
    assert run() == [("a", None, 20), ("late", 4.0, 1)]


def test_bars_count_every_usable_tick(spark, small_dir):
    ticks = decode.decode_messages(tables.asset_messages(spark, small_dir), ASSETS)
    usable = ticks.where("id is not null and priceUsd is not null and not isnan(priceUsd)").count()
    bars = topics.asset_price_bars(spark, small_dir)
    assert bars.agg(F.sum("ticks")).first()[0] == usable
    assert bars.where("low > least(open, close) or high < greatest(open, close)").isEmpty()
