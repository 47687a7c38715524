"""Properties the jobs must keep: round trips, idempotent reruns, bounds on sketches."""

import datetime as dt
import math
import random

import brute
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tickwise.functions.schemas import ASSETS, EXCHANGES
from tickwise.operators import decode
from tickwise.operators.prefix import running_max_before, running_sums
from tickwise.operators.windows import window_aggregate
from tickwise.plans import dashboard, stores, topics
from tickwise.sources import tables
from tickwise.sources.store import complete_versions, read_store


@pytest.fixture(scope="module", params=["small", "odd"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def _as_messages(encoded):
    return encoded.select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("pos").cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        F.lit(None).cast("binary").alias("key"), "value", "poll_id")


def test_backfill_is_idempotent(spark, data_dir, scratch_dir):
    msgs = tables.asset_messages(spark, data_dir)
    once = topics.backfill_windows(spark, msgs, ASSETS, scratch_dir).collect()
    twice = topics.backfill_windows(spark, msgs, ASSETS, scratch_dir)
    windows = topics.asset_windows(spark, data_dir)
    assert twice.count() == len(once) == windows.count()
    assert twice.filter(F.col("batch_id") != -1).isEmpty()
    assert twice.drop("batch_id").exceptAll(windows).isEmpty()


@pytest.mark.parametrize("feed", [ASSETS, EXCHANGES], ids=["assets", "exchanges"])
def test_compaction_upserts_idempotently(spark, data_dir, scratch_dir, feed):
    store = tables.store(spark, data_dir, feed.name)
    first = stores.upsert_compacted(spark, store, feed, scratch_dir).collect()
    versions = complete_versions(spark, scratch_dir)
    again = stores.upsert_compacted(spark, store, feed, scratch_dir)
    assert complete_versions(spark, scratch_dir) == versions
    assert sorted(r["_id"] for r in again.collect()) == sorted(r["_id"] for r in first)
    matched = again.filter(F.col("window_start").isNotNull() & F.col("window_end").isNotNull())
    assert matched.groupBy(feed.key, "window_start").count().filter("count > 1").isEmpty()


def test_quarantine_and_clean_partition_the_topic(spark, data_dir, scratch_dir):
    msgs = tables.asset_messages(spark, data_dir)
    clean, bad = topics.split_messages(spark, msgs, ASSETS, scratch_dir)
    n_clean = spark.read.parquet(clean).count()
    n_bad = tables.read_or_empty(spark, bad, "value binary").count()
    assert n_clean + n_bad == msgs.count()
    rows = pq.read_table(f"{data_dir}/asset_messages.parquet").to_pylist()
    expected_bad = 0
    for r in rows:
        obj = brute.parse_object(r["value"].decode("utf-8", "replace")) if r["value"] else None
        if not r["value"] or obj is None or not isinstance(obj.get("id"), str):
            expected_bad += 1
    assert n_bad == expected_bad


def test_null_profile_matches_python(spark, data_dir):
    got = {(r["field"]): (r["rows"], r["null_rows"]) for r in topics.decode_null_profile(spark, data_dir).collect()
           if r["topic"] == "market.assets"}
    rows = pq.read_table(f"{data_dir}/asset_messages.parquet").to_pylist()
    ok = [r for r in rows if r["value"] and brute.parse_object(r["value"].decode("utf-8", "replace")) is not None]
    decoded = [brute.decode_payload(r["value"], brute.ASSET_FIELDS) for r in ok]
    want = {f: (len(ok), sum(1 for d in decoded if d[f] is None)) for f, _ in brute.ASSET_FIELDS}
    assert got == want


def test_message_counts_match_python(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/asset_messages.parquet").to_pylist()
    counts = {}
    for r in rows:
        k = brute.decode_payload(r["value"], brute.ASSET_FIELDS)["id"]
        counts[k] = counts.get(k, 0) + 1
    got = {r["id"]: (r["messages"], r["share"]) for r in topics.asset_message_counts(spark, data_dir).collect()}
    assert {k: v[0] for k, v in got.items()} == counts
    assert math.isclose(sum(v[1] for v in got.values()), 1.0)


def test_distinct_ids_per_hour_within_five_percent(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/asset_messages.parquet").to_pylist()
    exact, msgs = {}, {}
    for r in rows:
        ts = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None, minute=0, second=0, microsecond=0)
        msgs[ts] = msgs.get(ts, 0) + 1
        k = brute.decode_payload(r["value"], brute.ASSET_FIELDS)["id"]
        if k is not None:
            exact.setdefault(ts, set()).add(k)
    got = {r["hour"]: r for r in topics.approx_distinct_assets_per_hour(spark, data_dir).collect()}
    assert set(got) == set(msgs)
    for hour, r in got.items():
        assert r["messages"] == msgs[hour]
        n = len(exact.get(hour, ()))
        assert abs(r["distinct_ids"] - n) <= 0.05 * n


def _rank_ok(values, reported, q, tol_rows):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return ranks and min(abs(r - target) for r in ranks) <= max(tol_rows, 0)


def test_late_lag_quantiles_are_observed_values_near_the_rank(spark, data_dir):
    late = topics.late_tick_audit(spark, data_dir).collect()
    got = topics.approx_late_lag_quantiles(spark, data_dir).collect()
    for r in got:
        vals = [x["lateness_seconds"] for x in late if x["topic"] == r["topic"]]
        assert r["late_messages"] == len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, r[col], q, 0.01 * len(vals)), (r["topic"], col)


def test_window_counts_sum_to_twice_the_ticks(spark, data_dir):
    counts = topics.window_tick_counts(spark, data_dir)
    assert counts.agg(F.sum("ticks")).first()[0] == 2 * tables.asset_messages(spark, data_dir).count()


def test_repartitioned_input_gives_the_same_windows(spark, small_dir):
    msgs = tables.asset_messages(spark, small_dir)
    a = window_aggregate(decode.decode_messages(msgs, ASSETS), ASSETS)
    b = window_aggregate(decode.decode_messages(msgs.repartition(7, "offset"), ASSETS), ASSETS)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_shares_sum_to_one_hundred(spark, small_dir):
    for df in [stores.exchange_market_share(spark, small_dir), dashboard.asset_market_cap_share(spark, small_dir)]:
        total = df.agg(F.sum("share_pct")).first()[0]
        if total is not None:
            assert math.isclose(total, 100.0, rel_tol=1e-9)


def test_bucketed_prefix_helpers_match_plain_windows(spark):
    rng = random.Random(7)
    rows = [(p, o, rng.randint(0, 50), float(rng.randint(0, 1000))) for p in range(3) for o in range(200)]
    df = spark.createDataFrame(rows, "part int, pos bigint, v int, t double")
    sums = running_sums(df.filter("part = 0"), "pos", ["v"], ["v_so_far"], bucket_width=7)
    w = Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    want = df.filter("part = 0").withColumn("want", F.sum("v").over(w))
    joined = sums.join(want, ["part", "pos", "v", "t"])
    assert joined.filter(F.col("v_so_far") != F.col("want")).isEmpty() and joined.count() == 200
    mx = running_max_before(df, ["part"], "pos", "t", "seen", "again", bucket_width=9)
    w2 = Window.partitionBy("part").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    want2 = df.withColumn("want", F.max("t").over(w2))
    j2 = mx.join(want2, ["part", "pos", "v", "t"])
    assert j2.count() == 600
    assert j2.filter(~F.col("seen").eqNullSafe(F.col("want"))).isEmpty()
    twice = df.unionByName(df.where("pos % 3 = 0"))
    assert running_max_before(twice, ["part"], "pos", "t", "seen", "again", bucket_width=9).where("again").count() == 3 * 67


def test_store_read_keeps_batch_id_wide(spark, small_dir, scratch_dir):
    back = topics.backfill_windows(spark, tables.asset_messages(spark, small_dir), ASSETS, scratch_dir)
    assert dict(back.dtypes)["batch_id"] == "bigint"
    assert dict(read_store(spark, scratch_dir, ASSETS.window_store_schema).dtypes)["batch_id"] == "bigint"


def test_windows_from_the_tick_table_equal_windows_from_the_topic(spark, small_dir, scratch_dir):
    ticks = topics.write_tick_table(tables.asset_messages(spark, small_dir), ASSETS, f"{scratch_dir}/ticks")
    assert ticks.count() == tables.asset_messages(spark, small_dir).count()
    from_table = window_aggregate(ticks.drop("hour"), ASSETS)
    from_topic = topics.asset_windows(spark, small_dir)
    assert from_table.exceptAll(from_topic).isEmpty() and from_topic.exceptAll(from_table).isEmpty()
    one_hour = ticks.filter(F.col("hour") == ticks.agg(F.min("hour")).first()[0])
    assert "PartitionFilters: [isnotnull(hour" in one_hour._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("feed", [ASSETS, EXCHANGES], ids=["assets", "exchanges"])
def test_incremental_upserts_equal_one_compaction(spark, data_dir, scratch_dir, feed):
    store = tables.store(spark, data_dir, feed.name)
    ids = sorted(r["_id"] for r in store.select("_id").collect())
    cut = ids[len(ids) // 2]
    stores.upsert_compacted(spark, store.filter(F.col("_id") < cut), feed, f"{scratch_dir}/inc")
    stores.upsert_compacted(spark, store.filter(F.col("_id") >= cut), feed, f"{scratch_dir}/inc")
    incremental = stores.upsert_compacted(spark, store.filter(F.col("_id") >= cut), feed, f"{scratch_dir}/inc")
    whole = stores.upsert_compacted(spark, store, feed, f"{scratch_dir}/whole")
    assert incremental.count() == whole.count()
    assert incremental.exceptAll(whole).isEmpty() and whole.exceptAll(incremental).isEmpty()
