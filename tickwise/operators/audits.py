"""Audits of topics and stores: ordering, lateness, repeats, hot keys, replays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.payloads import decode_record
from tickwise.functions.schemas import Feed
from tickwise.functions.times import hour_of, id_insert_second, id_insert_time, minute_of, seconds_between
from tickwise.operators.prefix import running_max_before

WATERMARK_SECONDS = 60


def with_seen(messages: DataFrame) -> DataFrame:
    """Add ``seen``, the newest record time among earlier offsets of the partition, and ``repeated``, for repeated offsets."""
    cols = messages.select("topic", "partition", "offset", "timestamp")
    return running_max_before(cols, ["topic", "partition"], "offset", "timestamp", "seen", "repeated")


def topic_partition_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: counts, offset range and gaps, time range, disorder."""
    seen = with_seen(messages)
    return seen.groupBy("topic", "partition").agg(
        F.count("*").alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count_if(~F.col("repeated"))).alias("missing_offsets"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.count_if(F.col("timestamp") < F.col("seen")).alias("out_of_order"),
    )


def late_ticks(messages: DataFrame, delay_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Messages older than the newest time already seen in their partition."""
    seen = with_seen(messages)
    lateness = seconds_between(F.col("timestamp"), F.col("seen"))
    late = seen.withColumn("lateness_seconds", lateness).filter(F.col("lateness_seconds") > 0)
    return late.select(
        "topic", "partition", "offset", "timestamp", "lateness_seconds",
        (F.col("lateness_seconds") > delay_seconds).alias("beyond_watermark"),
    )


def late_lag_quantiles(late: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 lateness per topic, from a mergeable sketch."""
    q = F.percentile_approx("lateness_seconds", [0.5, 0.9, 0.99], accuracy)
    return late.groupBy("topic").agg(F.count("*").alias("late_messages"), q.alias("_q")).select(
        "topic", "late_messages",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def repeated_payloads(messages: DataFrame) -> DataFrame:
    """Payloads published two or more times within a topic, with their spread.

    A first pass counts 64-bit payload hashes, so only hashes and counts are
    shuffled; the exact grouping on full payloads then runs on the messages
    whose hash repeats.  A hash collision only adds candidates, never
    changes a result.
    """
    nonempty = messages.filter(F.length("value") > 0).select(
        "topic", "partition", "timestamp", "value", F.xxhash64("value").alias("_h"))
    repeated = (nonempty.groupBy("topic", "_h").agg(F.count("*").alias("_n"))
                .filter(F.col("_n") > 1).select("topic", "_h"))
    candidates = nonempty.join(repeated, ["topic", "_h"], "left_semi")
    groups = candidates.groupBy("topic", "_h", "value").agg(
        F.count("*").alias("copies"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count_distinct("partition").alias("partitions"),
    )
    return groups.filter(F.col("copies") > 1).select(
        "topic", "value", "copies", "first_timestamp", "last_timestamp", "partitions")


def message_counts(messages: DataFrame, feed: Feed) -> DataFrame:
    """Messages per decoded key, share of the topic, first and last record time.

    The count and time bounds combine map-side, so a hot key costs no more
    than any other; the topic total is a scalar subquery.
    """
    key = decode_record(F.col("value").cast("string"), feed).getField(feed.key)
    keyed = messages.select(key.alias(feed.key), "timestamp")
    total = messages.select(F.count("*")).scalar()
    return keyed.groupBy(feed.key).agg(
        F.count("*").alias("messages"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    ).select(feed.key, "messages", (F.col("messages") / total).alias("share"),
             "first_timestamp", "last_timestamp")


def distinct_keys_per_hour(ticks: DataFrame, feed: Feed, rsd: float = 0.01) -> DataFrame:
    """Messages and approximate distinct non-null keys per UTC hour of record time."""
    hourly = ticks.select(hour_of(F.col("timestamp")).alias("hour"), feed.key)
    return hourly.groupBy("hour").agg(
        F.count("*").alias("messages"),
        F.approx_count_distinct(feed.key, rsd).alias("distinct_ids"),
    )


def store_write_delay(store: DataFrame, feed_name: str) -> DataFrame:
    """Seconds from window end to insertion: rows, min, mean and max."""
    delay = (id_insert_second(F.col("_id")) * 1_000_000 - F.unix_micros("window_end")) / F.lit(1_000_000.0)
    rows = store.filter(F.col("window_end").isNotNull()).select(delay.alias("delay"))
    return rows.agg(
        F.count("*").alias("rows"),
        F.min("delay").alias("min_delay"),
        F.avg("delay").alias("mean_delay"),
        F.max("delay").alias("max_delay"),
    ).select(F.lit(feed_name).alias("feed"), "*")


def store_batch_sizes(store: DataFrame, feed_name: str) -> DataFrame:
    """Rows, insertion span and distinct windows per stored batch id."""
    ins = id_insert_time(F.col("_id"))
    return store.groupBy("batch_id").agg(
        F.count("*").alias("rows"),
        F.min(ins).alias("first_inserted"),
        F.max(ins).alias("last_inserted"),
        F.count_distinct("window_end").alias("windows"),
    ).select(F.lit(feed_name).alias("feed"), "batch_id", "rows", "first_inserted", "last_inserted", "windows")


def store_replay_duplicates(store: DataFrame, feed: Feed) -> DataFrame:
    """Groups of store rows equal in every column but the document id.

    As for payloads, a first pass shuffles only 64-bit hashes of the rows;
    the exact grouping runs on rows whose hash repeats.
    """
    same = [c for c in store.columns if c != "_id"]
    hashed = store.withColumn("_h", F.xxhash64(*[F.col(c) for c in same]))
    repeated = (hashed.groupBy("_h").agg(F.count("*").alias("_n"))
                .filter(F.col("_n") > 1).select("_h"))
    candidates = hashed.join(repeated, "_h", "left_semi")
    groups = candidates.groupBy(*same).agg(
        F.min("_id").alias("first_id"), F.max("_id").alias("last_id"), F.count("*").alias("copies"))
    return groups.filter(F.col("copies") > 1).select(
        F.lit(feed.name).alias("feed"), "first_id", "last_id",
        F.col(feed.key).alias("key_value"), "batch_id", "window_start", "copies")


def store_gaps(store: DataFrame, feed: Feed, slide_seconds: int = 5) -> DataFrame:
    """Per key: stored window starts and how many slide steps between them are missing.

    The expected windows of a key are every ``slide_seconds`` step from its
    first to its last stored window start; rows without a window start are
    left out.  All counts combine map-side, so a hot key costs no extra.
    """
    rows = store.filter(F.col("window_start").isNotNull())
    per_key = rows.groupBy(feed.key).agg(
        F.min("window_start").alias("first_window_start"),
        F.max("window_start").alias("last_window_start"),
        F.count_distinct("window_start").alias("stored_windows"),
    )
    span = (F.unix_seconds("last_window_start") - F.unix_seconds("first_window_start"))
    expected = F.floor(span / slide_seconds).cast("bigint") + 1
    return per_key.select(
        F.lit(feed.name).alias("feed"), F.col(feed.key).alias("key_value"),
        "first_window_start", "last_window_start", "stored_windows",
        (expected - F.col("stored_windows")).alias("missing_windows"),
    )


def feed_freshness(messages: DataFrame, store: DataFrame, feed_name: str) -> DataFrame:
    """Per minute, how far the newest stored window lay behind the newest record.

    Both inputs are reduced to one row a minute before the shuffle; the running
    maximum then goes over minutes, not over messages or stored rows.
    """
    nothing = F.lit(None).cast("timestamp")
    seen = messages.select(minute_of(F.col("timestamp")).alias("minute"), F.col("timestamp").alias("record"), nothing.alias("end"))
    stored = store.select(minute_of(id_insert_time(F.col("_id"))).alias("minute"), nothing.alias("record"), F.col("window_end").alias("end"))
    minutes = seen.unionByName(stored).groupBy("minute").agg(F.max("record").alias("record"), F.max("end").alias("end"))
    so_far = Window.partitionBy(F.lit(feed_name)).orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return minutes.select(
        F.lit(feed_name).alias("feed"), "minute", F.max("record").over(so_far).alias("newest_record"),
        F.max("end").over(so_far).alias("newest_window_end"),
    ).withColumn("lag_seconds", seconds_between(F.col("newest_window_end"), F.col("newest_record")))


def newest_per_window(store: DataFrame, feed: Feed, fields: list[str]) -> DataFrame:
    """Per key and window start, ``fields`` of the stored row with the greatest ``_id``."""
    row = F.max_by(F.struct(*fields), F.col("_id")).alias("_row")
    return store.groupBy(feed.key, "window_start").agg(row).select(feed.key, "window_start", "_row.*")


def rank_periods(store: DataFrame, feed: Feed) -> DataFrame:
    """Unbroken periods in which a key held one rank over its stored windows.

    Rows without key or window start are left out, as are windows whose newest row has
    no rank.  Missing windows do not end a period.
    """
    key = F.col(feed.key)
    ranks = newest_per_window(store.filter(key.isNotNull() & F.col("window_start").isNotNull()), feed, ["rank"])
    per_key = Window.partitionBy(feed.key)
    in_order = per_key.orderBy("window_start")
    numbered = ranks.filter("rank is not null").select(
        key.alias("key_value"), "rank", "window_start", F.lag("rank").over(in_order).alias("before"),
        F.row_number().over(in_order).alias("nth"), F.count("*").over(per_key).alias("all"))
    starts = Window.partitionBy("key_value").orderBy("window_start")
    return numbered.filter(~F.col("rank").eqNullSafe(F.col("before"))).select(
        F.lit(feed.name).alias("feed"), "key_value", "rank", F.col("window_start").alias("valid_from"),
        F.lead("window_start").over(starts).alias("valid_to"),
        (F.coalesce(F.lead("nth").over(starts), F.col("all") + 1) - F.col("nth")).cast("bigint").alias("windows"))


def window_faults(expected: DataFrame, store: DataFrame, messages: DataFrame, feed: Feed, tolerance: float = 1e-9) -> DataFrame:
    """Windows that the store lacks, holds with other values, or holds without ticks behind them.

    Only windows that the topic covers and a watermark has closed are compared.  Doubles
    may differ by ``tolerance`` relative to their size.
    """
    first, last = (messages.select(f("timestamp")).scalar() for f in (F.min, F.max))
    others = sorted(c for c in expected.columns if c not in (feed.key, "window_start"))
    doubles = {f.name for f in expected.schema if f.dataType.simpleString() == "double"}
    covered = (F.col("window_start") >= first) & (
        F.col("window_end") <= last - F.expr(f"INTERVAL {WATERMARK_SECONDS} SECONDS"))

    def side(windows: DataFrame, name: str) -> DataFrame:
        return windows.filter(covered).select(
            F.col("window_start").alias(f"{name}_start"), F.col(feed.key).alias(f"{name}_key"), F.struct(*others).alias(name))

    stored = newest_per_window(store.filter("window_start is not null and window_end is not null"), feed, others)
    a, b = F.col("expected"), F.col("stored")

    def same(column: str) -> Column:
        x, y = a[column], b[column]
        if column not in doubles:
            return x.eqNullSafe(y)
        size = F.greatest(F.abs(x), F.abs(y))
        return x.eqNullSafe(y) | F.coalesce((size < float("inf")) & (F.abs(x - y) <= tolerance * size), F.lit(False))

    differing = F.array_compact(F.array(*(F.when(~same(c), F.lit(c)) for c in others)))
    status = F.when(b.isNull(), "missing").when(a.isNull(), "unexpected").when(F.size(differing) > 0, "different")
    return side(expected, "expected").join(
        side(stored, "stored"), (F.col("expected_start") == F.col("stored_start"))
        & F.col("expected_key").eqNullSafe(F.col("stored_key")), "full_outer",
    ).select(
        F.lit(feed.name).alias("feed"), F.coalesce("expected_start", "stored_start").alias("window_start"),
        F.coalesce("expected_key", "stored_key").alias("key_value"), status.alias("status"),
        F.when(status == "different", differing).alias("different_columns"),
    ).filter("status is not null")
