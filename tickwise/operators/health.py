"""Producer health from the response log: rounds, successes and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.schemas import ASSETS, EXCHANGES
from tickwise.functions.times import seconds_between
from tickwise.operators.ingest import ACCEPTED, classify_responses, distinct_responses
from tickwise.operators.prefix import running_sums


def _outcomes(poll_log: DataFrame) -> DataFrame:
    """One slim row per response: outcome and record count instead of the body.

    Repeated log rows are exact copies, so each copy is classified where it
    is read and only the slim columns are shuffled to drop the copies.
    """
    cols = poll_log.select("poll_id", "feed", "started_at", "finished_at", "status", "body")
    slim = classify_responses(cols).select(
        "poll_id", "feed", "started_at", "finished_at", "status", "outcome",
        F.when(F.col("records").isNotNull(), F.size("records")).otherwise(F.lit(0)).alias("n_records"))
    return distinct_responses(slim)


def round_summaries(poll_log: DataFrame) -> DataFrame:
    """One row per polling round: elapsed seconds and which feeds succeeded."""
    ok = F.col("outcome") == ACCEPTED
    return _outcomes(poll_log).groupBy("poll_id").agg(
        seconds_between(F.min("started_at"), F.max("finished_at")).alias("elapsed_seconds"),
        F.bool_or(F.col("feed").eqNullSafe(EXCHANGES.name) & ok).alias("exchanges_ok"),
        F.bool_or(F.col("feed").eqNullSafe(ASSETS.name) & ok).alias("assets_ok"),
    )


def poll_round_health(poll_log: DataFrame) -> DataFrame:
    """Per round: elapsed time, feed successes and running totals so far."""
    rounds = round_summaries(poll_log).select(
        "poll_id", "elapsed_seconds", "exchanges_ok", "assets_ok",
        F.lit(1).alias("_one"),
        F.col("exchanges_ok").cast("int").alias("_ex"),
        F.col("assets_ok").cast("int").alias("_as"),
    )
    out = running_sums(
        rounds, "poll_id", ["_one", "_ex", "_as"],
        ["rounds_so_far", "exchange_successes_so_far", "asset_successes_so_far"],
    )
    return out.select(
        "poll_id", "elapsed_seconds", "exchanges_ok", "assets_ok",
        "rounds_so_far", "exchange_successes_so_far", "asset_successes_so_far",
    )


def poll_health_totals(poll_log: DataFrame) -> DataFrame:
    """The producer's final counters, in one row."""
    rounds = round_summaries(poll_log)
    return rounds.agg(
        F.count("*").alias("rounds"),
        F.count_if("exchanges_ok").alias("exchange_successes"),
        F.count_if("assets_ok").alias("asset_successes"),
        F.avg("elapsed_seconds").alias("mean_round_seconds"),
    )


def response_status_summary(poll_log: DataFrame) -> DataFrame:
    """Responses, records and mean latency per feed and outcome."""
    out = _outcomes(poll_log)
    return out.groupBy("feed", "outcome").agg(
        F.count("*").alias("responses"),
        F.sum("n_records").cast("bigint").alias("records"),
        F.avg(seconds_between(F.col("started_at"), F.col("finished_at"))).alias("mean_seconds"),
    )


def response_latency_percentiles(poll_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 latency per feed over responses with a status.

    ``percentile_approx`` returns observed values whose rank is within
    ``1/accuracy`` of the exact rank, from a mergeable sketch per partition.
    """
    resp = distinct_responses(poll_log.select("poll_id", "feed", "started_at", "finished_at", "status"))
    lat = resp.filter(F.col("status").isNotNull()).select(
        "feed", seconds_between(F.col("started_at"), F.col("finished_at")).alias("latency"))
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    return lat.groupBy("feed").agg(F.count("*").alias("responses"), q.alias("_q")).select(
        "feed", "responses",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"),
    )
