"""Physical plans keep the shape the jobs are designed for."""

import pytest

from tickwise.plans import stores, topics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_aggregate_shuffles_once(spark, small_dir):
    plan = _plan(topics.asset_windows(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Expand" in plan


def test_newest_rows_is_a_top_k(spark, small_dir):
    plan = _plan(stores.newest_asset_rows(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_key_only_decode_reads_two_columns(spark, small_dir):
    df = topics.asset_message_counts(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<timestamp:timestamp,value:binary>" in plan
    assert "from_json(StructField(id,StringType,true)" in plan


def test_current_state_combines_map_side(spark, small_dir):
    plan = _plan(stores.asset_current_state(spark, small_dir))
    assert "partial_max_by" in plan


def test_window_aggregate_combines_map_side(spark, small_dir):
    plan = _plan(topics.asset_windows(spark, small_dir))
    assert "partial_min_by" in plan and "partial_avg" in plan
