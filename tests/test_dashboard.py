"""The timed refresh produces the same datasets as the individual jobs."""

import math

from pyspark.sql import functions as F

from tickwise.functions.schemas import EXCHANGES
from tickwise.operators import boards, history, panels
from tickwise.plans import dashboard
from tickwise.sources import tables


def _rows(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in r))
    return sorted(out, key=repr)


def test_refresh_panels_match_the_jobs(spark, small_dir):
    long = dashboard.dashboard_refresh(spark, small_dir).cache()
    log = tables.refresh_log(spark, small_dir)
    last = history.latest_refreshes(log, 1).first()
    at = last["refreshed_at"]

    hist = dashboard.snapshot_history(spark, small_dir)
    series = long.filter(F.col("panel") == "asset_price_series")
    assert _rows(series, ["label", "snapshot_ts", "value"]) == _rows(
        hist.select(F.col("symbol").alias("label"), "snapshot_ts", F.col("priceUsd").alias("value")),
        ["label", "snapshot_ts", "value"])

    latest = history.latest_slice(hist)
    for panel, column in [("asset_volume", "volumeUsd24Hr"), ("asset_change", "changePercent24Hr"),
                          ("asset_vwap", "vwap24Hr")]:
        got = long.filter(F.col("panel") == panel)
        want = latest.select("pos", F.col("name").alias("label"), F.col(column).alias("value"))
        assert _rows(got, ["pos", "label", "value"]) == _rows(want, ["pos", "label", "value"])

    ex_store = boards.visible_at(tables.exchange_store(spark, small_dir), at)
    filled = panels.fill_board(boards.board(ex_store, EXCHANGES, 200))
    want_vol = panels.exchange_volume(filled).select(F.col("name").alias("label"), F.col("volumeUsd").alias("value"))
    got_vol = long.filter(F.col("panel") == "exchange_volume")
    assert _rows(got_vol, ["label", "value"]) == _rows(want_vol, ["label", "value"])
    share = long.filter(F.col("panel") == "exchange_market_share").agg(F.sum("share_pct")).first()[0]
    assert share is None or math.isclose(share, 100.0, rel_tol=1e-9)
