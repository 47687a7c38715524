"""The datasets behind the dashboard's eight charts, and related shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_SHARE_PERCENT = 1
TOP_RANK = 20


def fill_board(board: DataFrame) -> DataFrame:
    """Replace nulls with 0 in number columns and with "0" in text columns; NaN stays."""
    zero = F.lit("0")
    return board.select(*(
        F.coalesce(f.name, zero.cast(f.dataType)).alias(f.name) if isinstance(f.dataType, (T.NumericType, T.StringType))
        else F.col(f.name) for f in board.schema))


def share_of_total(grouped: DataFrame, value: str) -> DataFrame:
    """Add ``share_pct``: the value over the sum of all rows, times 100.

    The total is a scalar subquery; a zero or null total gives null.
    """
    total = grouped.select(F.sum(value)).scalar()
    return grouped.withColumn("share_pct", F.try_divide(F.col(value), total) * 100)


def exchange_market_share(filled: DataFrame) -> DataFrame:
    """Each name's share of volume among exchanges holding at least 1 percent."""
    kept = filled.filter((F.col("percentTotalVolume") >= MIN_SHARE_PERCENT) & ~F.isnan("percentTotalVolume"))
    grouped = kept.groupBy("name").agg(F.sum("percentTotalVolume").alias("percentTotalVolume"))
    return share_of_total(grouped, "percentTotalVolume")


def exchange_volume(filled: DataFrame) -> DataFrame:
    """Volume of exchanges ranked 20 or better (a filter, not a top 20)."""
    return filled.filter(F.col("rank") <= TOP_RANK).select("exchangeId", "name", "volumeUsd")


def exchange_trading_pairs(filled: DataFrame) -> DataFrame:
    """Trading pairs of exchanges ranked 20 or better."""
    return filled.filter(F.col("rank") <= TOP_RANK).select("exchangeId", "name", "tradingPairs")


def asset_price_series(history: DataFrame) -> DataFrame:
    """Rescaled price per label over the history; a new label starts a new line."""
    return history.select("refresh_id", "id", "snapshot_ts", "symbol", "priceUsd")


def market_cap_share(slice_rows: DataFrame) -> DataFrame:
    """Each name's share of market capitalisation within the slice."""
    grouped = slice_rows.groupBy("name").agg(F.sum("marketCapUsd").alias("marketCapUsd"))
    return share_of_total(grouped, "marketCapUsd")


def slice_column(slice_rows: DataFrame, column: str) -> DataFrame:
    """``pos, name`` and one measure of each slice row, for a bar chart."""
    return slice_rows.select("pos", "name", column)


def market_cap_share_by_snapshot(replay: DataFrame) -> DataFrame:
    """Per refresh and name, the share of that refresh's market capitalisation."""
    grouped = replay.groupBy("refresh_id", "snapshot_ts", "name").agg(
        F.sum("marketCapUsd").alias("marketCapUsd"))
    total = F.sum("marketCapUsd").over(Window.partitionBy("refresh_id"))
    return grouped.withColumn("share_pct", F.try_divide(F.col("marketCapUsd"), total) * 100)
