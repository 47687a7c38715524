"""Screening and rescaling of the asset board for the price chart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.tiers import price_divisor, tier_label

# Wrapped copies of the leading asset, left off the chart.
WRAPPED_SYMBOLS = ["WBTC", "BTCB"]
MIN_PRICE = 50


def screen_assets(board: DataFrame) -> DataFrame:
    """Keep rows whose symbol is not a wrapped copy and whose price is at least 50."""
    symbol, price = F.col("symbol"), F.col("priceUsd")
    return board.filter(
        (symbol.isNull() | ~symbol.isin(*WRAPPED_SYMBOLS))
        & price.isNotNull() & ~F.isnan(price) & (price >= MIN_PRICE)
    )


def rescale_prices(screened: DataFrame, keep_boundary: bool = False) -> DataFrame:
    """Divide each price by its tier's divisor and label the symbol with it.

    Adds ``divisor``.  A price of exactly 100 is dropped unless
    ``keep_boundary`` is set, in which case it stays unscaled.
    """
    with_div = screened.withColumn("divisor", price_divisor(F.col("priceUsd"), keep_boundary))
    kept = with_div.filter(F.col("divisor").isNotNull())
    return kept.withColumns({
        "priceUsd": F.col("priceUsd") / F.col("divisor"),
        "symbol": tier_label(F.col("symbol"), F.col("divisor")),
    })


def screen_and_rescale(board: DataFrame, keep_boundary: bool = False) -> DataFrame:
    return rescale_prices(screen_assets(board), keep_boundary)
