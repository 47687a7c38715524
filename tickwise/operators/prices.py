"""Price bars per minute, and how risky an asset's prices have been."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.times import minute_of
from tickwise.operators.windows import TICK_ORDER


def price_bars(ticks: DataFrame) -> DataFrame:
    """First, highest, lowest and last price per ``id`` and UTC minute, and the number of ticks.

    Ticks without an id or a finite price are left out, and minutes without ticks have no
    row.  All values are combined before the shuffle.
    """
    price, order = F.col("priceUsd"), F.struct(*TICK_ORDER)
    usable = F.col("id").isNotNull() & (F.abs(price) < float("inf"))  # NaN is greater than infinity
    return ticks.filter(usable).groupBy("id", minute_of(F.col("timestamp")).alias("minute")).agg(
        F.min_by(price, order).alias("open"), F.max(price).alias("high"), F.min(price).alias("low"),
        F.max_by(price, order).alias("close"), F.count("*").alias("ticks"))


def price_risk(bars: DataFrame) -> DataFrame:
    """Per ``id``: number of bars and minute returns, the returns' volatility, and the deepest fall in percent.

    A return is the logarithm of a close over the close one minute earlier.  A fall is
    measured from the highest close so far, across gaps.  Bars that close at zero or below are left out.
    """
    in_order = Window.partitionBy("id").orderBy("minute")
    close, before = F.col("close"), F.lag(F.struct("minute", "close")).over(in_order)
    peak = F.max("close").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    follows = F.unix_seconds("minute") - F.unix_seconds("before.minute") == 60
    steps = bars.filter(close > 0).select("id", "minute", "close", before.alias("before"), peak.alias("peak"))
    return steps.select(
        "id", F.when(follows, F.ln("close") - F.ln("before.close")).alias("return"),
        (100 * (1 - close / F.col("peak"))).alias("fall"),
    ).groupBy("id").agg(
        F.count("*").alias("bars"), F.count("return").alias("returns"),
        F.stddev_samp("return").alias("volatility"), F.max("fall").alias("max_drawdown_pct"))
