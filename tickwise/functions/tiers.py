"""Price tiers used to put assets of very different prices on one chart.

A price above 100 dollars is divided by its tier's divisor and the symbol
is relabelled with the divisor, e.g. ``(AUR) * 400``.  Prices from 50 up
to (not including) 100 are shown unscaled.  A price of exactly 100 falls
between the two rules and is dropped, as the dashboard always did.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound (inclusive) of each scaled tier and its divisor, lowest first;
# prices above the last bound use TOP_DIVISOR.  Lower bounds are exclusive.
TIER_BOUNDS = [(1000, 10), (10000, 100), (20000, 200), (30000, 300), (40000, 400), (50000, 500)]
TOP_DIVISOR = 600
UNSCALED_FROM = 50
SCALED_ABOVE = 100


def price_divisor(price: Column, keep_boundary: bool = False) -> Column:
    """Divisor of the price's tier; null for prices the chart leaves out."""
    expr = F.when(price.isNull() | F.isnan(price) | (price < UNSCALED_FROM), F.lit(None))
    expr = expr.when(price < SCALED_ABOVE, F.lit(1))
    if keep_boundary:
        expr = expr.when(price == SCALED_ABOVE, F.lit(1))
    else:
        expr = expr.when(price == SCALED_ABOVE, F.lit(None))
    for bound, divisor in TIER_BOUNDS:
        expr = expr.when(price <= bound, F.lit(divisor))
    return expr.otherwise(F.lit(TOP_DIVISOR)).cast("int")


def tier_label(symbol: Column, divisor: Column) -> Column:
    """``(SYMBOL) * divisor`` for scaled rows; the symbol itself otherwise."""
    return F.when(
        divisor > 1,
        F.concat(F.lit("("), symbol, F.lit(") * "), divisor.cast("string")),
    ).otherwise(symbol)
