"""Running aggregates that do not funnel a whole ordering into one task.

A window function ordered over a whole table (or over one hot partition of
it) runs in a single task.  These helpers split the ordering column into
fixed-width buckets: each bucket is aggregated in its own task, the small
table of per-bucket totals is scanned in order to get each bucket's carry
from the buckets before it, and the carry is joined back.  The result is
the same as the plain window, but the work spreads across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def running_sums(
    df: DataFrame,
    order_col: str,
    value_cols: Sequence[str],
    out_cols: Sequence[str],
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add inclusive running sums of ``value_cols`` ordered by ``order_col``.

    ``order_col`` is an integer column.  Rows tied on it are summed in an
    arbitrary order among themselves, which only matters if they add
    non-zero values.
    """
    bucket = "_prefix_bucket"
    b = df.withColumn(bucket, F.floor(F.col(order_col) / bucket_width))
    local_w = Window.partitionBy(bucket).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = b.select("*", *[F.sum(v).over(local_w).alias(f"_local_{o}") for v, o in zip(value_cols, out_cols)])
    totals = b.groupBy(bucket).agg(*[F.sum(v).alias(f"_total_{o}") for v, o in zip(value_cols, out_cols)])
    carry_w = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        bucket,
        *[F.coalesce(F.sum(f"_total_{o}").over(carry_w), F.lit(0)).alias(f"_carry_{o}") for o in out_cols],
    )
    joined = local.join(carry, bucket)
    return joined.select(
        *df.columns,
        *[(F.col(f"_local_{o}") + F.col(f"_carry_{o}")).cast("bigint").alias(o) for o in out_cols],
    )


def running_max_before(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    repeat_col: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add the greatest ``value_col`` among earlier rows of the same partition.

    Earlier means a smaller ``order_col`` (an integer, unique per partition).
    The first row of each partition gets null.  ``repeat_col`` tells whether the row
    has the same ``order_col`` as the one before it.
    """
    bucket = "_prefix_bucket"
    b = df.withColumn(bucket, F.floor(F.col(order_col) / bucket_width))
    in_order = Window.partitionBy(*partition_cols, bucket).orderBy(order_col)
    local = b.select(
        "*", F.max(value_col).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("_local_max"),
        F.lag(order_col).over(in_order).eqNullSafe(F.col(order_col)).alias(repeat_col))
    totals = b.groupBy(*partition_cols, bucket).agg(F.max(value_col).alias("_bucket_max"))
    carry_w = Window.partitionBy(*partition_cols).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*partition_cols, bucket, F.max("_bucket_max").over(carry_w).alias("_carry_max"))
    joined = local.join(carry, [*partition_cols, bucket])
    return joined.select(*df.columns, F.greatest("_local_max", "_carry_max").alias(out_col), repeat_col)
