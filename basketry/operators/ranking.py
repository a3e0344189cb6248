"""Running totals inside very large groups without one task per group.

A window ``partitionBy(group).orderBy(pos)`` sends a whole group to one task,
so a file or upload holding a third of all rows would run on one core. Here
positions are cut into fixed-size buckets: each bucket's total is a small
aggregate, a window over those totals gives every bucket its offset, and
the running total inside a bucket is a window bounded by the bucket size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 1 << 16


def running_total(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    bucket_size: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows of the same group
    whose ``order_col`` is at most this row's (``order_col`` unique per group)."""
    keyed = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_size)))
    per_bucket = keyed.groupBy(*group_cols, "_bucket").agg(F.sum(value_col).alias("_bucket_sum"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_bucket.select(
        *group_cols,
        "_bucket",
        F.coalesce(F.sum("_bucket_sum").over(before), F.lit(0)).alias("_offset"),
    )
    inside = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        keyed.join(offsets, [*group_cols, "_bucket"])
        .withColumn(out_col, (F.col("_offset") + F.sum(value_col).over(inside)).cast("bigint"))
        .drop("_bucket", "_offset")
    )
