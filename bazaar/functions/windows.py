"""Running aggregates that stay parallel when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_bucket(ts: str) -> Column:
    return F.date_trunc("hour", F.col(ts))


def _running(df: DataFrame, keys: list[str], order: list[str], value: str, bucket: Column, out: str, how: str) -> DataFrame:
    agg = F.sum if how == "sum" else F.max
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(*keys, "_bucket").agg(agg(value).alias("_bucket_total"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"_o_{k}") for k in keys],
        F.col("_bucket").alias("_o_bucket"),
        agg("_bucket_total").over(before).alias("_offset"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys] + [F.col("_bucket") == F.col("_o_bucket")]
    joined = b.join(offsets, cond)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = agg(value).over(within)
    if how == "sum":
        result = F.coalesce(F.col("_offset"), F.lit(0)) + inside
    else:
        result = F.greatest(F.col("_offset"), inside)
    return joined.select(*df.columns, result.alias(out))


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: str, bucket: Column, out: str) -> DataFrame:
    """Running sum of `value` per key in `order`, as a two-level prefix sum.

    A single window per key would put every row of a hot key in one task. Here
    rows are first summed per (key, bucket), where the bucket is monotone in
    the order (an hour of the timestamp, say); a running sum over those few
    bucket totals gives each bucket's starting offset, and the running sum
    inside each (key, bucket) adds to it. The work spreads over all buckets
    of a key and the result equals the single-window running sum.
    """
    return _running(df, keys, order, value, bucket, out, "sum")


def running_max(df: DataFrame, keys: list[str], order: list[str], value: str, bucket: Column, out: str) -> DataFrame:
    """Running maximum of `value` per key in `order`, two-level like `running_sum` (NULLs ignored)."""
    return _running(df, keys, order, value, bucket, out, "max")
