"""Running totals over a whole table or huge groups, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one window orders, on average.
BUCKET_ROWS = 5_000


def with_total_before(df: DataFrame, group: str, keys: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of a row's ``group``.

    Rows are in a fixed random order, that of the hash of ``keys``.  A group is cut
    along this order into as many buckets as its size asks for; bucket sums give
    the offsets.  ``group`` must not be null.  Rows that tie are copies of one
    another in ``keys``, in any order.  Reruns over the same rows agree.
    """
    order = F.xxhash64(*keys, F.lit(17))
    buckets = df.groupBy(group).agg(F.ceil(F.count("*") / BUCKET_ROWS).alias("__buckets"))
    at = (F.shiftrightunsigned(F.col("__order"), 11) / F.lit(float(2**53)) * F.col("__buckets")).cast("long")
    placed = df.join(buckets, group).withColumn("__order", order).withColumn("__bucket", at)
    sums = placed.groupBy(group, "__bucket").agg(F.sum(value).alias("__sum"))
    earlier = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(group, "__bucket", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy(group, "__bucket").orderBy("__sorted", *keys).rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.join(offsets, [group, "__bucket"])
        .withColumn("__sorted", F.shiftrightunsigned("__order", 1))
        .withColumn(name, F.col("__offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("__bucket", "__buckets", "__order", "__sorted", "__offset")
    )
