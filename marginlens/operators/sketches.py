"""Bounded-memory estimates: distinct lines per month and sales quantiles.

Both are mergeable aggregates: each task builds a small sketch of its own
rows, and only sketches cross the shuffle, so a hot month or territory costs
no more memory than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.operators import cleaning

# HyperLogLog register count exponent: 2**14 registers, about 0.8% error.
HLL_LG_K = 14

# Months whose estimate falls below this are recounted exactly.
EXACT_BELOW = 2000


def distinct_per_group(rows: DataFrame, group: str, key: str, lg_k: int = HLL_LG_K, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Estimated distinct ``key`` values per ``group``, exact for small groups.

    A HyperLogLog sketch per group gives the estimate.  Groups whose estimate
    is below ``exact_below`` are recounted exactly: their distinct keys are
    few by construction, so the exact count stays cheap.
    """
    sketched = rows.groupBy(group).agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).alias("_est"))
    small = sketched.where(F.col("_est") < exact_below).select(group)
    exact = (
        rows.join(small, group, "left_semi")
        .groupBy(group, key)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    joined = sketched.join(exact, group, "left")
    return joined.select(group, F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias("est_lines"))


def approx_distinct_lines_by_month(raw: DataFrame) -> DataFrame:
    """Estimated distinct lines per order month over non-blank rows with a valid date."""
    rows = cleaning.drop_blank_rows(raw).select(
        "line_key", F.trunc(cleaning.parsed_dates()[0], "month").alias("order_month")
    ).where(F.col("order_month").isNotNull())
    return distinct_per_group(rows, "order_month", "line_key")


def approx_quantiles(df: DataFrame, group: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Row count, median and 90th percentile of ``value`` per ``group``.

    ``percentile_approx`` keeps a mergeable quantile summary per group; with
    ``accuracy`` 10000 the returned values are within 1/10000 of the exact
    rank and exact for small groups.
    """
    rows = df.where(F.col(value).isNotNull())
    q = F.percentile_approx(value, [0.5, 0.9], accuracy)
    out = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return out.select(
        group,
        "n_rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
    )


def approx_sales_quantiles_by_state(typed: DataFrame) -> DataFrame:
    """Median and 90th percentile of line sales per territory."""
    return approx_quantiles(typed, "state", "sales")
