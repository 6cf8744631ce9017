"""Time-series and ranking views over the monthly fact.

Every view first regroups the fact to its own grain (a partial aggregate), so
the windows below run over one row per month and group, never over ledger
lines.  Calendar neighbours are found with range frames over a month index
(``year * 12 + month``), so a missing month is simply absent from the frame
instead of being mistaken for the previous row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions import ratio
from marginlens.operators.facts import diff, rollup_sums
from marginlens.operators.reports import margin_by_market_state, monthly_market_cogs_performance

RATIO_TYPE = "decimal(38,6)"


def month_index(c: str = "order_month") -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return (F.year(c) * 12 + F.month(c)).cast("int")


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_month").isNotNull())


def product_mix_shift(fact: DataFrame) -> DataFrame:
    """Each product's share of its line's monthly sales and its change from the month before."""
    s = rollup_sums(_dated(fact), ["order_month", "product_line", "product"], ["sales"])
    line = Window.partitionBy("order_month", "product_line")
    with_share = s.withColumn("line_sales", F.sum("sales").over(line).cast("decimal(38,2)")).withColumn(
        "share", ratio("sales", "line_sales")
    )
    prev = Window.partitionBy("product_line", "product").orderBy(month_index()).rangeBetween(-1, -1)
    return with_share.withColumn("prev_share", F.max("share").over(prev)).select(
        "order_month",
        "product_line",
        "product",
        "sales",
        "line_sales",
        "share",
        "prev_share",
        (F.col("share") - F.col("prev_share")).cast(RATIO_TYPE).alias("share_change"),
    )


def ytd_budget_attainment(fact: DataFrame) -> DataFrame:
    """Year-to-date sales and profit against budget per product line at every month."""
    measures = ["sales", "budget_sales", "profit", "budget_profit"]
    s = rollup_sums(_dated(fact), ["order_month", "product_line"], measures)
    ytd = Window.partitionBy("product_line", F.year("order_month")).orderBy("order_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = s.select(
        "order_month",
        "product_line",
        *[F.sum(m).over(ytd).cast("decimal(38,2)").alias(f"ytd_{m}") for m in measures],
    )
    return out.withColumn("sales_attainment", ratio("ytd_sales", "ytd_budget_sales")).withColumn(
        "profit_attainment", ratio("ytd_profit", "ytd_budget_profit")
    )


def rolling_three_month_margin(fact: DataFrame) -> DataFrame:
    """Margin per product line and market over the current and two preceding calendar months."""
    s = rollup_sums(_dated(fact), ["order_month", "product_line", "market"], ["sales", "profit"])
    frame = Window.partitionBy("product_line", "market").orderBy(month_index()).rangeBetween(-2, 0)
    out = s.select(
        "order_month",
        "product_line",
        "market",
        F.sum("sales").over(frame).cast("decimal(38,2)").alias("sales_3m"),
        F.sum("profit").over(frame).cast("decimal(38,2)").alias("profit_3m"),
        F.count(F.lit(1)).over(frame).cast("int").alias("months_present"),
    )
    return out.select(
        "order_month",
        "product_line",
        "market",
        "sales_3m",
        "profit_3m",
        ratio("profit_3m", "sales_3m").alias("margin_3m"),
        "months_present",
    )


def top_cogs_overruns(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` market-month-line cells with the largest COGS overrun against plan.

    A global sort followed by a limit plans as a per-partition top-k and a
    merge of ``k`` rows per partition, so no task sees more than its own
    share of cells; the rank is numbered over the final ``k`` rows only.
    """
    cells = monthly_market_cogs_performance(fact).where(F.col("cogs_variance").isNotNull())
    order = [
        F.col("cogs_variance").desc(),
        F.col("order_month").asc_nulls_last(),
        F.col("product_line").asc_nulls_last(),
        F.col("market").asc_nulls_last(),
    ]
    top = cells.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "order_month",
        "product_line",
        "market",
        "total_cogs",
        "total_budget_cogs",
        "cogs_variance",
    )


def state_margin_rank(fact: DataFrame) -> DataFrame:
    """States ranked by margin within their market, best first, NULL margins last."""
    r = margin_by_market_state(fact).select("market", "state", "sales", "margin")
    w = Window.partitionBy("market").orderBy(F.col("margin").desc_nulls_last())
    return r.withColumn("margin_rank", F.rank().over(w).cast("int"))


def sales_rollup_subtotals(fact: DataFrame) -> DataFrame:
    """Sales, COGS and profit by market and state, market subtotals and a grand total.

    The fact is first reduced to one row per market and state; the rollup
    then expands only those rows.
    """
    by_state = rollup_sums(fact, ["market", "state"], ["sales", "cogs", "profit"])
    rolled = by_state.rollup("market", "state").agg(
        *[F.sum(m).cast("decimal(38,2)").alias(m) for m in ["sales", "cogs", "profit"]],
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "state").when(F.col("_gid") == 1, "market").otherwise("total")
    return rolled.select(
        level.alias("level"),
        "market",
        "state",
        "sales",
        "cogs",
        "profit",
        ratio("profit", "sales").alias("margin"),
    )


def _money_times_ratio(money: Column, rate: Column) -> Column:
    """``money * rate`` rounded half away from zero to cents, with one rounding.

    The whole part of the rate gives an exact number of cents, so only the
    product with its fraction, which has the same sign, needs rounding.
    """
    narrow = money.cast("decimal(20,2)")
    whole = F.when(rate < 0, F.ceil(rate)).otherwise(F.floor(rate)).cast("decimal(17,0)")
    fraction = (rate - whole).cast("decimal(7,6)")
    return (narrow * whole + F.round(narrow * fraction, 2)).cast("decimal(38,2)")


def profit_variance_drivers(fact: DataFrame) -> DataFrame:
    """Split each line's monthly profit miss into a volume effect and a rate effect."""
    s = rollup_sums(fact, ["order_month", "product_line"], ["sales", "budget_sales", "profit", "budget_profit"])
    out = s.select(
        "order_month",
        "product_line",
        "sales",
        "budget_sales",
        diff("profit", "budget_profit").alias("profit_variance"),
        ratio("profit", "sales").alias("actual_margin"),
        ratio("budget_profit", "budget_sales").alias("budget_margin"),
    )
    out = out.withColumn(
        "volume_effect", _money_times_ratio(F.col("sales") - F.col("budget_sales"), F.col("budget_margin"))
    ).withColumn(
        "rate_effect", _money_times_ratio(F.col("sales"), F.col("actual_margin") - F.col("budget_margin"))
    )
    residual = (F.col("profit_variance") - F.col("volume_effect") - F.col("rate_effect")).cast("decimal(38,2)")
    return out.select(
        "order_month",
        "product_line",
        "profit_variance",
        "actual_margin",
        "budget_margin",
        "volume_effect",
        "rate_effect",
        residual.alias("residual"),
    )


def cogs_overrun_concentration(fact: DataFrame) -> DataFrame:
    """How a line's monthly COGS overrun spreads over its products."""
    s = rollup_sums(fact, ["order_month", "product_line", "product"], ["cogs", "budget_cogs"])
    line = Window.partitionBy("order_month", "product_line")
    with_line = s.withColumn("cogs_variance", diff("cogs", "budget_cogs")).withColumn(
        "line_cogs_variance",
        diff(F.sum("cogs").over(line).cast("decimal(38,2)"), F.sum("budget_cogs").over(line).cast("decimal(38,2)")),
    )
    ranked = Window.partitionBy("order_month", "product_line").orderBy(F.col("cogs_variance").desc_nulls_last())
    return with_line.select(
        "order_month",
        "product_line",
        "product",
        "cogs_variance",
        "line_cogs_variance",
        ratio("cogs_variance", "line_cogs_variance").alias("overrun_share"),
        F.rank().over(ranked).cast("int").alias("product_rank"),
    )


def month_over_month_growth(fact: DataFrame) -> DataFrame:
    """Each line's sales change against the previous month and the same month a year before."""
    s = rollup_sums(_dated(fact), ["order_month", "product_line"], ["sales"])
    by_line = Window.partitionBy("product_line").orderBy(month_index())
    out = s.withColumn("prev_month_sales", F.max("sales").over(by_line.rangeBetween(-1, -1))).withColumn(
        "prev_year_sales", F.max("sales").over(by_line.rangeBetween(-12, -12))
    )
    return out.select(
        "order_month",
        "product_line",
        "sales",
        "prev_month_sales",
        "prev_year_sales",
        ratio(diff("sales", "prev_month_sales"), "prev_month_sales").alias("mom_growth"),
        ratio(diff("sales", "prev_year_sales"), "prev_year_sales").alias("yoy_growth"),
    )


def budget_miss_streaks(fact: DataFrame) -> DataFrame:
    """Runs of consecutive calendar months in which a line's sales stayed below budget.

    Gaps and islands: among missing months, consecutive months share the
    difference between their month index and their position in the line.
    """
    s = rollup_sums(_dated(fact), ["order_month", "product_line"], ["sales", "budget_sales"])
    misses = s.where(
        F.col("sales").isNotNull() & F.col("budget_sales").isNotNull() & (F.col("sales") < F.col("budget_sales"))
    )
    position = F.row_number().over(Window.partitionBy("product_line").orderBy("order_month"))
    islands = misses.withColumn("_island", month_index() - position)
    return islands.groupBy("product_line", "_island").agg(
        F.min("order_month").alias("start_month"),
        F.max("order_month").alias("end_month"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.sum(F.col("budget_sales") - F.col("sales")).cast("decimal(38,2)").alias("total_shortfall"),
    ).drop("_island")


def margin_erosion_trend(fact: DataFrame, keys: list[str] = ["product_line", "market"]) -> DataFrame:
    """Whether margin is eroding structurally, per product line and market.

    Monthly margin is Σprofit÷Σsales per month.  ``slope_per_year`` is the
    least-squares slope of monthly margin against the month index, times
    twelve; ``first_year_margin`` and ``last_year_margin`` are Σprofit÷Σsales
    over the first and last twelve calendar months of the series, and
    ``margin_change`` their difference.  A series is ``eroding`` when both
    the slope and the change are negative.
    """
    s = rollup_sums(_dated(fact), ["order_month", *keys], ["sales", "profit"]).withColumn("_idx", month_index())
    s = s.withColumn("_m", ratio("profit", "sales").cast("double"))
    bounds = Window.partitionBy(*keys)
    s = s.withColumn("_lo", F.min("_idx").over(bounds)).withColumn("_hi", F.max("_idx").over(bounds))
    first = F.col("_idx") < F.col("_lo") + 12
    last = F.col("_idx") > F.col("_hi") - 12
    out = s.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.min("order_month").alias("first_month"),
        F.max("order_month").alias("last_month"),
        (F.regr_slope("_m", "_idx") * F.lit(12.0)).alias("slope_per_year"),
        F.sum(F.when(first, F.col("profit"))).cast("decimal(38,2)").alias("_fp"),
        F.sum(F.when(first, F.col("sales"))).cast("decimal(38,2)").alias("_fs"),
        F.sum(F.when(last, F.col("profit"))).cast("decimal(38,2)").alias("_lp"),
        F.sum(F.when(last, F.col("sales"))).cast("decimal(38,2)").alias("_ls"),
    )
    out = out.withColumn("first_year_margin", ratio("_fp", "_fs")).withColumn("last_year_margin", ratio("_lp", "_ls"))
    change = (F.col("last_year_margin") - F.col("first_year_margin")).cast(RATIO_TYPE)
    return out.select(
        *keys,
        "months",
        "first_month",
        "last_month",
        "slope_per_year",
        "first_year_margin",
        "last_year_margin",
        change.alias("margin_change"),
        F.coalesce((F.col("slope_per_year") < 0) & (change < 0), F.lit(False)).alias("eroding"),
    )
