"""Time-series and ranking jobs over the typed feed's monthly fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginlens.operators import trends
from marginlens.plans.reporting import typed_fact


def product_mix_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's share of its line's monthly sales and how it moved."""
    return trends.product_mix_shift(typed_fact(spark, base_dir))


def ytd_budget_attainment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-to-date sales and profit against budget per product line."""
    return trends.ytd_budget_attainment(typed_fact(spark, base_dir))


def rolling_three_month_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-calendar-month margin per product line and market."""
    return trends.rolling_three_month_margin(typed_fact(spark, base_dir))


def top_cogs_overruns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten market-month-line cells with the largest COGS overrun."""
    return trends.top_cogs_overruns(typed_fact(spark, base_dir), 10)


def state_margin_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """States ranked by margin within their market."""
    return trends.state_margin_rank(typed_fact(spark, base_dir))


def sales_rollup_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, COGS and profit with market subtotals and a grand total."""
    return trends.sales_rollup_subtotals(typed_fact(spark, base_dir))


def profit_variance_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit misses split into volume and rate effects."""
    return trends.profit_variance_drivers(typed_fact(spark, base_dir))


def cogs_overrun_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each line's monthly COGS overrun spreads over its products."""
    return trends.cogs_overrun_concentration(typed_fact(spark, base_dir))


def month_over_month_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales growth against the previous month and the same month a year earlier."""
    return trends.month_over_month_growth(typed_fact(spark, base_dir))


def budget_miss_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive months with sales below budget."""
    return trends.budget_miss_streaks(typed_fact(spark, base_dir))


def margin_erosion_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Structural margin erosion per product line and market."""
    return trends.margin_erosion_trend(typed_fact(spark, base_dir))
