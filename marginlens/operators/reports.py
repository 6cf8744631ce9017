"""The six published reports, plus two regroupings in the same style.

Each report reads the monthly fact, regroups it to its own grain, and derives
ratios and variances from the group sums.  Ratios are divided once from sums
(see :func:`marginlens.functions.ratio`); a gap between two ratios subtracts
the already rounded ratios, as the published reports do.  The same
``budget_cogs_pct_sales`` name divides by actual sales in the cost and market
reports and by budget sales in the product-line and product reports, so every
report defines its own metrics rather than sharing a registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.functions import ratio
from marginlens.operators.facts import diff, rollup_sums

RATIO_TYPE = "decimal(38,6)"


def _gap(a: str, b: str):
    return (F.col(a) - F.col(b)).cast(RATIO_TYPE)


def budget_vs_actual_variance(fact: DataFrame) -> DataFrame:
    """Per month and product line: is a budget miss driven by revenue or by margin?"""
    s = rollup_sums(fact, ["order_month", "product_line"], ["sales", "budget_sales", "profit", "budget_profit"])
    return s.select(
        "order_month",
        "product_line",
        F.col("sales").alias("actual_sales"),
        "budget_sales",
        F.col("profit").alias("actual_profit"),
        "budget_profit",
        diff("sales", "budget_sales").alias("sales_variance"),
        ratio(diff("sales", "budget_sales"), "budget_sales").alias("sales_variance_pct"),
        diff("profit", "budget_profit").alias("profit_variance"),
        ratio(diff("profit", "budget_profit"), "budget_profit").alias("profit_variance_pct"),
        ratio("profit", "sales").alias("actual_margin"),
        ratio("budget_profit", "budget_sales").alias("budget_margin"),
    ).withColumn("margin_variance", _gap("actual_margin", "budget_margin"))


def cost_breakdown(fact: DataFrame) -> DataFrame:
    """Per product line and market: COGS, marketing and expenses as shares of sales."""
    s = rollup_sums(
        fact,
        ["product_line", "market"],
        ["sales", "cogs", "budget_cogs", "marketing", "total_expenses", "profit"],
    )
    total_cost = (F.col("cogs") + F.col("marketing") + F.col("total_expenses")).cast("decimal(38,2)")
    return s.select(
        "product_line",
        "market",
        "sales",
        "cogs",
        "budget_cogs",
        "marketing",
        "total_expenses",
        "profit",
        ratio("cogs", "sales").alias("cogs_pct_sales"),
        ratio("budget_cogs", "sales").alias("budget_cogs_pct_sales"),
        diff("cogs", "budget_cogs").alias("cogs_variance"),
        ratio(diff("cogs", "budget_cogs"), "sales").alias("cogs_variance_pct_sales"),
        ratio("marketing", "sales").alias("marketing_pct_sales"),
        ratio("total_expenses", "sales").alias("expense_pct_sales"),
        ratio(total_cost, "sales").alias("total_cost_pct_sales"),
    )


def monthly_product_line_performance(fact: DataFrame) -> DataFrame:
    """Per month and product line: margin and COGS rate against plan."""
    s = rollup_sums(
        fact,
        ["order_month", "product_line"],
        ["sales", "profit", "budget_sales", "budget_profit", "cogs", "budget_cogs"],
    )
    return (
        s.select(
            "order_month",
            "product_line",
            "sales",
            "profit",
            "budget_sales",
            "budget_profit",
            "cogs",
            "budget_cogs",
            ratio("profit", "sales").alias("margin"),
            ratio("budget_profit", "budget_sales").alias("budget_margin"),
            ratio("cogs", "sales").alias("cogs_pct_sales"),
            ratio("budget_cogs", "budget_sales").alias("budget_cogs_pct_sales"),
            diff("sales", "budget_sales").alias("sales_variance"),
            diff("profit", "budget_profit").alias("profit_variance"),
        )
        .withColumn("margin_variance", _gap("margin", "budget_margin"))
        .withColumn("cogs_variance", diff("cogs", "budget_cogs"))
        .withColumn("cogs_pct_variance", _gap("cogs_pct_sales", "budget_cogs_pct_sales"))
    )


def monthly_market_cogs_performance(fact: DataFrame) -> DataFrame:
    """Per month, product line and market present: where COGS ran over plan."""
    s = rollup_sums(fact, ["order_month", "product_line", "market"], ["sales", "cogs", "budget_cogs"])
    return s.select(
        "order_month",
        "product_line",
        "market",
        F.col("sales").alias("total_sales"),
        F.col("cogs").alias("total_cogs"),
        F.col("budget_cogs").alias("total_budget_cogs"),
        ratio("cogs", "sales").alias("cogs_pct_sales"),
        ratio("budget_cogs", "sales").alias("budget_cogs_pct_sales"),
        diff("cogs", "budget_cogs").alias("cogs_variance"),
        ratio(diff("cogs", "budget_cogs"), "sales").alias("cogs_variance_pct_sales"),
    )


def monthly_product_cogs_performance(fact: DataFrame) -> DataFrame:
    """Per month, product line and product present: where COGS ran over plan."""
    s = rollup_sums(
        fact,
        ["order_month", "product_line", "product"],
        ["sales", "budget_sales", "cogs", "budget_cogs", "profit"],
    )
    return s.select(
        "order_month",
        "product_line",
        "product",
        F.col("sales").alias("total_sales"),
        F.col("budget_sales").alias("total_budget_sales"),
        F.col("cogs").alias("total_cogs"),
        F.col("budget_cogs").alias("total_budget_cogs"),
        F.col("profit").alias("total_profit"),
        ratio("cogs", "sales").alias("cogs_pct_sales"),
        ratio("budget_cogs", "budget_sales").alias("budget_cogs_pct_sales"),
        ratio("profit", "sales").alias("margin"),
        diff("cogs", "budget_cogs").alias("cogs_variance"),
    )


def margin_by_market_state(fact: DataFrame) -> DataFrame:
    """Per market and state over the whole period: margin and cost rates."""
    s = rollup_sums(fact, ["market", "state"], ["sales", "profit", "cogs", "marketing", "total_expenses"])
    return s.select(
        "market",
        "state",
        "sales",
        "profit",
        "cogs",
        "marketing",
        "total_expenses",
        ratio("profit", "sales").alias("margin"),
        ratio("cogs", "sales").alias("cogs_pct_sales"),
        ratio("marketing", "sales").alias("marketing_pct_sales"),
        ratio("total_expenses", "sales").alias("expense_pct_sales"),
    )


def margin_by_product_type(fact: DataFrame) -> DataFrame:
    """Per product line, product type and type: margin and COGS rate from sums."""
    s = rollup_sums(
        fact,
        ["product_line", "product_type", "type"],
        ["sales", "cogs", "profit", "budget_sales", "budget_profit"],
    )
    return s.select(
        "product_line",
        "product_type",
        "type",
        "sales",
        "cogs",
        "profit",
        "budget_sales",
        "budget_profit",
        ratio("profit", "sales").alias("margin"),
        ratio("budget_profit", "budget_sales").alias("budget_margin"),
        ratio("cogs", "sales").alias("cogs_pct_sales"),
    )


def plan_variance_by_state_month(fact: DataFrame) -> DataFrame:
    """Per month, market and state: actual against plan in the four variance forms."""
    s = rollup_sums(
        fact,
        ["order_month", "market", "state"],
        ["sales", "budget_sales", "profit", "budget_profit"],
    )
    return s.select(
        "order_month",
        "market",
        "state",
        "sales",
        "budget_sales",
        "profit",
        "budget_profit",
        diff("sales", "budget_sales").alias("sales_variance"),
        ratio(diff("sales", "budget_sales"), "budget_sales").alias("sales_variance_pct"),
        ratio(diff("profit", "budget_profit"), "sales").alias("profit_variance_pct_sales"),
        (ratio("profit", "sales") - ratio("budget_profit", "budget_sales")).cast(RATIO_TYPE).alias("margin_variance"),
    )


# The six reports published as views, in publication order, with their builders.
REPORTS = {
    "budget_vs_actual_variance": budget_vs_actual_variance,
    "cost_breakdown": cost_breakdown,
    "monthly_product_line_performance": monthly_product_line_performance,
    "monthly_market_cogs_performance": monthly_market_cogs_performance,
    "monthly_product_cogs_performance": monthly_product_cogs_performance,
    "margin_by_market_state": margin_by_market_state,
}

# The five reports exported as CSV files (the product COGS report is not).
EXPORTED_REPORTS = [
    "budget_vs_actual_variance",
    "cost_breakdown",
    "monthly_product_line_performance",
    "monthly_market_cogs_performance",
    "margin_by_market_state",
]
