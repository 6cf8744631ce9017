"""Fact and report jobs over the typed ledger feed.

Each job reads ``ledger_typed`` (only the columns it needs reach the scan),
rolls it up into the monthly fact and regroups that into one report.  In a
stored run the fact is written once and every report reads it instead; see
:mod:`marginlens.plans.refresh`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginlens.operators import facts, reports
from marginlens.operators.cleaning import order_month
from marginlens.sources.tables import ledger_typed


def typed_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly fact of the typed feed."""
    return facts.monthly_fact(ledger_typed(spark, base_dir))


def monthly_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight additive measures at the month-product-geography grain."""
    return typed_fact(spark, base_dir)


def add_order_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each typed line's month bucket from its month-first order date."""
    return ledger_typed(spark, base_dir).select(
        "line_key", "order_date_mdy", order_month("order_date_mdy").alias("order_month")
    )


def budget_vs_actual_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue- or margin-driven budget misses per month and product line."""
    return reports.budget_vs_actual_variance(typed_fact(spark, base_dir))


def cost_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost pressure per product line and market."""
    return reports.cost_breakdown(typed_fact(spark, base_dir))


def monthly_product_line_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Margin and COGS rate against plan per month and product line."""
    return reports.monthly_product_line_performance(typed_fact(spark, base_dir))


def monthly_market_cogs_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """COGS overruns per month, product line and market."""
    return reports.monthly_market_cogs_performance(typed_fact(spark, base_dir))


def monthly_product_cogs_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """COGS overruns per month, product line and product."""
    return reports.monthly_product_cogs_performance(typed_fact(spark, base_dir))


def margin_by_market_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Margin and cost rates per market and state over the whole period."""
    return reports.margin_by_market_state(typed_fact(spark, base_dir))


def margin_by_product_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Margin and COGS rate per product line, product type and type."""
    return reports.margin_by_product_type(typed_fact(spark, base_dir))


def plan_variance_by_state_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual against plan per month, market and state."""
    return reports.plan_variance_by_state_month(typed_fact(spark, base_dir))

