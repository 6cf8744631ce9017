"""Sketch and model jobs: distinct counts, quantiles, raking, forecasts, risk, outliers, segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.functions import canonical_text
from marginlens.operators import cleaning, models, sketches
from marginlens.operators.facts import rollup_sums
from marginlens.plans.reporting import typed_fact
from marginlens.sources.tables import ledger_raw, ledger_typed


def approx_distinct_lines_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct raw lines per order month, within bounded memory."""
    return sketches.approx_distinct_lines_by_month(ledger_raw(spark, base_dir))


def approx_sales_quantiles_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th percentile of line sales per territory."""
    return sketches.approx_sales_quantiles_by_state(ledger_typed(spark, base_dir))


def rake_budget_to_actuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales budget rescaled so its market and line totals match actual sales."""
    return models.rake_budget(ledger_typed(spark, base_dir))


def merged_spellings(fact: DataFrame) -> DataFrame:
    """Monthly sales per product line and market, with case, Unicode form and outer spaces merged.

    The fact is summed by exact spelling first, so few rows need the canonical form.
    """
    exact = rollup_sums(fact, ["order_month", "product_line", "market"], ["sales"])
    return exact.withColumns({c: canonical_text(c, collapse_spaces=False) for c in ("product_line", "market")})


def forecast_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next month's sales per product line and market."""
    return models.forecast_next_month(merged_spellings(typed_fact(spark, base_dir)))


def backtest_sales_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales forecast tested on the last twelve months."""
    return models.backtest_forecast(merged_spellings(typed_fact(spark, base_dir)))


def predict_budget_miss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk of missing next month's sales budget per product line and market."""
    return models.budget_miss_risk(typed_fact(spark, base_dir))


def ledger_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of both feeds: every typed line and the latest copy of every raw line."""
    columns = ["product", "state", "sales", "cogs", "margin"]
    typed = ledger_typed(spark, base_dir).select(F.lit("typed").alias("source"), "line_key", *columns)
    raw = cleaning.current_values(ledger_raw(spark, base_dir), columns).select(F.lit("raw").alias("source"), "*")
    return typed.unionByName(raw)


def detect_anomalous_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines with unusual cost or margin rates, or bulk sizes, for their product and territory."""
    return models.anomalous_lines(ledger_lines(spark, base_dir))


def cluster_territories_by_cost_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Territories grouped into segments of similar COGS, marketing and expense rates."""
    return models.territory_segments(ledger_typed(spark, base_dir))
