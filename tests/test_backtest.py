"""Forecasts of past months use earlier months only; short ledgers give results too.

The ledgers are made up for these tests.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from marginlens.operators import models
from marginlens.plans import model_jobs
from marginlens.plans.reporting import typed_fact

SCHEMA = "product_line string, market string, order_month date, sales decimal(10,2), budget_sales decimal(10,2)"


def month(index: int) -> date:
    return date(index // 12, index % 12 + 1, 1)


def history(spark, months: int):
    first = 2015 * 12
    rows = [(line, "East", month(first + i), Decimal(100 + (i * 7 + k) % 40), Decimal(110)) for k, line in enumerate("AB") for i in range(months)]
    return spark.createDataFrame([r for r in rows if r[0] == "A" or r[2].month % 2], SCHEMA)


def expected(sales: dict[int, float], target: int) -> float | None:
    """The documented forecast of one month, from a series' earlier months."""
    before = {i: v for i, v in sales.items() if i < target}
    last = [v for i, v in before.items() if i >= target - 12]
    previous = [v for i, v in before.items() if target - 24 <= i < target - 12]
    if target - 12 in before and previous:
        return before[target - 12] * sum(last) / sum(previous)
    recent = [before[i] for i in sorted(before)[-3:]]
    return sum(recent) / len(recent) if recent else None


def test_backtest_matches_forecasts_made_month_by_month(spark):
    fact = history(spark, 40)
    series: dict[str, dict[int, float]] = {}
    for r in fact.collect():
        series.setdefault(r.product_line, {})[r.order_month.year * 12 + r.order_month.month - 1] = float(r.sales)
    last = max(series["A"])
    found = {(r.product_line, r.order_month): r for r in models.backtest_forecast(fact).collect()}
    assert set(found) == {(k, month(i)) for k, s in series.items() for i in s if i > last - 12}
    for (line, at), row in found.items():
        index = at.year * 12 + at.month - 1
        assert abs(row.forecast_sales - expected(series[line], index)) < 1e-9
        assert float(row.actual_sales) == series[line][index]
        assert row.last_year_sales == (None if index - 12 not in series[line] else Decimal(series[line][index - 12]))


def test_later_rows_and_spellings_change_no_earlier_forecast(spark, sf0001):
    fact = typed_fact(spark, sf0001)
    cut = fact.agg(F.add_months(F.max("order_month"), -5)).first()[0]
    changed = fact.withColumn("sales", F.when(F.col("order_month") >= F.lit(cut), F.col("sales") * 3 + 1).otherwise(F.col("sales")))
    shouted = changed.withColumns({c: F.concat(F.lit(" "), F.upper(c)) for c in ("product_line", "market")})

    def forecasts(df):
        rows = models.backtest_forecast(model_jobs.merged_spellings(df)).where(F.col("order_month") <= F.lit(cut)).collect()
        return {(r.order_month, r.product_line, r.market): r.forecast_sales and round(r.forecast_sales, 6) for r in rows}

    assert forecasts(fact) == forecasts(shouted) != {}


def test_miss_risk_of_a_ledger_of_one_month(spark):
    found = models.budget_miss_risk(history(spark, 1)).collect()
    assert {(r.product_line, r.miss_probability) for r in found} == {("A", 1.0), ("B", 1.0)}
