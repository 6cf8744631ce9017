"""Reference SQL (DuckDB dialect) for the fact and report jobs.

These statements state what each job returns, independently of Spark, over
the same tables registered as views under their own names.  Tests run them in
DuckDB and compare multisets.  DuckDB divides decimals in floating point, so
ratios are computed in integer cents and rounded half away from zero in
integer arithmetic before they become ``DECIMAL(38,6)``.
"""

from __future__ import annotations


def ratio_sql(n: str, d: str) -> str:
    """Exact six-place quotient of two money expressions, NULL for 0 or NULL."""
    nc = f"CAST(({n}) * 100 AS HUGEINT)"
    dc = f"CAST(({d}) * 100 AS HUGEINT)"
    millionths = f"sign({nc}) * sign({dc}) * ((2 * abs({nc}) * 1000000 + abs({dc})) // (2 * abs({dc})))"
    return (
        f"(CASE WHEN ({n}) IS NULL OR ({d}) IS NULL OR ({d}) = 0 THEN NULL "
        f"ELSE CAST(CAST({millionths} AS DOUBLE) / 1000000 AS DECIMAL(38,6)) END)"
    )


def money(expr: str) -> str:
    """A money expression typed as ``DECIMAL(38,2)``."""
    return f"CAST(({expr}) AS DECIMAL(38,2))"


def gap(a: str, b: str) -> str:
    """Difference of two ratios, as ``DECIMAL(38,6)``."""
    return f"CAST(({a}) - ({b}) AS DECIMAL(38,6))"


# The monthly fact of the typed feed.
MONTHLY_FACT_SQL = """
SELECT CAST(date_trunc('month', order_date_mdy) AS DATE) AS order_month,
       product_line, product_type, product, market, state, market_size, type,
       CAST(sum(sales) AS DECIMAL(38,2)) AS sales,
       CAST(sum(cogs) AS DECIMAL(38,2)) AS cogs,
       CAST(sum(total_expenses) AS DECIMAL(38,2)) AS total_expenses,
       CAST(sum(profit) AS DECIMAL(38,2)) AS profit,
       CAST(sum(marketing) AS DECIMAL(38,2)) AS marketing,
       CAST(sum(budget_sales) AS DECIMAL(38,2)) AS budget_sales,
       CAST(sum(budget_cogs) AS DECIMAL(38,2)) AS budget_cogs,
       CAST(sum(budget_profit) AS DECIMAL(38,2)) AS budget_profit
FROM ledger_typed
GROUP BY ALL
"""


def _sums(keys: str, measures: list[str]) -> str:
    cols = ", ".join(f"CAST(sum({m}) AS DECIMAL(38,2)) AS {m}" for m in measures)
    return f"(SELECT {keys}, {cols} FROM ({MONTHLY_FACT_SQL}) f GROUP BY {keys})"


# Revenue- or margin-driven budget misses per month and product line.
BUDGET_VS_ACTUAL_VARIANCE_SQL = f"""
SELECT order_month, product_line,
       sales AS actual_sales, budget_sales, profit AS actual_profit, budget_profit,
       {money("sales - budget_sales")} AS sales_variance,
       {ratio_sql("sales - budget_sales", "budget_sales")} AS sales_variance_pct,
       {money("profit - budget_profit")} AS profit_variance,
       {ratio_sql("profit - budget_profit", "budget_profit")} AS profit_variance_pct,
       {ratio_sql("profit", "sales")} AS actual_margin,
       {ratio_sql("budget_profit", "budget_sales")} AS budget_margin,
       {gap(ratio_sql("profit", "sales"), ratio_sql("budget_profit", "budget_sales"))} AS margin_variance
FROM {_sums("order_month, product_line", ["sales", "budget_sales", "profit", "budget_profit"])} s
"""

# Cost pressure per product line and market.
COST_BREAKDOWN_SQL = f"""
SELECT product_line, market, sales, cogs, budget_cogs, marketing, total_expenses, profit,
       {ratio_sql("cogs", "sales")} AS cogs_pct_sales,
       {ratio_sql("budget_cogs", "sales")} AS budget_cogs_pct_sales,
       {money("cogs - budget_cogs")} AS cogs_variance,
       {ratio_sql("cogs - budget_cogs", "sales")} AS cogs_variance_pct_sales,
       {ratio_sql("marketing", "sales")} AS marketing_pct_sales,
       {ratio_sql("total_expenses", "sales")} AS expense_pct_sales,
       {ratio_sql("cogs + marketing + total_expenses", "sales")} AS total_cost_pct_sales
FROM {_sums("product_line, market", ["sales", "cogs", "budget_cogs", "marketing", "total_expenses", "profit"])} s
"""

# Margin and COGS rate against plan per month and product line.
MONTHLY_PRODUCT_LINE_PERFORMANCE_SQL = f"""
SELECT order_month, product_line, sales, profit, budget_sales, budget_profit, cogs, budget_cogs,
       {ratio_sql("profit", "sales")} AS margin,
       {ratio_sql("budget_profit", "budget_sales")} AS budget_margin,
       {ratio_sql("cogs", "sales")} AS cogs_pct_sales,
       {ratio_sql("budget_cogs", "budget_sales")} AS budget_cogs_pct_sales,
       {money("sales - budget_sales")} AS sales_variance,
       {money("profit - budget_profit")} AS profit_variance,
       {gap(ratio_sql("profit", "sales"), ratio_sql("budget_profit", "budget_sales"))} AS margin_variance,
       {money("cogs - budget_cogs")} AS cogs_variance,
       {gap(ratio_sql("cogs", "sales"), ratio_sql("budget_cogs", "budget_sales"))} AS cogs_pct_variance
FROM {_sums("order_month, product_line", ["sales", "profit", "budget_sales", "budget_profit", "cogs", "budget_cogs"])} s
"""

# COGS overruns per month, product line and market.
MONTHLY_MARKET_COGS_PERFORMANCE_SQL = f"""
SELECT order_month, product_line, market,
       sales AS total_sales, cogs AS total_cogs, budget_cogs AS total_budget_cogs,
       {ratio_sql("cogs", "sales")} AS cogs_pct_sales,
       {ratio_sql("budget_cogs", "sales")} AS budget_cogs_pct_sales,
       {money("cogs - budget_cogs")} AS cogs_variance,
       {ratio_sql("cogs - budget_cogs", "sales")} AS cogs_variance_pct_sales
FROM {_sums("order_month, product_line, market", ["sales", "cogs", "budget_cogs"])} s
"""

# COGS overruns per month, product line and product.
MONTHLY_PRODUCT_COGS_PERFORMANCE_SQL = f"""
SELECT order_month, product_line, product,
       sales AS total_sales, budget_sales AS total_budget_sales, cogs AS total_cogs,
       budget_cogs AS total_budget_cogs, profit AS total_profit,
       {ratio_sql("cogs", "sales")} AS cogs_pct_sales,
       {ratio_sql("budget_cogs", "budget_sales")} AS budget_cogs_pct_sales,
       {ratio_sql("profit", "sales")} AS margin,
       {money("cogs - budget_cogs")} AS cogs_variance
FROM {_sums("order_month, product_line, product", ["sales", "budget_sales", "cogs", "budget_cogs", "profit"])} s
"""

# Margin and cost rates per market and state.
MARGIN_BY_MARKET_STATE_SQL = f"""
SELECT market, state, sales, profit, cogs, marketing, total_expenses,
       {ratio_sql("profit", "sales")} AS margin,
       {ratio_sql("cogs", "sales")} AS cogs_pct_sales,
       {ratio_sql("marketing", "sales")} AS marketing_pct_sales,
       {ratio_sql("total_expenses", "sales")} AS expense_pct_sales
FROM {_sums("market, state", ["sales", "profit", "cogs", "marketing", "total_expenses"])} s
"""

# Margin and COGS rate per product line, product type and type.
MARGIN_BY_PRODUCT_TYPE_SQL = f"""
SELECT product_line, product_type, type, sales, cogs, profit, budget_sales, budget_profit,
       {ratio_sql("profit", "sales")} AS margin,
       {ratio_sql("budget_profit", "budget_sales")} AS budget_margin,
       {ratio_sql("cogs", "sales")} AS cogs_pct_sales
FROM {_sums("product_line, product_type, type", ["sales", "cogs", "profit", "budget_sales", "budget_profit"])} s
"""

# Actual against plan per month, market and state.
PLAN_VARIANCE_BY_STATE_MONTH_SQL = f"""
SELECT order_month, market, state, sales, budget_sales, profit, budget_profit,
       {money("sales - budget_sales")} AS sales_variance,
       {ratio_sql("sales - budget_sales", "budget_sales")} AS sales_variance_pct,
       {ratio_sql("profit - budget_profit", "sales")} AS profit_variance_pct_sales,
       {gap(ratio_sql("profit", "sales"), ratio_sql("budget_profit", "budget_sales"))} AS margin_variance
FROM {_sums("order_month, market, state", ["sales", "budget_sales", "profit", "budget_profit"])} s
"""

# Each typed line's month bucket.
ADD_ORDER_MONTH_SQL = """
SELECT line_key, order_date_mdy, CAST(date_trunc('month', order_date_mdy) AS DATE) AS order_month
FROM ledger_typed
"""
