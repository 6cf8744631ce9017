"""Reference SQL (DuckDB dialect) for the time-series and ranking jobs."""

from __future__ import annotations

from marginlens.plans.reporting_sql import MONTHLY_FACT_SQL, gap, money, ratio_sql


def _sums(keys: str, measures: list[str], dated: bool = False) -> str:
    cols = ", ".join(f"CAST(sum({m}) AS DECIMAL(38,2)) AS {m}" for m in measures)
    where = "WHERE order_month IS NOT NULL" if dated else ""
    return f"(SELECT {keys}, {cols} FROM ({MONTHLY_FACT_SQL}) f {where} GROUP BY {keys})"


_IDX = "(year(order_month) * 12 + month(order_month))"

# Product share of line sales and its change from the previous calendar month.
PRODUCT_MIX_SHIFT_SQL = f"""
WITH s AS (
  SELECT order_month, product_line, product, sales,
         CAST(sum(sales) OVER (PARTITION BY order_month, product_line) AS DECIMAL(38,2)) AS line_sales
  FROM {_sums("order_month, product_line, product", ["sales"], True)} x
), t AS (
  SELECT *, {ratio_sql("sales", "line_sales")} AS share, {_IDX} AS idx FROM s
)
SELECT a.order_month, a.product_line, a.product, a.sales, a.line_sales, a.share, b.share AS prev_share,
       {gap("a.share", "b.share")} AS share_change
FROM t a LEFT JOIN t b
  ON a.product_line IS NOT DISTINCT FROM b.product_line AND a.product IS NOT DISTINCT FROM b.product
 AND b.idx = a.idx - 1
"""

# Year-to-date attainment per product line.
YTD_BUDGET_ATTAINMENT_SQL = f"""
WITH y AS (
  SELECT order_month, product_line,
    CAST(sum(sales) OVER w AS DECIMAL(38,2)) AS ytd_sales,
    CAST(sum(budget_sales) OVER w AS DECIMAL(38,2)) AS ytd_budget_sales,
    CAST(sum(profit) OVER w AS DECIMAL(38,2)) AS ytd_profit,
    CAST(sum(budget_profit) OVER w AS DECIMAL(38,2)) AS ytd_budget_profit
  FROM {_sums("order_month, product_line", ["sales", "budget_sales", "profit", "budget_profit"], True)} s
  WINDOW w AS (PARTITION BY product_line, year(order_month) ORDER BY order_month
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT *, {ratio_sql("ytd_sales", "ytd_budget_sales")} AS sales_attainment,
       {ratio_sql("ytd_profit", "ytd_budget_profit")} AS profit_attainment
FROM y
"""

# Three-calendar-month margin per product line and market.
ROLLING_THREE_MONTH_MARGIN_SQL = f"""
WITH s AS (
  SELECT *, {_IDX} AS idx FROM {_sums("order_month, product_line, market", ["sales", "profit"], True)} x
), r AS (
  SELECT a.order_month, a.product_line, a.market,
         CAST(sum(b.sales) AS DECIMAL(38,2)) AS sales_3m, CAST(sum(b.profit) AS DECIMAL(38,2)) AS profit_3m,
         CAST(count(*) AS INTEGER) AS months_present
  FROM s a JOIN s b
    ON a.product_line IS NOT DISTINCT FROM b.product_line AND a.market IS NOT DISTINCT FROM b.market
   AND b.idx BETWEEN a.idx - 2 AND a.idx
  GROUP BY a.order_month, a.product_line, a.market
)
SELECT order_month, product_line, market, sales_3m, profit_3m,
       {ratio_sql("profit_3m", "sales_3m")} AS margin_3m, months_present
FROM r
"""

# Ten largest COGS overruns.
TOP_COGS_OVERRUNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cogs_variance DESC, order_month ASC NULLS LAST,
                               product_line ASC NULLS LAST, market ASC NULLS LAST) AS INTEGER) AS rank,
       order_month, product_line, market, cogs AS total_cogs, budget_cogs AS total_budget_cogs, cogs_variance
FROM (SELECT *, {money("cogs - budget_cogs")} AS cogs_variance
      FROM {_sums("order_month, product_line, market", ["cogs", "budget_cogs"])} s)
WHERE cogs_variance IS NOT NULL
ORDER BY rank LIMIT 10
"""

# States ranked by margin within their market.
STATE_MARGIN_RANK_SQL = f"""
SELECT market, state, sales, margin,
       CAST(rank() OVER (PARTITION BY market ORDER BY margin DESC NULLS LAST) AS INTEGER) AS margin_rank
FROM (SELECT market, state, sales, {ratio_sql("profit", "sales")} AS margin
      FROM {_sums("market, state", ["sales", "profit"])} s)
"""

# Sales, COGS and profit with subtotals.
SALES_ROLLUP_SUBTOTALS_SQL = f"""
SELECT CASE grouping(market, state) WHEN 0 THEN 'state' WHEN 1 THEN 'market' ELSE 'total' END AS level,
       market, state,
       CAST(sum(sales) AS DECIMAL(38,2)) AS sales, CAST(sum(cogs) AS DECIMAL(38,2)) AS cogs,
       CAST(sum(profit) AS DECIMAL(38,2)) AS profit,
       {ratio_sql("sum(profit)", "sum(sales)")} AS margin
FROM ledger_typed
GROUP BY ROLLUP (market, state)
"""

# Profit misses split into volume and rate effects.
PROFIT_VARIANCE_DRIVERS_SQL = f"""
WITH s AS (
  SELECT order_month, product_line, sales, budget_sales,
         {money("profit - budget_profit")} AS profit_variance,
         {ratio_sql("profit", "sales")} AS actual_margin,
         {ratio_sql("budget_profit", "budget_sales")} AS budget_margin
  FROM {_sums("order_month, product_line", ["sales", "budget_sales", "profit", "budget_profit"])} x
), e AS (
  SELECT *,
    CAST(round(CAST(sales - budget_sales AS DECIMAL(20,2)) * CAST(budget_margin AS DECIMAL(14,6)), 2) AS DECIMAL(38,2)) AS volume_effect,
    CAST(round(CAST(sales AS DECIMAL(20,2)) * CAST(actual_margin - budget_margin AS DECIMAL(14,6)), 2) AS DECIMAL(38,2)) AS rate_effect
  FROM s
)
SELECT order_month, product_line, profit_variance, actual_margin, budget_margin, volume_effect, rate_effect,
       {money("profit_variance - volume_effect - rate_effect")} AS residual
FROM e
"""

# COGS overrun spread over products.
COGS_OVERRUN_CONCENTRATION_SQL = f"""
WITH s AS (
  SELECT order_month, product_line, product, {money("cogs - budget_cogs")} AS cogs_variance,
         {money("sum(cogs) OVER w - sum(budget_cogs) OVER w")} AS line_cogs_variance
  FROM {_sums("order_month, product_line, product", ["cogs", "budget_cogs"])} x
  WINDOW w AS (PARTITION BY order_month, product_line)
)
SELECT order_month, product_line, product, cogs_variance, line_cogs_variance,
       {ratio_sql("cogs_variance", "line_cogs_variance")} AS overrun_share,
       CAST(rank() OVER (PARTITION BY order_month, product_line ORDER BY cogs_variance DESC NULLS LAST) AS INTEGER) AS product_rank
FROM s
"""

# Month-over-month and year-over-year sales growth.
MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH s AS (SELECT *, {_IDX} AS idx FROM {_sums("order_month, product_line", ["sales"], True)} x)
SELECT a.order_month, a.product_line, a.sales, p.sales AS prev_month_sales, y.sales AS prev_year_sales,
       {ratio_sql("a.sales - p.sales", "p.sales")} AS mom_growth,
       {ratio_sql("a.sales - y.sales", "y.sales")} AS yoy_growth
FROM s a
LEFT JOIN s p ON a.product_line IS NOT DISTINCT FROM p.product_line AND p.idx = a.idx - 1
LEFT JOIN s y ON a.product_line IS NOT DISTINCT FROM y.product_line AND y.idx = a.idx - 12
"""

# Streaks of consecutive months below budget.
BUDGET_MISS_STREAKS_SQL = f"""
WITH m AS (
  SELECT *, {_IDX} - row_number() OVER (PARTITION BY product_line ORDER BY order_month) AS island
  FROM {_sums("order_month, product_line", ["sales", "budget_sales"], True)} s
  WHERE sales < budget_sales
)
SELECT product_line, min(order_month) AS start_month, max(order_month) AS end_month,
       CAST(count(*) AS INTEGER) AS months, CAST(sum(budget_sales - sales) AS DECIMAL(38,2)) AS total_shortfall
FROM m GROUP BY product_line, island
"""
