"""Reference SQL (DuckDB dialect) for the jobs that explain changes."""

from __future__ import annotations

from marginlens.plans.cleaning_sql import UPSERT_LEDGER_LINES_SQL, blank_sql, date_sql, dim_sql, money_sql
from marginlens.plans.reporting_sql import gap, money, ratio_sql

_MEASURES = ["sales", "cogs", "total_expenses", "profit", "marketing", "budget_sales", "budget_cogs", "budget_profit"]


def _sums(measures: list[str]) -> str:
    return ", ".join(f"{money(f'sum({m})')} AS {m}" for m in measures)


# Actual against budget per quarter.
QUARTERLY_BUDGET_VARIANCE_SQL = f"""
WITH q AS (
  SELECT CAST(date_trunc('quarter', order_date_mdy) AS DATE) AS order_quarter, product_line,
         {_sums(["sales", "budget_sales", "profit", "budget_profit", "cogs", "budget_cogs"])}
  FROM ledger_typed GROUP BY ALL
), r AS (
  SELECT *, {ratio_sql("profit", "sales")} AS am, {ratio_sql("budget_profit", "budget_sales")} AS bm FROM q
)
SELECT order_quarter, product_line, sales AS actual_sales, budget_sales, profit AS actual_profit, budget_profit,
       cogs AS actual_cogs, budget_cogs,
       {money("sales - budget_sales")} AS sales_variance,
       {ratio_sql("sales - budget_sales", "budget_sales")} AS sales_variance_pct,
       {money("profit - budget_profit")} AS profit_variance,
       {ratio_sql("profit - budget_profit", "budget_profit")} AS profit_variance_pct,
       {money("cogs - budget_cogs")} AS cogs_variance,
       {ratio_sql("cogs - budget_cogs", "sales")} AS cogs_variance_pct_sales,
       am AS actual_margin, bm AS budget_margin, {gap("am", "bm")} AS margin_variance
FROM r
"""

# Monthly margin changes split into product mix and product rates.
PRODUCT_MARGIN_BRIDGE_SQL = f"""
WITH p AS (
  SELECT CAST(date_trunc('month', order_date_mdy) AS DATE) AS m, product_line AS l, product AS p, {_sums(["sales", "profit"])}
  FROM ledger_typed WHERE order_date_mdy IS NOT NULL GROUP BY ALL
), t AS (
  SELECT m, l, {_sums(["sales", "profit"])} FROM p GROUP BY ALL
), rates AS (
  SELECT p.m, p.l, p.p, {ratio_sql("p.sales", "t.sales")} AS share, {ratio_sql("p.profit", "p.sales")} AS rate
  FROM p JOIN t ON p.m = t.m AND p.l IS NOT DISTINCT FROM t.l
), e AS (
  SELECT a.m, a.l, round(sum(CAST(a.share AS DECIMAL(18,6)) * CAST(a.rate - b.rate AS DECIMAL(18,6))), 6) AS effect
  FROM rates a JOIN rates b
    ON a.m = b.m + INTERVAL 1 MONTH AND a.l IS NOT DISTINCT FROM b.l AND a.p IS NOT DISTINCT FROM b.p
  GROUP BY ALL
), margins AS (
  SELECT m, l, {ratio_sql("profit", "sales")} AS margin FROM t
), c AS (
  SELECT a.m, a.l, a.margin, b.margin AS prev, {gap("a.margin", "b.margin")} AS change
  FROM margins a LEFT JOIN margins b ON a.m = b.m + INTERVAL 1 MONTH AND a.l IS NOT DISTINCT FROM b.l
), r AS (
  SELECT c.*, CASE WHEN change IS NOT NULL THEN CAST(coalesce(effect, 0) AS DECIMAL(38,6)) END AS rate_effect
  FROM c LEFT JOIN e ON c.m = e.m AND c.l IS NOT DISTINCT FROM e.l
)
SELECT m AS order_month, l AS product_line, margin, prev AS prev_margin, change AS margin_change,
       {gap("change", "rate_effect")} AS mix_effect, rate_effect
FROM r
"""

# Yearly margin changes by kind of cost.
YEARLY_MARGIN_CHANGE_BY_COST_SQL = f"""
WITH y AS (
  SELECT CAST(year(order_date_mdy) AS INTEGER) AS y, product_line AS l, market AS k,
         {_sums(["sales", "profit", "cogs", "marketing", "total_expenses"])}
  FROM ledger_typed WHERE order_date_mdy IS NOT NULL GROUP BY ALL
), r AS (
  SELECT y, l, k, sales, {ratio_sql("profit", "sales")} AS p, {ratio_sql("cogs", "sales")} AS c,
         {ratio_sql("marketing", "sales")} AS m, {ratio_sql("total_expenses", "sales")} AS e
  FROM y
)
SELECT a.y AS order_year, a.l AS product_line, a.k AS market, a.sales, a.p AS margin, b.p AS prev_margin,
       {gap("a.p", "b.p")} AS margin_change, {gap("b.c", "a.c")} AS cogs_effect, {gap("b.m", "a.m")} AS marketing_effect,
       {gap("b.e", "a.e")} AS expense_effect,
       {gap("a.p - b.p", "(b.c - a.c) + (b.m - a.m) + (b.e - a.e)")} AS other_effect
FROM r a LEFT JOIN r b ON a.y = b.y + 1 AND a.l IS NOT DISTINCT FROM b.l AND a.k IS NOT DISTINCT FROM b.k
"""

_RESTATED = ["sales", "cogs", "profit"]
_SIDES = ", ".join(
    f"{money(f'coalesce(sum({m}) FILTER (WHERE side = {side!r}), 0)')} AS {side}_{m}" for m in _RESTATED for side in ("closed", "current")
)

# Each month at its close and now: for every line and month, the latest copy by a moment.
MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH c AS (
  SELECT DISTINCT line_key, loaded_at, {blank_sql("area_code")} AS blank,
         CAST(date_trunc('month', {date_sql("order_date_mdy", "mdy")}) AS DATE) AS month, {dim_sql("product_line")} AS line,
         {", ".join(f"{money_sql(m)} AS {m}" for m in _RESTATED)}
  FROM ledger_raw
), moments AS (
  SELECT DISTINCT line_key, month, 'closed' AS side, CAST(month + INTERVAL 1 MONTH + INTERVAL 60 DAY AS TIMESTAMP) AS moment
  FROM c WHERE month IS NOT NULL
  UNION ALL
  SELECT DISTINCT line_key, month, 'current', TIMESTAMP '9999-01-01' FROM c WHERE month IS NOT NULL
), chosen AS (
  SELECT moments.line_key, moments.month AS wanted, side, max(loaded_at) AS loaded_at
  FROM moments JOIN c ON c.line_key = moments.line_key AND CAST(c.loaded_at AS TIMESTAMP) <= moment GROUP BY ALL
), s AS (
  SELECT month AS order_month, line AS product_line, {_SIDES}
  FROM chosen JOIN c USING (line_key, loaded_at) WHERE month = wanted AND NOT blank GROUP BY ALL
)
SELECT order_month, product_line,
       {", ".join(f"closed_{m}, current_{m}, {money(f'current_{m} - closed_{m}')} AS {m}_change" for m in _RESTATED)},
       {ratio_sql("closed_profit", "closed_sales")} AS closed_margin, {ratio_sql("current_profit", "current_sales")} AS current_margin
FROM s
"""


def _form(c: str) -> str:
    """Canonical form of a text: composed, in lower case, with single inner spaces."""
    return f"trim(regexp_replace(lower(nfc_normalize({c})), '\\s+', ' ', 'g'))"


# The fact of current lines whose territory and product come from the reference lists.
CONFORMED_MONTHLY_FACT_SQL = f"""
WITH p AS (
  SELECT {_form("product")} AS form, min({{'p': product, 'l': product_line, 't': product_type, 'k': type}}) AS e
  FROM product_catalog GROUP BY ALL
)
SELECT u.order_month, e.l AS product_line, e.t AS product_type, e.p AS product, a.market, a.state, a.market_size, e.k AS type,
       {", ".join(f"{money(f'sum(u.{m})')} AS {m}" for m in _MEASURES)}, count(*) AS source_lines
FROM ({UPSERT_LEDGER_LINES_SQL}) u
LEFT JOIN area_codes a ON u.area_code = a.area_code LEFT JOIN p ON {_form("u.product")} = p.form
GROUP BY ALL
"""
