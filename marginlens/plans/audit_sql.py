"""Reference SQL (DuckDB dialect) for the audit jobs over the typed feed."""

from __future__ import annotations

from marginlens.plans.reporting_sql import MONTHLY_FACT_SQL, ratio_sql
from marginlens.schema import FACT_MEASURES

# Lines per exact product spelling, most frequent first.
PRODUCT_VALUE_COUNTS_SQL = """
SELECT product, count(*) AS n FROM ledger_typed GROUP BY product ORDER BY n DESC, product ASC NULLS LAST
"""

_clean = ", ".join(f"CAST(sum({m}) AS DECIMAL(38,2)) AS clean_{m}" for m in FACT_MEASURES)
_fact = ", ".join(f"CAST(sum({m}) AS DECIMAL(38,2)) AS fact_{m}" for m in FACT_MEASURES)
_triples = ", ".join(f"clean_{m}, fact_{m}, CAST(clean_{m} - fact_{m} AS DECIMAL(38,2)) AS {m}_diff" for m in FACT_MEASURES)
_passed = " AND ".join(f"clean_{m} IS NOT DISTINCT FROM fact_{m}" for m in FACT_MEASURES)

# Totals of the eight measures over the typed lines and over the fact.
RECONCILE_CLEAN_FACT_TOTALS_SQL = f"""
SELECT {_triples}, {_passed} AS passed
FROM (SELECT {_clean} FROM ledger_typed) c CROSS JOIN (SELECT {_fact} FROM ({MONTHLY_FACT_SQL}) f) f
"""

# Geography combinations against the area-code list.
CHECK_AREA_CONFORMANCE_SQL = """
WITH c AS (
  SELECT area_code, state, market, market_size, count(*) AS n_rows FROM ledger_typed GROUP BY ALL
)
SELECT c.area_code, c.state, c.market, c.market_size, c.n_rows,
       CASE WHEN c.area_code IS NULL OR a.area_code IS NULL THEN 'unknown_area'
            WHEN c.state IS NOT DISTINCT FROM a.state AND c.market IS NOT DISTINCT FROM a.market
                 AND c.market_size IS NOT DISTINCT FROM a.market_size THEN 'ok'
            ELSE 'mismatch' END AS status
FROM c LEFT JOIN area_codes a ON c.area_code = a.area_code
"""

# Product combinations against the catalog.
CHECK_PRODUCT_CONFORMANCE_SQL = """
WITH c AS (
  SELECT product, product_line, product_type, type, count(*) AS n_rows FROM ledger_typed GROUP BY ALL
)
SELECT c.product, c.product_line, c.product_type, c.type, c.n_rows,
       CASE WHEN c.product IS NULL OR p.product IS NULL THEN 'unknown_product'
            WHEN c.product_line IS NOT DISTINCT FROM p.product_line AND c.product_type IS NOT DISTINCT FROM p.product_type
                 AND c.type IS NOT DISTINCT FROM p.type THEN 'ok'
            ELSE 'mismatch' END AS status
FROM c LEFT JOIN product_catalog p ON c.product = p.product
"""

# Fully identical typed rows occurring more than once.
FIND_DUPLICATE_LINES_SQL = """
SELECT line_key, copies FROM (SELECT *, count(*) AS copies FROM ledger_typed GROUP BY ALL) WHERE copies > 1
"""

# Lines whose two order dates differ.
DATE_COLUMN_DISAGREEMENTS_SQL = """
SELECT line_key, order_date_mdy, order_date_dmy, CAST(order_date_dmy - order_date_mdy AS INTEGER) AS days_apart
FROM ledger_typed
WHERE order_date_mdy IS NOT NULL AND order_date_dmy IS NOT NULL AND order_date_mdy <> order_date_dmy
"""

# Lines whose margin or profit disagrees with its components.
MARGIN_PROFIT_DISCREPANCIES_SQL = """
SELECT line_key, margin_gap, profit_gap FROM (
  SELECT line_key,
         CAST(margin - (sales - cogs) AS DECIMAL(13,2)) AS margin_gap,
         CAST(profit - (margin - total_expenses) AS DECIMAL(13,2)) AS profit_gap
  FROM ledger_typed)
WHERE (margin_gap IS NOT NULL AND margin_gap <> 0) OR (profit_gap IS NOT NULL AND profit_gap <> 0)
"""


def _folded(c: str, collapse: bool) -> str:
    folded = f"lower(nfc_normalize({c}))"
    if collapse:
        return f"trim(regexp_replace({folded}, '\\s+', ' ', 'g'))"
    return f"trim({folded}, ' \t\n\r')"


# Raw spellings of territories and products mapped to the reference spelling.
DIMENSION_VARIANTS_SQL = f"""
WITH s AS (
  SELECT 'state' AS "column", state AS raw_value, count(*) AS n_rows FROM ledger_raw WHERE state IS NOT NULL GROUP BY state
  UNION ALL
  SELECT 'product', product, count(*) FROM ledger_raw WHERE product IS NOT NULL GROUP BY product
), r AS (
  SELECT 'state' AS "column", {_folded('state', True)} AS canon, min(state) AS reference FROM area_codes GROUP BY ALL
  UNION ALL
  SELECT 'product', {_folded('product', True)}, min(product) FROM product_catalog GROUP BY ALL
)
SELECT s."column", s.raw_value, r.reference, s.n_rows, coalesce(s.raw_value = r.reference, false) AS exact
FROM s LEFT JOIN r ON s."column" = r."column" AND {_folded('s.raw_value', True)} = r.canon
"""

# Margin by market and state with case, Unicode form and outer spaces merged.
MARGIN_BY_STATE_IGNORING_CASE_SQL = f"""
WITH e AS (
  SELECT market, state, {_folded('market', False)} AS cm, {_folded('state', False)} AS cs, count(*) AS n,
         sum(sales) AS sales, sum(profit) AS profit, sum(cogs) AS cogs
  FROM ledger_typed GROUP BY market, state
), mk AS (
  SELECT cm, cs, arg_min(market, (-cnt, market)) AS market FROM (
    SELECT cm, cs, market, sum(n) AS cnt FROM e GROUP BY cm, cs, market) GROUP BY cm, cs
), st AS (
  SELECT cm, cs, arg_min(state, (-cnt, state)) AS state FROM (
    SELECT cm, cs, state, sum(n) AS cnt FROM e GROUP BY cm, cs, state) GROUP BY cm, cs
), g AS (
  SELECT cm, cs, CAST(sum(sales) AS DECIMAL(38,2)) AS sales, CAST(sum(profit) AS DECIMAL(38,2)) AS profit,
         CAST(sum(cogs) AS DECIMAL(38,2)) AS cogs
  FROM e GROUP BY cm, cs
)
SELECT mk.market, st.state, g.sales, g.profit, g.cogs,
       {ratio_sql('g.profit', 'g.sales')} AS margin, {ratio_sql('g.cogs', 'g.sales')} AS cogs_pct_sales
FROM g JOIN mk ON g.cm IS NOT DISTINCT FROM mk.cm AND g.cs IS NOT DISTINCT FROM mk.cs
       JOIN st ON g.cm IS NOT DISTINCT FROM st.cm AND g.cs IS NOT DISTINCT FROM st.cs
"""
