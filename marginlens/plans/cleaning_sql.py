"""Reference SQL (DuckDB dialect) for the raw-ledger typing and audit jobs.

Each statement restates a typing rule independently of Spark: integers are
plain digits, dates are one- or two-digit parts with a two-digit year pivoting
at 70, and money is a plain decimal after removing ``$`` and commas, rounded
half away from zero to cents and NULL from 100,000,000 up.
"""

from __future__ import annotations

from marginlens.schema import COUNTS, DIMENSIONS, LEDGER_COLUMNS, MONEY


def count_sql(c: str) -> str:
    """A raw integer text typed as BIGINT, NULL unless plain digits."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '\\s*[0-9]+\\s*') "
        f"THEN TRY_CAST(regexp_extract({c}, '[0-9]+') AS BIGINT) END)"
    )


def date_sql(c: str, order: str) -> str:
    """A raw ``m/d/yy`` or ``d/m/yy`` text typed as DATE."""
    pattern = "'^\\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\\s*$'"
    first = f"CAST(regexp_extract({c}, {pattern}, 1) AS INTEGER)"
    second = f"CAST(regexp_extract({c}, {pattern}, 2) AS INTEGER)"
    yy = f"CAST(regexp_extract({c}, {pattern}, 3) AS INTEGER)"
    month, day = (first, second) if order == "mdy" else (second, first)
    year = f"(CASE WHEN {yy} < 70 THEN 2000 + {yy} ELSE 1900 + {yy} END)"
    return (
        f"(CASE WHEN regexp_matches({c}, {pattern}) "
        f"THEN TRY_CAST(printf('%04d-%02d-%02d', {year}, {month}, {day}) AS DATE) END)"
    )


def money_sql(c: str) -> str:
    """A raw money text typed as DECIMAL(10,2)."""
    stripped = f"translate({c}, '$,', '')"
    value = f"round(TRY_CAST(trim({stripped}, ' \t\n\r') AS DECIMAL(38,18)), 2)"
    return (
        f"(CASE WHEN regexp_full_match({stripped}, '\\s*-?[0-9]+(\\.[0-9]+)?\\s*') "
        f"AND abs({value}) < 100000000 THEN CAST({value} AS DECIMAL(10,2)) END)"
    )


def dim_sql(c: str) -> str:
    """A raw text dimension with outer space characters removed."""
    return f"trim({c}, ' ')"


def blank_sql(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, ' ') = '')"


def typed_sql(c: str) -> str:
    if c in COUNTS:
        return count_sql(c)
    if c == "order_date_mdy":
        return date_sql(c, "mdy")
    if c == "order_date_dmy":
        return date_sql(c, "dmy")
    if c in MONEY:
        return money_sql(c)
    return dim_sql(c)


# Raw rows with an area code.
DROP_BLANK_ROWS_SQL = f"SELECT * FROM ledger_raw WHERE NOT {blank_sql('area_code')}"

# Trimmed text dimensions.
TRIM_DIMENSIONS_SQL = "SELECT line_key, loaded_at, " + ", ".join(f"{dim_sql(c)} AS {c}" for c in DIMENSIONS) + " FROM ledger_raw"

# Integers typed.
PARSE_COUNTS_SQL = "SELECT line_key, loaded_at, " + ", ".join(f"{count_sql(c)} AS {c}" for c in COUNTS) + " FROM ledger_raw"

# Order dates typed.
PARSE_ORDER_DATES_SQL = (
    "SELECT line_key, loaded_at, "
    f"{date_sql('order_date_mdy', 'mdy')} AS order_date_mdy, "
    f"{date_sql('order_date_dmy', 'dmy')} AS order_date_dmy FROM ledger_raw"
)

# Money typed.
PARSE_MONEY_SQL = "SELECT line_key, loaded_at, " + ", ".join(f"{money_sql(c)} AS {c}" for c in MONEY) + " FROM ledger_raw"

def clean_rows_sql(source: str = "ledger_raw") -> str:
    """Every non-blank row of ``source`` typed, with its month bucket."""
    return (
        "SELECT line_key, batch_id, loaded_at, "
        + ", ".join(f"{typed_sql(c)} AS {c}" for c in LEDGER_COLUMNS)
        + f", CAST(date_trunc('month', {date_sql('order_date_mdy', 'mdy')}) AS DATE) AS order_month"
        + f" FROM {source} WHERE NOT {blank_sql('area_code')}"
    )


def fact_sql(source: str) -> str:
    """The monthly fact of typed rows in ``source``."""
    return f"""
SELECT order_month, product_line, product_type, product, market, state, market_size, type,
       CAST(sum(sales) AS DECIMAL(38,2)) AS sales,
       CAST(sum(cogs) AS DECIMAL(38,2)) AS cogs,
       CAST(sum(total_expenses) AS DECIMAL(38,2)) AS total_expenses,
       CAST(sum(profit) AS DECIMAL(38,2)) AS profit,
       CAST(sum(marketing) AS DECIMAL(38,2)) AS marketing,
       CAST(sum(budget_sales) AS DECIMAL(38,2)) AS budget_sales,
       CAST(sum(budget_cogs) AS DECIMAL(38,2)) AS budget_cogs,
       CAST(sum(budget_profit) AS DECIMAL(38,2)) AS budget_profit
FROM ({source}) c
GROUP BY ALL
"""


# Every non-blank raw row typed, with its month bucket.
CLEAN_ROWS_SQL = clean_rows_sql()

# The monthly fact rolled up from the cleaned raw ledger.
MONTHLY_FACT_FROM_RAW_SQL = fact_sql(CLEAN_ROWS_SQL)

# The latest copy of every raw line.
LATEST_COPIES_SQL = """
SELECT * FROM ledger_raw QUALIFY row_number() OVER (PARTITION BY line_key ORDER BY loaded_at DESC) = 1
"""

# The current ledger: latest copy per line, typed, blank winners left out.
UPSERT_LEDGER_LINES_SQL = clean_rows_sql(f"({LATEST_COPIES_SQL}) latest")

# The monthly fact of the current ledger.
REFRESH_MONTHLY_FACT_FROM_LOADS_SQL = fact_sql(UPSERT_LEDGER_LINES_SQL)

# The clean ledger without row ids, as batches append it.
APPEND_NEW_BATCHES_SQL = CLEAN_ROWS_SQL

# Raw and clean row counts.
COMPARE_RAW_CLEAN_COUNTS_SQL = f"""
SELECT raw_rows, clean_rows, raw_rows = clean_rows AS passed
FROM (SELECT count(*) AS raw_rows, count(*) FILTER (WHERE NOT {blank_sql('area_code')}) AS clean_rows FROM ledger_raw)
"""

# Unparsed order dates among non-blank rows.
DATE_NULL_COUNTS_SQL = f"""
SELECT mdy_nulls, dmy_nulls, mdy_nulls = 0 AND dmy_nulls = 0 AS passed
FROM (
  SELECT CAST(count(*) FILTER (WHERE {date_sql('order_date_mdy', 'mdy')} IS NULL) AS BIGINT) AS mdy_nulls,
         CAST(count(*) FILTER (WHERE {date_sql('order_date_dmy', 'dmy')} IS NULL) AS BIGINT) AS dmy_nulls
  FROM ledger_raw WHERE NOT {blank_sql('area_code')}
)
"""


def _problem_branch(c: str) -> str:
    present = f"{c} IS NOT NULL AND NOT regexp_full_match({c}, '\\s*')"
    return (
        f"SELECT line_key, batch_id, loaded_at, 'invalid_{c}' AS problem, {c} AS raw_value "
        f"FROM ledger_raw WHERE {present} AND {typed_sql(c)} IS NULL"
    )


# Every failing raw value with its problem.
QUARANTINE_BAD_VALUES_SQL = (
    "SELECT line_key, batch_id, loaded_at, 'missing_area_code' AS problem, area_code AS raw_value "
    f"FROM ledger_raw WHERE {blank_sql('area_code')}\nUNION ALL\n"
    + "\nUNION ALL\n".join(_problem_branch(c) for c in [*COUNTS, "order_date_mdy", "order_date_dmy", *MONEY])
)

# Late lines per order month.
LATE_LINE_REPORT_SQL = f"""
WITH r AS (
  SELECT loaded_at, {date_sql('order_date_mdy', 'mdy')} AS d, {money_sql('sales')} AS sales
  FROM ledger_raw WHERE NOT {blank_sql('area_code')}
), m AS (
  SELECT CAST(date_trunc('month', d) AS DATE) AS order_month, loaded_at, sales,
         CAST(date_trunc('month', d) + INTERVAL 1 MONTH AS TIMESTAMP) AS closed
  FROM r WHERE d IS NOT NULL
)
SELECT order_month, count(*) AS lines,
       count(*) FILTER (WHERE loaded_at > closed + INTERVAL 60 DAY) AS late_lines,
       CAST(coalesce(sum(sales) FILTER (WHERE loaded_at > closed + INTERVAL 60 DAY), 0) AS DECIMAL(38,2)) AS late_sales,
       CAST(max(floor(epoch(loaded_at - closed) / 86400)) AS INTEGER) AS max_delay_days
FROM m GROUP BY order_month
"""

# Lines whose first and latest copies differ in sales, COGS or profit.
CORRECTION_AUDIT_SQL = f"""
WITH g0 AS (
  SELECT line_key, count(*) AS copies,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS latest_loaded_at,
         arg_min({{'s': sales, 'c': cogs, 'p': profit}}, loaded_at) AS f,
         arg_max({{'s': sales, 'c': cogs, 'p': profit}}, loaded_at) AS l
  FROM ledger_raw GROUP BY line_key
), g AS (
  SELECT line_key, copies, first_loaded_at, latest_loaded_at,
         f.s AS fs, l.s AS ls, f.c AS fc, l.c AS lc, f.p AS fp, l.p AS lp FROM g0
)
SELECT line_key, copies, first_loaded_at, latest_loaded_at,
       CAST({money_sql('ls')} - {money_sql('fs')} AS DECIMAL(11,2)) AS sales_change,
       CAST({money_sql('lc')} - {money_sql('fc')} AS DECIMAL(11,2)) AS cogs_change,
       CAST({money_sql('lp')} - {money_sql('fp')} AS DECIMAL(11,2)) AS profit_change
FROM g
WHERE fs IS DISTINCT FROM ls OR fc IS DISTINCT FROM lc OR fp IS DISTINCT FROM lp
"""

# Loaded against declared rows per batch.
RECONCILE_BATCHES_TO_MANIFEST_SQL = """
WITH l AS (
  SELECT batch_id, count(*) AS loaded_rows, count(DISTINCT line_key) AS distinct_lines
  FROM ledger_raw GROUP BY batch_id
)
SELECT coalesce(m.batch_id, l.batch_id) AS batch_id, m.source_file, m.status, m.declared_rows,
       CAST(coalesce(l.loaded_rows, 0) AS BIGINT) AS loaded_rows,
       CAST(coalesce(l.distinct_lines, 0) AS BIGINT) AS distinct_lines,
       CAST(coalesce(l.loaded_rows, 0) - m.declared_rows AS BIGINT) AS difference,
       coalesce(m.declared_rows = coalesce(l.loaded_rows, 0), false) AS passed
FROM load_manifest m FULL OUTER JOIN l ON m.batch_id = l.batch_id
"""

_KEYS = "order_month, product_line, product_type, product, market, state, market_size, type"
_MEASURES = "sales, cogs, total_expenses, profit, marketing, budget_sales, budget_cogs, budget_profit"

# One fact over the typed feed and the current raw-loaded lines, with source row counts.
COMBINE_FEEDS_MONTHLY_FACT_SQL = f"""
WITH u AS (
  SELECT CAST(date_trunc('month', order_date_mdy) AS DATE) AS order_month,
         product_line, product_type, product, market, state, market_size, type, {_MEASURES}
  FROM ledger_typed
  UNION ALL
  SELECT {_KEYS}, {_MEASURES} FROM ({UPSERT_LEDGER_LINES_SQL}) r
)
SELECT {_KEYS},
       CAST(sum(sales) AS DECIMAL(38,2)) AS sales, CAST(sum(cogs) AS DECIMAL(38,2)) AS cogs,
       CAST(sum(total_expenses) AS DECIMAL(38,2)) AS total_expenses, CAST(sum(profit) AS DECIMAL(38,2)) AS profit,
       CAST(sum(marketing) AS DECIMAL(38,2)) AS marketing, CAST(sum(budget_sales) AS DECIMAL(38,2)) AS budget_sales,
       CAST(sum(budget_cogs) AS DECIMAL(38,2)) AS budget_cogs, CAST(sum(budget_profit) AS DECIMAL(38,2)) AS budget_profit,
       count(*) AS source_rows
FROM u GROUP BY ALL
"""
