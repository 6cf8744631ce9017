"""Column names and types shared by every stage of the ledger."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven text dimensions of a ledger line, in ledger column order.
DIMENSIONS = [
    "market_size",
    "market",
    "product_line",
    "product_type",
    "product",
    "state",
    "type",
]

# The three integer columns that arrive as text in the raw ledger.
COUNTS = ["area_code", "inventory", "number_of_records"]

# The two order-date columns: month-first and day-first.
DATES = ["order_date_mdy", "order_date_dmy"]

# The ten money columns, in ledger column order.
MONEY = [
    "budget_cogs",
    "budget_margin",
    "budget_profit",
    "budget_sales",
    "cogs",
    "margin",
    "marketing",
    "profit",
    "sales",
    "total_expenses",
]

# Ledger body columns, in the order every ledger table stores them.
LEDGER_COLUMNS = [
    "area_code",
    "inventory",
    "market_size",
    "market",
    "number_of_records",
    "product_line",
    "product_type",
    "product",
    "state",
    "type",
    "order_date_mdy",
    "order_date_dmy",
    *MONEY,
]

# Grain of the monthly fact table.
FACT_KEYS = [
    "order_month",
    "product_line",
    "product_type",
    "product",
    "market",
    "state",
    "market_size",
    "type",
]

# Additive measures carried into the monthly fact, in fact column order.
FACT_MEASURES = [
    "sales",
    "cogs",
    "total_expenses",
    "profit",
    "marketing",
    "budget_sales",
    "budget_cogs",
    "budget_profit",
]

# Header names of delivered CSV files, mapped to ledger column names.
CSV_HEADERS = {
    "Area Code": "area_code",
    "Inventory": "inventory",
    "Market Size": "market_size",
    "Market": "market",
    "Number of Records": "number_of_records",
    "Product Line": "product_line",
    "Product Type": "product_type",
    "Product": "product",
    "State": "state",
    "Type": "type",
    "Order Date (MDY)": "order_date_mdy",
    "Order Date (DMY)": "order_date_dmy",
    "Budget COGS": "budget_cogs",
    "Budget Margin": "budget_margin",
    "Budget Profit": "budget_profit",
    "Budget Sales": "budget_sales",
    "COGS": "cogs",
    "Margin": "margin",
    "Marketing": "marketing",
    "Profit": "profit",
    "Sales": "sales",
    "Total Expenses": "total_expenses",
}

# Money type of one ledger line, and of sums and ratios over many lines.
LINE_MONEY = T.DecimalType(10, 2)
SUM_MONEY = T.DecimalType(38, 2)
RATIO = T.DecimalType(38, 6)

# The raw ledger as loaded: load metadata, then every body column as text.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("line_key", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in LEDGER_COLUMNS]
)


def typed_field(name: str) -> T.StructField:
    """Type of a ledger body column once it has been cleaned."""
    if name in COUNTS:
        return T.StructField(name, T.LongType())
    if name in DATES:
        return T.StructField(name, T.DateType())
    if name in MONEY:
        return T.StructField(name, LINE_MONEY)
    return T.StructField(name, T.StringType())


# The typed ledger feed: a line key and every body column, typed.
TYPED_SCHEMA = T.StructType(
    [T.StructField("line_key", T.LongType())] + [typed_field(c) for c in LEDGER_COLUMNS]
)
