"""Jobs that explain changes: by quarter, product, cost, correction after the close, and spelling."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from marginlens.operators import cleaning, conforming, margin_changes
from marginlens.plans import store
from marginlens.plans.reporting import typed_fact
from marginlens.schema import FACT_MEASURES
from marginlens.session import checkpoint_root
from marginlens.sources.tables import area_codes, ledger_raw, product_catalog


def quarterly_budget_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual against budget per product line and calendar quarter."""
    return margin_changes.quarterly_budget_variance(typed_fact(spark, base_dir))


def product_margin_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's monthly margin change, split into product mix and product rates."""
    return margin_changes.product_margin_bridge(typed_fact(spark, base_dir))


def yearly_margin_change_by_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which cost moved each line's margin in a market from one year to the next."""
    return margin_changes.yearly_margin_change_by_cost(typed_fact(spark, base_dir))


def month_close_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed months as they stood at their close and as they stand now."""
    return margin_changes.month_close_restatement(ledger_raw(spark, base_dir))


def conformed_monthly_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store and return the monthly fact of current lines repaired from the reference lists.

    Lines without an entry stay in the fact with NULL columns.  They are listed, with
    the reason, in table ``lines_without_entry``.
    """
    rows = cleaning.current_values(ledger_raw(spark, base_dir), ["area_code", "product", "order_date_mdy", *FACT_MEASURES])
    checkpoint_root(spark)
    lines = cleaning.add_order_month(rows).drop("order_date_mdy").checkpoint()
    catalog = product_catalog(spark, base_dir)
    entries = conforming.product_entries(lines, catalog).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Once the entries are there, Spark knows their size, and shuffles the lines to join them only if it must.
        entries.count()
        conformed = conforming.conform(lines, area_codes(spark, base_dir), catalog, entries)
        store.save_table(conforming.lines_without_entry(conformed), "lines_without_entry")
        return store.save_table(conforming.conformed_fact(conformed), "conformed_monthly_fact")
    finally:
        entries.unpersist()
