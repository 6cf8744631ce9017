"""Jobs that type the raw ledger and store the clean and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.operators import audits, cleaning, facts
from marginlens.plans.store import save_table
from marginlens.schema import FACT_MEASURES
from marginlens.session import steady_splits
from marginlens.sources.tables import describe_columns, ledger_raw, ledger_typed, preview


def drop_blank_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows with an area code; blank rows dropped, kept rows unchanged."""
    return cleaning.drop_blank_rows(ledger_raw(spark, base_dir))


def trim_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven raw text dimensions with outer spaces removed."""
    return ledger_raw(spark, base_dir).select("line_key", "loaded_at", *cleaning.trimmed_dimensions())


def parse_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area code, inventory and record count typed as non-negative integers."""
    return ledger_raw(spark, base_dir).select("line_key", "loaded_at", *cleaning.parsed_counts())


def parse_order_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both order-date texts typed as dates."""
    return ledger_raw(spark, base_dir).select("line_key", "loaded_at", *cleaning.parsed_dates())


def parse_money(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten money texts typed as ``decimal(10,2)``."""
    return ledger_raw(spark, base_dir).select("line_key", "loaded_at", *cleaning.parsed_money())


def describe_raw_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column positions, names and types of the raw ledger."""
    return describe_columns(ledger_raw(spark, base_dir))


def preview_ledger_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten unchanged raw ledger rows."""
    return preview(ledger_raw(spark, base_dir), 10)


def assign_row_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed feed with a dense, repeatable ``row_id``."""
    return cleaning.assign_row_ids(ledger_typed(spark, base_dir))


def store_clean_ledger(raw: DataFrame, root: str | None = None, name: str = "clean_ledger") -> DataFrame:
    """Clean the stored raw ledger and store the result as table ``name``, replacing it."""
    with steady_splits(raw.sparkSession):
        return save_table(cleaning.clean_ledger(raw), name, root)


def clean_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed, trimmed, keyed clean ledger, stored and read back."""
    return store_clean_ledger(ledger_raw(spark, base_dir))


def store_monthly_fact(clean: DataFrame, root: str | None = None, name: str = "monthly_fact") -> DataFrame:
    """Roll clean lines into the monthly fact and store it, replacing it."""
    return save_table(facts.monthly_fact(clean), name, root)


def clean_fact_reconciliation(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """Totals of every fact measure on the clean and fact sides, with differences."""
    return audits.reconcile_totals(clean, fact, {m: m for m in FACT_MEASURES})


def monthly_fact_from_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the raw ledger, store it, roll it up and store the fact.

    The stored fact is returned after its totals are reconciled with the
    stored clean table; a failed reconciliation raises.
    """
    clean = store_clean_ledger(ledger_raw(spark, base_dir))
    fact = store_monthly_fact(clean)
    check = clean_fact_reconciliation(clean, fact).select("passed").first()
    if check is None or not check["passed"]:
        raise RuntimeError("monthly fact totals do not reconcile with the clean ledger")
    return fact


def retrim_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-trim the typed ledger's dimensions and replace the stored table."""
    stored = save_table(ledger_typed(spark, base_dir), "typed_ledger")
    return save_table(cleaning.retrim_dimensions(stored), "typed_ledger")


def quarantine_bad_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every failing raw value with its problem, and load the rows around them.

    Each raw row is typed and checked once and stored in table ``clean_load``, with
    its problems and partitioned by ``held_back``: rows with any problem, blank rows
    among them, sit in ``held_back=true``, valid rows in ``held_back=false``.  So the
    load goes on while bad rows are held back, and readers of valid rows never open
    the others.  The problems of the held-back rows go to table ``quarantine``, one
    row each.  Returns that table.
    """
    checked = audits.checked_rows(ledger_raw(spark, base_dir))
    load = save_table(checked.withColumn("held_back", F.col("problems").isNotNull()), "clean_load", partition_by=["held_back"])
    return save_table(audits.listed_problems(load.where("held_back = 'true'")), "quarantine")


def compare_raw_clean_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw and clean row counts side by side; equal only without blank rows."""
    raw = ledger_raw(spark, base_dir)
    counts = audits.compare_row_counts(raw, cleaning.drop_blank_rows(raw), "equal")
    return counts.select(
        F.col("upstream_rows").alias("raw_rows"),
        F.col("downstream_rows").alias("clean_rows"),
        "passed",
    )


def date_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows whose order dates are missing or failed to parse."""
    clean = cleaning.drop_blank_rows(ledger_raw(spark, base_dir)).select(*cleaning.parsed_dates())
    return audits.null_counts(clean, {"mdy_nulls": "order_date_mdy", "dmy_nulls": "order_date_dmy"})

