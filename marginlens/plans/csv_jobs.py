"""Loading dropped CSV ledger files into a raw text table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginlens.plans import store
from marginlens.sources.csv_files import parse_csv_lines
from marginlens.sources.tables import ledger_csv


def load_csv_lines(lines: DataFrame, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse CSV lines; store the raw rows and the quarantined lines; return both."""
    rows, quarantine = parse_csv_lines(lines)
    stored_quarantine = store.save_table(quarantine, "csv_quarantine", root)
    stored_rows = store.save_table(rows, "csv_raw_rows", root)
    return stored_rows, stored_quarantine


def load_ledger_csv_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw text rows of every dropped CSV file, columns mapped by header name."""
    rows, _ = load_csv_lines(ledger_csv(spark, base_dir))
    return rows
