"""Ledger tables and report views that later sessions find by name.

Session views end with their session.  Here the definitions are kept beside the
stored tables, in one small catalog file: for each table the version it names, for
each view the report and the table it reads.  The file is replaced in one step once
everything it names is stored, so a session always sees tables and views that belong
together.  Opening a view only defines it; nothing is computed until it is read.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.operators import reports
from marginlens.plans import store
from marginlens.plans.cleaning_jobs import clean_fact_reconciliation, store_clean_ledger, store_monthly_fact
from marginlens.session import apply_defaults
from marginlens.sources.tables import ledger_raw

CATALOG = "report_catalog.json"
TABLES = ["clean_ledger", "monthly_fact"]


def keep_reports(raw: DataFrame, root: str | None = None) -> None:
    """Store the clean ledger and its fact, and the definitions of the six reports over it.

    An earlier catalog stays valid until the new one replaces it, also if this stops
    midway or the totals of ledger and fact differ, which raises.
    """
    spark = raw.sparkSession
    root = root or store.tables_root(spark)
    clean = store_clean_ledger(raw, root)
    fact = store_monthly_fact(clean, root)
    if not clean_fact_reconciliation(clean, fact).first()["passed"]:
        raise RuntimeError("monthly fact totals do not reconcile with the clean ledger")
    versions = {name: os.path.basename(store.current_version_path(spark, name, root)) for name in TABLES}
    views = {name: {"report": name, "reads": "monthly_fact"} for name in reports.REPORTS}
    store.write_text(spark, os.path.join(root, CATALOG), json.dumps({"tables": versions, "views": views}, indent=1))


def open_reports(spark: SparkSession, root: str | None = None) -> dict[str, str]:
    """Make every stored table and view available by name in this session, without building it.

    Returns each name with its kind, ``table`` or ``view``.
    """
    root = root or store.tables_root(spark)
    text = store.read_text(spark, os.path.join(root, CATALOG))
    if text is None:
        raise LookupError(f"no reports have been stored under {root}")
    catalog = json.loads(text)
    tables = {name: spark.read.parquet(os.path.join(root, name, version)) for name, version in catalog["tables"].items()}
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    for name, view in catalog["views"].items():
        reports.REPORTS[view["report"]](tables[view["reads"]]).createOrReplaceTempView(name)
    return dict.fromkeys(tables, "table") | dict.fromkeys(catalog["views"], "view")


def relation_totals(spark: SparkSession, kinds: dict[str, str]) -> list[tuple]:
    """Name, kind, row count and total sales of each relation open in this session."""
    found = []
    for name, kind in kinds.items():
        relation = spark.table(name)
        sales = next(c for c in ("sales", "actual_sales", "total_sales") if c in relation.columns)
        totals = relation.agg(F.count(F.lit(1)).alias("n"), F.sum(sales).cast("decimal(38,2)").alias("sales")).first()
        found.append((name, kind, totals["n"], totals["sales"]))
    return found


def reopen_stored_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store tables and views of the raw ledger, then read all of them by name in a new session."""
    keep_reports(ledger_raw(spark, base_dir))
    later = spark.newSession()
    apply_defaults(later)
    totals = relation_totals(later, open_reports(later))
    return spark.createDataFrame(totals, "relation string, kind string, n_rows long, sales decimal(38,2)")
