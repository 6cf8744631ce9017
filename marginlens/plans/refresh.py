"""Publishing jobs and the full refresh run.

``publish_views``   stores the monthly fact once and publishes the six reports
                    as named views over it, retiring an old view.
``export_reports``  writes the five exported reports as CSV text files.
``refresh_run``     runs the whole chain: reconcile batches, load CSV files, clean,
                    store the fact, publish, audit every stage and export.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginlens.operators import audits, facts, reports
from marginlens.plans import audit_jobs, store
from marginlens.plans.cleaning_jobs import store_clean_ledger
from marginlens.plans.csv_jobs import load_csv_lines
from marginlens.schema import FACT_MEASURES, RAW_SCHEMA
from marginlens.sources.tables import ledger_csv, ledger_raw, ledger_typed, load_manifest

# A view name that older runs published and this one retires.
RETIRED_VIEWS = ["product_profitability"]


def publish_views(fact: DataFrame, retire: list[str] = RETIRED_VIEWS) -> DataFrame:
    """Publish the six reports as views over ``fact``; drop retired views.

    Returns one row per published view with its column count.  Rerunning
    replaces the same views and changes nothing.
    """
    spark = fact.sparkSession
    published = []
    for name, build in reports.REPORTS.items():
        view = build(fact)
        view.createOrReplaceTempView(name)
        published.append((name, len(view.columns)))
    for name in retire:
        spark.catalog.dropTempView(name)
    schema = T.StructType(
        [T.StructField("view_name", T.StringType(), False), T.StructField("column_count", T.IntegerType(), False)]
    )
    return spark.createDataFrame(published, schema)


def publish_report_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the typed feed's monthly fact once and publish the six report views."""
    fact = store.save_table(facts.monthly_fact(ledger_typed(spark, base_dir)), "published_monthly_fact")
    return publish_views(fact)


def _csv_field(c: Column, data_type: T.DataType) -> Column:
    """One value rendered as a CSV field: fixed decimals, ISO dates, quoted text."""
    if isinstance(data_type, T.StringType):
        needs_quotes = c.rlike('[,"\r\n]')
        quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(needs_quotes, quoted).otherwise(c)
    elif isinstance(data_type, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def report_lines(name: str, report: DataFrame) -> DataFrame:
    """A report as CSV text: a header line, then one line per row.

    ``_order`` is 0 for the header and 1 for data lines, so a writer can put
    the header first.
    """
    fields = [_csv_field(F.col(f.name), f.dataType) for f in report.schema.fields]
    body = report.select(F.lit(name).alias("report"), F.concat_ws(",", *fields).alias("line"), F.lit(1).alias("_order"))
    spark = report.sparkSession
    header = spark.createDataFrame([(name, ",".join(report.columns), 0)], "report string, line string, _order int")
    return header.unionByName(body)


def export_reports(fact: DataFrame, folder: str, names: list[str] = reports.EXPORTED_REPORTS) -> DataFrame:
    """Write one CSV file per report under ``folder``; return the written lines.

    Each report's lines go to one task (reports are aggregates, one row per
    group), header first, so every report is exactly one file; a rerun
    replaces the files.
    """
    lines = reduce(DataFrame.unionByName, [report_lines(n, reports.REPORTS[n](fact)) for n in names])
    (
        lines.repartition("report")
        .sortWithinPartitions("report", "_order")
        .select("report", "line")
        .write.mode("overwrite")
        .partitionBy("report")
        .text(folder)
    )
    spark = fact.sparkSession
    return spark.read.text(folder).select("report", F.col("value").alias("line"))


def export_report_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the five exported reports of the typed feed as CSV files."""
    fact = facts.monthly_fact(ledger_typed(spark, base_dir))
    folder = os.path.join(store.tables_root(spark), "exports")
    return export_reports(fact, folder)


def csv_rows_as_raw(rows: DataFrame) -> DataFrame:
    """CSV-loaded rows in the raw ledger's layout; they carry no load metadata."""
    return rows.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields[:3]],
        *[F.col(f.name) for f in RAW_SCHEMA.fields[3:]],
    )


#: Checks whose failure keeps the reports from being exported: money was lost or invented.
MONEY_CHECKS = ["clean_fact_totals", "report_totals", "cross_report_invariants"]


def refresh_run(raw: DataFrame, csv_lines: DataFrame, manifest: DataFrame, root: str | None = None) -> DataFrame:
    """Run the whole chain and return one row per step or check.

    Steps: reconcile the raw batches with the manifest, parse and store the CSV files
    (quarantining bad lines), clean the raw ledger together with the CSV rows and store
    it, roll up and store the fact, publish the six views, audit every stage, and
    export the reports.  If money totals differ anywhere, nothing is exported, and
    earlier exports stay as they are.
    Columns: ``step``, ``rows`` (rows produced or checked) and ``passed`` (NULL for
    steps without a check).
    """
    spark = raw.sparkSession
    steps: list[tuple[str, int, bool | None]] = []

    def checked(name: str, df: DataFrame) -> None:
        found = df.agg(F.count(F.lit(1)).alias("rows"), F.bool_and("passed").alias("passed")).first()
        steps.append((name, found["rows"], found["passed"]))

    checked("batches_match_manifest", audits.batch_reconciliation(raw, manifest))
    csv_rows, quarantine = load_csv_lines(csv_lines, root)
    steps += [("csv_rows_loaded", csv_rows.count(), None), ("csv_lines_quarantined", quarantine.count(), None)]
    combined_raw = raw.select(*[f.name for f in RAW_SCHEMA.fields]).unionByName(csv_rows_as_raw(csv_rows))
    clean = store_clean_ledger(combined_raw, root, "refresh_clean_ledger")
    fact = store.save_table(facts.monthly_fact(clean), "refresh_monthly_fact", root)
    steps += [("clean_rows_stored", clean.count(), None), ("fact_rows_stored", fact.count(), None)]
    steps.append(("views_published", publish_views(fact).count(), None))

    checked("raw_clean_row_counts", audits.compare_row_counts(combined_raw, clean, "equal"))
    checked("clean_fact_totals", audits.reconcile_totals(clean, fact, {m: m for m in FACT_MEASURES}))
    checked("stage_row_counts", audit_jobs.stage_row_counts(clean, fact))
    checked("report_totals", audit_jobs.report_totals(fact))
    checked("cross_report_invariants", audit_jobs.report_invariants(fact))

    sound = all(passed for name, _, passed in steps if name in MONEY_CHECKS)
    folder = os.path.join(root or store.tables_root(spark), "refresh_exports")
    steps.append(("export_lines_written", export_reports(fact, folder).count() if sound else 0, sound))
    summary = spark.createDataFrame(steps, "step string, rows long, passed boolean")
    return store.save_table(summary.coalesce(1), "refresh_run_summary", root)


def ledger_refresh_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full refresh over the raw ledger and the dropped CSV files."""
    return refresh_run(ledger_raw(spark, base_dir), ledger_csv(spark, base_dir), load_manifest(spark, base_dir))
