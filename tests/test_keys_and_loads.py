"""Surrogate keys, incremental loads, CSV files and audits checked by brute force.

These jobs have no single SQL statement to compare with: row ids leave their
assignment open, loads must give the same rows however batches arrive, and
audits state invariants.  Each test checks the stated property directly.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

from pyspark.sql import functions as F

from marginlens.operators import cleaning, facts
from marginlens.plans import audit_jobs, cleaning_jobs, store
from marginlens.schema import CSV_HEADERS, LEDGER_COLUMNS
from marginlens.session import work_folder
from marginlens.sources.csv_files import read_ledger_files
from marginlens.sources.tables import ledger_raw, ledger_typed


def _ids_by_content(df, id_column="row_id"):
    """Counter of (row content without the id) -> sorted tuple of its ids."""
    grouped = {}
    for row in df.collect():
        d = row.asDict()
        rid = d.pop(id_column)
        grouped.setdefault(tuple(d.items()), []).append(rid)
    return {k: tuple(sorted(v)) for k, v in grouped.items()}


def _assert_dense(df, n):
    stats = df.agg(F.count("*").alias("rows"), F.min("row_id").alias("lo"), F.max("row_id").alias("hi"),
                   F.countDistinct("row_id").alias("ids")).first()
    assert (stats["rows"], stats["lo"], stats["hi"], stats["ids"]) == (n, 1 if n else None, n if n else None, n)


def test_row_ids_dense_and_independent_of_partitioning(spark, sf001):
    typed = ledger_typed(spark, sf001)
    n = typed.count()
    a = cleaning.assign_row_ids(typed.repartition(3))
    b = cleaning.assign_row_ids(typed.repartition(11, "state"))
    _assert_dense(a, n)
    _assert_dense(b, n)
    assert _ids_by_content(a) == _ids_by_content(b)


def test_row_ids_hot_group_and_odd_rows(spark):
    # Made-up rows: one line copied 5000 times, plus NULLs, empty text and a
    # repeated pair, so a hot group spans several id chunks and buckets.
    hot = [(1, None, "", decimal.Decimal("1.50"), dt.date(2020, 1, 1))] * 5000
    odd = [
        (2, "West", "Coffee", None, None),
        (2, "West", "Coffee", None, None),
        (None, None, None, None, None),
        (3, " West ", "Tea", decimal.Decimal("-0.01"), dt.date(1999, 12, 31)),
    ]
    schema = "line_key bigint, market string, product_line string, sales decimal(10,2), order_date date"
    df = spark.createDataFrame(hot + odd, schema)
    first = cleaning.assign_row_ids(df.repartition(5), buckets=4, chunk=7)
    second = cleaning.assign_row_ids(df.coalesce(1), buckets=4, chunk=7)
    _assert_dense(first, len(hot) + len(odd))
    ids = _ids_by_content(first)
    assert ids == _ids_by_content(second)
    hot_key = (("line_key", 1), ("market", None), ("product_line", ""), ("sales", decimal.Decimal("1.50")),
               ("order_date", dt.date(2020, 1, 1)))
    assert len(ids[hot_key]) == 5000
    # A group's ids form one contiguous range.
    assert ids[hot_key][-1] - ids[hot_key][0] == 4999


def test_clean_ledger_keeps_non_blank_rows_and_reruns_equal(spark, odd_dir):
    raw = ledger_raw(spark, odd_dir)
    blank = raw.where(F.col("area_code").isNull() | (F.trim("area_code") == "")).count()
    first = cleaning_jobs.clean_ledger(spark, odd_dir)
    second = cleaning_jobs.clean_ledger(spark, odd_dir)
    n = raw.count() - blank
    _assert_dense(first, n)
    assert first.columns == ["line_key", "batch_id", "loaded_at", *LEDGER_COLUMNS, "row_id", "order_month"]
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    typed_rows = cleaning.clean_rows(raw).select(*first.columns[:-2], "order_month")
    assert first.drop("row_id").exceptAll(typed_rows).count() == 0
    assert typed_rows.exceptAll(first.drop("row_id")).count() == 0


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_update_columns_rewrites_matching_rows_only(spark):
    df = spark.createDataFrame(
        [(1, " a ", 10), (2, "b", None), (None, "c ", 30)], "k int, name string, amount int"
    )
    out = cleaning.update_columns(df, {"name": F.trim("name"), "amount": F.lit(0)}, F.col("k") > 1)
    assert out.schema == df.schema
    assert sorted(out.collect(), key=lambda r: str(r)) == sorted(
        [(1, " a ", 10), (2, "b", 0), (None, "c ", 30)], key=lambda r: str(r)
    )
    everywhere = cleaning.update_columns(df, {"name": F.trim("name")})
    assert {r["name"] for r in everywhere.collect()} == {"a", "b", "c"}


def test_ledger_files_round_trip(spark, odd_dir):
    raw = ledger_raw(spark, odd_dir)
    headers = {name: header for header, name in CSV_HEADERS.items()}
    folder = work_folder(spark, "ledger-files")
    (
        raw.select(*[F.col(c).alias(headers[c]) for c in reversed(LEDGER_COLUMNS)])
        .write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
    back = read_ledger_files(spark, folder, multi_line=True)
    assert back.columns == ["line_key", "batch_id", "loaded_at", *LEDGER_COLUMNS]
    # CSV holds no difference between an empty and a missing field.
    empty_as_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in LEDGER_COLUMNS]
    assert Counter(tuple(r) for r in back.select(*empty_as_null).collect()) == Counter(
        tuple(r) for r in raw.select(*empty_as_null).collect()
    )
    assert back.where(F.col("line_key").isNotNull()).count() == 0


def test_report_audits_pass_on_consistent_fact(spark, sf001):
    totals = audit_jobs.reconcile_report_totals(spark, sf001).collect()
    expected_pairs = sum(len(v) for v in audit_jobs.REPORT_MEASURES.values())
    assert len(totals) == expected_pairs and all(r["passed"] for r in totals)
    invariants = audit_jobs.cross_report_invariants(spark, sf001).collect()
    assert invariants and all(r["passed"] and r["mismatches"] == 0 for r in invariants)


def test_stage_row_counts_match_brute_force(spark, sf001):
    typed = ledger_typed(spark, sf001)
    fact = facts.monthly_fact(typed)
    from marginlens.operators import reports

    got = {r["stage"]: (r["upstream_rows"], r["downstream_rows"], r["passed"])
           for r in audit_jobs.compare_stage_row_counts(spark, sf001).collect()}
    fact_rows = len(fact.collect())
    assert got["monthly_fact"][:2] == (len(typed.collect()), fact_rows)
    for stage, expect in audit_jobs.STAGE_EXPECTATIONS.items():
        if stage == "monthly_fact":
            continue
        down = len(reports.REPORTS[stage](fact).collect())
        ok = {"fewer": down < fact_rows, "fewer_or_equal": down <= fact_rows, "equal": down == fact_rows}[expect]
        assert got[stage] == (fact_rows, down, ok)


def test_stored_table_replaced_by_new_version(spark):
    root = work_folder(spark, "store")
    first = store.save_table(spark.range(3), "t", root)
    second = store.save_table(spark.range(5), "t", root)
    assert first.count() == 3 and second.count() == 5
    assert store.load_table(spark, "t", root).count() == 5
    assert len([c for c in store.list_children(spark, os.path.join(root, "t")) if c.startswith("v")]) == 2
