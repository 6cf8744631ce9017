"""Rows numbered in the order of the scan, and rows validated once on their way in."""

from __future__ import annotations

from pyspark.sql import functions as F

from marginlens.operators import audits, cleaning
from marginlens.plans import cleaning_jobs, store
from marginlens.session import steady_splits
from marginlens.sources.tables import ledger_raw


def test_ids_are_dense_over_many_files_and_no_row_is_shuffled(spark, sf0001, odd_dir, tmp_path):
    raw = ledger_raw(spark, sf0001).unionByName(ledger_raw(spark, odd_dir))
    folder = str(tmp_path / "raw")
    raw.repartition(23).write.parquet(folder)
    stored = spark.read.parquet(folder)
    expected = cleaning.drop_blank_rows(stored).count()
    clean = cleaning_jobs.store_clean_ledger(stored, str(tmp_path / "tables"))
    found = clean.agg(F.count("*"), F.min("row_id"), F.max("row_id"), F.count_distinct("row_id")).first()
    assert tuple(found) == (expected, 1, expected, expected)

    plan = cleaning.clean_ledger(stored)._jdf.queryExecution().executedPlan().toString()
    rows, counts = plan.split("BroadcastExchange")
    assert "Exchange" not in rows and "line_key" in rows
    # The counting pass reads the area code alone, so only counts are shuffled.
    assert "ReadSchema: struct<area_code:string>" in counts


def test_ids_of_a_union_and_of_an_empty_table(spark, odd_dir, tmp_path):
    raw = ledger_raw(spark, odd_dir)
    both = cleaning_jobs.store_clean_ledger(raw.unionByName(raw), str(tmp_path), "twice")
    n = 2 * cleaning.drop_blank_rows(raw).count()
    assert sorted(r["row_id"] for r in both.select("row_id").collect()) == list(range(1, n + 1))
    assert cleaning_jobs.store_clean_ledger(raw.where("false"), str(tmp_path), "none").count() == 0


def test_steady_splits_restores_the_setting(spark):
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    with steady_splits(spark):
        assert spark.conf.get(name) == "1024"
    assert spark.conf.get(name, None) == before


def test_valid_rows_load_while_failing_rows_are_held_back(spark, odd_dir, tmp_path):
    # The second row's values are deliberately broken for this test.
    columns = ledger_raw(spark, odd_dir)
    good = columns.where("area_code IS NOT NULL").limit(1).select(
        *[F.lit("1").alias(c) if c in audits.VALIDATED_COLUMNS else F.col(c) for c in columns.columns]
    ).withColumns({"order_date_mdy": F.lit("01/02/20"), "order_date_dmy": F.lit(" \t")})
    bad = good.withColumns({"area_code": F.lit("  "), "sales": F.lit("1.2.3"), "profit": F.lit(None).cast("string")})
    checked = audits.checked_rows(good.unionByName(bad))
    assert checked.where("problems IS NULL").select("sales").count() == 1
    listed = {(r["problem"], r["raw_value"]) for r in audits.listed_problems(checked).collect()}
    assert listed == {("missing_area_code", "  "), ("invalid_sales", "1.2.3")}

    problems = cleaning_jobs.quarantine_bad_values(spark, odd_dir)
    load = store.load_table(spark, "clean_load")
    assert load.count() == columns.count()
    held = load.where("held_back = 'true'")
    assert held.agg(F.sum(F.size("problems"))).first()[0] == problems.count()
    valid = load.where("held_back = 'false'").drop("held_back", "problems")
    typed = cleaning.clean_rows(columns)
    assert valid.exceptAll(typed).count() == 0
    assert valid.count() + held.where("area_code IS NOT NULL OR array_contains(problems.problem, 'invalid_area_code')").count() == typed.count()
