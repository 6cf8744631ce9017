"""The full refresh audits before it exports, and audits read the ledger as seldom as they can."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marginlens.operators import facts
from marginlens.plans import audit_jobs, refresh
from marginlens.sources.tables import ledger_csv, ledger_raw, load_manifest


def run(spark, base: str, root) -> dict:
    tables = (read(spark, base) for read in (ledger_raw, ledger_csv, load_manifest))
    return {r.step: (r.rows, r.passed) for r in refresh.refresh_run(*tables, str(root)).collect()}


def test_a_cent_too_much_stops_the_export(spark, sf0001, tmp_path, monkeypatch):
    steps = run(spark, sf0001, tmp_path / "sound")
    assert all(steps[name][1] for name in refresh.MONEY_CHECKS)
    exported = spark.read.text(str(tmp_path / "sound" / "refresh_exports"))
    assert steps["export_lines_written"] == (exported.count(), True)
    assert steps["batches_match_manifest"][0] == load_manifest(spark, sf0001).count()

    rolled_up = facts.monthly_fact

    def with_a_cent(ledger):
        fact = rolled_up(ledger)
        cent = fact.limit(1).select(*[F.lit("0.01").cast("decimal(38,2)").alias(c) if c == "sales" else F.lit(None).alias(c) for c in fact.columns])
        return fact.unionByName(cent)

    monkeypatch.setattr(facts, "monthly_fact", with_a_cent)
    steps = run(spark, sf0001, tmp_path / "seeded")
    assert steps["clean_fact_totals"][1] is False
    assert steps["export_lines_written"] == (0, False)
    assert not os.path.exists(tmp_path / "seeded" / "refresh_exports")


@pytest.mark.parametrize(
    ("audit", "scans"), [("compare_stage_row_counts", 1), ("reconcile_report_totals", 0), ("cross_report_invariants", 0)]
)
def test_audits_read_the_ledger_once_for_the_fact(spark, sf0001, audit, scans):
    found = getattr(audit_jobs, audit)(spark, sf0001)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == scans
    assert found.where("NOT passed").count() == 0 or audit == "compare_stage_row_counts"
