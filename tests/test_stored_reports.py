"""Stored tables and report views are found by name in a later application."""

from __future__ import annotations

import ast
import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marginlens.operators import cleaning, facts, reports
from marginlens.plans import stored_reports
from marginlens.sources.tables import ledger_raw

APPLICATION = """
import sys
from marginlens.plans import stored_reports
from marginlens.session import build_session

spark = build_session("local[2]", **{"spark.sql.shuffle.partitions": "2"})
kinds = stored_reports.open_reports(spark, sys.argv[1])
print("FOUND", [(name, kind, n, str(sales)) for name, kind, n, sales in stored_reports.relation_totals(spark, kinds)])
"""


def _opened_elsewhere(root: str) -> set[tuple]:
    settings = os.environ | {"PYTHONPATH": os.pathsep.join([str(Path(__file__).parents[1]), os.environ.get("PYTHONPATH", "")])}
    done = subprocess.run([sys.executable, "-c", APPLICATION, root], env=settings, capture_output=True, text=True, check=True)
    return set(ast.literal_eval(done.stdout.rpartition("FOUND")[2].strip()))


def test_second_application_reads_all_relations_of_the_latest_ledger(spark, sf0001, tmp_path):
    raw = ledger_raw(spark, sf0001)
    for given in (raw, raw.where(F.col("line_key") % 2 == 0)):
        stored_reports.keep_reports(given, str(tmp_path))
        clean = cleaning.clean_rows(given)
        fact = facts.monthly_fact(clean).cache()
        sales = str(fact.agg(F.sum("sales")).first()[0])
        expected = {("clean_ledger", "table", clean.count(), sales), ("monthly_fact", "table", fact.count(), sales)}
        expected |= {(name, "view", report(fact).count(), sales) for name, report in reports.REPORTS.items()}
        fact.unpersist()
    assert _opened_elsewhere(str(tmp_path)) == expected


def test_nothing_stored_is_an_error(spark, tmp_path):
    with pytest.raises(LookupError):
        stored_reports.open_reports(spark, str(tmp_path))
