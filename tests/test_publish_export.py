"""Published views and exported CSV files, checked by exact round trip."""

from __future__ import annotations

import csv
import io
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from marginlens.operators import facts, reports
from marginlens.plans.refresh import export_reports, publish_views
from marginlens.sources.tables import ledger_typed


def test_views_published_and_retired(spark, sf0001):
    fact = facts.monthly_fact(ledger_typed(spark, sf0001))
    spark.sql("SELECT 1 AS x").createOrReplaceTempView("product_profitability")
    out = {r.view_name: r.column_count for r in publish_views(fact).collect()}
    assert out == {
        "budget_vs_actual_variance": 13,
        "cost_breakdown": 15,
        "monthly_product_line_performance": 17,
        "monthly_market_cogs_performance": 10,
        "monthly_product_cogs_performance": 12,
        "margin_by_market_state": 11,
    }
    assert not spark.catalog.tableExists("product_profitability")
    view = spark.table("cost_breakdown")
    assert sorted(map(tuple, view.collect())) == sorted(map(tuple, reports.cost_breakdown(fact).collect()))
    assert {r.view_name for r in publish_views(fact).collect()} == set(out)


def _render(v):
    if v is None:
        return ""
    return v.isoformat() if hasattr(v, "isoformat") else str(v)


def test_export_round_trip(spark, sf0001):
    fact = facts.monthly_fact(ledger_typed(spark, sf0001))
    folder = tempfile.mkdtemp(prefix="export-")
    for _ in range(2):
        lines = export_reports(fact, folder)
    for name in reports.EXPORTED_REPORTS:
        text = [r.line for r in lines.where(F.col("report") == name).collect()]
        report = reports.REPORTS[name](fact)
        header = ",".join(report.columns)
        assert text.count(header) == 1
        parsed = list(csv.reader(io.StringIO("\n".join(t for t in text if t != header))))
        expected = [[_render(v) for v in r] for r in report.collect()]
        assert sorted(parsed) == sorted(expected)
        for row in parsed:
            for value, field in zip(row, report.schema.fields):
                if value and field.dataType.simpleString() == "decimal(38,6)":
                    assert len(value.split(".")[1]) == 6
                    assert Decimal(value) == Decimal(value).quantize(Decimal("0.000001"))
