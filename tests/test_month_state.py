"""State kept by month: lines that move, late and unordered copies, untouched files, a second run."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from marginlens.operators import trends
from marginlens.plans import store
from marginlens.schema import FACT_KEYS, FACT_MEASURES, LEDGER_COLUMNS, RAW_SCHEMA
from marginlens.session import work_folder


def _copies(spark, *copies):
    """Made-up raw copies, each (line key, batch, load time, order date, sales)."""
    rows = []
    for key, batch, loaded, ordered, sales in copies:
        body = dict.fromkeys(LEDGER_COLUMNS, None) | {"area_code": "206", "order_date_mdy": ordered, "sales": sales}
        rows.append((key, batch, dt.datetime.fromisoformat(loaded), *[body[c] for c in LEDGER_COLUMNS]))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _sales(fact):
    return {r["order_month"].isoformat()[:7]: r["sales"] for r in fact.collect()}


def _files(root, month):
    folder = os.path.join(root.removeprefix("file:"), "lines", f"part={month}")
    return sorted(name for name in os.listdir(folder) if name.endswith(".parquet"))


def test_small_text_file_is_replaced(spark):
    path = os.path.join(work_folder(spark, "text"), "log.json")
    for text in ("one", "two"):
        store.write_text(spark, path, text)
        assert store.read_text(spark, path) == text


def test_variance_effects_with_a_tiny_budget(spark):
    values = {"sales": 100, "profit": 7, "budget_sales": Decimal("0.01"), "budget_profit": Decimal(-2_000_000)}
    schema = ", ".join(f"{k} {'date' if k == 'order_month' else 'string'}" for k in FACT_KEYS)
    schema += ", " + ", ".join(f"{m} decimal(38,2)" for m in FACT_MEASURES)
    row = [None] * len(FACT_KEYS) + [Decimal(values.get(m, 0)) for m in FACT_MEASURES]
    found = trends.profit_variance_drivers(spark.createDataFrame([tuple(row)], schema)).first()
    assert found["budget_margin"] == -200_000_000
    assert found["volume_effect"] == Decimal("99.99") * -200_000_000
    assert found["rate_effect"] == 100 * (Decimal("0.07") + 200_000_000)
    assert found["residual"] == found["profit_variance"] - found["volume_effect"] - found["rate_effect"]
