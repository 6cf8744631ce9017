"""Sketches against exact counts and ranks; models against references and held-out data."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import date
from decimal import Decimal

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from marginlens.operators import models, sketches
from marginlens.plans import model_jobs
from marginlens.plans.cleaning_sql import blank_sql, date_sql
from marginlens.plans.reporting import typed_fact


def test_distinct_lines_within_bounds(spark, sf001):
    got = {r.order_month: r.est_lines for r in model_jobs.approx_distinct_lines_by_month(spark, sf001).collect()}
    path = os.path.join(sf001, "ledger_raw.parquet")
    exact = dict(
        duckdb.sql(
            f"""SELECT CAST(date_trunc('month', {date_sql('order_date_mdy', 'mdy')}) AS DATE) m, count(DISTINCT line_key)
                FROM read_parquet('{path}') WHERE NOT {blank_sql('area_code')} AND m IS NOT NULL GROUP BY m"""
        ).fetchall()
    )
    assert set(got) == set(exact)
    for month, n in exact.items():
        if n < 1000:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.05 * n


def test_distinct_per_group_large_groups(spark):
    # Made-up keys: one group of 50,000 distinct keys with copies, one small group.
    rows = spark.range(0, 60000).select(
        F.when(F.col("id") < 50000, F.lit("big")).otherwise(F.lit("small")).alias("g"),
        (F.col("id") % 50000).alias("k"),
    )
    rows = rows.unionByName(rows.where(F.col("g") == "big"))
    got = {r.g: r.est_lines for r in sketches.distinct_per_group(rows, "g", "k").collect()}
    assert got["small"] == 10000 or abs(got["small"] - 10000) <= 500
    assert abs(got["big"] - 50000) <= 2500


def test_quantiles_close_to_exact_ranks(spark, sf001):
    typed = spark.read.parquet(os.path.join(sf001, "ledger_typed.parquet"))
    got = {r.state: r for r in sketches.approx_sales_quantiles_by_state(typed).collect()}
    values = defaultdict(list)
    for r in typed.where(F.col("sales").isNotNull()).select("state", "sales").collect():
        values[r.state].append(r.sales)
    assert set(got) == set(values)
    for state, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[state].n_rows == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            value = getattr(got[state], name)
            ranks = [i + 1 for i, v in enumerate(vs) if v == value]
            assert ranks, (state, name)
            if n <= 100:
                assert vs[target - 1] == value
            else:
                assert min(abs(r - target) for r in ranks) <= 0.01 * n


def _ipf_reference(cells):
    markets = sorted({m for m, _, _, _ in cells})
    lines = sorted({line for _, line, _, _ in cells})
    s = np.zeros((len(markets), len(lines)))
    actual = np.zeros_like(s)
    for m, line, seed, act in cells:
        s[markets.index(m), lines.index(line)] = float(seed)
        actual[markets.index(m), lines.index(line)] = float(act)
    r, k = actual.sum(axis=1), actual.sum(axis=0)
    x = s.copy()
    for _ in range(20000):
        x *= (r / x.sum(axis=1))[:, None]
        x *= (k / x.sum(axis=0))[None, :]
        if np.max(np.abs(x.sum(axis=1) - r) / r) < 1e-12:
            break
    return {(m, line): x[markets.index(m), lines.index(line)] for m, line, _, _ in cells}


def test_rake_matches_numpy_reference(spark, sf0001):
    typed = spark.read.parquet(os.path.join(sf0001, "ledger_typed.parquet"))
    cells = [tuple(r) for r in models.budget_cells(typed).collect()]
    expected = _ipf_reference(cells)
    got = {(r.market, r.product_line): r for r in models.rake_budget(typed).collect()}
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert got[key].raked_budget is not None
        assert abs(got[key].raked_budget - value) <= 1e-6 * max(1.0, abs(value))


def test_rake_without_solution_is_null(spark):
    # Made-up cells: the only market has negative actual sales, so no positive table exists.
    rows = [("M", "L", Decimal("10.00"), Decimal("-5.00"))]
    df = spark.createDataFrame(rows, "market string, product_line string, budget_sales decimal(10,2), sales decimal(10,2)")
    out = models.rake_budget(df).collect()
    assert len(out) == 1 and out[0].raked_budget is None


def _raked(spark, seeds, sales):
    rows = [
        (f"M{i}", f"L{j}", Decimal(seed), Decimal(sales[i][j]))
        for i, line in enumerate(seeds)
        for j, seed in enumerate(line)
        if seed
    ]
    df = spark.createDataFrame(rows, "market string, product_line string, budget_sales decimal(20,2), sales decimal(20,2)")
    return {(int(r.market[1:]), int(r.product_line[1:])): r.raked_budget for r in models.rake_budget(df).collect()}


def test_rake_finds_a_table_that_plain_iterations_approach_slowly(spark):
    # Made-up cells: alternate scaling of rows and columns takes 3,800 rounds to match these totals.
    got = _raked(spark, [[1, 1], [1, 1_000_000]], [[500, 500], [500, 500]])
    table = np.array([[got[i, j] for j in range(2)] for i in range(2)])
    assert np.allclose([table.sum(axis=0), table.sum(axis=1)], 1000, rtol=2e-9, atol=0)
    assert table[0, 0] * table[1, 1] / (table[0, 1] * table[1, 0]) == pytest.approx(1_000_000)


def test_rake_decides_whether_a_table_exists(spark):
    # Made-up cells. Both markets sell in L0, and only M1 in L1, which sells more than M1 does.
    assert set(_raked(spark, [[5, 0], [2, 2]], [[9, 0], [-3, 4]]).values()) == {None}
    # A market without sales gets no budget; the others still match.
    assert _raked(spark, [[5, 5], [2, 2]], [[3, -3], [1, 7]]) == pytest.approx({(0, 0): 0, (0, 1): 0, (1, 0): 4, (1, 1): 4})


def test_forecast_beats_naive_on_held_out_month(spark, sf001):
    fact = typed_fact(spark, sf001)
    last = fact.agg(F.max("order_month")).first()[0]
    history = fact.where(F.col("order_month") < F.lit(last))
    forecast = {
        (r.product_line, r.market): r.forecast_sales
        for r in models.forecast_next_month(history).collect()
        if r.method == "seasonal_trend"
    }
    actual_rows = fact.where(F.col("order_month") == F.lit(last)).groupBy("product_line", "market").agg(
        F.sum("sales").alias("s")
    )
    actual = {(r.product_line, r.market): r.s for r in actual_rows.collect()}
    keys = [k for k in forecast if k in actual and actual[k]]
    assert keys
    errors = [abs(float(forecast[k]) - float(actual[k])) / float(actual[k]) for k in keys]
    assert sum(errors) / len(errors) < 0.5


def test_forecast_falls_back_to_the_last_months_with_sales(spark):
    # Made-up months: A is current, B ended two years before, C has gaps and a month without sales.
    months = {"A": {"2024-12": 7}, "B": {"2022-01": 900, "2022-02": 10, "2022-03": 20, "2022-04": 60}}
    months["C"] = {"2023-01": 900, "2023-02": 1, "2023-09": 2, "2024-10": 6, "2024-11": None}
    rows = [(k, "M", date.fromisoformat(f"{m}-01"), v if v is None else Decimal(v)) for k, s in months.items() for m, v in s.items()]
    fact = spark.createDataFrame(rows, "product_line string, market string, order_month date, sales decimal(10,2)")
    found = {r.product_line: (r.forecast_sales, r.forecast_month) for r in models.forecast_next_month(fact).collect()}
    assert found == {k: (v, date(2025, 1, 1)) for k, v in {"A": 7, "B": 30, "C": 3}.items()}


def test_miss_model_held_out_accuracy(spark, sf001):
    features = models.miss_features(typed_fact(spark, sf001)).where(F.col("label").isNotNull())
    cut = features.agg(F.percentile_approx("_idx", 0.75)).first()[0]
    model = models.fit_miss_model(features.where(F.col("_idx") < cut))
    scored = models.miss_probability(model, features.where(F.col("_idx") >= cut)).collect()
    assert scored
    assert all(0.0 <= r.miss_probability <= 1.0 for r in scored)
    accuracy = sum((r.miss_probability >= 0.5) == (r.label == 1.0) for r in scored) / len(scored)
    base_rate = sum(r.label for r in scored) / len(scored)
    assert accuracy >= min(base_rate, 1 - base_rate) - 0.05


def test_anomalies_flag_injected_lines(spark):
    # Made-up lines: 200 ordinary lines, one with a doubled COGS rate, one bulk line.
    rows = [("typed", i, "P", "S", Decimal(100 + i % 7), Decimal(40 + i % 3), Decimal(60 - i % 3)) for i in range(200)]
    rows.append(("typed", 900, "P", "S", Decimal(100), Decimal(95), Decimal(5)))
    rows.append(("typed", 901, "P", "S", Decimal(100000), Decimal(40000), Decimal(60000)))
    df = spark.createDataFrame(
        rows, "source string, line_key long, product string, state string, sales decimal(10,2), cogs decimal(10,2), margin decimal(10,2)"
    )
    flagged = {r.line_key: set(r.reasons) for r in models.anomalous_lines(df).collect()}
    assert "cogs_rate" in flagged[900]
    assert "bulk_size" in flagged[901]
    assert all(k >= 900 for k in flagged)


def test_anomalies_cover_lines_without_sales_and_groups_that_agree(spark):
    # Made-up lines: 60 of 100 share one rate in P, all but the odd ones do in Q.
    rows = [("typed", i, "P", "S", 100, 40 if i < 60 else 38 + i % 5, 60) for i in range(100)]
    rows += [("typed", 100 + i, "Q", "S", 100, 40, 60) for i in range(20)]
    rows += [("typed", 900, "P", "S", 100, 95, 60), ("typed", 901, "Q", "S", 100, 40, 5)]
    rows += [("typed", 902, "P", "S", 0, 5000, 60), ("typed", 903, "P", "S", None, 40, -7000)]
    rows += [("typed", 904, "P", "S", -100, -90, -60), ("typed", 905, "P", "S", -50000, -20000, -30000)]
    # A plain return of a sale, and a line without sales at the usual cost.
    rows += [("typed", 800, "P", "S", -100, -40, -60), ("typed", 801, "P", "S", 0, 40, 60)]
    df = spark.createDataFrame(
        [(*r[:4], *(None if x is None else Decimal(x) for x in r[4:])) for r in rows],
        "source string, line_key long, product string, state string, sales decimal(10,2), cogs decimal(10,2), margin decimal(10,2)",
    )
    flagged = {r.line_key: set(r.reasons) for r in models.anomalous_lines(df).collect()}
    assert set(flagged) == set(range(900, 906))
    assert flagged[900] == {"cogs_rate"} and flagged[901] == {"margin_rate"}
    assert flagged[902] == {"cogs_amount"} and flagged[903] == {"margin_amount"}
    assert "cogs_rate" in flagged[904] and "bulk_size" in flagged[905]


def test_segments_separate_distinct_cost_mixes(spark):
    # Made-up territories in two clearly different cost mixes.
    rows = []
    for i in range(6):
        rows.append(("M", f"low{i}", Decimal(1000), Decimal(300 + i), Decimal(50), Decimal(100)))
        rows.append(("M", f"high{i}", Decimal(1000), Decimal(700 + i), Decimal(150), Decimal(300)))
    df = spark.createDataFrame(
        rows, "market string, state string, sales decimal(10,2), cogs decimal(10,2), marketing decimal(10,2), total_expenses decimal(10,2)"
    )
    seg = {r.state: r.segment for r in models.territory_segments(df, k=2).collect()}
    assert len({seg[f"low{i}"] for i in range(6)}) == 1
    assert len({seg[f"high{i}"] for i in range(6)}) == 1
    assert seg["low0"] != seg["high0"]
