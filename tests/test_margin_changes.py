"""Jobs that explain changes, against reference SQL and on small ledgers made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from oracle import assert_same_rows
from pyspark.sql import functions as F

from marginlens.operators import conforming, margin_changes
from marginlens.plans import margin_jobs, margin_sql, store
from marginlens.schema import RAW_SCHEMA

CASES = [
    "quarterly_budget_variance",
    "product_margin_bridge",
    "yearly_margin_change_by_cost",
    "month_close_restatement",
    "conformed_monthly_fact",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("data", ["sf001", "odd_dir"])
def test_job_matches_reference_sql(spark, request, data, name):
    base = request.getfixturevalue(data)
    assert_same_rows(getattr(margin_jobs, name)(spark, base), base, getattr(margin_sql, name.upper() + "_SQL"))


def raw_copy(line: int, loaded: str, **values: str | None) -> tuple:
    body = {"area_code": "311", "product_line": "Beans", "order_date_mdy": "1/5/17", "sales": "10", "cogs": "4", "profit": "2"} | values
    return (line, 1, dt.datetime.fromisoformat(loaded), *[body.get(f.name) for f in RAW_SCHEMA.fields[3:]])


def test_restatement_of_lines_that_change_month_or_leave_the_ledger(spark):
    # January closes on 2017-04-02 at midnight, February on 2017-04-30.
    copies = [
        raw_copy(1, "2017-02-01"),
        raw_copy(1, "2017-04-02", sales="11"),  # still in time
        raw_copy(1, "2017-04-02T00:00:01", sales="99"),  # late
        raw_copy(2, "2017-02-01"),
        raw_copy(2, "2017-06-01", order_date_mdy="2/5/17"),  # moves to February after both closed
        raw_copy(3, "2017-02-01"),
        raw_copy(3, "2017-03-01", area_code=" "),  # out of the ledger before the close
        raw_copy(4, "2018-01-01", sales="5"),  # sent long after the close
        raw_copy(5, "2017-02-01", order_date_mdy="13/13/17"),
    ]
    found = margin_changes.month_close_restatement(spark.createDataFrame([*copies, copies[0]], RAW_SCHEMA)).collect()
    sales = {(r.order_month.month, r.product_line): (r.closed_sales, r.current_sales, r.sales_change) for r in found}
    assert sales == {(1, "Beans"): (21, 104, 83), (2, "Beans"): (0, 10, 10)}
    assert {r.order_month.month: r.closed_margin for r in found} == {1: Decimal("0.190476"), 2: None}


def test_lines_are_not_shuffled_to_join_a_short_list_of_products(spark, sf001, monkeypatch):
    plans, save = {}, store.save_table

    def planned(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return save(df, name)

    monkeypatch.setattr(store, "save_table", planned)
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # less than the lines have, more than their products
    try:
        margin_jobs.conformed_monthly_fact(spark, sf001)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
    assert sorted(plans) == ["conformed_monthly_fact", "lines_without_entry"]
    assert all("BroadcastHashJoin [product#" in plan for plan in plans.values())


def test_canonical_form_is_computed_for_spellings_not_for_lines(spark, monkeypatch):
    given = spark.sparkContext.accumulator(0)

    @F.pandas_udf("string")
    def lowered(texts: pd.Series) -> pd.Series:
        given.add(len(texts))
        return texts.str.lower()

    monkeypatch.setattr(conforming, "canonical_text", lowered)
    lines = spark.range(3000).select(F.element_at(F.array(*map(F.lit, ["Tea", "TEA", "Milk"])), (F.col("id") % 3 + 1).cast("int")).alias("product"))
    catalog = spark.createDataFrame([("tea", "Leaves", "Tea", "Regular")], ["product", *conforming.FAMILY])
    found = conforming.product_entries(lines, catalog).collect()
    assert {r["product"]: r["entry"]["product"] for r in found if r["entry"]} == {"Tea": "tea", "TEA": "tea"}
    assert given.value < 10
