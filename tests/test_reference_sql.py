"""Each job equals its DuckDB reference SQL over the sf0.01 tables and the odd rows.

The odd tables hold nulls, repeated rows and repeated keys, so every job is
also checked where grouping, null handling and latest-copy rules matter most.
"""

from __future__ import annotations

import pytest

from marginlens.plans import audit_jobs, audit_sql, cleaning_jobs, cleaning_sql, reporting, reporting_sql
from oracle import assert_same_rows

CASES = {
    "monthly_fact": (reporting.monthly_fact, reporting_sql.MONTHLY_FACT_SQL),
    "add_order_month": (reporting.add_order_month, reporting_sql.ADD_ORDER_MONTH_SQL),
    "budget_vs_actual_variance": (reporting.budget_vs_actual_variance, reporting_sql.BUDGET_VS_ACTUAL_VARIANCE_SQL),
    "cost_breakdown": (reporting.cost_breakdown, reporting_sql.COST_BREAKDOWN_SQL),
    "monthly_product_line_performance": (
        reporting.monthly_product_line_performance,
        reporting_sql.MONTHLY_PRODUCT_LINE_PERFORMANCE_SQL,
    ),
    "monthly_market_cogs_performance": (
        reporting.monthly_market_cogs_performance,
        reporting_sql.MONTHLY_MARKET_COGS_PERFORMANCE_SQL,
    ),
    "monthly_product_cogs_performance": (
        reporting.monthly_product_cogs_performance,
        reporting_sql.MONTHLY_PRODUCT_COGS_PERFORMANCE_SQL,
    ),
    "margin_by_market_state": (reporting.margin_by_market_state, reporting_sql.MARGIN_BY_MARKET_STATE_SQL),
    "margin_by_product_type": (reporting.margin_by_product_type, reporting_sql.MARGIN_BY_PRODUCT_TYPE_SQL),
    "plan_variance_by_state_month": (
        reporting.plan_variance_by_state_month,
        reporting_sql.PLAN_VARIANCE_BY_STATE_MONTH_SQL,
    ),
    "drop_blank_rows": (cleaning_jobs.drop_blank_rows, cleaning_sql.DROP_BLANK_ROWS_SQL),
    "trim_dimensions": (cleaning_jobs.trim_dimensions, cleaning_sql.TRIM_DIMENSIONS_SQL),
    "parse_counts": (cleaning_jobs.parse_counts, cleaning_sql.PARSE_COUNTS_SQL),
    "parse_order_dates": (cleaning_jobs.parse_order_dates, cleaning_sql.PARSE_ORDER_DATES_SQL),
    "parse_money": (cleaning_jobs.parse_money, cleaning_sql.PARSE_MONEY_SQL),
    "monthly_fact_from_raw": (cleaning_jobs.monthly_fact_from_raw, cleaning_sql.MONTHLY_FACT_FROM_RAW_SQL),
    "compare_raw_clean_counts": (cleaning_jobs.compare_raw_clean_counts, cleaning_sql.COMPARE_RAW_CLEAN_COUNTS_SQL),
    "date_null_counts": (cleaning_jobs.date_null_counts, cleaning_sql.DATE_NULL_COUNTS_SQL),
    "quarantine_bad_values": (cleaning_jobs.quarantine_bad_values, cleaning_sql.QUARANTINE_BAD_VALUES_SQL),
    "late_line_report": (audit_jobs.late_line_report, cleaning_sql.LATE_LINE_REPORT_SQL),
    "correction_audit": (audit_jobs.correction_audit, cleaning_sql.CORRECTION_AUDIT_SQL),
    "reconcile_batches_to_manifest": (
        audit_jobs.reconcile_batches_to_manifest,
        cleaning_sql.RECONCILE_BATCHES_TO_MANIFEST_SQL,
    ),
    "product_value_counts": (audit_jobs.product_value_counts, audit_sql.PRODUCT_VALUE_COUNTS_SQL),
    "reconcile_clean_fact_totals": (audit_jobs.reconcile_clean_fact_totals, audit_sql.RECONCILE_CLEAN_FACT_TOTALS_SQL),
    "check_area_conformance": (audit_jobs.check_area_conformance, audit_sql.CHECK_AREA_CONFORMANCE_SQL),
    "check_product_conformance": (audit_jobs.check_product_conformance, audit_sql.CHECK_PRODUCT_CONFORMANCE_SQL),
    "find_duplicate_lines": (audit_jobs.find_duplicate_lines, audit_sql.FIND_DUPLICATE_LINES_SQL),
    "date_column_disagreements": (audit_jobs.date_column_disagreements, audit_sql.DATE_COLUMN_DISAGREEMENTS_SQL),
    "margin_profit_discrepancies": (audit_jobs.margin_profit_discrepancies, audit_sql.MARGIN_PROFIT_DISCREPANCIES_SQL),
    "dimension_variants": (audit_jobs.dimension_variants, audit_sql.DIMENSION_VARIANTS_SQL),
    "margin_by_state_ignoring_case": (
        audit_jobs.margin_by_state_ignoring_case,
        audit_sql.MARGIN_BY_STATE_IGNORING_CASE_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


TREND_CASES = [
    "product_mix_shift",
    "ytd_budget_attainment",
    "rolling_three_month_margin",
    "top_cogs_overruns",
    "state_margin_rank",
    "sales_rollup_subtotals",
    "profit_variance_drivers",
    "cogs_overrun_concentration",
    "month_over_month_growth",
    "budget_miss_streaks",
]


@pytest.mark.parametrize("name", TREND_CASES)
@pytest.mark.parametrize("data", ["sf001", "odd_dir"])
def test_trend_job_matches_reference_sql(spark, request, data, name):
    from marginlens.plans import trend_jobs, trend_sql

    base = request.getfixturevalue(data)
    job = getattr(trend_jobs, name)
    sql = getattr(trend_sql, name.upper() + "_SQL")
    assert_same_rows(job(spark, base), base, sql)
