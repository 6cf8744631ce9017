"""Audit jobs: stage row counts, totals, conformance and ledger anomalies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.functions import canonical_text, money_sum, ratio
from marginlens.operators import audits, cleaning, facts, reports
from marginlens.schema import FACT_MEASURES
from marginlens.session import checkpoint_root
from marginlens.sources.tables import area_codes, ledger_raw, ledger_typed, load_manifest, product_catalog

# Stages of the rollup, each expected to have fewer rows than the one it reads.
STAGE_EXPECTATIONS = {
    "monthly_fact": "fewer",
    "budget_vs_actual_variance": "fewer",
    "cost_breakdown": "fewer",
    "monthly_product_line_performance": "fewer",
    "monthly_market_cogs_performance": "fewer_or_equal",
    "monthly_product_cogs_performance": "fewer",
    "margin_by_market_state": "fewer",
}

# Report columns reconciled against fact measures: report -> {column: measure}.
REPORT_MEASURES = {
    "budget_vs_actual_variance": {
        "actual_sales": "sales",
        "budget_sales": "budget_sales",
        "actual_profit": "profit",
        "budget_profit": "budget_profit",
    },
    "cost_breakdown": {m: m for m in ["sales", "cogs", "budget_cogs", "marketing", "total_expenses", "profit"]},
    "monthly_product_line_performance": {
        m: m for m in ["sales", "profit", "budget_sales", "budget_profit", "cogs", "budget_cogs"]
    },
    "monthly_market_cogs_performance": {
        "total_sales": "sales",
        "total_cogs": "cogs",
        "total_budget_cogs": "budget_cogs",
    },
    "monthly_product_cogs_performance": {
        "total_sales": "sales",
        "total_budget_sales": "budget_sales",
        "total_cogs": "cogs",
        "total_budget_cogs": "budget_cogs",
        "total_profit": "profit",
    },
    "margin_by_market_state": {m: m for m in ["sales", "profit", "cogs", "marketing", "total_expenses"]},
}


def settled_fact(ledger: DataFrame) -> DataFrame:
    """The monthly fact computed once, for audits that read it many times.

    It is small beside the ledger.  A lost executor reads it back from the checkpoint
    folder instead of the ledger.
    """
    checkpoint_root(ledger.sparkSession)
    return facts.monthly_fact(ledger).checkpoint()


def stage_row_counts(ledger: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per rollup stage: upstream and downstream counts and the verdict."""
    rows = []
    for stage, expect in STAGE_EXPECTATIONS.items():
        upstream, downstream = (ledger, fact) if stage == "monthly_fact" else (fact, reports.REPORTS[stage](fact))
        counts = audits.compare_row_counts(upstream, downstream, expect)
        rows.append(counts.select(F.lit(stage).alias("stage"), "*"))
    return reduce(DataFrame.unionByName, rows)


def compare_stage_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every rollup stage has fewer rows than the stage it reads."""
    ledger = ledger_typed(spark, base_dir)
    return stage_row_counts(ledger, settled_fact(ledger))


def product_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per exact product spelling, most frequent first."""
    return audits.value_counts(ledger_typed(spark, base_dir), "product")


def reconcile_clean_fact_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals of the eight measures over the typed lines and over the fact."""
    ledger = ledger_typed(spark, base_dir)
    return audits.reconcile_totals(ledger, facts.monthly_fact(ledger), {m: m for m in FACT_MEASURES})


def report_totals(fact: DataFrame) -> DataFrame:
    """One row per (report, measure): report total, fact total, difference, verdict."""
    fact_sums = fact.agg(*[money_sum(m).alias(m) for m in FACT_MEASURES])
    fact_long = fact_sums.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("fact_total")) for m in FACT_MEASURES])
        ).alias("f")
    ).select("f.*")
    parts = []
    for report, columns in REPORT_MEASURES.items():
        sums = reports.REPORTS[report](fact).agg(*[money_sum(c).alias(c) for c in columns])
        parts.append(
            sums.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(report).alias("report"),
                                F.lit(m).alias("measure"),
                                F.col(c).alias("report_total"),
                            )
                            for c, m in columns.items()
                        ]
                    )
                ).alias("r")
            ).select("r.*")
        )
    totals = reduce(DataFrame.unionByName, parts)
    joined = totals.join(F.broadcast(fact_long), "measure")
    return joined.select(
        "report",
        "measure",
        "report_total",
        "fact_total",
        (F.col("report_total") - F.col("fact_total")).cast("decimal(38,2)").alias("difference"),
        F.col("report_total").eqNullSafe(F.col("fact_total")).alias("passed"),
    )


def reconcile_report_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every report keeps the fact's totals for each measure it shows."""
    return report_totals(settled_fact(ledger_typed(spark, base_dir)))


def check_area_conformance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger geography combinations checked against the area-code list."""
    return audits.conformance(
        ledger_typed(spark, base_dir),
        area_codes(spark, base_dir),
        "area_code",
        ["state", "market", "market_size"],
        "unknown_area",
    )


def check_product_conformance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger product combinations checked against the product catalog."""
    return audits.conformance(
        ledger_typed(spark, base_dir),
        product_catalog(spark, base_dir),
        "product",
        ["product_line", "product_type", "type"],
        "unknown_product",
    )


def reconcile_batches_to_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded against declared line counts per delivery batch."""
    return audits.batch_reconciliation(ledger_raw(spark, base_dir), load_manifest(spark, base_dir))


def find_duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed lines that occur more than once, with their number of copies."""
    return audits.duplicate_rows(ledger_typed(spark, base_dir))


def date_column_disagreements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed lines whose two order dates name different days."""
    return audits.date_disagreements(ledger_typed(spark, base_dir))


def margin_profit_discrepancies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed lines whose margin or profit disagrees with its components."""
    return audits.margin_profit_gaps(ledger_typed(spark, base_dir))


def correction_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines whose figures a later copy corrected, with the changes."""
    return audits.corrections(ledger_raw(spark, base_dir))


def late_lines(raw: DataFrame, late_after_days: int = 60) -> DataFrame:
    """Per order month: lines, late lines, late sales and the longest delay.

    A line is late when it loads more than ``late_after_days`` days after the
    first day of the month following its order month.  Load times are
    compared as wall-clock times without a zone, as they are stored, so the
    session's time zone cannot shift a line across the limit.
    """
    rows = cleaning.drop_blank_rows(raw).select(
        "loaded_at",
        cleaning.parsed_dates()[0],
        cleaning.parsed_money(["sales"])[0],
    ).where(F.col("order_date_mdy").isNotNull())
    month = F.trunc("order_date_mdy", "month")
    closed = F.add_months(month, 1).cast("timestamp_ntz")
    loaded = F.col("loaded_at").cast("timestamp_ntz")
    delay_seconds = F.timestamp_diff("SECOND", closed, loaded)
    late = loaded > closed + F.expr(f"INTERVAL {late_after_days} DAYS")
    marked = rows.select(
        month.alias("order_month"),
        late.alias("_late"),
        "sales",
        F.floor(delay_seconds / F.lit(86400)).cast("int").alias("_delay"),
    )
    return marked.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_late").alias("late_lines"),
        F.coalesce(F.sum(F.when(F.col("_late"), F.col("sales"))), F.lit(0)).cast("decimal(38,2)").alias("late_sales"),
        F.max("_delay").alias("max_delay_days"),
    )


def late_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order month, how many lines arrived long after the month closed."""
    return late_lines(ledger_raw(spark, base_dir))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])
    return left.join(right, cond, "full_outer")


def _mismatches(joined: DataFrame, name: str, pairs: list[tuple[str, str]]) -> DataFrame:
    differs: Column = F.lit(False)
    for a, b in pairs:
        differs = differs | ~F.col(a).eqNullSafe(F.col(b)) | F.col("_l").isNull() | F.col("_r").isNull()
    counted = joined.agg(F.count_if(differs).alias("mismatches"))
    return counted.select(F.lit(name).alias("check"), "mismatches", (F.col("mismatches") == 0).alias("passed"))


def report_invariants(fact: DataFrame) -> DataFrame:
    """Checks that the reports agree wherever they show the same money."""
    r1 = reports.budget_vs_actual_variance(fact).select(
        "order_month", "product_line", "actual_sales", "budget_sales", "actual_margin", F.lit(1).alias("_l")
    )
    r3 = reports.monthly_product_line_performance(fact).select(
        "order_month",
        "product_line",
        F.col("sales").alias("r3_sales"),
        F.col("budget_sales").alias("r3_budget_sales"),
        F.col("margin").alias("r3_margin"),
        F.col("cogs").alias("r3_cogs"),
        F.lit(1).alias("_r"),
    )
    r13 = _null_safe_join(r1, r3, ["order_month", "product_line"])
    r2 = reports.cost_breakdown(fact).select("product_line", "market", "cogs", "budget_cogs", F.lit(1).alias("_r"))
    r4 = (
        reports.monthly_market_cogs_performance(fact)
        .groupBy("product_line", "market")
        .agg(money_sum("total_cogs").alias("r4_cogs"), money_sum("total_budget_cogs").alias("r4_budget_cogs"))
        .withColumn("_l", F.lit(1))
    )
    r42 = _null_safe_join(r4, r2, ["product_line", "market"])
    r5 = (
        reports.monthly_product_cogs_performance(fact)
        .groupBy("order_month", "product_line")
        .agg(money_sum("total_cogs").alias("r5_cogs"))
        .withColumn("_l", F.lit(1))
    )
    r53 = _null_safe_join(r5, r3.select("order_month", "product_line", "r3_cogs", "_r"), ["order_month", "product_line"])
    checks = [
        _mismatches(r13, "r1_r3_sales", [("actual_sales", "r3_sales"), ("budget_sales", "r3_budget_sales")]),
        _mismatches(r13, "r1_r3_margin", [("actual_margin", "r3_margin")]),
        _mismatches(r42, "r4_r2_cogs", [("r4_cogs", "cogs"), ("r4_budget_cogs", "budget_cogs")]),
        _mismatches(r53, "r5_r3_cogs", [("r5_cogs", "r3_cogs")]),
    ]
    return reduce(DataFrame.unionByName, checks)


def cross_report_invariants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the reports agree with each other where they show the same money."""
    return report_invariants(settled_fact(ledger_typed(spark, base_dir)))


def spelling_variants(raw: DataFrame, column: str, reference: DataFrame, ref_column: str) -> DataFrame:
    """Map each exact raw spelling of ``column`` to the reference spelling.

    Raw spellings are counted first, so the canonical form (a pandas UDF) runs
    once per distinct spelling rather than once per line.
    """
    spellings = (
        raw.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("_canon", canonical_text("raw_value"))
    )
    ref = (
        reference.select(F.col(ref_column).alias("reference"))
        .distinct()
        .withColumn("_ref_canon", canonical_text("reference"))
        .groupBy("_ref_canon")
        .agg(F.min("reference").alias("reference"))
    )
    joined = spellings.join(ref, spellings["_canon"] == ref["_ref_canon"], "left")
    return joined.select(
        F.lit(column).alias("column"),
        "raw_value",
        "reference",
        "n_rows",
        F.coalesce(F.col("raw_value") == F.col("reference"), F.lit(False)).alias("exact"),
    )


def dimension_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw spelling of territories and products, mapped to the reference spelling."""
    raw = ledger_raw(spark, base_dir)
    states = spelling_variants(raw, "state", area_codes(spark, base_dir), "state")
    products = spelling_variants(raw, "product", product_catalog(spark, base_dir), "product")
    return states.unionByName(products)


def margin_ignoring_case(typed: DataFrame) -> DataFrame:
    """Margin by market and state, with case, Unicode form and outer spaces merged.

    Lines are first summed per exact spelling pair; the canonical form is
    computed on those few rows, and groups are then merged by it.  Each group
    shows its most frequent exact spelling, ties going to the smallest.
    """
    exact = typed.groupBy("market", "state").agg(
        F.count(F.lit(1)).alias("_n"),
        money_sum("sales").alias("sales"),
        money_sum("profit").alias("profit"),
        money_sum("cogs").alias("cogs"),
    )
    keyed = exact.withColumn("_cm", canonical_text("market", collapse_spaces=False)).withColumn(
        "_cs", canonical_text("state", collapse_spaces=False)
    )
    market_n = keyed.groupBy("_cm", "_cs", "market").agg(F.sum("_n").alias("_mn"))
    state_n = keyed.groupBy("_cm", "_cs", "state").agg(F.sum("_n").alias("_sn"))
    market_pick = market_n.groupBy("_cm", "_cs").agg(F.min(F.struct(-F.col("_mn"), F.col("market"))).alias("_m"))
    state_pick = state_n.groupBy("_cm", "_cs").agg(F.min(F.struct(-F.col("_sn"), F.col("state"))).alias("_s"))
    sums = keyed.groupBy("_cm", "_cs").agg(
        money_sum("sales").alias("sales"),
        money_sum("profit").alias("profit"),
        money_sum("cogs").alias("cogs"),
    )
    keys = ["_cm", "_cs"]
    joined = (
        sums.join(market_pick, [sums[k].eqNullSafe(market_pick[k]) for k in keys])
        .select(sums["*"], market_pick["_m"])
    )
    joined = joined.join(state_pick, [joined[k].eqNullSafe(state_pick[k]) for k in keys]).select(joined["*"], state_pick["_s"])
    return joined.select(
        F.col("_m.market").alias("market"),
        F.col("_s.state").alias("state"),
        "sales",
        "profit",
        "cogs",
        ratio("profit", "sales").alias("margin"),
        ratio("cogs", "sales").alias("cogs_pct_sales"),
    )


def margin_by_state_ignoring_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Margin by market and state as a case- and accent-form-insensitive database groups it."""
    return margin_ignoring_case(ledger_typed(spark, base_dir))

