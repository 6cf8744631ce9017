"""Data-quality audits: row counts, totals, validation and conformance.

Every audit reduces its input with aggregates (partial aggregation first) and
joins only aggregated rows, so the ledger itself is scanned, never shuffled
whole; the one-row results pair up with cross joins of one-row aggregates.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions import is_blank, money_sum, parse_money
from marginlens.functions.parse import WHITE_SPACE
from marginlens.operators.cleaning import LOAD_COLUMNS, add_order_month, typed_columns
from marginlens.schema import COUNTS, DATES, LEDGER_COLUMNS, MONEY

# Raw columns that are typed, and therefore validated, by the cleaning job.
VALIDATED_COLUMNS = [*COUNTS, *DATES, *MONEY]


def compare_row_counts(upstream: DataFrame, downstream: DataFrame, expect: str = "equal") -> DataFrame:
    """One row: both row counts and whether they stand in the ``expect`` relation.

    ``expect`` is ``equal``, ``fewer`` or ``fewer_or_equal`` (downstream
    relative to upstream).
    """
    up = upstream.agg(F.count(F.lit(1)).alias("upstream_rows"))
    down = downstream.agg(F.count(F.lit(1)).alias("downstream_rows"))
    relation = {
        "equal": F.col("downstream_rows") == F.col("upstream_rows"),
        "fewer": F.col("downstream_rows") < F.col("upstream_rows"),
        "fewer_or_equal": F.col("downstream_rows") <= F.col("upstream_rows"),
    }[expect]
    return up.crossJoin(down).select(
        "upstream_rows", "downstream_rows", F.lit(expect).alias("expected"), relation.alias("passed")
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per exact value of ``column`` (NULL is a value), most frequent first."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.col(column).asc_nulls_last())
    )


def null_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row counting NULLs per column: ``{output name: column}``; 0 on empty input."""
    counts = [F.count_if(F.col(c).isNull()).alias(name) for name, c in columns.items()]
    result = df.agg(*counts)
    all_zero = F.lit(True)
    for name in columns:
        all_zero = all_zero & (F.col(name) == 0)
    return result.withColumn("passed", all_zero)


def reconcile_totals(
    left: DataFrame,
    right: DataFrame,
    measures: dict[str, str],
    left_prefix: str = "clean",
    right_prefix: str = "fact",
) -> DataFrame:
    """One row of left total, right total and difference per measure.

    ``measures`` maps left column names to right column names.  Output
    columns come in triples ``<left_prefix>_<m>``, ``<right_prefix>_<m>``,
    ``<m>_diff`` named after the right column, then ``passed``: every pair
    equal, two NULL totals counting as equal.
    """
    lsum = left.agg(*[money_sum(lc).alias(f"{left_prefix}_{rc}") for lc, rc in measures.items()])
    rsum = right.agg(*[money_sum(rc).alias(f"{right_prefix}_{rc}") for rc in measures.values()])
    both = lsum.crossJoin(rsum)
    cols: list[Column] = []
    ok = F.lit(True)
    for rc in measures.values():
        a, b = F.col(f"{left_prefix}_{rc}"), F.col(f"{right_prefix}_{rc}")
        cols += [a, b, (a - b).cast("decimal(38,2)").alias(f"{rc}_diff")]
        ok = ok & a.eqNullSafe(b)
    return both.select(*cols, ok.alias("passed"))


def checked_rows(raw: DataFrame) -> DataFrame:
    """Raw rows typed as by the cleaning job, with ``order_month`` and ``problems``.

    ``problems`` is NULL for a valid row, or else an array of (problem, raw_value).
    ``missing_area_code`` marks a NULL or blank area code.  ``invalid_<col>`` marks a
    validated column whose text is present (not NULL, not only white space) but types
    to NULL.  Narrow: each value is typed once, and nothing is shuffled.
    """
    typed = typed_columns()
    rows = raw.select(
        *LOAD_COLUMNS,
        *[F.col(c).alias(f"_raw_{c}") for c in VALIDATED_COLUMNS],
        *[typed[c].alias(c) for c in LEDGER_COLUMNS],
    )
    failing = {"missing_area_code": ("area_code", is_blank("_raw_area_code"))}
    for c in VALIDATED_COLUMNS:
        present = F.btrim(F.col(f"_raw_{c}"), F.lit(WHITE_SPACE)) != F.lit("")
        failing[f"invalid_{c}"] = (c, F.col(c).isNull() & F.coalesce(present, F.lit(False)))
    found = F.array_compact(
        F.array(
            *[
                F.when(fails, F.struct(F.lit(name).alias("problem"), F.col(f"_raw_{c}").alias("raw_value")))
                for name, (c, fails) in failing.items()
            ]
        )
    )
    # A row whose validated columns are all typed needs no closer look.
    suspect = reduce(or_, [F.col(c).isNull() for c in VALIDATED_COLUMNS])
    problems = F.when(suspect, found)
    return add_order_month(rows.withColumn("problems", F.when(F.size(problems) > 0, problems))).select(
        *LOAD_COLUMNS, *LEDGER_COLUMNS, "order_month", "problems"
    )


def listed_problems(checked: DataFrame) -> DataFrame:
    """One row per (row, problem) of :func:`checked_rows`; valid rows are absent."""
    return checked.select("line_key", "batch_id", "loaded_at", F.inline("problems"))


def conformance(
    ledger: DataFrame,
    reference: DataFrame,
    key: str,
    attributes: list[str],
    unknown_status: str,
) -> DataFrame:
    """Check each distinct (key, attributes) combination against a reference list.

    Combinations are counted first (a partial aggregate), so only distinct
    combinations meet the reference list in the join; the planner broadcasts
    whichever side its runtime statistics prove small.  Status is
    ``unknown_status`` when the key is NULL or absent from the reference,
    ``ok`` when every attribute equals the reference entry, else ``mismatch``.
    """
    combos = ledger.groupBy(key, *attributes).agg(F.count(F.lit(1)).alias("n_rows"))
    ref = reference.select(F.col(key).alias("_ref_key"), *[F.col(a).alias(f"_ref_{a}") for a in attributes])
    joined = combos.join(ref, combos[key] == ref["_ref_key"], "left")
    same = F.lit(True)
    for a in attributes:
        same = same & F.col(a).eqNullSafe(F.col(f"_ref_{a}"))
    status = (
        F.when(F.col(key).isNull() | F.col("_ref_key").isNull(), F.lit(unknown_status))
        .when(same, F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(key, *attributes, "n_rows", status.alias("status"))


def duplicate_rows(df: DataFrame, key: str = "line_key") -> DataFrame:
    """Groups of fully identical rows with more than one member: key and copies."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select(key, "copies")


def date_disagreements(typed: DataFrame) -> DataFrame:
    """Lines whose two order dates are both present and differ, with the gap in days."""
    return typed.where(
        F.col("order_date_mdy").isNotNull()
        & F.col("order_date_dmy").isNotNull()
        & (F.col("order_date_mdy") != F.col("order_date_dmy"))
    ).select(
        "line_key",
        "order_date_mdy",
        "order_date_dmy",
        F.datediff("order_date_dmy", "order_date_mdy").cast("int").alias("days_apart"),
    )


def _nonzero(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != 0)


def margin_profit_gaps(typed: DataFrame) -> DataFrame:
    """Lines whose reported margin or profit disagrees with its components."""
    margin_gap = (F.col("margin") - (F.col("sales") - F.col("cogs"))).cast("decimal(13,2)")
    profit_gap = (F.col("profit") - (F.col("margin") - F.col("total_expenses"))).cast("decimal(13,2)")
    out = typed.select("line_key", margin_gap.alias("margin_gap"), profit_gap.alias("profit_gap"))
    return out.where(_nonzero("margin_gap") | _nonzero("profit_gap"))


def batch_reconciliation(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Loaded against declared line counts per delivery batch."""
    loaded = raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("loaded_rows"),
        F.count_distinct("line_key").alias("distinct_lines"),
    )
    m = manifest.select("batch_id", "source_file", "status", "declared_rows")
    joined = m.join(loaded, "batch_id", "full_outer")
    loaded_rows = F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "batch_id",
        "source_file",
        "status",
        "declared_rows",
        loaded_rows.alias("loaded_rows"),
        F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("bigint").alias("distinct_lines"),
        (loaded_rows - F.col("declared_rows")).alias("difference"),
        (F.col("declared_rows").isNotNull() & (F.col("declared_rows") == loaded_rows)).alias("passed"),
    )


def corrections(raw: DataFrame) -> DataFrame:
    """Lines whose latest copy changed the sales, COGS or profit text of the first.

    First and latest copies come from ``min``/``max`` over structs led by
    ``loaded_at``: partial aggregates, so a line with many copies is combined
    map-side.
    """
    figures = ["sales", "cogs", "profit"]
    agg = raw.groupBy("line_key").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("loaded_at", *figures)).alias("_first"),
        F.max(F.struct("loaded_at", *figures)).alias("_last"),
    )
    changed = F.lit(False)
    for f in figures:
        changed = changed | ~F.col(f"_first.{f}").eqNullSafe(F.col(f"_last.{f}"))
    return agg.where(changed).select(
        "line_key",
        "copies",
        F.col("_first.loaded_at").alias("first_loaded_at"),
        F.col("_last.loaded_at").alias("latest_loaded_at"),
        *[
            (parse_money(F.col(f"_last.{f}")) - parse_money(F.col(f"_first.{f}"))).cast("decimal(11,2)").alias(f"{f}_change")
            for f in figures
        ],
    )


def rank_within(df: DataFrame, partition: list[str], value: str, name: str) -> DataFrame:
    """Competition rank (1, 1, 3) of ``value`` within ``partition``, largest first, NULL last."""
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc_nulls_last())
    return df.withColumn(name, F.rank().over(w).cast("int"))
