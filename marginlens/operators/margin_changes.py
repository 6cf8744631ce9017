"""What moved budget gaps and margins between periods: quarters, products, costs, late corrections.

All views but the last regroup the monthly fact first, so their windows run over one
row per period and group.  ``month_close_restatement`` compares copies of raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions import is_blank, money_sum, parse_money, parse_yy_date, ratio, trim_spaces
from marginlens.operators.facts import diff, rollup_sums
from marginlens.operators.trends import RATIO_TYPE, month_index
from marginlens.schema import SUM_MONEY

#: Days after the end of a month for which its books stay open.
CLOSE_DAYS = 60


def _gap(a: Column | str, b: Column | str) -> Column:
    """Difference of two rounded ratios; NULL if either is."""
    one, other = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    return (one - other).cast(RATIO_TYPE)


def quarterly_budget_variance(fact: DataFrame) -> DataFrame:
    """Actual against budget per product line and calendar quarter.

    Ratios come from the quarter's sums.  Rows without a date form their own quarter.
    """
    measures = ["sales", "budget_sales", "profit", "budget_profit", "cogs", "budget_cogs"]
    quarters = fact.withColumn("order_quarter", F.trunc("order_month", "quarter"))
    actual = {m: f"actual_{m}" for m in ("sales", "profit", "cogs")}
    sums = rollup_sums(quarters, ["order_quarter", "product_line"], measures).withColumnsRenamed(actual)
    gaps = {f"{m}_variance": diff(f"actual_{m}", f"budget_{m}") for m in actual}
    return sums.select(
        "order_quarter",
        "product_line",
        *[f"{side}_{m}" for m in actual for side in ("actual", "budget")],
        gaps["sales_variance"].alias("sales_variance"),
        ratio(gaps["sales_variance"], "budget_sales").alias("sales_variance_pct"),
        gaps["profit_variance"].alias("profit_variance"),
        ratio(gaps["profit_variance"], "budget_profit").alias("profit_variance_pct"),
        gaps["cogs_variance"].alias("cogs_variance"),
        ratio(gaps["cogs_variance"], "actual_sales").alias("cogs_variance_pct_sales"),
        ratio("actual_profit", "actual_sales").alias("actual_margin"),
        ratio("budget_profit", "budget_sales").alias("budget_margin"),
    ).withColumn("margin_variance", _gap("actual_margin", "budget_margin"))


def product_margin_bridge(fact: DataFrame) -> DataFrame:
    """Each product line's change in margin from the month before, split into mix and rate.

    The rate effect weighs each product's change in margin by its share of this
    month's sales, over products with a margin in both months.  The rest is mix, so
    products that come or go count there.
    """
    dated = fact.where(F.col("order_month").isNotNull())
    products = rollup_sums(dated, ["order_month", "product_line", "product"], ["sales", "profit"])
    line = Window.partitionBy("order_month", "product_line")
    rate = ratio("profit", "sales")
    # Ratios are far below this type's limit, and the product of two keeps all twelve places.
    exact = "decimal(18,6)"
    same_product = Window.partitionBy("product_line", "product").orderBy(month_index()).rangeBetween(-1, -1)
    effects = (
        products.withColumn("share", ratio("sales", F.sum("sales").over(line)))
        .withColumn("rate", rate)
        .withColumn("effect", F.col("share").try_cast(exact) * _gap("rate", F.max("rate").over(same_product)).try_cast(exact))
        .groupBy("order_month", "product_line")
        .agg(money_sum("sales").alias("sales"), money_sum("profit").alias("profit"), F.sum("effect").alias("effect"))
    )
    same_line = Window.partitionBy("product_line").orderBy(month_index()).rangeBetween(-1, -1)
    changes = (
        effects.withColumn("margin", rate)
        .withColumn("prev_margin", F.max("margin").over(same_line))
        .withColumn("margin_change", _gap("margin", "prev_margin"))
    )
    rate_effect = F.round(F.coalesce("effect", F.lit(0)), 6).cast(RATIO_TYPE)
    return changes.withColumn("rate_effect", F.when(F.col("margin_change").isNotNull(), rate_effect)).select(
        "order_month",
        "product_line",
        "margin",
        "prev_margin",
        "margin_change",
        _gap("margin_change", "rate_effect").alias("mix_effect"),
        "rate_effect",
    )


def yearly_margin_change_by_cost(fact: DataFrame) -> DataFrame:
    """Each line's change in margin in a market from the year before, by kind of cost.

    A cost that takes a larger share of sales than the year before has a negative
    effect.  What the three costs don't explain is the other effect; profit is as
    reported, so it need not be zero.
    """
    costs = {"cogs_effect": "cogs", "marketing_effect": "marketing", "expense_effect": "total_expenses"}
    years = fact.where(F.col("order_month").isNotNull()).withColumn("order_year", F.year("order_month"))
    keys = ["order_year", "product_line", "market"]
    before = Window.partitionBy("product_line", "market").orderBy("order_year").rangeBetween(-1, -1)
    sums = rollup_sums(years, keys, ["sales", "profit", *costs.values()])
    rates = sums.withColumns({"margin": ratio("profit", "sales")} | {c: ratio(c, "sales") for c in costs.values()})
    changes = rates.withColumn("prev_margin", F.max("margin").over(before)).withColumns(
        {"margin_change": _gap("margin", "prev_margin")} | {name: _gap(F.max(c).over(before), c) for name, c in costs.items()}
    )
    other = F.col("margin_change") - F.col("cogs_effect") - F.col("marketing_effect") - F.col("expense_effect")
    return changes.select(*keys, "sales", "margin", "prev_margin", "margin_change", *costs, other.cast(RATIO_TYPE).alias("other_effect"))


def month_close_restatement(raw: DataFrame, close_days: int = CLOSE_DAYS) -> DataFrame:
    """What late and corrected copies have changed in each month since its books closed.

    A month closes ``close_days`` after its end, that instant included.  A line counts
    in the closed figures of a month if its latest copy by the close lies in that month,
    and in the current figures of the month of its latest copy.  So a copy counts as
    closed if it came by the close of its own month and the line's next copy did not.
    Copies with a blank area code replace earlier ones but don't count themselves.
    """
    columns = ["area_code", "order_date_mdy", "product_line", "sales", "cogs", "profit"]
    # Copies that share line and load time are exact duplicates; one is kept before lines are sorted.
    copies = raw.groupBy("line_key", "loaded_at").agg(F.max(F.struct(*columns)).alias("copy"))
    following = F.lead("loaded_at").over(Window.partitionBy("line_key").orderBy("loaded_at")).cast("timestamp_ntz")
    measures = ["sales", "cogs", "profit"]
    typed = copies.withColumn("_next", following).select(
        F.trunc(parse_yy_date("copy.order_date_mdy", "mdy"), "month").alias("order_month"),
        trim_spaces("copy.product_line").alias("product_line"),
        *[parse_money(f"copy.{m}").alias(m) for m in measures],
        is_blank("copy.area_code").alias("_blank"),
        F.col("loaded_at").cast("timestamp_ntz").alias("_loaded"),
        "_next",
    )
    close = F.date_add(F.add_months("order_month", 1), close_days).cast("timestamp_ntz")
    current = F.col("_next").isNull()
    states = {"closed": (F.col("_loaded") <= close) & (current | (F.col("_next") > close)), "current": current}
    counted = typed.where(~F.col("_blank") & F.col("order_month").isNotNull()).withColumns({f"_{s}": c for s, c in states.items()})

    def total(state: str, measure: str) -> Column:
        summed = F.sum(F.when(F.col(f"_{state}"), F.col(measure)))
        return F.coalesce(summed, F.lit(0)).cast(SUM_MONEY).alias(f"{state}_{measure}")

    sums = (
        counted.where("_closed OR _current")
        .groupBy("order_month", "product_line")
        .agg(*[total(state, m) for m in measures for state in states])
    )
    figures = [c for m in measures for c in (f"closed_{m}", f"current_{m}", diff(f"current_{m}", f"closed_{m}").alias(f"{m}_change"))]
    margins = [ratio(f"{state}_profit", f"{state}_sales").alias(f"{state}_margin") for state in states]
    return sums.select("order_month", "product_line", *figures, *margins)
