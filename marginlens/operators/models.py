"""Planning models over the ledger: budget raking, forecasts, risk, outliers, segments.

Each model first aggregates the ledger with Spark to the grain it works on
(cells, months, territories).  Raking fits its few cells on the driver; the other
fits use Spark ML, so training data stays distributed.
"""

from __future__ import annotations

from decimal import Context

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions import money_sum
from marginlens.operators.raking import can_be_scaled, scaled
from marginlens.operators.trends import month_index

# Relative tolerance on both margins at which raking stops.
RAKE_TOLERANCE = 1e-9

# Holds every digit of a decimal(38,2).
EXACT = Context(prec=40)


def budget_cells(typed: DataFrame) -> DataFrame:
    """Seed budget and actual sales per (market, product line); cells with seed <= 0 left out."""
    rows = typed.where(
        F.col("market").isNotNull()
        & F.col("product_line").isNotNull()
        & F.col("sales").isNotNull()
        & F.col("budget_sales").isNotNull()
    )
    cells = rows.groupBy("market", "product_line").agg(
        money_sum("budget_sales").alias("seed_budget"), money_sum("sales").alias("actual")
    )
    return cells.where(F.col("seed_budget") > 0)


def rake_budget(typed: DataFrame, tolerance: float = RAKE_TOLERANCE) -> DataFrame:
    """Rescale seed budgets by market and line factors so both margins match actual sales.

    A market or line whose actual total is zero gets zero budgets.  If no such
    table without negative budgets exists, ``raked_budget`` is NULL everywhere.
    The cells, one row per market and product line, are fitted on the driver.
    """
    cells = budget_cells(typed).collect()
    markets = {name: i for i, name in enumerate(sorted({c.market for c in cells}))}
    lines = {name: i for i, name in enumerate(sorted({c.product_line for c in cells}))}
    at = [(markets[c.market], lines[c.product_line]) for c in cells]
    seeds = np.zeros((len(markets), len(lines)))
    actual = np.zeros(seeds.shape, object)
    for cell, c in zip(at, cells, strict=True):
        seeds[cell] = float(c.seed_budget)
        actual[cell] = int(c.actual.scaleb(2, EXACT))
    raked: list[float | None] = [None] * len(cells)
    if cells and can_be_scaled(seeds > 0, actual):
        rows, columns = (actual.sum(axis=i).astype(float) / 100 for i in (1, 0))
        table, used = np.zeros(seeds.shape), np.ix_(rows > 0, columns > 0)
        if table[used].size:
            table[used] = scaled(seeds[used], rows[rows > 0], columns[columns > 0], tolerance)
        raked = [float(table[cell]) for cell in at]
    return typed.sparkSession.createDataFrame(
        [(c.market, c.product_line, c.seed_budget, x) for c, x in zip(cells, raked, strict=True)],
        "market string, product_line string, seed_budget decimal(38,2), raked_budget double",
    )


def monthly_series(fact: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Monthly sums per ``keys`` with a month index, dated months only."""
    dated = fact.where(F.col("order_month").isNotNull())
    sums = dated.groupBy("order_month", *keys).agg(*[money_sum(m).alias(m) for m in measures])
    return sums.withColumn("_idx", month_index())


def with_forecast(series: DataFrame, keys: list[str]) -> DataFrame:
    """Add to every month of every series its forecast from earlier months only.

    ``series`` has one row per ``keys`` and month index ``_idx``, with ``_v``, the
    month's sales.  The forecast is the sales of the same month a year before, times
    the ratio of the last twelve months' sales to the twelve before them.  A series
    without that history gets the mean of its own last three months with sales,
    however old, and NULL if it has none.  Added are ``forecast`` and ``method``.
    """

    def total(lo: int, hi: int) -> Column:
        return F.sum("_v").over(Window.partitionBy(*keys).orderBy("_idx").rangeBetween(lo, hi))

    # Months of a series are few, whatever the size of the ledger.
    earlier = Window.partitionBy(*keys).orderBy("_idx").rangeBetween(Window.unboundedPreceding, -1)
    sold = F.collect_list(F.when(F.col("_v").isNotNull(), F.struct("_idx", "_v"))).over(earlier)
    recent = F.slice(F.reverse(F.array_sort(sold)), 1, 3)
    mean = F.aggregate(recent, F.lit(0.0), lambda sum_, month: sum_ + month["_v"]) / F.nullif(F.size(recent), F.lit(0))
    same_month, last12, prev12 = total(-12, -12), total(-12, -1), total(-24, -13)
    usable = same_month.isNotNull() & (prev12 > 0) & last12.isNotNull()
    found = series.withColumns({"_same": same_month, "_last12": last12, "_prev12": prev12, "_usable": usable, "_mean": mean})
    seasonal = F.col("_same") * F.col("_last12") / F.col("_prev12")
    return found.withColumns(
        {
            "forecast": F.when(F.col("_usable"), seasonal).otherwise(F.col("_mean")),
            "method": F.when(F.col("_usable"), F.lit("seasonal_trend")).otherwise(F.lit("recent_mean")),
        }
    ).drop("_same", "_last12", "_prev12", "_usable", "_mean")


def month_of(index: Column) -> Column:
    """First day of the month with a month index."""
    return F.make_date(F.floor((index - 1) / 12).cast("int"), ((index - 1) % 12 + 1).cast("int"), F.lit(1))


def forecast_next_month(fact: DataFrame, keys: list[str] = ["product_line", "market"]) -> DataFrame:
    """Next month's sales per series: seasonal naive scaled by the yearly trend.

    Every series is forecast for the month after the latest month in the whole
    ledger, as :func:`with_forecast` describes.
    """
    series = monthly_series(fact, keys, ["sales"]).select(*keys, "_idx", F.col("sales").cast("double").alias("_v"))
    last = series.agg((F.max("_idx") + 1).alias("_idx"))
    asked = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("history_months")).crossJoin(F.broadcast(last))
    both = series.withColumn("history_months", F.lit(None).cast("long")).unionByName(asked, allowMissingColumns=True)
    return with_forecast(both, keys).where(F.col("history_months").isNotNull()).select(
        *keys,
        month_of(F.col("_idx")).alias("forecast_month"),
        F.round("forecast", 2).cast("decimal(38,2)").alias("forecast_sales"),
        "method",
        "history_months",
    )


def backtest_forecast(fact: DataFrame, months: int = 12, keys: list[str] = ["product_line", "market"]) -> DataFrame:
    """The forecasts for the latest months beside what was sold and last year's sales.

    One row per series and month present, for the latest month in the ledger and the
    ``months - 1`` before it.  Each forecast uses earlier months only, so all of them
    come from one pass over the monthly series.
    """
    series = monthly_series(fact, keys, ["sales"]).withColumn("_v", F.col("sales").cast("double"))
    year_before = Window.partitionBy(*keys).orderBy("_idx").rangeBetween(-12, -12)
    tested = with_forecast(series, keys).withColumn("last_year_sales", F.max("sales").over(year_before))
    last = series.agg(F.max("_idx").alias("_last"))
    return tested.crossJoin(F.broadcast(last)).where(F.col("_idx") > F.col("_last") - months).select(
        "order_month", *keys, F.col("sales").alias("actual_sales"), "last_year_sales", F.col("forecast").alias("forecast_sales")
    )


def _months(keys: list[str], lo: int, hi: int) -> Window:
    return Window.partitionBy(*keys).orderBy("_idx").rangeBetween(lo, hi)


def miss_features(fact: DataFrame, keys: list[str] = ["product_line", "market"]) -> DataFrame:
    """Per series and month: budget-miss features known at that month, and next month's outcome.

    ``missed`` is 1.0 when the month's sales fell below budget.  Features: the
    miss rate over the last six calendar months, this month's gap to budget as
    a fraction of budget, the mean gap over the last three months, and whether
    next month's calendar month missed a year before.  ``label`` is next
    month's ``missed`` (NULL when next month has no rows).
    """
    s = monthly_series(fact, keys, ["sales", "budget_sales"]).where(
        F.col("sales").isNotNull() & F.col("budget_sales").isNotNull() & (F.col("budget_sales") > 0)
    )
    s = s.withColumn("missed", (F.col("sales") < F.col("budget_sales")).cast("double")).withColumn(
        "gap_pct", ((F.col("sales") - F.col("budget_sales")) / F.col("budget_sales")).cast("double")
    )
    return s.select(
        *keys,
        "order_month",
        "_idx",
        "missed",
        "gap_pct",
        F.avg("missed").over(_months(keys, -5, 0)).alias("recent_miss_rate"),
        F.avg("gap_pct").over(_months(keys, -2, 0)).alias("recent_gap_pct"),
        F.coalesce(F.max("missed").over(_months(keys, -11, -11)), F.lit(0.5)).alias("miss_year_before"),
        F.max("missed").over(_months(keys, 1, 1)).alias("label"),
    )


MISS_FEATURES = ["recent_miss_rate", "gap_pct", "recent_gap_pct", "miss_year_before"]


def fit_miss_model(features: DataFrame):
    """Fit a logistic regression of next month's miss on the miss features (Spark ML)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    train = features.where(F.col("label").isNotNull())
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=MISS_FEATURES, outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )
    return pipeline.fit(train)


def miss_probability(model, features: DataFrame) -> DataFrame:
    """Append ``miss_probability``, the model's probability of a miss next month."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(features)
    return scored.withColumn("miss_probability", vector_to_array("probability")[1]).drop(
        "_features", "rawPrediction", "probability", "prediction"
    )


def budget_miss_risk(fact: DataFrame, keys: list[str] = ["product_line", "market"]) -> DataFrame:
    """Risk that each series misses next month's sales budget.

    A logistic regression is trained on every month whose next month is
    known, then each series is scored at its latest month.  If no next month is
    known, as in a ledger of one month, each series' own recent miss rate counts.
    """
    features = miss_features(fact, keys)
    known = features.where(F.col("label").isNotNull()).limit(1).count()
    latest = Window.partitionBy(*keys)
    last = features.withColumn("_last", F.max("_idx").over(latest)).where(F.col("_idx") == F.col("_last"))
    scored = miss_probability(fit_miss_model(features), last) if known else last.withColumn("miss_probability", F.col("recent_miss_rate"))
    band = (
        F.when(F.col("miss_probability") >= 0.6, "high")
        .when(F.col("miss_probability") >= 0.4, "medium")
        .otherwise("low")
    )
    next_idx = F.col("_idx") + 1
    next_month = F.make_date(F.floor((next_idx - 1) / 12).cast("int"), ((next_idx - 1) % 12 + 1).cast("int"), F.lit(1))
    return scored.select(
        *keys,
        F.col("order_month").alias("as_of_month"),
        next_month.alias("score_month"),
        "miss_probability",
        "recent_miss_rate",
        "gap_pct",
        band.alias("risk_band"),
    )


# Robust z-score above which a line's rate or amount counts as unusual.
ANOMALY_Z = 6.0

# Sales this many times the group's median mark a bulk line.
BULK_FACTOR = 100.0

# Where more than half of a group agrees, its spread counts as at least this much:
# of sales for rates, and of the group's median for amounts.
LEAST_SPREAD = 0.005

# What is compared with the group: rates of sales, and amounts without their sign.
LINE_MEASURES = ["cogs_rate", "margin_rate", "cogs_amount", "margin_amount"]


def line_rates(lines: DataFrame) -> DataFrame:
    """COGS and margin of every line as fractions of sales (NULL without sales) and as amounts."""
    sold = F.when(F.col("sales") != 0, F.col("sales"))
    return lines.select(
        "source",
        "line_key",
        "product",
        "state",
        F.col("sales").cast("double").alias("sales"),
        (F.col("cogs") / sold).cast("double").alias("cogs_rate"),
        (F.col("margin") / sold).cast("double").alias("margin_rate"),
        F.abs("cogs").cast("double").alias("cogs_amount"),
        F.abs("margin").cast("double").alias("margin_amount"),
    )


def anomalous_lines(lines: DataFrame, z: float = ANOMALY_Z, bulk: float = BULK_FACTOR) -> DataFrame:
    """Lines whose cost or margin, or size, is unusual for their product and territory.

    Each (product, state) group gets medians and median absolute deviations
    from mergeable quantile sketches; lines are compared with their group by
    a robust z-score (0.6745 * deviation / MAD).  Where more than half of a
    group agrees, the MAD is 0 and the 90th percentile of the deviations takes
    its place, or ``LEAST_SPREAD`` if that is more.  Lines are compared by their
    rates, and those without positive sales also by their amounts.  Group
    statistics are one row per group, joined back to the lines.
    """
    rates = line_rates(lines)
    group = ["product", "state"]
    med = rates.groupBy(*group).agg(
        *[F.percentile_approx(m, 0.5, 10000).alias(f"_{m}_med") for m in LINE_MEASURES],
        F.percentile_approx(F.when(F.col("sales") != 0, F.abs("sales")), 0.5, 10000).alias("_sales_med"),
    )
    dev = rates.join(med, [rates[g].eqNullSafe(med[g]) for g in group]).select(
        rates["*"],
        "_sales_med",
        *[F.abs(F.col(m) - F.col(f"_{m}_med")).alias(f"_{m}_dev") for m in LINE_MEASURES],
        *[f"_{m}_med" for m in LINE_MEASURES],
    )
    mad = dev.groupBy(*group).agg(
        *[F.percentile_approx(f"_{m}_dev", [0.5, 0.9], 10000).alias(f"_{m}_spread") for m in LINE_MEASURES]
    )
    scored = dev.join(mad, [dev[g].eqNullSafe(mad[g]) for g in group]).select(
        dev["*"], *[f"_{m}_spread" for m in LINE_MEASURES]
    )

    def robust_z(measure: str) -> Column:
        half, most = F.col(f"_{measure}_spread")[0], F.col(f"_{measure}_spread")[1]
        # An amount's least spread is a cent, where the median itself is 0.
        least = F.greatest(F.col(f"_{measure}_med") * LEAST_SPREAD, F.lit(0.01)) if "amount" in measure else F.lit(LEAST_SPREAD)
        # In a normal distribution the 90th percentile of deviations is 1.645 standard deviations, the median 0.6745.
        spread = F.when(half > 0, half).otherwise(F.greatest(most * (0.6745 / 1.645), least))
        return F.lit(0.6745) * F.col(f"_{measure}_dev") / spread

    unsold = ~F.coalesce(F.col("sales") > 0, F.lit(False))
    scored = scored.select(
        "source",
        "line_key",
        "product",
        "state",
        "sales",
        "cogs_rate",
        "margin_rate",
        robust_z("cogs_rate").alias("cogs_z"),
        robust_z("margin_rate").alias("margin_z"),
        F.when(unsold, robust_z("cogs_amount")).alias("cogs_amount_z"),
        F.when(unsold, robust_z("margin_amount")).alias("margin_amount_z"),
        (F.abs("sales") / F.col("_sales_med")).alias("size_ratio"),
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.col("cogs_z") > z, F.lit("cogs_rate")),
            F.when(F.col("margin_z") > z, F.lit("margin_rate")),
            F.when(F.col("cogs_amount_z") > z, F.lit("cogs_amount")),
            F.when(F.col("margin_amount_z") > z, F.lit("margin_amount")),
            F.when(F.col("size_ratio") > bulk, F.lit("bulk_size")),
        )
    )
    return scored.withColumn("reasons", reasons).where(F.size("reasons") > 0)


def territory_cost_mix(typed: DataFrame) -> DataFrame:
    """COGS, marketing and expense rates per market and state, from sums."""
    from marginlens.functions import ratio

    s = typed.groupBy("market", "state").agg(
        *[money_sum(m).alias(m) for m in ["sales", "cogs", "marketing", "total_expenses"]]
    )
    return s.select(
        "market",
        "state",
        "sales",
        ratio("cogs", "sales").alias("cogs_pct_sales"),
        ratio("marketing", "sales").alias("marketing_pct_sales"),
        ratio("total_expenses", "sales").alias("expense_pct_sales"),
    ).where(
        F.col("cogs_pct_sales").isNotNull()
        & F.col("marketing_pct_sales").isNotNull()
        & F.col("expense_pct_sales").isNotNull()
    )


def territory_segments(typed: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Group territories into ``k`` segments of similar cost mix with Spark ML k-means.

    The three rates are standardised first, so each weighs the same.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    mix = territory_cost_mix(typed)
    rates = ["cogs_pct_sales", "marketing_pct_sales", "expense_pct_sales"]
    prepared = mix.select("*", *[F.col(r).cast("double").alias(f"_{r}") for r in rates]).cache()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"_{r}" for r in rates], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(prepared)
    return model.transform(prepared).select(
        "market", "state", "sales", *rates, F.col("segment").cast("int").alias("segment")
    )
