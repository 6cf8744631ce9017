"""Repair ledger lines from the reference lists of area codes and products.

A line's territory follows from its area code, its product family from its product.
Once both come from the reference lists, spelling variants no longer split reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.functions import canonical_text, money_sum
from marginlens.schema import FACT_KEYS, FACT_MEASURES

PLACE = ["state", "market", "market_size"]
FAMILY = ["product_line", "product_type", "type"]


def product_entries(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog entry of each exact product spelling in ``lines``, NULL without one.

    Spelling and entry share their canonical form; of several entries, the smallest
    product counts.  The canonical form is computed once for each spelling: for an inner
    join, Spark would look for missing forms first, and compute one for every line.
    """
    spellings = lines.select("product").where(F.col("product").isNotNull()).distinct()
    entry = F.struct("product", *FAMILY)
    entries = catalog.groupBy(canonical_text("product").alias("_form")).agg(F.min(entry).alias("entry"))
    return spellings.withColumn("_form", canonical_text("product")).join(entries, "_form", "left").select("product", "entry")


def conform(lines: DataFrame, areas: DataFrame, catalog: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """Lines with territory and product columns from the reference lists; NULL without an entry.

    ``lines`` has the typed ledger columns.  Added are ``no_area`` and ``no_product``,
    true where an entry is missing.  ``entries`` may hold the ``product_entries`` of the lines,
    for callers that have kept them.
    """
    if entries is None:
        entries = product_entries(lines, catalog)
    places = areas.groupBy("area_code").agg(F.min(F.struct(*PLACE)).alias("place"))
    matched = lines.join(places, "area_code", "left").join(entries, "product", "left")
    repaired = {c: F.col(f"place.{c}") for c in PLACE} | {c: F.col(f"entry.{c}") for c in ["product", *FAMILY]}
    others = [c for c in lines.columns if c not in repaired]
    missing = [F.col("place").isNull().alias("no_area"), F.col("entry").isNull().alias("no_product")]
    # The spelling as delivered stays beside the repaired product, for the list of missing entries.
    return matched.select(*others, F.col("product").alias("given_product"), *[c.alias(n) for n, c in repaired.items()], *missing)


def conformed_fact(conformed: DataFrame) -> DataFrame:
    """The monthly fact of repaired lines, with the number of lines behind each row."""
    sums = [money_sum(m).alias(m) for m in FACT_MEASURES]
    return conformed.groupBy(*FACT_KEYS).agg(*sums, F.count(F.lit(1)).alias("source_lines"))


def lines_without_entry(conformed: DataFrame) -> DataFrame:
    """One row for each line and reference list that lacks its entry, with the reason."""
    reasons = F.array_compact(
        F.array(F.when(F.col("no_area"), F.lit("unknown_area_code")), F.when(F.col("no_product"), F.lit("unknown_product")))
    )
    named = conformed.where("no_area OR no_product").withColumn("reason", F.explode(reasons))
    return named.select("line_key", "area_code", F.col("given_product").alias("product"), "reason")
