"""The monthly fact table and the regrouping helper every report builds on."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.functions import money_sum
from marginlens.operators.cleaning import add_order_month
from marginlens.schema import FACT_KEYS, FACT_MEASURES


def with_order_month(ledger: DataFrame) -> DataFrame:
    """Add ``order_month`` to a typed ledger that does not carry it yet."""
    return ledger if "order_month" in ledger.columns else add_order_month(ledger)


def monthly_fact(ledger: DataFrame, keys: list[str] = FACT_KEYS, measures: list[str] = FACT_MEASURES) -> DataFrame:
    """Sum the eight measures of typed ledger lines at the month-product-geography grain.

    Duplicates count every time; NULL keys form their own groups and a
    measure that is NULL throughout a group sums to NULL.  Spark plans a
    partial aggregate before the shuffle, so skewed keys are combined
    map-side.
    """
    ledger = with_order_month(ledger)
    return ledger.groupBy(*keys).agg(*[money_sum(m).alias(m) for m in measures])


def rollup_sums(fact: DataFrame, keys: Iterable[str], measures: Iterable[str]) -> DataFrame:
    """Regroup a fact (or ledger) to coarser ``keys``, summing ``measures``.

    Sums of sums equal sums of lines, so any report can read either the
    stored fact or the ledger itself.  Ratios are taken afterwards on these
    sums, never by averaging row ratios.
    """
    return fact.groupBy(*keys).agg(*[money_sum(m).alias(m) for m in measures])


def diff(a: str | Column, b: str | Column) -> Column:
    """``a - b`` as money; NULL if either side is NULL."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return (a - b).cast("decimal(38,2)")
