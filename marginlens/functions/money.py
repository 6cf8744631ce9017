"""Money parsing, sums and ratios in exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginlens.schema import RATIO, SUM_MONEY

# A plain decimal number: optional minus, digits, optional point and digits.
_NUMBER_PATTERN = r"^\s*(-?[0-9]+(\.[0-9]+)?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Money text to ``decimal(precision, scale)``.

    Every ``$`` and comma is removed first.  What is left must be a plain
    decimal number, ignoring surrounding white space; it is rounded half away
    from zero to ``scale`` places.  Empty text, accounting negatives such as
    ``(12.00)``, junk and values too large for the type give NULL.  One
    regular expression pass: a text that does not match extracts as empty,
    which casts to NULL.
    """
    stripped = F.replace(F.replace(_col(c), F.lit("$"), F.lit("")), F.lit(","), F.lit(""))
    number = F.regexp_extract(stripped, _NUMBER_PATTERN, 1)
    return number.try_cast(f"decimal({precision},{scale})")


def money_sum(c: Column | str) -> Column:
    """Sum of a money column as ``decimal(38,2)``; NULLs skipped, NULL if none."""
    return F.sum(_col(c)).cast(SUM_MONEY)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Exact quotient rounded half away from zero to six places, once.

    Both sides are widened to ``decimal(38,2)`` so Spark divides to
    ``decimal(38,6)`` in a single rounding step.  A zero or NULL denominator
    gives NULL.  Use it on sums, never on per-line ratios.
    """
    n = _col(numerator).cast(SUM_MONEY)
    d = _col(denominator).cast(SUM_MONEY)
    return F.try_divide(n, d).cast(RATIO)
