"""Typing of integer and date texts from the raw ledger.

Malformed values become NULL, never errors, so one bad line cannot stop a load
and the audits can count what failed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A non-negative integer: ASCII digits only, surrounding white space allowed.
_COUNT_PATTERN = r"^\s*[0-9]+\s*$"

# A date of one- or two-digit parts and a two-digit year, separated by slashes.
_YY_DATE_PATTERN = r"^\s*[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\s*$"

# White space around a value, as the patterns' \\s matches it.
WHITE_SPACE = " \t\n\r\f\u000b"

# Two-digit years below this pivot fall in the 2000s, the rest in the 1900s.
CENTURY_PIVOT = "70"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(c: Column | str) -> Column:
    """Text to a non-negative bigint, NULL for anything but plain digits.

    Signs, commas, decimal points, letters, empty text and values beyond the
    signed 64-bit range all give NULL; leading zeros are allowed.  Only texts
    that match are cast: a failing cast raises an error inside Spark, which takes
    longer than all the rest.
    """
    c = _col(c)
    return F.when(c.rlike(_COUNT_PATTERN), c.try_cast("bigint"))


def parse_yy_date(c: Column | str, order: str = "mdy") -> Column:
    """Parse ``m/d/yy`` (order ``"mdy"``) or ``d/m/yy`` (order ``"dmy"``) text.

    Parts may be zero padded.  Years 00-69 mean 2000-2069 and 70-99 mean
    1970-1999.  Four-digit years, other separators, extra text and impossible
    days such as 2/30/17 give NULL.
    """
    if order not in ("mdy", "dmy"):
        raise ValueError(f"order must be 'mdy' or 'dmy', not {order!r}")
    c = _col(c)
    text = F.btrim(c, F.lit(WHITE_SPACE))
    first, second = F.substring_index(text, "/", 1), F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    month, day = (first, second) if order == "mdy" else (second, first)
    yy = F.substring(text, -2, 2)
    century = F.when(yy < CENTURY_PIVOT, "20").otherwise("19")
    date = F.concat(century, yy, F.lit("-"), month, F.lit("-"), day)
    return F.when(c.rlike(_YY_DATE_PATTERN), date.try_cast("date"))
