"""Text clean-up expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters (U+0020) only.

    Tabs, other white space, letter case and inner spaces are kept; NULL stays
    NULL.  Spark's ``trim`` removes exactly the space character.
    """
    return F.trim(F.col(c) if isinstance(c, str) else c)


def is_blank(c: Column | str) -> Column:
    """True when a text is NULL or holds nothing but spaces."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (F.trim(c) == F.lit(""))


def _canonical(s: str | None, collapse_spaces: bool = True) -> str | None:
    if s is None:
        return None
    s = unicodedata.normalize("NFC", s).casefold()
    return " ".join(s.split()) if collapse_spaces else s.strip()


@pandas_udf(T.StringType())
def _canonical_udf(values: pd.Series) -> pd.Series:
    return values.map(_canonical, na_action="ignore")


@pandas_udf(T.StringType())
def _folded_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda s: _canonical(s, collapse_spaces=False), na_action="ignore")


def canonical_text(c: Column | str, collapse_spaces: bool = True) -> Column:
    """Unicode NFC, case-folded, outer white space removed; inner runs as one space.

    With ``collapse_spaces=False`` inner white space is kept as it is.

    Spark has no NFC normalisation, so this is an Arrow-batched pandas UDF.
    Callers apply it to distinct values after an aggregation, where the number
    of rows is the number of spellings rather than the number of ledger lines.
    """
    udf = _canonical_udf if collapse_spaces else _folded_udf
    return udf(F.col(c) if isinstance(c, str) else c)


def canonical_text_local(s: str | None, collapse_spaces: bool = True) -> str | None:
    """The same canonical form for a Python string, used by tests."""
    return _canonical(s, collapse_spaces)
