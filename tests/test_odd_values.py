"""Odd texts, made up for this test, and the money and dates they are typed as."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marginlens.functions import parse_count, parse_money, parse_yy_date


def test_odd_money_and_date_texts(spark):
    money = {"$1,234.565": Decimal("1234.57"), " -$7 ": Decimal(-7), "": None, "(12.00)": None, "1e3": None, "+5": None, ".5": None, None: None}
    dates = {"2/28/17": dt.date(2017, 2, 28), "2/30/17": None, "02/09/70": dt.date(1970, 2, 9), "0/1/17": None, "1/1/2017": None, " 1/2/03\t": dt.date(2003, 1, 2)}
    for values, parse in ((money, parse_money), (dates, parse_yy_date)):
        df = spark.createDataFrame([(v,) for v in values], "v string")
        assert dict(df.select("v", parse("v")).collect()) == values


def test_line_separators_after_counts_and_dates_give_null(spark):
    counts = {"12": 12, " 0012\t": 12, "12\u2028": None, "1,234": None, "-1": None, "9223372036854775808": None}
    dates = {"1/2/15": dt.date(2015, 1, 2), "1/2/15\u2028": None, "1/2/15\u0085": None}
    for values, parse in ((counts, parse_count), (dates, parse_yy_date)):
        df = spark.createDataFrame([(v,) for v in values], "v string")
        assert dict(df.select("v", parse("v")).collect()) == values
