"""CSV intake against a brute-force parse with Python's csv module."""

from __future__ import annotations

import csv
import os
from collections import Counter

import pytest

from marginlens.schema import CSV_HEADERS, LEDGER_COLUMNS
from marginlens.sources.csv_files import parse_csv_lines, read_ledger_files


def brute_force(lines):
    files = {}
    for f, n, line in lines:
        files.setdefault(f, {})[n] = line
    rows, bad = [], []
    for f, by_no in files.items():
        header = by_no.get(1)
        names = None
        if header is not None:
            header = header.removesuffix("\r").removeprefix("﻿")
            names = [h.strip() for h in next(csv.reader([header]))]
        for n, line in by_no.items():
            if n == 1:
                continue
            text = line.removesuffix("\r")
            if text == "":
                continue
            if names is None or set(names) != set(CSV_HEADERS):
                bad.append((f, n))
                continue
            try:
                fields = next(csv.reader([text], strict=True))
            except csv.Error:
                bad.append((f, n))
                continue
            if text.count('"') % 2 or len(fields) != len(CSV_HEADERS):
                bad.append((f, n))
                continue
            by_header = dict(zip(names, fields))
            rows.append((f, n, *[by_header[h] for h in CSV_HEADERS]))
    order = list(CSV_HEADERS.values())
    rows = [(r[0], r[1], *[r[2 + order.index(c)] for c in LEDGER_COLUMNS]) for r in rows]
    return rows, bad


def _check(spark, base):
    lines = spark.read.parquet(os.path.join(base, "ledger_csv.parquet"))
    rows, quarantine = parse_csv_lines(lines)
    expected_rows, expected_bad = brute_force([tuple(r) for r in lines.collect()])
    assert Counter(tuple(r) for r in rows.collect()) == Counter(expected_rows)
    assert sorted((r.file_name, r.line_no) for r in quarantine.collect()) == sorted(expected_bad)
    assert rows.columns == ["file_name", "line_no", *LEDGER_COLUMNS]


def test_csv_lines_match_brute_force(spark, sf001):
    _check(spark, sf001)


def test_csv_lines_match_brute_force_on_odd_rows(spark, odd_dir):
    _check(spark, odd_dir)


def test_quoting_rules(spark):
    header = ",".join(CSV_HEADERS)
    body = ['"a,b"'] + ['"say ""hi"""'] + [" x "] + [""] * 19
    lines = [
        ("f.csv", 1, "﻿" + header + "\r"),
        ("f.csv", 2, ",".join(body) + "\r"),
        ("f.csv", 3, ""),
        ("f.csv", 4, '"open,' + ",".join([""] * 21)),
        ("f.csv", 5, "1,2"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    rows, quarantine = parse_csv_lines(df)
    got = rows.collect()
    assert len(got) == 1
    assert got[0]["area_code"] == "a,b"
    assert got[0]["inventory"] == 'say "hi"'
    assert got[0]["market_size"] == " x "
    assert got[0]["sales"] == ""
    reasons = {r.line_no: r.reason for r in quarantine.collect()}
    assert reasons == {4: "unbalanced_quote", 5: "field_count_2"}


def test_quotes_carriage_returns_and_very_long_fields(spark):
    """Made-up lines: quotes inside an unquoted field, two carriage returns, a long quoted field."""
    header = ",".join(CSV_HEADERS)
    rest = "," * (len(CSV_HEADERS) - 1)
    long = 'x,""' * 50_000
    lines = [header, 'a "b" c' + rest, "last" + rest + "end\r\r", f'"{long}"' + rest, '"closed"more' + rest, rest]
    df = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    rows, quarantine = parse_csv_lines(df)
    first, final = list(CSV_HEADERS.values())[0], list(CSV_HEADERS.values())[-1]
    found = {r["line_no"]: (r[first], r[final]) for r in rows.collect()}
    assert found == {2: ('a "b" c', ""), 3: ("last", "end\r"), 4: (long.replace('""', '"'), ""), 6: ("", "")}
    assert [(r["line_no"], r["reason"]) for r in quarantine.collect()] == [(5, "malformed_quoting")]


def test_files_with_another_header_order_fail_the_read(spark, tmp_path):
    headers = list(CSV_HEADERS)
    for name, order in (("a", headers), ("b", headers[::-1])):
        (tmp_path / f"{name}.csv").write_text(",".join(order) + "\n" + ",".join(order) + "\n")
    with pytest.raises(Exception, match="header"):
        read_ledger_files(spark, str(tmp_path)).collect()
