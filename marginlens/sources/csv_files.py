"""Dropped CSV ledger files, one row per physical line, parsed into raw text rows.

Files differ in column order, so each file's header line decides which field
feeds which column.  Parsing is done with built-in string and array
expressions, row by row; the only shuffle pairs each data line with its
file's header row, which adaptive execution broadcasts when the header table
is small and splits when one file holds a large share of the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.schema import CSV_HEADERS, LEDGER_COLUMNS, RAW_SCHEMA

# A comma and the field after it.  A field that starts with a quote runs to the
# closing quote; any other runs to the next comma, with quotes as plain text.  The
# possessive quantifiers never backtrack, so fields may be of any length.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|)'

_BOM = "﻿"


def _strip_line_end(c: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(c, r"\r\z", "")


def raw_fields(c: Column) -> Column:
    """Fields of a CSV line as written, with their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_FIELD_PATTERN), F.lit(1))


def unquoted(fields: Column) -> Column:
    """Field texts without enclosing quotes; empty fields are empty strings."""
    return F.transform(
        fields,
        lambda f: F.when(
            f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(f),
    )


def line_problem(text: Column, fields: Column, expected: int) -> Column:
    """Why a data line with these raw fields cannot be loaded, or NULL when it can."""
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    return (
        F.when((quotes % 2) == 1, F.lit("unbalanced_quote"))
        # Text that belongs to no field, as after a closing quote, is missing from the fields.
        .when(F.array_join(fields, ",") != text, F.lit("malformed_quoting"))
        .when(F.size(fields) != expected, F.concat(F.lit("field_count_"), F.size(fields).cast("string")))
    )


def parse_csv_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``(file_name, line_no, line)`` rows into raw ledger rows and a quarantine.

    Returns ``(rows, quarantine)``.  ``rows`` has ``file_name``, ``line_no``
    and the 22 ledger columns as written.  ``quarantine`` has ``file_name``,
    ``line_no``, ``line`` and ``reason`` for every data line that could not
    be parsed; empty lines are skipped silently.
    """
    text = _strip_line_end(F.col("line"))
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.transform(
            unquoted(raw_fields(F.regexp_replace(text, f"^{_BOM}", ""))),
            lambda name: F.trim(name),
        ).alias("_names"),
    )
    known = F.array(*[F.lit(h) for h in CSV_HEADERS])
    headers = headers.withColumn("_header_ok", F.size(F.array_intersect("_names", known)) == len(CSV_HEADERS))

    data = lines.where(F.col("line_no") > 1).withColumn("_text", text).where(F.col("_text") != "")
    data = data.withColumn("_fields", raw_fields(F.col("_text")))
    joined = data.join(headers, "file_name", "left")
    problem = (
        F.when(F.col("_names").isNull(), F.lit("missing_header"))
        .when(~F.col("_header_ok"), F.lit("bad_header"))
        .otherwise(line_problem(F.col("_text"), F.col("_fields"), len(CSV_HEADERS)))
    )
    checked = joined.withColumn("_problem", problem)

    values = unquoted(F.col("_fields"))
    columns = [
        F.try_element_at(values, F.array_position(F.col("_names"), F.lit(header)).cast("int")).alias(name)
        for header, name in CSV_HEADERS.items()
    ]
    by_name = {c: col for c, col in zip(CSV_HEADERS.values(), columns)}
    rows = checked.where(F.col("_problem").isNull()).select(
        "file_name", "line_no", *[by_name[c] for c in LEDGER_COLUMNS]
    )
    quarantine = checked.where(F.col("_problem").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_problem").alias("reason")
    )
    return rows, quarantine


def read_ledger_files(spark: SparkSession, path: str | list[str], multi_line: bool = False) -> DataFrame:
    """Raw ledger rows from delivered CSV files, read with Spark's CSV reader.

    For files that share one header layout: a file whose header names other
    columns, or the same in another order, fails the read.  Every field is read as text, so typing stays with the
    cleaning rules and a bad value never fails the read; quoting follows the
    usual CSV rules (a doubled quote inside quotes is a quote).  CSV cannot
    tell an empty field from a missing one, and both are read as NULL.
    Header names map to ledger column names, a ledger column without a
    header is NULL, and an unknown header raises ``ValueError``.  The load
    metadata columns are NULL, since plain files carry none.

    Files are split across tasks by size.  ``multi_line`` allows line breaks
    inside quoted fields, at the cost of reading each file in one task.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    names = {}
    for column in df.columns:
        header = column.removeprefix(_BOM).strip()
        if header not in CSV_HEADERS:
            raise ValueError(f"unknown ledger CSV header: {header!r}")
        names[CSV_HEADERS[header]] = column
    body = [
        (F.col(f"`{names[c]}`") if c in names else F.lit(None)).cast("string").alias(c) for c in LEDGER_COLUMNS
    ]
    meta = [F.lit(None).cast(RAW_SCHEMA[c].dataType).alias(c) for c in ("line_key", "batch_id", "loaded_at")]
    return df.select(*meta, *body)
