"""Raw-to-clean ledger jobs.

Each step is a narrow projection or filter, so Catalyst fuses the whole
cleaning chain into one scan-filter-project stage with no shuffle.  Rows of
stored files are numbered in the order of the scan.  Only surrogate keys that
must not depend on the files' layout need a shuffle, and it aggregates identical
rows first so a hot group of copies never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions import is_blank, parse_count, parse_money, parse_yy_date, trim_spaces
from marginlens.schema import COUNTS, DIMENSIONS, LEDGER_COLUMNS, MONEY
from marginlens.session import checkpoint_root

# Load metadata carried through cleaning unchanged.
LOAD_COLUMNS = ["line_key", "batch_id", "loaded_at"]


def drop_blank_rows(raw: DataFrame, key: str = "area_code") -> DataFrame:
    """Keep rows whose ``key`` text is neither NULL nor only spaces.

    A blank area code marks a blank row.  Non-numeric codes such as ``n/a``
    are kept; kept rows are unchanged.
    """
    return raw.where(~is_blank(key))


def trimmed_dimensions(names: list[str] = DIMENSIONS) -> list[Column]:
    """The text dimensions with outer spaces removed, keeping case and empty values."""
    return [trim_spaces(c).alias(c) for c in names]


def trim_dimensions(df: DataFrame, names: list[str] = DIMENSIONS) -> DataFrame:
    """Trim the text dimensions in place; every other column is unchanged."""
    return df.withColumns({c: trim_spaces(c) for c in names})


def parsed_counts(names: list[str] = COUNTS) -> list[Column]:
    """The integer columns typed as non-negative bigints."""
    return [parse_count(c).alias(c) for c in names]


def parsed_dates() -> list[Column]:
    """Both order dates typed with the two-digit-year century rule."""
    return [
        parse_yy_date("order_date_mdy", "mdy").alias("order_date_mdy"),
        parse_yy_date("order_date_dmy", "dmy").alias("order_date_dmy"),
    ]


def parsed_money(names: list[str] = MONEY, precision: int = 10) -> list[Column]:
    """The money columns typed as ``decimal(precision, 2)``."""
    return [parse_money(c, precision).alias(c) for c in names]


def order_month(date_col: str = "order_date_mdy") -> Column:
    """First day of the date's calendar month as a date; NULL stays NULL."""
    return F.trunc(F.col(date_col), "month")


def typed_columns() -> dict[str, Column]:
    """Every raw body column typed by its rule, keyed by column name."""
    typed: dict[str, Column] = {}
    for c in COUNTS:
        typed[c] = parse_count(c)
    for c in DIMENSIONS:
        typed[c] = trim_spaces(c)
    typed["order_date_mdy"] = parse_yy_date("order_date_mdy", "mdy")
    typed["order_date_dmy"] = parse_yy_date("order_date_dmy", "dmy")
    for c in MONEY:
        typed[c] = parse_money(c)
    return typed


def type_ledger(raw: DataFrame, keep: list[str] = LOAD_COLUMNS) -> DataFrame:
    """Type every body column of raw ledger rows; ``keep`` columns pass through.

    No row is dropped and bad values become NULL.  The result has the ``keep``
    columns, then the 22 body columns in ledger order.
    """
    typed = typed_columns()
    return raw.select(*keep, *[typed[c].alias(c) for c in LEDGER_COLUMNS])


def add_order_month(df: DataFrame, date_col: str = "order_date_mdy") -> DataFrame:
    """Append ``order_month``, the first day of ``date_col``'s month."""
    return df.withColumn("order_month", order_month(date_col))


def clean_rows(raw: DataFrame) -> DataFrame:
    """Blank rows dropped, every column typed, ``order_month`` added; no key yet."""
    return add_order_month(type_ledger(drop_blank_rows(raw)))


def assign_row_ids(df: DataFrame, buckets: int = 1 << 16, chunk: int = 1 << 20) -> DataFrame:
    """Append ``row_id``: the dense ids 1..n, repeatable between runs.

    Identical rows are first counted with a partial aggregate, so a group of
    copies that holds a large share of the table is combined map-side.  Each
    distinct row gets a contiguous id range, ordered by a hash bucket, then by
    a 64-bit content hash (which settles nearly every comparison in the sort
    prefix) and then by all columns; bucket offsets come from a table of at most ``buckets``
    rows.  The ranges are expanded in chunks of ``chunk`` ids, so even a
    huge group of copies is spread over many tasks.  The ids a distinct row
    content receives depend only on the table's contents, not on its
    partitioning.  ``buckets`` is fixed rather than derived from the
    cluster, because the ids depend on it; 65536 buckets keep the per-bucket
    sorts small and many-tasked on a large table, while the offsets table
    stays a 65536-row broadcast.

    The distinct rows are checkpointed (written once to the session's
    checkpoint folder): both the per-row ranges and the bucket offsets read
    them, so the input is computed once and a lost executor recomputes from
    the checkpoint rather than from the raw scan.
    """
    columns = df.columns
    checkpoint_root(df.sparkSession)
    distinct = (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_hash", F.xxhash64(*columns))
        .withColumn("_bucket", F.pmod(F.col("_hash"), F.lit(buckets)))
        .checkpoint(eager=True)
    )
    order = [F.col("_hash"), *[F.col(c).asc_nulls_first() for c in columns]]
    within = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranged = distinct.withColumn("_before", F.coalesce(F.sum("_copies").over(within), F.lit(0)))
    totals = ranged.groupBy("_bucket").agg(F.sum("_copies").alias("_bucket_rows"))
    offsets = totals.select(
        "_bucket",
        F.coalesce(
            F.sum("_bucket_rows").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    starts = ranged.join(F.broadcast(offsets), "_bucket").withColumn(
        "_start", F.col("_offset") + F.col("_before") + F.lit(1)
    )
    chunks = starts.withColumn(
        "_chunk",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / F.lit(chunk)).cast("bigint"))),
    )
    chunk_start = F.col("_start") + F.col("_chunk") * F.lit(chunk)
    chunk_end = F.least(F.col("_start") + F.col("_copies") - 1, chunk_start + F.lit(chunk - 1))
    return chunks.select(*columns, F.explode(F.sequence(chunk_start, chunk_end)).alias("row_id"))


def number_scanned_rows(df: DataFrame) -> DataFrame:
    """Append ``row_id``: the dense ids 1..n in the order in which files are scanned.

    Spark's own increasing ids hold the scan's partition and the row's place in it.
    A first pass counts the rows of each partition and reads only the columns that
    ``df`` filters on; the second adds the number of rows in earlier partitions.
    No row is shuffled.  The broadcast counts have one row per file split, about
    800,000 for 100 TB.

    ``df`` must come from stored files through filters, projections and unions
    alone, and both passes must split the files alike: write the result under
    :func:`marginlens.session.steady_splits`.  For any other input, or for ids
    that outlast a rewrite of the files, use :func:`assign_row_ids`.
    """
    place_bits = 33
    scanned = df.withColumn("_at", F.monotonically_increasing_id())
    part = F.shiftright("_at", place_bits)
    place = F.col("_at").bitwiseAND(F.lit((1 << place_bits) - 1))
    counts = scanned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    return (
        scanned.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .select(*df.columns, (F.col("_offset") + place + 1).alias("row_id"))
    )


def clean_ledger(raw: DataFrame) -> DataFrame:
    """The whole raw-to-clean job: blank rows dropped, typed, keyed, month added.

    Output columns: load metadata, the 22 typed body columns, ``row_id`` and
    ``order_month``.  The row count equals the raw count minus blank rows.
    ``raw`` must come from stored files, as :func:`number_scanned_rows` says.
    """
    keyed = number_scanned_rows(clean_rows(raw))
    return keyed.select(*LOAD_COLUMNS, *LEDGER_COLUMNS, "row_id", "order_month")


def latest_copies(raw: DataFrame) -> DataFrame:
    """The copy of each ``line_key`` with the greatest ``loaded_at``.

    A ``max`` over a struct led by ``loaded_at`` is a partial aggregate, so a
    line re-sent many times is combined map-side rather than shuffled whole.
    Exact duplicates are identical, so which one wins does not matter; ties
    between different copies loaded at the same instant are broken by the
    greatest remaining content, which keeps the choice repeatable.
    """
    others = [c for c in raw.columns if c not in ("line_key", "loaded_at")]
    winner = F.max(F.struct("loaded_at", *others)).alias("_w")
    return raw.groupBy("line_key").agg(winner).select(
        "line_key", *[F.col(f"_w.{c}").alias(c) for c in ["loaded_at", *others]]
    ).select(*raw.columns)


def current_lines(raw: DataFrame) -> DataFrame:
    """Latest copy per line, typed, with ``order_month``; blank winners left out."""
    return clean_rows(latest_copies(raw))


def current_values(raw: DataFrame, names: list[str]) -> DataFrame:
    """``line_key`` and the named body columns of each line's latest copy, typed.

    Only these columns are read and shuffled.  Lines whose latest copy is blank are
    left out, as in :func:`current_lines`.
    """
    needed = dict.fromkeys(["line_key", "loaded_at", "area_code", *names])
    typed = typed_columns()
    return drop_blank_rows(latest_copies(raw.select(*needed))).select("line_key", *[typed[c].alias(c) for c in names])


def update_columns(df: DataFrame, assignments: dict[str, Column], where: Column | None = None) -> DataFrame:
    """Rewrite columns on the rows that match ``where``; other rows are unchanged.

    ``assignments`` maps a column name to its new value.  A row where
    ``where`` is NULL keeps its values, as a SQL ``UPDATE ... WHERE`` would.
    Without ``where`` every row is rewritten.  Each new value keeps the
    column's type, so the table's schema never changes.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    updated = {}
    for name, value in assignments.items():
        if name not in types:
            raise ValueError(f"no column named {name!r}")
        new = value.cast(types[name])
        updated[name] = new if where is None else F.when(where, new).otherwise(F.col(name))
    return df.withColumns(updated)


def retrim_dimensions(typed: DataFrame) -> DataFrame:
    """Re-trim the seven dimensions of an already typed ledger; idempotent."""
    return update_columns(typed, {c: trim_spaces(c) for c in DIMENSIONS})


__all__ = [
    "add_order_month",
    "assign_row_ids",
    "clean_ledger",
    "clean_rows",
    "current_lines",
    "current_values",
    "drop_blank_rows",
    "latest_copies",
    "number_scanned_rows",
    "order_month",
    "parsed_counts",
    "parsed_dates",
    "parsed_money",
    "retrim_dimensions",
    "update_columns",
    "trim_dimensions",
    "trimmed_dimensions",
    "type_ledger",
]
