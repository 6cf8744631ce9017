"""Words, keys and small column helpers shared by the text operators.

A word is a run of characters other than the six ASCII white-space characters,
in Python as in the Spark expressions, so both sides count alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.session import checkpoint_root

#: A word as a regular expression: anything but space, tab, LF, VT, FF and CR.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8, A-Z lower-cased; none for a null text."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table under ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")
