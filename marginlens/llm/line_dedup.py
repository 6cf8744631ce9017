"""Drop long lines that many documents share, with DataFrame functions only.

Lines are normalised, hashed and counted over distinct documents.  A document
then needs only the positions of its dropped lines: hashes and positions are
shuffled, and each text moves once, when it is put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.llm.text import checkpointed

MIN_CHARS = 40
MIN_DOCUMENTS = 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: Column) -> Column:
    """The lines of a text, split at line feeds; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without ASCII white space at both ends, A-Z lower-cased."""
    stripped = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    # lower() also changes letters beyond A-Z, so it serves ASCII lines only.
    ascii_only = F.octet_length(stripped) == F.length(stripped)
    return F.when(ascii_only, F.lower(stripped)).otherwise(F.translate(stripped, _UPPER, _LOWER))


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Remove lines of ``min_chars`` or more found in ``min_documents`` or more documents.

    The document with the largest doc_id that holds such a line keeps it, with
    all its repeats there.  Returns the input's columns, ``text`` without the
    dropped lines, and ``n_lines`` and ``n_dropped``; columns of these names in
    the input are replaced.  A null text counts as one empty line and becomes an
    empty text.  Rows that repeat a doc_id count as one document; rows with a
    null id lose nothing and count for nothing.
    """
    hashed = F.transform(
        text_lines(F.col("text")),
        lambda line, at: F.struct(at.alias("at"), F.length(line).alias("chars"), line_key(line).alias("key")),
    )
    long_lines = F.transform(
        F.filter(F.filter(hashed, lambda x: x.chars >= min_chars), lambda x: F.length(x.key) >= min_chars),
        lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x.key).alias("h"), F.hash(x.key).alias("h2")),
    )
    lines = checkpointed(
        docs.where("doc_id IS NOT NULL").select("doc_id", F.explode(long_lines).alias("line")).select("doc_id", "line.*")
    )
    # Each task combines a line's documents first, so a line found everywhere is no hot spot.
    shared = (
        lines.groupBy("h", "h2", "doc_id")
        .agg(F.lit(1).alias("one"))
        .groupBy("h", "h2")
        .agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_documents)
        .drop("n")
    )
    dropped = (
        lines.join(shared, ["h", "h2"])
        .where("doc_id <> keeper")
        .groupBy("doc_id")
        .agg(F.collect_set("at").alias("__dropped"))
    )
    kept = F.filter(text_lines(F.col("text")), lambda line, at: ~F.array_contains("__dropped", at))
    n_lines = F.size(text_lines(F.col("text"))).cast("long")
    return (
        docs.drop("n_lines", "n_dropped")
        .join(dropped.hint("shuffle_hash"), "doc_id", "left")
        .withColumn("n_lines", n_lines)
        .withColumn("n_dropped", F.coalesce(F.size("__dropped"), F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col("__dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n")))
        .drop("__dropped")
    )
