"""Reject texts whose statistics are outliers for their language and source.

The centre and spread of each group come from a minimum-covariance-determinant
estimate.  Starting from several halves of the group, repeated steps keep the half
nearest to the last centre and estimate anew from it.  No step raises the
determinant.  After two steps the start with the smallest one goes on alone, until
the determinant stops falling.  Each step is two aggregations, so a group of any size
is estimated in parallel; only sums reach the group's row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.llm.text import checkpointed

MIN_WORDS = 50
REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
#: A determinant has stopped falling when a step lowers its logarithm by less than this.
LEAST_FALL = 1e-3
#: Estimates of up to so many groups, of some 300 bytes each, are sent to every executor.
MAX_SENT_GROUPS = 100_000
#: Squared distance beyond which a text is rejected: 1 in 10 million normal ones with 4 statistics.
CUTOFF = 38.2
#: Median of the squared distance of normal data with 4 statistics.
MEDIAN_DISTANCE = 3.357
#: Least spread of each statistic, so that a group of like texts rejects no ordinary one.
LEAST_SPREAD = (0.08, 0.25, 0.25, 0.25)
STATISTICS = len(LEAST_SPREAD)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The counts named in ``COUNTS`` for a whole text."""
    text = text or ""
    tokens = text.encode("utf-8", "surrogatepass").split()
    chars = len(text) - sum(map(text.count, " \t\n\x0b\x0c\r"))
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    repeated = 0
    if len(tokens) >= REPEAT_WINDOW:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
        count = len(tokens) - REPEAT_WINDOW + 1
        windows = np.zeros(count, np.uint64)
        for i in range(REPEAT_WINDOW):
            windows = (windows ^ (windows >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count]
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        covered = np.zeros(len(tokens), bool)
        for i in range(REPEAT_WINDOW):
            covered[i : i + count] |= times[which] > 1
        repeated = int(covered.sum())
    return len(tokens), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.array([text_counts(text.as_py()) for text in batch.column("text")], np.int64).reshape(-1, len(COUNTS))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "lang", "source")), *map(pa.array, counts.T)], ["doc_id", "lang", "source", *COUNTS]
        )


def _inverted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Inverse covariance of each group and start, and its determinant's logarithm, from sums."""
    for groups in batches:
        inverses, determinants = [], []
        for row in groups.itertuples():
            centre = np.array(row.centre)
            spread = np.array(row.products).reshape(STATISTICS, STATISTICS) - np.outer(centre, centre)
            spread += np.diag(np.square(LEAST_SPREAD))
            inverses.append(np.linalg.inv(spread).ravel())
            determinants.append(np.linalg.slogdet(spread)[1])
        yield groups[["group", "start", "centre"]].assign(inverse=inverses, determinant=determinants)


def _distance() -> Column:
    off = F.zip_with("x", "centre", lambda x, c: x - c)
    terms = [
        F.get(off, F.lit(i)) * F.get(off, F.lit(j)) * F.get("inverse", F.lit(i * STATISTICS + j))
        for i in range(STATISTICS)
        for j in range(STATISTICS)
    ]
    return sum(terms[1:], terms[0])


def _beside(rows: DataFrame, estimates: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join rows with the stored estimates of their groups; rows stay where they are if the groups are few."""
    few = estimates.count() <= MAX_SENT_GROUPS
    return rows.join(F.broadcast(estimates) if few else estimates, keys, how)


def _estimated(placed: DataFrame) -> DataFrame:
    """Centre, inverse covariance and its determinant of the nearest half, for each group and start."""
    keys = ["group", "start"]
    halves = checkpointed(placed.groupBy(*keys).agg(F.percentile_approx("distance", 0.5).alias("half")))
    x = [F.get("x", F.lit(i)) for i in range(STATISTICS)]
    sums = (
        _beside(placed, halves, keys)
        .where("distance <= half")
        .groupBy(*keys)
        .agg(F.array(*map(F.avg, x)).alias("centre"), F.array(*[F.avg(a * b) for a in x for b in x]).alias("products"))
    )
    schema = "group string, start int, centre array<double>, inverse array<double>, determinant double"
    return checkpointed(sums.mapInPandas(_inverted, schema))


def _starts(sound: DataFrame) -> DataFrame:
    """Each row once for each start, with the value whose smaller half is the first one kept.

    The starts are the distance from the medians, the greatest deviation of any
    statistic from its median, and a half drawn by a hash.
    """
    middle = [F.percentile_approx(F.get("x", F.lit(i)), 0.5) for i in range(STATISTICS)]
    medians = checkpointed(sound.groupBy("group").agg(F.array(*middle).alias("centre")))
    off = [F.abs(F.get("x", F.lit(i)) - F.get("centre", F.lit(i))) / s for i, s in enumerate(LEAST_SPREAD)]
    drawn = F.xxhash64("x").cast("double")
    values = F.array(sum((o * o for o in off[1:]), off[0] * off[0]), F.greatest(*off), drawn)
    return _beside(sound, medians, ["group"]).select("group", "x", F.posexplode(values).alias("start", "distance"))


def robust_estimates(sound: DataFrame) -> DataFrame:
    """The half of each ``group`` with the smallest covariance determinant found.

    Reads ``group`` and ``x``, the statistics of a row.  Returns ``group``, ``start``,
    ``centre``, ``inverse`` (of the covariance, to which ``LEAST_SPREAD`` is added) and
    ``determinant`` (its logarithm).  That spread bounds determinants from below, so
    the steps come to an end.
    """

    def step(estimates: DataFrame) -> DataFrame:
        return _estimated(_beside(sound, estimates, ["group"]).select("group", "start", "x", _distance().alias("distance")))

    tried = step(_estimated(_starts(sound)))
    smallest = F.min_by(F.struct(*tried.columns), F.struct("determinant", "start")).alias("best")
    best = checkpointed(tried.groupBy("group").agg(smallest).select("best.*"))
    while True:
        after = step(best)
        lower = F.col("after.determinant") < F.col("before.determinant") - LEAST_FALL
        if after.alias("after").join(best.alias("before"), "group").where(lower).isEmpty():
            return best
        best = after


def outlying_texts(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Judge each text by fixed rules, then against its language and source.

    Reads ``doc_id``, ``text``, ``lang`` and ``source``; a null language or source
    is a value of its own.  Returns a row for each input row: ``doc_id``, the counts,
    ``base_failed`` (too few words, or too many inside repeated 3-word windows),
    ``distance`` and ``kept``.  Texts that fail the rules are not kept and do not
    shape the estimates; their distance is null.
    """
    few = F.col("n_words") < MIN_WORDS
    repeats = 100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words")
    n_words, chars = (F.greatest(c, F.lit(1)) for c in ("n_words", "word_chars"))
    x = F.array(
        F.log(chars / n_words),
        F.log1p(100 * F.col("n_symbols") / chars),
        F.log1p(F.col("n_dup_lines").cast("double")),
        F.log1p(10 * F.col("n_repeat_words") / n_words),
    )
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", "source").mapInArrow(
        _counted, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    )
    rows = checkpointed(
        counted.withColumn("base_failed", few | repeats)
        .withColumn("x", F.when(~F.col("base_failed"), x))
        .withColumn("group", F.to_json(F.array("lang", "source")))
        .drop("lang", "source")
    )
    sound = rows.where(~F.col("base_failed")).select("group", "x")
    estimates = robust_estimates(sound).drop("start", "determinant")
    # The half that was kept understates the spread: scale distances to the median of normal data.
    half = F.percentile_approx("distance", 0.5).alias("half")
    halves = _beside(sound, estimates, ["group"]).select("group", _distance().alias("distance")).groupBy("group").agg(half)
    scaled = _distance() * F.least(F.lit(1.0), MEDIAN_DISTANCE / F.greatest("half", F.lit(1e-9)))
    return (
        _beside(rows, checkpointed(estimates.join(halves, "group")), ["group"], "left")
        .withColumn("distance", F.when(~F.col("base_failed"), scaled))
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= cutoff))
        .select("doc_id", *COUNTS, "base_failed", "distance", "kept")
    )
