"""Mix sources to target weights along a curriculum that changes over training.

Each source gets a number of words by weight, at most so many times its own
size.  Its documents, in a fixed random order and repeated as needed, form a
stream.  The source's weight over training time is a ramp.  Inverting the ramp's
integral, the cumulative demand, gives the time at which each document is due,
and sorting by that time gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.llm.running import with_total_before
from marginlens.llm.text import checkpointed, word_count

#: Weights of the sources by code point, null last, repeating, and how steeply each one's weight
#: changes: from 1 - ramp at the start to 1 + ramp at the end of training, times its mean.
WEIGHTS = (3, 1, 2)
RAMPS = (0.5, -0.5, 0.0)
TOTAL_PERCENT = 150
MAX_REPEATS = 2


def _repeating(values: Sequence[float], at: Column) -> Column:
    return F.get(F.array(*[F.lit(float(v)) for v in values]), F.pmod(at, F.lit(len(values))))


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_percent: float = TOTAL_PERCENT,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Words to take from each source: one row per source in and out.

    ``sizes`` has ``source`` and ``source_size``.  A source that would exceed
    ``max_repeats`` times its size stops there, and the others share the excess
    by weight.  Sources that stop are those with the least size per weight, so one
    ordered pass finds them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "source_no")
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    later = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.col("total") - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))
    return (
        sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", _repeating(weights, F.col("source_no")))
        .withColumn("room", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("total", F.least(F.sum("source_size").over(everything) * (total_percent / 100), F.sum("room").over(everything)))
        .withColumn("level", left / F.sum("weight").over(later))
        .withColumn("full", F.col("room") <= F.col("level") * F.col("weight"))
        .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("full"), F.col("room")).otherwise(F.col("level") * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


def schedule(docs: DataFrame, ramps: Sequence[float] = RAMPS, **targets: object) -> DataFrame:
    """When and how far each document is used.

    Reads ``doc_id``, ``text`` and ``source`` and returns, for each input row,
    ``doc_id``, ``size`` in words, ``source_size``, ``target`` and ``uses``, an
    array of ``position`` (0 to 1) and ``words``.  A document is used whole, but
    for the one at which its source reaches its target: there the last use stops
    early.  Null sources form a source of their own.  Documents without words
    are not used.  An empty table gives no rows.  Copies of a row may swap uses.
    """
    sized = checkpointed(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), **targets)
    named = sized.join(sources.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
    placed = with_total_before(named.drop("source", "__source"), "source_no", ["doc_id", "size"], "size", "before")

    ramp = _repeating(ramps, F.col("source_no"))
    taken = F.round("target").cast("long")

    def use(repeat: Column) -> Column:
        start = F.col("before") + repeat * F.col("source_size")
        used = F.least(F.col("size"), taken - start)
        demand = (start + used / 2) / F.col("target")
        # The time t at which t + ramp * (t * t - t), the demand so far, reaches this point.
        position = 2 * demand / ((1 - ramp) + F.sqrt((1 - ramp) * (1 - ramp) + 4 * ramp * demand))
        return F.struct(position.alias("position"), used.alias("words"))

    repeats = F.sequence(F.lit(0).cast("long"), F.ceil(F.col("target") / F.greatest("source_size", F.lit(1))))
    uses = F.filter(F.transform(repeats, use), lambda x: x.words > 0)
    return placed.select("doc_id", "size", "source_size", "target", F.when(F.col("size") > 0, uses).otherwise(F.array()).alias("uses"))


def mix(docs: DataFrame, position: str | None = None, **options: object) -> DataFrame:
    """The training corpus: ``docs`` with a row for each use, in training order.

    Adds no columns but the one that ``position`` names, if any: the time of each
    use, from 0 to 1, which keeps the order where the table is stored.  ``text`` is cut after the last used word where a use stops
    early.  Rows with a null doc_id are left out, as no schedule can name them.
    """
    plan = schedule(docs, **options).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    uses = plan.select("doc_id", F.col("size").alias("__size"), F.inline("uses").alias("__position", "__words"))
    pieces = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.array_join(F.slice(pieces, 1, F.col("__words").cast("int")), "")
    return (
        docs.join(uses, "doc_id")
        .withColumn("text", F.when(F.col("__words") < F.col("__size"), cut).otherwise(F.col("text")))
        .orderBy("__position", "doc_id")
        .select(*docs.columns, *([F.col("__position").alias(position)] if position else []))
    )
