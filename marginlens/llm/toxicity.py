"""Toxicity by two Kneser-Ney bigram models, one for each class.

A word's probability after another comes from its class's bigrams, then from the
class's continuation counts, and last from continuation counts that both classes
share.  An expression that is too rare or too evenly spread to tell the classes
apart is left to the shared counts in both models and so weighs nothing;
otherwise a class's mix of languages and topics would drown the few telling words.
The score rests on the mean log-ratio of the models over a text's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.llm.text import checkpointed, words

#: Labels up to this number are sent to the texts; with more, labels and texts are shuffled.
MAX_SENT_LABELS = 2_000_000
#: Expressions that are counted together before they leave a task.
EXPRESSIONS_AT_ONCE = 2_000_000
DISCOUNT = 0.75
#: Standard errors by which an expression's share of documents must differ between the classes.
LEAST_EVIDENCE = 5.0
#: One labelled document in so many fits the score's scale, not the models.
SCALE_FOLDS = 5
#: Stands for the previous word where documents are counted for a word after anything.
ANY = 1


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words, without the punctuation around them.

    They have 32 bits, so that a bigram fits a long: of a million words, one in 4,000
    shares its hash with another.
    """
    bare = [word.strip(b".,;:!?\"'()[]*#$%&|<>-") for word in words(text)]
    return np.fromiter(map(xxhash.xxh32_intdigest, bare), np.int64, len(bare))


def _expressions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each class with each word and bigram, ``before << 32 | after``, in parts."""
    found, marks, held = [], [], 0

    def counted() -> pa.RecordBatch:
        keys, at = np.unique(np.concatenate(found), return_inverse=True)
        each = np.repeat(np.array(marks, float), [len(f) for f in found], axis=0)
        counts = [np.bincount(at, each[:, i], len(keys)) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, counts)], ["expression", "t", "o"])

    for batch in batches:
        for toxic, weight, text in zip(*[batch.column(c) for c in ("toxic", "weight", "text")], strict=True):
            after = word_hashes(text.as_py())
            if len(after):
                before = np.r_[np.int64(0), after[:-1]]
                found.append(np.unique(np.r_[before << 32 | after, np.int64(ANY) << 32 | after]))
                marks.append((weight.as_py(), 0.0) if toxic.as_py() else (0.0, weight.as_py()))
                held += len(found[-1])
            if held >= EXPRESSIONS_AT_ONCE:
                yield counted()
                found, marks, held = [], [], 0
    if found:
        yield counted()


class ToxicityModel:
    """Log-ratios of the two models by hash, and the scale that makes a score of their mean."""

    def __init__(self, words: tuple[np.ndarray, np.ndarray], pairs: tuple[np.ndarray, np.ndarray]) -> None:
        self.words, self.pairs = ((keys[order], ratios[order]) for keys, ratios in (words, pairs) for order in [np.argsort(keys)])
        self.scale = np.array([0.0, 0.0])

    @staticmethod
    def _found(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
        known, ratios = table
        if not len(known):
            return otherwise + np.zeros(len(keys))
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return np.where(known[at] == keys, ratios[at], otherwise)

    def mean_ratio(self, text: str | None) -> float:
        """Mean over the words of log P(word | toxic) - log P(word | ordinary); 0 without words."""
        after = word_hashes(text)
        if not len(after):
            return 0.0
        before = np.r_[np.int64(0), after[:-1]]
        return float(self._found(self.pairs, pair_key(before, after), self._found(self.words, after, 0.0)).mean())

    def score(self, ratio: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] + self.scale[1] * stretched(ratio), -30, 30)))


def pair_key(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return before * np.int64(0x5851F42D4C957F2D) ^ after


def stretched(ratio: np.ndarray) -> np.ndarray:
    """Mean ratios on a logarithmic scale: one telling word in 1,000 already counts."""
    return np.sign(ratio) * np.log1p(1000 * np.abs(ratio))


def _telling(sizes: dict[str, int]) -> Column:
    """Whether the documents ``t`` and ``o`` with an expression tell the classes apart.

    Both classes weigh alike in the expected share.  Otherwise a few documents of a rare
    class would seem to tell it from a common one.
    """
    pooled = (F.col("t") / sizes["t"] + F.col("o") / sizes["o"]) / 2
    error = F.sqrt(pooled * (1 - pooled) * (1 / sizes["t"] + 1 / sizes["o"]))
    return F.abs(F.col("t") / sizes["t"] - F.col("o") / sizes["o"]) > LEAST_EVIDENCE * error


def _model(counts: DataFrame, sizes: dict[str, int]) -> ToxicityModel:
    """Estimate both models from the numbers of documents, ``t`` toxic and ``o`` ordinary, with each expression.

    Bigrams are summed by word before any join, so joins see one row a word, however
    many bigrams the telling words take part in.

    The more documents, the smaller a frequent word's part in the different bigrams.  So
    the larger class counts as it would on average if it were drawn as small as the other.
    """
    part = {c: min(sizes.values()) / sizes[c] for c in "to"}
    seen = {c: 1 - F.pow(F.lit(1 - part[c]), F.col(c)) for c in "to"}
    single, bigrams = counts.where(F.col("before") == ANY), counts.where(F.col("before") != ANY)
    told = checkpointed(counts.where(_telling(sizes)))
    told_words, told_pairs = told.where(F.col("before") == ANY), told.where(F.col("before") != ANY)
    kinds = [F.sum(seen[c]).alias(f"{c}_kinds") for c in "to"]
    known = [F.sum(seen[c]).alias(f"{c}_words") for c in "to"]
    whole = bigrams.agg(*kinds).first().asDict() | single.agg(*known).first().asDict()
    needed = F.broadcast(told.select("after").distinct())
    after = checkpointed(bigrams.groupBy("after").agg(*kinds).join(needed, "after", "left_semi"))
    shared = (F.col("t_kinds") + F.col("o_kinds")) / (whole["t_kinds"] + whole["o_kinds"])

    def continuation(c: str) -> Column:
        own = F.col(f"{c}_kinds") - DISCOUNT * F.least(F.col(f"{c}_kinds"), F.lit(1))
        return ((own + DISCOUNT * whole[f"{c}_words"] * shared) / whole[f"{c}_kinds"]).alias(f"{c}_p")

    after = after.select("after", continuation("t"), continuation("o"))
    single = told_words.join(after, "after")

    totals = [F.sum(F.col(c) * part[c]).alias(f"{c}_all") for c in "to"]
    # What discounting takes from a word's bigrams in a class goes to that class's continuations.
    left = [
        F.coalesce(DISCOUNT * F.sum(seen[c]) / F.nullif(F.sum(F.col(c) * part[c]), F.lit(0)), F.lit(1.0)).alias(f"{c}_left")
        for c in "to"
    ]
    before = bigrams.groupBy("before").agg(*totals, *left)
    word_ratios = single.select("after", F.lit(True).alias("telling"))
    pairs = told_pairs.join(before, "before").join(after, "after").join(word_ratios, "after", "left")
    # The continuation counts of a word that tells nothing are the shared ones in both models.
    both = (F.col("t_p") + F.col("o_p")) / 2
    chance = {
        c: F.coalesce((F.col(c) * part[c] - DISCOUNT * seen[c]) / F.nullif(f"{c}_all", F.lit(0)), F.lit(0))
        + F.col(f"{c}_left") * F.when(F.col("telling"), F.col(f"{c}_p")).otherwise(both)
        for c in "to"
    }
    found = single.select("after", F.log(F.col("t_p") / F.col("o_p")).alias("ratio")).toPandas()
    seen = pairs.select("before", "after", F.log(chance["t"] / chance["o"]).alias("ratio")).toPandas()
    return ToxicityModel(
        (found["after"].to_numpy(np.int64), found["ratio"].to_numpy(float)),
        (pair_key(seen["before"].to_numpy(np.int64), seen["after"].to_numpy(np.int64)), seen["ratio"].to_numpy(float)),
    )


def logistic_scale(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Intercept and slope of a logistic curve, by Newton steps with a light penalty."""
    spread = values.std() or 1.0
    x = np.c_[np.ones(len(values)), values / spread]
    fit = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - 0.1 * fit
        fit += np.linalg.solve((x.T * (weights * p * (1 - p) + 1e-9)) @ x + 0.1 * np.eye(2), slope)
    return fit / [1.0, spread]


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from every ``doc_id`` and ``text`` of ``docs`` that ``labels`` marks by ``doc_id``.

    Labels have ``toxic`` 0 or 1; other values are left out, and repeated labels count
    once.  Copies of a text count once in a class: each of them weighs its share.  The
    model holds the expressions that tell the classes apart, and so do the driver and
    each task.  Without documents of both classes every score is the share of toxic ones.
    """
    rows = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("long").alias("toxic")).distinct()
    totals = {int(t): n for t, n in rows.groupBy("toxic").count().collect()}
    sent = F.broadcast if sum(totals.values()) <= MAX_SENT_LABELS else lambda marks: marks
    labelled = docs.select("doc_id", "text").join(sent(rows), "doc_id").withColumn("content", F.xxhash64("text"))
    texts = checkpointed(labelled.groupBy("toxic", "content").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")))
    for_scale = F.pmod(F.xxhash64("first", F.lit(4)), F.lit(SCALE_FOLDS)) == 0
    sizes = {"to"[1 - int(t)]: n for t, n in texts.where(~for_scale).groupBy("toxic").count().collect()}
    weighed = labelled.join(sent(texts.where("copies > 1")), ["toxic", "content"], "left").select(
        "toxic", "text", F.coalesce("first", "doc_id").alias("first"), (1 / F.coalesce("copies", F.lit(1))).alias("weight")
    )
    model, held = ToxicityModel(*[(np.zeros(0, np.int64), np.zeros(0))] * 2), None
    if len(sizes) == 2:
        # Tasks have counted their own expressions, so these are dealt out as they are.
        parts = weighed.where(~for_scale).mapInArrow(_expressions, "expression long, t double, o double").repartition("expression")
        counts = parts.groupBy("expression").agg(*[F.round(F.sum(c)).cast("long").alias(c) for c in "to"])
        before, after = F.shiftrightunsigned("expression", 32), F.col("expression").bitwiseAND(F.lit(0xFFFFFFFF))
        counts = counts.persist()
        try:
            model = _model(counts.select(before.alias("before"), after.alias("after"), "t", "o"), sizes)
        finally:
            counts.unpersist()
        # Ratios are rounded, so that their number does not grow with the documents.
        value = F.round(F.signum("ratio") * F.log1p(1000 * F.abs("ratio")), 3).alias("value")
        ratios = with_ratios(weighed.where(for_scale), model).groupBy("toxic", value)
        held = ratios.agg(F.sum("weight").alias("weight")).orderBy("toxic", "value").toPandas()
    if held is not None and held["toxic"].nunique() == 2:
        model.scale = logistic_scale(*[held[c].to_numpy(float) for c in ("value", "toxic", "weight")])
    else:
        rate = (totals.get(1, 0) + 0.5) / (sum(totals.values()) + 1)
        model.scale = np.array([np.log(rate / (1 - rate)), 1.0 if len(sizes) == 2 else 0.0])
    return model


def with_ratios(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``ratio``, the models' mean log-ratio, and ``score``; ``text`` is dropped."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("text", "ratio", "score")]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ratio = np.array([shared.value.mean_ratio(text.as_py()) for text in batch.column("text")], float)
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ratio), pa.array(shared.value.score(ratio))], [*kept, "ratio", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(kept).schema)
    return docs.select(*kept, "text").mapInArrow(apply, f"{schema}, ratio double, score double")
