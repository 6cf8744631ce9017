"""Named jobs over a folder of tables: each runs one text operator over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm import (
    bpe,
    hard_negatives,
    line_dedup,
    mixing,
    near_dedup,
    outliers,
    packing,
    quality,
    runs,
    secrets,
    token_spans,
    topk_search,
    toxicity,
)
from marginlens.llm.text import checkpointed, documents, fold
from marginlens.llm.tokens import tokenizer_file

#: Scores from here on count as label 1.
LIKELY = 0.3


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in each document: counts by kind, a digest of the strong spans, and all spans."""
    found = secrets.find_secrets(documents(spark, base_dir))
    strong = [kind for kind, *_ in secrets.STRONG]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(listed(F.filter("found", lambda x: x.kind.isin(strong))).cast("binary"), 256)
    return found.select("doc_id", *map(counted, strong), digest.alias("base_sha256"), listed(F.col("found")).alias("spans"))


def shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without the long lines that five or more documents share, as a digest of its text."""
    kept = line_dedup.drop_shared_lines(documents(spark, base_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of each document; the smallest doc_id of a class is kept."""
    classes = near_dedup.near_duplicate_classes(documents(spark, base_dir))
    return classes.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, and when in training.

    Rows are in the order of their first use; documents that are not used come last.
    """
    planned = mixing.schedule(documents(spark, base_dir))
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda total, use: total + use.words)
    positions = F.transform("uses", lambda use: use.position).alias("positions")
    used = planned.select("doc_id", "size", "source_size", "target", taken.alias("taken"), positions)
    return used.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed token sequences."""
    pieces = packing.token_pieces(documents(spark, base_dir), tokenizer_file("word_bpe_49k.json"))
    stored = checkpointed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packing.assign_sequences(stored).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from three quarters of the labelled ones."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs, labels.where(fold(F.col("doc_id"), 4) != 2))
    return _scored(toxicity.with_ratios(docs, model), fold(F.col("doc_id"), 4) == 2)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of each document, learnt from four fifths of the labelled ones."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    machine = quality.fit_quality(quality_labelled(spark, base_dir, docs))
    return _scored(quality.with_quality(docs, machine), fold(F.col("doc_id"), 5) == 0)


def quality_labelled(spark: SparkSession, base_dir: str, docs: DataFrame) -> DataFrame:
    """Documents with the quality labels that may be learnt from."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "quality")
    return docs.select("doc_id", "text").join(labels.where(fold(F.col("doc_id"), 5) != 0), "doc_id")


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= LIKELY).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def section_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each line of each document, from one encoding of the whole text."""
    return token_spans.section_tokens(documents(spark, base_dir), tokenizer_file("byte_bpe_50k.tiktoken"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return topk_search.top_products(spark.read.parquet(f"{base_dir}/embeddings.parquet"))


def text_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text counts of each document and whether it fits its language and source."""
    return outliers.outlying_texts(documents(spark, base_dir)).drop("distance")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """How often each text repeats a phrase back to back: all runs as a digest, and the strongest one.

    The strongest run has the most periods; of equal ones, the first counts.
    """
    found = runs.with_runs(docs.select("doc_id", "text"))
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    strongest = F.aggregate(
        "runs",
        none,
        lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", strongest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        _sha256(F.array_join(lines, "")).alias("runs_sha256"),
        _sha256(F.col("collapsed")).alias("collapsed_sha256"),
    )


def encoded_and_decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of each document's byte-pair ids, and a digest of the text decoded from them."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    encoded = bpe.with_ids(documents(spark, base_dir).select("doc_id", "text"), definition)
    return bpe.with_text(encoded, definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join("ids", ",")).alias("ids_sha256"),
        _sha256(F.col("text")).alias("decoded_sha256"),
    )


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """For every hundredth vector and its five nearest of the same label, the ten hardest negatives."""
    return hard_negatives.mine(vectors)
