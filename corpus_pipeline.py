"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns what it keeps.  ``run``
stores the result of each stage as Parquet in the session's shared folder and
hands the stored table to the next one, so a lost executor repeats only tasks of
the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm import jobs, line_dedup, mixing, near_dedup, packing, quality
from marginlens.llm.text import documents
from marginlens.llm.tokens import tokenizer_file
from marginlens.session import work_folder

#: The column that carries the training order from mixing to packing.
POSITION = "training_position"


def _like(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` (if any) counted anew for changed texts."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    machine = quality.fit_quality(jobs.quality_labelled(spark, base_dir, docs))
    scored = quality.with_quality(docs, machine, "__score")
    return scored.where(F.col("__score") >= jobs.LIKELY).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove the long lines that many documents share."""
    return _like(line_dedup.drop_shared_lines(docs), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    surplus = near_dedup.near_duplicate_classes(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat and cut documents so that each source reaches its share, each use with its training position."""
    return _like(mixing.mix(docs, POSITION), docs.withColumn(POSITION, F.lit(0.0)))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every piece, with its place in packed sequences that follow the training order."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), position=POSITION)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``."""
    folder = work_folder(spark, "corpus-pipeline")
    docs = documents(spark, base_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
