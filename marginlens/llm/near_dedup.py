"""Near-duplicate documents by an inverted join over MinHash coordinates.

Documents with equal shingle sets are joined first and go on as one.  Each
distinct set has a signature of 64 MinHash values, posted under (coordinate,
value).  Two sets with a Jaccard similarity of 0.75 agree in 48 coordinates on
average and, but for 5 in a million pairs right at that border, in at least 32.

* Prefix: two signatures with 32 matches share one of the 33 rarest values of
  each.  Values that only one set has match nothing, so most sets leave here.
* Skip: short posting lists give pairs, whose matches are counted over the whole
  signatures.  A long list is not paired; its members form one candidate group.

The groups of candidates are then compared on their full shingle sets, in
blocks of bounded size, and only a forest of the true links is returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.components import connected_components
from marginlens.llm.text import checkpointed, words

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
COORDINATES = 64
MATCHES = 32
#: Posting lists up to this length give pairs; longer ones form one group.
SHORT_LIST = 32
#: Shingles in a block of documents that are compared in one task, and the least a document counts.
BLOCK_SHINGLES = 300_000
LEAST_SHINGLES = 300
#: Columns of the membership matrix, and rows of the comparison, held at once.
MATRIX_COLUMNS = 2048
MATRIX_ROWS = 256

_random = np.random.default_rng(5)
_FLIPS = _random.integers(0, 2**64, (COORDINATES, 1), dtype=np.uint64)
_FACTORS = _random.integers(0, 2**64, (COORDINATES, 1), dtype=np.uint64) | np.uint64(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct 5-word shingles.

    A text with fewer words has one shingle, its whole sequence of words; a null
    text or one without words has none.
    """
    tokens = words(text)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    size = min(SHINGLE_WORDS, len(hashes))
    if not size:
        return hashes
    count = len(hashes) - size + 1
    shingles = np.full(count, size, np.uint64)
    for i in range(size):
        shingles = _mixed(shingles) + hashes[i : i + count]
    return np.unique(_mixed(shingles))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash values of a non-empty shingle set, one for each coordinate.

    They have 64 bits, so that long texts, whose values are small, do not agree by chance.
    """
    least = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 1024):
        np.minimum(least, ((shingles[start : start + 1024] ^ _FLIPS) * _FACTORS).min(axis=1), out=least)
    return least.view(np.int64)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, signatures = [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            signatures.append(signature(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "signature"],
        )


def _candidates(sets: DataFrame) -> DataFrame:
    """Edges between distinct sets that connect all pairs with enough matches."""
    postings = sets.select("member", F.posexplode("signature").alias("at", "value")).select(
        "member", F.xxhash64("at", "value").alias("posting")
    )
    frequent = postings.groupBy("posting").agg(F.count("*").alias("n")).where("n > 1")
    rarest_first = F.array_sort(F.collect_list(F.struct("n", "posting")))
    shared = postings.join(frequent, "posting").groupBy("member").agg(rarest_first.alias("shared"))
    # Values that no other set has come first in the prefix, so only the rest of it is left for shared ones.
    left = F.size("shared") - (MATCHES - 1)
    profiles = checkpointed(shared.where(left > 0))
    posted = profiles.select("member", F.explode(F.slice("shared", 1, left)).alias("at")).select("member", "at.posting", "at.n")

    short = posted.where(F.col("n") <= SHORT_LIST)
    pairs = (
        short.select("posting", F.col("member").alias("a"))
        .join(short.select("posting", F.col("member").alias("b")), "posting")
        .where("a < b")
        .select("a", "b")
        .distinct()
    )
    values = profiles.select("member", F.col("shared.posting").alias("values"))
    counted = (
        pairs.join(values.select(F.col("member").alias("a"), F.col("values").alias("values_a")), "a")
        .join(values.select(F.col("member").alias("b"), F.col("values").alias("values_b")), "b")
        .where(F.size(F.array_intersect("values_a", "values_b")) >= MATCHES)
        .select("a", "b")
    )
    long = posted.where(F.col("n") > SHORT_LIST)
    first = long.groupBy("posting").agg(F.min("member").alias("b"))
    stars = long.join(first, "posting").select(F.col("member").alias("a"), "b")
    return counted.union(stars)


def linked_forest(sets: list[np.ndarray]) -> np.ndarray:
    """For each shingle set, the first one of its component under true links."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    values, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    numbers = np.cumsum(counts > 1) - 1
    inside = counts[columns] > 1
    owners, columns = owners[inside], numbers[columns[inside]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, MATRIX_COLUMNS):
        low, high = np.searchsorted(columns, [start, start + MATRIX_COLUMNS])
        held = np.zeros((len(sets), min(MATRIX_COLUMNS, int(columns[high - 1]) - start + 1)), np.float32)
        held[owners[low:high], columns[low:high] - start] = 1
        common += held @ held.T
    linked = np.empty(common.shape, bool)
    for low in range(0, len(sets), MATRIX_ROWS):
        both = common[low : low + MATRIX_ROWS].astype(np.int64)
        linked[low : low + MATRIX_ROWS] = 100 * both >= SIMILARITY_PERCENT * (sizes[low : low + MATRIX_ROWS, None] + sizes - both)
    labels = np.full(len(sets), -1)
    for i in range(len(sets)):
        if labels[i] < 0:
            reached = np.zeros(len(sets), bool)
            edge = np.zeros(len(sets), bool)
            edge[i] = True
            while edge.any():
                reached |= edge
                edge = linked[edge].any(axis=0) & ~reached
            labels[reached] = i
    return labels


def _verified(group: pa.Table) -> pa.Table:
    members = group.column("member").to_numpy()
    order = np.argsort(members)
    texts = group.column("text")
    labels = linked_forest([shingle_set(texts[int(i)].as_py()) for i in order])
    members = members[order]
    moved = labels != np.arange(len(labels))
    return pa.table({"a": members[moved], "b": members[labels[moved]]})


def _links(docs: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """A forest of the true links inside each group of candidates."""
    sized = groups.join(sets.select(F.col("member").alias("node"), "n_shingles"), "node")
    blocks = sized.groupBy("root").agg(
        F.ceil(F.sum(F.greatest("n_shingles", F.lit(LEAST_SHINGLES))) / BLOCK_SHINGLES).alias("blocks")
    )
    placed = (
        groups.join(blocks, "root")
        .withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
        .select("root", "own", "blocks", F.col("node").alias("doc_id"))
    )
    # Every two blocks of a group meet in one task.
    return (
        docs.join(placed, "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), F.col("doc_id").alias("member"), "text")
        .groupBy("root", "i", "j")
        .applyInArrow(_verified, "a long, b long")
    )


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Group documents that are linked by a shingle similarity of 0.75 or more.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns, for each
    input row, ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    doc_id reachable over links.  A document without words has 0 shingles and is
    its own component.  Rows that repeat a doc_id with the same text get equal
    results; rows with a null id take no part and come back with a null component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = checkpointed(
        docs.mapInArrow(_fingerprints, "doc_id long, n_shingles long, set_key binary, signature array<long>")
    )
    sets = checkpointed(
        prints.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("member"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    )
    groups = connected_components(_candidates(sets))
    links = connected_components(_links(docs, sets, groups))
    classes = sets.join(links.withColumnRenamed("node", "member"), "member", "left").select(
        "set_key", F.coalesce("root", "member").alias("component_id")
    )
    return prints.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
