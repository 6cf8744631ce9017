"""Exact search for the largest inner products, with norm-bucketed pruning.

Vectors are grouped by length into blocks of bounded size.  A first look at one
block gives each query a score that its k-th best result must reach.  In every
block that score means a least cosine.  If it is above 1, the query skips the
block.  If it is high, only vectors whose value is close enough to the query's in
the query's strongest coordinate are looked at; otherwise those long enough.
What remains is verified by its exact product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.llm.text import checkpointed

SCALE = 256
K = 5
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 512
#: Least cosine from which pruning by a coordinate pays.
COORDINATE_COSINE = 0.8
LENGTH_BASE = 1.1


def _unpacked(block: object, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.array([v["id"] for v in block], np.int64)
    return ids, np.frombuffer(b"".join(v["values"] for v in block), "<f8").reshape(-1, dimensions)


def pruned(query: np.ndarray, vectors: np.ndarray, norms: np.ndarray, floor: float) -> np.ndarray:
    """Positions of the vectors whose product with ``query`` may reach ``floor``.

    ``norms`` holds the vectors' lengths in descending order.
    """
    length = np.sqrt(query @ query)
    if floor <= 0 or length == 0:
        return np.arange(len(vectors))
    needed = floor / length * (1 - 1e-9)
    long_enough = np.searchsorted(-norms, -needed, side="right")
    if not long_enough:
        return np.arange(0)
    cosine = needed / norms[0]
    if cosine < COORDINATE_COSINE:
        return np.arange(long_enough)
    # With at least this cosine, a unit vector's coordinate lies within a range around the query's.
    focus = int(np.abs(query).argmax())
    own = query[focus] / length
    reach = np.sqrt(max(0.0, 1 - cosine**2) * max(0.0, 1 - own**2)) + 1e-9
    values = vectors[:long_enough, focus] / norms[:long_enough]
    low = -1.0 if -own >= cosine else own * cosine - reach
    high = 1.0 if own >= cosine else own * cosine + reach
    return np.flatnonzero((values >= low) & (values <= high))


def block_best(queries: tuple, floors: np.ndarray, vectors: tuple, k: int) -> list[tuple[int, int, int]]:
    """Each query's ``k`` best vectors of a block as (query, vector, score), never itself."""
    query_ids, query_values = queries
    ids, values = vectors
    norms = np.sqrt((values * values).sum(axis=1))
    order = np.lexsort((ids, -norms))
    ids, values, norms = ids[order], values[order], norms[order]
    found = []
    for query_id, query, floor in zip(query_ids.tolist(), query_values, floors, strict=True):
        near = pruned(query, values, norms, floor)
        near = near[ids[near] != query_id]
        if len(near) == 0:
            continue
        scores = (values if len(near) == len(values) else values[near]) @ query
        least = max(floor, np.partition(scores, -k)[-k]) if len(scores) > k else floor
        kept = np.flatnonzero(scores >= least)
        best = kept[np.lexsort((ids[near[kept]], -scores[kept]))][:k]
        found += [(query_id, int(ids[near[i]]), int(scores[i])) for i in best]
    return found


def top_products(vectors: DataFrame, every: int = 50, k: int = K, scale: int = SCALE) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``.  Queries are the rows whose id is
    divisible by ``every``.  Components are scaled and rounded down to integers.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id.  Rows without an id, and vectors that are null, empty or hold a null
    or non-finite component, take no part.  Vectors of different dimensions never
    meet.  Repeated rows count once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.floor(scale * np.array(v.as_py(), np.float64)) for v in batch.column("embedding")]
            packed = [pa.array([r.astype("<f8").tobytes() for r in rows], pa.binary()), pa.array([len(r) for r in rows], pa.int32())]
            norms = pa.array([float(np.sqrt(r @ r)) for r in rows], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), *packed, norms], ["id", "values", "dimensions", "norm"])

    sound = vectors.where("vec_id IS NOT NULL AND size(embedding) > 0").where(finite)
    rows = sound.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(
        scaled, "id long, values binary, dimensions int, norm double"
    )
    rows = checkpointed(rows.dropDuplicates(["id"]).withColumn("length", F.floor(F.log(F.greatest("norm", F.lit(1.0))) / np.log(LENGTH_BASE))))

    def blocked(df: DataFrame, keys: list[str], size: int) -> DataFrame:
        """Blocks of about ``size`` vectors each, numbered within their dimensions."""
        parts = df.groupBy(keys).agg(F.ceil(F.count("*") / size).alias("parts"))
        placed = df.join(parts, keys).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
        return placed.groupBy(*keys, "part").agg(F.collect_list(F.struct("id", "values")).alias("block"), F.max("norm").alias("reach"))

    blocks = checkpointed(blocked(rows, ["dimensions", "length"], BLOCK_VECTORS))
    queries = checkpointed(blocked(rows.where(F.col("id") % every == 0), ["dimensions"], BLOCK_QUERIES).drop("reach").withColumnRenamed("block", "queries"))
    longest = blocks.groupBy("dimensions").agg(F.max_by(F.struct("length", "part"), F.struct("length", F.size("block"))).alias("first"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                query = _unpacked(row["queries"], row["dimensions"])
                known = dict(zip(row["ids"] or [], row["floors"] or [], strict=True))
                floors = np.array([known.get(i, -np.inf) for i in query[0].tolist()])
                found = block_best(query, floors, _unpacked(row["block"], row["dimensions"]), k)
                columns = zip(*found, strict=True) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    output = "query_id long, vec_id long, score long"
    none = F.lit(None)
    first = blocks.join(longest, "dimensions").where("length = first.length AND part = first.part").drop("first", "length", "part", "reach")
    probed = first.join(queries, "dimensions").select(
        "dimensions", "queries", "block", none.cast("array<long>").alias("ids"), none.cast("array<double>").alias("floors")
    )
    seen = probed.mapInArrow(search, output).groupBy("query_id").agg(F.min("score").alias("floor"), F.count("*").alias("n")).where(F.col("n") >= k)
    owners = queries.select("dimensions", "part", F.explode("queries.id").alias("query_id"))
    # A vector must be at least as long as the score to reach divided by the query's length.
    lengths = rows.where(F.col("id") % every == 0).select(F.col("id").alias("query_id"), "norm")
    needed = F.when((F.col("floor") > 0) & (F.col("norm") > 0), F.col("floor") / F.col("norm") * (1 - 1e-9)).otherwise(0.0)
    floors = owners.join(seen, "query_id").join(lengths, "query_id").groupBy("dimensions", "part").agg(
        F.collect_list(F.struct("query_id", F.col("floor").cast("double").alias("floor"))).alias("known"), F.min(needed).alias("needed")
    )
    asked = queries.join(floors, ["dimensions", "part"], "left").withColumn(
        "needed", F.when(F.size("known") == F.size("queries"), F.col("needed")).otherwise(0.0)
    )
    # Each block of vectors meets the stated queries, block by block, unless it is too short for all
    # of them.  The numbers of query blocks are one row for each length of vectors in use.
    last = queries.groupBy("dimensions").agg(F.max("part").alias("last"))
    sent = blocks.drop("length", "part").join(F.broadcast(last), "dimensions").withColumn("part", F.explode(F.expr("sequence(0L, last)")))
    met = sent.join(asked, ["dimensions", "part"]).where("reach >= needed").select(
        "dimensions", "queries", "block", F.col("known.query_id").alias("ids"), F.col("known.floor").alias("floors")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    results = met.repartition(F.xxhash64("block"), F.xxhash64("queries")).mapInArrow(search, output)
    return results.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
