"""Hard negatives: vectors of another label that score high, but well below a positive.

For an anchor and a positive, a negative's score lies in a window below that of the
positive.  Each vector gets one more coordinate that makes all of them equally long.
Then a score says how far a vector is from the anchor, and the window is an annulus
around the anchor.

The vectors are indexed in a multiway tree.  A node has split points and sends each
vector to the nearest one.  For each split point it keeps the range of distances to
the vectors below every sibling.  By the triangle inequality, such a range says how
near and how far a sibling's vectors can be from the anchor; a sibling whose vectors
all miss the annulus is left out.  In the leaves that remain, all scores are exact.

Split points come from a bounded sample.  The ranges cover every vector, so results
do not depend on the sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.llm.text import checkpointed

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative scores between these hundredths of its positive's score.
LOWEST, HIGHEST = 30, 90
#: Vectors that the split points are chosen from, and how many of them a leaf has at most.
SAMPLE = 4096
SAMPLE_LEAF = 64
SPLIT_POINTS = 8
#: Vectors of a leaf, and anchors, that one comparison takes.
BLOCK_VECTORS = 8192
BLOCK_ANCHORS = 512
WIDEST = (1 << 62) - 1

WINDOWS = "array<struct<positive: long, low: long, high: long>>"


class SplitTree:
    """Split points by node, and the distances from them to the vectors below each sibling."""

    def __init__(self, sample: np.ndarray, radius: float, leaf: int) -> None:
        self.radius = radius
        self.points: list[np.ndarray] = []
        self.below: list[list[int]] = []  # a node's number, or -1 less the leaf's
        self.leaves = 0
        self.root = self._grow(self.lifted(sample), leaf)
        shape = (len(self.points), SPLIT_POINTS, SPLIT_POINTS)
        self.nearest, self.farthest = np.full(shape, np.inf), np.full(shape, -np.inf)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors with a last coordinate that makes their length the radius."""
        rest = np.maximum(self.radius**2 - (vectors * vectors).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def _distances(self, node: int, vectors: np.ndarray) -> np.ndarray:
        squares = (vectors * vectors).sum(axis=1)[:, None] + self.radius**2 - 2 * vectors @ self.points[node].T
        return np.sqrt(np.maximum(squares, 0))

    def _grow(self, sample: np.ndarray, leaf: int) -> int:
        chosen = [0] if len(sample) > leaf else []
        away = np.full(len(sample), np.inf)
        while chosen:
            away = np.minimum(away, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
            if len(chosen) == SPLIT_POINTS or not away.any():
                break
            chosen.append(int(away.argmax()))
        if len(chosen) < 2:
            self.leaves += 1
            return -self.leaves
        node = len(self.points)
        self.points.append(sample[chosen])
        self.below.append([])
        side = self._distances(node, sample).argmin(axis=1)
        self.below[node] = [self._grow(sample[side == k], leaf) for k in range(len(chosen))]
        return node

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector; the ranges of distances grow to hold them."""
        leaves = np.empty(len(vectors), np.int64)
        lifted = self.lifted(vectors)
        open_ = [(self.root, np.arange(len(vectors)))]
        while open_:
            node, rows = open_.pop()
            if node < 0 or not len(rows):
                leaves[rows] = -1 - node
                continue
            away = self._distances(node, lifted[rows])
            side = away.argmin(axis=1)
            for k, below in enumerate(self.below[node]):
                own = away[side == k]
                if len(own):
                    points = slice(own.shape[1])
                    self.nearest[node, points, k] = np.minimum(self.nearest[node, points, k], own.min(axis=0))
                    self.farthest[node, points, k] = np.maximum(self.farthest[node, points, k], own.max(axis=0))
                    open_.append((below, rows[side == k]))
        return leaves

    def reached(self, anchor: np.ndarray, low: float, high: float) -> list[int]:
        """The leaves that may hold vectors whose product with ``anchor`` lies from ``low`` to ``high``."""
        square = self.radius**2 + anchor @ anchor
        slack = 1e-6 * (self.radius + 1)
        inner, outer = (np.sqrt(max(0.0, square - 2 * product)) for product in (high, low))
        found, open_ = [], [self.root]
        flat = np.append(anchor, 0.0)[None, :]
        while open_:
            node = open_.pop()
            if node < 0:
                found.append(-1 - node)
                continue
            points = len(self.points[node])
            away = self._distances(node, flat)[0][:, None]
            nearest, farthest = self.nearest[node, :points, :points], self.farthest[node, :points, :points]
            least = np.maximum(nearest - away, away - farthest).max(axis=0)
            most = (away + farthest).min(axis=0)
            open_ += [self.below[node][k] for k in np.flatnonzero((least <= outer + slack) & (most >= inner - slack))]
        return found


def _matrix(values: list[bytes]) -> np.ndarray:
    """Packed vectors as rows; shorter ones are followed by zeros."""
    rows = [np.frombuffer(v, "<f8") for v in values]
    matrix = np.zeros((len(rows), max(map(len, rows), default=0)))
    for row, vector in zip(matrix, rows, strict=True):
        row[: len(vector)] = vector
    return matrix


def _fitted(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, dimensions - matrix.shape[1])))


def _packed(vectors: DataFrame, scale: int) -> DataFrame:
    """Sound, labelled vectors in whole numbers, with their squared length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.floor(scale * np.array(v.as_py(), np.float64)) for v in batch.column("embedding")]
            values = pa.array([r.astype("<f8").tobytes() for r in rows], pa.binary())
            squares = pa.array([float(r @ r) for r in rows], pa.float64())
            sizes = pa.array([len(r) for r in rows], pa.int32())
            columns = [batch.column("vec_id"), batch.column("label"), values, squares, sizes]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "values", "square", "size"])

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0").where(finite)
    rows = sound.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding")
    schema = "id long, label string, values binary, square double, size int"
    return rows.mapInArrow(pack, schema).dropDuplicates(["id"])


def smallest_hashes(rows: DataFrame, count: int, n: int) -> DataFrame:
    """The ``n`` of ``count`` rows whose ids have the smallest hashes.

    Each partition sends its own first rows to the driver.  Only hashes in a range that
    holds about ``2 * n`` rows come into question, so these are few however many
    partitions there are.
    """
    draw = F.xxhash64("id")
    if count > 4 * n:
        rows = rows.where(draw < -(1 << 63) + (1 << 64) * 2 * n // count)
    return rows.orderBy(draw, "id").limit(n)


class VectorIndex:
    """Labelled vectors in the leaves of a split tree, searched by windows of scores."""

    def __init__(self, vectors: DataFrame, scale: int) -> None:
        rows = checkpointed(_packed(vectors, scale))
        about = rows.agg(F.max("square").alias("square"), F.max("size").alias("size"), F.count("*").alias("rows")).first()
        self.dimensions = dimensions = about["size"] or 0
        sample = smallest_hashes(rows, about["rows"], SAMPLE).select("values").collect()
        matrix = _fitted(_matrix([bytes(r["values"]) for r in sample]), dimensions)
        self.tree = tree = SplitTree(matrix, float(np.sqrt(about["square"] or 0)), SAMPLE_LEAF)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = tree.place(_fitted(_matrix(batch.column("values").to_pylist()), dimensions))
                columns = [*(batch.column(c) for c in ("id", "label", "values")), pa.array(leaves)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "label", "values", "leaf"])

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tree.place(_fitted(_matrix(batch.column("values").to_pylist()), dimensions))
            at = np.nonzero(tree.nearest < np.inf)
            columns = [*map(pa.array, at), pa.array(tree.nearest[at]), pa.array(tree.farthest[at])]
            yield pa.RecordBatch.from_arrays(columns, ["node", "point", "side", "nearest", "farthest"])

        self.rows = checkpointed(rows.mapInArrow(place, "id long, label string, values binary, leaf long"))
        # One row for each pair of split points of a node, however many vectors there are.
        ranges = rows.mapInArrow(measure, "node long, point long, side long, nearest double, farthest double")
        ranges = ranges.groupBy("node", "point", "side").agg(F.min("nearest").alias("nearest"), F.max("farthest").alias("farthest"))
        for r in ranges.collect():
            tree.nearest[r["node"], r["point"], r["side"]] = r["nearest"]
            tree.farthest[r["node"], r["point"], r["side"]] = r["farthest"]
        sizes = self.rows.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("parts")).collect()
        self.parts = {r["leaf"]: r["parts"] for r in sizes}
        parts = self.rows.sparkSession.createDataFrame(list(self.parts.items()), "leaf long, parts long")
        placed = self.rows.join(F.broadcast(parts), "leaf").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
        members = F.collect_list(F.struct("id", "label", "values")).alias("block")
        self.blocks = checkpointed(placed.groupBy("leaf", "part").agg(members))

    def search(self, anchors: DataFrame, chunks: int, same_label: bool, k: int, own_leaf: bool = False) -> DataFrame:
        """The ``k`` best vectors in each window of each anchor, at least, as anchor, positive, id and score.

        ``anchors`` has id, label, values, leaf and windows.  Every block that may hold
        results gives its own best; the caller ranks them.
        """
        tree, parts, dimensions = self.tree, self.parts, self.dimensions

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, leaves, numbers = [], [], []
                for i, row in enumerate(batch.select(["values", "leaf", "windows"]).to_pylist()):
                    if own_leaf:
                        reached = [row["leaf"]]
                    else:
                        anchor = _fitted(_matrix([row["values"]]), dimensions)[0]
                        low, high = (pick(w[end] for w in row["windows"]) for pick, end in ((min, "low"), (max, "high")))
                        reached = tree.reached(anchor, low, high)
                    for leaf in reached:
                        count = parts.get(leaf, 0)
                        rows += [i] * count
                        leaves += [leaf] * count
                        numbers += range(count)
                taken = pa.RecordBatch.from_arrays([pa.array(leaves, pa.int64()), pa.array(numbers, pa.int64())], ["leaf", "part"])
                asked = batch.select(["id", "label", "values", "windows"]).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([*taken.columns, *asked.columns], [*taken.schema.names, *asked.schema.names])

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                    found = _best(row["block"], row["anchors"], same_label, k)
                    columns = zip(*found, strict=True) if found else ([], [], [], [])
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "positive", "id", "score"])

        # An anchor is sent to many blocks, so few anchors already make much work.
        asked = anchors.repartition(chunks, "id").mapInArrow(route, f"leaf long, part long, id long, label string, values binary, windows {WINDOWS}")
        chunk = F.pmod(F.xxhash64("id"), F.lit(chunks)).alias("chunk")
        grouped = asked.groupBy("leaf", "part", chunk).agg(F.collect_list(F.struct("id", "label", "values", "windows")).alias("anchors"))
        # Both sides hold vectors in arrays, whose size Spark underrates: neither may be sent whole through the driver.
        met = self.blocks.join(grouped.hint("merge"), ["leaf", "part"]).select("block", "anchors")
        return met.mapInArrow(compare, "anchor long, positive long, id long, score long")


def _best(block: list[dict], anchors: list[dict], same_label: bool, k: int) -> list[tuple[int, int, int, int]]:
    """The ``k`` best of a block in each window of each anchor; ties go to the smaller id."""
    ids = np.array([v["id"] for v in block], np.int64)
    order = np.argsort(ids)
    ids, labels = ids[order], np.array([v["label"] for v in block])[order]
    values, asked = _matrix([v["values"] for v in block])[order], _matrix([a["values"] for a in anchors])
    shared = min(values.shape[1], asked.shape[1])
    found = []
    for anchor, scores in zip(anchors, asked[:, :shared] @ values[:, :shared].T, strict=True):
        allowed = np.flatnonzero(((labels == anchor["label"]) == same_label) & (ids != anchor["id"]))
        allowed = allowed[np.argsort(-scores[allowed], kind="stable")]
        falling = -scores[allowed]
        for window in anchor["windows"]:
            begin = np.searchsorted(falling, -window["high"], side="left")
            end = np.searchsorted(falling, -window["low"], side="right")
            best = allowed[begin : min(end, begin + k)]
            found += [(anchor["id"], window["positive"], int(ids[i]), int(scores[i])) for i in best]
    return found


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _window(positive: Column | int, low: Column | int, high: Column | int) -> Column:
    named = [(F.lit(c) if isinstance(c, int) else c).cast("long").alias(n) for c, n in ((positive, "positive"), (low, "low"), (high, "high"))]
    return F.struct(*named)


def mine(vectors: DataFrame, every: int = 100, positives: int = POSITIVES, negatives: int = NEGATIVES, scale: int = SCALE) -> DataFrame:
    """The hardest negatives for every anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  Components are scaled and
    rounded down to whole numbers; scores are inner products.  Anchors are the rows
    whose id is divisible by ``every``.  An anchor's positives are its ``positives``
    best other rows of the same label.  For each, the ``negatives`` best rows of other
    labels are returned whose score lies between 30 and 90 hundredths of the positive's.
    Ties go to the smaller id.

    Rows without an id or label, and vectors that are null, empty or hold a null or
    non-finite component, take no part.  A shorter vector counts as if followed by
    zeros.  Of rows that repeat an id, one counts.
    """
    index = VectorIndex(vectors, scale)
    anchors = index.rows.where(F.col("id") % every == 0)
    chunks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    # An anchor's best in its own leaf say which scores the best of all must reach.
    anywhere = anchors.withColumn("windows", F.array(_window(0, -WIDEST, WIDEST)))
    near = _ranked(index.search(anywhere, chunks, True, positives, own_leaf=True), positives)
    least = near.groupBy("anchor").agg(F.when(F.count("*") == positives, F.min("score")).alias("least"))
    known = anchors.join(least, F.col("id") == F.col("anchor"), "left").drop("anchor")
    bounded = known.withColumn("windows", F.array(_window(0, F.coalesce("least", F.lit(-WIDEST)), WIDEST))).drop("least")
    best = checkpointed(_ranked(index.search(bounded, chunks, True, positives), positives))
    # Whole numbers from low to high, rounded inwards.
    low, high = F.expr(f"-((-{LOWEST} * score - pmod(-{LOWEST} * score, 100)) div 100)"), F.expr(f"({HIGHEST} * score - pmod({HIGHEST} * score, 100)) div 100")
    windows = best.where("score >= 0").groupBy("anchor").agg(F.collect_list(_window(F.col("id"), low, high)).alias("windows"))
    asked = anchors.join(windows, F.col("id") == F.col("anchor")).drop("anchor")
    found = _ranked(index.search(asked, chunks, False, negatives), negatives).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
    scores = best.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", "negative_id", "positive_score", "negative_score"
    )
