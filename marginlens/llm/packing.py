"""Pack documents into token sequences by cutting-stock column generation.

Full sequences are cut from long documents first; what is left of each document
is a piece to pack.  The histogram of piece lengths has a bounded number of
classes, whatever the number of documents.  A linear program over patterns, the
ways to fill a sequence, is solved on it.  Knapsack dynamic programming finds
the next pattern worth adding at the current prices.  Rounded pattern counts
become ranges of ranks, which pieces look up by their own rank within a class.

Documents that come with a training position are packed in windows of it, each
with a program of its own, so that sequences hold pieces of about the same time
and their numbers follow the training order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marginlens.llm.running import with_total_before
from marginlens.llm.text import checkpointed
from marginlens.llm.tokens import word_encoder

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Classes of piece lengths, each a multiple of the same unit.
CLASSES = 128
#: The program ends when it is proven this close to the least number of sequences.
GAP = 0.005
#: Pieces that one window of the training order holds, on average.
WINDOW_PIECES = 4_000
#: Text that a task encodes at once; words that come back in it are looked up once.
TEXT_BYTES = 4 << 20


def parts_of_size(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the bytes of a text column pass multiples of ``size``."""
    before = np.cumsum([0, *pc.binary_length(batch.column(column)).fill_null(0).to_pylist()])[:-1]
    cuts = np.flatnonzero(np.diff(before // size, prepend=-1, append=-1))
    for low, high in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(low, high - low)


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, position: str | None = None
) -> DataFrame:
    """Encode whole documents and cut them into pieces of at most ``capacity`` ids.

    ``tokenizer`` is the path of a tokenizers file whose tokens never span white
    space.  Each document ends with ``end_id``.  Returns a row per piece:
    ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, little-endian
    unsigned 32-bit integers.  A null or empty text is the end id alone.  If
    ``position`` names a column, each piece also has its document's ``position``.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        for batch in batches:
            for part in parts_of_size(batch, "text", TEXT_BYTES):
                rows: list[tuple] = []
                found = encoder.encode_texts(part.column("text"))
                for doc_id, ids, place in zip(part.column("doc_id").to_pylist(), found, part.column("position").to_pylist(), strict=True):
                    ids += end
                    total = len(ids) // 4
                    rows += [
                        (doc_id, at, min(capacity, total - at), total, ids[4 * at : 4 * (at + capacity)], place)
                        for at in range(0, total, capacity)
                    ]
                types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.float64()]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids", "position"])

    place = (F.col(position) if position else F.lit(None)).cast("double").alias("position")
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", place).mapInArrow(
        encode, "doc_id long, start long, length long, doc_tokens long, ids binary, position double"
    )
    return pieces if position else pieces.drop("position")


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The multiset of sizes within ``capacity`` that is worth most at ``prices``."""
    worth = np.zeros(capacity + 1)
    chosen = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        worth[room] = worth[room - 1]
        if fits:
            values = worth[room - sizes[:fits]] + prices[:fits]
            top = int(values.argmax())
            if values[top] > worth[room]:
                worth[room], chosen[room] = values[top], top
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            pattern[chosen[room]] += 1
            room -= sizes[chosen[room]]
    return pattern


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, to cover ``demand`` with few sequences."""
    count = len(sizes)
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    # A trace of extra demand, different for each size, keeps the simplex steps from going in circles.
    amounts = inverse @ (demand + demand.sum() * 1e-7 * (1 + np.arange(count) * 0.618034 % 1))
    while True:
        prices = np.maximum(inverse.sum(axis=0), 0)
        entering = best_pattern(sizes, prices, capacity)
        if prices @ entering <= 1 + GAP:
            break
        change = inverse @ entering
        ratios = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratios.argmin())
        patterns[:, leaving] = entering
        pivot = inverse[leaving] / change[leaving]
        amounts = np.maximum(amounts - change * ratios[leaving], 0)
        amounts[leaving] = ratios[leaving]
        inverse -= np.outer(change, pivot)
        inverse[leaving] = pivot
    plan = [(patterns[:, i].astype(int), int(amounts[i] + 1e-6)) for i in range(count)]
    left = demand - sum((pattern * times for pattern, times in plan), np.zeros(count, int))
    # Rounding leaves less than one use of each pattern: fill up with the largest pieces that fit.
    while (left > 0).any():
        pattern, room = np.zeros(count, int), capacity
        for i in range(count - 1, -1, -1):
            pattern[i] = max(0, min(left[i], room // sizes[i]))
            room -= pattern[i] * sizes[i]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, times))
        left = left - pattern * times
    return [(pattern, times) for pattern, times in plan if times]


def assign_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece a ``sequence_id`` and a gapless ``offset`` in that sequence.

    Reads ``doc_id``, ``start`` and ``length`` (1 to ``capacity``); other columns
    are kept.  ``pieces`` is read several times and should be a stored table or a
    checkpoint.  An empty table gives no rows.
    """
    unit = -(-capacity // CLASSES)
    full_class = -(-capacity // unit)
    whole = F.col("length") == capacity
    # Class k holds the pieces that need k units; full sequences have the last class to themselves.
    classed = pieces.withColumn("__class", F.when(whole, full_class).otherwise(F.ceil(F.col("length") / unit)).cast("int"))
    # One row per class reaches the driver: their number is fixed by the capacity.
    histogram = dict(classed.groupBy("__class").count().collect())
    used = sorted(histogram)
    ranges: dict[int, list[tuple[int, int, int]]] = {i: [] for i in used}
    filled = dict.fromkeys(used, 0)
    sequences = 0
    partial = [i for i in used if i != full_class]
    if partial:
        demand = np.array([histogram[i] for i in partial])
        for pattern, times in cutting_patterns(np.array(partial), demand, capacity // unit):
            for i, each in zip(partial, pattern.tolist(), strict=True):
                if each:
                    ranges[i].append((filled[i], each, sequences))
                    filled[i] += each * times
            sequences += times
    if full_class in ranges:
        ranges[full_class].append((0, 1, sequences))
    schema = "__class int, __ranges array<struct<first:long,each:long,sequence:long>>"
    table = pieces.sparkSession.createDataFrame([(i, ranges[i]) for i in used], schema)

    ranked = with_total_before(classed.withColumn("__one", F.lit(1)), "__class", ["doc_id", "start", "length"], "__one", "__rank")
    mine = F.element_at(F.filter("__ranges", lambda x: x.first <= F.col("__rank")), -1)
    placed = (
        ranked.join(F.broadcast(table), "__class")
        .withColumn("__mine", mine)
        .withColumn("sequence_id", F.expr("__mine.sequence + (__rank - __mine.first) div __mine.each"))
    )
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).select(
        *pieces.columns, "sequence_id", "offset"
    )


def place_in_order(lengths: np.ndarray, positions: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each piece, for pieces sorted by training position.

    Pieces of a length class fill its places in the order of training, and the
    uses of each pattern are spread evenly over it.  Sequences are numbered from 0
    by the mean position of their pieces.
    """
    unit = -(-capacity // CLASSES)
    whole = lengths == capacity
    classes = np.where(whole, 0, -(-lengths // unit))
    sequence = np.zeros(len(lengths), np.int64)
    sizes, demand = np.unique(classes[~whole], return_counts=True)
    count = 0
    if len(sizes):
        plan = cutting_patterns(sizes, demand, capacity // unit)
        when = np.concatenate([(np.arange(times) + 0.5) / times for _, times in plan])
        used = np.repeat(np.arange(len(plan)), [times for _, times in plan])[np.argsort(when, kind="stable")]
        count = len(used)
        for i, size in enumerate(sizes):
            each = np.array([pattern[i] for pattern, _ in plan])[used]
            members = np.flatnonzero(classes == size)
            sequence[members] = np.repeat(np.arange(count), each)[: len(members)]
    sequence[whole] = count + np.arange(whole.sum())
    _, sequence, members = np.unique(sequence, return_inverse=True, return_counts=True)
    number = np.empty(len(members), np.int64)
    number[np.argsort(np.bincount(sequence, positions) / members, kind="stable")] = np.arange(len(members))
    sequence = number[sequence]
    by_sequence = np.argsort(sequence, kind="stable")
    ends = np.cumsum(lengths[by_sequence])
    first = np.searchsorted(sequence[by_sequence], sequence[by_sequence])
    offset = np.empty(len(lengths), np.int64)
    offset[by_sequence] = ends - lengths[by_sequence] - (ends - lengths[by_sequence])[first]
    return sequence, offset


def assign_in_order(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Like ``assign_sequences``, with sequences numbered in training order.

    Also reads ``position``, from 0 to 1 and spread about evenly.  Training is cut
    into windows of about ``WINDOW_PIECES`` pieces.  A sequence holds pieces of one
    window, in training order, and its number is higher than those of all earlier
    windows.
    """
    windows = -(-pieces.count() // WINDOW_PIECES)
    window = F.least(F.floor(F.col("position") * windows), F.lit(windows - 1)).cast("long")

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in ("position", "doc_id", "start")])
        lengths, positions = (table.column(name).to_numpy() for name in ("length", "position"))
        sequence, offset = place_in_order(lengths, positions, capacity)
        return table.append_column("__sequence", pa.array(sequence)).append_column("offset", pa.array(offset))

    columns = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    placed = checkpointed(
        pieces.withColumn("__window", window)
        .groupBy("__window")
        .applyInArrow(place, f"{columns}, __window long, __sequence long, offset long")
    )
    # One row per window: far fewer than pieces.
    sizes = placed.groupBy("__window").agg((F.max("__sequence") + 1).alias("__size"))
    earlier = Window.orderBy("__window").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("__window", F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__before"))
    return placed.join(before, "__window").select(
        *pieces.columns, (F.col("__before") + F.col("__sequence")).alias("sequence_id"), "offset"
    )


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, position: str | None = None) -> DataFrame:
    """Encode, cut and place whole documents: a row per piece with its ``ids`` and place.

    See ``token_pieces`` and ``assign_sequences``.  If ``position`` names a column
    with each document's training position, from 0 to 1, the sequences follow it as
    in ``assign_in_order``, and pieces have it as ``position``.  Places depend on
    lengths and positions alone, so the ids are made a second time and shuffled
    once, rather than stored and moved through every step.
    """
    keys = ["__doc", "start", "__content"]
    pieces = token_pieces(docs, tokenizer, capacity, position=position).withColumns(
        {"__doc": F.coalesce("doc_id", F.lit(-1)), "__content": F.xxhash64("doc_id", "length", "ids")}
    )
    assign = assign_in_order if position else assign_sequences
    placed = assign(checkpointed(pieces.drop("ids")), capacity)
    # Pieces that agree in these keys are copies, as where a document is used twice.
    ids = pieces.groupBy(keys).agg(F.first("ids").alias("ids"))
    order = ["position"] if position else []
    return placed.join(ids, keys).select("doc_id", "start", "length", "doc_tokens", "ids", *order, "sequence_id", "offset")
