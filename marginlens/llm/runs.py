"""Periodic runs of words: phrases that a text repeats back to back.

A run is a stretch of words that repeats with a period and that no neighbouring
word extends.  Shifted by its period, a run matches itself, so it is a maximal
pair: two places whose words agree for some length, but differ in the word before
and in the word after.  The pairs come from the text's LCP-interval tree, built
bottom up.  An interval stands for a phrase; it lists the places of the phrase in
text order, with the class of the words to their left.  Where intervals join, the
phrase of the joint one goes on with different words.  There, neighbours from two
of them are a run if their left words differ and they are close enough together.

Only neighbours count: if the phrase also began between two places, it would have
a shorter period, and the run would belong to a longer phrase.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: A run has at least this many words and periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Short texts are sorted together, up to about this many words; a longer text is sorted alone.
WORDS_TOGETHER = 300_000
#: Words that are compared one by one before the comparison goes on in slices.
FEW = 16
#: The class of an interval whose places follow different words.
MIXED = None

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def sorted_suffixes(words: np.ndarray) -> np.ndarray:
    """Positions in ``words``, in the order of the sequences that begin there.

    Sequences are compared by their first 1, 2, 4, ... words; only those that still
    tie are looked at again.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    rank = np.zeros(n + 1, np.int64)  # the end ranks lowest
    slots, suffixes, keys, width = np.arange(n), order, words[order], 1
    while True:
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(first, len(keys)))
        rank[suffixes] = np.repeat(slots[first], sizes) + 1
        tied = np.repeat(sizes > 1, sizes)
        if not tied.any():
            return order
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + width, n)]
        again = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[again], keys[again]
        order[slots] = suffixes
        width *= 2


def _common_length(words: np.ndarray, a: int, b: int, known: int) -> int:
    """How many words the sequences from ``a`` and ``b`` share at their start: ``known`` or more."""
    size = FEW
    while max(a, b) + known < len(words):
        one, other = words[a + known :][:size], words[b + known :][:size]
        shorter = min(len(one), len(other))
        differ = one[:shorter] != other[:shorter]
        if differ.any():
            return known + int(differ.argmax())
        known += shorter
        size *= 2
    return known


def shared_words(words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many words each suffix in ``order`` shares with the one before it; 0 for the first.

    If the same word precedes a suffix and the one before it in ``order``, the pair
    shares one word less than the pair that begins at that word.  Only the other
    pairs are compared.
    """
    n = len(words)
    position = np.arange(n)
    other = np.empty(n, np.int64)
    other[order[1:]] = order[:-1]
    other[order[0]] = n
    compared = (position == 0) | (other == 0) | (other == n)
    compared |= np.append(words, -1)[position - 1] != np.append(words, [-1, -1])[other - 1]
    length = np.zeros(n, np.int64)
    one, two = np.append(words, np.full(FEW, -1)), np.append(words, np.full(FEW, -2))
    same = np.flatnonzero(compared & (other < n))
    for step in range(FEW):
        same = same[one[same + step] == two[other[same] + step]]
        length[same] = step + 1
    for a in same.tolist():
        length[a] = _common_length(words, a, int(other[a]), FEW)
    origin = np.maximum.accumulate(np.where(compared, position, 0))
    return (length[origin] - (position - origin))[order]


def near_repeats(order: np.ndarray, shared: np.ndarray, shortest: int, periods: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that can belong to a pair of a run, and what each shares with the one before it.

    Such a pair shares ``shortest`` words or more, and at least ``periods - 1`` times
    its distance.  The nearest place with the same first words is no farther away.
    """
    longest = np.maximum(shared, np.append(shared[1:], 0))
    at = np.flatnonzero(longest >= shortest)
    phrase = np.cumsum(shared < shortest)[at]
    in_text = np.lexsort((order[at], phrase))
    gaps = np.where(np.diff(phrase[in_text]) == 0, np.diff(order[at][in_text]), len(order))
    nearest = np.empty(len(at), np.int64)
    nearest[in_text] = np.minimum(np.append(len(order), gaps), np.append(gaps, len(order)))[: len(at)]
    at = at[longest[at] >= (periods - 1) * nearest]
    if len(at) < 2:
        return order[at], np.zeros(len(at), np.int64)
    between = np.minimum.reduceat(shared[: at[-1] + 1], at[:-1] + 1)
    return order[at], np.append(0, np.where(between < shortest, 0, between))


def maximal_pairs(places: list[int], shared: list[int], left: list[int], least: int, periods: int) -> list[tuple[int, int, int]]:
    """Runs as (start, length, period), from suffixes in order and the words they share.

    ``shared[i]`` counts the words that suffix ``i`` shares with the one before it,
    ``left[i]`` is the word to its left.  Merging the shorter list of places into the
    longer one keeps the work near linear.
    """
    word_before = dict(zip(places, left, strict=True))
    found = []

    def pair(start: int, again: int, length: int) -> None:
        period = again - start
        if period + length >= max(least, periods * period) and word_before[start] != word_before[again]:
            found.append((start, period + length, period))

    def joined(length: int, one: tuple[list[int], int | None], other: tuple[list[int], int | None]) -> tuple[list[int], int | None]:
        (many, class_), (few, other_class) = (one, other) if len(one[0]) >= len(other[0]) else (other, one)
        if class_ is MIXED or class_ != other_class:
            for k, place in enumerate(few):
                at = bisect(many, place)
                if at and (k == 0 or many[at - 1] > few[k - 1]):
                    pair(many[at - 1], place, length)
                if at < len(many) and (k + 1 == len(few) or many[at] < few[k + 1]):
                    pair(place, many[at], length)
            class_ = MIXED
        if len(few) == 1:
            insort(many, few[0])
        else:
            many.extend(few)
            many.sort()
        return many, class_

    growing: list[tuple[int, tuple[list[int], int | None]]] = []
    latest = ([places[0]], left[0])
    for i in range(1, len(places) + 1):
        length = shared[i] if i < len(places) else 0
        while growing and growing[-1][0] >= length:
            depth, interval = growing.pop()
            latest = joined(depth, interval, latest)
        if length:
            growing.append((length, latest))
        if i < len(places):
            latest = ([places[i]], left[i])
    return found


def text_runs(
    texts: list[list[bytes]], least: int = LEAST_WORDS, periods: int = LEAST_PERIODS
) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as words: (start, length, period) by start, then period."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    begins = np.cumsum([0, *map(len, texts)])
    words = np.empty(begins[-1], np.int64)
    for text, begin in zip(texts, begins.tolist(), strict=False):
        # A word's number is the place where its text first has it, so texts share none.
        first: dict[bytes, int] = {}
        words[begin : begin + len(text)] = np.fromiter(map(first.setdefault, text, count(begin)), np.int64, len(text))
    if len(words) < least:
        return runs
    order = sorted_suffixes(words)
    shortest = -(-least * (periods - 1) // periods)
    places, shared = near_repeats(order, shared_words(words, order), shortest, periods)
    if len(places) < 2:
        return runs
    owner = np.searchsorted(begins, places, side="right") - 1
    left = np.where(places == begins[owner], -1, words[places - 1])
    found = maximal_pairs(places.tolist(), shared.tolist(), left.tolist(), least, periods)
    for start, length, period in sorted(found, key=lambda run: (run[0], run[2])):
        text = int(np.searchsorted(begins, start, side="right")) - 1
        runs[text].append((start - int(begins[text]), length, period))
    return runs


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by spaces, without those that a run holds after its first period."""
    end, kept = 0, []
    for start, stop in sorted((start + period, start + length) for start, length, period in runs):
        if stop > end:
            kept += words[end:start]
            end = stop
    return b" ".join(kept + words[end:])


def with_runs(docs: DataFrame, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> DataFrame:
    """Periodic runs in every ``text``, and the text with each run cut to one period.

    Returns the columns of ``docs`` other than ``text``, then ``runs``, an array of
    (start, length, period) in words by start, then period, and ``collapsed``, the
    remaining words joined by single spaces.  A run has at least ``least`` words and
    ``periods`` periods.  Null, empty and blank texts have no runs and collapse to
    the empty text.  Repeated rows are treated one by one.  Columns named ``runs`` or
    ``collapsed`` are replaced.
    """
    others = [f for f in docs.schema.fields if f.name not in ("text", "runs", "collapsed")]
    schema = T.StructType([*others, T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])
    numbers = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            begin, held, size = 0, [], 0
            for row in range(batch.num_rows):
                held.append((texts[row].as_py() or "").encode().split())
                size += len(held[-1])
                if size >= WORDS_TOGETHER or row + 1 == batch.num_rows:
                    runs = text_runs(held, least, periods)
                    short = [collapsed(*text).decode() for text in zip(held, runs, strict=True)]
                    dicts = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in found] for found in runs]
                    columns = [batch.column(f.name).slice(begin, len(held)) for f in others]
                    columns += [pa.array(dicts, pa.list_(numbers)), pa.array(short, pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, schema.names)
                    begin, held, size = row + 1, [], 0

    return docs.select(*[f.name for f in others], "text").mapInArrow(search, schema)
