"""Attribute the tokens of whole documents to their sections.

A text is encoded once, as a model sees it, instead of section by section, which
would split tokens that cross a boundary.  Token spans and sections are both in
text order, so one merge of the two joins them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.bpe import SPACE

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space so long that the split pattern could exhaust the stack.
LONG_SPACE = re.compile(f"[{SPACE}]{{10000,}}")


class Encoder:
    """Encodes texts by the ranks of tokens, also texts with very long white space."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.split = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode_ordinary(self, text: str) -> list[int]:
        """Token ids of a text.

        The split pattern keeps white space together, except for the last character
        if a word follows.  So long white space is cut out there and encoded whole.
        """
        ids, begin = [], 0
        for space in LONG_SPACE.finditer(text):
            end = space.end() - (space.end() < len(text))
            ids += self.split.encode_ordinary(text[begin : space.start()]) + self.whole.encode_ordinary(text[space.start() : end])
            begin = end
        return ids + self.split.encode_ordinary(text[begin:])


@lru_cache(maxsize=1)
def _encoding(ranks_file: bytes) -> tuple[Encoder, np.ndarray]:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = list(map(len, ranks))
    return Encoder(ranks), lengths


def attributed(lengths: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens in each section, from token lengths and section ends in bytes."""
    stops = np.cumsum(lengths)
    starts = stops - lengths
    section = np.searchsorted(ends, starts, side="right")
    if rule == "most":
        last = np.searchsorted(ends, stops - 1, side="right")
        for i in np.flatnonzero(last > section):
            edges = np.r_[starts[i], ends[section[i] : last[i]], stops[i]]
            section[i] += int(np.diff(edges).argmax())
    return np.bincount(section, minlength=len(ends))


def section_tokens(docs: DataFrame, ranks_path: str, rule: str = "first") -> DataFrame:
    """Token counts of each line of each document.

    A line includes its line feed.  A token that crosses a boundary belongs to the
    line with its first byte (``rule="first"``) or with most of its bytes, the
    earlier one on a tie (``"most"``).  So the lines of a document add up to its
    tokens.  Returns ``doc_id``, ``section`` (from 0), ``start`` and ``end`` in code
    points, and ``n_tokens``.  A null or empty text is one empty line.
    """
    if rule not in ("first", "most"):
        raise ValueError(f"unknown rule {rule!r}")
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, token_bytes = _encoding(ranks.value)
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                ids, sections, starts, stops, counts = [], [], [], [], []
                part = batch.slice(low, 512)
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text"), strict=True):
                    text = text.as_py() or ""
                    lines = text.split("\n")
                    lines = [line + "\n" for line in lines[:-1]] + lines[-1:]
                    ends = np.cumsum([len(line.encode()) for line in lines])
                    tokens = np.array(encoding.encode_ordinary(text), np.int64)
                    edges = np.cumsum([0, *map(len, lines)])
                    ids += [doc_id] * len(lines)
                    sections.append(np.arange(len(lines)))
                    starts.append(edges[:-1])
                    stops.append(edges[1:])
                    counts.append(attributed(token_bytes[tokens], ends, rule)[: len(lines)])
                columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in (sections, starts, stops, counts)]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *columns], ["doc_id", "section", "start", "end", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, section long, start long, end long, n_tokens long"
    )
