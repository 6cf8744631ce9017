"""Byte-pair encoding of whole texts, and decoding back.

A token sequence is what the merges make of a text exactly if each two neighbours
are what the merges make of their joint bytes.  So the encoder need not replay any
merge.  An Aho-Corasick automaton finds the longest token at every place.  The
encoder takes them from left to right, each checked against the token before it in
a table of compatible pairs.  Where none fits, it tries shorter ones, and steps back
if there are none left.  A place it has stepped back from is never tried again, which
keeps the time linear.

Decoding looks every id up in a table of offsets into the joint bytes of all tokens.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import pre_tokenizers

#: White space as Unicode defines it.  No token goes on with white space after anything else.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Words whose ids, and pairs whose answer, a worker keeps at hand; a full table starts anew.
WORDS_KEPT = 250_000
PAIRS_KEPT = 250_000
#: Texts that are encoded or decoded at a time, and ids of one text.
ROWS_TOGETHER = 1024
IDS_TOGETHER = 1 << 20
#: Bytes in which the automaton looks for tokens at a time; more than the longest token has.
WINDOW = 1024
NEVER = 1 << 62
#: Stands for the token before the first one.
START = -1
#: Punctuation that often follows a word.
ENDINGS = ".,;:!?#$%&*"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary: itself if printable, else one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _Spaces(Exception):
    """A word consists of white space, so where it ends depends on what follows."""


class _Known(dict):
    """Ids of words with the white space before them, encoded when first asked for.

    A full table is put aside, and words still in use move from there to the new one.
    """

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__({"": b""})
        self.encode = encode
        self.aside: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.aside.get(word)
        if ids is None:
            if word.isspace():
                raise _Spaces
            ids = self.encode(word)
        self[word] = ids
        return ids

    def renew(self) -> None:
        """Start a new table if this one is full."""
        if len(self) > WORDS_KEPT:
            self.aside = dict(self)
            self.clear()
            self[""] = b""


class _Compatible(dict):
    """Whether two tokens are what the merges make of their joint bytes, found when first asked for."""

    def __init__(self, crossed: Callable[[int, int], bool]) -> None:
        super().__init__()
        self.crossed = crossed

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= PAIRS_KEPT:
            self.clear()
        fit = self[pair] = pair[0] == START or not self.crossed(*pair)
        return fit


def spelled_tokens(vocabulary: dict[str, int]) -> dict[int, bytes]:
    """The bytes of every token."""
    letters = byte_letters()
    return {number: bytes(map(letters.__getitem__, token)) for token, number in vocabulary.items()}


class TokenBytes:
    """Decoder for the definition of a byte-level tokenizer, as JSON text: all tokens' bytes and where each begins."""

    def __init__(self, definition: str) -> None:
        described = json.loads(definition)
        spelled = spelled_tokens(described["model"]["vocab"])
        spelled |= {token["id"]: token["content"].encode() for token in described["added_tokens"]}
        tokens = [spelled.get(number, b"") for number in range(max(spelled) + 2)]  # the last one stands for unknown ids
        self.offsets = np.cumsum([0, *map(len, tokens)])
        self.joined = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; unknown ids are skipped, and bytes that are no text become U+FFFD."""
        spelled = []
        for begin in range(0, len(ids), IDS_TOGETHER):
            some = ids[begin : begin + IDS_TOGETHER].astype(np.int64)
            some = np.where((some < 0) | (some > len(self.offsets) - 2), len(self.offsets) - 2, some)
            sizes = self.offsets[some + 1] - self.offsets[some]
            shift = self.offsets[some] - (np.cumsum(sizes) - sizes)
            spelled.append(self.joined[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes())
        return b"".join(spelled).decode("utf-8", "replace")


class BytePairs:
    """Encoder for the definition of a byte-level tokenizer, as JSON text."""

    def __init__(self, definition: str) -> None:
        described = json.loads(definition)
        vocabulary = described["model"]["vocab"]
        self.spelled = spelled_tokens(vocabulary)
        self.special = {token["content"]: token["id"] for token in described["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self._read_merges(described["model"]["merges"], vocabulary)
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.known = _Known(self._encode_word)
        self.compatible = _Compatible(self._crossed)

    def _read_merges(self, merges: list, vocabulary: dict[str, int]) -> None:
        """Note each merge's rank and result, the tokens that encode to themselves, and their prefixes."""
        self.merged: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}
        sound = {number for number, spelled in self.spelled.items() if len(spelled) == 1}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, result = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            if max(self.made.get(half, -1) for half in pair) >= rank or result in self.halves:
                raise ValueError(f"merge {rank} comes before its parts, or makes a token a second time")
            if sound.issuperset(pair) and not self._crossed(*pair):
                sound.add(result)
            self.merged[pair], self.halves[result], self.made[result] = rank, pair, rank
        by_bytes = {self.spelled[number]: number for number in sound}
        self.length = {number: len(spelled) for spelled, number in by_bytes.items()}
        self.reach = max(self.length.values())
        self.shorter: dict[int, int | None] = {}
        self.tokens = ahocorasick.Automaton()
        for spelled, number in by_bytes.items():
            prefixes = (by_bytes.get(spelled[:size]) for size in range(len(spelled) - 1, 0, -1))
            self.shorter[number] = next((prefix for prefix in prefixes if prefix is not None), None)
            self.tokens.add_word(spelled.decode("latin-1"), number)
        self.tokens.make_automaton()

    def _crossed(self, left: int, right: int) -> bool:
        """Whether a merge joins the end of one token to the start of the next.

        While the merges build up two neighbouring tokens, each piece at their border
        lasts until a merge uses it up.  Going back in time from the finished tokens,
        the piece made last comes apart first.  Two pieces that meet are joined if
        their own merge comes before they are used up; of equal merges, the leftmost
        comes first.
        """
        merged, made = self.merged, self.made
        used = other_used = NEVER
        while True:
            rank = merged.get((left, right))
            if rank is not None and rank < used and rank <= other_used:
                return True
            one, other = made.get(left, -1), made.get(right, -1)
            if one > other:
                used, left = one, self.halves[left][1]
            elif other >= 0:
                other_used, right = other, self.halves[right][0]
            else:
                return False

    def _longest(self, letters: str, at: int) -> Iterable[tuple[int, int]]:
        """The longest token at ``at``, then at its end, and so on."""
        if len(letters) - at <= WINDOW:
            return self.tokens.iter_long(letters[at:])
        return self._longest_by_windows(letters, at)

    def _longest_by_windows(self, letters: str, at: int) -> Iterator[tuple[int, int]]:
        while at < len(letters):
            begin, window = at, letters[at : at + WINDOW]
            # A token that begins later may go on behind the window.
            sure = len(letters) if at + WINDOW >= len(letters) else at + WINDOW - self.reach
            for end, token in self.tokens.iter_long(window):
                if at > sure:
                    break
                yield begin + end, token
                at += self.length[token]

    def encode_part(self, part: bytes) -> list[int]:
        """Ids of a part of a text that no token crosses."""
        letters, length, compatible = part.decode("latin-1"), self.length, self.compatible
        taken: list[int] = []
        at, last = 0, START
        failed = None
        longest = self._longest(letters, 0)
        while True:
            for _, token in longest:
                if not compatible[last, token] or (failed and at + length[token] in failed):
                    break
                taken.append(token)
                at += length[token]
                last = token
            else:
                return taken
            failed = failed or set()
            token = self.shorter[token]
            while token is None or at + length[token] in failed or not compatible[last, token]:
                if token is None:  # nothing fits here
                    failed.add(at)
                    token = taken.pop()
                    at -= length[token]
                    last = taken[-1] if taken else START
                token = self.shorter[token]
            taken.append(token)
            at += length[token]
            last = token
            longest = self._longest(letters, at)

    def _encode_word(self, word: str) -> bytes:
        """Ids of a text that begins and ends where no token crosses."""
        letters = word.rstrip(ENDINGS)
        if letters.isalpha() or (letters[:1] == " " and letters[1:].isalpha()):
            if letters == word:
                return pack(self.encode_part(word.encode()))
            return self.known[letters] + self.known[word[len(letters) :]]
        parts = [word[begin:end] for _, (begin, end) in self.splitter.pre_tokenize_str(word)]
        if len(parts) == 1 or word.isspace():
            return b"".join(pack(self.encode_part(part.encode())) for part in parts)
        return b"".join(self._encode_word(part) if part.isspace() else self.known[part] for part in parts)

    def _encode_plain(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        self.known.renew()
        if "\0" not in text:
            try:
                return b"".join(map(self.known.__getitem__, text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")))
            except _Spaces:
                pass
        return b"".join(self._encode_word(word) if word.isspace() else self.known[word] for word in WORDS.findall(text))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if not any(map(text.__contains__, self.special)):
            return self._encode_plain(text)
        pieces = self.split_special.split(text)
        pieces[::2] = map(self._encode_plain, pieces[::2])
        pieces[1::2] = (pack([self.special[name]]) for name in pieces[1::2])
        return b"".join(pieces)


@lru_cache(maxsize=1)
def byte_pairs(definition: str) -> BytePairs:
    """The encoder of this worker; it outlives a task."""
    return BytePairs(definition)


@lru_cache(maxsize=1)
def token_bytes(definition: str) -> TokenBytes:
    """The decoder of this worker; it outlives a task."""
    return TokenBytes(definition)


def _smaller(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, ROWS_TOGETHER):
            yield batch.slice(begin, ROWS_TOGETHER)


def with_ids(docs: DataFrame, definition: str) -> DataFrame:
    """Add ``ids``: the token ids of every ``text``.

    ``definition`` is the JSON text of a byte-level tokenizer without a normaliser.
    The names of its special tokens, where a text has them, become those tokens.  A
    null or empty text has no ids.  Repeated rows are encoded one by one.  A column
    named ``ids`` is replaced.
    """
    others = [f for f in docs.schema.fields if f.name != "ids"]
    schema = T.StructType([*others, T.StructField("ids", T.ArrayType(T.IntegerType(), False))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(definition)
        for batch in _smaller(batches):
            encoded = [pairs.encode(text.as_py() or "") for text in batch.column("text")]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), ids], schema.names)

    return docs.select(*[f.name for f in others]).mapInArrow(encode, schema)


def with_text(encoded: DataFrame, definition: str, name: str = "text") -> DataFrame:
    """Add column ``name``: the text that every array of token ``ids`` stands for.

    Unknown ids are skipped, and bytes that are no text become U+FFFD.  Null or no ids
    give the empty text.  A column called ``name`` is replaced.
    """
    others = [f for f in encoded.schema.fields if f.name != name]
    schema = T.StructType([*others, T.StructField(name, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(definition)
        for batch in _smaller(batches):
            texts = [
                tokens.decode(ids.values.fill_null(-1).to_numpy(zero_copy_only=False) if ids.is_valid else np.zeros(0, np.int64))
                for ids in batch.column("ids")
            ]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), pa.array(texts, pa.string())], schema.names)

    return encoded.select(*[f.name for f in others]).mapInArrow(decode, schema)
