"""Token ids of whole texts inside Spark tasks."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words whose ids a worker keeps at hand, about 30 MB; when full, only those of the present texts stay.
WORDS_KEPT = 1_000_000
#: A letter and punctuation that may follow a word; no token holds both.
ENDING = r"([a-z])([.,;:!?#$%&*])"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def binary_array(data: np.ndarray | pa.Buffer, bounds: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between neighbouring ``bounds``, which count bytes."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def joined_ids(texts: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Ids of each text, joined from those of its words; ``encode`` gets each distinct word once."""
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    ids = encode(coded.dictionary).take(coded.indices)
    _, ends, data = ids.buffers()
    return binary_array(data, np.frombuffer(ends, np.int64)[words.offsets.to_numpy()])


class WordEncoder:
    """Encodes each distinct word once.

    It serves tokenizers that lower-case, drop white space, and never join words
    across it or letters with the punctuation after them.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        # Names of special tokens count only as written; once lower-cased, they are ordinary text.
        self.tokenizer.encode_special_tokens = True
        added = json.loads(definition)["added_tokens"]
        self.special = {token["content"]: np.array([token["id"]], "<u4").tobytes() for token in added}
        names = sorted(self.special, key=len, reverse=True)
        self.names = re.compile(f"({'|'.join(map(re.escape, names))})" if names else "(?!)")
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers, as the plain tokenizer gives them."""
        return self.encode_texts(pa.array([text]))[0]

    def encode_texts(self, texts: pa.Array) -> list[bytes]:
        """Like ``encode`` for each text of an Arrow array; best for some megabytes at once.  A null text has no ids."""
        texts = texts.fill_null("")
        if not any(pc.any(pc.match_substring(texts, name)).as_py() for name in self.special):
            return self._ordinary(texts)
        parts = [self.names.split(text) for text in texts.to_pylist()]
        ids = iter(self._ordinary(pa.array(chain.from_iterable(parts), pa.string())))
        return [b"".join(self.special.get(part, found) for part, found in zip(some, ids, strict=False)) for some in parts]

    def _ordinary(self, texts: pa.Array) -> list[bytes]:
        return joined_ids(pc.ascii_lower(texts), self._words_with_endings).to_pylist()

    def _words_with_endings(self, words: pa.Array) -> pa.Array:
        return joined_ids(pc.replace_substring_regex(words, ENDING, r"\1 \2"), self._known_words)

    def _known_words(self, words: pa.Array) -> pa.Array:
        places = pc.index_in(words, self.words).fill_null(-1).to_numpy().copy()
        new = places < 0
        if new.any():
            if len(self.words) + new.sum() > WORDS_KEPT:
                seen = places[~new]
                self.words, self.ids = self.words.take(pa.array(seen)), self.ids.take(pa.array(seen))
                places[~new] = np.arange(len(seen))
            places[new] = len(self.words) + np.arange(new.sum())
            missing = words.filter(pa.array(new))
            self.words = pa.concat_arrays([self.words, missing])
            self.ids = pa.concat_arrays([self.ids, self._new_words(missing.to_pylist())])
        return self.ids.take(pa.array(places))

    def _new_words(self, words: list[str]) -> pa.Array:
        # The letters a to z need neither normalising nor splitting.
        letters = [word.isascii() and word.isalpha() for word in words]
        others = [word for word, plain in zip(words, letters, strict=True) if not plain]
        encoded = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        tokenize = self.tokenizer.model.tokenize
        ids = [
            [token.id for token in tokenize(word)] if plain else next(encoded).ids
            for word, plain in zip(words, letters, strict=True)
        ]
        return binary_array(np.fromiter(chain.from_iterable(ids), "<u4"), np.cumsum([0, *map(len, ids)]) * 4)


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this worker; it outlives a task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)
