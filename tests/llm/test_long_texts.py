"""Texts with very many matches or very long white space, and credentials whose parts overlap.

All texts and credentials are made up for these tests.
"""

from __future__ import annotations

import time

from llm import plain

from marginlens.llm import secrets, token_spans
from marginlens.llm.token_spans import Encoder
from marginlens.llm.tokens import tokenizer_file


def spans(spark, texts: dict[int, str]) -> dict[int, list[tuple]]:
    found = secrets.find_secrets(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    return {r.doc_id: [(x.start, x.end, x.kind) for x in r.found] for r in found.collect()}


def test_a_text_with_a_hundred_thousand_credentials(spark):
    text = "".join(f"token=abc{i:06d} " for i in range(100_000))
    spans(spark, {1: "token=abcdef"})  # compiled before the time is taken
    began = time.monotonic()
    assert spans(spark, {1: text})[1] == plain.strong_secrets(text)
    assert time.monotonic() - began < 60


def test_parts_of_a_credential_lie_beside_each_other(spark):
    key = "SomeLongTitleHere2019AndSomeMoreOfIt"
    texts = {
        1: f"see https://example.com/Articles/{key} for more",
        2: f"account={key}",
        3: f"account=margaret {'x ' * 40} {key}",
        4: f"{key} login: margaret99",
        5: f"account=margaret {'x ' * 140} {key}",
    }
    kinds = {d: [kind for _, _, kind in found] for d, found in spans(spark, texts).items()}
    assert kinds == {1: [], 2: [], 3: ["login", "key"], 4: ["key", "login"], 5: []}


def test_very_long_white_space_has_its_tokens(spark):
    text = "a" + " " * 1_000_000 + "b\n"
    docs = spark.createDataFrame([(1, text), (2, "\n" + " " * 1_000_000)], "doc_id long, text string")
    rows = token_spans.section_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken")).collect()
    assert {(r.doc_id, r.start, r.end) for r in rows} == {(1, 0, 1_000_003), (1, 1_000_003, 1_000_003), (2, 0, 1), (2, 1, 1_000_001)}
    assert all(r.n_tokens > 1 for r in rows if r.end - r.start > 1)


def test_cutting_white_space_leaves_the_ids_as_they_are():
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        encoder, _ = token_spans._encoding(file.read())
    assert isinstance(encoder, Encoder)
    for space in (" " * 20_000, "\n" * 10_001 + " ", " \t" * 9_000 + "\n"):
        for text in (f"one{space}two{space}", f"{space}.", space, f"a {space} b"):
            assert encoder.encode_ordinary(text) == encoder.split.encode_ordinary(text)
