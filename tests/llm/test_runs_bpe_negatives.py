"""Periodic runs, byte-pair encoding and hard negatives against brute force and the tokenizers library.

All texts and vectors are made up for these tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from llm import plain
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marginlens.llm import bpe, hard_negatives, jobs, runs
from marginlens.llm.tokens import tokenizer_file


def all_runs(words: list[str], least: int = 6, periods: int = 4) -> list[tuple[int, int, int]]:
    """Runs found by comparing the words with themselves at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // periods + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + period
                if length >= max(least, periods * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def repetitive_texts() -> dict[int, str | None]:
    rng = random.Random(5)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \t\n ", 3: "a", 4: "no no no no no", 5: "no\tno no\nno no no", 6: "é É é É é É é É"}
    for d in range(10, 210):
        letters = "abcd"[: rng.randrange(1, 5)]
        words = [rng.choice(letters) for _ in range(rng.randrange(60))]
        if words and d % 2:
            a = rng.randrange(len(words))
            period = 1 + (len(words) - a) // 4
            words[a:] = [words[a + i % period] for i in range(len(words) - a)]
        texts[d] = " ".join(words)
    texts[300] = " ".join(f"w{i % 700}" for i in range(40_000))
    return texts


def test_runs_match_comparison_at_every_distance(spark):
    texts = repetitive_texts()
    rows = [(d, t, "old", 1.0) for d, t in texts.items()] + [(5, texts[5], "old", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed double")
    found = runs.with_runs(docs).collect()
    assert len(found) == len(rows)
    short = {k: v for k, v in texts.items() if k < 300}
    assert {r.doc_id: [tuple(x) for x in r.runs] for r in found if r.doc_id < 300} == {
        d: all_runs(plain.WORD.findall(t or "")) for d, t in short.items()
    }
    (long,) = [r for r in found if r.doc_id == 300]
    assert [tuple(x) for x in long.runs] == [(0, 40_000, 700)]
    assert long.collapsed == " ".join(f"w{i}" for i in range(700))


def test_run_digests_and_strongest_run(spark):
    texts = {d: t for d, t in repetitive_texts().items() if d < 300}
    got = {r.doc_id: r for r in jobs.periodic_runs(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert set(got) == set(texts)
    for d, text in texts.items():
        words = plain.WORD.findall(text or "")
        found = all_runs(words)
        dropped = {i for s, n, p in found for i in range(s + p, s + n)}
        row = got[d]
        assert row.n_runs == len(found)
        assert row.runs_sha256 == plain.sha("".join(f"{s},{n},{p}\n" for s, n, p in found))
        assert row.collapsed_sha256 == plain.sha(" ".join(w for i, w in enumerate(words) if i not in dropped))
        best = max(found, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None, None, None))
        assert (row.start, row.length, row.period) == best
        assert row.exponent_milli == (1000 * best[1] // best[2] if found else None)


def test_runs_of_an_empty_table(spark):
    assert runs.with_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def definition():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def mixed_texts() -> list[str | None]:
    rng = random.Random(9)
    alphabets = ["ab", "aeiou tn", "thein gs'", "  \n\t x", "ab \n", "a \0\n b", "\x1c a\xa0 \n.", "éüß日本 a　", "😀👍🏽 ‍", "0123 9,."]
    texts = ["".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randrange(90))) for _ in range(300)]
    texts += ["".join(rng.choice(letters) for _ in range(60)) for letters in alphabets for _ in range(30)]
    return [*texts, None, "", "x<|endoftext|> y <|endoftext|><|endoftext|> \n", "it's we'LLᲉ they'd", "�﻿"]


def test_encoding_matches_the_tokenizers_library_and_decodes_back(spark, tokenizer, definition):
    texts = mixed_texts()
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = bpe.with_ids(docs, definition)
    for row in bpe.with_text(encoded, definition, "back").collect():
        expected = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.back == (texts[row.doc_id] or "") == tokenizer.decode(expected, skip_special_tokens=False)


def test_very_long_words_take_linear_time(definition, tokenizer):
    pairs, tokens = bpe.BytePairs(definition), bpe.TokenBytes(definition)
    for word in (" " * 1_000_000, "ab" * 100_000, "xyzzy" * 40_000):
        ids = np.frombuffer(pairs.encode(word), "<u4")
        assert ids.tolist() == tokenizer.encode(word, add_special_tokens=False).ids
        assert tokens.decode(ids) == word


def test_decoding_unknown_ids_and_broken_text(spark, definition, tokenizer):
    half = tokenizer.encode("日", add_special_tokens=False).ids[:1]
    rows = [(1, [*half, 64]), (2, [64, 10**9, -5, None, 65]), (3, None), (4, [])]
    back = bpe.with_text(spark.createDataFrame(rows, "k int, ids array<int>"), definition)
    assert {r.k: r.text for r in back.collect()} == {1: tokenizer.decode([*half, 64]), 2: "ab", 3: "", 4: ""}


def mined(rows: list[tuple], every: int) -> list[tuple]:
    """Hard negatives from all products."""
    sound = {}
    for key, vector, label in rows:
        if None not in (key, vector, label) and vector and all(x is not None and np.isfinite(x) for x in vector):
            sound[key] = (np.floor(256 * np.array([*vector, *[0.0] * (8 - len(vector))])).astype(int), label)
    found = []
    for anchor, (values, label) in sound.items():
        if anchor % every:
            continue
        scores = sorted((-int(v @ values), key, own) for key, (v, own) in sound.items() if key != anchor)
        for best, positive, _ in [s for s in scores if s[2] == label][:5]:
            inside = [(-s, k) for s, k, own in scores if own != label and -30 * best <= -100 * s <= -90 * best][:10]
            found += [(anchor, positive, i + 1, k, -best, s) for i, (s, k) in enumerate(inside)]
    return sorted(found)


def test_hard_negatives_match_all_products(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SAMPLE_LEAF", 8)
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 50)
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 0.3, (6, 8))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.normal(0, 0.1, 8)], int(rng.integers(3))) for i in range(900)]
    rows += [(1000 + i, rows[i % 3][1], 1) for i in range(60)]  # ties
    rows += [(2000, None, 1), (2010, [], 1), (2020, [float("nan")] * 8, 1), (2030, [0.1, None], 1), (2040, rows[0][1], None)]
    rows += [(2050, [0.5, 0.5], 2), (2060, [0.0] * 8, 0), (2061, [0.0] * 8, 1), (None, rows[0][1], 1), rows[0], rows[10]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, hard_negatives.mine(vectors, every=10).collect())) == mined(rows, 10)


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives.mine(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_vectors_do_not_pass_through_the_driver(spark):
    draw = np.random.default_rng(5)
    rows = [(i, i % 3, draw.normal(size=4).tolist()) for i in range(300)]
    index = hard_negatives.VectorIndex(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), 256)
    anchors = index.rows.where("id % 100 = 0").withColumn("windows", F.array(hard_negatives._window(0, -hard_negatives.WIDEST, hard_negatives.WIDEST)))
    found = index.search(anchors, 1, True, 2)
    assert len(found.collect()) >= 6
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_sample_is_that_of_the_smallest_hashes(spark):
    rows = spark.range(0, 20_000, 1, 16)
    whole = [r.id for r in rows.orderBy(F.xxhash64("id"), "id").limit(500).collect()]
    sample = hard_negatives.smallest_hashes(rows, 20_000, 500)
    assert [r.id for r in sample.collect()] == whole
    assert "Filter" in sample._jdf.queryExecution().optimizedPlan().toString()
