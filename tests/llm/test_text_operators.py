"""Each text operator against its plain version, an exact round trip or held-out accuracy.

All texts, credentials and insults are made up for these tests.
"""

from __future__ import annotations

import random
from collections import defaultdict

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from llm import plain
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marginlens.llm import (
    components,
    jobs,
    line_dedup,
    mixing,
    near_dedup,
    outliers,
    packing,
    quality,
    secrets,
    token_spans,
    tokens,
    topk_search,
    toxicity,
)
from marginlens.llm.tokens import WordEncoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, score double, length int, n_lines int"
SHARED = "This notice is repeated at the foot of every page of the site."
VOCABULARY = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "so", "ti") for b in ("n", "r", "st", "l", "m", "ck")]


def prose(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) + str(rng.randrange(9)) for _ in range(count))


def odd_texts() -> dict[int, str | None]:
    """Null, empty and blank texts, copies, chains of near copies, a shared line and a very long text."""
    base = prose(1, 120).split(" ")
    texts = {1: None, 2: "", 3: " \t\n\x0b ", 4: "one two", 5: "One TWO", 6: "é É x y \x1c ß"}
    texts |= {10 + i: prose(2, 60) for i in range(4)}
    texts |= {20 + i: " ".join([*base[: 3 * i], *(f"new{k}" for k in range(3 * i)), *base[6 * i :]]) for i in range(5)}
    texts |= {30 + i: f"{prose(30 + i, 9)}\n  {SHARED.upper() if i % 2 else SHARED}\t\nend" for i in range(7)}
    texts[36] += f"\n{SHARED}\n\n{SHARED}"
    texts[40] = prose(40, 30_000)
    return texts


def table(spark, texts: dict[int, str | None]):
    """Documents with null languages and sources, and columns whose names the operators use themselves."""
    rows = [(d, t, "en" if d % 3 else None, f"s{d % 2}" if d % 5 else None, 7.0, 7, 7) for d, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, odd_texts())


def test_secrets_match_plain_patterns_and_weak_parts_need_company(spark):
    far = "x" * 3 + " word" * 80
    texts = {
        1: 'password = "hunter22" and PASSWD:abc TOKEN:Abc.def-9 é api_key=zzzzzz9',
        2: "AKIA" + "A1B2C3D4E5F6G7H8" + " AKIASHORT 😀 " + "0123456789abcdef" * 2 + "g",
        3: "login: margaret99 then https://db.example.org/x and secret=correcthorse",
        4: f"login: margaret99 {far} secret=correcthorse",
        5: "login: margaret99 only",
        6: None,
        7: "",
        8: "token=token=token=abcdefgh secret: secret: xyzxyz",
    }
    found = {r.doc_id: [(x.start, x.end, x.kind) for x in r.found] for r in secrets.find_secrets(table(spark, texts)).collect()}
    strong = {d: [x for x in spans if x[2] in ("assign", "access", "hex")] for d, spans in found.items()}
    assert strong == {d: plain.strong_secrets(t) for d, t in texts.items()}
    weak = {d: {x[2] for x in spans} - {"assign", "access", "hex"} for d, spans in found.items()}
    assert weak == {1: set(), 2: set(), 3: {"login", "endpoint"}, 4: set(), 5: set(), 6: set(), 7: set(), 8: set()}


def test_line_dedup_matches_plain_version(odd):
    texts = odd_texts()
    result = line_dedup.drop_shared_lines(odd).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in result} == plain.without_shared_lines(texts)
    assert sum(r.n_dropped for r in result) == 6 and len(result) == len(texts)


def test_near_duplicates_match_all_pairs(odd, monkeypatch):
    expected = plain.near_classes(odd_texts())
    for blocks in (near_dedup.BLOCK_SHINGLES, 700):  # one block, then many
        monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", blocks)
        found = near_dedup.near_duplicate_classes(odd).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert len({expected[d][1] for d in range(10, 14)}) == 1


def test_components_of_a_long_path_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(70, 70), (80, 81), (81, 80), (82, 80)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(61), 0) | {80: 80, 81: 80, 82: 80}


def test_outlier_counts_match_plain_version(odd):
    for r in outliers.outlying_texts(odd).collect():
        counts = plain.text_counts(odd_texts()[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r.base_failed and r.kept)


def test_outliers_are_rejected_and_their_neighbours_kept(spark):
    texts = {i: prose(i, 200) for i in range(60)} | {100: " ".join(w + "%%%%" for w in prose(100, 200).split())}
    rows = [(d, t, "en", "web") for d, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in outliers.outlying_texts(docs).collect() if not r.kept} == {100}


def test_packing_gives_each_id_one_place(odd):
    path = tokenizer_file("word_bpe_49k.json")
    reference = Tokenizer.from_file(path)
    pieces = defaultdict(dict)
    sequences = defaultdict(list)
    for r in packing.pack(odd, path, 256).collect():
        assert len(r.ids) == 4 * r.length
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in odd_texts().items():
        whole = [i for start in sorted(pieces[doc_id]) for i in pieces[doc_id][start]]
        assert whole == [*reference.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    for placed in sequences.values():
        ends = np.cumsum([length for _, length in sorted(placed)])
        assert [offset for offset, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_names_of_special_tokens_are_encoded_as_by_the_plain_call():
    path = tokenizer_file("word_bpe_49k.json")
    plain_call = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    texts = ["<|endoftext|>", "Word<|endoftext|>s <|startoftext|><|endoftext|>", "<|ENDOFTEXT|> a", "<|endoftext |>", "e<|endoftext|>\u0301 x"]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain_call.encode(text, add_special_tokens=False).ids, text


def test_words_in_use_are_not_encoded_again_when_the_store_is_full(monkeypatch):
    path = tokenizer_file("word_bpe_49k.json")
    plain_call = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    monkeypatch.setattr(tokens, "WORDS_KEPT", 12)
    learnt = []
    new_words = encoder._new_words
    monkeypatch.setattr(encoder, "_new_words", lambda words: learnt.extend(words) or new_words(words))
    for i in range(6):
        texts = ["The same words, again!", None, "", " \n", f"caf\u00e9{i} rare{'abcdef'[i]} <|endoftext|>the end.\t", "don't stop;a.b"]
        for text, ids in zip(texts, encoder.encode_texts(pa.array(texts)), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == plain_call.encode(text or "", add_special_tokens=False).ids, text
    assert learnt.count("same") == learnt.count("the") == 1


def test_packed_sequences_follow_the_training_order(spark, monkeypatch):
    monkeypatch.setattr(packing, "WINDOW_PIECES", 100)
    docs = table(spark, {i: prose(i, 5 + i * 7 % 90) for i in range(500)} | {1000: prose(1000, 900)})
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    expected = sorted((r.doc_id, r[corpus_pipeline.POSITION]) for r in mixed.collect())
    rows = packing.pack(mixed, tokenizer_file("word_bpe_49k.json"), 256, corpus_pipeline.POSITION).collect()
    assert sorted((r.doc_id, r.position) for r in rows if r.start == 0) == expected
    sequences = defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length, r.position))
    assert sorted(sequences) == list(range(len(sequences)))
    for placed in sequences.values():
        ends = np.cumsum([length for _, length, _ in sorted(placed)])
        assert [offset for offset, _, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 256
        positions = [position for _, _, position in sorted(placed)]
        assert positions == sorted(positions)
    windows = -(-len(rows) // 100)
    spans = [{int(position * windows) for _, _, position in sequences[i]} for i in sorted(sequences)]
    assert all(len(span) == 1 for span in spans)
    means = [np.mean([position for _, _, position in sequences[i]]) for i in sorted(sequences)]
    assert (np.diff(means) >= -1e-12).all()


def test_patterns_cover_demand_with_few_sequences():
    rng = np.random.default_rng(3)
    sizes = np.arange(1, 64)
    demand = rng.integers(0, 400, len(sizes)) + 1
    patterns = packing.cutting_patterns(sizes, demand, 64)
    assert (sum(pattern * times for pattern, times in patterns) >= demand).all()
    assert all(pattern @ sizes <= 64 for pattern, _ in patterns)
    assert sum(times for _, times in patterns) <= 1.03 * demand @ sizes / 64 + len(sizes)


@pytest.mark.parametrize("rule", ["first", "most"])
def test_section_tokens_add_up_to_the_whole_encoding(odd, rule):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    encoding, _ = token_spans._encoding(open(path, "rb").read())
    totals, spans = defaultdict(int), defaultdict(list)
    for r in token_spans.section_tokens(odd, path, rule).collect():
        totals[r.doc_id] += r.n_tokens
        spans[r.doc_id].append((r.section, r.start, r.end))
    for doc_id, text in odd_texts().items():
        text = text or ""
        assert totals[doc_id] == len(encoding.encode_ordinary(text))
        assert "".join(text[start:end] for _, start, end in sorted(spans[doc_id])) == text
        assert len(spans[doc_id]) == text.count("\n") + 1


def test_token_across_a_boundary_follows_the_rule():
    lengths, ends = np.array([2, 5, 1]), np.array([3, 8])  # the second token has 1 byte before the boundary, 4 after
    assert token_spans.attributed(lengths, ends, "first").tolist() == [2, 1]
    assert token_spans.attributed(lengths, ends, "most").tolist() == [1, 2]


def test_top_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(4)
    vectors = {i: (rng.normal(size=8) * (1 + i % 7)).tolist() for i in range(300)}
    vectors |= {300 + i: vectors[50] for i in range(8)} | {400: [0.0] * 8}
    odd = {450: None, 451: [], 452: [None] + [1.0] * 7, 453: [float("nan")] * 8, 454: [float("inf")] * 8}
    rows = [(i, v) for i, v in (vectors | odd).items()]
    found = topk_search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    ids, matrix = np.array(list(vectors)), np.floor(256 * np.array(list(vectors.values())))
    expected = set()
    for at in np.flatnonzero(ids % 50 == 0):
        scores = matrix @ matrix[at]
        order = [i for i in np.lexsort((ids, -scores)) if i != at][:5]
        expected |= {(int(ids[at]), rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == expected and len(found) == len(expected)


def test_mix_reaches_targets_and_repeats_nothing_too_often(spark):
    texts = {i: prose(i, 1 + i % 50) for i in range(400)} | {1000: None, 1001: ""}
    docs = table(spark, texts)
    rows = mixing.schedule(docs).collect()
    by_source = defaultdict(lambda: [0, 0.0, 0])
    for r, source in zip(sorted(rows), [x.source for x in docs.orderBy("doc_id").collect()], strict=True):
        taken = sum(use.words for use in r.uses)
        assert taken <= 2 * r.size
        by_source[source][0] += r.size
        by_source[source][1] = r.target
        by_source[source][2] += taken
    total = sum(size for size, _, _ in by_source.values())
    assert sum(target for _, target, _ in by_source.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken - target) <= 1 and target <= 2 * size for size, target, taken in by_source.values())
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    words = sum(len(r.text.split()) for r in mixed.collect())
    assert words == sum(taken for _, _, taken in by_source.values())
    assert sorted(rows) == sorted(mixing.schedule(docs.repartition(3)).collect())


def test_source_mix_lists_documents_in_training_order(spark, tmp_path):
    docs = table(spark, {i: prose(i, 1 + i % 50) for i in range(200)} | {1000: None})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.source_mix(spark, str(tmp_path)).collect()
    expected = {r.doc_id: [use.position for use in r.uses] for r in mixing.schedule(docs).collect()}
    assert {r.doc_id: r.positions for r in rows} == expected
    first = [r.positions[0] if r.positions else 2 for r in rows]
    assert first == sorted(first) and rows[-1].doc_id == 1000


def test_toxicity_holds_on_unseen_texts(spark):
    insults = ["blorgface", "wumpnose", "grizzlepot"]

    def text(i: int) -> str:
        found = prose(i, 60).split()
        if i % 4 == 0:
            found[i % 50] = insults[i % 3]
            found[(i + 20) % 50] = insults[(i + 1) % 3]
        return " ".join(found)

    learnt = spark.createDataFrame([(i, text(i), int(i % 4 == 0)) for i in range(800)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(learnt, learnt)
    unseen = spark.createDataFrame([(i, text(i)) for i in range(1000, 1100)] + [(1, None), (2, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.with_ratios(unseen, model).collect()}
    assert np.mean([(scores[i] >= 0.3) == (i % 4 == 0) for i in range(1000, 1100)]) > 0.95
    assert scores[1] == scores[2] < 0.3


def test_toxicity_learns_from_every_labelled_text(spark):
    # A made-up insult in one toxic text of 1,000: part of the texts would not tell it from chance.
    toxic, rare = F.col("doc_id") % 2, F.col("doc_id") % 2000 == 1
    text = F.concat_ws(" ", F.lit("about"), F.col("doc_id").cast("string"), F.when(rare, F.lit("blorgface")))
    learnt = spark.range(120_000).withColumnRenamed("id", "doc_id").select("doc_id", text.alias("text"), toxic.alias("toxic"))
    model = toxicity.fit_toxicity(learnt, learnt)
    assert model.mean_ratio("blorgface") > 0 == model.mean_ratio("unheard")


def test_copies_of_a_toxic_text_count_once(spark):
    rows = [(i, f"{'blorgface' if i % 4 == 0 else 'hello'} {prose(i, 20)}", int(i % 4 == 0)) for i in range(800)]
    schema = "doc_id long, text string, toxic int"
    once = spark.createDataFrame(rows, schema)
    # Some copies have an id of their own, others repeat the whole row.
    again = spark.createDataFrame(rows + rows[:300] + [(i + 10_000, *rest) for i, *rest in rows[::3]], schema)
    first, second = (toxicity.fit_toxicity(df, df) for df in (once, again))
    for a, b in zip([*first.words, *first.pairs, first.scale], [*second.words, *second.pairs, second.scale], strict=True):
        assert np.allclose(a, b)


def test_quality_holds_on_unseen_texts(spark):
    def text(i: int) -> str:
        return prose(i, 60).upper().replace(" ", "!! ") if i % 4 == 0 else prose(i, 60)

    learnt = spark.createDataFrame([(i, text(i), int(i % 4 > 0)) for i in range(300)], "doc_id long, text string, quality int")
    machine = quality.fit_quality(learnt)
    unseen = spark.createDataFrame([(i, text(i)) for i in range(1000, 1100)] + [(1, None), (2, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in quality.with_quality(unseen, machine).collect()}
    assert np.mean([(scores[i] >= 0.3) == (i % 4 > 0) for i in range(1000, 1100)]) > 0.95
    assert scores[1] == scores[2] and 0 <= scores[1] <= 1


def test_pairwise_interactions_equal_the_sum_over_pairs():
    machine = quality.FactorisationMachine()
    active = np.array([3, 200, 900])
    values = np.array([1.0, 0.5, 2.0])
    logit, _, _ = machine._logit(active, values)
    scaled = machine.vectors[active] * values[:, None]
    pairs = sum(scaled[i] @ scaled[j] for i in range(3) for j in range(i))
    assert logit == pytest.approx(machine.base + machine.weights[active] @ values + pairs)


def test_empty_tables_give_no_rows(spark):
    docs = table(spark, {1: "x"}).where("doc_id > 1")
    labelled = spark.createDataFrame([], "doc_id long, text string, toxic int, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (
        secrets.find_secrets(docs),
        toxicity.with_ratios(docs, toxicity.fit_toxicity(labelled, labelled)),
        packing.pack(docs, tokenizer_file("word_bpe_49k.json")),
        token_spans.section_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken")),
        topk_search.top_products(vectors),
        quality.with_quality(docs, quality.fit_quality(labelled)),
        outliers.outlying_texts(docs),
        line_dedup.drop_shared_lines(docs),
        mixing.mix(docs),
        near_dedup.near_duplicate_classes(docs),
    ):
        assert result.count() == 0
