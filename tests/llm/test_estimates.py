"""Robust group estimates and class-conditional back-off against plain versions."""

from __future__ import annotations

import numpy as np

from marginlens.llm import outliers, toxicity


def plain_determinant(x: np.ndarray, starts: int) -> float:
    """Smallest log-determinant that many random starts and exact steps find."""
    least = np.diag(np.square(outliers.LEAST_SPREAD))
    draw = np.random.default_rng(7)
    found = []
    for _ in range(starts):
        chosen, last = x[draw.choice(len(x), 6, replace=False)], np.inf
        while True:
            centre, spread = chosen.mean(0), np.cov(chosen.T, bias=True) + least
            now = np.linalg.slogdet(spread)[1]
            if len(chosen) > 6 and now >= last - 1e-9:
                found.append(now)
                break
            last = now if len(chosen) > 6 else np.inf
            off = x - centre
            distance = np.einsum("ij,jk,ik->i", off, np.linalg.inv(spread), off)
            chosen = x[np.argsort(distance, kind="stable")[: (len(x) + 1) // 2]]
    return min(found)


def test_estimates_reach_the_smallest_determinant(spark):
    draw = np.random.default_rng(3)
    mixed = draw.normal(size=(4, 4)) * 2
    groups = {
        "round": draw.normal(size=(301, 4)),
        # Two in five rows form a cluster of their own beside a long, slanted one.
        "two clusters": np.r_[draw.normal(size=(180, 4)) @ mixed, draw.normal(size=(120, 4)) * 0.8 + 6],
        "alike": np.ones((40, 4)),
        "single": np.zeros((1, 4)),
    }
    rows = [(name, row.tolist()) for name, x in groups.items() for row in x]
    found = outliers.robust_estimates(spark.createDataFrame(rows, "group string, x array<double>").repartition(5)).collect()
    assert sorted(r.group for r in found) == sorted(groups)
    for r in found:
        x = groups[r.group]
        if len(x) > 6:
            # Starts differ, so the last few hundredths may.
            assert r.determinant <= plain_determinant(x, 50) + 0.05, r.group
        assert np.all(np.isfinite(r.inverse))


def test_each_class_backs_off_by_its_own_weight(spark):
    # Documents with each bigram, toxic and ordinary, of 1,000 in either class.
    bigrams = {(10, 20): (400, 20), (10, 21): (10, 300), (10, 22): (0, 200), (11, 20): (300, 0)}
    single = {20: (700, 20), 21: (10, 300), 22: (0, 200)}
    rows = [(*k, *v) for k, v in bigrams.items()] + [(toxicity.ANY, k, *v) for k, v in single.items()]
    model = toxicity._model(spark.createDataFrame(rows, "before long, after long, t long, o long"), {"t": 1000, "o": 1000})

    d = toxicity.DISCOUNT
    kinds = {w: [sum(c[i] > 0 for (_, after), c in bigrams.items() if after == w) for i in (0, 1)] for w in single}

    def chance(before: int, after: int, i: int) -> float:
        every = [sum(k[j] for k in kinds.values()) for j in (0, 1)]
        shared = sum(kinds[after]) / sum(every)
        own = (max(kinds[after][i] - d, 0) + d * sum(k[i] > 0 for k in kinds.values()) * shared) / every[i]
        counts = [c[i] for (b, _), c in bigrams.items() if b == before]
        if not sum(counts):
            return own
        return max(bigrams[before, after][i] - d, 0) / sum(counts) + d * sum(c > 0 for c in counts) / sum(counts) * own

    for i in (0, 1):
        assert abs(sum(chance(10, after, i) for after in single) - 1) < 1e-12
    keys, ratios = model.pairs
    found = dict(zip(keys.tolist(), ratios, strict=True))
    for before, after in bigrams:
        key = toxicity.pair_key(np.array([before]), np.array([after]))[0]
        assert abs(found[int(key)] - np.log(chance(before, after, 0) / chance(before, after, 1))) < 1e-9


def test_joins_do_not_repeat_the_bigrams_of_telling_words(spark, monkeypatch):
    # Word 10 starts 500 bigrams, of which one tells the classes apart.
    counts = {1000: (400, 0)} | {1001 + i: (1, 1) for i in range(500)}
    rows = [(before, word, *count) for before in (10, toxicity.ANY) for word, count in counts.items()]
    counts = spark.createDataFrame(rows, "before long, after long, t long, o long")
    found, join = [], type(counts).join

    def counted(*args, **kwargs):
        found.append(join(*args, **kwargs))
        return found[-1]

    monkeypatch.setattr(type(counts), "join", counted)
    model = toxicity._model(counts, {"t": 1000, "o": 1000})
    assert len(model.pairs[0]) == len(model.words[0]) == 1
    assert max(df.count() for df in found) == 1
