"""Periodic runs against every stretch of small made-up texts."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Each maximal stretch whose smallest period occurs three times, by trying every period at every place."""
    found, n = [], len(words)
    for period in range(1, n // 3 + 1):
        at = 0
        while at < n - period:
            end = at
            while end < n - period and words[end] == words[end + period]:
                end += 1
            stretch = words[at : end + period]
            smaller = lambda: any(all(a == b for a, b in zip(stretch, stretch[q:])) for q in range(1, period))
            if len(stretch) >= max(24, 3 * period) and not smaller():
                found.append((at, len(stretch), period))
            at = end + 1
    return sorted(found)


def made_up_words(rng: random.Random) -> list[str]:
    """Words of a small vocabulary with loops, loops of loops, and loops beside each other."""
    some = lambda n, kinds: [f"w{rng.randrange(kinds)}" for _ in range(n)]
    words = some(rng.randint(0, 30), 40)
    for _ in range(rng.randint(0, 3)):
        unit = some(rng.randint(1, 60), rng.choice([1, 2, 3, 50]))
        if rng.random() < 0.3:
            unit = unit[:9] * rng.randint(1, 6) + some(1, 5)
        words += (unit * rng.randint(2, 12))[: rng.randint(1, 400)] + some(rng.randint(0, 5), 3)
    return words


def test_runs_are_those_of_every_period_and_place():
    rng = random.Random(4)
    total = 0
    for _ in range(300):
        words = made_up_words(rng)
        numbers = np.unique(np.array(words or ["x"]), return_inverse=True)[1][: len(words)]
        want = all_runs(words)
        assert runs.find_runs(numbers, len(words)) == want
        total += len(want)
    assert total > 200


def test_texts_lose_repetitions_and_nothing_else(spark, monkeypatch):
    monkeypatch.setattr(runs, "_BLOCK_WORDS", 700)
    rng = random.Random(5)
    texts = [made_up_words(rng) for _ in range(60)]
    texts += [texts[7], texts[7], ["é"] * 24, ["é"] * 23, ["x"] * 30_000]
    rows = [(k, "\t ".join(words)) for k, words in enumerate(texts)] + [(None, None), (-1, ""), (-2, " \n "), (-3, "a b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(2)
    found = docs.select("*", runs.periodic_runs(F.col("text")).alias("f")).withColumn("best", runs.strongest(F.col("f.runs")))
    got = found.withColumn("lines", runs.listed(F.col("f.runs"))).collect()
    assert len(got) == len(rows)
    for r in got:
        words = (r.text or "").replace("\t", "").replace("\n", "").split(" ")
        words = [w for w in words if w]
        want = all_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        assert [tuple(x) for x in r.f.runs] == want
        assert r.lines == "".join(f"{s},{n},{p}\n" for s, n, p in want)
        gone = {k for s, n, p in want for k in range(s + p, s + n)}
        assert (r.f.n_words, r.f.collapsed) == (len(words), " ".join(w for k, w in enumerate(words) if k not in gone))
        best = sorted(want, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]))
        assert (tuple(r.best) if r.best else None) == (best[0] if best else None)


def test_no_rows(spark):
    assert spark.createDataFrame([], "text string").select(runs.periodic_runs(F.col("text"))).collect() == []
