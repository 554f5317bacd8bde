"""Top-k search against scores of all pairs, over small made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import search


def brute_force(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    want = []
    for q in vectors:
        if q % 5 == 0:
            best = sorted((-dot(vectors[q], v), i) for i, v in vectors.items() if i != q)[:k]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(want)


@pytest.mark.parametrize("k", [1, 5, 1000])
def test_answers_are_those_of_all_pairs(spark, k):
    rng = random.Random(k)
    rows = [(i, [rng.gauss(0, 1) for _ in range(12)]) for i in range(-40, 300)]
    rows += [(1000 + i, rows[7][1]) for i in range(30)]  # ties
    rows += [(2000, [0.0] * 12), (2005, []), (2010, [1e4] + [0.5] * 3), (2015, [3.0] * 20)]
    odd = [(None, rows[0][1]), (3000, None), (3005, [1.0, None]), (3010, [math.nan]), (3015, [1.0, math.inf]), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, e array<double>").repartition(3)
    got = search.top_k(table.select("vec_id", search.scaled(F.col("e")).alias("vector")), F.col("vec_id") % 5 == 0, k)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    want = brute_force({i: [math.floor(256 * x) for x in e] for i, e in rows}, k)
    assert sorted(tuple(r) for r in got.collect()) == want


def test_bounds_leave_few_rows_and_lose_none():
    rng = np.random.default_rng(2)
    vectors = np.floor(256 * rng.normal(0, 0.125, (5000, 64))).astype(np.int64)
    index = search.ImpactIndex(vectors)
    left = []
    for one in range(20):
        other = np.arange(5000) != one
        rows, scores = index.search(vectors[one], 5, other)
        exact = vectors @ vectors[one]
        assert (scores == exact[rows]).all()
        assert set(np.sort(exact[other])[-5:]) == set(np.sort(scores)[-5:])
        left.append(len(rows))
    assert np.mean(left) < 100


def test_no_vectors_and_no_others(spark):
    table = spark.createDataFrame([(5, [1, 2])], "vec_id bigint, vector array<bigint>")
    assert search.top_k(table, F.lit(True), 5).collect() == []
    assert search.top_k(table.limit(0), F.lit(True), 5).collect() == []
