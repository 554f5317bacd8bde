"""Merkle manifests against trees built by sorting, over small made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest

ROWS = "lang string, doc_id bigint, text string, place string"


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``nodes``, and for each the siblings on its way up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            run = place // 8 * 8
            beside[k] += nodes[run:place] + nodes[place + 1 : run + 8]
        nodes = [h("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)]
        at = [place // 8 for place in at]
    return nodes[0], beside


def leaf_of(row: tuple) -> str:
    texts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row]
    return h("".join(texts))


@pytest.mark.parametrize("copied", [10_000, 0])
def test_proofs_are_those_of_sorted_trees(spark, monkeypatch, copied):
    monkeypatch.setattr(manifest, "MOST_COPIED_GROUPS", copied)
    rows = [("en", k * k % 1009 - 300, f"text {k}", "x") for k in range(1, 505)]
    rows += [(None, k, None, None) for k in (-(1 << 63), 5, (1 << 63) - 1)] + [("", 7, "", "x"), ("é", 1, "É", "x")]
    rows += [(f"l{k}", k, "one", "x") for k in range(9)] + [("de", k, "nine", "x") for k in range(9)]
    rows = list({(r[0], r[1]): r for r in rows}.values())
    # A repeated row, a second text under one id, and a row without an id.
    odd = [rows[0], ("en", rows[1][1], "another text", "x"), ("en", None, "no id", "x")]
    docs = spark.createDataFrame(rows + odd, ROWS).repartition(3)
    leaves = docs.withColumn("leaf", manifest.leaf(*[F.col(c) for c in docs.columns]))
    proven = manifest.with_proofs(leaves, "lang", "doc_id", "leaf", out="tree")
    assert proven.columns == [*docs.columns, "leaf", "tree"]
    got = proven.select(
        "*", manifest.siblings(F.col("tree.path")).alias("s"), manifest.folded(F.col("leaf"), F.col("tree.path")).alias("top")
    ).collect()
    assert len(got) == len(rows) + 3

    by_lang: dict = {}
    for r in rows + odd[:2]:
        mine = by_lang.setdefault(r[0], {})
        mine[r[1]] = min(mine.get(r[1], "z"), leaf_of(r))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: climb([by_lang[x][k] for k in sorted(by_lang[x])]) for x in langs}
    root, above = climb([trees[x][0] for x in langs])
    wrong = 0
    for r in got:
        assert r.leaf == leaf_of((r.lang, r.doc_id, r.text, r.place))
        if r.doc_id is None:
            assert (r.tree, r.s, r.top) == (None, None, None)
            continue
        nth = sorted(by_lang[r.lang]).index(r.doc_id)
        assert (r.tree.subroot, r.tree.root) == (trees[r.lang][0], root)
        assert r.s == "".join(trees[r.lang][1][nth] + above[langs.index(r.lang)])
        assert (r.top == root) == (r.leaf == by_lang[r.lang][r.doc_id])
        wrong += r.top != root
    assert wrong == 1


def test_one_row_and_none(spark):
    one = spark.createDataFrame([("en", 4, "ab")], "lang string, doc_id bigint, leaf string")
    (r,) = manifest.with_proofs(one, "lang", "doc_id", "leaf").collect()
    assert (r.proof.subroot, r.proof.root, r.proof.path) == ("ab", "ab", [])
    assert manifest.with_proofs(one.limit(0), "lang", "doc_id", "leaf").collect() == []


def test_borders_between_values_count(spark):
    pairs = [("ab", "c"), ("a", "bc"), (None, "abc"), ("", "abc"), ("-", "abc"), ("abc", None)]
    found = spark.createDataFrame(pairs, "a string, b string").select(manifest.leaf(F.col("a"), F.col("b")))
    assert len({r[0] for r in found.collect()}) == len(pairs)
