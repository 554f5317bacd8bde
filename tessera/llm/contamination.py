"""Benchmark questions and answers found inside documents.

All runs of ``width`` consecutive words of the benchmark items go into one
Aho-Corasick automaton over word numbers, so a document is read once however
many items there are. The automaton is small for a benchmark of thousands of
items; a larger one is dealt into blocks by ``block_words``, each with an
automaton and a pass of its own, so that memory stays bounded and every item
counts.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

WIDTH = 13
BLOCK_WORDS = 200_000

RESULT = (
    "n_words bigint, hits array<struct<first:bigint,last:bigint>>, "
    "spans array<struct<start:bigint,end:bigint>>, item_ids array<string>"
)

# Words are runs of digits, letters and characters beyond ASCII; A-Z count as a-z.
_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words(text: str) -> list[bytes]:
    """The normalised words of a text."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split()


def _automaton(items: list[tuple[str, str]], width: int) -> tuple[dict[bytes, int], ahocorasick.Automaton | None]:
    """Word numbers from 1, and the automaton whose values are (words in the window, item ids)."""
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
    for item_id, text in items:
        ids = [numbers.setdefault(w, len(numbers) + 1) for w in words(text)]
        for start in range(max(1, len(ids) - width + 1) if ids else 0):
            owners[tuple(ids[start : start + width])].add(item_id)
    if not owners:
        return numbers, None
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for window, ids in owners.items():
        automaton.add_word(window, (len(window), tuple(ids)))
    automaton.make_automaton()
    return numbers, automaton


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _spans(text: str, hits: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Code point offsets in the original text of ranges of words."""
    if not hits:
        return []
    at = [m.span() for m in _WORD.finditer(text)]
    return [{"start": at[first][0], "end": at[last][1]} for first, last in hits]


def _scan(items: list[tuple[str, str]], width: int):
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        numbers, automaton = _automaton(items, width)
        kind = pa.struct(
            [
                ("n_words", pa.int64()),
                ("hits", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ("item_ids", pa.list_(pa.string())),
            ]
        )
        for texts, before in batches:
            rows = []
            for text, found in zip(texts, before):
                text, found = text.as_py() or "", found.as_py()
                sequence = tuple(map(numbers.get, words(text), repeat(0)))
                ranges = [(h["first"], h["last"]) for h in found["hits"]] if found else []
                ids = set(found["item_ids"]) if found else set()
                if sequence and automaton:
                    for last, (length, owners) in automaton.iter(sequence):
                        ranges.append((last - length + 1, last))
                        ids.update(owners)
                ranges = _merged(ranges)
                rows.append(
                    {
                        "n_words": len(sequence),
                        "hits": [{"first": a, "last": b} for a, b in ranges],
                        "spans": _spans(text, ranges),
                        "item_ids": sorted(ids),
                    }
                )
            yield pa.array(rows, kind)

    # Not deterministic for the optimizer: a filter on the result must not run the scan a second time.
    return F.arrow_udf(scan, RESULT).asNondeterministic()


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    out: str = "found",
    width: int = WIDTH,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``docs`` with the struct ``out``: what each whole ``text`` holds of the items in ``benchmark``.

    Fields: ``n_words``; ``hits``, merged ranges of word numbers (from 0, last included) inside any
    occurring window; ``spans``, the same ranges as code point offsets of the original text;
    ``item_ids``, the ids as strings of the items with occurring windows, sorted. A window is ``width``
    consecutive words of an item, or all of a shorter item. Items without words, or with a null text,
    match nothing; a null item id counts as "null"; repeated items count once; a null document text has
    no words. Other columns stay as they are, except that one named ``out`` is replaced.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("id"), "text").where(
        F.col("text").isNotNull()
    )
    # Half of the characters bounds the words.
    size = items.agg(F.sum(F.length("text") / 2 + 1)).first()[0] or 0
    blocks = max(1, math.ceil(size / (3 * block_words)))
    docs = docs.withColumn(out, F.lit(None).cast(f"struct<{RESULT.replace(' bigint', ':bigint').replace(' array', ':array')}>"))
    for block in range(blocks):
        if block:  # one automaton in memory at a time
            checkpoint_root(docs.sparkSession)
            docs = docs.checkpoint()
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).distinct().collect()
        docs = docs.withColumn(out, _scan([tuple(r) for r in rows], width)(F.col("text"), F.col(out)))
    return docs


def n_hit(found: Column) -> Column:
    """Words inside any occurrence."""
    return F.aggregate(found["hits"], F.lit(0).cast("bigint"), lambda n, h: n + h["last"] - h["first"] + 1)


def contaminated(found: Column) -> Column:
    """Whether a twentieth of the words or more, and at least one, lies in occurrences."""
    return (n_hit(found) > 0) & (20 * n_hit(found) >= found["n_words"])
