"""Removal of passages that already occur earlier in a corpus.

A passage is a repeat when it is an internal node, at least a window deep, of
the suffix tree over the corpus's words. Each window starts or contains a
position that its own words choose (the least hash among its short runs of
words), so equal windows choose alike and only the suffixes from those
positions are needed. They are grouped by prefix: a prefix that occurs once
leads to no internal node and goes no further, and one with too many suffixes
for a task's memory is lengthened. Each task builds the subtrees of its
prefixes level by level, also to the left of the prefix, and reports all but
the earliest occurrence of every window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WINDOW = 20
PREFIX = 6
#: Occurrences of a prefix beyond which its suffixes are told apart by a whole window.
MANY = 20_000
#: Suffixes whose subtrees a task builds at a time.
CHUNK = 30_000
#: Windows after frequent prefixes whose earliest place a task remembers; beyond that it starts afresh.
REMEMBERED = 200_000

_REACH = WINDOW - PREFIX
_RANDOM = np.random.default_rng(2)
_ODD = _RANDOM.integers(1 << 63, size=PREFIX, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUE = _RANDOM.integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C17
_IN_WORD = np.array([b not in b" \t\n\r\x0b\x0c" for b in range(256)], np.int8)
_HALF = np.uint64(32)
_NO_ID = -(1 << 63)

SUFFIXES = "prefix bigint, key bigint, text_hash bigint, position int, until int, left binary, right binary"
RANGES = "key bigint, text_hash bigint, first int, until int"


def _signed(number: int) -> int:
    return number - (number >> 63 << 64)


def words(text: str) -> list[bytes]:
    """Runs without ASCII white space."""
    return text.encode("utf-8", "surrogatepass").split()


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    """The first ``2 ** bits`` powers of a number, as far as 64 bits hold them."""
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in an array of bytes: a polynomial over the word, from differences of sums."""
    edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=np.int8(0), append=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    bits = max(20, len(data).bit_length())
    np.cumsum(_VALUE[data] * _powers(_BASE, bits)[: len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), bits)[starts]
    return starts, hashes ^ (hashes >> _HALF)


def chosen(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many places the windows of each text choose, the places, and a hash of the prefix at each.

    A place is a number: the position, then in five bits each how far before it the first window that chose
    it starts, and how many windows did.
    """
    starts, hashes = word_hashes(np.frombuffer(b" ".join(texts), np.uint8))
    if len(hashes) < WINDOW:
        return np.zeros(len(texts), np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    n = len(hashes) - PREFIX + 1
    runs = np.zeros(n, np.uint64)
    for k in range(PREFIX):
        part = hashes[k : k + n] * _ODD[k]
        runs += part ^ (part >> _HALF)
    runs *= _ODD[0]
    runs ^= runs >> _HALF
    # The first least run of each window, from those of shorter windows.
    least, where, width = runs, np.arange(n), 1
    while width < _REACH + 1:
        step = min(width, _REACH + 1 - width)
        later = least[step:] < least[:-step]
        least = np.where(later, least[step:], least[:-step])
        where = np.where(later, where[step:], where[:-step])
        width += step
    # Windows across two texts are none.
    firsts = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    whole = np.repeat(firsts[1:], np.diff(firsts))[: len(where)] >= np.arange(len(where)) + WINDOW
    window, where = np.flatnonzero(whole), where[whole]
    new = np.flatnonzero(np.diff(where, prepend=-1))
    positions, windows = where[new], np.diff(new, append=len(where))
    text = np.searchsorted(firsts, positions, side="right") - 1
    places = positions - firsts[text] << 10 | positions - window[new] << 5 | windows
    return np.bincount(text, minlength=len(texts)), places, runs[positions]


def _prefixes(texts: pa.Array) -> pa.Array:
    counts, places, prefixes = [], [], []
    part, size = [], 0
    for k, text in enumerate(texts):
        part.append(text.as_py().encode("utf-8", "surrogatepass"))
        size += len(part[-1])
        if size > 1 << 19 or k == len(texts) - 1:
            for total, new in zip((counts, places, prefixes), chosen(part)):
                total.append(new)
            part, size = [], 0
    if not counts:
        return pa.array([], pa.list_(pa.struct([("prefix", pa.int64()), ("place", pa.int64())])))
    columns = [pa.array(np.concatenate(prefixes).view(np.int64)), pa.array(np.concatenate(places))]
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, ["prefix", "place"]))


def suffixes_of(
    key: int, text: str, places: list[tuple[int, bool]], earliest: dict[bytes, tuple[int, int]]
) -> Iterator[tuple]:
    """Rows of :data:`SUFFIXES` for places in a text and whether their prefixes are too frequent.

    A suffix comes with the words of the windows that chose its position. If they are the same as at an
    earlier place, the windows there are repeats already; such rows are ranges of words. So are windows after
    frequent prefixes that this task has met at an earlier place, which ``earliest`` remembers: of a passage
    in very many documents, each task passes on a few occurrences only.
    """
    split = words(text)
    text_hash = _signed(xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")))
    seen, local = set(), []

    def repeat(first: int, end: int) -> None:
        if local and first <= local[-1][1]:
            local[-1][1] = max(end, local[-1][1])
        else:
            local.append([first, end])

    for place, many in sorted(set(places)):
        at, n = place >> 10, place & 31
        start = at - (place >> 5 & 31)
        until = start + n - 1 + WINDOW
        if until > len(split):  # of another text with this key
            continue
        left, right = b" ".join(reversed(split[start:at])), b" ".join(split[at:until])
        if (left, right) in seen:
            repeat(start, until)
            continue
        seen.add((left, right))
        if not many:
            prefix = _signed(xxh3_64_intdigest(b" ".join(split[at : at + PREFIX])))
            yield prefix, key, text_hash, at, None, left, right
            continue
        for one in range(start, start + n):
            window = b" ".join(split[one : one + WINDOW])
            if earliest.setdefault(window, (key, one)) < (key, one):
                repeat(one, one + WINDOW)
                continue
            earliest[window] = key, one
            yield _signed(xxh3_64_intdigest(window)), key, text_hash, one, None, b"", window
    for start, until in local:
        yield key, key, text_hash, start, until, None, None


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in SUFFIXES.split(", "))])
    earliest: dict[bytes, tuple[int, int]] = {}
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            rows = []
            for key, text, places in zip(*(c[start : start + 200].to_pylist() for c in batch.columns)):
                rows += suffixes_of(key, text, [(p["place"], p["many"]) for p in places], earliest)
                if len(earliest) > REMEMBERED:
                    earliest.clear()
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _levels(nodes: np.ndarray, codes: np.ndarray) -> list[np.ndarray]:
    """The tree node of each row after 0, 1, 2... words."""
    levels = [nodes]
    for column in codes.T:
        nodes = np.unique(nodes * (codes.max() + 1) + column, return_inverse=True)[1]
        levels.append(nodes)
    return levels


def repeated(prefixes: np.ndarray, order: np.ndarray, lefts: list[bytes], rights: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """First word and end, relative to the prefix, of the repeated windows over each suffix; equal if there are none.

    ``order`` numbers the places of the suffixes in the corpus, and the suffixes are sorted by it.
    """
    numbers: dict[bytes, int] = {}

    def coded(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        codes, sizes = np.zeros((len(texts), width), np.int64), np.zeros(len(texts), np.int64)
        for row, text in enumerate(texts):
            found = [numbers.setdefault(w, len(numbers) + 1) for w in text.split()]
            codes[row, : len(found)] = found
            sizes[row] = len(found)
        return codes, sizes

    (left, n_left), (right, n_right) = coded(lefts, _REACH), coded(rights, WINDOW)
    groups = np.unique(prefixes, return_inverse=True)[1]
    to_right, to_left = _levels(groups, right), _levels(np.zeros(len(groups), np.int64), left)
    first, until = np.full(len(groups), WINDOW), np.full(len(groups), -WINDOW)
    for before in range(_REACH + 1):
        node = to_right[WINDOW - before] * (len(groups) + 1) + to_left[before]
        whole = (n_left >= before) & (n_right >= WINDOW - before)
        rows = np.flatnonzero(whole)
        _, earliest, same = np.unique(node[rows], return_index=True, return_inverse=True)
        later = rows[order[rows] > order[rows[earliest]][same]]
        first[later] = np.minimum(first[later], -before)
        until[later] = np.maximum(until[later], WINDOW - before)
    return first, np.maximum(until, first)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated words, from suffixes sorted by prefix, document and position."""

    def ranges(rows: list[tuple], old: int) -> pa.RecordBatch:
        """For the rows from number ``old`` on."""
        direct = [r[1:5] for r in rows[old:] if r[5] is None]
        places = [(r[1], r[3]) for r in rows]
        number = {place: k for k, place in enumerate(sorted(set(places)))}
        order = np.array([number[p] for p in places], np.int64)
        at = [k for k in np.argsort(order, kind="stable").tolist() if rows[k][5] is not None]
        if at:
            prefixes = np.array([rows[k][0] for k in at], np.int64)
            found = repeated(prefixes, order[at], [rows[k][5] for k in at], [rows[k][6] for k in at])
            for k, first, until in zip(at, *(f.tolist() for f in found)):
                if first < until and k >= old:
                    direct.append((rows[k][1], rows[k][2], rows[k][3] + first, rows[k][3] + until))
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        columns = [pa.array([r[i] for r in direct], kind) for i, kind in enumerate(kinds)]
        return pa.RecordBatch.from_arrays(columns, ["key", "text_hash", "first", "until"])

    rows: list[tuple] = []
    old = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if len(rows) >= CHUNK:
                if row[0] != rows[-1][0]:
                    yield ranges(rows, old)
                    rows, old = [], 0
                elif len(rows) >= 2 * CHUNK + MANY:
                    # Only whole windows are this many: the first of them speaks for all.
                    yield ranges(rows, old)
                    rows = [next(r for r in rows if r[0] == row[0])]
                    old = 1
            rows.append(row)
    yield ranges(rows, old)


def keep(text: str, ranges: list[tuple[int, int, int]]) -> tuple[int, int, str]:
    """Number of words, of those in ranges for this text, and the others joined by one space."""
    split = words(text)
    gone = np.zeros(len(split), bool)
    if ranges:
        text_hash = _signed(xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")))
        for of, first, until in ranges:
            if of == text_hash:
                gone[first:until] = True
    left = [split[k] for k in np.flatnonzero(~gone)] if gone.any() else split
    return len(split), len(split) - len(left), b" ".join(left).decode("utf-8", "surrogatepass")


def _keep(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    rows = [
        keep(t.as_py(), [(r["text_hash"], r["first"], r["until"]) for r in found.as_py() or ()])
        for t, found in zip(texts, ranges)
    ]
    return pa.StructArray.from_arrays(
        [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))],
        ["n_words", "n_removed", "kept"],
    )


def _keyed(docs: DataFrame) -> DataFrame:
    # The key is never null, so that both joins below read one and the same shuffle of the texts.
    key: Column = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID))
    return docs.select(key.alias("key"), F.coalesce("text", F.lit("")).alias("text"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``, a row for each row of ``docs(doc_id, text)``.

    A window of 20 consecutive words is a repeat if the same words also start earlier: in a document with a
    smaller id, or before in the same one. All words in repeats are removed; ``kept`` is the rest, joined by
    one space. Windows are judged on the input. A null text has no words; null ids count as the smallest;
    rows that repeat an id are one document, so of two that are wholly equal neither is earlier. Other
    columns are ignored.
    """
    docs = _keyed(docs)
    find = F.arrow_udf(_prefixes, "array<struct<prefix:bigint,place:bigint>>")
    posted = docs.select("key", F.explode(find("text")).alias("at")).select("key", "at.*")
    counts = posted.groupBy("prefix").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    places = (
        posted.join(counts, "prefix")
        .groupBy("key")
        .agg(F.collect_list(F.struct("place", (F.col("n") > MANY).alias("many"))).alias("places"))
    )
    suffixes = docs.join(places, "key").select("key", "text", "places").mapInArrow(_suffixes, SUFFIXES)
    ranges = (
        suffixes.repartition("prefix")
        .sortWithinPartitions("prefix", "key", "position")
        .mapInArrow(_subtrees, RANGES)
        .groupBy("key")
        .agg(F.collect_list(F.struct("text_hash", "first", "until")).alias("ranges"))
    )
    kept = F.arrow_udf(_keep, "n_words bigint, n_removed bigint, kept string")
    return docs.join(ranges, "key", "left").select("key", kept("text", "ranges").alias("r")).select(
        F.nullif("key", F.lit(_NO_ID)).alias("doc_id"), "r.*"
    )
