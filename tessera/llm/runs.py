"""Periodic runs: stretches of text that repeat one passage over and over, as looping generators write them.

A run of period q and length L has L - q words that are equal to the word q places later. For every range of
periods there is a least such overlap, and each run holds two equal k-grams of that length q words apart.
So an index of the k-grams of a document gives seeds, pairs of a k-gram and its next occurrence, and each seed
is extended along its diagonal, the places with one lag between them. A table of how far each lag is covered
keeps the later seeds of a run from being extended again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run has so many words at least, and so many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3

RUN = "struct<start:bigint,length:bigint,period:bigint>"

# Words of several texts that are indexed at once.
_BLOCK_WORDS = 500_000
_RANDOM = np.random.default_rng(3)
_ODD = _RANDOM.integers(1 << 63, size=3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HALF = np.uint64(32)


def period_ranges(most: int) -> Iterator[tuple[int, int, int]]:
    """``(first, last, k)``: ranges that cover the periods up to ``most``, and the overlap that their runs have.

    ``k`` is never less than ``last``. With that, the next occurrence of a k-gram inside a run is one period
    away: a nearer one would give the run a smaller period.
    """
    first = 1
    while first <= most:
        k = min(max(LEAST_WORDS - q, (LEAST_PERIODS - 1) * q) for q in range(first, first + LEAST_WORDS))
        yield first, k, k
        first = k + 1


def _joined(grams: np.ndarray, *shifts: int) -> np.ndarray:
    """Hashes of longer k-grams from those that begin at the given places in them."""
    n = len(grams) - shifts[-1]
    total = np.zeros(max(n, 0), np.uint64)
    for shift, odd in zip(shifts, _ODD):
        part = grams[shift : shift + len(total)] * odd
        total = (total ^ part ^ (part >> _HALF)) * _ODD[0]
    return total ^ (total >> _HALF)


def seeds(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first, places, lags)`` for each range of periods: k-grams whose next occurrence is a period away.

    ``words`` numbers the words of one text, or of several with a number of its own between any two.
    """
    grams, width, places = words.astype(np.uint64) * _ODD[0], 1, np.arange(len(words))
    for first, last, k in period_ranges(longest // LEAST_PERIODS):
        while width < k:
            step = min(width, k - width)
            # At most three pieces, the last of which ends where the new gram ends.
            shifts = (0, step) if k <= 2 * width else (0, width, min(2 * width, k - width))
            grams, width = _joined(grams, *shifts), width + shifts[-1]
        places = places[places < len(grams)]
        order = places[np.argsort(grams[places], kind="stable")]
        again = grams[order[:-1]] == grams[order[1:]]
        here, lags = order[:-1][again], (order[1:] - order[:-1])[again]
        near = (lags >= first) & (lags <= last)
        sort = np.argsort(here[near])
        yield first, here[near][sort], lags[near][sort]
        # Where a longer gram occurs again a period later, these shorter ones begin both.
        close = lags <= longest // LEAST_PERIODS
        places = np.union1d(here[close], here[close] + lags[close])
        if not len(places):
            return


def _agreeing(words: np.ndarray, at: int, lag: int) -> int:
    """How many words from ``at`` on equal the word ``lag`` places later."""
    done, step = 0, 64
    while True:
        later = words[at + lag + done : at + lag + done + step]
        differ = words[at + done : at + done + len(later)] != later
        if differ.any():
            return done + int(differ.argmax())
        done += len(later)
        if len(later) < step:
            return done
        step *= 2


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs, sorted; ``longest`` bounds the number of words of a text."""
    found = []
    for _, places, lags in seeds(words, longest):
        covered: dict[int, int] = {}
        for at, lag in zip(places.tolist(), lags.tolist()):
            if at < covered.get(lag, 0):
                continue
            # Any earlier word of the run would have been a seed itself.
            agreeing = _agreeing(words, at, lag)
            covered[lag] = at + agreeing
            if agreeing + lag >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                found.append((at, agreeing + lag, lag))
    return sorted(found)


def _collapsed(split: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run repeats."""
    if not runs:
        return b" ".join(split)
    kept = np.ones(len(split), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join([split[k] for k in np.flatnonzero(kept).tolist()])


def _block(texts: list[list[bytes]]) -> Iterator[dict]:
    """The result for each of several texts, given as words."""
    numbers: dict[bytes, int] = defaultdict(count(len(texts)).__next__)
    ids = [k for nth, split in enumerate(texts) for k in (*map(numbers.__getitem__, split), nth)]
    sizes = [len(split) for split in texts]
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    begins = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64) + 1)])
    found = find_runs(np.array(ids, np.int64), max(sizes, default=0))
    owners = np.searchsorted(begins, [r[0] for r in found], side="right") - 1
    for owner, (start, length, period) in zip(owners.tolist(), found):
        runs[owner].append((start - int(begins[owner]), length, period))
    for split, mine in zip(texts, runs):
        yield {
            "n_words": len(split),
            "runs": [{"start": s, "length": n, "period": p} for s, n, p in mine],
            "collapsed": _collapsed(split, mine).decode("utf-8", "replace"),
        }


def _find(texts: pa.Array) -> pa.Array:
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    rows, waiting, size = [], [], 0
    for text in texts:
        split = (text.as_py() or "").encode("utf-8", "replace").split()
        waiting.append(split)
        size += len(split)
        if size >= _BLOCK_WORDS:
            rows += _block(waiting)
            waiting, size = [], 0
    rows += _block(waiting)
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("runs", pa.list_(kind)), ("collapsed", pa.string())]))


def periodic_runs(text: Column) -> Column:
    """Struct of the number of words, the runs, and the text with each run reduced to its first period.

    Words are separated by ASCII white space and numbered from 0; the collapsed text joins them by single
    spaces. A run is as long as it can be, has 24 words and three periods at least, and its period is the
    smallest. Runs are sorted by start, then period, and may overlap. A null or empty text has no words.
    """
    return F.arrow_udf(_find, f"struct<n_words:bigint,runs:array<{RUN}>,collapsed:string>")(text)


def _strongest(runs: pa.Array) -> pa.Array:
    best = []
    for mine in runs.to_pylist():
        key = lambda r: (-Fraction(r["length"], r["period"]), r["start"], r["period"])
        best.append(min(mine, key=key) if mine else None)
    return pa.array(best, runs.type.value_type)


def strongest(runs: Column) -> Column:
    """The run with the most periods, the earliest of several, then that of the smallest period; null if none."""
    return F.arrow_udf(_strongest, RUN)(runs)


def listed(runs: Column) -> Column:
    """A line ``start,length,period`` for each run."""
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return F.array_join(F.transform(runs, line), "")
