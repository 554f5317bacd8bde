"""Document fingerprints from content-defined chunks.

A text is cut where a rolling gear hash of its bytes meets a mask, so an edit
changes the chunks around it and no others. Cuts are rarer before the normal
size and more frequent after it, which keeps sizes close together. The
fingerprint is the set of chunk digests with their lengths, and the share of a
text's length whose chunks another text has too measures containment.
"""

from __future__ import annotations

import base64
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

LEAST, NORMAL, MOST = 8, 32, 128
# A cut needs this many leading zero bits in the hash: before and after the normal size.
STRICT_BITS, LOOSE_BITS = 6, 4

_LENGTH = np.uint64(0xFFFF)


def _gear() -> np.ndarray:
    """A random-looking number for each byte, by a multiplicative rule."""
    x = np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((x ^ (x >> np.uint64(27))) >> np.uint64(32)).astype(np.uint32)


GEAR = _gear()


def rolling_hash(data: bytes) -> np.ndarray:
    """Gear hash over the last 32 bytes at each position; windows double in size from step to step."""
    h = GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8, 16):
        h[width:] += h[:-width] << np.uint32(width)
    return h


def cuts(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``."""
    n = len(data)
    if n <= LEAST:
        return [n] if n else []
    h = rolling_hash(data)
    loose = np.flatnonzero(h < 1 << (32 - LOOSE_BITS))
    strict = loose[h[loose] < 1 << (32 - STRICT_BITS)].tolist()
    loose = loose.tolist()
    strict.append(n + MOST)
    loose.append(n + MOST)
    ends, start, i, j = [], 0, 0, 0
    while start < n:
        i = bisect_left(strict, start + LEAST - 1, i)
        end = strict[i] + 1
        if end > start + NORMAL:
            j = bisect_left(loose, start + NORMAL, j)
            end = min(loose[j] + 1, start + MOST, n)
        ends.append(end)
        start = end
    return ends


def chunk_set(text: str) -> np.ndarray:
    """Sorted numbers, one for each distinct chunk: 48 bits of its digest, then 16 bits of its length."""
    data = text.encode("utf-8", "surrogatepass")
    found, start = set(), 0
    for end in cuts(data):
        found.add(xxh3_64_intdigest(data[start:end]) & ~0xFFFF | end - start)
        start = end
    return np.sort(np.fromiter(found, np.uint64, len(found)))


def _contained(one: np.ndarray, other: np.ndarray) -> float:
    if not len(one):
        return float(not len(other))
    shared = np.intersect1d(one, other, assume_unique=True)
    return float((shared & _LENGTH).sum()) / float((one & _LENGTH).sum())


def _unpack(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), "<u8")


def fingerprint(text: Column) -> Column:
    """The whole text's chunk set as a string. Equal texts have equal ones; a null text counts as empty."""

    def of(texts: pa.Array) -> pa.Array:
        return pa.array([base64.b64encode(chunk_set(t.as_py() or "").astype("<u8").tobytes()).decode() for t in texts], pa.string())

    return F.arrow_udf(of, "string")(text)


def containment(one: Column, other: Column) -> Column:
    """Share, from 0 to 1, of the length of the first fingerprint's chunks that the second has too.

    An empty text is contained in an empty one only.
    """

    def of(ones: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array([_contained(_unpack(a.as_py()), _unpack(b.as_py())) for a, b in zip(ones, others)], pa.float64())

    return F.arrow_udf(of, "double")(one, other)
