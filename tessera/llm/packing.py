"""Packing of tokenised documents into training sequences of a fixed capacity.

Best-fit decreasing needs to know only how many pieces there are of each
length, and there are at most ``capacity`` lengths. So the placement is
planned on the driver from that histogram, however many documents there are:
pieces of one length are placed by the range, and a segment tree over the
remaining capacities finds the tightest open sequences in logarithmic time.
Spark numbers the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation
from struct import pack as pack_numbers

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.session import checkpoint_root

CAPACITY = 4096
END_ID = 1
PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"

# Numbers of one length are dealt out over this many windows, so a frequent length is no hot key.
_SALTS = 64
# Words whose ids a Python worker remembers from task to task; beyond that it starts afresh.
_REMEMBERED = 1_000_000

_SPECIAL = b"<|"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_MARKS = punctuation.encode()


def _packed(ids: list[int]) -> bytes:
    return pack_numbers(f"<{len(ids)}I", *ids)


class WordIds:
    """Token ids of texts as little-endian 32-bit bytes, remembering the ids of each word.

    The tokenizer must ignore case, take a word of the letters a-z as it stands, and never join tokens across
    ASCII white space or from a letter to a punctuation mark.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: str) -> bytes:
        data = text.encode("utf-8", "replace")
        # The tokenizer's special strings, such as <|endoftext|>, are taken as they stand.
        words = (data if _SPECIAL in data else data.translate(_LOWER)).split()
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > _REMEMBERED:
                self.known.clear()
            self.learn(set(words).difference(self.known))
        return b"".join(map(self.known.__getitem__, words))

    def learn(self, new: set[bytes]) -> None:
        # Marks after a word's last letter have ids of their own.
        stems = {w: stem for w in new if w[-1] in _MARKS and (stem := w.rstrip(_MARKS)) and _SPECIAL not in w}
        stems = {w: stem for w, stem in stems.items() if stem.decode()[-1].isalpha()}
        new.difference_update(stems)
        new.update(part for w, stem in stems.items() for part in (stem, w[len(stem) :]) if part not in self.known)
        tokenize = self.tokenizer.model.tokenize
        plain = {w for w in new if w.isalpha() and w.islower()}
        self.known.update((w, _packed([t.id for t in tokenize(w.decode())])) for w in plain)
        others = list(new.difference(plain))
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        self.known.update((w, _packed(e.ids)) for w, e in zip(others, encoded))
        self.known.update((w, self.known[stem] + self.known[w[len(stem) :]]) for w, stem in stems.items())


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """This process's word ids for a tokenizer file."""
    return WordIds(path)


def _cut(path: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids = word_ids(path)
        end = np.array([end_id], "<u4").tobytes()
        kind = pa.list_(
            pa.struct(
                [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
            )
        )
        for texts in batches:
            rows = []
            for text in texts:
                encoded = ids.encode(text.as_py() or "") + end
                rows.append(
                    [
                        {
                            "piece": k,
                            "start": k * capacity,
                            "length": len(part := encoded[at : at + 4 * capacity]) // 4,
                            "ids_crc32": zlib.crc32(part),
                        }
                        for k, at in enumerate(range(0, len(encoded), 4 * capacity))
                    ]
                )
            yield pa.array(rows, kind)

    return F.arrow_udf(cut, PIECES)


class TightestFit:
    """Segment tree over remaining capacities, to find the smallest one in use that is large enough."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.leaves)

    def mark(self, remaining: int, used: bool) -> None:
        at = remaining + self.leaves
        self.used[at] = used
        while at > 1:
            at //= 2
            self.used[at] = self.used[2 * at] or self.used[2 * at + 1]

    def find(self, least: int) -> int | None:
        at = least + self.leaves
        if not self.used[at]:
            # Up to the first subtree on the right that has a leaf in use, then down its left side.
            while at > 1 and (at % 2 or not self.used[at + 1]):
                at //= 2
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.used[2 * at] else 2 * at + 1
        return at - self.leaves


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where best-fit decreasing places ``counts[length]`` pieces of each length.

    Rows ``(length, rank, sequence, offset, each)``: pieces of that length from number ``rank`` on, up to
    the next row's, go to sequences from ``sequence`` on, ``each`` after another in one sequence from
    ``offset`` on. The rows are sorted. Their number depends on the lengths, not on the counts.
    """
    tree = TightestFit(capacity)
    tree.mark(0, False)
    open_: dict[int, list[tuple[int, int]]] = defaultdict(list)  # remaining -> (first sequence, how many)
    rows, n_sequences = [], 0

    def keep(remaining: int, first: int, n: int) -> None:
        if n and remaining:
            open_[remaining].append((first, n))
            tree.mark(remaining, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            remaining = tree.find(length)
            if remaining is None:
                remaining, first = capacity, n_sequences
                n = -(-left // (capacity // length))
                n_sequences += n
            else:
                first, n = open_[remaining].pop()
                if not open_[remaining]:
                    tree.mark(remaining, False)
            each = remaining // length
            rows.append((length, rank, first, capacity - remaining, each))
            full = min(n, left // each)
            rest = min(left - full * each, each) if full < n else 0
            keep(remaining - each * length, first, full)
            if rest:
                keep(remaining - rest * length, first + full, 1)
            keep(remaining, first + full + bool(rest), n - full - bool(rest))
            rank += full * each + rest
            left -= full * each + rest
    return sorted(rows)


def _place(rows: list[tuple[int, int, int, int, int]]):
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        table = np.array(rows, dtype=np.int64).reshape(-1, 5)
        length, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        # Lengths are few: look up one after another.
        row = np.empty(len(length), dtype=np.int64)
        for one in np.unique(length):
            low, high = np.searchsorted(table[:, 0], [one, one + 1])
            mine = length == one
            row[mine] = low + np.searchsorted(table[low:high, 1], rank[mine], side="right") - 1
        _, first_rank, sequence, offset, each = table[row].T
        nth = rank - first_rank
        return pa.StructArray.from_arrays(
            [pa.array(sequence + nth // each), pa.array(offset + nth % each * length)], ["sequence_id", "offset"]
        )

    return F.arrow_udf(place, "sequence_id bigint, offset bigint")


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``: a place for all tokens of ``docs``.

    A document is the ids that the tokenizer file gives for its whole ``text``, then ``end_id``; a null
    text is empty and so has one token. Only documents longer than ``capacity`` are cut. ``start`` counts
    the document's ids before the piece, ``offset`` those before it in its sequence. Repeated rows and
    repeated or null ids are documents of their own; an empty table gives no rows; other columns are
    ignored.
    """
    checkpoint_root(docs.sparkSession)
    pieces = (
        docs.select("doc_id", F.explode(_cut(tokenizer, capacity, end_id)(F.col("text"))).alias("p"))
        .select("doc_id", "p.*")
        .withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(_SALTS)))
        .checkpoint()
    )
    counts = pieces.groupBy("length", "salt").agg(F.count("*").alias("n")).checkpoint()
    lengths = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("n")).collect()}  # at most capacity rows
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    number = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32"))
    placed = (
        pieces.withColumn("rank", number - 1)
        .join(F.broadcast(counts), ["length", "salt"])  # at most capacity times _SALTS rows
        .withColumn("place", _place(plan(lengths, capacity))(F.col("length"), F.col("rank") + F.col("base")))
    )
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
