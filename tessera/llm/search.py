"""Exact top-k search by inner product over an impact-ordered index.

Vectors of whole numbers are dealt into blocks. The index of a block lists, for each dimension and each level of
its quantised components, the vectors that have it: a posting segment, whose impact is the most that it can add
to a score. A query takes the segments in descending order of impact. What a vector has been given so far, and
the next impact for each dimension that it still lacks, bound its score from above. The search of a block stops
only when these bounds prove that all but few vectors score less than k others; those few are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

#: Vectors of a block at most, on average.
BLOCK = 65_536
LEVELS = 64

# The segments are taken in so many steps of equal numbers of postings, with a test of the bounds after each.
_STEPS = 8
# A block's search may stop when a vector in so many is left, or K_LEFT times k if that is more.
_ONE_IN = 64
_K_LEFT = 4

FOUND = "query_id bigint, vec_id bigint, score bigint"


class ImpactIndex:
    """Posting segments over the rows of a matrix of whole numbers."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        n, width = vectors.shape
        low = vectors.min(initial=0)
        step = (vectors.max(initial=0) - low) // LEVELS + 1
        segment = ((vectors - low) // step + np.arange(width) * LEVELS).T.ravel()
        order = np.argsort(segment, kind="stable")
        starts = np.flatnonzero(np.diff(segment[order], prepend=-1))
        values = vectors.T.ravel()[order]
        self.dimension = order[starts] // max(n, 1)
        self.most, self.least = np.maximum.reduceat(values, starts), np.minimum.reduceat(values, starts)
        self.sizes = np.diff(starts, append=len(order))
        self.postings = np.split(order % max(n, 1), starts[1:])

    def search(self, query: np.ndarray, k: int, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of at least the ``k`` best rows among those marked in ``other``."""
        n, width = self.vectors.shape
        weight = query[self.dimension]
        impact = np.maximum(weight * self.most, weight * self.least).astype(np.float64)
        order = np.argsort(-impact)
        steps = np.searchsorted(np.cumsum(self.sizes[order]), np.arange(1, _STEPS) * (n * width / _STEPS))
        given, lacking = np.zeros(n), np.full(n, width)
        best, few = -np.inf, max(n // _ONE_IN, _K_LEFT * k)
        rows = np.flatnonzero(other)
        for begin, end in zip([0, *steps], [*steps, len(order)]):
            taken = order[begin:end]
            if not len(taken) or len(rows) <= few:
                continue
            posted = np.concatenate([self.postings[s] for s in taken.tolist()])
            given += np.bincount(posted, np.repeat(impact[taken], self.sizes[taken]), n)
            lacking -= np.bincount(posted, minlength=n)
            following = impact[order[end]] if end < len(order) else 0
            bounds = (given + lacking * following)[rows]
            # The k rows that look best give a score that k rows reach.
            leading = rows[np.argpartition(-bounds, k - 1)[:k]]
            best = max(best, (self.vectors[leading] @ query).min())
            rows = rows[bounds >= best]
        return rows, self.vectors[rows] @ query


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _search(k: int):
    def answers(ids: np.ndarray, index: ImpactIndex, batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [[np.zeros(0, np.int64)] * 3]
        width = index.vectors.shape[1]
        queries = _matrix(batch["vector"])
        queries = np.pad(queries, ((0, 0), (0, max(0, width - queries.shape[1]))))[:, :width]
        for one, query in zip(batch["vec_id"].to_pylist(), queries):
            rows, scores = index.search(query, k, ids != one)
            first = np.lexsort((ids[rows], -scores))[:k]
            found.append([np.full(len(first), one), ids[rows[first]], scores[first]])
        columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
        return pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches sorted by block; the vectors of a block come before the queries to it."""
        block, waiting, index, ids = None, [], None, None
        for batch in batches:
            kind = batch["block"].to_numpy() * 2 + batch["asks"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(kind, prepend=-1, append=-1))
            for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                part = batch.slice(begin, end - begin)
                if kind[begin] // 2 != block:
                    block, waiting, index = kind[begin] // 2, [], None
                if kind[begin] % 2 == 0:
                    waiting.append(part)
                    continue
                if index is None and waiting:
                    rows = pa.Table.from_batches(waiting).combine_chunks()
                    ids = rows["vec_id"].to_numpy()
                    index, waiting = ImpactIndex(_matrix(rows["vector"].combine_chunks())), []
                if index is not None:
                    yield answers(ids, index, part)

    return search


def scaled(vector: Column, factor: int = 256) -> Column:
    """Components times ``factor``, rounded down; null if any is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def top_k(vectors: DataFrame, asks: Column, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each vector that ``asks``, the ``k`` others of the highest inner product.

    ``vectors(vec_id, vector)`` holds arrays of whole numbers; scores must stay below 2**53. Equal scores rank by
    ``vec_id``. Rows without an id or a vector take no part; if an id has several vectors, the least one counts.
    The missing components of shorter vectors are zeros. With fewer than ``k`` others, all are listed; an empty
    table gives no rows.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
    known = known.groupBy("vec_id").agg(F.min("vector").alias("vector")).checkpoint()
    blocks = max(spark.sparkContext.defaultParallelism, -(-known.count() // BLOCK))
    places = F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))
    indexed = known.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"), "*")
    queries = known.where(asks).select(F.explode(places).alias("block"), F.lit(True).alias("asks"), "*")
    dealt = indexed.unionByName(queries).repartition(blocks, "block").sortWithinPartitions("block", "asks")
    found = dealt.mapInArrow(_search(k), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
