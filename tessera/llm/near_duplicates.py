"""Near-duplicate documents: components of texts that share three quarters of their word shingles.

Each text has a MinHash signature, and is posted under every pair of coordinate
and value in it. Similar texts collide in almost half of the coordinates, so a
text is looked up only under its rarest pairs; one that has too few pairs in
common with any other text drops out there. What is left falls into small
groups of possible links. Inside a group the short posting lists are merged for
candidates, the long ones are skipped and only compared, and each candidate with
enough collisions is confirmed on the full shingle sets. Texts that are already
connected need no further comparison, so a group of copies gives a spanning
forest of links and never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tessera.operators.graph import connected_components
from tessera.session import checkpoint_root

SHINGLE = 5
COORDINATES = 64
#: Collisions from which on a pair is confirmed. At a similarity of 0.75 a pair has fewer once in 40 million times.
MATCHES = 28
#: Shingles of a group that one task compares at most, two blocks at a time, unless one text has more.
BLOCK_SHINGLES = 2_000_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_RANDOM = np.random.default_rng(1)
_ODD = _RANDOM.integers(1 << 63, size=COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = _RANDOM.integers(1 << 63, size=COORDINATES, dtype=np.uint64)
_PLACE = _RANDOM.integers(1 << 63, size=SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HALF = np.uint64(32)


def words(text: str) -> list[bytes]:
    """Runs without ASCII white space, with A-Z as a-z."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).split()


def shingles(split: list[bytes]) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of five words; of all words together if there are fewer."""
    hashes = np.fromiter(map(xxh3_64_intdigest, split), np.uint64, len(split))
    if not len(hashes):
        return hashes
    width = min(SHINGLE, len(hashes))
    n = len(hashes) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        part = hashes[k : k + n] * _PLACE[k]
        total += part ^ (part >> _HALF)
    total *= _PLACE[0]
    return np.unique(total ^ (total >> _HALF))


def signature(found: np.ndarray) -> np.ndarray:
    """The least value of each coordinate's hash over a set of shingles."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 2048):
        np.minimum(least, (found[start : start + 2048, None] * _ODD + _ADD).min(axis=0), out=least)
    return (least >> _HALF).astype(np.uint32).view(np.int32)


def _sketch(texts: pa.Array) -> pa.Array:
    counts, digests, signatures = [], [], []
    for text in texts:
        split = words(text.as_py() or "")
        found = shingles(split)
        counts.append(len(found))
        digests.append(xxh3_128_digest(b" ".join(split)))
        signatures.append(signature(found))
    flat = np.concatenate(signatures) if signatures else np.zeros(0, np.int32)
    offsets = np.arange(0, len(flat) + 1, COORDINATES, dtype=np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(flat))],
        ["n_shingles", "digest", "signature"],
    )


def sketch(text: Column) -> Column:
    """Struct of the number of shingles, a digest of the words, and the signature of a whole text."""
    return F.arrow_udf(_sketch, "n_shingles bigint, digest binary, signature array<int>")(text)


def possible_groups(texts: DataFrame) -> DataFrame:
    """``(node, group)``: groups such that texts with enough collisions are in one, from ``texts(node, signature)``.

    Ordered by how many texts have them, two signatures with ``MATCHES`` pairs in common share one among the
    first ``COORDINATES - MATCHES + 1`` of each. Pairs that no other text has come first in that order.
    """
    posted = texts.select("node", F.posexplode("signature").alias("place", "value")).select(
        "node", (F.shiftleft(F.col("place").cast("bigint"), 32) + F.col("value")).alias("pair")
    )
    common = posted.groupBy("pair").agg(F.count("*").alias("texts")).where(F.col("texts") > 1)
    mine = Window.partitionBy("node")
    prefix = (
        posted.join(common, "pair")
        .withColumn("all", F.count("*").over(mine))
        .withColumn("nth", F.row_number().over(mine.orderBy("texts", "pair")))
        .where(F.col("nth") <= F.col("all") - MATCHES + 1)
        .select("pair", "node")
        .checkpoint()
    )
    hubs = prefix.groupBy("pair").agg(F.min("node").alias("hub"))
    edges = prefix.join(hubs, "pair").select(F.col("node").alias("u"), F.col("hub").alias("v"))
    linked = edges.where(F.col("u") != F.col("v")).distinct().checkpoint()
    nodes = linked.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return connected_components(nodes, linked).withColumnRenamed("component", "group")


def spanning_links(sets: list[np.ndarray], signatures: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links between similar sets, enough to connect each component once."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    pairs = signatures.astype(np.int64) + (np.arange(COORDINATES, dtype=np.int64) << 32)
    _, numbers, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    lists = np.argsort(numbers.ravel(), kind="stable") // COORDINATES
    ends = np.cumsum(counts)
    numbers = numbers.reshape(n, COORDINATES)
    marked = np.zeros(codes.max() + 1, bool)
    waiting = np.ones(n, bool)
    for first in range(n):
        if not waiting[first]:
            continue
        waiting[first] = False
        reached = [first]
        while reached and waiting.any():
            one = reached.pop()
            # Merge the short lists; a set that is in none of them cannot have enough collisions.
            mine = numbers[one]
            short = mine[np.argsort(counts[mine], kind="stable")[: COORDINATES - MATCHES + 1]]
            near = np.zeros(n, bool)
            for k in short:
                near[lists[ends[k] - counts[k] : ends[k]]] = True
            near = np.flatnonzero(near & waiting)
            near = near[(signatures[near] == signatures[one]).sum(axis=1) >= MATCHES]
            if not len(near):
                continue
            # Confirm on the full sets: count the marked shingles of each candidate.
            own = codes[starts[one] : starts[one + 1]]
            marked[own] = True
            begins = np.concatenate([[0], np.cumsum(sizes[near])])
            at = np.arange(begins[-1]) + np.repeat(starts[near] - begins[:-1], sizes[near])
            shared = np.add.reduceat(marked[codes[at]], begins[:-1], dtype=np.int64)
            marked[own] = False
            found = near[100 * shared >= 75 * (sizes[one] + sizes[near] - shared)].tolist()
            waiting[found] = False
            reached += found
            yield from ((one, other) for other in found)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each group of rows ``(key, node, text, signature)``, which are sorted by key."""
    key, nodes, sets, signatures = None, [], [], []

    def links() -> pa.RecordBatch:
        found = list(spanning_links(sets, np.array(signatures, np.int32))) if len(sets) > 1 else []
        columns = [pa.array([nodes[pair[side]] for pair in found], pa.int64()) for side in (0, 1)]
        return pa.RecordBatch.from_arrays(columns, ["u", "v"])

    for batch in batches:
        for at in range(batch.num_rows):
            new, node, text, mine = (column[at].as_py() for column in batch.columns)
            if new != key:
                yield links()
                key, nodes, sets, signatures = new, [], [], []
            nodes.append(node)
            sets.append(shingles(words(text)))
            signatures.append(mine)
    yield links()


def confirmed_links(groups: DataFrame, docs: DataFrame) -> DataFrame:
    """``(u, v)``: links that connect what is similar, from ``groups(node, text_hash, group, n_shingles, signature)``.

    A group with more than ``BLOCK_SHINGLES`` is dealt into blocks, and each pair of blocks is compared by a
    task of its own.
    """
    sizes = groups.groupBy("group").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    tasks = F.transform(
        F.filter(others, lambda other: (other != block) | (F.col("blocks") == 1)),
        lambda other: F.concat_ws(":", "group", F.least(other, block), F.greatest(other, block)),
    )
    dealt = groups.join(sizes, "group").select("node", "text_hash", "signature", F.explode(tasks).alias("key"))
    texts = docs.select(F.col("doc_id").alias("node"), "text", F.xxhash64("text").alias("text_hash"))
    rows = texts.join(dealt, ["node", "text_hash"]).select("key", "node", "text", "signature")
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(_compare, "u bigint, v bigint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs(doc_id, text)``.

    Documents are linked when their sets of shingles share 75 of 100 elements of the union. ``component_id``
    is the least id that links lead to, and one document of each component is kept. Documents without words,
    or with a null text, are linked with nothing. Rows that repeat an id are one document. A null id has a
    null component and is kept. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sketches = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sketch(F.col("text")).alias("s"))
    sketches = sketches.select("doc_id", "text_hash", "s.*").checkpoint()
    known = sketches.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    # Texts of the same words count once from here on.
    firsts = known.groupBy("digest").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("digest", "first.*")
    copies = known.join(firsts.select("digest", F.col("doc_id").alias("v")), "digest").select(F.col("doc_id").alias("u"), "v")
    texts = (
        known.join(firsts, ["digest", "doc_id", "text_hash"], "left_semi")
        .select(F.col("doc_id").alias("node"), "text_hash", "n_shingles", "signature")
        .distinct()
        .checkpoint()
    )
    groups = texts.join(possible_groups(texts), "node")
    links = confirmed_links(groups, docs).unionByName(copies)
    ids = sketches.select(F.col("doc_id").alias("node"), "n_shingles")
    links = links.where(F.col("u") != F.col("v")).distinct().checkpoint()
    components = connected_components(links.select(F.explode(F.array("u", "v")).alias("node")).distinct(), links)
    return ids.join(components, "node", "left").select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        F.coalesce("component", "node").alias("component_id"),
        F.coalesce(F.col("component") == F.col("node"), F.lit(True)).alias("kept"),
    )
