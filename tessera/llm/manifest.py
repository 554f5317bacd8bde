"""Merkle manifests: one digest for a whole dataset, and a short proof for each of its rows.

The leaves of a group stand in a tree in the order of their ids, and the roots of the groups in another one.
No sort puts the leaves in order. The ids of a group are a bitmap, kept as its 64-bit words that are not
empty, and a directory holds how many ids come before each word; an id's place is that number and the count of
lower bits in its own word. From there on every node is known by its place: eight of them, as an array by
slot, give the node above.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.scan import running_aggregate
from tessera.session import checkpoint_root

#: Nodes that one node of the next level stands for.
FANOUT = 8

#: Digests of so many groups at most are copied to every task; beyond that they are joined.
MOST_COPIED_GROUPS = 10_000

#: What stands beside a node on each level of its way up: the joined digests before and after it.
STEPS = "array<struct<left:string,right:string>>"
PROOF = f"struct<subroot:string,root:string,path:{STEPS}>"


def digest(text: Column) -> Column:
    """SHA-256 in lower-case hexadecimal."""
    return F.sha2(text, 256)


def leaf(*values: Column) -> Column:
    """The digest of a row's values. Nulls, empty texts and shifted borders between values all differ."""
    field = lambda v: F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)
    return digest(F.concat(*[F.coalesce(field(v.cast("string")), F.lit("-")) for v in values]))


def with_places(rows: DataFrame) -> DataFrame:
    """``rows(tree, id, ...)`` with ``place``: the number of smaller ids in the same tree.

    Both columns are without nulls. Equal ids have one place.
    """
    word = F.shiftright("id", 6)
    bit, lower_bits = F.expr("shiftleft(1L, cast(id & 63 as int))"), F.expr("~shiftleft(-1L, cast(id & 63 as int))")
    words = rows.groupBy("tree", word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    upto = running_aggregate(words, ["tree"], [(F.col("word"), False)], F.bit_count("bits").cast("bigint"), "sum", "upto")
    directory = upto.select("tree", "word", "bits", (F.col("upto") - F.bit_count("bits")).alias("before"))
    lower = F.bit_count(F.col("bits").bitwiseAND(lower_bits))
    placed = rows.withColumn("word", word).join(directory, ["tree", "word"])
    return placed.withColumn("place", F.col("before") + lower).drop("word", "bits", "before")


def _with_path(nodes: DataFrame, above: DataFrame | None) -> DataFrame:
    """``nodes(tree, place, ...)`` with the steps from each to its root, given the runs ``above`` with theirs."""
    nothing = F.array().cast(STEPS)
    if above is None:
        return nodes.withColumn("path", nothing)
    runs = above.select("tree", F.col("place").alias("run"), F.col("slots").alias("beside"), F.col("path").alias("rest"))
    slot = (F.col("place") % FANOUT).cast("int")
    step = F.struct(
        F.array_join(F.slice("beside", F.lit(1), slot), "").alias("left"),
        F.array_join(F.slice("beside", slot + 2, F.lit(FANOUT)), "").alias("right"),
    )
    # A root has no run around it.
    path = F.when(F.col("beside").isNull(), nothing).otherwise(F.concat(F.array(step), F.col("rest")))
    joined = nodes.withColumn("run", F.expr(f"place div {FANOUT}")).join(runs, ["tree", "run"], "left")
    return joined.withColumn("path", path).drop("run", "beside", "rest")


def grow(nodes: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The trees over ``nodes(tree, place, node)``, whose places count from 0 without a gap.

    Returns ``(tree, root)``, and the runs of nodes ``(tree, place, slots, path)``: the digests in a run, the place
    of the node above it and the steps from there to the root. There are no runs if no tree has a second node.
    """
    levels, roots = [], []
    while True:
        slots = F.transform(F.array_sort(F.collect_list(F.struct("place", "node"))), lambda s: s["node"])
        run = F.expr(f"place div {FANOUT}")
        runs = nodes.groupBy("tree", run.alias("run")).agg(slots.alias("slots")).withColumnRenamed("run", "place").checkpoint()
        # Places have no gaps, so only a tree of one node has a single one in its first run.
        single = (F.col("place") == 0) & (F.size("slots") == 1)
        roots.append(runs.where(single).select("tree", F.col("slots")[0].alias("root")))
        runs = runs.where(~single)
        if runs.isEmpty():
            break
        levels.append(runs)
        nodes = runs.select("tree", "place", digest(F.array_join("slots", "")).alias("node"))
    above = None
    for runs in reversed(levels):
        above = _with_path(runs, above)
    return reduce(DataFrame.unionByName, roots), above


def with_proofs(rows: DataFrame, group: str, id: str, leaf: str, out: str = "proof") -> DataFrame:
    """``rows`` with a struct ``out``: the group's ``subroot``, the dataset's ``root`` and the ``path`` from leaf to root.

    The columns named hold a row's group, which may be null, its whole-number id and its leaf digest. Groups
    are ordered by name, null first. Of rows that share group and id, the least leaf is in the tree; for the
    others, and for rows without an id, which are in no tree, the path does not lead to the root. An empty
    table gives no rows.
    """
    checkpoint_root(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("-"))  # "-" sorts before "="
    keyed = rows.select(
        tree.alias("tree"), F.col(id).cast("bigint").alias("id"), F.col(leaf).alias("node"), F.struct("*").alias("row")
    ).checkpoint()
    leaves = with_places(keyed.where(F.col("id").isNotNull())).drop("id").checkpoint()
    subroots, runs = grow(leaves.groupBy("tree", "place").agg(F.min("node").alias("node")))

    # One row for each group from here on.
    place = (F.row_number().over(Window.orderBy("group")) - 1).cast("bigint")
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("node"))
    groups = groups.withColumn("place", place).checkpoint()
    roots, above = grow(groups.select("tree", "place", "node"))
    tops = _with_path(groups, above).join(roots, "tree").select(
        F.col("group").alias("tree"), F.col("node").alias("subroot"), "root", F.col("path").alias("rest")
    ).checkpoint()
    if tops.count() <= MOST_COPIED_GROUPS:
        tops = F.broadcast(tops)
    proof = F.struct("subroot", "root", F.concat("path", "rest").alias("path"))
    proven = _with_path(leaves, runs).join(tops, "tree").select("row", proof.alias("proof"))
    without = keyed.where(F.col("id").isNull()).select("row", F.lit(None).cast(PROOF).alias("proof"))
    return proven.unionByName(without).select("row.*", F.col("proof").alias(out))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to."""
    return F.aggregate(path, leaf, lambda h, step: digest(F.concat(step["left"], h, step["right"])))


def siblings(path: Column) -> Column:
    """All digests of a path, joined from the leaf to the root and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")
