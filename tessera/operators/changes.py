"""Change application as pure functions: (table, changes) -> new table.

Nothing is changed in place. A caller writes the returned frame to a new
location (see ``tessera.sources.cells.bulk_load`` and
``tessera.plans.jobs.publish_snapshot``). Puts, deletes and
guards follow wide-column semantics: the greatest ``ts`` wins, an incoming
cell wins a tie against a stored one, and a column delete removes only the
newest version.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.binary import bytes_long
from tessera.operators.cells import CELL_COLUMNS, COLUMN_KEY, distinct_cells, latest_cells, newest_values
from tessera.operators.scan import running_aggregate
from tessera.session import checkpoint_root

# ------------------------------------------------------------------ puts


def complete_puts(puts: DataFrame) -> DataFrame:
    """Puts that name a whole cell: family, qualifier, ts and value all present.

    A cell value is never null, so a put lacking any of them is ignored.
    """
    return puts.where(
        F.col("family").isNotNull() & F.col("qualifier").isNotNull() & F.col("ts").isNotNull() & F.col("value").isNotNull()
    )


def cell_put(cells: DataFrame, puts: DataFrame, versions: int = 1) -> DataFrame:
    """Cell-level upsert keeping the newest ``versions`` versions of every column.

    ``puts`` holds cell columns plus ``action_id``; among incoming cells of the
    same column and ts the larger action_id wins, and any incoming cell wins
    a tie against the stored one. The table is shuffled once, by column:
    ranking there also drops repeated cells.
    """
    stored = cells.select(*CELL_COLUMNS, F.lit(0).alias("_src"), F.lit(None).cast("bigint").alias("_aid"))
    incoming = complete_puts(puts).select(
        *CELL_COLUMNS, F.lit(1).alias("_src"), F.col("action_id").cast("bigint").alias("_aid")
    )
    return newest_writes(stored.unionByName(incoming), versions)


def newest_writes(writes: DataFrame, versions: int = 1, values: Sequence[str] = ()) -> DataFrame:
    """The newest ``versions`` versions of every column among stored (``_src`` 0) and incoming (``_src`` 1) cells.

    Of one column and ts the larger (``_src``, ``_aid``) wins. Columns are ranked in the order of a stored
    table, family first, so that a write of the result needs no other sort.

    With ``values``, the columns are still side by side in records of a row, and one version is kept (see
    ``newest_values``). Of ``ts``, ``_src`` and ``_aid`` records may lack those that all would have in common.
    """
    if values:
        if versions != 1:
            raise ValueError("records keep one version of a column")
        return newest_values(writes, values, [c for c in ("ts", "_src", "_aid") if c in writes.columns])
    column = Window.partitionBy("family", "row_key", "qualifier")
    best = column.orderBy(F.col("ts").desc(), F.col("_src").desc(), F.col("_aid").desc())
    if versions == 1:
        return writes.withColumn("_n", F.row_number().over(best)).where(F.col("_n") == 1).select(*CELL_COLUMNS)
    # One cell per (column, ts): the first of its ts in that order replaces the others.
    ranked = writes.withColumn("_newer", F.lag("ts").over(best)).withColumn(
        "_n", F.dense_rank().over(column.orderBy(F.col("ts").desc()))
    )
    return ranked.where((F.col("_n") <= versions) & ~F.col("ts").eqNullSafe(F.col("_newer"))).select(*CELL_COLUMNS)


# ---------------------------------------------------------------- deletes


def _scopes(deletes: DataFrame):
    d = deletes.select("row_key", "family", "qualifier")
    rows = d.where(F.col("family").isNull()).select("row_key").distinct()
    fams = d.where(F.col("family").isNotNull() & F.col("qualifier").isNull()).select("row_key", "family").distinct()
    cols = (
        d.where(F.col("family").isNotNull() & F.col("qualifier").isNotNull())
        .groupBy(*COLUMN_KEY)
        .agg(F.count("*").alias("_k"))
    )
    return rows, fams, cols


def cell_delete(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Applies row (null family), family (null qualifier) and column deletes.

    A column delete removes the newest stored version; k deletes of one
    column remove its k newest versions. All other versions remain, repeated
    cells once. The table is read once and shuffled once, by column: ranking
    there also drops repeated cells.
    """
    rows, fams, cols = _scopes(deletes)
    kept = cells.join(rows, "row_key", "left_anti").join(fams, ["row_key", "family"], "left_anti")
    newest_first = Window.partitionBy(*COLUMN_KEY).orderBy(F.col("ts").desc())
    ranked = (
        kept.join(cols, COLUMN_KEY, "left")
        .withColumn("_r", F.dense_rank().over(newest_first))
        .withColumn("_newer", F.lag("ts").over(newest_first))
    )
    stays = (F.col("_r") > F.coalesce("_k", F.lit(0))) & ~F.col("ts").eqNullSafe(F.col("_newer"))
    return ranked.where(stays).select(*CELL_COLUMNS)


# ----------------------------------------------------------------- guards


def guard_passes(cells: DataFrame, actions: DataFrame) -> DataFrame:
    """Actions whose guard holds against the table as given.

    The guard cell is the newest version of (row_key, guard_family,
    guard_qualifier). It holds when its bytes equal guard_value exactly, or
    when guard_value is null and the cell is absent.
    """
    guard_keys = actions.select(
        "row_key", F.col("guard_family").alias("family"), F.col("guard_qualifier").alias("qualifier")
    ).distinct()
    # Only the guarded columns' versions are ranked, not the whole table's.
    guard = latest_cells(cells.join(guard_keys, COLUMN_KEY, "left_semi")).select(
        "row_key",
        F.col("family").alias("guard_family"),
        F.col("qualifier").alias("guard_qualifier"),
        F.col("value").alias("_held"),
    )
    joined = actions.join(guard, ["row_key", "guard_family", "guard_qualifier"], "left")
    holds = (F.col("guard_value").isNull() & F.col("_held").isNull()) | (F.col("_held") == F.col("guard_value"))
    return joined.where(F.coalesce(holds, F.lit(False))).drop("_held")


def check_and_put(cells: DataFrame, actions: DataFrame) -> DataFrame:
    """Puts of the actions whose guard holds, applied with retention 1."""
    return cell_put(cells, guard_passes(cells, actions), versions=1)


def check_and_delete(cells: DataFrame, actions: DataFrame) -> DataFrame:
    """Deletes of the actions whose guard holds, all versions otherwise kept."""
    return cell_delete(cells, guard_passes(cells, actions))


# --------------------------------------------------------------- counters


def cell_increment(cells: DataFrame, increments: DataFrame) -> DataFrame:
    """New values of 8-byte counters: newest stored value (absent: 0) plus all deltas.

    Returns (row_key, family, qualifier, ts, value BIGINT) per incremented
    column, with ts the greatest ts among its increments. Deltas are summed
    map-side, so a hot counter does not gather its increments in one task.
    """
    sums = increments.groupBy(*COLUMN_KEY).agg(F.sum("delta").alias("_d"), F.max("ts").alias("ts"))
    current = latest_cells(cells.join(sums.select(*COLUMN_KEY), COLUMN_KEY, "left_semi"))
    current = current.select(*COLUMN_KEY, bytes_long(F.col("value")).alias("_old"))
    return sums.join(current, COLUMN_KEY, "left").select(
        *COLUMN_KEY, "ts", (F.coalesce(F.col("_old"), F.lit(0)) + F.coalesce(F.col("_d"), F.lit(0))).alias("value")
    )


# -------------------------------------------------------------- families


def retain_families(cells: DataFrame, families: list[str]) -> DataFrame:
    """Keeps only the listed families; rows left with no cell vanish."""
    return cells.where(F.col("family").isin(list(families)))


def family_copy(source: DataFrame, target: DataFrame, family: str) -> DataFrame:
    """Upserts the newest version of every cell of ``family`` from ``source`` into ``target``."""
    copied = latest_cells(distinct_cells(source).where(F.col("family") == family))
    return cell_put(target, copied.withColumn("action_id", F.lit(0).cast("bigint")), versions=1)


# User ids take some 20 bytes each in a task's copy.
COPIED_USERS = 5_000_000


def can_be_copied(users: DataFrame) -> bool:
    """Whether ``users(user_id)`` has no more than ``COPIED_USERS`` different ids."""
    return users.select("user_id").distinct().limit(COPIED_USERS + 1).count() <= COPIED_USERS


def purge_users(cells: DataFrame, users: DataFrame, copied: bool | None = None) -> DataFrame:
    """Removes all rows of ``users(user_id)`` from a table keyed by a 12-digit time and then the user id.

    Rows whose key has no number there are no user's and stay. Up to ``COPIED_USERS`` ids are copied to
    every task, so that the table stays where it is read and in its order; only more of them make the join
    shuffle it. ``copied`` is the answer of ``can_be_copied`` if it is known, for a purge of several tables.
    """
    owner = F.substring("row_key", 13, 1 << 30).try_cast("bigint")
    gone = users.select(F.col("user_id").alias("_owner")).distinct()
    if can_be_copied(users) if copied is None else copied:
        gone = F.broadcast(gone)
    return cells.withColumn("_owner", owner).join(gone, "_owner", "left_anti").select(*cells.columns)


# ---------------------------------------------------------------- batches

_NEVER = 2**62  # batch number later than any real batch

# The scopes of a delete or get: a row, a family or a column.
SCOPES = [["row_key"], ["row_key", "family"], COLUMN_KEY]


def _scope() -> Column:
    return F.when(F.col("family").isNull(), 0).when(F.col("qualifier").isNull(), 1).otherwise(2)


def _next_deletes(acts: DataFrame) -> DataFrame:
    """Puts and gets with ``_end0`` to ``_end2``: the batch of the next delete of their row, family and column.

    A put meets the deletes of its own batch, a get only later ones. A get has no ends of scopes narrower
    than its own.
    """
    for i, keys in enumerate(SCOPES):
        is_delete = (F.col("op") == "delete") & (F.col("_scope") == i)
        marked = acts.where(is_delete).select(*keys).distinct()
        # Only keys with a delete of this scope need their actions in order.
        spared = acts.join(marked, keys, "left_anti").withColumn(f"_end{i}", F.lit(None).cast("bigint"))
        phase = F.when(F.col("op") == "put", 0).when(F.col("op") == "delete", 1).otherwise(2)
        ended = running_aggregate(
            acts.join(marked, keys, "left_semi"),
            keys,
            [(F.col("batch"), True), (phase, True), (F.col("action_id"), False)],
            F.when(is_delete, F.col("batch")),
            "min",
            f"_end{i}",
        )
        acts = ended.unionByName(spared)
    return acts.where(F.col("op") != "delete")


def cell_batch(cells: DataFrame, actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Applies batches of puts, deletes and gets in ascending ``batch_id``.

    Within a batch the puts apply first, then the deletes, then the gets read
    the table. The table starts as the newest version of every column and keeps
    one version. Returns (table after the last batch, get results with their
    action_id).

    Batches are never applied one at a time. A cell can be seen from its
    batch until a newer one replaces it or the next delete of its row, family
    or column. A get sees a cell within that time. Both then have the same
    next delete of the get's scope, so they are joined on it too: a get never
    meets what was deleted before it or written after the next delete, however
    wide the row. Only actions are put in order for that; stored cells take the
    first delete of each scope.
    """
    acts = actions.where(F.col("op").isin("put", "delete", "get")).select(
        "action_id", F.col("batch_id").cast("bigint").alias("batch"), "op", *COLUMN_KEY, "ts", "value", _scope().alias("_scope")
    )
    # Rows no action names keep their newest cells and answer no get: they skip the work below.
    touched_rows = acts.select("row_key").distinct()
    untouched = latest_cells(cells.join(touched_rows, "row_key", "left_anti"))
    stored = latest_cells(cells.join(touched_rows, "row_key", "left_semi")).select(
        *COLUMN_KEY, "ts", "value", F.lit(-1).cast("bigint").alias("batch"), F.lit(-1).cast("bigint").alias("action_id")
    )
    for i, keys in enumerate(SCOPES):
        first = acts.where((F.col("op") == "delete") & (F.col("_scope") == i)).groupBy(*keys).agg(F.min("batch").alias(f"_end{i}"))
        stored = stored.join(first, keys, "left")

    checkpoint_root(cells.sparkSession)
    ordered = _next_deletes(acts).checkpoint(eager=True)
    ends = ["_end0", "_end1", "_end2"]
    puts = complete_puts(ordered.where(F.col("op") == "put")).select(*stored.columns)
    writes = stored.unionByName(puts.select(*stored.columns))
    writes = writes.withColumn("_end", F.coalesce(F.least(*ends), F.lit(_NEVER)))

    # Of the writes between two deletes of a column, those that are the newest when they come can be seen.
    column = Window.partitionBy(*COLUMN_KEY, "_end").orderBy("batch", "action_id")
    rank = F.struct("ts", "batch", "action_id")
    winners = writes.withColumn("_best", F.max(rank).over(column.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    seen = winners.where(F.col("_best") == rank).withColumn("_until", F.coalesce(F.lead("batch").over(column), F.col("_end")))
    seen = seen.where(F.col("batch") < F.col("_until")).select(*CELL_COLUMNS, *ends, F.col("batch").alias("_from"), "_until")
    # The table and the gets of each scope read it.
    seen = seen.checkpoint(eager=True)

    table = seen.where(F.col("_until") == _NEVER).select(*CELL_COLUMNS).unionByName(untouched.select(*CELL_COLUMNS))
    gets = ordered.where(F.col("op") == "get")
    results = []
    for i, keys in enumerate(SCOPES):
        # Equal next deletes; none counts as equal to none.
        on = [*keys, *[f"_end{j}" for j in range(i + 1)]]
        asked = gets.where(F.col("_scope") == i).select(
            "action_id", "batch", *[F.coalesce(c, F.lit(_NEVER)).alias(c) if c in ends else F.col(c) for c in on]
        )
        held = seen.select(*CELL_COLUMNS, "_from", "_until", *[F.coalesce(c, F.lit(_NEVER)).alias(c) for c in on if c in ends])
        answered = held.join(asked, on).where((F.col("_from") <= F.col("batch")) & (F.col("batch") < F.col("_until")))
        results.append(answered.select("action_id", *CELL_COLUMNS))
    return table, reduce(DataFrame.unionByName, results)


# ---------------------------------------------------------- keyed rows (SQL)


def row_upsert(table: DataFrame, changes: DataFrame, keys: list[str], order: str) -> DataFrame:
    """SQL UPSERT of whole rows: per key the change with the greatest ``order`` wins.

    The winning change is chosen by a map-side combinable ``max_by``, so a
    hot key's changes are reduced before the shuffle.
    """
    cols = table.columns
    latest = (
        changes.groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols if c not in keys]), F.col(order)).alias("_row"))
        .select(*keys, "_row.*")
        .select(*cols)
    )
    return table.join(latest.select(*keys), keys, "left_anti").unionByName(latest)


def row_delete(table: DataFrame, predicate) -> DataFrame:
    """SQL DELETE ... WHERE: removes rows where the predicate is true; null keeps the row."""
    return table.where(~F.coalesce(predicate, F.lit(False)))
