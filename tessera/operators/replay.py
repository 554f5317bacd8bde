"""Replaying a change log in order: every action meets the table that the ones before it left.

Only guarded actions need that order. Whether one takes effect depends on its guard cell at that moment, and so
on earlier changes of guard cells, but on no other column. These few events are folded row by row first. What
is then left is a log without guards, in which columns do not depend on each other: deletes come down to the
last one that covers a column, puts to the newest cell after it. Only counters are folded once more, with
the increments between two puts added up beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.cells import CELL_COLUMNS, COLUMN_KEY, latest_cells
from tessera.operators.scan import running_aggregate
from tessera.session import checkpoint_root

Cell = tuple[int, bytes]


def changed_cell(cell: Cell | None, op: str, ts: int, value: bytes | None, delta: int | None) -> Cell:
    """``(ts, value)`` of one column after a put, or after an increment of its 8-byte counter."""
    if op == "put":
        return cell if cell and cell[0] > ts else (ts, value)
    if cell and len(cell[1]) != 8:
        return cell
    total = int.from_bytes(cell[1] if cell else b"", "big") + int(delta)
    return max(ts, cell[0]) if cell else ts, (total % (1 << 64)).to_bytes(8, "big")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of the guarded actions that take effect; rows are sorted by row key and arrival."""
    row, cells, passed = None, {}, []
    for row_key, action_id, op, family, qualifier, ts, value, delta, in_guards, *guard in _rows(batches):
        if row_key != row:
            row, cells = row_key, {}
        if op.startswith("check_"):
            held = cells.get((guard[0], guard[1]))
            if (held and held[1]) != guard[2]:
                continue
            passed.append(action_id)
            op = op[len("check_") :]
        if op == "delete":
            gone = [c for c in cells if family in (None, c[0]) and (None in (family, qualifier) or qualifier == c[1])]
            for column in gone:
                del cells[column]
        elif in_guards:
            cells[family, qualifier] = changed_cell(cells.get((family, qualifier)), op, ts, value, delta)
        if len(passed) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(passed, pa.int64())], ["action_id"])
            passed = []
    yield pa.RecordBatch.from_arrays([pa.array(passed, pa.int64())], ["action_id"])


def _counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last cell of each column; rows are sorted by column and arrival."""
    names = CELL_COLUMNS
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    column, cell, done = None, None, []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done) if done else [[]] * 5, kinds)], names)

    for *new, op, ts, value, delta in _rows(batches):
        if new != column:
            if column:
                done.append((*column, *cell))
            if len(done) >= 10_000:
                yield batch()
                done = []
            column, cell = new, None
        cell = changed_cell(cell, op, ts, value, delta)
    if column:
        done.append((*column, *cell))
    yield batch()


def _complete(actions: DataFrame) -> DataFrame:
    """Actions that name all they need; others, and other operations, do nothing."""
    given = lambda *names: F.forall(F.array(*[F.col(n).isNotNull() for n in names]), lambda x: x)
    op, column = F.col("op"), ("family", "qualifier", "ts")
    return actions.where(
        F.when(op.isin("put", "check_put"), given(*column, "value"))
        .when(op == "increment", given(*column, "delta"))
        .otherwise(op.isin("delete", "check_delete"))
    )


def passing_actions(cells: DataFrame, actions: DataFrame) -> DataFrame:
    """``action_id`` of the guarded actions that take effect when all ``actions`` apply in order.

    A row's guarded actions, and the changes of its guard cells, are folded by one task, which holds no more
    than the row's guard cells at a time.
    """
    guarded = actions.where(F.col("op").startswith("check_"))
    names = guarded.select("row_key", F.col("guard_family").alias("family"), F.col("guard_qualifier").alias("qualifier"))
    guards = names.where(F.col("family").isNotNull() & F.col("qualifier").isNotNull()).distinct()
    stored = latest_cells(cells.join(guards, COLUMN_KEY, "left_semi")).withColumn("op", F.lit("put"))
    wide = (F.col("op") == "delete") & (F.col("family").isNull() | F.col("qualifier").isNull())
    events = actions.join(guards.withColumn("in_guards", F.lit(True)), COLUMN_KEY, "left")
    events = events.where(wide | F.col("op").startswith("check_") | F.col("in_guards"))
    events = events.join(guards.select("row_key").distinct().withColumn("has_guards", F.lit(True)), "row_key", "left")
    # A guard that names no cell is decided by its value alone; such rows have no changes to follow.
    events = events.where(F.col("has_guards") | F.col("op").startswith("check_"))
    log = stored.withColumn("in_guards", F.lit(True)).unionByName(events.drop("has_guards"), allowMissingColumns=True)
    log = log.select(
        "row_key", "action_id", "op", "family", "qualifier", "ts", F.when(F.col("in_guards"), F.col("value")).alias("value"),
        "delta", F.coalesce("in_guards", F.lit(False)).alias("in_guards"), "guard_family", "guard_qualifier", "guard_value",
    )
    # Stored cells have no action_id and so come first.
    ordered = log.repartition("row_key").sortWithinPartitions("row_key", "action_id")
    return ordered.mapInArrow(_passing, "action_id bigint")


def _after_deletes(events: DataFrame, deletes: DataFrame) -> DataFrame:
    """Events that no later delete covers. Stored cells have no ``action_id``: any delete is later."""
    family, qualifier = F.col("family").isNotNull(), F.col("qualifier").isNotNull()
    scopes = [(["row_key"], ~family), (["row_key", "family"], family & ~qualifier), (COLUMN_KEY, family & qualifier)]
    for keys, scope in scopes:
        last = deletes.where(scope).groupBy(*keys).agg(F.max("action_id").alias("_deleted"))
        live = F.col("_deleted").isNull() | (F.col("action_id") > F.col("_deleted"))
        events = events.join(last, keys, "left").where(live).drop("_deleted")
    return events


def replay(cells: DataFrame, actions: DataFrame) -> DataFrame:
    """The table after all ``actions``, one by one in the order of ``action_id``; one cell for each column.

    The table starts with the newest version of each column. A put stores its cell unless the column holds a
    greater ts. A delete removes a row (no family), a family (no qualifier) or a column, and leaves no mark: later
    puts of any ts are stored. An increment adds to an 8-byte counter, absent ones counting as 0, wraps around on
    overflow and keeps the greater ts; values of another length stay as they are. ``check_put`` and
    ``check_delete`` do so only if their guard cell then holds exactly ``guard_value``, or is absent if that is
    null. Incomplete actions and other operations do nothing.
    """
    checkpoint_root(cells.sparkSession)
    actions = _complete(actions)
    passed = passing_actions(cells, actions).checkpoint()
    guarded = F.col("op").startswith("check_")
    effective = actions.where(~guarded).unionByName(actions.where(guarded).join(passed, "action_id", "left_semi"))
    effective = effective.select("action_id", F.regexp_replace("op", "^check_", "").alias("op"), *CELL_COLUMNS, "delta")

    deletes, changes = effective.where("op = 'delete'"), effective.where("op != 'delete'")
    nothing: list[Column] = [F.lit(None).cast("bigint").alias("action_id"), F.lit("put").alias("op")]
    stored = cells.select(*nothing, *CELL_COLUMNS, F.lit(None).cast("bigint").alias("delta"))
    events = _after_deletes(stored.unionByName(changes), deletes)
    counters = changes.where("op = 'increment'").select(*COLUMN_KEY).distinct()

    newest = F.max(F.struct("ts", "action_id", "value")).alias("newest")
    plain = events.join(counters, COLUMN_KEY, "left_anti").groupBy(*COLUMN_KEY).agg(newest)
    plain = plain.select(*COLUMN_KEY, "newest.ts", "newest.value")

    counted = events.join(counters, COLUMN_KEY, "left_semi")
    is_put = F.col("op") == "put"
    arrival = F.struct(F.coalesce("action_id", F.lit(-(1 << 63))).alias("id"), F.col("ts"))
    counted = running_aggregate(counted, COLUMN_KEY, [(arrival, False)], F.when(is_put, arrival), "max", "last_put")
    sums = counted.groupBy(*COLUMN_KEY, "last_put", "op").agg(
        F.min("action_id").alias("action_id"), F.max(F.struct("ts", "value")).alias("cell"),
        F.sum(F.col("delta").cast("decimal(20,0)")).alias("delta"),
    )
    ordered = sums.select(*COLUMN_KEY, "op", "cell.ts", "cell.value", "delta", "action_id")
    ordered = ordered.repartition(*COLUMN_KEY).sortWithinPartitions(*COLUMN_KEY, "action_id", "ts").drop("action_id")
    schema = "row_key string, family string, qualifier string, ts bigint, value binary"
    return plain.unionByName(ordered.mapInArrow(_counters, schema))
