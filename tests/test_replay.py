"""Replays of change logs against an interpreter that applies one action after another."""

from __future__ import annotations

import random

import pytest

from tessera.operators.replay import replay
from tessera.plans import cells as jobs
from tests.conftest import data_dir, duck

CELLS = "row_key string, family string, qualifier string, ts bigint, value binary"
ACTIONS = (
    "action_id bigint, batch_id bigint, op string, row_key string, family string, qualifier string, ts bigint, "
    "value binary, guard_family string, guard_qualifier string, guard_value binary, delta bigint"
)


def interpreted(cells: list[tuple], actions: list[tuple]) -> dict:
    table: dict = {}
    for *column, ts, value in cells:
        if tuple(column) not in table or table[tuple(column)][0] < ts:
            table[tuple(column)] = (ts, value)
    for _, _, op, row, family, qualifier, ts, value, guard_family, guard_qualifier, guard_value, delta in sorted(actions):
        if op in ("check_put", "check_delete"):
            held = table.get((row, guard_family, guard_qualifier))
            if (None if held is None else held[1]) != guard_value:
                continue
            op = op[6:]
        column = (row, family, qualifier)
        held = table.get(column)
        if op == "put" and None not in (family, qualifier, ts, value) and (held is None or held[0] <= ts):
            table[column] = (ts, value)
        if op == "increment" and None not in (family, qualifier, ts, delta) and (held is None or len(held[1]) == 8):
            old = int.from_bytes(held[1], "big", signed=True) if held else 0
            new = (old + delta + 2**63) % 2**64 - 2**63
            table[column] = (max(ts, held[0]) if held else ts, new.to_bytes(8, "big", signed=True))
        if op == "delete":
            for other in list(table):
                if other[0] == row and family in (None, other[1]) and (None in (family, qualifier) or qualifier == other[2]):
                    del table[other]
    return table


def compare(got, cells, actions):
    want = interpreted(cells, actions)
    rows = got.collect()
    assert len(rows) == len(want)
    assert {(r[0], r[1], r[2]): (r[3], bytes(r[4])) for r in rows} == want


@pytest.mark.parametrize("seed", [1, 2])
def test_random_logs(spark, seed):
    """Made-up rows, one of them hot, with guards on counters, deletes of each scope and incomplete actions."""
    rng = random.Random(seed)
    long = lambda n: n.to_bytes(8, "big", signed=True)
    row = lambda: rng.choice(["hot"] * 5 + [f"r{k}" for k in range(12)])
    family, qualifier = (lambda: rng.choice("ab")), (lambda: rng.choice("xyz"))
    value = lambda: rng.choice([long(0), long(1), long(2**63 - 1), b"", b"text"])
    cells = [(row(), family(), qualifier(), t, value()) for t in range(60)]
    cells += cells[:5] + [("still", "a", "x", 1, b"old"), ("still", "a", "x", 2, b"new")]
    actions = []
    for k in range(-100, 1500):
        op = rng.choice(["put", "increment", "increment", "check_put", "check_delete", "get", "delete", "other"])
        some = lambda v, odds=0.02: None if rng.random() < odds else v
        scope = 0.5 if op.endswith("delete") else 0.02
        actions.append((
            k, k // 10, op, row(), some(family(), scope / 4), some(qualifier(), scope), some(rng.randrange(80)), some(value()),
            some(family()), some(qualifier()), some(value(), 0.3), some(rng.choice([1, -1, 0, 2**63 - 1, -(2**63)])),
        ))
    spread = spark.createDataFrame(actions, ACTIONS).repartition(3)
    compare(replay(spark.createDataFrame(cells, CELLS), spread), cells, actions)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_batches_leave_the_table_of_puts_and_then_deletes(spark, scale):
    """In each batch the puts come first, so the log in that order gives the same table."""
    con = duck(data_dir() / scale)
    cells = con.execute("SELECT row_key, family, qualifier, ts, value FROM profile_cells").fetchall()
    names = ", ".join(c.split()[0] for c in ACTIONS.split(", "))
    actions = con.execute(f"SELECT {names} FROM cell_actions WHERE op IN ('put', 'delete')").fetchall()
    ordered = sorted(actions, key=lambda a: (a[1], a[2] == "delete", a[0]))
    ordered = [(k, *a[1:]) for k, a in enumerate(ordered)]
    compare(jobs.cell_batch_table(spark, str(data_dir() / scale)), cells, ordered)


def test_no_actions_and_no_cells(spark):
    cells, actions = spark.createDataFrame([("r", "a", "x", 1, b"v")], CELLS), spark.createDataFrame([], ACTIONS)
    assert [bytes(r.value) for r in replay(cells, actions).collect()] == [b"v"]
    assert replay(cells.limit(0), actions).collect() == []


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_the_profile_table(spark, scale):
    con = duck(data_dir() / scale)
    cells = con.execute("SELECT row_key, family, qualifier, ts, value FROM profile_cells").fetchall()
    names = ", ".join(c.split()[0] for c in ACTIONS.split(", "))
    actions = con.execute(f"SELECT {names} FROM cell_actions").fetchall()
    compare(jobs.cell_change_replay(spark, str(data_dir() / scale)), cells, actions)
