"""Physical-plan properties: pushed filters, bounded broadcasts, no Python evaluation; and invariants."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from tessera.functions.binary import bytes_long
from tessera.operators import cells as C
from tessera.operators import changes, ingest
from tessera.plans import books, cells, certifications, imports, logins, text, weather
from tessera.sources import cells as cell_store
from tessera.sources.tables import read_table
from tests.conftest import data_dir, rows_of_spark


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="module")
def stored(spark, root, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("cells") / "profile")
    cell_store.bulk_load(C.distinct_cells(read_table(spark, root, "profile_cells")), path)
    return cell_store.read_cells(spark, path)


def test_key_range_prefix_family_and_keys_reach_the_scan(stored):
    assert "GreaterThanOrEqual(row_key,0100000100)" in plan_of(C.cell_range(stored, "0100000100", "0100050000"))
    assert "StringStartsWith(row_key,01000001)" in plan_of(C.row_filter_prefix(stored, "01000001"))
    assert "PartitionFilters: [isnotnull(family" in plan_of(C.family_filter(stored, "GREATER_OR_EQUAL", "jobs"))
    assert "In(row_key" in plan_of(C.cell_get_keys(stored, ["0100000001", "0100000002"]))


def test_literal_keys_get(spark, stored):
    got = C.cell_get_keys(stored, ["0100000001", "nope"])
    assert {r.row_key for r in got.collect()} <= {"0100000001"}
    assert got.count() == C.latest_cells(stored.where(F.col("row_key") == "0100000001")).count()


def test_lookup_join_broadcasts_the_checked_lookup(spark, root):
    assert "BroadcastHashJoin" in plan_of(certifications.lookup_join(spark, root))


def test_jdbc_predicate_runs_in_the_database(spark, root):
    import uuid

    from tessera.sources import jdbc

    url = f"jdbc:derby:memory:p{uuid.uuid4().hex[:10]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    certs = read_table(spark, root, "certifications")
    certs.toDF(*[c.upper() for c in certs.columns]).write.jdbc(url, "C", properties=props)
    df = jdbc.jdbc_scan(spark, url, "C", ["CERT_ID", "USER_ID"], where="IS_DELETED = 0 AND SOURCE_TYPE = 1",
                        properties=props)
    assert "WHERE IS_DELETED = 0 AND SOURCE_TYPE = 1" in plan_of(df)
    assert df.count() == certs.where("is_deleted = 0 AND source_type = 1").count()
    later = df.where(F.col("CERT_ID") > 10)
    assert "GreaterThan(CERT_ID,10)" in plan_of(later)


BATCH_MODULES = [books, cells, certifications, imports, logins, text, weather]


def _batch_jobs():
    for module in BATCH_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "root"]:
                yield f"{module.__name__.rsplit('.', 1)[1]}.{name}", fn


@pytest.mark.parametrize("name,job", list(_batch_jobs()), ids=[n for n, _ in _batch_jobs()])
def test_no_python_evaluation(spark, root, name, job):
    if name.endswith("role_prediction"):
        pytest.skip("model training runs Spark ML stages")
    plan = plan_of(job(spark, root))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_decoding_login_cells_inverts_making_them(spark, root):
    made = imports.login_import(spark, root)
    decoded = C.cells_to_rows(made, {"user_id": ("user", "userId", "long"), "sec": ("user", "loginTime", "long"),
                                     "app_type": ("app", "appType", "string")})
    from tessera.operators import logins as L

    keyed = ingest.keyed_logins(L.normalize_logins(read_table(spark, root, "login_rows")))
    assert rows_of_spark(decoded) == rows_of_spark(keyed.select("row_key", "user_id", "sec", "app_type"))


def test_negative_counter_values_survive_cells(spark):
    df = spark.createDataFrame([(-5,), (0,), (2**62,)], "v BIGINT")
    from tessera.functions.binary import long_bytes

    back = df.select("v", bytes_long(long_bytes(F.col("v"))).alias("w")).collect()
    assert all(r.v == r.w for r in back)


def test_upserts_are_idempotent(spark, root):
    once = books.book_upsert(spark, root)
    ch = read_table(spark, root, "book_changes")
    twice = changes.row_upsert(once, ch, ["book_id"], "change_id")
    assert rows_of_spark(twice) == rows_of_spark(once)


def test_scratch_paths_are_unique_and_under_the_checkpoint_folder(spark):
    from tessera.session import checkpoint_root, scratch_path

    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_lookup_join_leaves_the_strategy_to_spark(spark, root):
    from tessera.operators import reports

    certs = read_table(spark, root, "certifications").select("cert_id", "school_id")
    lookup = reports.school_lookup(read_table(spark, root, "school_lines"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = reports.lookup_join(certs, lookup, "school_id", "province", "x")
        assert "BroadcastHashJoin" not in plan_of(joined)
        assert joined.count() == certs.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_deletes_read_and_shuffle_the_table_once(spark, stored):
    deletes = spark.createDataFrame([("r", "f", "q"), ("s", "f", None), ("t", None, None)], "row_key string, family string, qualifier string")
    plan = plan_of(changes.cell_delete(stored, deletes))
    assert plan.count("FileScan parquet") == 1


def test_a_page_looks_no_further_than_it_must(spark, stored, monkeypatch):
    """A page whose keys share a prefix with its start is found without the keys beyond that prefix."""
    ranges, cell_range = [], C.cell_range
    monkeypatch.setattr(C, "cell_range", lambda cells, start, stop: ranges.append(stop) or cell_range(cells, start, stop))
    keys = sorted({r.row_key for r in stored.select("row_key").collect()})
    for start, size in ((keys[0], 3), (keys[5], 60), (None, 4), ("", 2), ("\ud7ff", 2), (keys[-1], 9)):
        want = [k for k in keys if k >= (start or "")][:size]
        assert sorted({r.row_key for r in C.cell_page(stored, start, size).collect()}) == want
    assert ranges[0] == keys[0][:-2] + chr(ord(keys[0][-2]) + 1)
    assert ranges.index(None) < 4


def test_wide_rows_are_numbered_like_others(stored):
    want = rows_of_spark(C.cell_chunks(stored, 3))
    assert rows_of_spark(C.cell_chunks(stored, 3, wide_row=4)) == want
