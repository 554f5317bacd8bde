"""Published tables: interrupted writes, replays and merged batches; and the plans of cell changes and reads."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tessera.operators import cells as C
from tessera.operators import changes, ingest, logins, weather
from tessera.plans import cells, imports, jobs, text
from tessera.sources import cells as cell_store
from tessera.sources import jdbc, versions
from tessera.sources.tables import read_table
from tessera.streaming import jobs as streams
from tests.conftest import data_dir, rows_of_spark


@pytest.fixture(scope="module")
def root():
    return str(data_dir() / "sf0.001")


@pytest.fixture()
def stop_once(monkeypatch):
    """Makes the n-th publication fail after its data is written."""

    def arm(n: int):
        publish, calls = versions.publish, []

        def stopped(*args):
            calls.append(args)
            if len(calls) == n:
                raise RuntimeError("stopped")
            publish(*args)

        monkeypatch.setattr(versions, "publish", stopped)

    return arm


def test_merge_of_weeks_resumes_after_a_hard_stop(spark, root, tmp_path, stop_once):
    rows = read_table(spark, root, "login_rows")
    stop_once(2)
    with pytest.raises(RuntimeError):
        jobs.merge_weeks(spark, rows, str(tmp_path))
    assert versions.latest(spark, str(tmp_path)).version == 1
    jobs.merge_weeks(spark, rows, str(tmp_path))
    final = cell_store.read_cells(spark, jobs.current_snapshot(spark, str(tmp_path)))
    assert rows_of_spark(final) == rows_of_spark(imports.login_merge_incremental(spark, root))


def test_a_version_can_be_published_again(spark, tmp_path, stop_once):
    cells_ = spark.createDataFrame([("r", "f", "q", 1, b"v")], C.CELL_SCHEMA)
    stop_once(1)
    with pytest.raises(RuntimeError):
        jobs.publish_snapshot(cells_, str(tmp_path), 5)
    assert jobs.current_snapshot(spark, str(tmp_path)) is None
    for _ in range(2):
        path = jobs.publish_snapshot(cells_, str(tmp_path), 5)
        assert jobs.current_snapshot(spark, str(tmp_path)) == path


def test_word_count_stream_resumes_after_an_interrupted_batch(spark, root, tmp_path, stop_once):
    read_table(spark, root, "text_lines").repartition(4).write.parquet(f"{tmp_path}/in")
    run = lambda: streams.word_count_stream(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/ckpt", state_partitions=2)
    stop_once(3)
    with pytest.raises(StreamingQueryException):
        run()
    seen = streams.read_word_counts(spark, f"{tmp_path}/out").agg(F.sum("count")).first()[0]
    run()
    want = rows_of_spark(text.word_count(spark, root))
    assert 0 < seen < sum(n for _, n in want)
    assert rows_of_spark(streams.read_word_counts(spark, f"{tmp_path}/out")) == want


def test_login_stream_shuffles_logins_not_cells(spark, root, tmp_path, monkeypatch):
    """Every login arrives three times, at last with another id and a made-up address."""
    rows = read_table(spark, root, "login_rows")
    later = rows.withColumn("log_id", F.col("log_id") + 10**9).withColumn("addr", F.lit("elsewhere"))
    for part in (rows, rows, later):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    append, plans = versions.append, []

    def planned(batch, *args, **options):
        plans.append(_plan(batch))
        append(batch, *args, **options)

    monkeypatch.setattr(versions, "append", planned)
    streams.login_import_stream(spark, f"{tmp_path}/in", f"{tmp_path}/cells", f"{tmp_path}/ckpt")
    assert len(plans) == 3
    assert all(p.count("Exchange") == p.count("Exchange rangepartitioning") == 1 for p in plans)
    want = rows_of_spark(imports.login_import(spark, root))
    assert rows_of_spark(streams.read_login_cells(spark, f"{tmp_path}/cells")) == want
    monkeypatch.setattr(streams, "COPIED_KEYS", 1)
    assert rows_of_spark(streams.read_login_cells(spark, f"{tmp_path}/cells")) == want


def test_many_batches_stay_in_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "FANOUT", 2)
    table, schema = str(tmp_path), "k INT, n INT"
    largest = lambda df: df.groupBy("k").agg(F.max("n").alias("n"))
    assert versions.read(spark, table, schema).count() == 0
    for batch in [0, 1, 2, 3, 4, 4, 5, 6]:
        versions.append(spark.createDataFrame([(batch % 3, batch), (9, 1)], schema), table, batch, schema, largest, order="k")
        assert len(versions.latest(spark, table).folders) <= 3
    assert sorted(map(tuple, largest(versions.read(spark, table, schema)).collect())) == [(0, 6), (1, 4), (2, 5), (9, 1)]


def test_levels_merge_like_digits():
    assert versions.absorbed([]) == (0, 0)
    assert versions.absorbed([0] * 6) == (0, 0)
    assert versions.absorbed([0] * 7) == (7, 1)
    assert versions.absorbed([2] + [1] * 7 + [0] * 7) == (14, 2)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture()
def stored(spark, root, tmp_path):
    cell_store.bulk_load(C.distinct_cells(read_table(spark, root, "profile_cells")), f"{tmp_path}/cells")
    return cell_store.read_cells(spark, f"{tmp_path}/cells")


def test_puts_shuffle_once_and_gets_scan_once(spark, stored):
    puts = spark.createDataFrame([("r", "f", "q", 1, b"v", 1)], "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value BINARY, action_id BIGINT")
    for kept in (1, 3):
        assert _plan(changes.cell_put(stored, puts, kept)).count("Exchange hashpartitioning") == 1
    assert _plan(C.cell_get(stored, puts)).count("FileScan parquet") == 1


def test_both_login_sources_are_shuffled_once_as_records(spark, root):
    plan = _plan(imports.login_import_combined(spark, root))
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning") == 1
    # One sort of records; cells are not put in order.
    assert plan.count("Sort [") == 1


@pytest.mark.parametrize("one_time", [True, False])
def test_documents_win_column_by_column(spark, one_time):
    """Made-up documents of the same few keys, also with gaps, blank text and versions that make no cell."""
    rows = logins.normalize_logins(_made_up_logins(spark))
    pick = random.Random(4)
    docs = []
    for i in range(80):
        second = pick.choice([None, *range(5)])
        doc = {"user_id": pick.choice([None, 0, *range(1, 9)]), "loginTime": second if second is None else f"2017-06-01 09:00:0{second}",
               "appVersionNumber": pick.choice([None, -1, 0, 7])}
        texts = ("accountType", "oauthType", "addr", "appType", "appVersion", "deviceNumber", "imei", "kernelInfo")
        docs.append((f"{i:03}", json.dumps(doc | {name: pick.choice([None, "", " ", f"d{i}"]) for name in texts})))
    docs = logins.document_login_time(logins.read_login_documents(spark.createDataFrame(docs + [("x", "no document")], "oid string, body string")))
    # Documents have no log_id: with a time each, logins of even numbers are newer and keep all their cells.
    ts = F.lit(5) if one_time else F.when(F.col("log_id") % 2 == 0, 9).otherwise(5)
    expected = changes.cell_put(ingest.login_cells(rows, ts), ingest.document_cells(docs, 5).withColumn("action_id", F.lit(0)))
    combined = ingest.combined_login_cells(rows, docs, 5 if one_time else ts)
    assert rows_of_spark(combined) == rows_of_spark(expected)
    assert combined.where("qualifier = 'kernelInfo'").count() > 3


def _made_up_logins(spark):
    """Made-up logins of few users in few seconds, so that keys come again within and between weeks, with gaps."""
    pick = random.Random(3)
    rows = []
    for i in range(600):
        time = pick.choice([None] + [dt.datetime(2017, 6, 1, 9, 0, s) for s in range(5)])
        text = [pick.choice([None, "", " \t", f"v{i}"]) for _ in range(4)]
        rows.append((i, f"login_log_w201706{pick.choice(['04', '11', '18', '25'])}", pick.choice([None, 0, 1, 2, 3, 4, 5, 6]), text[0],
                     pick.choice([None, 1, 99]), pick.choice([None, "ANDROID_STUDENT_STORE", "?"]), text[1], text[2], time, text[3], None))
    schema = ("log_id bigint, src_table string, user_id bigint, account_type string, open_type int, client_code string, app_version string, "
              "addr string, login_time timestamp_ntz, device_number string, imei string")
    return spark.createDataFrame(rows + rows[:20], schema)


def test_weeks_are_merged_before_logins_become_cells(spark, root):
    plan = _plan(imports.login_merge_incremental(spark, root))
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    rows = _made_up_logins(spark)
    merged = imports.weekly_login_cells(rows, latest=True)
    assert merged.count() > 200
    assert rows_of_spark(merged) == rows_of_spark(C.latest_cells(imports.weekly_login_cells(rows)))
    assert imports.weekly_login_cells(rows.limit(0), latest=True).count() == 0


def test_versions_of_columns_side_by_side(spark):
    records = spark.createDataFrame([("r", 1, "a", "x"), ("r", 2, "b", None), ("r", 3, "c", None), ("s", 1, None, "y")],
                                    "row_key string, ts bigint, p string, q string")
    kept = {n: {(r.ts, r.p, r.q) for r in C.cell_versions(records, n, ["p", "q"]).where("row_key = 'r'").collect()} for n in (1, 2)}
    assert kept == {1: {(1, None, "x"), (2, None, None), (3, "c", None)}, 2: {(1, None, "x"), (2, "b", None), (3, "c", None)}}


def test_a_page_is_a_key_range(stored):
    page = C.cell_page(stored, "0100000002", 5)
    keys = sorted({r.row_key for r in stored.collect() if r.row_key >= "0100000002"})[:5]
    assert f"LessThanOrEqual(row_key,{keys[-1]})" in _plan(page)
    assert sorted({r.row_key for r in page.collect()}) == keys
    assert C.cell_page(stored, "~", 5).count() == 0


@pytest.mark.parametrize("counts", [[500] + [3] * 39, [1, 300, 2, 90, 1, 1, 40, 5, 5, 5], [7] * 16, [4, 9, 2], [5]])
def test_split_points_beside_wide_rows(spark, counts):
    rows = [(f"k{k:02}", "f", str(q), 1, b"v") for k, n in enumerate(counts) for q in range(n)]
    splits = [r.split_key for r in C.split_points(spark.createDataFrame(rows, C.CELL_SCHEMA), 8).orderBy("split_no").collect()]
    assert len(set(splits)) == min(7, len(counts) - 1) and splits == sorted(splits)
    if len(counts) == 40:
        sizes = [sum(n for k, n in enumerate(counts) if lo <= f"k{k:02}" < hi) for lo, hi in zip(splits, splits[1:] + ["~"])]
        assert max(sizes) <= 1.2 * 117 / 7 + 3


def test_samples_do_not_depend_on_how_files_are_split(spark, root):
    lines = read_table(spark, root, "weather_lines")
    once = rows_of_spark(weather.sample_stored(lines, 0.1, 7))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert rows_of_spark(weather.sample_stored(read_table(spark, root, "weather_lines"), 0.1, 7)) == once
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows_of_spark(weather.sample_stored(lines, 0.1, 8)) != once


def test_absent_cells_take_their_default(spark):
    # Made-up cells: one row has a name of the right type, one an invalid number, one neither.
    rows = [("a", "f", "name", 1, b"x"), ("b", "f", "n", 1, b"123"), ("c", "f", "other", 1, b"")]
    typed = C.cells_to_rows(spark.createDataFrame(rows, C.CELL_SCHEMA),
                            {"name": ("f", "name", "string"), "n": ("f", "n", "int")}, {"name": "none", "n": -1})
    assert sorted(map(tuple, typed.collect())) == [("a", "x", -1), ("b", "none", None), ("c", "none", -1)]


def test_puts_and_both_login_sources_are_published(spark, root, tmp_path):
    table = f"{tmp_path}/profile"
    jobs.publish_snapshot(C.distinct_cells(read_table(spark, root, "profile_cells")), table, 1)
    puts = read_table(spark, root, "cell_actions").where("op = 'put'")
    assert rows_of_spark(cell_store.read_cells(spark, jobs.put_job(spark, table, 2, puts))) == rows_of_spark(cells.cell_put(spark, root))
    path = jobs.combined_import_job(spark, read_table(spark, root, "login_rows"), read_table(spark, root, "login_docs"), f"{tmp_path}/both", 1)
    assert rows_of_spark(cell_store.read_cells(spark, path)) == rows_of_spark(imports.login_import_combined(spark, root))


def test_database_reads_are_split_by_key(spark, root, tmp_path, monkeypatch):
    splits = []

    def scan(spark, url, table, columns=None, where=None, properties=None, split=None):
        splits.append(split)
        return read_table(spark, root, "login_rows").selectExpr("user_id AS USER_ID", "login_time AS LOGIN_TIME")

    monkeypatch.setattr(jdbc, "jdbc_scan", scan)
    monkeypatch.setattr(jdbc, "key_ranges", lambda spark, url, table, column, n, properties: (column, 1, 9, n))
    jobs.login_days_job(spark, "", "T", f"{tmp_path}/days", ranges=3)
    assert splits == [("ID", 1, 9, 3)]
