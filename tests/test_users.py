"""Users over time: profiles read from a database, purges of several tables, and who returns."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tessera.operators import changes, prediction
from tessera.plans import jobs, users
from tessera.sources import jdbc, versions
from tests.conftest import assert_same, data_dir, duck, rows_of_spark

CELLS = "row_key string, family string, qualifier string, ts bigint, value binary"


def table(spark, keys):
    return spark.createDataFrame([(key, family, "q", 1, b"v") for key in keys for family in "ab"], CELLS)


def keys_of(tables):
    return {name: {r.row_key for r in cells.collect()} for name, cells in tables.items()}


def test_a_purge_changes_all_tables_at_once(spark, tmp_path, monkeypatch):
    """Made-up keys: a time of 12 digits, then the user's id."""
    key = lambda time, user: f"{time:012d}{user:012d}"
    people = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (None, 1)], "user_id bigint, is_deleted int")
    login = [key(t, u) for t in range(5) for u in (1, 2, 3, 4)] + ["short", "0123456789abnot a number"]
    root = str(tmp_path / "tables")
    jobs.publish_tables({"login": table(spark, login), "certify": table(spark, [key(9, 3), key(9, 4)])}, root, 1)
    before = keys_of(jobs.current_tables(spark, root))

    def stopped(*args):
        raise RuntimeError("stopped before the record")

    with monkeypatch.context() as m:
        m.setattr(versions, "publish", stopped)
        with pytest.raises(RuntimeError):
            jobs.purge_users_job(spark, people, root, 2)
    assert keys_of(jobs.current_tables(spark, root)) == before

    left = {"login": {k for k in login if k[12:].lstrip("0") not in ("1", "3")}, "certify": {key(9, 4)}}
    for version in (2, 3):
        jobs.purge_users_job(spark, people, root, version)
        assert keys_of(jobs.current_tables(spark, root)) == left


def test_a_purge_leaves_cells_in_their_files(spark, tmp_path, monkeypatch):
    """Made-up keys: one second for every user. The tables stay in place even if Spark would rather shuffle them."""
    people = spark.range(0, 400, 3).selectExpr("id AS user_id", "1 AS is_deleted")
    cells = table(spark, [f"{9:012d}{user:012d}" for user in range(400)]).repartitionByRange(4, "row_key")
    root = str(tmp_path / "tables")
    jobs.publish_tables({"login": cells}, root, 1, ranged=["login"])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = jobs.current_tables(spark, root)["login"]
        plan = changes.purge_users(stored, people)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        jobs.purge_users_job(spark, people, root, 2)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    left = jobs.current_tables(spark, root)["login"]
    files = left.groupBy("family", F.input_file_name().alias("file")).agg(F.min("row_key").alias("lo"), F.max("row_key").alias("hi"))
    for family in "ab":
        ranges = sorted((r.lo, r.hi) for r in files.where(F.col("family") == family).collect())
        assert len(ranges) == 4 and all(hi < lo for (_, hi), (lo, _) in zip(ranges, ranges[1:]))
    assert rows_of_spark(left) == rows_of_spark(cells.where("cast(substring(row_key, 13) AS int) % 3 > 0"))
    monkeypatch.setattr(changes, "COPIED_USERS", 3)
    assert rows_of_spark(changes.purge_users(stored, people)) == rows_of_spark(left)


def test_a_purge_writes_cells_as_they_are_stored(spark, tmp_path, monkeypatch):
    """Made-up keys, stored from the last to the first: a purge that sorted them would turn them round."""
    people = spark.range(0, 40, 3).selectExpr("id AS user_id", "1 AS is_deleted")
    keys = [f"{9:012d}{user:012d}" for user in reversed(range(40))]
    cells = spark.createDataFrame([(key, "a", "q", 1, b"v") for key in keys], CELLS).coalesce(1)
    root = str(tmp_path / "tables")
    jobs.publish_tables({"login": cells}, root, 1, in_order=True)
    settings = spark.conf.getAll
    jobs.purge_users_job(spark, people, root, 2)
    assert spark.conf.getAll == settings
    left = [key for key in keys if int(key[12:]) % 3]
    assert [r.row_key for r in jobs.current_tables(spark, root)["login"].collect()] == left
    # Too many users to copy: the join shuffles the cells, so they are put in order again.
    monkeypatch.setattr(changes, "COPIED_USERS", 3)
    jobs.purge_users_job(spark, spark.range(0, 40, 2).selectExpr("id AS user_id", "1 AS is_deleted"), root, 3)
    assert [r.row_key for r in jobs.current_tables(spark, root)["login"].collect()] == sorted(k for k in left if int(k[12:]) % 2)


def test_profiles_come_from_filtered_key_ranges(spark, tmp_path, monkeypatch):
    """With a stand-in for the database that answers queries from the given tables."""
    folder = data_dir() / "sf0.001"
    con, asked = duck(folder), []
    con.execute("CREATE VIEW certs AS SELECT cert_id AS id, user_id AS userid, school_id AS schoolid, "
                "register_flag AS registerflag, create_time, is_deleted, source_type FROM certifications")
    con.execute("CREATE VIEW logs AS SELECT log_id AS id, * FROM login_rows")

    def scan(spark, url, name, columns=None, where=None, properties=None, split=None, fetch_size=0):
        asked.append((name, where, split))
        arrow = con.execute(f"SELECT {', '.join(columns)} FROM {name} WHERE {where or 'true'}").to_arrow_table()
        path = str(tmp_path / f"{name}.parquet")
        pq.write_table(arrow, path)
        return spark.read.parquet(path)

    monkeypatch.setattr(jdbc, "jdbc_scan", scan)
    monkeypatch.setattr(jdbc, "key_ranges", lambda spark, url, name, key, n, properties: (key, 0, 100, n))
    schools = spark.read.parquet(str(folder / "school_lines.parquet"))
    root = str(tmp_path / "profiles")
    for version in (1, 2):
        jobs.user_profile_job(
            spark, "jdbc:any", "app_users", "certs", [("logs", jobs.LOGIN_COLUMNS_NEW)], schools, root, version, ranges=3
        )
    assert_same(spark.read.parquet(jobs.current_snapshot(spark, root)), con, users.USER_PROFILE_SQL)
    assert asked[:3] == [
        ("app_users", "IS_DELETED = 0 AND CREATE_TIME IS NOT NULL", ("USER_ID", 0, 100, 3)),
        ("certs", jobs.CERTIFY_FILTER, ("ID", 0, 100, 3)),
        ("logs", None, ("ID", 0, 100, 3)),
    ]


def ranked_apart(scores: dict, returned: set) -> float:
    """Share of pairs of one who returned and one who did not in which the first has the higher score."""
    yes, no = [s for u, s in scores.items() if u in returned], [s for u, s in scores.items() if u not in returned]
    rng = random.Random(1)
    pairs = [(rng.choice(yes), rng.choice(no)) for _ in range(40_000)]
    return sum((a > b) + 0.5 * (a == b) for a, b in pairs) / len(pairs)


def test_returns_are_predicted_from_the_past_only(spark, tmp_path):
    folder = data_dir() / "sf0.01"
    dates = prediction.login_dates(spark.read.parquet(str(folder / "login_rows.parquet"))).cache()
    cutoff = dt.date.fromisoformat(users.RETURN_CUTOFF)
    past = dates.where(f"day < date'{cutoff}'")
    path = str(tmp_path / "model")
    prediction.train_return_model(dates, users.RETURN_CUTOFF).save(path)
    model = PipelineModel.load(path)
    scores = prediction.score_returns(model, dates, users.RETURN_CUTOFF)
    assert rows_of_spark(scores) == rows_of_spark(
        prediction.score_returns(prediction.train_return_model(past, users.RETURN_CUTOFF), past, users.RETURN_CUTOFF)
    )
    scores = dict(scores.collect())
    assert set(scores) == {r.user_id for r in past.select("user_id").distinct().collect()}
    after = dates.where(f"day >= date'{cutoff}' AND day < date'{cutoff + dt.timedelta(days=28)}'")
    assert ranked_apart(scores, {r.user_id for r in after.collect()}) > 0.58
    # The same model scores a later day.
    later = dict(prediction.score_returns(model, dates, "2018-02-11").collect())
    assert set(later) >= set(scores) and all(0 <= p <= 1 for p in later.values())
