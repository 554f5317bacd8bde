"""Queries without reference SQL, checked against brute force, stated error bounds or held-out accuracy."""

from __future__ import annotations

import math
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators import changes
from tessera.operators.scan import running_aggregate
from tessera.plans import cells, imports, logins, text, weather
from tessera.sources.tables import read_table
from tests.conftest import data_dir, rows_of_spark

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(scope="module", params=SCALES)
def root(request):
    return str(data_dir() / request.param)


def _simulate_batches(stored_rows, actions):
    """Applies batches one by one in plain Python: puts, then deletes, then gets."""
    table = {}
    for r in stored_rows:
        key = (r.row_key, r.family, r.qualifier)
        if key not in table or r.ts > table[key][0]:
            table[key] = (r.ts, bytes(r.value))
    by_batch = defaultdict(list)
    for a in actions:
        by_batch[a.batch_id].append(a)
    results = []
    for b in sorted(by_batch):
        acts = by_batch[b]
        puts = sorted((a for a in acts if a.op == "put" and None not in (a.family, a.qualifier, a.ts, a.value)),
                      key=lambda a: a.action_id)
        for a in puts:
            key = (a.row_key, a.family, a.qualifier)
            if key not in table or a.ts >= table[key][0]:
                table[key] = (a.ts, bytes(a.value))
        for a in (a for a in acts if a.op == "delete"):
            for key in list(table):
                if key[0] != a.row_key:
                    continue
                if a.family is None or (key[1] == a.family and (a.qualifier is None or key[2] == a.qualifier)):
                    del table[key]
        for a in (a for a in acts if a.op == "get"):
            for key, (ts, value) in table.items():
                if key[0] == a.row_key and (a.family is None or key[1] == a.family) and (
                        a.family is None or a.qualifier is None or key[2] == a.qualifier):
                    results.append((a.action_id, *key, ts, value.hex()))
    final = Counter((*k, ts, v.hex()) for k, (ts, v) in table.items())
    return Counter(results), final


def test_cell_batch_matches_sequential_application(spark, root):
    stored = read_table(spark, root, "profile_cells").dropDuplicates(["row_key", "family", "qualifier", "ts"])
    actions = read_table(spark, root, "cell_actions").where(F.col("op").isin("put", "delete", "get"))
    want_results, want_table = _simulate_batches(stored.collect(), actions.collect())
    table, results = changes.cell_batch(stored, actions)
    assert rows_of_spark(results) == want_results
    assert rows_of_spark(table) == want_table


def test_shared_device_groups_match_union_find(spark, root):
    rows = read_table(spark, root, "login_rows").select("user_id", "device_number").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_device = defaultdict(set)
    for r in rows:
        if r.user_id is not None and r.user_id > 0 and r.device_number is not None and r.device_number.strip(
                " \t\n\r\f\x0b\x1c\x1d\x1e\x1f"):
            parent.setdefault(r.user_id, r.user_id)
            by_device[r.device_number].add(r.user_id)
    for users in by_device.values():
        first, *rest = sorted(users)
        for u in rest:
            a, b = find(first), find(u)
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for u in parent:
        members[find(u)].append(u)
    want = Counter((u, min(m), len(m)) for m in members.values() for u in m)
    assert rows_of_spark(logins.shared_device_groups(spark, root)) == want


def test_role_prediction_held_out_auc(spark):
    root = str(data_dir() / "sf0.01")
    scores = logins.role_prediction(spark, root)
    users = read_table(spark, root, "login_rows").where(F.col("user_id") > 0).select("user_id").distinct()
    assert scores.count() == users.count()
    from tessera.operators.prediction import role_labels

    held = role_labels(read_table(spark, root, "certifications")).where(F.col("user_id") % 5 == 0)
    pairs = [(r.p_teacher, r.label) for r in scores.join(held, "user_id").collect()]
    assert all(0.0 <= p <= 1.0 for p, _ in pairs)
    pos = [p for p, y in pairs if y == 1.0]
    neg = [p for p, y in pairs if y == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) >= 0.85


def test_approx_daily_active_users_within_bounds(spark, root):
    exact = {(r.date, r.type): (r.users, r["count"]) for r in logins.daily_active_users(spark, root).collect()}
    approx = {(r.date, r.type): (r.users, r["count"]) for r in logins.approx_daily_active_users(spark, root).collect()}
    assert exact.keys() == approx.keys()
    close = 0
    for k, (u, c) in exact.items():
        au, ac = approx[k]
        assert ac == c and abs(au - u) <= 0.05 * u + 1
        close += abs(au - u) <= 0.02 * u + 1
    assert close >= 0.95 * len(exact)


def test_quantiles_within_rank_error(spark, root):
    temps = defaultdict(list)
    for r in weather.weather_preprocess(spark, root).join(
            weather.weather_parse(spark, root).select("line", "year").distinct(), "line").collect():
        temps[r.year].append(r.temperature)
    for r in weather.approx_temperature_quantiles(spark, root).collect():
        t = sorted(temps[r.year])
        n = len(t)
        for value, q in ((r.p50, 0.5), (r.p90, 0.9)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(t) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_reading_sample_bounds_and_repeatability(spark, root):
    pairs = rows_of_spark(weather.weather_preprocess(spark, root))
    n = sum(pairs.values())
    sample = rows_of_spark(weather.reading_sample(spark, root))
    assert not sample - pairs
    assert abs(sum(sample.values()) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 3
    assert rows_of_spark(weather.reading_sample(spark, root)) == sample


def test_split_points_balance(spark, root):
    distinct = read_table(spark, root, "profile_cells").dropDuplicates(["row_key", "family", "qualifier", "ts"])
    per_key = {r.row_key: r["count"] for r in distinct.groupBy("row_key").count().collect()}
    n_cells = sum(per_key.values())
    splits = [r.split_key for r in cells.cell_split_points(spark, root).orderBy("split_no").collect()]
    assert len(splits) == 7 and splits == sorted(set(splits)) and all(s in per_key for s in splits)
    bounds = [None, *splits, None]
    for lo, hi in zip(bounds, bounds[1:]):
        keys = [k for k in per_key if (lo is None or k >= lo) and (hi is None or k < hi)]
        size = sum(per_key[k] for k in keys)
        hot = any(per_key[k] > 0.2 * n_cells / 8 for k in keys)
        assert size >= 0.8 * n_cells / 8 - 1e-9 or len(per_key) < 8
        assert size <= 1.2 * n_cells / 8 + 1e-9 or hot


def test_quarantine_accounts_for_every_record(spark, root):
    rejected = Counter(r.source for r in imports.login_ingest_quarantine(spark, root).collect())
    kept_rows = read_table(spark, root, "login_rows").count() - rejected["rows"]
    assert kept_rows == imports.login_import(spark, root).where(
        (F.col("family") == "user") & (F.col("qualifier") == "userId")).count()
    kept_docs = read_table(spark, root, "login_docs").count() - rejected["docs"]
    assert kept_docs == imports.login_document_import(spark, root).where(
        (F.col("family") == "user") & (F.col("qualifier") == "userId")).count()
    kept_text = read_table(spark, root, "login_text").count() - rejected["text"]
    assert kept_text == logins.login_log_parse(spark, root).count()


def test_results_do_not_depend_on_partitioning(spark):
    root = str(data_dir() / "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = [rows_of_spark(f(spark, root)) for f in (cells.cell_chunks, text.top_words, logins.daily_active_users)]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = [rows_of_spark(f(spark, root)) for f in (cells.cell_chunks, text.top_words, logins.daily_active_users)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_laws_between_reports(spark, root):
    dau = logins.daily_active_users(spark, root).collect()
    by_date = defaultdict(dict)
    for r in dau:
        by_date[r.date][r.type] = (r.users, r["count"])
    for types in by_date.values():
        all_users, all_count = types.pop("ALL")
        assert all_count == sum(c for _, c in types.values())
        assert all_users <= sum(u for u, _ in types.values())
    top = {r.year: r.max_temperature for r in weather.max_temperature(spark, root).collect()}
    assert top == {r.year: r.temperature for r in weather.secondary_sort_max(spark, root).collect()}
    assert top == {r.year: r.temperature for r in weather.hottest_reading(spark, root).collect()}


# -------------------------------------------------------------- streaming


def _land(df, path, files, order=None):
    """Lays rows down as ``files`` files (ranges of ``order``), as a stream source folder."""
    parts = df.repartitionByRange(files, order) if order else df.repartition(files)
    parts.write.parquet(path)
    return path


def test_streams_equal_batch_and_survive_restart(spark):
    from tessera.streaming import jobs as S

    root = str(data_dir() / "sf0.001")
    base = tempfile.mkdtemp(prefix="tessera-stream-")
    lines = read_table(spark, root, "text_lines")
    halves = lines.randomSplit([0.5, 0.5], seed=7)
    _land(halves[0], f"{base}/in/a", 3)
    S.word_count_stream(spark, f"{base}/in/a", f"{base}/out", f"{base}/ckpt")
    # Restart over a folder that has grown: earlier files are not counted twice.
    halves[1].write.mode("append").parquet(f"{base}/in/a")
    S.word_count_stream(spark, f"{base}/in/a", f"{base}/out", f"{base}/ckpt")
    S.word_count_stream(spark, f"{base}/in/a", f"{base}/out", f"{base}/ckpt")
    assert rows_of_spark(S.read_word_counts(spark, f"{base}/out")) == rows_of_spark(text.word_count(spark, root))


def test_stream_jobs_equal_batch(spark):
    from tessera.streaming import jobs as S

    root = str(data_dir() / "odd")
    base = tempfile.mkdtemp(prefix="tessera-stream-")
    _land(read_table(spark, root, "weather_lines"), f"{base}/weather", 4)
    S.max_temperature_stream(spark, f"{base}/weather", f"{base}/max", f"{base}/ckpt_max", files_per_batch=2,
                             state_partitions=4)
    assert rows_of_spark(S.read_max_temperatures(spark, f"{base}/max")) == rows_of_spark(
        weather.max_temperature(spark, root))
    _land(read_table(spark, root, "login_rows"), f"{base}/rows", 4, "log_id")
    S.dau_stream(spark, f"{base}/rows", f"{base}/keys", f"{base}/report", f"{base}/ckpt_dau", files_per_batch=2)
    assert rows_of_spark(S.read_dau_report(spark, f"{base}/report")) == rows_of_spark(
        logins.daily_active_users(spark, root))
    S.login_import_stream(spark, f"{base}/rows", f"{base}/cells", f"{base}/ckpt_cells", files_per_batch=2)
    assert rows_of_spark(S.read_login_cells(spark, f"{base}/cells")) == rows_of_spark(
        imports.login_import(spark, root))


def test_login_streams_resume_and_take_late_rows(spark):
    from tessera.streaming import jobs as S

    root = str(data_dir() / "odd")
    base = tempfile.mkdtemp(prefix="tessera-stream-")
    rows = read_table(spark, root, "login_rows")
    # The first run sees the rows up to a log_id; late rows for old dates arrive in the second run.
    cut = rows.approxQuantile("log_id", [0.6], 0.0)[0]
    _land(rows.where(F.col("log_id") <= cut), f"{base}/in", 3, "log_id")
    S.dau_stream(spark, f"{base}/in", f"{base}/keys", f"{base}/report", f"{base}/ckpt_dau")
    S.login_import_stream(spark, f"{base}/in", f"{base}/cells", f"{base}/ckpt_cells")
    rows.where(F.col("log_id") > cut).write.mode("append").parquet(f"{base}/in")
    for _ in range(2):
        S.dau_stream(spark, f"{base}/in", f"{base}/keys", f"{base}/report", f"{base}/ckpt_dau")
        S.login_import_stream(spark, f"{base}/in", f"{base}/cells", f"{base}/ckpt_cells")
    assert rows_of_spark(S.read_dau_report(spark, f"{base}/report")) == rows_of_spark(
        logins.daily_active_users(spark, root))
    assert rows_of_spark(S.read_login_cells(spark, f"{base}/cells")) == rows_of_spark(
        imports.login_import(spark, root))


def test_batches_on_a_wide_row_meet_only_what_they_read(spark, monkeypatch):
    """Made-up actions: every batch puts a cell into a row of 500 columns, reads the row and then deletes it."""
    ordered = []

    def counted(df, *args):
        ordered.append(df.count())
        return running_aggregate(df, *args)

    monkeypatch.setattr(changes, "running_aggregate", counted)
    cells = spark.range(500).selectExpr("'r' row_key", "'f' family", "cast(id AS string) qualifier", "1L ts", "binary('v') value")
    ops = [(3 * b + i, 2 * b + (i == 2), op, "r", "f" if i == 0 else None, f"q{b}" if i == 0 else None, 5 if i == 0 else None,
            b"w" if i == 0 else None) for b in range(40) for i, op in enumerate(["put", "get", "delete"])]
    actions = spark.createDataFrame(ops, "action_id BIGINT, batch_id BIGINT, op STRING, row_key STRING, family STRING, "
                                         "qualifier STRING, ts BIGINT, value BINARY")
    table, results = changes.cell_batch(cells, actions)
    read = {r.action_id: r["count"] for r in results.groupBy("action_id").count().collect()}
    assert read == {3 * b + 1: 501 if b == 0 else 1 for b in range(40)} and table.count() == 0
    assert max(ordered) <= len(ops)


def test_cell_batch_tricky_rows(spark):
    # Made-up table and actions covering ties, deletes and re-puts across batches.
    schema = "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value BINARY"
    stored = spark.createDataFrame([
        ("r1", "f", "a", 5, b"s1"), ("r1", "f", "a", 3, b"old"), ("r1", "g", "b", 1, b"s2"),
        ("r2", "f", "a", 9, b"s3"), ("r3", "f", "a", 1, b"s4"),
    ], schema)
    acts_schema = ("action_id BIGINT, batch_id BIGINT, op STRING, row_key STRING, family STRING, "
                   "qualifier STRING, ts BIGINT, value BINARY")
    actions = spark.createDataFrame([
        (1, 0, "put", "r1", "f", "a", 5, b"tie-wins"),
        (2, 0, "get", "r1", "f", "a", None, None),
        (3, 1, "put", "r1", "f", "a", 4, b"older-loses"),
        (4, 1, "delete", "r1", "f", "a", None, None),
        (5, 1, "get", "r1", None, None, None, None),
        (6, 2, "put", "r1", "f", "a", 2, b"after-delete"),
        (7, 2, "delete", "r2", None, None, None, None),
        (8, 2, "get", "r2", None, None, None, None),
        (9, 3, "put", "r2", "f", "a", 1, b"back"),
        (10, 3, "put", "r2", "f", "a", 1, b"later-action"),
        (11, 3, "delete", "r3", "f", None, None, None),
        (12, 3, "get", "r2", "f", None, None, None),
        (13, 3, "get", "r3", None, None, None, None),
        (14, 4, "get", "r9", None, None, None, None),
        (15, 4, "get", "r1", "f", "a", None, None),
        (16, 4, "put", "r1", "g", None, 7, b"no-qualifier"),
    ], acts_schema)
    want_results, want_table = _simulate_batches(stored.collect(), actions.collect())
    table, results = changes.cell_batch(stored, actions)
    assert rows_of_spark(results) == want_results
    assert rows_of_spark(table) == want_table
    got = {r.action_id: bytes(r.value) for r in results.collect() if r.qualifier == "a"}
    assert got[2] == b"tie-wins" and got[15] == b"after-delete" and got[12] == b"later-action"
    assert 8 not in got and 14 not in {r.action_id for r in results.collect()}


def test_frequent_words_within_stated_bounds(spark, root):
    exact = {r.word: r["count"] for r in text.word_count(spark, root).collect()}
    n = sum(exact.values())
    got = {r.word: r.est_count for r in text.approx_top_words(spark, root).collect()}
    assert len(got) == len(set(got))
    for word, c in exact.items():
        if c >= 0.001 * n:
            assert word in got
        if c < (0.001 - 0.0001) * n:
            assert word not in got
    for word, est in got.items():
        assert exact[word] - 0.0001 * n <= est <= exact[word] + 0.0001 * n


def test_compacted_stream_table_equals_batch_import(spark):
    from tessera.sources import cells as cell_store
    from tessera.streaming import jobs as S

    root = str(data_dir() / "sf0.001")
    base = tempfile.mkdtemp(prefix="tessera-stream-")
    _land(read_table(spark, root, "login_rows"), f"{base}/rows", 3, "log_id")
    S.login_import_stream(spark, f"{base}/rows", f"{base}/cells", f"{base}/ckpt", files_per_batch=1)
    S.compact_login_cells(spark, f"{base}/cells", f"{base}/compact")
    assert rows_of_spark(cell_store.read_cells(spark, f"{base}/compact")) == rows_of_spark(
        imports.login_import(spark, root))


def test_more_laws(spark, root):
    from tessera.plans import certifications as certs

    by_role = {r.role: r.users for r in certs.users_by_role(spark, root).collect()}
    distinct = {r.role: r.users for r in certs.users_by_role_distinct(spark, root).collect()}
    assert distinct.keys() == by_role.keys() and all(distinct[k] <= by_role[k] for k in by_role)
    totals = logins.login_totals(spark, root).first()
    assert sum(r.logins for r in logins.logins_per_device(spark, root).collect()) == totals.logins
    assert sum(r.logins for r in logins.logins_per_user(spark, root).collect()) == totals.logins
    lines = read_table(spark, root, "weather_lines").count()
    assert sum(r.lines for r in weather.weather_status_summary(spark, root).collect()) == lines
    tokens = text.token_counter(spark, root).first().tokens
    assert sum(r["count"] for r in text.word_count(spark, root).collect()) == tokens == text.tokenize(spark, root).count()
    chunks = Counter((r.row_key, r.chunk) for r in cells.cell_chunks(spark, root).collect())
    last = {}
    for (key, chunk) in chunks:
        last[key] = max(last.get(key, -1), chunk)
    assert all(n == 10 for (key, chunk), n in chunks.items() if chunk < last[key])
