"""Small hand-made inputs with known answers, one per operator behaviour."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.binary import bytes_int, bytes_long, int_bytes, long_bytes
from tessera.functions.time import strict_datetime
from tessera.operators import cells as C
from tessera.operators import changes, ingest, logins, reports, text, weather
from tessera.plans.certifications import export_line
from tessera.sources.documents import document_scan

# A made-up observation: station, time, place and station type, then temperature and quality from column 88 on.
SAMPLE = "0060" + "704512" + "00841" + "196203190740" + "4+51277+006914FM-15+0044".ljust(60, "9") + "+00371" + "9" * 12


def lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "line STRING")


def test_tokenize_splits_on_five_separators_only(spark):
    df = lines(spark, "late train late again", "a\tb\fc\rd", "x\u000by z", "", "   ")
    assert [r.word for r in text.tokenize(df).collect()] == [
        "late", "train", "late", "again", "a", "b", "c", "d", "x\u000by z"]


def test_words_count_as_they_are_written(spark):
    df = lines(spark, "Red red blue; blue", "red", "", "blue; -> Red red")
    assert dict(text.word_count(df).collect()) == {"red": 3, "Red": 2, "blue;": 2, "blue": 1, "->": 1}


def test_top_words_ties_by_word_and_keeps_unicode(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("é", 5), ("z", 1)], "word STRING, count BIGINT")
    got = [(r.rank, r.word, r["count"]) for r in text.top_words(counts, 3).collect()]
    assert got == [(1, "é", 5), (2, "a", 2), (3, "b", 2)]
    assert [r.rank for r in text.top_words(counts).orderBy("rank").collect()] == [1, 2, 3, 4]


def test_parse_count_lines(spark):
    df = lines(spark, "late 1", "bad", "neg -3", "x 1.5", "late 1")
    assert [tuple(r) for r in text.parse_count_lines(df).collect()] == [("late", 1)]


def test_token_counter_is_case_sensitive(spark):
    df = lines(spark, "late Late LATE late, late")
    assert tuple(text.token_counter(df, "late").first()) == (5, 2)
    assert tuple(text.token_counter(lines(spark, ""), "late").first()) == (0, 0)


def test_weather_parse_sample_line(spark):
    missing = SAMPLE[:87] + "+9999" + SAMPLE[92:]
    short = SAMPLE[:80]
    unsigned = SAMPLE[:87] + "00011" + SAMPLE[92:]
    bad_quality = SAMPLE[:92] + "3" + SAMPLE[93:]
    minus = SAMPLE[:87] + "-9999" + SAMPLE[92:]
    rows = weather.weather_parse(lines(spark, SAMPLE, missing, short, unsigned, bad_quality, minus)).collect()
    first = rows[0]
    assert (first.station_id, first.year, first.temperature, first.quality, first.status) == (
        "704512-00841", 1962, 37, "1", "valid")
    assert first.observed_at == dt.datetime(1962, 3, 19, 7, 40)
    assert [r.status for r in rows] == ["valid", "missing", "malformed", "malformed", "bad_quality", "valid"]
    assert rows[2].year is None and rows[5].temperature == -9999


def test_temperature_aggregates(spark):
    readings = spark.createDataFrame(
        [(1950, 10, "b"), (1950, 5, "a"), (1951, -15, "c"), (1951, 0, "d"), (1952, 10, "x"), (1952, 20, "y"),
         (1953, 7, "s2"), (1953, 7, "s1")],
        "year INT, temperature INT, station_id STRING")
    assert dict(weather.max_temperature(readings).collect())[1950] == 10
    avg = {r.year: (r.readings, r.avg_temperature) for r in weather.avg_temperature(readings).collect()}
    assert avg[1951] == (2, -7) and avg[1952] == (2, 15)
    hot = {r.year: (r.temperature, r.station_id) for r in weather.hottest_reading(readings).collect()}
    assert hot[1953] == (7, "s1") and hot[1952] == (20, "y")
    assert tuple(weather.temperature_extremes(readings).first()) == (20, -15)
    empty = readings.where(F.lit(False))
    assert tuple(weather.temperature_extremes(empty).first()) == (None, None)


def test_login_log_parse_rules(spark):
    # Made-up login log lines.
    df = lines(
        spark,
        "41,23,ANDROID_STUDENT_STORE,2019-05-06,2019-05-06 12:00:15.0",
        "1,abc,pc_web,2019-05-06,2019-05-06 12:00:15.0",
        "2,5,ZHSW_IOS_STORE,2019-05-06,2019-05-06 12:00:15.0",
        "3,5,IOS_X,2019-02-30,2019-02-30 12:00:15.0",
        "4,5,IOS_X,2019-05-06,2019-05-06 12:00:15.0\r",
        "5,5,IOS_X,2019-05-06,2019-05-06 12:00:15.0,,",
        "6,5,IOS_X,2019-05-06,2019-05-06 12:00:15.0,extra",
        "7,5,IOS_X,2019-05-06",
        "",
        "8,+9,IOS_X,2019-05-06,2019-05-06 6:20:15.0",
        "9,99999999999999999999,ios_x,2019-05-06,2019-05-06 12:00:15.0",
    )
    labelled = [(r.user_id, r.device, r.reason) for r in logins.label_login_log(df).collect()]
    assert labelled[0] == (23, "ANDROID", None)
    assert labelled[1] == (0, "PC", None)
    assert labelled[2][2] == "bad_client"
    assert labelled[3][2] == "bad_time"
    assert labelled[4][2] == "bad_time"
    assert labelled[5][2] is None
    assert labelled[6][2] == "bad_fields"
    assert labelled[7][2] == "bad_fields"
    assert labelled[8][2] == "bad_fields"
    assert labelled[9][2] == "bad_time"
    assert labelled[10] == (0, "IOS", None)


def _login_rows(spark, rows):
    # Rows passed in are made up for the tests.
    schema = ("log_id BIGINT, src_table STRING, user_id BIGINT, account_type STRING, open_type INT, "
              "client_code STRING, app_version STRING, addr STRING, login_time TIMESTAMP_NTZ, "
              "device_number STRING, imei STRING")
    return spark.createDataFrame(rows, schema)


def test_login_days_and_export(spark):
    rows = _login_rows(spark, [
        (1, "w", 7, None, None, None, None, None, dt.datetime(2019, 5, 6, 1, 0), None, None),
        (2, "w", None, None, None, None, None, None, None, None, None),
        (3, "w", None, None, None, None, None, None, dt.datetime(1970, 1, 1, 5), None, None),
    ])
    assert [tuple(r) for r in logins.login_days(rows).collect()] == [(7, 18022)]
    norm = spark.createDataFrame([(1, 1, None, None, 10000)], "log_id BIGINT, user_id BIGINT, app_type STRING, "
                                 "app_platform STRING, login_ms BIGINT")
    assert logins.export_lines(norm).first().value == "1,,,10000"


def test_normalize_code_tables(spark):
    # Made-up login rows.
    rows = _login_rows(spark, [
        (1, "w", None, None, 5, "ZHSW_IOS_STORE", None, None, dt.datetime(2019, 5, 6, 12, 0), None, None),
        (2, "w", 3, "EMAIL", 9, " PC_WEB", None, None, None, None, None),
        (3, "w", 3, "EMAIL", None, None, None, None, None, None, None),
        (4, "w", 3, "EMAIL", 1, "ANDROID_VIP_STORE", None, None, None, None, None),
    ])
    got = [(r.user_id, r.login_ms, r.account_type, r.oauth_type, r.app_type, r.app_platform)
           for r in logins.normalize_logins(rows).collect()]
    assert got == [
        (0, 1557115200000, "UNKNOWN", "WECHAT", "ZHSW_STORE", "IOS"),
        (3, 0, "EMAIL", None, "WEB", "PC"),
        (3, 0, "EMAIL", None, None, None),
        (3, 0, "EMAIL", "QQ", "SX_STORE", "ANDROID"),
    ]


def test_login_cells_key_and_values(spark):
    # A made-up normalised login.
    norm = spark.createDataFrame(
        [(3, 42, 1600000789, "  ", None, None, "SX_STORE", "IOS", "3.4", None, None)],
        "log_id BIGINT, user_id BIGINT, login_ms BIGINT, account_type STRING, oauth_type STRING, addr STRING, "
        "app_type STRING, app_platform STRING, app_version STRING, device_number STRING, imei STRING")
    got = {(r.family, r.qualifier): r for r in ingest.login_cells(norm, 5).collect()}
    assert {r.row_key for r in got.values()} == {"000001600000000000000042"}
    assert set(got) == {("user", "userId"), ("user", "loginTime"), ("app", "appType"), ("app", "appPlatform"),
                        ("app", "appVersion")}
    assert bytes(got[("user", "loginTime")].value) == (1600000).to_bytes(8, "big")
    assert bytes(got[("app", "appType")].value) == b"SX_STORE"


def test_user_cells_key(spark):
    # Made-up users.
    users = spark.createDataFrame([(314, dt.datetime(2019, 5, 6, 9), 0), (7, None, 0), (8, dt.datetime(2018, 1, 1), 1)],
                                  "user_id BIGINT, create_time TIMESTAMP_NTZ, is_deleted INT")
    got = ingest.user_cells(users, 1).collect()
    assert {r.row_key for r in got} == {"20190506000000000314"}
    join = [r for r in got if r.qualifier == "joinDate"][0]
    assert int.from_bytes(bytes(join.value), "big") == 20190506


def test_byte_codecs_round_trip(spark):
    df = spark.createDataFrame([(17,), (-17,), (2**31 - 1,), (-(2**31),), (0,)], "v INT")
    out = df.select("v", int_bytes(F.col("v")).alias("i"), long_bytes(F.col("v")).alias("l"))
    for r in out.collect():
        assert bytes(r.i) == r.v.to_bytes(4, "big", signed=True)
        assert bytes(r.l) == r.v.to_bytes(8, "big", signed=True)
    back = out.select("v", bytes_int(F.col("i")).alias("i"), bytes_long(F.col("l")).alias("l"),
                      bytes_int(F.col("l")).alias("wrong")).collect()
    assert all(r.i == r.v and r.l == r.v and r.wrong is None for r in back)
    assert bytes(df.select(int_bytes(F.lit(17))).first()[0]) == bytes.fromhex("00000011")


def _cells(spark, rows):
    return spark.createDataFrame(rows, "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value BINARY")


def test_cell_reads(spark):
    cells = _cells(spark, [("0001", "i", "a", 1, b"x"), ("0002", "i", "a", 1, b"y")])
    req = spark.createDataFrame([(1, "0001"), (2, "0003")], "action_id BIGINT, row_key STRING")
    assert sorted(tuple(r) for r in C.cell_exists(cells, req).collect()) == [(1, "0001", True), (2, "0003", False)]
    assert C.family_filter(cells, "GREATER_OR_EQUAL", "userId").count() == 0
    assert C.row_filter_compare(cells, "NO_OP", "0001").count() == 0
    assert C.row_filter_compare(cells, "EQUAL", None).count() == 0
    assert C.row_filter_compare(cells, "NOT_EQUAL", "0001").count() == 1


def test_delete_family_keeps_other_family(spark):
    cells = _cells(spark, [("u0001", "info", "name", 1, b"a"), ("u0001", "info", "age", 1, b"1"),
                           ("u0001", "jobs", "one", 1, b"x"), ("u0001", "jobs", "two", 1, b"y")])
    deletes = spark.createDataFrame([("u0001", "jobs", None)], "row_key STRING, family STRING, qualifier STRING")
    assert sorted(r.qualifier for r in changes.cell_delete(cells, deletes).collect()) == ["age", "name"]


def test_column_delete_removes_newest_version_only(spark):
    cells = _cells(spark, [("r", "f", "q", 1, b"old"), ("r", "f", "q", 2, b"new"), ("r", "f", "q", 3, b"newest")])
    one = spark.createDataFrame([("r", "f", "q")], "row_key STRING, family STRING, qualifier STRING")
    assert sorted(r.ts for r in changes.cell_delete(cells, one).collect()) == [1, 2]
    two = one.unionByName(one)
    assert [r.ts for r in changes.cell_delete(cells, two).collect()] == [1]


def test_put_rules(spark):
    stored = _cells(spark, [("0001", "info", "age", 5, b"\x00\x00\x00\x10"), ("0001", "info", "name", 9, b"n")])
    puts = spark.createDataFrame(
        [(1, "0001", "info", "age", 5, bytes.fromhex("00000011")), (2, "0001", "info", "name", 3, b"old"),
         (3, "0002", "info", "age", 7, b"a"), (4, "0002", "info", "age", 7, b"b")],
        "action_id BIGINT, row_key STRING, family STRING, qualifier STRING, ts BIGINT, value BINARY")
    got = {(r.row_key, r.qualifier): bytes(r.value) for r in changes.cell_put(stored, puts).collect()}
    assert got == {("0001", "age"): bytes.fromhex("00000011"), ("0001", "name"): b"n", ("0002", "age"): b"b"}
    again = changes.cell_put(changes.cell_put(stored, puts), puts)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, changes.cell_put(stored, puts).collect()))
    decoded = C.cells_to_rows(changes.cell_put(stored, puts), {"age": ("info", "age", "int")})
    assert {r.row_key: r.age for r in decoded.collect()} == {"0001": 17, "0002": None}


def test_guards_compare_bytes(spark):
    stored = _cells(spark, [("r", "info", "flag", 1, bytes.fromhex("00000001"))])
    acts = spark.createDataFrame(
        [(1, "r", "info", "x", 2, b"text-guard", "info", "flag", b"1"),
         (2, "r", "info", "y", 2, b"int-guard", "info", "flag", bytes.fromhex("00000001")),
         (3, "r", "info", "z", 2, b"absent-guard", "info", "missing", None)],
        "action_id BIGINT, row_key STRING, family STRING, qualifier STRING, ts BIGINT, value BINARY, "
        "guard_family STRING, guard_qualifier STRING, guard_value BINARY")
    got = {r.qualifier for r in changes.check_and_put(stored, acts).collect()}
    assert got == {"flag", "y", "z"}


def test_counter_increments(spark):
    stored = _cells(spark, [])
    incs = spark.createDataFrame([("20180101", "daily", "hits", d, i) for i, d in enumerate([1, 2, -1, 0])],
                                 "row_key STRING, family STRING, qualifier STRING, delta BIGINT, ts BIGINT")
    got = changes.cell_increment(stored, incs).collect()
    assert [(r.value, r.ts) for r in got] == [(2, 3)]


def test_row_upsert_last_change_wins(spark):
    table = spark.createDataFrame([], "book_id BIGINT, name STRING, price INT")
    ch = spark.createDataFrame([(1, 1, "A", 7800), (2, 1, "A", 7800), (3, 2, "B", None), (4, 2, None, 5)],
                               "change_id BIGINT, book_id BIGINT, name STRING, price INT")
    out = changes.row_upsert(table, ch, ["book_id"], "change_id")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "A", 7800), (2, None, 5)]
    kept = changes.row_delete(out.unionByName(spark.createDataFrame([(3, "C", None)], out.schema)), F.col("price") < 1000)
    assert sorted(r.book_id for r in kept.collect()) == [1, 3]


def test_daily_active_users_from_cells(spark):
    # Made-up login cells.
    cells = _cells(spark, [("001557115200000000000042", "app", "appType", 1, b"ZD_STORE"),
                           ("001557115200000000000042", "user", "userId", 1, b"x"),
                           ("001557115201000000000042", "user", "userId", 1, b"x"),
                           ("short", "user", "userId", 1, b"x")])
    got = reports.daily_active_users(reports.logins_from_cells(cells, "+08:00")).collect()
    assert sorted(tuple(r) for r in got) == [("2019-05-06", "ALL", 1, 2), ("2019-05-06", "WEB", 1, 1),
                                              ("2019-05-06", "ZD", 1, 1)]


def test_school_lookup_rules(spark):
    df = lines(spark, "1,A", "1, B ", "2\tC", "x3,D", "id,province", "", "  ", ",E", " 4 ,F", "5,  ", "6,G,H")
    got = sorted(tuple(r) for r in reports.school_lookup(df).collect())
    assert got == [(1, "B"), (4, "F"), (6, "G,H")]


def test_put_with_two_versions_retained(spark):
    # Made-up cells and puts.
    stored = _cells(spark, [("r", "f", "q", 1, b"v1"), ("r", "f", "q", 2, b"v2"), ("r", "f", "q", 3, b"v3"),
                            ("r", "f", "other", 1, b"o1")])
    puts = spark.createDataFrame(
        [(1, "r", "f", "q", 3, b"same-ts"), (2, "r", "f", "q", 5, b"v5"), (3, "r", "f", "q", 0, b"too-old")],
        "action_id BIGINT, row_key STRING, family STRING, qualifier STRING, ts BIGINT, value BINARY")
    got = sorted((r.qualifier, r.ts, bytes(r.value)) for r in changes.cell_put(stored, puts, versions=2).collect())
    assert got == [("other", 1, b"o1"), ("q", 3, b"same-ts"), ("q", 5, b"v5")]



@pytest.mark.parametrize("op,expected", [
    ("LESS", {"a"}), ("LESS_OR_EQUAL", {"a", "b"}), ("EQUAL", {"b"}), ("NOT_EQUAL", {"a", "c"}),
    ("GREATER_OR_EQUAL", {"b", "c"}), ("GREATER", {"c"}), ("NO_OP", set()),
])
def test_compare_operators(spark, op, expected):
    cells = _cells(spark, [(k, "f", "q", 1, b"x") for k in ("a", "b", "c")])
    assert {r.row_key for r in C.row_filter_compare(cells, op, "b").collect()} == expected
    fams = _cells(spark, [("r", k, "q", 1, b"x") for k in ("a", "b", "c")])
    assert {r.family for r in C.family_filter(fams, op, "b").collect()} == expected


def test_second_sixty_is_no_time(spark):
    times = spark.createDataFrame([("2017-05-01 10:00:59",), ("2017-05-01 10:00:60",)], "t STRING")
    assert [r[0] is None for r in times.select(strict_datetime(F.col("t"))).collect()] == [False, True]


def test_text_cells_that_are_not_utf8_are_null(spark):
    cells = _cells(spark, [("a", "f", "q", 1, b"\xff\xfe"), ("b", "f", "q", 1, "é".encode())])
    got = {r.row_key: r.v for r in C.cells_to_rows(cells, {"v": ("f", "q", "string")}).collect()}
    assert got == {"a": None, "b": "é"}


def test_export_prints_times_as_stored(spark):
    row = "1 AS cert_id, 2 AS user_id, 3 AS school_id, 1 AS register_flag, 0 AS is_deleted, 1 AS source_type"
    df = spark.sql(f"SELECT {row}, TIMESTAMP_NTZ'2018-03-11 02:30:00' AS create_time")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")  # where that hour does not exist
    try:
        assert export_line(df).first()[0] == "1,2,3,1,2018-03-11 02:30:00.0,0,1"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_wrapped_document_ids(spark, tmp_path):
    (tmp_path / "docs.json").write_text('{"_id": {"$oid": "5a"}, "a": 1}\n{"_id": "5b"}\n')
    assert sorted(r.oid for r in document_scan(spark, str(tmp_path), "text").collect()) == ["5a", "5b"]
