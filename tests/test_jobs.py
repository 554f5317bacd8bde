"""Write steps of the jobs: file layouts, SequenceFiles, Avro, JDBC sources and report sinks, snapshots."""

from __future__ import annotations

import glob
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tessera.operators import text, weather
from tessera.plans import certifications, imports, jobs, logins
from tessera.sources import cells as cell_store
from tessera.sources.files import _TaskCounts
from tessera.sources.tables import read_table
from tests.conftest import data_dir, rows_of_spark

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="tessera-job-")


@pytest.fixture(scope="module")
def root():
    return str(data_dir() / "sf0.001")


def _parts(path):
    return sorted(p for p in glob.glob(f"{path}/part-*") if not p.endswith(".crc"))


def test_word_count_text_output_refuses_existing_folder(spark, root, workdir):
    lines = read_table(spark, root, "text_lines")
    out = f"{workdir}/wc"
    jobs.word_count_job(lines, out)
    written = spark.read.text(out).select(F.split("value", "\t", 2).alias("p"))
    got = written.select(F.col("p")[0].alias("word"), F.col("p")[1].cast("bigint").alias("count"))
    assert rows_of_spark(got) == rows_of_spark(text.word_count(lines))
    with pytest.raises(Exception):
        jobs.word_count_job(lines, out)


def test_top_words_lines_in_rank_order(spark, root, workdir):
    lines = read_table(spark, root, "text_lines")
    out = f"{workdir}/top"
    jobs.top_words_job(lines, out, n=20)
    written = [r.value.split("\t") for r in spark.read.text(out).collect()]
    expected = text.top_words(text.word_count(lines), 20).orderBy("rank").collect()
    assert written == [[r.word, str(r["count"])] for r in expected]


def test_token_counter_sequencefile_and_count(spark, root, workdir):
    lines = read_table(spark, root, "text_lines")
    out = f"{workdir}/tokens"
    matched = jobs.token_counter_job(lines, "the", out)
    pairs = spark.sparkContext.sequenceFile(out).toDF(["word", "one"])
    counts = text.token_counter(lines, "the").first()
    assert pairs.count() == counts.tokens
    assert pairs.where(F.col("one") != 1).count() == 0
    assert matched == counts.matched


def test_a_task_that_runs_again_counts_once():
    counts = _TaskCounts()
    total = counts.addInPlace(counts.zero({}), {0: 2})  # a first look at some rows of task 0
    for new in ({0: 5}, {1: 3}, {1: 3}):
        total = counts.addInPlace(total, new)
    assert sum(total.values()) == 8


def test_sort_jobs_write_ordered_files(spark, root, workdir):
    lines = read_table(spark, root, "weather_lines")
    pairs_path = f"{workdir}/pairs"
    jobs.weather_preprocess_job(lines, pairs_path)
    expected = rows_of_spark(weather.reading_pairs(weather.valid_readings(lines)))
    assert rows_of_spark(jobs.files.read_sequencefile(spark, pairs_path, jobs.PAIR_SCHEMA)) == expected

    jobs.partial_sort_job(spark, pairs_path, f"{workdir}/partial", 5)
    files_ = _parts(f"{workdir}/partial")
    assert len(files_) == 5
    seen = {}
    total = 0
    for i, f in enumerate(files_):
        temps = [int(k) for k, _ in spark.sparkContext.sequenceFile(f).collect()]
        total += len(temps)
        assert temps == sorted(temps)
        for t in temps:
            assert seen.setdefault(t, i) == i, "one temperature in two files"
    assert total == sum(expected.values())

    jobs.total_sort_job(spark, pairs_path, f"{workdir}/total", 4)
    files_ = _parts(f"{workdir}/total")
    assert len(files_) == 4
    chained = []
    for f in files_:
        temps = [int(k) for k, _ in spark.sparkContext.sequenceFile(f).collect()]
        assert temps == sorted(temps)
        chained += temps
    assert chained == sorted(chained) and len(chained) == sum(expected.values())


def test_hottest_reading_avro_round_trip(spark, root, workdir):
    lines = read_table(spark, root, "weather_lines")
    out = f"{workdir}/hot"
    jobs.hottest_reading_job(lines, out)
    from tessera.plans.weather import WEATHER_RECORD_AVRO

    back = jobs.files.read_avro(spark, out, WEATHER_RECORD_AVRO)
    assert back.columns == ["year", "temperature", "stationId"]
    assert rows_of_spark(back) == rows_of_spark(weather.hottest_reading(weather.valid_readings(lines)))


def test_avro_keeps_unicode(spark, workdir):
    # Made-up pair of strings for the round trip.
    df = spark.createDataFrame([("北极星", "南十字")], "left STRING, right STRING")
    schema = ('{"type": "record", "name": "StringPair", "fields": ['
              '{"name": "left", "type": "string"}, {"name": "right", "type": "string"}]}')
    jobs.files.write_avro(df, f"{workdir}/pair", schema)
    assert jobs.files.read_avro(spark, f"{workdir}/pair", schema).collect()[0] == ("北极星", "南十字")


# ------------------------------------------------------------------ JDBC


def _derby_url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:12]};create=true"


def _load_login_tables(spark, root, url):
    rows = read_table(spark, root, "login_rows")
    old = rows.where(F.col("src_table") < "login_log_w20170625")
    new = rows.where(F.col("src_table") >= "login_log_w20170625")
    def upper(df, cols):
        return df.select(F.col("log_id").alias("ID"), *[F.col(c.lower()).alias(c) for c in cols])

    upper(old, jobs.LOGIN_COLUMNS_OLD).write.jdbc(url, "LOGIN_OLD", properties=DERBY)
    upper(new, jobs.LOGIN_COLUMNS_NEW).write.jdbc(url, "LOGIN_NEW", properties=DERBY)
    return [("LOGIN_OLD", jobs.LOGIN_COLUMNS_OLD), ("LOGIN_NEW", jobs.LOGIN_COLUMNS_NEW)]


def test_login_import_from_database_and_dau_report_rerun(spark, root, workdir):
    url = _derby_url()
    tables = _load_login_tables(spark, root, url)
    cells_path = f"{workdir}/login_cells"
    jobs.login_import_job(spark, url, tables, cells_path, properties=DERBY, ranges_per_table=3)
    stored = cell_store.read_cells(spark, cells_path)
    assert rows_of_spark(stored) == rows_of_spark(imports.login_import(spark, root))
    jobs.login_import_job(spark, url, tables, f"{workdir}/published", properties=DERBY, version=7)
    assert jobs.current_snapshot(spark, f"{workdir}/published").endswith("v=7")

    spark.createDataFrame([], "DATE STRING, TYPE STRING, USERS BIGINT, COUNT BIGINT").write.option(
        "createTableColumnTypes", "DATE CHAR(10), TYPE CHAR(4)").jdbc(url, "DAU", properties=DERBY)
    jobs.dau_report_job(spark, cells_path, url, "DAU", properties=DERBY)
    jobs.dau_report_job(spark, cells_path, url, "DAU", properties=DERBY)
    report = spark.read.jdbc(url, "DAU", properties=DERBY)
    report = report.select(F.trim("DATE"), F.trim("TYPE"), "USERS", "COUNT")
    assert rows_of_spark(report) == rows_of_spark(logins.daily_active_users(spark, root))


def test_login_days_and_export_from_database(spark, root, workdir):
    url = _derby_url()
    tables = _load_login_tables(spark, root, url)
    jobs.login_days_job(spark, url, "LOGIN_NEW", f"{workdir}/days", properties=DERBY)
    lines = spark.read.text(f"{workdir}/days").select(F.split("value", ":").alias("p"))
    got = lines.select(F.col("p")[0].cast("bigint"), F.col("p")[1].cast("int"))
    new_rows = read_table(spark, root, "login_rows").where(F.col("src_table") >= "login_log_w20170625")
    from tessera.operators import logins as L

    assert rows_of_spark(got) == rows_of_spark(L.login_days(new_rows))
    jobs.login_export_job(spark, url, tables, f"{workdir}/export", properties=DERBY)
    assert rows_of_spark(spark.read.text(f"{workdir}/export")) == rows_of_spark(logins.login_text_export(spark, root))


def test_logins_in_period_reads_only_the_key_range(spark, root, workdir):
    cells_path = f"{workdir}/cells"
    cell_store.bulk_load(imports.login_import(spark, root), cells_path)
    from tessera.operators import reports

    counts = reports.logins_in_period_from_cells(cell_store.read_cells(spark, cells_path), *logins.PERIOD)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(row_key" in plan and "LessThan(row_key" in plan
    assert rows_of_spark(counts) == rows_of_spark(logins.logins_in_period(spark, root))


def test_certify_import_pushes_filter_to_database(spark, root, workdir):
    url = _derby_url()
    certs = read_table(spark, root, "certifications")
    certs.select(
        F.col("cert_id").alias("ID"), F.col("user_id").alias("USERID"), F.col("school_id").alias("SCHOOLID"),
        F.col("register_flag").alias("REGISTERFLAG"), F.col("create_time").alias("CREATE_TIME"),
        F.col("is_deleted").alias("IS_DELETED"), F.col("source_type").alias("SOURCE_TYPE"),
    ).write.jdbc(url, "CERTIFY", properties=DERBY)
    out = f"{workdir}/certify"
    jobs.certify_import_job(spark, url, "CERTIFY", out, properties=DERBY)
    assert rows_of_spark(cell_store.read_cells(spark, out)) == rows_of_spark(imports.certify_import(spark, root))
    out2 = f"{workdir}/certify2"
    jobs.certify_import_job(spark, url, "CERTIFY", out2, properties=DERBY,
                            school_lines=read_table(spark, root, "school_lines"))
    assert rows_of_spark(cell_store.read_cells(spark, out2)) == rows_of_spark(
        imports.certify_import_enriched(spark, root))


def test_table_range_export_writes_contiguous_ranges(spark, root, workdir):
    url = _derby_url()
    certs = read_table(spark, root, "certifications")
    certs.toDF(*[c.upper() for c in certs.columns]).write.jdbc(url, "CERTS", properties=DERBY)
    out = f"{workdir}/export"
    jobs.table_range_export_job(spark, url, "CERTS", "CERT_ID", 4, out, properties=DERBY)
    files_ = [f for f in _parts(out)]
    assert len(files_) == 4
    ranges = []
    for f in files_:
        ids = [int(line.split(",")[0]) for line in open(f, encoding="utf-8").read().splitlines()]
        if ids:
            ranges.append((min(ids), max(ids)))
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert rows_of_spark(spark.read.text(out)) == rows_of_spark(certifications.table_range_export(spark, root))


# -------------------------------------------------------------- layouts


def test_bulk_load_layout(spark, root, workdir):
    out = f"{workdir}/bulk"
    cells_ = imports.login_import(spark, root)
    cell_store.bulk_load(cells_, out, files_per_family=8)
    families = sorted(os.listdir(out))
    assert [f for f in families if f.startswith("family=")] == ["family=app", "family=user"]
    for fam in ("app", "user"):
        files_ = sorted(glob.glob(f"{out}/family={fam}/part-*.parquet"))
        assert 1 <= len(files_) <= 8
        bounds = []
        for f in files_:
            rows = spark.read.parquet(f).collect()
            keys = [(r.row_key, r.qualifier, -r.ts) for r in rows]
            assert keys == sorted(keys)
            bounds.append((keys[0][0], keys[-1][0]))
        assert all(a[1] < b[0] for a, b in zip(bounds, bounds[1:]))


def test_user_sync_replaces_snapshot(spark, root, workdir):
    users = read_table(spark, root, "app_users")
    base = f"{workdir}/users"
    jobs.user_sync_job(users, base, 1)
    fewer = users.where(F.col("user_id") % 2 == 0)
    jobs.user_sync_job(fewer, base, 2)
    current = jobs.current_snapshot(spark, base)
    assert current.endswith("v=2")
    got = cell_store.read_cells(spark, current)
    from tessera.operators import ingest

    assert rows_of_spark(got) == rows_of_spark(ingest.user_cells(fewer))


def test_merge_weeks_resumes_and_is_idempotent(spark, root, workdir):
    rows = read_table(spark, root, "login_rows")
    base = f"{workdir}/merge"
    first = jobs.merge_weeks(spark, rows, base, stop_after=3)
    assert len(first) == 3
    rest = jobs.merge_weeks(spark, rows, base)
    assert not set(first) & set(rest)
    assert jobs.merge_weeks(spark, rows, base) == []
    final = cell_store.read_cells(spark, jobs.current_snapshot(spark, base))
    assert rows_of_spark(final) == rows_of_spark(imports.login_merge_incremental(spark, root))


def test_ranking_reads_word_count_output(spark, root, workdir):
    lines = read_table(spark, root, "text_lines")
    jobs.word_count_job(lines, f"{workdir}/wc")
    jobs.top_words_from_counts_job(spark, f"{workdir}/wc", f"{workdir}/rank", n=10)
    written = [r.value.split("\t") for r in spark.read.text(f"{workdir}/rank").collect()]
    expected = text.top_words(text.word_count(lines), 10).orderBy("rank").collect()
    assert written == [[r.word, str(r["count"])] for r in expected]


def test_drop_family_partition_from_catalog_table(spark, root, workdir):
    from tessera.sources.catalog import drop_families

    cells_ = read_table(spark, root, "profile_cells")
    spark.sql("CREATE NAMESPACE IF NOT EXISTS profile_test")
    cells_.write.mode("overwrite").partitionBy("family").option("path", f"{workdir}/cat").saveAsTable(
        "profile_test.cells")
    drop_families(spark, "profile_test.cells", ["info", "jobs"])
    left = {r.family for r in spark.sql("SELECT DISTINCT family FROM profile_test.cells").collect()}
    assert left == {"info", "jobs"}
    spark.sql("DROP TABLE profile_test.cells")


def test_secondary_index_lookup_is_a_prefix_read(spark, root, workdir):
    from tessera.operators.ingest import user_login_keys

    index = imports.login_secondary_index(spark, root)
    index.repartitionByRange(4, "index_key").sortWithinPartitions("index_key").write.parquet(f"{workdir}/idx")
    stored = spark.read.parquet(f"{workdir}/idx")
    user = stored.first().user_id
    keys = user_login_keys(stored, user)
    assert "StringStartsWith(index_key" in keys._jdf.queryExecution().executedPlan().toString()
    logins_cells = imports.login_import(spark, root)
    expected = {r.row_key for r in logins_cells.where(F.col("row_key").endswith(f"{user:012d}")).collect()}
    assert {r.login_key for r in keys.collect()} == expected


def test_tsv_load_modes(spark, root, workdir):
    lines = read_table(spark, root, "profile_tsv")
    jobs.tsv_load_job(spark, lines, f"{workdir}/bulk")
    assert rows_of_spark(cell_store.read_cells(spark, f"{workdir}/bulk")) == rows_of_spark(
        imports.tsv_import(spark, root))
    base = imports.tsv_import(spark, root).where(F.col("qualifier") == "name").withColumn("ts", F.lit(500).cast("bigint"))
    cell_store.bulk_load(base, f"{workdir}/existing")
    jobs.tsv_load_job(spark, lines, f"{workdir}/upserted", table=f"{workdir}/existing")
    assert rows_of_spark(cell_store.read_cells(spark, f"{workdir}/upserted")) == rows_of_spark(
        imports.tsv_import(spark, root))


def test_family_copy_into_target(spark, root, workdir):
    source = read_table(spark, root, "profile_cells")
    cell_store.bulk_load(source, f"{workdir}/src")
    target = source.where(F.col("family") == "jobs").dropDuplicates(["row_key", "family", "qualifier", "ts"])
    cell_store.bulk_load(target, f"{workdir}/dst")
    jobs.family_copy_job(spark, f"{workdir}/src", f"{workdir}/dst", "info", f"{workdir}/out")
    from tessera.operators import cells as C

    got = cell_store.read_cells(spark, f"{workdir}/out")
    want = C.latest_cells(target).unionByName(C.latest_cells(C.distinct_cells(source).where(F.col("family") == "info")))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_quarantine_table(spark, root, workdir):
    rejected = imports.login_ingest_quarantine(spark, root)
    jobs.quarantine_job(rejected, f"{workdir}/q")
    back = spark.read.parquet(f"{workdir}/q").select("source", "record", "reason")
    assert rows_of_spark(back) == rows_of_spark(rejected)


def test_catalog_modes(spark, workdir):
    from tessera.sources.catalog import catalog_table

    first = spark.createDataFrame([(1, "a")], "book_id BIGINT, name STRING")
    second = spark.createDataFrame([(2, "b")], "book_id BIGINT, name STRING")
    spark.sql("DROP TABLE IF EXISTS shop_test.book")
    assert catalog_table(first, "shop_test", "book", location=f"{workdir}/b1").collect() == [(1, "a")]
    assert catalog_table(second, "shop_test", "book", location=f"{workdir}/b2").collect() == [(1, "a")]
    assert catalog_table(second, "shop_test", "book", mode="replace", location=f"{workdir}/b3").collect() == [(2, "b")]
    spark.sql("DROP TABLE shop_test.book")


def test_certification_reports_from_cells_into_database(spark, root, workdir):
    url = _derby_url()
    cert_cells = f"{workdir}/certify_cells"
    cell_store.bulk_load(imports.certify_import(spark, root), cert_cells)
    spark.createDataFrame([], "ROLE INT, USERS BIGINT, DATE DATE").write.jdbc(url, "ROLE_REPORT", properties=DERBY)
    jobs.users_by_role_job(spark, cert_cells, url, "ROLE_REPORT", "2018-02-01", properties=DERBY)
    jobs.users_by_role_job(spark, cert_cells, url, "ROLE_REPORT", "2018-02-01", properties=DERBY)
    got = spark.read.jdbc(url, "ROLE_REPORT", properties=DERBY)
    assert rows_of_spark(got) == rows_of_spark(certifications.users_by_role(spark, root))
    spark.createDataFrame([], "PROVINCE STRING, USERS BIGINT, DATE DATE").write.option(
        "createTableColumnTypes", "PROVINCE VARCHAR(128)").jdbc(url, "AREA_REPORT", properties=DERBY)
    jobs.users_by_province_job(spark, cert_cells, read_table(spark, root, "school_lines"), url, "AREA_REPORT",
                               "2018-02-01", properties=DERBY)
    got = spark.read.jdbc(url, "AREA_REPORT", properties=DERBY)
    assert rows_of_spark(got) == rows_of_spark(certifications.users_by_province(spark, root))


def test_logins_in_period_report(spark, root, workdir):
    url = _derby_url()
    cells_path = f"{workdir}/cells"
    cell_store.bulk_load(imports.login_import(spark, root), cells_path)
    spark.createDataFrame([], "USER_ID BIGINT, LOGIN_TIMES BIGINT").write.jdbc(url, "PERIOD", properties=DERBY)
    jobs.logins_in_period_job(spark, cells_path, url, "PERIOD", *logins.PERIOD, properties=DERBY)
    got = spark.read.jdbc(url, "PERIOD", properties=DERBY)
    assert rows_of_spark(got) == rows_of_spark(logins.logins_in_period(spark, root))


def _tab_lines(spark, path, types):
    parts = spark.read.text(path).select(F.split("value", "\t").alias("p"))
    return parts.select(*[F.col("p")[i].cast(t) for i, t in enumerate(types)])


def test_text_reports_of_logs_and_weather(spark, root, workdir):
    jobs.login_log_counts_job(read_table(spark, root, "login_text"), f"{workdir}/per_user")
    assert rows_of_spark(_tab_lines(spark, f"{workdir}/per_user", ["bigint", "bigint"])) == rows_of_spark(
        logins.logins_per_user(spark, root))
    jobs.max_temperature_job(read_table(spark, root, "weather_lines"), f"{workdir}/max")
    from tessera.plans import weather as W

    assert rows_of_spark(_tab_lines(spark, f"{workdir}/max", ["int", "int"])) == rows_of_spark(
        W.max_temperature(spark, root))


def test_document_import_job_reads_the_whole_collection(spark, root, workdir):
    jobs.document_import_job(spark, f"{root}/login_docs.parquet", f"{workdir}/docs")
    assert rows_of_spark(cell_store.read_cells(spark, f"{workdir}/docs")) == rows_of_spark(
        imports.login_document_import(spark, root))


def test_counter_and_batch_writes(spark, root, workdir):
    from tessera.functions.binary import bytes_long
    from tessera.operators import cells as C
    from tessera.operators import changes

    table = f"{workdir}/profile"
    cell_store.bulk_load(C.distinct_cells(read_table(spark, root, "profile_cells")), table)
    actions = read_table(spark, root, "cell_actions")
    incs = actions.where(F.col("op") == "increment")
    jobs.increment_job(spark, table, incs, f"{workdir}/counted")
    after = cell_store.read_cells(spark, f"{workdir}/counted")
    expected = changes.cell_increment(cell_store.read_cells(spark, table), incs)
    got = after.join(expected.select(*C.COLUMN_KEY), C.COLUMN_KEY, "left_semi").select(
        *C.COLUMN_KEY, "ts", bytes_long(F.col("value")).alias("value"))
    assert rows_of_spark(got) == rows_of_spark(expected)
    untouched = cell_store.read_cells(spark, table).join(expected.select(*C.COLUMN_KEY), C.COLUMN_KEY, "left_anti")
    assert rows_of_spark(after.join(expected.select(*C.COLUMN_KEY), C.COLUMN_KEY, "left_anti")) == rows_of_spark(
        untouched)

    with pytest.raises(ValueError, match="cannot apply"):
        jobs.apply_cell_changes(spark, table, actions, f"{workdir}/refused")
    batched = actions.where(F.col("op").isin("put", "delete", "get"))
    results = jobs.apply_cell_changes(spark, table, batched, f"{workdir}/batched")
    want_table, want_results = changes.cell_batch(cell_store.read_cells(spark, table),
                                                  actions.where(F.col("op").isin("put", "delete", "get")))
    assert rows_of_spark(cell_store.read_cells(spark, f"{workdir}/batched")) == rows_of_spark(want_table)
    assert rows_of_spark(results) == rows_of_spark(want_results)


def test_word_count_over_a_folder_of_text_files(spark, root, workdir):
    lines = read_table(spark, root, "text_lines")
    lines.write.text(f"{workdir}/texts")
    jobs.word_count_job(jobs.files.read_text(spark, f"{workdir}/texts"), f"{workdir}/wc", col="value")
    got = _tab_lines(spark, f"{workdir}/wc", ["string", "bigint"])
    assert rows_of_spark(got) == rows_of_spark(text.word_count(lines))


def test_command_line_runs_a_named_job(spark, root, workdir):
    from tessera.__main__ import main, named_jobs

    assert {"daily_active_users", "cell_batch", "login_import"} <= set(named_jobs())
    main(["max_temperature", root, f"{workdir}/max"])
    from tessera.plans import weather as W

    assert rows_of_spark(spark.read.parquet(f"{workdir}/max")) == rows_of_spark(W.max_temperature(spark, root))


def test_document_scan_of_json_lines(spark, root, workdir):
    from tessera.operators import logins as L
    from tessera.sources.documents import document_scan

    docs = read_table(spark, root, "login_docs")
    # Put each document's id inside it, as a collection export writes it.
    lines = docs.select(F.concat(F.lit('{"_id": "'), F.col("oid"), F.lit('", '),
                                 F.expr("substring(body, 2)")).alias("value"))
    lines.write.text(f"{workdir}/export")
    scanned = L.read_login_documents(document_scan(spark, f"{workdir}/export", fmt="text"))
    assert rows_of_spark(scanned) == rows_of_spark(L.read_login_documents(docs))


def test_jdbc_append_inserts_rows(spark, workdir):
    from tessera.sources import jdbc

    url = _derby_url()
    first = spark.createDataFrame([(1, 10)], "USER_ID BIGINT, LOGIN_TIMES BIGINT")
    first.write.jdbc(url, "T", properties=DERBY)
    jdbc.jdbc_append(spark.createDataFrame([(2, 20), (1, 10)], first.schema), url, "T", DERBY)
    assert sorted(tuple(r) for r in spark.read.jdbc(url, "T", properties=DERBY).collect()) == [
        (1, 10), (1, 10), (2, 20)]


def test_token_pairs_observe_counts_in_the_same_pass(spark, root, workdir):
    lines = read_table(spark, root, "text_lines")
    pairs, obs = text.token_pairs(lines, "the")
    pairs.write.parquet(f"{workdir}/pairs")
    counts = text.token_counter(lines, "the").first()
    assert obs.get == {"tokens": counts.tokens, "matched": counts.matched}
    assert spark.read.parquet(f"{workdir}/pairs").count() == counts.tokens
