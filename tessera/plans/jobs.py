"""End-to-end jobs: read a source, run the operators, write the result.

Where the named queries return DataFrames, these functions carry out the
write steps: text and SequenceFile outputs that refuse to overwrite, Avro
records, JDBC reads with filters run by the database, report writes that a
rerun replaces instead of duplicating, sorted bulk-load snapshots, and the
restartable week-by-week login merge.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import codes
from tessera.functions.time import DEFAULT_TZ
from tessera.operators import cells as C
from tessera.operators import changes, ingest, logins, reports, text, weather
from tessera.operators.replay import replay
from tessera.operators.users import user_profiles
from tessera.sources import cells as cell_store
from tessera.sources import files, jdbc, versions
from tessera.sources.documents import document_scan

# ------------------------------------------------------------------- text


def word_count_job(lines: DataFrame, output: str, col: str = "line") -> None:
    """Writes ``word<TAB>count`` lines to a new folder (fails if it exists).

    ``lines`` may come from ``files.read_text`` over a folder of text files (``col='value'``).
    """
    files.write_text(text.word_count(lines, col), output)


def top_words_job(lines: DataFrame, output: str, n: int = 100, col: str = "line") -> None:
    """Writes the top ``n`` words as ``word<TAB>count`` lines in rank order (one file, at most n lines)."""
    ranked = text.top_words(text.word_count(lines, col), n).orderBy("rank").coalesce(1)
    files.write_text(ranked.select("word", "count"), output)


def top_words_from_counts_job(spark: SparkSession, counts_path: str, output: str, n: int | None = None) -> None:
    """Ranks the ``word<TAB>count`` lines a word count wrote; bad or negative counts and repeated
    pairs are dropped. Writes ``word<TAB>count`` lines in rank order."""
    counts = text.parse_count_lines(files.read_text(spark, counts_path), "value")
    ranked = text.top_words(counts, n).orderBy("rank")
    files.write_text(ranked.select("word", "count"), output)


def token_counter_job(lines: DataFrame, pattern: str, output: str) -> int:
    """Writes one (word, 1) pair per token as a gzip block-compressed SequenceFile
    of (text, int) and returns how many tokens equal ``pattern``, counted in the same pass."""
    pairs = text.tokenize(lines).select("word", F.lit(1).alias("one"))
    return files.write_sequencefile(pairs, output, "word", "one", "text", "int", count_key=pattern)


# ---------------------------------------------------------------- weather

PAIR_SCHEMA = "temperature INT, line STRING"


def weather_preprocess_job(lines: DataFrame, output: str) -> None:
    """Writes the valid (temperature, line) pairs as a gzip block-compressed SequenceFile of (int, text)."""
    pairs = weather.reading_pairs(weather.valid_readings(lines))
    files.write_sequencefile(pairs, output, "temperature", "line", "int", "text")


def partial_sort_job(spark: SparkSession, pairs_path: str, output: str, n: int = 5) -> None:
    """Reads the pairs SequenceFile and writes exactly ``n`` SequenceFiles, each sorted by temperature."""
    pairs = files.read_sequencefile(spark, pairs_path, PAIR_SCHEMA)
    files.write_sequencefile(weather.partial_sort(pairs, n), output, "temperature", "line", "int", "text")


def total_sort_job(spark: SparkSession, pairs_path: str, output: str, n: int = 4) -> None:
    """Reads the pairs SequenceFile and writes ``n`` sorted files whose concatenation in name order is ascending."""
    pairs = files.read_sequencefile(spark, pairs_path, PAIR_SCHEMA)
    files.write_sequencefile(weather.total_sort(pairs, n), output, "temperature", "line", "int", "text")


def max_temperature_job(lines: DataFrame, output: str) -> None:
    """Writes ``year<TAB>max`` lines."""
    files.write_text(weather.max_temperature(weather.valid_readings(lines)), output)


def hottest_reading_job(lines: DataFrame, output: str) -> None:
    """Writes each year's hottest reading as Avro weather records."""
    from tessera.plans.weather import WEATHER_RECORD_AVRO, weather_records

    hottest = weather.hottest_reading(weather.valid_readings(lines))
    files.write_avro(weather_records(hottest), output, WEATHER_RECORD_AVRO)


# ----------------------------------------------------------------- logins

# Columns of the weekly login tables; the newer layout adds the last two.
LOGIN_COLUMNS_OLD = ["USER_ID", "ACCOUNT_TYPE", "OPEN_TYPE", "CLIENT_CODE", "APP_VERSION", "ADDR", "LOGIN_TIME"]
LOGIN_COLUMNS_NEW = LOGIN_COLUMNS_OLD + ["DEVICE_NUMBER", "IMEI"]

# Parallel queries that read one database table, each a range of its ID.
RANGES = 4


def read_login_tables(spark: SparkSession, url: str, tables: list[tuple[str, list[str]]],
                      properties: dict | None = None, ranges_per_table: int = RANGES) -> DataFrame:
    """Reads weekly login tables of either layout into one frame (missing columns null).

    ``tables`` lists (table, columns); the id column ``ID`` becomes log_id.
    Each table is read as ``ranges_per_table`` ID ranges in parallel (bounds
    from one MIN/MAX query per table).
    """
    frames = []
    for table, columns in tables:
        split = jdbc.key_ranges(spark, url, table, "ID", ranges_per_table, properties)
        df = jdbc.jdbc_scan(spark, url, table, ["ID", *columns], properties=properties, split=split)
        frames.append(df.toDF(*[c.lower() for c in df.columns]).withColumnRenamed("id", "log_id"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def login_log_counts_job(lines: DataFrame, output: str) -> None:
    """Writes ``user_id<TAB>logins`` per user of the readable login log lines."""
    parsed = logins.parse_login_log(lines)
    files.write_text(parsed.groupBy("user_id").agg(F.count("*").alias("logins")), output)


def login_days_job(spark: SparkSession, url: str, table: str, output: str, properties: dict | None = None,
                   ranges: int = RANGES) -> None:
    """Reads (USER_ID, LOGIN_TIME) through JDBC, ``ranges`` ID ranges at once, and writes ``user_id:days`` lines."""
    split = jdbc.key_ranges(spark, url, table, "ID", ranges, properties)
    rows = jdbc.jdbc_scan(spark, url, table, ["USER_ID", "LOGIN_TIME"], properties=properties, split=split)
    rows = rows.select(F.col("USER_ID").alias("user_id"), F.col("LOGIN_TIME").cast("timestamp_ntz").alias("login_time"))
    files.write_text(logins.login_days(rows), output, sep=":")


def login_export_job(spark: SparkSession, url: str, tables: list[tuple[str, list[str]]], output: str,
                     properties: dict | None = None, tz: str = DEFAULT_TZ, ranges_per_table: int = RANGES) -> None:
    """Writes ``user,appType,platform,millis`` lines of every login row."""
    rows = read_login_tables(spark, url, tables, properties, ranges_per_table)
    rows = rows.withColumn("login_time", F.col("login_time").cast("timestamp_ntz"))
    logins.export_lines(logins.normalize_logins(rows, tz)).write.mode("errorifexists").text(output)


def login_import_job(spark: SparkSession, url: str, tables: list[tuple[str, list[str]]], output: str,
                     ts: int = ingest.IMPORT_TS, files_per_family: int | None = None, properties: dict | None = None,
                     tz: str = DEFAULT_TZ, ranges_per_table: int = RANGES, version: int | None = None) -> None:
    """Imports weekly login tables (both layouts) into a new login cell table snapshot.

    With ``version`` the snapshot is published below ``output`` (see
    ``publish_snapshot``), so readers of ``current_snapshot`` switch to it
    only once it is complete.
    """
    rows = read_login_tables(spark, url, tables, properties, ranges_per_table)
    rows = rows.withColumn("login_time", F.col("login_time").cast("timestamp_ntz"))
    cells_ = ingest.login_cells(logins.normalize_logins(rows, tz), ts)
    if version is None:
        cell_store.bulk_load(cells_, output, files_per_family)
    else:
        publish_snapshot(cells_, output, version, files_per_family)


def document_import_job(spark: SparkSession, source: str, output: str, fmt: str = "parquet",
                        ts: int = ingest.IMPORT_TS, files_per_family: int | None = None, tz: str = DEFAULT_TZ) -> None:
    """Imports a whole document collection export into a new login cell table snapshot."""
    docs = logins.document_login_time(logins.read_login_documents(document_scan(spark, source, fmt)), tz)
    cell_store.bulk_load(ingest.document_cells(docs, ts), output, files_per_family)


def quarantine_job(rejected: DataFrame, output: str) -> None:
    """Writes rejected login records (source, record, reason) as a table partitioned by source."""
    rejected.write.mode("errorifexists").partitionBy("source").parquet(output)


# ---------------------------------------------------------------- reports


USER_COLUMNS = ["USER_ID", "CREATE_TIME"]


def user_profile_job(spark: SparkSession, url: str, users: str, certifications: str, login_tables: list[tuple[str, list[str]]],
                     school_lines: DataFrame, root: str, version: int, properties: dict | None = None,
                     ranges: int = RANGES) -> str:
    """Publishes the profiles of all current users, from database tables read in ``ranges`` key ranges at once.

    The database filters users and certifications. The new snapshot takes the place of the one before it.
    """

    def scan(table: str, key: str, columns: list[str], where: str) -> DataFrame:
        split = jdbc.key_ranges(spark, url, table, key, ranges, properties)
        rows = jdbc.jdbc_scan(spark, url, table, columns, where, properties, split)
        return rows.toDF(*[c.lower() for c in columns])

    people = scan(users, "USER_ID", USER_COLUMNS, "IS_DELETED = 0 AND CREATE_TIME IS NOT NULL")
    records = scan(certifications, "ID", CERTIFY_COLUMNS, CERTIFY_FILTER).toDF(
        "cert_id", "user_id", "school_id", "register_flag", "create_time"
    )
    seen = read_login_tables(spark, url, login_tables, properties, ranges).select("user_id", "login_time")
    return publish_profiles(user_profiles(people, records, reports.school_lookup(school_lines), seen), root, version)


def publish_profiles(profiles: DataFrame, root: str, version: int) -> str:
    """Writes a complete snapshot of the user profiles and then publishes it (see ``current_snapshot``)."""
    path = versions.new_folder(root)
    profiles.write.parquet(path)
    versions.publish(profiles.sparkSession, root, version, [(path, 0)])
    return path


def _report_props(properties: dict | None) -> dict:
    return dict(properties or {})


def dau_report_job(spark: SparkSession, cells_path: str, url: str, report_table: str,
                   properties: dict | None = None, tz: str = DEFAULT_TZ) -> None:
    """Daily active users from the login cell table into (DATE, TYPE, USERS, COUNT); a rerun replaces its dates."""
    dau = reports.daily_active_users(reports.logins_from_cells(cell_store.read_cells(spark, cells_path), tz))
    out = dau.select(F.col("date").alias("DATE"), F.col("type").alias("TYPE"),
                     F.col("users").alias("USERS"), F.col("count").alias("COUNT"))
    jdbc.jdbc_replace_keys(out, url, report_table, ["DATE"], _report_props(properties),
                           column_types="DATE CHAR(10), TYPE CHAR(4)")


def rolling_users_report_job(spark: SparkSession, cells_path: str, url: str, report_table: str,
                             properties: dict | None = None, tz: str = DEFAULT_TZ) -> None:
    """Users active in the last 1, 7 and 30 days from the login cell table into a report table, in place of its rows."""
    rolling = reports.rolling_active_users(reports.logins_from_cells(cell_store.read_cells(spark, cells_path), tz))
    out = rolling.toDF(*[c.upper() for c in rolling.columns])
    jdbc.jdbc_replace_keys(out, url, report_table, [], _report_props(properties),
                           column_types="DATE CHAR(10), TYPE CHAR(4)")


def logins_in_period_job(spark: SparkSession, cells_path: str, url: str, report_table: str, start: str, stop: str,
                         properties: dict | None = None, tz: str = DEFAULT_TZ) -> None:
    """Per-user login counts of a period, reading only its row-key range, into (USER_ID, LOGIN_TIMES),
    in place of any earlier period."""
    counts = reports.logins_in_period_from_cells(cell_store.read_cells(spark, cells_path), start, stop, tz)
    out = counts.select(F.col("user_id").alias("USER_ID"), F.col("login_times").alias("LOGIN_TIMES"))
    jdbc.jdbc_replace_keys(out, url, report_table, [], _report_props(properties))


def users_by_province_job(spark: SparkSession, cert_cells_path: str, school_lines: DataFrame, url: str,
                          report_table: str, as_of: str, properties: dict | None = None, tz: str = DEFAULT_TZ) -> None:
    """Distinct certified users per province from the certification cell table into (PROVINCE, USERS, DATE)."""
    kept = reports.certifications_from_cells(cell_store.read_cells(spark, cert_cells_path), tz)
    out = reports.users_by_province(kept, reports.school_lookup(school_lines), as_of)
    out = out.select(F.col("province").alias("PROVINCE"), F.col("users").alias("USERS"), F.col("date").alias("DATE"))
    jdbc.jdbc_replace_keys(out, url, report_table, ["DATE"], _report_props(properties),
                           column_types="PROVINCE VARCHAR(128)")


def users_by_role_job(spark: SparkSession, cert_cells_path: str, url: str, report_table: str, as_of: str,
                      distinct: bool = False, properties: dict | None = None, tz: str = DEFAULT_TZ) -> None:
    """Certification records (or distinct users) per role from the cell table into (ROLE, USERS, DATE)."""
    kept = reports.certifications_from_cells(cell_store.read_cells(spark, cert_cells_path), tz)
    out = reports.users_by_role(kept, as_of, distinct)
    out = out.select(F.col("role").alias("ROLE"), F.col("users").alias("USERS"), F.col("date").alias("DATE"))
    jdbc.jdbc_replace_keys(out, url, report_table, ["DATE"], _report_props(properties))


# ---------------------------------------------------------------- imports

CERTIFY_COLUMNS = ["ID", "USERID", "SCHOOLID", "REGISTERFLAG", "CREATE_TIME"]
CERTIFY_FILTER = "IS_DELETED = 0 AND SOURCE_TYPE = 1 AND CREATE_TIME IS NOT NULL"


def certify_import_job(spark: SparkSession, url: str, table: str, output: str, ts: int = ingest.IMPORT_TS,
                       files_per_family: int | None = None, properties: dict | None = None, tz: str = DEFAULT_TZ,
                       school_lines: DataFrame | None = None, ranges: int = RANGES) -> None:
    """Certification cells from the database: only the needed columns, filtered by the database, in
    ``ranges`` ID ranges at once.

    With ``school_lines`` each record also gets its province, from a lookup
    shared with every task.
    """
    rows = jdbc.jdbc_scan(spark, url, table, CERTIFY_COLUMNS, where=CERTIFY_FILTER, properties=properties,
                          split=jdbc.key_ranges(spark, url, table, "ID", ranges, properties))
    rows = rows.select(
        F.col("ID").alias("cert_id"), F.col("USERID").alias("user_id"), F.col("SCHOOLID").alias("school_id"),
        F.col("REGISTERFLAG").alias("register_flag"), F.col("CREATE_TIME").cast("timestamp_ntz").alias("create_time"),
        F.lit(0).alias("is_deleted"), F.lit(1).alias("source_type"),
    )
    kept = ingest.kept_certifications(rows, tz)
    province = None
    if school_lines is not None:
        kept = reports.lookup_join(kept, reports.school_lookup(school_lines), "school_id", "province",
                                   codes.UNKNOWN_PROVINCE)
        province = F.col("province")
    cell_store.bulk_load(ingest.certify_cells(kept, ts, province), output, files_per_family)


def publish_snapshot(cells: DataFrame, root: str, version: int, files_per_family: int | None = None,
                     notes: list[str] = ()) -> str:
    """Writes a complete table version to a folder of its own below ``root`` and then publishes it.

    Readers of ``current_snapshot`` switch to it only then: a failed job publishes nothing and can be run
    again with the same version. ``notes`` are kept with the version.
    """
    path = f"{versions.new_folder(root)}/v={version}"
    cell_store.bulk_load(cells, path, files_per_family)
    versions.publish(cells.sparkSession, root, version, [(path, 0)], notes)
    return path


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest published version under ``root``, or None."""
    record = versions.latest(spark, root)
    return record.folders[0].path if record else None


def publish_tables(tables: dict[str, DataFrame], root: str, version: int, ranged: Collection[str] = (),
                   in_order: bool = False) -> None:
    """Writes complete versions of several cell tables, each to a folder of its own, and publishes them by one record.

    Readers of ``current_tables`` see all of them change at once, or none if the job fails before. ``ranged``
    names the tables whose cells lie in ascending ranges of row keys already, ``in_order`` says that all of
    them are also sorted (see ``bulk_load``).
    """
    folders = {name: f"{versions.new_folder(root)}/{name}" for name in tables}
    for name, cells in tables.items():
        cell_store.bulk_load(cells, folders[name], ranged=name in ranged, in_order=in_order)
        spark = cells.sparkSession
    versions.publish(spark, root, version, [(path, 0) for path in folders.values()], list(folders))


def current_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The newest published version of each table that ``publish_tables`` keeps at ``root``."""
    record = versions.latest(spark, root)
    return {name: cell_store.read_cells(spark, folder.path) for name, folder in zip(record.notes, record.folders)}


def purge_users_job(spark: SparkSession, users: DataFrame, root: str, version: int) -> None:
    """Publishes all tables at ``root`` without the rows of the ``users`` marked as deleted.

    Every file is filtered by itself and keeps its range and order of row keys, so no table is shuffled or
    sorted. Only with too many deleted users to copy to every task are the tables laid out anew.
    """
    deleted = users.where(F.col("is_deleted") == 1).select("user_id")
    in_place = changes.can_be_copied(deleted)
    kept = {name: changes.purge_users(cells, deleted, in_place) for name, cells in current_tables(spark, root).items()}
    if in_place:
        with cell_store.file_by_file(spark):
            publish_tables(kept, root, version, in_order=True)
    else:
        publish_tables(kept, root, version)


def user_sync_job(users: DataFrame, root: str, version: int, ts: int = ingest.IMPORT_TS) -> str:
    """Daily full sync: the live users as a new complete snapshot of the user cell table."""
    return publish_snapshot(ingest.user_cells(users, ts), root, version)


def tsv_load_job(spark: SparkSession, lines: DataFrame, output: str, table: str | None = None,
                 ts: int = 1000, files_per_family: int | None = None) -> None:
    """Loads TSV profile lines: as a cell-level upsert into ``table`` when given, else as a bulk load."""
    cells_ = ingest.tsv_cells(lines, "info", ("name", "age"), ts)
    if table:
        cells_ = changes.cell_put(cell_store.read_cells(spark, table), cells_.withColumn("action_id", F.lit(0)))
    cell_store.bulk_load(cells_, output, files_per_family)


def family_copy_job(spark: SparkSession, source: str, target: str, family: str, output: str) -> None:
    """Upserts one family of ``source`` into ``target``, writing the result as a new table."""
    merged = changes.family_copy(cell_store.read_cells(spark, source), cell_store.read_cells(spark, target), family)
    cell_store.bulk_load(merged, output)


def table_range_export_job(spark: SparkSession, url: str, table: str, split_column: str, ranges: int, output: str,
                           properties: dict | None = None) -> None:
    """Copies a certification table to ``ranges`` comma-separated files, one per contiguous key range,
    the ranges read in parallel."""
    from tessera.plans.certifications import EXPORT_COLUMNS, export_line

    split = jdbc.key_ranges(spark, url, table, split_column, ranges, properties)
    rows = jdbc.jdbc_scan(spark, url, table, properties=properties, split=split)
    rows = rows.toDF(*[c.lower() for c in rows.columns])
    rows = rows.withColumn("create_time", F.col("create_time").cast("timestamp_ntz")).select(*EXPORT_COLUMNS)
    export_line(rows).write.mode("errorifexists").text(output)


# ------------------------------------------------------ incremental merge


def merge_weeks(spark: SparkSession, rows: DataFrame, root: str, files_per_family: int | None = None,
                stop_after: int | None = None) -> list[str]:
    """Merges weekly login tables into the login cell table one week at a time, in name order.

    Each applied week is a new complete version holding the previous one
    upserted with that week's cells, published together with the names of the
    weeks applied so far. So a rerun resumes after the last published week,
    wherever the earlier run stopped, and repeats none. ``stop_after`` stops
    after that many weeks (for a planned pause). Returns the weeks applied by
    this call.
    """
    from tessera.plans.imports import weekly_login_cells

    weeks = [r[0] for r in rows.select("src_table").distinct().orderBy("src_table").collect()]
    record = versions.latest(spark, root)
    version, done = (record.version, list(record.notes)) if record else (0, [])
    applied = [week for week in weeks if week not in done][:stop_after]
    for week in applied:
        week_cells = weekly_login_cells(rows.where(F.col("src_table") == week))
        current = current_snapshot(spark, root)
        base = cell_store.read_cells(spark, current) if current else cell_store.empty_cells(spark)
        merged = changes.cell_put(base, week_cells.withColumn("action_id", F.lit(0)), versions=1)
        version += 1
        done.append(week)
        publish_snapshot(merged, root, version, files_per_family, done)
    return applied


# ---------------------------------------------------------------- changes


def apply_cell_changes(spark: SparkSession, table: str, actions: DataFrame, output: str) -> DataFrame:
    """Applies put, delete and get actions in batches to the table at ``table`` and writes the resulting
    table to ``output`` (never over its own input); returns the get results.

    Other actions are an error before anything is written; guarded ones have
    ``changes.check_and_put`` and ``changes.check_and_delete``.
    """
    other = actions.where(~F.coalesce(F.col("op").isin("put", "delete", "get"), F.lit(False))).select("op").first()
    if other is not None:
        raise ValueError(f"cannot apply action {other[0]!r} in a batch")
    current = cell_store.read_cells(spark, table)
    table_after, results = changes.cell_batch(current, actions)
    cell_store.bulk_load(table_after, output)
    return results


def put_job(spark: SparkSession, root: str, version: int, puts: DataFrame, guarded: bool = False) -> str:
    """Publishes the table at ``root`` with ``puts`` applied as its next ``version``; ``guarded`` puts apply
    only where their guard holds."""
    current = cell_store.read_cells(spark, current_snapshot(spark, root))
    put = changes.check_and_put if guarded else changes.cell_put
    return publish_snapshot(put(current, puts), root, version)


def replay_job(cells: DataFrame, actions: DataFrame, root: str, version: int) -> str:
    """Publishes ``cells`` with the change log ``actions`` applied in order as ``version`` of the table at ``root``."""
    return publish_snapshot(replay(cells, actions), root, version)


def combined_import_job(spark: SparkSession, rows: DataFrame, documents: DataFrame, root: str, version: int,
                        ts: int = ingest.IMPORT_TS, files_per_family: int | None = None, tz: str = DEFAULT_TZ) -> str:
    """Publishes the logins of database rows and of documents as one table; a document wins an equal key."""
    docs = logins.document_login_time(logins.read_login_documents(documents), tz)
    puts = ingest.document_cells(docs, ts).withColumn("action_id", F.lit(0))
    merged = changes.cell_put(ingest.login_cells(logins.normalize_logins(rows, tz), ts), puts)
    return publish_snapshot(merged, root, version, files_per_family)


def increment_job(spark: SparkSession, table: str, increments: DataFrame, output: str) -> None:
    """Writes the table with each incremented counter replaced by its new 8-byte value, as a new version."""
    from tessera.functions.binary import long_bytes

    current = C.distinct_cells(cell_store.read_cells(spark, table))
    counters = changes.cell_increment(current, increments).select(
        *C.COLUMN_KEY, "ts", long_bytes(F.col("value")).alias("value")
    )
    others = current.join(counters.select(*C.COLUMN_KEY), C.COLUMN_KEY, "left_anti")
    cell_store.bulk_load(others.unionByName(counters), output)
