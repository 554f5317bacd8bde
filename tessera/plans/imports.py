"""Imports into wide-column tables: logins, documents, users, certifications and TSV profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import codes
from tessera.functions.binary import long_bytes
from tessera.functions.time import DEFAULT_TZ
from tessera.operators import ingest, logins, reports
from tessera.plans.logins import DOCUMENT_SCAN_SQL, NORMALIZE_SQL
from tessera.sources.tables import read_table

TSV_TS = 1000


def login_import(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the relational login rows, keyed by login second and user."""
    rows = logins.normalize_logins(read_table(spark, root, "login_rows"), DEFAULT_TZ)
    return ingest.login_cells(rows, ingest.IMPORT_TS)


def document_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed login documents with their strict login time and epoch seconds."""
    docs = logins.read_login_documents(read_table(spark, root, "login_docs"))
    return logins.document_login_time(docs, DEFAULT_TZ)


def login_document_import(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the login documents."""
    return ingest.document_cells(document_rows(spark, root), ingest.IMPORT_TS)


def login_import_combined(spark: SparkSession, root: str) -> DataFrame:
    """Row cells, then document cells upserted over them (documents win equal timestamps)."""
    rows = logins.normalize_logins(read_table(spark, root, "login_rows"), DEFAULT_TZ)
    return ingest.combined_login_cells(rows, document_rows(spark, root), ingest.IMPORT_TS)


def user_import(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the daily full user sync."""
    return ingest.user_cells(read_table(spark, root, "app_users"), ingest.IMPORT_TS)


def certify_import(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the kept certifications."""
    kept = ingest.kept_certifications(read_table(spark, root, "certifications"), DEFAULT_TZ)
    return ingest.certify_cells(kept, ingest.IMPORT_TS)


def certify_import_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Certification cells plus i:province from the school lookup, copied to every task."""
    kept = ingest.kept_certifications(read_table(spark, root, "certifications"), DEFAULT_TZ)
    lookup = reports.school_lookup(read_table(spark, root, "school_lines"))
    enriched = reports.lookup_join(kept, lookup, "school_id", "province", codes.UNKNOWN_PROVINCE)
    return ingest.certify_cells(enriched, ingest.IMPORT_TS, province=F.col("province"))


def tsv_import(spark: SparkSession, root: str) -> DataFrame:
    """Profile cells loaded from the TSV lines into an empty table."""
    return ingest.tsv_cells(read_table(spark, root, "profile_tsv"), "info", ("name", "age"), TSV_TS)


def login_ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected login record of the three ingests, with the first failed rule.

    Invalid records get their reason row by row; only valid records are
    ranked within their row key to find duplicates, so records without a
    usable key never gather in one window partition.
    """
    from pyspark.sql import Window

    # Relational rows.
    rows = logins.normalize_logins(read_table(spark, root, "login_rows"), DEFAULT_TZ, keep=("login_time",))
    rows_reason = (
        F.when(F.col("user_id") <= 0, F.lit("bad_user"))
        .when(F.col("login_time").isNull() | (F.col("login_ms") <= 0), F.lit("bad_time"))
    )
    rows = rows.withColumn("reason", rows_reason)
    rows_bad = rows.where(F.col("reason").isNotNull())
    sec = (F.col("login_ms") / 1000).cast("bigint")
    rows_ranked = (
        rows.where(F.col("reason").isNull())
        .withColumn("_key", ingest.time_user_key(sec, F.col("user_id")))
        .withColumn("_r", F.row_number().over(Window.partitionBy("_key").orderBy("log_id")))
        .where(F.col("_r") > 1)
        .withColumn("reason", F.lit("duplicate_key"))
    )
    rows_out = rows_bad.unionByName(rows_ranked, allowMissingColumns=True).select(
        F.lit("rows").alias("source"), F.col("log_id").cast("string").alias("record"), "reason"
    )
    # Documents.
    docs = document_rows(spark, root)
    doc_reason = (
        F.when(F.coalesce(F.col("user_id") <= 0, F.lit(True)), F.lit("bad_user"))
        .when(F.col("login_time").isNull() | (F.col("sec") <= 0), F.lit("bad_time"))
    )
    docs = docs.withColumn("reason", doc_reason)
    docs_ranked = (
        docs.where(F.col("reason").isNull())
        .withColumn("_key", ingest.time_user_key(F.col("sec"), F.col("user_id")))
        .withColumn("_r", F.row_number().over(Window.partitionBy("_key").orderBy("oid")))
        .where(F.col("_r") > 1)
        .withColumn("reason", F.lit("duplicate_key"))
    )
    docs_out = docs.where(F.col("reason").isNotNull()).unionByName(docs_ranked, allowMissingColumns=True).select(
        F.lit("docs").alias("source"), F.col("oid").alias("record"), "reason"
    )
    # Text lines.
    text = logins.label_login_log(read_table(spark, root, "login_text"))
    text_out = text.where(F.col("reason").isNotNull()).select(
        F.lit("text").alias("source"), F.col("line").alias("record"), "reason"
    )
    return rows_out.unionByName(docs_out).unionByName(text_out)


def login_secondary_index(spark: SparkSession, root: str) -> DataFrame:
    """Index rows (index_key, user_id, login_key): one per imported login.

    ``index_key`` is the user id padded to 12 digits followed by the login
    seconds, so a prefix read of one user's id returns that user's logins in
    time order; ``login_key`` is the login table's row key.
    """
    rows = logins.normalize_logins(read_table(spark, root, "login_rows"), DEFAULT_TZ)
    keyed = ingest.keyed_logins(rows)
    return keyed.select(
        F.format_string("%012d%012d", F.col("user_id"), F.col("sec")).alias("index_key"),
        "user_id",
        F.col("row_key").alias("login_key"),
    )


def week_write_ts(src_table: F.Column) -> F.Column:
    """Write time of a weekly table's cells: epoch ms (UTC+8) of its week start plus 7 days."""
    from tessera.functions.time import local_epoch_millis

    start = F.to_date(F.regexp_extract(src_table, r"(\d{8})$", 1), "yyyyMMdd")
    return local_epoch_millis(F.date_add(start, 7).cast("timestamp_ntz"), DEFAULT_TZ)


def weekly_login_cells(rows: DataFrame, latest: bool = False) -> DataFrame:
    """Cells of each weekly table on its own (keys unique within a week), stamped with the week's write time.

    With ``latest`` only the newest cell of every column over all weeks. Logins then meet by row key, in one
    shuffle of one row each, and lose what a later week wrote before their cells are made.
    """
    from tessera.operators.cells import latest_cells, make_cells

    normalized = logins.normalize_logins(rows, DEFAULT_TZ, keep=("src_table",))
    valid = normalized.where((F.col("user_id") > 0) & (F.col("login_ms") > 0))
    sec = (F.col("login_ms") / 1000).cast("bigint")
    keyed = valid.withColumn("sec", sec).withColumn("row_key", ingest.time_user_key(F.col("sec"), F.col("user_id")))
    if latest:
        keyed = keyed.repartition("row_key")
    # In this order of keys one sort serves both the first login of a week and the newest week.
    keyed = keyed.withColumn("ts", week_write_ts(F.col("src_table")))
    first = logins.first_per_key(keyed, ["row_key", "ts", "src_table"], [F.col("log_id").asc()])
    if latest:
        text = [c for _, _, c in ingest.LOGIN_TEXT_CELLS]
        first = latest_cells(ingest.without_blanks(first, text), values=["user_id", "sec", *text])
    specs = [("user", "userId", long_bytes(F.col("user_id"))), ("user", "loginTime", long_bytes(F.col("sec")))]
    specs += [ingest.text_cell(f, q, F.col(c)) for f, q, c in ingest.LOGIN_TEXT_CELLS]
    return make_cells(first, F.col("row_key"), F.col("ts"), specs)


def login_merge_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The login cell table after merging every weekly table in order.

    Each later week's cells carry a later write time, so applying the weeks
    one by one as cell-level upserts equals keeping, per column, the cell of
    the latest week that wrote it. ``tessera.plans.jobs.merge_weeks`` applies
    the weeks one at a time, restartably.
    """
    return weekly_login_cells(read_table(spark, root, "login_rows"), latest=True)


# Reference SQL (DuckDB) stating what each import returns, for tests.

# Characters Java counts as white space (a value made only of these is blank).
JAVA_WHITESPACE_CLASS = r"\t\n\x0b\f\r\x1c-\x1f \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}"


def _long_sql(expr: str) -> str:
    return f"unhex(lpad(hex(CAST({expr} AS BIGINT)), 16, '0'))"


def _int_sql(expr: str) -> str:
    return f"unhex(right(lpad(hex(CAST({expr} AS BIGINT)), 16, '0'), 8))"


def _text_sql(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '[^{JAVA_WHITESPACE_CLASS}]') THEN encode({col}) END"


def _cells_sql(source: str, cells: list[tuple[str, str, str]], ts: str) -> str:
    parts = [
        f"SELECT row_key, '{fam}' AS family, '{qual}' AS qualifier, {ts} AS ts, {val} AS value FROM {source}"
        for fam, qual, val in cells
    ]
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") c WHERE value IS NOT NULL"


_LOGIN_TEXT = [("user", "accountType", "account_type"), ("user", "oauthType", "oauth_type"), ("user", "addr", "addr"),
               ("app", "appType", "app_type"), ("app", "appPlatform", "app_platform"),
               ("app", "appVersion", "app_version"), ("app", "deviceNumber", "device_number"), ("app", "imei", "imei")]

LOGIN_KEYS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY log_id) AS r FROM (
    SELECT *, login_ms // 1000 AS sec, printf('%012d%012d', login_ms // 1000, user_id) AS row_key
    FROM ({NORMALIZE_SQL}) n WHERE user_id > 0 AND login_ms > 0) k) t WHERE r = 1
"""

LOGIN_IMPORT_SQL = "WITH k AS (" + LOGIN_KEYS_SQL + ") " + _cells_sql(
    "k",
    [("user", "userId", _long_sql("user_id")), ("user", "loginTime", _long_sql("sec"))]
    + [(f, q, _text_sql(c)) for f, q, c in _LOGIN_TEXT],
    "1519833600000::BIGINT",
)

DOCUMENT_KEYS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY oid) AS r FROM (
    SELECT *, printf('%012d%012d', sec, user_id) AS row_key FROM (
      SELECT *, CAST(epoch(lt) AS BIGINT) - 28800 AS sec FROM (
        SELECT *, CASE WHEN regexp_full_match(login_time_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                  THEN try_strptime(login_time_text, '%Y-%m-%d %H:%M:%S') END AS lt
        FROM ({DOCUMENT_SCAN_SQL}) d) x
      WHERE user_id > 0 AND lt IS NOT NULL) y
    WHERE sec > 0) z) t WHERE r = 1
"""

DOCUMENT_IMPORT_SQL = "WITH k AS (" + DOCUMENT_KEYS_SQL + ") " + _cells_sql(
    "k",
    [("user", "userId", _long_sql("user_id")), ("user", "loginTime", _long_sql("sec"))]
    + [(f, q, _text_sql(c)) for f, q, c in _LOGIN_TEXT + [("app", "operatorInfo", "operator_info"),
                                                        ("app", "kernelInfo", "kernel_info")]]
    + [("app", "appVersionNumber", f"CASE WHEN app_version_number > 0 THEN {_int_sql('app_version_number')} END")],
    "1519833600000::BIGINT",
)

LOGIN_IMPORT_COMBINED_SQL = f"""
SELECT row_key, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY src DESC) AS r FROM (
    SELECT *, 0 AS src FROM ({LOGIN_IMPORT_SQL}) a UNION ALL SELECT *, 1 AS src FROM ({DOCUMENT_IMPORT_SQL}) b) u) t
WHERE r = 1
"""

USER_IMPORT_SQL = "WITH k AS (SELECT user_id, strftime(create_time, '%Y%m%d') AS j, " \
    "strftime(create_time, '%Y%m%d') || printf('%012d', user_id) AS row_key FROM app_users " \
    "WHERE is_deleted = 0 AND create_time IS NOT NULL) " + _cells_sql(
        "k", [("i", "userId", _long_sql("user_id")), ("i", "joinDate", _int_sql("CAST(j AS INT)"))],
        "1519833600000::BIGINT")

CERTIFY_KEYS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY cert_id) AS r FROM (
    SELECT cert_id, user_id, coalesce(school_id, 0) AS school_id, coalesce(register_flag, 0) AS register_flag,
           CAST(epoch(CAST(CAST(create_time AS DATE) AS TIMESTAMP)) AS BIGINT) - 28800 AS day,
           printf('%012d%012d', CAST(epoch(CAST(CAST(create_time AS DATE) AS TIMESTAMP)) AS BIGINT) - 28800, user_id) AS row_key
    FROM certifications WHERE is_deleted = 0 AND source_type = 1 AND create_time IS NOT NULL) k) t WHERE r = 1
"""

_CERTIFY_CELLS = [("i", "id", _long_sql("cert_id")), ("i", "userId", _long_sql("user_id")),
                  ("i", "createTime", _long_sql("day")), ("i", "schoolId", _int_sql("school_id")),
                  ("i", "role", _int_sql("register_flag"))]

CERTIFY_IMPORT_SQL = "WITH k AS (" + CERTIFY_KEYS_SQL + ") " + _cells_sql("k", _CERTIFY_CELLS, "1519833600000::BIGINT")


def _certify_enriched_sql() -> str:
    from tessera.plans.certifications import SCHOOL_LOOKUP_SQL

    source = (f"(SELECT k.*, coalesce(l.province, '其它') AS province FROM ({CERTIFY_KEYS_SQL}) k "
              f"LEFT JOIN ({SCHOOL_LOOKUP_SQL}) l ON k.school_id = l.school_id) e")
    return _cells_sql(source, _CERTIFY_CELLS + [("i", "province", "encode(province)")], "1519833600000::BIGINT")


CERTIFY_IMPORT_ENRICHED_SQL = _certify_enriched_sql()

TSV_IMPORT_SQL = r"""
WITH p AS (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM profile_tsv),
k AS (SELECT f[1] AS row_key, max(f[2]) AS name, max(f[3]) AS age FROM p WHERE len(f) >= 3 AND f[1] <> '' GROUP BY 1)
SELECT row_key, 'info' AS family, 'name' AS qualifier, 1000::BIGINT AS ts, encode(name) AS value FROM k
UNION ALL SELECT row_key, 'info', 'age', 1000::BIGINT, encode(age) FROM k
"""

SECONDARY_INDEX_SQL = f"""
SELECT printf('%012d%012d', user_id, sec) AS index_key, user_id, row_key AS login_key FROM ({LOGIN_KEYS_SQL}) k
"""


def _quarantine_sql() -> str:
    from tessera.plans.logins import LOG_LABELS_SQL

    return f"""
WITH n AS (SELECT log_id, coalesce(user_id, 0) AS user_id, login_time,
                  coalesce(epoch_ms(login_time) - 28800000, 0) AS login_ms FROM login_rows),
a AS (SELECT *, CASE WHEN user_id <= 0 THEN 'bad_user'
                     WHEN login_time IS NULL OR login_ms <= 0 THEN 'bad_time' END AS reason FROM n),
b AS (SELECT log_id, row_number() OVER (PARTITION BY printf('%012d%012d', login_ms // 1000, user_id)
                                        ORDER BY log_id) AS r FROM a WHERE reason IS NULL),
d0 AS (SELECT oid, user_id, CASE WHEN regexp_full_match(login_time_text,
              '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(login_time_text, '%Y-%m-%d %H:%M:%S') END AS lt FROM ({DOCUMENT_SCAN_SQL}) s),
d AS (SELECT *, CAST(epoch(lt) AS BIGINT) - 28800 AS sec,
             CASE WHEN user_id IS NULL OR user_id <= 0 THEN 'bad_user'
                  WHEN lt IS NULL OR CAST(epoch(lt) AS BIGINT) - 28800 <= 0 THEN 'bad_time' END AS reason FROM d0),
e AS (SELECT oid, row_number() OVER (PARTITION BY printf('%012d%012d', sec, user_id) ORDER BY oid) AS r
      FROM d WHERE reason IS NULL)
SELECT 'rows' AS source, CAST(log_id AS VARCHAR) AS record, reason FROM a WHERE reason IS NOT NULL
UNION ALL SELECT 'rows', CAST(log_id AS VARCHAR), 'duplicate_key' FROM b WHERE r > 1
UNION ALL SELECT 'docs', oid, reason FROM d WHERE reason IS NOT NULL
UNION ALL SELECT 'docs', oid, 'duplicate_key' FROM e WHERE r > 1
UNION ALL SELECT 'text', line, reason FROM ({LOG_LABELS_SQL}) t WHERE reason IS NOT NULL
"""


QUARANTINE_SQL = _quarantine_sql()


WEEKLY_MERGE_SQL = f"""
WITH n AS ({NORMALIZE_SQL.replace("SELECT log_id,", "SELECT src_table, log_id,", 1)}),
k AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY src_table, row_key ORDER BY log_id) AS rk FROM (
    SELECT *, login_ms // 1000 AS sec, printf('%012d%012d', login_ms // 1000, user_id) AS row_key,
           CAST(epoch_ms(strptime(right(src_table, 8), '%Y%m%d') + INTERVAL 7 DAY) AS BIGINT) - 28800000 AS wts
    FROM n WHERE user_id > 0 AND login_ms > 0) a) b WHERE rk = 1),
c AS ({_cells_sql("k", [("user", "userId", _long_sql("user_id")), ("user", "loginTime", _long_sql("sec"))]
      + [(f, q, _text_sql(c)) for f, q, c in _LOGIN_TEXT], "wts")})
SELECT row_key, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS r FROM c) t WHERE r = 1
"""
