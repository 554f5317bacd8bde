"""Login jobs: log lines, relational login rows and login documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import codes
from tessera.functions.time import DEFAULT_TZ
from tessera.operators import logins, reports
from tessera.sources.tables import read_table

PERIOD = ("2017-09-01 00:00:00", "2018-02-01 00:00:00")


def login_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Readable login log lines as (user_id, device, login_time)."""
    return logins.parse_login_log(read_table(spark, root, "login_text"))


def logins_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Readable login log lines per user."""
    parsed = logins.parse_login_log(read_table(spark, root, "login_text"))
    return parsed.groupBy("user_id").agg(F.count("*").alias("logins"))


def login_totals(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users and readable login log lines."""
    parsed = logins.parse_login_log(read_table(spark, root, "login_text"))
    return parsed.agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("logins"))


def logins_per_device(spark: SparkSession, root: str) -> DataFrame:
    """Readable login log lines per device class."""
    parsed = logins.parse_login_log(read_table(spark, root, "login_text"))
    return parsed.groupBy("device").agg(F.count("*").alias("logins"))


def login_days(spark: SparkSession, root: str) -> DataFrame:
    """Each login row as (user_id, day number)."""
    return logins.login_days(read_table(spark, root, "login_rows").select("user_id", "login_time"))


def login_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Normalised login rows."""
    return logins.normalize_logins(read_table(spark, root, "login_rows"), DEFAULT_TZ)


def login_text_export(spark: SparkSession, root: str) -> DataFrame:
    """Comma-separated export line of every normalised login."""
    return logins.export_lines(logins.normalize_logins(read_table(spark, root, "login_rows"), DEFAULT_TZ))


def first_per_key(spark: SparkSession, root: str) -> DataFrame:
    """One login row per user and second, smallest log_id."""
    return logins.first_login_per_second(read_table(spark, root, "login_rows"))


def login_document_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every login document as typed, nullable columns."""
    return logins.read_login_documents(read_table(spark, root, "login_docs"))


def kept_logins(spark: SparkSession, root: str) -> DataFrame:
    """The logins an import keeps, one per user and second (smallest log_id), with their product line.

    The product travels as a small int code, so the pick of the earliest row
    stays a hash aggregation that combines map-side.
    """
    rows = read_table(spark, root, "login_rows").select("log_id", "user_id", "login_time", "client_code")
    kept = rows.where((F.col("user_id") > 0) & F.col("login_time").isNotNull())
    code = codes.product_code(codes.app_type(F.col("client_code")))
    first = kept.groupBy("user_id", "login_time").agg(F.min_by(code, F.col("log_id")).alias("_code"))
    return first.select("user_id", "login_time", codes.product_name(F.col("_code")).alias("type"))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily active users and logins per product line, plus an ALL row per day."""
    return reports.daily_active_users(kept_logins(spark, root))


def rolling_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Users active in the last 1, 7 and 30 days per product line, for every calendar day."""
    return reports.rolling_active_users(kept_logins(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily active users with approximate distinct counts and exact login counts."""
    return reports.approx_daily_active_users(kept_logins(spark, root))


def logins_in_period(spark: SparkSession, root: str) -> DataFrame:
    """Distinct login seconds per user from 2017-09-01 to 2018-02-01 (local time)."""
    rows = read_table(spark, root, "login_rows").select("user_id", "login_time")
    kept = rows.where((F.col("user_id") > 0) & F.col("login_time").isNotNull())
    return reports.logins_in_period(kept, *PERIOD)


def login_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each user's longest run of consecutive login days."""
    return reports.login_streaks(read_table(spark, root, "login_rows").select("user_id", "login_time"))


# Reference SQL (DuckDB) stating what each job returns, for tests.
LOG_LABELS_SQL = r"""
WITH f AS (
  SELECT line, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM login_text),
g AS (
  SELECT line, p, len(p) AS n, upper(p[3]) AS client, p[5] AS t, p[2] AS u FROM f),
h AS (
  SELECT line, n,
    CASE WHEN client = 'PC_WEB' THEN 'PC'
         WHEN starts_with(client, 'ANDROID_') THEN 'ANDROID'
         WHEN starts_with(client, 'IOS_') THEN 'IOS' END AS device,
    CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.0')
         THEN try_strptime(t, '%Y-%m-%d %H:%M:%S.0') END AS login_time,
    CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN coalesce(try_cast(u AS BIGINT), 0) ELSE 0 END AS user_id
  FROM g)
SELECT line, user_id, device, login_time,
  CASE WHEN n <> 5 THEN 'bad_fields' WHEN device IS NULL THEN 'bad_client'
       WHEN login_time IS NULL THEN 'bad_time' END AS reason
FROM h
"""

LOG_PARSE_SQL = f"SELECT user_id, device, login_time FROM ({LOG_LABELS_SQL}) l WHERE reason IS NULL"

LOGINS_PER_USER_SQL = f"SELECT user_id, count(*)::BIGINT AS logins FROM ({LOG_PARSE_SQL}) p GROUP BY user_id"

LOGIN_TOTALS_SQL = f"""
SELECT count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS logins FROM ({LOG_PARSE_SQL}) p
"""

LOGINS_PER_DEVICE_SQL = f"SELECT device, count(*)::BIGINT AS logins FROM ({LOG_PARSE_SQL}) p GROUP BY device"

LOGIN_DAYS_SQL = """
SELECT user_id, days FROM (
  SELECT coalesce(user_id, 0) AS user_id,
         coalesce(CAST(date_diff('day', DATE '1970-01-01', CAST(login_time AS DATE)) AS INT), -1) AS days
  FROM login_rows) d WHERE days > 0
"""

APP_TYPE_SQL = """
CASE WHEN client_code IS NULL THEN NULL
     WHEN client_code IN ('IOS_STUDENT_QUICK', 'ZD_IOS_QUICK') THEN 'ZD_QUICK'
     WHEN client_code IN ('IOS_STUDENT_STORE', 'ZD_IOS_STORE', 'ANDROID_STUDENT_STORE', 'ZD_ANDROID_STORE') THEN 'ZD_STORE'
     WHEN client_code IN ('IOS_TEACHER_QUICK', 'JSQ_IOS_QUICK') THEN 'JSQ_QUICK'
     WHEN client_code IN ('IOS_TEACHER_STORE', 'JSQ_IOS_STORE', 'ANDROID_TEACHER_STORE', 'JSQ_ANDROID_STORE') THEN 'JSQ_STORE'
     WHEN client_code IN ('IOS_VIP_QUICK', 'SX_IOS_QUICK') THEN 'SX_QUICK'
     WHEN client_code IN ('SX_IOS_STORE', 'ANDROID_VIP_STORE', 'SX_ANDROID_STORE') THEN 'SX_STORE'
     WHEN client_code IN ('ZHSW_IOS_STORE', 'ZHSW_ANDROID_STORE') THEN 'ZHSW_STORE'
     WHEN client_code IN ('ERP_IOS_QUICK', 'ERP_ANDROID_QUICK') THEN 'XHZ_QUICK'
     ELSE 'WEB' END
"""

NORMALIZE_SQL = f"""
SELECT log_id, coalesce(user_id, 0) AS user_id,
  coalesce(epoch_ms(login_time) - 8 * 3600 * 1000, 0) AS login_ms,
  coalesce(account_type, 'UNKNOWN') AS account_type,
  CASE open_type WHEN 1 THEN 'QQ' WHEN 2 THEN 'SECC' WHEN 3 THEN 'LNSC' WHEN 4 THEN 'CFFEX'
    WHEN 5 THEN 'WECHAT' WHEN 6 THEN 'WECHAT_GZH' WHEN 7 THEN 'GXU' WHEN 8 THEN 'WEIBO' END AS oauth_type,
  {APP_TYPE_SQL} AS app_type,
  CASE WHEN client_code IS NULL THEN NULL
       WHEN ({APP_TYPE_SQL}) = 'WEB' THEN 'PC'
       WHEN contains(client_code, 'IOS') THEN 'IOS' ELSE 'ANDROID' END AS app_platform,
  app_version, addr, device_number, imei
FROM login_rows
"""

TEXT_EXPORT_SQL = f"""
SELECT concat_ws(',', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(app_type, ''),
                 coalesce(app_platform, ''), coalesce(CAST(login_ms AS VARCHAR), '')) AS value
FROM ({NORMALIZE_SQL}) n
"""

FIRST_PER_KEY_SQL = """
SELECT log_id, src_table, user_id, account_type, open_type, client_code, app_version, addr,
       login_time, device_number, imei
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, login_time ORDER BY log_id) AS r
      FROM login_rows WHERE user_id > 0 AND login_time IS NOT NULL) t WHERE r = 1
"""

KEPT_LOGINS_SQL = f"""
SELECT user_id, login_time, {APP_TYPE_SQL} AS app_type FROM ({FIRST_PER_KEY_SQL}) k
"""

DAU_SQL = f"""
WITH k AS (
  SELECT strftime(login_time, '%Y-%m-%d') AS date,
         CASE WHEN starts_with(app_type, 'ZD_') THEN 'ZD' WHEN starts_with(app_type, 'JSQ_') THEN 'JSQ'
              WHEN starts_with(app_type, 'SX_') THEN 'SX' ELSE 'WEB' END AS type,
         user_id
  FROM ({KEPT_LOGINS_SQL}) x)
SELECT date, type, count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS count FROM k GROUP BY date, type
UNION ALL
SELECT date, 'ALL', count(DISTINCT user_id)::BIGINT, count(*)::BIGINT FROM k GROUP BY date
"""

ROLLING_USERS_SQL = f"""
WITH k AS (
  SELECT DISTINCT CAST(login_time AS DATE) AS day, user_id,
         unnest([CASE WHEN starts_with(app_type, 'ZD_') THEN 'ZD' WHEN starts_with(app_type, 'JSQ_') THEN 'JSQ'
                      WHEN starts_with(app_type, 'SX_') THEN 'SX' ELSE 'WEB' END, 'ALL']) AS type
  FROM ({KEPT_LOGINS_SQL}) x),
d AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM k), (SELECT max(day) FROM k), INTERVAL 1 DAY)) AS DATE) AS date)
SELECT strftime(date, '%Y-%m-%d') AS date, type,
  count(DISTINCT CASE WHEN day = date THEN user_id END)::BIGINT AS daily_users,
  count(DISTINCT CASE WHEN day > date - 7 THEN user_id END)::BIGINT AS weekly_users,
  count(DISTINCT user_id)::BIGINT AS monthly_users
FROM d JOIN k ON day <= date AND day > date - 30 GROUP BY date, type
"""

LOGINS_IN_PERIOD_SQL = """
SELECT user_id, count(DISTINCT login_time)::BIGINT AS login_times FROM login_rows
WHERE user_id > 0 AND login_time >= TIMESTAMP '2017-09-01 00:00:00' AND login_time < TIMESTAMP '2018-02-01 00:00:00'
GROUP BY user_id
"""

STREAKS_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(login_time AS DATE) AS day FROM login_rows
           WHERE user_id > 0 AND login_time IS NOT NULL),
i AS (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INT) AS g FROM d),
r AS (SELECT user_id, count(*) AS n, min(day) AS s, max(day) AS e FROM i GROUP BY user_id, g)
SELECT user_id, CAST(n AS INT) AS longest_days, s AS streak_start, e AS streak_end
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, s) AS rk FROM r) t WHERE rk = 1
"""

_DOC_TEXT = [
    ("login_time_text", "loginTime"), ("account_type", "accountType"), ("oauth_type", "oauthType"),
    ("addr", "addr"), ("app_type", "appType"), ("app_platform", "appPlatform"), ("app_version", "appVersion"),
]
_DOC_TEXT_TAIL = [
    ("device_number", "deviceNumber"), ("imei", "imei"), ("operator_info", "operatorInfo"), ("kernel_info", "kernelInfo"),
]


def _doc_text(dst: str, src: str) -> str:
    return (f"CASE WHEN json_type(body, '$.{src}') = 'VARCHAR' "
            f"THEN json_extract_string(body, '$.{src}') END AS {dst}")


def _doc_int(dst: str, src: str, type_: str) -> str:
    return (f"CASE WHEN json_type(body, '$.{src}') IN ('BIGINT', 'UBIGINT') "
            f"THEN try_cast(json_extract(body, '$.{src}') AS {type_}) END AS {dst}")


DOCUMENT_SCAN_SQL = (
    "SELECT oid, " + _doc_int("user_id", "user_id", "BIGINT") + ", "
    + ", ".join(_doc_text(d, s) for d, s in _DOC_TEXT) + ", "
    + _doc_int("app_version_number", "appVersionNumber", "INT") + ", "
    + ", ".join(_doc_text(d, s) for d, s in _DOC_TEXT_TAIL)
    + " FROM login_docs"
)


def shared_device_groups(spark: SparkSession, root: str) -> DataFrame:
    """Users grouped into components linked by shared device numbers."""
    from tessera.operators.graph import shared_device_groups as groups

    return groups(read_table(spark, root, "login_rows").select("user_id", "device_number"))


HOLDOUT_MODULUS = 5


def role_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Teacher probability per user from login behaviour.

    Trains on labelled users except those with ``user_id % 5 = 0``, which
    are held out for evaluation; the fitted pipeline is saved under the
    checkpoint folder and then scores every user.
    """
    from pyspark.ml import PipelineModel

    from tessera.operators import prediction
    from tessera.session import scratch_path

    feats = prediction.user_features(read_table(spark, root, "login_rows"))
    labels = prediction.role_labels(read_table(spark, root, "certifications"))
    train_labels = labels.where(F.col("user_id") % HOLDOUT_MODULUS != 0)
    model = prediction.train_role_model(feats, train_labels)
    path = scratch_path(spark, "role-model")
    model.save(path)
    return prediction.score_roles(PipelineModel.load(path), feats)
