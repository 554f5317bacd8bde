"""Login ingest: parse log lines, normalise relational rows, read documents.

Every function judges each record alone, so results never depend on how the
input is split into partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import codes
from tessera.functions.text import parse_long, split_fields
from tessera.functions.time import DEFAULT_TZ, local_epoch_millis, local_epoch_seconds, strict_datetime

# ---------------------------------------------------------------- log lines

LOG_FIELDS = 5  # ID, USER_ID, CLIENT, LOGIN_DATE, LOGIN_TIME


def _device(client: Column) -> Column:
    upper = F.upper(client)
    return (
        F.when(upper == "PC_WEB", F.lit("PC"))
        .when(upper.startswith("ANDROID_"), F.lit("ANDROID"))
        .when(upper.startswith("IOS_"), F.lit("IOS"))
    )


def label_login_log(lines: DataFrame, col: str = "line") -> DataFrame:
    """Judge each comma-separated login line: adds user_id, device, login_time and reason.

    ``reason`` is null for a readable line, else the first failed rule of
    ``bad_fields`` (not exactly 5 fields after trailing empty fields are
    removed), ``bad_client`` (not PC_WEB, ANDROID_* or IOS_* once upper-cased)
    or ``bad_time`` (not strictly ``yyyy-MM-dd HH:mm:ss.0``).
    """
    fields = split_fields(F.col(col), ",")
    user = parse_long(F.get(fields, 1))
    device = _device(F.get(fields, 2))
    login_time = strict_datetime(F.get(fields, 4), suffix=".0")
    reason = (
        F.when(F.size(fields) != LOG_FIELDS, F.lit("bad_fields"))
        .when(device.isNull(), F.lit("bad_client"))
        .when(login_time.isNull(), F.lit("bad_time"))
    )
    return lines.select(
        "*",
        F.coalesce(user, F.lit(0).cast("bigint")).alias("user_id"),
        device.alias("device"),
        login_time.alias("login_time"),
        reason.alias("reason"),
    )


def parse_login_log(lines: DataFrame, col: str = "line") -> DataFrame:
    """Readable login lines as (user_id, device, login_time); a non-numeric user id becomes 0."""
    return label_login_log(lines, col).where(F.col("reason").isNull()).select("user_id", "device", "login_time")


# ----------------------------------------------------------- relational rows

NORMALIZED_COLUMNS = [
    "log_id", "user_id", "login_ms", "account_type", "oauth_type", "app_type",
    "app_platform", "app_version", "addr", "device_number", "imei",
]


def normalize_logins(rows: DataFrame, tz: str = DEFAULT_TZ, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalised login rows, one per input row.

    user_id null -> 0; login_ms = epoch ms of the wall-clock login_time in
    ``tz`` (null -> 0); account_type null -> UNKNOWN; open_type -> provider
    name; client_code -> app type and platform. ``keep`` names extra input
    columns to carry along.
    """
    cols = rows.columns
    device = F.col("device_number") if "device_number" in cols else F.lit(None).cast("string")
    imei = F.col("imei") if "imei" in cols else F.lit(None).cast("string")
    return rows.select(
        *[F.col(k) for k in keep],
        F.col("log_id"),
        F.coalesce(F.col("user_id"), F.lit(0).cast("bigint")).alias("user_id"),
        F.coalesce(local_epoch_millis(F.col("login_time"), tz), F.lit(0).cast("bigint")).alias("login_ms"),
        F.coalesce(F.col("account_type"), F.lit("UNKNOWN")).alias("account_type"),
        codes.oauth_type(F.col("open_type")).alias("oauth_type"),
        codes.app_type(F.col("client_code")).alias("app_type"),
        codes.app_platform(F.col("client_code")).alias("app_platform"),
        F.col("app_version"),
        F.col("addr"),
        device.alias("device_number"),
        imei.alias("imei"),
    )


def export_lines(logins: DataFrame) -> DataFrame:
    """``user_id,app_type,app_platform,login_ms`` per normalised login; null fields empty."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("user_id", "app_type", "app_platform", "login_ms")]
    return logins.select(F.concat_ws(",", *parts).alias("value"))


def login_days(rows: DataFrame) -> DataFrame:
    """(user_id, days) per login row: days since 1970-01-01 of the stored login date.

    A null time gives -1 and, with every other day number <= 0, is dropped.
    A null user id becomes 0. No de-duplication.
    """
    days = F.coalesce(F.unix_date(F.to_date("login_time")), F.lit(-1))
    out = rows.select(
        F.coalesce(F.col("user_id"), F.lit(0).cast("bigint")).alias("user_id"),
        days.alias("days"),
    )
    return out.where(F.col("days") > 0)


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first under ``order``, which must be a total order.

    Planned as a ranking window with a group limit, so Spark keeps only the
    leading row of each key before and after the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def first_login_per_second(rows: DataFrame) -> DataFrame:
    """Login rows with a user (> 0) and a time, one per (user_id, login_time) by smallest log_id."""
    valid = rows.where((F.col("user_id") > 0) & F.col("login_time").isNotNull())
    return first_per_key(valid, ["user_id", "login_time"], [F.col("log_id").asc()])


# ---------------------------------------------------------------- documents

DOCUMENT_STRING_FIELDS = {
    "login_time_text": "loginTime",
    "account_type": "accountType",
    "oauth_type": "oauthType",
    "addr": "addr",
    "app_type": "appType",
    "app_platform": "appPlatform",
    "app_version": "appVersion",
    "device_number": "deviceNumber",
    "imei": "imei",
    "operator_info": "operatorInfo",
    "kernel_info": "kernelInfo",
}

DOCUMENT_COLUMNS = [
    "oid", "user_id", "login_time_text", "account_type", "oauth_type", "addr", "app_type",
    "app_platform", "app_version", "app_version_number", "device_number", "imei",
    "operator_info", "kernel_info",
]

_JSON_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _field(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", "variant")


def _json_integer(doc: Column, name: str, type_: str) -> Column:
    v = _field(doc, name)
    return F.when(F.schema_of_variant(v).isin(_JSON_INTEGER_TYPES), F.try_variant_get(v, "$", type_))


def _json_string(doc: Column, name: str) -> Column:
    v = _field(doc, name)
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def read_login_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Typed, nullable columns of login documents given as JSON text.

    Integer fields take only JSON integers (a quoted number gives null);
    text fields take only JSON strings, unchanged. Unknown fields are ignored.

    Each body is parsed once into a variant. The typed fields leave through a
    one-row generator, so a later filter on them runs on the parsed values
    instead of being pushed down onto the JSON text and re-parsing it.
    """
    parsed = docs.select(F.col("oid"), F.try_parse_json(F.col(body)).alias("_doc"))
    doc = F.col("_doc")
    fields = F.struct(
        F.col("oid"),
        _json_integer(doc, "user_id", "bigint").alias("user_id"),
        *[_json_string(doc, src).alias(dst) for dst, src in DOCUMENT_STRING_FIELDS.items()],
        _json_integer(doc, "appVersionNumber", "int").alias("app_version_number"),
    )
    return parsed.select(F.inline(F.array(fields))).select(*DOCUMENT_COLUMNS)


def document_login_time(docs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Adds ``login_time`` (strict ``yyyy-MM-dd HH:mm:ss``) and ``sec`` (its epoch seconds in ``tz``)."""
    t = strict_datetime(F.col("login_time_text"))
    return docs.withColumn("login_time", t).withColumn("sec", local_epoch_seconds(F.col("login_time"), tz))
