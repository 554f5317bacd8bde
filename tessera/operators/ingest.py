"""Imports: relational rows, documents and TSV lines turned into cells.

Row keys are text: zero-padded epoch seconds (or a yyyyMMdd date) followed by
the zero-padded user id, so a key range is a time range and Parquet min/max
statistics prune it. Where several records share a key, one whole record is
kept before cells are made (never a mix of cells from several records).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.binary import int_bytes, long_bytes, text_bytes
from tessera.functions.text import has_text, split_fields
from tessera.functions.time import DEFAULT_TZ, local_midnight_seconds
from tessera.operators.cells import make_cells
from tessera.operators.changes import newest_writes
from tessera.operators.logins import first_per_key

# Write time of imported cells: 2018-03-01 00:00:00 at UTC+8, in ms.
IMPORT_TS = 1519833600000


def time_user_key(seconds: Column, user_id: Column) -> Column:
    """24-character key: seconds and user id, each zero-padded to 12 digits."""
    return F.format_string("%012d%012d", seconds, user_id)


def text_cell(family: str, qualifier: str, c: Column) -> tuple[str, str, Column]:
    """A (family, qualifier, UTF-8 bytes) cell spec that makes no cell for null or blank text."""
    return family, qualifier, F.when(has_text(c), text_bytes(c))


# Text cells of a login: (family, qualifier, column of the normalised row).
LOGIN_TEXT_CELLS = [
    ("user", "accountType", "account_type"),
    ("user", "oauthType", "oauth_type"),
    ("user", "addr", "addr"),
    ("app", "appType", "app_type"),
    ("app", "appPlatform", "app_platform"),
    ("app", "appVersion", "app_version"),
    ("app", "deviceNumber", "device_number"),
    ("app", "imei", "imei"),
]

DOCUMENT_EXTRA_TEXT_CELLS = [
    ("app", "operatorInfo", "operator_info"),
    ("app", "kernelInfo", "kernel_info"),
]


def without_blanks(records: DataFrame, columns: list[str]) -> DataFrame:
    """Records with null for blank text, which makes no cell."""
    return records.withColumns({c: F.when(has_text(F.col(c)), F.col(c)) for c in columns})


def _valid_logins(logins: DataFrame) -> DataFrame:
    valid = logins.where((F.col("user_id") > 0) & (F.col("login_ms") > 0))
    sec = (F.col("login_ms") / 1000).cast("bigint")
    return valid.withColumn("sec", sec).withColumn("row_key", time_user_key(F.col("sec"), F.col("user_id")))


def keyed_logins(logins: DataFrame, ranged: bool = False) -> DataFrame:
    """Normalised logins with a user (> 0) and a time (> 0), keyed, one per key by smallest log_id.

    With ``ranged`` every task has one ascending range of row keys, in order. Cells made of them can be
    written as they are, which shuffles one row a login instead of its cells.
    """
    keyed = _valid_logins(logins)
    if ranged:
        keyed = keyed.repartitionByRange("row_key")
    return first_per_key(keyed, ["row_key"], [F.col("log_id").asc()])


def login_cells(logins: DataFrame, ts: int | Column = IMPORT_TS) -> DataFrame:
    """Cells of normalised logins: user:userId and user:loginTime always, text cells when not blank."""
    return cells_of_keyed_logins(keyed_logins(logins), ts)


def cells_of_keyed_logins(keyed: DataFrame, ts: int | Column = IMPORT_TS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cells of logins already keyed by ``keyed_logins`` (one row per key)."""
    specs = [("user", "userId", long_bytes(F.col("user_id"))), ("user", "loginTime", long_bytes(F.col("sec")))]
    specs += [text_cell(f, q, F.col(c)) for f, q, c in LOGIN_TEXT_CELLS]
    return make_cells(keyed, F.col("row_key"), ts, specs, carry)


def _valid_documents(docs: DataFrame) -> DataFrame:
    valid = docs.where((F.col("user_id") > 0) & F.col("login_time").isNotNull() & (F.col("sec") > 0))
    return valid.withColumn("row_key", time_user_key(F.col("sec"), F.col("user_id")))


def keyed_documents(docs: DataFrame) -> DataFrame:
    """Login documents with user_id > 0 and a strict time after the epoch, one per key by smallest oid.

    ``docs`` carries ``sec`` (see ``logins.document_login_time``).
    """
    return first_per_key(_valid_documents(docs), ["row_key"], [F.col("oid").asc()])


def document_cells(docs: DataFrame, ts: int | Column = IMPORT_TS) -> DataFrame:
    """Cells of login documents: no code mapping and no defaults."""
    return cells_of_keyed_documents(keyed_documents(docs), ts)


def cells_of_keyed_documents(keyed: DataFrame, ts: int | Column = IMPORT_TS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cells of documents already keyed by ``keyed_documents`` (one row per key)."""
    specs = [("user", "userId", long_bytes(F.col("user_id"))), ("user", "loginTime", long_bytes(F.col("sec")))]
    specs += [text_cell(f, q, F.col(c)) for f, q, c in LOGIN_TEXT_CELLS + DOCUMENT_EXTRA_TEXT_CELLS]
    version = F.col("app_version_number")
    specs.append(("app", "appVersionNumber", F.when(version > 0, int_bytes(version))))
    return make_cells(keyed, F.col("row_key"), ts, specs, carry)


def combined_login_cells(logins: DataFrame, docs: DataFrame, ts: int | Column = IMPORT_TS) -> DataFrame:
    """The cells of normalised logins with those of login documents put over them; a document wins an equal ts.

    The records of both sources are shuffled once, as one row each, into ascending ranges of row keys. A login
    then loses what the document of its key writes too, before cells are made, so cells are never put in
    order here. They lie in their key's range and can be written without another shuffle (``ranged`` in
    ``tessera.sources.cells.bulk_load``).
    """
    rows = _valid_logins(logins).drop("login_ms").withColumn("_src", F.lit(0))
    both = rows.unionByName(_valid_documents(docs).drop("login_time", "login_time_text").withColumn("_src", F.lit(1)),
                            allowMissingColumns=True)
    keyed = first_per_key(both.repartitionByRange("row_key"), ["row_key", "_src"], [F.col("log_id").asc(), F.col("oid").asc()])
    if isinstance(ts, Column):
        keyed, ts = keyed.withColumn("ts", ts), F.col("ts")
    text = [c for _, _, c in LOGIN_TEXT_CELLS + DOCUMENT_EXTRA_TEXT_CELLS]
    version = F.col("app_version_number")
    records = without_blanks(keyed, text).withColumn("app_version_number", F.when(version > 0, version))
    newest = newest_writes(records, values=["user_id", "sec", *text, "app_version_number"])
    # Documents have every cell that a login has, so one list of cells serves both.
    return cells_of_keyed_documents(newest, ts)


def user_cells(users: DataFrame, ts: int | Column = IMPORT_TS) -> DataFrame:
    """Active users with a creation time: key yyyyMMdd + padded id; i:userId (long), i:joinDate (int)."""
    kept = users.where((F.col("is_deleted") == 0) & F.col("create_time").isNotNull())
    join_day = F.date_format(F.to_date("create_time"), "yyyyMMdd")
    keyed = kept.withColumn("_join", join_day).withColumn(
        "row_key", F.concat(F.col("_join"), F.format_string("%012d", F.col("user_id")))
    )
    specs = [
        ("i", "userId", long_bytes(F.col("user_id"))),
        ("i", "joinDate", int_bytes(F.col("_join").cast("int"))),
    ]
    return make_cells(keyed, F.col("row_key"), ts, specs)


def kept_certifications(certs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Live self-service certifications with a time, one per (day, user) by smallest cert_id.

    Adds ``day`` (epoch seconds of the local midnight starting create_time's
    date) and the 24-character ``row_key``; null school and role become 0.
    """
    kept = certs.where((F.col("is_deleted") == 0) & (F.col("source_type") == 1) & F.col("create_time").isNotNull())
    keyed = (
        kept.withColumn("day", local_midnight_seconds(F.col("create_time"), tz))
        .withColumn("row_key", time_user_key(F.col("day"), F.col("user_id")))
        .withColumn("school_id", F.coalesce(F.col("school_id"), F.lit(0)))
        .withColumn("register_flag", F.coalesce(F.col("register_flag"), F.lit(0)))
    )
    return first_per_key(keyed, ["row_key"], [F.col("cert_id").asc()])


def certify_cells(kept: DataFrame, ts: int | Column = IMPORT_TS, province: Column | None = None) -> DataFrame:
    """Five cells per kept certification (i:id, i:userId, i:createTime, i:schoolId, i:role),
    plus i:province when ``province`` is given."""
    specs = [
        ("i", "id", long_bytes(F.col("cert_id"))),
        ("i", "userId", long_bytes(F.col("user_id"))),
        ("i", "createTime", long_bytes(F.col("day"))),
        ("i", "schoolId", int_bytes(F.col("school_id"))),
        ("i", "role", int_bytes(F.col("register_flag"))),
    ]
    if province is not None:
        specs.append(("i", "province", text_bytes(province)))
    return make_cells(kept, F.col("row_key"), ts, specs)


def tsv_cells(lines: DataFrame, family: str = "info", qualifiers=("name", "age"), ts: int = 1000, col: str = "line") -> DataFrame:
    """``key<TAB>v1<TAB>v2`` lines as text cells, one per (key, qualifier).

    Lines with fewer fields than 1 + len(qualifiers), or an empty key, are
    dropped; further fields are ignored; nothing is trimmed. When a key has
    several lines each cell takes the greatest value in byte order, a
    map-side combinable choice.
    """
    fields = split_fields(F.col(col), "\t")
    need = 1 + len(qualifiers)
    parsed = lines.select(fields.alias("_f")).where((F.size("_f") >= need) & (F.get("_f", 0) != ""))
    by_key = parsed.groupBy(F.get("_f", 0).alias("row_key")).agg(
        *[F.max(F.get("_f", i + 1)).alias(q) for i, q in enumerate(qualifiers)]
    )
    return make_cells(by_key, F.col("row_key"), ts, [(family, q, text_bytes(F.col(q))) for q in qualifiers])


def user_login_keys(index: DataFrame, user_id: int) -> DataFrame:
    """Login row keys of one user from a secondary index ``(index_key, user_id, login_key)``.

    The index key starts with the padded user id, so this is a prefix read
    that Parquet statistics narrow to the files holding that user.
    """
    return index.where(F.col("index_key").startswith(f"{user_id:012d}")).select("login_key")
