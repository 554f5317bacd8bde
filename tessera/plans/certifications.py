"""Certification reports and the school lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions import codes
from tessera.functions.time import DEFAULT_TZ
from tessera.operators import ingest, reports
from tessera.sources.tables import read_table

AS_OF = "2018-02-01"


def school_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One clean (school_id, province) per school."""
    return reports.school_lookup(read_table(spark, root, "school_lines"))


def lookup_join(spark: SparkSession, root: str) -> DataFrame:
    """Each certification with its school's province (or the default)."""
    certs = read_table(spark, root, "certifications").select("cert_id", "school_id")
    lookup = reports.school_lookup(read_table(spark, root, "school_lines"))
    return reports.lookup_join(certs, lookup, "school_id", "province", codes.UNKNOWN_PROVINCE).select(
        "cert_id", "school_id", "province"
    )


def _kept(spark: SparkSession, root: str) -> DataFrame:
    return ingest.kept_certifications(read_table(spark, root, "certifications"), DEFAULT_TZ)


def users_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Distinct certified users per province up to the reporting day."""
    lookup = reports.school_lookup(read_table(spark, root, "school_lines"))
    return reports.users_by_province(_kept(spark, root), lookup, AS_OF)


def users_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Certification records per role up to the reporting day."""
    return reports.users_by_role(_kept(spark, root), AS_OF)


def users_by_role_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct certified users per role up to the reporting day."""
    return reports.users_by_role(_kept(spark, root), AS_OF, distinct=True)


# Reference SQL (DuckDB) stating what each job returns, for tests.
SCHOOL_LOOKUP_SQL = r"""
WITH p AS (
  SELECT trim(split_part(line, ',', 1), ' ') AS id_text,
         regexp_replace(substring(line, strpos(line, ',') + 1), '^\s+|\s+$', '', 'g') AS province
  FROM school_lines WHERE strpos(line, ',') > 0)
SELECT CAST(id_text AS INT) AS school_id, max(province) AS province FROM p
WHERE regexp_full_match(id_text, '[0-9]+') AND try_cast(id_text AS INT) IS NOT NULL AND province <> ''
GROUP BY 1
"""

LOOKUP_JOIN_SQL = f"""
SELECT c.cert_id, c.school_id, coalesce(l.province, '其它') AS province
FROM certifications c LEFT JOIN ({SCHOOL_LOOKUP_SQL}) l ON c.school_id = l.school_id
"""

KEPT_CERTIFICATIONS_SQL = """
SELECT * FROM (
  SELECT cert_id, user_id, coalesce(school_id, 0) AS school_id, coalesce(register_flag, 0) AS register_flag,
         create_time, row_number() OVER (PARTITION BY user_id, CAST(create_time AS DATE) ORDER BY cert_id) AS r
  FROM certifications WHERE is_deleted = 0 AND source_type = 1 AND create_time IS NOT NULL) k
WHERE r = 1 AND create_time < TIMESTAMP '2018-02-01 00:00:00'
"""

USERS_BY_PROVINCE_SQL = f"""
SELECT coalesce(l.province, '其它') AS province, count(DISTINCT k.user_id)::BIGINT AS users, DATE '2018-01-31' AS date
FROM ({KEPT_CERTIFICATIONS_SQL}) k LEFT JOIN ({SCHOOL_LOOKUP_SQL}) l ON k.school_id = l.school_id
GROUP BY 1
"""

USERS_BY_ROLE_SQL = f"""
SELECT CAST(register_flag AS INT) AS role, count(*)::BIGINT AS users, DATE '2018-01-31' AS date
FROM ({KEPT_CERTIFICATIONS_SQL}) k GROUP BY 1
"""

USERS_BY_ROLE_DISTINCT_SQL = f"""
SELECT CAST(register_flag AS INT) AS role, count(DISTINCT user_id)::BIGINT AS users, DATE '2018-01-31' AS date
FROM ({KEPT_CERTIFICATIONS_SQL}) k GROUP BY 1
"""


EXPORT_COLUMNS = ["cert_id", "user_id", "school_id", "register_flag", "create_time", "is_deleted", "source_type"]


def export_line(df: DataFrame) -> DataFrame:
    """Comma-separated text of a certification row; null fields print as ``null``."""
    from pyspark.sql import functions as F

    def text(c: str):
        if c == "create_time":
            # As stored: formatting it as a moment would shift it by the session's time zone.
            v = F.concat(F.substring(F.col(c).cast("timestamp_ntz").cast("string"), 1, 19), F.lit(".0"))
        else:
            v = F.col(c).cast("string")
        return F.coalesce(v, F.lit("null"))

    return df.select(F.concat_ws(",", *[text(c) for c in EXPORT_COLUMNS]).alias("value"))


def table_range_export(spark: SparkSession, root: str) -> DataFrame:
    """Every certification as one comma-separated line."""
    return export_line(read_table(spark, root, "certifications"))


TABLE_EXPORT_SQL = """
SELECT concat_ws(',', CAST(cert_id AS VARCHAR), coalesce(CAST(user_id AS VARCHAR), 'null'),
  coalesce(CAST(school_id AS VARCHAR), 'null'), coalesce(CAST(register_flag AS VARCHAR), 'null'),
  coalesce(strftime(create_time, '%Y-%m-%d %H:%M:%S') || '.0', 'null'),
  coalesce(CAST(is_deleted AS VARCHAR), 'null'), coalesce(CAST(source_type AS VARCHAR), 'null')) AS value
FROM certifications
"""
