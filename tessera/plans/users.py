"""Jobs on users over time: profiles, retention and who will return."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import codes
from tessera.operators import prediction, users
from tessera.operators.reports import school_lookup
from tessera.plans import jobs
from tessera.plans.certifications import SCHOOL_LOOKUP_SQL
from tessera.session import scratch_path
from tessera.sources.tables import read_table

RETURN_CUTOFF = "2018-01-28"


def _current_users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_users").where((F.col("is_deleted") == 0) & F.col("create_time").isNotNull())


def user_profile_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One profile per current user, published as a complete snapshot and read from it."""
    certifications = read_table(spark, root, "certifications")
    kept = certifications.where((F.col("is_deleted") == 0) & (F.col("source_type") == 1) & F.col("create_time").isNotNull())
    lookup = school_lookup(read_table(spark, root, "school_lines"))
    profiles = users.user_profiles(_current_users(spark, root), kept, lookup, read_table(spark, root, "login_rows"))
    return spark.read.parquet(jobs.publish_profiles(profiles, scratch_path(spark, "user-profiles"), 1))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's new users who log in so many months later."""
    return users.retention(_current_users(spark, root), read_table(spark, root, "login_rows").select("user_id", "login_time"))


def return_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood that each user logs in within the four weeks after the cutoff, by a saved model."""
    days = prediction.login_dates(read_table(spark, root, "login_rows"))
    path = scratch_path(spark, "return-model")
    prediction.train_return_model(days, RETURN_CUTOFF).save(path)
    return prediction.score_returns(PipelineModel.load(path), days, RETURN_CUTOFF)


# Reference SQL (DuckDB) stating what each job returns, for tests.
USER_PROFILE_SQL = f"""
WITH c AS (SELECT *, CAST(create_time AS DATE) AS day FROM certifications
           WHERE is_deleted = 0 AND source_type = 1 AND create_time IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY day DESC, cert_id) AS r FROM c),
s AS ({SCHOOL_LOOKUP_SQL}),
l AS (SELECT user_id, count(DISTINCT login_time) AS logins, count(DISTINCT CAST(login_time AS DATE)) AS login_days,
        CAST(min(login_time) AS DATE) AS first_login, CAST(max(login_time) AS DATE) AS last_login
      FROM login_rows WHERE login_time IS NOT NULL GROUP BY user_id)
SELECT u.user_id, CAST(u.create_time AS DATE) AS join_date, coalesce(k.register_flag, 0) AS role,
  coalesce(s.province, '{codes.UNKNOWN_PROVINCE}') AS province, coalesce(l.logins, 0)::BIGINT AS logins,
  coalesce(l.login_days, 0)::BIGINT AS login_days, l.first_login, l.last_login
FROM app_users u
LEFT JOIN k ON k.user_id = u.user_id AND k.r = 1
LEFT JOIN s ON s.school_id = coalesce(k.school_id, 0)
LEFT JOIN l ON l.user_id = u.user_id
WHERE u.is_deleted = 0 AND u.create_time IS NOT NULL
"""

RETENTION_SQL = """
WITH u AS (SELECT user_id, create_time FROM app_users WHERE is_deleted = 0 AND create_time IS NOT NULL),
c AS (SELECT strftime(create_time, '%Y-%m') AS join_month, count(DISTINCT user_id) AS cohort_users FROM u GROUP BY 1),
a AS (SELECT strftime(create_time, '%Y-%m') AS join_month,
        date_diff('month', create_time, login_time) AS months_after, count(DISTINCT user_id) AS active_users
      FROM u JOIN login_rows USING (user_id) WHERE CAST(login_time AS DATE) >= CAST(create_time AS DATE) GROUP BY 1, 2)
SELECT join_month, CAST(months_after AS INT) AS months_after, cohort_users::BIGINT AS cohort_users,
  active_users::BIGINT AS active_users, active_users / cohort_users AS retention
FROM a JOIN c USING (join_month)
"""
