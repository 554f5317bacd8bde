"""Users over time: one profile each, and how many stay after joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import codes
from tessera.operators.reports import lookup_join


def latest_certification(records: DataFrame) -> DataFrame:
    """``(user_id, role, school_id)`` of each user's latest certification day; the smallest cert_id of a day counts.

    A missing role or school is 0.
    """
    newest = F.struct(F.to_date("create_time").alias("day"), (-F.col("cert_id")).alias("first"), "register_flag", "school_id")
    last = records.groupBy("user_id").agg(F.max(newest).alias("c"))
    return last.select(
        "user_id",
        F.coalesce("c.register_flag", F.lit(0)).alias("role"),
        F.coalesce("c.school_id", F.lit(0)).alias("school_id"),
    )


def login_activity(logins: DataFrame) -> DataFrame:
    """``(user_id, logins, login_days, first_login, last_login)``: distinct login seconds and dates per user.

    Rows are reduced to seconds, days and users in turn, so an account with very many logins is no burden to one task.
    """
    seconds = logins.where(F.col("login_time").isNotNull()).select("user_id", "login_time").distinct()
    days = seconds.groupBy("user_id", F.to_date("login_time").alias("day")).agg(F.count("*").alias("n"))
    return days.groupBy("user_id").agg(
        F.sum("n").alias("logins"), F.count("*").alias("login_days"), F.min("day").alias("first_login"), F.max("day").alias("last_login")
    )


def user_profiles(users: DataFrame, records: DataFrame, lookup: DataFrame, logins: DataFrame) -> DataFrame:
    """One row for each of ``users(user_id, create_time)``: join date, role, province and login activity.

    ``records`` are the certifications that count, ``lookup`` gives a school's province. Users without a
    certification have role 0 and the default province, those without logins no activity.
    """
    certified = lookup_join(latest_certification(records), lookup, "school_id", "province", codes.UNKNOWN_PROVINCE)
    joined = users.select("user_id", F.to_date("create_time").alias("join_date")).join(certified, "user_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.join(login_activity(logins), "user_id", "left").select(
        "user_id",
        "join_date",
        F.coalesce("role", F.lit(0)).alias("role"),
        F.coalesce("province", F.lit(codes.UNKNOWN_PROVINCE)).alias("province"),
        F.coalesce("logins", zero).alias("logins"),
        F.coalesce("login_days", zero).alias("login_days"),
        "first_login",
        "last_login",
    )


def retention(users: DataFrame, logins: DataFrame) -> DataFrame:
    """``(join_month, months_after, cohort_users, active_users, retention)`` from users and their logins.

    A cohort is all users who joined in a month, also those who never logged in. A user is active in a month with
    a login on or after the day of joining.
    """
    month = lambda day: 12 * F.year(day) + F.month(day)
    joined = users.select(
        "user_id", F.to_date("create_time").alias("joined"), F.date_format("create_time", "yyyy-MM").alias("join_month")
    )
    cohorts = joined.groupBy("join_month").agg(F.count_distinct("user_id").alias("cohort_users"))
    # A user's last day in a month tells whether any of them counts.
    day = F.to_date("login_time")
    months = logins.where(F.col("login_time").isNotNull()).groupBy("user_id", month(day).alias("month")).agg(F.max(day).alias("last"))
    active = (
        months.join(joined, "user_id")
        .where(F.col("last") >= F.col("joined"))
        .groupBy("join_month", (F.col("month") - month("joined")).alias("months_after"))
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    return active.join(cohorts, "join_month").select(
        "join_month", "months_after", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )
