"""User reports: daily active users, logins per period, users per province and role, streaks.

Each report has a typed core over rows; the cell-table variants decode the
cells first and then share that core. Distinct counts are exact: users are
grouped with their group key first (combined map-side), then counted.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import codes
from tessera.functions.binary import bytes_int, bytes_long, bytes_text
from tessera.functions.text import parse_int, parse_long
from tessera.functions.time import DEFAULT_TZ, wall_clock, wall_clock_of_epoch_seconds

# ---------------------------------------------------------- daily active users


def daily_active_users(logins: DataFrame) -> DataFrame:
    """``(date, type, users, count)`` from kept logins ``(user_id, login_time, app_type)``.

    A ``type`` column, when present, is taken as the product line instead of
    deriving it from ``app_type``. One row per (date, product) that occurs
    plus an ``ALL`` row per date.
    Users are first reduced to one row per (date, product, user) with their
    login count; the ``ALL`` rows regroup those per (date, user), so a user
    active in two products counts once.
    """
    kind = F.col("type") if "type" in logins.columns else codes.product(F.col("app_type"))
    base = logins.select(F.to_date("login_time").cast("string").alias("date"), kind.alias("type"), "user_id")
    per_user = base.groupBy("date", "type", "user_id").agg(F.count("*").alias("n"))
    by_type = per_user.groupBy("date", "type").agg(F.count("*").alias("users"), F.sum("n").alias("count"))
    by_day = (
        per_user.groupBy("date", "user_id")
        .agg(F.sum("n").alias("n"))
        .groupBy("date")
        .agg(F.count("*").alias("users"), F.sum("n").alias("count"))
        .select("date", F.lit(codes.ALL_PRODUCTS).alias("type"), "users", "count")
    )
    return by_type.unionByName(by_day).select(
        "date", "type", F.col("users").cast("bigint"), F.col("count").cast("bigint")
    )


ACTIVITY_WINDOWS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def rolling_active_users(logins: DataFrame, windows: dict[str, int] = ACTIVITY_WINDOWS) -> DataFrame:
    """``(date, type, ...)``: distinct users of the last days per date and product line, and for ALL of them.

    ``windows`` names a column for each number of days. A user counts from a day with a login until the window
    has passed or the next such day comes, whichever is first. So each of these days adds one user and takes one
    away again, and running sums over the calendar give the counts, without a row for every day of a window.
    Dates with nobody in the longest window, and those after the last login, have no row.
    """
    days = logins.select("user_id", "type", F.to_date("login_time").alias("day"))
    days = days.unionByName(days.withColumn("type", F.lit("ALL"))).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id", "type").orderBy("day"))

    def change(date: Column, amount: int, names: list[str]) -> Column:
        return F.struct(date.alias("day"), F.lit(amount > 0).alias("login"), *[F.lit(amount * (n in names)).alias(n) for n in windows])

    gone = [change(F.least(F.date_add("_day", n), F.col("_next")), -1, [name]) for name, n in windows.items()]
    moves = days.select("type", F.col("day").alias("_day"), following.alias("_next")).select(
        "type", F.inline(F.array(change(F.col("_day"), 1, list(windows)), *gone))
    )
    # From here on there is a row for each date and type at most.
    daily = moves.groupBy("type", "day").agg(F.max("login").alias("login"), *[F.sum(n).alias(n) for n in windows])
    so_far = Window.partitionBy("type").orderBy("day")
    last = F.max(F.when(F.col("login"), F.col("day"))).over(Window.partitionBy(F.lit(0)))
    until = F.least(F.date_sub(F.lead("day").over(so_far), 1), F.col("_last"))
    counts = daily.withColumn("_last", last).select("type", "day", until.alias("until"), *[F.sum(n).over(so_far).alias(n) for n in windows])
    longest = max(windows, key=windows.get)
    shown = counts.where((F.col(longest) > 0) & (F.col("day") <= F.col("until")))
    return shown.select(F.explode(F.sequence("day", "until")).alias("date"), "type", *windows).withColumn(
        "date", F.date_format("date", "yyyy-MM-dd")
    )


def approx_daily_active_users(logins: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily active users with HyperLogLog++ distinct counts (relative s.d. ``rsd``); counts exact.

    One pass with no per-user shuffle: every login counts for its product and
    for the ``ALL`` row, and each group keeps a fixed-size sketch.
    """
    kind = F.col("type") if "type" in logins.columns else codes.product(F.col("app_type"))
    return (
        logins.select(
            F.to_date("login_time").cast("string").alias("date"), "user_id",
            F.explode(F.array(kind, F.lit(codes.ALL_PRODUCTS))).alias("type"),
        )
        .groupBy("date", "type")
        .agg(F.approx_count_distinct("user_id", rsd).alias("users"), F.count("*").alias("count"))
    )


def logins_from_cells(cells: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Kept logins ``(user_id, login_time, app_type)`` decoded from login cells.

    Time and user come from the 24-character row key and must be > 0; the
    app type is the newest ``app:appType`` cell, null when the row has none,
    so logins without that cell still count.
    """
    is_app = (F.col("family") == "app") & (F.col("qualifier") == "appType")
    # Every row counts, so keys come from a one-column distinct; the app type
    # reads only the app family (a pruned partition of a stored cell table).
    keys = cells.select("row_key").distinct()
    app = cells.where(is_app).groupBy("row_key").agg(
        F.max_by(bytes_text(F.col("value")), F.col("ts")).alias("app_type")
    )
    per_key = keys.join(app, "row_key", "left")
    sec = parse_long(F.substring("row_key", 1, 12))
    user = parse_long(F.substring("row_key", 13, 12))
    keyed = per_key.where(F.length("row_key") == 24).select(
        user.alias("user_id"), sec.alias("sec"), "app_type"
    ).where((F.col("user_id") > 0) & (F.col("sec") > 0))
    return keyed.select("user_id", wall_clock_of_epoch_seconds(F.col("sec"), tz).alias("login_time"), "app_type")


# ------------------------------------------------------------ logins per period


def period_key_range(start: str, stop: str, tz: str = DEFAULT_TZ):
    """Row-key bounds ``[start_key, stop_key)`` of a wall-clock period, for a pushed-down key range.

    ``tz`` is a fixed offset such as ``+08:00`` or a zone name such as ``Asia/Shanghai``.
    """
    from datetime import datetime, timedelta, timezone
    from zoneinfo import ZoneInfo

    if tz[:1] in "+-":
        sign = -1 if tz.startswith("-") else 1
        hours, minutes = tz[1:].split(":")
        zone = timezone(sign * timedelta(hours=int(hours), minutes=int(minutes)))
    else:
        zone = ZoneInfo(tz)

    def epoch(text: str) -> int:
        return int(datetime.fromisoformat(text).replace(tzinfo=zone).timestamp())

    return f"{epoch(start):012d}", f"{epoch(stop):012d}"


def logins_in_period(logins: DataFrame, start: str, stop: str) -> DataFrame:
    """``(user_id, login_times)``: distinct login seconds per user with ``start <= login_time < stop``.

    ``logins`` holds (user_id, login_time) with wall-clock times; bounds are wall-clock text.
    """
    inside = logins.where((F.col("login_time") >= wall_clock(start)) & (F.col("login_time") < wall_clock(stop)))
    distinct = inside.select("user_id", "login_time").distinct()
    return distinct.groupBy("user_id").agg(F.count("*").alias("login_times"))


def logins_in_period_from_cells(cells: DataFrame, start: str, stop: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Same counts from a login cell table: reads only the period's row-key range (pushed into the scan)."""
    lo, hi = period_key_range(start, stop, tz)
    keys = cells.where((F.col("row_key") >= lo) & (F.col("row_key") < hi)).select("row_key").distinct()
    keys = keys.where(F.length("row_key") == 24)
    return keys.groupBy(parse_long(F.substring("row_key", 13, 12)).alias("user_id")).agg(
        F.count("*").alias("login_times")
    )


# ------------------------------------------------------------- school lookup


def school_lookup(lines: DataFrame, col: str = "line") -> DataFrame:
    """One ``(school_id, province)`` per school from ``id,province`` lines.

    Split at the first comma; the id, stripped of surrounding spaces, must be
    ASCII digits fitting an INT; the province is stripped of surrounding
    white space and must not be empty. Among several provinces of one id the
    greatest in code-point order is kept.
    """
    parts = F.split(F.col(col), ",", 2)
    sid = parse_int(F.trim(F.get(parts, 0)))
    province = F.regexp_replace(F.get(parts, 1), r"^\p{javaWhitespace}+|\p{javaWhitespace}+\z", "")
    parsed = lines.select(sid.alias("school_id"), province.alias("province"), F.size(parts).alias("_n"))
    kept = parsed.where((F.col("_n") == 2) & F.col("school_id").isNotNull() & (F.col("province") != ""))
    return kept.groupBy("school_id").agg(F.max("province").alias("province"))


def lookup_join(facts: DataFrame, lookup: DataFrame, key: str, value: str, default: str) -> DataFrame:
    """Left join of a one-value-per-key lookup; misses and null keys get ``default``.

    Rows never multiply since the lookup is unique per key. Spark chooses between copying the lookup to
    every task and a shuffle by the bytes it measures.
    """
    return facts.join(lookup.select(key, value), key, "left").withColumn(value, F.coalesce(F.col(value), F.lit(default)))


# ------------------------------------------------------- certification reports


def _day_before(as_of: str) -> Column:
    return F.lit(date.fromisoformat(as_of) - timedelta(days=1))


def certified_before(kept: DataFrame, as_of: str) -> DataFrame:
    """Kept certifications created before midnight starting ``as_of`` (wall clock)."""
    return kept.where(F.col("create_time") < wall_clock(f"{as_of} 00:00:00"))


def users_by_province(kept: DataFrame, lookup: DataFrame, as_of: str) -> DataFrame:
    """Distinct users per province among kept certifications before ``as_of``; dated the day before."""
    rows = certified_before(kept, as_of).select("user_id", "school_id")
    with_province = lookup_join(rows, lookup, "school_id", "province", codes.UNKNOWN_PROVINCE)
    per_user = with_province.select("province", "user_id").distinct()
    return per_user.groupBy("province").agg(F.count("*").alias("users")).select(
        "province", F.col("users").cast("bigint"), _day_before(as_of).alias("date")
    )


def users_by_role(kept: DataFrame, as_of: str, distinct: bool = False) -> DataFrame:
    """Kept certification records (or distinct users) per role before ``as_of``; dated the day before."""
    rows = certified_before(kept, as_of).select(F.col("register_flag").alias("role"), "user_id")
    if distinct:
        rows = rows.distinct()
    return rows.groupBy("role").agg(F.count("*").alias("users")).select(
        F.col("role").cast("int"), F.col("users").cast("bigint"), _day_before(as_of).alias("date")
    )


def certifications_from_cells(cells: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Kept certifications decoded from certification cells: one row per key.

    ``create_time`` is the wall-clock midnight of the key's day.
    """
    def pick(q: str, decode) -> Column:
        hit = (F.col("family") == "i") & (F.col("qualifier") == q)
        return decode(F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("ts")))).alias(q)

    wanted = (F.col("family") == "i") & F.col("qualifier").isin("userId", "createTime", "schoolId", "role")
    rows = cells.where(wanted).groupBy("row_key").agg(
        pick("userId", bytes_long), pick("createTime", bytes_long), pick("schoolId", bytes_int), pick("role", bytes_int)
    )
    return rows.select(
        F.col("userId").alias("user_id"),
        wall_clock_of_epoch_seconds(F.col("createTime"), tz).alias("create_time"),
        F.col("schoolId").alias("school_id"),
        F.col("role").alias("register_flag"),
    ).where(F.col("user_id").isNotNull() & F.col("create_time").isNotNull())


# -------------------------------------------------------------------- streaks


def login_streaks(logins: DataFrame) -> DataFrame:
    """Longest run of consecutive login days per user (earliest on ties).

    Gaps-and-islands: distinct (user, day) pairs, numbered per user; a run
    shares ``day - number``. A user's window holds at most one row per
    calendar day, however many logins the user has.
    """
    days = logins.where((F.col("user_id") > 0) & F.col("login_time").isNotNull()).select(
        "user_id", F.to_date("login_time").alias("day")
    ).distinct()
    w = Window.partitionBy("user_id").orderBy("day")
    islands = days.withColumn("_g", F.date_sub(F.col("day"), F.row_number().over(w)))
    runs = islands.groupBy("user_id", "_g").agg(
        F.count("*").alias("n"), F.min("day").alias("start"), F.max("day").alias("end")
    )
    best = runs.groupBy("user_id").agg(
        F.max(F.struct(F.col("n"), (-F.unix_date("start")).alias("e"), F.col("start"), F.col("end"))).alias("_b")
    )
    return best.select(
        "user_id",
        F.col("_b.n").cast("int").alias("longest_days"),
        F.col("_b.start").alias("streak_start"),
        F.col("_b.end").alias("streak_end"),
    )
