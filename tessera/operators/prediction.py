"""Predictions from login behaviour with Spark ML: a user's role, and whether a user will return.

Features are per-user aggregates of the login rows. Training and scoring run
as distributed Spark ML stages; a fitted pipeline can be saved, so new users,
or a later day, can be scored without retraining.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import codes

PRODUCTS = ["ZD", "JSQ", "SX", "WEB"]
PLATFORMS = ["IOS", "ANDROID", "PC"]


def user_features(rows: DataFrame) -> DataFrame:
    """Per-user login features (user_id > 0), one row per user."""
    logins = rows.where(F.col("user_id") > 0).select(
        "user_id",
        F.to_date("login_time").alias("day"),
        F.hour("login_time").alias("hour"),
        codes.product(codes.app_type(F.col("client_code"))).alias("product"),
        codes.app_platform(F.col("client_code")).alias("platform"),
    )
    aggs = [F.count("*").alias("logins"), F.count_distinct("day").alias("days")]
    aggs += [F.count_if(F.col("product") == p).alias(f"n_{p}") for p in PRODUCTS]
    aggs += [F.count_if(F.col("platform") == p).alias(f"n_{p}") for p in PLATFORMS]
    aggs += [F.count_if((F.col("hour") >= 8) & (F.col("hour") < 18)).alias("n_daytime")]
    feats = logins.groupBy("user_id").agg(*aggs)
    for name in [f"n_{p}" for p in PRODUCTS + PLATFORMS] + ["n_daytime"]:
        feats = feats.withColumn(f"share_{name[2:]}", F.col(name) / F.col("logins"))
    return feats.withColumn("log_logins", F.log1p("logins")).withColumn("log_days", F.log1p("days"))


FEATURES = (
    ["log_logins", "log_days"]
    + [f"share_{p}" for p in PRODUCTS + PLATFORMS]
    + ["share_daytime"]
)


def role_labels(certs: DataFrame) -> DataFrame:
    """``(user_id, label)``: 1.0 for a teacher, 0.0 for a student, from the newest live certification."""
    live = certs.where((F.col("is_deleted") == 0) & F.col("register_flag").isin(1, 2))
    newest = live.groupBy("user_id").agg(F.max_by("register_flag", "cert_id").alias("role"))
    return newest.select("user_id", (F.col("role") == 2).cast("double").alias("label"))


def train_role_model(features: DataFrame, labels: DataFrame) -> PipelineModel:
    """Fits a scaled logistic regression on labelled users."""
    train = features.join(labels, "user_id")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    return pipeline.fit(train)


def score_roles(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``(user_id, p_teacher)`` for every user with features."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(features)
    return scored.select("user_id", vector_to_array("probability")[1].alias("p_teacher"))


# ------------------------------------------------------------------ returns

#: Days after a cutoff in which a user returns or does not; earlier cutoffs are as far apart.
RETURN_DAYS = 28
#: Earlier cutoffs that a model learns from.
EARLIER_CUTOFFS = 4
RECENT = [3, 7, 14, 28, 56, 112]
RETURN_FEATURES = ["since_last", "since_first", "login_days", *[f"last_{n}" for n in RECENT], "rate"]


def login_dates(rows: DataFrame) -> DataFrame:
    """``(user_id, day)``: the distinct days on which each user logged in."""
    known = rows.where((F.col("user_id") > 0) & F.col("login_time").isNotNull())
    return known.select("user_id", F.to_date("login_time").alias("day")).distinct()


def return_features(dates: DataFrame, cutoffs: list[str]) -> DataFrame:
    """Features per user and cutoff from the days before it, and as ``label`` whether the user returned after it.

    The label is only known if ``dates`` reaches as far.
    """
    at = F.explode(F.array(*[F.lit(c).cast("date") for c in cutoffs]))
    days = dates.select("user_id", "day", at.alias("cutoff")).withColumn("ago", F.date_diff("cutoff", "day"))
    earlier = F.col("ago") > 0
    found = days.where(F.col("ago") > -RETURN_DAYS).groupBy("cutoff", "user_id").agg(
        F.min(F.when(earlier, F.col("ago"))).alias("since_last"),
        F.max("ago").alias("since_first"),
        F.count_if(earlier).alias("login_days"),
        *[F.count_if(earlier & (F.col("ago") <= n)).alias(f"last_{n}") for n in RECENT],
        F.max((~earlier).cast("double")).alias("label"),
    )
    found = found.where(F.col("login_days") > 0).withColumn("rate", F.col("login_days") / F.col("since_first"))
    return found.select("cutoff", "user_id", "label", *[F.log1p(c).alias(c) for c in RETURN_FEATURES])


def train_return_model(dates: DataFrame, cutoff: str) -> PipelineModel:
    """Learns from earlier cutoffs, four weeks apart, who returned within the four weeks after each.

    Nothing from ``cutoff`` on is used.
    """
    last = date.fromisoformat(cutoff)
    earlier = [(last - timedelta(days=RETURN_DAYS * k)).isoformat() for k in range(1, EARLIER_CUTOFFS + 1)]
    known = return_features(dates.where(F.col("day") < F.lit(cutoff).cast("date")), earlier)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=RETURN_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    return pipeline.fit(known)


def score_returns(model: PipelineModel, dates: DataFrame, cutoff: str) -> DataFrame:
    """``(user_id, p_return)`` for every user who logged in before ``cutoff``; any later cutoff will do."""
    from pyspark.ml.functions import vector_to_array

    before = dates.where(F.col("day") < F.lit(cutoff).cast("date"))
    scored = model.transform(return_features(before, [cutoff]))
    return scored.select("user_id", vector_to_array("probability")[1].alias("p_return"))
