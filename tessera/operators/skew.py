"""Joins with per-key results whose frequent keys are dealt over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Any key beyond this many most frequent ones has less than a thousandth of all rows.
FREQUENT_KEYS = 1000
# Keys with fewer rows are no burden to a task.
LEAST_ROWS = 10_000
SALTS = 256


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, n: str, spread: str) -> DataFrame:
    """``rows.join(per_key, key)`` for a ``per_key`` with one row a key, whose column ``n`` counts its rows.

    The rows of a frequent key are dealt out by their column ``spread``, and its row in ``per_key`` is copied
    to each of these shares. Null keys join with nothing.
    """
    frequent = (
        per_key.where(F.col(n) > LEAST_ROWS)
        .orderBy(F.desc(n), key)
        .limit(FREQUENT_KEYS)
        .select(key, F.lit(True).alias("_frequent"))
    )
    share = F.when(F.col("_frequent"), F.pmod(F.xxhash64(spread), F.lit(SALTS))).otherwise(F.lit(0).cast("bigint"))
    shares = F.when(F.col("_frequent"), F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint")))
    dealt = rows.join(F.broadcast(frequent), key, "left").withColumn("_share", share).drop("_frequent")
    copies = (
        per_key.join(F.broadcast(frequent), key, "left")
        .withColumn("_share", F.explode(F.coalesce(shares, F.array(F.lit(0).cast("bigint")))))
        .drop("_frequent")
    )
    return dealt.join(copies, [key, "_share"]).drop("_share")
