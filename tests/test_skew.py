"""Joins that deal frequent keys over many tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import skew


def test_frequent_keys_are_dealt_out_and_none_is_lost(spark, monkeypatch):
    monkeypatch.setattr(skew, "LEAST_ROWS", 50)
    monkeypatch.setattr(skew, "FREQUENT_KEYS", 2)
    # Half of the rows have key 0; keys 1 to 3 have 100 each; the rest a few, and some have none.
    key = F.expr("CASE WHEN id < 1000 THEN 0 WHEN id < 1300 THEN id % 3 + 1 WHEN id < 1990 THEN id % 97 + 10 END")
    rows = spark.range(2000).select(key.alias("k"), "id")
    per_key = rows.groupBy("k").agg(F.min("id").alias("least"), F.count("*").alias("n"))
    got = skew.join_per_key(rows, per_key, "k", "n", "id")
    assert got.columns == ["k", "id", "least", "n"]
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, rows.join(per_key, "k").collect()))
    none = rows.where("false")
    assert skew.join_per_key(none, per_key, "k", "n", "id").count() == 0
