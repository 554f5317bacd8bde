"""The split running aggregate: a hot key spread over partitions still gets exact running values."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import functions as F

from tessera.operators.scan import running_aggregate


def test_hot_key_running_sum_and_max(spark):
    # Made-up rows: key "hot" holds most of them, so it spans several range partitions.
    rows = [("hot", i, (i * 37) % 101) for i in range(6000)] + [
        (f"k{j}", i, (i * 13 + j) % 17) for j in range(50) for i in range(20)
    ]
    df = spark.createDataFrame(rows, "k STRING, pos INT, v INT")
    summed = running_aggregate(df, ["k"], [(F.col("pos"), False)], F.col("v").cast("bigint"), "sum", "run",
                               partitions=8)
    maxed = running_aggregate(df, ["k"], [(F.col("pos"), True)], F.col("v"), "max", "top", partitions=8)
    by_key = {}
    for k, pos, v in rows:
        by_key.setdefault(k, []).append((pos, v))
    want_sum, want_max = {}, {}
    for k, items in by_key.items():
        asc = sorted(items)
        for (pos, _), total in zip(asc, accumulate(v for _, v in asc)):
            want_sum[(k, pos)] = total
        desc = sorted(items, reverse=True)
        for (pos, _), top in zip(desc, accumulate((v for _, v in desc), max)):
            want_max[(k, pos)] = top
    assert {(r.k, r.pos): r.run for r in summed.collect()} == want_sum
    assert {(r.k, r.pos): r.top for r in maxed.collect()} == want_max
    spread = df.repartitionByRange(8, "k", "pos").where(F.col("k") == "hot").select(
        F.spark_partition_id()).distinct().count()
    assert spread > 1
