"""Running aggregates within keys that stay spread over many tasks.

A window partitioned by a key sends a whole key to one task, so one hot row
of a wide-column table would run on a single core. Here the rows are
range-partitioned on (keys, order) instead, so a hot key spans several
partitions. Each partition computes its running aggregate locally; the part
carried in from earlier partitions comes from a small table with at most one
non-null row per partition boundary, which is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def running_aggregate(
    df: DataFrame,
    keys: list[str],
    order: list[tuple[Column, bool]],
    value: Column,
    func: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``out``: the aggregate ``func`` (sum, max or min) of ``value`` over the
    rows with the same ``keys`` up to and including this row.

    ``order`` lists (expression, descending) pairs and must be a total order
    within a key. For max and min, ``value`` may be a struct, compared field
    by field; nulls are ignored.
    """
    agg = _AGGS[func]
    spark = df.sparkSession
    names = [f"_o{i}" for i in range(len(order))]
    staged = df.withColumn("_v", value)
    for name, (expr, _) in zip(names, order):
        staged = staged.withColumn(name, expr)
    ordering = [F.col(n).desc() if desc else F.col(n).asc() for n, (_, desc) in zip(names, order)]
    sort_cols = [*[F.col(k) for k in keys], *ordering]
    # Without a fixed count, adaptive execution may merge adjacent ranges; merged
    # partitions are still contiguous key ranges, which is all the carry needs.
    ranged = staged.repartitionByRange(partitions, *sort_cols) if partitions else staged.repartitionByRange(*sort_cols)
    ranged = ranged.withColumn("_pid", F.spark_partition_id())
    # Pin each row's partition: the local scans and the carry table must agree.
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)

    frame = Window.partitionBy("_pid", *keys).orderBy(*ordering).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.withColumn("_local", agg("_v").over(frame))

    totals = ranged.groupBy("_pid", *keys).agg(agg("_v").alias("_part"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        totals.withColumn("_carry", agg("_part").over(before))
        .where(F.col("_carry").isNotNull())
        .select("_pid", *keys, "_carry")
    )
    joined = local.join(F.broadcast(carry), ["_pid", *keys], "left")
    if func == "sum":
        combined = F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0))
    elif func == "max":
        combined = F.greatest(F.col("_local"), F.col("_carry"))
    else:
        combined = F.least(F.col("_local"), F.col("_carry"))
    return joined.withColumn(out, combined).drop("_pid", "_v", "_local", "_carry", *names)
