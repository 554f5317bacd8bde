"""Catalog tables under namespaced names, read back through SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MODES = {"create_if_absent": "ignore", "replace": "overwrite"}


def catalog_table(df: DataFrame, namespace: str, name: str, mode: str = "create_if_absent",
                  location: str | None = None, namespace_location: str | None = None) -> DataFrame:
    """Stores ``df`` as ``namespace.name`` and returns ``SELECT * FROM namespace.name``.

    ``create_if_absent`` leaves an existing table unchanged; ``replace``
    recreates it with the new rows (Spark's overwrite of a saved table).
    ``location`` makes it an external table there; ``namespace_location``
    places a namespace that does not exist yet.
    """
    spark: SparkSession = df.sparkSession
    where = f" LOCATION '{namespace_location}'" if namespace_location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{where}")
    full = f"{namespace}.{name}"
    writer = df.write.mode(MODES[mode]).format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(full)
    return spark.sql(f"SELECT * FROM {full}")


def drop_families(spark: SparkSession, table: str, keep: list[str]) -> None:
    """Drops every ``family`` partition of a catalog cell table not in ``keep``.

    The partitions are listed from the catalog (one entry per family), so no
    data is read.
    """
    listed = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    for spec in listed:
        family = spec.split("=", 1)[1]
        if family not in keep:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (family = '{family}')")
