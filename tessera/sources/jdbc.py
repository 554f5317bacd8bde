"""Relational databases through JDBC: column-pruned reads with pushed filters,
parallel key-range reads, appends and rerunnable report writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
              where: str | None = None, properties: dict | None = None,
              split: tuple[str, int, int, int] | None = None, fetch_size: int = 10000) -> DataFrame:
    """Reads ``columns`` of ``table``; ``where`` is evaluated by the database.

    ``split`` = (column, lower, upper, partitions) reads contiguous key
    ranges in parallel, one query per range.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    # Database timestamps are wall-clock values: read them as TIMESTAMP_NTZ, whatever the zones.
    props.setdefault("preferTimestampNTZ", "true")
    source = table
    if where:
        cols = ", ".join(columns) if columns else "*"
        source = f"(SELECT {cols} FROM {table} WHERE {where}) filtered"
    if split:
        column, lower, upper, parts = split
        df = spark.read.jdbc(url, source, column=column, lowerBound=lower, upperBound=upper,
                             numPartitions=parts, properties=props)
    else:
        df = spark.read.jdbc(url, source, properties=props)
    return df.select(*columns) if columns else df


def key_ranges(spark: SparkSession, url: str, table: str, column: str, n: int,
               properties: dict | None = None) -> tuple[str, int, int, int] | None:
    """A ``split`` for ``jdbc_scan`` into ``n`` equally wide ranges of ``column``, whose bounds the database
    computes; None for one range or an empty table."""
    if n <= 1:
        return None
    low, high = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS LO, MAX({column}) AS HI FROM {table}) b", properties=dict(properties or {})
    ).first()
    return None if low is None else (column, int(low), int(high) + 1, n)


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Inserts the rows into an existing table (not an upsert)."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))


def jdbc_replace_keys(df: DataFrame, url: str, table: str, keys: list[str], properties: dict | None = None,
                      column_types: str | None = None) -> None:
    """Writes report rows so that a rerun replaces rows with the same keys instead of adding copies.

    The keys name what a run reports on as a whole, such as its date; without keys the rows replace all.

    ``column_types`` declares staging column types (as in the report's DDL).
    The rows go to a staging table first; then one statement deletes the
    target's rows whose keys occur in the staging table and one inserts the
    staging rows. Only the two statements pass through the Spark driver.
    """
    props = dict(properties or {})
    staging = f"{table}_STAGE"
    writer = df.write
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, staging, mode="overwrite", properties=props)
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    if "driver" in props:
        jvm.java.lang.Class.forName(props["driver"])
    info = jvm.java.util.Properties()
    for k, v in props.items():
        info.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        match = " AND ".join(f"t.{k} = s.{k}" for k in keys)
        where = f"WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {match})" if keys else ""
        stmt.executeUpdate(f"DELETE FROM {table} t {where}")
        stmt.executeUpdate(f"INSERT INTO {table} SELECT * FROM {staging}")
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
    finally:
        conn.close()
