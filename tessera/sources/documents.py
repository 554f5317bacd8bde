"""Document collections: exported JSON documents as (oid, body) rows.

A collection export is read whole (no query), one document per line or per
row; the typed columns come from ``tessera.operators.logins.read_login_documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def document_scan(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None,
                  id_field: str = "_id") -> DataFrame:
    """Every document of a collection export as (oid, body).

    ``fmt='parquet'`` reads (oid, body) rows as stored; ``fmt='text'`` reads
    JSON lines and takes the id from ``id_field``.
    """
    reader = spark.read.options(**(options or {}))
    if fmt == "text":
        lines = reader.text(path)
        # Standard exports wrap an object id as {"$oid": "..."}.
        wrapped = F.get_json_object(F.col("value"), f"$.{id_field}['$oid']")
        oid = F.coalesce(wrapped, F.get_json_object(F.col("value"), f"$.{id_field}"))
        return lines.select(oid.alias("oid"), F.col("value").alias("body"))
    return reader.format(fmt).load(path).select("oid", "body")
