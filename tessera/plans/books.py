"""The keyed book table: upserts, deletes and catalog storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import changes
from tessera.sources.tables import read_table

BOOK_COLUMNS = ["book_id", "name", "price", "changed_at"]


def book_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Book table after all upserts in change order, starting empty."""
    changes_df = read_table(spark, root, "book_changes")
    empty = spark.createDataFrame([], changes_df.select(*BOOK_COLUMNS).schema)
    return changes.row_upsert(empty, changes_df, ["book_id"], "change_id")


def book_delete(spark: SparkSession, root: str) -> DataFrame:
    """Books left after deleting those with price < 1000 (a null price stays)."""
    return changes.row_delete(book_upsert(spark, root), F.col("price") < 1000)


# Reference SQL (DuckDB) stating what each job returns, for tests.
BOOK_UPSERT_SQL = """
SELECT book_id, name, price, changed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY change_id DESC) AS r FROM book_changes) t WHERE r = 1
"""

BOOK_DELETE_SQL = f"SELECT * FROM ({BOOK_UPSERT_SQL}) b WHERE NOT coalesce(price < 1000, false)"


def book_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The upserted book table stored as ``shop.book`` and read back through SQL."""
    from tessera.session import scratch_path
    from tessera.sources.catalog import catalog_table

    return catalog_table(book_upsert(spark, root), "shop", "book", mode="replace",
                         location=scratch_path(spark, "shop-book"),
                         namespace_location=scratch_path(spark, "shop-namespace"))


BOOK_CATALOG_SQL = BOOK_UPSERT_SQL
