"""Cell tables on storage: sorted bulk-load layout, snapshots and scans.

A cell table is a folder of Parquet files partitioned by ``family``. Within
each family the files hold disjoint, ascending row-key ranges and are sorted
by (row_key, qualifier, ts descending), so a key-range or prefix read opens
only the files whose Parquet statistics meet the range.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cells import CELL_COLUMNS, CELL_SCHEMA

_READ_SCHEMA = "row_key STRING, qualifier STRING, ts BIGINT, value BINARY, family STRING"


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Full parallel scan of a cell table (filters on row_key and family push down)."""
    return spark.read.schema(_READ_SCHEMA).parquet(path).select(*CELL_COLUMNS)


@contextmanager
def file_by_file(spark: SparkSession) -> Iterator[None]:
    """Within it, queries read every file by a task of its own, and a task writes one family without a sort.

    Cells of a stored table that are only filtered then stay in the key ranges and the order of its files.
    A task that meets a second family after all sorts the rest of its cells by family.
    """
    wide = {
        "spark.sql.files.maxPartitionBytes": "1t",
        "spark.sql.files.openCostInBytes": "1t",
        # Else Spark joins files where there are more.
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
        # The sort by family begins once so many families are open.
        "spark.sql.maxConcurrentOutputFileWriters": "2",
    }
    before = {key: spark.conf.get(key, None) for key in wide}
    try:
        for key, value in wide.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def sorted_cells(cells: DataFrame, files_per_family: int | None = None, ranged: bool = False) -> DataFrame:
    """Cells range-partitioned on row_key, each range sorted.

    Written with ``partitionBy('family')``, every range becomes at most one
    file per family, so each family gets at most ``files_per_family`` files
    with disjoint key ranges. A row key never spans two ranges. Without a
    count the ranges follow the session's shuffle partitioning, which adaptive
    execution sizes to the data. ``ranged`` cells already lie in such ranges and are only sorted.
    """
    if not ranged:
        cells = cells.repartitionByRange(files_per_family, "row_key") if files_per_family else \
            cells.repartitionByRange("row_key")
    return cells.sortWithinPartitions("family", "row_key", "qualifier", F.col("ts").desc())


def bulk_load(cells: DataFrame, path: str, files_per_family: int | None = None, ranged: bool = False,
              in_order: bool = False) -> None:
    """Writes a complete cell table in the sorted bulk-load layout; fails if ``path`` exists.

    Spark's file commit publishes the folder only when every task has
    succeeded, so a failed job leaves no partial table behind. ``ranged`` says that every task's cells are
    one range of row keys already, so they are not shuffled again. Cells ``in_order`` are also sorted as the
    files will be, and are written as they come.
    """
    laid_out = cells if in_order else sorted_cells(cells, files_per_family, ranged)
    laid_out.write.mode("errorifexists").partitionBy("family").parquet(path)


def empty_cells(spark: SparkSession) -> DataFrame:
    """An empty cell frame."""
    return spark.createDataFrame([], CELL_SCHEMA)
