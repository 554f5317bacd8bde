"""Tables published version by version, so that an interrupted write leaves nothing half done.

Every attempt writes its data to a new folder. Only then does one small record, a single file that Spark
moves into place as a whole, name the folders that make up the table. Readers take the newest record, so
they never see data of an attempt that did not finish, and a retry meets nothing in its way.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

RECORD = "version BIGINT, published BIGINT, folders ARRAY<STRUCT<path: STRING, level: INT>>, notes ARRAY<STRING>"

# So many folders of one level become one of the next; a table of n batches has about FANOUT * log(n) folders.
FANOUT = 8


def new_folder(root: str) -> str:
    """An unused folder for one attempt at writing data of the table at ``root``."""
    return f"{root.rstrip('/')}/data/part=p{uuid.uuid4().hex}"


def publish(spark: SparkSession, root: str, version: int, folders: list[tuple[str, int]], notes: list[str] = ()) -> None:
    """Makes ``folders``, pairs of path and level, the content of the table from ``version`` on."""
    record = spark.createDataFrame([(version, time.time_ns(), folders, list(notes))], RECORD)
    record.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/commits")


def latest(spark: SparkSession, root: str, before: int | None = None) -> Row | None:
    """The newest record, or the newest of a version less than ``before``; None if there is none."""
    try:
        records = spark.read.schema(RECORD).parquet(f"{root.rstrip('/')}/commits")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    if before is not None:
        records = records.where(F.col("version") < before)
    return records.orderBy(F.desc("version"), F.desc("published")).first()


def _read(spark: SparkSession, root: str, folders: list, schema: str) -> DataFrame:
    paths = [path for path, _ in folders]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root.rstrip('/')}/data").parquet(*paths).drop("part")


def absorbed(levels: list[int]) -> tuple[int, int]:
    """How many of the last folders the next one takes in, and the level it then has."""
    newest_first = levels[::-1]
    take = level = 0
    while newest_first[take : take + FANOUT - 1] == [level] * (FANOUT - 1):
        take += FANOUT - 1
        level += 1
    return take, level


def append(batch: DataFrame, root: str, version: int, schema: str, merge: Callable[[DataFrame], DataFrame],
           order: str | None = None, ranged: bool = False) -> None:
    """Adds the rows of one batch; writing the same ``version`` again replaces them.

    ``merge`` reduces rows of several batches to those that count. It runs whenever ``FANOUT`` folders of
    one size have come together, so the folders stay few and a row is rewritten a logarithmic number of
    times. With ``order``, one of the columns that ``merge`` groups by, the files hold sorted ranges of that
    column, for reads that skip. A ``ranged`` batch lies in such ranges already and is written as it is.
    """
    spark = batch.sparkSession
    before = latest(spark, root, version)
    folders = [tuple(f) for f in before.folders] if before else []
    take, level = absorbed([level for _, level in folders])
    kept, old = folders[: len(folders) - take], folders[len(folders) - take :]
    rows = _read(spark, root, old, schema).unionByName(batch) if old else batch
    arrange = order and not (ranged and not old)
    if arrange:
        rows = rows.repartitionByRange(order)
    if old:
        # All rows of a group are in one range, so this shuffles nothing.
        rows = merge(rows)
    if arrange:
        rows = rows.sortWithinPartitions(order)
    path = new_folder(root)
    rows.write.parquet(path)
    publish(spark, root, version, [*kept, (path, level)])


def read(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of all published batches, not merged; none before the first."""
    record = latest(spark, root)
    return _read(spark, root, record.folders if record else [], schema)
