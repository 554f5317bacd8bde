"""Restartable streaming jobs: word counts, yearly maxima, daily active users, login import.

Each job reads a folder of Parquet files as a stream, keeps its progress in
``checkpoint``, and can be stopped and started again; ``available_now``
processes what has arrived and stops. Output tables are published batch by
batch (see ``tessera.sources.versions``): a batch that was interrupted shows
nothing, and its replay takes its place.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import codes
from tessera.functions.time import DEFAULT_TZ
from tessera.operators import ingest, logins, reports, text, weather
from tessera.operators.cells import CELL_COLUMNS
from tessera.session import checkpoint_root
from tessera.sources import versions

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    # Large aggregation state lives in RocksDB instead of the JVM heap.
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, ""):
        spark.conf.set(key, ROCKSDB)


def _source(spark: SparkSession, folder: str, schema: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _run(stream: DataFrame, checkpoint: str, handler, mode: str, available_now: bool,
         state_partitions: int | None = None):
    """Starts the query. ``state_partitions`` fixes the number of state and shuffle
    partitions the query keeps for its whole life (it is read once, at the first start)."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    spark = stream.sparkSession
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        # The query takes a copy of the session settings when it starts.
        query = writer.start()
    finally:
        spark.conf.set(key, before)
    if available_now:
        query.awaitTermination()
    return query


# ------------------------------------------------------------------ words

WORD_SCHEMA = "word STRING, count BIGINT"


def _newest_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(F.max("count").alias("count"))


def word_count_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                      files_per_batch: int = 1, available_now: bool = True,
                      state_partitions: int | None = None):
    """Keeps (word, count) of all arrived ``line`` rows in the table at ``output``.

    Counts live in the streaming state store; each micro-batch adds the new
    totals of the words it changed. Totals only grow, so the largest is valid.
    """
    _use_rocksdb(spark)
    lines = _source(spark, source, "line STRING", files_per_batch)
    counts = text.tokenize(lines).groupBy("word").agg(F.count("*").alias("count"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions.append(batch, output, batch_id, WORD_SCHEMA, _newest_counts)

    return _run(counts, checkpoint, handle, "update", available_now, state_partitions)


def read_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """The current word counts of a word count stream."""
    return _newest_counts(versions.read(spark, output, WORD_SCHEMA))


# ------------------------------------------------------------ temperatures

MAX_SCHEMA = "year INT, max_temperature INT"


def _highest(maxima: DataFrame) -> DataFrame:
    return maxima.groupBy("year").agg(F.max("max_temperature").alias("max_temperature"))


def max_temperature_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                           files_per_batch: int = 1, available_now: bool = True,
                           state_partitions: int | None = None):
    """Keeps each year's highest valid temperature of all arrived weather lines."""
    _use_rocksdb(spark)
    lines = _source(spark, source, "line STRING", files_per_batch)
    maxima = weather.max_temperature(weather.valid_readings(lines))

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions.append(batch, output, batch_id, MAX_SCHEMA, _highest)

    return _run(maxima, checkpoint, handle, "update", available_now, state_partitions)


def read_max_temperatures(spark: SparkSession, output: str) -> DataFrame:
    """The current yearly maxima of a temperature stream."""
    return _highest(versions.read(spark, output, MAX_SCHEMA))


# ------------------------------------------------------- daily active users

LOGIN_ROW_SCHEMA = (
    "log_id BIGINT, src_table STRING, user_id BIGINT, account_type STRING, open_type INT, client_code STRING, "
    "app_version STRING, addr STRING, login_time TIMESTAMP_NTZ, device_number STRING, imei STRING"
)
KEY_SCHEMA = "user_id BIGINT, login_time TIMESTAMP_NTZ, date STRING, log_id BIGINT, client_code STRING"
REPORT_SCHEMA = "date STRING, type STRING, users BIGINT, count BIGINT, batch BIGINT"


def _kept_logins(keys: DataFrame) -> DataFrame:
    """One login per user and second, that of the smallest log_id."""
    return keys.groupBy("user_id", "login_time", "date").agg(
        F.min("log_id").alias("log_id"), F.min_by("client_code", "log_id").alias("client_code")
    )


def _newest_report(rows: DataFrame) -> DataFrame:
    """Each date's rows from the last batch that reported it; a date has a few rows a batch."""
    last = F.max("batch").over(Window.partitionBy("date"))
    return rows.withColumn("_last", last).where(F.col("batch") == F.col("_last")).drop("_last")


def dau_stream(spark: SparkSession, source: str, keys_table: str, report_table: str, checkpoint: str,
               files_per_batch: int = 1, available_now: bool = True, state_partitions: int | None = None):
    """Maintains the daily active users report as login rows arrive, late rows included.

    A micro-batch adds its kept logins (one per user and second, smallest
    log_id) to the keys table, whose files are sorted by date. It then
    recomputes the report of exactly the dates it touched, however old, from
    those dates' keys, and adds those rows to the report table.
    """
    rows = _source(spark, source, LOGIN_ROW_SCHEMA, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where((F.col("user_id") > 0) & F.col("login_time").isNotNull())
        fresh = _kept_logins(kept.withColumn("date", F.to_date("login_time").cast("string")))
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            dates = [r[0] for r in fresh.select("date").distinct().collect()]  # one per day
            versions.append(fresh, keys_table, batch_id, KEY_SCHEMA, _kept_logins, order="date")
        finally:
            fresh.unpersist()
        keys = _kept_logins(versions.read(spark, keys_table, KEY_SCHEMA).where(F.col("date").isin(dates)))
        logins_ = keys.select("user_id", "login_time", codes.app_type(F.col("client_code")).alias("app_type"))
        report = reports.daily_active_users(logins_).withColumn("batch", F.lit(batch_id).cast("bigint"))
        versions.append(report, report_table, batch_id, REPORT_SCHEMA, _newest_report)

    return _run(rows, checkpoint, handle, "append", available_now, state_partitions)


def read_dau_report(spark: SparkSession, report_table: str) -> DataFrame:
    """The current daily active users report of a DAU stream."""
    return _newest_report(versions.read(spark, report_table, REPORT_SCHEMA)).drop("batch")


# ------------------------------------------------------------- login import

CELL_TABLE_SCHEMA = "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value BINARY, log_id BIGINT"


def _first_arrivals(cells: DataFrame) -> DataFrame:
    """Per row key the cells of its smallest log_id; every batch has at most one record a key."""
    first = F.min("log_id").over(Window.partitionBy("row_key"))
    return cells.withColumn("_first", first).where(F.col("log_id") == F.col("_first")).drop("_first")


# So many row keys, of some 100 bytes each in a task's copy, are looked up without shuffling the table.
COPIED_KEYS = 1_000_000


def login_import_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        ts: int = ingest.IMPORT_TS, tz: str = DEFAULT_TZ,
                        files_per_batch: int = 1, available_now: bool = True,
                        state_partitions: int | None = None):
    """Imports arriving login rows into a login cell table, exactly once.

    Each micro-batch adds the cells of its keys, with the log_id that wrote
    them, so its work is proportional to its size. A key keeps the cells of
    its smallest log_id, which is the first arrival when rows arrive in
    log_id order; ``compact_login_cells`` writes the resolved table. Only the
    logins are shuffled, into ranges of row keys in which their cells are
    written. No state is kept between batches, so ``state_partitions`` is best
    left out: shuffles then have the session's partitions.
    """
    rows = _source(spark, source, LOGIN_ROW_SCHEMA, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = ingest.keyed_logins(logins.normalize_logins(batch, tz), ranged=True)
        cells = ingest.cells_of_keyed_logins(keyed, ts, carry=("log_id",))
        versions.append(cells, table, batch_id, CELL_TABLE_SCHEMA, _first_arrivals, order="row_key", ranged=True)

    return _run(rows, checkpoint, handle, "append", available_now, state_partitions)


def read_login_cells(spark: SparkSession, table: str) -> DataFrame:
    """The login cell table of a login import stream: per key, the cells of its first arrival.

    Every record has one cell user:userId, so keys that came in several batches are found by shuffling row
    keys alone. Only their cells are compared, as long as ``COPIED_KEYS`` at most came again.
    """
    cells = versions.read(spark, table, CELL_TABLE_SCHEMA)
    records = cells.where((F.col("family") == "user") & (F.col("qualifier") == "userId"))
    again = records.groupBy("row_key").count().where(F.col("count") > 1).select("row_key")
    checkpoint_root(spark)
    again = again.checkpoint()
    if again.count() > COPIED_KEYS:
        return _first_arrivals(cells).select(*CELL_COLUMNS).distinct()
    once = cells.join(F.broadcast(again), "row_key", "left_anti").select(*CELL_COLUMNS)
    first = _first_arrivals(cells.join(F.broadcast(again), "row_key", "left_semi")).select(*CELL_COLUMNS).distinct()
    return once.unionByName(first)


def compact_login_cells(spark: SparkSession, table: str, output: str) -> None:
    """Writes the resolved login cell table as one sorted bulk-load snapshot."""
    from tessera.sources.cells import bulk_load

    bulk_load(read_login_cells(spark, table), output)
