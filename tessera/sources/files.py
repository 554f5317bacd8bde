"""Text files, SequenceFiles of key-value pairs and Avro container files.

Text output never overwrites: writing to an existing folder fails, so a job
cannot silently mix its output with an earlier run's.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.accumulators import AccumulatorParam
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's Avro data source, addressed by class name so no extra package is needed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Block-compressed gzip output.
GZIP_BLOCK = {
    "mapreduce.output.fileoutputformat.compress": "true",
    "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
    "mapreduce.output.fileoutputformat.compress.codec": "org.apache.hadoop.io.compress.GzipCodec",
}

_WRITABLES = {
    "int": "org.apache.hadoop.io.IntWritable",
    "long": "org.apache.hadoop.io.LongWritable",
    "text": "org.apache.hadoop.io.Text",
}


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a file or folder of part files, as ``value``."""
    return spark.read.text(path)


def write_text(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Writes ``col1<sep>col2...`` lines (a single column as is); fails if ``path`` exists."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


class _TaskCounts(AccumulatorParam):
    """One count for each task. A task that runs again, in whole or in part, does not count twice."""

    def zero(self, value: dict[int, int]) -> dict[int, int]:
        return {}

    def addInPlace(self, counts: dict[int, int], new: dict[int, int]) -> dict[int, int]:
        for task, n in new.items():
            counts[task] = max(n, counts.get(task, 0))
        return counts


def write_sequencefile(df: DataFrame, path: str, key: str, value: str, key_type: str, value_type: str,
                       compression: dict[str, str] | None = GZIP_BLOCK, count_key: str | int | None = None) -> int:
    """Writes (key, value) pairs as a SequenceFile of writables (int, long or text).

    Returns how many pairs have the key ``count_key``, counted as they are written. This file
    format takes pairs from an RDD, so rows pass through Python here, and only here.
    """
    counts = df.sparkSession.sparkContext.accumulator({}, _TaskCounts())

    def pairs(task: int, rows: Iterator[Row]) -> Iterator[tuple]:
        n = 0
        for row in rows:
            n += row[0] == count_key
            yield tuple(row)
        counts.add({task: n})

    df.select(key, value).rdd.mapPartitionsWithIndex(pairs).saveAsNewAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        _WRITABLES[key_type],
        _WRITABLES[value_type],
        conf=dict(compression or {}),
    )
    return sum(counts.value.values())


def read_sequencefile(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Reads a SequenceFile of (key, value) writables into two named columns."""
    return spark.sparkContext.sequenceFile(path).toDF(schema)


def write_avro(df: DataFrame, path: str, avro_schema: str, mode: str = "errorifexists") -> None:
    """Writes Avro container files under a declared record schema."""
    df.write.format(AVRO_FORMAT).option("avroSchema", avro_schema).mode(mode).save(path)


def read_avro(spark: SparkSession, path: str, avro_schema: str | None = None) -> DataFrame:
    """Decodes Avro container files, under ``avro_schema`` when given."""
    reader = spark.read.format(AVRO_FORMAT)
    if avro_schema:
        reader = reader.option("avroSchema", avro_schema)
    return reader.load(path)
