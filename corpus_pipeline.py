"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, root)`` and works on all that the one before
it kept; ``root`` holds the tables of labels and benchmark items. Its result
is stored as Parquet and read again, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import contamination, jobs, near_duplicates, packing, quality, secrets
from tessera.session import scratch_path
from tessera.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    stats = docs.select("doc_id", quality.statistics(F.col("text")).alias("stats"))
    model = quality.fit_documents(stats, read_table(spark, root, "labels"))
    return docs.where(model.score(quality.statistics(F.col("text"))) >= quality.ACCEPT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of similar ones, and one of each set of equal rows."""
    gone = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    nth = F.row_number().over(Window.partitionBy("doc_id", "text").orderBy("source"))
    return docs.join(gone, "doc_id", "left_anti").withColumn("_nth", nth).where("_nth = 1").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat less of the benchmark than a twentieth of their words."""
    found = contamination.find_items(docs, read_table(spark, root, "benchmark"), out="_found")
    return found.where(~contamination.contaminated(F.col("_found"))).drop("_found")


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in the place of each secret; ``n_chars`` follows the new text."""
    found = secrets.find_secrets(docs)
    clean = found.withColumn("text", secrets.redact(F.col("text"), F.col("spans")))
    changed = F.size("spans") > 0
    n_chars = F.when(changed, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", n_chars).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A place in a training sequence for every token."""
    return packing.pack(docs, jobs.tokenizer_path())


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table; the places of the tokens that are left."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
