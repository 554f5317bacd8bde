"""The operators of this package over whole tables, with production parameters.

Each job takes ``(spark, root)``, where ``root`` holds the input tables as
``<name>.parquet``, and returns one row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import archives, contamination, extraction, near_duplicates, packing, quality, repeats, search, secrets
from tessera.session import checkpoint_root, scratch_path
from tessera.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_path() -> str:
    """The packing tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = contamination.find_items(docs, read_table(spark, root, "benchmark"))
    item = F.col("found")
    return found.select(
        "doc_id",
        item["n_words"].alias("n_words"),
        contamination.n_hit(item).alias("n_hit"),
        F.size(item["item_ids"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item["item_ids"], ","), 256).alias("items_sha256"),
        contamination.contaminated(item).alias("contaminated"),
        item["spans"].alias("spans"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """A place in a training sequence for every token of every document."""
    return packing.pack(read_table(spark, root, "documents"), tokenizer_path())


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of each document, learned from the labelled ones outside the held-out fifth."""
    checkpoint_root(spark)
    docs = read_table(spark, root, "documents")
    stats = docs.select("doc_id", quality.statistics(F.col("text")).alias("stats")).checkpoint()
    model = quality.fit_documents(stats, read_table(spark, root, "labels"))
    return stats.select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("stats")).alias("score")
    ).withColumn("predicted", (F.col("score") >= quality.ACCEPT).cast("int"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in each document: counts by pattern, and all spans."""
    found = secrets.find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    count = [F.size(F.col("found")[k]).cast("bigint").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select(
        "doc_id", *count, F.sha2(secrets.listed(F.col("base")), 256).alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans")
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page, written to WARC archives and read back from them."""
    folder = scratch_path(spark, "web-archive")
    index = archives.write_archives(read_table(spark, root, "pages"), folder)
    records = archives.read_records(index, folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    texts = extraction.extract_text(read_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The component of similar documents that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that occur earlier."""
    kept = repeats.remove_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors of the highest inner product with each fiftieth one, in units of 1/256."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", search.scaled(F.col("embedding")).alias("vector"))
    return search.top_k(vectors, F.col("vec_id") % 50 == 0, 5)
