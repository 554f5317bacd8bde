"""Text analytics: tokens, word counts, ranking, watched-word counters and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tessera.functions.text import tokens
from tessera.operators.scan import running_aggregate


def tokenize(lines: DataFrame, col: str = "line") -> DataFrame:
    """One row ``word`` per token occurrence (split on space, tab, LF, CR, FF only)."""
    return lines.select(F.explode(tokens(F.col(col))).alias("word"))


def word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(word, count)`` per distinct token; partial counts combine map-side."""
    return tokenize(lines, col).groupBy("word").agg(F.count("*").alias("count"))


def top_words(counts: DataFrame, n: int | None = None) -> DataFrame:
    """``(rank, word, count)`` by count descending, then word in UTF-8 byte order.

    With ``n`` Spark plans a bounded top-k (``TakeOrderedAndProject``); without
    it every word is numbered by a split running count over the sorted words.
    """
    if n is not None:
        ordered = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
        # At most n rows remain, so numbering them in one window is bounded.
        w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
        return ordered.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")
    # Unbounded ranking: number rows with a distributed running count.
    keyed = counts.withColumn("_all", F.lit(0))
    ranked = running_aggregate(
        keyed, ["_all"], [(F.col("count"), True), (F.col("word"), False)], F.lit(1).cast("bigint"), "sum", "rank"
    )
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "count")


def parse_count_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """``word<whitespace>count`` lines as (word, count); missing, non-integer or negative counts drop."""
    parts = F.split(F.col(col), r"[ \t]+", 2)
    count = F.get(parts, 1)
    parsed = lines.select(F.get(parts, 0).alias("word"), F.when(count.rlike(r"^[0-9]+\z"), count.try_cast("bigint")).alias("count"))
    return parsed.where(F.col("count").isNotNull() & (F.col("word") != "")).distinct()


def token_pairs(lines: DataFrame, pattern: str, col: str = "line") -> tuple[DataFrame, Observation]:
    """``(word, 1)`` per token, plus an observation counting tokens and tokens equal to ``pattern``.

    The observation's metrics (``tokens``, ``matched``) are available once an
    action over the returned frame has finished, with no second pass.
    """
    obs = Observation("token_counter")
    pairs = tokenize(lines, col).select("word", F.lit(1).alias("one"))
    observed = pairs.observe(
        obs,
        F.count(F.lit(1)).alias("tokens"),
        F.count_if(F.col("word") == F.lit(pattern)).alias("matched"),
    )
    return observed, obs


def token_counter(lines: DataFrame, pattern: str, col: str = "line") -> DataFrame:
    """One row ``(tokens, matched)``: all tokens and those equal to ``pattern`` (case-sensitive)."""
    t = tokenize(lines, col)
    return t.agg(
        F.count(F.lit(1)).cast("bigint").alias("tokens"),
        F.count_if(F.col("word") == F.lit(pattern)).cast("bigint").alias("matched"),
    )


# Items a frequent-items sketch tracks per task. Its count error is at most
# 3.5 / ITEMS_TRACKED of all tokens (about 1.3e-5 here).
ITEMS_TRACKED = 262144


def frequent_words(lines: DataFrame, support: float, error: float, col: str = "line") -> DataFrame:
    """Words with at least ``support * N`` of the N tokens, with counts within ``error * N``.

    One pass with bounded memory: every task keeps a fixed-size frequent-items
    sketch (``approx_top_k``), the sketches merge into one, and N is counted
    alongside. With estimates within ``3.5 / ITEMS_TRACKED * N`` (kept below
    ``error / 2``), reporting words estimated at ``(support - error / 2) * N``
    or more includes every word at the support and none below
    ``support - error``.
    """
    if 3.5 / ITEMS_TRACKED > error / 2:
        raise ValueError("error bound below what the sketch size guarantees")
    threshold = support - error / 2
    most = int(1 / threshold) + 1
    summary = tokenize(lines, col).agg(
        F.expr(f"approx_top_k(word, {most}, {ITEMS_TRACKED})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    items = summary.select(F.explode("top").alias("t"), "n")
    return items.where(F.col("t.count") >= F.col("n") * F.lit(threshold)).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("est_count")
    )
