"""Text quality by a sparse ensemble of rules over simple statistics.

Shallow trees are grown on labelled documents; every path from a root is a
conjunctive rule ("many capitals and few distinct words"). A logistic
regression with a lasso penalty weighs the rules and drops most of them, and
what is left compiles into a Spark column expression, so scoring reads each
text once and runs no Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPT = 0.3
TREES = 20
DEPTH = 3
PENALTY = 0.0005

Rule = tuple[tuple[str, str, float], ...]


def statistics(text: Column) -> Column:
    """Struct of numbers about a whole text; a null text counts as empty. No field is ever null."""
    text = F.coalesce(text, F.lit(""))
    length = F.length(text)
    some = F.greatest(length, F.lit(1))
    words = F.regexp_count(text, F.lit(r"\S+"))

    def share(others: str) -> Column:
        """Share of the characters that are left without ``others``."""
        return F.length(F.regexp_replace(text, others, "")) / some

    return F.struct(
        F.log1p(length).alias("log_length"),
        share("[^A-Z]+").alias("capitals"),
        share(r"[^#$%&*|!~^<>{}=\\]+").alias("symbols"),
        share("[^0-9]+").alias("digits"),
        share("[^.,;:?]+").alias("punctuation"),
        (words / some).alias("words_per_character"),
        (F.size(F.array_distinct(F.split(text, r"\s+"))) / F.greatest(words, F.lit(1))).alias("distinct_words"),
    )


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the score is the logistic function of the intercept and the weights of the rules that hold."""

    intercept: float
    rules: tuple[tuple[float, Rule], ...]

    def score(self, stats: Column) -> Column:
        """Between 0 and 1, from a column of :func:`statistics`, which is evaluated once."""

        def of(s: Column) -> Column:
            total = F.lit(self.intercept)
            for weight, rule in self.rules:
                total = total + F.when(_holds(rule, s), F.lit(weight)).otherwise(F.lit(0.0))
            return 1 / (1 + F.exp(-total))

        return F.transform(F.array(stats), of)[0]


def _holds(rule: Rule, stats: Column) -> Column:
    out = F.lit(True)
    for name, side, limit in rule:
        out = out & (stats[name] <= limit if side == "<=" else stats[name] > limit)
    return out


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """Every path from a root in Spark's description of a tree ensemble, without repeats."""
    path: list[tuple[int, tuple[str, str, float]]] = []
    rules: dict[Rule, None] = {}
    for line in description.splitlines():
        if line.lstrip().startswith("Tree "):
            path = []
        if found := re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (names[int(found[2])], found[3], float(found[4])))]
            rules[tuple(sorted({p[1] for p in path}))] = None
    return list(rules)


def fit(labelled: DataFrame, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY) -> RuleModel:
    """The model for ``labelled(stats, label)``, learned from all rows; label 1 is good.

    Rows with a null label are left out. Without any rows every score is 0.5, and with one label only it
    is that label's, since nothing can be told apart.
    """
    labelled = labelled.where(F.col("label").isNotNull()).select("stats", F.col("label").cast("double").alias("label"))
    names = labelled.schema["stats"].dataType.names
    labelled = labelled.persist()
    try:
        counts = dict(labelled.groupBy("label").count().collect())
        if len(counts) < 2:
            return RuleModel(0.0 if not counts else 20.0 if 1.0 in counts else -20.0, ())
        flat = labelled.select("label", *[F.col("stats")[n].alias(n) for n in names])
        vectors = VectorAssembler(inputCols=names, outputCol="features").transform(flat)
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1).fit(vectors)
        rules = tree_rules(forest.toDebugString, names)
        if not rules:  # no statistic tells the labels apart
            return RuleModel(0.0, ())
        held = F.array(*[_holds(r, F.col("stats")).cast("double") for r in rules])
        held_rules = labelled.select("label", array_to_vector(held).alias("features"))
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False)
        fitted = lasso.fit(held_rules)
        weights = [float(w) for w in fitted.coefficients]
        return RuleModel(float(fitted.intercept), tuple((w, r) for w, r in zip(weights, rules) if w))
    finally:
        labelled.unpersist()


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, fixed by their ids, from which nothing is learned."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_documents(stats: DataFrame, labels: DataFrame) -> RuleModel:
    """The model for ``stats(doc_id, stats)`` and ``labels(doc_id, quality)``, without the held-out documents."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return fit(stats.select("doc_id", "stats").join(known, "doc_id").select("stats", "label"))
