"""Passwords, keys and tokens in text, with native column expressions only.

Patterns find assignments, access keys and long hexadecimal strings. A pair
of character Markov models then judges every other long string: one model of
random strings, learned from the values that the patterns found, and one of
ordinary identifiers, learned from the corpus's other long strings. A string
far likelier under the first is a secret as well. The models are tables over
pairs of characters, so their size does not depend on the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
STRING = r"[A-Za-z0-9+/_-]{20,}"
LEAST_VALUE = 6

#: Log odds in favour of a random string from which on it counts as a secret.
MARGIN = 20.0

#: Characters that long strings consist of, and how many samples the prior of a transition counts for.
SYMBOLS, SMOOTHING = 66, 8.0

#: How often a digit follows a digit, and another character, in an identifier. Dates and numbers in paths are
#: runs of digits. The shares are fixed, because the identifiers that the model learns from have no digits.
DIGIT_AFTER_DIGIT, DIGIT_AFTER_OTHER = 0.6, 0.1

_FIRST, _LAST = ord("+"), ord("z")
_WIDTH = _LAST - _FIRST + 1
_DIGITS = range(ord("0") - _FIRST, ord("9") - _FIRST + 1)
_FOUND = "array<struct<start:int,end:int,value:string>>"
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Array of ``(start, end, value)`` for the leftmost non-overlapping matches of ``pattern``.

    Offsets count code points, the end is exclusive, and ``value`` is the group. The text between the
    matches gives the offsets.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        whole.alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["whole"])
        one = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(one)).alias("found"))

    nothing = F.array().cast(_FOUND)
    found = F.aggregate(
        F.filter(parts, lambda p: p["whole"].isNotNull()),
        F.struct(F.lit(0).alias("at"), nothing.alias("found")),
        step,
        lambda done: done["found"],
    )
    return F.when(text.rlike(pattern), found).otherwise(nothing)


def pattern_matches(text: Column) -> Column:
    """Struct of the matches of each pattern: ``assign``, ``access`` and ``hex``; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    long_enough = F.filter(matches(text, ASSIGN, 2), lambda m: F.length(m["value"]) >= LEAST_VALUE)
    return F.struct(
        long_enough.alias("assign"), matches(text, ACCESS).alias("access"), matches(text, HEX).alias("hex")
    )


def _spans(found: Column, kind: str, rank: int) -> Column:
    return F.transform(
        found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def pattern_spans(found: Column) -> Column:
    """All spans of a struct of :func:`pattern_matches`, by start and then kind."""
    kinds = ("assign", "access", "hex")
    return F.array_sort(F.concat(*[_spans(found[k], k, i) for i, k in enumerate(kinds)]))


def labelled_strings(docs: DataFrame) -> DataFrame:
    """``(string, secret)``: the long strings of ``docs(text, found)`` that can be labelled.

    Those that a pattern found are secrets, and the others without digits are identifiers. The rest is what
    the models are to judge, and they do not learn from it.
    """
    values = F.transform(F.concat("found.assign", "found.access", "found.hex"), lambda m: m["value"])
    strings = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(STRING), F.lit(0))
    found = F.exists("values", lambda v: v.contains(F.col("string")) | F.col("string").contains(v))
    labelled = docs.select(values.alias("values"), F.explode(strings).alias("string")).withColumn("secret", found)
    return labelled.where(F.col("secret") | ~F.col("string").rlike("[0-9]")).select("string", "secret")


def _pair(string: Column, at: Column) -> Column:
    """Number of the pair of characters at a position from 1."""
    first, second = F.ascii(F.substr(string, at, F.lit(1))), F.ascii(F.substr(string, at + 1, F.lit(1)))
    return (first - _FIRST) * _WIDTH + second - _FIRST


def _positions(string: Column) -> Column:
    return F.sequence(F.lit(1), F.length(string) - 1)


def _with_digits(chances: list[float], share: float) -> list[float]:
    """The chances of the next character, with ``share`` dealt evenly to the digits and the rest scaled to fit."""
    others = sum(chances) - sum(chances[d] for d in _DIGITS)
    return [share / len(_DIGITS) if b in _DIGITS else chance * (1 - share) / others for b, chance in enumerate(chances)]


def train(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters, random string against identifier.

    Learned from all rows of ``strings(string, secret)``, whose strings consist of ASCII characters from
    "+" to "z" and are two or longer. Where samples are few, the characters of a random string count as
    drawn evenly, and those of an identifier as drawn by how frequent they are in identifiers. Digits have a
    fixed share in identifiers, however many samples there are.
    """
    pairs = strings.select("secret", F.explode(F.transform(_positions(F.col("string")), lambda i: _pair(F.col("string"), i))).alias("pair"))
    counts = pairs.groupBy("secret", "pair").count().collect()  # at most two tables over pairs of characters
    logs = {}
    for kind in (True, False):
        mine = {r["pair"]: r["count"] for r in counts if r["secret"] is kind}
        table = [[mine.get(a * _WIDTH + b, 0) for b in range(_WIDTH)] for a in range(_WIDTH)]
        single = [sum(column) + 1 for column in zip(*table)] if not kind else [1] * _WIDTH
        prior = [SMOOTHING * n / (sum(single) - _WIDTH + SYMBOLS) for n in single]
        chances = [[(n + p) / (sum(row) + SMOOTHING) for n, p in zip(row, prior)] for row in table]
        if not kind:
            chances = [_with_digits(row, DIGIT_AFTER_DIGIT if a in _DIGITS else DIGIT_AFTER_OTHER) for a, row in enumerate(chances)]
        logs[kind] = [math.log(chance) for row in chances for chance in row]
    return [round(r - i, 4) for r, i in zip(logs[True], logs[False])]


def log_odds(string: Column, ratios: list[float]) -> Column:
    """Sum of the ratios of :func:`train` over the pairs of characters of a string."""
    table = F.split(F.lit(" ".join(map(str, ratios))), " ").cast("array<double>")
    return F.aggregate(_positions(string), F.lit(0.0), lambda total, i: total + F.get(table, _pair(string, i)))


def random_strings(text: Column, ratios: list[float], margin: float = MARGIN) -> Column:
    """Spans of kind ``random``: long strings that the models take for secrets."""
    found = matches(F.coalesce(text, F.lit("")), STRING)
    return _spans(F.filter(found, lambda m: log_odds(m["value"], ratios) >= margin), "random", 3)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``found`` (matches by pattern), ``base`` (their spans) and ``spans`` (those and the random strings).

    The models are trained on all of ``docs`` first. Spans are sorted by start, then kind. A null or
    empty text has none. Other columns stay, except that ones named like these three are replaced.
    """
    docs = docs.withColumn("found", pattern_matches(F.col("text")))
    ratios = train(labelled_strings(docs))
    return docs.withColumn("base", pattern_spans(F.col("found"))).withColumn(
        "spans", F.array_sort(F.concat("base", random_strings(F.col("text"), ratios)))
    )


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each stretch of sorted, possibly overlapping spans replaced by ``mark``."""

    def step(done: Column, span: Column) -> Column:
        new = span["start"] >= done["at"]
        before = F.substr(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(new, F.concat(done["out"], before, F.lit(mark))).otherwise(done["out"]).alias("out"),
        )

    cut = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        step,
        lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, cut).otherwise(text)
