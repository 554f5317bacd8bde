"""Conversations as training text with a loss mask, by relational operations only.

A conversation's turns are sorted, adjacent turns of one role are merged, and
the result is written between control strings:

    <|turn|>role<|text|>first text<|next|>second text<|end|>

A text can hold control strings itself. ``<|`` in it, also with backslashes
between the two characters, gets one backslash more, so that no control string
is left in a text and every text can be read back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _segment(text: Column, loss: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def _segments(group: Column, role: str) -> Column:
    """A merged turn as segments: of the learned role each text alone, of others all in one."""
    head = F.concat(F.lit(TURN), escape(group["role"]), F.lit(TEXT))
    parts = F.flatten(
        F.transform(
            group["texts"],
            lambda text, i: F.array(
                _segment(F.when(i == 0, head).otherwise(F.lit(NEXT)), False), _segment(escape(text), True)
            ),
        )
    )
    learned = F.concat(parts, F.array(_segment(F.lit(END), False)))
    plain = F.concat(head, F.array_join(F.transform(group["texts"], escape), NEXT), F.lit(END))
    return F.when(group["role"] == role, learned).otherwise(F.array(_segment(plain, False)))


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """``(conv_id, text, segments)``, one row for each conversation of ``turns(conv_id, turn, role, text)``.

    ``segments`` is ``text`` in pieces ``(text, loss)``; ``loss`` marks what a model learns to write: the
    texts of ``learned_role`` and nothing else. Turns go by number, null first, ties by role and text, so
    repeated rows stand side by side. Null roles and texts count as empty. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored. A conversation becomes one string, so it must fit
    a task's memory.
    """
    empty = F.lit("")
    row = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def begins(i: Column) -> Column:
        return (i == 1) | (F.get("turns", i - 1)["role"] != F.get("turns", i - 2)["role"])

    starts = sorted_turns.withColumn("starts", F.filter(F.sequence(F.lit(1), F.size("turns")), begins))

    def merged(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("starts", k + 1), F.size("turns") + 1)
        texts = F.transform(F.slice("turns", start, end - start), lambda t: t["text"])
        return F.struct(F.get("turns", start - 1)["role"].alias("role"), texts.alias("texts"))

    groups = starts.select("conv_id", F.transform("starts", merged).alias("groups"))
    segments = groups.select(
        "conv_id", F.flatten(F.transform("groups", lambda g: _segments(g, learned_role))).alias("segments")
    )
    return segments.select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("text"), "segments"
    )


def read_turns(text: Column) -> Column:
    """Array of ``(role, text)``: the turns that went into a formatted text, also those that were merged."""

    def turns_of(group: Column) -> Column:
        parts = F.split(F.regexp_replace(group, r"<\|end\|>$", ""), r"<\|text\|>", 2)
        return F.transform(
            F.split(parts[1], r"<\|next\|>"),
            lambda t: F.struct(unescape(parts[0]).alias("role"), unescape(t).alias("text")),
        )

    groups = F.split(text, r"<\|turn\|>")
    return F.flatten(F.transform(F.slice(groups, 2, F.size(groups)), turns_of))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
