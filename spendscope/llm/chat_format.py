"""Conversations as training text: one template, reversible escapes, and a loss mask.

A conversation becomes ``<|start|>role<|text|>text<|end|>`` for each speaker in
turn order.  Adjacent turns of one role share a block, with ``<|more|>`` between
their texts.  Control strings inside a text or role, those of this template and
of other common ones, get a backslash after their first character, and one more
for each they have already, so that the original can be read back exactly.

Everything is built-in Spark expressions over each conversation's array of turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, MORE, END = "<|start|>", "<|text|>", "<|more|>", "<|end|>"
LEARNT_ROLE = "assistant"
#: What follows the first character of a control string: <|name|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL = r"\|[A-Za-z_]+\|>|/?s>|/?INST\]|</?SYS>>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*(?:{CONTROL}))", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*(?:{CONTROL}))", "$1$2")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``segments`` and the ``formatted`` text that they make in a row.

    A segment is ``text`` with ``learn``, true for what the assistant said: the
    loss mask.  ``turns`` has ``conv_id, turn, role, text``; a null role or text
    is empty, turns with equal numbers go by role and text, repeated rows all
    stay, and rows without a ``conv_id`` form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def opening(t: Column, i: Column) -> Column:
        begin = F.concat(F.lit(START), escaped(t["role"]), F.lit(TEXT))
        before = F.get("turns", i - 1)["role"]
        return F.when(i == 0, begin).when(before == t["role"], F.lit(MORE)).otherwise(F.concat(F.lit(END), begin))

    def segment(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    spoken = F.flatten(
        F.transform("turns", lambda t, i: F.array(segment(opening(t, i), F.lit(False)), segment(escaped(t["text"]), t["role"] == LEARNT_ROLE)))
    )
    segments = F.concat(spoken, F.array(segment(F.lit(END), F.lit(False))))
    return talks.select("conv_id", segments.alias("segments")).select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as ``array<struct<role, text>>``."""

    def block_turns(block: Column) -> Column:
        role = unescaped(F.substring_index(block, TEXT, 1))
        texts = F.split(F.regexp_extract(block, r"(?s)<\|text\|>(.*)<\|end\|>", 1), r"<\|more\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    blocks = F.split(formatted, r"<\|start\|>")
    return F.flatten(F.transform(F.slice(blocks, 2, F.greatest(F.size(blocks) - 1, F.lit(0))), block_turns))


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask as it was before escaping, without anything between the turns."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescaped(s["text"])), "")


def formatted_digest(turns: DataFrame) -> DataFrame:
    """Turn counts, lengths and SHA-256 digests of every conversation, read back from its formatted text."""
    talks = format_conversations(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learnt_text(F.col("segments")).alias("learnt"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return talks.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
