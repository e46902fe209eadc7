r"""Chat formatting: rebuild final messages from an event log, then render them with a loss mask.

A turn is written as ``### role: text</turn>`` and a line feed. Control strings
inside a text are broken up by backslashes, which leave again on reading: a
backslash doubles, ``</`` becomes ``<\/`` and ``##`` becomes ``#\#``; in a role,
``:`` becomes ``\:``. So no text can open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>\n"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(F.replace(doubled, F.lit("</"), F.lit("<\\/")), "#(?=#)", r"#\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, at, role, text): the messages that remain once all events have happened.

    ``events`` has conv_id, seq, message_id, role, kind and text. In the order of
    seq, ``delta`` adds text to its message, ``edit`` replaces what the message
    says, and ``regenerate`` starts it anew from its text. ``at`` is the seq at which a message
    first appeared. Null texts are empty, events of other kinds are ignored, and
    events that repeat a seq follow one another by kind and text.
    """
    known = events.where(F.col("kind").isin("delta", "edit", "regenerate"))
    # What an edit or a new start overrules never leaves the task's aggregation as text.
    restart = F.max(F.when(F.col("kind") != "delta", F.col("seq"))).over(Window.partitionBy("conv_id", "message_id"))
    live = known.withColumn("_from", restart).withColumn(
        "_says", F.when(F.col("_from").isNull() | (F.col("seq") >= F.col("_from")), F.coalesce("text", F.lit(""))).otherwise("")
    )
    event = F.struct("seq", "kind", "_says")
    return live.groupBy("conv_id", "message_id").agg(
        F.min("seq").alias("at"), F.min_by("role", "seq").alias("role"),
        F.array_join(F.transform(F.array_sort(F.collect_list(event)), lambda e: e["_says"]), "").alias("text"),
    ).select("conv_id", "message_id", "at", "role", "text")


def render(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss): one text per conversation, and the spans of it that count for the loss.

    A span is the start, from 0, and the length in characters of an escaped text
    by ``learn_from``. Messages stand in the order of ``at``, then message_id.
    A null role is an empty one. The lengths are summed before the texts of a
    conversation meet, in the same partition.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit(":"), F.lit("\\:"))
    said = messages.select(
        "conv_id", "at", "message_id", F.concat(F.lit(OPEN), role, F.lit(": ")).alias("_head"), escape(F.coalesce("text", F.lit(""))).alias("_text"),
        F.coalesce(F.col("role") == learn_from, F.lit(False)).alias("_learn"),
    )
    before = Window.partitionBy("conv_id").orderBy("at", "message_id").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("_head") + F.length("_text") + len(CLOSE)
    placed = said.withColumn("_start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("_head"))
    turn = F.struct("_start", F.concat("_head", "_text", F.lit(CLOSE)).alias("turn"), F.length("_text").alias("length"), "_learn")
    turns = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("_turns"))
    learned = F.filter("_turns", lambda t: t["_learn"])
    return turns.select(
        "conv_id", F.array_join(F.transform("_turns", lambda t: t["turn"]), "").alias("formatted"),
        F.transform(learned, lambda t: F.struct(t["_start"].cast("int").alias("start"), t["length"].cast("int").alias("length"))).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    pieces = F.split(formatted, CLOSE)
    head = r"(?s)^### ((?:[^:\\]|\\.)*+): .*$"
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda p: F.struct(
        unescape(F.regexp_extract(p, head, 1)).alias("role"),
        unescape(F.substring(p, F.length(F.regexp_extract(p, head, 1)) + len(OPEN) + 3, F.length(p))).alias("text"),
    ))


def format_conversations(events: DataFrame) -> DataFrame:
    """Formatted conversations of an event log, with digests of what reads back from them."""
    shown = render(final_messages(events))
    lost = F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    both = shown.select("conv_id", "formatted", "loss", read_turns(F.col("formatted")).alias("turns"), lost.alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return both.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
