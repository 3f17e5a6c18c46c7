"""Training text from event logs of conversations.

A chat service logs what happened: a message opens, its text streams in as deltas, it is
edited, or thrown away and generated again. Each message is folded from its events in order
of sequence; the final messages of a conversation are then rendered with a template.
Everything is DataFrame code.

The template writes a turn as `<|role|>text<|end|>`. A backslash breaks up control strings
inside texts and roles, and doubles each backslash, so that reading is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Openings of control strings: of this template and of common instruction formats.
CONTROL = r"<(?=\||/?s>)|\[(?=/?INST\])"
END = "<|end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$0\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def messages(events: DataFrame) -> DataFrame:
    """Final messages: conv_id, message, role, text.

    `events` has conv_id, message (its place in the conversation), seq, event, role and text.
    `open` starts a message and names its role, `delta` appends text, `edit` replaces all
    text, `regenerate` drops it. Events of one message may lie anywhere in the log, in any
    row order. Null text counts as empty; a message without text stays as an empty turn.
    """
    log = F.sort_array(F.collect_list(F.struct("seq", "event", F.coalesce("text", F.lit("")).alias("text"))))
    reset = F.max(F.when(F.col("event").isin("edit", "regenerate"), F.col("seq")))
    return (events.groupBy("conv_id", "message").agg(F.max("role").alias("role"), reset.alias("_reset"), log.alias("_log"))
            .select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"),
                    F.array_join(F.transform(F.filter("_log", lambda e: F.col("_reset").isNull() | (e["seq"] >= F.col("_reset"))),
                                             lambda e: e["text"]), "").alias("text")))


def render(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id and `parts`, an array of (text, loss).

    The parts joined are the formatted conversation; training loss applies to parts with
    `loss`, which are exactly the texts of the role `learn_from`.
    """
    role = F.regexp_replace(F.col("role"), r"[\\|<\[]", r"\\$0")
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    turn = F.array(part(F.concat(F.lit("<|"), role, F.lit("|>")), F.lit(False)),
                   part(escaped(F.col("text")), F.col("role") == learn_from),
                   part(F.lit(END), F.lit(False)))
    return (turns.select("conv_id", F.struct("message", turn.alias("turn")).alias("m"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("m")).alias("m"))
            .select("conv_id", F.flatten(F.transform("m", lambda m: m["turn"])).alias("parts")))


def formatted(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda p: p["text"]), "")


def loss_text(parts: Column) -> Column:
    """What the loss applies to, as the speaker wrote it."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p["loss"]), lambda p: unescaped(p["text"])), "")


def parsed(text: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    head = r"(?s)^<\|((?:[^|\\]|\\.)*)\|>"
    turns = F.split(text, r"<\|end\|>", -1)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescaped(F.regexp_extract(t, head, 1)).alias("role"),
        unescaped(F.regexp_replace(t, head, "")).alias("text")))
