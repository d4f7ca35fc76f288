"""Renders conversations from their event logs for training.

A log holds, per conversation and turn, numbered events: ``start`` opens a
message, ``delta`` adds streamed text, ``edit`` replaces the text so far, and
``regenerate`` drops it, after which new deltas follow.  Events are folded per
turn, turns are put in order and rendered with a template, and the character
spans of the replies to learn from come with the text.  Control strings inside
texts and roles are escaped, so the template's own marks are the only ones and
rendering can be undone.  All steps are built-in column functions.

Defined results: null texts and roles count as empty; turns without events do
not exist; a repeated event (same conversation, turn and number) counts once;
an empty log gives no conversation; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "</s>"
#: Where a control string of this or another common chat template begins.
_CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|/?SYS>|</?SYS>)"
_ESCAPED = r"(?s)\\(.)"
LEARN_FROM = "assistant"


def escape(text: Column) -> Column:
    r"""Doubles each ``\`` and puts one after the first character of every control string."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, "$1\\\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` from ``conv_id, turn, seq, kind, role, text``.

    A message is the text since its last ``start``, ``edit`` or ``regenerate``."""
    said = F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit("")))
    event = F.struct("seq", (F.col("kind") != "delta").alias("anew"), said.alias("text"), "role")
    log = F.sort_array(F.collect_set(event))
    since = F.coalesce(F.array_max(F.transform(F.filter("log", lambda e: e["anew"]), lambda e: e["seq"])), F.lit(None))
    kept = F.filter("log", lambda e: F.col("since").isNull() | (e["seq"] >= F.col("since")))
    roles = F.filter("log", lambda e: e["role"].isNotNull())
    return (
        events.groupBy("conv_id", "turn").agg(log.alias("log"))
        .withColumn("since", since)
        .select(
            "conv_id", "turn", F.coalesce(F.get(roles, F.lit(0))["role"], F.lit("")).alias("role"),
            F.array_join(F.transform(kept, lambda e: e["text"]), "").alias("text"),
        )
    )


def render_conversations(messages: DataFrame) -> DataFrame:
    """``conv_id, n_turns, formatted, loss_spans`` from ``conv_id, turn, role,
    text``; spans are character offsets of the replies, end not included."""
    head = F.concat(F.lit(TURN), escape("role"), F.lit(SAYS))
    before = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    turns = (
        messages.select("conv_id", "turn", "role", head.alias("head"), escape("text").alias("body"))
        .withColumn("size", F.length("head") + F.length("body") + len(END))
        .withColumn("at", F.coalesce(F.sum("size").over(before), F.lit(0)) + F.length("head"))
    )
    span = F.struct(F.col("at").alias("start"), (F.col("at") + F.length("body")).alias("end"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", F.concat("head", "body", F.lit(END)).alias("t"))))
    return turns.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.array_join(ordered["t"], "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == LEARN_FROM, span))).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """Array of ``role, text`` out of a rendered conversation."""
    parts = F.filter(F.split(formatted, END), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(len(TURN) + 1)), SAYS, 1)).alias("role"),
        unescape(F.substring_index(p, SAYS, -1)).alias("text"),
    ))


def formatted_conversations(events: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its rendered text: all its
    turns, and the text under the loss spans."""
    shown = render_conversations(fold_events(events)).select(
        "*", read_turns(F.col("formatted")).alias("turns"),
        F.encode("formatted", "UTF-32").alias("wide"),  # four bytes a character: a span is one step away
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    inside = F.filter("loss_spans", lambda s: s["end"] * 4 <= F.length("wide"))
    masked = F.transform(inside, lambda s: unescape(F.decode(
        F.substring(F.col("wide"), (s["start"] * 4 + 1).cast("int"), ((s["end"] - s["start"]) * 4).cast("int")), "UTF-32"
    )))
    return shown.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join(lines, "").alias("all"),
        F.array_join(masked, "").alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"),
    ).select(
        "conv_id", "n_turns", F.sha2("all", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
