"""Chat logs to training text: fold events into final messages, then render them.

A conversation arrives as a log of events. ``message`` opens a message; ``delta``
appends a streamed piece to the current one; ``edit`` replaces the text of an earlier
message; ``regenerate`` empties one, and the deltas after it write it anew. The log is
partitioned by conversation and folded in sequence order; only final messages are
rendered.

The template marks each turn as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>``. Control strings inside roles and texts are escaped with a backslash, so
no text can forge a turn, and ``parse_formatted`` gives back exactly what went in.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"

#: Strings that chat templates give a meaning, and that must not appear in a text as they are.
CONTROL_STRINGS = (
    "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)


def escape(text: Column) -> Column:
    """Double every backslash and put one behind the first character of every control string."""
    rest = "|".join(re.escape(c[1:]).replace("<", "\\<").replace(">", "\\>") for c in CONTROL_STRINGS)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"([<\\[])(?={rest})", "$1\\\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``: a backslash goes, the character after it stays."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(events: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """Fold event logs into (conv_id, message, role, text), messages numbered from 0.

    ``events`` has conv_id, seq, kind, role, text and target: the number of the
    message that an edit or regeneration acts on, null for the latest. An unknown
    or null kind counts as ``message``, and so does a conversation's first event.
    A target past the latest message means the latest. Null roles and texts are
    empty. Events of equal seq follow in the order of kind, role and text, and a
    repeated event counts again. Other columns are ignored.
    """
    log = events.select(
        F.col(conv_id).alias("conv_id"), "seq", F.coalesce("kind", F.lit("message")).alias("kind"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.col("target").cast("long").alias("target"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("seq", "kind", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens = ~F.col("kind").isin("delta", "edit", "regenerate") | (F.col("event") == 1)
    latest = F.sum(opens.cast("long")).over(so_far) - 1
    chosen = F.greatest(F.lit(0), F.least("latest", F.coalesce("target", "latest")))
    placed = (
        log.withColumn("event", F.row_number().over(in_order))
        .withColumn("latest", latest)
        .withColumn("opens", opens)
        .withColumn("message", F.when(F.col("opens"), F.col("latest")).when(F.col("kind") != "delta", chosen))
        .withColumn("message", F.last("message", ignorenulls=True).over(so_far))
    )
    pieces = F.sort_array(F.collect_list(F.struct("event", "text")))
    return (
        placed.groupBy("conv_id", "message")
        .agg(
            pieces.alias("pieces"), F.min_by("role", "event").alias("role"),
            F.max(F.when(F.col("opens") | (F.col("kind") != "delta"), F.col("event"))).alias("rewritten"),
        )
        .withColumn("kept", F.filter("pieces", lambda p: p["event"] >= F.col("rewritten")))
        .select("conv_id", "message", "role", F.array_join("kept.text", "").alias("text"))
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss_spans over the assistant's texts.

    A span holds the start (from 0) and length, in code points, of one escaped
    assistant text inside ``formatted``.
    """
    head = F.concat(F.lit(TURN_START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    turns = (
        messages.select("conv_id", "message", "role", head.alias("head"), escape(F.col("text")).alias("body"))
        .withColumn("turn", F.concat("head", "body", F.lit(TURN_END)))
        .withColumn("start", F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head"))
        .select("conv_id", "message", "role", "turn", "start", F.length("body").cast("long").alias("length"))
    )
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("message", "role", "turn", "start", "length"))).alias("turns"))
        .select(
            "conv_id", F.array_join("turns.turn", "").alias("formatted"),
            F.transform(
                F.filter("turns", lambda t: t["role"] == "assistant"),
                lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")),
            ).alias("loss_spans"),
        )
    )


def format_conversations(events: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """Final text of every conversation in a log of events; see ``final_messages`` and ``render``.

    An empty log gives no rows.
    """
    return render(final_messages(events, conv_id))


def parse_formatted(formatted: Column) -> Column:
    """The turns of a rendered conversation as an array of (role, text), unescaped."""
    turns = F.split(formatted, re.escape(TURN_END).replace("<", "\\<").replace(">", "\\>"))
    header = r"(?s)^\<\|im_start\|\>((?:[^\\\n]|\\.)*+)\n(.*)$"
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda t: F.struct(
            unescape(F.regexp_extract(t, header, 1)).alias("role"), unescape(F.regexp_extract(t, header, 2)).alias("text")
        ),
    )


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(formatted.substr((s["start"] + 1).cast("int"), s["length"].cast("int")))), ""
    )


def formatting_digest(conversations: DataFrame) -> DataFrame:
    """What a reader of the rendered text gets back, one row per conversation, as counts and hashes."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        conversations.withColumn("turns", parse_formatted(F.col("formatted")))
        .withColumn("loss", loss_text(F.col("formatted"), F.col("loss_spans")))
        .select(
            "conv_id", F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
