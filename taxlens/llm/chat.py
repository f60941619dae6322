"""Chat transcripts from event logs.

A conversation is stored as a log of events. `fold_events` replays each log in
order: a `message` event opens a turn, `delta` appends streamed text to the open
turn, `edit` replaces its text and `regenerate` empties it for a new attempt.
`render_chat` writes the turns with a template whose marks cannot occur in a text,
because the characters they are made of are escaped there, and gives the spans
that a model is trained on. `read_chat` undoes the template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<turn ", ">", "</turn>\n"
# Character and its escape. The backslash comes first when escaping and last when reading.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """The final turns (conv_id, turn from 0, role, text) of event logs (conv_id, seq, kind, role, text).

    Events with equal `seq` are taken by role, then text. Text before the first `message`
    event of a log forms a turn of its own. NULL texts and roles are empty; an unknown or
    NULL kind counts as `message`. Events without a conv_id form one conversation.
    """
    kind = F.when(F.col("kind").isin("delta", "edit", "regenerate"), F.col("kind")).otherwise("message")
    log = events.select(
        "conv_id", "seq", kind.alias("kind"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy("seq", "role", "text", "kind")
    numbered = log.select(
        "*",
        F.row_number().over(order).alias("at"),
        # By rows, so that equal events open a turn each.
        F.sum((F.col("kind") == "message").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("turn"),
    )
    turns = numbered.groupBy("conv_id", "turn").agg(
        F.min_by("role", "at").alias("role"),
        F.max(F.when(F.col("kind") != "delta", F.col("at"))).alias("reset"),
        F.array_sort(F.collect_list(F.struct("at", "text"))).alias("parts"),
    )
    live = F.filter("parts", lambda p: F.col("reset").isNull() | (p["at"] >= F.col("reset")))
    return turns.select(
        "conv_id",
        (F.row_number().over(Window.partitionBy("conv_id").orderBy("turn")) - 1).cast("long").alias("turn"),
        "role",
        F.array_join(F.transform(live, lambda p: p["text"]), "").alias("text"),
    )


def render_chat(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, `formatted` text and `loss_spans`.

    `loss_spans` holds start and end (code points, end exclusive) of each text of
    `trained_role` inside `formatted`, in order; the marks are never part of it.
    """
    order = Window.partitionBy("conv_id").orderBy("turn")
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(CLOSE))
    marked = turns.select("conv_id", "turn", (F.col("role") == trained_role).alias("trained"), head.alias("head"), escape(F.col("text")).alias("body"))
    long = F.char_length("head") + F.char_length("body") + len(END)
    placed = marked.withColumn("end", F.sum(long.cast("long")).over(order) - len(END))
    span = F.when(F.col("trained"), F.struct((F.col("end") - F.char_length("body")).alias("start"), F.col("end").alias("end")))
    return (
        placed.groupBy("conv_id")
        .agg(
            F.array_sort(F.collect_list(F.struct("turn", F.concat("head", "body", F.lit(END)).alias("marked")))).alias("turns"),
            F.array_sort(F.collect_list(span)).alias("loss_spans"),
        )
        .select("conv_id", F.array_join(F.transform("turns", lambda t: t["marked"]), "").alias("formatted"), "loss_spans")
    )


def read_chat(formatted: Column) -> Column:
    """The turns (array of role and text) written in a formatted conversation."""
    parts = F.split(formatted, END, -1)
    turns = F.transform(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), lambda t: F.split(t, CLOSE, 2))
    return F.transform(
        turns, lambda t: F.struct(unescape(F.substr(t[0], F.lit(len(OPEN) + 1))).alias("role"), unescape(t[1]).alias("text"))
    )


def chat_report(messages: DataFrame) -> DataFrame:
    """Digests of the formatted conversations of `messages` (conv_id, turn, role, text), read back from the output."""
    events = messages.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")
    trained = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return (
        render_chat(fold_events(events))
        .select("conv_id", "formatted", read_chat(F.col("formatted")).alias("turns"), F.array_join(trained, "").alias("trained"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
            F.char_length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
        )
    )
