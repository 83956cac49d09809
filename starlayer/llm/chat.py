"""Chat transcripts from event logs, formatted for training.

A chat service logs events, not messages: pieces of an answer as they stream in, edits,
and regenerated answers. ``final_messages`` folds them into the messages as they stood in
the end, and ``format_chats`` renders each conversation as one text:

    <turn user>...</turn>
    <turn assistant>...</turn>

``\\``, ``<`` and ``>`` inside roles and texts are escaped, so no text can pass for a mark,
and ``read_turns`` gets back exactly what went in. The loss mask lists the places of the
assistant's texts. All of it is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ESCAPES = [("\\", "\\b"), ("<", "\\l"), (">", "\\g")]
_OPEN, _CLOSE = "<turn ", "</turn>\n"


def escape(text: Column) -> Column:
    for plain, escaped in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` of each message after its last event.

    ``events`` has ``conv_id``, ``seq`` (its place in the log), ``turn``, ``role``, ``kind``
    and ``text``: a ``delta`` adds its text to the message, an ``edit`` or ``regenerate``
    replaces all before it by its own. NULL texts are empty. What was replaced is left out
    before any text is gathered.
    """
    message = Window.partitionBy("conv_id", "turn")
    start = F.coalesce(F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))).over(message), F.min("seq").over(message))
    standing = events.withColumn("start", start).where("seq >= start OR seq IS NULL")
    pieces = F.array_sort(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))))
    folded = standing.groupBy("conv_id", "turn").agg(F.max_by("role", "seq").alias("role"), pieces.alias("pieces"))
    return folded.select("conv_id", "turn", "role", F.array_join("pieces.text", "").alias("text"))


def format_chats(messages: DataFrame) -> DataFrame:
    """Per conversation: ``conv_id``, ``formatted`` and ``loss_mask``, the ``start`` (from 0)
    and ``length`` in characters of each assistant text in ``formatted``, in order.

    NULL roles and texts are empty. Messages with the same ``turn`` are ordered by role and
    text. Messages with a NULL ``conv_id`` form one conversation.
    """
    head = F.concat(F.lit(_OPEN), escape(F.coalesce("role", F.lit(""))), F.lit(">"))
    body = escape(F.coalesce("text", F.lit("")))
    rendered = messages.select("conv_id", "turn", "role", "text", head.alias("head"), body.alias("body"))
    rendered = rendered.withColumn("part", F.concat("head", "body", F.lit(_CLOSE)))
    line = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.sum(F.length("part")).over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.length("part")
    mask = F.when(
        F.col("role") == "assistant",
        F.struct((F.col("before") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length")),
    )
    placed = rendered.withColumn("before", before).select("conv_id", "before", "part", mask.alias("mask"))
    chats = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("before", "part", "mask"))).alias("parts"))
    return chats.select(
        "conv_id",
        F.array_join("parts.part", "").alias("formatted"),
        F.filter("parts.mask", lambda m: m.isNotNull()).alias("loss_mask"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    parts = F.split(formatted, _CLOSE)
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda p: F.struct(
            unescape(F.substring_index(F.substr(p, F.lit(len(_OPEN) + 1)), ">", 1)).alias("role"),
            unescape(F.substr(p, F.locate(">", p) + F.lit(1))).alias("text"),
        ),
    )


def masked_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(
        F.transform(loss_mask, lambda m: unescape(F.substr(formatted, (m["start"] + 1).cast("int"), m["length"].cast("int")))), ""
    )
