"""Conversations as training strings, with a mask for what the model learns to say.

A block reads ``### role: text</turn>`` and a line break. Adjacent turns of one role share a
block, with ``</part>`` between their texts. Inside texts and roles a backslash goes before
every backslash, before a ``#`` that follows a ``#`` and before a ``/`` that follows a ``<``, so
no text can forge a marker and every string can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "</turn>\n"
PART_END = "</part>"
#: Whose words the loss covers.
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\|(?<=#)#|(?<=<)/", r"\\$0")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    turns: DataFrame, learned_role: str = LEARNED_ROLE
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans`` (array of
    ``start``, ``end`` in code points, end exclusive, one for each text of ``learned_role``).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Null roles and texts count as
    empty; rows with equal ``turn`` follow each other by role, then text; repeated rows stay. A
    null ``conv_id`` is a conversation of its own. A conversation is one output string, so its
    turns meet in one task.
    """
    chats = turns.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "turn",
                    F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )

    def piece(turn: Column, i: Column) -> Column:
        role = F.regexp_replace(escaped(turn["role"]), ":", r"\\:")
        header = F.concat(
            F.when(i > 0, TURN_END).otherwise(""), F.lit("### "), role, F.lit(": ")
        )
        goes_on = F.coalesce(F.get("turns", i - 1)["role"] == turn["role"], F.lit(False))
        return F.struct(
            F.when(goes_on, PART_END).otherwise(header).alias("marker"),
            escaped(turn["text"]).alias("body"),
            (turn["role"] == learned_role).alias("learned"),
        )

    def add_span(done: Column, p: Column) -> Column:
        start = done["at"] + F.length(p["marker"])
        end = start + F.length(p["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            end.alias("at"),
            F.when(p["learned"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    nothing = F.struct(
        F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans")
    )
    pieces = chats.select("conv_id", F.transform("turns", piece).alias("pieces"))
    return pieces.select(
        "conv_id",
        F.concat(
            F.array_join(F.transform("pieces", lambda p: F.concat(p["marker"], p["body"])), ""),
            F.lit(TURN_END),
        ).alias("formatted"),
        F.aggregate("pieces", nothing, add_span)["spans"].alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of ``role`` and ``text``, as they were."""
    header = r"(?s)^### ((?:\\.|[^\\:])*): "
    blocks = F.split(formatted, TURN_END)
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)  # the last marker ends the string

    def turns_of(block: Column) -> Column:
        role = unescaped(F.regexp_extract(block, header, 1))
        texts = F.split(F.regexp_replace(block, header, ""), PART_END)
        return F.transform(
            texts, lambda text: F.struct(role.alias("role"), unescaped(text).alias("text"))
        )

    return F.flatten(F.transform(blocks, turns_of))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """Everything under the loss mask, unescaped, in order."""
    return F.array_join(
        F.transform(
            loss_spans,
            lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])),
        ),
        "",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats ``turns`` and reads the result back: per conversation the number of turns, a hash
    of the turns, length and hash of the text under the loss mask, and the formatted length."""
    read = format_chats(turns).select(
        "conv_id",
        "formatted",
        parse_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
