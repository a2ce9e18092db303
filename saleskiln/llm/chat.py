"""Render conversations with a chat template that can always be read back.

A turn is written as ``[INST]role[/INST]text</s>``.  Each turn is parsed again after
rendering; where the recovered turn differs from its source, because the text holds control
strings itself, they are escaped.  An escaped control string has a backslash after its first
character (one more than it had), so parsing is exact for any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
CONTROL = r"(\[|<)(\\*)(INST\]|/INST\]|/s>)"
ESCAPED = r"(\[|<)\\(\\*)(INST\]|/INST\]|/s>)"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(CLOSE), text, F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of (role, text)."""
    turns = F.split(formatted, "</s>")
    turns = F.slice(turns, F.lit(1), F.size(turns) - 1)

    def turn(rendered: Column) -> Column:
        role = F.substring_index(rendered, CLOSE, 1)
        text = F.substring(rendered, F.length(role) + len(CLOSE) + 1, F.length(rendered))
        return F.struct(unescape(F.substring(role, len(OPEN) + 1, F.length(role))).alias("role"),
                        unescape(text).alias("text"))

    return F.transform(turns, turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) to one row per conversation.

    Returns conv_id, n_turns, formatted, turns (the turns read back from ``formatted``) and
    loss_mask, the ranges of characters in ``formatted`` to train on: (start, end), from 0,
    end exclusive, one for the text of each assistant turn.  Everything outside is context.
    Turns stand in the order of ``turn``; rows that share a number are ordered by role and
    text, and repeated rows are repeated turns.  A NULL role or text is empty, rows with a
    NULL conv_id form one conversation, further columns are ignored, and an empty table gives
    an empty result.  A conversation is one training example, so its turns meet in one row.
    """
    plain = turns.select("conv_id", F.coalesce("turn", F.lit(-(2**63))).alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    exact = parse_turns(render_turn(F.col("role"), F.col("text"))) == F.array(F.struct("role", "text"))
    shown = plain.select("conv_id", "turn", "role", "text",
                         F.when(exact, F.col("role")).otherwise(escape(F.col("role"))).alias("shown_role"),
                         F.when(exact, F.col("text")).otherwise(escape(F.col("text"))).alias("shown_text"))
    rendered = render_turn(F.col("shown_role"), F.col("shown_text"))
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.length(rendered)).over(so_far)          # rises with every turn, so it orders them
    placed = shown.select("conv_id", F.struct(end.alias("end"), rendered.alias("rendered"), "role",
                                              F.length("shown_text").alias("size")).alias("part"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts")).select(
        "conv_id", F.concat_ws("", F.col("parts.rendered")).alias("formatted"),
        F.transform(F.filter("parts", lambda p: p["role"] == LEARNED_ROLE), lambda p: F.struct(
            (p["end"] - len(END) - p["size"]).alias("start"), (p["end"] - len(END)).alias("end"))).alias("loss_mask"))
    return whole.withColumn("turns", parse_turns(F.col("formatted"))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), "formatted", "turns", "loss_mask")


def masked_text(formatted: Column, mask: Column) -> Column:
    """All text under the mask, one range after the other, without escapes."""
    return F.array_join(F.transform(mask, lambda r: unescape(
        F.substring(formatted, (r["start"] + 1).cast("int"), (r["end"] - r["start"]).cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and sum up what the output holds: all turns, and the text to train on."""
    learned = masked_text(F.col("formatted"), F.col("loss_mask"))
    everything = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return format_conversations(turns).select(
        "conv_id", "n_turns", F.sha2(everything, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
