"""Format conversations as training text with a reversible template and a loss mask.

A conversation becomes a run of blocks, one per change of speaker:

    <|turn|>role<|text|>first text<|more|>next text of the same role<|end|>

Texts and roles that contain the opening of a control string get a backslash
inside it, which reading removes again, so any text survives the round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.tables import let

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"
LEARNED_ROLE = "assistant"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _split(text: Column, control: str) -> Column:
    return F.split(text, control.replace("|", r"\|"))


def _pieces(turns: Column) -> Column:
    """Per turn what stands before its text, the text, and whether it is learned."""
    def piece(turn: Column, at: Column) -> Column:
        same = (at > 0) & (F.get(turns, at - 1)["role"] == turn["role"])
        opening = F.concat(F.when(at > 0, F.lit(END)).otherwise(F.lit("")), F.lit(TURN),
                           turn["role"], F.lit(TEXT))
        return F.struct(F.when(same, F.lit(MORE)).otherwise(opening).alias("before"),
                        turn["text"].alias("text"),
                        (turn["role"] == LEARNED_ROLE).alias("learned"))

    return F.transform(turns, piece)


def _loss_spans(pieces: Column) -> Column:
    """Code point spans [start, end) of the learned texts."""
    start = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.char_length(piece["before"])
        end = begin + F.char_length(piece["text"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["learned"], F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(pieces, start, add, lambda state: state["spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted text and its loss_spans.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns
    are sorted by turn, then role, then text, so ties and repeated rows have one
    order, and neighbours of one role share a block.  Null roles and texts are
    empty; turns without a conv_id form one conversation with a null id; a null
    turn number comes first.  Only assistant texts are under the loss mask, not
    the control strings around them.
    """
    empty = F.lit("")
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", _escape(F.coalesce("role", empty)).alias("role"),
        _escape(F.coalesce("text", empty)).alias("text")))).alias("turns"))
    made = collected.select("conv_id", let(F.col("turns"), lambda t: let(_pieces(t), lambda p: F.struct(
        F.concat(F.array_join(F.transform(p, lambda x: F.concat(x["before"], x["text"])), ""),
                 F.lit(END)).alias("formatted"),
        _loss_spans(p).alias("loss_spans")))).alias("made"))
    return made.select("conv_id", "made.formatted", "made.loss_spans")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Recover conv_id, turns (role and text structs) and learned, all text under the loss mask."""
    def block_turns(block: Column) -> Column:
        parts = _split(block, TEXT)
        role = _unescape(F.substring(F.get(parts, F.lit(0)), len(TURN) + 1, 2**31 - 1))
        return F.transform(_split(F.get(parts, F.lit(1)), MORE), lambda text: F.struct(
            role.alias("role"), _unescape(text).alias("text")))

    blocks = F.filter(_split(F.col("formatted"), END), lambda b: b != "")
    learned = F.transform("loss_spans", lambda s: _unescape(
        F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    return formatted.select("conv_id", F.flatten(F.transform(blocks, block_turns)).alias("turns"),
                            F.array_join(learned, "").alias("learned"), "formatted")
