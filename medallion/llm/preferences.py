"""Chat transcripts formatted for preference training.

A preferred and a rejected conversation usually begin alike. Their longest common run of
turns is rendered once, as the prompt; what follows on either side is rendered as that
side's completion. Spans mark the text that a model shall learn from: the assistant's
turns in the completions, without their headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
SPANS = "array<struct<start:int,end:int>>"


def _plain(text: Column, missing: str) -> Column:
    """The text without a mark that could begin or end a turn."""
    return F.regexp_replace(F.coalesce(text, F.lit(missing)), r"<\|(im_start|im_end)\|>", "<| $1 |>")


def _header(turn: Column) -> Column:
    return F.concat(F.lit(START), turn["role"], F.lit("\n"))


def _rendered(turns: Column) -> Column:
    each = F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(f"{END}\n")))
    return F.array_join(each, "")


def _spans(turns: Column, learned_role: str) -> Column:
    """Where the learned turns' texts and end marks lie in the rendered turns, in characters."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        first = state["at"] + F.char_length(_header(turn))
        last = first + F.char_length(turn["text"]) + len(END)
        span = F.array(F.struct(first.alias("start"), last.alias("end")))
        spans = F.when(turn["role"] == learned_role, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((last + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, step, lambda state: state["spans"])


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """One row for each id that both sides have; a side holds one row per turn.

    Returns the id, prompt_turns, prompt, chosen, rejected, chosen_spans, rejected_spans
    and differs. Conversations that are equal have two empty completions and differs is
    false; where one ends first, its completion is empty.

    Turns go by number, those without one first, and then by role and text. Repeated
    rows count once. A null role is `unknown`, a null text is empty, and rows without an
    id belong to no conversation. Marks of the template inside a text are broken up.
    Other columns are ignored. The rows of one conversation meet in one task, as they
    must for its text; repeated ones are dropped before that.
    """

    def side(df: DataFrame, name: str) -> DataFrame:
        turn = F.struct(
            df[turn_col].alias("turn"), _plain(df[role_col], "unknown").alias("role"), _plain(df[text_col], "").alias("text")
        )
        return df.where(df[id_col].isNotNull()).select(df[id_col].alias("id"), F.lit(name).alias("side"), turn.alias("t"))

    both = side(chosen, "chosen").union(side(rejected, "rejected"))
    turns = both.groupBy("id").agg(
        *(F.array_sort(F.collect_set(F.when(F.col("side") == s, F.col("t")))).alias(s) for s in ("chosen", "rejected"))
    ).where((F.size("chosen") > 0) & (F.size("rejected") > 0))
    same = F.zip_with(
        "chosen", "rejected", lambda x, y: x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"])
    )
    first = F.array_position(same, F.lit(False))
    split = turns.withColumn("n", F.when(first > 0, first - 1).otherwise(F.size("chosen")).cast("int"))
    rest = {s: F.slice(s, F.col("n") + 1, F.greatest(F.size(s) - F.col("n"), F.lit(0))) for s in ("chosen", "rejected")}
    return split.select(
        F.col("id").alias(id_col),
        F.col("n").alias("prompt_turns"),
        _rendered(F.slice("chosen", F.lit(1), F.col("n"))).alias("prompt"),
        *(_rendered(rest[s]).alias(s) for s in rest),
        *(_spans(rest[s], learned_role).alias(f"{s}_spans") for s in rest),
        (first > 0).alias("differs"),
    )
