"""Preference pairs for training: one prompt, two masked completions.

The chosen and the rejected conversation of a pair usually begin alike.
Their longest common prefix of turns is rendered once, as the prompt; what
follows becomes two completions, cut into segments that are either trained
on (what the assistant says, with its end marker) or masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Markers around a turn; ``{role}`` is filled in.
OPEN, CLOSE = "<|{role}|>\n", "<|end|>\n"


def _opening(turn: Column) -> Column:
    before, after = OPEN.split("{role}")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("unknown")), F.lit(after))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(CLOSE))


def _segments(turns: Column) -> Column:
    """Two segments per turn: its opening, always masked, and its body."""
    return F.flatten(F.transform(turns, lambda turn: F.array(
        F.struct(_opening(turn).alias("text"), F.lit(False).alias("train")),
        F.struct(_body(turn).alias("text"), F.coalesce(turn["role"] == "assistant", F.lit(False)).alias("train")))))


def format_preferences(turns: DataFrame, pair: str = "pair_id", side: str = "side", turn: str = "turn",
                       role: str = "role", text: str = "text") -> DataFrame:
    """One row per pair: ``pair``, ``n_prompt_turns``, ``prompt``, ``chosen``, ``rejected``.

    ``turns`` has a row per turn, and ``side`` says ``chosen`` or
    ``rejected``; rows of other sides are left out.  ``chosen`` and
    ``rejected`` are lists of (text, train): joined, they continue the
    prompt.  Turns are ordered by number, null first, then role and text;
    rows that repeat a turn exactly count once.  A null text is empty and a
    null role ``unknown``.  Conversations that are equal, or one of which
    only goes on longer, have an empty completion on the side that ended; a
    side without rows has an empty conversation.  Rows without a pair id form
    one pair.  Extra columns are ignored.

    One shuffle brings a pair's turns together; repeats are dropped before it.
    """
    one_turn = F.struct(F.col(f"`{turn}`").alias("turn"), F.col(f"`{role}`").alias("role"), F.col(f"`{text}`").alias("text"))
    both = (turns.where(F.col(f"`{side}`").isin("chosen", "rejected")).groupBy(F.col(f"`{pair}`").alias("pair"))
            .agg(*[F.array_sort(F.collect_set(F.when(F.col(f"`{side}`") == s, one_turn))).alias(s) for s in ("chosen", "rejected")]))
    same = F.zip_with("chosen", "rejected", lambda a, b: a.isNotNull() & b.isNotNull()
                      & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    first_change = F.array_position(same, False)
    both = both.withColumn("n", F.when(first_change > 0, first_change - 1).otherwise(F.size("chosen")).cast("int"))
    prompt = F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("n")), lambda t: F.concat(_opening(t), _body(t))), "")
    rest = lambda s: _segments(F.slice(s, F.col("n") + 1, F.greatest(F.size(s) - F.col("n"), F.lit(0))))
    return both.select(F.col("pair").alias(pair), F.col("n").alias("n_prompt_turns"), prompt.alias("prompt"),
                       rest("chosen").alias("chosen"), rest("rejected").alias("rejected"))
