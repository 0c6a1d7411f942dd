"""Preference pairs for training on a chosen and a rejected conversation, with DataFrame functions only.

Both conversations usually begin alike. The longest common prefix of turns is rendered
once as the prompt; what follows in each is rendered as its completion, with a mask that
leaves only the assistant's own words to the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyframe.llm.common import bind

#: What stands before and after a turn's text; ``{role}`` is the turn's role.
OPEN, CLOSE = "<|{role}|>\n", "<|end|>\n"


def gather_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """A row per conversation, ``turns`` holding its (role, text) in the order of ``turn``.

    Copies of a turn count once. Rows without a number come first; turns that share a
    number follow in the order of role and text. A missing role is ``user`` and a missing
    text is empty.
    """
    said = F.struct(
        F.col(f"`{turn}`").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit("user")).alias("role"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    )
    ordered = F.sort_array(F.array_distinct(F.collect_list(said)))
    return (
        turns.groupBy(F.col(f"`{key}`").alias(key))
        .agg(ordered.alias("turns"))
        .withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])))
    )


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns the two conversations share from their start."""
    same = F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b))
    return bind(
        F.array_position(same, F.lit(False)),
        lambda at: F.when(at > 0, at - 1).otherwise(F.size(chosen)).cast("int"),
    )


def _header(turn: Column) -> Column:
    before, after = OPEN.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def render(turns: Column) -> Column:
    """The turns as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(CLOSE))), "")


def mask(turns: Column, trained_role: str = "assistant") -> Column:
    """Runs of characters over the rendered turns, and whether each counts for the loss.

    Two runs a turn: its header never counts; its text and end mark do if the trained
    role speaks. The lengths add up to the rendered text's.
    """
    runs = F.transform(
        turns,
        lambda t: F.array(
            F.struct(F.length(_header(t)).alias("length"), F.lit(False).alias("trained")),
            F.struct(
                (F.length(t["text"]) + len(CLOSE)).alias("length"), (t["role"] == trained_role).alias("trained")
            ),
        ),
    )
    return F.flatten(runs)


def preference_pairs(pairs: DataFrame, key: str, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Per pair: the prompt, both completions with their masks, and whether it can be trained on.

    ``usable`` is false where a completion holds no word of the assistant, as with equal
    conversations or one that only breaks off early. NULL conversations count as empty.
    """
    none = "array<struct<role:string,text:string>>"
    row = pairs.select(
        F.col(f"`{key}`").alias(key),
        *[
            F.coalesce(F.col(f"`{c}`"), F.array().cast(none)).alias(name)
            for c, name in ((chosen, "chosen"), (rejected, "rejected"))
        ],
    )

    def rest(turns: str, shared: Column) -> Column:
        return F.slice(F.col(turns), shared + 1, F.greatest(F.size(turns) - shared, F.lit(0)))

    def completion(turns: Column) -> Column:
        return F.struct(render(turns).alias("text"), mask(turns).alias("mask"))

    formatted = bind(
        common_turns(F.col("chosen"), F.col("rejected")),
        lambda n: F.struct(
            n.alias("prompt_turns"),
            render(F.slice(F.col("chosen"), F.lit(1), n)).alias("prompt"),
            bind(rest("chosen", n), completion).alias("chosen"),
            bind(rest("rejected", n), completion).alias("rejected"),
        ),
    )
    trained = F.exists(F.col("f.chosen.mask"), lambda r: r["trained"]) & F.exists(
        F.col("f.rejected.mask"), lambda r: r["trained"]
    )
    return row.select(F.col(key), formatted.alias("f")).select(
        key,
        "f.prompt_turns",
        "f.prompt",
        F.col("f.chosen.text").alias("chosen"),
        F.col("f.chosen.mask").alias("chosen_mask"),
        F.col("f.rejected.text").alias("rejected"),
        F.col("f.rejected.mask").alias("rejected_mask"),
        trained.alias("usable"),
    )
