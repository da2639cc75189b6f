"""Turn dialogues into chat training texts from every speaker's point of view.

For each participant, the dialogue is written with that speaker as the
assistant and all others as named users, and only the speaker's own words are
marked for the loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkling.llm.common import read_table, store

TURN = "<|im_start|>{role}\n"
NAMED_TURN = "<|im_start|>user name={name}\n"
END = "<|im_end|>"
# A longer dialogue is written in parts of this many turns.
PART_TURNS = 64
# Texts that leave a task together.
ROWS_AT_ONCE = 4096
UNKNOWN = "unknown"


def render(turns: list[tuple[str, str]], speaker: str) -> tuple[str, list[int], list[int]]:
    """The dialogue as ``speaker`` sees it, and the starts and ends of the characters to learn.

    ``turns`` are (role, text) pairs. Turns of ``system`` stay what they are.
    Marks of the format inside a text are broken up, so no text can pose as a turn.
    """
    out, size, starts, ends = [], 0, [], []
    for role, text in turns:
        own = role == speaker
        known = role == "system" or own
        head = TURN.format(role="assistant" if own else "system") if known else NAMED_TURN.format(name=" ".join(role.replace("<|", "< |").split()))
        body = text.replace("<|", "< |") + END
        if own:
            starts.append(size + len(head))
            ends.append(size + len(head) + len(body))
        out.append(head + body + "\n")
        size += len(out[-1])
    return "".join(out), starts, ends


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``rank``, each turn's place in its dialogue from 0. A long dialogue is spread over many tasks."""
    order = ["conv_id", F.col("turn").isNull(), "turn", "role"]
    # Ranges are told apart by the beginnings of texts, so that samples stay small.
    spread = rows.repartitionByRange(*order, F.substring("text", 1, 100)).sortWithinPartitions(*order, "text")
    spread = store(spread.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_at")), "ordered-turns")
    ranges = spread.groupBy("conv_id", "_range").agg(F.count("*").alias("_n"), F.min("_at").alias("_from"))
    before = Window.partitionBy("conv_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranges = ranges.select(F.col("conv_id").alias("_conv"), F.col("_range").alias("_r"), "_from", "_before")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_range") == F.col("_r"))
    return spread.join(ranges, same).select("conv_id", "turn", "role", "text", (F.col("_at") - F.col("_from") + F.col("_before")).alias("rank"))


def speaker_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """``conv_id, part, speaker, n_turns, repeated, text, learn`` for every participant of every dialogue.

    ``turns`` has ``conv_id, turn, role, text``. ``learn`` lists the character
    ranges (start, exclusive end) that the speaker said. Turns are in order of
    ``turn``, then role and text; turns without a number come last. Dialogues
    of over ``part_turns`` turns are written in parts, numbered from 0, and
    every participant gets all of them. Later parts begin with the system turns
    that open the first part; these take up the first ``repeated`` characters,
    and without them the parts join to the whole dialogue. Exact repeats of a
    turn count once, a null role is ``unknown``, a null text is empty, and
    ``system`` is no participant.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(UNKNOWN)).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    said = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text")
    in_order = F.sort_array(F.collect_set(said)).alias("turns")
    sizes = rows.groupBy("conv_id").count().where(F.col("count") > part_turns)
    long = store(sizes.select(F.col("conv_id").alias("c")), "long-dialogues")
    same = F.col("conv_id").eqNullSafe(F.col("c"))
    short = rows.join(long, same, "left_anti").groupBy("conv_id").agg(in_order).withColumn("part", F.lit(0).cast("long"))
    short = short.select("conv_id", "part", "turns", F.array_distinct("turns.role").alias("speakers"), F.lit(None).cast(short.schema["turns"].dataType).alias("opening"))

    ranked = _ranked(rows.join(long, same, "left_semi").distinct())
    parts = store(ranked.withColumn("part", F.floor(F.col("rank") / part_turns)).groupBy("conv_id", "part").agg(in_order), "dialogue-parts")
    roles = parts.select("conv_id", "part", F.explode(F.array_distinct("turns.role")).alias("role"))
    about = roles.groupBy("conv_id").agg(F.collect_set("role").alias("speakers"), F.max("part").alias("last"))
    spoken = F.array_position(F.transform("turns.role", lambda role: role != "system"), True)
    opening = F.when(spoken > 0, F.slice("turns", 1, (spoken - 1).cast("int"))).otherwise(F.col("turns"))
    first = parts.where("part = 0").select(F.col("conv_id").alias("c"), opening.alias("opening"))
    # A row for each part, so that the parts of one dialogue need not meet in one task.
    about = about.join(first, same).select("c", "speakers", "opening", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("p"))
    whole = parts.join(about, same & (F.col("part") == F.col("p")))
    whole = whole.select("conv_id", "part", "turns", "speakers", F.when(F.col("part") > 0, F.col("opening")).alias("opening"))
    parts = short.unionByName(whole).select(
        "conv_id", "part", "speakers", *(F.col(f"{c}.{f}").alias(f"{c}_{f}") for c in ("opening", "turns") for f in ("role", "text"))
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "part", "speaker", "n_turns", "repeated", "text", "learn"]
        for batch in batches:
            found = []
            for conv, part, speakers, opening_roles, opening_texts, roles, texts in batch.itertuples(index=False):
                opening = [] if opening_roles is None else list(zip(opening_roles, opening_texts))
                dialogue = list(zip(roles, texts))
                repeated = len(render(opening, "")[0])
                for speaker in sorted(set(speakers) - {"system"}):
                    text, starts, ends = render(opening + dialogue, speaker)
                    learn = [{"start": a, "end": b} for a, b in zip(starts, ends)]
                    found.append((conv, part, speaker, len(dialogue), repeated, text, learn))
                    if len(found) == ROWS_AT_ONCE:
                        yield pd.DataFrame(found, columns=columns)
                        found = []
            yield pd.DataFrame(found, columns=columns)

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return parts.mapInPandas(
        write, f"conv_id {id_type}, part long, speaker string, n_turns int, repeated int, text string, learn array<struct<start: int, end: int>>"
    )


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from each participant's point of view."""
    return speaker_perspectives(read_table(spark, tables_dir, "conversations"))
