"""Chat training records from dialogues of several speakers, one for each point of view.

For every participant the dialogue is rendered with that participant as the assistant and all
others as named users. The masks are the character ranges of the record that the assistant
wrote, so a model learns each speaker's turns from what the others said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
TURNS_PER_PART = 256


def _without_markers(text: Column) -> Column:
    """A message can't open or close a turn: the markers lose their first character's partner."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1| >")


def _repeated_openings(rows: DataFrame) -> DataFrame:
    """The system messages before anyone's first turn, once for each later part of their dialogue."""
    later = rows.filter("part > 0").select("conv_id", "part").distinct()
    first = rows.filter("speaker <> 'system'").join(later, "conv_id", "left_semi").groupBy("conv_id").agg(
        F.min(F.struct("turn"))["turn"].alias("first"))
    opening = rows.filter("part = 0 and speaker = 'system'").join(first, "conv_id").filter("turn is null or turn < first")
    return opening.drop("part", "first").join(later, "conv_id").select(*rows.columns)


def rotate_perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """``conv_id``, ``perspective``, ``part``, ``n_turns``, ``text`` and ``masks`` (``start``, ``end``).

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``. Messages with the role
    ``system`` set the scene: they keep their role and are nobody's perspective. A dialogue is cut after
    every ``turns_per_part`` turn numbers, so its length doesn't matter; the parts in turn are the whole dialogue, and each
    part after the first begins with the system messages that open the dialogue. Turns below 0 are in the first part.
    A missing role is the speaker ``unknown``, a missing text is empty, and a missing turn comes first. Rows that repeat
    in all four columns are one message; different messages with the same turn are ordered by speaker and text. Messages
    without ``conv_id`` belong to no dialogue, and dialogues of system messages alone give no record.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("unknown")).alias("speaker"),
        "text").filter("conv_id is not null").withColumn(
        "part", F.greatest(F.lit(0), F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0))))
    messages = rows.unionByName(_repeated_openings(rows)).withColumn(
        "said", _without_markers(F.coalesce("text", F.lit("")))).drop("text").distinct()
    people = messages.filter("speaker <> 'system'").select("conv_id", F.col("speaker").alias("perspective")).distinct()

    own = F.col("speaker") == F.col("perspective")
    head = F.when(own, "assistant").when(F.col("speaker") == "system", "system").otherwise(
        F.concat(F.lit("user name="), _without_markers(F.regexp_replace("speaker", r"\s+", "_"))))
    seen = messages.join(people, "conv_id").select(
        "conv_id", "perspective", "part",
        F.struct("turn", "speaker", "said", F.concat(F.lit(OPEN), head, F.lit("\n")).alias("head"), own.alias("own")).alias("message"))
    parts = seen.groupBy("conv_id", "perspective", "part").agg(F.sort_array(F.collect_list("message")).alias("messages"))

    tail = CLOSE + "\n"
    begin = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("masks"))

    def mark(state: Column, message: Column) -> Column:
        start = state["at"] + F.length(message["head"])
        end = start + F.length(message["said"]) + len(CLOSE)  # the end of the turn is learned too
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(message["own"], F.concat(state["masks"], span)).otherwise(
            state["masks"]).alias("masks"))

    return parts.select(
        "conv_id", "perspective", "part", F.size("messages").alias("n_turns"),
        F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["said"], F.lit(tail))), "").alias("text"),
        F.aggregate("messages", begin, mark)["masks"].alias("masks"))


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dialogue from the perspective of each of its participants."""
    return rotate_perspectives(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
