"""Dialogues rendered once from the point of view of each participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _unmarked(text: Column) -> Column:
    """``text`` with a space inside the markers it quotes, so that no speaker can open or close a turn."""
    return F.replace(text, F.lit("<|im_"), F.lit("<| im_"))


def render_perspectives(turns: DataFrame, conversation: str = "conv_id", position: str = "turn",
                        speaker: str = "role", text: str = "text", instructions: str = "system",
                        turns_per_row: int = 1000) -> DataFrame:
    """One training text per conversation and participant: that speaker's turns as the assistant's,
    everyone else's as those of named users.

    Returns the conversation, ``part``, ``perspective`` (the participant), ``n_turns``,
    ``rendered``, ``mask`` and ``carried``.  ``mask`` has the [start, end) code-point spans to train on, which
    are the participant's own words with their closing marker.  Turns by ``instructions`` keep that
    role in every rendering and are no participant.

    A dialogue is cut by turn number into parts of ``turns_per_row`` numbers, so a row grows only with
    the instructions of a conversation; every part has a row for each participant of the whole
    dialogue.  A later part opens with the instructions of the parts before it: the first ``carried``
    code points of ``rendered``, not counted in ``n_turns``.  Without them, the parts of one
    perspective join up to the whole dialogue.

    Turn markers that a text or a speaker's name quotes get a space after ``<|``, and line ends in names
    become spaces.  Turns are ordered by number, then speaker and text; turns without a number form a part that comes
    last (null).  A repeated turn (equal in all of these) counts once.  A null text is empty, a
    turn without speaker belongs to an unnamed user, who is no participant, and turns without conversation form one of
    their own.  An empty table gives no rows, and other columns are ignored."""
    part_of = lambda at: F.floor(at / turns_per_row)
    said = F.struct(F.col(position).alias("at"), F.col(speaker).alias("who"),
                    _unmarked(F.coalesce(F.col(text), F.lit(""))).alias("words"))
    placed = turns.select(F.col(conversation).alias("key"), part_of(F.col(position)).alias("part"), said.alias("said"))
    dialogues = placed.groupBy("key", "part").agg(F.sort_array(F.collect_set("said")).alias("turns"))
    instructs = F.col("said.who") == instructions
    # only these small rows meet by conversation; the turns stay dealt out by part
    shared = (placed.groupBy(F.col("key").alias("k"))
              .agg(F.collect_set(F.struct("part")).alias("parts"),
                   F.collect_set(F.when(~instructs, F.col("said.who"))).alias("people"),
                   F.sort_array(F.collect_set(F.when(instructs, F.col("said")))).alias("given"))
              .withColumn("p", F.explode("parts")).withColumn("p", F.col("p.part")))
    earlier = F.filter("given", lambda t: F.coalesce(part_of(t["at"]) < F.col("p"),
                                                     F.col("p").isNull() & t["at"].isNotNull()))
    views = (dialogues.join(shared.select("k", "p", "people", earlier.alias("given")),
                            F.col("key").eqNullSafe(F.col("k")) & F.col("part").eqNullSafe(F.col("p")))
             .select("key", "part", "turns", "given", F.explode("people").alias("perspective")))

    def message(turn):
        own = F.coalesce(turn["who"] == F.col("perspective"), F.lit(False))
        head = (F.when(own, "assistant").when(turn["who"] == instructions, instructions)
                .when(turn["who"].isNull(), "user").otherwise(F.concat(F.lit("user name="), F.replace(_unmarked(turn["who"]), F.lit("\n"), F.lit(" ")))))
        return F.struct(F.concat(F.lit(OPEN), head, F.lit("\n")).alias("head"),
                        F.concat(turn["words"], F.lit(CLOSE)).alias("body"), own.alias("own"))

    def step(state, m):
        start = state["at"] + F.length(m["head"])
        end = start + F.length(m["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(m["own"], F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.expr("named_struct('at', 0, 'spans', cast(array() as array<struct<start: int, end: int>>))")
    written = lambda messages: F.array_join(F.transform(messages, lambda m: F.concat(m["head"], m["body"])), "")
    return (views.withColumn("messages", F.transform(F.concat("given", "turns"), message))
            .select(F.col("key").alias(conversation), "part", "perspective",
                    F.size("turns").alias("n_turns"), written("messages").alias("rendered"),
                    F.aggregate("messages", none, step, lambda s: s["spans"]).alias("mask"),
                    F.length(written(F.slice("messages", 1, F.size("given")))).alias("carried")))
