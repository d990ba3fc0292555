"""Multi-party dialogues as training text, once from each participant's side.

In a participant's rendering, their own turns are the assistant's and everyone
else is a user with a name.  Only the assistant's words, and the mark that ends
each of their turns, are to be learnt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Speakers who set the scene instead of taking part.
NARRATORS = ("system",)
END = "<|end|>\n"
#: A dialogue is rendered in parts of about this many turns, so that no task gathers an endless one.
PART_TURNS = 1024


def _harmless(text: Column) -> Column:
    """The text with one more bar after each ``<|``, so that nothing said can pass for a mark."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def _opening(speaker: Column, own: Column) -> Column:
    """The line that opens a turn."""
    return (
        F.when(speaker == own, "<|assistant|>\n")
        .when(speaker.isin(*NARRATORS), F.concat(F.lit("<|"), speaker, F.lit("|>\n")))
        .otherwise(F.concat(F.lit("<|user name="), _harmless(F.regexp_replace(speaker, r"[\r\n]+", " ")), F.lit("|>\n")))
    )


def _places(spoken: DataFrame) -> DataFrame:
    """(dialogue, turn, cell, part) for each turn number and cell of it in ``spoken``.

    A part begins where the number of turns before it reaches another multiple
    of PART_TURNS.  Turns of one number stay together; only a number with more
    than PART_TURNS of them is cut, between its cells.  Counts are carried
    forward within spans of turn numbers, then from span to span, so no task
    reads a whole dialogue.
    """
    counts = spoken.groupBy("dialogue", "turn", "cell").agg(F.count("*").alias("n")).withColumn(
        "span", F.floor(F.col("turn") / PART_TURNS))

    def earlier(keys: list[str], order: list[str]) -> Column:
        window = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(window), F.lit(0))

    spans = counts.groupBy("dialogue", "span").agg(F.sum("n").alias("n")).select(
        F.col("dialogue").alias("of"), F.col("span").alias("of_span"), earlier(["dialogue"], ["span"]).alias("before_span"))
    of_number = F.sum("n").over(Window.partitionBy("dialogue", "span", "turn"))
    begin = earlier(["dialogue", "span"], ["turn", "cell"]) - F.when(
        of_number <= PART_TURNS, earlier(["dialogue", "span", "turn"], ["cell"])).otherwise(0)
    return counts.withColumn("begin", begin).join(
        spans, F.col("dialogue").eqNullSafe(F.col("of")) & F.col("span").eqNullSafe(F.col("of_span"))
    ).select("dialogue", "turn", "cell", F.floor((F.col("before_span") + F.col("begin")) / PART_TURNS).alias("part"))


def rotate_perspectives(
    turns: DataFrame, dialogue_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """(dialogue, perspective, part, text, learnt) for each participant and part of each dialogue.

    ``learnt`` lists the (start, end) positions in ``text``, in characters, of
    what the perspective's speaker says.  Turns are ordered by number, null
    first, then by speaker and text; where more than PART_TURNS turns share a
    number, a hash deals them to parts first.  A turn that is repeated exactly
    counts once.  A null speaker is called "unknown", a null text is empty, and rows
    with a null dialogue form one dialogue.  Where a text or a name holds ``<|``, a
    bar is added, and a name's line breaks become spaces; so every mark in the
    result opens or ends a real turn.  Narrators get no rendering of
    their own, so a dialogue with nobody else has none.
    """
    spoken = turns.select(
        F.col(dialogue_col).alias("dialogue"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(speaker_col).cast("string"), F.lit("unknown")).alias("speaker"),
        F.coalesce(text_col, F.lit("")).alias("said"),
    ).distinct()
    most = turns.groupBy(dialogue_col, F.col(turn_col).cast("long")).count().agg(F.max("count")).first()[0] or 1
    in_cells = spoken.withColumn("cell", F.pmod(F.xxhash64("speaker", "said"), F.lit(-(-most // PART_TURNS))))
    places = _places(in_cells).select(*[F.col(c).alias(f"of_{c}") for c in ("dialogue", "turn", "cell")], "part")
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in ("dialogue", "turn", "cell")]
    parts = in_cells.join(places, same).groupBy("dialogue", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "said"))).alias("turns")
    )
    participants = spoken.filter(~F.col("speaker").isin(*NARRATORS)).select(
        F.col("dialogue").alias("of"), F.col("speaker").alias("perspective")
    ).distinct()
    own = F.col("perspective")
    rotated = parts.join(participants, F.col("dialogue").eqNullSafe(F.col("of"))).withColumn(
        "pieces",
        F.transform("turns", lambda t: F.struct(
            (t["speaker"] == own).alias("own"), _opening(t["speaker"], own).alias("opening"),
            F.concat(_harmless(t["said"]), F.lit(END)).alias("said"),
        )),
    )
    # Each turn adds its end position, so that the spans follow in one pass.
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["opening"])
        end = start + F.length(piece["said"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return rotated.select(
        "dialogue", "perspective", "part",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["opening"], p["said"])), "").alias("text"),
        F.aggregate("pieces", nothing, add)["spans"].alias("learnt"),
    )
