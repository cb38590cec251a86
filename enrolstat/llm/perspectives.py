"""Multi-party dialogues as training text, once from each speaker's side.

For every participant the dialogue is rendered with that speaker as the
assistant and all others as users who bear their names.  The spans to learn
from are the assistant's own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NARRATOR = "system"
UNNAMED = "unknown"
END = "<|end|>\n"

# A longer dialogue becomes several rows, each to learn from this many turn numbers.
# The same number before them is there to be read, not to be learned from.
TURNS_PER_PART = 64


def _plain(text: Column) -> Column:
    """Text that cannot pass for a marker of ours."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """``turns`` (conv_id, turn, role, text), rendered for every participant.

    ``role`` names the speaker; the role ``system`` sets the scene for all and
    takes no side, and a null role is a speaker called ``unknown``.  Returns
    conv_id, speaker, part, text, ``loss_spans`` (start and end of what to learn
    from, in characters, each with its end marker) and n_turns.  Parts number
    stretches of ``turns_per_part`` turn numbers, so no row grows with a
    dialogue's length.  Each begins with the turns of the stretch before it, which
    have no spans and do not count in n_turns; a part without own turns has no spans.  Rows that are
    repeated count once, turns of one number follow by speaker and text, a null
    turn comes first, a null text is empty, and rows without conv_id are left
    out, as they belong to no dialogue.
    """
    rows = (turns.where("conv_id IS NOT NULL")
            .select("conv_id", "turn", F.coalesce("role", F.lit(UNNAMED)).alias("name"), _plain(F.col("text")).alias("said"))
            .dropDuplicates())
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0))
    uses = F.array(F.struct(part.alias("part"), F.lit(True).alias("new")), F.struct((part + 1).alias("part"), F.lit(False).alias("new")))
    parts = (rows.select("*", F.inline(uses)).groupBy("conv_id", "part")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "name", "said", "new"))).alias("turns"),
                  F.count_if("new").cast("int").alias("n_turns")).where("n_turns > 0"))
    speakers = (turns.where("conv_id IS NOT NULL")
                .select("conv_id", F.coalesce("role", F.lit(UNNAMED)).alias("speaker"))
                .where(F.col("speaker") != NARRATOR).distinct())

    def segment(turn: Column) -> Column:
        own = turn["name"] == F.col("speaker")
        head = (F.when(own, F.lit("<|assistant|>\n")).when(turn["name"] == NARRATOR, F.lit("<|system|>\n"))
                .otherwise(F.concat(F.lit("<|user name="), _plain(turn["name"]), F.lit("|>\n"))))
        return F.struct((own & turn["new"]).alias("own"), head.alias("head"), F.concat(turn["said"], F.lit(END)).alias("body"))

    def add(state: Column, seg: Column) -> Column:
        start = state["at"] + F.char_length(seg["head"])
        end = start + F.char_length(seg["body"])
        return F.struct(end.alias("at"), F.when(seg["own"], F.array_append(
            state["spans"], F.struct(start.alias("start"), end.alias("end")))).otherwise(state["spans"]).alias("spans"))

    none = F.from_json(F.lit('{"at": 0, "spans": []}'), "at int, spans array<struct<start: int, end: int>>")
    return (parts.join(speakers, "conv_id")
            .withColumn("segments", F.transform("turns", segment))
            .select("conv_id", "speaker", "part",
                    F.array_join(F.transform("segments", lambda s: F.concat(s["head"], s["body"])), "").alias("text"),
                    F.aggregate("segments", none, add)["spans"].alias("loss_spans"),
                    "n_turns"))
