"""Build training examples from multi-party dialogues using only Spark SQL.

Each dialogue is rendered once per participant. That participant's turns take the assistant role and
contribute to the loss; all other participants appear as named users.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.operators.joins import lookup_join
from firmbook.operators.ordering import add_row_numbers
from firmbook.sources.scratch import materialize

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``opening``, header, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    user_header: str = "user name="

    def defused(self, text: Column) -> Column:
        """Escape template markers in ``text`` by inserting a space after their first character."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def render_per_participant(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows once per participant, as identified by ``role``.

    Returns (conv_id, assistant, part, n_turns, text, loss_spans). Each loss span is a half-open
    range of code points covering one assistant message and its closing marker. Long dialogues are
    split into parts of ``turns_per_part`` turns, numbered from 0, with no gaps or overlap.

    System turns keep their role and do not count as a participant; a system-only dialogue is
    rendered once, with a null ``assistant``. Null roles become "unknown", null texts become empty
    strings, and null ids are grouped into one dialogue. Texts are never truncated. Turns are sorted
    by turn number (nulls last), speaker and text hash. Exact duplicates are dropped. Other columns
    are ignored, and empty input produces empty output.
    """
    turns = conversations.select(
        F.struct("conv_id").alias("dialogue"),
        F.struct(
            F.isnull("turn").alias("unnumbered"),
            "turn",
            F.coalesce("role", F.lit(UNKNOWN_SPEAKER)).alias("speaker"),
            F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"),
        ).alias("place"),
        template.defused(F.coalesce("text", F.lit(""))).alias("text"),
    )
    part_lookup = _split_long_dialogues(
        turns.select("dialogue", "place"), turns_per_part
    )
    parts = (
        lookup_join(turns, part_lookup, on=["dialogue", "place"], how="left")
        .groupBy("dialogue", F.zeroifnull("part").alias("part"))
        .agg(F.sort_array(F.collect_set(F.struct("place", "text"))).alias("turns"))
    )

    # A single-part dialogue has all its speakers in one row; multi-part dialogues need a lookup.
    speakers = part_lookup.selectExpr("dialogue", "place.speaker AS listed").distinct()
    speakers = materialize(speakers.filter(F.col("listed") != SYSTEM_ROLE))
    part_speakers = F.array_remove(F.array_distinct("turns.place.speaker"), SYSTEM_ROLE)
    assistant = F.explode_outer(
        F.when(F.isnull("listed"), part_speakers).otherwise(F.array("listed"))
    )
    examples = lookup_join(parts, speakers, ["dialogue"], "left").withColumn(
        "assistant", assistant
    )
    return examples.withColumn("pieces", _render_turns(template)).select(
        "dialogue.conv_id",
        "assistant",
        "part",
        F.size("pieces").alias("n_turns"),
        F.array_join("pieces.text", "").alias("text"),
        _loss_spans("pieces").alias("loss_spans"),
    )


def _split_long_dialogues(turn_keys: DataFrame, turns_per_part: int) -> DataFrame:
    """Return (dialogue, place, part) for multi-part dialogues, numbering turns by a range sort."""
    turn_counts = turn_keys.groupBy("dialogue").count()
    long_dialogues = materialize(
        turn_counts.filter(F.col("count") > turns_per_part).select("dialogue")
    )
    keys_to_split = lookup_join(
        turn_keys, long_dialogues, on=["dialogue"], how="left_semi"
    ).distinct()
    numbered, _ = add_row_numbers(keys_to_split, ["dialogue", "place"], "number")
    offsets = materialize(
        numbered.groupBy("dialogue").agg(F.min("number").alias("first"))
    )
    part = F.expr(f"(number - first) DIV {turns_per_part} AS part")
    with_offsets = lookup_join(numbered, offsets, on=["dialogue"])
    return materialize(with_offsets.select("dialogue", "place", part))


def _render_turns(template: ChatTemplate) -> Column:
    """Render each turn as a struct of its ``text`` and its loss span length, ``learnt``.

    The span ends just before the trailing newline. ``learnt`` is null for non-assistant turns.
    """
    closing = F.lit(template.closing)
    newline = F.lit("\n")

    def render_turn(turn: Column) -> Column:
        speaker = turn["place"]["speaker"]
        is_assistant = speaker == F.col("assistant")
        name = template.defused(F.regexp_replace(speaker, r"\s", "_"))
        header = (
            F.when(is_assistant, "assistant")
            .when(speaker == SYSTEM_ROLE, SYSTEM_ROLE)
            .otherwise(F.concat(F.lit(template.user_header), name))
        )
        text = F.concat(
            F.lit(template.opening), header, newline, turn["text"], closing, newline
        )
        loss_length = F.when(
            is_assistant, F.length(turn["text"]) + len(template.closing)
        )
        return F.struct(text.alias("text"), loss_length.alias("learnt"))

    return F.transform("turns", render_turn)


def _loss_spans(turns_column: str) -> Column:
    def append_span(spans: Column, turn: Column) -> Column:
        previous_end = F.coalesce(F.try_element_at(spans, F.lit(-1))["end"], F.lit(-1))
        end = previous_end + F.length(turn["text"])
        start = end - turn["learnt"]
        return F.array_append(spans, F.struct(start.alias("start"), end.alias("end")))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.filter(
        F.aggregate(turns_column, empty_spans, append_span),
        lambda span: span["start"].isNotNull(),
    )
