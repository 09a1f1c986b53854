"""Convert conversations with any number of speakers into training examples, one per speaker's perspective.

In each perspective, that speaker's turns take the assistant role and are the only ones trained on, while
all other participants are named users. Everything runs inside the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.columns import text_or_empty
from clickloom.operators.skew import skew_join
from clickloom.sources.scratch import ScratchSpace

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
TURNS_PER_PART = 256

_MAX_LONG = 2**63 - 1
_PART_KEYS = ["conv_id", "from_turn", "slice"]


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: `begin`, the role, a newline, the text, `end` and another newline."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    assistant: str = "assistant"
    named_user: str = "user name="

    def defuse(self, text: Column) -> Column:
        """Escape any markers in `text` by inserting a space, so that they cannot be parsed as turn boundaries."""
        for marker in (self.begin, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text


def render_perspectives(
    turns_df: DataFrame,
    speaker_column: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation in `turns_df` (`conv_id`, `turn`, a speaker column, `text`) once per participant.

    Returns `conv_id`, `perspective`, `from_turn`, `slice`, `n_turns`, `text` and `mask`. The loss mask lists
    the `start` and `end` (zero-based code point offsets, end exclusive) of each of the participant's
    messages, including its end marker.

    To bound row size, a conversation is split into parts at turn numbers that are multiples of
    `turns_per_part`, and split further where many rows share a turn number. Concatenating a perspective's
    parts, ordered by `from_turn` and `slice`, gives the full conversation.

    The speaker "system" keeps that role in all perspectives and has none of its own, so a conversation with
    only system turns produces no rows. A null speaker becomes "unknown", null text becomes empty and a null
    turn number sorts last. Ties on turn number are broken by a content hash, rows are deduplicated,
    and rows with a null `conv_id` are dropped.
    """
    if turns_per_part < 1:
        raise ValueError(f"a part needs at least one turn, not {turns_per_part}")
    messages_df = turns_df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_LONG)).alias("turn"),
        F.coalesce(F.col(speaker_column).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        text_or_empty("text").alias("text"),
    )
    messages_df = _with_part_keys(
        messages_df.withColumn(
            "tie", F.shiftrightunsigned(F.xxhash64("speaker", "text"), 33)
        ),
        turns_per_part,
    )
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", "tie", "speaker", "text"))
    )
    parts_df = messages_df.groupBy(*_PART_KEYS).agg(sorted_turns.alias("turns"))
    speakers_df = (
        messages_df.filter(F.col("speaker") != SYSTEM)
        .select("conv_id", F.col("speaker").alias("perspective"))
        .distinct()
    )
    # Build perspectives from the keys only, then join them to the parts, so the text is shuffled only once.
    perspectives_df = skew_join(
        messages_df.select(*_PART_KEYS).distinct(), speakers_df, "conv_id"
    )
    return _render_turns(parts_df.join(perspectives_df, _PART_KEYS), template)


def _with_part_keys(messages_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add `from_turn` and `slice`. Oversized parts are split by turn number and by ranges of the `tie` hash."""
    messages_df = messages_df.withColumn(
        "from_turn", F.col("turn") - F.pmod("turn", F.lit(turns_per_part))
    )
    slice_counts_df = messages_df.groupBy("conv_id", "from_turn").agg(
        F.ceil(F.count("*") / turns_per_part).alias("slices")
    )
    with ScratchSpace(messages_df.sparkSession, "crowded-turns") as scratch:
        oversized_df, oversized_count = scratch.store_and_count(
            slice_counts_df.filter(F.col("slices") > 1)
        )
        if not oversized_count:
            return messages_df.withColumn("slice", F.lit(0).cast("long"))
        joined_df = skew_join(
            messages_df, scratch.keep(oversized_df), ["conv_id", "from_turn"], "left"
        )
    return joined_df.withColumns(
        {
            "from_turn": F.nvl2("slices", "turn", "from_turn"),
            "slice": F.shiftright(F.col("tie") * F.coalesce("slices", F.lit(1)), 31),
        }
    )


def _render_turns(perspectives_df: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        is_assistant = turn.speaker == F.col("perspective")
        user_role = F.concat(
            F.lit(template.named_user),
            template.defuse(F.regexp_replace(turn.speaker, r"\s", "_")),
        )
        role = (
            F.when(is_assistant, template.assistant)
            .when(turn.speaker == SYSTEM, SYSTEM)
            .otherwise(user_role)
        )
        header = F.concat(F.lit(template.begin), role, F.lit("\n"))
        body = F.concat(template.defuse(turn.text), F.lit(template.end))
        return F.struct(
            header.alias("head"), body.alias("body"), is_assistant.alias("is_own")
        )

    def add_span(acc: Column, turn: Column) -> Column:
        start = acc.length + F.length(turn.head)
        end = start + F.length(turn.body)
        updated_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        return F.struct(
            (end + 1).alias("length"),
            F.when(turn.is_own, updated_spans).otherwise(acc.spans).alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start:long,end:long>>")
    initial_acc = F.struct(
        F.lit(0).cast("long").alias("length"), empty_spans.alias("spans")
    )
    return perspectives_df.withColumn(
        "turns", F.transform("turns", render_turn)
    ).select(
        "conv_id",
        "perspective",
        "from_turn",
        "slice",
        F.size("turns").alias("n_turns"),
        F.concat_ws(
            "",
            F.transform(
                "turns", lambda turn: F.concat(turn.head, turn.body, F.lit("\n"))
            ),
        ).alias("text"),
        F.aggregate("turns", initial_acc, add_span, lambda acc: acc.spans).alias(
            "mask"
        ),
    )
