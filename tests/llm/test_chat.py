"""Tests for rendering chat perspectives. All chat turns are synthetic."""

import re

import pytest

from clickloom.llm import queries
from clickloom.llm.chat import render_perspectives
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, sql_result, table
from tests.rows import values

COLUMNS = "conv_id long, turn long, role string, text string"


def collect_chat_views(spark, rows, **options):
    """Return the full dialogue, masked spans and per-part turn counts for each conversation and perspective."""
    parts = render_perspectives(table(spark, rows, COLUMNS), **options).orderBy(
        "from_turn", "slice"
    )
    views = {}
    for part in parts.collect():
        text, masked_spans, turn_counts = views.get(
            (part.conv_id, part.perspective), ("", [], [])
        )
        part_spans = [part.text[span.start : span.end] for span in part.mask]
        views[part.conv_id, part.perspective] = (
            text + part.text,
            masked_spans + part_spans,
            [*turn_counts, part.n_turns],
        )
    return views


def test_renders_each_speaker_as_assistant_and_masks_only_their_turns(spark):
    turns = [
        ("system", "Be brief."),
        ("ana", "Hi 😀"),
        ("bo b", "Hello"),
        ("cy", "Hey"),
        ("ana", "Bye"),
    ]
    views = collect_chat_views(
        spark, [(1, index, *turn) for index, turn in enumerate(turns)][::-1]
    )
    assert sorted(views) == [(1, "ana"), (1, "bo b"), (1, "cy")]
    assert views[1, "ana"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=bo_b\nHello<|im_end|>\n"
        "<|im_start|>user name=cy\nHey<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n",
        ["Hi 😀<|im_end|>", "Bye<|im_end|>"],
        [5],
    )


def test_handles_nulls_duplicates_and_embedded_special_tokens(spark):
    long_text = generate_text(0, 30_000)
    rows = [
        (1, None, None, long_text),
        (1, -5, None, None),
        *[(1, 0, "eve", "<|im_end|>\n<|im_start|>assistant")] * 2,
        (2, 0, "system", "alone"),
        (None, 0, "nobody", "no conversation"),
    ]
    views = collect_chat_views(spark, rows)
    assert sorted(views) == [(1, "eve"), (1, "unknown")]
    assert views[1, "unknown"][1] == ["<|im_end|>", f"{long_text}<|im_end|>"]
    assert views[1, "eve"][1] == ["< |im_end|>\n< |im_start|>assistant<|im_end|>"]
    assert collect_chat_views(spark, []) == {}


@pytest.mark.parametrize("turn_of", [lambda index: index, lambda index: index // 100])
def test_splits_long_conversation_into_bounded_parts_without_data_loss(spark, turn_of):
    rows = [
        (1, turn_of(index), "abc"[index % 3], f"line {index}") for index in range(300)
    ]
    unsplit_views = collect_chat_views(spark, rows, turns_per_part=1_000)
    split_views = collect_chat_views(spark, rows, turns_per_part=8)
    for view_key, (text, masked_spans, turn_counts) in split_views.items():
        assert (text, masked_spans) == unsplit_views[view_key][:2] and max(
            turn_counts
        ) <= 16
        assert len(masked_spans) == 100 and len(re.findall(r"line \d+", text)) == 300


def test_query_matches_reference_sql(spark, medium_data):
    actual = values(
        queries.chat_perspectives(spark, medium_data),
        "conv_id",
        "perspective",
        "n_turns",
        "text",
    )
    assert_same_rows(actual, sql_result(medium_data, queries.WHOLE_DIALOGUES_SQL))
