"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently, using its stop word density, length, link density
and enclosing elements. Short and borderline blocks are left undecided. In the second pass, they
inherit their label from the nearest decided blocks on either side
(based on Pomikálek, "Removing boilerplate and duplicate content from web corpora", 2011).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.columns import text_or_empty
from clickloom.llm.html_blocks import CONTAINER_TAGS, HEADINGS, Block, split_blocks
from clickloom.llm.tasks import Columns, map_texts

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or that the they this to was we with you
    als auch auf aus das dem den der des die ein eine er es für im ist mit nach nicht sich sie sind und von wie zu
    au aux avec ce dans de des du elle en est et il la le les ne nous par pas plus pour que qui se sont sur un une
    al como con del el está las lo los más no para pero por su sus una y ya
    """.split())


class Label(Enum):
    GOOD = auto()
    BAD = auto()
    NEARLY_GOOD = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in characters; densities are fractions of words or characters."""

    short_length: int = 70
    long_length: int = 150
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    link_density: float = 0.3
    link_density_in_article: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return each page's `page_id`, `url` and main `text`, extracted from its full `html` without a shuffle.

    Each input row produces one output row, including duplicates and rows with a null id. The text is empty if the
    HTML is null or has no main text. Malformed markup is parsed on a best-effort basis and never raises an error.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        return (
            batch["page_id"],
            batch["url"],
            [extract_page_text(html, rules) for html in batch["text"].to_pylist()],
        )

    html_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html").alias("text"),
    )
    return map_texts(html_df, extract_batch, "page_id long, url string, text string")


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of a page's `GOOD` blocks, joined by single spaces.

    The boundaries of a marked-up article count as `GOOD` neighbours, as do those of a run of paragraphs
    whose container has a `GOOD` paragraph. All other boundaries count as `BAD`. Text outside marked-up
    articles is dropped only if the articles contain most of the selected text. Teasers have no block
    labelled `GOOD` in the first pass, so they never trigger this, however many there are.
    """
    blocks = _remove_boilerplate(split_blocks(html))
    labelled_blocks = [(block, classify_block(block, rules)) for block in blocks]
    good_containers = {
        _get_paragraph_container(block)
        for block, label in labelled_blocks
        if label is Label.GOOD
    } - {None}

    def get_boundary_label(pair: tuple[Block, Label]) -> Label:
        return (
            Label.GOOD
            if pair[0].setting.article
            or _get_paragraph_container(pair[0]) in good_containers
            else Label.BAD
        )

    good_blocks: list[Block] = []
    for boundary_label, group in groupby(labelled_blocks, get_boundary_label):
        group_blocks, labels = zip(*group)
        good_blocks += [
            block
            for block, label in zip(
                group_blocks, propagate_labels(labels, boundary_label)
            )
            if label is Label.GOOD
        ]
    article_blocks = [block for block in good_blocks if block.setting.article]
    has_prose = any(
        block.setting.article and label is Label.GOOD
        for block, label in labelled_blocks
    )
    return " ".join(
        block.text
        for block in (
            article_blocks
            if has_prose
            and 2 * _total_text_length(article_blocks) > _total_text_length(good_blocks)
            else good_blocks
        )
    )


def classify_block(block: Block, rules: BlockRules) -> Label:
    """Assign a first-pass label. Non-prose blocks in an article stay undecided, as they may be tables or code."""
    context, length = block.setting, len(block.text)
    max_link_density = (
        rules.link_density_in_article if context.article else rules.link_density
    )
    if context.furniture or block.link_density > max_link_density:
        return Label.BAD
    if context.tag in HEADINGS:
        return Label.NEARLY_GOOD
    if length < rules.short_length:
        return (
            Label.NEARLY_GOOD
            if context.article and not block.link_density
            else Label.SHORT
        )
    words = block.text.lower().replace(",", " ").replace(".", " ").split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / max(len(words), 1)
    if stop_density >= rules.high_stop_density and length >= rules.long_length:
        return Label.GOOD
    if stop_density >= rules.low_stop_density or context.article:
        return Label.NEARLY_GOOD
    return Label.BAD if length >= rules.long_length else Label.SHORT


def propagate_labels(labels: Sequence[Label], boundary_label: Label) -> list[Label]:
    """Resolve undecided labels in the second pass, using `boundary_label` as the neighbour beyond each end.

    A `NEARLY_GOOD` block becomes `GOOD` if the nearest decided block on either side is `GOOD`. Once those are
    resolved, a `SHORT` block becomes `GOOD` if the nearest decided blocks on both sides are `GOOD`.
    """
    for undecided_label, rule in ((Label.NEARLY_GOOD, any), (Label.SHORT, all)):
        neighbour_flags = zip(
            _nearest_is_good(labels, boundary_label),
            _nearest_is_good(labels[::-1], boundary_label)[::-1],
        )
        inherited_labels = [
            Label.GOOD if rule(flags) else Label.BAD for flags in neighbour_flags
        ]
        labels = [
            inherited if label is undecided_label else label
            for label, inherited in zip(labels, inherited_labels)
        ]
    return labels


def _nearest_is_good(labels: Sequence[Label], boundary_label: Label) -> list[bool]:
    """Return, for each block, whether the nearest preceding decided block is `GOOD`."""
    preceding_labels = accumulate(
        labels[:-1],
        lambda previous, current: (
            current if current in (Label.GOOD, Label.BAD) else previous
        ),
        initial=boundary_label,
    )
    return [label is Label.GOOD for label in preceding_labels]


def _get_paragraph_container(block: Block) -> int | None:
    """Return the container of a paragraph, heading or list item, or None for boilerplate and bare container text."""
    return (
        None
        if block.setting.tag in CONTAINER_TAGS or block.setting.furniture
        else block.setting.box
    )


def _remove_boilerplate(blocks: list[Block]) -> list[Block]:
    """Remove forms and in-article boilerplate, which should not influence the labels of neighbouring blocks.

    A form that contains nearly all of the page's text is treated as a page wrapper and kept.
    """
    has_wrapper_form = _total_text_length(
        [block for block in blocks if block.setting.form]
    ) > 0.9 * _total_text_length(blocks)
    return [
        block
        for block in blocks
        if (has_wrapper_form or not block.setting.form)
        and not (block.setting.furniture and block.setting.article)
    ]


def _total_text_length(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)
