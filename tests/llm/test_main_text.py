"""Tests for main text extraction. All pages, including the malformed markup, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import queries
from clickloom.llm.main_text import (
    Label,
    extract_main_text,
    propagate_labels,
    extract_page_text,
)
from tests.llm.corpus import table
from tests.rows import values

FIRST_PARAGRAPH = (
    "The river rose in the night and by the morning it was over the road, so the town was cut off. "
    * 2
    + "Wet."
)
SECOND_PARAGRAPH = (
    "It is not the first time that this has happened, and the people of the town are used to it now. "
    * 2
    + "Dry."
)
COOKIE_NOTICE = (
    "We use cookies to give you the best service, and by going on you agree to the terms of this site. "
    * 2
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'
HTML_FRAGMENTS = [
    "<",
    ">",
    "</",
    "<p>",
    "<article>",
    "<![",
    "<!--",
    "<?",
    "&#",
    '"',
    "a",
    " ",
    "9" * 5000,
]


def test_page_without_semantic_markup_is_classified_by_text():
    page = (
        f"<div>{MENU}</div><div>Tuesday</div><h1>Flood</h1><div>{FIRST_PARAGRAPH}</div><div>Nobody hurt.</div><div>{SECOND_PARAGRAPH}</div>"
        f"<div>Print</div><div>{'cheap flights hotels insurance loans ' * 4}</div><div><a href=/more>{COOKIE_NOTICE}</a></div>"
    )
    assert (
        extract_page_text(page)
        == f"Flood {FIRST_PARAGRAPH} Nobody hurt. {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}>{COOKIE_NOTICE}</{tag}>"
            for tag in ("nav", "aside", "footer", "form", "script", "style", "noscript")
        ),
        *(
            f"<div {attr}><p>{COOKIE_NOTICE}</div>"
            for attr in ('class="x cookie-bar"', "id=userComments", "role=dialog")
        ),
        f"<div hidden>{COOKIE_NOTICE}</div>",
        f"<section id=comments><article><p>{COOKIE_NOTICE}</p></article></section>",
        f"<!-- <p>{COOKIE_NOTICE}</p> -->",
    ],
)
def test_removes_boilerplate_that_resembles_prose(furniture):
    for tag in ("article", "div"):
        page = f'<body class="has-sidebar">{furniture}<{tag}><p>{FIRST_PARAGRAPH}</p>{furniture}<p>{SECOND_PARAGRAPH}</p></{tag}>'
        assert extract_page_text(page) == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


def test_keeps_tables_and_short_lines_in_article_and_drops_outside_prose():
    table_row = "<table><tr><td>12<td>34</table>"
    article = (
        f"<header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}{MENU}{table_row}<p>End."
    )
    assert (
        extract_page_text(f"<div>{COOKIE_NOTICE}</div><article>{article}</article>")
        == f"Flood {FIRST_PARAGRAPH} 12 34 End."
    )


@pytest.mark.parametrize(
    ("teaser", "count"),
    [(SECOND_PARAGRAPH[:120], 3), (SECOND_PARAGRAPH[:120], 40), (SECOND_PARAGRAPH, 3)],
)
def test_teasers_in_article_tags_do_not_replace_untagged_main_content(teaser, count):
    page = f"<div>{f'<p>{FIRST_PARAGRAPH}</p>' * 15}</div>{f'<article>{teaser}</article>' * count}"
    assert extract_page_text(page).startswith(" ".join([FIRST_PARAGRAPH] * 15))


def test_keeps_short_leading_and_trailing_paragraphs_in_content_container():
    page = f"<div class=header><p>{COOKIE_NOTICE}</div><div><p>Early.<p>{FIRST_PARAGRAPH}<ul><li>Late.</ul></div><div><p>Print</div>"
    assert extract_page_text(page) == f"Early. {FIRST_PARAGRAPH} Late."


def test_wrapper_and_topic_classes_do_not_mark_article_as_boilerplate():
    assert (
        extract_page_text(
            f'<div class=content-sidebar-wrap><main><article class="tag-social"><p>{FIRST_PARAGRAPH}'
        )
        == FIRST_PARAGRAPH
    )


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<article><p> a&amp;b &lt;p&gt;\n\t&#xe9;&#233;&eacute;&nbsp; in<b>side</b><br>next<p>&amp;amp; &am"
    assert extract_page_text(page) == "a&b <p> ééé inside next &amp; &am"


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ("GSG", "GGG"),
        ("GSB", "GBB"),
        ("SG", "BG"),
        ("GSNSB", "GGGBB"),
        ("BNB", "BBB"),
        ("", ""),
    ],
)
def test_ambiguous_blocks_inherit_labels_from_nearest_classified_neighbours(
    before, after
):
    labels = {label.name[0]: label for label in Label}
    assert propagate_labels([labels[letter] for letter in before], Label.BAD) == [
        labels[letter] for letter in after
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_returns_one_row_per_input_row(spark):
    deeply_nested_page = "<article>" + "<div><p>word" * 20_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (2, "u", ""),
        (None, "v", "<main>cut <a hre"),
        (3, "w", deeply_nested_page),
    ]
    for input_rows, expected_texts in (
        (rows, ["", "", "", "cut", " ".join(["word"] * 20_000)]),
        ([], []),
    ):
        actual = extract_main_text(
            table(spark, input_rows, "page_id long, url string, html string")
        ).collect()
        assert actual == [
            (page_id, url, text)
            for (page_id, url, _), text in zip(input_rows, expected_texts)
        ]


def test_query_returns_exact_article_text(spark, medium_data):
    def extract_article(page):
        inner_html = re.search(r"<article>(.*?)(</article>|\Z)", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub(r"<[^>]*>", " ", inner_html)).split())

    pages = values(queries.read_corpus(spark, medium_data, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert values(queries.page_texts(spark, medium_data)) == expected
