"""Split an HTML page into text blocks, each annotated with its markup context."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that begin and end a block.
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul".split()
)

# Elements that group paragraphs into a container.
CONTAINER_TAGS = frozenset("div section td".split())

# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is not readable page text.
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Elements, ARIA roles and class or id words that indicate boilerplate around the main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sidebar signup social sponsor sponsored subscribe".split()
)

# Words indicating that a class describes a layout or topic ("has-sidebar", "tag-social") rather than the element itself.
MODIFIER_WORDS = frozenset("category has no tag with without".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{64,};?")
_TRUNCATED_TAG = re.compile(r"</?[A-Za-z!]")


class BlockContext(NamedTuple):
    """Context that text inherits from its enclosing elements. `tag` is its block's tag and `box` its container's id."""

    unread: bool = False
    furniture: bool = False
    article: bool = False
    link: bool = False
    form: bool = False
    tag: str = ""
    box: int | None = None


@dataclass
class Block:
    text: str
    link_density: float
    setting: BlockContext


def split_blocks(html: str) -> list[Block]:
    """Return non-empty text blocks in document order, with character references decoded and whitespace collapsed."""
    truncated_tag = _TRUNCATED_TAG.search(html, html.rfind(">") + 1)
    html = _OVERLONG_CHAR_REF.sub(
        "\N{REPLACEMENT CHARACTER}",
        html[: truncated_tag.start()] if truncated_tag else html,
    )
    splitter = _BlockSplitter()
    # Browsers treat a marked section as a comment, whereas HTMLParser fails on one it does not recognize.
    splitter.feed(html.replace("<![", "<! ["))
    splitter.close()
    splitter.end_block()
    return splitter.blocks


def _get_boilerplate_markers(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return an element's boilerplate markers. Classes and ids of top-level elements describe the page and are ignored."""
    markers = {tag} & BOILERPLATE_TAGS | {attributes.get("role")} & BOILERPLATE_ROLES
    if attributes and tag not in ("html", "body", "main"):
        for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
            words = {word.lower() for word in _NAME_WORD.findall(name)}
            if MODIFIER_WORDS.isdisjoint(words):
                markers |= words & BOILERPLATE_WORDS
    return markers


def _get_child_context(
    parent: BlockContext, tag: str, attributes: dict[str, str], element_index: int
) -> BlockContext:
    """Derive an element's context from its parent. An article's header holds the headline, so it is not boilerplate."""
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    is_main = tag == "main" or attributes.get("role") == "main"
    is_boilerplate = bool(
        _get_boilerplate_markers(tag, attributes)
        - ({"header"} if parent.article else set())
    )
    return BlockContext(
        unread=parent.unread or is_hidden or tag in IGNORED_TAGS,
        furniture=(parent.furniture or is_boilerplate) and not is_main,
        article=parent.article or is_main or tag == "article",
        link=parent.link or (tag == "a" and "href" in attributes),
        form=parent.form or tag == "form",
        tag=tag if tag in BLOCK_TAGS else parent.tag,
        box=element_index if tag in CONTAINER_TAGS else parent.box,
    )


class _BlockSplitter(HTMLParser):
    """Lenient block parser: an end tag also closes any unclosed descendants, and unmatched end tags are ignored."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open: list[tuple[str, BlockContext]] = [("", BlockContext())]
        self._open_counts: Counter[str] = Counter()
        self._numbers = count()
        self._pieces: list[str] = []
        self._linked_chars = 0
        self._block_setting: BlockContext | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self._close("p")
        if tag == "a" or (
            tag in ("li", "dd", "dt", "td", "th") and self._open[-1][0] == tag
        ):
            self._close(tag)
        if tag == "br":
            self._pieces.append(" ")
        if tag not in VOID_TAGS:
            attributes = {name: value or "" for name, value in attrs}
            self._open.append(
                (
                    tag,
                    _get_child_context(
                        self._open[-1][1], tag, attributes, next(self._numbers)
                    ),
                )
            )
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        context = self._open[-1][1]
        if context.unread:
            return
        if not data.isspace():
            if (
                self._block_setting
                and self._block_setting.furniture != context.furniture
            ):
                self.end_block()
            self._block_setting = self._block_setting or context
            self._linked_chars += len(" ".join(data.split())) if context.link else 0
        self._pieces.append(data)

    def end_block(self) -> None:
        if self._block_setting and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(text, self._linked_chars / len(text), self._block_setting)
            )
        self._pieces, self._linked_chars, self._block_setting = [], 0, None

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open_counts[tag] and closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._open_counts[closed_tag] -= 1
