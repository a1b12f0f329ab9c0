"""Parse an HTML page into text blocks, each with its DOM position and page zone."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

from fundtrail.llm.html_zones import (
    ADVERT_WORDS,
    HEADINGS,
    Box,
    Passage,
    assign_box_zones,
)

# Tag categories: void elements, elements never rendered as page text, and inline elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_INLINE_TAGS = _NON_CONTENT_TAGS | frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr picture q ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
# Elements that are implicitly closed by the next start tag of the same type.
_AUTO_CLOSING_TAGS = frozenset("a dd dt li option p td th tr".split())
# On these elements, the name `header` means a section or table header rather than the page header.
_CAPTION_TAGS = HEADINGS | {"th", "thead", "tr"}

# Modifiers such as `has-sidebar` or `comments-open` describe an element's state, not its role.
_QUALIFIER = re.compile(
    r"\b(?:(?:has|with|without|no|tag|category)[-_]\S*|comments[-_](?:open|closed|enabled))"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """A run of text between block-level tags. `parent` and `grandparent` index its element's ancestors."""

    text: str
    link_share: float
    tag: str
    zone: int
    parent: int
    grandparent: int


class _Element(NamedTuple):
    tag: str
    box: int
    in_link: bool
    unseen: bool


def extract_text_blocks(html: str) -> list[Block]:
    """Split possibly malformed HTML into text blocks, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    # Browsers treat `<![` as the start of a comment, but HTMLParser rejects some of these sections.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    boxes = parser.boxes
    zones = assign_box_zones(parser.boxes, parser.passages)
    return [
        Block(
            text,
            link_density,
            boxes[box].tag,
            zones[box],
            boxes[box].parent,
            boxes[boxes[box].parent].parent,
        )
        for text, link_density, box in parser.passages
    ]


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.boxes = [Box("", frozenset(), 0)]
        self.passages: list[Passage] = []
        self._path = [_Element("", 0, False, False)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _INLINE_TAGS and not self._path[-1].unseen:
            self.end_block()
            if self._block_tag() == "p":
                self.handle_endtag("p")
        if tag in _AUTO_CLOSING_TAGS and tag in (self._path[-1].tag, self._block_tag()):
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self._path.append(self._child(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and not self._path[-1].unseen:
            self.end_block()
        while self._open[tag]:
            element = self._path[-1]
            if element.tag == self._block_tag() and not element.unseen:
                self.end_block()
            self._open[self._path.pop().tag] -= 1
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._path[-1]
        if not element.unseen:
            self._parts.append(data)
            if element.in_link:
                self._link_chars += len(data.strip())

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            self.passages.append(
                Passage(
                    text, min(self._link_chars / len(text), 1.0), self._path[-1].box
                )
            )
        self._parts, self._link_chars = [], 0

    def _block_tag(self) -> str:
        return self.boxes[self._path[-1].box].tag

    def _child(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._path[-1]
        words = _name_words(tag, attributes)
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        hidden = parent.unseen or tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        if tag in _INLINE_TAGS:
            return _Element(
                tag, parent.box, in_link, hidden or not words.isdisjoint(ADVERT_WORDS)
            )
        self.boxes.append(Box(tag, words, parent.box))
        return _Element(tag, len(self.boxes) - 1, in_link, hidden)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE.search(style))


def _name_words(tag: str, attributes: dict[str, str | None]) -> frozenset[str]:
    # Ignore heading IDs, which are link anchors generated from the heading text.
    keys = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
    names = [name for key in keys if (name := attributes.get(key))]
    if not names or tag in ("html", "body", "main"):
        return frozenset()
    words = frozenset(
        word.lower() for word in _NAME_WORD.findall(_QUALIFIER.sub("", " ".join(names)))
    )
    return words - {"header"} if tag in _CAPTION_TAGS else words
