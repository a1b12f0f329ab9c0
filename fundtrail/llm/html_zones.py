"""Segment a page into content and boilerplate zones based on its markup and structure.

Tags, classes, IDs and roles are trusted unless the distribution of non-link text contradicts them. Zones are
only one signal: the final labelling also considers each block's text features and its neighbours.
"""

from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

# The first four are in ascending order of content confidence. STORY is an article inferred from page structure.
UNMARKED, MAIN, STORY, ARTICLE, FORM, FURNITURE = range(6)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LINK_DENSITY_THRESHOLD = 0.8

_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_ZONE_TAGS = {"article": ARTICLE, "form": FORM, "main": MAIN} | dict.fromkeys(
    _BOILERPLATE_TAGS, FURNITURE
)

# Keywords in class, id and role attributes that indicate boilerplate or main content.
ADVERT_WORDS = frozenset("ad ads advert advertisement sponsor sponsored".split())
_BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sidebar social subscribe widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_MAIN_WORDS = _ARTICLE_WORDS | {"content", "main"}

# STORY thresholds: minimum share of the non-link text outside boilerplate, and maximum share of link blocks.
_STORY_PROSE, _STORY_LINKS = 0.25, 0.25
_PARAGRAPH_CHARS = 80


class Box(NamedTuple):
    """A block-level element and its class, id and role `words`. Boxes are indexed in page order; 0 is the root."""

    tag: str
    words: frozenset[str]
    parent: int


class Passage(NamedTuple):
    """A run of text directly inside the element at index `box`."""

    text: str
    link_share: float
    box: int

    @property
    def prose(self) -> float:
        return len(self.text) * (1 - self.link_share)

    @property
    def is_link(self) -> bool:
        return self.link_share > LINK_DENSITY_THRESHOLD


def assign_box_zones(boxes: list[Box], passages: list[Passage]) -> list[int]:
    """Return the zone of each box. Runs in time linear in page size, regardless of nesting depth."""
    layout = _Layout(boxes, passages)
    declared_zones = list(map(_declared_zone, boxes))
    for wrapper in layout.wrappers(declared_zones):
        declared_zones[wrapper] = _ZONE_TAGS.get(boxes[wrapper].tag, UNMARKED)
    for teaser in layout.teasers(declared_zones):
        declared_zones[teaser] = FURNITURE
    if (story := layout.story(declared_zones)) is not None:
        declared_zones[story] = max(declared_zones[story], STORY)
    return layout.inherit(declared_zones)


class _Layout:
    def __init__(self, boxes: list[Box], passages: list[Passage]):
        self._boxes, self._passages = boxes, passages
        self._prose = self._sum_within(
            (passage.box, passage.prose) for passage in passages
        )
        self._blocks = self._sum_within((passage.box, 1) for passage in passages)
        # Skip single-block wrappers: a block's container is the nearest enclosing box with multiple blocks.
        self._holders = [0] * len(boxes)
        for i, box in enumerate(boxes):
            self._holders[i] = i if self._blocks[i] > 1 else self._holders[box.parent]

    def inherit(self, declared_zones: list[int]) -> list[int]:
        """Propagate declared zones down the tree. An article's header is boilerplate, except for its headings."""
        zones, heading_zones = [UNMARKED], [UNMARKED]
        for box, declared_zone in zip(self._boxes[1:], declared_zones[1:]):
            parent_zone = (heading_zones if box.tag in HEADINGS else zones)[box.parent]
            zones.append(_resolve_nested_zone(parent_zone, declared_zone, box.tag))
            heading_zones.append(
                max(parent_zone, MAIN)
                if _is_article_header(box, parent_zone)
                else zones[-1]
            )
        return zones

    def wrappers(self, declared_zones: list[int]) -> list[int]:
        """Find boxes with most of the non-link text and an h1 in main content; their class names are unreliable."""
        h1_counts = self._sum_within(
            (passage.box, 1) for passage in self._passages if self._tag(passage) == "h1"
        )
        main_boxes = (
            i
            for i, box in enumerate(self._boxes)
            if box.tag == "article" or declared_zones[i] == MAIN
        )
        main_h1_counts = self._sum_within((i, h1_counts[i]) for i in main_boxes)
        return [
            i
            for i, n_chars in enumerate(self._prose)
            if main_h1_counts[i] and 2 * n_chars > self._prose[0]
        ]

    def teasers(self, declared_zones: list[int]) -> list[int]:
        """Find articles with only linked headings and under half the non-link text of the largest container."""
        headings = [
            passage for passage in self._passages if self._tag(passage) in HEADINGS
        ]
        if not any(heading.is_link for heading in headings):
            return []
        heading_counts = self._sum_within((heading.box, 1) for heading in headings)
        link_counts = self._sum_within(
            (heading.box, heading.is_link) for heading in headings
        )
        max_chars = max(
            self._held_prose(self._candidates(self.inherit(declared_zones))).values(),
            default=0,
        )
        articles = (i for i, zone in enumerate(declared_zones) if zone == ARTICLE)
        return [
            i
            for i in articles
            if 0 < link_counts[i] == heading_counts[i]
            and 2 * self._prose[i] < max_chars
        ]

    def story(self, declared_zones: list[int]) -> int | None:
        """If the page has no article, find the smallest box enclosing its title and body paragraphs."""
        zones = self.inherit(declared_zones)
        candidates = self._candidates(zones)
        title_boxes = [
            passage.box
            for passage in candidates
            if self._tag(passage) == "h1" and not passage.is_link
        ]
        if not title_boxes or any(
            zones[passage.box] == ARTICLE for passage in candidates
        ):
            return None
        container_chars = self._held_prose(candidates)
        largest_container = max(container_chars, key=container_chars.get)
        core = self._common_box([*title_boxes, largest_container])
        paragraphs = Counter(
            self._holders[passage.box]
            for passage in candidates
            if passage.prose >= _PARAGRAPH_CHARS
        )
        continuations = (
            box
            for box, n in paragraphs.items()
            if box > core and n > 1 and n == self._blocks[box]
        )
        story = self._common_box([core, *continuations])

        n_links = self._sum_within(
            (passage.box, passage.is_link) for passage in candidates
        )[story]
        is_eligible = (
            self._blocks[story] < self._blocks[0]
            and n_links <= _STORY_LINKS * self._blocks[story]
        )
        return (
            story
            if is_eligible
            and self._prose[story] >= _STORY_PROSE * container_chars.total()
            else None
        )

    def _tag(self, passage: Passage) -> str:
        return self._boxes[passage.box].tag

    def _candidates(self, zones: list[int]) -> list[Passage]:
        return [passage for passage in self._passages if zones[passage.box] <= ARTICLE]

    def _held_prose(self, passages: list[Passage]) -> Counter[int]:
        container_chars = Counter()
        for passage in passages:
            container_chars[self._holders[passage.box]] += passage.prose
        return container_chars

    def _common_box(self, box_indices: list[int]) -> int:
        first, last = min(box_indices), max(box_indices)
        while last > first:
            last = self._boxes[last].parent
        return last

    def _sum_within(self, box_values: Iterable[tuple[int, float]]) -> list[float]:
        """Sum the given values over each box's subtree."""
        totals = [0] * len(self._boxes)
        for i, value in box_values:
            totals[i] += value
        for i in range(len(totals) - 1, 0, -1):
            totals[self._boxes[i].parent] += totals[i]
        return totals


def _declared_zone(box: Box) -> int:
    if box.words & _BOILERPLATE_WORDS:
        return FURNITURE
    return _ZONE_TAGS.get(box.tag, MAIN if box.words & _MAIN_WORDS else UNMARKED)


def _is_article_header(box: Box, parent_zone: int) -> bool:
    is_header = box.tag == "header" or "header" in box.words
    return is_header and (
        parent_zone == ARTICLE
        or (parent_zone < ARTICLE and not box.words.isdisjoint(_ARTICLE_WORDS))
    )


def _resolve_nested_zone(parent_zone: int, declared_zone: int, tag: str) -> int:
    """All within furniture is furniture. But some sites wrap the whole page in a form or in a misnamed element."""
    if (tag == "main" and parent_zone >= FORM) or (
        declared_zone == ARTICLE and parent_zone == FORM
    ):
        return declared_zone
    return max(parent_zone, declared_zone)
