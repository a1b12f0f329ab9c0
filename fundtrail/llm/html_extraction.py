"""Extract the main text of web pages using minimum-cut labelling.

Each text block is a graph node. A classifier's log-odds that the block is content set its capacity to the
source or sink. Edges between consecutive blocks, and between blocks close in the DOM, penalize differing
labels. Max-flow then finds the optimal labelling for the whole page, so a short line inside the article is
kept and a long one inside a menu is dropped. Pages are processed independently, so no shuffle is needed.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    make_valid_utf8,
    xxhash64,
)

from fundtrail.llm.columns import with_struct_fields
from fundtrail.llm.html_blocks import Block, extract_text_blocks
from fundtrail.llm.html_zones import (
    ARTICLE,
    FORM,
    FURNITURE,
    HEADINGS,
    MAIN,
    LINK_DENSITY_THRESHOLD,
    STORY,
    UNMARKED,
)
from fundtrail.llm.linear import fit_logistic
from fundtrail.llm.min_cut import find_source_side
from fundtrail.llm.settings import configure_for_text

# Default log-odds weights, in `_extract_features` order: intercept, log word count, link density, and
# indicators for sentence-ending punctuation, paragraph, heading and list item.
DEFAULT_WEIGHTS = (-2.5, 0.9, -4.0, 0.8, 0.8, 1.5, 0.0)

# Clip the text score to this range, since semantic markup is a more reliable signal.
_TEXT_EVIDENCE = (-3.5, 3.0)
_ZONE_EVIDENCE = {
    UNMARKED: 0.0,
    MAIN: 2.0,
    STORY: 3.0,
    ARTICLE: 6.0,
    FORM: -12.0,
    FURNITURE: -12.0,
}
_OUTSIDE_EVIDENCE = {MAIN: -2.0, STORY: -5.0, ARTICLE: -7.0}
_LINK_LIST_EVIDENCE = -6.0

# The cost, in log-odds, of labelling two blocks differently.
_NEIGHBOUR_COST = 0.3
_SIBLING_COST = 0.7
_COUSIN_COST = 0.2
_CAPACITY_PER_LOG_ODDS = 20

_BLOCKS_PER_EXAMPLE_PAGE = 64
_PRIOR_STRENGTH = 10.0


def fit_block_classifier(
    pages: DataFrame, max_pages: int = 500, html_column: str = "html"
) -> np.ndarray:
    """Fit a content classifier on pages with article or boilerplate markup, for use on pages without it.

    Samples up to 64 evenly spaced blocks from each of the `max_pages` distinct pages with the smallest hashes.
    Weights are regularized towards `DEFAULT_WEIGHTS`, which are returned as is unless both classes are present.
    """
    configure_for_text(pages.sparkSession)
    hashed = pages.select(
        col(html_column).alias("html"), xxhash64(html_column).alias("draw")
    ).dropna()
    sample_keys = hashed.select("draw").distinct().orderBy("draw").limit(max_pages)
    sample = hashed.join(broadcast(sample_keys), "draw", "left_semi").select(
        make_valid_utf8("html").alias("html")
    )

    @arrow_udf("array<array<double>>")
    def extract_examples(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_labelled_examples(html.as_py()) for html in batch],
            pa.list_(pa.list_(pa.float64())),
        )

    rows = sorted(
        block
        for (block,) in sample.distinct()
        .select(explode(extract_examples("html")))
        .collect()
    )
    indices = np.arange(len(DEFAULT_WEIGHTS))
    prior = np.array(DEFAULT_WEIGHTS)
    is_content = [row[0] > 0 for row in rows]
    if len(set(is_content)) < 2:
        return prior
    return fit_logistic(
        [(indices, np.array(row[1:])) for row in rows],
        is_content,
        prior,
        _PRIOR_STRENGTH,
    )


def extract_main_text(
    pages: DataFrame,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    separator: str = "\n",
    html_column: str = "html",
) -> DataFrame:
    """Add `text` (content blocks in page order, joined by `separator`), `n_blocks` and `n_kept_blocks`.

    Null, empty and boilerplate-only pages produce an empty string. Malformed HTML is parsed on a best-effort
    basis, and long or deeply nested pages are not truncated. Ties resolve to the labelling with less content.
    Duplicate rows get identical results, and empty input produces empty output.
    """
    configure_for_text(pages.sparkSession)
    weights = np.array(weights)

    def extract_page(html: str | None) -> tuple[str, int, int]:
        blocks = extract_text_blocks(html or "")
        mask = (
            find_source_side(
                _compute_block_gains(blocks, weights), _build_block_edges(blocks)
            )
            if blocks
            else []
        )
        return (
            separator.join(block.text for block, keep in zip(blocks, mask) if keep),
            len(blocks),
            sum(mask),
        )

    @arrow_udf("text string, n_blocks int, n_kept_blocks int")
    def extract_batch(batch: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"text": pa.string(), "n_blocks": pa.int32(), "n_kept_blocks": pa.int32()}
        )
        return pa.array([extract_page(html.as_py()) for html in batch], result_type)

    return with_struct_fields(pages, extract_batch(make_valid_utf8(html_column)))


def _extract_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    # Some pages don't use paragraph tags, so the tag with the most non-link text also counts as one.
    chars_by_tag = Counter()
    for block in blocks:
        chars_by_tag[block.tag] += (
            len(block.text) * (1 - block.link_share) * (block.zone <= ARTICLE)
        )
    paragraph_tags = {
        "p",
        "blockquote",
        "pre",
        max(chars_by_tag, key=chars_by_tag.get, default="p"),
    }
    return [
        (
            1.0,
            math.log(block.text.count(" ") + 1),
            block.link_share,
            float(block.text[-1] in '.!?…。”"'),
            float(block.tag in paragraph_tags),
            float(block.tag in HEADINGS),
            float(block.tag == "li"),
        )
        for block in blocks
    ]


def _extract_labelled_examples(html: str) -> list[tuple[float, ...]]:
    """Return the label and features for a sample of blocks clearly marked as article or boilerplate."""
    blocks = extract_text_blocks(html)
    examples = [
        (float(block.zone == ARTICLE), *features)
        for block, features in zip(blocks, _extract_features(blocks))
        if block.zone in (ARTICLE, FURNITURE)
    ]
    return examples[:: len(examples) // _BLOCKS_PER_EXAMPLE_PAGE + 1]


def _compute_block_gains(blocks: list[Block], weights: np.ndarray) -> list[int]:
    # If the page marks its main content, penalize blocks outside that zone.
    best_zone = max(
        (block.zone for block in blocks if block.zone <= ARTICLE), default=UNMARKED
    )
    markup_scores = [
        (
            _OUTSIDE_EVIDENCE[best_zone]
            if block.zone < best_zone
            else _ZONE_EVIDENCE[block.zone]
        )
        + (
            _LINK_LIST_EVIDENCE
            if block.link_share > LINK_DENSITY_THRESHOLD and block.tag in ("li", "div")
            else 0
        )
        for block in blocks
    ]
    text_scores = np.clip(
        np.array(_extract_features(blocks)) @ weights, *_TEXT_EVIDENCE
    )
    return (
        np.rint((text_scores + markup_scores) * _CAPACITY_PER_LOG_ODDS)
        .astype(int)
        .tolist()
    )


def _build_block_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges from each block to its predecessors on the page, under its parent and under its grandparent."""
    for cost, group_keys in (
        (_NEIGHBOUR_COST, [0] * len(blocks)),
        (_SIBLING_COST, [block.parent for block in blocks]),
        (_COUSIN_COST, [block.grandparent for block in blocks]),
    ):
        capacity = round(cost * _CAPACITY_PER_LOG_ODDS)
        last_index = {}
        for index, key in enumerate(group_keys):
            if key in last_index:
                yield last_index[key], index, capacity
            last_index[key] = index
