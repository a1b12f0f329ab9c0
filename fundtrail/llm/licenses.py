"""License detection using a positional index of rare template words.

Each template is indexed by its highest inverse document frequency (IDF) words and their offsets. The rarest
word in its key phrases is the anchor. Every match must contain it, so only anchors are looked up in the text.
Each anchor hit implies a candidate start position. The template's other postings are checked against the text
relative to that position, and if enough of them match, the key phrases are verified.

The index is only as large as the templates and is embedded as a query literal, so texts are never shuffled.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    exists,
    explode,
    flatten,
    forall,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
)

from fundtrail.functions.text import lower_ascii
from fundtrail.llm.columns import (
    nested_literal,
    bind_once,
    null_to_empty,
    with_struct_fields,
)
from fundtrail.llm.license_templates import TEMPLATES, Template

# Matches digits, lowercase ASCII letters and all non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_POSTINGS_PER_TEMPLATE = 16
_INDEX_TYPE = """array<struct<
    template: int, label: string, anchor: string, anchor_offset: int,
    postings: array<struct<word: string, offset: int, weight: double>>,
    phrases: array<struct<words: array<string>, offset: int, drift: int>>
>>"""


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.7,
    max_drift: int = 6,
    text_column: str = "text",
) -> DataFrame:
    """Add `n_words` and a `licenses` array of all template matches, ordered by anchor position.

    Each match has the `template` index, its `label`, the zero-based start position `word`, and a `score`: the
    fraction of the template's rare words found within `max_drift` words of their expected positions, weighted by
    IDF over all `documents`. A match must reach `min_score` and contain all key phrases. Matches may overlap.
    ASCII case and punctuation are ignored.

    Null or empty texts have no words or matches, and long texts are not truncated. Duplicate rows get identical
    results, and empty input produces empty output.
    """
    text_words = regexp_extract_all(
        lower_ascii(null_to_empty(text_column)), lit(_WORD), 0
    )
    idf = _compute_idf(
        documents,
        text_words,
        {word for t in templates for word in _split_words(t.text)},
    )
    index = [
        _build_index_entry(template_id, template, idf, max_drift)
        for template_id, template in enumerate(templates)
    ]

    def scan_words(words: Column) -> Column:
        hits = _find_anchor_hits(words, index)
        scored = transform(
            hits,
            lambda hit: hit.withField("score", _match_score(words, hit, max_drift)),
        )
        verified = F.filter(
            scored, lambda hit: (hit.score >= min_score) & _has_key_phrases(words, hit)
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            transform(verified, _to_match_struct).alias("licenses"),
        )

    return with_struct_fields(documents, bind_once(text_words, scan_words))


def _split_words(text: str) -> list[str]:
    return re.findall(_WORD, text.encode().lower().decode())


def _compute_idf(
    documents: DataFrame, words: Column, vocabulary: set[str]
) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word. An empty-string sentinel counts the total documents."""
    matched_words = array_distinct(
        F.filter(words, lambda word: word.isin(sorted(vocabulary)))
    )
    words_df = documents.select(explode(array_append(matched_words, "")).alias("word"))
    doc_freqs = dict(words_df.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _build_index_entry(
    template_id: int, template: Template, idf: dict[str, float], max_drift: int
) -> dict:
    words = _split_words(template.text)
    offsets_by_idf = sorted(range(len(words)), key=lambda offset: -idf[words[offset]])
    phrase_spans = [
        _locate_phrase(_split_words(phrase), words, template)
        for phrase in template.key_phrases or [template.text]
    ]
    anchor_offset = next(
        offset
        for offset in offsets_by_idf
        if any(offset in span for span in phrase_spans)
    )
    posting_offsets = offsets_by_idf[:_POSTINGS_PER_TEMPLATE]
    total_idf = sum(idf[words[offset]] for offset in posting_offsets)
    return {
        "template": template_id,
        "label": template.label,
        "anchor": words[anchor_offset],
        "anchor_offset": anchor_offset,
        "postings": [
            {"word": words[i], "offset": i, "weight": idf[words[i]] / total_idf}
            for i in posting_offsets
        ],
        "phrases": [
            {
                "words": words[span.start : span.stop],
                "offset": span.start,
                "drift": 0 if anchor_offset in span else max_drift,
            }
            for span in phrase_spans
        ],
    }


def _locate_phrase(phrase: list[str], words: list[str], template: Template) -> range:
    for start in range(len(words)):
        if phrase and words[start : start + len(phrase)] == phrase:
            return range(start, start + len(phrase))
    raise ValueError(
        f"a key phrase of {template.label} is empty or not part of its text"
    )


def _find_anchor_hits(words: Column, index: list[dict]) -> Column:
    """Return the matching index entries for each anchor occurrence, with the implied template `start`."""
    entries = nested_literal(index, _INDEX_TYPE)
    anchors = sorted({entry["anchor"] for entry in index})
    anchor_positions = array_compact(
        transform(words, lambda word, pos: when(word.isin(anchors), pos))
    )

    def get_hits_at(pos: Column) -> Column:
        matching_entries = F.filter(entries, lambda entry: entry.anchor == words[pos])
        return transform(
            matching_entries,
            lambda entry: entry.withField("start", pos - entry.anchor_offset),
        )

    return flatten(transform(anchor_positions, get_hits_at))


def _match_score(words: Column, hit: Column, max_drift: int) -> Column:
    def add_posting_weight(acc: Column, posting: Column) -> Column:
        found = exists(
            _positions_within_drift(hit.start + posting.offset, max_drift),
            lambda pos: get(words, pos) == posting.word,
        )
        return when(found, acc + posting.weight).otherwise(acc)

    return F.round(aggregate(hit.postings, lit(0.0), add_posting_weight), 6)


def _has_key_phrases(words: Column, hit: Column) -> Column:
    def has_phrase(phrase: Column) -> Column:
        return exists(
            _positions_within_drift(hit.start + phrase.offset, phrase.drift),
            lambda pos: when(
                pos >= 0, F.slice(words, pos + 1, size(phrase.words)) == phrase.words
            ),
        )

    return forall(hit.phrases, has_phrase)


def _positions_within_drift(position: Column, drift: Column | int) -> Column:
    return sequence(position - drift, position + drift)


def _to_match_struct(hit: Column) -> Column:
    start_word = greatest(hit.start, lit(0)).cast("long").alias("word")
    return struct(
        hit.template.alias("template"),
        hit.label.alias("label"),
        start_word,
        hit.score.alias("score"),
    )
