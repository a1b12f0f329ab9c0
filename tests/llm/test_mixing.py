"""Test source mixing targets against a reference redistribution, and check schedule and block invariants."""

import math
import random
from collections import Counter, defaultdict

import pytest

from fundtrail.llm import jobs
from fundtrail.llm.mixing import (
    golden_stride,
    mixed_blocks,
    mixed_documents,
    plan_mix,
    summarize_mix,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.building import with_clashing_columns

BLOCK_SIZE = 16
WEIGHTS = {
    "large": 1.0,
    "small": 5.0,
    "middle": 2.0,
    None: 2.0,
    "tiny": 1.0,
    "blank": 3.0,
}


def make_documents_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "doc_id long, source string, text string", rows)
    )


def weights(spark, entries):
    return make_df(spark, "source string, weight double", list(entries))


def compute_redistributed_targets(sizes, source_weights):
    targets, remaining = {}, dict(sizes)
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            source_weights[source] for source in remaining
        )
        capped_sources = [
            source
            for source, size in remaining.items()
            if words_per_weight * source_weights[source] > 3 * size
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * source_weights[source]
                for source in remaining
            }
        targets |= {source: 3 * remaining.pop(source) for source in capped_sources}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["large"] * 150 + ["small"] * 6 + ["middle"] * 21 + [None] * 40 + ["tiny"]
    documents = [
        (n, s, " ".join(f"{n}/{position}" for position in range(rng.randint(1, 60))))
        for n, s in enumerate(sources)
    ]
    return [*documents, (900, "blank", " "), (901, "large", None)]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return plan_mix(
        make_documents_df(spark, rows),
        weights(spark, WEIGHTS.items()),
        block_words=BLOCK_SIZE,
    )


@pytest.fixture(scope="module")
def blocks(spark, rows, mix):
    return mixed_blocks(make_documents_df(spark, rows), mix).orderBy("slot").collect()


def assert_meets_targets(summary_rows, source_weights):
    sizes, totals = Counter(), Counter()
    for row in summary_rows:
        sizes[row.source] += row.size
        totals[row.source] += row.taken
    targets = compute_redistributed_targets(sizes, source_weights)
    for row in summary_rows:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert abs(totals[row.source] - row.target) <= 0.5
        epochs = row.target / max(row.source_size, 1)
        assert (
            math.floor(epochs) * row.size
            <= row.taken
            <= math.ceil(epochs) * row.size
            <= 3 * row.size
        )


def test_redistributes_shortfall_from_capped_sources(rows, mix):
    summary_rows = summarize_mix(mix).collect()
    assert sorted(row.doc_id for row in summary_rows) == [row[0] for row in rows]
    assert_meets_targets(summary_rows, WEIGHTS)


def test_job_assigns_weights_in_code_point_order(spark, sample_dir):
    summary_rows = jobs.source_mix(spark, sample_dir).collect()
    sources = sorted({row.source for row in summary_rows})
    assert_meets_targets(
        summary_rows,
        {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)},
    )


def test_assigns_weight_to_null_source_last(spark):
    weights_df = jobs.assign_cyclic_weights(
        make_df(spark, "source string", [(None,), ("é",), ("b",), ("Z",), ("b",)])
    )
    assert_rows_equal(weights_df, [("Z", 5), ("b", 2), ("é", 1), (None, 5)])


def test_every_schedule_prefix_approximates_target_proportions(blocks):
    assert [block.slot for block in blocks] == list(range(len(blocks)))
    totals = Counter(block.source for block in blocks)
    running_counts = Counter()
    for count, block in enumerate(blocks, 1):
        running_counts[block.source] += 1
        assert all(
            abs(running_counts[source] - count * total / len(blocks)) < 4
            for source, total in totals.items()
        )


def test_packs_sampled_words_into_fixed_size_blocks(mix, blocks):
    streams = defaultdict(list)
    for block in blocks:
        assert (
            len(streams[block.source]) % BLOCK_SIZE == 0
            and 0 < len(block.words) <= BLOCK_SIZE
        )
        streams[block.source] += [
            tuple(map(int, word.split("/"))) for word in block.words
        ]
    for stream in streams.values():
        assert all(
            position == 0 or previous == (doc_id, position - 1)
            for previous, (doc_id, position) in zip(stream, stream[1:])
        )
    doc_order = [doc_id for doc_id, position in streams["large"] if position == 0]
    assert doc_order != sorted(doc_order)
    word_counts = Counter(doc_id for stream in streams.values() for doc_id, _ in stream)
    assert word_counts == {
        row.doc_id: row.taken
        for row in summarize_mix(mix).filter("taken > 0").collect()
    }


def test_plan_is_independent_of_row_order_and_partitioning(
    spark, rows, mix, tiny_limits
):
    rerun_mix = plan_mix(
        make_documents_df(spark, rows[::-1]).repartition(3),
        weights(spark, WEIGHTS.items()),
        block_words=BLOCK_SIZE,
    )
    assert_rows_equal(rerun_mix.pieces, mix.pieces)


def test_repeats_documents_per_epoch_and_truncates_last_copy(spark):
    rows = [
        (None, "a", "one\ttwo  three four"),
        (2, "b", "x " * 6),
        (2, "b", "x " * 6),
        (3, "b", None),
    ]
    documents_df = make_documents_df(spark, rows)
    mixed_df = mixed_documents(
        documents_df, plan_mix(documents_df, weights(spark, [("a", 1.0), ("b", None)]))
    )
    assert mixed_df.columns == documents_df.columns
    assert_rows_equal(
        mixed_df.select("doc_id", "text"),
        [(None, "one\ttwo  three four")] * 2 + [(None, "one\ttwo")],
    )


def test_long_text_spans_multiple_blocks(spark):
    mix = plan_mix(
        make_documents_df(spark, [(1, "a", "word " * 300_000)]),
        weights(spark, [("a", 1.0)]),
        share=5.0,
    )
    assert_rows_equal(
        summarize_mix(mix).select("size", "target", "taken"),
        [(300_000, 900_000.0, 900_000)],
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]])
def test_handles_corpus_without_words(spark, rows):
    summary_df = summarize_mix(
        plan_mix(make_documents_df(spark, rows), weights(spark, [("a", 1.0)]))
    )
    assert_rows_equal(summary_df, [(1, 0, 0, 0.0, 0, "a", None)][: len(rows)])


@pytest.mark.parametrize("slots", [1, 2, 6, 144, 210, 30030])
def test_stride_visits_every_slot(slots):
    stride = golden_stride(slots)
    assert {slot * stride % slots for slot in range(slots)} == set(range(slots))
