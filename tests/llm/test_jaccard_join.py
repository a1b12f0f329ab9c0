"""Test the Jaccard join and its signature trees against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundtrail.llm import jobs, signature_tree, statements
from fundtrail.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from fundtrail.llm.links import summarize_links
from fundtrail.llm.signature_forest import SignatureForest
from fundtrail.session import MAX_TILE_SIDE
from tests.building import with_settings
from tests.comparing import assert_rows_equal
from tests.llm.building import (
    assert_matches_statement,
    compute_expected_components,
    prose,
    make_documents,
    with_clashing_columns,
)


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def is_similar(left, right, threshold):
    return bool(left) and Fraction(len(left & right), len(left | right)) >= Fraction(
        str(threshold)
    )


def brute_force_dedup(rows, width, threshold):
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    links = [
        pair
        for pair in combinations(shingles, 2)
        if is_similar(*map(shingles.get, pair), threshold)
    ]
    return [
        (doc_id, len(shingles[doc_id]), min_id, count)
        for doc_id, (count, min_id) in compute_expected_components(
            shingles, links
        ).items()
    ]


def generate_near_duplicates(seed):
    """Generate groups of texts by successive random edits, with many sharing a common suffix."""
    rng, texts = random.Random(seed), []
    common_suffix = prose(rng, 30).split()
    for length in (1, 2, 4, 9, 20, 40, 40, 80, 150, 150):
        variants = [prose(rng, length).split() + common_suffix * rng.randint(0, 1)]
        for _ in range(24):
            words = list(rng.choice(variants))
            start = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[start : start + rng.randint(0, 2)] = (
                prose(rng, rng.randint(0, 2)).upper().split()
            )
            variants.append(words)
        texts += [rng.choice(" \n\t").join(words) for words in variants]
    rng.shuffle(texts)
    return list(enumerate(texts))


def find_pairs_in_trees(token_sets, first_tree_size, threshold):
    tokens = np.array([token for token_set in token_sets for token in token_set])
    sizes = np.array(list(map(len, token_sets)))
    left, right = signature_tree.find_similar_pairs(
        tokens, sizes, first_tree_size, Fraction(str(threshold))
    )
    return sorted(zip(left.tolist(), right.tolist()))


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_statement(
        jobs.similar_documents(spark, sample_dir),
        statements.SIMILAR_DOCUMENTS,
        sample_dir,
    )


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (1, 0.4)])
def test_finds_all_links_across_small_trees(spark, tiny_limits, width, threshold):
    rows = generate_near_duplicates(width)
    assert_rows_equal(
        cluster_by_jaccard(make_documents(spark, rows), width, threshold),
        brute_force_dedup(rows, width, threshold),
    )


def generate_similar_documents(seed, first_id, count, max_edits):
    rng, rows = random.Random(seed), []
    words = prose(rng, 120).split()
    for doc_id in range(first_id, first_id + count):
        edited = list(words)
        for _ in range(rng.randint(0, max_edits)):
            edited[rng.randrange(120)] = prose(rng, 1)
        rows.append((doc_id, " ".join(edited)))
    return rows


@pytest.mark.parametrize("count_links", [True, False])
def test_matches_brute_force_on_skewed_input(spark, count_links):
    rows = (
        generate_near_duplicates(5)
        + generate_similar_documents(1, 1000, 300, 3)
        + generate_similar_documents(2, 2000, 200, 6)
    )
    with with_settings(spark, {MAX_TILE_SIDE: "16"}):
        result_df = cluster_by_jaccard(
            make_documents(spark, rows), count_links=count_links
        )
    assert_rows_equal(
        result_df,
        [row[: len(result_df.columns)] for row in brute_force_dedup(rows, 5, 0.8)],
    )


def test_tree_pair_count_is_linear_for_large_cluster_without_link_counts(
    spark, monkeypatch
):
    pair_counts = []
    original_traverse = SignatureForest._traverse

    def count_and_traverse(self, forest, root_pairs):
        pair_counts.append(root_pairs.distinct().count())
        return original_traverse(self, forest, root_pairs)

    monkeypatch.setattr(SignatureForest, "_traverse", count_and_traverse)
    with with_settings(spark, {MAX_TILE_SIDE: "8"}):
        assert_rows_equal(
            drop_near_duplicates(
                make_documents(spark, generate_similar_documents(3, 0, 2000, 1))
            ).select("doc_id"),
            [(0,)],
        )
    assert sum(pair_counts) < 2000 / 8


def test_handles_edge_cases(spark):
    numbers = [str(n) for n in range(150_000)]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two\x0bwords "),
        (5, "two words"),
        (6, "É"),
        (7, "é"),
        (None, "é"),
    ]
    rows += [(8, "once"), (8, "once"), (9, "short"), (9, "a b c d"), (10, "a b c d")]
    rows += [(11, " ".join(numbers)), (12, " ".join(numbers[5000:]))]
    rows += [
        (13, " ".join(numbers[:12])),
        (14, " ".join(numbers[:11])),
        (15, " ".join(numbers[:10])),
    ]
    expected = [
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (3, 0, 3, 0),
        (4, 1, 4, 1),
        (5, 1, 4, 1),
        (6, 1, 6, 0),
        (7, 1, 7, 0),
    ]
    expected += [(None, 1, None, 0), (8, 1, 8, 0), (9, 2, 9, 1), (10, 2, 9, 1)]
    expected += [
        (11, 149_998, 11, 1),
        (12, 144_998, 11, 1),
        (13, 10, 13, 1),
        (14, 9, 13, 1),
        (15, 8, 15, 0),
    ]
    assert_rows_equal(
        cluster_by_jaccard(with_clashing_columns(make_documents(spark, rows)), 3, 0.9),
        expected,
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    documents_df = with_clashing_columns(
        make_documents(spark, [(2, "same"), (1, "SAME"), (3, None), (None, "same")])
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id"), [(1,), (3,), (None,)])


def test_handles_empty_input(spark):
    assert cluster_by_jaccard(make_documents(spark, [])).isEmpty()


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1),
    st.integers(1, 40),
    st.integers(1, 10),
)
def test_traversal_matches_brute_force(token_sets, split_index, threshold_tenths):
    split_index = min(split_index, len(token_sets))
    pairs = [
        (a, b)
        for a, b in combinations(range(len(token_sets)), 2)
        if split_index == len(token_sets) or a < split_index <= b
    ]
    expected = [
        (a, b)
        for a, b in pairs
        if is_similar(token_sets[a], token_sets[b], threshold_tenths / 10)
    ]
    assert (
        find_pairs_in_trees(token_sets, split_index, threshold_tenths / 10) == expected
    )


def test_traversal_prunes_unrelated_branches(monkeypatch):
    comparison_counts = []
    original_shared_bits = signature_tree._shared_bits
    monkeypatch.setattr(
        signature_tree,
        "_shared_bits",
        lambda *args: comparison_counts.append(len(args[2]))
        or original_shared_bits(*args),
    )
    duplicate_sets = [set(range(n // 2 * 10, n // 2 * 10 + 10)) for n in range(256)]
    assert len(find_pairs_in_trees(duplicate_sets, 256, 0.9)) == 128
    assert sum(comparison_counts) < 256 * 255 / 2 / 20


@settings(deadline=None)
@given(
    st.permutations(range(30)),
    st.sets(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=60),
)
def test_link_summary_preserves_counts_and_components(ids, pairs):
    pairs = np.array([(a, b) for a, b in pairs if a < b], int).reshape(-1, 2)
    summary = summarize_links(
        pa.table({"id": ids, "copies": [1] * 30}), *pairs.T
    ).to_pylist()
    components = compute_expected_components(ids, [(ids[a], ids[b]) for a, b in pairs])
    expected = {
        node: (count, min_id) for node, (count, min_id) in components.items() if count
    }
    assert {row["id"]: (row["n_links"], row["reached"]) for row in summary} == expected
