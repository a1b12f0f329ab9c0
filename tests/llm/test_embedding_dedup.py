"""Tests for embedding deduplication with a spill tree forest, checked against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from fundtrail.llm import jobs
from fundtrail.llm.embedding_dedup import cluster_embeddings
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.building import compute_expected_components, with_clashing_columns


def make_embeddings(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<double>, label int", rows)
    )


def brute_force_dedup(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels), 1
    )
    components = compute_expected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, (degree, min_id) in components.items()
    ]


def to_embedding_rows(vectors, labels):
    return list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))


@pytest.mark.parametrize(
    "offset", [0.0, 1.0], ids=["all around the origin", "in a narrow cone"]
)
def test_recall_of_pairs_just_above_threshold(spark, offset):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((1500, 48)) + offset
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(base.shape)
    orthogonal -= base * (orthogonal * base).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    cosines = np.where(np.arange(1500) < 1000, 0.9301, 0.9299)[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    labels = np.zeros(3000, int)

    result = (
        cluster_embeddings(
            make_embeddings(spark, to_embedding_rows(vectors, labels)), leaf_size=128
        )
        .orderBy("vec_id")
        .collect()
    )
    expected_degrees = [row[1] for row in brute_force_dedup(vectors, labels)]
    assert all(
        row.n_links <= degree
        for row, degree in zip(result, expected_degrees, strict=True)
    )
    assert sum(row.n_links for row in result) >= 0.99 * sum(expected_degrees) >= 1980


def test_counts_each_edge_once_when_cluster_exceeds_leaf_size(spark):
    rng = np.random.default_rng(2)
    cluster = rng.standard_normal(32) + 0.08 * rng.standard_normal((200, 32))
    vectors = np.vstack(
        [rng.standard_normal((300, 32)), cluster, cluster[:50], 3 * cluster[:20]]
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    result = cluster_embeddings(
        make_embeddings(spark, to_embedding_rows(vectors, labels)), leaf_size=48
    )
    assert_rows_equal(result, brute_force_dedup(vectors, labels))


def test_job_matches_brute_force(spark, sample_dir):
    rows = (
        jobs.read_corpus_table(spark, sample_dir, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    expected = brute_force_dedup(
        np.array([row.embedding for row in rows]), np.array([row.label for row in rows])
    )
    assert_rows_equal(jobs.similar_embeddings(spark, sample_dir), expected)


def test_handles_transitive_matches_and_edge_case_rows(spark):
    chain = [(n, [math.cos(0.3 * n), math.sin(0.3 * n)], 1) for n in range(3)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    singletons = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
        (33, [1.0, 0.0, 0.0], 1),
    ]
    extremes = [(40, [1e300, 1e300], 3), (41, [1e-300, 1e-300], 3)]
    result = cluster_embeddings(
        make_embeddings(
            spark, [*chain, chain[0], *singletons, *extremes, (None, [1.0, 0.0], 1)]
        )
    )
    expected = [
        (0, 1, 0, True),
        (1, 2, 0, False),
        (2, 1, 0, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert_rows_equal(
        result,
        [
            *expected,
            (None, 0, None, True),
            *((row[0], 0, row[0], True) for row in singletons),
        ],
    )


def test_handles_empty_input(spark):
    assert cluster_embeddings(make_embeddings(spark, [])).isEmpty()
