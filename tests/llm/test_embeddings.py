"""Tests for learned binary codes, and for near-duplicate vectors against brute-force cosines."""

import math

import numpy as np

from tallyward.llm import quantisation
from tallyward.llm.embeddings import find_near_duplicate_vectors
from tests.llm import corpus
from tests.support import assert_same_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * quantisation.normalize_rows(orthogonal)


def test_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((2000, 16)) * np.geomspace(1, 0.1, 16)
    rotation = quantisation.learn_rotation(points, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(16), atol=1e-4)
    random_rotations = [
        np.linalg.qr(rng.standard_normal((16, 16))).Q for _ in range(20)
    ]
    assert np.abs(points @ rotation).sum() > max(
        np.abs(points @ baseline).sum() for baseline in random_rotations
    )
    assert np.allclose((points @ rotation > 0).mean(axis=0), 0.5, atol=0.05)


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    unit_vectors = quantisation.normalize_rows(rng.standard_normal((2000, 64)) + 0.4)
    vectors = [*unit_vectors, *make_vectors_at_cosine(unit_vectors[:1000], 0.9501, rng)]
    vectors += list(make_vectors_at_cosine(unit_vectors[1000:], 0.9499, rng))
    embeddings_df = corpus.table(spark, EMBEDDING_SCHEMA, enumerate(vectors))
    linked_rows = (
        find_near_duplicate_vectors(embeddings_df, sample_rows=1000)
        .filter("n_links > 0")
        .collect()
    )
    assert all(
        row.n_links == 1 and row.component_id == row.vec_id % 2000 < 1000
        for row in linked_rows
    )
    assert len(linked_rows) / 2000 >= 0.97


def test_clusters_chains_and_edge_cases_match_brute_force(spark, no_broadcast):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 32))
    dense_cluster = centres[0] + 0.05 * rng.standard_normal((200, 32))
    chain = [
        [math.cos(step / 5), math.sin(step / 5), *[0.0] * 30] for step in range(11)
    ]
    valid_vectors = [
        list(vector)
        for vector in [*centres, *dense_cluster, *chain, centres[1], 3 * centres[2]]
    ]
    valid_vectors += [[1.0, 2.0], [1.0, 2.01], [1.0, 2.0, 0.0]]
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    vectors = [*valid_vectors, valid_vectors[3], valid_vectors[4], *invalid_vectors]
    ids = [*rng.permutation(len(valid_vectors)).tolist(), None]
    ids += [ids[4], *range(1000, 1000 + len(invalid_vectors))]
    unit_vectors = [
        np.array(vector) / np.linalg.norm(vector)
        for vector in vectors[: -len(invalid_vectors)]
    ]

    def are_linked(a, b):
        are_comparable = max(a, b) < len(unit_vectors) and len(unit_vectors[a]) == len(
            unit_vectors[b]
        )
        return are_comparable and unit_vectors[a] @ unit_vectors[b] >= 0.95

    embeddings_df = corpus.table(spark, EMBEDDING_SCHEMA, zip(ids, vectors))
    embeddings_df = corpus.with_extra_columns(embeddings_df, "node", "kept", "id")
    expected = [
        (vec_id, n_links, component_id, vec_id is not None and vec_id == component_id)
        for vec_id, (n_links, component_id) in zip(
            ids, corpus.brute_force_components(ids, are_linked)
        )
    ]
    assert_same_rows(
        find_near_duplicate_vectors(embeddings_df, recall=0.999, tile_vectors=24),
        expected,
    )


def test_extreme_magnitudes(spark):
    rows = [(1, [1e300, 2e300]), (2, [1e-300, 2e-300]), (3, [-1.0, -2.0])]
    result_df = find_near_duplicate_vectors(corpus.table(spark, EMBEDDING_SCHEMA, rows))
    assert_same_rows(result_df, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_empty_table(spark):
    assert find_near_duplicate_vectors(
        corpus.table(spark, EMBEDDING_SCHEMA, [])
    ).isEmpty()
