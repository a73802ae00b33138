from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chainkpi.llm.binary_codes import learn_rotation, l2_normalise
from chainkpi.llm.embeddings import VectorSearchConfig, find_near_duplicates
from tests.llm.support import (
    make_df,
    reference_connected_components,
    with_clashing_columns,
)


def make_vectors_df(spark, rows):
    return make_df(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        label=pa.int32(),
    )


def reference_adjacency_matrix(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )


def rotate_vectors(unit_vectors, cosines, rng):
    directions = rng.normal(size=unit_vectors.shape)
    directions = l2_normalise(
        directions
        - unit_vectors * (directions * unit_vectors).sum(axis=1, keepdims=True)
    )
    return (
        cosines[:, None] * unit_vectors
        + np.sqrt(1 - cosines[:, None] ** 2) * directions
    )


def test_learned_rotation_reduces_quantization_error_and_balances_bits():
    data = np.random.default_rng(1).normal(size=(2_000, 16)) * np.geomspace(3, 0.1, 16)
    initial, learned = (
        learn_rotation(data, np.random.default_rng(2), steps) for steps in (0, 30)
    )
    errors = [
        np.square(np.sign(data @ rotation) - data @ rotation).sum()
        for rotation in (np.eye(16), initial, learned)
    ]
    assert errors == sorted(errors, reverse=True) and np.allclose(
        learned @ learned.T, np.eye(16)
    )
    assert np.abs((data @ learned > 0).mean(axis=0) - 0.5).max() < 0.05


@pytest.mark.parametrize(("length", "common_part"), [(64, 0.0), (200, 1.0)])
def test_recall_just_above_threshold(spark, length, common_part):
    rng = np.random.default_rng(3)
    unit_vectors = l2_normalise(rng.normal(size=(1_500, length)) + common_part)
    vectors = np.vstack(
        [
            unit_vectors,
            7
            * rotate_vectors(
                unit_vectors, rng.uniform(0.92, 0.94, len(unit_vectors)), rng
            ),
        ]
    )
    labels = np.arange(len(vectors)) % 2
    actual = (
        find_near_duplicates(
            make_vectors_df(spark, zip(range(len(vectors)), vectors, labels))
        )
        .orderBy("vec_id")
        .collect()
    )
    counts = np.array([row.n_links for row in actual])
    expected = reference_adjacency_matrix(vectors, labels).sum(axis=1)
    assert (counts <= expected).all() and counts.sum() >= 0.97 * expected.sum() > 1_000


def test_dense_cluster_with_duplicates_counts_each_edge_once(spark):
    rng = np.random.default_rng(4)
    centers = l2_normalise(rng.normal(size=(200, 32)))
    cluster = rotate_vectors(centers[np.zeros(150, int)], np.full(150, 0.997), rng)
    vectors = np.vstack([centers, cluster, cluster[:20], centers[5:10]])
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    adjacency = reference_adjacency_matrix(vectors, labels)
    component_ids = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    vectors_df = make_vectors_df(spark, zip(range(len(vectors)), vectors, labels))
    actual = (
        find_near_duplicates(vectors_df, VectorSearchConfig(block_size=25))
        .orderBy("vec_id")
        .collect()
    )
    assert actual == [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (None, [1.0, 2.0], 1),
        (22, [1.0, 2.0], 2),
    ]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    rows += [(40, [1.0, 2.0, 0.0], 1), (41, [1.0, 2.0, 0.1], 1)]
    expected += [(i, 3, 30, i == 30) for i in (30, 30, 31, 32)] + [
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    actual = find_near_duplicates(
        with_clashing_columns(make_vectors_df(spark, rows), "kept", "code")
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_salted_join_preserves_rows_for_duplicate_and_null_vectors(
    spark, few_rows_are_hot
):
    rows = [(i, [1.0, 2.0] if i % 2 else None, 1) for i in range(80)]
    actual = (
        find_near_duplicates(make_vectors_df(spark, rows)).orderBy("vec_id").collect()
    )
    assert actual == [
        (i, 39, 1, i == 1) if i % 2 else (i, 0, i, True) for i in range(80)
    ]


def test_empty_input(spark):
    assert find_near_duplicates(make_vectors_df(spark, [])).collect() == []
