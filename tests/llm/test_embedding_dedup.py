"""Test embedding components and neighbour counts against an all-pairs comparison."""

import math

import numpy as np
import pytest

from talentlens.llm import queries
from talentlens.llm.embedding_dedup import (
    mark_near_duplicate_vectors,
    choose_lsh_params,
)
from talentlens.operators.sizing import create_local_dataframe
from tests.llm import samples
from tests.support import assert_same_rows, rows


def collect_marked_vectors(spark, records):
    vectors = create_local_dataframe(
        spark, records, "vec_id bigint, embedding array<double>, label int"
    )
    return rows(mark_near_duplicate_vectors(samples.with_colliding_columns(vectors)))


def test_matches_reference_sql(spark, large_sample_dir):
    samples.assert_matches_sql(queries.dedup_embeddings, spark, large_sample_dir)


def test_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    singletons = [
        *((100 + index, vector, 0) for index, vector in enumerate(invalid_vectors)),
        *((20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 1)),
        *((23, [1.0, 1.0, 0.0], 0), (24, [-1.0, -1.0], 0)),
    ]
    duplicates = [
        (5, [1.0, 1.0], 0),
        (5, [1.0, 1.0], 0),
        (None, [1e300, 1e300], 0),
        (7, [1e-300] * 2, 0),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in singletons] + [
        (vec_id, 3, 5, vec_id == 5) for vec_id, *_ in duplicates
    ]
    assert_same_rows(collect_marked_vectors(spark, singletons + duplicates), expected)


def test_dense_clusters_and_transitive_matches(spark, tiny_tiles, nothing_fits):
    rng = np.random.default_rng(2)
    angles = np.cumsum(rng.choice([0.2003, 0.2003, 0.2003, 0.2004], 25))
    vectors = np.vstack(
        [
            1 + rng.normal(size=(150, 16)) * rng.uniform(0, 0.3, (150, 1)),
            np.ones((20, 16)),
            np.pad(
                np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 14))
            ),
            rng.normal(size=(100, 16)),
        ]
    )
    unit_vectors = vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    adjacency = np.einsum("ik,jk->ij", unit_vectors, unit_vectors) >= 0.98
    labels = samples.connected_components(
        len(unit_vectors), lambda i, j: adjacency[i, j]
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, label, n == label)
        for n, label in enumerate(labels)
    ]
    assert_same_rows(
        collect_marked_vectors(
            spark, [(n, list(vector), 3) for n, vector in enumerate(vectors)]
        ),
        expected,
    )


def test_empty_input(spark):
    assert collect_marked_vectors(spark, []) == []


@pytest.mark.parametrize("vectors", [0, 10**3, 10**10])
def test_lsh_params_meet_recall_target_at_any_scale(vectors):
    num_tables, num_bits = choose_lsh_params(vectors, 0.98, 1e-6)
    assert (
        2**num_bits > vectors
        and (1 - (1 - math.acos(0.98) / math.pi) ** num_bits) ** num_tables <= 1e-6
    )
