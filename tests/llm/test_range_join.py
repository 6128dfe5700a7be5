"""Tests for the metric range join against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from bindloom.llm.queries import duplicate_embeddings
from bindloom.llm.range_join import (
    Pivots,
    RangeJoin,
    cluster_near_duplicate_vectors,
    assign_to_pivots,
)
from bindloom.sources.datasets import create_literal_df
from tests.llm.corpus import (
    write_data_folder,
    reference_connected_components,
    with_colliding_columns,
)
from tests.support import assert_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_clusters(vectors, min_cosine):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_match = unit_vectors @ unit_vectors.T >= min_cosine
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(is_match).tolist()
    )
    return [
        (n, int(is_match[n].sum()) - 1, min_id, min_id == n)
        for n, min_id in components.items()
    ]


@pytest.mark.parametrize(
    ("n_dimensions", "min_cosine"), [(3, 0.99), (5, 0.95), (64, 0.95)]
)
def test_counts_each_match_once_across_cells_and_tiles(spark, n_dimensions, min_cosine):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(400, n_dimensions))
    dense_cluster = scattered[0] + 0.2 * rng.normal(size=(200, n_dimensions))
    vectors = rng.permutation(
        [*scattered, *dense_cluster, *scattered[:30], *2 * scattered[:30]]
    )
    expected = brute_force_clusters(vectors, min_cosine)
    vectors_df = create_literal_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    assert_rows(
        cluster_near_duplicate_vectors(
            vectors_df, RangeJoin(min_cosine, block_rows=50)
        ),
        expected,
    )


def test_large_near_duplicate_cluster_is_counted_in_cell_core(spark):
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(300, 64))
    low_noise, high_noise = (
        scattered[0] + noise * rng.normal(size=(300, 64)) for noise in (0.05, 0.2)
    )
    vectors = np.array([*low_noise, *low_noise[:20], *high_noise[:60], *scattered])
    vectors_df = create_literal_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    assert_rows(
        cluster_near_duplicate_vectors(vectors_df, RangeJoin(block_rows=50)),
        brute_force_clusters(vectors, 0.95),
    )
    assignments_df = assign_to_pivots(vectors_df.toDF("node", "embedding"), RangeJoin())
    assert assignments_df.where("in_core AND node < 300").count() == 300


def test_handles_edge_case_vectors(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, -0.0]),
        (22, [1e-300, 0.0]),
        (None, [1.0, 0.0]),
        (30, [1.0, 0.0, 0.0, 0.0, 0.0]),
        (31, [19.0, 5.0, 3.0, 2.0, 1.0]),
        (32, [19.0, -5.0, -3.0, -2.0, -1.000001]),
    ]
    embeddings_df = with_colliding_columns(
        create_literal_df(spark, rows, VECTOR_SCHEMA)
    )
    folder = write_data_folder(tmp_path, embeddings=embeddings_df)
    expected = [
        *[(n, 0, n, True) for n in [*range(len(invalid_vectors)), None, 32]],
        *[(n, 3, 20, n == 20) for n in (20, 20, 21, 22)],
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert_rows(duplicate_embeddings(spark, folder), expected)


def test_handles_empty_input(spark):
    assert cluster_near_duplicate_vectors(
        with_colliding_columns(create_literal_df(spark, [], VECTOR_SCHEMA))
    ).isEmpty()


def test_replicates_only_vectors_near_cell_boundary():
    vectors = pa.array([[1.0, 0.1], [1.0, 0.9], [1.0, 0.9, 0.0]])
    assert RangeJoin().place(vectors, {2: Pivots.of(np.eye(2), 0.95)}).to_pylist() == [
        {"home": 0, "in_core": True, "visits": []},
        {"home": 0, "in_core": False, "visits": [1]},
        {"home": 0, "in_core": False, "visits": []},
    ]


@pytest.mark.parametrize("min_cosine", [-0.5, 0.5, 0.95, 0.999, 1.0])
@pytest.mark.parametrize("n_dimensions", [2, 3])
def test_core_vectors_form_a_clique_with_no_cross_cell_matches(
    n_dimensions, min_cosine
):
    vectors = np.random.default_rng(2).normal(size=(1500, n_dimensions))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pivots = {n_dimensions: Pivots.of(unit_vectors[:12], min_cosine)}
    assignments = RangeJoin(min_cosine).place(pa.array(vectors.tolist()), pivots)
    cell_ids, in_core = (
        np.array(assignments.field(name)) for name in ("home", "in_core")
    )
    is_match = unit_vectors[in_core] @ unit_vectors.T >= min_cosine
    same_cell = cell_ids[in_core, None] == cell_ids
    assert is_match[same_cell & in_core].all() and not is_match[~same_cell].any()
