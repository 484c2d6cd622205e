"""Test embedding deduplication against a brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fluxloom.llm import queries
from fluxloom.llm.cells import assign_cells
from fluxloom.llm.embeddings import dedup_embeddings
from fluxloom.llm.kmeans import spherical_kmeans
from tests.builders import make_df
from tests.llm.corpora import count_by_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_duplicates(rows):
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = ids
    while (
        (updated_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1))
        != component_ids
    ).any():
        component_ids = updated_ids
    return Counter(
        zip(ids, adjacency.sum(axis=1) - 1, component_ids, ids == component_ids)
    )


@pytest.mark.parametrize(
    "n_dims, cell_rows, split_values", [(3, 12, 1 << 16), (32, 25, 1 << 16), (3, 6, 12)]
)
def test_finds_all_pairs_across_cell_and_tile_boundaries(
    spark, n_dims, cell_rows, split_values
):
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(300, n_dims))
    cluster = scattered[0] + 0.13 * rng.normal(size=(200, n_dims))
    vectors = np.concatenate([scattered, cluster, 7 * scattered[:40], cluster[:30]])
    rows = [(n, vector.tolist(), n % 2) for n, vector in enumerate(vectors)]
    df = make_df(spark, SCHEMA, rows)
    result_df = dedup_embeddings(df, cell_rows=cell_rows, split_values=split_values)
    assert count_by_columns(result_df, "*") == brute_force_duplicates(rows)


def test_cell_size_is_bounded_when_multiple_splits_are_needed(spark):
    vectors = np.random.default_rng(4).normal(size=(3000, 8))
    nodes_df = make_df(
        spark, SCHEMA, [(n, vector, 1) for n, vector in enumerate(vectors.tolist())]
    )
    assigned_df = assign_cells(
        nodes_df.withColumnRenamed("vec_id", "node"), 0.05, 20, split_values=8 * 8
    )
    cell_sizes = [
        n for _, n in assigned_df.where("leads").groupBy("group").count().collect()
    ]
    assert (
        sum(cell_sizes) == 3000 and max(cell_sizes) <= 40 and np.mean(cell_sizes) > 10
    )


def test_parallel_vectors_fall_back_to_tiling(spark):
    rows = [(n, [n + 1.0, 0.0], 1) for n in range(60)]
    result_df = dedup_embeddings(make_df(spark, SCHEMA, rows), cell_rows=5)
    assert count_by_columns(result_df, "*") == brute_force_duplicates(rows)


def test_lower_reach_reduces_recall_without_false_positives(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 3))
    rows = [(n, vector.tolist(), 1) for n, vector in enumerate(vectors)]
    actual_rows = dedup_embeddings(
        make_df(spark, SCHEMA, rows), cell_rows=15, reach=0
    ).collect()
    exact_link_counts = {
        vec_id: n_links for vec_id, n_links, *_ in brute_force_duplicates(rows)
    }
    assert {
        np.sign(exact_link_counts[row.vec_id] - row.n_links) for row in actual_rows
    } == {0, 1}


def test_query_matches_brute_force(spark, small_tables):
    rows = spark.read.parquet(f"{small_tables}/embeddings.parquet").collect()
    assert count_by_columns(
        queries.embedding_dedup(spark, small_tables), "*"
    ) == brute_force_duplicates(rows)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
    ] * 2
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    singletons += [
        (20, [1, 1], None),
        (21, [1, 1], None),
        (22, [1, 1], 2),
        (23, [1, 1, 0], 1),
    ]
    duplicates = [
        (30, [1, 1], 1),
        (30, [1, 1], 1),
        (None, [1e300, 1e300], 1),
        (31, [1e-300] * 2, 1),
    ]
    df = make_df(spark, SCHEMA, singletons + duplicates).withColumns(
        {"key": lit(1), "node": lit(2)}
    )
    expected_rows = [(n, 0, n, True) for n, _, _ in singletons] + [
        (n, 3, 30, n == 30) for n, _, _ in duplicates
    ]
    assert count_by_columns(dedup_embeddings(df, cell_rows=1), "*") == Counter(
        expected_rows
    )


def test_empty_input(spark):
    assert dedup_embeddings(make_df(spark, SCHEMA, [])).collect() == []


def test_kmeans_iterations_improve_centroid_similarity():
    vectors = np.random.default_rng(2).normal(size=(200, 4))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    initial, fitted = (
        spherical_kmeans(unit_vectors, 6, n_iterations) for n_iterations in (0, 2)
    )
    assert np.linalg.norm(fitted, axis=1) == pytest.approx(np.ones(6))
    assert (unit_vectors @ fitted.T).max(axis=1).mean() > (
        unit_vectors @ initial.T
    ).max(axis=1).mean()
