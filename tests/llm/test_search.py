"""Tests that MaxScore returns the same results as a full scan while reading fewer postings."""

from collections import Counter
from itertools import product
from math import floor, isfinite

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fluxloom.llm import expected, queries
from fluxloom.llm.maxscore import MAX_SCORE, IndexShard, TopK, prune_duplicate_vectors
from fluxloom.llm.search import search_top_k
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpora import run_sql, count_by_columns

SCHEMA = "vec_id long, embedding array<double>"
LOW_CARDINALITY_VECTORS = st.lists(
    st.sampled_from([-9, -1, 0, 0, 0, 1, 2, 9]), min_size=5, max_size=5
)


def brute_force_top_k(query_rows, rows, k, skip_own_id=True):
    def quantize_valid_vectors(vector_rows):
        return [
            (vec_id, [floor(1024 * x) for x in vector])
            for vec_id, vector in vector_rows
            if None not in (vec_id, vector)
            and all(x is not None and isfinite(x) for x in vector)
        ]

    results = Counter()
    candidates = quantize_valid_vectors(rows)
    for query_id, query in quantize_valid_vectors(query_rows):
        scores = [
            (
                max(
                    -MAX_SCORE,
                    min(sum(a * b for a, b in zip(query, vector)), MAX_SCORE),
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id or not skip_own_id
        ]
        top_k = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        results.update(
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )
    return results


@settings(max_examples=500, deadline=None)
@given(
    st.lists(LOW_CARDINALITY_VECTORS, min_size=1, max_size=12),
    LOW_CARDINALITY_VECTORS,
    st.integers(-30, 120),
)
def test_shard_returns_all_rows_at_or_above_threshold(rows, query, threshold):
    matrix, query = np.array(rows, float), np.array(query, float)
    ids, scores = IndexShard(np.arange(len(rows)), matrix).search(query, threshold)
    expected_hits = [
        (row, score) for row, score in enumerate(matrix @ query) if score >= threshold
    ]
    assert list(zip(ids, scores)) == expected_hits


@settings(max_examples=500, deadline=None)
@given(
    st.lists(LOW_CARDINALITY_VECTORS, min_size=2, max_size=8),
    st.integers(0, 40),
    st.integers(0, 30),
)
def test_scores_are_exact_across_integer_widths(vectors, row_bits, query_bits):
    query = [value * (2**query_bits + 1) for value in vectors[0]]
    rows = [[value * (2**row_bits + 1) for value in vector] for vector in vectors]
    top_k = TopK(np.array(query, float), 2)
    for ids in np.array_split(np.arange(len(rows)), 2):
        top_k.visit(IndexShard(ids, np.array(rows, float)[ids]))
    exact_scores = [sum(a * b for a, b in zip(query, row)) for row in rows]
    expected_hits = sorted(
        (-max(-MAX_SCORE, min(score, MAX_SCORE)), n)
        for n, score in enumerate(exact_scores)
    )
    assert list(zip((-top_k.scores).tolist(), top_k.ids.tolist())) == expected_hits[:2]


@pytest.mark.parametrize("density, share_read", [(1, 0.9), (0.05, 0.6)])
def test_threshold_reduces_postings_read(density, share_read):
    rng = np.random.default_rng(1)
    matrix = np.floor(rng.uniform(-200, 200, (8000, 64))) * (
        rng.random((8000, 64)) < density
    )
    query = np.floor(100 * rng.normal(size=64) ** 3)
    first_shard, second_shard = map(
        IndexShard, np.split(np.arange(8000), 2), np.split(matrix, 2)
    )
    top_k = TopK(query, 10)
    top_k.visit(first_shard)
    top_k.visit(second_shard)
    assert (
        top_k.ids.tolist() == np.argsort(-(matrix @ query), kind="stable")[:10].tolist()
    )
    assert second_shard.n_read < share_read * first_shard.n_read


def test_skips_low_norm_shard_after_high_norm_shard():
    matrix = np.floor(np.random.default_rng(3).uniform(-100, 100, (2000, 16)))
    high_norm_shard = IndexShard(np.arange(2000), 10 * matrix)
    low_norm_shard = IndexShard(np.arange(2000, 4000), matrix)
    top_k = TopK(matrix[0], 10)
    top_k.visit(high_norm_shard)
    top_k.visit(low_norm_shard)
    assert low_norm_shard.n_read == 0


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 1), st.integers(0, 5)), min_size=1, max_size=30),
    st.integers(1, 3),
    st.booleans(),
)
def test_pruning_duplicates_preserves_top_k(rows, k, presorted):
    values, ids = np.array(sorted(rows) if presorted else rows).T
    retained_ids, retained_vectors = prune_duplicate_vectors(ids, values[:, None], k)
    for value, query_id in product(range(2), range(7)):
        actual = sorted(
            retained_ids[(retained_vectors[:, 0] == value) & (retained_ids != query_id)]
        )
        assert actual[:k] == sorted(ids[(values == value) & (ids != query_id)])[:k]


def test_prunes_large_duplicate_group():
    ids, _ = prune_duplicate_vectors(np.arange(100).repeat(50), np.ones((5000, 4)), 3)
    assert ids.tolist() == [0, 0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 3]


def test_skewed_norms_with_duplicate_vectors_and_ids(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(700, 8)) * rng.lognormal(0, 1, (700, 1))).tolist()
    max_norm_vector = max(vectors, key=np.linalg.norm)
    rows = [*enumerate(vectors), *((n % 9 * 25, max_norm_vector) for n in range(350))]
    df = make_df(spark, SCHEMA, rows)
    query_rows = [row for row in rows if row[0] % 100 == 0]
    result_df = search_top_k(df.where("vec_id % 100 = 0"), df, 5)
    assert count_by_columns(result_df, "*") == brute_force_top_k(query_rows, rows, 5)


@pytest.mark.parametrize("sizes", [{}, {"block_values": 700, "lane_rows": (50, 200)}])
def test_results_match_full_scan_regardless_of_partitioning(spark, sizes):
    vectors = np.random.default_rng(2).normal(size=(600, 12)).tolist()
    rows = list(enumerate(vectors + [vectors[0]] * 300))
    df = make_df(spark, SCHEMA, rows)
    result_df = search_top_k(df.where("vec_id % 30 = 0"), df, 7, **sizes)
    assert count_by_columns(result_df, "*") == brute_force_top_k(rows[::30], rows, 7)


@pytest.mark.parametrize("k, skip_own_id", [(3, True), (99, False)])
def test_edge_case_vectors(spark, k, skip_own_id):
    invalid_vectors = [None, [1, None], [1, float("nan")], [float("-inf"), 1]]
    valid_vectors = [
        [],
        [0, 0],
        [-1e-9],
        [1, 1, 1],
        [0.5] * 20_000,
        [1e7, -1e7],
        [1e30, -1e30],
        [-1e200],
    ]
    rows = [
        *enumerate(invalid_vectors + valid_vectors, -3),
        (None, [9, 9]),
        *[(20, [1, 1])] * 2,
        (20, [2]),
    ]
    df = make_df(spark, SCHEMA, rows).withColumns({"row": lit(1), "score": lit(2)})
    result_df = search_top_k(df, df, k, skip_own_id=skip_own_id)
    assert count_by_columns(result_df, "*") == brute_force_top_k(
        rows, rows, k, skip_own_id
    )


def test_no_queries_or_no_vectors(spark):
    single_row_df = make_df(spark, SCHEMA, [(0, [1.0])])
    empty_df = make_df(spark, SCHEMA, [])
    for queries_df, vectors_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert search_top_k(queries_df, vectors_df).collect() == []


def test_query_matches_reference_sql(spark, medium_tables):
    df = spark.read.parquet(f"{medium_tables}/embeddings.parquet")
    expected_df = run_sql(expected.TOP_INNER_PRODUCTS_SQL, df, "embeddings")
    assert_same_rows(queries.top_inner_products(spark, medium_tables), expected_df)
