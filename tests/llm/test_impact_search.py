"""Test top-k search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from hazeline.llm import queries
from hazeline.llm.impact_search import ImpactIndex, top_k
from tests.llm.corpus import VECTOR_SCHEMA, fetch_sql_rows, with_conflicting_columns
from tests.support import make_df, collect_tuples


def brute_force_top_k(query, candidates, k):
    scored = [
        (-sum(int(a) * int(b) for a, b in zip(query, vector)), int(vec_id))
        for vec_id, vector in candidates
    ]
    return [(vec_id, -score) for score, vec_id in sorted(scored)[:k]]


@pytest.mark.parametrize("spread", [0.4, 8, 500, 5e7])
def test_index_is_exact_with_ties_negative_and_large_components(spread):
    vectors = np.rint(np.random.default_rng(1).normal(0, spread, (600, 12))).astype(
        np.int64
    )
    ids = np.random.default_rng(2).permutation(600)
    for query_id, query, hits in zip(
        ids, vectors, ImpactIndex(ids, vectors).search(ids[:140], vectors[:140], 3)
    ):
        assert list(zip(*hits)) == brute_force_top_k(
            query, [row for row in zip(ids, vectors) if row[0] != query_id], 3
        )


def test_search_terminates_early_once_top_k_is_final():
    vectors = np.random.default_rng(3).integers(1, 4, (2000, 16))
    vectors[:10] *= 200
    index = ImpactIndex(np.arange(2000), vectors)
    ((ids, _),) = index.search(np.array([-1]), vectors[:1], 5)
    assert set(ids) < set(range(10)) and index.postings_read <= 10 * 16


def test_edge_case_rows_across_multiple_tiles(spark):
    vectors = (
        np.random.default_rng(4).normal(0, 0.05, (90, 6)).astype(np.float32).tolist()
    )
    valid_rows = [
        *enumerate(vectors),
        (90, vectors[0]),
        (90, vectors[0]),
        (91, [0.0] * 6),
        (92, [1.0]),
        (93, []),
    ]
    invalid_rows = [
        (94, None),
        (95, [None] * 6),
        (96, [math.nan] * 6),
        (97, [-math.inf]),
        (98, [3e38]),
        (None, [1.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, [(*row, 0) for row in valid_rows + invalid_rows]),
        "vector",
        "score",
    )
    quantized_rows = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert collect_tuples(top_k(vectors_df, vectors_df, k=2, tile_rows=32)) == [
        (query_id, rank, *hit)
        for query_id, query in dict(quantized_rows).items()
        for rank, hit in enumerate(
            brute_force_top_k(
                query, [row for row in quantized_rows if row[0] != query_id], 2
            ),
            1,
        )
    ]


def test_fewer_than_k_candidates_and_empty_inputs(spark):
    two_row_df = make_df(spark, VECTOR_SCHEMA, [(1, [0.5], 0), (2, [-0.01], 0)])
    empty_df = make_df(spark, VECTOR_SCHEMA, [])
    assert collect_tuples(top_k(two_row_df, two_row_df)) == [
        (1, 1, 2, -32),
        (2, 1, 1, -32),
    ]
    assert (
        top_k(two_row_df, empty_df).isEmpty() and top_k(empty_df, two_row_df).isEmpty()
    )


def test_query_matches_reference_sql(spark, medium_data):
    expected = sorted(
        fetch_sql_rows(queries.TOP_INNER_PRODUCTS_SQL, medium_data, "embeddings")
    )
    assert (
        expected and collect_tuples(queries.exact_top_k(spark, medium_data)) == expected
    )
