"""Test embedding near-duplicate detection against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from hazeline.llm import embedding_dedup, queries
from hazeline.llm.embedding_dedup import PivotIndexConfig, link_near_duplicates
from tests.llm.corpus import (
    VECTOR_SCHEMA,
    brute_force_components,
    preserves_conflicting_columns,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_dicts, make_df, collect_tuples


def rotate_vectors(vectors, cosines, rng):
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def random_unit_vectors(count, rng):
    vectors = rng.normal(size=(count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_links(vectors, labels, threshold=0.98):
    vectors = np.array(vectors, np.float32).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (vectors @ vectors.T >= threshold)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(vectors), dtype=bool)
    )


def brute_force_groups(vectors, labels, threshold=0.98):
    links = brute_force_links(vectors, labels, threshold)
    roots = brute_force_components(range(len(vectors)), lambda a, b: links[a, b])
    return [
        (vec_id, links[vec_id].sum(), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id in range(len(vectors))
    ]


def run_link_near_duplicates(spark, vectors, labels, **options):
    vectors_df = make_df(
        spark, VECTOR_SCHEMA, list(zip(range(len(vectors)), vectors.tolist(), labels))
    )
    return collect_tuples(
        link_near_duplicates(vectors_df, **options),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )


def test_high_recall_just_above_threshold_and_no_links_below(spark):
    rng = np.random.default_rng(1)
    originals = random_unit_vectors(1500, rng)
    vectors = np.concatenate(
        [
            originals,
            rotate_vectors(originals, np.repeat([0.9801, 0.9799], [1000, 500]), rng),
        ]
    )
    expected = brute_force_links(vectors, [0] * 3000).sum(axis=1)
    actual = np.array(
        [row[1] for row in run_link_near_duplicates(spark, vectors, [0] * 3000)]
    )
    assert (
        expected.sum() == 2000
        and (actual <= expected).all()
        and actual.sum() >= 0.97 * expected.sum()
    )


def test_links_in_large_duplicate_cluster_are_counted_once_across_blocks(spark):
    rng = np.random.default_rng(2)
    cluster = rotate_vectors(
        random_unit_vectors(1, rng).repeat(150, axis=0), rng.uniform(0.985, 1, 150), rng
    )
    vectors = np.concatenate(
        [
            random_unit_vectors(200, rng),
            cluster,
            cluster[:5].repeat(4, axis=0),
            3 * cluster[:2],
        ]
    )
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int).tolist()
    assert run_link_near_duplicates(
        spark, vectors, labels, index=PivotIndexConfig(block_rows=32)
    ) == brute_force_groups(vectors, labels)


@pytest.mark.parametrize("threshold", [0.98, 0.96])
def test_pruning_misses_no_links_when_triangle_inequality_is_tight(spark, threshold):
    rng = np.random.default_rng(3)
    angles = np.concatenate(
        [rng.normal(0, 0.15, 300), rng.uniform(-math.pi, math.pi, 100)]
    )
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])[
        [*range(400), *range(30)]
    ]
    labels = rng.integers(0, 2, len(vectors)).tolist()
    actual = run_link_near_duplicates(
        spark,
        vectors,
        labels,
        threshold=threshold,
        index=PivotIndexConfig(block_rows=32),
    )
    assert actual == brute_force_groups(vectors, labels, threshold)


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    comparison_count = spark.sparkContext.accumulator(0)
    original_link_tile = embedding_dedup._link_tile

    def link_tile_spy(tile, *args):
        comparison_count.add(len(tile) ** 2)
        return original_link_tile(tile, *args)

    monkeypatch.setattr(embedding_dedup, "_link_tile", link_tile_spy)
    rng = np.random.default_rng(4)
    cluster = rotate_vectors(
        random_unit_vectors(1, rng).repeat(3000, axis=0), np.full(3000, 0.997), rng
    )
    actual = run_link_near_duplicates(
        spark, np.concatenate([cluster, random_unit_vectors(100, rng)]), [0] * 3100
    )
    assert [row[1:3] for row in actual] == [(2999, 0)] * 3000 + [
        (0, vec_id) for vec_id in range(3000, 3100)
    ]
    assert 0 < comparison_count.value < 100_000


def test_edge_case_rows(spark):
    def unit_vector(degrees):
        return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]

    chain_rows = [
        (3, unit_vector(0), 1),
        (2, unit_vector(10), 1),
        (1, unit_vector(20), 1),
        (4, unit_vector(0), 2),
        (5, [*unit_vector(0), 0.0], 1),
    ]
    duplicate_rows = [
        (6, unit_vector(90), 1),
        (6, unit_vector(90), 1),
        (None, unit_vector(91), 1),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    singleton_rows = [
        (10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)
    ] + [(30, unit_vector(0), None), (31, unit_vector(0), None)]
    result_df = link_near_duplicates(
        with_conflicting_columns(
            make_df(spark, VECTOR_SCHEMA, chain_rows + duplicate_rows + singleton_rows),
            "kept",
        )
    )
    assert preserves_conflicting_columns(collect_dicts(result_df))
    assert collect_tuples(result_df, "vec_id", "n_links", "component_id", "kept") == [
        (None, 2, 6, False),
        (1, 1, 1, True),
        (2, 2, 1, False),
        (3, 1, 1, False),
        (4, 0, 4, True),
        (5, 0, 5, True),
        *[(6, 2, 6, True)] * 2,
        *[(vec_id, 0, vec_id, True) for vec_id, _, _ in singleton_rows],
    ]


def test_empty_table(spark):
    assert collect_dicts(link_near_duplicates(make_df(spark, VECTOR_SCHEMA, []))) == []


def test_query_returns_one_row_per_vector_with_exact_link_counts(spark, medium_data):
    rows = sorted(
        read_table_rows(medium_data, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_links(
        [row["embedding"] for row in rows], [row["label"] for row in rows]
    ).sum(axis=1)
    result = collect_tuples(queries.embedding_near_dedup(spark, medium_data))
    assert [row[:2] for row in result] == [
        (row["vec_id"], link_count) for row, link_count in zip(rows, expected)
    ]
