"""Test hash tree sharding: row distribution, rebalancing and slot assignment."""

import zlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from hazeline.llm import queries
from hazeline.llm.sharding import (
    Shard,
    assign_shards,
    regular_layout,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import (
    preserves_conflicting_columns,
    largest_task_share,
    read_table_rows,
    make_text_df,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples


def get_shard_assignments(spark, *layouts, keys=60_000):
    """Return one array of shard assignments per layout, computed over the same keys."""
    assignments_df = spark.range(keys).select(
        *(
            shard_for_key(F.col("id"), layout).alias(f"s{n}")
            for n, layout in enumerate(layouts)
        )
    )
    return [column.to_numpy() for column in assignments_df.toArrow().columns]


def assert_contiguous_slots(rows):
    counts = Counter(row["shard"] for row in rows)
    expected = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


def test_distribution_matches_weights_with_vacant_shards(spark):
    layout = [
        Shard(0, "a", "x", 1),
        Shard(1, "a", "x", 5, vacant=True),
        Shard(2, "a", "y", 3),
        Shard(3, "b", "x", 4),
    ]
    layout += [
        Shard(4, "b", "x", 2),
        Shard(5, "b", "y", 9, vacant=True),
        Shard(6, "c", "x", vacant=True),
    ]
    (shards,) = get_shard_assignments(spark, layout)
    shares = {
        shard: count / len(shards) for shard, count in Counter(shards.tolist()).items()
    }
    assert shares == pytest.approx({0: 0.1, 2: 0.3, 3: 0.4, 4: 0.2}, abs=0.008)


def test_adding_shard_moves_proportional_share_only_to_new_shard(spark):
    assignments = get_shard_assignments(
        spark, *map(regular_layout, range(1, 35)), keys=30_000
    )
    for new_shard, (before, after) in enumerate(zip(assignments, assignments[1:]), 1):
        assert set(after[before != after]) == {new_shard}
        assert (after == new_shard).mean() == pytest.approx(
            1 / (new_shard + 1), rel=0.15
        )


def test_increasing_shard_weight_moves_rows_only_to_upweighted_subtrees(spark):
    layout = regular_layout(24)
    before, after = get_shard_assignments(
        spark, layout, [replace(layout[0], weight=4), *layout[1:]]
    )
    for subtree_size in (8, 4, 1):
        moved = before // subtree_size != after // subtree_size
        assert set(after[moved] // subtree_size) == {0}
        before, after = before[~moved], after[~moved]


def test_edge_case_rows_get_contiguous_slots_regardless_of_partitioning(spark):
    rows = [(n, "same") for n in range(3000)] + [(7, str(n)) for n in range(900)]
    documents_df = make_text_df(
        spark, rows + [(None, None), (None, ""), (1, "same"), (2, "long " * 200_000)]
    )
    documents_df = with_conflicting_columns(documents_df, "shard", "stripe")
    sharded_df = assign_shards(documents_df, regular_layout(5))
    assert_contiguous_slots(result := collect_dicts(sharded_df))
    assert len(result) == 3904 and preserves_conflicting_columns(result)
    assert len({(row["doc_id"], row["shard"]) for row in result}) == 3001
    coalesced_sharded_df = assign_shards(documents_df.coalesce(1), regular_layout(5))
    assert collect_tuples(
        coalesced_sharded_df, "shard", "slot", "doc_id"
    ) == collect_tuples(sharded_df, "shard", "slot", "doc_id")


def test_identical_rows_get_contiguous_slots_without_partition_skew(spark):
    documents_df = spark.range(0, 8000, 1, 8).selectExpr(
        "CAST(NULL AS BIGINT) AS doc_id", "'same' AS text"
    )
    assert (
        largest_task_share(
            spark, lambda: assign_shards(documents_df, regular_layout(3))
        )
        <= 0.25
    )
    assert_contiguous_slots(
        collect_dicts(assign_shards(documents_df, regular_layout(3)))
    )


def test_each_file_contains_contiguous_slots_of_one_shard(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(200), regular_layout(3), key="id"),
        str(tmp_path / "out"),
        rows_per_file=25,
    )
    grouped_by_file = spark.read.parquet(str(tmp_path / "out")).groupBy(
        "_metadata.file_path"
    )
    file_stats = collect_tuples(
        grouped_by_file.agg(
            F.min("slot").alias("low"),
            F.max("slot").alias("high"),
            F.count("*").alias("rows"),
        )
    )
    assert sum(row_count for *_, row_count in file_stats) == 200
    assert all(
        min_slot % 25 == 0 and max_slot - min_slot + 1 == row_count
        for _, min_slot, max_slot, row_count in file_stats
    )


def test_empty_table(spark):
    assert (
        collect_dicts(assign_shards(make_text_df(spark, []), regular_layout(3))) == []
    )


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "a", "x", 0)], [Shard(0, "a", "x"), Shard(0, "b", "x")]]
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(F.lit(1), layout)


def test_query_sizes_slots_and_rebalancing(spark, medium_data):
    assert_contiguous_slots(
        rows := collect_dicts(queries.hash_tree_sharding(spark, medium_data))
    )
    encoded_texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(medium_data, "documents")
    }
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    }
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == expected
    assert {row["shard"] for row in rows} == set(range(24))
    assert {
        row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]
    } == {24}
