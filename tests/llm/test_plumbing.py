"""Test the CLI, scratch tables and executor-side helpers."""

import random
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm.__main__ import main
from hazeline.llm.arrays import label_connected_components, rebatch_by_key, hash_words
from hazeline.llm.frames import Scratch
from tests.llm.corpus import brute_force_components, read_table_rows


def test_cli_writes_all_result_rows(spark, small_data, tmp_path):
    main(
        ["hash_tree_sharding", "--data", small_data, "--output", str(tmp_path / "out")]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        read_table_rows(small_data, "documents")
    )


def test_scratch_cleans_up_only_its_own_directory_on_failure(spark):
    with Scratch(spark, "same") as outer_scratch:
        outer_df = outer_scratch.table(spark.range(3))
        with pytest.raises(ZeroDivisionError), Scratch(spark, "same") as inner_scratch:
            inner_file = Path(
                urlsplit(inner_scratch.table(spark.range(2)).inputFiles()[0]).path
            )
            assert inner_file.exists()
            raise ZeroDivisionError
        assert not inner_file.parents[1].exists() and outer_df.count() == 3


def test_word_hashes_are_consistent_and_collision_free():
    rng = random.Random(1)
    texts = [
        bytes(rng.choices(b"aaaaaaaab\0 \n", k=rng.randrange(60))) for _ in range(2000)
    ]
    row_indices, hashes = hash_words(pa.array(texts).slice(5))
    words = [
        (row_index, word)
        for row_index, text in enumerate(texts[5:])
        for word in text.split()
    ]
    assert row_indices.tolist() == [row_index for row_index, _ in words]
    pairs = {(word, word_hash) for (_, word), word_hash in zip(words, hashes.tolist())}
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_rebatch_splits_on_key_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2], [2], [3], [3, 4])
    ]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")
    ]
    assert rebatched_keys == [[1, 1, 1], [2, 2], [3, 3], [4]]


def test_local_connected_components_match_brute_force():
    left, right = np.random.default_rng(1).integers(0, 200, (2, 150))
    edges = set(map(frozenset, zip(left.tolist(), right.tolist())))
    expected = brute_force_components(range(200), lambda a, b: {a, b} in edges)
    assert (
        dict(enumerate(label_connected_components(200, left, right).tolist()))
        == expected
    )
