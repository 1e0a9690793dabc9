"""Test suffix arrays against naive sorting and substring deduplication against brute-force window counts."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from hazeline.llm import queries
from hazeline.llm.minimizers import iter_minimizer_runs
from hazeline.llm.substring_dedup import remove_repeated_passages
from hazeline.llm.suffix_array import suffix_array
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    read_table_rows,
    make_text_df,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples


def brute_force_substring_dedup(texts, length):
    """Map each text to its removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[offset : offset + length]
        for data in encoded
        for offset in range(len(data) - length + 1)
    )
    results = {}
    for text, data in zip(texts, encoded):
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if window_counts[data[offset : offset + length]] > 1:
                duplicate_mask[offset : offset + length] = b"x" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        results[text] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return results


def assert_matches_brute_force(spark, rows, length, **options):
    documents_df = with_conflicting_columns(
        make_text_df(spark, rows), "spans", "data", "kept_bytes"
    )
    result = collect_dicts(remove_repeated_passages(documents_df, length, **options))
    expected = brute_force_substring_dedup([text for _, text in rows], length)
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        rows
    ) and preserves_conflicting_columns(result)
    for row in result:
        assert (row["removed_spans"], row["kept_bytes"]) == expected[row["text"]]


def test_suffix_array_matches_naive_sort():
    rng = random.Random(1)
    short_inputs = (
        bytes(letters)
        for size in range(10)
        for letters in itertools.product([0, 255], repeat=size)
    )
    long_inputs = [
        b"a" * 1000,
        b"abc" * 333,
        rng.randbytes(50) * 20,
        bytes(rng.choices(b"ab", k=2000)),
    ]
    for data in [*short_inputs, *long_inputs]:
        expected = sorted(range(len(data)), key=lambda offset: data[offset:])
        assert suffix_array(np.frombuffer(data, np.uint8)).tolist() == expected


def test_suffix_array_when_packed_triples_would_overflow():
    data = random.Random(2).randbytes(2**21 + 1)
    order = suffix_array(np.frombuffer(data, np.uint8))
    prefixes = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(data + bytes(7), np.uint8), 8
    )[order].view(">u8")
    assert (prefixes[1:] > prefixes[:-1]).all()


@pytest.mark.parametrize("choices", [1, 7, 20])
def test_minimizer_runs_cover_each_window_once_with_consistent_keys(choices):
    data = bytes(random.Random(3).choices(b"aaab", k=70_000))
    boundaries = np.array([0, 0, 19, 39, 32_770, 70_000])
    key_by_window, window_starts = {}, []
    for runs in iter_minimizer_runs(
        np.frombuffer(data, np.uint8), boundaries, 20, choices
    ):
        for row_index, start, num_windows, key, _ in zip(*runs):
            for offset in range(
                boundaries[row_index] + start,
                boundaries[row_index] + start + num_windows,
            ):
                window_starts.append(offset)
                assert key_by_window.setdefault(data[offset : offset + 20], key) == key
    assert window_starts == [
        offset
        for start, end in zip(boundaries, boundaries[1:])
        for offset in range(start, end - 19)
    ]


def test_edge_case_rows_and_boundary_conditions(spark):
    def random_letters(seed, count):
        return "".join(random.Random(seed).choices("abcdefgh", k=count))

    at_threshold = random_letters(1, 400)
    below_threshold = random_letters(2, 399)
    split_text = random_letters(3, 500)
    passage = generate_text(4, 100)
    texts = [
        f"1{at_threshold}1",
        f"2{at_threshold}2",
        f"3{below_threshold}3",
        f"4{below_threshold}4",
        below_threshold,
        split_text,
        split_text[:250],
        split_text[250:],
    ]
    texts += [
        "z" * 400,
        "y" * 401,
        "uv" * 201,
        f"é{random_letters(5, 400)}é",
        f"ĩ{random_letters(5, 400)}è",
        "",
        None,
    ]
    texts += [
        f"{generate_text(6, 12_000)} {passage} {generate_text(7, 50)} {passage}",
        "-" * 100_000,
    ]
    duplicate_id_rows = [(50, generate_text(8, 90))] * 2 + [
        (50, generate_text(9, 90)),
        (None, generate_text(10, 90)),
        (None, generate_text(11, 90)),
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *duplicate_id_rows], 400)


def test_frequent_passage_split_across_partitions_preserves_span_boundaries(spark):
    rng = random.Random(5)
    passage = generate_text(1, 7)
    padding = ["".join(rng.choices("ab", k=14)) for _ in range(400)]
    rows = [(n, padding[n] + passage[: 25 + n % 20] + padding[-n]) for n in range(400)]
    assert_matches_brute_force(spark, rows + rows[:40], 32, part_bytes=1024)


def test_empty_table_and_invalid_length(spark):
    assert collect_dicts(remove_repeated_passages(make_text_df(spark, []))) == []
    with pytest.raises(ValueError):
        remove_repeated_passages(make_text_df(spark, []), length=0)


def test_query_digests_match_brute_force(spark, small_data):
    rows = read_table_rows(small_data, "documents")
    results = brute_force_substring_dedup([row["text"] for row in rows], 400)
    expected = []
    for row in rows:
        (spans, kept_bytes), size = results[row["text"]], len(row["text"].encode())
        expected.append(
            (
                row["doc_id"],
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert collect_tuples(queries.suffix_array_dedup(spark, small_data)) == sorted(
        expected
    )


def test_query_measures_passage_length_in_bytes_not_words(spark, tmp_path):
    # The texts are synthetic. Both passages have 80 words, but one is 399 bytes and the other is 400.
    short_passage = " ".join(f"s{n:03}" for n in range(80))
    long_passage = " ".join(f"l{n:03}" for n in range(80)) + "."
    cases = [
        (f"[{long_passage}]", "[]"),
        (f"({long_passage})", "()"),
        (f"[{short_passage}]",) * 2,
        (f"({short_passage})",) * 2,
        (" ", " "),
    ]
    rows, expected = [], []
    for doc_id, case in enumerate(cases):
        text, expected_text = (
            f"{generate_text(doc_id, 100)}{infix}{generate_text(10 + doc_id, 100)}"
            for infix in case
        )
        removal_stats = (400, 1) if long_passage in text else (0, 0)
        rows.append((doc_id, text))
        expected.append(
            (
                doc_id,
                len(text.encode()),
                *removal_stats,
                hashlib.sha256(expected_text.encode()).hexdigest(),
            )
        )
    make_text_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_tuples(queries.suffix_array_dedup(spark, str(tmp_path))) == expected
