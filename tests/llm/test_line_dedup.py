"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from hazeline.llm import queries
from hazeline.llm.line_dedup import remove_similar_lines
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    read_table_rows,
    make_text_df,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples


def brute_force_line_dedup(rows, threshold):
    seen_word_sets, results, threshold = [], [], Fraction(str(threshold))
    for doc_id, text in sorted(rows):
        kept_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            words = set(line.lower().encode().split())
            overlaps = (
                (len(words & other), len(other)) for other in seen_word_sets if words
            )
            if any(
                overlap * threshold.denominator
                >= (len(words) + size - overlap) * threshold.numerator
                for overlap, size in overlaps
            ):
                removed_indices.append(line_index)
            else:
                kept_lines.append(line)
            seen_word_sets.append(words)
        results.append((doc_id, "\n".join(kept_lines), removed_indices))
    return results


@pytest.mark.parametrize(
    ("threshold", "part_rows"), [(0.8, 4096), (0.8, 8), (0.55, 4096), (1.0, 4096)]
)
def test_line_variants_near_threshold_match_brute_force(spark, threshold, part_rows):
    rng = random.Random(1)
    originals = [
        [f"w{word}" for word in rng.sample(range(2 * size), size)]
        for size in (1, 3, 5, 9, 10, 30, 400)
    ]

    def make_variant():
        words = rng.choice(originals)
        words = rng.sample(
            words, len(words) - int(rng.random() * 0.25 * len(words) + 0.5)
        )
        return " ".join(
            words + [f"w{rng.randrange(20)}" for _ in range(rng.randrange(3))]
        )

    rows = [
        (doc_id, "\n".join(make_variant() for _ in range(5)))
        for doc_id in range(-20, 130)
    ]
    assert collect_tuples(
        remove_similar_lines(make_text_df(spark, rows), threshold, part_rows)
    ) == brute_force_line_dedup(rows, threshold)


def test_finds_single_match_after_many_false_positive_candidates(spark):
    rng = random.Random(2)
    words = [f"w{n}" for n in range(1000)]
    near_misses = [rng.sample(words, 860) for _ in range(300)]
    rows = [
        (n, " ".join(line))
        for n, line in enumerate([*near_misses, words[:900], words[:870]])
    ]
    expected = brute_force_line_dedup(rows, 0.8)
    assert (
        expected[-1] == (301, "", [0])
        and collect_tuples(remove_similar_lines(make_text_df(spark, rows))) == expected
    )


def test_edge_case_rows(spark):
    long_text = generate_text(1, 60_000, vocabulary=10**6)
    cases = [
        (1, "a b c d\n\n \nA  b\tC d d e\r\na b c x y\n", "a b c d\n\n \na b c x y\n"),
        (2, "a b c d e f\nÉTÉ\nété\n\n ", "ÉTÉ\n\n "),
        (3, None, None),
        (4, "", ""),
        (5, "twin\na b c d", "twin"),
        (5, "twin\na b c d", "twin"),
        (5, "same id\nd c b a", "same id"),
        (None, "twin\nno id", "no id"),
        (6, long_text, long_text),
        (7, long_text + " more", ""),
        (8, "\n".join(["many"] * 70_000), "many"),
    ]
    documents_df = with_conflicting_columns(
        make_text_df(spark, [case[:2] for case in cases]),
        "removed",
        "lines",
        "removed_lines",
    )
    result = collect_dicts(remove_similar_lines(documents_df))
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        case[::2] for case in cases
    )
    assert preserves_conflicting_columns(result)


def test_empty_table_and_invalid_threshold(spark):
    assert collect_dicts(remove_similar_lines(make_text_df(spark, []))) == []
    with pytest.raises(ValueError):
        remove_similar_lines(make_text_df(spark, []), threshold=0)


def test_query_matches_brute_force(spark, small_data):
    expected = brute_force_line_dedup(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(small_data, "documents")
        ],
        0.8,
    )
    assert collect_tuples(queries.line_dedup(spark, small_data)) == [
        (*row, len(row[2])) for row in expected
    ]
