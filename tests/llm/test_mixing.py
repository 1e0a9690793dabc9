"""Test Poisson sampling against a reference quantile function and source mixing against target shares."""

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazeline.llm import queries
from hazeline.llm.mixing import mix_sources, poisson_quantile, source_rates
from tests.llm.corpus import (
    preserves_conflicting_columns,
    largest_task_share,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts, make_df, collect_tuples

SOURCE_TEXT_SCHEMA = "doc_id bigint, text string, source string"


def reference_poisson_quantile(probability, rate):
    pmf = (
        math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
        for count in itertools.count()
    )
    return (
        next(
            count
            for count, cdf in enumerate(itertools.accumulate(pmf))
            if cdf > probability
        )
        if rate
        else 0
    )


def test_poisson_quantile_for_small_and_large_rates(spark):
    cases = list(
        itertools.product(
            [1e-9, 0.1, 0.37, 0.5, 0.9, 0.999999],
            [0.0, 1e-4, 0.5, 1.0, 7.3, 900.0, 20_000.0],
        )
    )
    quantiles_df = make_df(spark, "u double, rate double", cases).withColumn(
        "n", poisson_quantile(F.col("u"), F.col("rate"))
    )
    assert collect_tuples(quantiles_df) == [
        (*case, reference_poisson_quantile(*case)) for case in cases
    ]


def test_source_rates_by_weight_and_by_size(spark):
    rows = [(1, "x" * 64, "large"), (2, "é" * 8, "small"), (3, "x" * 16, None)]
    documents_df = make_df(
        spark, SOURCE_TEXT_SCHEMA, [*rows, (4, None, "blank"), (5, "four", "other")]
    )
    weighted_rates_df = source_rates(
        documents_df,
        {"large": 1, "small": 2, None: 1, "blank": 5, "absent": 9},
        epochs=2,
    )
    expected = [
        ("large", 50 / 64),
        ("small", 100 / 16),
        (None, 50 / 16),
        ("blank", 0.0),
        ("other", 0.0),
    ]
    assert_same_rows(collect_tuples(weighted_rates_df, "source", "rate"), expected)
    expected = [
        ("large", 8 / 18),
        ("small", 4 / 18),
        (None, 4 / 18),
        ("blank", 0.0),
        ("other", 2 / 18),
    ]
    assert_same_rows(
        collect_tuples(source_rates(documents_df), "source", "target_share"), expected
    )
    assert collect_tuples(source_rates(documents_df, {}), "rate") == [(0.0,)] * 5


def test_mix_is_deterministic_and_meets_target_shares_in_each_half(spark):
    sources = ["web"] * 9000 + ["books"] * 990 + ["rare"] * 10
    documents_df = make_df(
        spark,
        SOURCE_TEXT_SCHEMA,
        [(n, "text", source) for n, source in enumerate(sources)],
    )
    rates_df = source_rates(
        documents_df, target_shares := {"web": 0.4, "books": 0.35, "rare": 0.25}
    )
    mixed_rows = collect_dicts(mix_sources(documents_df, rates_df))
    for half in (mixed_rows[:5000], mixed_rows[-5000:]):
        shares = {
            source: count / 5000
            for source, count in Counter(row["source"] for row in half).items()
        }
        assert shares == pytest.approx(target_shares, abs=0.03)
    counts = Counter(row["doc_id"] for row in mixed_rows)
    expected_copies = [
        (doc_id, copy) for doc_id in sorted(counts) for copy in range(counts[doc_id])
    ]
    assert sorted((row["doc_id"], row["copy"]) for row in mixed_rows) == expected_copies
    assert sum(n not in counts for n in range(9000)) / 9000 == pytest.approx(
        math.exp(-4 / 9), abs=0.02
    )
    assert (
        collect_dicts(mix_sources(documents_df.repartition(5), rates_df))
        == mixed_rows
        != collect_dicts(mix_sources(documents_df, rates_df, seed=1))
    )


def test_edge_case_rows(spark):
    rows = [
        (None, "no id", "a"),
        (1, None, "a"),
        (2, "", None),
        (3, "long " * 20_000, None),
        *[(4, "twin", "a")] * 2,
    ]
    documents_df = with_conflicting_columns(
        make_df(spark, SOURCE_TEXT_SCHEMA, [*rows, (5, "no rate", "b")]),
        "copy",
        "draw",
        "origin",
    )
    mixed_rows = collect_dicts(
        mix_sources(
            documents_df,
            make_df(spark, "source string, rate double", [("a", 30.0), (None, 30.0)]),
        )
    )
    first_copies = Counter(
        (row["doc_id"], row["text"], row["source"])
        for row in mixed_rows
        if row["copy"] == 0
    )
    assert first_copies == Counter(rows) and preserves_conflicting_columns(mixed_rows)


@pytest.mark.parametrize("other_rate", [0.0, 100.0])
def test_identical_rows_do_not_cause_partition_skew(spark, other_rate):
    documents_df = spark.range(0, 800, 1, 8).selectExpr(
        "1L AS doc_id", "'same' AS text", "'a' AS source"
    )
    rates_df = make_df(
        spark, "source string, rate double", [("a", 3.0), ("other", other_rate)]
    )
    assert 0 < mix_sources(documents_df.limit(1), rates_df).count() < 4
    assert (
        largest_task_share(spark, lambda: mix_sources(documents_df, rates_df)) <= 0.25
    )


def test_empty_table_and_invalid_weights(spark):
    empty_df = make_df(spark, SOURCE_TEXT_SCHEMA, [])
    assert collect_dicts(mix_sources(empty_df, source_rates(empty_df))) == []
    with pytest.raises(ValueError):
        source_rates(empty_df, {"a": -1})


def test_query_preserves_document_text_and_approximate_corpus_size(spark, medium_data):
    original_texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(medium_data, "documents")
    }
    mixed_rows = collect_dicts(queries.source_mixing(spark, medium_data))
    assert all(row["text"] == original_texts[row["doc_id"]] for row in mixed_rows)
    assert sum(len(row["text"]) for row in mixed_rows) == pytest.approx(
        sum(map(len, original_texts.values())), rel=0.2
    )
