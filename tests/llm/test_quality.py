"""Test quality scoring on held-out labels and hand-built sites. The low-quality texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from hazeline.llm import queries
from hazeline.llm.quality import drop_low_quality, quality_scores, url_host, url_section
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, evaluate, make_df, collect_tuples

SITE_TEXT_SCHEMA = "doc_id bigint, text string, site string, folder string"
LABEL_SCHEMA = "doc_id bigint, quality int"


def score_by_site(spark, labels_by_site):
    """Score one extra unlabeled document per site. All texts are identical, so scores differ only by site."""
    rows = [
        (*site, label)
        for site, labels in labels_by_site.items()
        for label in [*labels, None]
    ]
    documents_df = make_df(
        spark,
        SITE_TEXT_SCHEMA,
        [(n, "the same words", host, path) for n, (host, path, _) in enumerate(rows)],
    )
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(n, row[2]) for n, row in enumerate(rows)]
    )
    scores = collect_dicts(quality_scores(documents_df, labels_df, "site", "folder"))
    return {
        (row["host"], row["path"]): row
        for row in scores
        if rows[row["doc_id"]][2] is None
    }


def test_held_out_accuracy(spark, medium_data):
    documents_df, labels_df = (
        queries.read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    scores_df = quality_scores(
        documents_df,
        labels_df.filter("doc_id % 2 = 0"),
        **queries.DOCUMENT_SITE_COLUMNS,
    )
    held_out = scores_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").groupBy(
        "quality"
    )
    (_, false_positive_rate), (_, recall) = collect_tuples(
        held_out.agg(F.avg(F.col("keep").cast("int")).alias("kept"))
    )
    assert false_positive_rate <= 0.15 and recall >= 0.97


def test_large_site_follows_its_labels_and_sparse_site_shrinks_toward_prior(spark):
    good_sites = {(f"good{n}", "p"): [1] * 18 + [0] * 2 for n in range(8)}
    scores = score_by_site(
        spark,
        {
            **good_sites,
            ("large", "p"): [0] * 40,
            ("sparse", "p"): [0],
            ("new", "p"): [],
        },
    )
    large_score, sparse_score, new_score = (
        scores[host, "p"]["score"] for host in ("large", "sparse", "new")
    )
    assert (
        large_score
        < 0.1
        < 0.3
        < sparse_score
        < new_score
        == pytest.approx(145 / 203, abs=0.01)
    )


def test_path_inherits_host_prior_and_can_override_it(spark):
    sites = {
        (host, path): [label] * 20
        for host, label in [("fine", 1), ("poor", 0)]
        for path in "abc"
    }
    scores = score_by_site(
        spark,
        {**sites, ("fine", "spam"): [0] * 20, ("fine", "new"): [], ("poor", "new"): []},
    )
    keep_flags = [
        scores[site]["keep"]
        for site in [("fine", "new"), ("poor", "new"), ("fine", "spam")]
    ]
    assert keep_flags == [True, False, False]


def test_sites_differing_only_by_sampling_noise_are_pooled(spark):
    scores = score_by_site(
        spark,
        {(f"host{n}", "p"): [1] * (7 + n % 3) + [0] * (3 - n % 3) for n in range(9)},
    )
    assert (
        max(row["score"] for row in scores.values())
        - min(row["score"] for row in scores.values())
        < 0.001
    )


def test_edge_case_rows(spark):
    def generate_junk_text(seed):
        return generate_text(seed, 80).upper().replace(" ", "!! ")

    training_rows = [
        (
            n,
            generate_text(n, 80) if n % 3 else generate_junk_text(n),
            f"host{n % 2}",
            "p",
        )
        for n in range(90)
    ]
    good_rows = [
        (100, generate_text(100, 80), None, None),
        (None, generate_text(101, 80), "x", None),
    ]
    good_rows += [(102, generate_text(102, 80), "x", "p")] * 2
    bad_rows = [
        (None, generate_junk_text(103), "x", "p"),
        (102, generate_junk_text(104), "x", "p"),
        (105, None, "x", "p"),
        (106, " \n", None, "p"),
    ]
    bad_rows.append((107, generate_junk_text(107) * 3000, "x", "p"))
    labels = [(n, int(n % 3 > 0)) for n in range(90)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    documents_df = with_conflicting_columns(
        make_df(spark, SITE_TEXT_SCHEMA, training_rows + good_rows + bad_rows),
        "host",
        "keep",
        "label",
    )
    result = collect_dicts(
        drop_low_quality(
            documents_df,
            make_df(spark, LABEL_SCHEMA, labels),
            "site",
            "folder",
            max_training_rows=80,
        )
    )
    assert preserves_conflicting_columns(result)
    assert sorted(row["text"] for row in result) == sorted(
        row[1] for row in [row for row in training_rows if row[0] % 3] + good_rows
    )


def test_empty_labels_or_documents(spark):
    documents_df = make_df(
        spark, SITE_TEXT_SCHEMA, [(1, "one", "a", "p"), (2, "two", "b", "p")]
    )
    empty_labels_df = make_df(spark, LABEL_SCHEMA, [])
    assert (
        collect_tuples(
            quality_scores(documents_df, empty_labels_df, "site", "folder"),
            "score",
            "keep",
        )
        == [(0.5, True)] * 2
    )
    assert (
        collect_dicts(
            quality_scores(documents_df.limit(0), empty_labels_df, "site", "folder")
        )
        == []
    )


def test_extracts_url_host_and_section(spark):
    urls = [
        "https://Blog.Example.com/en/1?x=/y/",
        "http://example.org/top.html",
        "not a url",
        None,
    ]
    assert evaluate(spark, url_host, "string", urls) == [
        "blog.example.com",
        "example.org",
        None,
        None,
    ]
    assert evaluate(spark, url_section, "string", urls) == ["en", "", None, None]


def test_query_scores_every_document(spark, small_data):
    scores = collect_tuples(
        queries.quality_classifier(spark, small_data), "doc_id", "score"
    )
    assert [row[:1] for row in scores] == collect_tuples(
        queries.read_table(spark, small_data, "documents"), "doc_id"
    )
    assert all(0 <= score <= 1 for _, score in scores)
