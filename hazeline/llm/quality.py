"""Score document quality with hierarchical empirical Bayes, combining a text classifier with site-level priors.

The proportion of good documents varies by host around the corpus mean, and by path around the host
mean. Both levels follow beta distributions whose prior strengths are estimated from the corpus.
A large site's estimate is dominated by its own data, while a sparse site is shrunk toward its parent.
A document's prior is its path's posterior, and the text classifier supplies the likelihood ratio.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import to_matrix
from hazeline.llm.frames import DOCUMENT_KEY, Scratch, with_document_key, unpack_row
from hazeline.llm.text_classifier import TextClassifier, text_statistics
from hazeline.operators.joins import fits_broadcast, lookup_join
from hazeline.session import checkpointed

MAX_TRAINING_ROWS = 40_000

# Lower and upper bounds on prior strength, as document pseudo-counts.
_WEAKEST, _STRONGEST = 1.0, 1e6


def url_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def url_section(url: Column | str) -> Column:
    """Return the first directory in a URL's path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _with_site_keys(documents: DataFrame, **level_columns: str) -> DataFrame:
    """Add the document key and the ``host`` and ``path`` join keys, each wrapped in a struct for null-safe joins."""
    site_keys = {
        level: F.struct(F.col("row")[column].alias("name"))
        for level, column in level_columns.items()
    }
    return with_document_key(documents).withColumns(site_keys)


def _with_evidence(
    keyed_docs: DataFrame, labels: DataFrame, max_training_rows: int
) -> DataFrame:
    """Fit the classifier and add ``evidence`` and ``good``: the label if present, else the predicted probability."""
    valid_labels = labels.filter(F.col("quality").cast("double").between(0, 1)).groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(
        F.avg(F.col("quality").cast("double")).alias("label")
    )
    features = keyed_docs.select(
        *DOCUMENT_KEY,
        "row.doc_id",
        "host",
        "path",
        text_statistics(F.col("row.text")).alias("values"),
    )
    with Scratch(keyed_docs.sparkSession, "quality") as scratch:
        features = scratch.table(
            lookup_join(features, valid_labels, ["doc_id"], "left")
        )
        sample = (
            features.filter(F.col("label").isNotNull())
            .orderBy("digest")
            .limit(max_training_rows)
        )
        sample = sample.select("values", "label").toArrow()
        targets = sample["label"].to_numpy()
        classifier = TextClassifier.fit(to_matrix(sample["values"]), targets)
        prior_log_odds = math.log((targets.sum() + 1) / ((1 - targets).sum() + 1))
        return checkpointed(
            features.withColumn("evidence", classifier.evidence(F.col("values")))
            .withColumn(
                "good",
                F.coalesce("label", _sigmoid(F.col("evidence") + prior_log_odds)),
            )
            .withColumn("has_words", F.col("values")[0] > 0)
            .drop("values", "label")
        )


def _estimate_prior_strength(
    sites: DataFrame, level: str, parent_count: Column, parent_good: Column
) -> float:
    """Estimate the strength of the parent-level prior, as a document pseudo-count, by the method of moments.

    Variance around the parent mean in excess of sampling noise reflects real differences between sites.
    """
    count = F.col(f"{level}_count")
    good_count = F.col(f"{level}_good")
    parent_mean = parent_good / parent_count
    sampling_var = parent_mean * (1 - parent_mean) * (1 - count / parent_count)
    observed_var = F.pow(good_count - count * parent_mean, 2) / count
    excess_var, max_excess_var = sites.agg(
        F.sum(observed_var - sampling_var), F.sum(sampling_var * (count - 1))
    ).first()
    return (
        min(max(max_excess_var / excess_var - 1, _WEAKEST), _STRONGEST)
        if max_excess_var and excess_var > 0
        else _STRONGEST
    )


def _posterior_mean(
    good_count: Column, count: Column, prior: Column, strength: Column | float
) -> Column:
    """Return the posterior mean of a site's proportion of good documents."""
    return (F.greatest(good_count, F.lit(0.0)) + strength * prior) / (count + strength)


def _effective_sample_size(count: Column, path_strength: float) -> Column:
    """Discount a count passed from a path to its host, or vice versa. More between-path variance discounts it more."""
    return count * path_strength / (count + path_strength)


def _compute_path_priors(classified_docs: DataFrame) -> DataFrame:
    """Compute each path's counts and prior: the ``host_posterior`` from the host's other paths and its ``strength``."""
    paths = classified_docs.groupBy("host", "path").agg(
        F.count("*").alias("path_count"), F.sum("good").alias("path_good")
    )
    paths = checkpointed(paths)
    hosts = paths.groupBy("host").agg(
        F.sum("path_count").alias("host_count"), F.sum("path_good").alias("host_good")
    )
    total_count, total_good = paths.agg(
        F.zeroifnull(F.sum("path_count")), F.zeroifnull(F.sum("path_good"))
    ).first()
    host_strength = _estimate_prior_strength(
        hosts, "host", F.lit(max(total_count, 1)), F.lit(total_good)
    )
    with_hosts = lookup_join(paths, hosts, ["host"])
    path_strength = _estimate_prior_strength(
        with_hosts, "path", F.col("host_count"), F.col("host_good")
    )

    effective_count = _effective_sample_size(F.col("path_count"), path_strength)
    effective_good = effective_count * F.col("path_good") / F.col("path_count")
    host_totals = paths.groupBy("host").agg(
        F.sum(effective_count).alias("votes"), F.sum(effective_good).alias("good_votes")
    )
    other_count = F.col("votes") - effective_count
    corpus_mean = F.lit((total_good + 1) / (total_count + 2))
    return lookup_join(paths, host_totals, ["host"]).select(
        *paths.columns,
        _posterior_mean(
            F.col("good_votes") - effective_good,
            other_count,
            corpus_mean,
            host_strength,
        ).alias("host_posterior"),
        _effective_sample_size(other_count + host_strength, path_strength).alias(
            "strength"
        ),
    )


def _score_documents(
    keyed_docs: DataFrame, labels: DataFrame, threshold: float, max_training_rows: int
) -> DataFrame:
    classified_docs = _with_evidence(keyed_docs, labels, max_training_rows)
    # Use leave-one-out path counts to avoid double-counting the document's own text.
    leave_one_out_counts = F.col("path_good") - F.col("good"), F.col("path_count") - 1
    path_posterior = _posterior_mean(
        *leave_one_out_counts, F.col("host_posterior"), F.col("strength")
    )
    prior_log_odds = F.log(path_posterior) - F.log(
        F.greatest(1 - path_posterior, F.lit(1e-15))
    )
    score = F.when(
        F.col("has_words"), _sigmoid(F.col("evidence") + prior_log_odds)
    ).otherwise(0.0)
    priors = checkpointed(_compute_path_priors(classified_docs))
    with_priors = lookup_join(
        classified_docs, priors, ["host", "path"], small=fits_broadcast(priors)
    )
    return with_priors.withColumns(
        {"path_posterior": path_posterior, "score": score, "keep": score >= threshold}
    )


def quality_scores(
    documents: DataFrame,
    labels: DataFrame,
    host: str,
    path: str,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return one row per document with its ``score`` (the probability that it is good) and a ``keep`` flag.

    The output includes the score's components: the text ``evidence``, and the ``host_posterior`` and
    ``path_posterior`` excluding the document itself. ``host`` and ``path`` name the columns for the two
    levels; :func:`url_host` and :func:`url_section` derive them from a URL. ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1) for a subset of documents. The classifier is trained on at most ``max_training_rows``
    of those, sampled by hash. All other statistics are computed over the full corpus.

    Text that is null or has no words scores 0. A null host or path is treated as a separate site. Null
    labels are ignored, and multiple labels for one id are averaged. If all labels are equal, the text
    provides no evidence and only the priors apply; with no labels, every text scores 0.5. ``threshold``
    is inclusive. Rows with null or duplicate ids are scored individually. Other columns are ignored, and
    empty input returns no rows.
    """
    scored = _score_documents(
        _with_site_keys(documents, host=host, path=path),
        labels,
        threshold,
        max_training_rows,
    )
    site_cols = F.col("host.name").alias("host"), F.col("path.name").alias("path")
    return scored.select(
        "doc_id",
        *site_cols,
        "evidence",
        "host_posterior",
        "path_posterior",
        "score",
        "keep",
    )


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: str,
    path: str,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return the documents that :func:`quality_scores` flags as ``keep``, preserving all input columns."""
    keyed_docs = _with_site_keys(documents, host=host, path=path)
    join_keys = [*DOCUMENT_KEY, "host", "path"]
    rejected = (
        _score_documents(keyed_docs, labels, threshold, max_training_rows)
        .filter(~F.col("keep"))
        .select(*join_keys)
    )
    return unpack_row(lookup_join(keyed_docs, rejected, join_keys, "left_anti"))
