"""Near-duplicate line removal using an exact set-similarity join (Xiao et al., 2008).

Exact duplicates are reduced to their first occurrence before the join. Each remaining line is indexed
under its rarest words (the prefix filter). Pairs within a posting list that also pass the length and
positional filters are verified against their actual words.

One earlier match is enough to mark a line as a duplicate, so the join does not enumerate all pairs.
Each line first probes a few candidates from its own partition of each posting list. If none match and
more exist, it is retried with a much larger quota until it matches or its candidates are exhausted.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.frames import (
    DOCUMENT_KEY,
    Scratch,
    with_document_key,
    union,
    unpack_row,
)
from hazeline.llm.line_filters import (
    ASKING,
    EARLIER_LINE_KEY,
    LISTED,
    PARTIAL,
    find_candidate_pairs,
)
from hazeline.llm.line_signatures import (
    LINE_KEY,
    fold_case,
    min_token_for_count,
    build_line_signatures,
)
from hazeline.operators.joins import fits_broadcast, lookup_join
from hazeline.session import checkpointed

PART_ROWS = 4096

_INITIAL_CANDIDATE_QUOTA = 4
_QUOTA_GROWTH_FACTOR = 64


def _explode_prefix_tokens(lines: DataFrame) -> DataFrame:
    return lines.select("outline", F.posexplode("prefix").alias("position", "token"))


class _SimilarityJoin:
    """Multi-pass similarity self-join over distinct ``lines``, verified against the source ``texts``."""

    def __init__(
        self,
        texts: DataFrame,
        lines: DataFrame,
        threshold: Fraction,
        part_rows: int,
        scratch: Scratch,
    ):
        self._texts = texts
        self._lines = lines
        self._threshold = threshold
        self._scratch = scratch
        self._least_frequent = min_token_for_count(part_rows)
        self._frequent = scratch.table(
            _explode_prefix_tokens(lines).filter(F.col("token") >= self._least_frequent)
        )
        partition_counts = self._frequent.groupBy("token").agg(
            F.ceil(F.count("*") / part_rows).alias("parts")
        )
        self._long_lists = scratch.table(partition_counts.filter(F.col("parts") > 1))
        self._few_long_lists = fits_broadcast(self._long_lists)

    def _dealt(self, entries: DataFrame, role: int, reach: int = 1) -> DataFrame:
        """Replicate each entry to up to ``reach`` partitions of its token's posting list, starting with its own."""
        num_partitions = F.coalesce("parts", F.lit(1))
        salt = (
            F.pmod(F.xxhash64("outline"), num_partitions) + F.col("step")
        ) % num_partitions
        partition_key = F.when(num_partitions > 1, F.xxhash64("token", salt)).otherwise(
            F.col("token")
        )
        partial_flag = F.when(
            F.lit(bool(role & ASKING)) & (num_partitions > reach), PARTIAL
        ).otherwise(0)
        return (
            lookup_join(
                entries, self._long_lists, ["token"], "left", self._few_long_lists
            )
            .withColumn(
                "step",
                F.explode(
                    F.sequence(F.lit(0), F.least(num_partitions, F.lit(reach)) - 1)
                ),
            )
            .select(
                "outline",
                (role + partial_flag).alias("role"),
                "position",
                F.array(partition_key).alias("parts"),
            )
        )

    def _first_pass(self) -> tuple[DataFrame, int]:
        """Return the entries for all lines and their count. Rare tokens' posting lists are too short to split."""
        rare_tokens = F.filter("prefix", lambda token: token < self._least_frequent)
        rare_entries = self._lines.select(
            "outline", F.lit(LISTED | ASKING), F.lit(0), rare_tokens
        )
        entry_count = self._lines.agg(F.zeroifnull(F.sum("entries"))).first()[0]
        return (
            self._dealt(self._frequent, LISTED | ASKING).union(rare_entries),
            entry_count,
        )

    def _further_pass(self, unresolved: DataFrame, reach: int) -> tuple[DataFrame, int]:
        """Return the entries for the ``unresolved`` lines and the posting lists they probe, plus the entry count."""
        probes = lookup_join(
            self._lines, unresolved, LINE_KEY, "left_semi", fits_broadcast(unresolved)
        )
        probes = self._scratch.table(_explode_prefix_tokens(probes))
        tokens = probes.select("token").distinct()
        postings = lookup_join(
            _explode_prefix_tokens(self._lines),
            tokens,
            ["token"],
            "left_semi",
            fits_broadcast(tokens),
        )
        entries = self._scratch.table(
            self._dealt(postings, LISTED).union(self._dealt(probes, ASKING, reach))
        )
        return entries, entries.count()

    def _verified(self, pairs: DataFrame, few: bool) -> DataFrame:
        """Return the keys of lines that meet the Jaccard threshold with at least one of their candidates."""
        numerator = self._threshold.numerator
        denominator = self._threshold.denominator

        @F.arrow_udf("boolean")
        def is_similar_udf(left: pa.Array, right: pa.Array) -> pa.Array:
            word_sets = (
                (
                    set(line.as_py().split())
                    for line in fold_case(side).cast(pa.binary())
                )
                for side in (left, right)
            )
            return pa.array(
                [
                    len(x & y) * (numerator + denominator)
                    >= (len(x) + len(y)) * numerator
                    for x, y in zip(*word_sets)
                ]
            )

        required_lines = pairs.select(*LINE_KEY).union(pairs.select(*EARLIER_LINE_KEY))
        required_lines = required_lines.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set("line").alias("numbers")
        )
        documents = lookup_join(
            self._texts, required_lines, DOCUMENT_KEY, small=few
        ).withColumn("lines", F.split("text", "\n"))
        lines = documents.select(
            *DOCUMENT_KEY, "lines", F.explode("numbers").alias("line")
        )
        lines = self._scratch.table(
            lines.select(*LINE_KEY, F.get("lines", "line").alias("words")).distinct()
        )
        pair_texts = pairs.join(
            lines.toDF(*EARLIER_LINE_KEY, "earlier_words"), EARLIER_LINE_KEY
        ).join(lines, LINE_KEY)
        return self._scratch.table(
            pair_texts.filter(is_similar_udf("words", "earlier_words")).select(
                *LINE_KEY
            )
        )

    def later_matches(self) -> DataFrame:
        """Return the keys of all lines that match an earlier line. The result may contain duplicates."""
        entries = self._first_pass()
        quota_multiplier = 1
        matches = []
        while True:
            candidates = self._scratch.table(
                find_candidate_pairs(
                    *entries,
                    self._threshold,
                    _INITIAL_CANDIDATE_QUOTA * quota_multiplier,
                )
            )
            pairs = candidates.filter(F.col("earlier_line").isNotNull())
            matches.append(
                self._verified(
                    pairs, few=quota_multiplier > 1 and fits_broadcast(pairs)
                )
            )
            partially_searched = candidates.filter(
                F.col("earlier_line").isNull()
            ).select(*LINE_KEY)
            unresolved = self._scratch.table(
                partially_searched.join(matches[-1], LINE_KEY, "left_anti")
            )
            if not unresolved.count():
                return union(matches)
            quota_multiplier *= _QUOTA_GROWTH_FACTOR
            entries = self._further_pass(unresolved, reach=quota_multiplier)


def _find_duplicate_lines(
    texts: DataFrame, threshold: Fraction, part_rows: int, scratch: Scratch
) -> DataFrame:
    """Return the keys of lines that are exact or near-duplicates of an earlier line."""
    first_occurrence = F.min(F.struct(*LINE_KEY, "outline", "prefix")).alias("first")
    line_key = F.struct(*LINE_KEY)
    with Scratch(texts.sparkSession, "line-signatures") as signature_scratch:
        signatures = signature_scratch.table(build_line_signatures(texts, threshold))
        distinct_lines = signatures.groupBy("content").agg(
            first_occurrence, F.when(F.count("*") > 1, F.col("content")).alias("copied")
        )
        distinct_lines = scratch.table(
            distinct_lines.select(
                "first.*", "copied", F.size("first.prefix").alias("entries")
            )
        )
        exact_duplicates = signatures.join(
            distinct_lines.select(
                F.col("copied").alias("content"), line_key.alias("original")
            ),
            "content",
        )
        exact_duplicates = scratch.table(
            exact_duplicates.filter(line_key != F.col("original")).select(*LINE_KEY)
        )
    return exact_duplicates.union(
        _SimilarityJoin(
            texts, distinct_lines, threshold, part_rows, scratch
        ).later_matches()
    )


def _remove_lines(text: Column, removed_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    # Bind the split text to a lambda argument so it is evaluated once. As a column, a downstream filter
    # would repeat the split for every line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]


def remove_similar_lines(
    documents: DataFrame, threshold: float = 0.8, part_rows: int = PART_ROWS
) -> DataFrame:
    """Remove lines from ``text`` whose word-level Jaccard similarity to an earlier line is at least ``threshold``.

    Adds ``removed_lines``, their 0-based indices. Lines are split on line feeds, and words are split on ASCII
    whitespace and compared in lowercase. Lines are ordered by document id, then by line number. Matching
    runs against the original input, so a removed line can still cause later lines to be removed.

    Lines without words are preserved, null text stays null, and text with all lines removed becomes empty.
    Null ids sort last, and ties on id are broken by a hash of the text. Rows with the same id and text are
    treated as one document and get the same result. Empty input yields empty output. ``part_rows`` is the
    size above which a word's posting list is split across tasks; it does not affect the result.
    """
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < threshold_ratio <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    keyed_df = with_document_key(documents)
    texts = keyed_df.select(*DOCUMENT_KEY, F.make_valid_utf8("row.text").alias("text"))
    with Scratch(documents.sparkSession, "similar-lines") as scratch:
        duplicates = _find_duplicate_lines(
            texts, threshold_ratio, part_rows, scratch
        ).groupBy(*DOCUMENT_KEY)
        duplicates = checkpointed(
            duplicates.agg(F.sort_array(F.collect_set("line")).alias("removed"))
        )
    text = F.col("row.text")
    removed_indices = F.col("removed")
    return unpack_row(
        lookup_join(keyed_df, duplicates, DOCUMENT_KEY, "left"),
        text=F.when(removed_indices.isNull(), text).otherwise(
            _remove_lines(text, removed_indices)
        ),
        removed_lines=F.coalesce(removed_indices, F.array().cast("array<int>")),
    )
