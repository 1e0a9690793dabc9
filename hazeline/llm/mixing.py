"""Mix sources to target weights using Poisson sampling with replacement.

A source's sampling rate is its target size divided by its actual size. Each document's copy count is
drawn from a Poisson distribution with that mean, so the mix matches the weights in expectation and
documents are sampled independently. No source needs to be collected or ranked.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.frames import make_temp_column_names
from hazeline.operators.joins import fits_broadcast, lookup_join
from hazeline.session import checkpointed, get_shuffle_partitions

_COPIES_PER_BLOCK = 64


def poisson_quantile(uniform: Column, rate: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``uniform``.

    Terms are computed in log space to avoid underflow at large rates. The sum is truncated where the
    remaining tail probability is below double precision.
    """

    def add_term(acc: Column, count: Column) -> Column:
        cdf = acc["total"] + F.exp(acc["log_term"])
        return F.struct(
            (acc["passed"] + (cdf <= uniform).cast("long")).alias("passed"),
            cdf.alias("total"),
            (acc["log_term"] + F.log(rate / (count + 1))).alias("log_term"),
        )

    counts = F.sequence(F.lit(0), F.ceil(rate + 9 * F.sqrt(rate) + 12))
    initial = F.struct(
        F.lit(0).cast("long").alias("passed"),
        F.lit(0.0).alias("total"),
        (-rate).alias("log_term"),
    )
    return F.when(rate > 0, F.aggregate(counts, initial, add_term)["passed"]).otherwise(
        0
    )


def source_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the text size in ``bytes``, ``target_share`` of the mix and sampling ``rate`` for each ``source``.

    The target size is ``epochs`` times the corpus size. Shares are proportional to ``weights`` if given,
    with zero for unlisted sources, and otherwise to source size raised to ``exponent``. They are
    normalized to sum to one over the sources that have text. Null is treated as a separate source.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    weight = F.pow("bytes", F.lit(exponent))
    if weights is not None:
        named_weights = {
            name: float(value) for name, value in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)).cast("array<string>"),
            F.lit(list(named_weights.values())),
        )
        weight = F.when(
            F.col("source").isNull(), float(weights.get(None, 0))
        ).otherwise(weight_map[F.col("source")])
    sizes = documents.groupBy("source").agg(
        F.zeroifnull(F.sum(F.octet_length("text"))).alias("bytes")
    )
    sizes = checkpointed(
        sizes.withColumn("weight", F.zeroifnull(F.when(F.col("bytes") > 0, weight)))
    )
    total_bytes, total_weight = sizes.agg(F.sum("bytes"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = F.zeroifnull(
        F.try_divide(share * float(epochs * (total_bytes or 0)), F.col("bytes"))
    )
    return sizes.select(
        "source", "bytes", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample documents at the rates from :func:`source_rates` and return all copies in a global random order.

    Adds ``copy``, a zero-based index per document, and ``shuffle_key``, by which the result is sorted.
    Copy counts and order are derived from hashes of the seed, id and text, so they are deterministic
    across runs and retries. Null ids and texts are sampled normally, and duplicate rows get the same
    copy count. Documents whose source has no rate are dropped. Empty input returns an empty result.
    """
    source_key_col, partition_col, rate_col, last_copy_col, block_start_col = (
        temp_cols
    ) = make_temp_column_names(documents, "origin", "reader", "rate", "last", "first")
    rate_lookup = rates.select(
        F.struct("source").alias(source_key_col), F.col("rate").alias(rate_col)
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    # Duplicate rows hash to the same key. Salt with the input partition id so that shuffles can spread them out.
    keyed = documents.withColumns(
        {
            source_key_col: F.struct("source"),
            "shuffle_key": doc_hash,
            partition_col: F.spark_partition_id(),
        }
    )
    uniform = F.shiftrightunsigned("shuffle_key", 11) / float(2**53)
    blocks = (
        lookup_join(
            keyed, rate_lookup, [source_key_col], small=fits_broadcast(rate_lookup)
        )
        .withColumn(last_copy_col, poisson_quantile(uniform, F.col(rate_col)) - 1)
        .withColumn(
            block_start_col,
            F.explode(
                F.when(
                    F.col(last_copy_col) >= 0,
                    F.sequence(F.lit(0), last_copy_col, F.lit(_COPIES_PER_BLOCK)),
                )
            ),
        )
    )
    if not rates.filter(F.col("rate") > _COPIES_PER_BLOCK).isEmpty():
        # Avoid skew: a small, heavily upsampled source would otherwise be exploded in the few tasks that read it.
        blocks = blocks.repartition(
            get_shuffle_partitions(documents.sparkSession),
            "shuffle_key",
            partition_col,
            block_start_col,
        )
    return (
        blocks.withColumn(
            "copy",
            F.explode(
                F.sequence(
                    block_start_col,
                    F.least(
                        F.col(block_start_col) + _COPIES_PER_BLOCK - 1, last_copy_col
                    ),
                )
            ),
        )
        .withColumn("shuffle_key", F.xxhash64("shuffle_key", "copy"))
        .orderBy("shuffle_key", partition_col)
        .drop(*temp_cols)
    )
