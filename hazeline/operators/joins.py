"""Join strategies for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.times import HOUR, MINUTE, period_index, add_seconds
from hazeline.session import checkpointed, get_shuffle_partitions

BROADCAST_BYTES = 32 * 2**20
# Number of 64-bit words in the Bloom filter, about 20 MB as a broadcast table.
FILTER_WORDS = 2**19

_PERIOD_BUCKET_SIZE = 12 * HOUR
_REQUESTS_PER_SHARD = 128
_SHORT_INTERVAL = 8 * MINUTE


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. This scans it, so prefer a checkpointed input."""
    size_bytes = df.agg(
        F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    ).first()[0]
    return size_bytes <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    small: bool = False,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` table with few rows per key.

    Set ``small`` (see :func:`fits_broadcast`) to broadcast the lookup and avoid shuffling ``rows``. Otherwise
    adaptive query execution (AQE) splits skewed partitions. That requires both sides to come directly
    from a shuffle, which a lookup just aggregated by the same keys does not; the rebalance hint adds one.
    """
    return rows.join(
        lookup.hint("broadcast" if small else "rebalance"), list(keys), how
    )


def prefilter_by_keys(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[Column | str],
    how: str = "left_semi",
) -> DataFrame:
    """Return the ``rows`` whose ``keys`` may be in ``other`` or, with ``left_anti``, are definitely not.

    Use this before a selective exact join to prune ``rows`` without shuffling them. The keys, which
    must have the same types on both sides, are broadcast as a Bloom filter of bounded size. The
    false positive rate increases with the number of distinct keys.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask),
        how,
    )


def salted_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Inner join on ``keys``, salting hot keys in ``rows`` by ``id_column`` and replicating ``other`` per salt.

    Intended for joins with a high fan-out, which AQE cannot predict. A key is hot if it has more
    rows than the average shuffle partition, so there are fewer hot keys than partitions.
    """
    rows = checkpointed(rows)
    key_hash = F.xxhash64(
        *(F.col(name).cast(rows.schema[name].dataType) for name in keys)
    )
    shard_size = rows.count() // get_shuffle_partitions(rows.sparkSession) + 1
    hot_keys = (
        rows.groupBy(key_hash)
        .agg(F.ceil(F.count("*") / shard_size).alias("shards"))
        .filter(F.col("shards") > 1)
        .collect()
    )
    shards_by_key = F.create_map(
        *(F.lit(value) for pair in hot_keys for value in pair)
    ).cast("map<bigint, bigint>")
    num_shards = F.coalesce(F.try_element_at(shards_by_key, key_hash), F.lit(1))
    salted = rows.withColumn("_shard", F.pmod(F.xxhash64(id_column), num_shards))
    replicated = other.withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    return salted.join(replicated, [*keys, "_shard"]).drop("_shard")


def period_join(requests: DataFrame, rows: DataFrame, key: str, time: str) -> DataFrame:
    """Range join each request to the rows with the same ``key`` whose ``time`` is in ``(after, until]``.

    ``requests`` must have ``request_id``, ``key``, ``after`` and ``until``. Both sides are joined on 12-hour
    buckets. The output is far larger than the inputs, which Spark cannot predict, so hot buckets
    are salted: their requests are hashed into shards, and their rows are replicated to each shard.
    """
    join_keys = [key, "_block"]
    buckets = F.sequence(
        period_index("after", _PERIOD_BUCKET_SIZE),
        period_index("until", _PERIOD_BUCKET_SIZE),
    )
    bucketed_requests = requests.withColumn("_block", F.explode(buckets))
    shard_counts = bucketed_requests.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / _REQUESTS_PER_SHARD).alias("_shards")
    )
    salted = lookup_join(bucketed_requests, shard_counts, join_keys).withColumn(
        "_shard", F.pmod(F.xxhash64("request_id"), F.col("_shards"))
    )
    replicated = (
        prefilter_by_keys(
            rows.withColumn("_block", period_index(time, _PERIOD_BUCKET_SIZE)),
            bucketed_requests,
            join_keys,
        )
        .join(shard_counts, join_keys)
        .withColumn("_shard", F.explode(F.sequence(F.lit(0), F.col("_shards") - 1)))
    )
    return (
        replicated.repartition(
            get_shuffle_partitions(rows.sparkSession), *join_keys, "_shard"
        )
        .join(salted, [*join_keys, "_shard"])
        .filter((F.col(time) > F.col("after")) & (F.col(time) <= F.col("until")))
        .drop("_block", "_shard", "_shards", "after", "until")
    )


def interval_join(
    events: DataFrame, intervals: DataFrame, key: str, time: str
) -> DataFrame:
    """Join each event to the interval with the same ``key`` that contains its ``time``.

    Intervals are ``[valid_from, valid_to)`` and must not overlap within a key. Short intervals are
    bucketed by minute and long ones by hour, so an event is compared with at most about 70 candidates,
    whether its key's intervals last a second or several hours.
    """

    def bucket_index(timestamp: Column | str) -> Column:
        return F.floor(F.unix_seconds(timestamp) / F.col("_width"))

    is_short = F.col("valid_to") <= add_seconds("valid_from", _SHORT_INTERVAL)
    bucketed_intervals = intervals.withColumn(
        "_width", F.when(is_short, MINUTE).otherwise(HOUR)
    ).withColumn(
        "_drawer",
        F.explode(F.sequence(bucket_index("valid_from"), bucket_index("valid_to"))),
    )
    probes = events.withColumn("_width", F.explode(F.lit([MINUTE, HOUR]))).withColumn(
        "_drawer", bucket_index(time)
    )
    return (
        probes.join(bucketed_intervals, [key, "_width", "_drawer"])
        .filter(
            (F.col(time) >= F.col("valid_from")) & (F.col(time) < F.col("valid_to"))
        )
        .drop("_width", "_drawer", "valid_from", "valid_to")
    )
