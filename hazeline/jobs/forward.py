"""Forward log messages to a lake table that emulates a partitioned topic."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.times import MINUTE, period_index
from hazeline.operators.timeline import with_running_aggregate
from hazeline.session import cached
from hazeline.sources.lake import FORWARDED, KEY_POSITIONS, Lake


@dataclass(frozen=True)
class DeliveryCounts:
    """Delivery metrics for the distinct messages in a batch. Failed messages are resent when the batch is retried."""

    delivered: int
    already_delivered: int
    failed: int


def _add_key_positions(
    messages_df: DataFrame, last_positions_df: DataFrame
) -> DataFrame:
    """Add ``key_position``, continuing each key's sequence. Window partitions are bounded to one key and minute."""
    bucket_cols = ["msg_key", "minute"]
    bucketed_df = messages_df.withColumn("minute", period_index("arrived_at", MINUTE))
    prior_counts_df = with_running_aggregate(
        bucketed_df.groupBy(*bucket_cols).count(),
        ["msg_key"],
        F.col("minute"),
        F.sum,
        "count",
        "earlier",
    )
    base_offset = F.zeroifnull("last_position") + F.zeroifnull("earlier")
    offsets_df = prior_counts_df.join(last_positions_df, "msg_key", "left").select(
        *bucket_cols, base_offset.alias("before")
    )
    position_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_cols).orderBy("arrived_at", "message_id")
    )
    return bucketed_df.join(offsets_df, bucket_cols).withColumn(
        "key_position", F.col("before") + position_in_bucket
    )


def forward_messages(
    log_df: DataFrame,
    lake: Lake,
    num_partitions: int,
    report_counts: Callable[[DeliveryCounts], None],
) -> None:
    """Append undelivered messages to the destination, hash-partitioned by key and in arrival order per key.

    Each batch is delivered atomically. The last position of each key is then updated from the
    destination table, so retrying a batch also recovers from a crash between the two writes.
    """
    if num_partitions < 1:
        raise ValueError("the destination needs at least one partition")
    destination_table = lake.table(FORWARDED)
    positions_table = lake.table(KEY_POSITIONS)
    deduped_df = log_df.dropDuplicates(["message_id"]).fillna({"msg_key": ""})
    with cached(
        deduped_df.withColumn(
            "topic_partition", F.pmod(F.xxhash64("msg_key"), F.lit(num_partitions))
        )
    ) as messages_df:
        message_count = messages_df.count()
        try:
            delivered_count = destination_table.upsert(
                _add_key_positions(
                    destination_table.absent(messages_df), positions_table.read()
                )
            ).count()
        except Exception:
            report_counts(DeliveryCounts(0, 0, message_count))
            raise
        max_positions_df = (
            destination_table.read_alongside(messages_df)
            .groupBy("msg_key")
            .agg(F.max("key_position").alias("reached"))
        )
    updates_df = max_positions_df.join(
        positions_table.read(), "msg_key", "left"
    ).filter(F.col("reached") > F.zeroifnull("last_position"))
    positions_table.upsert(
        updates_df.select("msg_key", F.col("reached").alias("last_position"))
    )
    report_counts(DeliveryCounts(delivered_count, message_count - delivered_count, 0))
