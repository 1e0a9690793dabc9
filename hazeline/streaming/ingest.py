"""Streaming ingestion from polled pages to the raw log, and from the log to the silver table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.jobs.forward import DeliveryCounts, forward_messages
from hazeline.jobs.ingest import (
    IngestCounts,
    PollCounts,
    ingest_messages,
    publish_polls,
)
from hazeline.operators.feed import oldest_open_poll_start
from hazeline.session import cached
from hazeline.sources.kafka import Topic
from hazeline.sources.lake import FORWARDED, RAW_LOG, SILVER, Lake
from hazeline.sources.schemas import FEED_PAGES_SCHEMA
from hazeline.streaming.runner import await_jobs, log_counts, running_job, start_job

POLL_SECONDS = 600
TOPIC_PARTITIONS = 6


def start_feed_publisher(
    pages_df: DataFrame,
    lake: Lake,
    every_seconds: int | None = None,
    report: Callable[[PollCounts], None] = log_counts,
) -> StreamingQuery:
    """Publish new readings from a stream of pages to the raw log, in complete polls, oldest first.

    A long-running job buffers pages until their poll is known to be complete, since a later page can
    still fail the poll. A one-off run treats all polls as complete at the end of its input and blocks
    until they are published.
    """
    page_buffer = lake.state_table(RAW_LOG, "held", FEED_PAGES_SCHEMA)

    def publish_completed_polls(batch_df: DataFrame) -> None:
        with cached(
            batch_df.unionByName(page_buffer.read().drop("updated_at")).dropDuplicates(
                ["page_id"]
            )
        ) as deduped_df:
            is_pending = F.col("polled_at") >= oldest_open_poll_start(
                deduped_df, POLL_SECONDS
            )
            pending_polls_df = (
                deduped_df.filter(is_pending).select("poll_id").distinct()
            )
            report(
                publish_polls(
                    deduped_df.join(pending_polls_df, "poll_id", "left_anti"), lake
                )
            )
            page_buffer.replace(
                deduped_df.join(pending_polls_df, "poll_id", "left_semi")
            )

    if every_seconds is not None or running_job(RAW_LOG, lake):
        return start_job(
            RAW_LOG, pages_df, lake, publish_completed_polls, every_seconds
        )
    await_jobs(query := start_job(RAW_LOG, pages_df, lake, page_buffer.upsert, None))
    if not page_buffer.read().isEmpty():
        with cached(
            page_buffer.read().drop("updated_at").dropDuplicates(["page_id"])
        ) as deduped_df:
            report(publish_polls(deduped_df, lake))
        page_buffer.clear()
    return query


def start_log_forwarder(
    topic: Topic, lake: Lake, every_seconds: int | None = None
) -> StreamingQuery:
    """Forward every message published to the lake's raw log to a Kafka topic."""
    return start_job(
        f"{RAW_LOG}_to_{topic.name}",
        lake.table(RAW_LOG).read_stream(),
        lake,
        topic.send,
        every_seconds,
    )


def start_stored_forwarder(
    log: DataFrame,
    lake: Lake,
    every_seconds: int | None = None,
    partitions: int = TOPIC_PARTITIONS,
    report: Callable[[DeliveryCounts], None] = log_counts,
) -> StreamingQuery:
    """Forward an arrival-ordered message stream to a partitioned table, exactly once and in order per key."""
    return start_job(
        FORWARDED,
        log,
        lake,
        lambda batch_df: forward_messages(batch_df, lake, partitions, report),
        every_seconds,
    )


def start_silver_ingest(
    log: DataFrame,
    lake: Lake,
    every_seconds: int | None = None,
    report: Callable[[IngestCounts], None] = log_counts,
) -> StreamingQuery:
    """Validate a stream of JSON messages and store the deduplicated readings. Late data is never dropped."""
    return start_job(
        SILVER,
        log,
        lake,
        lambda batch_df: report(ingest_messages(batch_df, lake)),
        every_seconds,
    )
