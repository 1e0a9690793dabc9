"""Ingest batches of new input into the raw log and the silver table without duplicating readings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators import feed, validation
from hazeline.session import cached, checkpointed, run_concurrently
from hazeline.sources.lake import FAILED_POLLS, RAW_LOG, REJECTS, SILVER, Lake


@dataclass(frozen=True)
class PollCounts:
    """Publishing metrics for a batch of polls."""

    failed_polls: int
    fetched: int
    published: int
    skipped: int


@dataclass(frozen=True)
class IngestCounts:
    """Ingestion metrics for a batch of messages."""

    consumed: int
    rejected: int
    flagged: int
    inserted: int


def publish_polls(
    pages_df: DataFrame, lake: Lake, source: str = feed.FEED_SOURCE
) -> PollCounts:
    """Append readings from complete polls to the raw log, skipping those already published.

    Failed polls are recorded so that their late-arriving pages are also skipped.
    """
    log_table = lake.table(RAW_LOG)
    failed_polls_table = lake.table(FAILED_POLLS)
    pages_df = pages_df.join(failed_polls_table.read(), "poll_id", "left_anti")
    with cached(
        feed.deduplicate_snapshot_rows(feed.explode_snapshot_records(pages_df))
    ) as readings_df:
        new_readings_df = checkpointed(log_table.absent(readings_df))
    published_count = log_table.upsert(
        feed.build_log_messages(
            new_readings_df, source, log_table.greatest("message_id") or 0
        )
    ).count()
    poll_totals_df = checkpointed(feed.compute_poll_totals(pages_df))
    failed_count, fetched_count = poll_totals_df.agg(
        F.count_if("failed"), F.zeroifnull(F.sum("fetched"))
    ).first()
    if failed_count:
        failed_polls_table.upsert(poll_totals_df.filter("failed"))
    return PollCounts(
        failed_count, fetched_count, published_count, fetched_count - published_count
    )


def ingest_messages(log_df: DataFrame, lake: Lake) -> IngestCounts:
    """Validate JSON messages, record rejected ones and insert new readings into the silver table."""
    with cached(validation.validate_log(log_df)) as validated_df:
        counters = validated_df.agg(*validation.message_counters()).first()
        inserted_count, _ = run_concurrently(
            lake.spark,
            lambda: lake.table(SILVER)
            .insert_if_absent(validation.silver_readings(validated_df))
            .count(),
            lambda: lake.table(REJECTS).insert_if_absent(
                validation.filter_rejected(validated_df).distinct()
            ),
        )
    return IngestCounts(**counters.asDict(), inserted=inserted_count)
