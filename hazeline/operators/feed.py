"""Convert polled pages of the feed snapshot into log messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.times import (
    format_iso,
    get_max_timestamp,
    get_min_timestamp,
    parse_feed_time,
    add_seconds,
)
from hazeline.operators.joins import fits_broadcast, lookup_join
from hazeline.operators.keyed import get_first_per_key
from hazeline.operators.messages import envelope_json
from hazeline.operators.timeline import with_running_aggregate
from hazeline.session import checkpointed
from hazeline.sources.schemas import RECORD_FIELDS

SCHEMA_VERSION = 1
FEED_SOURCE = "feed.example"

# Deduplication key: the snapshot repeats a reading in every poll until it is overwritten.
READING_KEY = ("station", "pollutant_id", "last_update")
_FETCH_ORDER = ("polled_at", "page_offset", "page_id", "record_no")


def _project_record_fields(pages: DataFrame) -> DataFrame:
    """Project each record field into its own array column so that Spark can prune unused fields on read."""
    projected = pages.withColumns(
        {name: F.col(f"records.{name}") for name in RECORD_FIELDS}
    ).drop("records")
    return projected.withColumn("record_count", F.array_size("pollutant_id"))


def explode_snapshot_records(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per raw record, adding ``event_ts`` in UTC. Polls with a failed fetch are excluded."""
    pages = _project_record_fields(pages)
    failed_polls = checkpointed(
        pages.filter(F.col("record_count").isNull()).select("poll_id")
    )
    fields = [F.get(name, F.col("record_no")).alias(name) for name in RECORD_FIELDS]
    return (
        lookup_join(
            pages, failed_polls, ["poll_id"], "left_anti", fits_broadcast(failed_polls)
        )
        .select("*", F.posexplode("pollutant_id").alias("record_no", "_"))
        .select("page_id", "record_no", "poll_id", "polled_at", "page_offset", *fields)
        .withColumn("event_ts", parse_feed_time("last_update"))
    )


def deduplicate_snapshot_rows(records: DataFrame) -> DataFrame:
    """Keep the first fetched snapshot row for each reading. Later revisions are dropped."""
    return get_first_per_key(
        records, READING_KEY, records.columns, F.struct(*_FETCH_ORDER)
    )


def build_log_messages(
    records: DataFrame, source: str = FEED_SOURCE, last_id: int = 0
) -> DataFrame:
    """Convert snapshot rows to log messages keyed by station, keeping the deduplication key and ``event_ts``.

    Message IDs are assigned in fetch order, starting after ``last_id``. Each window partition holds
    only one page's records or one poll's per-page counts.
    """
    *page_key, record_order = _FETCH_ORDER
    page_counts = records.groupBy(*page_key).count()
    poll_counts = page_counts.groupBy("polled_at").agg(F.sum("count").alias("total"))
    poll_counts = with_running_aggregate(
        poll_counts,
        [],
        F.unix_micros("polled_at"),
        F.sum,
        "total",
        "in_earlier_polls",
        tiers=2,
    )
    offset_in_poll = F.sum("count").over(
        Window.partitionBy("polled_at").orderBy(*page_key)
    ) - F.col("count")
    id_offset = F.zeroifnull("in_earlier_polls") + offset_in_poll + last_id
    offsets = page_counts.join(poll_counts, "polled_at").select(
        *page_key, id_offset.alias("before")
    )
    envelopes = records.join(offsets, page_key).select(
        (
            F.col("before")
            + F.row_number().over(Window.partitionBy(*page_key).orderBy(record_order))
        ).alias("message_id"),
        F.col("polled_at").alias("arrived_at"),
        F.lit(SCHEMA_VERSION).alias("schema_version"),
        F.lit(source).alias("feed_source"),
        format_iso("polled_at").alias("ingested_at"),
        format_iso("event_ts").alias("event_time"),
        *RECORD_FIELDS,
        "event_ts",
    )
    return envelopes.select(
        "message_id",
        "arrived_at",
        F.coalesce("station", F.lit("")).alias("msg_key"),
        envelope_json().alias("payload"),
        *READING_KEY,
        "event_ts",
    )


def compute_poll_totals(pages: DataFrame) -> DataFrame:
    """Return one row per poll with its start time, page count, failure flag and fetched record count."""
    has_failed = F.bool_or(F.col("record_count").isNull())
    polls = _project_record_fields(pages).groupBy("poll_id")
    return polls.agg(
        F.min("polled_at").alias("polled_at"),
        F.count("*").alias("page_count"),
        has_failed.alias("failed"),
        F.when(has_failed, 0).otherwise(F.sum("record_count")).alias("fetched"),
    )


def oldest_open_poll_start(pages: DataFrame, timeout_seconds: int) -> Column:
    """Return the start time of the oldest poll that may still receive pages, or null if there is none.

    A poll ends when a fetch fails, its pages cover the reported snapshot size, or another poll starts
    at least ``timeout_seconds`` after it.
    """
    record_count = F.col("record_count")
    is_complete = F.least(
        F.sum(record_count), F.max(F.col("page_offset").cast("long") + record_count)
    ) >= F.max("total_records")
    has_ended = F.bool_or(record_count.isNull()) | F.coalesce(is_complete, F.lit(False))
    polls = (
        _project_record_fields(pages)
        .groupBy("poll_id")
        .agg(F.min("polled_at").alias("start"), has_ended.alias("ended"))
    )
    has_timed_out = F.col("start") <= add_seconds(
        get_max_timestamp(polls, "start"), -timeout_seconds
    )
    return get_min_timestamp(polls.filter(~F.col("ended") & ~has_timed_out), "start")


def compute_poll_cycle_stats(pages: DataFrame) -> DataFrame:
    """Extend :func:`compute_poll_totals` with counts of new (``published``) and duplicate (``skipped``) records."""
    deduplicated = deduplicate_snapshot_rows(
        explode_snapshot_records(pages).select(*READING_KEY, *_FETCH_ORDER, "poll_id")
    )
    published_counts = deduplicated.groupBy("poll_id").agg(
        F.count("*").alias("published")
    )
    return (
        compute_poll_totals(pages)
        .join(published_counts, "poll_id", "left")
        .fillna({"published": 0})
        .withColumn("skipped", F.col("fetched") - F.col("published"))
    )
