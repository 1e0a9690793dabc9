"""Alerts for stations that are inactive for six hours of event time.

The job stores each station's activity spans. An alert is raised once the watermark is far enough past
the end of a span, and the next span closes it. Spans can be merged in any order, so a late reading
that fills the gap retracts the alert.

Each span is keyed by station and the start time of the next span. A reading can only affect spans keyed
at or after its own timestamp, so a micro-batch skips older day partitions.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.times import (
    timestamp_literal,
    get_max_timestamp,
    get_min_timestamp,
)
from hazeline.operators.activity import (
    aggregate_activity_blocks,
    merge_activity_spans,
    inactivity_deadline,
)
from hazeline.operators.lateness import watermark
from hazeline.session import cached
from hazeline.sources.lake import ACTIVITY, Lake
from hazeline.streaming.runner import start_job

_WATCHED = "watched"
_ALERTED = "alerted"
_MERGED = "absorbed"
# Sentinel back_at for each station's latest span. Readings have whole-second timestamps, so none can match it.
_MAX_TIMESTAMP = datetime.max


def track_activity(readings: DataFrame, lake: Lake) -> None:
    """Merge readings into each station's activity spans and raise any alerts that are due."""
    table = lake.table(ACTIVITY)
    prev_max_ts = get_max_timestamp(
        table.read_between(timestamp_literal(_MAX_TIMESTAMP)), "last_seen"
    )
    with cached(aggregate_activity_blocks(readings)) as blocks_df:
        is_due = inactivity_deadline() <= watermark(
            F.greatest(prev_max_ts, get_max_timestamp(blocks_df, "last_seen"))
        )
        status = F.when(is_due, _ALERTED).otherwise(_WATCHED)
        # A watched span never has a back_at before the previous watermark, so this range includes them all.
        recent_df = table.read_between(
            F.least(get_min_timestamp(blocks_df, "first_seen"), watermark(prev_max_ts))
        )
        first_seen_df = blocks_df.groupBy("station").agg(
            F.min("first_seen").alias("heard_from")
        )
        recent_df = (
            recent_df.filter(F.col("status") != _MERGED)
            .drop("updated_at")
            .join(first_seen_df, "station", "left")
        )
        is_affected = (F.col("back_at") >= F.col("heard_from")).eqNullSafe(True)
        affected_df, unaffected_df = (
            recent_df.filter(cond).drop("heard_from")
            for cond in (is_affected, ~is_affected)
        )

        spans_df = merge_activity_spans(
            blocks_df.unionByName(affected_df.select(*blocks_df.columns))
        )
        spans_df = spans_df.withColumns(
            {
                "back_at": F.coalesce("back_at", timestamp_literal(_MAX_TIMESTAMP)),
                "status": status,
            }
        )
        superseded_df = affected_df.join(
            spans_df, list(table.layout.keys), "left_anti"
        ).withColumn("status", F.lit(_MERGED))
        new_alerts_df = unaffected_df.filter(
            (F.col("status") == _WATCHED) & is_due
        ).withColumn("status", status)
        table.upsert(
            spans_df.subtract(affected_df)
            .unionByName(superseded_df)
            .unionByName(new_alerts_df)
        )


def start_dark_alerts(
    readings: DataFrame, lake: Lake, every_seconds: int | None = None
) -> StreamingQuery:
    """Raise and close station inactivity alerts from a stream of clean readings."""
    activity_df = readings.select("station", "ts")
    return start_job(
        ACTIVITY,
        activity_df,
        lake,
        lambda batch_df: track_activity(batch_df, lake),
        every_seconds,
    )


def read_dark_alerts(lake: Lake) -> DataFrame:
    """Read the stored inactivity alerts. ``back_at`` is null while the station is still inactive."""
    alerts_df = lake.table(ACTIVITY).read().filter(F.col("status") == _ALERTED)
    back_at = F.nullif(F.col("back_at"), timestamp_literal(_MAX_TIMESTAMP)).alias(
        "back_at"
    )
    return alerts_df.select(
        "station", "last_seen", inactivity_deadline().alias("dark_from"), back_at
    )
