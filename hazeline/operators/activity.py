"""Sessionize station readings into activity spans, split by gaps of more than six hours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline import rules
from hazeline.functions.times import HOUR, period_index, add_seconds

_INACTIVITY_TIMEOUT_SECONDS = rules.DARK_HOURS * HOUR


def inactivity_deadline(last_seen: Column | str = "last_seen") -> Column:
    """Return the time at which a station becomes inactive if it sends no more readings."""
    return add_seconds(last_seen, _INACTIVITY_TIMEOUT_SECONDS)


def aggregate_activity_blocks(readings: DataFrame) -> DataFrame:
    """Compute ``first_seen`` and ``last_seen`` per station and six-hour block. No gap within a block can exceed the timeout."""
    return (
        readings.groupBy(
            "station", period_index("ts", _INACTIVITY_TIMEOUT_SECONDS).alias("block")
        )
        .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
        .drop("block")
    )


def merge_activity_spans(intervals: DataFrame) -> DataFrame:
    """Merge activity blocks or existing spans into maximal spans, with the next span's start as ``back_at``.

    A station has at most four blocks per day, regardless of how often it reports.
    """
    station_window = Window.partitionBy("station").orderBy("first_seen", "last_seen")
    prev_last_seen = F.max("last_seen").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = F.when(
        F.col("first_seen") <= inactivity_deadline(prev_last_seen), None
    ).otherwise(F.col("first_seen"))
    return (
        intervals.withColumn("opening", span_start)
        .withColumn("first_seen", F.max("opening").over(station_window))
        .groupBy("station", "first_seen")
        .agg(F.max("last_seen").alias("last_seen"))
        .withColumn("back_at", F.lead("first_seen").over(station_window))
    )
