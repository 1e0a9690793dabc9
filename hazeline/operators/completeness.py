"""The 16-of-24-hours completeness rule, evaluated over 24-hour sliding windows that end on each UTC hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline import rules
from hazeline.functions.times import (
    HOUR,
    MINUTE,
    hour_start,
    period_index,
    period_start,
    add_seconds,
)
from hazeline.operators.keyed import get_latest_per_key
from hazeline.session import repartition_by_input_size

_WINDOWS_PER_BLOCK = 96


def valid_reports(readings: DataFrame) -> DataFrame:
    """Return one row per station and ``ts`` at which any pollutant has a value."""
    return readings.filter(F.col("idx").isNotNull()).select("station", "ts").distinct()


def aggregate_sliding_windows(
    reports: DataFrame, *aggregates: Column, hours: int = rules.COMPLETENESS_HOURS
) -> DataFrame:
    """Aggregate ``reports`` (one row per station and ``ts``) by station and ``window_end``.

    ``aggregates`` can reference any input column except ``ts``, plus ``reports`` (the hourly count of rows
    sharing those values) and ``end_hour`` (the window end in hours since the epoch). Reports are
    pre-aggregated per hour, then exploded into their windows after the last shuffle, in blocks of a few days.
    """
    group_columns = [name for name in reports.columns if name != "ts"]
    first_end = F.col("_hour") + 1
    last_end = F.col("_hour") + hours
    blocks = F.sequence(
        F.floor(first_end / _WINDOWS_PER_BLOCK), F.floor(last_end / _WINDOWS_PER_BLOCK)
    )
    block_start = F.col("_block") * _WINDOWS_PER_BLOCK
    window_ends = F.sequence(
        F.greatest(first_end, block_start),
        F.least(last_end, block_start + _WINDOWS_PER_BLOCK - 1),
    )
    exploded = reports.withColumn("_hour", period_index("ts", HOUR)).withColumn(
        "_block", F.explode(blocks)
    )
    return (
        repartition_by_input_size(exploded, "station", "_block")
        .groupBy(*group_columns, "_block", "_hour")
        .agg(F.count("*").alias("reports"))
        .withColumn("end_hour", F.explode(window_ends))
        .groupBy(
            "station", "_block", period_start("end_hour", HOUR).alias("window_end")
        )
        .agg(*aggregates)
        .drop("_block")
    )


def with_completeness_flag(
    windows: DataFrame, required_hours: int = rules.REQUIRED_HOURS
) -> DataFrame:
    """Add ``meets_16h_rule`` based on ``hours_reported``."""
    return windows.withColumn(
        "meets_16h_rule", F.col("hours_reported") >= required_hours
    )


def completeness(
    readings: DataFrame,
    hours: int = rules.COMPLETENESS_HOURS,
    required_hours: int = rules.REQUIRED_HOURS,
) -> DataFrame:
    """Count the distinct timestamps with a value per station and window. Empty windows are omitted."""
    windows = aggregate_sliding_windows(
        valid_reports(readings),
        F.sum("reports").cast("int").alias("hours_reported"),
        hours=hours,
    )
    return with_completeness_flag(windows, required_hours)


def _last_closed_window_end(as_of: Column) -> Column:
    return hour_start(add_seconds(as_of, -rules.ALLOWED_LATENESS_MINUTES * MINUTE))


def get_latest_closed_windows(windows: DataFrame, as_of: Column) -> DataFrame:
    """Return each station's latest window whose allowed lateness has elapsed."""
    return get_latest_per_key(
        windows.filter(F.col("window_end") <= _last_closed_window_end(as_of)),
        ["station"],
        "window_end",
    )


def count_latest_window_reports(hourly_counts: DataFrame, as_of: Column) -> DataFrame:
    """Compute each station's latest closed window from the report ``count`` per station and ``hour``.

    Matches :func:`get_latest_closed_windows` without building the other windows. Each window partition
    has one row per clock hour for a station, so its size is bounded by the time range.
    """
    window_seconds = rules.COMPLETENESS_HOURS * HOUR
    last_hour = F.max("hour").over(Window.partitionBy("station"))
    window_counts = (
        hourly_counts.filter(F.col("hour") < _last_closed_window_end(as_of))
        .withColumn(
            "window_end",
            F.least(
                add_seconds(last_hour, window_seconds), _last_closed_window_end(as_of)
            ),
        )
        .filter(F.col("hour") >= add_seconds("window_end", -window_seconds))
        .groupBy("station", "window_end")
        .agg(F.sum("count").cast("int").alias("hours_reported"))
    )
    return with_completeness_flag(window_counts)
