"""Simulation of data loss and latency at longer polling intervals, since the feed overwrites its snapshot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.columns import percent
from hazeline.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_index,
)

# Current polling interval. Longer ones are simulated by keeping polls within this many minutes of each period's start.
POLL_INTERVAL_MINUTES = 10

_READING_KEY = ["station", "pollutant_id", "event_ts"]


def _detection_delay(interval: int) -> Column:
    """Return a reading's extra detection delay in minutes at this interval, or null if it would be missed."""
    is_sampled = (
        F.pmod(period_index("polled_at", MINUTE), F.lit(interval))
        < POLL_INTERVAL_MINUTES
    )
    return micros_between(
        F.min("polled_at"), F.min(F.when(is_sampled, F.col("polled_at")))
    ) / (MINUTE * MICROS_PER_SECOND)


def _interval_summary(interval: int, delay_column: str) -> Column:
    total_count = F.count("*")
    captured_count = F.count(delay_column)
    metrics = {
        "interval_minutes": F.lit(interval),
        "readings": total_count,
        "captured": captured_count,
        "lost": total_count - captured_count,
        "lost_pct": percent(total_count - captured_count, total_count),
        "mean_delay_minutes": F.avg(delay_column),
        "max_delay_minutes": F.max(delay_column),
    }
    return F.struct(*(value.alias(name) for name, value in metrics.items()))


def compute_interval_losses(
    snapshot_rows: DataFrame, intervals: Sequence[int]
) -> DataFrame:
    """Return one row of reading loss and detection delay metrics per polling interval, given in minutes."""
    if not intervals or min(intervals) < 1:
        raise ValueError("name at least one interval, each of a minute or more")
    delay_columns = {interval: f"delay_{interval}" for interval in sorted(intervals)}
    return (
        snapshot_rows.dropna(subset=_READING_KEY)
        .groupBy(*_READING_KEY)
        .agg(
            *(
                _detection_delay(interval).alias(name)
                for interval, name in delay_columns.items()
            )
        )
        .agg(
            F.array(
                *(
                    _interval_summary(interval, name)
                    for interval, name in delay_columns.items()
                )
            ).alias("summaries")
        )
        .select(F.inline("summaries"))
    )
