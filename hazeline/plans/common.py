"""Inputs and intermediate results shared by multiple queries."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.times import hour_start, timestamp_literal
from hazeline.operators import latest, nearest
from hazeline.operators.cleaning import clean_readings
from hazeline.operators.messages import select_archive_messages, parse_log_messages
from hazeline.operators.validation import SILVER_KEY, validate_archive, silver_readings
from hazeline.rules import LIVE_HOURS
from hazeline.session import checkpointed
from hazeline.sources.gold import RECENT_HOURS, ArchiveGold, Gold, StoredGold
from hazeline.sources.inputs import read_input, stream_input
from hazeline.sources.lake import SILVER, Lake

# Default reference time. Queries never read the wall clock, which keeps results reproducible.
DEFAULT_AS_OF = datetime(2025, 11, 11, tzinfo=timezone.utc)


def load_archive_readings(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Load and clean the readings from the decoded archive."""
    reader = stream_input if streaming else read_input
    return clean_readings(
        select_archive_messages(reader(spark, data_dir, "readings_raw"))
    )


def load_log_readings(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Load and clean the readings from the JSON log."""
    reader = stream_input if streaming else read_input
    return clean_readings(parse_log_messages(reader(spark, data_dir, "topic_messages")))


def open_silver(
    spark: SparkSession, data_dir: str, lake: Lake | None, *columns: str
) -> DataFrame:
    """Return the silver key and ``columns``, read from ``lake`` if given, otherwise computed from the archive."""
    selected_cols = [*SILVER_KEY, *columns]
    if lake:
        return lake.table(SILVER).read().select(*selected_cols)
    return silver_readings(
        validate_archive(read_input(spark, data_dir, "readings_raw")), selected_cols
    )


def open_gold(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> Gold:
    """Return the gold tables, read from ``lake`` if given, otherwise computed from the archive."""
    return (
        StoredGold(lake)
        if lake
        else ArchiveGold(
            select_archive_messages(read_input(spark, data_dir, "readings_raw"))
        )
    )


def get_recent_jump_flags(gold: Gold, as_of: datetime) -> DataFrame:
    """Return each station's pollutants with an implausible jump after ``as_of`` minus three hours."""
    recent_jumps_df = gold.implausible_after(
        timestamp_literal(as_of - timedelta(hours=LIVE_HOURS))
    )
    return latest.collect_station_pollutants(recent_jumps_df, "flagged_pollutants")


def get_station_states(gold: Gold, as_of: datetime) -> DataFrame:
    """Return the current state of every station, in no particular order."""
    latest_hourly_df, completeness_df, _ = gold.present()
    return latest.build_station_states(
        latest_hourly_df, completeness_df, get_recent_jump_flags(gold, as_of)
    )


def get_live_station_states(gold: Gold, as_of: datetime) -> DataFrame:
    """Return :func:`get_station_states` for live stations only, using roughly the last day of data.

    Older data is read only for the completeness results of stations that have just resumed reporting.
    """
    start_time = hour_start(
        timestamp_literal(as_of - timedelta(hours=LIVE_HOURS + RECENT_HOURS))
    )
    latest_hourly_df, completeness_df, feed_time = gold.since(start_time).present()
    live_df = nearest.live_stations(latest_hourly_df, as_of)
    resumed_stations_df = checkpointed(
        live_df.select("station").join(completeness_df, "station", "left_anti")
    )
    if not resumed_stations_df.isEmpty():
        completeness_df = completeness_df.union(
            gold.latest_completeness(feed_time, resumed_stations_df)
        )
    return latest.build_station_states(
        live_df, completeness_df, get_recent_jump_flags(gold, as_of)
    )
