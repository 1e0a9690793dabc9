"""Queries on current and historical network health: offline stations, stuck sensors and implausible jumps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.jobs import health_report
from hazeline.operators import episodes, health, latest
from hazeline.plans.common import DEFAULT_AS_OF, open_gold
from hazeline.session import checkpointed, new_work_folder
from hazeline.sources.lake import Lake


def feed_health(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the age of the latest hour of data and the fresh or stale status for the dashboard."""
    gold = open_gold(spark, data_dir, lake)
    return health.feed_health(gold.since(gold.clock()).hourly(), as_of)


def quality_summary(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    hours: int = health_report.LOOKBACK_HOURS,
    report_dir: str = "",
) -> DataFrame:
    """Write the data-health report and its three detail lists to a new directory, and return its summary."""
    output_dir = report_dir or new_work_folder(spark, "health")
    return health_report.write_health_report(
        open_gold(spark, data_dir, lake), output_dir, hours
    ).summary


def dark_stations(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Find stations that have not reported for at least six hours, relative to the feed's latest timestamp."""
    last_seen_df = checkpointed(open_gold(spark, data_dir, lake).sightings())
    return health.find_dark_stations(
        last_seen_df, last_seen_df.agg(F.max("last_seen")).scalar()
    )


def stuck_now(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return sensors whose latest reading is both recent and flagged as stuck."""
    gold = open_gold(spark, data_dir, lake)
    return health_report.get_stuck_sensors(gold, gold.clock())


def jumps_recent(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    hours: int = health_report.LOOKBACK_HOURS,
) -> DataFrame:
    """Return implausible jumps within ``hours`` of the feed's latest timestamp, largest first."""
    gold = open_gold(spark, data_dir, lake)
    return health_report.get_recent_jumps(gold, gold.clock(), hours)


def stuck_flags(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return each station's pollutants whose latest reading is flagged as stuck, regardless of its age."""
    return latest.collect_station_pollutants(
        health.get_currently_stuck_sensors(open_gold(spark, data_dir, lake).stuck()),
        "stuck_pollutants",
    )


def stuck_episodes(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """List stuck-sensor episodes for maintenance: start, end and how often the stuck value determined the AQI."""
    gold = open_gold(spark, data_dir, lake)
    return episodes.stuck_episodes(gold.stuck(), gold.hourly())


def station_scorecard(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute reliability metrics per station: uptime, longest outage, valid AQIs, stuck readings and jumps."""
    gold = open_gold(spark, data_dir, lake)
    return health.build_station_scorecard(gold.hourly(), gold.faults())


def network_health_hourly(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return historical data-health metrics as an hourly time series."""
    gold = open_gold(spark, data_dir, lake)
    return health.compute_hourly_network_health(gold.hourly(), gold.faults())


def station_attribute_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the history of each station's city, state and coordinates, to explain relocations and false outages."""
    return episodes.attribute_history(open_gold(spark, data_dir, lake).hourly())
