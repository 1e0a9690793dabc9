"""Dashboard queries for the current state and recent history of stations and cities."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.jobs.responses import write_responses, read_response_series
from hazeline.operators import history, latest, nearest
from hazeline.plans.common import (
    DEFAULT_AS_OF,
    open_gold,
    get_recent_jump_flags,
    get_station_states,
)
from hazeline.session import new_work_folder
from hazeline.sources.inputs import read_input
from hazeline.sources.lake import Lake


def stations_latest(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each station's latest AQI, latest 16-of-24-hours completeness result and pollutants with recent jumps."""
    return get_station_states(open_gold(spark, data_dir, lake), as_of).orderBy(
        *latest.worst_aqi_order()
    )


def latest_by_city(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    pattern: str = "%VELM_ra",
) -> DataFrame:
    """Return the latest state of stations whose city matches a case-insensitive LIKE ``pattern``."""
    return stations_latest(spark, data_dir, lake, as_of).filter(
        F.col("city").ilike(pattern)
    )


def station_cards(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the labels for each station's card: a band per pollutant and the status text for the 16-hour rule."""
    return latest.build_station_cards(
        get_station_states(open_gold(spark, data_dir, lake), as_of)
    )


def latest_completeness(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return each station's latest closed completeness window, which indicates how old the result is."""
    gold = open_gold(spark, data_dir, lake)
    return gold.latest_completeness(gold.clock())


def jump_flags(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return stations with an implausible jump in the last three hours, and the affected pollutants."""
    return get_recent_jump_flags(open_gold(spark, data_dir, lake), as_of)


def worst_stations(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, size: int = 100
) -> DataFrame:
    """Return the stations with the worst latest AQI across the network."""
    return latest.get_worst_stations(
        latest.get_latest_hourly_rows(open_gold(spark, data_dir, lake).hourly()), size
    )


def city_overview(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return each city's station count, default station and map bounds for the city picker."""
    return latest.build_city_overview(
        latest.get_latest_hourly_rows(open_gold(spark, data_dir, lake).hourly())
    )


def station_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the station's hourly AQI and sub-indices preceding each history request."""
    requests_df = read_input(spark, data_dir, "history_requests")
    return history.get_station_history(
        requests_df, open_gold(spark, data_dir, lake).hourly()
    )


def jump_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the station's changes between consecutive readings preceding each jump request."""
    requests_df = read_input(spark, data_dir, "history_requests")
    return history.get_jump_history(
        requests_df, open_gold(spark, data_dir, lake).jumps()
    )


def history_responses(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, folder: str = ""
) -> DataFrame:
    """Write a JSON response for each valid history and jump request, and return the series in each response."""
    folder = folder or new_work_folder(spark, "responses")
    write_responses(
        read_input(spark, data_dir, "history_requests"),
        open_gold(spark, data_dir, lake),
        folder,
    )
    return read_response_series(spark, folder)


def refused_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests rejected for invalid parameters across all endpoints, with the rejection reason."""
    nearest_requests_df = read_input(spark, data_dir, "nearest_requests").withColumn(
        "endpoint", F.lit("nearest")
    )
    history_requests_df = read_input(spark, data_dir, "history_requests")
    columns = ("endpoint", "request_id", "requested_at")
    return (
        nearest_requests_df.select(*columns, nearest.refusal_reason().alias("reason"))
        .unionByName(
            history_requests_df.select(
                *columns, history.refusal_reason().alias("reason")
            )
        )
        .filter(F.col("reason").isNotNull())
    )
