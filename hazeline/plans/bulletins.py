"""Daily statistics and pollution episodes for air quality reports."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import episodes, statistics
from hazeline.plans.common import load_archive_readings, open_gold
from hazeline.sources.lake import Lake


def sufficiency_breakdown(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Count station-hours per day by status: valid AQI, or the reason the data was insufficient."""
    return statistics.compute_sufficiency_breakdown(
        open_gold(spark, data_dir, lake).hourly()
    )


def city_daily_aqi(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the mean AQI, peak AQI and worst station per city and day."""
    return statistics.compute_city_daily_aqi(open_gold(spark, data_dir, lake).hourly())


def pollution_episodes(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Find periods when a station's AQI stayed Poor or worse for at least three hours."""
    return episodes.pollution_episodes(open_gold(spark, data_dir, lake).hourly())


def subindex_quantiles_approx(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute the network-wide maximum and approximate quantiles of the sub-index per pollutant and day."""
    return statistics.estimate_subindex_quantiles(
        open_gold(spark, data_dir, lake).values()
    )


def active_sensors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations and sensors with values per day, and sensors over the trailing week."""
    return statistics.estimate_active_sensors(load_archive_readings(spark, data_dir))
