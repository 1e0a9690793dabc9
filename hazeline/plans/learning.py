"""Queries that fit models to historical data and apply them."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hazeline.models import anomalies, forecast, jump_limits, pm25, profiles
from hazeline.operators import latest, neighbours
from hazeline.plans.common import open_gold
from hazeline.session import checkpointed
from hazeline.sources.lake import Lake

# Default train/test split: models train on data before this timestamp and predict from it onward.
DEFAULT_SPLIT = datetime(2025, 11, 9, tzinfo=timezone.utc)


def aqi_forecast(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Forecast each station's AQI six hours ahead and return it alongside the actual value."""
    return forecast.forecast_aqi(open_gold(spark, data_dir, lake).hourly(), split)


def pm25_estimate(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Estimate PM2.5 from a station's other readings and return it alongside the measured value."""
    return pm25.estimate_pm25(open_gold(spark, data_dir, lake).hourly(), split)


def station_profile_clusters(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Group stations into four clusters by their diurnal NO2 profile."""
    return profiles.cluster_profiles(
        profiles.daily_profiles(open_gold(spark, data_dir, lake).values())
    )


def jump_threshold_fit(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Fit a jump threshold per pollutant for comparison with the fixed threshold."""
    return jump_limits.fit_jump_limits(open_gold(spark, data_dir, lake).jumps())


def sensor_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    min_hours: int = anomalies.MIN_HOURS,
    min_baseline_days: int = anomalies.MIN_BASELINE_DAYS,
) -> DataFrame:
    """Score each sensor-day for drift and noise against its history and neighbours, or report why it is unscored."""
    gold = open_gold(spark, data_dir, lake)
    stations_df = checkpointed(
        latest.get_station_locations(gold.hourly()).select(
            "station", "latitude", "longitude"
        )
    )
    neighbours_df = neighbours.find_nearest_neighbours(stations_df)
    return anomalies.anomaly_scores(
        gold.faults(),
        neighbours_df,
        min_hours=min_hours,
        min_baseline_days=min_baseline_days,
    )
