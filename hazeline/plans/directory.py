"""Queries that profile the secondary provider's directory and validate the feed against its measurements."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.models.calibration import fit_calibration
from hazeline.operators import cross_source, directory, latest
from hazeline.plans.common import open_gold
from hazeline.sources.inputs import read_input
from hazeline.sources.lake import Lake


def _read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "directory_locations")


def _load_paired_values(
    spark: SparkSession, data_dir: str, lake: Lake | None
) -> DataFrame:
    gold = open_gold(spark, data_dir, lake)
    return cross_source.join_provider_values(
        gold.values(),
        latest.get_station_locations(gold.hourly()),
        _read_locations(spark, data_dir),
        read_input(spark, data_dir, "directory_measurements"),
    )


def directory_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count locations with coordinates, a last-seen time, enough sensors for an AQI or duplicate sensors."""
    return directory.summarize_locations(_read_locations(spark, data_dir))


def directory_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each location into one row and flag whether its sensors could produce a valid AQI."""
    return directory.assess_aqi_capability(_read_locations(spark, data_dir))


def census_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the locations that measure each of the eight AQI pollutants."""
    return directory.count_locations_by_pollutant(_read_locations(spark, data_dir))


def census_providers(spark: SparkSession, data_dir: str, size: int = 8) -> DataFrame:
    """Return the data providers with the most locations."""
    return directory.get_top_providers(_read_locations(spark, data_dir), size)


def station_directory_match(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Match each feed station to the co-located entry in the provider's directory."""
    stations_df = latest.get_station_locations(
        open_gold(spark, data_dir, lake).hourly()
    )
    return cross_source.match_stations(stations_df, _read_locations(spark, data_dir))


def cross_source_validation(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compare the feed's PM sub-indices with the provider's concentrations at the same location and time."""
    return cross_source.compute_agreement(_load_paired_values(spark, data_dir, lake))


def sensor_calibration_fit(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Fit a linear calibration for each PM sensor against the provider's monitor to detect sensor bias."""
    return fit_calibration(_load_paired_values(spark, data_dir, lake))
