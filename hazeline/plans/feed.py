"""Queries on the pages polled from the feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import feed, feed_profiles, poll_intervals
from hazeline.sources.inputs import read_input


def snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each complete poll into one row per record, converting the feed's local time to UTC."""
    return feed.explode_snapshot_records(read_input(spark, data_dir, "feed_pages"))


def poll_cycle_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages and records fetched and the readings published and skipped in each poll."""
    return feed.compute_poll_cycle_stats(read_input(spark, data_dir, "feed_pages"))


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each poll: size, stations, records with coordinates and records with missing values."""
    return feed_profiles.compute_feed_profile(snapshot_rows(spark, data_dir))


def freshness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, median and maximum reading age per poll."""
    return feed_profiles.compute_freshness_profile(snapshot_rows(spark, data_dir))


def freshness_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each poll's readings across five age buckets."""
    return feed_profiles.compute_freshness_histogram(snapshot_rows(spark, data_dir))


def pollutant_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per poll and pollutant name, to detect new or misspelt names."""
    return feed_profiles.compute_pollutant_histogram(snapshot_rows(spark, data_dir))


def city_stations(
    spark: SparkSession, data_dir: str, search: str = "velmora"
) -> DataFrame:
    """Find feed stations whose city name contains ``search``."""
    return feed_profiles.find_stations_by_city(snapshot_rows(spark, data_dir), search)


def pagination_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect records duplicated or missed in each poll because the snapshot changed during pagination."""
    return feed_profiles.detect_pagination_errors(
        read_input(spark, data_dir, "feed_pages")
    )


def poll_interval_loss(
    spark: SparkSession, data_dir: str, intervals: Sequence[int] = (10, 20, 30, 60, 120)
) -> DataFrame:
    """Report the readings that each candidate poll interval (in minutes) would permanently lose or delay."""
    return poll_intervals.compute_interval_losses(
        snapshot_rows(spark, data_dir), intervals
    )
