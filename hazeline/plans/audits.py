"""Audit queries that validate the tables and business rules against the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hazeline.jobs.backfill import rebuild_hourly_aqi
from hazeline.operators import audits, cleaning, lateness, revisions
from hazeline.plans.common import load_archive_readings, open_gold, open_silver
from hazeline.sources.inputs import read_input
from hazeline.sources.lake import HOURLY_AQI, Lake


def reconcile_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive into a new AQI table and check for missing or duplicate station-hours."""
    lake = Lake.fresh(spark, "reconcile")
    readings_df = load_archive_readings(spark, data_dir)
    rebuild_hourly_aqi(readings_df, lake)
    return audits.reconcile(
        read_input(spark, data_dir, "readings_raw"),
        readings_df,
        lake.table(HOURLY_AQI).read(),
    )


def conflicting_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings with conflicting values."""
    return cleaning.find_conflicting_duplicates(load_archive_readings(spark, data_dir))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that arrived behind the 30-minute watermark, which the streaming sensor checks drop."""
    return lateness.late_readings(load_archive_readings(spark, data_dir))


def completeness_late_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completeness results that the streaming job understates because of late readings."""
    return lateness.completeness_late_loss(load_archive_readings(spark, data_dir))


def aqi_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station-hour's revisions as its readings arrived, with their validity intervals."""
    return revisions.build_aqi_revisions(load_archive_readings(spark, data_dir))


def silver_gold_drift(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Find station-hours where silver and gold disagree due to different cleaning and deduplication rules."""
    silver_df = open_silver(spark, data_dir, lake, "sub_index_avg")
    return audits.silver_gold_drift(
        silver_df, open_gold(spark, data_dir, lake).hourly()
    )


def pm_inversion_share(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute the hourly share of stations with PM2.5 above PM10, to confirm values are still sub-indices."""
    return audits.pm_inversion_share(open_gold(spark, data_dir, lake).hourly())


def flat_run_floor(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    floors: Sequence[int] = (10, 20, 30, 50),
) -> DataFrame:
    """Compute, per pollutant, the share of constant readings each candidate floor would exempt from the stuck rule."""
    return audits.flat_run_floor(open_gold(spark, data_dir, lake).values(), floors)


def trusted_aqi(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compare the published AQI with an AQI that excludes faulty readings and enforces the 16-hour rule."""
    gold = open_gold(spark, data_dir, lake)
    return audits.trusted_aqi(gold.hourly(), gold.faults())
