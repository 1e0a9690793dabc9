"""Batch plans that compute the gold tables from the archive and update them incrementally from the log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.jobs.backfill import rebuild_hourly_aqi, rebuild_sensor_checks
from hazeline.jobs.merge import merge_hourly_aqi
from hazeline.jobs.repair import repair_sensor_checks
from hazeline.operators import cleaning
from hazeline.operators.aqi import AQI_COLUMNS, STATION_HOUR_KEY
from hazeline.operators.sensor_checks import JUMP_COLUMNS, VALUE_KEY
from hazeline.plans.common import load_archive_readings, load_log_readings, open_gold
from hazeline.sources.lake import HOURLY_AQI, JUMPS, STUCK, Lake


def _upsert_outcome(inserted: Column) -> Column:
    return F.when(inserted, "inserted").otherwise("updated").alias("outcome")


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed archive readings, setting invalid values to null and dropping rows with missing keys."""
    return load_archive_readings(spark, data_dir)


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archive readings, keeping the first message per station, pollutant and timestamp."""
    return cleaning.dedup_readings(load_archive_readings(spark, data_dir))


def station_aqi_hourly(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the AQI for each station and hour, or the reason the data is insufficient."""
    return open_gold(spark, data_dir, lake).hourly()


def completeness_24h(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return whether each station has at least 16 hours of data in each 24-hour window, sliding hourly."""
    return open_gold(spark, data_dir, lake).completeness()


def pollutant_jumps(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return each reading's change from the sensor's previous reading, flagging implausibly large jumps."""
    return open_gold(spark, data_dir, lake).jumps()


def stuck_sensors(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return each reading with a stuck-sensor flag computed over a trailing six-hour window."""
    return open_gold(spark, data_dir, lake).stuck()


def aqi_upsert_merge(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Merge the log into the hourly AQI table and return the full table with each row's ``outcome``.

    If the table has no commits, it is backfilled from the archive first.
    """
    lake = lake or Lake.fresh(spark, "merge")
    table = lake.table(HOURLY_AQI)
    join_keys = list(STATION_HOUR_KEY)
    if not table.has_commits():
        rebuild_hourly_aqi(load_archive_readings(spark, data_dir), lake)
    existing_keys = table.read().select(*join_keys, F.lit(True).alias("was_stored"))
    upserted = merge_hourly_aqi(load_log_readings(spark, data_dir), lake)
    outcomes = upserted.join(existing_keys, join_keys, "left").select(
        *join_keys, _upsert_outcome(F.col("was_stored").isNull())
    )
    return (
        table.read()
        .join(outcomes, join_keys, "left")
        .select(*AQI_COLUMNS, "outcome")
        .fillna({"outcome": "kept"})
    )


def late_data_repair(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Merge the log into the jump and stuck-sensor tables and return the inserted or updated rows.

    If either table has no commits, both are backfilled from the archive first.
    """
    lake = lake or Lake.fresh(spark, "repair")
    if not (lake.table(JUMPS).has_commits() and lake.table(STUCK).has_commits()):
        rebuild_sensor_checks(load_archive_readings(spark, data_dir), lake)
    changed_keys = repair_sensor_checks(load_log_readings(spark, data_dir), lake)
    return (
        changed_keys.join(
            lake.table(JUMPS).read_matching(changed_keys).hint("merge"), list(VALUE_KEY)
        )
        .join(
            lake.table(STUCK).read_matching(changed_keys).drop("idx").hint("merge"),
            list(VALUE_KEY),
        )
        .select(
            *JUMP_COLUMNS, "readings_6h", "stuck", _upsert_outcome(F.col("inserted"))
        )
    )
