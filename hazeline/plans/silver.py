"""Queries on the message log and the validated silver table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.jobs.backfill import rebuild_silver
from hazeline.operators import statistics, validation
from hazeline.operators.messages import parse_log_messages
from hazeline.plans.common import open_silver
from hazeline.session import cached
from hazeline.sources.inputs import read_input
from hazeline.sources.lake import SILVER, Lake

logger = logging.getLogger(__name__)


def _read_validated_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_log(read_input(spark, data_dir, "topic_messages"))


def raw_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON log with the declared envelope schema and return the well-formed messages."""
    return parse_log_messages(read_input(spark, data_dir, "topic_messages"))


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON log messages that fail validation, each with its rejection reason."""
    return validation.filter_rejected(_read_validated_log(spark, data_dir)).drop(
        "arrived_at"
    )


def validated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON log messages that pass validation, with typed columns and quality flags."""
    return validation.filter_accepted(_read_validated_log(spark, data_dir)).drop(
        "arrived_at"
    )


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consumed, rejected, flagged, inserted and skipped messages per arrival hour."""
    return validation.compute_ingest_stats(_read_validated_log(spark, data_dir))


def silver_readings(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild the silver table from the archive and return it."""
    lake = lake or Lake.fresh(spark, "silver")
    rebuild_silver(read_input(spark, data_dir, "readings_raw"), lake)
    return lake.table(SILVER).read().select(*validation.SILVER_COLUMNS)


def silver_insert_if_absent(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Insert new readings from the log into the silver table and return all rows with an ``inserted`` flag.

    If the lake has no silver table, it is first backfilled from the archive.
    """
    lake = lake or Lake.fresh(spark, "silver")
    table = lake.table(SILVER)
    if not table.has_commits():
        rebuild_silver(read_input(spark, data_dir, "readings_raw"), lake)
    existing_df = table.read()
    with cached(
        validation.silver_readings(_read_validated_log(spark, data_dir))
    ) as batch_df:
        new_df = table.insert_if_absent(batch_df)
    logger.info("rows inserted into %s: %d", table.path, new_df.count())
    result_df = existing_df.withColumn("inserted", F.lit(False)).unionByName(
        new_df.withColumn("inserted", F.lit(True))
    )
    return result_df.select(*validation.SILVER_COLUMNS, "inserted")


def quality_flag_counts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Report how often and when each quality flag was raised for each sensor."""
    return validation.count_quality_flags(
        open_silver(spark, data_dir, lake, "quality_flags")
    )


def ingest_latency_approx(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Summarize measurement-to-publication latency per hour, using approximate percentiles."""
    return statistics.estimate_ingest_latency(
        open_silver(spark, data_dir, lake, "ingested_at")
    )
