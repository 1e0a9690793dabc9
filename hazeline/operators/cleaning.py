"""Clean and deduplicate messages into the typed readings from which every gold table is computed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.columns import prevent_filter_pushdown
from hazeline.functions.scale import is_valid_sub_index
from hazeline.functions.text import to_number
from hazeline.functions.times import parse_utc_seconds
from hazeline.operators.keyed import (
    arrival_rank,
    deduplicate_by_arrival,
    partition_by_time_block,
)
from hazeline.rules import ARRIVAL_ORDER, SENSOR

READING_KEY = (*SENSOR, "ts")


def clean_readings(messages: DataFrame) -> DataFrame:
    """Parse batch or streaming messages, setting invalid values to null and dropping rows with an incomplete key.

    Names are not normalized, coordinates are not validated, and duplicates are kept.
    """
    timestamped = messages.select(
        "*", prevent_filter_pushdown(parse_utc_seconds("event_time")).alias("ts")
    )
    has_key = (
        F.col("station").isNotNull()
        & F.col("pollutant_id").isNotNull()
        & F.col("ts").isNotNull()
    )
    typed = timestamped.filter(has_key).select(
        "message_id",
        "arrived_at",
        "station",
        F.col("pollutant_id").alias("pollutant"),
        "city",
        "state",
        to_number("latitude").alias("latitude"),
        to_number("longitude").alias("longitude"),
        to_number("avg_value").alias("idx"),
        "ts",
    )
    return typed.withColumn("idx", F.when(is_valid_sub_index("idx"), F.col("idx")))


def dedup_readings(readings: DataFrame) -> DataFrame:
    """Keep the first message to arrive per sensor and timestamp, even if only a later one has a value."""
    return deduplicate_by_arrival(readings, READING_KEY, readings.columns)


def dedup_sensor_values(readings: DataFrame) -> DataFrame:
    """Deduplicate like :func:`dedup_readings`, projecting to the sensor key, ``hour_ts`` and ``idx`` before the shuffle."""
    return deduplicate_by_arrival(
        readings, READING_KEY, [*READING_KEY, "idx"]
    ).withColumnRenamed("ts", "hour_ts")


def sensor_values(readings: DataFrame) -> DataFrame:
    """Return each sensor's time series: the rows of :func:`dedup_sensor_values` with a non-null sub-index."""
    return dedup_sensor_values(readings).filter(F.col("idx").isNotNull())


def find_conflicting_duplicates(readings: DataFrame) -> DataFrame:
    """Find readings that were sent with conflicting values, treating null as a distinct value."""
    arrival_order = arrival_rank()
    null_safe_idx = F.coalesce("idx", F.lit(float("-inf")))
    messages, reading_window = partition_by_time_block(
        readings.select(*READING_KEY, *ARRIVAL_ORDER, "idx"), READING_KEY
    )
    return (
        messages.withColumn(
            "conflicting",
            F.min(null_safe_idx).over(reading_window)
            != F.max(null_safe_idx).over(reading_window),
        )
        .filter("conflicting")
        .distinct()
        .groupBy(*READING_KEY)
        .agg(
            F.count("*").alias("messages"),
            F.min_by("idx", arrival_order).alias("first_idx"),
            F.max_by("idx", arrival_order).alias("last_idx"),
            F.max("idx").alias("max_idx"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
