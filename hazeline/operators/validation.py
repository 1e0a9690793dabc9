"""Silver-layer validation: reject messages without valid identifying fields; keep the rest with quality flags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline import rules
from hazeline.functions.columns import (
    prevent_filter_pushdown,
    first_matching_label,
    percent,
)
from hazeline.functions.geo import has_valid_coordinates
from hazeline.functions.scale import is_valid_sub_index
from hazeline.functions.text import has_text, is_placeholder, strip, to_number
from hazeline.functions.times import hour_start, parse_iso
from hazeline.operators.keyed import deduplicate_by_arrival
from hazeline.operators.messages import (
    select_archive_messages,
    decode_log,
    envelope_json,
)

SILVER_KEY = (*rules.SENSOR, "event_time")
SILVER_COLUMNS = (
    *SILVER_KEY,
    "city",
    "state",
    "latitude",
    "longitude",
    "sub_index_min",
    "sub_index_max",
    "sub_index_avg",
    "quality_flags",
    "ingested_at",
)


def _parse_identity() -> Column:
    return F.struct(
        strip("station").alias("station"),
        strip("pollutant_id").alias("pollutant"),
        parse_iso("event_time").alias("event_time"),
        parse_iso("ingested_at").alias("ingested_at"),
    )


def _rejection_reason(is_malformed: Column) -> Column:
    has_key_fields = (
        has_text("identity.station")
        & has_text("identity.pollutant")
        & has_text("event_time")
    )
    has_valid_times = (
        F.col("identity.event_time").isNotNull()
        & F.col("identity.ingested_at").isNotNull()
    )
    return first_matching_label(
        [
            (is_malformed, "bad_json"),
            (~has_key_fields, "missing_identity"),
            (~has_valid_times, "bad_time"),
        ]
    )


def _validated_value_columns() -> list[Column]:
    """Return typed coordinate and sub-index columns with invalid values set to null, plus the quality flags.

    Each parse expression is repeated within this projection, so subexpression elimination evaluates it
    once, in its own small generated method. Parsing in an earlier projection would put all five in one
    method too large to compile efficiently.
    """
    latitude, longitude, min_value, max_value, avg_value = map(
        to_number, ("latitude", "longitude", "min_value", "max_value", "avg_value")
    )
    is_valid_location = has_valid_coordinates(latitude, longitude)
    is_na = F.when(avg_value.isNull(), is_placeholder("avg_value", "NA"))
    flag_conditions = {
        "UNKNOWN_POLLUTANT": ~F.col("identity.pollutant").isin(
            *rules.POLLUTANT_COLUMNS
        ),
        "NA": is_na,
        "UNPARSEABLE": ~is_na,
        "OUT_OF_INDEX_RANGE": ~is_valid_sub_index(avg_value),
        "MIN_GT_MAX": min_value > max_value,
        "AVG_OUT_OF_RANGE": is_valid_sub_index(avg_value)
        & (min_value <= max_value)
        & ~avg_value.between(min_value, max_value),
        "BAD_COORDINATES": ~is_valid_location,
    }
    flags = F.array(
        *(
            F.when(condition, flag).otherwise("")
            for flag, condition in flag_conditions.items()
        )
    )
    return [
        F.when(is_valid_location, latitude).alias("latitude"),
        F.when(is_valid_location, longitude).alias("longitude"),
        F.when(min_value > max_value, None).otherwise(min_value).alias("sub_index_min"),
        F.when(min_value > max_value, None).otherwise(max_value).alias("sub_index_max"),
        F.when(is_valid_sub_index(avg_value), avg_value).alias("sub_index_avg"),
        F.array_remove(flags, "").alias("quality_flags"),
    ]


def _validate_messages(
    messages_df: DataFrame, is_malformed: Column, payload: Column
) -> DataFrame:
    return (
        messages_df.withColumn("identity", _parse_identity())
        .withColumn("identity", prevent_filter_pushdown(F.col("identity")))
        .withColumn("reason", _rejection_reason(is_malformed))
        .select(
            "message_id",
            "arrived_at",
            "reason",
            F.when(F.col("reason").isNotNull(), payload).alias("payload"),
            *(f"identity.{name}" for name in SILVER_KEY),
            "city",
            "state",
            *_validated_value_columns(),
            "identity.ingested_at",
        )
    )


def validate_log(log_df: DataFrame) -> DataFrame:
    """Parse and validate every row of the JSON log. Rejected rows include a ``reason`` and their ``payload``."""
    return _validate_messages(
        decode_log(log_df), ~F.col("well_formed"), F.col("payload")
    )


def validate_archive(archive_df: DataFrame) -> DataFrame:
    """Validate the decoded archive as in :func:`validate_log`, re-serializing the payloads of rejected messages."""
    return _validate_messages(
        select_archive_messages(archive_df), F.lit(False), envelope_json()
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the messages that passed validation, including duplicates."""
    return validated_df.filter(F.col("reason").isNull()).drop("reason", "payload")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the messages that failed validation, including duplicates."""
    return validated_df.filter(F.col("reason").isNotNull()).select(
        "message_id", "arrived_at", "payload", "reason"
    )


def silver_readings(
    validated_df: DataFrame, columns: Sequence[str] = SILVER_COLUMNS
) -> DataFrame:
    """Deduplicate accepted messages by station, pollutant and event time, keeping the first to arrive.

    Only ``columns`` are shuffled.
    """
    return deduplicate_by_arrival(filter_accepted(validated_df), SILVER_KEY, columns)


def message_counters() -> list[Column]:
    """Return the ``consumed``, ``rejected`` and ``flagged`` count aggregates for validated messages."""
    return [
        F.count("*").alias("consumed"),
        F.count("reason").alias("rejected"),
        F.count_if(F.col("reason").isNull() & (F.size("quality_flags") > 0)).alias(
            "flagged"
        ),
    ]


def compute_ingest_stats(validated_df: DataFrame) -> DataFrame:
    """Count consumed, rejected, flagged, inserted and duplicate messages per arrival hour."""
    reading_counts_df = validated_df.groupBy(
        *SILVER_KEY, hour_start("arrived_at").alias("arrival_hour")
    ).agg(*message_counters())
    accepted_hour = F.when(F.col("consumed") > F.col("rejected"), F.col("arrival_hour"))
    first_accepted_hour = F.min(accepted_hour).over(Window.partitionBy(*SILVER_KEY))
    return (
        reading_counts_df.withColumn(
            "stored", F.col("arrival_hour") == first_accepted_hour
        )
        .groupBy("arrival_hour")
        .agg(
            *(F.sum(name).alias(name) for name in ("consumed", "rejected", "flagged")),
            F.count_if("stored").alias("inserted"),
        )
        .withColumn(
            "duplicates", F.col("consumed") - F.col("rejected") - F.col("inserted")
        )
    )


def count_quality_flags(silver_df: DataFrame) -> DataFrame:
    """Return the count, percentage and first and last occurrence of each quality flag per sensor."""
    # Append a null flag to every reading to get the sensor's total count in the same pass.
    flag = F.explode(F.array_append("quality_flags", F.lit(None).cast("string")))
    flag_counts_df = (
        silver_df.select(*SILVER_KEY, flag.alias("flag"))
        .groupBy(*rules.SENSOR, "flag")
        .agg(
            F.count("*").alias("flagged_readings"),
            F.min("event_time").alias("first_flagged"),
            F.max("event_time").alias("last_flagged"),
        )
    )
    return (
        flag_counts_df.withColumn(
            "all_readings",
            F.max("flagged_readings").over(Window.partitionBy(*rules.SENSOR)),
        )
        .filter(F.col("flag").isNotNull())
        .select(
            *rules.SENSOR,
            "flag",
            "flagged_readings",
            "all_readings",
            percent("flagged_readings", "all_readings").alias("share_pct"),
            "first_flagged",
            "last_flagged",
        )
    )
