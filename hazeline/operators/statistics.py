"""Daily and hourly network-wide statistics: exact where inexpensive, otherwise approximated with sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline import rules
from hazeline.functions.columns import percent
from hazeline.functions.text import has_text
from hazeline.functions.times import hour_start, local_day, whole_units_between

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# HyperLogLog distinct counts use 2**15 registers, for a standard error of about 0.6 percent.
SKETCH_BITS = 15


def compute_sufficiency_breakdown(hourly_df: DataFrame) -> DataFrame:
    """Count station-hours per local day by status: valid AQI, or the reason the data was insufficient."""
    status = F.coalesce("insufficient_reason", F.lit("valid"))
    daily_total = F.sum("station_hours").over(Window.partitionBy("local_day"))
    return (
        hourly_df.groupBy(
            local_day("hour_ts").alias("local_day"), status.alias("verdict")
        )
        .agg(
            F.count("*").alias("station_hours"),
            F.count_distinct("station").alias("stations"),
            F.count(F.coalesce(*rules.SUB_INDEX_COLUMNS)).alias("naive_numbers"),
        )
        .withColumn("share_pct", percent("station_hours", daily_total))
    )


def compute_city_daily_aqi(hourly_df: DataFrame) -> DataFrame:
    """Compute mean and peak AQI per city and local day, weighting stations equally regardless of reporting rate."""
    peak_sort_key = F.struct((-F.col("aqi")).alias("negated_aqi"), "hour_ts", "station")
    return (
        hourly_df.filter(F.col("aqi").isNotNull() & has_text("city"))
        .groupBy("state", "city", local_day("hour_ts").alias("local_day"), "station")
        .agg(
            F.count("*").alias("hours"),
            F.avg("aqi").alias("mean"),
            F.min(peak_sort_key).alias("peak"),
        )
        .groupBy("state", "city", "local_day")
        .agg(
            F.count("*").alias("stations"),
            F.sum("hours").alias("station_hours"),
            F.avg("mean").alias("mean_aqi"),
            (-F.min("peak")["negated_aqi"]).alias("peak_aqi"),
            F.min("peak")["station"].alias("peak_station"),
            F.min("peak")["hour_ts"].alias("peak_at"),
        )
    )


def estimate_subindex_quantiles(values_df: DataFrame) -> DataFrame:
    """Compute the maximum and approximate p50, p90 and p98 sub-index per pollutant and local day."""
    quantiles = F.percentile_approx("idx", [0.5, 0.9, 0.98], QUANTILE_ACCURACY)
    return values_df.groupBy("pollutant", local_day("hour_ts").alias("local_day")).agg(
        F.count("*").alias("readings"),
        F.max("idx").alias("max_idx"),
        *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p98"))),
    )


def estimate_ingest_latency(silver_df: DataFrame) -> DataFrame:
    """Compute the maximum and approximate p50, p95 and p99 event-to-ingestion latency per ingestion hour."""
    latency = whole_units_between("event_time", "ingested_at", 1)
    quantiles = F.percentile_approx(latency, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return silver_df.groupBy(hour_start("ingested_at").alias("ingest_hour")).agg(
        F.count("*").alias("readings"),
        F.max(latency).alias("max_seconds"),
        *(
            quantiles[i].alias(f"{name}_seconds")
            for i, name in enumerate(("p50", "p95", "p99"))
        ),
    )


def estimate_active_sensors(readings_df: DataFrame) -> DataFrame:
    """Estimate distinct stations and sensors with values per local day, and sensors over the trailing week.

    The readings are scanned once. Weekly counts come from the union of seven daily HyperLogLog sketches.
    """
    daily_sketches_df = (
        readings_df.filter(F.col("idx").isNotNull())
        .groupBy(local_day("ts").alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg(F.xxhash64("station"), SKETCH_BITS).alias("stations"),
            F.hll_sketch_agg(F.xxhash64(*rules.SENSOR), SKETCH_BITS).alias("sensors"),
        )
    )
    is_same_day = F.col("day") == F.col("local_day")
    return (
        daily_sketches_df.withColumn(
            "local_day", F.explode(F.sequence("day", F.date_add("day", 6)))
        )
        .groupBy("local_day")
        .agg(
            F.max(F.when(is_same_day, F.col("readings"))).alias("readings"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("stations"))).alias(
                "stations_day"
            ),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sensors"))).alias(
                "sensors_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias("sensors_week"),
        )
        .filter(F.col("readings").isNotNull())
    )
