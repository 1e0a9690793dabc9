"""Audit the published AQI against the silver table, physical constraints and stricter quality rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline import rules
from hazeline.functions.columns import first_matching_label, percent
from hazeline.functions.times import HOUR, hour_start
from hazeline.operators.aqi import (
    LABEL_COLUMNS,
    POSITION_COLUMNS,
    STATION_HOUR_KEY,
    station_aqi,
    sub_index_aggregates,
    with_aqi,
)
from hazeline.operators.keyed import get_latest_per_key
from hazeline.operators.sensor_checks import with_stuck
from hazeline.operators.timeline import LookbackWindow


def reconcile(messages: DataFrame, readings: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return one row reconciling an hourly AQI table's row counts with its source messages and readings."""
    gold_rows = F.col("gold.gold_rows")
    gold_counts = hourly.agg(
        F.struct(
            F.count("*").alias("gold_rows"), F.count("aqi").alias("gold_rows_with_aqi")
        )
    )
    expected = (
        readings.groupBy("station", "ts")
        .count()
        .agg(
            F.zeroifnull(F.sum("count")).alias("usable_readings"),
            F.count_distinct("station").alias("stations"),
            F.count_distinct("ts").alias("distinct_times"),
            F.count("*").alias("expected_rows"),
        )
    )
    return expected.withColumn("gold", gold_counts.scalar()).select(
        messages.agg(F.count("*")).scalar().alias("messages"),
        *expected.columns,
        "gold.*",
        (gold_rows == F.col("expected_rows")).alias("balanced"),
        (gold_rows == F.col("stations") * F.col("distinct_times")).alias("is_dense"),
    )


def silver_gold_drift(silver: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return the station-hours whose AQI differs when recomputed from the silver table."""

    def prepare_join_side(df: DataFrame, layer: str) -> DataFrame:
        return df.select(
            *STATION_HOUR_KEY,
            F.col("aqi").alias(f"{layer}_aqi"),
            F.lit(True).alias(f"in_{layer}"),
        )

    padded_silver = silver.withColumns(
        dict.fromkeys((*LABEL_COLUMNS, *POSITION_COLUMNS), F.lit(None))
    )
    silver_aqi = station_aqi(
        padded_silver.withColumnsRenamed({"event_time": "ts", "sub_index_avg": "idx"})
    )
    difference = first_matching_label(
        [
            (F.col("in_silver").isNull(), "gold_only"),
            (F.col("in_gold").isNull(), "silver_only"),
            (~F.col("gold_aqi").eqNullSafe(F.col("silver_aqi")), "aqi_differs"),
        ]
    )
    return (
        prepare_join_side(hourly, "gold")
        .join(prepare_join_side(silver_aqi, "silver"), list(STATION_HOUR_KEY), "full")
        .select(
            *STATION_HOUR_KEY, difference.alias("difference"), "gold_aqi", "silver_aqi"
        )
        .filter(F.col("difference").isNotNull())
    )


def pm_inversion_share(hourly: DataFrame) -> DataFrame:
    """Compute the share of stations whose PM2.5 sub-index exceeds their PM10 sub-index, per clock hour.

    PM2.5 concentration can never exceed PM10, so a drop to zero suggests that the feed changed its units.
    """
    pm_readings = hourly.select(
        *STATION_HOUR_KEY, "pm25", "pm10", hour_start("hour_ts").alias("clock_hour")
    ).dropna()
    return (
        get_latest_per_key(pm_readings, ["station", "clock_hour"])
        .groupBy("clock_hour")
        .agg(
            F.count("*").alias("stations"),
            F.count_if(F.col("pm25") > F.col("pm10")).alias("inverted"),
            F.count_if(F.greatest("pm25", "pm10") == rules.INDEX_MAX).alias("at_cap"),
        )
        .withColumn("inverted_pct", percent("inverted", "stations"))
    )


def flat_run_floor(values: DataFrame, floors: Sequence[int]) -> DataFrame:
    """Count the flatlined readings that each candidate floor would exempt from the stuck check, per pollutant."""
    below_floor_counts = [
        F.struct(
            F.lit(floor).alias("floor_idx"),
            F.count_if(F.col("idx") < floor).alias("excused"),
        )
        for floor in sorted(set(floors))
    ]
    return (
        with_stuck(values, floor=rules.INDEX_MIN)
        .filter("stuck")
        .groupBy(*rules.SENSOR)
        .agg(F.count("*").alias("flat"), F.array(*below_floor_counts).alias("floors"))
        .select("pollutant", "flat", F.inline("floors"))
        .groupBy("pollutant", "floor_idx")
        .agg(
            F.sum("flat").alias("flat_readings"),
            F.sum("excused").alias("below_floor"),
            percent(F.sum("excused"), F.sum("flat")).alias("below_pct"),
            F.count_if(F.col("flat") > F.col("excused")).alias("stations_flagged"),
        )
    )


def trusted_aqi(hourly: DataFrame, faults: DataFrame) -> DataFrame:
    """Compare the published AQI with one that excludes stuck readings and implausible jumps and enforces the 16-hour rule."""
    is_faulty = F.col("stuck") | F.col("implausible")
    valid_sub_indices = (
        faults.withColumn("idx", F.when(~is_faulty, F.col("idx")))
        .groupBy(*STATION_HOUR_KEY)
        .agg(
            *sub_index_aggregates(),
            F.count("idx").alias("sound_readings"),
            F.count_if(is_faulty).alias("faulty_readings"),
        )
    )
    lookback = LookbackWindow(["station"], "hour_ts", rules.COMPLETENESS_HOURS * HOUR)
    published = hourly.select(*STATION_HOUR_KEY, F.col("aqi").alias("published_aqi"))
    joined = published.join(valid_sub_indices, list(STATION_HOUR_KEY), "left")
    recomputed = with_aqi(
        joined.withColumn("pollutants_reporting", F.zeroifnull("sound_readings"))
    )
    hours_reported = lookback.trailing_count(
        F.col("sound_readings"), include_start=False
    ).cast("int")
    too_few_hours = F.when(
        F.col("hours_reported") < rules.REQUIRED_HOURS, rules.TOO_FEW_HOURS
    )
    is_trusted = F.col("withheld_reason").isNull()
    return (
        lookback.unsliced(
            lookback.sliced(recomputed).withColumn("hours_reported", hours_reported)
        )
        .withColumn("withheld_reason", F.coalesce("insufficient_reason", too_few_hours))
        .select(
            *STATION_HOUR_KEY,
            "published_aqi",
            F.when(is_trusted, F.col("aqi")).alias("trusted_aqi"),
            F.when(is_trusted, F.col("dominant")).alias("trusted_dominant"),
            F.zeroifnull("faulty_readings").cast("int").alias("faulty_readings"),
            "hours_reported",
            "withheld_reason",
        )
    )
