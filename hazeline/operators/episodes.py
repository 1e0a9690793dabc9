"""Detect runs of unchanged state (gaps and islands): pollution episodes, stuck sensors and attribute history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline import rules
from hazeline.functions.times import HOUR, add_seconds
from hazeline.operators.aqi import LABEL_COLUMNS, POSITION_COLUMNS, STATION_HOUR_KEY
from hazeline.operators.timeline import collapse_runs, with_running_aggregate
from hazeline.session import checkpointed

EPISODE_MIN_HOURS = 3
EPISODE_GAP_HOURS = 2


def pollution_episodes(
    hourly: DataFrame,
    min_hours: int = EPISODE_MIN_HOURS,
    gap_hours: int = EPISODE_GAP_HOURS,
) -> DataFrame:
    """Find episodes in which a station's AQI category stayed Poor or worse. Hours without an AQI are ignored."""
    aqi_hours = hourly.filter(F.col("aqi").isNotNull()).select(
        *STATION_HOUR_KEY,
        F.col("category").isin(*rules.UNHEALTHY_CATEGORIES).alias("bad"),
        F.struct((-F.col("aqi")).alias("negated_aqi"), "hour_ts", "dominant").alias(
            "peak"
        ),
    )
    return (
        collapse_runs(
            aqi_hours,
            ["station"],
            "hour_ts",
            ["bad"],
            {"peak": F.min},
            gap_hours * HOUR,
        )
        .filter(
            F.col("bad")
            & (F.col("run_end") >= add_seconds("run_start", min_hours * HOUR))
        )
        .select(
            "station",
            F.col("run_start").alias("started_at"),
            F.col("run_end").alias("ended_at"),
            F.col("run_rows").alias("station_hours"),
            (-F.col("peak.negated_aqi")).alias("peak_aqi"),
            F.col("peak.hour_ts").alias("peak_at"),
            F.col("peak.dominant").alias("peak_dominant"),
        )
    )


def stuck_episodes(stuck_flags: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return one maintenance case per run of stuck readings, counting the hours in which the stuck value set the AQI."""
    dominant = hourly.select(
        *STATION_HOUR_KEY,
        F.col("dominant").alias("pollutant"),
        F.lit(1).alias("sets_aqi"),
    )
    # Readings that are not stuck only mark episode boundaries, so exclude them from the join.
    stuck_readings = stuck_flags.filter("stuck").join(
        dominant, [*rules.SENSOR, "hour_ts"], "left"
    )
    all_readings = stuck_readings.unionByName(
        stuck_flags.filter("stuck IS NOT TRUE"), allowMissingColumns=True
    )
    return (
        collapse_runs(
            all_readings,
            rules.SENSOR,
            "hour_ts",
            ["stuck"],
            {"idx": F.max, "sets_aqi": F.sum},
        )
        .filter("stuck")
        .select(
            *rules.SENSOR,
            F.col("run_start").alias("first_flagged"),
            F.col("run_end").alias("last_flagged"),
            F.col("idx").alias("frozen_idx"),
            F.col("run_rows").alias("flagged_readings"),
            F.zeroifnull("sets_aqi").alias("hours_dominant"),
            F.col("next_start").isNull().alias("ongoing"),
        )
    )


def attribute_history(hourly: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station labels and positions. Each version is valid until the next begins."""
    attributes = (*LABEL_COLUMNS, *POSITION_COLUMNS)
    versions = checkpointed(
        collapse_runs(hourly, ["station"], "hour_ts", attributes)
    ).withColumn("one", F.lit(1))
    return with_running_aggregate(
        versions, ["station"], F.unix_seconds("run_start"), F.sum, "one", "earlier"
    ).select(
        "station",
        (F.zeroifnull("earlier") + 1).cast("int").alias("version_no"),
        *attributes,
        F.col("run_start").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("run_rows").alias("station_hours"),
    )
