"""Network health metrics: freshness, dark (non-reporting) stations, stuck sensors and jumps."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline import rules
from hazeline.functions.columns import first_matching_label, percent
from hazeline.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    timestamp_literal,
    micros_between,
    period_index,
    period_start,
    add_seconds,
    whole_units_between,
)
from hazeline.operators.keyed import get_latest_per_key
from hazeline.session import checkpointed


def feed_health(hourly: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the latest hour, its age and freshness status at ``as_of``, and its station counts."""
    age = micros_between("latest_hour", timestamp_literal(as_of)) / (
        MINUTE * MICROS_PER_SECOND
    )
    status = first_matching_label(
        [(age.isNull(), "unknown"), (age < rules.FRESH_MINUTES, "fresh")]
    ).otherwise("stale")
    return (
        hourly.groupBy("hour_ts")
        .agg(F.count("*").alias("stations"), F.count("aqi").alias("stations_with_aqi"))
        .agg(
            F.max("hour_ts").alias("latest_hour"),
            *(
                F.zeroifnull(F.max_by(name, "hour_ts")).alias(name)
                for name in ("stations", "stations_with_aqi")
            ),
        )
        .select(
            "latest_hour",
            F.bround(age).cast("long").alias("age_minutes"),
            status.alias("status"),
            "stations",
            "stations_with_aqi",
        )
    )


def get_station_last_seen(hourly: DataFrame) -> DataFrame:
    """Return the ``last_seen`` timestamp for each combination of station, city and state."""
    keys = ["station", "city", "state"]
    return get_latest_per_key(hourly.select(*keys, "hour_ts"), keys).withColumnRenamed(
        "hour_ts", "last_seen"
    )


def find_dark_stations(last_seen: DataFrame, as_of: Column) -> DataFrame:
    """Return the :func:`get_station_last_seen` rows at least six hours before ``as_of``, longest outage first.

    A station whose city or state label changed is still reported as dark under the old label.
    """
    hours_dark = whole_units_between("last_seen", add_seconds(as_of, HOUR // 2), HOUR)
    return (
        last_seen.filter(
            F.col("last_seen") <= add_seconds(as_of, -rules.DARK_HOURS * HOUR)
        )
        .select("station", "city", "state", "last_seen", hours_dark.alias("hours_dark"))
        .orderBy(F.desc("hours_dark"), "station")
    )


def compute_station_totals(last_seen: DataFrame, latest_hour: DataFrame) -> DataFrame:
    """Return one row counting known stations, those reporting in the latest hour and those with an AQI for it."""
    counts = latest_hour.agg(
        F.count("*").alias("reporting_latest_hour"),
        F.count("aqi").alias("with_valid_aqi"),
    )
    return counts.select(
        last_seen.agg(F.count_distinct("station")).scalar().alias("stations_known"), "*"
    )


def get_currently_stuck_sensors(stuck_flags: DataFrame) -> DataFrame:
    """Return the sensors whose latest reading is flagged as stuck."""
    latest = get_latest_per_key(stuck_flags, rules.SENSOR)
    return latest.filter("stuck").select(*rules.SENSOR, "idx", "readings_6h", "hour_ts")


def compute_hourly_network_health(hourly: DataFrame, faults: DataFrame) -> DataFrame:
    """Compute network health metrics as of the end of each hour that has at least one report.

    Both windows run over rows pre-aggregated to one per clock hour, so the time span bounds their partition size.
    """
    station_window = Window.partitionBy("station").orderBy("seen")
    # A station counts as active from each report until the next one, for at most six hours.
    active_until = (
        F.least(F.lead("seen").over(station_window), F.col("seen") + rules.DARK_HOURS)
        - 1
    )
    is_reporting = F.col("hour") == F.col("seen")
    station_counts = (
        hourly.groupBy("station", period_index("hour_ts", HOUR).alias("seen"))
        .agg((F.count("aqi") > 0).alias("valid"))
        .withColumns(
            {
                "debut": F.lag("seen").over(station_window).isNull(),
                "lit_until": active_until,
            }
        )
        .withColumn("hour", F.explode(F.sequence("seen", "lit_until")))
        .groupBy("hour")
        .agg(
            F.count("*").alias("lit"),
            F.count_if(is_reporting).alias("reporting"),
            F.count_if(is_reporting & F.col("valid")).alias("with_valid_aqi"),
            F.count_if(is_reporting & F.col("debut")).alias("debuts"),
        )
        .filter(F.col("reporting") > 0)
        .withColumn("stations_known", F.sum("debuts").over(Window.orderBy("hour")))
    )
    fault_counts = (
        faults.filter(F.col("stuck") | F.col("implausible"))
        .groupBy(period_index("hour_ts", HOUR).alias("hour"))
        .agg(
            F.count_distinct(F.when(F.col("stuck"), F.struct(*rules.SENSOR))).alias(
                "stuck_sensors"
            ),
            F.count_if("implausible").alias("implausible_jumps"),
        )
    )
    return station_counts.join(fault_counts, "hour", "left").select(
        period_start(F.col("hour") + 1, HOUR).alias("hour_end"),
        "stations_known",
        "reporting",
        "with_valid_aqi",
        (F.col("stations_known") - F.col("lit")).alias("dark_stations"),
        *(
            F.zeroifnull(name).alias(name)
            for name in ("stuck_sensors", "implausible_jumps")
        ),
    )


def build_station_scorecard(hourly: DataFrame, faults: DataFrame) -> DataFrame:
    """Compute reliability metrics over each station's full history, pre-aggregating by day."""
    intraday_window = Window.partitionBy("station", "day").orderBy("hour_ts")
    station_window = Window.partitionBy("station").orderBy("day")
    cross_day_gap = whole_units_between(
        F.lag("last_seen").over(station_window), "first_seen", MINUTE
    )
    uptime_stats = checkpointed(
        hourly.withColumn("day", period_index("hour_ts", DAY))
        .withColumn("before", F.lag("hour_ts").over(intraday_window))
        .groupBy("station", "day")
        .agg(
            F.min("hour_ts").alias("first_seen"),
            F.max("hour_ts").alias("last_seen"),
            F.count("*").alias("station_hours"),
            F.count("aqi").alias("hours_with_aqi"),
            F.count_if(
                ~period_index("before", HOUR).eqNullSafe(period_index("hour_ts", HOUR))
            ).alias("hours_present"),
            F.max(whole_units_between("before", "hour_ts", MINUTE)).alias("gap"),
        )
        .withColumn("gap", F.greatest("gap", cross_day_gap))
        .groupBy("station")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *(
                F.sum(name).alias(name)
                for name in ("station_hours", "hours_with_aqi", "hours_present")
            ),
            F.max("gap").alias("longest_gap_minutes"),
        )
    )
    fault_counts = faults.groupBy("station").agg(
        F.count_if("stuck").alias("stuck_readings"),
        F.count_if("implausible").alias("implausible_jumps"),
    )
    as_of = uptime_stats.agg(F.max("last_seen")).scalar()
    expected_hours = period_index(as_of, HOUR) - period_index("first_seen", HOUR) + 1
    return uptime_stats.join(fault_counts, "station", "left").select(
        *uptime_stats.drop("hours_present").columns,
        percent("hours_present", expected_hours).alias("uptime_pct"),
        *(
            F.zeroifnull(name).alias(name)
            for name in ("stuck_readings", "implausible_jumps")
        ),
    )
