"""Dashboard views of the current state of stations and cities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline import rules
from hazeline.functions.geo import has_valid_coordinates
from hazeline.functions.scale import category
from hazeline.functions.text import has_text
from hazeline.operators.aqi import LABEL_COLUMNS, POSITION_COLUMNS
from hazeline.operators.keyed import get_latest_per_key, rank_top_n

STATE_COLUMNS = (
    "station",
    *LABEL_COLUMNS,
    *POSITION_COLUMNS,
    "hour_ts",
    "aqi",
    "category",
    "dominant",
    "pollutants_reporting",
    "insufficient_reason",
    *rules.SUB_INDEX_COLUMNS,
    "hours_reported",
    "meets_16h_rule",
    "flagged_pollutants",
)


def worst_aqi_order() -> list[Column]:
    """Return the station sort order: AQI descending with nulls last, then station name."""
    return [F.desc_nulls_last("aqi"), F.asc("station")]


def get_latest_hourly_rows(hourly: DataFrame) -> DataFrame:
    """Return each station's latest hourly row, even if it is stale or has no AQI."""
    return get_latest_per_key(hourly, ["station"])


def get_station_locations(hourly: DataFrame) -> DataFrame:
    """Return each station's latest valid coordinates and its labels at that time."""
    located = hourly.filter(has_valid_coordinates()).select(
        "station", *LABEL_COLUMNS, *POSITION_COLUMNS, "hour_ts"
    )
    return get_latest_hourly_rows(located).withColumnRenamed("hour_ts", "located_at")


def collect_station_pollutants(sensors: DataFrame, output_column: str) -> DataFrame:
    """Collect each station's distinct pollutants in ``sensors`` into a sorted array."""
    return sensors.groupBy("station").agg(
        F.sort_array(F.collect_set("pollutant")).alias(output_column)
    )


def build_station_states(
    latest: DataFrame, completeness: DataFrame, flags: DataFrame
) -> DataFrame:
    """Join each station's latest hourly row to its completeness result and flagged pollutants, if any."""
    return (
        latest.join(completeness, "station", "left")
        .join(flags, "station", "left")
        .select(*STATE_COLUMNS)
    )


def build_station_cards(states: DataFrame) -> DataFrame:
    """Build the display labels for each station card: a band per pollutant and the 16-hour rule status."""
    meets_rule = F.col("meets_16h_rule")
    hours_format = f"%d/{rules.COMPLETENESS_HOURS}"
    rule_label = (
        F.when(meets_rule, F.format_string(f"meets ({hours_format})", "hours_reported"))
        .when(~meets_rule, F.format_string(f"{hours_format} h", "hours_reported"))
        .otherwise("unknown")
    )
    bands = [category(name).alias(f"{name}_band") for name in rules.SUB_INDEX_COLUMNS]
    return states.select(
        "station", "hour_ts", "aqi", *bands, rule_label.alias("rule_label")
    )


def get_worst_stations(latest: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` stations with the worst latest AQI."""
    projected = latest.select(
        "station",
        *LABEL_COLUMNS,
        "hour_ts",
        "aqi",
        "category",
        "dominant",
        "insufficient_reason",
    )
    return rank_top_n(projected, worst_aqi_order(), n)


def build_city_overview(latest: DataFrame) -> DataFrame:
    """Return each city's station counts, worst-AQI station and bounding box."""
    sort_key = F.struct(F.col("aqi").isNull(), -F.col("aqi"), "station")
    has_coordinates = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (
        latest.filter(has_text("city"))
        .groupBy("city")
        .agg(
            F.count("*").alias("stations"),
            F.count("aqi").alias("stations_with_aqi"),
            *(
                F.min_by(name, sort_key).alias(f"headline_{name}")
                for name in ("station", "aqi", "category")
            ),
            *(
                agg_func(F.when(has_coordinates, F.col(name))).alias(f"{prefix}_{name}")
                for name in POSITION_COLUMNS
                for prefix, agg_func in (("min", F.min), ("max", F.max))
            ),
        )
        .orderBy("city")
    )
