"""Analyze sensor capabilities in the second provider's directory of monitoring locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline import rules
from hazeline.functions.columns import percent
from hazeline.functions.text import has_text
from hazeline.operators.keyed import rank_top_n

# The second provider's names for the eight AQI pollutants.
AQI_PARAMETERS = ("pm25", "pm10", "no2", "so2", "co", "o3", "nh3", "pb")
PARTICULATE_PARAMETERS = ("pm25", "pm10")
UNKNOWN_PROVIDER = "?"


def _with_capability_columns(locations: DataFrame) -> DataFrame:
    """Add the non-null columns ``pollutants``, ``aqi_capable`` and ``duplicate_sensors``."""
    parameter_names = F.coalesce(
        "sensors.parameter.name", F.array().cast("array<string>")
    )
    measures_particulates = F.arrays_overlap(
        "pollutants", F.lit(list(PARTICULATE_PARAMETERS))
    )
    return (
        locations.withColumn(
            "aqi_sensors",
            F.filter(parameter_names, lambda name: name.isin(*AQI_PARAMETERS)),
        )
        .withColumn("pollutants", F.sort_array(F.array_distinct("aqi_sensors")))
        .withColumn(
            "aqi_capable",
            (F.size("pollutants") >= rules.MIN_POLLUTANTS) & measures_particulates,
        )
        .withColumn("duplicate_sensors", F.size("aqi_sensors") > F.size("pollutants"))
    )


def assess_aqi_capability(locations: DataFrame) -> DataFrame:
    """Flatten each location and flag whether its sensors could produce a valid AQI."""
    return _with_capability_columns(locations).select(
        "location_id",
        "location_name",
        "coordinates.latitude",
        "coordinates.longitude",
        F.col("provider.name").alias("provider_name"),
        "pollutants",
        "aqi_capable",
        "duplicate_sensors",
    )


def summarize_locations(locations: DataFrame) -> DataFrame:
    """Return one row counting the locations with coordinates, a last-seen time, AQI capability or duplicate sensors."""
    conditions = {
        "with_coordinates": F.col("coordinates.latitude").isNotNull()
        & F.col("coordinates.longitude").isNotNull(),
        "with_last_seen": has_text("datetime_last"),
        "aqi_capable": F.col("aqi_capable"),
        "with_duplicate_sensors": F.col("duplicate_sensors"),
    }
    return (
        _with_capability_columns(locations)
        .agg(
            F.count("*").alias("locations"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
        .withColumns({f"{name}_pct": percent(name, "locations") for name in conditions})
    )


def count_locations_by_pollutant(locations: DataFrame) -> DataFrame:
    """Count the locations that measure each AQI pollutant. Always returns eight rows."""
    counts = [
        F.struct(
            F.lit(name).alias("pollutant"),
            F.count_if(F.array_contains("sensors.parameter.name", name)).alias(
                "locations"
            ),
        )
        for name in sorted(AQI_PARAMETERS)
    ]
    return locations.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def get_top_providers(locations: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` providers with the most locations."""
    provider_name = F.coalesce("provider.name", F.lit(UNKNOWN_PROVIDER)).alias(
        "provider_name"
    )
    counts = locations.groupBy(provider_name).agg(F.count("*").alias("locations"))
    return rank_top_n(counts, [F.desc("locations"), F.asc("provider_name")], top_n)
