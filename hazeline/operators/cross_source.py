"""Compare the feed with a second provider's co-located monitors. The two sources share no identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.geo import has_valid_coordinates
from hazeline.functions.scale import PM10_BREAKPOINTS, PM25_BREAKPOINTS, sub_index
from hazeline.operators.joins import lookup_join
from hazeline.operators.spatial import (
    POINT,
    SITE,
    as_sites,
    nearest_sites,
    weight_within,
)
from hazeline.rules import SENSOR
from hazeline.session import checkpointed

SAME_PLACE_KM = 1
MASS_UNITS = "ug/m3"
MAX_CONCENTRATION = 2000


def _get_directory_sites(locations: DataFrame) -> DataFrame:
    return as_sites(
        locations.select("location_id", "coordinates.*")
        .filter(has_valid_coordinates())
        .distinct()
    )


def _find_nearest_locations(stations: DataFrame, locations: DataFrame) -> DataFrame:
    """Return ``location_id`` and ``distance_km`` of the nearest location under 1 km from each station position."""
    points = stations.select(*POINT).distinct()
    nearest = nearest_sites(
        points, _get_directory_sites(locations), 1, "location_id", SAME_PLACE_KM
    )
    return nearest.select(*POINT, "location_id", "distance_km")


def match_stations(stations: DataFrame, locations: DataFrame) -> DataFrame:
    """Match each geolocated station to its nearest location under 1 km away and count the ``candidates`` in range.

    Locations with a single position are pre-aggregated into counts. A location listed at several
    positions keeps its ID in ``roamer`` to avoid double counting.
    """
    stations = checkpointed(stations.select("station", *POINT))
    directory_sites = _get_directory_sites(locations)
    position_counts = directory_sites.groupBy("location_id").agg(
        F.count("*").alias("positions")
    )
    multi_position_id = F.when(F.col("positions") > 1, F.col("location_id")).alias(
        "roamer"
    )
    sites = (
        lookup_join(directory_sites, position_counts, ["location_id"])
        .groupBy(*SITE, multi_position_id)
        .agg(F.count("*").alias("weight"))
    )
    candidate_counts = (
        weight_within(
            stations.select(*POINT).distinct(), sites, SAME_PLACE_KM, by="roamer"
        )
        .groupBy(*POINT)
        .agg(
            F.sum(F.when(F.col("roamer").isNull(), F.col("weight")).otherwise(1)).alias(
                "candidates"
            )
        )
    )
    matches = _find_nearest_locations(stations, locations).join(
        candidate_counts, list(POINT)
    )
    return lookup_join(stations, matches, POINT, "left").select(
        "station",
        "location_id",
        "distance_km",
        F.zeroifnull("candidates").alias("candidates"),
    )


def convert_measurements(measurements: DataFrame) -> DataFrame:
    """Convert the provider's valid PM concentrations to sub-indices (``other_idx``), using the feed's naming."""
    is_pm25 = F.col("parameter_name") == "pm25"
    is_valid = (
        F.col("parameter_name").isin("pm25", "pm10")
        & (F.col("units") == MASS_UNITS)
        & F.col("concentration").between(0, MAX_CONCENTRATION)
    )
    pm25_idx = sub_index("greatest", PM25_BREAKPOINTS)
    pm10_idx = sub_index("greatest", PM10_BREAKPOINTS)
    return (
        measurements.filter(is_valid)
        .groupBy("location_id", "parameter_name", "measured_at")
        .agg(F.max("concentration").alias("greatest"))
        .select(
            "location_id",
            F.when(is_pm25, "PM2.5").otherwise("PM10").alias("pollutant"),
            F.col("measured_at").alias("hour_ts"),
            F.when(is_pm25, pm25_idx).otherwise(pm10_idx).alias("other_idx"),
        )
    )


def join_provider_values(
    values: DataFrame,
    stations: DataFrame,
    locations: DataFrame,
    measurements: DataFrame,
) -> DataFrame:
    """Join each PM sensor value to the provider's ``other_idx`` for the same location and time.

    Measurements are mapped to stations first, so the large join includes the timestamp in its join key.
    """
    stations = checkpointed(stations.select("station", *POINT))
    matches = lookup_join(stations, _find_nearest_locations(stations, locations), POINT)
    provider_values = convert_measurements(measurements).join(
        matches.select("station", "location_id"), "location_id"
    )
    return values.filter(F.col("pollutant").isin("PM2.5", "PM10")).join(
        provider_values, [*SENSOR, "hour_ts"]
    )


def compute_agreement(pairs: DataFrame) -> DataFrame:
    """Compute each source's mean and the mean absolute difference between the sources, per sensor."""
    return pairs.groupBy(*SENSOR).agg(
        F.count("*").alias("pairs"),
        F.avg("idx").alias("mean_feed_idx"),
        F.avg("other_idx").alias("mean_other_idx"),
        F.avg(F.abs(F.col("idx") - F.col("other_idx"))).alias("mean_abs_difference"),
    )
