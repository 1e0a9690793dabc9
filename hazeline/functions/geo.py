"""Great-circle distances and distance-based confidence labels for monitors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline import rules
from hazeline.functions.columns import ColumnOrName, as_column, first_matching_label

REPRESENTATIVE = "representative"
INDICATIVE = "indicative"
NOT_COVERED = "not_covered"

CONFIDENCE_NOTES = {
    REPRESENTATIVE: f"The monitor is closer than {rules.REPRESENTATIVE_KM} km and measures the air at this place.",
    INDICATIVE: f"The monitor is closer than {rules.INDICATIVE_KM} km; the air at this place may differ.",
    NOT_COVERED: f"At {rules.INDICATIVE_KM} km or more, the monitor says little about the air at this place.",
}


def has_valid_coordinates(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check that both coordinates are non-null and within their valid ranges. Never returns null."""
    in_range = as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )
    return as_column(latitude).isNotNull() & as_column(longitude).isNotNull() & in_range


def distance_km(
    latitude: ColumnOrName,
    longitude: ColumnOrName,
    other_latitude: ColumnOrName,
    other_longitude: ColumnOrName,
) -> Column:
    """Return the great-circle distance in km, rounded to the two decimals that all distance rules use."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    lat_term = haversine(as_column(other_latitude) - as_column(latitude))
    lon_term = haversine(as_column(other_longitude) - as_column(longitude))
    half_chord = F.sqrt(
        lat_term
        + lon_term * F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude))
    )
    # Clamp the half chord, since floating-point error can push it just above 1 for antipodal points.
    central_angle = 2 * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    return F.round(central_angle * rules.EARTH_RADIUS_KM, 2)


def confidence(distance: ColumnOrName) -> Column:
    """Return the confidence label for a monitor's distance, or null if the distance is null, negative or NaN."""
    distance = as_column(distance)
    label = first_matching_label(
        [
            (distance < rules.REPRESENTATIVE_KM, REPRESENTATIVE),
            (distance < rules.INDICATIVE_KM, INDICATIVE),
        ]
    ).otherwise(NOT_COVERED)
    return F.when((distance >= 0) & ~F.isnan(distance), label)


def confidence_note(label: ColumnOrName) -> Column:
    """Return the user-facing explanation of a confidence label."""
    return first_matching_label(
        (as_column(label) == name, note) for name, note in CONFIDENCE_NOTES.items()
    )
