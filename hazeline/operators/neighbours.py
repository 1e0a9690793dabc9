"""Nearest-neighbour comparison of stations, used to distinguish sensor faults from regional pollution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline import rules
from hazeline.operators.joins import fits_broadcast, lookup_join
from hazeline.operators.spatial import POINT, as_sites, nearest_sites
from hazeline.session import checkpointed

DEFAULT_NEIGHBOUR_COUNT = 5
MIN_REPORTING_NEIGHBOURS = 3
SUSPECT_DEVIATION_POINTS = 150


def find_nearest_neighbours(
    stations: DataFrame, k: int = DEFAULT_NEIGHBOUR_COUNT
) -> DataFrame:
    """Pair each ``station`` that has coordinates with up to ``k`` nearest ``neighbour`` stations under 25 km away."""
    sites = as_sites(stations.select(F.col("station").alias("neighbour"), *POINT))
    # Fetch one extra candidate because the results include the station itself.
    candidates = nearest_sites(
        stations.select(*POINT).distinct(),
        sites,
        k + 1,
        "neighbour",
        rules.INDICATIVE_KM,
    )
    return checkpointed(
        lookup_join(stations.select("station", *POINT), candidates, POINT)
        .filter(F.col("neighbour") != F.col("station"))
        .withColumn(
            "turn",
            F.row_number().over(Window.partitionBy("station").orderBy("nearness")),
        )
        .filter(F.col("turn") <= k)
        .select("station", "neighbour")
    )


def with_neighbour_median(
    series: DataFrame, neighbours: DataFrame, value_column: str
) -> DataFrame:
    """Add ``neighbours``, the count of matching neighbour rows, and ``neighbour_median``, their median value.

    The join keys are all columns except ``station`` and ``value_column``. Rows with no matching
    neighbour row are dropped.
    """
    join_keys = [
        name for name in series.columns if name not in ("station", value_column)
    ]
    neighbour_values = series.select(
        F.col("station").alias("neighbour"),
        *join_keys,
        F.col(value_column).alias("witnessed")
    )
    return (
        lookup_join(series, neighbours, ["station"], small=fits_broadcast(neighbours))
        .join(neighbour_values, ["neighbour", *join_keys])
        .groupBy(*series.columns)
        .agg(
            F.count("*").cast("int").alias("neighbours"),
            F.median("witnessed").alias("neighbour_median"),
        )
    )


def flag_spatial_outliers(hourly: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Compare each PM2.5 value with its neighbours' median at the same time and flag outliers as ``suspect``."""
    series = hourly.select("station", "hour_ts", "pm25").filter(
        F.col("pm25").isNotNull()
    )
    is_outlier = (
        F.abs(F.col("pm25") - F.col("neighbour_median")) > SUSPECT_DEVIATION_POINTS
    )
    with_median = with_neighbour_median(series, neighbours, "pm25")
    return with_median.withColumn(
        "suspect", (F.col("neighbours") >= MIN_REPORTING_NEIGHBOURS) & is_outlier
    )
