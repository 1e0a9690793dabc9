"""Spatial coverage of the monitoring network: gaps, station clusters and new site selection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline import rules
from hazeline.functions.columns import percent
from hazeline.functions.geo import (
    CONFIDENCE_NOTES,
    NOT_COVERED,
    confidence,
    has_valid_coordinates,
)
from hazeline.operators.graph import find_connected_components
from hazeline.operators.joins import lookup_join
from hazeline.operators.spatial import (
    POINT,
    SITE,
    as_sites,
    nearest_sites,
    weight_within,
    with_cube,
)
from hazeline.session import checkpointed

SITE_GRID_DEGREES = 0.25
_PICKS_SCHEMA = "pick_no int, latitude double, longitude double, newly_covered bigint, still_uncovered bigint"


def _aggregate_demand_points(
    requests: DataFrame, active_stations: DataFrame
) -> DataFrame:
    """Count ``requests`` per valid position and add ``distance_km`` to the nearest covering station, if any."""
    points = (
        requests.filter(has_valid_coordinates())
        .groupBy(*POINT)
        .agg(F.count("*").alias("requests"))
    )
    nearest = nearest_sites(
        points,
        as_sites(active_stations.select("station", *POINT)),
        1,
        "station",
        rules.INDICATIVE_KM,
    )
    return points.join(nearest.select(*POINT, "distance_km"), list(POINT), "left")


def coverage_gaps(requests: DataFrame, active_stations: DataFrame) -> DataFrame:
    """Count requests per one-degree grid cell by the confidence label of their nearest active station."""
    label = F.coalesce(confidence("distance_km"), F.lit(NOT_COVERED))
    return (
        _aggregate_demand_points(requests, active_stations)
        .groupBy(*(F.floor(name).cast("int").alias(f"cell_{name}") for name in POINT))
        .agg(
            F.sum("requests").alias("requests"),
            *(
                F.sum(F.when(label == name, F.col("requests")).otherwise(0)).alias(name)
                for name in CONFIDENCE_NOTES
            ),
        )
        .withColumn("not_covered_pct", percent(NOT_COVERED, "requests"))
    )


def coverage_clusters(
    stations: DataFrame, link_km: float = 2 * rules.REPRESENTATIVE_KM
) -> DataFrame:
    """Group geolocated stations into connected components, linking those less than ``link_km`` apart.

    All stations in a grid cube of side ``link_km / 2`` are linked, so the graph uses cubes as its nodes.
    Each cube has a fixed number of possible neighbours, regardless of station density.
    """
    station_nodes = checkpointed(
        with_cube(as_sites(stations.select("station", *POINT)), "node", link_km / 2)
    )
    positions = station_nodes.groupBy(*SITE, "node").agg(F.count("*").alias("weight"))
    points = positions.drop("weight").withColumnsRenamed(dict(zip(SITE, POINT)))
    edges = checkpointed(
        weight_within(
            points, positions.withColumnRenamed("node", "other"), link_km, by="other"
        )
    )

    link_counts = as_sites(
        edges.groupBy(*POINT).agg((F.sum("weight") - 1).alias("links"))
    )
    members = lookup_join(
        station_nodes, find_connected_components(edges), ["node"], "left"
    ).withColumn("root", F.coalesce("root", "node"))
    clusters = members.groupBy("root").agg(
        F.min("station").alias("cluster_name"), F.count("*").alias("cluster_size")
    )
    enriched = lookup_join(lookup_join(members, clusters, ["root"]), link_counts, SITE)
    return enriched.select("station", "cluster_name", "cluster_size", "links")


def select_new_monitor_sites(
    requests: DataFrame, active_stations: DataFrame, max_monitors: int
) -> DataFrame:
    """Greedily place up to ``max_monitors`` new monitors where they cover the most uncovered requests.

    Candidates lie on a grid, so only a few are in range of any request. Requests are pre-aggregated by
    their set of in-range candidates, and each iteration runs one aggregation over those totals.
    """
    uncovered = checkpointed(
        _aggregate_demand_points(requests, active_stations)
        .filter(F.col("distance_km").isNull())
        .drop("distance_km")
    )
    grid_coordinates = [
        (F.floor(F.col(name) / SITE_GRID_DEGREES) * SITE_GRID_DEGREES).alias(name)
        for name in POINT
    ]
    candidates = (
        uncovered.select(*grid_coordinates)
        .distinct()
        .withColumns({"site": F.struct(*POINT), "weight": F.lit(1)})
    )
    demand = checkpointed(
        weight_within(uncovered, as_sites(candidates), rules.INDICATIVE_KM, by="site")
        .groupBy(*uncovered.columns)
        .agg(F.sort_array(F.collect_list("site")).alias("sites"))
        .groupBy("sites")
        .agg(F.sum("requests").alias("requests"))
    )

    remaining = uncovered.agg(F.sum("requests")).first()[0]
    selected_sites = []
    while len(selected_sites) < max_monitors:
        gains = (
            demand.select(F.inline("sites"), "requests")
            .groupBy(*POINT)
            .agg(F.sum("requests").alias("gain"))
        )
        best = gains.orderBy(F.desc("gain"), *POINT).first()
        if best is None:
            break
        remaining -= best.gain
        selected_sites.append(
            (
                len(selected_sites) + 1,
                best.latitude,
                best.longitude,
                best.gain,
                remaining,
            )
        )
        demand = demand.filter(
            ~F.array_contains(
                "sites", F.struct(*(F.lit(best[name]).alias(name) for name in POINT))
            )
        )
    return requests.sparkSession.createDataFrame(selected_sites, _PICKS_SCHEMA)
