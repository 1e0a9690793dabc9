"""Cluster stations by their diurnal NO2 profile, which distinguishes traffic sites from background sites."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.times import local_hour
from hazeline.session import checkpointed

NUM_CLUSTERS = 4
_BLOCK_HOURS = 3
_SEED = 7


def daily_profiles(values: DataFrame, pollutant: str = "NO2") -> DataFrame:
    """Compute each station's mean per three-hour block of the local day, normalized by the mean of the blocks."""
    block = F.floor(local_hour("hour_ts") / _BLOCK_HOURS)
    block_columns = [f"block_{i}" for i in range(24 // _BLOCK_HOURS)]
    overall_mean = sum(F.col(name) for name in block_columns) / len(block_columns)
    return (
        values.filter(F.col("pollutant") == pollutant)
        .groupBy("station")
        .agg(
            *(
                F.avg(F.when(block == i, F.col("idx"))).alias(name)
                for i, name in enumerate(block_columns)
            )
        )
        .filter(overall_mean > 0)
        .select(
            "station",
            F.array(*(F.col(name) / overall_mean for name in block_columns)).alias(
                "profile"
            ),
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Add each profile's k-means cluster as ``cluster_no``."""
    vectors = checkpointed(profiles).withColumn("features", array_to_vector("profile"))
    if vectors.isEmpty():
        return vectors.drop("features").withColumn("cluster_no", F.lit(0))
    # The default solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(
        k=num_clusters, seed=_SEED, maxIter=50, solver="row", predictionCol="cluster_no"
    ).fit(vectors)
    return model.transform(vectors).drop("features")
