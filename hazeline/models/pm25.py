"""Estimate PM2.5 from a station's other readings, for cross-checking and flagged imputation.

The fine particulate fraction varies by location, so each station has its own PM2.5/PM10 ratio, shrunk
towards the network ratio when its history is short. A linear model combines that ratio with the
station's mean PM2.5 and the deviation of its combustion gases from their means.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.scale import clamp_to_scale
from hazeline.functions.times import timestamp_literal
from hazeline.models.linear import fit_linear
from hazeline.operators.joins import fits_broadcast, lookup_join
from hazeline.session import checkpointed

_GASES = ("no2", "co", "so2")
# Weight of the network ratio prior, as an equivalent number of station rows.
_PRIOR_ROWS = 3


def estimate_pm25(hourly: DataFrame, split_time: datetime) -> DataFrame:
    """Train on rows before ``split_time`` and estimate PM2.5 for all remaining rows that have PM10."""
    pm10_df = checkpointed(
        hourly.filter(F.col("pm10").isNotNull()).select(
            "station", "hour_ts", "pm10", "pm25", *_GASES
        )
    )
    is_training_row = (F.col("hour_ts") < timestamp_literal(split_time)) & F.col(
        "pm25"
    ).isNotNull()
    ratio = F.try_divide(F.sum("pm25"), F.sum("pm10"))
    network_ratio = (
        pm10_df.filter(is_training_row).agg(F.coalesce(ratio, F.lit(1.0))).first()[0]
    )
    station_stats = checkpointed(
        pm10_df.filter(is_training_row)
        .groupBy("station")
        .agg(
            (
                (ratio * F.count("*") + network_ratio * _PRIOR_ROWS)
                / (F.count("*") + _PRIOR_ROWS)
            ).alias("ratio"),
            *(F.avg(name).alias(f"usual_{name}") for name in ("pm25", *_GASES)),
        )
    )

    scaled_pm10 = F.col("pm10") * F.coalesce("ratio", F.lit(network_ratio))
    baseline_pm25 = F.coalesce("usual_pm25", scaled_pm10)
    features = {"scaled_pm10": scaled_pm10, "station_level": baseline_pm25}
    for gas in _GASES:
        excess = F.try_divide(
            F.col(gas) - F.col(f"usual_{gas}"), F.col(gas) + F.col(f"usual_{gas}")
        )
        features[f"{gas}_excess"] = baseline_pm25 * F.zeroifnull(excess)
    features_df = lookup_join(
        pm10_df, station_stats, ["station"], "left", fits_broadcast(station_stats)
    ).withColumns(features)
    predicted_diff = fit_linear(
        features_df.filter(is_training_row),
        ["pm10", *features],
        F.col("pm25") - F.col("pm10"),
    )
    return features_df.filter(F.col("hour_ts") >= timestamp_literal(split_time)).select(
        "station",
        "hour_ts",
        "pm10",
        "pm25",
        clamp_to_scale(F.col("pm10") + predicted_diff).alias("estimated_pm25"),
    )
