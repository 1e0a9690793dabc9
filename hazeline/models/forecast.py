"""Six-hour-ahead AQI forecasts for each station.

A single network-wide linear model predicts the change from the current value. Its features are the
differences between that value and the station's rolling means, and its seasonal means for the current
and target hours of day. Features use only earlier clock hours and default to zero without history.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.scale import clamp_to_scale
from hazeline.functions.times import HOUR, timestamp_literal, period_index, add_seconds
from hazeline.models.linear import fit_linear
from hazeline.session import checkpointed

HORIZON_HOURS = 6
_LOOKBACK_DAYS = 5


def _compute_historical_means(series: DataFrame) -> DataFrame:
    """Compute rolling and seasonal means of earlier hours per station and clock hour, weighting hours equally."""
    window = Window.partitionBy("station").orderBy("hour")

    def rolling_mean(lookback_hours: int) -> Column:
        return F.avg("mean").over(window.rangeBetween(-lookback_hours, -1))

    def seasonal_mean(horizon: int) -> Column:
        frames = [
            window.rangeBetween(horizon - 24 * day, horizon - 24 * day)
            for day in range(1, _LOOKBACK_DAYS + 1)
        ]
        total = sum(F.zeroifnull(F.sum("mean").over(frame)) for frame in frames)
        return F.try_divide(total, sum(F.count("mean").over(frame) for frame in frames))

    return (
        series.groupBy("station", "hour")
        .agg(F.avg("aqi").alias("mean"))
        .select(
            "station",
            "hour",
            rolling_mean(2).alias("last_hours"),
            rolling_mean(24).alias("last_day"),
            rolling_mean(24 * _LOOKBACK_DAYS).alias("last_days"),
            seasonal_mean(0).alias("usual_now"),
            seasonal_mean(HORIZON_HOURS).alias("usual_then"),
        )
    )


def forecast_aqi(hourly: DataFrame, split_ts: datetime) -> DataFrame:
    """Train on rows before ``split_ts`` and return predicted and actual AQI for the remaining rows."""
    series = checkpointed(
        hourly.filter(F.col("aqi").isNotNull()).select("station", "hour_ts", "aqi")
    )
    actuals = series.select(
        "station", F.col("hour_ts").alias("target_ts"), F.col("aqi").alias("actual_aqi")
    )
    target_ts = add_seconds("hour_ts", HORIZON_HOURS * HOUR)
    indexed_series = series.withColumns(
        {"hour": period_index("hour_ts", HOUR), "target_ts": target_ts}
    )
    historical_means = _compute_historical_means(indexed_series)
    feature_cols = historical_means.drop("station", "hour").columns
    examples = checkpointed(
        indexed_series.join(historical_means, ["station", "hour"])
        .join(actuals, ["station", "target_ts"], "left")
        .withColumns(
            {name: F.zeroifnull(F.col(name) - F.col("aqi")) for name in feature_cols}
        )
    )
    train_df = examples.filter(
        F.col("actual_aqi").isNotNull()
        & (F.col("target_ts") < timestamp_literal(split_ts))
    )
    predicted_change = fit_linear(
        train_df, feature_cols, F.col("actual_aqi") - F.col("aqi")
    )
    return examples.filter(F.col("hour_ts") >= timestamp_literal(split_ts)).select(
        *series.columns,
        "target_ts",
        "actual_aqi",
        clamp_to_scale(F.col("aqi") + predicted_change).alias("predicted_aqi")
    )
