"""Daily anomaly scores for drift and noise, the gradual faults that the stuck and jump rules miss.

Each sensor-day has two features: *level*, the mean log sub-index, and *roughness*, the log of the
mean absolute hourly change in level. Both are compared with the sensor's rolling median over the
preceding days. The median shift of nearby stations is subtracted to remove regional weather effects.
The residual is scaled by its robust standard deviation across all sensors for the pollutant.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.columns import first_matching_label
from hazeline.functions.times import HOUR, local_day, period_index
from hazeline.operators.joins import lookup_join
from hazeline.operators.neighbours import (
    MIN_REPORTING_NEIGHBOURS,
    with_neighbour_median,
)
from hazeline.operators.statistics import QUANTILE_ACCURACY
from hazeline.rules import SENSOR
from hazeline.session import checkpointed, repartition_by_input_size

ALARM_SCORE = 4.0
MIN_HOURS = 12
BASELINE_DAYS = 14
MIN_BASELINE_DAYS = 2
TOO_FEW_HOURS = "too few unflagged hours"
TOO_LITTLE_HISTORY = "too few earlier days"

_SENSOR_DAY_KEY = (*SENSOR, "local_day")
_FEATURES = ("level", "roughness")
# Added before taking logarithms, so that small values do not turn into large shifts.
_LEVEL_OFFSET = 10
_ROUGHNESS_OFFSET = 0.01
# Converts a median absolute deviation to a standard deviation, assuming a normal distribution.
_MAD_TO_SIGMA = 1.4826
_MIN_SPREAD = 0.01


def _aggregate_sensor_days(faults: DataFrame) -> DataFrame:
    """Compute level and roughness per sensor-day from the ``hours`` with a non-null, unflagged value."""
    day_window = Window.partitionBy(*_SENSOR_DAY_KEY).orderBy("hour")
    valid_mean = F.avg(F.when(~F.col("stuck") & ~F.col("implausible"), F.col("idx")))
    return (
        repartition_by_input_size(
            faults.withColumn("local_day", local_day("hour_ts")), *_SENSOR_DAY_KEY
        )
        .groupBy(*_SENSOR_DAY_KEY, period_index("hour_ts", HOUR).alias("hour"))
        .agg(valid_mean.alias("idx"), F.log(valid_mean + _LEVEL_OFFSET).alias("level"))
        .withColumn(
            "step",
            F.abs(F.col("level") - F.expr("lag(level) IGNORE NULLS").over(day_window)),
        )
        .groupBy(*_SENSOR_DAY_KEY)
        .agg(
            F.count("idx").cast("int").alias("hours"),
            F.avg("idx").alias("mean_idx"),
            F.avg("level").alias("level"),
            F.log(F.avg("step") + _ROUGHNESS_OFFSET).alias("roughness"),
        )
    )


def _with_baseline_shifts(
    sensor_days: DataFrame, min_hours: int, min_baseline_days: int
) -> DataFrame:
    """Subtract the sensor's rolling median from each feature, and set ``unscored_reason`` if data is insufficient."""
    window = (
        Window.partitionBy(*SENSOR)
        .orderBy(F.unix_date("local_day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    has_min_hours = F.col("hours") >= min_hours
    baselines = {
        feature: F.percentile(F.when(has_min_hours, F.col(feature)), 0.5).over(window)
        for feature in _FEATURES
    }
    reason = first_matching_label(
        [
            (~has_min_hours, TOO_FEW_HOURS),
            (F.col("baseline_days") < min_baseline_days, TOO_LITTLE_HISTORY),
        ]
    )
    return (
        sensor_days.withColumn(
            "baseline_days", F.count_if(has_min_hours).over(window).cast("int")
        )
        .withColumns(
            {feature: F.col(feature) - baselines[feature] for feature in _FEATURES}
        )
        .withColumn("unscored_reason", reason)
    )


def _compute_scores(sensor_days: DataFrame, neighbours: DataFrame) -> DataFrame:
    shifts = sensor_days.unpivot(
        list(_SENSOR_DAY_KEY), list(_FEATURES), "trait", "shift"
    )
    neighbour_medians = with_neighbour_median(shifts, neighbours, "shift").drop("shift")
    has_min_neighbours = F.zeroifnull("neighbours") >= MIN_REPORTING_NEIGHBOURS
    regional_shift = F.when(has_min_neighbours, F.col("neighbour_median")).otherwise(0)
    residuals = checkpointed(
        shifts.join(neighbour_medians, [*_SENSOR_DAY_KEY, "trait"], "left").withColumns(
            {
                "witnessed": has_min_neighbours,
                "residual": F.col("shift") - regional_shift,
            }
        )
    )
    # With too few neighbours the residual still includes weather effects, so scale those days separately.
    group_keys = ["pollutant", "trait", "witnessed"]
    mad = F.percentile_approx(F.abs("residual"), 0.5, QUANTILE_ACCURACY)
    spreads = residuals.groupBy(*group_keys).agg(
        F.greatest(mad * _MAD_TO_SIGMA, F.lit(_MIN_SPREAD)).alias("spread")
    )
    score = F.col("residual") / F.col("spread")
    return (
        lookup_join(residuals, spreads, group_keys)
        .groupBy(*_SENSOR_DAY_KEY, F.zeroifnull("neighbours").alias("neighbours"))
        .agg(
            F.max(F.when(F.col("trait") == "level", score)).alias("drift_score"),
            F.max(F.when(F.col("trait") == "roughness", score)).alias("noise_score"),
        )
    )


def anomaly_scores(
    faults: DataFrame,
    neighbours: DataFrame,
    alarm_score: float = ALARM_SCORE,
    min_hours: int = MIN_HOURS,
    min_baseline_days: int = MIN_BASELINE_DAYS,
) -> DataFrame:
    """Compute ``drift_score`` and ``noise_score`` as robust z-scores for every sensor and local day with a value.

    A day is ``anomalous`` if drift in either direction, or an increase in noise, reaches ``alarm_score``.
    Scoring requires ``min_hours`` unflagged hours, and ``min_baseline_days`` such days in the previous two
    weeks. Otherwise the scores and flag are null, and ``unscored_reason`` names the unmet requirement.
    """
    sensor_days = checkpointed(
        _with_baseline_shifts(
            _aggregate_sensor_days(faults), min_hours, max(min_baseline_days, 1)
        )
    )
    scores = _compute_scores(
        sensor_days.filter(F.col("unscored_reason").isNull()), neighbours
    )
    scored_days = sensor_days.drop(*_FEATURES).join(
        scores, list(_SENSOR_DAY_KEY), "left"
    )
    return scored_days.withColumn(
        "anomalous", F.greatest(F.abs("drift_score"), "noise_score") >= alarm_score
    )
