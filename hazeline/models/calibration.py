"""Linear calibration of each PM sensor against the second provider's co-located monitor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.rules import SENSOR

MIN_PAIRS = 24


def fit_calibration(pairs: DataFrame, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Fit a least-squares regression of ``other_idx`` on ``idx`` per sensor, with RMSE before and after calibration.

    All fits use moments from a single aggregation, so no sensor's pairs need to be collected.
    """
    x, y = F.col("idx"), F.col("other_idx")
    slope = F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    mse_before = F.avg((y - x) * (y - x))
    # Clamp the residual variance, as floating-point error can push it just outside its valid range.
    mse_after = F.least(
        F.greatest(F.var_pop(y) - slope * F.covar_pop(x, y), F.lit(0.0)), mse_before
    )
    return (
        pairs.groupBy(*SENSOR)
        .agg(
            F.count("*").alias("pairs"),
            slope.alias("slope"),
            (F.avg(y) - slope * F.avg(x)).alias("intercept"),
            F.sqrt(mse_before).alias("rmse_before"),
            F.sqrt(mse_after).alias("rmse_after"),
            (F.min(x) < F.max(x)).alias("varies"),
        )
        .filter(F.col("varies") & (F.col("pairs") >= min_pairs))
        .drop("varies")
    )
