"""Per-pollutant jump thresholds, estimated by iterative sigma clipping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline import rules
from hazeline.operators.joins import fits_broadcast, lookup_join
from hazeline.operators.sensor_checks import is_within_max_gap
from hazeline.session import checkpointed

LIMIT_IN_RMS = 5
MAX_PASSES = 20


def _count_jumps_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("jumps")).otherwise(0))


def fit_jump_limits(jumps: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Fit a limit per pollutant by excluding jumps above five times the RMS until convergence or ``max_passes``.

    A histogram of jump sizes is computed once and reused in every pass. Limits never increase,
    so the latest limit alone determines which jumps are retained.
    """
    size, limit = F.col("size"), F.col("jump_limit")
    histogram = checkpointed(
        jumps.filter(is_within_max_gap())
        .groupBy("pollutant", F.abs("jump").alias("size"))
        .agg(F.count("*").alias("jumps"))
    )
    next_limit = LIMIT_IN_RMS * F.sqrt(
        F.sum(size * size * F.col("jumps")) / F.sum("jumps")
    )
    fitted = histogram.withColumns(
        {"jump_limit": F.lit(float("inf")), "passes": F.lit(0), "settled": F.lit(False)}
    )
    can_broadcast = fits_broadcast(fitted.drop("size", "jumps").distinct())
    for _ in range(max_passes):
        limits = checkpointed(
            fitted.filter(size <= limit)
            .groupBy("pollutant")
            .agg(
                next_limit.alias("jump_limit"),
                F.max(F.col("passes") + (~F.col("settled")).cast("int")).alias(
                    "passes"
                ),
                (F.max(size) <= next_limit).alias("settled"),
            )
        )
        fitted = lookup_join(histogram, limits, ["pollutant"], small=can_broadcast)
        if limits.filter(~F.col("settled")).isEmpty():
            break
    return fitted.groupBy("pollutant").agg(
        F.sum("jumps").alias("all_jumps"),
        _count_jumps_where(size <= limit).alias("kept_jumps"),
        F.max("passes").alias("rounds"),
        F.max(limit).alias("jump_limit"),
        _count_jumps_where(size > rules.JUMP_POINTS).alias("over_fixed_limit"),
    )
