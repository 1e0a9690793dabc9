"""Data quality checks of each reading against its sensor's history: implausible jumps and stuck values.

Both checks expect one row per station, pollutant and ``hour_ts``, with a non-null ``idx``.
Other columns pass through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline import rules
from hazeline.functions.times import HOUR, MINUTE, add_seconds, whole_units_between
from hazeline.operators.timeline import LookbackWindow, with_previous

VALUE_KEY = (*rules.SENSOR, "hour_ts")
VALUE_COLUMNS = (*VALUE_KEY, "idx")
JUMP_COLUMNS = (*VALUE_COLUMNS, "prev_idx", "prev_hour_ts", "jump", "implausible")
STUCK_COLUMNS = (*VALUE_COLUMNS, "readings_6h", "stuck")


def is_within_max_gap(max_gap_minutes: int = rules.JUMP_GAP_MINUTES) -> Column:
    """Return whether the previous reading is recent enough to compare with the current one."""
    return whole_units_between("prev_hour_ts", "hour_ts", MINUTE) <= max_gap_minutes


def _is_implausible_jump(
    threshold: float = rules.JUMP_POINTS, max_gap_minutes: int = rules.JUMP_GAP_MINUTES
) -> Column:
    exceeds_threshold = F.abs(F.col("idx") - F.col("prev_idx")) > threshold
    return F.coalesce(
        exceeds_threshold & is_within_max_gap(max_gap_minutes), F.lit(False)
    )


def with_jumps(
    readings: DataFrame,
    threshold: float = rules.JUMP_POINTS,
    max_gap_minutes: int = rules.JUMP_GAP_MINUTES,
    lookback_hours: int | None = None,
) -> DataFrame:
    """Add the previous reading, the ``jump`` from it and an ``implausible`` flag.

    The jump is computed across any gap, unless ``lookback_hours`` limits it. It is only flagged
    within ``max_gap_minutes``, since air quality can legitimately change during a station outage.
    """
    lagged = with_previous(readings, rules.SENSOR, "hour_ts", ["idx", "hour_ts"])
    if lookback_hours is not None:
        within_lookback = F.col("prev_hour_ts") >= add_seconds(
            "hour_ts", -lookback_hours * HOUR
        )
        lagged = lagged.withColumns(
            {
                name: F.when(within_lookback, F.col(name))
                for name in ("prev_idx", "prev_hour_ts")
            }
        )
    return lagged.withColumns(
        {
            "jump": F.col("idx") - F.col("prev_idx"),
            "implausible": _is_implausible_jump(threshold, max_gap_minutes),
        }
    )


def _with_recent_history(
    readings: DataFrame, lookback_hours: int, min_readings: int, floor: float
) -> DataFrame:
    """Add ``readings_6h``, ``stuck`` and the previous reading, which may be null if older than ``lookback_hours``."""
    lookback = LookbackWindow(rules.SENSOR, "hour_ts", lookback_hours * HOUR)
    with_counts = lookback.sliced(readings).withColumns(
        {
            "prev_idx": F.lag("idx").over(lookback.window),
            "prev_hour_ts": F.lag("hour_ts").over(lookback.window),
            "readings_6h": lookback.trailing_count(F.col("idx")).cast("int"),
        }
    )
    # The value is constant over the lookback window if the last differing reading falls outside it.
    last_different_ts = F.max(
        F.when(F.col("prev_idx") != F.col("idx"), F.col("prev_hour_ts"))
    ).over(lookback.so_far)
    is_constant = F.coalesce(
        last_different_ts < add_seconds("hour_ts", -lookback.seconds), F.lit(True)
    )
    is_stuck = (
        is_constant & (F.col("readings_6h") >= min_readings) & (F.col("idx") >= floor)
    )
    return lookback.unsliced(with_counts.withColumn("stuck", is_stuck))


def with_stuck(
    readings: DataFrame,
    lookback_hours: int = rules.STUCK_HOURS,
    min_readings: int = rules.STUCK_READINGS,
    floor: float = rules.STUCK_FLOOR,
) -> DataFrame:
    """Add the reading count over the lookback window (both bounds inclusive) and a ``stuck`` flag."""
    return _with_recent_history(readings, lookback_hours, min_readings, floor).drop(
        "prev_idx", "prev_hour_ts"
    )


def with_faults(readings: DataFrame) -> DataFrame:
    """Add the ``stuck`` and ``implausible`` flags with a single shuffle.

    A previous reading recent enough to make a jump implausible is always within the lookback window.
    """
    with_history = _with_recent_history(
        readings, rules.STUCK_HOURS, rules.STUCK_READINGS, rules.STUCK_FLOOR
    )
    return with_history.select(
        *readings.columns, "stuck", _is_implausible_jump().alias("implausible")
    )
