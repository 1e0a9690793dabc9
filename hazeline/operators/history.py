"""Batch processing of requests for recent station history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.columns import first_matching_label
from hazeline.functions.times import HOUR, format_iso, add_seconds
from hazeline.operators.joins import period_join
from hazeline.operators.sensor_checks import JUMP_COLUMNS
from hazeline.rules import SUB_INDEX_COLUMNS

HISTORY_ENDPOINT = "history"
JUMPS_ENDPOINT = "jumps"
DEFAULT_HOURS = 48
MAX_HOURS = 336

_HISTORY_COLUMNS = (
    "station",
    "hour_ts",
    "aqi",
    "category",
    "dominant",
    "pollutants_reporting",
    "insufficient_reason",
    *SUB_INDEX_COLUMNS,
)


def refusal_reason() -> Column:
    """Return the reason a request is rejected, or null if it is not."""
    is_unknown = ~F.col("endpoint").isin(HISTORY_ENDPOINT, JUMPS_ENDPOINT)
    return first_matching_label(
        [
            (is_unknown, "unknown_endpoint"),
            (~F.col("window_hours").between(1, MAX_HOURS), "bad_window"),
        ]
    )


def _window_hours() -> Column:
    return F.coalesce("window_hours", F.lit(DEFAULT_HOURS))


def _time_sort_columns(df: DataFrame) -> list[str]:
    return [name for name in ("hour_ts", "pollutant") if name in df.columns]


def _get_rows_for_requests(
    requests: DataFrame, endpoint: str, df: DataFrame
) -> DataFrame:
    """Return matching rows, partitioned by request and time-sorted. Each request sorts at most two weeks of one station."""
    hours = _window_hours().cast("long")
    periods = requests.filter(
        (F.col("endpoint") == endpoint) & refusal_reason().isNull()
    ).select(
        "request_id",
        "station",
        add_seconds("requested_at", -hours * HOUR).alias("after"),
        F.col("requested_at").alias("until"),
    )
    results = period_join(periods, df, "station", "hour_ts").select(
        "request_id", *df.columns
    )
    return results.repartition("request_id").sortWithinPartitions(
        "request_id", *_time_sort_columns(df)
    )


def get_station_history(requests: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return the station's hourly rows within the lookback window of each ``history`` request."""
    return _get_rows_for_requests(
        requests, HISTORY_ENDPOINT, hourly.select(*_HISTORY_COLUMNS)
    )


def get_jump_history(requests: DataFrame, jumps: DataFrame) -> DataFrame:
    """Return the station's jumps, flagged or not, within the lookback window of each ``jumps`` request."""
    return _get_rows_for_requests(requests, JUMPS_ENDPOINT, jumps.select(*JUMP_COLUMNS))


def build_responses(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Build a ``response`` struct of ``station``, ``hours`` and time-ordered ``rows`` for each request with results.

    Timestamps are formatted as UTC strings, as clients receive them.
    """
    sort_columns = _time_sort_columns(results)
    output_columns = [
        *sort_columns,
        *(
            name
            for name in results.columns
            if name not in ("request_id", "station", *sort_columns)
        ),
    ]
    timestamp_columns = {name for name, dtype in results.dtypes if dtype == "timestamp"}
    row = F.struct(
        *(
            format_iso(name).alias(name) if name in timestamp_columns else name
            for name in output_columns
        )
    )
    series = results.groupBy("request_id").agg(
        F.sort_array(F.collect_list(row)).alias("rows")
    )
    response = F.struct("station", _window_hours().alias("hours"), "rows")
    return series.join(requests, "request_id").select(
        "request_id", "endpoint", response.alias("response")
    )
