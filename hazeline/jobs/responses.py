"""Write responses to history and jump requests in JSON Lines format."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import history
from hazeline.session import run_concurrently
from hazeline.sources.gold import Gold

_SERIES_ROW_SCHEMA = (
    "hour_ts string, pollutant string, dominant string, idx double, aqi double"
)
_RESPONSE_SCHEMA = f"request_id bigint, endpoint string, response struct<station string, hours int, rows array<struct<{_SERIES_ROW_SCHEMA}>>>"


def write_responses(requests_df: DataFrame, gold: Gold, output_dir: str) -> None:
    """Write a response for each request with results to a new ``output_dir``, with one subdirectory per endpoint."""

    def write_endpoint(endpoint: str, results_df: DataFrame) -> None:
        history.build_responses(requests_df, results_df).write.json(
            f"{output_dir}/{endpoint}", ignoreNullFields=False
        )

    run_concurrently(
        requests_df.sparkSession,
        lambda: write_endpoint(
            history.HISTORY_ENDPOINT,
            history.get_station_history(requests_df, gold.hourly()),
        ),
        lambda: write_endpoint(
            history.JUMPS_ENDPOINT, history.get_jump_history(requests_df, gold.jumps())
        ),
    )


def read_response_series(spark: SparkSession, responses_dir: str) -> DataFrame:
    """Read each saved response's timestamps, pollutants and index values as three arrays, preserving row order."""
    responses_df = spark.read.schema(_RESPONSE_SCHEMA).json(
        responses_dir, recursiveFileLookup=True, mode="FAILFAST"
    )
    is_history = f"endpoint = '{history.HISTORY_ENDPOINT}'"
    return responses_df.selectExpr(
        "request_id",
        "endpoint",
        "response.station",
        "response.hours AS window_hours",
        "response.rows.hour_ts AS times",
        f"if({is_history}, response.rows.dominant, response.rows.pollutant) AS pollutants",
        f"if({is_history}, response.rows.aqi, response.rows.idx) AS index_values",
    )
