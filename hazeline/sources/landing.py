"""Readers that map JSON files landed by a fetcher or exporter to the input table schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.sources.schemas import LOCATION_DETAILS_SCHEMA, RECORD_SCHEMA

_PAGE_PATH_PATTERN = r"/(\d+)/(\d+)\.json$"
_FEED_RESPONSE_SCHEMA = f"total string, records array<{RECORD_SCHEMA}>"
_DIRECTORY_RESPONSE_SCHEMA = f"results array<struct<id bigint, name string, {LOCATION_DETAILS_SCHEMA}, datetimeLast string>>"


def feed_pages(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Read feed responses saved as ``<folder>/<poll start in epoch seconds>/<page offset>.json``.

    A response that is not the expected JSON is treated as a failed fetch. When streaming, move each
    file into place only after it is fully written.
    """
    reader = (spark.readStream if streaming else spark.read).option("multiLine", True)
    responses_df = reader.schema(
        f"{_FEED_RESPONSE_SCHEMA}, _corrupt_record string"
    ).json(f"{folder}/*/*.json")
    poll_id, offset = (
        F.regexp_extract("_metadata.file_path", _PAGE_PATH_PATTERN, group).try_cast(
            "long"
        )
        for group in (1, 2)
    )
    return responses_df.select(
        F.xxhash64(poll_id, offset).alias("page_id"),
        poll_id.alias("poll_id"),
        F.timestamp_seconds(poll_id).alias("polled_at"),
        offset.cast("int").alias("page_offset"),
        F.col("total").try_cast("int").alias("total_records"),
        F.when(F.col("_corrupt_record").isNull(), F.col("records")).alias("records"),
    ).filter(F.col("poll_id").isNotNull())


def directory_locations(spark: SparkSession, path: str) -> DataFrame:
    """Read locations from the ``results`` array of the second provider's JSON responses."""
    responses_df = (
        spark.read.schema(_DIRECTORY_RESPONSE_SCHEMA)
        .option("multiLine", True)
        .json(path)
    )
    # datetimeLast is either a string or an object holding the timestamp in several time zones.
    last_seen = F.coalesce(F.get_json_object("datetimeLast", "$.utc"), "datetimeLast")
    return responses_df.select(F.inline("results")).select(
        F.col("id").alias("location_id"),
        F.col("name").alias("location_name"),
        "coordinates",
        "provider",
        "sensors",
        last_seen.alias("datetime_last"),
    )
