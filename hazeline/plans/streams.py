"""Streaming jobs exposed as queries: each processes all available input into a lake and returns the stored result.

When rerun with the same ``lake``, a job resumes and processes only newly arrived files.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.times import parse_iso
from hazeline.operators.aqi import LABEL_COLUMNS, STATION_HOUR_KEY, AQI_RESULT_COLUMNS
from hazeline.operators.lateness import watermark
from hazeline.operators.messages import HEADER_COLUMNS, decode_log
from hazeline.operators.validation import SILVER_COLUMNS
from hazeline.plans.common import load_archive_readings, load_log_readings
from hazeline.sources.gold import StoredGold
from hazeline.sources.inputs import stream_input
from hazeline.sources.lake import (
    FORWARDED,
    GOLD_TABLES,
    LATEST_BOARD,
    RAW_LOG,
    SILVER,
    Lake,
    ServingLake,
)
from hazeline.sources.schemas import RECORD_FIELDS
from hazeline.streaming import alerts, deployment, gold, ingest
from hazeline.streaming.runner import await_jobs


def feed_publish_stream(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish new readings from the polled feed pages to the raw log and return the decoded log."""
    lake = lake or Lake.fresh(spark, "feed")
    await_jobs(
        ingest.start_feed_publisher(stream_input(spark, data_dir, "feed_pages"), lake)
    )
    messages_df = decode_log(lake.table(RAW_LOG).read()).select(
        "msg_key", *HEADER_COLUMNS, *RECORD_FIELDS
    )
    return messages_df.withColumn("ingested_at", parse_iso("ingested_at"))


def silver_ingest_stream(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Validate the JSON log and write deduplicated readings to the silver table."""
    lake = lake or Lake.fresh(spark, "silver")
    await_jobs(
        ingest.start_silver_ingest(
            stream_input(spark, data_dir, "topic_messages"), lake
        )
    )
    return lake.table(SILVER).read().select(*SILVER_COLUMNS)


def station_aqi_stream(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Maintain the hourly AQI per station, updating existing rows when late readings arrive."""
    lake = lake or Lake.fresh(spark, "aqi")
    await_jobs(
        gold.start_station_aqi(
            load_archive_readings(spark, data_dir, streaming=True), lake
        )
    )
    return StoredGold(lake).hourly()


def completeness_24h_stream(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write each window's 16-of-24-hours completeness result once the allowed lateness has passed."""
    lake = lake or Lake.fresh(spark, "completeness")
    await_jobs(
        gold.start_completeness(
            load_archive_readings(spark, data_dir, streaming=True), lake
        )
    )
    return StoredGold(lake).completeness()


def pollutant_jumps_stream(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Detect jumps by comparing each incoming reading with the sensor's previous one in event-time order."""
    lake = lake or Lake.fresh(spark, "jumps")
    await_jobs(
        gold.start_pollutant_jumps(
            load_archive_readings(spark, data_dir, streaming=True), lake
        )
    )
    return StoredGold(lake).jumps()


def stuck_sensors_stream(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Detect stuck sensors by checking each incoming reading against the sensor's trailing six-hour window."""
    lake = lake or Lake.fresh(spark, "stuck")
    await_jobs(
        gold.start_stuck_sensors(
            load_archive_readings(spark, data_dir, streaming=True), lake
        )
    )
    return StoredGold(lake).stuck()


def dark_alerts_stream(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Open an alert when a station has not reported for six hours, and close it when reporting resumes."""
    lake = lake or Lake.fresh(spark, "alerts")
    await_jobs(
        alerts.start_dark_alerts(
            load_archive_readings(spark, data_dir, streaming=True), lake
        )
    )
    return alerts.read_dark_alerts(lake)


def latest_board_stream(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Maintain the latest AQI per station, seeded from the archive and updated from the JSON log."""
    lake = lake or Lake.fresh(spark, "board")
    stream_df = load_log_readings(spark, data_dir, streaming=True)
    await_jobs(
        gold.start_latest_board(stream_df, load_archive_readings(spark, data_dir), lake)
    )
    return (
        lake.table(LATEST_BOARD)
        .read()
        .select(*STATION_HOUR_KEY, *LABEL_COLUMNS, *AQI_RESULT_COLUMNS)
    )


def start_all_streams(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run the silver job and the four gold jobs on the JSON log, and return the status of their tables."""
    lake = lake or Lake.fresh(spark, "network")
    await_jobs(
        *deployment.start_all(stream_input(spark, data_dir, "topic_messages"), lake)
    )
    return deployment.table_status(lake)


def live_gold_with_expiry(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run the four gold jobs on available input with a 48-hour state TTL, and return the status of their tables."""
    lake = lake or Lake.fresh(spark, "live")
    stream_df = load_archive_readings(spark, data_dir, streaming=True)
    await_jobs(*deployment.start_live_gold(stream_df, lake, every_seconds=None))
    return deployment.table_status(lake, GOLD_TABLES)


def feed_to_dashboard(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run the pipeline from polled feed pages to the serving table and return its latest row per station."""
    lake = lake or Lake.fresh(spark, "dashboard")
    serving_lake = ServingLake(spark, f"{lake.root}/serving")
    deployment.run_feed_to_serving(
        stream_input(spark, data_dir, "feed_pages"), lake, serving_lake
    )
    columns = (
        "hour_ts",
        *LABEL_COLUMNS,
        "aqi",
        "category",
        "dominant",
        "pollutants_reporting",
        "insufficient_reason",
    )
    return (
        StoredGold(serving_lake)
        .hourly()
        .groupBy("station")
        .agg(
            *(F.max_by(name, "hour_ts").alias(name) for name in columns),
            F.count("*").alias("hours_stored"),
        )
    )


def topic_forward_stream(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    partitions: int = ingest.TOPIC_PARTITIONS,
) -> DataFrame:
    """Forward each JSON log message to a partitioned sink exactly once, in order per key, and return the output."""
    lake = lake or Lake.fresh(spark, "forward")
    log_df = stream_input(spark, data_dir, "topic_messages")
    await_jobs(ingest.start_stored_forwarder(log_df, lake, partitions=partitions))
    return (
        lake.table(FORWARDED)
        .read()
        .select("message_id", "msg_key", "payload", "topic_partition", "key_position")
    )


def _to_common_schema(
    name: str, rows: DataFrame, time: str, value_expr: str, flag_expr: str
) -> DataFrame:
    """Project a gold table onto a common schema so that all four can be unioned."""
    return rows.selectExpr(
        f"'{name}' AS table_name",
        "station",
        "pollutant" if "pollutant" in rows.columns else "'' AS pollutant",
        f"{time} AS ts",
        f"double({value_expr}) AS main_value",
        f"{flag_expr} AS flagged",
        (
            "prev_hour_ts"
            if "prev_hour_ts" in rows.columns
            else "timestamp(NULL) AS prev_hour_ts"
        ),
    )


def backfill_to_live(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, reach_days: int = 0
) -> DataFrame:
    """Backfill gold, cut over to streaming, repair and publish, then return the finalized serving rows.

    The initial publish copies changes within a lookback of ``reach_days`` days, or all rows if it is 0.
    """
    lake = lake or Lake.fresh(spark, "go-live")
    serving = StoredGold(ServingLake(spark, f"{lake.root}/serving"))
    log_dfs = load_log_readings(spark, data_dir, streaming=True), load_log_readings(
        spark, data_dir
    )
    deployment.go_live(
        load_archive_readings(spark, data_dir),
        *log_dfs,
        lake,
        serving.lake,
        timedelta(reach_days) or None,
    )
    check_dfs = (
        _to_common_schema(
            "completeness_24h",
            serving.completeness(),
            "window_end",
            "hours_reported",
            "NOT meets_16h_rule",
        ),
        _to_common_schema(
            "pollutant_jumps", serving.jumps(), "hour_ts", "jump", "implausible"
        ),
        _to_common_schema(
            "stuck_sensors", serving.stuck(), "hour_ts", "readings_6h", "stuck"
        ),
    )
    finalized_df = reduce(DataFrame.union, check_dfs).filter(
        F.col("ts") <= watermark(serving.clock())
    )
    return _to_common_schema(
        "station_aqi_hourly", serving.hourly(), "hour_ts", "aqi", "aqi IS NULL"
    ).union(finalized_df)
