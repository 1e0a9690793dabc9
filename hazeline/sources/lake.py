"""The data lake tables that the jobs maintain under one root folder."""

from dataclasses import replace

from pyspark.sql import SparkSession

from hazeline.rules import SUB_INDEX_COLUMNS
from hazeline.session import new_work_folder
from hazeline.sources.files import Folder
from hazeline.sources.keyed_table import KeyedTable, TableSpec
from hazeline.sources.schemas import LOG_SCHEMA

RAW_LOG = "raw_log"
SILVER = "readings"
REJECTS = "rejected_messages"
HOURLY_AQI = "station_aqi_hourly"
COMPLETENESS = "station_completeness_24h"
JUMPS = "station_pollutant_jumps"
STUCK = "station_pollutant_stuck"
BLANK_READINGS = "blank_readings"
LATEST_BOARD = "latest_board"
ACTIVITY = "station_activity"
PUBLISH_CURSORS = "publish_cursors"
REPORT_TIMES = "report_times"
FAILED_POLLS = "failed_polls"
FORWARDED = "forwarded_messages"
KEY_POSITIONS = "forwarded_keys"

GOLD_TABLES = (HOURLY_AQI, COMPLETENESS, JUMPS, STUCK)

_LOCATION_SCHEMA = "city string, state string, latitude double, longitude double"
_SUB_INDEX_SCHEMA = ", ".join(f"{name} double" for name in SUB_INDEX_COLUMNS)
_STATION_HOUR_SCHEMA = (
    f"station string, hour_ts timestamp, {_LOCATION_SCHEMA}, {_SUB_INDEX_SCHEMA}, pollutants_reporting int, aqi int, "
    "dominant string, category string, insufficient_reason string, other_pollutants array<string>, others_reporting int"
)
_READING_KEY_SCHEMA = "station string, pollutant string, hour_ts timestamp"
_READING_KEY = ("station", "pollutant", "hour_ts")

TABLE_SPECS = {
    # Each message is stored with its deduplication key, so the log also tracks which readings were published.
    RAW_LOG: TableSpec(
        f"{LOG_SCHEMA}, station string, pollutant_id string, last_update string, event_ts timestamp",
        keys=("station", "pollutant_id", "last_update"),
        time="event_ts",
        stamp="processed_at",
        insert_only=True,
    ),
    SILVER: TableSpec(
        f"station string, pollutant string, event_time timestamp, {_LOCATION_SCHEMA}, sub_index_min double, "
        "sub_index_max double, sub_index_avg double, quality_flags array<string>, ingested_at timestamp",
        keys=("station", "pollutant", "event_time"),
        time="event_time",
        stamp="processed_at",
        insert_only=True,
    ),
    REJECTS: TableSpec(
        "message_id bigint, arrived_at timestamp, payload string, reason string",
        keys=("message_id",),
        time="arrived_at",
        stamp="processed_at",
        insert_only=True,
    ),
    HOURLY_AQI: TableSpec(
        _STATION_HOUR_SCHEMA, keys=("station", "hour_ts"), time="hour_ts"
    ),
    COMPLETENESS: TableSpec(
        "station string, window_end timestamp, hours_reported int, meets_16h_rule boolean",
        keys=("station", "window_end"),
        time="window_end",
    ),
    JUMPS: TableSpec(
        f"{_READING_KEY_SCHEMA}, idx double, prev_idx double, prev_hour_ts timestamp, jump double, implausible boolean",
        keys=_READING_KEY,
        time="hour_ts",
    ),
    STUCK: TableSpec(
        f"{_READING_KEY_SCHEMA}, idx double, readings_6h int, stuck boolean",
        keys=_READING_KEY,
        time="hour_ts",
    ),
    # Readings whose first message had no value. Used to exclude resent values from the two tables above.
    BLANK_READINGS: TableSpec(_READING_KEY_SCHEMA, keys=_READING_KEY, time="hour_ts"),
    # Report timestamps that batch jobs counted toward completeness. A stream combines them with its own.
    REPORT_TIMES: TableSpec(
        "station string, ts timestamp",
        keys=("station", "ts"),
        time="ts",
        insert_only=True,
    ),
    FAILED_POLLS: TableSpec("poll_id bigint", keys=("poll_id",), insert_only=True),
    FORWARDED: TableSpec(
        f"{LOG_SCHEMA}, topic_partition int, key_position bigint",
        keys=("message_id",),
        time="arrived_at",
        insert_only=True,
    ),
    KEY_POSITIONS: TableSpec("msg_key string, last_position bigint", keys=("msg_key",)),
    LATEST_BOARD: TableSpec(_STATION_HOUR_SCHEMA, keys=("station",)),
    ACTIVITY: TableSpec(
        "station string, first_seen timestamp, last_seen timestamp, back_at timestamp, status string",
        keys=("station", "back_at"),
        time="back_at",
    ),
    PUBLISH_CURSORS: TableSpec(
        "table_name string, cursor timestamp", keys=("table_name",)
    ),
}


class Lake:
    """A root folder for tables and streaming checkpoints, accessible from every executor."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "Lake":
        """Create an empty lake under the cluster's shared checkpoint folder."""
        return cls(spark, new_work_folder(spark, purpose))

    def layout(self, name: str) -> TableSpec:
        """Return the spec of the named table."""
        return TABLE_SPECS[name]

    def table(self, name: str) -> KeyedTable:
        """Return the named table. A table that has never been written reads as empty."""
        return KeyedTable(self.spark, f"{self.root}/{name}", self.layout(name))

    def progress_folder(self, job: str) -> str:
        """Return the checkpoint location for a streaming job's offsets and state."""
        return f"{self.root}/progress/{job}"

    def state_table(self, job: str, name: str, schema: str) -> KeyedTable:
        """Return a table for a job's state between micro-batches. It is only appended to or fully replaced."""
        return KeyedTable(
            self.spark,
            f"{self.root}/state/{job}-{name}",
            TableSpec(schema, keys=(), insert_only=True),
        )

    def superseded_state(self) -> list[str]:
        """Return the superseded commit folders of all streaming state tables."""
        name_parts = (
            name.rpartition("-")
            for name in Folder(self.spark, f"{self.root}/state").names()
        )
        return [
            folder
            for job, _, name in name_parts
            for folder in self.state_table(job, name, "").superseded_folders()
        ]


class ServingLake(Lake):
    """The copy of the gold tables that dashboards read. Each row also records when it was copied."""

    def layout(self, name: str) -> TableSpec:
        """Return the source table's spec, with ``copied_at`` added for gold tables."""
        spec = super().layout(name)
        return (
            replace(spec, schema=f"{spec.schema}, copied_at timestamp")
            if name in GOLD_TABLES
            else spec
        )
