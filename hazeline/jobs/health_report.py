"""Data-health report with a summary and detail tables for dark (non-reporting) stations, stuck sensors and jumps."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline import rules
from hazeline.functions.times import HOUR, get_max_timestamp, add_seconds
from hazeline.operators import health
from hazeline.session import checkpointed, run_concurrently
from hazeline.sources.gold import Gold

LOOKBACK_HOURS = 24
MAX_LOOKBACK_HOURS = 168


class HealthReport(NamedTuple):
    """The tables of a saved health report. The summary includes the row counts of the three detail tables."""

    summary: DataFrame
    dark_stations: DataFrame
    stuck_sensors: DataFrame
    implausible_jumps: DataFrame


def get_stuck_sensors(gold: Gold, as_of: Column) -> DataFrame:
    """Return sensors whose latest reading is flagged as stuck and is less than three hours older than ``as_of``."""
    recent_df = gold.stuck_after(add_seconds(as_of, -rules.LIVE_HOURS * HOUR))
    return health.get_currently_stuck_sensors(recent_df).orderBy(
        F.desc("idx"), *rules.SENSOR
    )


def get_recent_jumps(
    gold: Gold, as_of: Column, hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Return implausible jumps less than ``hours`` older than ``as_of``, sorted by descending magnitude."""
    if not 1 <= hours <= MAX_LOOKBACK_HOURS:
        raise ValueError(
            f"the look-back must be 1 to {MAX_LOOKBACK_HOURS} hours, not {hours}"
        )
    jumps_df = gold.implausible_after(add_seconds(as_of, -hours * HOUR))
    return jumps_df.select(*rules.SENSOR, "hour_ts", "prev_idx", "idx", "jump").orderBy(
        F.abs("jump").desc()
    )


def _write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_health_report(
    gold: Gold, folder: str, hours: int = LOOKBACK_HOURS
) -> HealthReport:
    """Write the four report tables to a new ``folder``, all as of the same latest feed timestamp."""
    # This is the only step that scans the full history, and it reads only names and timestamps.
    last_seen_df = checkpointed(gold.sightings())
    as_of = get_max_timestamp(last_seen_df, "last_seen")

    detail_dfs = {
        "dark_stations": health.find_dark_stations(last_seen_df, as_of),
        "stuck_sensors": get_stuck_sensors(gold, as_of),
        "implausible_jumps": get_recent_jumps(gold, as_of, hours),
    }
    write_tasks = [
        partial(_write_and_reload, df, f"{folder}/{name}")
        for name, df in detail_dfs.items()
    ]
    written_dfs = dict(
        zip(detail_dfs, run_concurrently(last_seen_df.sparkSession, *write_tasks))
    )
    summary_df = health.compute_station_totals(
        last_seen_df, gold.since(as_of).hourly()
    ).select(
        as_of.alias("latest_hour"),
        "*",
        *(
            df.agg(F.count("*")).scalar().alias(name)
            for name, df in written_dfs.items()
        ),
        F.lit(hours).alias("window_hours"),
    )
    return HealthReport(
        _write_and_reload(summary_df, f"{folder}/summary"), **written_dfs
    )
