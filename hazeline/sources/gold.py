"""Access to the four gold tables, either computed on demand from readings or read from a lake."""

from abc import ABC, abstractmethod
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline import rules
from hazeline.functions.times import (
    HOUR,
    MINUTE,
    format_iso,
    hour_start,
    get_max_timestamp,
    add_seconds,
)
from hazeline.operators.aqi import AQI_COLUMNS, station_aqi
from hazeline.operators.cleaning import READING_KEY, clean_readings, sensor_values
from hazeline.operators.completeness import (
    completeness,
    count_latest_window_reports,
    get_latest_closed_windows,
    valid_reports,
)
from hazeline.operators.health import get_station_last_seen
from hazeline.operators.joins import fits_broadcast, lookup_join
from hazeline.operators.keyed import partition_by_time_block
from hazeline.operators.latest import get_latest_hourly_rows
from hazeline.operators.sensor_checks import (
    JUMP_COLUMNS,
    STUCK_COLUMNS,
    VALUE_COLUMNS,
    VALUE_KEY,
    with_faults,
    with_jumps,
    with_stuck,
)
from hazeline.session import checkpointed
from hazeline.sources.lake import COMPLETENESS, HOURLY_AQI, JUMPS, STUCK, Lake

# A station's latest closed window is covered by this many of its most recent hours with a value.
RECENT_HOURS = rules.COMPLETENESS_HOURS + 2


def _filter_by_stations(df: DataFrame, stations: DataFrame | None) -> DataFrame:
    return (
        df
        if stations is None
        else lookup_join(
            df, stations, ["station"], "left_semi", fits_broadcast(stations)
        )
    )


class LatestSnapshot(NamedTuple):
    """The latest hourly row and closed completeness window per station, plus the feed's latest event time."""

    hours: DataFrame
    verdicts: DataFrame
    clock: Column


class Gold(ABC):
    """Gold table interface used by the reports. Derived and stored implementations give identical reports."""

    @abstractmethod
    def hourly(self) -> DataFrame:
        """Return the AQI per station and hour."""

    def sightings(self) -> DataFrame:
        """Return the ``last_seen`` time for each combination of station and labels in :meth:`hourly`."""
        return get_station_last_seen(self.hourly())

    @abstractmethod
    def completeness(self) -> DataFrame:
        """Return the 16-of-24-hours completeness result per station and window."""

    @abstractmethod
    def latest_completeness(
        self, as_of: Column, stations: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest :meth:`completeness` window closed at ``as_of``, for all or the given ``stations``."""

    @abstractmethod
    def present(self) -> LatestSnapshot:
        """Return a snapshot of each station's latest state."""

    @abstractmethod
    def since(self, cutoff: Column) -> "Gold":
        """Return the tables from ``cutoff`` onward without scanning older data. Rows may lack lookback history."""

    @abstractmethod
    def values(self) -> DataFrame:
        """Return the sub-index time series for each sensor."""

    @abstractmethod
    def jumps(self) -> DataFrame:
        """Return each sensor value with its change from the previous value."""

    @abstractmethod
    def stuck(self) -> DataFrame:
        """Return each sensor value with the ``stuck`` flag for its trailing six-hour window."""

    @abstractmethod
    def faults(self) -> DataFrame:
        """Return each sensor value with its ``stuck`` and ``implausible`` flags."""

    @abstractmethod
    def implausible_after(self, cutoff: Column) -> DataFrame:
        """Return the implausible :meth:`jumps` after ``cutoff``, scanning only the required time range."""

    @abstractmethod
    def stuck_after(self, cutoff: Column) -> DataFrame:
        """Return the :meth:`stuck` rows after ``cutoff``, scanning only the required time range."""

    @abstractmethod
    def clock(self) -> Column:
        """Return the latest event time across all stations, as a literal.

        Station health is measured against this time, so a feed-wide outage does not mark stations as dark.
        """


class DerivedGold(Gold):
    """Gold tables computed on demand from cleaned readings."""

    def __init__(self, readings: DataFrame):
        self.readings = readings

    def hourly(self) -> DataFrame:
        return station_aqi(self.readings)

    def sightings(self) -> DataFrame:
        # Each time block's station-hours are aggregated in one task; the task count scales with input size.
        partitioned_df, _ = partition_by_time_block(self.readings, READING_KEY)
        return get_station_last_seen(station_aqi(partitioned_df, "_block"))

    def completeness(self) -> DataFrame:
        return completeness(self.readings)

    def latest_completeness(
        self, as_of: Column, stations: DataFrame | None = None
    ) -> DataFrame:
        reports_df = valid_reports(_filter_by_stations(self.readings, stations))
        return count_latest_window_reports(
            reports_df.groupBy("station", hour_start("ts").alias("hour")).count(), as_of
        )

    def present(self) -> LatestSnapshot:
        # Scan once, checkpointing only each station's latest row and its most recent hourly counts.
        recency = F.row_number().over(
            Window.partitionBy("station", F.col("count") > 0).orderBy(F.desc("hour"))
        )
        recent_df = checkpointed(
            self.hourly()
            .groupBy("station", hour_start("hour_ts").alias("hour"))
            .agg(
                F.count_if(F.col("pollutants_reporting") > 0).alias("count"),
                F.max_by(F.struct(*AQI_COLUMNS), "hour_ts").alias("last"),
            )
            .withColumn("recency", recency)
            .filter(F.col("recency") <= RECENT_HOURS)
            .withColumn("last", F.when(F.col("recency") == 1, F.col("last")))
        )
        as_of = get_max_timestamp(recent_df, "last.hour_ts")
        latest_df = get_latest_hourly_rows(
            recent_df.filter(F.col("recency") == 1).select("last.*")
        )
        return LatestSnapshot(
            latest_df,
            count_latest_window_reports(recent_df.filter(F.col("count") > 0), as_of),
            as_of,
        )

    def since(self, cutoff: Column) -> Gold:
        return DerivedGold(self.readings.filter(F.col("ts") >= cutoff))

    def values(self) -> DataFrame:
        return sensor_values(self.readings)

    def jumps(self) -> DataFrame:
        return with_jumps(self.values())

    def stuck(self) -> DataFrame:
        return with_stuck(self.values())

    def faults(self) -> DataFrame:
        return with_faults(self.values())

    def implausible_after(self, cutoff: Column) -> DataFrame:
        recent_gold = self.since(
            add_seconds(cutoff, -(rules.JUMP_GAP_MINUTES + 1) * MINUTE)
        )
        return recent_gold.jumps().filter(
            F.col("implausible") & (F.col("hour_ts") > cutoff)
        )

    def stuck_after(self, cutoff: Column) -> DataFrame:
        return (
            self.since(add_seconds(cutoff, -rules.STUCK_HOURS * HOUR))
            .stuck()
            .filter(F.col("hour_ts") > cutoff)
        )

    def clock(self) -> Column:
        return get_max_timestamp(self.readings, "ts")


class ArchiveGold(DerivedGold):
    """Gold tables computed from decoded messages, with time filters pushed down to the file scan."""

    def __init__(self, messages: DataFrame):
        super().__init__(clean_readings(messages))
        self._messages = messages

    def since(self, cutoff: Column) -> Gold:
        # A reading's timestamp is the first 19 characters of event_time, which sort chronologically as strings.
        recent_df = self._messages.filter(
            F.col("event_time") >= F.substring(format_iso(cutoff), 1, 19)
        )
        return DerivedGold(clean_readings(recent_df)).since(cutoff)


class StoredGold(Gold):
    """Gold tables read from a lake, optionally restricted to rows from ``start`` onward."""

    def __init__(self, lake: Lake, start: Column | None = None):
        self.lake = lake
        self._start = start

    def hourly(self) -> DataFrame:
        return self._read(HOURLY_AQI).select(*AQI_COLUMNS)

    def completeness(self) -> DataFrame:
        return self._read(COMPLETENESS).select(
            "station", "window_end", "hours_reported", "meets_16h_rule"
        )

    def latest_completeness(
        self, as_of: Column, stations: DataFrame | None = None
    ) -> DataFrame:
        return get_latest_closed_windows(
            _filter_by_stations(self.completeness(), stations), as_of
        )

    def present(self) -> LatestSnapshot:
        as_of = self.clock()
        return LatestSnapshot(
            get_latest_hourly_rows(self.hourly()),
            self.latest_completeness(as_of),
            as_of,
        )

    def since(self, cutoff: Column) -> Gold:
        return StoredGold(self.lake, cutoff)

    def values(self) -> DataFrame:
        return self.stuck().select(*VALUE_COLUMNS)

    def jumps(self) -> DataFrame:
        return self._read(JUMPS).select(*JUMP_COLUMNS)

    def stuck(self) -> DataFrame:
        return self._read(STUCK).select(*STUCK_COLUMNS)

    def faults(self) -> DataFrame:
        flagged_df = (
            self.jumps().filter("implausible").select(*VALUE_KEY, "implausible")
        )
        return (
            self.stuck()
            .drop("readings_6h")
            .join(flagged_df, list(VALUE_KEY), "left")
            .fillna({"implausible": False})
        )

    def implausible_after(self, cutoff: Column) -> DataFrame:
        return self._after(JUMPS, cutoff).filter("implausible").select(*JUMP_COLUMNS)

    def stuck_after(self, cutoff: Column) -> DataFrame:
        return self._after(STUCK, cutoff).select(*STUCK_COLUMNS)

    def clock(self) -> Column:
        return get_max_timestamp(
            self.lake.table(HOURLY_AQI).read_newest_day(), "hour_ts"
        )

    def _read(self, table_name: str) -> DataFrame:
        table = self.lake.table(table_name)
        return table.read() if self._start is None else table.read_between(self._start)

    def _after(self, table_name: str, cutoff: Column) -> DataFrame:
        return (
            self.lake.table(table_name)
            .read_between(cutoff)
            .filter(F.col("hour_ts") > cutoff)
        )
