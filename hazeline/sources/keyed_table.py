"""A Parquet table with a primary key, for clusters without a table format that supports MERGE.

Every write is an ordinary Spark write to a hidden staging folder. Once complete, the folder is renamed
with the next sequence number and becomes a *commit*. Reads return each key's row from its latest commit.
As a result, upsert cost is proportional to the changed rows, an interrupted write leaves the table
unchanged, concurrent writes are both preserved, and no file is ever overwritten or deleted. Like
streaming checkpoints, this requires a file system with atomic folder renames.
"""

import re
import threading
import time
import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, reduce, wraps
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.functions.times import DAY, HOUR, period_index, to_micros
from hazeline.operators.joins import prefilter_by_keys
from hazeline.operators.keyed import get_latest_per_key
from hazeline.session import writing
from hazeline.sources.files import Folder

# Number of commits compacted into one at each level of tiered compaction.
FOLD_FACTOR = 8
MAX_LISTED_HOURS = 5000
MAX_MERGE_ATTEMPTS = 5

_COMMIT_FOLDER_PATTERN = re.compile(r"commit=(\d+)-(\d+)-(\d+)-(?:rows|fold)")
_DAY_FOLDER_PATTERN = re.compile(r"day=(\d{4}-\d\d-\d\d)")
_COMMIT_NUMBER_LOCK = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """The write conflicted with another writer. Nothing was committed, so it is safe to retry."""


def retry_on_concurrent_write(func: Callable) -> Callable:
    """Decorate a read-modify-write function to retry on :class:`ConcurrentWriteError`."""

    @wraps(func)
    def wrapper(*args, **kwargs):
        for _ in range(MAX_MERGE_ATTEMPTS - 1):
            with suppress(ConcurrentWriteError):
                return func(*args, **kwargs)
        return func(*args, **kwargs)

    return wrapper


@dataclass(frozen=True)
class TableSpec:
    """The schema and primary key of a table.

    ``time`` names a timestamp column determined by the key; the table is partitioned by its UTC day.
    ``stamp`` names an extra column holding the write timestamp. In an ``insert_only`` table each key
    is written only once, so reads need no shuffle.
    """

    schema: str
    keys: Sequence[str]
    time: str | None = None
    stamp: str = "updated_at"
    insert_only: bool = False


class _Commit(NamedTuple):
    """A commit folder, possibly incomplete, covering commit numbers ``first`` to ``last``."""

    folder: str
    last: int
    first: int
    started_micros: int


class _StagedWrite(NamedTuple):
    """A completed write that is not yet visible to readers."""

    folder: str
    started_micros: int

    def numbered(self, first: int, last: int, kind: str = "rows") -> _Commit:
        folder = f"commit={last:010d}-{first:010d}-{self.started_micros}-{kind}"
        return _Commit(folder, last, first, self.started_micros)


def _day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def _is_in(expression: str, values: set[int]) -> Column:
    """Build an IN predicate with a single JVM call, regardless of the number of values."""
    return F.expr(f"{expression} IN ({', '.join(map(str, sorted(values))) or 'NULL'})")


class KeyedTable:
    """A table in the lake. Batch reads return a snapshot that later writes do not affect."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableSpec, rebalance: bool = True
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._rebalance = rebalance
        self._folder = Folder(spark, path)
        self._ddl = f"{layout.schema}, {layout.stamp} timestamp"

    @cached_property
    def schema(self) -> StructType:
        """The declared schema plus the write timestamp column."""
        return StructType.fromDDL(self._ddl)

    def in_bulk(self) -> "KeyedTable":
        """Return this table configured for bulk writes of evenly distributed rows.

        The shuffle by day is skipped, so each task writes one file for each day in its input.
        """
        return KeyedTable(self.spark, self.path, self.layout, rebalance=False)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._folder.create()

    def has_commits(self) -> bool:
        """Return whether the table has any completed commits."""
        return bool(self._live())

    def version(self) -> int:
        """Return the table version, which starts at 0 and increases with each write but not with compaction."""
        return self._next_number()

    def read(self) -> DataFrame:
        """Read the current snapshot, with one row per key."""
        return self._current(self._live())

    def read_between(self, start: Column, end: Column | None = None) -> DataFrame:
        """Read the current rows in an inclusive time range, pruning other day partitions."""
        time_col = F.col(self.layout.time)
        predicate = (F.col("day") >= _day(start)) & (time_col >= start)
        if end is not None:
            predicate &= (F.col("day") <= _day(end)) & (time_col <= end)
        return self._current(self._live(), predicate)

    def read_alongside(self, rows: DataFrame, margin_hours: int = 0) -> DataFrame:
        """Read the current rows in the same hourly buckets as ``rows``, plus ``margin_hours`` on either side.

        The result includes every row sharing a key with ``rows``; other day partitions are pruned. If
        there are too many hours to list, the whole range from the first to the last is read.
        """
        commits = self._live()
        if not commits or self.layout.time is None:
            return self._current(commits)
        hour_col = period_index(self.layout.time, HOUR)
        input_hours = {
            row[0]
            for row in rows.select(hour_col).distinct().take(MAX_LISTED_HOURS + 1)
        }
        if len(input_hours) > MAX_LISTED_HOURS:
            min_hour, max_hour = rows.agg(
                F.min(hour_col) - margin_hours, F.max(hour_col) + margin_hours
            ).first()
            in_days = F.unix_date("day").between(
                min_hour * HOUR // DAY, max_hour * HOUR // DAY
            )
            return self._current(commits, in_days | F.col("day").isNull())
        hours = {
            hour + offset
            for hour in input_hours - {None}
            for offset in range(-margin_hours, margin_hours + 1)
        }
        matches_null_day = F.col("day").isNull() & F.lit(None in input_hours)
        in_days = _is_in("unix_date(day)", {hour * HOUR // DAY for hour in hours})
        in_hours = _is_in(f"floor(unix_seconds({self.layout.time}) / {HOUR})", hours)
        return self._current(
            commits, (in_days | matches_null_day) & (in_hours | matches_null_day)
        )

    def read_matching(self, rows: DataFrame) -> DataFrame:
        """Read a superset of the current rows sharing a key with ``rows``, prefiltered for a cheap join."""
        existing_df = self.read_alongside(rows)
        return (
            prefilter_by_keys(existing_df, rows, self._coarse_key())
            if self.has_commits()
            else existing_df
        )

    def days(self) -> list[str]:
        """Return the sorted UTC days that have rows, using only partition folder names."""
        return sorted(set(self._days(self._live())))

    def read_newest_day(self) -> DataFrame:
        """Read the current rows of the latest day partition, which is found from folder names alone."""
        commits = self._live()
        return self._current(
            commits, F.col("day") >= max(self._days(commits), default="1970-01-01")
        )

    def greatest(self, column: str) -> int | None:
        """Return the maximum of a column that increases across writes, from the latest non-empty commit."""
        max_values = (
            self._current([commit]).agg(F.max(column)).first()[0]
            for commit in self._live()
        )
        return next((value for value in max_values if value is not None), None)

    def read_changes(self, after: datetime) -> DataFrame:
        """Read the current rows that were written or became visible later than ``after``.

        A row's write timestamp is set when the write starts, so the lower bound is moved back to the
        start of any write that was still in progress at ``after``.
        """
        cursor = lower_bound = to_micros(after)
        for commit in self._commits():
            finished_micros = self._finished_micros(commit)
            if finished_micros is None:
                continue
            if finished_micros <= cursor:
                break
            lower_bound = min(lower_bound, commit.started_micros - 1)
        return self._current(
            self._live(),
            F.col(self.layout.stamp) > F.timestamp_micros(F.lit(lower_bound)),
        )

    def read_stream(self) -> DataFrame:
        """Stream the rows of every completed write, with at-least-once delivery."""
        folder_glob = "commit=*-rows/day=*" if self.layout.time else "commit=*-rows"
        stream_df = self.spark.readStream.schema(self.schema).parquet(
            f"{self.path}/{folder_glob}"
        )
        # Commits appear atomically, so one without a _SUCCESS marker was corrupted or partially copied.
        incomplete_folders = [
            commit.folder
            for commit in self._commits()
            if self._finished_micros(commit) is None
        ]
        commit_folder = F.regexp_extract(
            "_metadata.file_path", _COMMIT_FOLDER_PATTERN.pattern, 0
        )
        return (
            stream_df.filter(~commit_folder.isin(incomplete_folders))
            if incomplete_folders
            else stream_df
        )

    def upsert(self, rows: DataFrame, based_on: int | None = None) -> DataFrame:
        """Insert or replace ``rows``, which must be unique by key, and return them as written.

        For keys shared by concurrent writes, the last to commit wins. If ``rows`` were derived from
        this table, pass its :meth:`version` from before the read as ``based_on``. If the version has
        changed, :class:`ConcurrentWriteError` is raised to prevent a lost update. An ``insert_only``
        table raises it on any concurrent write, which could otherwise duplicate a key.
        """
        if based_on is None and self.layout.insert_only:
            based_on = self.version()
        commit = self._commit(self._stage(rows), expected=based_on)
        self._fold_after(commit.last)
        return self._current([commit])

    def absent(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is not in the table, using null-safe key equality."""
        stored_keys_df = self.read_matching(rows).select(
            *(F.col(key).alias(f"stored_{key}") for key in self.layout.keys)
        )
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"stored_{key}")) for key in self.layout.keys
        ]
        return rows.join(stored_keys_df, join_condition, "left_anti")

    def insert_if_absent(self, rows: DataFrame) -> DataFrame:
        """Insert and return the ``rows`` whose key is not in the table. The input must be unique by key."""
        version = self.version()
        return self.upsert(self.absent(rows), based_on=version)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Atomically replace the table's contents with ``rows`` and return them as written."""
        return self._current([self._commit(self._stage(rows), first=0)])

    def clear(self) -> None:
        """Truncate the table, superseding all existing commits."""
        self.replace(self._current([]))

    def compact(self) -> None:
        """Compact all commits into one, so that reading the table is a plain scan."""
        self._fold(self._live())

    def superseded_folders(self) -> list[str]:
        """Return the paths of superseded commits, which a retention job may eventually delete."""
        completed_commits = {
            commit
            for commit in self._commits()
            if self._finished_micros(commit) is not None
        }
        return sorted(
            f"{self.path}/{commit.folder}"
            for commit in completed_commits - set(self._live())
        )

    def _commits(self) -> list[_Commit]:
        """List all commits, newest first."""
        matches = filter(
            None, map(_COMMIT_FOLDER_PATTERN.fullmatch, self._folder.names())
        )
        commits = (_Commit(match[0], *map(int, match.groups())) for match in matches)
        return sorted(commits, key=lambda commit: (-commit.last, commit.first))

    def _finished_micros(self, commit: _Commit) -> int | None:
        return self._folder.modified_micros(f"{commit.folder}/_SUCCESS")

    def _live(self) -> list[_Commit]:
        """List the completed commits in the current snapshot, newest first, without accessing superseded ones."""
        live_commits = []
        for commit in self._commits():
            if (
                not live_commits or commit.last < live_commits[-1].first
            ) and self._finished_micros(commit) is not None:
                live_commits.append(commit)
        return live_commits

    def _next_number(self) -> int:
        live_commits = self._live()
        return live_commits[0].last + 1 if live_commits else 0

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        partition_ddl = (
            "commit string, day date" if self.layout.time else "commit string"
        )
        return (
            self.spark.read.schema(f"{self._ddl}, {partition_ddl}")
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _current(
        self, commits: Sequence[_Commit], predicate: Column | None = None
    ) -> DataFrame:
        if not commits:
            null_exprs = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self.schema
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)

        def scan_commits(selected_commits: Sequence[_Commit]) -> DataFrame:
            df = self._scan(
                [f"{self.path}/{commit.folder}" for commit in selected_commits]
            )
            return df if predicate is None else df.filter(predicate)

        columns = self.schema.names
        keys = list(self.layout.keys)
        if self.layout.insert_only or len(commits) == 1:
            return scan_commits(commits).select(*columns)
        # The oldest commit usually holds most of the table. Exclude it from the aggregation, and shuffle
        # only its potentially updated rows for the join.
        base_df, delta_df = scan_commits(commits[-1:]), scan_commits(commits[:-1])
        delta_days = self._days(commits[:-1])
        before_delta = (
            (F.col("day") < min(delta_days)).eqNullSafe(True)
            if delta_days
            else F.lit(False)
        )
        candidates_df, unmatched_df = (
            prefilter_by_keys(
                base_df.filter(~before_delta), delta_df, self._coarse_key(), how
            )
            for how in ("left_semi", "left_anti")
        )
        # Force a sort-merge join: Spark would broadcast the keys based on file size, far below their in-memory size.
        unchanged_df = candidates_df.join(
            delta_df.select(*keys).hint("merge"), keys, "left_anti"
        )
        if len(commits) > 2:
            commit_number = F.substring_index("commit", "-", 1).cast("long")
            delta_df = get_latest_per_key(
                delta_df.withColumn("commit", commit_number), keys, "commit"
            )
        dfs = base_df.filter(before_delta), unmatched_df, unchanged_df, delta_df
        return reduce(DataFrame.unionByName, (df.select(*columns) for df in dfs))

    def _coarse_key(self) -> list[Column]:
        """Return the leading key and hour bucket, which derive from the key and saturate a filter more slowly."""
        keys = [F.col(key).cast(self.schema[key].dataType) for key in self.layout.keys]
        return (
            [keys[0], period_index(self.layout.time, HOUR)]
            if self.layout.time
            else keys
        )

    def _days(self, commits: Sequence[_Commit]) -> list[str]:
        names = (
            name
            for commit in commits
            if self.layout.time
            for name in self._folder.names(commit.folder)
        )
        return [
            match[1] for match in map(_DAY_FOLDER_PATTERN.fullmatch, names) if match
        ]

    def _stage(self, rows: DataFrame) -> _StagedWrite:
        staged = _StagedWrite(f"_staged-{uuid.uuid4().hex}", time.time_ns() // 1000)
        if self.layout.stamp not in rows.columns:
            rows = rows.withColumn(self.layout.stamp, F.current_timestamp())
        rows = rows.selectExpr(
            *(
                f"CAST({field.name} AS {field.dataType.simpleString()})"
                for field in self.schema
            )
        )
        partition_cols = ["day"] if self.layout.time else []
        if partition_cols:
            rows = rows.withColumn("day", _day(self.layout.time))
        # Keyless tables are read once and replaced, so evenly sized files are not worth a shuffle.
        if self.layout.keys and self._rebalance:
            rows = rows.hint("rebalance", *partition_cols)
        writer = rows.write.partitionBy(*partition_cols).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with writing(rows.sparkSession):
            writer.parquet(f"{self.path}/{staged.folder}", compression="zstd")
        return staged

    def _commit(
        self,
        staged: _StagedWrite,
        first: int | None = None,
        expected: int | None = None,
    ) -> _Commit:
        """Commit a staged write under the next commit number, which must equal ``expected`` if given."""
        with _COMMIT_NUMBER_LOCK:
            number = self._next_number()
            if expected not in (None, number):
                raise ConcurrentWriteError(
                    f"{self.path} changed while rows were being added to it"
                )
            commit = staged.numbered(number if first is None else first, number)
            self._folder.rename(staged.folder, commit.folder)
            # Another process may have claimed the same number concurrently. A writer that detects this rolls back.
            conflicts = (
                other
                for other in self._commits()
                if other.last == number and other != commit
            )
            if any(
                self._finished_micros(other) is not None
                for other in conflicts
                if other.folder.endswith("rows")
            ):
                self._folder.rename(commit.folder, staged.folder)
                raise ConcurrentWriteError(
                    f"another writer took commit {number} of {self.path}"
                )
        return commit

    def _fold_after(self, commit_number: int) -> None:
        """Run tiered compaction to limit live commits, rewriting each row only a logarithmic number of times."""
        span = 1
        while commit_number and commit_number % (span * FOLD_FACTOR) == 0:
            span *= FOLD_FACTOR
        if span > 1:
            self._fold(
                [
                    commit
                    for commit in self._live()
                    if commit.first > commit_number - span
                ]
            )

    def _fold(self, commits: Sequence[_Commit]) -> None:
        if len(commits) > 1:
            staged = self._stage(self._current(commits))
            self._folder.rename(
                staged.folder,
                staged.numbered(commits[-1].first, commits[0].last, "fold").folder,
            )
