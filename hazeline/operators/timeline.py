"""Skew-resistant window operations that never process a key's full history in a single task.

One station can account for a large share of all rows, so no window here spans all rows of a key. Each
is partitioned into time slices, and only per-slice summaries are propagated between them. Rows must be
unique by key and time. Event times are whole seconds, which limits a daily slice to 86,400 rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazeline.functions.times import DAY, MICROS_PER_SECOND, period_index, add_seconds
from hazeline.operators.keyed import get_latest_per_key
from hazeline.session import repartition_by_input_size

Aggregate = Callable[[str], Column]

_POSITION_BITS_PER_SLICE = 18
_LOOKBACKS_PER_SLICE = 4


def with_previous(
    df: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``prev_<column>`` from each key's previous row, regardless of the time gap. Keys must not be null.

    Rows are shuffled once, by key and day. The first row of a day gets its lag values from a small
    lookup table of each day's last row, which reuses the same shuffle. Spark cannot reuse a shuffle
    that carries extra columns, so in that case the lookup table is aggregated from ``df`` directly.
    """
    # The join below implies this filter on one side. Both sides need it for exchange reuse.
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    day_keys = [*keys, "_day"]
    with_day_df = df.withColumn("_day", period_index(time_col, DAY))
    partitioned_df = repartition_by_input_size(with_day_df, *day_keys)
    can_reuse_shuffle = set(df.columns) <= {*keys, time_col, *columns}
    cross_day_window = Window.partitionBy(*keys).orderBy("_day")
    prev_day_cols = [
        F.lag(name).over(cross_day_window).alias(f"_{name}") for name in columns
    ]
    prev_day_df = get_latest_per_key(
        partitioned_df if can_reuse_shuffle else with_day_df, day_keys, time_col
    ).select(*day_keys, *prev_day_cols)
    intraday_window = Window.partitionBy(*day_keys).orderBy(time_col)
    lagged_df = partitioned_df.withColumns(
        {
            f"prev_{name}": F.lag(name).over(intraday_window)
            for name in (time_col, *columns)
        }
    )
    is_first_in_day = F.col(f"prev_{time_col}").isNull()
    prev_cols = [
        F.when(is_first_in_day, F.col(f"_{name}"))
        .otherwise(F.col(f"prev_{name}"))
        .alias(f"prev_{name}")
        for name in columns
    ]
    return lagged_df.join(prev_day_df, day_keys, "left").select(*df.columns, *prev_cols)


@dataclass(frozen=True)
class LookbackWindow:
    """Time-sliced windows that cover at least ``seconds`` of the key's history before each row.

    Call :meth:`sliced`, add columns over :attr:`window`, then call :meth:`unsliced`. Rows near the
    end of a slice are temporarily replicated into the next slice to provide its lookback history.
    """

    keys: Sequence[str]
    time: str
    seconds: int

    def _slice_after(self, offset_seconds: int) -> Column:
        return period_index(
            add_seconds(self.time, offset_seconds), self.seconds * _LOOKBACKS_PER_SLICE
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Assign each row to its own slice and to any other slice whose lookback includes it."""
        slice_ids = F.sequence(self._slice_after(0), self._slice_after(self.seconds))
        replicated_df = repartition_by_input_size(
            df.withColumn("_slice", F.explode(slice_ids)), *self.keys, "_slice"
        )
        return replicated_df.withColumn("_micros", F.unix_micros(self.time))

    def unsliced(self, df: DataFrame) -> DataFrame:
        """Drop the replicated rows and helper columns added by :meth:`sliced`."""
        return df.filter(F.col("_slice") == self._slice_after(0)).drop(
            "_micros", "_slice"
        )

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by key and slice, ordered by time."""
        return Window.partitionBy(*self.keys, "_slice").orderBy("_micros")

    @property
    def so_far(self) -> WindowSpec:
        """The cumulative frame of :attr:`window`, up to and including the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def trailing_count(self, value: Column, include_start: bool = True) -> Column:
        """Count the rows with a non-null ``value`` in the trailing ``seconds``.

        A sliding frame would be re-aggregated for every row. Subtracting two running counts costs the
        same per row whether a sensor reports every second or every hour.
        """
        cutoff_micros = self.seconds * MICROS_PER_SECOND + include_start
        expired_window = self.window.rangeBetween(
            Window.unboundedPreceding, -cutoff_micros
        )
        return F.count(value).over(self.so_far) - F.count(value).over(expired_window)


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    compare_cols: Sequence[str],
    measures: Mapping[str, Aggregate] | None = None,
    max_gap_seconds: int | None = None,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``compare_cols`` into one row per run (gaps and islands).

    The result has the keys, ``compare_cols``, ``run_start``, ``run_end``, ``run_rows``,
    ``next_start`` (of the key's next run, or null) and the ``measures``. Each measure maps a column
    to an aggregate that can be reapplied to partial results, such as a sum or a minimum.

    Runs are first computed within each day. Only a day's first and last runs can cross a day
    boundary, so only those are candidates for merging in the second pass.
    """
    measures = {"run_rows": F.sum, "_opens_day": F.max, **(measures or {})}
    run_value = F.struct(*compare_cols)

    def merge_adjacent_runs(runs_df: DataFrame, can_merge: Column) -> DataFrame:
        run_window = Window.partitionBy(*keys, "_lane").orderBy("run_start")
        prev_end = F.lag("run_end").over(run_window)
        continues_run = can_merge & F.lag(run_value).over(run_window).eqNullSafe(
            run_value
        )
        if max_gap_seconds is not None:
            continues_run &= F.col("run_start") <= add_seconds(
                prev_end, max_gap_seconds
            )
        marked_df = runs_df.withColumns(
            {
                "_opens_day": prev_end.isNull(),
                "_new_start": F.when(~continues_run, F.col("run_start")),
                "next_start": F.coalesce(
                    "next_start", F.lead("run_start").over(run_window)
                ),
            }
        )
        return (
            marked_df.withColumn("run_start", F.max("_new_start").over(run_window))
            .groupBy(*keys, "_lane", *compare_cols, "run_start")
            .agg(
                F.max("run_end").alias("run_end"),
                F.max_by("next_start", "run_end").alias("next_start"),
                *(agg_func(name).alias(name) for name, agg_func in measures.items()),
            )
        )

    single_row_runs_df = repartition_by_input_size(
        df.withColumn("_lane", period_index(time_col, DAY)), *keys, "_lane"
    ).withColumns(
        {
            "run_start": F.col(time_col),
            "run_end": F.col(time_col),
            "run_rows": F.lit(1),
            "next_start": F.lit(None).cast("timestamp"),
        }
    )
    is_interior_run = ~F.col("_opens_day") & F.col("next_start").isNotNull()
    daily_runs_df = merge_adjacent_runs(single_row_runs_df, F.lit(True)).withColumn(
        "_lane", F.when(is_interior_run, F.col("_lane"))
    )
    return merge_adjacent_runs(daily_runs_df, F.col("_opens_day")).drop(
        "_lane", "_opens_day"
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    agg_func: Aggregate,
    value_col: str,
    output_col: str,
    tiers: int = 1,
) -> DataFrame:
    """Add ``output_col``: the sum, minimum or maximum of ``value_col`` over the key's preceding rows, or null if none.

    ``position`` is an integer that orders a key's rows without ties. Each of the ``tiers`` buckets the
    positions into slices of 2**18 and passes one partial aggregate per slice to the next tier. Use one
    tier for positions in seconds and two for microseconds.
    """
    positioned_df = df.withColumn("_position", position)
    if tiers == 0:
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy("_position")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return positioned_df.withColumn(
            output_col, agg_func(value_col).over(preceding_window)
        ).drop("_position")

    slice_col = f"_slice{tiers}"
    positioned_df = positioned_df.withColumn(
        slice_col, F.shiftright("_position", _POSITION_BITS_PER_SLICE)
    )
    slice_totals_df = positioned_df.groupBy(*keys, slice_col).agg(
        agg_func(value_col).alias(value_col)
    )
    # Seed each slice with the aggregate of all earlier slices. The seed row has a null position, so it sorts first.
    seed_df = with_running_aggregate(
        slice_totals_df,
        keys,
        F.col(slice_col),
        agg_func,
        value_col,
        output_col,
        tiers - 1,
    ).select(*keys, slice_col, F.col(output_col).alias(value_col))
    preceding_window = (
        Window.partitionBy(*keys, slice_col)
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        positioned_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumn(output_col, agg_func(value_col).over(preceding_window))
        .dropna(subset="_position")
        .drop("_position", slice_col)
    )
