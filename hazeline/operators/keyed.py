"""Deduplication and per-key row selection.

For keys with many rows, partial aggregation reduces the data before the shuffle. Readings have few
duplicates, so aggregating them would hold a task's entire input in memory for little benefit. They are
shuffled with :func:`partition_by_time_block` instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazeline.functions.times import HOUR, MINUTE, period_index
from hazeline.rules import ARRIVAL_ORDER
from hazeline.session import repartition_by_input_size

_SERIES_BUCKET_SIZE = 12 * HOUR
_MINUTES_PER_HOUR = HOUR // MINUTE


def arrival_rank() -> Column:
    """Return a numeric sort key for message arrival order: ``arrived_at``, then ``message_id``.

    Unlike a struct of the two columns, it is fixed-width, which avoids sort-based aggregation.
    """
    return F.expr(
        f"CAST(unix_micros(arrived_at) AS DECIMAL(19, 0)) * {2**64} + message_id"
    )


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order_by: Column
) -> DataFrame:
    """Return ``columns`` from each key's first row by ``order_by``. Null keys are treated as equal."""
    value_columns = [name for name in columns if name not in keys]
    grouped = df.withColumn("_order", order_by).groupBy(*keys)
    if len(value_columns) == 1:
        return grouped.agg(
            F.min_by(value_columns[0], "_order").alias(value_columns[0])
        ).select(*columns)
    first_rows = grouped.agg(
        F.min_by(F.struct(*value_columns), "_order").alias("winner")
    )
    return first_rows.select(
        *(name if name in keys else f"winner.{name}" for name in columns)
    )


def partition_by_time_block(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, WindowSpec]:
    """Return ``df`` repartitioned by station and time ``_block``, and a per-key window that needs no extra shuffle.

    ``keys`` must start with the station and end with a timestamp. A station's rows in one block are
    co-located and sorted by the window, which improves compression in this and all downstream
    shuffles. A block covers the same minute of every hour in a 12-hour period, so an hourly series stays
    together, while a continuously reporting station is split into blocks of at most 720 seconds of data.
    """
    minute = F.pmod(period_index(keys[-1], MINUTE), F.lit(_MINUTES_PER_HOUR))
    block_id = period_index(keys[-1], _SERIES_BUCKET_SIZE) * _MINUTES_PER_HOUR + minute
    partitioned = repartition_by_input_size(
        df.withColumn("_block", block_id), keys[0], "_block"
    )
    return partitioned, Window.partitionBy(keys[0], "_block", *keys[1:])


def deduplicate_series(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep each key's first row by ``order_by``. See :func:`partition_by_time_block` for the required ``keys``."""
    partitioned, key_window = partition_by_time_block(df, keys)
    row_number = F.row_number().over(key_window.orderBy(*order_by))
    return (
        partitioned.withColumn("_turn", row_number)
        .filter(F.col("_turn") == 1)
        .select(*df.columns)
    )


def deduplicate_by_arrival(
    messages: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from each key's earliest message. Non-key columns are null if it lacks an arrival time or ID."""
    projected = messages.select(*dict.fromkeys([*keys, *columns, *ARRIVAL_ORDER]))
    missing_order = F.col("arrived_at").isNull() | F.col("message_id").isNull()
    first_rows = deduplicate_series(projected, keys, missing_order, *ARRIVAL_ORDER)
    return first_rows.select(
        *(
            name if name in keys else F.when(~missing_order, F.col(name)).alias(name)
            for name in columns
        )
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], time_column: str = "hour_ts"
) -> DataFrame:
    """Return each key's latest row by ``time_column``, which must be unique within the key.

    Each column is aggregated separately so that Spark can prune unused columns.
    """
    value_columns = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(*(F.max_by(name, time_column).alias(name) for name in value_columns))
        .select(*df.columns)
    )


def rank_top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, with a 1-based ``list_position`` as the first column."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("list_position"), "*")
