"""Compute the air quality index (AQI) per station and hour.

There are two steps. The first builds a *partial aggregate* per station-hour: the maximum of each
attribute and sub-index, and the names of any other pollutants reported. Merging partial aggregates is
order-independent and idempotent, so late and duplicate readings need no special handling. The second
step derives the *result* from a partial aggregate: an AQI, or the reason it cannot be computed.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline import rules
from hazeline.functions.columns import first_matching_label
from hazeline.functions.scale import category

STATION_HOUR_KEY = ("station", "hour_ts")
LABEL_COLUMNS = ("city", "state")
POSITION_COLUMNS = ("latitude", "longitude")
PARTIAL_AGG_COLUMNS = (
    *STATION_HOUR_KEY,
    *LABEL_COLUMNS,
    *POSITION_COLUMNS,
    *rules.SUB_INDEX_COLUMNS,
    "other_pollutants",
    "others_reporting",
)
AQI_RESULT_COLUMNS = (
    "pollutants_reporting",
    "aqi",
    "dominant",
    "category",
    "insufficient_reason",
)
AQI_COLUMNS = (
    *STATION_HOUR_KEY,
    *LABEL_COLUMNS,
    *POSITION_COLUMNS,
    *rules.SUB_INDEX_COLUMNS,
    *AQI_RESULT_COLUMNS,
)


def _max_aggregates(*columns: str) -> list[Column]:
    return [F.max(name).alias(name) for name in columns]


def _other_pollutant() -> Column:
    is_known = F.col("pollutant").isin(*rules.POLLUTANT_COLUMNS)
    return F.when(~is_known & F.col("idx").isNotNull(), F.col("pollutant"))


def sub_index_aggregates() -> list[Column]:
    """Return aggregate expressions that pivot ``pollutant`` and ``idx`` into the seven sub-index columns."""
    return [
        F.max(F.when(F.col("pollutant") == pollutant, F.col("idx"))).alias(column)
        for pollutant, column in rules.POLLUTANT_COLUMNS.items()
    ]


def _other_pollutant_columns(
    pollutant_names: Column, count: Column | None = None
) -> list[Column]:
    """Return the names and count of the other pollutants. Spark prunes the expensive array when it is unused."""
    count = F.size(pollutant_names) if count is None else count.cast("int")
    return [
        F.sort_array(pollutant_names).alias("other_pollutants"),
        count.alias("others_reporting"),
    ]


def partial_agg_expressions() -> list[Column]:
    """Return expressions that build a partial aggregate in a single aggregation, as streaming requires."""
    return [
        *_max_aggregates(*LABEL_COLUMNS, *POSITION_COLUMNS),
        *sub_index_aggregates(),
        *_other_pollutant_columns(F.collect_set(_other_pollutant())),
    ]


def aggregate_readings(readings: DataFrame, *partition_columns: str) -> DataFrame:
    """Build one partial aggregate per station and timestamp.

    The first aggregation keeps all string columns in its grouping key. Its buffers are therefore all
    numeric, so most rows are reduced by generated code, without a sort. A reading of an unknown pollutant
    is emitted a second time, keyed by that name and with null labels, so each name appears only once.

    Readings already partitioned by station and ``partition_columns`` are not shuffled again. These
    columns must be derived from the timestamp.
    """
    null_entry = F.array(F.lit(None).cast("string"))
    entries = F.when(_other_pollutant().isNull(), null_entry).otherwise(
        F.array(F.lit(None), "pollutant")
    )
    labels = [
        F.when(F.col("other").isNull(), F.col(name)).alias(name)
        for name in LABEL_COLUMNS
    ]
    # Depend on the count: otherwise, when only labels are selected, Spark would optimize away the first
    # aggregation and sort all readings.
    max_labels = [
        F.max(F.when(F.col("readings") > 0, F.col(name))).alias(name)
        for name in LABEL_COLUMNS
    ]
    return (
        readings.withColumn("other", F.explode(entries))
        .groupBy(
            "station",
            F.col("ts").alias("hour_ts"),
            *partition_columns,
            *labels,
            "other",
        )
        .agg(
            *_max_aggregates(*POSITION_COLUMNS),
            *sub_index_aggregates(),
            F.count("*").alias("readings"),
        )
        .groupBy(*STATION_HOUR_KEY, *partition_columns)
        .agg(
            *max_labels,
            *_max_aggregates(*POSITION_COLUMNS, *rules.SUB_INDEX_COLUMNS),
            *_other_pollutant_columns(F.collect_list("other"), F.count("other")),
        )
        .drop(*partition_columns)
    )


def merge_partial_aggregates(*partial_aggs: DataFrame) -> DataFrame:
    """Merge ``partial_aggs`` into one row per station-hour, equivalent to aggregating all their readings at once."""
    pollutant_names = F.array_distinct(F.flatten(F.collect_set("other_pollutants")))
    return (
        reduce(
            DataFrame.unionByName,
            (df.select(*PARTIAL_AGG_COLUMNS) for df in partial_aggs),
        )
        .groupBy(*STATION_HOUR_KEY)
        .agg(
            *_max_aggregates(
                *LABEL_COLUMNS, *POSITION_COLUMNS, *rules.SUB_INDEX_COLUMNS
            ),
            *_other_pollutant_columns(pollutant_names),
        )
    )


def with_aqi(df: DataFrame) -> DataFrame:
    """Add ``insufficient_reason``, ``aqi``, ``dominant`` and ``category``.

    Requires the seven sub-index columns and ``pollutants_reporting``. The AQI truncates the maximum
    sub-index but the category uses the exact value, so 50.9 is an AQI of 50 and Satisfactory.
    """
    reason = first_matching_label(
        [
            (
                F.col("pollutants_reporting") < rules.MIN_POLLUTANTS,
                rules.TOO_FEW_POLLUTANTS,
            ),
            (F.coalesce("pm25", "pm10").isNull(), rules.NO_PARTICULATES),
        ]
    )
    max_sub_index = F.col("_worst")
    dominant = first_matching_label(
        (max_sub_index == F.col(rules.POLLUTANT_COLUMNS[name]), name)
        for name in rules.DOMINANCE_ORDER
    )
    return (
        df.withColumn("insufficient_reason", reason)
        .withColumn(
            "_worst",
            F.when(
                F.col("insufficient_reason").isNull(),
                F.greatest(*rules.SUB_INDEX_COLUMNS),
            ),
        )
        .withColumns(
            {
                "aqi": max_sub_index.cast("int"),
                "dominant": dominant,
                "category": category(max_sub_index),
            }
        )
        .drop("_worst")
    )


def with_aqi_result(partial_aggs: DataFrame) -> DataFrame:
    """Add the AQI result columns to partial aggregates. Unknown pollutants count as reporting but never set the AQI."""
    reporting_flags = [
        F.col(name).isNotNull().cast("int") for name in rules.SUB_INDEX_COLUMNS
    ]
    return with_aqi(
        partial_aggs.withColumn(
            "pollutants_reporting",
            reduce(add, reporting_flags, F.col("others_reporting")),
        )
    )


def station_aqi(readings: DataFrame, *partition_columns: str) -> DataFrame:
    """Compute the AQI per station and reported timestamp. Duplicate readings do not affect the result."""
    return with_aqi_result(aggregate_readings(readings, *partition_columns)).select(
        *AQI_COLUMNS
    )
