"""Revision history of each station-hour as its readings arrive, which the upserted AQI table does not retain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.operators.aqi import (
    STATION_HOUR_KEY,
    AQI_RESULT_COLUMNS,
    sub_index_aggregates,
    with_aqi,
)
from hazeline.rules import SUB_INDEX_COLUMNS

_TRACKED_COLUMNS = ("aqi", "dominant", "category", "insufficient_reason")
_CUMULATIVE_FRAME = Window.unboundedPreceding, Window.currentRow


def build_aqi_revisions(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per arrival that changed a station-hour's AQI result.

    Readings are deduplicated first, so the station-hour window processes one row per distinct arrival time.
    """
    pollutant_window = Window.partitionBy(*STATION_HOUR_KEY, "pollutant").orderBy(
        "arrived_at"
    )
    arrival_window = Window.partitionBy(*STATION_HOUR_KEY).orderBy("arrived_at")
    running_maxima = {
        name: F.max(name).over(arrival_window) for name in SUB_INDEX_COLUMNS
    }
    states = (
        readings.groupBy("station", F.col("ts").alias("hour_ts"), "pollutant", "idx")
        .agg(F.min("arrived_at").alias("arrived_at"))
        .repartition(*STATION_HOUR_KEY)
        .withColumn(
            "debut",
            F.col("idx").isNotNull()
            & (
                F.count("idx").over(pollutant_window.rowsBetween(*_CUMULATIVE_FRAME))
                == 1
            ),
        )
        .groupBy(*STATION_HOUR_KEY, "arrived_at")
        .agg(*sub_index_aggregates(), F.count_if("debut").alias("debuts"))
        .withColumns(
            {
                **running_maxima,
                "pollutants_reporting": F.sum("debuts")
                .over(arrival_window)
                .cast("int"),
            }
        )
    )
    tracked = F.struct(*_TRACKED_COLUMNS)
    revisions = (
        with_aqi(states)
        .withColumn("same", F.lag(tracked).over(arrival_window).eqNullSafe(tracked))
        .filter("NOT same")
    )
    return revisions.select(
        *STATION_HOUR_KEY,
        F.row_number().over(arrival_window).alias("revision_no"),
        F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(arrival_window).alias("valid_to"),
        *AQI_RESULT_COLUMNS,
    )
