"""Feed snapshot profiling, used to detect stale data, volume drops and changes in content."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.columns import (
    prevent_filter_pushdown,
    first_matching_label,
    percent,
)
from hazeline.functions.text import has_text, is_placeholder
from hazeline.functions.times import DAY, HOUR, MICROS_PER_SECOND, micros_between
from hazeline.operators.feed import explode_snapshot_records
from hazeline.operators.joins import lookup_join
from hazeline.operators.timeline import with_running_aggregate
from hazeline.session import checkpointed

# Reading age bands, mapped to their exclusive upper bounds in hours.
AGE_BANDS = {"<2h": 2, "2-6h": 6, "6-24h": 24, "1-7d": 168}
OLDEST_BAND = ">7d"


def _age_micros() -> Column:
    return micros_between("event_ts", "polled_at")


def compute_feed_profile(snapshot_rows: DataFrame) -> DataFrame:
    """Count each poll's records, stations, records with coordinates and records with a missing value."""
    station_counts = snapshot_rows.groupBy("poll_id", "station", "city").agg(
        F.count("*").alias("records"),
        F.count_if(has_text("latitude") & has_text("longitude")).alias("located"),
        F.count_if(is_placeholder("avg_value", "NA", "NONE")).alias("blank"),
    )
    return (
        station_counts.groupBy("poll_id")
        .agg(
            F.sum("records").alias("record_count"),
            F.count("*").alias("stations"),
            F.sum("located").alias("with_coordinates"),
            F.sum("blank").alias("na_records"),
        )
        .withColumn("na_pct", percent("na_records", "record_count"))
    )


def compute_freshness_profile(snapshot_rows: DataFrame) -> DataFrame:
    """Compute the minimum, upper median and maximum record age for each poll.

    The median is exact. It is derived from a cumulative record count over each poll's distinct ages,
    which avoids collecting all of a poll's records in a single task.
    """
    age, record_count = F.col("age"), F.col("records")
    age_counts = checkpointed(
        snapshot_rows.groupBy("poll_id", _age_micros().alias("age")).agg(
            F.count("*").alias("records")
        )
    )
    totals = age_counts.groupBy("poll_id").agg(
        F.sum(F.when(age.isNotNull(), record_count).otherwise(0)).alias(
            "dated_records"
        ),
        F.sum(F.when(age.isNull(), record_count).otherwise(0)).alias("unparseable"),
        F.min(age).alias("newest"),
        F.max(age).alias("oldest"),
    )
    ranked = with_running_aggregate(
        age_counts.filter(age.isNotNull()),
        ["poll_id"],
        age,
        F.sum,
        "records",
        "younger",
        tiers=2,
    )
    median_offset = F.floor(F.col("dated_records") / 2) - F.zeroifnull("younger")
    medians = lookup_join(ranked, totals, ["poll_id"]).filter(
        (median_offset >= 0) & (median_offset < record_count)
    )
    return totals.join(medians.select("poll_id", "age"), "poll_id", "left").select(
        "poll_id",
        "dated_records",
        "unparseable",
        (F.col("newest") / (HOUR * MICROS_PER_SECOND)).alias("newest_hours"),
        (age / (HOUR * MICROS_PER_SECOND)).alias("median_hours"),
        (F.col("oldest") / (DAY * MICROS_PER_SECOND)).alias("oldest_days"),
    )


def compute_freshness_histogram(snapshot_rows: DataFrame) -> DataFrame:
    """Count each poll's timestamped records in the five age bands, including empty bands."""
    band_conditions = [
        (F.col("age") < hours * HOUR * MICROS_PER_SECOND, name)
        for name, hours in AGE_BANDS.items()
    ]
    band_counts = [
        F.struct(
            F.lit(name).alias("age_band"),
            F.count_if(F.col("band") == name).alias("record_count"),
        )
        for name in (*AGE_BANDS, OLDEST_BAND)
    ]
    return (
        snapshot_rows.select(
            "poll_id", prevent_filter_pushdown(_age_micros()).alias("age")
        )
        .filter(F.col("age").isNotNull())
        .withColumn(
            "band", first_matching_label(band_conditions).otherwise(OLDEST_BAND)
        )
        .groupBy("poll_id")
        .agg(F.array(*band_counts).alias("bands"), F.count("*").alias("dated"))
        .select("poll_id", "dated", F.inline("bands"))
        .select(
            "poll_id",
            "age_band",
            "record_count",
            percent("record_count", "dated").alias("share_pct"),
        )
    )


def compute_pollutant_histogram(snapshot_rows: DataFrame) -> DataFrame:
    """Count each poll's records by raw pollutant name, without normalising the spelling."""
    return snapshot_rows.groupBy("poll_id", "pollutant_id").agg(
        F.count("*").alias("record_count")
    )


def find_stations_by_city(snapshot_rows: DataFrame, search_term: str) -> DataFrame:
    """Return the stations whose city contains ``search_term`` (case-insensitive), with their poll counts."""
    return (
        snapshot_rows.filter(
            F.col("station").isNotNull() & F.lower("city").contains(search_term.lower())
        )
        .groupBy("station")
        .agg(F.count_distinct("poll_id").alias("polls"))
        .orderBy("station")
    )


def detect_pagination_errors(pages: DataFrame) -> DataFrame:
    """Count each poll's station-pollutant pairs duplicated or missed because the snapshot changed between pages."""
    has_key = F.col("station").isNotNull() & F.col("pollutant_id").isNotNull()
    fetched_counts = (
        explode_snapshot_records(pages)
        .groupBy("poll_id", "station", "pollutant_id")
        .agg(
            F.count("*").alias("records"),
            (F.min("page_id") != F.max("page_id")).alias("straddles"),
        )
        .groupBy("poll_id")
        .agg(
            F.sum("records").alias("fetched"),
            F.count_if(has_key).alias("slots"),
            F.sum(F.when(has_key, F.col("records") - 1).otherwise(0)).alias("doubled"),
            F.count_if(has_key & F.col("straddles")).alias("slots_on_several_pages"),
        )
    )
    expected_counts = pages.groupBy("poll_id").agg(
        F.max("total_records").cast("long").alias("advertised")
    )
    shortfall = F.col("advertised") - F.col("slots")
    return fetched_counts.join(expected_counts, "poll_id").withColumn(
        "missed", F.when(shortfall < 0, 0).otherwise(shortfall)
    )
