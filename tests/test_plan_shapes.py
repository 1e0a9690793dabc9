"""Tests for physical plan properties that determine performance at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazeline.operators import joins, validation
from hazeline.plans import dashboard, feed, gold, health
from hazeline.session import settings
from hazeline.sources.inputs import read_input
from tests.support import physical_plan


@pytest.fixture
def static_plans(spark):
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield


@pytest.mark.parametrize(
    ("query", "fields"),
    [
        (gold.completeness_24h, {"event_time", "station", "pollutant_id", "avg_value"}),
        (gold.stuck_sensors, {"event_time", "station", "pollutant_id", "avg_value"}),
        (feed.pollutant_histogram, {"pollutant_id"}),
    ],
)
def test_scans_prune_unused_string_fields(
    spark, small_data, static_plans, query, fields
):
    schemas = re.findall(
        r"ReadSchema: (.*)", physical_plan(query(spark, small_data), "formatted")
    )
    assert set(re.findall(r"(\w+):string", " ".join(schemas))) == fields


@pytest.mark.parametrize(
    "query",
    [
        gold.station_aqi_hourly,
        gold.completeness_24h,
        gold.pollutant_jumps,
        gold.stuck_sensors,
    ],
)
def test_gold_tables_scan_archive_once(spark, small_data, static_plans, query):
    assert physical_plan(query(spark, small_data)).count("FileScan") == 1


@pytest.mark.parametrize(
    "query",
    [dashboard.jump_flags, health.stuck_now, health.jumps_recent, health.feed_health],
)
def test_recent_data_queries_push_down_time_filter_to_every_scan(
    spark, small_data, static_plans, query
):
    pushed_filters = re.findall(
        r"PushedFilters: (.*)", physical_plan(query(spark, small_data), "formatted")
    )
    assert pushed_filters and all(
        "GreaterThanOrEqual(event_time,2025-11-" in filters
        for filters in pushed_filters
    )


def test_filters_do_not_reparse_json(spark, small_data, static_plans):
    silver_df = validation.silver_readings(
        validation.validate_log(read_input(spark, small_data, "topic_messages"))
    )
    assert physical_plan(silver_df).count("from_json(") == 2


def test_validation_codegen_stays_below_jit_method_size_limit(
    spark, small_data, static_plans
):
    silver_df = validation.silver_readings(
        validation.validate_archive(read_input(spark, small_data, "readings_raw"))
    )
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", physical_plan(silver_df, "codegen")
                ),
            )
        )
        < 8000
    )


def test_lookup_join_splits_skewed_key_when_lookup_is_too_large_to_broadcast(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = spark.range(30_000, numPartitions=8).withColumn(
        "key", F.col("id") * (F.col("id") % 2)
    )
    with settings(spark, skew_join_conf):
        joined_df = joins.lookup_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in physical_plan(joined_df)


def test_salted_join_splits_skewed_key_without_aqe(spark, static_plans):
    skewed_df = spark.range(6000).withColumn("key", F.col("id") * (F.col("id") % 2))
    right_df = spark.range(12_000).select(
        (F.col("id") % 6000).cast("int").alias("key"), F.col("id").alias("other")
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        },
    ):
        joined_rows = (
            joins.salted_join(skewed_df, right_df, ["key"], "id")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    expected = [
        (row_id, row_id * (row_id % 2) + offset)
        for row_id in range(6000)
        for offset in (0, 6000)
    ]
    assert sorted((row.id, row.other) for row in joined_rows) == expected
    assert max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 6


def test_fits_broadcast_uses_measured_size_in_bytes(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert joins.fits_broadcast(spark.range(10))
    assert not joins.fits_broadcast(
        spark.range(1).withColumn("name", F.repeat(F.lit("x"), 1000))
    )
