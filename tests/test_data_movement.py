"""Tests for shuffle counts, partition sizes and the files that jobs write. All readings are synthetic."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hazeline import session
from hazeline.jobs import health_report
from hazeline.models import anomalies
from hazeline.operators import cleaning, joins
from hazeline.operators.health import get_station_last_seen
from hazeline.plans import common, dashboard, gold, health, silver, streams
from tests.support import (
    READINGS_SCHEMA,
    make_archive_row,
    make_timestamp,
    make_df,
    append_input_file,
    physical_plan,
    make_reading,
    collect_tuples,
)


@pytest.fixture(autouse=True)
def plans_of_large_tables(spark):
    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session.settings(spark, static_plan_conf):
        yield


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of each Parquet write, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        plans[path] = physical_plan(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def get_shuffle_keys(plan):
    """Return the key columns of each hash-partitioned shuffle in a plan, last shuffle first."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"- Exchange hashpartitioning(.*)", plan)
    ]


def get_first_write_plan(plans_by_path, table):
    return next(plan for path, plan in plans_by_path.items() if f"/{table}/" in path)


def test_session_conf_is_restored_after_last_overlapping_write(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    first_write = session.writing(spark)
    second_write = session.writing(spark)
    first_write.__enter__()
    with second_write:
        first_write.__exit__(None, None, None)
        assert spark.conf.get(conf_key, None) is not None
    assert spark.conf.get(conf_key, None) is None


@pytest.mark.parametrize(("words", "most"), [(joins.FILTER_WORDS, 110), (1, 5000)])
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(5000)
    keys_df = spark.range(0, 5000, 50)
    candidates, rejected = (
        collect_tuples(joins.prefilter_by_keys(df, keys_df, [F.col("id")], how))
        for how in ("left_semi", "left_anti")
    )
    assert set(collect_tuples(keys_df)) <= set(candidates) and len(candidates) <= most
    assert sorted(candidates + rejected) == collect_tuples(df)


def test_late_data_repair_prefilters_before_lookup(spark, awkward_data):
    plan = physical_plan(gold.late_data_repair(spark, awkward_data))
    prefilters = re.findall(r"BroadcastHashJoin .*_word.*LeftSemi", plan)
    # Each table needs one prefilter to merge its commits. The rest are applied before the lookup.
    assert len(prefilters) > 2


def test_stored_silver_keys_are_prefiltered_before_batch_join(
    spark, awkward_data, lake, written
):
    silver.silver_insert_if_absent(spark, awkward_data, lake)
    assert re.search(r"BroadcastHashJoin .*_word.*LeftSemi", list(written.values())[-1])


def test_sensor_day_aggregation_shuffles_once(spark):
    schema = "station string, pollutant string, hour_ts timestamp, idx double, stuck boolean, implausible boolean"
    daily_df = anomalies._aggregate_sensor_days(
        make_df(
            spark, schema, [("Alder", "NO2", make_timestamp(0), 40.0, False, False)]
        )
    )
    assert get_shuffle_keys(physical_plan(daily_df)) == [
        ["station", "pollutant", "local_day"]
    ]


def get_first_sort_or_aggregate(df):
    """Return the name of the sort or aggregate operator closest to the scan."""
    return re.findall(r" (Sort|\w+Aggregate)\b", physical_plan(df))[-1]


def test_station_last_seen_aggregates_before_sorting(spark, small_data):
    assert (
        get_first_sort_or_aggregate(
            get_station_last_seen(gold.station_aqi_hourly(spark, small_data))
        )
        == "HashAggregate"
    )


def test_health_report_aggregates_before_sorting(
    spark, awkward_data, tmp_path, monkeypatch
):
    first_operators = []

    def checkpoint_spy(df):
        first_operators.append(get_first_sort_or_aggregate(df))
        return session.checkpointed(df)

    monkeypatch.setattr(health_report, "checkpointed", checkpoint_spy)
    health_report.write_health_report(
        common.open_gold(spark, awkward_data), str(tmp_path / "report")
    )
    assert first_operators == ["HashAggregate"]


def test_only_stuck_readings_are_joined_to_hourly_aqi(spark, small_data):
    plan = physical_plan(health.stuck_episodes(spark, small_data))
    assert "readings_6h" in re.search(r"SortMergeJoin(?s:.*?) Filter (.*)", plan)[1]


def test_jump_history_is_prefiltered_before_join(spark, small_data):
    assert re.search(
        r"BroadcastHashJoin .*_word.*LeftSemi",
        physical_plan(dashboard.jump_history(spark, small_data)),
    )


def test_deduplication_sorts_only_after_shuffle_sized_to_input(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(session, "TASK_INPUT_BYTES", 8000)
    deduped_df = gold.dedup_readings(spark, small_data)
    assert not re.search(
        "Sort|Aggregate", physical_plan(deduped_df).partition("Exchange")[2]
    )
    assert deduped_df.rdd.getNumPartitions() > session.get_shuffle_partitions(spark)


def test_non_conflicting_messages_are_filtered_out_after_first_shuffle(
    spark, small_data
):
    plan = physical_plan(
        cleaning.find_conflicting_duplicates(
            common.load_archive_readings(spark, small_data)
        )
    )
    pre_filter_plan = plan.partition(" Filter ")[2]
    assert (
        get_shuffle_keys(pre_filter_plan) == [["station", "_block"]]
        and "Aggregate" not in pre_filter_plan
    )


def count_rows_per_partition(df):
    return [
        count
        for _, count in collect_tuples(
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]


def test_deduplication_splits_dense_series_but_keeps_hourly_series_in_one_partition(
    spark,
):
    dense_readings = [
        make_reading(make_timestamp(seconds=second), idx)
        for idx in (40, 90)
        for second in range(0, 43_200, 60)
    ]
    hourly_readings = [make_reading(make_timestamp(hour, 30), 40) for hour in range(12)]
    with session.settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        deduped_df = cleaning.dedup_readings(
            make_df(spark, READINGS_SCHEMA, dense_readings)
        )
        assert collect_tuples(deduped_df, "ts", "idx") == [
            (make_timestamp(minutes=minute), 40) for minute in range(720)
        ]
        assert max(count_rows_per_partition(deduped_df)) < 720 / 3
        assert count_rows_per_partition(
            cleaning.dedup_readings(make_df(spark, READINGS_SCHEMA, hourly_readings))
        ) == [12]


def test_health_report_scales_station_hour_partitions_with_input_size(
    spark, awkward_data, tmp_path, monkeypatch
):
    captured_dfs = []

    def checkpoint_spy(df):
        captured_dfs.append(df)
        return session.checkpointed(df)

    monkeypatch.setattr(session, "TASK_INPUT_BYTES", 8000)
    monkeypatch.setattr(health_report, "checkpointed", checkpoint_spy)
    tables = common.open_gold(spark, awkward_data)
    health_report.write_health_report(tables, str(tmp_path / "report"))
    plan = physical_plan(*captured_dfs)
    assert get_shuffle_keys(plan) == [
        ["station", "city", "state"],
        ["station", "_block"],
    ]
    assert int(
        re.search(r"hashpartitioning.*_block#\w+, (\d+)", plan)[1]
    ) > session.get_shuffle_partitions(spark)
    assert collect_tuples(*captured_dfs) == collect_tuples(
        get_station_last_seen(tables.hourly())
    )


def test_stuck_sensors_stream_splits_skewed_backlog_across_partitions(
    spark, tmp_path, lake, monkeypatch
):
    partition_sizes = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        if "-scratch-" in path:
            partition_sizes.extend(count_rows_per_partition(writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    append_input_file(
        tmp_path,
        "readings_raw",
        [make_archive_row(make_timestamp(minutes=minute), 40) for minute in range(720)],
    )
    with session.settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        stored_df = streams.stuck_sensors_stream(spark, str(tmp_path), lake)
    expected = [
        (make_timestamp(minutes=minute), min(minute, 360) + 1, minute >= 4)
        for minute in range(690)
    ]
    assert collect_tuples(stored_df, "hour_ts", "readings_6h", "stuck") == expected
    assert sum(partition_sizes) == 720 and max(partition_sizes) < 720 / 3
