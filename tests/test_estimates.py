"""Tests comparing approximate statistics with exact counts and ranks."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from hazeline.functions.times import DAY, timestamp_literal, add_seconds
from hazeline.operators import statistics
from hazeline.plans import bulletins, silver
from hazeline.plans.sql import load_statement
from tests.support import make_timestamp, run_sql, collect_tuples


def local_day(ts):
    return (ts + timedelta(minutes=330)).date()


def assert_within_rank_error(rows, groups, quantiles, relative_error):
    """Assert that each row has a group's key, count, maximum and quantile estimates within the rank error."""
    assert {row[:-5] for row in rows} == set(groups)
    for row in rows:
        values = sorted(groups[row[:-5]])
        assert row[-5:-3] == (len(values), values[-1])
        for quantile, estimate in zip(quantiles, row[-3:]):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = relative_error * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_subindex_quantiles(spark, awkward_data):
    groups = defaultdict(list)
    for _, pollutant, ts, idx in run_sql(load_statement("sensor_values"), awkward_data)[
        1
    ]:
        groups[pollutant, local_day(ts)].append(idx)
    assert_within_rank_error(
        collect_tuples(bulletins.subindex_quantiles_approx(spark, awkward_data)),
        groups,
        (0.5, 0.9, 0.98),
        0.005,
    )


def test_quantiles_for_group_much_larger_than_sketch(spark):
    size = 300_007
    values_df = spark.range(size, numPartitions=7).select(
        F.lit("CO").alias("pollutant"),
        timestamp_literal(make_timestamp()).alias("hour_ts"),
        (F.col("id") * 7919 % size).alias("idx"),
    )
    groups = {("CO", make_timestamp().date()): range(size)}
    assert_within_rank_error(
        collect_tuples(statistics.estimate_subindex_quantiles(values_df)),
        groups,
        (0.5, 0.9, 0.98),
        0.002,
    )


def test_ingest_latency(spark, awkward_data):
    groups = defaultdict(list)
    for _, _, event_time, *_, ingested_at in run_sql(
        load_statement("silver_readings"), awkward_data
    )[1]:
        hour = ingested_at.replace(minute=0, second=0, microsecond=0)
        groups[(hour,)].append((ingested_at - event_time) // timedelta(seconds=1))
    assert_within_rank_error(
        collect_tuples(silver.ingest_latency_approx(spark, awkward_data)),
        groups,
        (0.5, 0.95, 0.99),
        0.002,
    )


def test_active_sensors(spark, awkward_data):
    sensors_by_day = defaultdict(list)
    for _, _, station, pollutant, *_, idx, ts in run_sql(
        load_statement("clean_readings"), awkward_data
    )[1]:
        if idx is not None:
            sensors_by_day[local_day(ts)].append((station, pollutant))
    rows = collect_tuples(bulletins.active_sensors_approx(spark, awkward_data))
    assert [row[:2] for row in rows] == [
        (day, len(sensors_by_day[day])) for day in sorted(sensors_by_day)
    ]
    for day, _, *estimates in rows:
        weekly_sensors = {
            sensor
            for other_day, sensors in sensors_by_day.items()
            if 0 <= (day - other_day).days < 7
            for sensor in sensors
        }
        for estimate, exact in zip(
            estimates,
            (
                {station for station, _ in sensors_by_day[day]},
                set(sensors_by_day[day]),
                weekly_sensors,
            ),
        ):
            assert abs(estimate - len(exact)) <= max(2, 0.05 * len(exact))


def test_weekly_estimate_counts_distinct_sensors_at_high_cardinality(spark):
    day = F.floor(F.col("id") / 100_000)
    readings_df = spark.range(800_000).select(
        (F.col("id") - day * 50_000).cast("string").alias("station"),
        F.lit("CO").alias("pollutant"),
        F.lit(1.0).alias("idx"),
        add_seconds(timestamp_literal(make_timestamp()), day * DAY).alias("ts"),
    )
    for day_index, (*_, sensors_day, sensors_week) in enumerate(
        collect_tuples(statistics.estimate_active_sensors(readings_df))
    ):
        assert abs(sensors_day / 100_000 - 1) < 0.05
        assert abs(sensors_week / (100_000 + 50_000 * min(day_index, 6)) - 1) < 0.05
