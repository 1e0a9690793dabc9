"""Edge-case tests for the business rules of the four gold tables, with hand-computed expected results."""

import random

from pyspark.sql import functions as F

from hazeline.functions.times import timestamp_literal
from hazeline.operators import aqi, health
from hazeline.operators.cleaning import sensor_values
from hazeline.operators.completeness import completeness
from hazeline.operators.sensor_checks import with_jumps, with_stuck
from tests.support import (
    READINGS_SCHEMA,
    VALUES_SCHEMA,
    make_timestamp,
    make_df,
    make_reading,
    collect_tuples,
)


def create_series_df(spark, *points):
    return make_df(
        spark, VALUES_SCHEMA, [("Alder", "NO2", ts, idx) for ts, idx in points]
    )


def test_station_aqi_rules(spark):
    stations = {
        "fraction": {"PM2.5": 50.9, "NO2": 1, "CO": 2},
        "no dust": {"NO2": 1, "SO2": 2, "CO": 3, "PM10": None},
        "too few": {"NO2": 400, "SO2": 2},
        "tie": {"PM10": 1, "NO2": 300, "OZONE": 300},
        "unknown": {"PM10": 7, "BENZENE": 499, "": 0},
    }
    readings = [
        make_reading(make_timestamp(), idx, pollutant, station)
        for station in stations
        for pollutant, idx in stations[station].items()
    ]
    assert collect_tuples(
        aqi.station_aqi(make_df(spark, READINGS_SCHEMA, readings)),
        "station",
        *aqi.AQI_RESULT_COLUMNS
    ) == [
        ("fraction", 3, 50, "PM2.5", "Satisfactory", None),
        ("no dust", 3, None, None, None, "neither PM2.5 nor PM10 available"),
        ("tie", 3, 300, "OZONE", "Poor", None),
        ("too few", 2, None, None, None, "fewer than 3 pollutants"),
        ("unknown", 3, 7, "PM10", "Good", None),
    ]


def test_station_aqi_takes_max_per_attribute_and_counts_distinct_pollutants(spark):
    readings = [
        make_reading(
            make_timestamp(),
            5,
            "BENZENE",
            city="Zed",
            state=None,
            latitude=1.0,
            longitude=200.0,
        ),
        make_reading(
            make_timestamp(),
            6,
            "BENZENE",
            city="Abbey",
            state="North",
            latitude=2.0,
            longitude=3.0,
        ),
    ]
    hourly_df = aqi.station_aqi(make_df(spark, READINGS_SCHEMA, readings))
    assert collect_tuples(
        hourly_df, *aqi.LABEL_COLUMNS, *aqi.POSITION_COLUMNS, "pollutants_reporting"
    ) == [("Zed", "North", 2, 200, 1)]


def test_merging_overlapping_partial_aggregates_matches_full_aggregate(spark):
    rng = random.Random(3)
    pollutants = ("PM2.5", "PM10", "NO2", "X", "Y")
    readings = [
        make_reading(
            make_timestamp(rng.randrange(20)),
            rng.choice((None, 5, 77, 320)),
            rng.choice(pollutants),
        )
        for _ in range(90)
    ]
    partial_aggregates = [
        aqi.aggregate_readings(make_df(spark, READINGS_SCHEMA, subset))
        for subset in (readings[50:], readings[:60], readings[::7])
    ]
    assert collect_tuples(
        aqi.merge_partial_aggregates(*partial_aggregates)
    ) == collect_tuples(
        aqi.aggregate_readings(make_df(spark, READINGS_SCHEMA, readings))
    )


def test_completeness_window_includes_start_and_excludes_end(spark):
    readings = [
        make_reading(make_timestamp(5), 1),
        make_reading(make_timestamp(5), 2, "NO2"),
        make_reading(make_timestamp(40), None),
    ]
    windows_df = completeness(make_df(spark, READINGS_SCHEMA, readings))
    assert collect_tuples(windows_df, "window_end", "hours_reported") == [
        (make_timestamp(hour), 1) for hour in range(6, 30)
    ]


def test_16_distinct_timestamps_within_one_hour_meet_16h_rule(spark):
    readings = [make_reading(make_timestamp(0, 45 + minute), 1) for minute in range(16)]
    actual = collect_tuples(
        completeness(make_df(spark, READINGS_SCHEMA, readings)),
        "window_end",
        "hours_reported",
        "meets_16h_rule",
    )
    assert actual[:2] + actual[-1:] == [
        (make_timestamp(1), 15, False),
        (make_timestamp(2), 16, True),
        (make_timestamp(25), 1, False),
    ]


def test_flags_jumps_above_150_points_within_120_whole_minutes(spark):
    series_df = create_series_df(
        spark,
        (make_timestamp(22), 10),
        (make_timestamp(23), 160),
        (make_timestamp(25, 0, 59), 9.5),
        (make_timestamp(27, 1, 59), 400),
        (make_timestamp(500), 0),
    )
    assert collect_tuples(
        with_jumps(series_df), "hour_ts", "prev_hour_ts", "jump", "implausible"
    ) == [
        (make_timestamp(22), None, None, False),
        (make_timestamp(23), make_timestamp(22), 150, False),
        (make_timestamp(25, 0, 59), make_timestamp(23), -150.5, True),
        (make_timestamp(27, 1, 59), make_timestamp(25, 0, 59), 390.5, False),
        (make_timestamp(500), make_timestamp(27, 1, 59), -400, False),
    ]


def test_duplicate_does_not_replace_null_valued_first_message(spark):
    readings = [
        make_reading(make_timestamp(0), 10),
        make_reading(make_timestamp(1), None),
        make_reading(make_timestamp(1), 400),
        make_reading(make_timestamp(2), 30),
        make_reading(make_timestamp(2), 31),
    ]
    assert collect_tuples(
        sensor_values(make_df(spark, READINGS_SCHEMA, readings * 2)), "hour_ts", "idx"
    ) == [(make_timestamp(0), 10), (make_timestamp(2), 30)]


def test_trailing_window_includes_both_bounds_across_midnight(spark):
    series_df = create_series_df(
        spark,
        (make_timestamp(20), 99),
        *((make_timestamp(hour), 20) for hour in range(21, 28))
    )
    actual = [
        row[1:]
        for row in collect_tuples(
            with_stuck(series_df), "hour_ts", "readings_6h", "stuck"
        )
    ]
    assert actual == [(count, False) for count in range(1, 8)] + [(7, True)]


def test_stuck_flag_requires_five_readings_and_minimum_index_but_allows_gaps(spark):
    for idx, expected in ((20, [(make_timestamp(6),)]), (19.9, [])):
        series_df = create_series_df(
            spark, *((make_timestamp(hour), idx) for hour in (0, 1, 3, 4, 6))
        )
        assert (
            collect_tuples(with_stuck(series_df).filter("stuck"), "hour_ts") == expected
        )


def test_relabelled_station_is_reported_dark_under_old_label(spark):
    readings = [
        make_reading(make_timestamp(3, 30), 1, city="Old"),
        make_reading(make_timestamp(10), 1),
        make_reading(make_timestamp(4), None, station="Birch"),
    ]
    readings.append(make_reading(make_timestamp(4, 0, 1), 1, station="Cedar"))
    last_seen_df = health.get_station_last_seen(
        aqi.station_aqi(make_df(spark, READINGS_SCHEMA, readings))
    )
    dark_stations_df = health.find_dark_stations(
        last_seen_df, timestamp_literal(make_timestamp(10))
    ).select("station", "city", "hours_dark")
    assert [tuple(row) for row in dark_stations_df.collect()] == [
        ("Alder", "Old", 7),
        ("Birch", "Oakford", 6),
    ]


def test_freshness_uses_exact_age_but_reports_it_rounded_half_even(spark):
    hourly_df = spark.range(1).select(
        timestamp_literal(make_timestamp(0)).alias("hour_ts"), F.lit(5).alias("aqi")
    )
    cases = {
        make_timestamp(0, 119, 45): (120, "fresh"),
        make_timestamp(2): (120, "stale"),
        make_timestamp(0, 2, 30): (2, "fresh"),
        make_timestamp(-1): (-60, "fresh"),
    }
    for as_of, expected in cases.items():
        assert collect_tuples(
            health.feed_health(hourly_df, as_of), "age_minutes", "status"
        ) == [expected]
