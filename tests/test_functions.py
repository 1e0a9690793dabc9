"""Tests for the text, time, AQI scale and distance column expressions."""

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from hazeline.functions import geo, scale, text, times
from tests.support import make_timestamp, evaluate, make_df, collect_tuples


def assert_expression_results(spark, column_fn, data_type, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, data_type, cases))) == cases


def test_to_number_parses_only_finite_ascii_decimals(spark):
    valid_cases = {
        "58": 58,
        "+7": 7,
        "-50.9": -50.9,
        ".5": 0.5,
        "5.": 5,
        "1e2": 100,
        "1E-1": 0.1,
        "\u00a0 4\t\n": 4,
    }
    invalid_inputs = (
        None,
        "",
        "NA",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
        "12d",
        "0x1p3",
        "4,5",
        "1_000",
        "1 2",
        ".",
        "\u0664",
    )
    assert_expression_results(
        spark, text.to_number, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    cases = {
        "a b": "a b",
        "\u3000a\u00a0b\u2003\t": "a\u00a0b",
        "\u00e9 ": "\u00e9",
        "\u200bx": "\u200bx",
    }
    assert_expression_results(
        spark, text.strip, "string", cases | {" ": "", "": "", None: None}
    )


def test_parse_utc_seconds_uses_first_19_characters(spark):
    equivalent_inputs = (
        "2025-11-03T01:30:00",
        "2025-11-03T01:30:00+05:30",
        "2025-11-03T01:30:00.9Z",
        "2025-11-03T01:30:00 or so",
    )
    invalid_inputs = (None, "2025-11-03", "2025-11-03 01:30:00")
    invalid_inputs += (
        "2025-11-31T01:30:00",
        "2025-11-03T24:00:00",
        "2025-11-03T01:30:60",
    )
    assert_expression_results(
        spark,
        times.parse_utc_seconds,
        "string",
        dict.fromkeys(equivalent_inputs, make_timestamp(1, 30))
        | dict.fromkeys(invalid_inputs),
    )


def test_parse_iso_applies_offset_and_rejects_trailing_characters(spark):
    equivalent_inputs = (
        "2025-11-03T01:30:00",
        "2025-11-03T01:30:00Z",
        "2025-11-03T07:00:00+05:30",
        "2025-11-02T20:30:00.000-05:00",
    )
    invalid_inputs = (
        "2025-11-03T01:30:00.1234567Z",
        "2025-11-03T01:30:00+0530",
        "2025-11-03T01:30:00Z\n",
        "2025-02-29T01:30:00",
    )
    fractional_case = {"2025-11-03T00:00:00.25Z": make_timestamp(seconds=0.25)}
    assert_expression_results(
        spark,
        times.parse_iso,
        "string",
        dict.fromkeys(equivalent_inputs, make_timestamp(1, 30))
        | dict.fromkeys(invalid_inputs)
        | fractional_case,
    )


def test_parse_feed_time_assumes_utc_plus_0530(spark):
    invalid_inputs = (
        None,
        " 03-11-2025 04:00:00",
        "3-11-2025 04:00:00",
        "31-11-2025 04:00:00",
        "2025-11-03 04:00:00",
    )
    assert_expression_results(
        spark,
        times.parse_feed_time,
        "string",
        {"03-11-2025 04:00:00": make_timestamp(-1, -30)}
        | dict.fromkeys(invalid_inputs),
    )


def test_format_iso_outputs_utc_during_session_timezone_dst_gap(spark):
    cases = {
        datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc): "2025-03-09T02:30:00+00:00",
        make_timestamp(seconds=1.000005): "2025-11-03T00:00:01.000005+00:00",
        None: None,
    }
    assert_expression_results(spark, times.format_iso, "timestamp", cases)


def test_local_day_rolls_over_at_1830_utc(spark):
    assert_expression_results(
        spark,
        times.local_day,
        "timestamp",
        {
            make_timestamp(18, 29, 59): make_timestamp(0).date(),
            make_timestamp(18, 30): make_timestamp(24).date(),
        },
    )


def test_category_upper_bounds_are_inclusive(spark):
    cases = {
        0: "Good",
        50: "Good",
        50.1: "Satisfactory",
        100: "Satisfactory",
        200: "Moderate",
        300: "Poor",
    }
    assert_expression_results(
        spark,
        scale.category,
        "double",
        cases | {400: "Very Poor", 400.5: "Severe", None: None},
    )


def test_sub_index_interpolates_linearly_between_breakpoints(spark):
    cases = {0: 0, 15: 25, 60: 100, 105: 250, 315: 450, 380: 500, 1999: 500}
    assert_expression_results(
        spark,
        lambda column: scale.sub_index(column, scale.PM25_BREAKPOINTS),
        "double",
        cases,
    )


def test_great_circle_distances(spark):
    km_per_degree = 6371.0088 * math.pi / 180
    cases = [
        (12, 34, 12, 34, 0),
        (0, 0, 1, 0, km_per_degree),
        (0, 179.5, 0, -179.5, km_per_degree),
        (90, 0, 90, 77, 0),
    ]
    cases += [
        (10, 20, -10, -160, 180 * km_per_degree),
        (60, 0, 60, 180, 60 * km_per_degree),
    ]
    pairs_df = make_df(
        spark, "a double, b double, c double, d double, km double", cases
    )
    distances_df = pairs_df.select(
        "km",
        geo.distance_km(*"abcd").alias("there"),
        geo.distance_km(*"cdab").alias("back"),
    )
    for expected, forward_km, reverse_km in collect_tuples(distances_df):
        assert forward_km == reverse_km == pytest.approx(expected, abs=0.005)


def test_confidence_band_upper_bounds_are_exclusive(spark):
    distances = [0, 4.99, 5, 24.99, 25, 9000, -1, math.nan, None]
    labels = (
        ["representative"] * 2 + ["indicative"] * 2 + ["not_covered"] * 2 + [None] * 3
    )
    assert evaluate(spark, geo.confidence, "double", distances) == labels


def test_confidence_uses_rounded_distance(spark):
    def get_confidence(latitude):
        return geo.confidence(
            geo.distance_km(latitude, F.lit(0.0), F.lit(0.0), F.lit(0.0))
        )

    latitudes = [math.degrees(km / 6371.0088) for km in (4.994, 4.996)]
    assert evaluate(spark, get_confidence, "double", latitudes) == [
        "representative",
        "indicative",
    ]


def test_coordinates_must_be_numbers_in_range(spark):
    values = [0, 90, -90, 90.01, -180, 181, math.nan, None]
    assert (
        evaluate(
            spark, lambda x: geo.has_valid_coordinates(x, F.lit(0)), "double", values
        )
        == [True] * 3 + [False] * 5
    )
    assert (
        evaluate(
            spark, lambda x: geo.has_valid_coordinates(F.lit(0), x), "double", values
        )
        == [True] * 5 + [False] * 3
    )
