"""Test log parsing and silver-layer validation rules. The malformed payloads are synthetic."""

import json

import pytest

from hazeline.operators import validation
from hazeline.operators.messages import parse_log_messages
from hazeline.sources.schemas import LOG_SCHEMA
from tests.support import (
    make_timestamp,
    collect_dicts,
    make_envelope,
    make_df,
    make_log_row,
    collect_tuples,
)

VALID_MESSAGE = json.dumps(make_envelope())

REJECTION_CASES = {
    "null": (None, "bad_json"),
    "empty": ("", "bad_json"),
    "plain text": ("hello", "bad_json"),
    "cut off": (VALID_MESSAGE[:-1], "bad_json"),
    "array of one": (f"[{VALID_MESSAGE}]", "bad_json"),
    "text after it": (VALID_MESSAGE + " bye", "bad_json"),
    "bracket after it": (VALID_MESSAGE + "]", "bad_json"),
    "two objects": (f"{VALID_MESSAGE},{VALID_MESSAGE}", "bad_json"),
    "single quotes": (VALID_MESSAGE.replace('"', "'"), "bad_json"),
    "bare NaN": ('{"extra": NaN}', "bad_json"),
    "trailing comma": ('{"extra": [1,]}', "bad_json"),
    "line break in a string": ('{"extra": "a\nb"}', "bad_json"),
    "empty object": ("{}", "missing_identity"),
    "raw is text": (make_envelope() | {"raw": "none"}, "missing_identity"),
    "blank station": (make_envelope(station="\u00a0\t"), "missing_identity"),
    "empty pollutant": (make_envelope(pollutant_id=""), "missing_identity"),
    "no event time": (make_envelope(event_time=None), "missing_identity"),
    "blank event time": (make_envelope(event_time=" "), "bad_time"),
    "impossible date": (make_envelope(event_time="2025-11-31T00:30:00Z"), "bad_time"),
    "no ingest time": (make_envelope(ingested_at=None), "bad_time"),
}

NULL_AVERAGE = {"sub_index_avg": None}
NULL_RANGE = {"sub_index_min": None, "sub_index_max": None}
NULL_POSITION = {"latitude": None, "longitude": None}
QUALITY_CHECK_CASES = {
    "nothing wrong": (
        {},
        [],
        {"sub_index_avg": 55, "latitude": 10.25, "event_time": make_timestamp(0, 30)},
    ),
    "padded names": (
        {"station": " Alder\t", "pollutant_id": "\u00a0CO"},
        [],
        {"station": "Alder", "pollutant": "CO"},
    ),
    "top of the scale": (
        {"avg_value": "500", "max_value": "500"},
        [],
        {"sub_index_avg": 500},
    ),
    "not reported": ({"avg_value": " na "}, ["NA"], NULL_AVERAGE),
    "null average": ({"avg_value": None}, ["NA"], NULL_AVERAGE),
    "junk": ({"avg_value": "55d"}, ["UNPARSEABLE"], NULL_AVERAGE),
    "negative": ({"avg_value": "-0.1"}, ["OUT_OF_INDEX_RANGE"], NULL_AVERAGE),
    "off the scale": ({"avg_value": "500.1"}, ["OUT_OF_INDEX_RANGE"], NULL_AVERAGE),
    "swapped": (
        {"min_value": "95"},
        ["MIN_GT_MAX"],
        NULL_RANGE | {"sub_index_avg": 55},
    ),
    "average outside": (
        {"min_value": "56"},
        ["AVG_OUT_OF_RANGE"],
        {"sub_index_avg": 55},
    ),
    "no maximum": ({"min_value": "56", "max_value": "NA"}, [], {"sub_index_min": 56}),
    "latitude off": ({"latitude": "90.5"}, ["BAD_COORDINATES"], NULL_POSITION),
    "longitude junk": ({"longitude": "east"}, ["BAD_COORDINATES"], NULL_POSITION),
    "unknown pollutant": (
        {"pollutant_id": "pm2.5"},
        ["UNKNOWN_POLLUTANT"],
        {"sub_index_avg": 55},
    ),
    "all at once": (
        {
            "pollutant_id": "XYLENE",
            "avg_value": "900",
            "max_value": "1",
            "latitude": None,
        },
        ["UNKNOWN_POLLUTANT", "OUT_OF_INDEX_RANGE", "MIN_GT_MAX", "BAD_COORDINATES"],
        NULL_AVERAGE | NULL_POSITION,
    ),
}


@pytest.fixture(scope="module")
def screened(spark):
    payloads = {case: payload for case, (payload, _) in REJECTION_CASES.items()}
    payloads |= {
        case: make_envelope(**overrides)
        for case, (overrides, _, _) in QUALITY_CHECK_CASES.items()
    }
    log_df = make_df(
        spark, LOG_SCHEMA, [make_log_row(payload) for payload in payloads.values()]
    )
    return dict(
        zip(
            payloads,
            collect_dicts(validation.validate_log(log_df).orderBy("message_id")),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", REJECTION_CASES)
def test_rejects_invalid_message_with_expected_reason(screened, case):
    assert screened[case]["reason"] == REJECTION_CASES[case][1]


@pytest.mark.parametrize("case", QUALITY_CHECK_CASES)
def test_flags_invalid_values_without_rejecting_row(screened, case):
    _, expected_flags, expected_values = QUALITY_CHECK_CASES[case]
    row = screened[case]
    assert (row["reason"], row["quality_flags"]) == (None, expected_flags)
    assert {column: row[column] for column in expected_values} == expected_values


def test_parser_matches_exact_field_names_and_casts_integers_to_strings(spark):
    payloads = [
        ' {"other": {"raw": [1]}, "raw": {"avg_value": 42, "Station": "x", "city": "a\\tb"}, "schema_version": 9}\n',
        '{"raw": [1, 2], "schema_version": 2, "payload_seal": {"a": 1}}',
    ]
    parsed_df = parse_log_messages(
        make_df(spark, LOG_SCHEMA, [make_log_row(payload) for payload in payloads])
    )
    parsed_rows = collect_tuples(
        parsed_df, "schema_version", "station", "city", "avg_value"
    )
    assert parsed_rows == [(2, None, None, None), (9, None, "a\tb", "42")]


def test_deduplication_keeps_first_accepted_message_per_event_time(spark):
    duplicate_envelope = make_envelope(
        "2025-11-03T06:00:00+05:30", station="Alder ", avg_value="32"
    )
    log_rows = [
        make_log_row(
            make_envelope(ingested_at="never", avg_value="31"),
            arrived_at=make_timestamp(1),
            message_id=1,
        ),
        make_log_row(
            duplicate_envelope, arrived_at=make_timestamp(2), message_id=2**63 - 1
        ),
        make_log_row(
            make_envelope(avg_value="NA"),
            arrived_at=make_timestamp(2),
            message_id=2**63 - 2,
        ),
        make_log_row(
            make_envelope(avg_value="34"),
            arrived_at=make_timestamp(2, seconds=1e-6),
            message_id=-(2**63),
        ),
    ]
    silver_df = validation.silver_readings(
        validation.validate_log(make_df(spark, LOG_SCHEMA, log_rows))
    )
    assert collect_tuples(silver_df, "station", "sub_index_avg", "quality_flags") == [
        ("Alder", None, ["NA"])
    ]
