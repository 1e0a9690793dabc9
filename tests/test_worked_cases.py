"""Test queries end to end on small synthetic inputs with hand-calculated results. Each test covers one behaviour."""

import json
from datetime import date
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pytest
from hazeline.models import anomalies
from hazeline.plans import audits, dashboard, feed, health, learning
from tests.support import (
    make_archive_row,
    make_timestamp,
    collect_dicts,
    append_input_file,
    make_record,
    collect_tuples,
)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a helper that writes archive rows and other input tables, then runs a query on them."""

    def write_inputs_and_run(query, rows=(), tables=None, **options):
        for table_name, table_rows in {"readings_raw": rows, **(tables or {})}.items():
            append_input_file(tmp_path, table_name, table_rows)
        return query(spark, str(tmp_path), **options)

    return write_inputs_and_run


def make_archived_message(arrival_hour, *reading_args, **reading_kwargs):
    return make_archive_row(*reading_args, **reading_kwargs) | {
        "arrived_at": make_timestamp(arrival_hour)
    }


def make_complete_hour_readings(hour, pm25, station="Alder"):
    """Build readings for enough pollutants to compute an AQI. CO and PM10 are too low to determine it or be flagged as stuck."""
    return [
        make_archive_row(make_timestamp(hour), value, pollutant, station)
        for pollutant, value in (("PM2.5", pm25), ("CO", 5), ("PM10", 9))
    ]


def corrupt_day_partition(lake, day):
    """Corrupt a day partition's Parquet files so that any query reading them fails."""
    files = list(Path(lake.root).glob(f"*/commit=*/day={day}/*.parquet"))
    assert files
    for file in files:
        file.write_text("spoilt")


def test_trusted_aqi_requires_sixteen_hours_and_excludes_spikes(ask):
    rows = [
        row
        for hour in range(16)
        for row in make_complete_hour_readings(hour, 30 + hour)
    ]
    rows += [
        *make_complete_hour_readings(16, 400),
        make_archive_row(make_timestamp(16), 2, "NO2"),
    ]
    result = collect_tuples(
        ask(audits.trusted_aqi, rows),
        "hour_ts",
        "published_aqi",
        "trusted_aqi",
        "withheld_reason",
    )
    assert result[14] == (make_timestamp(14), 44, None, "fewer than 16 of 24 hours")
    assert result[15:] == [
        (make_timestamp(15), 45, 45, None),
        (make_timestamp(16), 400, 9, None),
    ]


def test_reading_is_late_when_at_least_thirty_minutes_behind_earlier_arrival(ask):
    rows = [
        make_archived_message(11, make_timestamp(10), 1),
        make_archived_message(11, make_timestamp(1), 1),
        make_archived_message(12, make_timestamp(9, 30), 1),
        make_archived_message(12, make_timestamp(9, 30, 1), 1),
    ]
    assert collect_tuples(
        ask(audits.late_readings, rows), "ts", "feed_clock", "minutes_behind"
    ) == [(make_timestamp(9, 30), make_timestamp(10), 30)]


def test_late_reading_is_dropped_only_from_windows_closed_before_arrival(ask):
    rows = [
        make_archived_message(3, make_timestamp(2, 30), "NA", station="Clock"),
        make_archived_message(4, make_timestamp(0, 30), 1),
    ]
    affected_windows = collect_tuples(
        ask(audits.completeness_late_loss, rows),
        "window_end",
        "hours_reported",
        "hours_on_time",
    )
    assert affected_windows == [(make_timestamp(1), 1, 0), (make_timestamp(2), 1, 0)]


def test_station_is_offline_after_six_full_hours_without_readings(ask):
    rows = [
        make_archive_row(make_timestamp(0), 1, station="Gone"),
        *make_complete_hour_readings(5, 10),
        *make_complete_hour_readings(6, 300),
    ]
    assert collect_tuples(ask(health.network_health_hourly, rows)) == [
        (make_timestamp(1), 1, 1, 0, 0, 0, 0),
        (make_timestamp(6), 2, 1, 1, 0, 0, 0),
        (make_timestamp(7), 2, 1, 1, 1, 0, 1),
    ]


def test_uptime_is_measured_to_latest_feed_event_and_longest_gap_can_span_midnight(ask):
    rows = [
        *make_complete_hour_readings(22, 10),
        make_archive_row(make_timestamp(22, 30), 200),
        make_archive_row(make_timestamp(26), 1),
        make_archive_row(make_timestamp(29), 1, station="Clock"),
    ]
    assert collect_tuples(ask(health.station_scorecard, rows))[0] == (
        "Alder",
        make_timestamp(22),
        make_timestamp(26),
        3,
        1,
        210,
        25.0,
        0,
        1,
    )


def test_jump_threshold_is_five_times_typical_change_excluding_outlier(ask):
    rows = [
        make_archive_row(make_timestamp(hour), 10 + 2 * (hour % 2))
        for hour in range(41)
    ] + [make_archive_row(make_timestamp(41), 410)]
    assert collect_tuples(ask(learning.jump_threshold_fit, rows)) == [
        ("PM2.5", 41, 40, 2, pytest.approx(10), 1)
    ]


def test_every_sensor_day_has_score_or_unscored_reason(ask):
    rows = [
        make_archive_row(make_timestamp(hour - 5), 50 + hour % 3)
        for hour in range(3 * 24 + 2)
    ] + [make_archive_row(make_timestamp(4 * 24 - 6), 50)]
    rows.append(make_archive_row(make_timestamp(4 * 24 - 5), 400))
    sensor_days = collect_tuples(
        ask(learning.sensor_anomaly_scores, rows),
        "local_day",
        "hours",
        "unscored_reason",
        "anomalous",
    )
    assert sensor_days == [
        (date(2025, 11, 3), 24, anomalies.TOO_LITTLE_HISTORY, None),
        (date(2025, 11, 4), 24, anomalies.TOO_LITTLE_HISTORY, None),
        (date(2025, 11, 5), 24, None, False),
        (date(2025, 11, 6), 3, anomalies.TOO_FEW_HOURS, None),
        (date(2025, 11, 7), 0, anomalies.TOO_FEW_HOURS, None),
    ]


def test_revision_log_includes_only_arrivals_that_change_aqi_result(ask):
    readings = [
        ("PM2.5", 40),
        ("BENZENE", 1),
        ("BENZENE", 2),
        ("CO", 10),
        ("NO2", 20),
        ("CO", 60),
        ("CO", 5),
    ]
    rows = [
        make_archived_message(arrival_hour, make_timestamp(0), value, pollutant)
        for arrival_hour, (pollutant, value) in enumerate(readings, 1)
    ]
    assert collect_tuples(
        ask(audits.aqi_revision_log, rows).drop(
            "station", "hour_ts", "category", "insufficient_reason"
        )
    ) == [
        (1, make_timestamp(1), make_timestamp(4), 1, None, None),
        (2, make_timestamp(4), make_timestamp(6), 3, 40, "PM2.5"),
        (3, make_timestamp(6), None, 4, 60, "CO"),
    ]


def test_longer_poll_interval_misses_short_lived_readings_and_delays_others(ask):
    stations_by_minute = {10: ["brief", "lasting"], 20: ["lasting"], 30: ["lasting"]}
    pages = [
        (
            minute,
            minute,
            make_timestamp(0, minute),
            0,
            2,
            [make_record(station=station) for station in stations],
        )
        for minute, stations in stations_by_minute.items()
    ]
    assert collect_tuples(
        ask(
            feed.poll_interval_loss,
            tables={"feed_pages": pages},
            intervals=[10, 30, 60],
        )
    ) == [
        (10, 2, 2, 0, 0.0, 0.0, 0.0),
        (30, 2, 1, 1, 50.0, 20.0, 20.0),
        (60, 2, 0, 2, 100.0, None, None),
    ]


@pytest.mark.parametrize("query", [dashboard.station_history, dashboard.jump_history])
def test_history_rows_are_contiguous_per_request_and_sorted_by_time(
    spark, awkward_data, query
):
    rows = collect_dicts(query(spark, awkward_data))
    get_request_id = itemgetter("request_id")
    sort_keys_per_request = [
        [(row["hour_ts"], row.get("pollutant")) for row in group]
        for _, group in groupby(rows, get_request_id)
    ]
    assert len(sort_keys_per_request) == len(
        set(map(get_request_id, rows))
    ) > 1 and all(keys == sorted(keys) for keys in sort_keys_per_request)


def test_history_response_is_single_json_document_with_sorted_rows(ask, tmp_path):
    rows = [
        make_archive_row(make_timestamp(1), 7),
        make_archive_row(make_timestamp(1), 3, "CO"),
        make_archive_row(make_timestamp(0), 5),
    ]
    requests = {
        "history_requests": [
            (1, make_timestamp(2), "jumps", "Alder", None),
            (2, make_timestamp(2), "jumps", "Nowhere", 5),
        ]
    }
    result_df = ask(
        dashboard.history_responses, rows, requests, folder=str(tmp_path / "out")
    )
    assert collect_tuples(result_df, "window_hours", "pollutants", "index_values") == [
        (48, ["PM2.5", "CO", "PM2.5"], [5, 3, 7])
    ]
    (line,) = "".join(
        file.read_text() for file in (tmp_path / "out").glob("*/part-*.json")
    ).splitlines()
    response = json.loads(line)["response"]
    assert (response["station"], response["hours"], response["rows"][0]["jump"]) == (
        "Alder",
        48,
        None,
    )
    assert response["rows"][2]["prev_hour_ts"] == "2025-11-03T00:00:00+00:00"
