"""Test streaming queries over multiple input batches, stopping and restarting for each batch."""

import json
from pathlib import Path

import pytest
from hazeline.operators.cleaning import clean_readings
from hazeline.operators.messages import select_archive_messages
from hazeline.plans import streams
from hazeline.sources.inputs import stream_input
from hazeline.sources.lake import (
    LATEST_BOARD,
    RAW_LOG,
)
from hazeline.streaming import ingest
from tests.support import (
    make_archive_row,
    make_timestamp,
    make_envelope,
    append_input_file,
    make_log_row,
    make_record,
    collect_tuples,
)


def create_readings_stream(lake, input_dir, files_per_batch=None):
    return clean_readings(
        select_archive_messages(
            stream_input(lake.spark, str(input_dir), "readings_raw", files_per_batch)
        )
    )


def make_heartbeat_message(event_time):
    """Build a message with no value from a separate station, used only to advance the feed's event time."""
    return make_archive_row(event_time, "NA", station="Clock")


def test_latest_board_upserts_same_or_newer_hours_and_ignores_older_hours(
    spark, lake, tmp_path
):
    def make_message(hour, station):
        return make_log_row(
            make_envelope(
                make_timestamp(hour).isoformat(), station=station, pollutant_id="NO2"
            )
        )

    append_input_file(
        tmp_path,
        "readings_raw",
        [
            make_archive_row(make_timestamp(5), 10, station=name)
            for name in ("newer", "older", "same", "silent")
        ],
    )
    append_input_file(
        tmp_path, "topic_messages", [make_message(6, "newer"), make_message(4, "older")]
    )
    streams.latest_board_stream(spark, str(tmp_path), lake)
    append_input_file(
        tmp_path,
        "topic_messages",
        [make_message(5, "same"), make_message(5, "newer"), make_message(1, "unseen")],
    )
    board_df = streams.latest_board_stream(spark, str(tmp_path), lake)
    assert collect_tuples(board_df, "station", "hour_ts", "pollutants_reporting") == [
        ("newer", make_timestamp(6), 1),
        ("older", make_timestamp(5), 1),
        ("same", make_timestamp(5), 2),
        ("silent", make_timestamp(5), 1),
        ("unseen", make_timestamp(1), 1),
    ]
    updated_at = dict(
        collect_tuples(lake.table(LATEST_BOARD).read(), "station", "updated_at")
    )
    assert (
        updated_at["older"]
        == updated_at["silent"]
        < updated_at["newer"]
        < updated_at["same"]
    )


@pytest.mark.parametrize("every_seconds", [None, 0])
def test_poll_is_not_published_when_failed_page_arrives_in_later_batch(
    spark, lake, tmp_path, every_seconds
):
    def make_page(poll_id, offset, records):
        return (
            poll_id << 50 | offset,
            poll_id,
            make_timestamp(0, poll_id),
            offset,
            2,
            records,
        )

    append_input_file(
        tmp_path,
        "feed_pages",
        [
            make_page(1, 0, [make_record(station="failed")]),
            make_page(2, 0, [make_record(station="a")]),
        ],
    )
    append_input_file(
        tmp_path,
        "feed_pages",
        [make_page(1, 1, None), make_page(2, 1, [make_record(station="b")])],
    )
    append_input_file(
        tmp_path,
        "feed_pages",
        [
            make_page(1, 2, [make_record(station="straggler")] * 2),
            make_page(3, 0, [make_record(station="c")] * 2),
        ],
    )
    query = ingest.start_feed_publisher(
        stream_input(spark, str(tmp_path), "feed_pages", 1), lake, every_seconds
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(lake.table(RAW_LOG).read(), "message_id", "msg_key") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_feed_to_dashboard_pipeline_is_idempotent(spark, lake, tmp_path):
    records = [
        make_record(pollutant_id=pollutant) for pollutant in ("PM10", "NO2", "CO")
    ]
    append_input_file(
        tmp_path, "feed_pages", [(1, 1, make_timestamp(1), 0, 3, records)]
    )
    for _ in range(2):
        dashboard_df = streams.feed_to_dashboard(spark, str(tmp_path), lake)
        assert collect_tuples(
            dashboard_df, "station", "hour_ts", "aqi", "hours_stored"
        ) == [("Alder", make_timestamp(0, 30), 55, 1)]
