"""Tests for landed JSON readers, Kafka record conversion and the shared checkpoint directory."""

import json
from types import SimpleNamespace

import pytest

from hazeline import session
from hazeline.operators.feed import compute_poll_totals, explode_snapshot_records
from hazeline.sources import kafka, landing
from hazeline.sources.schemas import INPUT_SCHEMAS, RECORD_FIELDS
from tests.support import (
    make_timestamp,
    collect_dicts,
    make_df,
    make_record,
    collect_tuples,
)


def test_parses_landed_responses_and_fails_poll_with_malformed_page(spark, tmp_path):
    valid_poll_id, failed_poll_id = (
        int(make_timestamp(hour).timestamp()) for hour in (1, 2)
    )
    response = json.dumps(
        {
            "total": 2,
            "other": 1,
            "records": [make_record(), make_record(avg_value=None)],
        },
        indent=1,
    )
    # The last response is deliberately truncated.
    landed_files = [
        (valid_poll_id, 0, response),
        (valid_poll_id, 25, '{"records": []}'),
        (failed_poll_id, 0, response),
        (failed_poll_id, 25, response[:-3]),
    ]
    for poll_id, offset, text in landed_files:
        (tmp_path / str(poll_id)).mkdir(exist_ok=True)
        (tmp_path / str(poll_id) / f"{offset}.json").write_text(text)
    pages_df = landing.feed_pages(spark, str(tmp_path))
    assert pages_df.dtypes == make_df(spark, INPUT_SCHEMAS["feed_pages"], []).dtypes
    assert collect_tuples(compute_poll_totals(pages_df)) == [
        (valid_poll_id, make_timestamp(1), 2, False, 2),
        (failed_poll_id, make_timestamp(2), 2, True, 0),
    ]
    assert collect_dicts(
        explode_snapshot_records(pages_df).orderBy("record_no").select(*RECORD_FIELDS)
    ) == [make_record(), make_record(avg_value=None)]


def test_parses_directory_responses_into_locations(spark, tmp_path):
    sensors = [{"parameter": {"name": "pm25", "units": "ug/m3"}}]
    results = [
        {
            "id": 1,
            "coordinates": {"latitude": 1},
            "sensors": sensors,
            "datetimeLast": {"utc": "then"},
        },
        {"id": 2, "name": "Rooftop", "datetimeLast": "now"},
        {"id": 3, "datetimeLast": None},
    ]
    (tmp_path / "page.json").write_text(
        json.dumps({"meta": {}, "results": results}, indent=1)
    )
    locations_df = landing.directory_locations(spark, str(tmp_path))
    assert (
        locations_df.dtypes
        == make_df(spark, INPUT_SCHEMAS["directory_locations"], []).dtypes
    )
    assert collect_tuples(
        locations_df, "location_id", "coordinates.latitude", "sensors", "datetime_last"
    ) == [
        (1, 1.0, sensors, "then"),
        (2, None, None, "now"),
        (3, None, None, None),
    ]


def test_kafka_records_round_trip_through_log(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records = [
        ("\u00e9".encode(), b"first", 0, 7, make_timestamp(0)),
        (None, None, 1, 7, make_timestamp(0)),
        (b"", b"third", 0, 8, make_timestamp(1)),
    ]
    log_df = kafka.records_to_log(make_df(spark, schema, records[::-1]))
    assert len(set(collect_tuples(log_df, "message_id"))) == 3
    assert collect_tuples(kafka.log_to_records(log_df)) == [
        (None, None),
        ("", "third"),
        ("\u00e9", "first"),
    ]


def test_station_messages_stay_ordered_in_single_partition(spark):
    rows = [
        (
            message_id,
            make_timestamp(0, message_id // 9),
            f"s{message_id % 4}",
            str(message_id),
        )
        for message_id in range(80)
    ]
    records_df = kafka.log_to_records(
        make_df(spark, INPUT_SCHEMAS["topic_messages"], rows[::-1]).repartition(5)
    )
    records = collect_dicts(records_df.selectExpr("*", "spark_partition_id() AS task"))
    for station in range(4):
        station_records = [
            record for record in records if record["key"] == f"s{station}"
        ]
        assert [int(record["value"]) for record in station_records] == list(
            range(station, 80, 4)
        )
        assert len({record["task"] for record in station_records}) == 1


def create_mock_session(master, checkpoint_dir):
    checkpoint_dir_calls = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dir_calls.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        ),
        checkpoint_dir_calls,
    )


def test_work_folders_are_under_configured_checkpoint_dir():
    cluster_session, checkpoint_dir_calls = create_mock_session(
        "yarn", "hdfs:///shared/"
    )
    assert session.new_work_folder(cluster_session, "merge").startswith(
        "hdfs:///shared/hazeline-merge-"
    )
    assert checkpoint_dir_calls == ["hdfs:///shared/"]


def test_checkpoint_dir_is_required_except_in_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(create_mock_session("yarn", None)[0])
    local_session, checkpoint_dir_calls = create_mock_session("local[2]", None)
    assert [session.get_shared_folder(local_session)] == checkpoint_dir_calls
