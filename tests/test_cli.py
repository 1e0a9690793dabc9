"""Tests for the CLI, including an end-to-end run from landed polls to a published table."""

import json

import pytest

from hazeline.cli import build_parser, main
from hazeline.plans.catalog import all_queries
from tests.support import make_timestamp, make_record, collect_tuples


def test_every_query_parses_with_default_options():
    parser = build_parser()
    for name, query in all_queries().items():
        assert parser.parse_args(["query", name, "--data", "somewhere"]).query is query


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "station_aqi_hourly" in capsys.readouterr().out


def test_query_accepts_parameters_as_options(spark, awkward_data, tmp_path):
    output = str(tmp_path / "result")
    main(
        [
            "query",
            "flat_run_floor",
            "--data",
            awkward_data,
            "--floors",
            "5",
            "400",
            "--output",
            output,
        ]
    )
    assert collect_tuples(
        spark.read.parquet(output).select("floor_idx").distinct()
    ) == [(5,), (400,)]


def test_landed_polls_are_published_to_serving_lake(spark, tmp_path, capsys):
    poll_dir = tmp_path / "landed" / str(int(make_timestamp(1).timestamp()))
    poll_dir.mkdir(parents=True)
    (poll_dir / "0.json").write_text(
        json.dumps(
            {
                "records": [
                    make_record(pollutant_id=name) for name in ("PM10", "NO2", "CO")
                ]
            }
        )
    )
    lake = str(tmp_path / "lake")
    serving = str(tmp_path / "serving")
    main(["feed", "--lake", lake, "--landed", str(poll_dir.parent), "--once"])
    main(["stream", "aqi", "--lake", lake, "--once"])
    main(["publish", "--lake", lake, "--serving", serving, "--once"])
    main(["compact", "--lake", lake, "--serving", serving])
    main(
        [
            "query",
            "feed_health",
            "--data",
            "unused",
            "--lake",
            serving,
            "--as-of",
            "2025-11-03T01:15:00",
        ]
    )
    assert "|45|fresh|1|1|" in capsys.readouterr().out.replace(" ", "")
