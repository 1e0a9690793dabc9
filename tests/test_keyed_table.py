"""Tests for keyed writes to lake tables."""

from dataclasses import replace
from datetime import datetime, timedelta, timezone
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hazeline.functions.times import timestamp_literal
from hazeline.session import run_concurrently
from hazeline.sources import keyed_table
from hazeline.sources.keyed_table import ConcurrentWriteError, KeyedTable, TableSpec
from tests.support import make_timestamp, make_df, physical_plan, collect_tuples

SCHEMA = "name string, moment timestamp, value int"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path / "a table"),
        TableSpec(SCHEMA, ("name", "moment"), "moment"),
    )


def rows(table, *values):
    return make_df(table.spark, SCHEMA, values)


def collect_rows(df):
    return collect_tuples(df, "name", "moment", "value")


def test_upsert_replaces_by_key_and_sets_updated_at_only_on_written_rows(table):
    assert collect_rows(table.read()) == []
    table.upsert(rows(table, ("a", make_timestamp(0), 1), ("b", make_timestamp(30), 2)))
    before_df = table.read()
    table.upsert(
        rows(table, ("b", make_timestamp(30), None), ("c", make_timestamp(0), 3))
    )
    table.upsert(rows(table))
    assert collect_rows(table.read()) == [
        ("a", make_timestamp(0), 1),
        ("b", make_timestamp(30), None),
        ("c", make_timestamp(0), 3),
    ]
    old_updated_at, new_updated_at = (
        dict(collect_tuples(snapshot_df, "name", "updated_at"))
        for snapshot_df in (before_df, table.read())
    )
    assert (
        new_updated_at["a"]
        == old_updated_at["a"]
        == old_updated_at["b"]
        < new_updated_at["b"]
        == new_updated_at["c"]
    )


def test_insert_if_absent_keeps_existing_rows_and_treats_null_keys_as_equal(table):
    table.insert_if_absent(rows(table, ("a", make_timestamp(0), 1), (None, None, 2)))
    inserted_df = table.insert_if_absent(
        rows(table, ("a", make_timestamp(0), 8), (None, None, 9), ("a", None, 3))
    )
    assert collect_rows(inserted_df) == [("a", None, 3)]
    assert collect_rows(table.read()) == [
        (None, None, 2),
        ("a", None, 3),
        ("a", make_timestamp(0), 1),
    ]


def test_failed_write_leaves_table_unchanged(table):
    table.upsert(rows(table, ("a", make_timestamp(0), 1)))
    failing_df = (
        rows(table, ("a", make_timestamp(0), 2))
        .repartition(2)
        .withColumn("value", F.raise_error("disk on fire"))
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.upsert(failing_df)
    assert collect_rows(table.read()) == [("a", make_timestamp(0), 1)]


def test_read_ignores_commits_without_success_marker(table):
    table.upsert(rows(table, ("a", make_timestamp(0), 1)))
    table.upsert(rows(table, ("a", make_timestamp(0), 2), ("b", make_timestamp(0), 2)))
    max(Path(table.path).glob("commit=*/_SUCCESS")).unlink()
    table.upsert(rows(table, ("c", make_timestamp(0), 3)))
    assert collect_rows(table.read()) == [
        ("a", make_timestamp(0), 1),
        ("c", make_timestamp(0), 3),
    ]


def collect_streamed_rows(table, checkpoint_dir):
    streamed_rows = []
    writer = table.read_stream().writeStream.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(collect_rows(batch_df))
    )
    writer.option("checkpointLocation", str(checkpoint_dir)).trigger(
        availableNow=True
    ).start().awaitTermination()
    return streamed_rows


def test_stream_skips_staged_writes_and_commits_without_success_marker(table, tmp_path):
    table.upsert(rows(table, ("a", make_timestamp(0), 1)))
    table.upsert(rows(table, ("b", make_timestamp(0), 2)))
    max(Path(table.path).glob("commit=*/_SUCCESS")).unlink()
    table._stage(rows(table, ("c", make_timestamp(0), 3)))
    assert collect_streamed_rows(table, tmp_path / "progress") == [
        ("a", make_timestamp(0), 1)
    ]


def test_concurrent_upserts_all_commit(spark, table):
    records = [(name, make_timestamp(0), 1) for name in "abcd"]
    run_concurrently(
        spark, *(partial(table.upsert, rows(table, record)) for record in records)
    )
    assert collect_rows(table.read()) == records and not table.superseded_folders()


def test_commit_number_conflict_raises_and_leaves_table_unchanged(table, monkeypatch):
    table.upsert(rows(table, ("a", make_timestamp(0), 1)))
    monkeypatch.setattr(table, "_next_number", lambda: 0)
    with pytest.raises(ConcurrentWriteError):
        table.upsert(rows(table, ("b", make_timestamp(0), 2)))
    assert collect_rows(table.read()) == [("a", make_timestamp(0), 1)]


def test_concurrent_inserts_do_not_duplicate_keys(spark, table, monkeypatch):
    slow_writer, fast_writer = (
        KeyedTable(spark, table.path, replace(table.layout, insert_only=True))
        for _ in range(2)
    )

    def stage_after_concurrent_insert(df):
        fast_writer.insert_if_absent(df)
        return fast_writer._stage(df)

    monkeypatch.setattr(slow_writer, "_stage", stage_after_concurrent_insert)
    with pytest.raises(ConcurrentWriteError):
        slow_writer.insert_if_absent(rows(table, ("a", make_timestamp(0), 1)))
    assert collect_rows(slow_writer.read()) == [("a", make_timestamp(0), 1)]


def test_replace_drops_all_existing_rows(table):
    table.upsert(rows(table, ("a", make_timestamp(0), 1)))
    table.replace(rows(table, ("b", make_timestamp(0), 2)))
    assert collect_rows(table.read()) == [("b", make_timestamp(0), 2)]


def test_compaction_preserves_batch_and_stream_results(table, monkeypatch, tmp_path):
    monkeypatch.setattr(keyed_table, "FOLD_FACTOR", 2)
    records = [("abc"[i % 3], make_timestamp(0), i) for i in range(6)]
    for record in records:
        table.upsert(rows(table, record))
    assert collect_rows(table.read()) == records[3:]
    assert len(table.read().inputFiles()) == 3

    rows_before_compaction = collect_tuples(table.read())
    table.compact()
    assert collect_tuples(table.read()) == rows_before_compaction
    assert "Exchange" not in physical_plan(table.read())
    assert len(table.superseded_folders()) == len(list(Path(table.path).iterdir())) - 1

    assert collect_streamed_rows(table, tmp_path / "progress") == sorted(records)


def test_time_range_reads_prune_day_partitions(table):
    table.upsert(
        rows(
            table,
            *(("a", make_timestamp(hour), hour) for hour in (0, 23, 24, 25, 26, 90))
        )
    )
    between_df = table.read_between(
        timestamp_literal(make_timestamp(23)), timestamp_literal(make_timestamp(25))
    )
    alongside_df = table.read_alongside(
        rows(table, ("z", make_timestamp(24, 10), 0)), margin_hours=1
    )
    for result_df in (between_df, alongside_df):
        assert collect_tuples(result_df, "value") == [(23,), (24,), (25,)]
        assert "PartitionFilters: []" not in physical_plan(result_df)


def test_absent_excludes_existing_keys_when_batch_exceeds_max_listed_hours(
    table, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_LISTED_HOURS", 1)
    table.upsert(rows(table, *(("a", make_timestamp(hour), 1) for hour in range(3))))
    assert collect_rows(
        table.absent(
            rows(table, *(("a", make_timestamp(hour), 2) for hour in range(4)))
        )
    ) == [("a", make_timestamp(3), 2)]


def test_read_changes_includes_write_in_progress_at_cursor(table):
    ((updated_at,),) = collect_tuples(
        table.upsert(rows(table, ("a", make_timestamp(0), 1))), "updated_at"
    )
    assert collect_rows(table.read_changes(updated_at + timedelta(microseconds=1))) == [
        ("a", make_timestamp(0), 1)
    ]
    assert collect_rows(table.read_changes(datetime.now(timezone.utc))) == []
