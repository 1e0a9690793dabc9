"""Tests for jobs that derive rows from a table while another job writes to it concurrently."""

import pytest
from hazeline.sources.keyed_table import ConcurrentWriteError, KeyedTable, TableSpec
from tests.support import (
    READINGS_SCHEMA,
    make_timestamp,
    make_df,
    make_reading,
    collect_tuples,
)

VALUES_SCHEMA = "station string, pollutant string, hour_ts timestamp, idx double"


@pytest.fixture
def after_first(monkeypatch):
    """Provide a hook that runs a concurrent job once, right after the next call to a ``KeyedTable`` method."""

    def install_hook(method_name, concurrent_job):
        original_method = getattr(KeyedTable, method_name)

        def wrapper(table, rows):
            monkeypatch.setattr(KeyedTable, method_name, original_method)
            result = original_method(table, rows)
            concurrent_job()
            return result

        monkeypatch.setattr(KeyedTable, method_name, wrapper)

    return install_hook


def create_single_reading_df(spark, pollutant):
    return make_df(
        spark,
        READINGS_SCHEMA,
        [make_reading(make_timestamp(0), 40, pollutant=pollutant)],
    )


def test_concurrent_insert_after_existence_check_does_not_duplicate_key(
    spark, tmp_path, after_first
):
    table = KeyedTable(
        spark,
        str(tmp_path / "names"),
        TableSpec("name string", ["name"], insert_only=True),
    )
    df = make_df(spark, "name string", [("Alder",)])
    after_first("absent", lambda: table.insert_if_absent(df))
    with pytest.raises(ConcurrentWriteError):
        table.insert_if_absent(df)
    assert collect_tuples(table.read(), "name") == [("Alder",)]
