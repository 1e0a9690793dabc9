"""Test data builders and result assertion helpers. All stations and readings are synthetic."""

import itertools
import json
import os
import time
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.sources.schemas import INPUT_SCHEMAS

START = datetime(2025, 11, 3, tzinfo=timezone.utc)
READINGS_SCHEMA = (
    "message_id bigint, arrived_at timestamp, station string, pollutant string, city string, state string, "
    "latitude double, longitude double, idx double, ts timestamp"
)
VALUES_SCHEMA = "station string, pollutant string, hour_ts timestamp, idx double"

_id_counter = itertools.count(1)


def make_timestamp(hours=0, minutes=0, seconds=0):
    """Return a timestamp at the given offset from ``START``, a fixed UTC midnight."""
    return START + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def _to_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dictionaries."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def collect_dicts(df):
    return df.toArrow().to_pylist()


def _sort_key(row):
    non_float_key = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_key), [
        round(value + 1e-7, 5)
        for value in row
        if isinstance(value, float) and value == value
    ]


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples, sorted in ascending order."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in collect_dicts(
            selected_df.coalesce(1).sortWithinPartitions(*selected_df.columns)
        )
    ]


def evaluate(spark, column_fn, data_type, inputs):
    """Apply ``column_fn`` to a column ``x`` holding the inputs and return the results in input order."""
    input_df = make_df(spark, f"position int, x {data_type}", list(enumerate(inputs)))
    return [
        value
        for _, value in collect_tuples(
            input_df.withColumn("y", column_fn("x")), "position", "y"
        )
    ]


def make_reading(ts, idx, pollutant="PM2.5", station="Alder", **overrides):
    """Build a clean reading. The arrival time increases with each call unless overridden."""
    message_id = next(_id_counter)
    location = {
        "city": "Oakford",
        "state": "Westmark",
        "latitude": 10.0,
        "longitude": 20.0,
    }
    arrival = {
        "message_id": message_id,
        "arrived_at": make_timestamp(1000, seconds=message_id),
    }
    return {
        **arrival,
        **location,
        "station": station,
        "pollutant": pollutant,
        "idx": idx,
        "ts": ts,
        **overrides,
    }


def make_record(**overrides):
    """A feed record with nothing wrong, but for the changes."""
    location = {
        "city": "Oakford",
        "state": "Westmark",
        "latitude": "10.25",
        "longitude": "20.5",
    }
    values = {
        "min_value": "30",
        "max_value": "90",
        "avg_value": "55",
        "last_update": "03-11-2025 06:00:00",
    }
    return {
        "station": "Alder",
        "pollutant_id": "PM2.5",
        **location,
        **values,
        **overrides,
    }


def make_envelope(
    event_time="2025-11-03T00:30:00+00:00",
    ingested_at="2025-11-03T01:30:02.5+00:00",
    **overrides,
):
    header = {
        "schema_version": 1,
        "source": "feed.example",
        "ingested_at": ingested_at,
        "event_time": event_time,
    }
    return {**header, "raw": make_record(**overrides)}


def make_log_row(payload, **overrides):
    """Build a JSON log row. A dictionary payload is serialised to JSON; any other is used as is."""
    message_id = next(_id_counter)
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "message_id": message_id,
        "arrived_at": make_timestamp(1000, seconds=message_id),
        "msg_key": "",
        "payload": text,
        **overrides,
    }


def make_archive_row(ts, value, pollutant="PM2.5", station="Alder"):
    """Build a decoded archive row."""
    envelope = make_envelope(
        ts.isoformat(), station=station, pollutant_id=pollutant, avg_value=str(value)
    )
    return {**make_log_row(None), **envelope}


def append_input_file(data_dir, table_name, rows):
    """Append a Parquet file to an input table, with a later modification time than all existing files."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    temp_path = table_dir / f"_part-{part_number}"
    pq.write_table(_to_arrow_table(INPUT_SCHEMAS[table_name], rows), temp_path)
    os.utime(temp_path, (time.time() + part_number, time.time() + part_number))
    temp_path.rename(table_dir / f"part-{part_number}.parquet")


def run_sql(sql, data_dir):
    """Run a query over the input tables in DuckDB and return its column names and rows."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    relation = connection.sql(sql)
    rows = [
        tuple(
            value.replace(tzinfo=timezone.utc) if isinstance(value, datetime) else value
            for value in row
        )
        for row in relation.fetchall()
    ]
    return list(relation.columns), rows


def _approx_if_float(value):
    return (
        pytest.approx(value, abs=1e-5, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def assert_same_rows(actual, expected):
    """Assert that the rows match, including duplicates, in any order and within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if actual_row != expected_row:
            assert list(actual_row) == [
                _approx_if_float(value) for value in expected_row
            ]


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same columns and rows as the SQL query, and return the row count."""
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows([tuple(row.values()) for row in collect_dicts(df)], expected)
    return len(expected)


def physical_plan(df, mode="simple"):
    """Return the ``explain`` output. Once ``df`` has been collected, this is the final executed plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )
