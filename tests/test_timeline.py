"""Test time-bucketed windows and joins against plain Python loops over each key's full history."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from hazeline.operators import joins, timeline
from tests.support import make_timestamp, make_df, collect_tuples

SCHEMA = "key string, time timestamp, label int, amount bigint"


@pytest.fixture(scope="module")
def histories():
    rng = random.Random(5)
    rows_by_key = {}
    gaps_by_key = {
        "": (1, 59, 3600),
        "daily": (86_400, 3 * 86_400),
        "mixed": (1, 7200, 21_600, 21_601, 200_000),
    }
    for key, gaps in gaps_by_key.items():
        event_time, label, rows_by_key[key] = make_timestamp(), 0, []
        for _ in range(250):
            event_time += timedelta(seconds=rng.choice(gaps))
            label = rng.choice((0, 1, None)) if rng.random() < 0.2 else label
            rows_by_key[key].append((key, event_time, label, rng.randrange(100)))
    return rows_by_key


@pytest.fixture(scope="module")
def rows(spark, histories):
    return make_df(
        spark, SCHEMA, [row for history in histories.values() for row in history]
    )


def test_previous_row_is_found_across_any_number_of_days(rows, histories):
    expected = [
        (key, row[1], prev_row[1], prev_row[2])
        for key, history in histories.items()
        for prev_row, row in zip([(None,) * 4, *history], history)
    ]
    result_df = timeline.with_previous(rows, ["key"], "time", ["time", "label"])
    assert (
        collect_tuples(result_df, "key", "time", "prev_time", "prev_label") == expected
    )


@pytest.mark.parametrize("include_start", [True, False])
def test_trailing_count(rows, histories, include_start):
    window_duration = timedelta(seconds=21_600 if include_start else 21_599)
    expected = [
        (
            key,
            row[1],
            sum(
                row[1] - window_duration <= other[1] <= row[1] and other[2] is not None
                for other in history
            ),
        )
        for key, history in histories.items()
        for row in history
    ]
    lookback = timeline.LookbackWindow(["key"], "time", 21_600)
    counts_df = lookback.sliced(rows).withColumn(
        "n", lookback.trailing_count(F.col("label"), include_start)
    )
    assert collect_tuples(lookback.unsliced(counts_df), "key", "time", "n") == expected


@pytest.mark.parametrize("max_gap", [None, 21_600, 86_400])
def test_runs_are_merged_across_day_boundaries(rows, histories, max_gap):
    expected = []
    for key, history in histories.items():
        runs = [[history[0]]]
        for prev_row, row in zip(history, history[1:]):
            if row[2] != prev_row[2] or (
                max_gap and (row[1] - prev_row[1]).total_seconds() > max_gap
            ):
                runs.append([])
            runs[-1].append(row)
        for run, next_start in zip(
            runs, [next_run[0][1] for next_run in runs[1:]] + [None]
        ):
            expected.append(
                (
                    key,
                    run[0][1],
                    run[-1][1],
                    run[0][2],
                    len(run),
                    sum(row[3] for row in run),
                    next_start,
                )
            )
    result_df = timeline.collapse_runs(
        rows, ["key"], "time", ["label"], {"amount": F.sum}, max_gap
    )
    assert (
        collect_tuples(
            result_df,
            "key",
            "run_start",
            "run_end",
            "label",
            "run_rows",
            "amount",
            "next_start",
        )
        == expected
    )


@pytest.mark.parametrize("tiers", [0, 1, 2])
def test_running_total_sums_preceding_rows(rows, histories, tiers):
    expected = [
        (key, row[1], sum(other[3] for other in history[:index]) if index else None)
        for key, history in histories.items()
        for index, row in enumerate(history)
    ]
    order_col = F.unix_millis("time") - int(make_timestamp(50).timestamp() * 1000)
    result_df = timeline.with_running_aggregate(
        rows, ["key"], order_col, F.sum, "amount", "before", tiers
    )
    assert collect_tuples(result_df, "key", "time", "before") == expected


def test_period_join_returns_all_matches_with_salted_buckets(spark, rows, histories):
    rng = random.Random(6)
    start_times = [rng.choice(histories[""][:20])[1] for _ in range(600)]
    requests = [
        (
            request_id,
            rng.choice(("", "", "", "mixed", None)),
            start,
            start + timedelta(hours=rng.choice((0, 1, 30))),
        )
        for request_id, start in enumerate(start_times)
    ]
    expected = [
        (request_id, row[1])
        for request_id, key, after, until in requests
        for row in histories.get(key, [])
        if after < row[1] <= until
    ]
    requests_df = make_df(
        spark,
        "request_id bigint, key string, after timestamp, until timestamp",
        requests,
    )
    assert (
        collect_tuples(
            joins.period_join(requests_df, rows, "key", "time"), "request_id", "time"
        )
        == expected
    )


def test_interval_join_matches_short_and_long_intervals_without_duplicates(
    spark, histories
):
    timestamps = [row[1] for row in histories[""]]
    intervals = [
        ("", start, end, interval_id)
        for interval_id, (start, end) in enumerate(zip(timestamps, timestamps[1:]))
        if interval_id % 5
    ]
    events = [
        ("", timestamp + timedelta(seconds=offset))
        for timestamp in timestamps
        for offset in (-0.25, 0, 0.5)
    ]
    expected = [
        (event_time, interval_id)
        for _, event_time in events
        for _, start, end, interval_id in intervals
        if start <= event_time < end
    ]
    result_df = joins.interval_join(
        make_df(spark, "key string, time timestamp", events),
        make_df(
            spark,
            "key string, valid_from timestamp, valid_to timestamp, number int",
            intervals,
        ),
        "key",
        "time",
    )
    assert collect_tuples(result_df, "time", "number") == expected
