"""Test as-of and interval joins against nested-loop reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from tests.awkward import minute
from tests.helpers import task_metrics
from tuneprep.functions.times import micros
from tuneprep.operators.losses import match_predictions_to_checkpoints
from tuneprep.operators.time_joins import as_of_join, interval_join
from tuneprep.sources.tables import SCHEMAS

ROWS = "row long, key string, time timestamp_ntz"
EVENTS = "event long, key string, happened timestamp_ntz"


def make_random_rows(seed, n, keys):
    rng = random.Random(seed)
    times = [
        None,
        *(
            minute(3 * step) + timedelta(microseconds=offset)
            for step in range(40)
            for offset in (0, 1)
        ),
    ]
    return [(row_id, rng.choice(keys), rng.choice(times)) for row_id in range(n)]


@pytest.mark.parametrize(
    ("direction", "tolerance", "n_events"),
    [
        ("backward", None, 8),
        ("backward", timedelta(minutes=3), 300),
        ("forward", None, 40),
        ("backward", None, 0),
    ],
)
def test_as_of_join_matches_nested_loop_reference(
    spark, direction, tolerance, n_events
):
    rows = make_random_rows(1, 400, ["a"] * 6 + ["b", "c", None])
    events = make_random_rows(2, n_events, ["a", "a", "b", "d", None])
    rows += rows[:30]
    sign = 1 if direction == "backward" else -1
    expected = []
    for row in rows:
        candidates = [
            (sign * (event_time - row[2]), event_id, event_time)
            for event_id, key, event_time in events
            if None not in (key, event_time, row[2]) and key == row[1]
        ]
        matches = [
            candidate
            for candidate in candidates
            if timedelta(0) <= -candidate[0] <= (tolerance or timedelta.max)
        ]
        expected.append((*row, *max(matches, default=[None] * 3)[1:]))

    input_dfs = spark.createDataFrame(rows, ROWS), spark.createDataFrame(events, EVENTS)
    joined_df = as_of_join(
        *input_dfs, ["key"], "time", "happened", ["event"], direction, tolerance
    )
    assert Counter(map(tuple, joined_df.collect())) == Counter(expected)


@pytest.mark.parametrize(
    "minutes", ["id div 100", "250"], ids=["spread out", "one instant"]
)
def test_as_of_join_distributes_hot_key_across_tasks(spark, minutes):
    start = "timestamp_ntz'2025-03-09'"
    rows_df = spark.range(40_000).selectExpr(
        "id", "1 AS key", f"timestampadd(MINUTE, {minutes}, {start}) AS time"
    )
    events_df = spark.range(2).selectExpr(
        "id AS event", "1 AS key", f"timestampadd(MINUTE, 300 * id, {start}) AS since"
    )
    joined_df = as_of_join(rows_df, events_df, ["key"], "time", "since")
    with task_metrics(spark) as tasks:
        assert joined_df.where(f"event = ({minutes}) div 300").count() == 40_000
    top_shuffle_counts = sorted(task.shuffled for task in tasks)[-8:]
    assert 4000 < top_shuffle_counts[0] <= top_shuffle_counts[-1] < 6000


def test_interval_join_handles_inclusive_bounds_and_open_ends(spark):
    rows = make_random_rows(3, 300, ["a", "b"])
    spans = [
        ("a", minute(3), minute(30)),
        ("a", minute(33), minute(33)),
        ("a", minute(90), None),
    ]
    expected = []
    for row_id, key, time in rows:
        matches = [
            (start, end)
            for span_key, start, end in spans
            if time and span_key == key and start <= time <= (end or time)
        ]
        expected.append((row_id, key, time, *max(matches, default=[None] * 2)))
    intervals_df = spark.createDataFrame(
        spans, "key string, start timestamp_ntz, end timestamp_ntz"
    )
    joined_df = interval_join(
        spark.createDataFrame(rows, ROWS), intervals_df, ["key"], "time", "start", "end"
    )
    assert Counter(map(tuple, joined_df.collect())) == Counter(expected)


def test_as_of_join_rejects_column_collisions_and_invalid_direction(spark):
    df = spark.createDataFrame([], ROWS)
    with pytest.raises(ValueError, match="'row', 'time'"):
        as_of_join(df, df, ["key"], "time", "time")
    with pytest.raises(ValueError, match="direction"):
        as_of_join(df, df, ["key"], "time", "time", direction="nearest")


def test_micros_ignores_time_zone_and_supports_full_datetime_range(spark):
    times = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        minute(45),
        datetime.max,
    ]
    actual = (
        spark.range(1)
        .select(*(micros(lit(str(time)).cast("timestamp_ntz")) for time in times))
        .first()
    )
    assert list(actual) == [
        (time - datetime(1970, 1, 1)) // timedelta(microseconds=1) for time in times
    ]


def test_resaved_checkpoint_takes_effect_at_new_save_time(spark):
    validation_passes = [
        (1000, 8.0, 0),
        (2000, 6.0, 10),
        (1000, 2.0, 20),
        (3000, None, 30),
        (2500, 1.0, 30),
    ]
    records = [
        (record_id, 1, "validation", step, 7, loss, 2, minute(offset))
        for record_id, (step, loss, offset) in enumerate(validation_passes)
    ]
    predictions = [
        (offset, 1, 5, None, minute(offset)) for offset in (9, 10, 19, 20, 20, 500)
    ]
    input_dfs = map(
        spark.createDataFrame,
        (predictions, records),
        (SCHEMAS["run_predictions"], SCHEMAS["loss_records"]),
    )
    assert sorted(
        match_predictions_to_checkpoints(*input_dfs)
        .drop("run_id", "example_id")
        .collect()
    ) == [
        (9, None, None, None),
        (10, 2000, minute(10), 3.0),
        (19, 2000, minute(10), 3.0),
        (20, 1000, minute(20), 1.0),
        (500, 3000, minute(30), None),
    ]
