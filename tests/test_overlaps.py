"""Test overlap aggregates against a nested-loop reference, and stall overlaps across runs."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.awkward import minute
from tests.helpers import task_metrics
from tuneprep.operators.overlaps import aggregate_overlaps
from tuneprep.operators.sessions import compute_stall_overlaps
from tuneprep.plans import runs

SPAN_SCHEMA = "key string, start timestamp_ntz, end timestamp_ntz"
BOUND_COLUMNS = "start", "end"


def make_random_spans(seed, n):
    """Generate spans, including adjacent, duplicate, empty, reversed and open-ended ones, and null keys or starts."""
    rng = random.Random(seed)
    times = [
        None,
        *(
            minute(10 * step) + timedelta(microseconds=offset)
            for step in range(12)
            for offset in (0, 1)
        ),
    ]
    spans = [
        (rng.choice(["a", "a", "a", "b", None]), rng.choice(times), rng.choice(times))
        for _ in range(n)
    ]
    return spans + spans[::7]


def reference_overlaps(span, intervals, match_on_key):
    key, start, end = span
    if None in (start, end) or end <= start:
        return None, None
    bounded_intervals = [
        (other_key, lower, upper or datetime.max)
        for other_key, lower, upper in intervals
        if lower
    ]
    overlaps = [
        min(end, upper) - max(start, lower)
        for other_key, lower, upper in bounded_intervals
        if lower <= upper
        and lower < end
        and upper > start
        and (not match_on_key or (other_key is not None and other_key == key))
    ]
    return len(overlaps), sum(overlaps, timedelta()) // timedelta(microseconds=1)


@pytest.mark.parametrize(
    ("by", "n_intervals"), [(["key"], 300), ([], 60), (["key"], 0)]
)
def test_overlap_totals_match_nested_loop_reference(spark, by, n_intervals):
    spans = make_random_spans(1, 400)
    intervals = make_random_spans(2, n_intervals)
    actual_df = aggregate_overlaps(
        *(spark.createDataFrame(rows, SPAN_SCHEMA) for rows in (spans, intervals)),
        BOUND_COLUMNS,
        BOUND_COLUMNS,
        by,
    )
    expected = [(*span, *reference_overlaps(span, intervals, by)) for span in spans]
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)


def test_mutually_overlapping_intervals_avoid_join_explosion_and_skew(spark):
    n, origin = 20_000, "timestamp_ntz'2025-03-09'"
    bound_exprs = (
        f"timestampadd(SECOND, id + {offset}, {origin}) AS {name}"
        for offset, name in zip((0, n), BOUND_COLUMNS)
    )
    spans_df = spark.range(n).selectExpr(
        "id", *bound_exprs, "'replaced' AS n_overlapping"
    )
    distance_sum_expr = f"(id * (id + 1) + ({n} - id) * ({n} - id - 1)) / 2"
    with task_metrics(spark) as tasks:
        actual_df = aggregate_overlaps(spans_df, spans_df, BOUND_COLUMNS, BOUND_COLUMNS)
        assert (
            actual_df.where(
                f"n_overlapping = {n} AND overlap_micros / 1e6 = {n * n} - {distance_sum_expr}"
            ).count()
            == n
        )
    assert max(task.shuffled for task in tasks) < 0.6 * n
    assert sum(task.shuffled for task in tasks) < 12 * n


def compute_shared_stalls(spark, active_spans, planned_steps):
    """Compute stall overlaps from each run's active spans, given in minutes, assuming one step per minute."""
    sessions_df = spark.createDataFrame(
        [
            (run_id, *map(minute, span), *map(int, span))
            for run_id, spans in active_spans.items()
            for span in spans
        ],
        "run_id long, started_at timestamp_ntz, ended_at timestamp_ntz, min_step int, max_step int",
    )
    planned_df = spark.createDataFrame(
        planned_steps.items(), "run_id long, planned_steps int"
    )
    return sorted(
        compute_stall_overlaps(sessions_df, planned_df).drop("stall_seconds").collect()
    )


def test_distinguishes_outage_from_single_run_stall(spark):
    active_spans = {
        1: [(0, 100), (200, 300), (340, 500)],
        2: [(0, 90), (200, 500)],
        3: [(50, 120), (180, 400)],
        4: [(0, 9)],
    }
    assert compute_shared_stalls(
        spark, active_spans, {1: 500, 2: 500, 3: 500, 4: 9}
    ) == [
        (1, minute(100), minute(200), 2, 2, 0.4, 1.6, True),
        (1, minute(300), minute(340), 2, 0, 2, 0, False),
        (2, minute(90), minute(200), 3, 2, 60 / 110, 160 / 110, True),
        (3, minute(120), minute(180), 0, 2, 0, 2, True),
        (3, minute(400), None, 2, 0, 2, 0, False),
    ]


def test_tie_between_stalled_and_active_runs_is_not_an_outage_at_any_duration(spark):
    rng = random.Random(3)
    intermittent = [(100 * i, 100 * i + 80 * rng.random()) for i in range(1, 60)]
    stalled = [(0, 1), (9000, 9001)]
    active = [(0, 9001)]
    actual = compute_shared_stalls(
        spark, dict(enumerate([intermittent, stalled, stalled, active, active])), {0: 0}
    )
    assert [row[3:] for row in actual if row.run_id == 0] == [(2, 2, 2, 2, False)] * 58


def test_empty_log_has_no_stalls(spark, empty_dir):
    assert runs.shared_stalls(spark, empty_dir).isEmpty()
