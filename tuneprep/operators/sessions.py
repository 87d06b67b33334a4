"""Sessionize run logs by inactivity gap and detect the stalls between sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lag,
    lead,
    lit,
    session_window,
    try_divide,
    when,
)

from tuneprep.functions.numbers import floor_to_multiple
from tuneprep.functions.sql import aliased_exprs
from tuneprep.functions.times import (
    MICROS_PER_SECOND,
    event_time,
    micros,
    seconds_between,
)
from tuneprep.operators.dataset import select_split
from tuneprep.operators.losses import loss_aggregates
from tuneprep.operators.overlaps import aggregate_overlaps
from tuneprep.operators.time_joins import interval_join
from tuneprep.runtime import materialize, stage
from tuneprep.settings import TRAIN, require_positive

# Maximum inactivity gap within a session.
GAP_MINUTES = 10.0

SESSION_KEY = ("run_id", "started_at")
SESSION_RECORD = ("record_id", "run_id", "step", "logged_at")


def sessionize_records(
    records: DataFrame, gap_minutes: float = GAP_MINUTES
) -> DataFrame:
    """Deduplicate redelivered log records and return one row per run and session."""
    return merge_partial_sessions(
        build_partial_sessions(records.select(*SESSION_RECORD).distinct(), gap_minutes),
        gap_minutes,
    )


def build_partial_sessions(
    distinct_records: DataFrame, gap_minutes: float = GAP_MINUTES
) -> DataFrame:
    """Pre-aggregate records into partial sessions by run and time bucket.

    A bucket is too short to contain a stall, so its records belong to one session. After this step, a run's row count
    is bounded by its duration, regardless of log volume.
    """
    bucket = floor_to_multiple(micros("logged_at"), _gap_micros(gap_minutes)).alias(
        "slot"
    )
    session_cols = aliased_exprs(
        started_at="logged_at",
        ended_at="logged_at",
        n_records="1L",
        min_step="step",
        max_step="step",
    )
    return (
        distinct_records.select("run_id", bucket, *session_cols)
        .groupBy("run_id", "slot")
        .agg(*_session_merge_aggregates())
        .drop("slot")
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, gap_minutes: float = GAP_MINUTES
) -> DataFrame:
    """Merge partial or existing sessions that overlap or are at most the gap apart, and add ``stall_seconds``."""
    window_micros = micros("ended_at") - micros("started_at") + _gap_micros(gap_minutes)
    window_input = partial_sessions.withColumns(
        {
            "start": event_time("started_at"),
            "reach": concat(window_micros, lit(" microseconds")),
        }
    )
    sessions = (
        window_input.groupBy("run_id", session_window("start", col("reach")))
        .agg(*_session_merge_aggregates())
        .drop("session_window")
    )
    previous_end = lag("ended_at").over(
        Window.partitionBy("run_id").orderBy("started_at")
    )
    return sessions.withColumn(
        "stall_seconds", seconds_between(previous_end, "started_at")
    )


def find_stalls(
    sessions: DataFrame, runs: DataFrame, gap_minutes: float = GAP_MINUTES
) -> DataFrame:
    """Return one row per stall with its start and end, the last step before it, and the ``steps_redone`` after it.

    A run is still stalled if it has not reached its ``planned_steps`` and its last session ended more than the gap
    before the latest record of any run. An ongoing stall has a null ``resumed_at`` and is measured up to that record.
    """
    sessions = materialize(sessions)
    run_window = Window.partitionBy("run_id").orderBy("started_at")
    latest_micros = lit(sessions.agg(F.max(micros("ended_at"))).first()[0]).cast("long")
    gaps = sessions.select(
        "run_id",
        col("ended_at").alias("stalled_at"),
        lead("started_at").over(run_window).alias("resumed_at"),
        col("max_step").alias("last_step"),
        lead("min_step").over(run_window).alias("resumed_step"),
    )
    has_resumed = col("resumed_at").isNotNull()
    idle_micros = coalesce(micros("resumed_at"), latest_micros) - micros("stalled_at")
    steps_redone = when(has_resumed, expr("greatest(1L + last_step - resumed_step, 0)"))
    return (
        gaps.join(runs.select("run_id", "planned_steps"), "run_id", "left")
        .where(
            has_resumed
            | (
                expr("last_step < planned_steps")
                & (idle_micros > _gap_micros(gap_minutes))
            )
        )
        .select(
            *gaps.columns,
            (idle_micros / MICROS_PER_SECOND).alias("stall_seconds"),
            steps_redone.alias("steps_redone"),
        )
    )


def compute_stall_overlaps(
    sessions: DataFrame, runs: DataFrame, gap_minutes: float = GAP_MINUTES
) -> DataFrame:
    """Compare each stall from ``find_stalls`` with other runs to distinguish outages from single-run failures.

    ``other_sessions`` and ``other_stalls`` count those that overlap the stall. ``runs_working`` and ``runs_stalled``
    are the mean numbers of other runs in each state during it. It is an ``outage`` if on average at least one other run
    was stalled, and more were stalled than working. An ongoing stall is measured up to the latest record.
    """
    sessions = materialize(sessions)
    latest_timestamp = sessions.agg(F.max("ended_at").cast("string")).first()[0]
    stall_end = coalesce("resumed_at", lit(latest_timestamp).cast("timestamp_ntz"))
    stalls = materialize(
        find_stalls(sessions, runs, gap_minutes).withColumn("until", stall_end)
    )
    stall_bounds = ("stalled_at", "until")
    # Within its own run, a stall overlaps only itself and no sessions.
    overlaps = aggregate_overlaps(
        stalls,
        sessions,
        stall_bounds,
        ("started_at", "ended_at"),
        names=("other_sessions", "working"),
    )
    overlaps = aggregate_overlaps(
        overlaps, stalls, stall_bounds, stall_bounds, names=("n_stalls", "stalled")
    )
    metrics = aliased_exprs(
        other_stalls="n_stalls - 1",
        runs_working="working / own",
        runs_stalled="(stalled - own) / own",
        outage="stalled - own >= own AND stalled - own > working",
    )
    overlaps = overlaps.withColumn("own", micros("until") - micros("stalled_at"))
    return overlaps.select(
        "run_id",
        "stalled_at",
        "resumed_at",
        "stall_seconds",
        "other_sessions",
        *metrics,
    )


def session_throughput(
    records: DataFrame, gap_minutes: float = GAP_MINUTES
) -> DataFrame:
    """Return each session with the ``n_tokens``, ``mean_loss`` and ``tokens_per_second`` of its usable train records.

    A repeated step counts in every session that ran it. Throughput is null for a zero-duration session.
    """
    distinct_records = stage(records.drop("example_id").distinct(), "records")
    sessions = materialize(
        merge_partial_sessions(
            build_partial_sessions(distinct_records, gap_minutes), gap_minutes
        )
    )
    intervals = sessions.select(*SESSION_KEY, "ended_at")
    session_records = interval_join(
        select_split(distinct_records, TRAIN),
        intervals,
        ["run_id"],
        "logged_at",
        "started_at",
        "ended_at",
    )
    metrics = (
        session_records.groupBy(*SESSION_KEY)
        .agg(*loss_aggregates())
        .select(*SESSION_KEY, "n_tokens", "mean_loss")
    )
    throughput = try_divide("n_tokens", seconds_between("started_at", "ended_at"))
    return (
        sessions.join(metrics, list(SESSION_KEY), "left")
        .fillna(0, ["n_tokens"])
        .withColumn("tokens_per_second", throughput)
    )


def _gap_micros(gap_minutes: float) -> int:
    gap = round(60 * MICROS_PER_SECOND * gap_minutes)
    require_positive(gap_minutes=gap)
    return gap


def _session_merge_aggregates() -> list[Column]:
    return aliased_exprs(
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        n_records="sum(n_records)",
        min_step="min(min_step)",
        max_step="max(max_step)",
    )
