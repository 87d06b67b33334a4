"""Incrementally update stored training metrics from batches of loss records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tuneprep.functions.sql import aliased_exprs
from tuneprep.operators.dataset import select_split
from tuneprep.operators.losses import compute_loss_curve, hourly_progress, with_end_step
from tuneprep.operators.relational import build_key_range_filter, union_all
from tuneprep.runtime import broadcast_if_small
from tuneprep.settings import DEFAULT_SCHEDULE, TRAIN, TrainingSchedule
from tuneprep.sources.store import Store, Table

POINT_KEY = ("run_id", "end_step")
HOUR_KEY = ("run_id", "hour_start")

CURVE_RECORDS = Table(
    "records",
    "run_id long, end_step long, step int, example_id long, logged_at timestamp_ntz, record_id long, "
    "loss_sum double, n_tokens int",
)
LOSS_CURVE = Table(
    "curve",
    "run_id long, end_step long, n_records long, n_unusable long, n_tokens long, mean_loss double",
    key=POINT_KEY,
)
COUNTED_RECORDS = Table(
    "counted",
    "record_id long, run_id long, step int, loss_sum double, n_tokens int, logged_at timestamp_ntz, digest long",
)
PROGRESS = Table(
    "progress",
    "run_id long, hour_start timestamp_ntz, n_records long, n_tokens long, max_step int, n_broken long",
    key=HOUR_KEY,
)


def update_loss_curve(
    batch: DataFrame, store: Store, schedule: TrainingSchedule = DEFAULT_SCHEDULE
) -> None:
    """Upsert the ``LOSS_CURVE`` points affected by a batch.

    Affected points are recomputed from all their records, so a retried step exactly replaces the earlier attempt and
    late or duplicate records need no special handling. The scan skips records for other points.
    """
    incoming = with_end_step(select_split(batch, TRAIN), schedule).select(
        *CURVE_RECORDS.columns
    )
    existing = store.read(CURVE_RECORDS)
    if store.paths(CURVE_RECORDS):
        affected_keys = broadcast_if_small(incoming.select(*POINT_KEY).distinct())
        existing = existing.where(
            build_key_range_filter(affected_keys, POINT_KEY)
        ).join(affected_keys, list(POINT_KEY), "left_semi")
    with store.commit() as commit:
        commit.write(CURVE_RECORDS, incoming.sortWithinPartitions(*POINT_KEY))
        commit.write(
            LOSS_CURVE, compute_loss_curve(incoming.unionByName(existing), schedule)
        )


def update_progress(batch: DataFrame, store: Store) -> None:
    """Upsert hourly ``PROGRESS`` aggregates from a batch's train records, skipping records already counted.

    Existing records are read only from the id buckets that the batch affects.
    """
    incoming = select_split(batch, TRAIN).select(
        [name for name in COUNTED_RECORDS.columns if name != "digest"]
    )
    new_records = store.unseen(incoming, "record_id", COUNTED_RECORDS)
    agg_exprs = aliased_exprs(
        n_records="sum(n_records)",
        n_tokens="sum(n_tokens)",
        max_step="max(max_step)",
        n_broken="sum(n_broken)",
        touched="bool_or(touched)",
    )
    with store.commit() as commit:
        commit.write(COUNTED_RECORDS, new_records.sortWithinPartitions("record_id"))
        inserted = commit.written(COUNTED_RECORDS)
        time_range = inserted.selectExpr(
            "string(min(logged_at) - INTERVAL 1 HOUR)", "string(max(logged_at))"
        ).first()
        in_time_range = col("hour_start").between(
            *(lit(bound).cast("timestamp_ntz") for bound in time_range)
        )
        increments = hourly_progress(inserted).withColumn("touched", lit(True))
        hourly_stats = union_all(
            [increments, store.read(PROGRESS).where(in_time_range)]
        )
        commit.write(
            PROGRESS, hourly_stats.groupBy(*HOUR_KEY).agg(*agg_exprs).where("touched")
        )
