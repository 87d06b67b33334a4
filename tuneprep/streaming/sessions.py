"""Streaming sessionization of training log records, using a watermark without dropping late data.

Spark's state store holds recent records and evicts them as the watermark advances, so its size does not grow with the
log. A record that passes deduplication is guaranteed to be new and needs no history lookup. Deduplication also drops
everything older than the watermark, so its output is unioned with the raw stream, and the few dropped records are
checked against the stored IDs. Those not found are *late*: they are processed like any other record and reported.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tuneprep.functions.times import event_time
from tuneprep.operators.sessions import (
    GAP_MINUTES,
    SESSION_KEY,
    SESSION_RECORD,
    merge_partial_sessions,
    build_partial_sessions,
)
from tuneprep.runtime import cached
from tuneprep.settings import require_positive
from tuneprep.sources.store import Store, Table
from tuneprep.streaming.follow import start_foreach_batch

logger = logging.getLogger(__name__)

# How long the state store retains records, relative to the latest event time.
WATERMARK_DELAY = "1 hour"

RECORDS = Table(
    "records",
    "record_id long, run_id long, step int, logged_at timestamp_ntz, late boolean",
)

# A session merged into an earlier one is marked as deleted by a tombstone row with null values.
SESSIONS = Table(
    "sessions",
    "run_id long, started_at timestamp_ntz, ended_at timestamp_ntz, n_records long, min_step int, max_step int, "
    "stall_seconds double",
    key=SESSION_KEY,
)


def stream_training_sessions(
    records: DataFrame,
    store: Store,
    every: str | None = None,
    gap_minutes: float = GAP_MINUTES,
    watermark_delay: str = WATERMARK_DELAY,
) -> StreamingQuery:
    """Incrementally update the sessions returned by ``read_sessions``.

    ``watermark_delay`` determines which records are reported as late; it never affects the sessions.
    """
    require_positive(gap_minutes=gap_minutes)
    store.claim("gap", float(gap_minutes))
    events = records.select(*SESSION_RECORD)
    watermarked = events.withColumn(
        "event_time", event_time("logged_at")
    ).withWatermark("event_time", watermark_delay)
    deduplicated = watermarked.dropDuplicates(["record_id", "event_time"]).drop(
        "event_time"
    )
    combined = deduplicated.withColumn("admitted", lit(True)).union(
        events.withColumn("admitted", lit(False))
    )
    return start_foreach_batch(
        combined,
        lambda batch, batch_id: _process_batch(batch, batch_id, store, gap_minutes),
        store,
        every,
    )


def read_sessions(store: Store) -> DataFrame:
    """Return each run's stored sessions, including any that may still be open."""
    return store.read(SESSIONS).where("n_records IS NOT NULL")


def read_late_records(store: Store) -> DataFrame:
    """Return the records that were older than the watermark when they first arrived."""
    return store.read(RECORDS).where("late").drop("late")


def _process_batch(
    batch: DataFrame, batch_id: int, store: Store, gap_minutes: float
) -> None:
    with cached(
        batch.groupBy(*SESSION_RECORD).agg((~bool_or("admitted")).alias("late"))
    ) as batch_records:
        # The state store commits only if the batch is fully consumed, so read even an already stored, replayed batch.
        counts = dict(batch_records.groupBy("late").count().collect())
        if not counts or store.note() == str(batch_id):
            return
        logger.info(
            "batch %d: %d records are late or repeated", batch_id, counts.get(True, 0)
        )
        new_records, late_or_duplicate = batch_records.where(
            "NOT late"
        ), batch_records.where("late")
        if True in counts:
            history = store.read_near(RECORDS, late_or_duplicate, ["record_id"])
            new_records = new_records.union(
                late_or_duplicate.join(history, "record_id", "left_anti")
            )
        with store.commit(note=str(batch_id)) as commit:
            commit.write(RECORDS, new_records.sortWithinPartitions("record_id"))
            commit.write(
                SESSIONS,
                _compute_session_changes(
                    build_partial_sessions(commit.written(RECORDS), gap_minutes),
                    store,
                    gap_minutes,
                ),
            )


def _compute_session_changes(
    partial_sessions: DataFrame, store: Store, gap_minutes: float
) -> DataFrame:
    """Return the rows to upsert after merging new partial sessions with the stored sessions.

    These are new, extended or merged sessions, those whose preceding stall shrank, and tombstones for superseded ones.
    """
    existing = read_sessions(store).join(
        partial_sessions.select("run_id").distinct(), "run_id", "left_semi"
    )
    merged = merge_partial_sessions(
        partial_sessions.unionByName(existing.drop("stall_seconds")), gap_minutes
    )
    value_struct = struct(
        *(name for name in SESSIONS.columns if name not in SESSION_KEY)
    )
    joined = merged.join(
        existing.select(*SESSION_KEY, value_struct.alias("held")),
        list(SESSION_KEY),
        "full",
    )
    return joined.where(~value_struct.eqNullSafe(col("held")))
