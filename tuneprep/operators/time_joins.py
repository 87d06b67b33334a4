"""Skew-resistant as-of and interval joins that spread even a single key's rows across all tasks.

Both tables are range-partitioned together by key and time into partitions of roughly equal size. Each task
forward-fills the latest event onto the rows in its range. The event active at the start of a range is copied into
it as one extra row. Nothing is broadcast, no candidate pairs are generated, and each row is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lead,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from tuneprep.functions.times import micros
from tuneprep.operators.numbering import ascending

# Events sort first at equal timestamps. A hash salt lets rows with the same timestamp be split across partitions.
_SORT_COLUMNS = ("key_hash", "time", "side", "salt")
_EVENT, _ROW = 0, 1


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    time_col: str,
    event_time_col: str,
    tiebreakers: Sequence[str] = (),
    direction: Literal["backward", "forward"] = "backward",
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Left join each row to the latest event with the same ``by`` key at or before its ``time_col``.

    ``forward`` matches the earliest event at or after that time instead. Among events with the same timestamp, the one
    with the greatest ``tiebreakers`` is used. Event columns are null if there is no match within ``tolerance``.
    Null keys and times never match. Time columns must be timestamps without a time zone.

    The keys and times of ``rows`` are read three times and ``events`` twice; materialize them if they are expensive.
    """
    if direction not in ("backward", "forward"):
        raise ValueError(
            f"direction must be 'backward' or 'forward', got {direction!r}"
        )
    matched = _match_as_of_events(
        rows,
        events,
        by,
        time_col,
        event_time_col,
        tiebreakers,
        1 if direction == "backward" else -1,
    )
    distance = F.abs(col("row")[time_col] - col("event")[event_time_col])
    return _flatten_matches(
        matched, lit(True) if tolerance is None else distance <= lit(tolerance)
    )


def interval_join(
    rows: DataFrame,
    intervals: DataFrame,
    by: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Left join each row to the interval with the same ``by`` key that contains its ``time_col``.

    Both bounds are inclusive, and a null end means open-ended. Intervals with the same key must not overlap.
    """
    matched = _match_as_of_events(rows, intervals, by, time_col, start_col, (), 1)
    interval_end = col("event")[end_col]
    return _flatten_matches(
        matched, interval_end.isNull() | (col("row")[time_col] <= interval_end)
    )


def _match_as_of_events(
    rows: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    time_col: str,
    event_time_col: str,
    tiebreakers: Sequence[str],
    sign: int,
) -> DataFrame:
    """Return each ``row`` and its as-of ``event`` as structs. A negative ``sign`` reverses the time order."""
    event_cols = [name for name in events.columns if name not in by]
    if conflicting_cols := sorted(set(event_cols) & set(rows.columns)):
        raise ValueError(
            f"both tables have the columns {conflicting_cols}; rename them on one side"
        )

    def prepare_side(
        df: DataFrame, timestamp_col: str, side: int, salt: Column, payload: Column
    ) -> DataFrame:
        key = struct(lit(0), *by)
        sort_keys = (
            xxhash64(key),
            coalesce(sign * micros(timestamp_col), lit(-(2**63))),
            lit(side),
            salt,
        )
        return df.select(
            key.alias("key"),
            *(value.alias(name) for value, name in zip(sort_keys, _SORT_COLUMNS)),
            payload,
        )

    integer_cols = [
        f"`{name}`" for name, dtype in rows.dtypes if dtype in ("int", "bigint")
    ]
    row_side = prepare_side(
        rows, time_col, _ROW, F.hash(time_col, *integer_cols), struct("*").alias("row")
    )
    event_side = prepare_side(
        events.dropna(subset=[*by, event_time_col]),
        event_time_col,
        _EVENT,
        lit(0),
        struct(*event_cols).alias("event"),
    )
    ordering = ascending(
        row_side.select(*_SORT_COLUMNS).union(event_side.select(*_SORT_COLUMNS)),
        _SORT_COLUMNS,
    )
    row_side, event_side = (
        df.withColumn("range", ordering.range_no) for df in (row_side, event_side)
    )

    # This window sees one row per range. A range's last event is carried forward through the next range with events.
    tiebreaker_cols = [col("event")[name] for name in tiebreakers]
    last_event = max_by(
        struct("key", *_SORT_COLUMNS, "event"),
        struct("key_hash", "time", *tiebreaker_cols),
    ).alias("last")
    carry_until = lead("range", 1, ordering.n_ranges - 1).over(
        Window.partitionBy(col("last.side")).orderBy("range")
    )
    carried_events = (
        event_side.groupBy("range")
        .agg(last_event)
        .withColumn("until", carry_until)
        .where("range < until")
        .selectExpr("last.*", "explode(sequence(range + 1, until)) AS range")
    )
    fill_window = Window.partitionBy("range", "key_hash", "key").orderBy(
        "time", "side", *tiebreaker_cols
    )
    active_event = last("event", ignorenulls=True).over(
        fill_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        row_side.unionByName(
            event_side.unionByName(carried_events), allowMissingColumns=True
        )
        .repartitionById(ordering.n_ranges, "range")
        .select("side", "row", active_event.alias("event"))
        .where(col("side") == _ROW)
    )


def _flatten_matches(matched: DataFrame, condition: Column) -> DataFrame:
    return matched.withColumn("event", when(condition, col("event"))).select(
        "row.*", "event.*"
    )
