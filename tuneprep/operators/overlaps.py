"""A combined interval join and aggregation: the count and total duration of interval overlaps for each time span.

Joining and then grouping would produce every overlapping pair, which is quadratic for long intervals. Instead, both
tables are converted to endpoint events, and a sweep line tracks running counts of interval starts and ends and sums
their timestamps. A span's result is the difference between the running totals at its two endpoints. Each span and
interval costs two rows regardless of length, and the sweep is distributed across all tasks even with a single key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, struct

from tuneprep.functions.sql import aliased_exprs
from tuneprep.functions.times import micros
from tuneprep.operators.numbering import ascending, with_prefix_sums
from tuneprep.runtime import stage

# Tie-break order for events with the same timestamp, so intervals that only touch a span's boundary are excluded.
_SPAN_ENDS, _INTERVAL_EDGES, _SPAN_STARTS = range(3)


def aggregate_overlaps(
    spans_df: DataFrame,
    intervals_df: DataFrame,
    span_cols: tuple[str, str],
    interval_cols: tuple[str, str],
    by: Sequence[str] = (),
    names: tuple[str, str] = ("n_overlapping", "overlap_micros"),
) -> DataFrame:
    """Add to each span the number of overlapping intervals with the same ``by`` key and their total overlap duration.

    ``span_cols`` and ``interval_cols`` name each table's start and end columns (timestamps without time zone), and
    ``names`` the two output columns. An interval overlaps a span if it starts before the span ends and ends after the
    span starts. Intervals may overlap each other, duplicates count separately, and a null end means open-ended.
    Intervals with a null start or key, or that end before they start, are ignored. Both output columns are null unless
    the span ends after it starts.
    """
    key = struct(lit(0).alias("_all"), *by).alias("key")
    keyed_spans_df = spans_df.select(
        struct("*").alias("row"),
        key,
        micros(span_cols[0]).alias("start"),
        micros(span_cols[1]).alias("end"),
    )
    # Stage the spans so the nondeterministic IDs stay stable across reads.
    keyed_spans_df = stage(
        keyed_spans_df.withColumn("span", monotonically_increasing_id()), "spans"
    )
    keyed_intervals_df = (
        intervals_df.dropna(subset=[*by, interval_cols[0]])
        .select(key, *map(micros, interval_cols))
        .toDF("key", "start", "end")
    )

    events_df = _explode_span_endpoints(keyed_spans_df).unionByName(
        stage(_count_interval_endpoints(keyed_intervals_df), "interval-edges")
    )
    # Make times relative to the earliest event to keep their sums from overflowing.
    min_time = events_df.agg(F.min("time")).first()[0] or 0
    events_df = events_df.withColumn("time", col("time") - min_time)
    weights = {
        "begun": col("n_starts"),
        "ended": col("n_ends"),
        "clock": expr("(n_ends - n_starts) * time"),
    }
    prefix_sums_df = with_prefix_sums(
        events_df, weights, ascending(events_df, ["time", "side", "span"]), ["key"]
    )

    is_span_end = f"side = {_SPAN_ENDS}"
    delta_exprs = aliased_exprs(
        n=f"sum(if({is_span_end}, begun, -ended))",
        micros=f"sum(if({is_span_end}, 1, -1) * (clock + (begun - ended) * time))",
    )
    totals_df = (
        prefix_sums_df.where(col("side") != _INTERVAL_EDGES)
        .groupBy("span")
        .agg(*delta_exprs)
    )
    passthrough_cols = [
        col("row")[name].alias(name) for name in spans_df.columns if name not in names
    ]
    overlap_cols = col("n").alias(names[0]), col("micros").alias(names[1])
    return keyed_spans_df.join(totals_df, "span", "left").select(
        *passthrough_cols, *overlap_cols
    )


def _explode_span_endpoints(spans_df: DataFrame) -> DataFrame:
    endpoints_sql = (
        f"stack(2, start, {_SPAN_STARTS}, end, {_SPAN_ENDS}) AS (time, side)"
    )
    return spans_df.where("start < end").selectExpr(
        "key", "span", endpoints_sql, "0L AS n_starts", "0L AS n_ends"
    )


def _count_interval_endpoints(intervals_df: DataFrame) -> DataFrame:
    """Return one event per key and timestamp, with its counts of interval starts and ends."""
    endpoints_sql = "stack(2, start, true, end, false) AS (time, is_start)"
    endpoints_df = (
        intervals_df.where("end IS NULL OR start <= end")
        .selectExpr("key", endpoints_sql)
        .dropna(subset="time")
    )
    counts_df = endpoints_df.groupBy("key", "time").agg(
        *aliased_exprs(n_starts="count_if(is_start)", n_ends="count_if(NOT is_start)")
    )
    return counts_df.withColumns(
        {"side": lit(_INTERVAL_EDGES), "span": lit(0).cast("long")}
    )
