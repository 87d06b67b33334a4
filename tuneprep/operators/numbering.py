"""Global row indexes and prefix sums without a single-partition sort.

Rows are range-partitioned by sort order. Each task computes prefix sums within its range, offset by the total
of all preceding ranges, which arrives as one extra row in the same shuffle. Nothing is broadcast, and even a
heavily skewed group is distributed across all tasks.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lit,
    ntile,
    shiftright,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tuneprep.functions.sql import aliased_exprs
from tuneprep.runtime import choose_partition_count

SAMPLES_PER_RANGE = 50
MIN_SAMPLES = 10_000


@dataclass(frozen=True)
class RangeOrdering:
    """A sort order and its range partitioning. ``range_no`` is below ``n_ranges`` and non-decreasing in that order.

    When bounds are sampled from the table, ``ends_range`` is true for the last row of every range but the final one.
    """

    keys: Sequence[Column]
    range_no: Column
    n_ranges: int
    ends_range: Column | None = None


def ascending(
    df: DataFrame, columns: str | Sequence[str], n_ranges: int | None = None
) -> RangeOrdering:
    """Build an ascending ordering on a unique key of one or more integer columns, with roughly equal-sized ranges.

    Range bounds come from a sample whose size depends only on ``n_ranges``. They affect which task processes a
    row, but never the result.
    """
    n_ranges = n_ranges or choose_partition_count(df)
    key = col(columns) if isinstance(columns, str) else struct(*columns)
    bounds = sample_range_bounds(df, key, n_ranges)
    bounds_array = from_json(
        lit(json.dumps(bounds)), f"array<{df.select(key).dtypes[0][1]}>"
    )
    range_no = _count_bounds_below(bounds_array, len(bounds), key)
    return RangeOrdering(
        [key], range_no, n_ranges, get(bounds_array, range_no).eqNullSafe(key)
    )


def sample_range_bounds(df: DataFrame, key: Column, n_ranges: int) -> list:
    """Sample sorted upper bounds that split ``key`` into up to ``n_ranges`` balanced ranges, the last unbounded."""
    keys_df = df.select(key.alias("key"))
    fraction = max(SAMPLES_PER_RANGE * n_ranges, MIN_SAMPLES) / max(keys_df.count(), 1)
    sample = (
        keys_df.sample(min(fraction, 1.0), seed=0)
        .toArrow()["key"]
        .combine_chunks()
        .sort()
    )
    bounds = [
        sample[len(sample) * i // n_ranges].as_py()
        for i in range(1, n_ranges)
        if len(sample)
    ]
    return [bound for bound, _ in groupby(bounds)]


def get_range_id(key: Column, bounds: Sequence[int]) -> Column:
    """Return the ID of the range that contains an integer key."""
    return _count_bounds_below(
        from_json(lit(json.dumps(bounds)), "array<long>"), len(bounds), key
    )


def order_by_file_blocks(
    df: DataFrame, block_col: str, position_col: str
) -> RangeOrdering:
    """Build an ordering by input file block (a string column), then by position within the block."""
    n_ranges = choose_partition_count(df)
    tiles_df = (
        df.select(block_col)
        .distinct()
        .select(
            block_col, ntile(n_ranges).over(Window.orderBy(block_col)).alias("tile")
        )
    )
    bounds = sorted(
        last_block
        for _, last_block in tiles_df.groupBy("tile").agg(F.max(block_col)).collect()
    )[:-1]
    bounds_array = from_json(lit(json.dumps(bounds)), "array<string>")
    return RangeOrdering(
        [col(block_col), col(position_col)],
        _count_bounds_below(bounds_array, len(bounds), col(block_col)),
        n_ranges,
    )


def shuffled(df: DataFrame, columns: Sequence[str], seed: int) -> RangeOrdering:
    """Build a pseudorandom ordering that depends only on the seed and ``columns``, which must form a unique key."""
    n_ranges = choose_partition_count(df)
    row_hash = shiftrightunsigned(xxhash64(lit(seed), *columns), 1)
    range_no = shiftright(shiftright(row_hash, 32) * n_ranges, 31).cast("int")
    return RangeOrdering([row_hash, *map(col, columns)], range_no, n_ranges)


def _count_bounds_below(bounds_array: Column, n_bounds: int, value: Column) -> Column:
    """Count the entries of the sorted ``bounds_array`` that are less than ``value``, using binary search."""
    strides = lit([1 << power for power in range(n_bounds.bit_length(), -1, -1)])

    def advance(index: Column, stride: Column) -> Column:
        return when(
            try_element_at(bounds_array, index + stride) < value, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)


def with_prefix_sum(
    df: DataFrame,
    name: str,
    weight: Column,
    ordering: RangeOrdering,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the exclusive prefix sum of ``weight`` within each ``by`` group.

    Output partitions follow the ordering, so the result can be written in order without another shuffle. The
    columns used by ``weight``, ``ordering`` and ``by`` are read twice; materialize them first if they are expensive.
    """
    return with_prefix_sums(df, {name: weight}, ordering, by)


def with_prefix_sums(
    df: DataFrame,
    weights: Mapping[str, Column],
    ordering: RangeOrdering,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a prefix sum for each named weight, as in ``with_prefix_sum``, sharing the same shuffle."""
    weight_cols = {
        f"_weight{i}": weight.cast("long") for i, weight in enumerate(weights.values())
    }
    weighted_df = df.withColumns(
        {"_range": ordering.range_no, **weight_cols, "_is_row": lit(True)}
    )
    agg_exprs = aliased_exprs(
        **{weight: f"sum({weight})" for weight in weight_cols},
        _is_row="NOT bool_and(_is_row)",
    )
    range_totals_df = weighted_df.groupBy(*by, "_range").agg(*agg_exprs)

    # This window only processes one total per range, so it stays small even without grouping columns.
    preceding_ranges = (
        Window.partitionBy(*by, "_is_row")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_offsets_df = range_totals_df.withColumns(
        {
            weight: coalesce(F.sum(weight).over(preceding_ranges), lit(0))
            for weight in weight_cols
        }
    )
    preceding_rows = (
        Window.partitionBy(*by, "_range")
        .orderBy("_is_row", *ordering.keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        weighted_df.unionByName(range_offsets_df, allowMissingColumns=True)
        .repartitionById(ordering.n_ranges, "_range")
        .withColumns(
            {
                name: F.sum(weight).over(preceding_rows)
                for name, weight in zip(weights, weight_cols)
            }
        )
        .where("_is_row")
        .drop("_range", *weight_cols, "_is_row")
    )


def with_row_index(
    df: DataFrame,
    ordering: RangeOrdering,
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add column ``name`` with a consecutive, zero-based row index within each ``by`` group."""
    return with_prefix_sum(df, name, lit(1), ordering, by)
