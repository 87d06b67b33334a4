"""Size-balanced sharding with a k-d tree over metadata (Bentley, 1975). All row processing runs in the JVM.

Each node is split at a weighted median along its widest dimension, so a shard covers a small bounding box and readers
that filter on the metadata can skip most shards. The medians are exact: each pass computes one histogram for all
active nodes and narrows their search ranges until a single position remains. The bins also provide the bounding boxes
of a node's children, whose searches start in the next pass. Rows are not sorted, shuffled or rewritten while the tree
is built. The driver holds only the tree and one histogram, both bounded by the number of shards.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    from_json,
    get,
    greatest,
    lit,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tuneprep.llm.tables import number_copies
from tuneprep.operators.numbering import with_row_index, shuffled
from tuneprep.operators.relational import join_skewed_aggregate
from tuneprep.runtime import stage
from tuneprep.settings import SEED, require_positive

MAX_SHARDS = 1 << 17

# A position along a dimension is a coordinate followed by hash bits that break ties between rows.
COORDINATE_BITS = 20
GROUP_BITS = 22
MEMBER_BITS = 20
TIEBREAK_BITS = GROUP_BITS + MEMBER_BITS

# Each pass divides its histogram bins among the active nodes, with a minimum per node.
BINS_PER_PASS = 1 << 14
MIN_BINS = 16

# To keep a group together, a split may miss its target by this fraction of a shard or by the largest row's size.
SPLIT_TOLERANCE = 0.05

# The minimum and maximum position along each dimension.
_BoundingBox = Sequence[Sequence[int]]

# The splits at one depth, keyed by each node's first shard. Rows at or above ``start`` on ``axis`` go to ``right``.
_Splits = dict[int, dict[str, int]]


@dataclass(frozen=True)
class _Node:
    """A tree node covering ``n_shards`` shards starting at ``first``, with its median in ``low..high`` along ``axis``.

    ``before`` is the cumulative weight of all preceding shards.
    """

    depth: int
    first: int
    n_shards: int
    before: int
    axis: int
    low: int
    high: int


@dataclass(frozen=True)
class _Bin:
    """A histogram bin: the total weight and bounding box of a node's rows in one range of its split axis."""

    weight: int
    box: _BoundingBox


def assign_shards(
    rows: DataFrame,
    size: Column | str,
    dimensions: Sequence[Column | str],
    n_shards: int | None = None,
    target_bytes: int | None = None,
    group: Column | str | None = None,
    id: str = "doc_id",
    seed: int = SEED,
) -> DataFrame:
    """Add or replace ``shard`` (zero-based) and ``slot``, the row's index in a seeded shuffle of its shard.

    Pass either ``n_shards`` or ``target_bytes``. Each split is as close as possible to a multiple of the target size,
    so errors do not accumulate: a shard deviates by at most the largest row or unsplit group. Numeric dimensions are
    ordered by value and others by hash; null and NaN sort first, and tied rows can be split like any others. Rows in
    the same ``group`` use one member's metadata and share a shard, unless that would exceed ``SPLIT_TOLERANCE``.

    ``rows`` is staged three times, so it should contain only metadata, such as text lengths, and not the texts.
    Null or negative sizes count as zero. Duplicate rows and rows with a null id each get their own slot and are
    split across shards like an oversized group. Shards can be empty if rows are few or very large. Empty input
    produces empty output, and other columns are preserved.
    """
    if (n_shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError(
            "give at least one dimension, and either n_shards or target_bytes"
        )
    require_positive(
        **(
            {"n_shards": n_shards}
            if target_bytes is None
            else {"target_bytes": target_bytes}
        )
    )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    weight = greatest(_to_column(size).cast("long"), lit(0))
    hashes = xxhash64(id), xxhash64(id if group is None else group)
    projected = rows.select(struct("*"), *hashes, weight, *dimensions)
    points = stage(
        _cast_dimensions(
            projected.toDF("row", "member", "group", "weight", *axes), axes
        ),
        "points",
    )

    stats = points.agg(
        F.sum("weight").alias("total"),
        F.max("weight").alias("heaviest"),
        *_extents(axes),
    ).first()
    total_weight = stats.total or 0
    n_shards = n_shards or max(1, math.ceil(total_weight / target_bytes))
    if n_shards > MAX_SHARDS:
        raise ValueError(
            f"{n_shards:,} shards are more than {MAX_SHARDS:,}; make them larger"
        )

    max_group_weight = 2 * max(
        stats.heaviest or 0, SPLIT_TOLERANCE * total_weight / n_shards
    )
    points = _salt_oversized_ids(points, max_group_weight).withColumns(
        {axis: _scale_coordinate(axis, *stats[axis]) for axis in axes}
    )
    points = (
        points.withColumn("divisible", lit(True))
        if group is None
        else _colocate_groups(points, axes, max_group_weight)
    )
    tiebreaker = (
        f"shiftleft(shiftrightunsigned(`group`, {64 - GROUP_BITS}), {MEMBER_BITS})"
        f" + pmod(if(divisible, member, `group`), {1 << MEMBER_BITS})"
    )
    positions = (
        f"shiftleft({axis}, {TIEBREAK_BITS}) + {tiebreaker} AS {axis}" for axis in axes
    )
    points = stage(
        points.selectExpr("row", "member", "weight", *positions), "positions"
    )

    # Staging also prevents a caller's filter on ``shard`` from being pushed down through every level of the tree.
    tree = _build_tree(points, axes, total_weight, n_shards)
    leaves = stage(
        _route_to_shards(points, axes, tree).select("row", "member", "shard"), "leaves"
    )
    indexed = with_row_index(
        leaves, shuffled(leaves, ["member"], seed), by=["shard"], name="slot"
    )
    input_cols = [
        col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in ("shard", "slot")
    ]
    return indexed.select(*input_cols, "shard", "slot")


def write_shards(
    docs: DataFrame, assignment: DataFrame, path: str, id: str = "doc_id"
) -> None:
    """Write ``docs`` as Parquet to a new directory, partitioned by the ``assign_shards`` shard and sorted by slot."""
    locations = assignment.groupBy(col(id).alias("key")).agg(
        F.min(struct("shard", "slot")).alias("place")
    )
    payload = docs.drop("shard", "slot")
    assigned = payload.join(locations, payload[id].eqNullSafe(locations["key"])).select(
        payload["*"],
        locations["place"]["shard"].alias("shard"),
        locations["place"]["slot"].alias("slot"),
    )
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _cast_dimensions(points: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Cast each dimension to a finite double or null, hashing non-numeric values."""

    def to_double(axis: str) -> Column:
        if not isinstance(points.schema[axis].dataType, NumericType):
            return when(col(axis).isNotNull(), xxhash64(axis).cast("double"))
        value = col(axis).cast("double")
        return when(F.abs(value) < math.inf, value)

    return points.withColumns({axis: to_double(axis) for axis in axes})


def _extents(axes: Sequence[str]) -> list[Column]:
    return [array(F.min(axis), F.max(axis)).alias(axis) for axis in axes]


def _scale_coordinate(axis: str, low: float | None, high: float | None) -> Column:
    """Min-max scale a dimension to the full coordinate range so that widths are comparable. Null maps to 0."""
    fraction = (
        (col(axis) / 2 - low / 2) / (high / 2 - low / 2)
        if low != high
        else col(axis) * 0
    )
    return coalesce(floor(fraction * ((1 << COORDINATE_BITS) - 2)) + 1, lit(0))


def _salt_oversized_ids(points: DataFrame, max_group_weight: float) -> DataFrame:
    """Salt ``member`` with the row contents and copy number for ids whose rows are too large to keep together.

    Each such id exceeds twice ``SPLIT_TOLERANCE`` of a shard, so their count is bounded by the number of shards.
    """
    weights = points.groupBy("member").agg(F.sum("weight").alias("weight"))
    oversized_ids = broadcast(
        weights.where(col("weight") > max_group_weight).select("member")
    )
    if oversized_ids.isEmpty():
        return points
    copies = number_copies(points.join(oversized_ids, "member", "left_semi"))
    salted = copies.withColumn("member", xxhash64(to_json("row"), "copy")).drop("copy")
    return stage(
        points.join(oversized_ids, "member", "left_anti").unionByName(salted), "points"
    )


def _colocate_groups(
    points: DataFrame, axes: Sequence[str], max_group_weight: float
) -> DataFrame:
    """Assign one member's coordinates to all rows in its group, and mark oversized groups as ``divisible``."""
    groups = points.groupBy("group").agg(
        (F.sum("weight") > max_group_weight).alias("divisible"),
        *(min_by(axis, "member").alias(axis) for axis in axes),
    )
    return join_skewed_aggregate(points.drop(*axes), groups, "group")


def _build_tree(
    points: DataFrame, axes: Sequence[str], total_weight: int, n_shards: int
) -> list[_Splits]:
    """Return the splits at each depth. A node is split once its median is known, without waiting for its level."""
    tree: list[_Splits] = [{} for _ in range((n_shards - 1).bit_length())]
    n_rows, *box = points.agg(count("*"), *_extents(axes)).first()
    nodes = _create_node(
        [_Bin(total_weight, box)] if n_rows else [],
        depth=0,
        first=0,
        n_shards=n_shards,
        before=0,
    )
    while nodes:
        histograms = _compute_histograms(
            _route_to_shards(points, axes, tree), axes, nodes
        )
        current_nodes, nodes = nodes, []
        for node in current_nodes:
            bins = histograms[node.first]
            n_left_shards = node.n_shards // 2
            target_weight = total_weight * (node.first + n_left_shards) // n_shards
            bin_index, before = _find_median_bin(node, bins, target_weight)
            weight, (low, high) = bins[bin_index].weight, bins[bin_index].box[node.axis]
            if low < high:
                nodes.append(replace(node, low=low, high=high))
                continue
            goes_left = 2 * before + weight <= 2 * target_weight
            split_index = bin_index + goes_left
            right = node.first + n_left_shards
            before = before + goes_left * weight
            tree[node.depth][node.first] = {
                "axis": node.axis,
                "start": low + goes_left,
                "right": right,
            }
            nodes += _create_node(
                bins[:split_index],
                node.depth + 1,
                node.first,
                n_left_shards,
                node.before,
            )
            nodes += _create_node(
                bins[split_index:],
                node.depth + 1,
                right,
                node.n_shards - n_left_shards,
                before,
            )
    return tree


def _create_node(
    bins: Sequence[_Bin], depth: int, first: int, n_shards: int, before: int
) -> list[_Node]:
    """Return one node covering ``bins``, to be split on its widest dimension, or [] for a leaf or empty input."""
    if n_shards == 1 or not bins:
        return []
    box = [
        (min(low for low, _ in spans), max(high for _, high in spans))
        for spans in zip(*(b.box for b in bins))
    ]
    widths = [(high >> TIEBREAK_BITS) - (low >> TIEBREAK_BITS) for low, high in box]
    widest_axis = widths.index(max(widths))
    return [_Node(depth, first, n_shards, before, widest_axis, *box[widest_axis])]


def _find_median_bin(
    node: _Node, bins: Sequence[_Bin], target_weight: int
) -> tuple[int, int]:
    """Return the index and preceding weight of the first in-range bin to reach ``target_weight``, or of the last."""
    cumulative_weight = node.before
    for bin_index, current_bin in enumerate(bins):
        if node.low <= current_bin.box[node.axis][0] <= node.high:
            result = bin_index, cumulative_weight
            if cumulative_weight + current_bin.weight >= target_weight:
                break
        cumulative_weight += current_bin.weight
    return result


def _compute_histograms(
    points: DataFrame, axes: Sequence[str], nodes: Sequence[_Node]
) -> dict[int, list[_Bin]]:
    """Return each node's non-empty bins in order: an underflow bin, those in its search range, and an overflow bin."""
    n_bins = max(MIN_BINS, BINS_PER_PASS // len(nodes))
    search_ranges = {
        n.first: {"axis": n.axis, "low": n.low, "high": n.high, "n_bins": n_bins}
        for n in nodes
    }
    search_range = _lookup_node_entry(
        search_ranges, "axis int, low long, high long, n_bins int"
    )
    bin_index_sql = (
        "CASE WHEN position < search.low THEN -1 WHEN position > search.high THEN search.n_bins"
        " ELSE (position - search.low) div ((search.high - search.low) div search.n_bins + 1) END"
    )
    bin_stats = (
        points.withColumns(
            {
                "search": search_range,
                "position": _select_axis_value(axes, search_range["axis"]),
            }
        )
        .groupBy("shard", expr(bin_index_sql))
        .agg(F.sum("weight"), *_extents(axes))
    )
    histograms = defaultdict(list)
    for first_shard, _, weight, *box in sorted(
        row for row in bin_stats.collect() if row.shard in search_ranges
    ):
        histograms[first_shard].append(_Bin(weight, box))
    return histograms


def _route_to_shards(
    points: DataFrame, axes: Sequence[str], tree: Sequence[_Splits]
) -> DataFrame:
    """Route each row through the current splits and set ``shard`` to the first shard of the deepest node reached."""
    points = points.withColumn("shard", lit(0))
    for splits in filter(None, tree):
        split = _lookup_node_entry(splits, "axis int, start long, right int")
        goes_right = _select_axis_value(axes, split["axis"]) >= split["start"]
        points = points.withColumn(
            "shard", when(goes_right, split["right"]).otherwise(col("shard"))
        )
    return points


def _lookup_node_entry(entries: dict[int, dict[str, int]], entry_schema: str) -> Column:
    """Return the entry for a row's node, or null. The table is a single literal, so passes reuse the generated code."""
    table = [
        entries.get(first_shard) for first_shard in range(max(entries, default=0) + 1)
    ]
    return get(
        from_json(lit(json.dumps(table)), f"array<struct<{entry_schema}>>"), "shard"
    )


def _select_axis_value(axes: Sequence[str], axis_index: Column) -> Column:
    return coalesce(*(when(axis_index == i, col(axis)) for i, axis in enumerate(axes)))
