"""Balance the token load of each optimiser step across devices.

A data-parallel step takes as long as its most loaded device. Examples are only reassigned within their step, so
the shuffle order, and therefore every gradient, is unchanged.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from tuneprep.functions.batches import batch_udf
from tuneprep.functions.numbers import floor_div
from tuneprep.settings import DEFAULT_SCHEDULE, TrainingSchedule, require_positive

DEVICES = 4

# (total load, example count, example indices within the step). An idle device sorts first.
DeviceLoad = tuple[int, int, tuple[int, ...]]

_EMPTY_LOAD: DeviceLoad = (0, 0, ())


def balance_ranks(
    ordered_df: DataFrame,
    n_devices: int = DEVICES,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
    weight_col: str = "n_tokens",
) -> DataFrame:
    """Add a 1-based ``step`` and a device ``rank`` to rows with contiguous ``position`` values.

    A step has ``schedule.rows_per_step`` rows per device, and no device is idle while another has multiple rows.
    ``weight_col`` must hold integers; nulls count as 0. Rows are grouped by step, so the settings bound group size.
    """
    require_positive(devices=n_devices)
    step = floor_div(col("position"), n_devices * schedule.rows_per_step) + 1
    df = ordered_df.drop("step", "rank").withColumn("step", step)
    return _label_groups(
        df,
        ["step"],
        weight_col,
        "rank",
        lambda weights: compute_balanced_ranks(weights, n_devices),
    )


def assign_micro_batches(
    ranked_df: DataFrame, n_batches: int, weight_col: str = "n_tokens"
) -> DataFrame:
    """Add a 0-based ``micro_batch`` that minimises padding within each step and rank from ``balance_ranks``."""
    require_positive(n_batches=n_batches)
    df = ranked_df.drop("micro_batch")
    group_cols = ["step", "rank"]
    return _label_groups(
        df,
        group_cols,
        weight_col,
        "micro_batch",
        lambda lengths: minimize_padding(lengths, n_batches),
    )


def _label_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    weight_col: str,
    output_col: str,
    label_fn: Callable[[list[int]], list[int]],
) -> DataFrame:
    """Add ``output_col`` by applying ``label_fn`` to each small group's weights, ordered by ``position``."""

    @batch_udf("array<int>")
    def label_groups(weights: pa.Array) -> pa.Array:
        return pa.array(map(label_fn, weights.to_pylist()), pa.list_(pa.int32()))

    member = struct(
        "position",
        coalesce(weight_col, lit(0)).alias("weight"),
        struct("*").alias("row"),
    )
    return (
        df.select(*group_cols, member.alias("member"))
        .groupBy(*group_cols)
        .agg(sort_array(collect_list("member")).alias("members"))
        .withColumn(output_col, label_groups("members.weight"))
        .select(inline(arrays_zip("members", output_col)))
        .select("members.row.*", output_col)
    )


def summarize_step_loads(
    ranked_df: DataFrame, n_devices: int = DEVICES, weight_col: str = "n_tokens"
) -> DataFrame:
    """Return each step's maximum device load under balanced and round-robin assignment, and its ``idle_share``."""
    assignments = posexplode(array("rank", col("position") % n_devices)).alias(
        "in_turn", "device"
    )
    loads = (
        ranked_df.select("step", weight_col, assignments)
        .groupBy("step", "in_turn", "device")
        .agg(F.sum(weight_col).alias("load"))
    )
    balanced, round_robin = (
        when(col("in_turn") == strategy, col("load")) for strategy in (0, 1)
    )
    return loads.groupBy("step").agg(
        F.sum(balanced).alias(weight_col),
        F.max(balanced).alias("heaviest_load"),
        F.max(round_robin).alias("heaviest_load_in_turn"),
        (1 - try_divide(F.sum(balanced), n_devices * F.max(balanced))).alias(
            "idle_share"
        ),
    )


def compute_balanced_ranks(weights: Sequence[int], n_devices: int) -> list[int]:
    """Assign each weight a device rank by largest differencing, or longest-first in the rare cases it does better."""
    loads = min(
        partition_by_largest_differencing(weights, n_devices),
        partition_longest_first(weights, n_devices),
        key=lambda partition: max(partition)[0],
    )
    ranks = {
        i: rank
        for rank, (_, _, indices) in enumerate(sorted(loads, reverse=True))
        for i in indices
    }
    return [ranks[i] for i in range(len(weights))]


def partition_by_largest_differencing(
    weights: Sequence[int], n_devices: int
) -> list[DeviceLoad]:
    """Repeatedly merge the two most imbalanced partial partitions, heaviest load with lightest (Karmarkar-Karp)."""

    def to_heap_entry(loads: list[DeviceLoad]) -> tuple[int, list[DeviceLoad]]:
        return loads[0][0] - loads[-1][0], loads

    heap = sorted(
        to_heap_entry([_EMPTY_LOAD] * (n_devices - 1) + [load])
        for load in _singleton_loads(weights)
    )
    while len(heap) > 1:
        (_, first), (_, second) = heapq.heappop(heap), heapq.heappop(heap)
        heapq.heappush(
            heap, to_heap_entry(sorted(map(_merge_loads, first, reversed(second))))
        )
    return heap[0][1]


def partition_longest_first(weights: Sequence[int], n_devices: int) -> list[DeviceLoad]:
    """Greedily assign each weight, in descending order, to the least loaded device."""
    loads = [_EMPTY_LOAD] * n_devices
    for load in sorted(_singleton_loads(weights), reverse=True):
        heapq.heapreplace(loads, _merge_loads(loads[0], load))
    return loads


def minimize_padding(lengths: Sequence[int], n_batches: int) -> list[int]:
    """Assign each length to a batch, longest first, minimising the cost of padding each batch to its longest row.

    An optimal partition into contiguous runs of the sorted lengths always exists, so dynamic programming over the
    split points is exact. No batch is empty unless there are fewer lengths than batches.
    """
    n = len(lengths)
    order = sorted(range(n), key=lambda i: -lengths[i])
    # Maps the number of rows assigned so far to (minimum padded size, batch index of each row).
    best: dict[int, tuple[int, tuple[int, ...]]] = {0: (0, ())}
    for batch in range(min(n_batches, n)):
        best = {
            end: min(
                (
                    size + (end - start) * lengths[order[start]],
                    batches + (batch,) * (end - start),
                )
                for start, (size, batches) in best.items()
                if start < end
            )
            for end in range(batch + 1, n + 1)
        }
    return [batch for _, batch in sorted(zip(order, best[n][1]))]


def _singleton_loads(weights: Sequence[int]) -> list[DeviceLoad]:
    return [(weight, 1, (i,)) for i, weight in enumerate(weights)]


def _merge_loads(first: DeviceLoad, second: DeviceLoad) -> DeviceLoad:
    return first[0] + second[0], first[1] + second[1], first[2] + second[2]
