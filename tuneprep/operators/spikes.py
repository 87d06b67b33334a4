"""Spike detection using a rolling median and median absolute deviation (MAD).

Unlike the mean and standard deviation, these statistics are robust to the outliers being detected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    size,
    try_divide,
)

from tuneprep.functions.numbers import floor_to_multiple
from tuneprep.functions.sql import aliased_exprs
from tuneprep.operators.dataset import select_split
from tuneprep.operators.losses import deduplicate_records, is_usable, loss_aggregates
from tuneprep.runtime import broadcast_if_small, stage, choose_partition_count
from tuneprep.settings import TRAIN, require_positive

# Block size in lookback windows. At this size, a fifth of a task's input rows are overlap from the previous block.
HISTORIES_PER_BLOCK = 4


@dataclass(frozen=True)
class SpikeRule:
    """A value is a spike if it exceeds the rolling median by more than ``mads`` MADs plus ``margin``.

    The lookback window covers the preceding ``history`` positions and must contain at least ``min_history`` values.
    """

    history: int = 500
    mads: float = 6.0
    min_history: int = 5
    margin: float = 1e-6

    def __post_init__(self) -> None:
        require_positive(
            history=self.history, mads=self.mads, min_history=self.min_history
        )

    def threshold(self, median: str, mad: str) -> str:
        return f"{median} + {float(self.mads)!r}D * {mad} + {float(self.margin)!r}D"


DEFAULT_SPIKE_RULE = SpikeRule()


def with_history(
    series: DataFrame, by: Sequence[str], position_col: str, value_col: str, span: int
) -> DataFrame:
    """Add ``history``: the values at the preceding ``span`` integer positions within the row's ``by`` group.

    Each series is partitioned into blocks of positions to spread it across tasks. The last rows of a block are copied
    to the next block to fill its first window frames, then dropped. Rows with a null position are excluded.
    """
    require_positive(span=span)
    position = col(position_col).cast("long")
    block_size = HISTORIES_PER_BLOCK * span
    own_block = floor_to_multiple(position, block_size)
    last_block = floor_to_multiple(position + span, block_size)
    lookback_window = (
        Window.partitionBy(*by, "_block").orderBy(position).rangeBetween(-span, -1)
    )
    return (
        series.withColumn(
            "_block",
            explode(sequence(own_block, last_block, lit(block_size).cast("long"))),
        )
        .repartition(choose_partition_count(series), *by, "_block")
        .withColumn("history", collect_list(value_col).over(lookback_window))
        .where(col("_block") == own_block)
        .drop("_block")
    )


def find_spikes(
    series: DataFrame,
    by: Sequence[str],
    position_col: str,
    value_col: str,
    rule: SpikeRule = DEFAULT_SPIKE_RULE,
) -> DataFrame:
    """Return rows where ``value_col`` spikes, with the exact rolling ``median``, ``mad`` and ``threshold``.

    Fewer than half of a window's values lie between its quartiles, so the MAD is at least the distance to the nearer
    one. This lower bound prunes nearly all rows, and deviations are sorted only for the remaining candidates.
    """
    eligible = with_history(series, by, position_col, value_col, rule.history).where(
        size("history") >= rule.min_history
    )
    median_df = _with_median(eligible, "history", "median")
    mid_index = "(size(_sorted) - 1) div 2"
    q1_index = f"{mid_index} - {mid_index} div 2"
    mad_lower_bound = f"least(median - _sorted[{q1_index}], _sorted[{q1_index} + {mid_index}] - median)"
    candidates = median_df.where(
        col(value_col) > expr(rule.threshold("median", mad_lower_bound))
    )
    mad_df = _with_median(candidates, "transform(_sorted, x -> abs(x - median))", "mad")
    threshold = expr(rule.threshold("median", "mad")).alias("threshold")
    return mad_df.select(*series.columns, "median", "mad", threshold).where(
        col(value_col) > col("threshold")
    )


def find_loss_spikes(
    records: DataFrame, rule: SpikeRule = DEFAULT_SPIKE_RULE
) -> DataFrame:
    """For each step whose training loss is a spike, the examples whose own loss exceeds the same threshold.

    The log is read a second time for those examples, but only the records of the spikes are shuffled then.
    """
    train = select_split(records, TRAIN)
    step_keys = ["run_id", "step"]
    losses = (
        deduplicate_records(train)
        .groupBy(*step_keys)
        .agg(*loss_aggregates())
        .where("n_records > 0")
    )
    series = losses.select(*step_keys, col("mean_loss").alias("step_loss"))
    spikes = broadcast_if_small(
        stage(find_spikes(series, ["run_id"], "step", "step_loss", rule), "spikes")
    )
    examples = (
        deduplicate_records(train.join(spikes, step_keys, "left_semi"))
        .where(is_usable())
        .join(spikes, step_keys)
    )
    return (
        examples.withColumn("example_loss", try_divide("loss_sum", "n_tokens"))
        .where("example_loss > threshold")
        .select(
            *step_keys,
            "example_id",
            "example_loss",
            "step_loss",
            col("median").alias("median_loss"),
            "mad",
        )
    )


def summarize_spike_examples(spikes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Aggregate the output of ``find_loss_spikes`` per example and add its texts, to review it for removal.

    An example that spikes in several runs is more likely at fault than one seen in a single diverging run.
    ``worst_excess`` is its maximum loss above the rolling median. Texts are null for examples missing from ``pairs``.
    """
    per_run = spikes.groupBy("example_id", "run_id").agg(
        *aliased_exprs(n="count(*)", excess="max(example_loss - median_loss)")
    )
    per_example = per_run.groupBy("example_id").agg(
        *aliased_exprs(n_spikes="sum(n)", n_runs="count(*)", worst_excess="max(excess)")
    )
    per_example = stage(per_example, "blamed")
    texts = pairs.join(
        broadcast_if_small(per_example.select("example_id")), "example_id", "left_semi"
    )
    return per_example.join(
        texts.select("example_id", "instruction", "output"), "example_id", "left"
    )


def _with_median(df: DataFrame, array_expr: str, output_col: str) -> DataFrame:
    """Add an array's median, and the sorted array as ``_sorted``. ``explode`` stops filters from repeating the sort."""
    sorted_arrays = df.withColumn(
        "_sorted", expr(f"explode(array(sort_array({array_expr})))")
    )
    return sorted_arrays.withColumn(
        output_col,
        expr("(_sorted[(size(_sorted) - 1) div 2] + _sorted[size(_sorted) div 2]) / 2"),
    )
