"""Row ordering for training and inspection: shuffled epochs, batches, steps and positions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    first,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from tuneprep.functions.numbers import floor_div
from tuneprep.operators.numbering import ascending, with_row_index, shuffled
from tuneprep.runtime import broadcast_if_small, materialize, choose_partition_count
from tuneprep.settings import (
    DEFAULT_SCHEDULE,
    EVALUATION_SIZE,
    LEARNING_RATE,
    SEED,
    WARMUP_STEPS,
    TrainingSchedule,
    require_positive,
)

# Maximum number of rows selected with a per-task top-k; later positions require a full row index.
MAX_TOP_ROWS = 1000

# Number of a group's salted partitions merged by one task.
MERGE_FAN_IN = 32


def epoch_order(
    df: DataFrame, epochs: int = 1, seed: int = SEED, key: str = "example_id"
) -> DataFrame:
    """Repeat each row once per ``epoch`` and add its shuffled ``position`` within that epoch.

    The permutation depends only on the seed, the epoch number and the set of keys.
    """
    require_positive(epochs=epochs)
    epochs_df = df.withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
    return with_row_index(
        epochs_df, shuffled(epochs_df, ["epoch", key], seed), by=["epoch"]
    )


def join_in_epoch_order(
    df: DataFrame,
    layout_df: DataFrame,
    epoch: int = 0,
    seed: int = SEED,
    key: str = "example_id",
) -> DataFrame:
    """Join ``layout_df``, which has one row per ``key``, and partition the result by the epoch's ``epoch_order``.

    A row's target partition is derived from its join key, so both tables are shuffled directly to it. Wide rows are
    shuffled once, instead of once for the join and again for the ordering.
    """
    ordering = shuffled(df, ["epoch", key], seed)
    union_df = df.select(key, struct("*").alias("row")).unionByName(
        layout_df.select(key, struct(*layout_df.drop(key).columns).alias("added")),
        allowMissingColumns=True,
    )
    return (
        union_df.withColumn("epoch", lit(epoch))
        .withColumn("part", ordering.range_no)
        .repartitionById(ordering.n_ranges, "part")
        .withColumn(
            "added",
            first("added", ignorenulls=True).over(Window.partitionBy("part", key)),
        )
        .where("row IS NOT NULL")
        .select("row.*", "added.*")
    )


def assign_batches(
    ordered_df: DataFrame, schedule: TrainingSchedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Add ``micro_batch``, the one-based optimizer ``step`` and ``checkpoint_interval``, derived from ``position``."""
    position = col("position")
    return ordered_df.withColumns(
        {
            "micro_batch": floor_div(position, schedule.batch_size),
            "step": floor_div(position, schedule.rows_per_step) + 1,
            "checkpoint_interval": floor_div(
                position, schedule.rows_per_step * schedule.checkpoint_every
            ),
        }
    )


def with_learning_rate(
    steps_df: DataFrame, peak: float = LEARNING_RATE, warmup_steps: int = WARMUP_STEPS
) -> DataFrame:
    """Add the ``learning_rate`` for each ``step`` of a full training run. The input is read twice.

    The rate warms up from 0 to ``peak``, then decays linearly, reaching 0 after the last step.
    """
    completed_steps = col("step") - 1
    n_steps = steps_df.agg(F.max("step")).first()[0] or 0
    warmup = completed_steps / max(warmup_steps, 1)
    decay = (n_steps - completed_steps) / max(n_steps - warmup_steps, 1)
    return steps_df.withColumn(
        "learning_rate",
        peak * when(completed_steps < warmup_steps, warmup).otherwise(decay),
    )


def get_rows_after_checkpoint(
    batched_df: DataFrame,
    interrupted_step: int,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Return the rows needed to resume a run stopped during ``interrupted_step``, with the last ``checkpoint_step``."""
    checkpoint_step = (
        max(interrupted_step - 1, 0)
        // schedule.checkpoint_every
        * schedule.checkpoint_every
    )
    remaining_df = batched_df.where(
        col("position") >= checkpoint_step * schedule.rows_per_step
    )
    return remaining_df.withColumn("checkpoint_step", lit(checkpoint_step).cast("long"))


def assign_batches_by_key(
    df: DataFrame, key: str, batch_size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based ``batch_no`` that splits each group into batches of ``batch_size`` rows by ascending ``key``.

    ``df`` is materialized so that indexing it does not rescan its sources.
    """
    require_positive(batch_size=batch_size)
    materialized_df = materialize(df)
    indexed_df = with_row_index(
        materialized_df,
        ascending(materialized_df, key, choose_partition_count(df)),
        by,
        name="batch_no",
    )
    return indexed_df.withColumn("batch_no", floor_div(col("batch_no"), batch_size))


def head(df: DataFrame, n: int = EVALUATION_SIZE, key: str = "example_id") -> DataFrame:
    """Return the ``n`` rows with the lowest keys, with their ``position``. This is not a random sample."""
    if n > MAX_TOP_ROWS:
        head_df = df.where(build_head_filter(df, n, key))
        return with_row_index(head_df, ascending(head_df, key))
    rank = row_number().over(Window.orderBy(key))
    return df.orderBy(key).limit(n).withColumn("position", rank.cast("long") - 1)


def build_head_filter(
    df: DataFrame, n: int = EVALUATION_SIZE, key: str = "example_id"
) -> Column:
    """Build a predicate for the ``head`` rows that can be pushed down to any scan. Only keys are ranked."""
    keys_df = df.select(key)
    if n > MAX_TOP_ROWS:
        head_keys_df = with_row_index(keys_df, ascending(keys_df, key)).where(
            col("position") < n
        )
    else:
        head_keys_df = keys_df.orderBy(key).limit(n)
    return col(key) <= lit(head_keys_df.agg(F.max(key)).first()[0])


def top_n_per_group(
    df: DataFrame, by: str, order_cols: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order_cols``, which must have no ties, with a one-based ``rank_col``.

    No single task holds a large group. Up to ``MAX_TOP_ROWS``, Spark applies the limit before the shuffle. Above
    that, each group is salted across all tasks and the partial results are merged by tree reduction.
    """

    def select_top_n(candidates_df: DataFrame, *group_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
        return candidates_df.withColumn(rank_col, rank).where(col(rank_col) <= n)

    n_salts = choose_partition_count(df) if n > MAX_TOP_ROWS else 1
    while n_salts > 1:
        salted_df = df.withColumn(
            "_salt", pmod(F.hash(by, *order_cols), n_salts)
        ).repartitionById(n_salts, "_salt")
        df = select_top_n(salted_df, "_salt", by).drop("_salt")
        n_salts = math.ceil(n_salts / MERGE_FAN_IN)
    return select_top_n(df, by)


def rows_at(
    df: DataFrame,
    positions: Sequence[int],
    key: str = "example_id",
    by: Sequence[str] = ("split",),
) -> DataFrame:
    """Return each group's rows at the requested zero-based ``position`` values, indexed by ascending ``key``.

    Only the keys are ranked; the other columns are joined back for the selected rows.
    """
    keys_df = df.select(*by, key)
    max_rank = max(positions, default=-1) + 1
    if max_rank > MAX_TOP_ROWS:
        indexed_df = with_row_index(keys_df, ascending(keys_df, key), by)
    else:
        ranked_df = keys_df.withColumn(
            "position", row_number().over(Window.partitionBy(*by).orderBy(key))
        )
        indexed_df = ranked_df.where(col("position") <= max_rank)
        indexed_df = indexed_df.withColumn("position", col("position").cast("long") - 1)
    selected_keys_df = indexed_df.where(col("position").isin(list(positions)))
    return df.join(broadcast_if_small(selected_keys_df), [*by, key])
