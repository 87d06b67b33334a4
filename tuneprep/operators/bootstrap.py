"""Exact bootstrap resampling of test pairs, distributed over blocks of rows.

Each resample draws n of the n pairs with replacement. The number of draws per block is determined by recursively
bisecting the blocks with seeded binomial draws, which each task can reproduce for its own block. As a result, tasks
process only one block at a time, resamples are never exploded into rows, and only their sums are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    element_at,
    sort_array,
    when,
)

from tuneprep.functions.numbers import floor_div
from tuneprep.functions.sql import aliased_exprs
from tuneprep.operators.comparison import head_to_head
from tuneprep.operators.metrics import (
    BLEU_COUNTS,
    EXACT_SUM_TYPE,
    ROUGE_METRICS,
    bleu_counts,
    rouge_f1,
    aggregate_scores,
    with_bleu,
    with_mean_scores,
)
from tuneprep.operators.numbering import RangeOrdering, with_row_index, shuffled
from tuneprep.runtime import broadcast_if_small, materialize
from tuneprep.settings import SEED, require_positive

RESAMPLES = 1000
BLOCK_ROWS = 2048

# Quantiles of the bootstrap distribution: the 95% confidence interval bounds and the median.
INTERVAL_QUANTILES = {"low": 0.025, "mid": 0.5, "high": 0.975}


def compute_resampled_sums(
    scores_df: DataFrame,
    columns: Sequence[str],
    order: RangeOrdering,
    resamples: int,
    seed: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Sum ``columns`` over the sampled pairs for each ``run_id`` and ``resample``.

    ``scores_df`` has one row per run and ``example_id``, with the run's row count in ``n_pairs``. ``order``
    sorts the examples consistently, so runs over the same examples get the same draws.
    """
    require_positive(resamples=resamples)

    def sum_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        run_id, block_id, n_pairs = (
            block[name][0].as_py() for name in ("run_id", "block", "n_pairs")
        )
        sample_counts = _draw_resample_counts(
            block_id, block_rows, n_pairs, resamples, seed
        )
        sums = sample_counts @ np.column_stack(
            [block[name].to_numpy() for name in columns]
        ).astype(np.float64)
        keys = {"run_id": np.full(resamples, run_id), "resample": np.arange(resamples)}
        return pa.table({**keys, **dict(zip(columns, sums.T))})

    return (
        with_row_index(
            scores_df.select("run_id", "example_id", "n_pairs", *columns),
            order,
            by=["run_id"],
        )
        .withColumn("block", floor_div(col("position"), block_rows))
        .repartition(order.n_ranges, "run_id", "block")
        .groupBy("run_id", "block")
        .applyInArrow(
            sum_block,
            "run_id long, resample long, "
            + ", ".join(f"{name} double" for name in columns),
        )
        .groupBy("run_id", "resample")
        .agg(
            *aliased_exprs(
                **{
                    name: f"double(sum(CAST({name} AS {EXACT_SUM_TYPE})))"
                    for name in columns
                }
            )
        )
    )


def _draw_resample_counts(
    block_id: int, block_rows: int, n_rows: int, resamples: int, seed: int
) -> np.ndarray:
    """Return the number of times each row of a block is drawn in each resample."""
    low, high = 0, math.ceil(n_rows / block_rows)
    n_draws = np.full(resamples, n_rows)
    while high - low > 1:
        middle = (low + high) // 2
        lower_fraction = (
            (middle - low)
            * block_rows
            / (min(high * block_rows, n_rows) - low * block_rows)
        )
        lower_draws = np.random.default_rng([seed, low, high]).binomial(
            n_draws, lower_fraction
        )
        if block_id < middle:
            high, n_draws = middle, lower_draws
        else:
            low, n_draws = middle, n_draws - lower_draws

    size = min(block_rows, n_rows - low * block_rows)
    rng = np.random.default_rng([seed, low, high])
    return np.array(
        [np.bincount(rng.integers(size, size=n), minlength=size) for n in n_draws],
        np.float64,
    )


def rouge_bootstrap(
    aligned: DataFrame, resamples: int = RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Return the observed ``mean_f1`` and its bootstrap 95% interval and median, per run and ROUGE ``metric``."""
    scores_df = materialize(
        rouge_f1(aligned).select("run_id", "example_id", *ROUGE_METRICS)
    )
    observed_df = broadcast_if_small(
        with_mean_scores(aggregate_scores(scores_df, ["run_id"]))
    )
    joined_df = scores_df.join(observed_df.select("run_id", "n_pairs"), "run_id")
    order = shuffled(aligned, ["example_id"], seed)
    sums_df = compute_resampled_sums(joined_df, ROUGE_METRICS, order, resamples, seed)

    ranks = {
        name: math.ceil(quantile * resamples)
        for name, quantile in INTERVAL_QUANTILES.items()
    }
    return (
        sums_df.unpivot("run_id", list(ROUGE_METRICS), "metric", "sum")
        .groupBy("run_id", "metric")
        .agg(sort_array(collect_list("sum")).alias("sums"))
        .join(observed_df, "run_id")
        .select(
            "run_id",
            "metric",
            "n_pairs",
            coalesce(
                *(when(col("metric") == name, col(name)) for name in ROUGE_METRICS)
            ).alias("mean_f1"),
            *(
                (element_at("sums", rank) / col("n_pairs")).alias(name)
                for name, rank in ranks.items()
            ),
        )
    )


def bleu_paired_bootstrap(
    aligned: DataFrame, resamples: int = RESAMPLES, seed: int = SEED
) -> DataFrame:
    """For each pair of runs, return both BLEU scores and the first's win rate over paired resamples (Koehn, 2004)."""
    counts_df = materialize(
        bleu_counts(aligned).select("run_id", "example_id", *BLEU_COUNTS)
    )
    observed_df = broadcast_if_small(
        with_bleu(aggregate_scores(counts_df, ["run_id"])).select(
            "run_id", "n_pairs", "bleu"
        )
    )
    order = shuffled(aligned, ["example_id"], seed)
    sums_df = compute_resampled_sums(
        counts_df.join(observed_df, "run_id"), BLEU_COUNTS, order, resamples, seed
    )

    def select_with_suffix(suffix: str) -> DataFrame:
        return observed_df.select(
            col("run_id").alias(f"run_{suffix}"), col("bleu").alias(f"bleu_{suffix}")
        )

    return (
        head_to_head(with_bleu(sums_df), "resample", "bleu")
        .join(select_with_suffix("a"), "run_a")
        .join(select_with_suffix("b"), "run_b")
        .select(
            "run_a",
            "run_b",
            "bleu_a",
            "bleu_b",
            (col("wins_a") / resamples).alias("win_share"),
        )
    )
