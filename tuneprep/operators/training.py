"""Distributed operations for training an adapter on a frozen table model.

The examples are read once. For every preceding token, Spark sums how often each target followed it and how much
probability the frozen model assigned to each next token. An adapter only reweights those probabilities, so by
Jensen's inequality these sums give an upper bound on its training loss, which is exact for an untrained adapter.
Each optimiser step lowers that bound over all examples, at a cost independent of the number of examples.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from tuneprep.functions.batches import Ragged, slice_batches
from tuneprep.functions.sql import aliased_exprs
from tuneprep.models.adapter import MAX_SCORE_CELLS, Adapter
from tuneprep.models.language import TableModel
from tuneprep.operators.generation import get_target_mask
from tuneprep.runtime import broadcast_model, materialize

# Sentinel ``token_no`` for the row that represents any single token outside a preceding token's candidates.
UNLISTED_TOKEN = -1

_SUM_COLUMNS = ("observed", "expected", "loss_sum")


def transition_sums(examples: DataFrame, model: TableModel) -> DataFrame:
    """Sum the ``observed`` and ``expected`` counts per ``prev_no`` and ``token_no`` over the supervised tokens.

    ``expected`` is null for non-candidate tokens; the ``UNLISTED_TOKEN`` row holds that value and the ``loss_sum``.
    """
    broadcast_frozen_model = broadcast_model(examples.sparkSession, model)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frozen_model = broadcast_frozen_model.value
        vocab_size = frozen_model.size
        is_candidate = frozen_model.logits > -np.inf
        expected = np.zeros(is_candidate.shape)
        unlisted_expected = np.zeros(vocab_size)
        losses = np.zeros(vocab_size)
        seen = np.zeros(vocab_size, bool)
        for batch in slice_batches(batches, frozen_model.batch_rows):
            ids, labels = map(Ragged.from_arrow, batch.columns)
            is_target = get_target_mask(labels)
            for prediction in frozen_model.forecasts(ids, is_target):
                for slot, probabilities in enumerate(
                    prediction.candidate_probabilities.T
                ):
                    np.add.at(expected[:, slot], prediction.previous, probabilities)
                np.add.at(
                    unlisted_expected,
                    prediction.previous,
                    np.exp(-prediction.log_total),
                )
                np.add.at(losses, prediction.previous, prediction.losses)
            target_indices = np.flatnonzero(is_target)
            prev_ids = ids.values[target_indices - 1].astype(np.int64)
            seen[prev_ids] = True
            transitions, counts = np.unique(
                prev_ids * vocab_size + ids.values[target_indices], return_counts=True
            )
            yield _build_sums_batch(
                *np.divmod(transitions, vocab_size), observed=counts
            )
        rows, slots = np.nonzero(is_candidate & seen[:, None])
        yield _build_sums_batch(
            rows, frozen_model.candidates[rows, slots], expected=expected[rows, slots]
        )
        rows = np.flatnonzero(seen)
        yield _build_sums_batch(
            rows,
            np.full(len(rows), UNLISTED_TOKEN),
            expected=unlisted_expected[rows],
            loss_sum=losses[rows],
        )

    return (
        examples.select("input_ids", "labels")
        .mapInArrow(
            sum_partition,
            "prev_no long, token_no long, "
            + ", ".join(f"{name} double" for name in _SUM_COLUMNS),
        )
        .groupBy("prev_no", "token_no")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )


def _build_sums_batch(
    prev_ids: np.ndarray, token_ids: np.ndarray, **sums: np.ndarray
) -> pa.RecordBatch:
    nulls = pa.nulls(len(prev_ids), pa.float64())
    values = {
        name: sums[name].astype(np.float64) if name in sums else nulls
        for name in _SUM_COLUMNS
    }
    return pa.record_batch(
        {"prev_no": prev_ids, "token_no": token_ids.astype(np.int64), **values}
    )


def shard_transition_sums(sums: DataFrame, vocab_size: int) -> DataFrame:
    """Materialize the transition sums as one row per shard of preceding tokens whose scores fit in memory."""
    n_shards = math.ceil(vocab_size / max(1, MAX_SCORE_CELLS // vocab_size))
    n_tasks = min(n_shards, sums.sparkSession.sparkContext.defaultParallelism)
    n_shards = math.ceil(n_shards / n_tasks) * n_tasks
    shards = sums.groupBy((col("prev_no") % n_shards).cast("int").alias("shard")).agg(
        collect_list(struct(*sums.columns)).alias("sums")
    )
    return materialize(shards.repartitionById(n_tasks, "shard").select("sums"))


def compute_adapter_gradients(shards: DataFrame, adapter: Adapter) -> DataFrame:
    """Compute the summed loss ``gradient`` per ``token_no``, concatenating the ``lora_a`` and ``lora_b`` parts.

    ``n_targets`` and ``loss_sum`` cover the supervised tokens that follow that token.
    """
    broadcast_adapter = broadcast_model(shards.sparkSession, adapter)
    vocab_size, rank = adapter.lora_a.shape

    def compute_partition_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_targets = np.zeros(vocab_size)
        losses = np.zeros(vocab_size)
        gradient = np.zeros((vocab_size, 2 * rank))
        for batch in slice_batches(batches, 1):
            prev_ids, *shard_stats, gradient_b = _compute_shard_gradient(
                batch["sums"].flatten(), broadcast_adapter.value
            )
            n_targets[prev_ids], losses[prev_ids], gradient[prev_ids, :rank] = (
                shard_stats
            )
            gradient[:, rank:] += gradient_b
        sums = {
            "n_targets": n_targets,
            "loss_sum": losses,
            "gradient": Ragged.from_matrix(gradient).to_arrow(),
        }
        yield pa.record_batch({"token_no": np.arange(vocab_size), **sums})

    gradient_sums = ", ".join(f"sum(gradient[{i}])" for i in range(2 * rank))
    return (
        shards.mapInArrow(
            compute_partition_gradients,
            "token_no long, n_targets double, loss_sum double, gradient array<double>",
        )
        .groupBy("token_no")
        .agg(
            *aliased_exprs(
                n_targets="sum(n_targets)",
                loss_sum="sum(loss_sum)",
                gradient=f"array({gradient_sums})",
            )
        )
    )


def _compute_shard_gradient(
    sums: pa.StructArray, adapter: Adapter
) -> tuple[np.ndarray, ...]:
    """Return a shard's preceding token ids, target counts, losses, and ``lora_a`` and ``lora_b`` gradients."""
    prev_no, token_ids, observed, expected, frozen_loss = (
        f.to_numpy(zero_copy_only=False) for f in sums.flatten()
    )
    prev_ids, rows = np.unique(prev_no, return_inverse=True)
    is_unlisted = token_ids == UNLISTED_TOKEN
    is_observed = ~np.isnan(observed)
    is_candidate = ~is_unlisted & ~np.isnan(expected)

    mass = np.empty((len(prev_ids), len(adapter.lora_b)))
    mass[rows[is_unlisted]] = expected[is_unlisted, None]
    mass[rows[is_candidate], token_ids[is_candidate]] = expected[is_candidate]
    losses = np.bincount(rows[is_unlisted], frozen_loss[is_unlisted])
    rows = rows[is_observed]
    token_ids = token_ids[is_observed]
    observed = observed[is_observed]
    n_targets = np.bincount(rows, observed)

    logit_shifts = adapter.shifts(prev_ids)
    losses -= np.bincount(rows, observed * logit_shifts[rows, token_ids])
    mass *= np.exp(logit_shifts, out=logit_shifts)
    normalizer = mass.sum(axis=1) / n_targets
    losses += n_targets * np.log(normalizer)

    # The gradient with respect to the logits is the adapted model's expected counts minus the observed counts.
    mass /= normalizer[:, None]
    mass[rows, token_ids] -= observed
    gradient_a = mass @ adapter.lora_b
    gradient_b = mass.T @ adapter.lora_a[prev_ids]
    return (
        prev_ids,
        n_targets,
        losses,
        adapter.scale * gradient_a,
        adapter.scale * gradient_b,
    )
