"""Language model interface used by jobs, and a lookup-table next-token model."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from typing import Protocol

import numpy as np

from tuneprep.functions.batches import SLICE_ROWS, Ragged
from tuneprep.models.adapter import Adapter
from tuneprep.models.sampling import sample_from_scores, uniform_draws
from tuneprep.models.tokenizers import Tokenizer
from tuneprep.settings import (
    DEFAULT_SAMPLING,
    DEFAULT_TEMPLATE,
    SYSTEM_PROMPT,
    ChatTemplate,
    Sampling,
)

# Maximum size of the token count matrix (sequences per batch x vocabulary size).
COUNTER_CELLS = 1 << 23

# Maximum size of the candidate score matrix (target tokens per block x candidates).
FORECAST_CELLS = 1 << 17


class LanguageModel(Protocol):
    """Model interface required by the operators.

    ``batch_rows`` is the number of sequences per call. ``fingerprint`` changes whenever the weights do,
    which prevents one model's saved results from being reused for another.
    """

    batch_rows: int
    fingerprint: str

    def generate(
        self,
        prompts: Ragged,
        limits: np.ndarray,
        seeds: np.ndarray,
        sampling: Sampling,
        stop_id: int,
    ) -> Ragged:
        """Generate token ids for each prompt with its own seed, until ``stop_id`` (inclusive) or its limit."""

    def token_losses(self, sequences: Ragged, is_target: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood of each target token, given the preceding tokens in its sequence."""


@dataclass(frozen=True)
class Assistant:
    """A model bundled with its tokenizer, sampling settings, system prompt and chat template."""

    model: LanguageModel
    tokenizer: Tokenizer
    sampling: Sampling = DEFAULT_SAMPLING
    system_prompt: str = SYSTEM_PROMPT
    template: ChatTemplate = DEFAULT_TEMPLATE

    @property
    def fingerprint(self) -> str:
        parts = (
            self.model.fingerprint,
            self.tokenizer.fingerprint,
            self.sampling,
            self.system_prompt,
            self.template,
        )
        return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class TableModel:
    """Next-token model that looks up a short list of candidates by the previous token.

    A candidate's score is its logit plus its repeat weight times its count in the sequence so far; all other
    tokens score 0. The three arrays have one row per previous token, and padding slots have a logit of ``-inf``.
    """

    candidates: np.ndarray
    logits: np.ndarray
    repeat_weights: np.ndarray
    adapter: Adapter | None = None
    _derived: dict = field(default_factory=dict, init=False, repr=False)

    @property
    def size(self) -> int:
        return len(self.candidates)

    @property
    def batch_rows(self) -> int:
        return max(1, min(SLICE_ROWS, COUNTER_CELLS // self.size))

    @property
    def fingerprint(self) -> str:
        arrays = [self.candidates, self.logits, self.repeat_weights]
        if self.adapter is not None:
            arrays += [self.adapter.scale * self.adapter.lora_a, self.adapter.lora_b]
        return hashlib.sha256(b"".join(array.tobytes() for array in arrays)).hexdigest()

    def with_adapter(self, adapter: Adapter | None) -> TableModel:
        return replace(self, adapter=adapter)

    def unlisted_summary(self, prev_ids: np.ndarray, top_k: int) -> np.ndarray:
        """Summarise the non-candidate tokens, with one row per previous token.

        Each row holds the ``top_k`` ids followed by their scores, or the log-sum-exp of all non-candidate scores
        if ``top_k`` is 0. With an adapter, each row requires a full vocabulary scan.
        """
        with np.errstate(divide="ignore"):
            if top_k:
                # Without an adapter all non-candidates tie, so the top k are among the lowest ids.
                width = (
                    min(self.size, top_k + self.candidates.shape[1])
                    if self.adapter is None
                    else self.size
                )
                return np.vstack(
                    [
                        np.hstack(_best(scores, top_k))
                        for scores in self._unlisted_scores(prev_ids, width)
                    ]
                )
            if self.adapter is None:
                return np.log(
                    self.size
                    - (self.logits[prev_ids] > -np.inf).sum(axis=1, keepdims=True)
                )
            return np.vstack(
                [
                    _log_sum_exp(scores)[:, None]
                    for scores in self._unlisted_scores(prev_ids, self.size)
                ]
            )

    def with_summary(self, summary: np.ndarray, top_k: int) -> TableModel:
        """Return a copy with the full-vocabulary ``unlisted_summary`` cached, so workers need not recompute it."""
        model = replace(self)
        model._derived[self._whole_summary.__name__, top_k] = summary
        return model

    def generate(
        self,
        prompts: Ragged,
        limits: np.ndarray,
        seeds: np.ndarray,
        sampling: Sampling,
        stop_id: int,
    ) -> Ragged:
        shortlist_ids, logits, repeat_weights = self._once(
            self._shortlist, sampling.top_k
        )
        counts = self._counters(
            prompts.lengths.astype(np.int64) + np.maximum(limits, 0)
        )
        np.add.at(
            counts.ravel(),
            prompts.rows * self.size + prompts.values,
            counts.dtype.type(1),
        )

        active_rows = np.flatnonzero(limits > 0)
        last_ids = prompts.values[prompts.bounds[active_rows + 1] - 1]
        sampled_rows = [active_rows[:0]]
        sampled_ids = [last_ids[:0]]
        while len(active_rows):
            step = len(sampled_ids)
            repeat_counts = counts.take(
                active_rows[:, None] * self.size + shortlist_ids[last_ids]
            )
            scores = logits[last_ids] + repeat_weights[last_ids] * repeat_counts
            last_ids = shortlist_ids[
                last_ids,
                sample_from_scores(
                    scores, uniform_draws(seeds[active_rows], step), sampling
                ),
            ]
            counts[active_rows, last_ids] += 1
            sampled_rows.append(active_rows)
            sampled_ids.append(last_ids)
            unfinished = (last_ids != stop_id) & (limits[active_rows] > step)
            active_rows = active_rows[unfinished]
            last_ids = last_ids[unfinished]

        row_indices = np.concatenate(sampled_rows)
        sort_order = np.argsort(row_indices, kind="stable")
        return Ragged(
            np.concatenate(sampled_ids)[sort_order],
            np.bincount(row_indices, minlength=len(prompts)),
        )

    def token_losses(self, sequences: Ragged, is_target: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.empty(0),
                *(scores.losses for scores in self.forecasts(sequences, is_target)),
            ]
        )

    def forecasts(self, sequences: Ragged, is_target: np.ndarray) -> Iterator[Forecast]:
        """Yield candidate probabilities and losses for the target tokens, in consecutive blocks."""
        positions = np.flatnonzero(is_target)
        prev_ids = sequences.values[positions - 1]
        targets = sequences.values[positions]
        repeat_counts = self._candidate_repeats(sequences, is_target)
        block_size = max(1, FORECAST_CELLS // self.candidates.shape[1])
        for start in range(0, len(positions), block_size):
            block = slice(start, start + block_size)
            yield self._forecast(prev_ids[block], targets[block], repeat_counts[block])

    def _forecast(
        self, prev_ids: np.ndarray, targets: np.ndarray, repeat_counts: np.ndarray
    ) -> Forecast:
        scores = (
            self._once(self._candidate_logits)[prev_ids]
            + self.repeat_weights[prev_ids] * repeat_counts
        )

        target_scores = np.zeros(len(targets))
        if self.adapter is not None:
            target_scores = self.adapter.shifts_of(prev_ids, targets[:, None])[:, 0]
        target_slots = np.nonzero(
            (self.candidates[prev_ids] == targets[:, None]) & (scores > -np.inf)
        )
        target_scores[target_slots[0]] = scores[target_slots]

        log_unlisted = self._once(self._whole_summary, 0)[prev_ids, 0]
        max_score = np.maximum(scores.max(axis=1), log_unlisted)
        exp_scores = np.exp(scores - max_score[:, None])
        total = exp_scores.sum(axis=1) + np.exp(log_unlisted - max_score)
        log_total = max_score + np.log(total)
        return Forecast(
            prev_ids,
            targets,
            exp_scores / total[:, None],
            log_total,
            log_total - target_scores,
        )

    def _counters(self, final_lengths: np.ndarray) -> np.ndarray:
        """Allocate per-sequence token counts in the smallest safe dtype, since lookups dominate the runtime."""
        return np.zeros(
            (len(final_lengths), self.size),
            np.min_scalar_type(final_lengths.max(initial=0)),
        )

    def _candidate_repeats(
        self, sequences: Ragged, is_target: np.ndarray
    ) -> np.ndarray:
        """Count each candidate's occurrences before each target token, vectorised across sequences."""
        counts = self._counters(sequences.lengths)
        repeat_counts = np.empty(
            (is_target.sum(), self.candidates.shape[1]), counts.dtype
        )
        starts = sequences.bounds[:-1]
        target_indices = np.cumsum(is_target) - 1
        for offset in range(sequences.lengths.max(initial=0)):
            rows = np.flatnonzero(sequences.lengths > offset)
            positions = starts[rows] + offset
            target_mask = is_target[positions]
            candidates = self.candidates[sequences.values[positions[target_mask] - 1]]
            repeat_counts[target_indices[positions[target_mask]]] = counts.take(
                rows[target_mask, None] * self.size + candidates
            )
            counts[rows, sequences.values[positions]] += 1
        return repeat_counts

    def _once(self, compute_fn: Callable, *args: int):
        """Lazily compute and cache a table derived from the weights, on first use in each worker."""
        key = (compute_fn.__name__, *args)
        if key not in self._derived:
            self._derived[key] = compute_fn(*args)
        return self._derived[key]

    def _candidate_logits(self) -> np.ndarray:
        if self.adapter is None:
            return self.logits
        return self.logits + self.adapter.shifts_of(
            np.arange(self.size), self.candidates
        )

    def _unlisted_scores(
        self, prev_ids: np.ndarray, width: int
    ) -> Iterator[np.ndarray]:
        """Yield scores for the first ``width`` tokens with candidates masked out, in blocks of previous tokens."""
        block_rows = self.size if self.adapter is None else self.adapter.block_rows
        for start in range(0, len(prev_ids), block_rows):
            block = prev_ids[start : start + block_rows]
            scores = (
                np.zeros((len(block), width))
                if self.adapter is None
                else self.adapter.shifts(block)
            )
            rows, slots = np.nonzero(
                (self.logits[block] > -np.inf) & (self.candidates[block] < width)
            )
            scores[rows, self.candidates[block[rows], slots]] = -np.inf
            yield scores

    def _whole_summary(self, top_k: int) -> np.ndarray:
        return self.unlisted_summary(np.arange(self.size), top_k)

    def _shortlist(self, top_k: int) -> list[np.ndarray]:
        """Return ids, logits and repeat weights of all possible ``top_k`` tokens per previous token, sorted by id."""
        extra_ids, extra_logits = np.hsplit(self._once(self._whole_summary, top_k), 2)
        ids = np.hstack([self.candidates, extra_ids.astype(np.int32)])
        logits = np.hstack([self._candidate_logits(), extra_logits])
        repeat_weights = np.hstack([self.repeat_weights, np.zeros(extra_ids.shape)])
        sort_order = np.argsort(ids, axis=1)
        return [
            np.take_along_axis(table, sort_order, axis=1)
            for table in (ids, logits, repeat_weights)
        ]


@dataclass(frozen=True)
class Forecast:
    """``TableModel`` outputs, with one entry per target token. ``log_total`` is the log of the softmax denominator."""

    previous: np.ndarray
    targets: np.ndarray
    candidate_probabilities: np.ndarray
    log_total: np.ndarray
    losses: np.ndarray


def _log_sum_exp(scores: np.ndarray) -> np.ndarray:
    max_score = np.nan_to_num(scores.max(axis=1), neginf=0.0)
    return max_score + np.log(np.exp(scores - max_score[:, None]).sum(axis=1))


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's top ``k`` scores, breaking ties by lowest index."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    higher = scores > threshold
    tied = scores == threshold
    top_k_mask = higher | (
        tied & (tied.cumsum(axis=1) <= k - higher.sum(axis=1, keepdims=True))
    )
    return np.nonzero(top_k_mask)[1].reshape(-1, k), scores[top_k_mask].reshape(-1, k)
