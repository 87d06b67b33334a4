"""Reproducible next-token sampling for a batch of sequences."""

from __future__ import annotations

import numpy as np

from tuneprep.settings import Sampling


def uniform_draws(seeds: np.ndarray, step: int) -> np.ndarray:
    """Return the ``step``-th value in [0, 1) of each seed's SplitMix64 stream (Steele et al., 2014).

    A row's draws depend only on its seed, so batching and task retries cannot change the output.
    """
    state = seeds.view(np.uint64) + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((state ^ (state >> 31)) >> 11) / 2.0**53


def sample_from_scores(
    scores: np.ndarray, draws: np.ndarray, sampling: Sampling
) -> np.ndarray:
    """Sample a column index per row using its uniform draw. Tied scores are ranked by lowest index."""
    selected = scores.argmax(axis=1)
    if sampling.top_k > 1:
        # Fast path: the argmax is always selected if its probability over the full row is at least top_p or
        # the draw. This holds for most rows, which can then skip the sort.
        max_score = scores[np.arange(len(scores)), selected, None]
        max_prob = 1 / np.exp((scores - max_score) / sampling.temperature).sum(axis=1)
        needs_sort = max_prob < np.minimum(draws, sampling.top_p)
        selected[needs_sort] = _sample_ranked(
            scores[needs_sort], draws[needs_sort], sampling
        )
    return selected


def _sample_ranked(
    scores: np.ndarray, draws: np.ndarray, sampling: Sampling
) -> np.ndarray:
    rows = np.arange(len(scores))
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, : sampling.top_k]
    top_scores = scores[rows[:, None], top_indices]
    cumulative_mass = np.exp(
        (top_scores - top_scores[:, :1]) / sampling.temperature
    ).cumsum(axis=1)
    top_p_cutoff = (cumulative_mass >= sampling.top_p * cumulative_mass[:, -1:]).argmax(
        axis=1
    )
    threshold = draws * cumulative_mass[rows, top_p_cutoff]
    return top_indices[rows, (cumulative_mass >= threshold[:, None]).argmax(axis=1)]
