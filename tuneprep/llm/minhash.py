"""MinHash signatures of word shingles, with Bayesian early pruning of candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tuneprep.functions.batches import Ragged
from tuneprep.llm.texts import Coded, concat_ranges, split_words, windows
from tuneprep.settings import SEED, require_positive

# MinHash values are truncated to two bytes. A collision can only send an extra pair to exact verification.
VALUE_TYPE = np.dtype("<u2")

# Number of signature values compared between checks of the posterior.
VALUES_PER_STEP = 32

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of values."""
    mixed = (first * _HASH_MULTIPLIER + second) * _HASH_MULTIPLIER
    return mixed ^ mixed >> np.uint64(29)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold, LSH banding and pruning parameters for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their sets of ``width``-word shingles is at least ``threshold``.
    A shorter or empty text forms a single shingle. A pair becomes a candidate if it matches in any of ``bands`` bands
    of ``band_values`` MinHash values. A candidate is pruned once its posterior probability of reaching the
    threshold falls below ``tolerance``. With the defaults, the false negative rate is below 1 in 100,000 for pairs
    exactly at the threshold, and below 1 in 100 million at similarity 0.85.
    """

    threshold: float = 0.8
    width: int = 5
    fold_case: bool = True
    bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-7
    seed: int = SEED

    def __post_init__(self) -> None:
        require_positive(
            width=self.width, bands=self.bands, band_values=self.band_values
        )
        if not (0 < self.threshold <= 1 and 0 <= self.tolerance < 1):
            raise ValueError("threshold must lie in (0, 1] and tolerance in [0, 1)")

    @property
    def n_values(self) -> int:
        return self.bands * self.band_values

    def posteriors(self, n_compared: int) -> list[float]:
        """Return the probability that a pair meets the threshold, indexed by match count among ``n_compared`` values.

        Under a uniform prior the similarity follows Beta(matches + 1, mismatches + 1), whose upper tail equals
        the lower tail of a binomial distribution with one extra trial.
        """
        trials, p = n_compared + 1, self.threshold
        return list(
            accumulate(
                math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
                for k in range(trials)
            )
        )

    @cached_property
    def steps(self) -> list[tuple[slice, int]]:
        """The signature slice compared at each pruning step, and the minimum cumulative matches needed to pass."""
        steps = []
        for start in range(0, self.n_values, VALUES_PER_STEP):
            stop = min(start + VALUES_PER_STEP, self.n_values)
            min_matches = sum(
                posterior < self.tolerance for posterior in self.posteriors(stop)
            )
            steps.append((slice(start, stop), min(min_matches, stop)))
        return steps

    def promising(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that pass every pruning step. Pruned pairs are not compared further."""
        match_counts = np.zeros(len(left), np.int64)
        for columns, min_matches in self.steps:
            match_counts += np.count_nonzero(
                signatures[left, columns] == signatures[right, columns], axis=1
            )
            keep_mask = match_counts >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            match_counts = match_counts[keep_mask]
        return left, right

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return each text's MinHash signature as bytes, from ``n_values`` independent shingle hash permutations."""
        words = self.words(texts)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, np.asarray(words.keys.cast(pa.binary()))),
            np.uint64,
        )
        shingles = windows(
            words.codes.like(word_hashes[words.codes.values]), self.width, mix
        )
        hashes = shingles.values.astype(np.uint32)
        starts = shingles.bounds[:-1]

        factors = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.n_values, dtype=np.uint32
            )
            | 1
        )
        minima = np.column_stack(
            [np.minimum.reduceat(hashes * factor, starts) for factor in factors]
        )
        return pa.array(map(bytes, minima.astype(VALUE_TYPE)), pa.binary())

    def words(self, texts: pa.Array) -> Coded:
        """Split each text into words, padding short texts to the shingle width with empty strings."""
        words = split_words(pc.utf8_lower(texts) if self.fold_case else texts)
        lengths = np.maximum(words.codes.lengths, self.width)
        padded = Ragged(np.full(lengths.sum(), len(words.keys), np.int32), lengths)
        padded.values[concat_ranges(padded.bounds[:-1], words.codes.lengths)] = (
            words.codes.values
        )
        return Coded(padded, pa.concat_arrays([words.keys, pa.array([""])]))
