"""Random trees and recall bounds for a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each text is represented by a MinHash signature, whose values are called *tokens*. A tree node is identified by the
hash of its path. That hash selects one or more signature positions, and for each position, every text in the node
is routed to the child for its token. Two texts follow the same branch with probability equal to the fraction of
their tokens that match.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import count
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from tuneprep.functions.batches import Ragged
from tuneprep.llm.minhash import mix
from tuneprep.llm.texts import Coded, distinct, concat_ranges, split_words, windows
from tuneprep.settings import SEED, require_positive

TOKEN_TYPE = np.dtype("<u2")

Sizes = TypeVar("Sizes", np.ndarray, Column)


@dataclass(frozen=True)
class PathTreeConfig:
    """Similarity threshold, target recall and tree parameters for the chosen-path join.

    Two texts match if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``. Words
    are split on ASCII whitespace and compared ignoring ASCII case. A text with fewer than ``width`` words has one
    shingle, and a text with no words has none. A pair exactly at the threshold is found with probability at least
    ``recall`` regardless of tree depth, and more similar pairs with higher probability. Nodes with at most
    ``leaf_size`` texts are leaves.
    """

    threshold: float = 0.8
    width: int = 4
    recall: float = 0.99999
    n_tokens: int = 128
    leaf_size: int = 250
    seed: int = SEED

    def __post_init__(self) -> None:
        require_positive(
            width=self.width, n_tokens=self.n_tokens, leaf_size=self.leaf_size
        )
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        if self.min_agreements == 0:
            raise ValueError(
                f"{self.n_tokens} tokens are too few for this threshold and recall"
            )

    @cached_property
    def _agreement_law(self) -> np.ndarray:
        """Binomial distribution of the number of matching tokens for a pair at the threshold."""
        n, p = self.n_tokens, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    @cached_property
    def min_agreements(self) -> int:
        """Minimum matching tokens for a candidate pair. Pruning uses at most a tenth of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_law), (1 - self.recall) / 10, "right"
            )
        )

    @property
    def branching(self) -> float:
        """Mean number of positions sampled per node, large enough to retain pairs that reach ``min_agreements``."""
        return self.n_tokens / self.min_agreements

    @cached_property
    def n_trees(self) -> int:
        return next(n for n in count(1) if self.miss_probability(n) <= 1 - self.recall)

    def miss_probability(self, n_trees: int) -> float:
        """Return an upper bound on the probability that a pair at the threshold is pruned or separated in all trees.

        The nodes containing both texts form a branching process; the bound uses its extinction probability.
        """
        min_branches, extra_prob = divmod(self.branching, 1)
        match_rate = np.linspace(0, 1, self.n_tokens + 1)
        extinction_prob = np.zeros(self.n_tokens + 1)
        for _ in range(1000):
            branch_failure_prob = 1 - match_rate * (1 - extinction_prob)
            extinction_prob = branch_failure_prob**min_branches * (
                1 - extra_prob + extra_prob * branch_failure_prob
            )
        extinction_prob[: self.min_agreements] = 1
        return float(self._agreement_law @ extinction_prob**n_trees)

    def descend(
        self, paths: np.ndarray, rows: np.ndarray, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child paths and their row indices. ``rows`` maps each of ``paths`` to a row of ``signatures``."""
        min_branches, extra_prob = divmod(self.branching, 1)
        hashes = mix(paths, np.uint64(self.seed))
        fanout = int(min_branches) + (hashes / 2.0**64 < extra_prob)
        child_rows = np.repeat(rows, fanout)
        branches = mix(
            np.repeat(hashes, fanout),
            concat_ranges(np.ones_like(fanout), fanout).astype(np.uint64),
        )
        return (
            mix(branches, signatures[child_rows, branches % np.uint64(self.n_tokens)]),
            child_rows,
        )

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's exact distinct shingle count and its MinHash signature as bytes."""
        words = self._words(texts)
        shingles = self._hashed_shingles(words)
        hashes = shingles.values.astype(np.uint32)
        non_empty = shingles.lengths > 0
        starts = shingles.bounds[:-1][non_empty]

        signatures = np.zeros((len(texts), self.n_tokens), TOKEN_TYPE)
        factors = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.n_tokens, dtype=np.uint32
            )
            | 1
        )
        signatures[non_empty] = np.column_stack(
            [np.minimum.reduceat(hashes * factor, starts) for factor in factors]
        )
        return distinct(windows(words.codes, self.width)).lengths, pa.array(
            map(bytes, signatures), pa.binary()
        )

    def unpack(self, sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Deserialize sketches into a matrix with one signature per row."""
        return np.frombuffer(b"".join(sketches.to_pylist()), TOKEN_TYPE).reshape(
            -1, self.n_tokens
        )

    def alike(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of signatures has enough matching tokens to be a candidate for exact comparison."""
        return (left == right).sum(axis=-1, dtype=np.uint16) >= self.min_agreements

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingle ids, assigned without hashing. Ids are not comparable across calls."""
        return distinct(windows(self._words(texts).codes, self.width))

    def shingle_hashes(self, texts: pa.Array) -> pa.Array:
        """Return a list of 64-bit hashes for each text, one per distinct shingle."""
        words = self._words(texts)
        shingles = windows(words.codes, self.width)
        hash_by_shingle = np.zeros(len(words.codes.values) + 1, np.int64)
        hash_by_shingle[shingles.values] = self._hashed_shingles(words).values.view(
            np.int64
        )
        distinct_shingles = distinct(shingles)
        return distinct_shingles.like(
            hash_by_shingle[distinct_shingles.values]
        ).to_arrow()

    def linked(self, intersection_size: Sizes, union_size: Sizes) -> Sizes:
        """Return whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        return (
            self._ratio.denominator * intersection_size
            >= self._ratio.numerator * union_size
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def _hashed_shingles(self, words: Coded) -> Ragged:
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, np.asarray(words.keys.cast(pa.binary()))),
            np.uint64,
        )
        return windows(
            words.codes.like(word_hashes[words.codes.values]), self.width, mix
        )

    def _words(self, texts: pa.Array) -> Coded:
        """Split texts into words, padding non-empty word lists shorter than one shingle with empty strings."""
        words = split_words(pc.ascii_lower(texts))
        lengths = np.where(
            words.codes.lengths > 0, np.maximum(words.codes.lengths, self.width), 0
        )
        padded = Ragged(np.full(lengths.sum(), len(words.keys), np.int32), lengths)
        padded.values[concat_ranges(padded.bounds[:-1], words.codes.lengths)] = (
            words.codes.values
        )
        return Coded(padded, pa.concat_arrays([words.keys, pa.array([""])]))
