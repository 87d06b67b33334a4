"""Column functions that measure the overlap between a prediction and its reference answer.

Both texts of a pair are in the same row, so overlap is computed per row without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column

from tuneprep.functions.batches import (
    Ragged,
    fill_null_strings,
    batch_udf,
    flatten_non_empty,
    make_struct_array,
)
from tuneprep.functions.words import WordTokenizer

# Maximum number of similarity matrix cells held in memory at once, regardless of text length.
MAX_SIMILARITY_CELLS = 1 << 22


def word_overlap(
    prediction_col: str,
    reference_col: str,
    tokenize: WordTokenizer,
    max_order: int,
    lcs: bool,
) -> Column:
    """Compute both texts' word counts, clipped n-gram ``matches`` for n up to ``max_order``, and ``lcs_length``.

    The longest common subsequence length is null unless ``lcs`` is set.
    """

    @batch_udf(
        "prediction_len long, reference_len long, matches array<long>, lcs_length long"
    )
    def count_overlap(predictions: pa.Array, references: pa.Array) -> pa.Array:
        n_pairs = len(predictions)
        words, lengths = flatten_non_empty(
            tokenize(fill_null_strings(pa.concat_arrays([predictions, references])))
        )
        word_ids = Ragged(words.dictionary_encode().indices.to_numpy(), lengths)
        matches, shared_word_mask = _clipped_matches(word_ids, max_order)
        return make_struct_array(
            prediction_len=lengths[:n_pairs],
            reference_len=lengths[n_pairs:],
            matches=Ragged.from_matrix(matches),
            lcs_length=(
                _lcs_lengths(word_ids.where(shared_word_mask))
                if lcs
                else pa.nulls(n_pairs, pa.int64())
            ),
        )

    return count_overlap(prediction_col, reference_col)


def _clipped_matches(word_ids: Ragged, max_order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return clipped match counts per pair and n-gram order, and a mask of the words found in both texts of a pair.

    ``word_ids`` holds all predictions followed by all references. Only n-grams found on both sides are extended
    to the next order.
    """
    n_pairs = len(word_ids) // 2
    n_words = len(word_ids.values)
    reference_offset = word_ids.bounds[n_pairs]
    words_remaining = np.repeat(word_ids.lengths, word_ids.lengths) - word_ids.places
    word_to_pair = word_ids.rows % n_pairs
    matches = np.zeros((n_pairs, max_order), np.int64)
    starts = np.arange(n_words)
    ngram_ids = word_to_pair
    for order in range(max_order):
        ngram_ids, unique_ngrams = pd.factorize(
            ngram_ids * n_words + word_ids.values[starts + order]
        )
        sides = np.split(ngram_ids, [np.searchsorted(starts, reference_offset)])
        clipped_counts = np.minimum(
            *(np.bincount(side, minlength=len(unique_ngrams)) for side in sides)
        )
        ngram_to_pair = np.empty(len(unique_ngrams), np.int64)
        ngram_to_pair[ngram_ids] = word_to_pair[starts]
        matches[:, order] = np.bincount(ngram_to_pair, clipped_counts, n_pairs)
        is_shared = clipped_counts[ngram_ids] > 0
        if order == 0:
            shared_word_mask = is_shared
        can_extend = is_shared & (words_remaining[starts] > order + 1)
        starts = starts[can_extend]
        ngram_ids = ngram_ids[can_extend]
    return matches, shared_word_mask


def _lcs_lengths(word_ids: Ragged) -> np.ndarray:
    rows = [row.tolist() for row in word_ids]
    n_pairs = len(rows) // 2
    return np.array(
        [
            _lcs_length(*sorted(pair, key=len))
            for pair in zip(rows[:n_pairs], rows[n_pairs:])
        ]
    )


def _lcs_length(shorter: list[int], longer: list[int]) -> int:
    """Compute the LCS length with a bit-parallel algorithm (Hyyrö, 2004) that stores a DP row in one integer."""
    position_masks: dict[int, int] = {}
    bit = 1
    for word in shorter:
        position_masks[word] = position_masks.get(word, 0) | bit
        bit <<= 1
    row = full_mask = bit - 1
    for word in longer:
        matches = row & position_masks[word]
        row = ((row + matches) | (row - matches)) & full_mask
    return len(shorter) - row.bit_count()


def embedding_overlap(
    prediction_col: str, reference_col: str, encoder: Broadcast
) -> Column:
    """Compute ``precision`` and ``recall`` by matching each token to the most similar token in the other text.

    ``encoder`` is a broadcast ``TokenEncoder``. Token vectors are held in memory only while their pair is scored.
    """

    @batch_udf("precision double, recall double")
    def match_tokens(predictions: pa.Array, references: pa.Array) -> pa.Array:
        encoded = (
            encoder.value.encode(fill_null_strings(texts))
            for texts in (predictions, references)
        )
        scores = np.array(
            [
                _greedy_match_scores(*left, *right)
                for left, right in zip(*encoded, strict=True)
            ]
        )
        return make_struct_array(precision=scores[:, 0], recall=scores[:, 1])

    return match_tokens(prediction_col, reference_col)


def _greedy_match_scores(
    left: np.ndarray,
    left_counts: np.ndarray,
    right: np.ndarray,
    right_counts: np.ndarray,
) -> tuple[float, float]:
    n_left = left_counts.sum()
    n_right = right_counts.sum()
    if not n_left or not n_right:
        return 0.0, 0.0
    left_best = np.empty(len(left))
    right_best = np.full(len(right), -np.inf)
    chunk_size = max(1, MAX_SIMILARITY_CELLS // len(right))
    for start in range(0, len(left), chunk_size):
        similarities = left[start : start + chunk_size] @ right.T
        left_best[start : start + chunk_size] = similarities.max(axis=1)
        np.maximum(right_best, similarities.max(axis=0), out=right_best)
    return left_best @ left_counts / n_left, right_best @ right_counts / n_right
