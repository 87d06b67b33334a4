"""Bytes, words and word windows of a whole Arrow batch of texts.

A word is a run of characters other than the space and the ASCII controls from tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tuneprep.functions.batches import (
    SLICE_ROWS,
    Ragged,
    fill_null_strings,
    flatten_non_empty,
    weighted_slices,
)

# Work on a slice builds a few arrays with an entry per byte or word, which at this size stay near the CPU's cache.
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Coded:
    """The items of each text, such as its words, as places in the list of distinct ``keys``."""

    codes: Ragged
    keys: pa.Array

    @classmethod
    def of(cls, items: pa.Array, per_text: np.ndarray) -> Coded:
        encoded = items.dictionary_encode()
        return cls(Ragged(encoded.indices.to_numpy(), per_text), encoded.dictionary)

    def total(self, per_key: np.ndarray | pa.Array) -> np.ndarray:
        """For each text, the sum over its items of a number or flag that is given once per key."""
        per_key = np.asarray(per_key)
        sums = np.zeros(len(self.codes), np.result_type(per_key, np.int64))
        filled = self.codes.lengths > 0
        sums[filled] = np.add.reduceat(
            per_key[self.codes.values], self.codes.bounds[:-1][filled], dtype=sums.dtype
        )
        return sums


def text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Slices of whole texts within both limits. A text beyond ``max_bytes`` is a slice of its own."""
    return weighted_slices(
        np.maximum(pc.binary_length(texts).to_numpy(), max_bytes // max_rows), max_bytes
    )


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    **limits: int,
) -> Column:
    """Apply ``function`` to slices of a text column, in which null is empty and invalid UTF-8 is U+FFFD."""

    def sliced(column: pa.Array) -> pa.Array:
        texts = fill_null_strings(column)
        return pa.concat_arrays(
            [function(texts[part]) for part in text_slices(texts, **limits)]
        )

    sliced.__name__ = function.__name__
    return arrow_udf(sliced, return_type)(make_valid_utf8(text))


def utf8_bytes(texts: pa.Array) -> Ragged:
    """The bytes of texts without nulls, as a view of the array's own buffer."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)
    )


def split_words(texts: pa.Array) -> Coded:
    return Coded.of(*flatten_non_empty(pc.ascii_split_whitespace(texts)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each start and length, that many consecutive numbers; all end to end."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def pair_codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Number the distinct pairs of two arrays of codes, from 0 and in order of appearance."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def distinct(rows: Ragged) -> Ragged:
    """Each row's distinct codes, in ascending order."""
    keys = np.sort(rows.rows << 32 | rows.values)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return Ragged(keys & 0xFFFFFFFF, np.bincount(keys >> 32, minlength=len(rows)))


def window_starts(rows: Ragged, width: int) -> Ragged:
    """Where in ``rows.values`` each run of ``width`` values begins that lies within one row."""
    counts = np.maximum(rows.lengths - width + 1, 0)
    return Ragged(concat_ranges(rows.bounds[:-1], counts), counts)


def windows(rows: Ragged, width: int, combine: Callable = pair_codes) -> Ragged:
    """A code for each run of ``width`` values in a row, by default equal exactly where the runs are equal.

    Each step combines the codes of two shorter runs, which doubles the width that is covered.
    """
    codes, covered = rows.values, 1
    while covered < width:
        step = min(covered, width - covered)
        codes = combine(codes[:-step], codes[step:])
        covered = covered + step
    starts = window_starts(rows, width)
    return starts.like(codes[starts.values])


def build_bitsets(sets: Ragged) -> np.ndarray:
    """A row of bits for each set, with one bit for each element that at least two of the sets hold."""
    _, element, holders = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_common = holders > 1
    common = sets.like((np.cumsum(is_common) - 1)[element]).where(is_common[element])
    bits = np.zeros((len(sets), is_common.sum() // 64 + 1), np.uint64)
    word, bit = np.divmod(common.values, 64)
    np.add.at(
        bits.ravel(),
        common.rows * bits.shape[1] + word,
        np.uint64(1) << bit.astype(np.uint64),
    )
    return bits
