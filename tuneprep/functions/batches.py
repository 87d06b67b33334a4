"""Helpers for working on a whole Arrow batch of texts or token lists at once."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# A slice is large enough to amortise call overhead, and small enough to bound the arrays with an entry per token.
SLICE_ROWS = 4096
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class Ragged:
    """Rows of different lengths, stored end to end."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array, null: int = -1) -> Ragged:
        """Integer lists; a null list becomes an empty row and a null entry becomes ``null``."""
        lengths = pc.list_value_length(lists).fill_null(0)
        return cls(lists.flatten().fill_null(null).to_numpy(), lengths.to_numpy())

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> Ragged:
        return cls(matrix.ravel(), np.full(*matrix.shape))

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds, self.values)

    def __len__(self) -> int:
        return len(self.lengths)

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.bounds.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @property
    def bounds(self) -> np.ndarray:
        """Where each row starts, followed by where the last one ends."""
        return _prefix_sums(self.lengths)

    @property
    def rows(self) -> np.ndarray:
        """For each value, the number of its row."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def places(self) -> np.ndarray:
        """For each value, its place in its row."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.lengths)

    def like(self, values: np.ndarray) -> Ragged:
        """The same rows holding other values."""
        return Ragged(values, self.lengths)

    def sums(self) -> np.ndarray:
        """The sum of each row of integers or flags."""
        return np.diff(_prefix_sums(self.values)[self.bounds])

    def sums_before(self) -> np.ndarray:
        """For each value, the sum of the earlier values of its row."""
        sums = _prefix_sums(self.values)
        return sums[:-1] - np.repeat(sums[self.bounds[:-1]], self.lengths)

    def where(self, keep: np.ndarray) -> Ragged:
        """The same rows with only the flagged values."""
        return Ragged(self.values[keep], self.like(keep).sums())


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums


def fill_null_strings(column: pa.Array) -> pa.Array:
    """A string column with nulls read as empty texts."""
    return column.cast(pa.string()).fill_null("")


def flatten_non_empty(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The non-empty strings of all lists, end to end, and how many each list holds."""
    pieces = lists.flatten()
    keep = pc.binary_length(pieces).to_numpy() > 0
    return (
        pieces.filter(keep),
        Ragged(keep, pc.list_value_length(lists).to_numpy()).sums(),
    )


def make_struct_array(
    nulls: pa.Array | None = None, /, **fields: pa.Array | np.ndarray | Ragged
) -> pa.StructArray:
    """Named columns of equal length as one struct column, which is null in the rows flagged by ``nulls``."""
    columns = [
        value.to_arrow() if isinstance(value, Ragged) else value
        for value in fields.values()
    ]
    return pa.StructArray.from_arrays(columns, list(fields), mask=nulls)


def weighted_slices(
    weights: np.ndarray, limit: int, max_rows: int | None = None
) -> Iterator[slice]:
    """Consecutive slices of up to ``max_rows`` that each weigh at most ``limit``, or hold a single heavier entry."""
    ends, start = np.cumsum(weights), 0
    while start < len(ends):
        fitting = int(
            np.searchsorted(
                ends[start:][:max_rows], ends[start] - weights[start] + limit, "right"
            )
        )
        stop = start + max(1, fitting)
        yield slice(start, stop)
        start = stop


def row_bytes(column: pa.Array) -> np.ndarray:
    """About how many bytes each row holds, with all that is nested in it."""
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_struct(column.type):
        return sum(map(row_bytes, column.flatten()), np.zeros(len(column), np.int64))
    if pa.types.is_list(column.type):
        entries = column.flatten()
        lengths = pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
        if pa.types.is_primitive(entries.type):
            return lengths * _mean_row_bytes(entries)
        return Ragged(row_bytes(entries), lengths).sums()
    return np.full(len(column), _mean_row_bytes(column))


def _mean_row_bytes(column: pa.Array) -> int:
    return math.ceil(column.nbytes / max(len(column), 1))


def _row_slices(columns: Sequence[pa.Array], rows: int) -> Iterator[slice]:
    """Each row counts with its own size, since the long rows of a batch may all lie together."""
    return weighted_slices(sum(map(row_bytes, columns)), SLICE_BYTES, rows)


def slice_batches(
    batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, and of fewer where rows are long."""
    for batch in batches:
        for part in _row_slices(batch.columns, rows):
            yield batch[part]


def batch_udf(
    return_type: str, rows: int = SLICE_ROWS, streamed: bool = False
) -> Callable[[Callable], Callable[..., Column]]:
    """Turn a function of Arrow arrays into a column function that is handed at most ``rows`` at a time.

    Unlike with ``mapInArrow``, the other columns stay in the JVM, filters are still pushed down and the call
    is dropped from any plan that does not use its result.

    A ``streamed`` function's results go back slice by slice, and never pile up for a whole batch. That suits
    results larger than their input; the price is that such a function shares its worker with no other.
    """

    def decorate(function: Callable[..., pa.Array]) -> Callable[..., Column]:
        def results(columns: Sequence[pa.Array]) -> Iterator[pa.Array]:
            return (
                function(*(column[part] for column in columns))
                for part in _row_slices(columns, rows)
            )

        def by_batch(*columns: pa.Array) -> pa.Array:
            return pa.concat_arrays(list(results(columns)))

        def by_slice(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for columns in batches:
                # Spark hands a single argument over without a tuple.
                yield from results(columns if isinstance(columns, tuple) else [columns])

        sliced = by_slice if streamed else by_batch
        sliced.__name__ = function.__name__
        return arrow_udf(sliced, return_type)

    return decorate
