"""Vector bin packing of training examples using the dot-product heuristic (Panigrahy et al., 2011).

Each sequence has three capacity limits: tokens, segments and loss tokens. Rows are hash-partitioned by value into
pools of bounded size, and each pool is packed by one task. This is their only shuffle, and it also randomizes the
corpus for training. Duplicate rows that would overflow a pool are numbered and salted in chunks, so the result is
independent of the input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import astuple, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    lit,
    make_valid_utf8,
    nullifzero,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from tuneprep.functions.batches import Ragged, fill_null_strings
from tuneprep.llm.subwords import ID_TYPE, CorpusTokenizer
from tuneprep.llm.tables import number_copies
from tuneprep.llm.texts import text_slices
from tuneprep.runtime import broadcast_model, choose_partition_count
from tuneprep.settings import IGNORED_LABEL, MAX_LENGTH, require_positive

# Average pool size. Fits over a thousand sequences, so the waste in the last, partially filled one is negligible.
POOL_BYTES = 4 << 20

# Duplicates of a row are distributed across pools in chunks of this fraction of the pool size.
CHUNK_FRACTION = 1 / 16

# Per-row overhead added to the content size. This bounds the number of very short rows in a pool.
ROW_BYTES = 256

# 0 gives the plain dot product and 1 the cosine. Just below 1, direction dominates but larger items still go first.
LENGTH_POWER = 0.85


@dataclass(frozen=True)
class PackingLimits:
    """Capacity limits for one packed sequence.

    ``segments`` bounds the boundary list of an attention kernel, and ``loss_tokens`` bounds the memory for logits.
    """

    tokens: int = MAX_LENGTH
    segments: int = 64
    loss_tokens: int = MAX_LENGTH

    def __post_init__(self) -> None:
        require_positive(**vars(self))


DEFAULT_LIMITS = PackingLimits()


def pack_bins_by_dot_product(
    tokens: np.ndarray, loss_tokens: np.ndarray, limits: PackingLimits
) -> Ragged:
    """Pack items into bins and return each bin's item indices in placement order.

    Bins are filled one at a time. Among the items that fit, each step picks the one whose demand vector has the
    largest dot product with the remaining capacity, both normalized by the limits. Each dimension's fill target and
    weight depend on its scarcity, i.e. the relative demand of the unplaced items. After a bin's first item, scores
    are divided by a power of the demand vector's norm. Otherwise, items that are large in every dimension go first,
    and the remaining unbalanced items cannot fill the last bins. Identical items keep their input order.
    """
    capacity = np.array(astuple(limits))
    demands = np.column_stack([tokens, np.ones_like(tokens), loss_tokens])
    if (demands > capacity).any():
        raise ValueError(f"an item exceeds {limits}")
    shapes, shape_indices, counts = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    demands_by_dim = np.ascontiguousarray(shapes.T)
    normalized = shapes / capacity

    bins: list[list[int]] = []
    while counts.any():
        scarcity = counts @ normalized
        scarcity /= scarcity.max()
        weighted = normalized * scarcity**2
        penalties = np.einsum("ij,ij->i", weighted, normalized) ** (LENGTH_POWER / 2)
        current_bin = []
        remaining = capacity
        counts_before = counts.copy()
        while len(
            candidates := np.flatnonzero(
                (counts > 0) & (demands_by_dim <= remaining[:, None]).all(axis=0)
            )
        ):
            scores = (
                weighted
                @ (remaining / capacity + scarcity - 1)
                / (penalties if current_bin else 1)
            )
            current_bin.append(best := candidates[scores[candidates].argmax()])
            counts[best] -= 1
            remaining = remaining - shapes[best]
        # Reuse this packing pattern for more bins while enough items of each shape remain.
        used = (counts_before - counts)[current_bin]
        repeats = (counts[current_bin] // used).min()
        counts[current_bin] -= repeats * used
        bins += [current_bin] * (1 + repeats)

    item_order = np.empty(len(tokens), np.int64)
    item_order[np.argsort(list(chain.from_iterable(bins)), kind="stable")] = np.argsort(
        shape_indices, kind="stable"
    )
    return Ragged(item_order, np.array(list(map(len, bins)), np.int64))


def pack_examples(
    examples: DataFrame,
    limits: PackingLimits = DEFAULT_LIMITS,
    id: str = "example_id",
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack instruction examples, given as ``input_ids`` and ``labels``, into one row per sequence.

    Each row has a ``sequence_id``, its examples' ``example_ids``, ``starts`` and ``seq_lengths``, and their
    concatenated ``input_ids``, ``labels`` and ``position_ids``. An example is split only if it exceeds a limit on its
    own, in which case it becomes the longest pieces that fit and no tokens are dropped. Missing and null labels are
    excluded from the loss, and null tokens become 0. Examples without tokens and empty tables produce no rows.
    Duplicate rows and rows with a null id are packed normally, and other columns are ignored. The input is read
    twice, first to compute its size.
    """
    df = examples.select(
        F.col(id).alias("id"),
        F.col("input_ids").cast("array<int>"),
        expr(
            "CAST(transform(input_ids, (token, place) -> get(labels, place)) AS array<int>) AS labels"
        ),
    ).where("size(input_ids) > 0")

    def pack_pool(pool_id: int, table: pa.Table) -> pa.Table:
        ids = Ragged.from_arrow(table["input_ids"].combine_chunks(), null=0)
        labels = Ragged.from_arrow(
            table["labels"].combine_chunks(), null=IGNORED_LABEL
        ).values
        pieces = _Pieces.cut(ids.like(labels != IGNORED_LABEL), limits)
        bins = pack_bins_by_dot_product(pieces.lengths, pieces.loss_tokens, limits)
        lengths = bins.like(pieces.lengths[bins.values])

        def concat_by_bin(values: np.ndarray) -> pa.Array:
            ordered = (
                Ragged(values, pieces.lengths).to_arrow().take(bins.values).flatten()
            )
            return Ragged(ordered.cast(pa.int32()), lengths.sums()).to_arrow()

        return pa.table(
            {
                "sequence_id": _sequence_ids(pool_id, np.arange(len(bins))),
                "example_ids": bins.like(
                    table["id"].combine_chunks().take(pieces.rows[bins.values])
                ).to_arrow(),
                "starts": bins.like(
                    pieces.starts[bins.values].astype(np.int32)
                ).to_arrow(),
                "seq_lengths": lengths.like(lengths.values.astype(np.int32)).to_arrow(),
                "input_ids": concat_by_bin(ids.values),
                "labels": concat_by_bin(labels),
                "position_ids": concat_by_bin(Ragged(labels, pieces.lengths).places),
            }
        )

    fields = ", ".join(
        f"{col} array<int>"
        for col in ("starts", "seq_lengths", "input_ids", "labels", "position_ids")
    )
    schema = f"sequence_id long, example_ids array<{df.dtypes[0][1]}>, {fields}"
    return _map_pools(
        df, size("input_ids") * ID_TYPE.itemsize, pool_bytes, pack_pool, schema
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: CorpusTokenizer,
    limits: PackingLimits = DEFAULT_LIMITS,
    eos_token_id: int = 0,
    id: str = "doc_id",
    text: str = "text",
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize and pack plain-text documents, returning one row per piece, grouped by sequence.

    Every token contributes to the loss. A document consists of its token ids followed by ``eos_token_id``
    (``doc_tokens`` in total) and is split only if it exceeds a limit. A piece covers ``length`` tokens from ``start``,
    is placed at ``offset`` in ``sequence_id``, and stores its ``ids`` as little-endian unsigned 32-bit integers.
    Tokenization runs after the shuffle to avoid shuffling tokens.

    A null or empty text produces only ``eos_token_id``. Duplicate rows and rows with a null id are packed normally,
    other columns are ignored, and an empty table produces no rows.
    """
    df = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    broadcast_tokenizer = broadcast_model(docs.sparkSession, tokenizer)

    def pack_pool(pool_id: int, table: pa.Table) -> pa.Table:
        texts = fill_null_strings(table["text"].combine_chunks())
        batches = [
            broadcast_tokenizer.value.encode(texts[batch])
            for batch in text_slices(texts, POOL_BYTES)
        ]
        ids = np.concatenate(
            [
                np.insert(batch.values, batch.bounds[1:], eos_token_id)
                for batch in batches
            ]
        )
        doc_tokens = np.concatenate([batch.lengths + 1 for batch in batches])

        pieces = _Pieces.cut(Ragged(np.ones(len(ids), bool), doc_tokens), limits)
        bins = pack_bins_by_dot_product(pieces.lengths, pieces.loss_tokens, limits)
        order = bins.values
        piece_ids = list(Ragged(ids, pieces.lengths))
        return pa.table(
            {
                "id": table["id"].take(pieces.rows[order]),
                "start": pieces.starts[order],
                "length": pieces.lengths[order],
                "doc_tokens": doc_tokens[pieces.rows[order]],
                "sequence_id": _sequence_ids(pool_id, bins.rows),
                "offset": bins.like(pieces.lengths[order]).sums_before(),
                "ids": pa.array(
                    [piece_ids[piece].tobytes() for piece in order], pa.binary()
                ),
            }
        )

    fields = ", ".join(
        f"{col} long"
        for col in ("start", "length", "doc_tokens", "sequence_id", "offset")
    )
    schema = f"id {df.dtypes[0][1]}, {fields}, ids binary"
    sanitized_df = df.withColumn("text", make_valid_utf8("text"))
    return _map_pools(
        sanitized_df, octet_length("text"), pool_bytes, pack_pool, schema
    ).withColumnRenamed("id", id)


@dataclass(frozen=True)
class _Pieces:
    """Contiguous token spans that cover all input rows in order. Each span fits in an empty sequence."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    loss_tokens: np.ndarray

    @classmethod
    def cut(cls, loss_masks: Ragged, limits: PackingLimits) -> _Pieces:
        spans = []
        for row, mask in enumerate(loss_masks):
            start = 0
            while start < len(mask):
                piece = mask[start : start + limits.tokens]
                if np.count_nonzero(piece) > limits.loss_tokens:
                    piece = piece[: np.flatnonzero(piece)[limits.loss_tokens]]
                spans.append((row, start, len(piece), np.count_nonzero(piece)))
                start += len(piece)
        return cls(*np.array(spans, np.int64).T)


def _sequence_ids(pool_id: int, bin_indices: np.ndarray) -> np.ndarray:
    """Generate globally unique sequence ids without coordination between tasks."""
    return pool_id << 32 | bin_indices


def _map_pools(
    df: DataFrame,
    content_bytes: Column,
    pool_bytes: int,
    pack_fn: Callable[[int, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``pack_fn`` with each pool's id and rows, sorted deterministically so task retries give the same result."""
    weight = coalesce(content_bytes, lit(0)).cast("long") + ROW_BYTES
    sizes_df = df.groupBy("id").agg(
        F.sum(weight).alias("total"), (F.sum(weight) - F.max(weight)).alias("repeated")
    )
    total_bytes, max_dup_bytes = sizes_df.selectExpr(
        "coalesce(sum(total), 1)", "coalesce(max(repeated), 0)"
    ).first()
    n_pools = math.ceil(total_bytes / pool_bytes)

    hashed_df = df.withColumn("draw", xxhash64(*df.columns))
    chunk_bytes = CHUNK_FRACTION * pool_bytes
    if max_dup_bytes >= chunk_bytes:
        # xxhash64 ignores nulls, so a row's first chunk of duplicates goes to the same pool as it would unsalted.
        salt = nullifzero(floor(F.col("copy") * weight / chunk_bytes))
        hashed_df = number_copies(df).select(
            *df.columns, xxhash64(*df.columns, salt).alias("draw")
        )
    return (
        hashed_df.withColumn("pool", pmod("draw", lit(n_pools)).cast("int"))
        .repartitionById(min(n_pools, choose_partition_count(df)), "pool")
        .groupBy("pool")
        .applyInArrow(
            lambda key, table: pack_fn(key[0].as_py(), table.sort_by("draw")), schema
        )
    )
