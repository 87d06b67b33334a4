"""Sequence packing: combine short examples into full-length training rows, and unpack them again.

Examples have ``split``, ``example_id``, ``input_ids`` and ``labels``. A pack never mixes splits. Its
``position_ids`` restart for each example, and ``seq_lengths`` gives the trainer the attention boundaries.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from tuneprep.functions.batches import Ragged
from tuneprep.functions.numbers import floor_div
from tuneprep.functions.sql import with_formulas
from tuneprep.operators.numbering import (
    ascending,
    with_row_index,
    shuffled,
    with_prefix_sum,
)
from tuneprep.operators.ordering import assign_batches
from tuneprep.runtime import (
    broadcast_if_small,
    materialize,
    stage,
    choose_partition_count,
)
from tuneprep.settings import (
    DEFAULT_SCHEDULE,
    IGNORED_LABEL,
    MAX_LENGTH,
    SEED,
    TrainingSchedule,
    require_positive,
)

LAYOUT_SCHEMA = "split string, pack_id long, example_ids array<long>, n_tokens long, n_supervised long"
PACK_SCHEMA = (
    "split string, pack_id long, example_ids array<long>, seq_lengths array<int>, input_ids array<int>, "
    "labels array<int>, position_ids array<int>"
)

# A bucket holds one to two times this many examples, which is enough for near-optimal packing.
BUCKET_ROWS = 2048


def pack_sequences(
    examples: DataFrame,
    max_length: int = MAX_LENGTH,
    strategy: Literal["best_fit", "concat"] = "best_fit",
) -> DataFrame:
    """Pack sequences by bin-packing whole examples (``best_fit``) or concatenating and chunking them (``concat``)."""
    strategies = {"best_fit": pack_best_fit, "concat": pack_concat}
    if strategy not in strategies:
        raise ValueError(
            f"strategy must be one of {list(strategies)}, got {strategy!r}"
        )
    require_positive(max_length=max_length)
    return strategies[strategy](examples, max_length)


def pack_and_shuffle(
    examples: DataFrame,
    max_length: int = MAX_LENGTH,
    strategy: Literal["best_fit", "concat"] = "best_fit",
    seed: int = SEED,
) -> DataFrame:
    """Return the equivalent of ``pack_sequences`` followed by ``shuffle_packs``, partitioned in position order.

    With ``best_fit``, packs are assigned and indexed from lengths alone, then tokens are sent to their final partition.
    """
    if strategy != "best_fit":
        return shuffle_packs(
            stage(pack_sequences(examples, max_length, strategy), "packs"), seed
        )
    staged_df = _stage_examples(examples)
    layout_df = materialize(compute_pack_layout(staged_df, max_length))
    ordering = shuffled(examples, ["pack_id"], seed)
    indexed_df = with_row_index(
        layout_df, ordering, ["split"], "pack_position"
    ).withColumn("part", ordering.range_no)
    members_df = _join_member_tokens(indexed_df, staged_df).repartitionById(
        ordering.n_ranges, "part"
    )
    return _concat_pack_members(
        members_df, ["part", "split", "pack_position"], "member"
    ).drop("part")


def pack_best_fit(
    examples: DataFrame, max_length: int = MAX_LENGTH, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Pack whole examples into a near-minimal number of packs, using the same layout as ``compute_pack_layout``.

    Tokens are shuffled once, by bucket, and packs are assigned and built within each bucket. Rows may share an
    ``example_id`` if they have distinct ``piece_no`` values.
    """
    key_cols = [name for name in ("example_id", "piece_no") if name in examples.columns]

    def build_bucket_packs(bucket: pa.Table) -> pa.Table:
        members, packs = _pack_bucket(
            bucket.sort_by("piece_no") if "piece_no" in key_cols else bucket, max_length
        )
        lengths = Ragged(
            members["length"].to_numpy(),
            packs["example_ids"].value_lengths().to_numpy(),
        )
        ids, labels = (
            Ragged.from_arrow(members[name].combine_chunks())
            for name in ("input_ids", "labels")
        )
        token_values = {
            "input_ids": ids.values,
            "labels": labels.values,
            "position_ids": ids.places.astype(np.int32),
        }
        packed_arrays = {
            name: Ragged(values, lengths.sums()).to_arrow()
            for name, values in token_values.items()
        }
        return pa.table({**packs, "seq_lengths": lengths.to_arrow(), **packed_arrays})

    tokens_df = examples.select(
        "split",
        *key_cols,
        "input_ids",
        "labels",
        array_size("input_ids").alias("length"),
    )
    return _group_by_bucket(tokens_df, bucket_rows).applyInArrow(
        build_bucket_packs, PACK_SCHEMA
    )


def with_token_counts(examples: DataFrame) -> DataFrame:
    """Add the ``length`` and ``n_supervised`` token counts required by ``compute_pack_layout``."""
    return with_formulas(
        examples,
        length="array_size(input_ids)",
        n_supervised=f"array_size(array_remove(labels, {IGNORED_LABEL}))",
    )


def compute_pack_layout(
    token_counts_df: DataFrame,
    max_length: int = MAX_LENGTH,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Assign examples to packs by ``length`` alone, and compute each pack's ``n_tokens`` and ``n_supervised``.

    Each split is hashed by example ID into bounded-size buckets, whose number depends only on its row count.
    Each bucket is a representative sample of the split's lengths, so best-fit decreasing per bucket closely
    approximates best-fit decreasing on the whole split. The packs do not depend on the cluster or row order.
    """
    require_positive(max_length=max_length)

    def compute_bucket_layout(bucket: pa.Table) -> pa.Table:
        members, packs = _pack_bucket(bucket, max_length)
        n_members = packs["example_ids"].value_lengths().to_numpy()
        n_tokens, n_supervised = (
            Ragged(members[name].to_numpy(), n_members)
            for name in ("length", "n_supervised")
        )
        return pa.table(
            {**packs, "n_tokens": n_tokens.sums(), "n_supervised": n_supervised.sums()}
        )

    lengths_df = token_counts_df.select("split", "example_id", "length", "n_supervised")
    return _group_by_bucket(lengths_df, bucket_rows).applyInArrow(
        compute_bucket_layout, LAYOUT_SCHEMA
    )


def _group_by_bucket(df: DataFrame, bucket_rows: int) -> GroupedData:
    """Group rows by split and hash bucket. The initial count reads no token columns, so it skips tokenization."""
    n_buckets = greatest(floor_div(count("*"), bucket_rows), lit(1))
    joined_df = df.join(
        broadcast_if_small(df.groupBy("split").agg(n_buckets.alias("n_buckets"))),
        "split",
    )
    return joined_df.withColumn(
        "bucket", pmod(xxhash64("example_id"), col("n_buckets"))
    ).groupBy("bucket", "split")


def _stage_examples(examples: DataFrame) -> DataFrame:
    """Stage the examples so they are tokenized once and their token counts can be read without the token arrays."""
    return stage(
        with_token_counts(
            examples.select("split", "example_id", "input_ids", "labels")
        ),
        "examples",
    )


def _join_member_tokens(layout_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Join each pack ``member`` to its tokens. A hash join built on the narrow side avoids sorting token arrays."""
    members_df = layout_df.select(
        "*", posexplode("example_ids").alias("member", "example_id")
    ).drop("example_ids")
    return staged_df.drop("n_supervised").join(
        members_df.hint("shuffle_hash"), ["split", "example_id"]
    )


def _concat_pack_members(
    members_df: DataFrame, pack_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Concatenate each pack's members into one row, ordered by ``order_col``."""
    sorted_members = expr(
        f"sort_array(collect_list(struct({order_col} AS place, example_id, input_ids, labels))) AS pieces"
    )
    position_ids_sql = "slice(sequence(0, size(piece.labels)), 1, size(piece.labels))"
    return (
        members_df.groupBy(*pack_cols)
        .agg(sorted_members)
        .selectExpr(
            *pack_cols,
            "pieces.example_id AS example_ids",
            "transform(pieces, piece -> size(piece.labels)) AS seq_lengths",
            "flatten(pieces.input_ids) AS input_ids",
            "flatten(pieces.labels) AS labels",
            f"flatten(transform(pieces, piece -> {position_ids_sql})) AS position_ids",
        )
    )


def _assign_best_fit(lengths: list[int], capacity: int) -> np.ndarray:
    """Assign each length, in input order, to the fullest pack it fits in, and return the pack indexes."""
    open_packs: list[tuple[int, int]] = []
    assignments = []
    for length in lengths:
        slot = bisect_left(open_packs, (length, 0))
        free_space, pack_index = (
            open_packs.pop(slot)
            if slot < len(open_packs)
            else (capacity, len(open_packs))
        )
        insort(open_packs, (free_space - length, pack_index))
        assignments.append(pack_index)
    return np.array(assignments)


def _pack_bucket(
    bucket: pa.Table, max_length: int
) -> tuple[pa.Table, dict[str, pa.Array]]:
    """Return the bucket's rows sorted by assigned pack, and each pack's ``split``, ``pack_id`` and ``example_ids``."""
    lengths = bucket["length"].to_numpy()
    if lengths.max() > max_length:
        raise ValueError(
            f"an example of {lengths.max()} tokens cannot fit {max_length}; truncate it first"
        )
    longest_first = np.lexsort((bucket["example_id"].to_numpy(), -lengths))
    assignments = _assign_best_fit(lengths[longest_first].tolist(), max_length)

    members = bucket.take(longest_first[np.argsort(assignments, kind="stable")])
    example_ids = Ragged(members["example_id"].to_numpy(), np.bincount(assignments))
    return members, {
        "split": pa.repeat(bucket["split"][0].as_py(), len(example_ids)),
        "pack_id": pa.array(
            np.arange(len(example_ids)) * bucket["n_buckets"][0].as_py()
            + bucket["bucket"][0].as_py()
        ),
        "example_ids": example_ids.to_arrow(),
    }


def pack_concat(
    examples: DataFrame, max_length: int = MAX_LENGTH, drop_last: bool = False
) -> DataFrame:
    """Concatenate each split's examples by ascending ID and chunk them into packs of ``max_length`` tokens.

    An example may span multiple packs. A split's last pack may be incomplete, and is kept unless ``drop_last`` is set.
    """
    staged_df = _stage_examples(examples)
    ordering = ascending(staged_df, "example_id", choose_partition_count(examples))
    length, start = col("length"), col("start")
    offsets_df = with_prefix_sum(
        staged_df.where(length > 0), "start", length, ordering, ["split"]
    )

    spanned_pack_ids = sequence(
        floor_div(start, max_length), floor_div(start + length - 1, max_length)
    )
    chunks_df = with_formulas(
        offsets_df.withColumn("pack_id", explode(spanned_pack_ids)),
        skipped=f"int(greatest(pack_id * {max_length} - start, 0))",
        room=f"int(least((pack_id + 1) * {max_length} - start, {max_length}))",
    )
    sliced_df = with_formulas(
        chunks_df,
        **{
            name: f"slice({name}, skipped + 1, room)"
            for name in ("input_ids", "labels")
        },
    )
    packs_df = _concat_pack_members(
        sliced_df.repartition("pack_id", "split"), ["split", "pack_id"], "example_id"
    )
    return (
        packs_df.where(array_size("input_ids") == max_length) if drop_last else packs_df
    )


def shuffle_packs(packs_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Replace ``pack_id`` with ``pack_position``, the pack's index in a deterministic shuffle of its split.

    The packs are read twice, to count and to index them; materialize them first if they are expensive.
    """
    return with_row_index(
        packs_df, shuffled(packs_df, ["pack_id"], seed), ["split"], "pack_position"
    ).drop("pack_id")


def unpack(packs_df: DataFrame) -> DataFrame:
    """Explode packs into one row per member, with its ``example_id``, ``pack_offset`` and slice of the token arrays."""
    members_df = with_formulas(
        packs_df.selectExpr("*", "posexplode(example_ids) AS (member, example_id)"),
        pack_offset="aggregate(slice(seq_lengths, 1, member), 0, (total, n) -> total + n)",
    )
    slice_exprs = {
        name: f"slice({name}, pack_offset + 1, seq_lengths[member])"
        for name in ("input_ids", "labels", "position_ids")
    }
    return with_formulas(members_df, **slice_exprs).drop(
        "example_ids", "seq_lengths", "member"
    )


def pack_summary(packs_df: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """Return example, pack and token counts per split, and the fraction of pack capacity used."""
    n_tokens = F.sum(aggregate("seq_lengths", lit(0), lambda acc, length: acc + length))
    return packs_df.groupBy("split").agg(
        F.sum(array_size("seq_lengths")).alias("n_examples"),
        count("*").alias("n_packs"),
        n_tokens.alias("n_tokens"),
        (n_tokens / (count("*") * max_length)).alias("fill_ratio"),
    )


def summarize_steps(
    layout_df: DataFrame,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
    seed: int = SEED,
) -> DataFrame:
    """Shuffle one split's pack layout and return pack, example and token counts per optimizer ``step``."""
    ordered_df = shuffle_packs(materialize(layout_df), seed).withColumnRenamed(
        "pack_position", "position"
    )
    return (
        assign_batches(ordered_df, schedule)
        .groupBy("step", "checkpoint_interval")
        .agg(
            count("*").alias("n_packs"),
            F.sum(array_size("example_ids")).alias("n_examples"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_supervised").alias("n_supervised"),
        )
    )
