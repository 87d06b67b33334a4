"""Prompt ordering that maximizes prefix cache reuse.

In lexicographic order, a prompt's longest common prefix (LCP) with any earlier prompt is the one with its predecessor.
The LCP array of that order therefore gives the same savings as a trie of all prompts, without building one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lag, spark_partition_id

from tuneprep.functions.batches import Ragged, slice_batches
from tuneprep.runtime import broadcast_if_small, stage, choose_partition_count

# Each range emits one row per prompt, then a summary row with its prompt count and its first and last prompts.
_RANGE_SCHEMA = "part int, key long, place long, prompt_tokens int, shared_tokens int, ends array<array<int>>"
_ENDS = pa.list_(pa.list_(pa.int32()))


def compute_shared_prefixes(
    prompts_df: DataFrame, key: str = "request_id", ids_col: str = "input_ids"
) -> DataFrame:
    """Return each integer ``key`` with its ``position`` when sorted by ``ids_col``, and its token counts.

    Of the ``prompt_tokens``, ``shared_tokens`` counts the prefix shared with the previous prompt and ``fresh_tokens``
    the rest. Ties are broken by key, which also spreads a very frequent prompt across tasks. Null arrays count as empty.

    Token IDs are shuffled once, into sorted range partitions. Only a range's first prompt needs data from another task.
    """
    # Range partitioning reads the IDs an extra time to sample bounds, so stage them to avoid re-tokenizing.
    staged_df = stage(
        prompts_df.select(
            col(key).cast("long").alias("key"), col(ids_col).alias("ids")
        ),
        "prompts",
    )
    filled_df = staged_df.withColumn("ids", coalesce("ids", array()))
    sorted_df = filled_df.repartitionByRange(
        choose_partition_count(prompts_df), "ids", "key"
    ).sortWithinPartitions("ids", "key")
    ranges_df = stage(
        sorted_df.withColumn("part", spark_partition_id()).mapInArrow(
            _scan_sorted_prompts, _RANGE_SCHEMA
        ),
        "prefixes",
    )

    prompt_stats_df = ranges_df.where("prompt_tokens IS NOT NULL")
    indexed_df = prompt_stats_df.join(
        broadcast_if_small(
            _resolve_range_boundaries(ranges_df.where("prompt_tokens IS NULL"))
        ),
        "part",
    ).select(
        col("key").alias(key),
        expr("start + place AS position"),
        "prompt_tokens",
        expr("if(place = 0, shared_at_start, shared_tokens) AS shared_tokens"),
    )
    return indexed_df.withColumn("fresh_tokens", expr("prompt_tokens - shared_tokens"))


def _resolve_range_boundaries(summaries_df: DataFrame) -> DataFrame:
    """Compute each range's start position and its first prompt's shared prefix length from the summary rows."""
    range_window = Window.partitionBy("shared_tokens").orderBy("part")
    start = F.sum("place").over(range_window) - col("place")
    boundaries_df = summaries_df.withColumns(
        {"start": start, "before": lag(col("ends")[1]).over(range_window)}
    )
    token_matches_sql = (
        "zip_with(ends[0], before, (own, other) -> own <=> other) || array(false)"
    )
    prefix_length_sql = f"int(coalesce(array_position({token_matches_sql}, false) - 1, 0)) AS shared_at_start"
    return boundaries_df.selectExpr("part", "start", prefix_length_sql)


def _scan_sorted_prompts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n_seen = 0
    first_prompt = None
    prev_prompt = pa.array([[]], _ENDS.value_type)
    for batch in slice_batches(batches):
        token_ids = batch["ids"].cast(prev_prompt.type)
        n_rows = batch.num_rows
        prompts = Ragged.from_arrow(pa.concat_arrays([prev_prompt, token_ids]))
        token_counts = prompts.lengths[1:], _common_prefix_lengths(prompts)
        yield _build_range_batch(
            batch["part"],
            batch["key"],
            n_seen + np.arange(n_rows),
            *token_counts,
            pa.nulls(n_rows, _ENDS),
        )
        n_seen, first_prompt, prev_prompt, partition_id = (
            n_seen + n_rows,
            first_prompt if n_seen else token_ids[0].as_py(),
            token_ids[-1:],
            batch["part"][:1],
        )
    if n_seen:
        yield _build_range_batch(
            partition_id,
            [None],
            [n_seen],
            [None],
            [None],
            [[first_prompt, prev_prompt[0].as_py()]],
        )


def _common_prefix_lengths(prompts: Ragged) -> np.ndarray:
    """Return the common prefix length of each pair of consecutive rows."""
    prev_lengths = np.repeat(np.r_[0, prompts.lengths[:-1]], prompts.lengths)
    is_mismatch = (prompts.places >= prev_lengths) | (
        prompts.values != prompts.values[np.arange(len(prev_lengths)) - prev_lengths]
    )
    mismatch_offsets = np.r_[np.flatnonzero(is_mismatch), len(is_mismatch)]
    row_starts = prompts.bounds[1:-1]
    return np.minimum(
        mismatch_offsets[np.searchsorted(mismatch_offsets, row_starts)] - row_starts,
        prompts.lengths[1:],
    )


def _build_range_batch(*columns: object) -> pa.RecordBatch:
    arrow_types = pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), _ENDS
    names = [field.split()[0] for field in _RANGE_SCHEMA.split(",")]
    return pa.record_batch(list(map(pa.array, columns, arrow_types)), names)
