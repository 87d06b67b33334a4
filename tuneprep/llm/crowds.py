"""Delta-encode large groups of near-duplicates so that each full text is shuffled only once.

A group (the ``crowd`` column) consists of the members of large, overlapping buckets. Its *reference set* contains the
shingles found in a majority of a few sampled texts. Each text is encoded as a lossless *delta* from that set: the ranges
of reference shingles it contains (``kept``) and its additional passages (``added``). The full shingle set can be decoded
from this compact representation.

If two texts lack m1 and m2 of the c reference shingles and have a1 and a2 others, their similarity is at least
(c - m1 - m2) / (c + a1 + a2). All texts for which (c - 2m) / (c + 2a) meets the threshold therefore form a clique and
need no pairwise comparison. The choice of groups and reference sets affects only performance, never which texts match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, collect_list, explode, expr, least, lit, struct

from tuneprep.functions.batches import Ragged, fill_null_strings
from tuneprep.llm.minhash import MinHashConfig
from tuneprep.llm.texts import distinct, concat_ranges, window_starts, windows
from tuneprep.operators.ordering import top_n_per_group
from tuneprep.operators.relational import join_skewed_aggregate
from tuneprep.runtime import stage

# Number of texts sampled per group. Shingles found in a majority of them form the reference set.
N_REFERENCE_SAMPLES = 5

# At or above this overlap, the buckets of all bands contain about as many pairs as their union does.
MIN_OVERLAP = 1 / 8

_DELTA_SCHEMA = "node long, weight long, crowd long, near boolean, kept array<int>, added array<string>"


def delta_encode_groups(
    memberships: DataFrame, texts: DataFrame, config: MinHashConfig, block_bytes: int
) -> DataFrame:
    """Return each ``node`` in the given buckets with its ``weight``, delta, ``crowd`` and nullable ``clique``.

    ``memberships`` has one row per ``node`` and ``bucket``, with their ``weight`` and ``bucket_weight``. Groups and
    cliques are identified by their minimum node ID.
    """
    members = stage(_assign_groups(memberships), "crowds")
    n_blocks = ceil(F.sum(least("weight", lit(block_bytes))) / block_bytes).cast("int")
    block_counts = members.groupBy("crowd").agg(n_blocks.alias("n_blocks"))
    member_blocks = join_skewed_aggregate(members, block_counts, "crowd").selectExpr(
        "node",
        "weight",
        "crowd",
        "false AS witness",
        "pmod(hash(node), n_blocks) AS block",
    )
    samples = top_n_per_group(
        members, "crowd", ["remoteness", "node"], N_REFERENCE_SAMPLES, "rank"
    )
    replicated_samples = samples.join(block_counts, "crowd").selectExpr(
        "node",
        "weight",
        "crowd",
        "true AS witness",
        "explode(sequence(0, n_blocks - 1)) AS block",
    )
    blocks = (
        member_blocks.union(replicated_samples)
        .join(texts, "node")
        .groupBy("crowd", "block")
    )
    deltas = stage(
        blocks.applyInArrow(lambda block: differences(block, config), _DELTA_SCHEMA),
        "differences",
    )
    group_ids = deltas.groupBy("crowd").agg(
        F.min("node").alias("least"), expr("min(if(near, node, NULL)) AS nearest")
    )
    labeled_deltas = join_skewed_aggregate(deltas, group_ids, "crowd").selectExpr(
        "node",
        "weight",
        "kept",
        "added",
        "least AS crowd",
        "if(near, nearest, NULL) AS clique",
    )
    return stage(labeled_deltas, "crowd-members")


def differences(block: pa.Table, config: MinHashConfig) -> pa.Table:
    """Delta-encode each member of a block, setting ``near`` if its similarity lower bound meets the threshold."""
    # Shingle IDs follow order of appearance. Sorting samples first gives all blocks of a group the same reference IDs.
    block = block.sort_by([("witness", "descending"), ("node", "ascending")])
    words = config.words(fill_null_strings(block["text"].combine_chunks()))
    is_sample = block["witness"].to_numpy()
    shingles = windows(words.codes, config.width)
    shingle_sets = distinct(shingles)
    in_reference = (
        2 * np.bincount(shingle_sets.values, is_sample[shingle_sets.rows])
        > is_sample.sum()
    )
    shared_ids = shingle_sets.like(
        (np.cumsum(in_reference) - 1)[shingle_sets.values]
    ).where(in_reference[shingle_sets.values])
    n_reference = in_reference.sum()
    n_shared = shared_ids.lengths
    lower_bound = (n_reference - 2 * (n_reference - n_shared)) / (
        n_reference + 2 * (shingle_sets.lengths - n_shared)
    )

    kept_starts, n_kept = _encode_consecutive_runs(shared_ids)
    kept_ranges = Ragged(
        np.column_stack([kept_starts.values, n_kept]).astype(np.int32).ravel(),
        2 * kept_starts.lengths,
    )
    added_starts, n_added = _encode_consecutive_runs(
        window_starts(words.codes, config.width).where(~in_reference[shingles.values])
    )
    n_words = n_added + config.width - 1
    passages = Ragged(
        words.keys.take(
            words.codes.values[concat_ranges(added_starts.values, n_words)]
        ),
        n_words,
    )
    columns = {
        **{name: block[name] for name in ("node", "weight", "crowd")},
        "near": lower_bound >= config.threshold,
        "kept": kept_ranges.to_arrow(),
        "added": added_starts.like(pc.binary_join(passages.to_arrow(), " ")).to_arrow(),
    }
    return pa.table(columns).filter(~is_sample)


def decode_shingle_sets(deltas: pa.Table, config: MinHashConfig) -> Ragged:
    """Decode deltas into shingle sets, which are comparable within one group or among ungrouped rows."""
    kept_ranges = Ragged.from_arrow(deltas["kept"].combine_chunks())
    passages = deltas["added"].combine_chunks()
    added_shingles = windows(
        config.words(fill_null_strings(passages.flatten())).codes, config.width
    )
    kept_starts = kept_ranges.values[::2]
    n_kept = kept_ranges.values[1::2]
    row_ids = np.r_[
        np.repeat(kept_ranges.rows[::2], n_kept),
        np.repeat(pc.list_parent_indices(passages).to_numpy(), added_shingles.lengths),
    ]
    packed = np.sort(
        row_ids << 32
        | np.r_[
            2 * concat_ranges(kept_starts, n_kept),
            2 * added_shingles.values.astype(np.int64) + 1,
        ]
    )
    packed = packed[np.diff(packed, prepend=-1) > 0]
    return Ragged(packed & 0xFFFFFFFF, np.bincount(packed >> 32, minlength=len(deltas)))


def _encode_consecutive_runs(numbers: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the start value and length of each run of consecutive integers within a row."""
    is_run_start = (numbers.places == 0) | (np.diff(numbers.values, prepend=0) != 1)
    return numbers.where(is_run_start), np.diff(
        np.r_[np.flatnonzero(is_run_start), len(is_run_start)]
    )


def _assign_groups(memberships: DataFrame) -> DataFrame:
    """Assign the same ``crowd`` ID to the nodes of a group, even if no single bucket contains them all.

    A node's primary bucket (``home``) is its largest one. Its group is the largest primary bucket shared by a
    significant fraction of that bucket's members.
    """
    primary_buckets = memberships.groupBy("node", "weight").agg(
        F.max(struct("bucket_weight", "bucket")).alias("home"),
        (-F.sum("bucket_weight")).alias("remoteness"),
        collect_list(struct("bucket_weight", "bucket")).alias("buckets"),
    )
    primary_buckets = stage(primary_buckets, "homes")
    overlaps = (
        primary_buckets.select("home", "weight", explode("buckets").alias("own"))
        .groupBy("own", "home")
        .sum("weight")
    )
    significant_overlaps = overlaps.where(
        f"home = own OR `sum(weight)` >= {MIN_OVERLAP} * own.bucket_weight"
    )
    bucket_groups = (
        significant_overlaps.groupBy("own")
        .agg(F.max("home")["bucket"])
        .toDF("home", "crowd")
    )
    return join_skewed_aggregate(
        primary_buckets.drop("buckets"), bucket_groups, "home"
    ).drop("home")
