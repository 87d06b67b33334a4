"""Near-duplicate removal using a chosen-path set similarity join. See ``path_trees`` for the tree structure.

1. Exact duplicates are collapsed into one *member*, so they cost no more than a single document.
2. All trees are built together, a few levels per shuffle. Singleton nodes are pruned, small nodes become leaves, and
   large nodes are split again. A large node that splitting fails to shrink is marked *dense* and not split further.
3. Sketch tokens are compared pairwise within each leaf. Similar pairs, and the members of each dense node, are merged
   into *families* (candidate components). Tasks emit only a spanning forest, never the full list of pairs.
4. Each text is shuffled to its family once, where links are verified on the full shingle sets; see ``families``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
)

from tuneprep.functions.batches import (
    Ragged,
    batch_udf,
    slice_batches,
    make_struct_array,
    weighted_slices,
)
from tuneprep.llm.components import component_roots, local_component_roots
from tuneprep.llm.families import BLOCK_BYTES, MIN_TEXT_BYTES, verify_links
from tuneprep.llm.path_trees import PathTreeConfig
from tuneprep.llm.tables import (
    select_keyed_texts,
    filter_by_ids,
    with_texts,
    without_texts,
)
from tuneprep.llm.texts import map_texts, concat_ranges
from tuneprep.operators.relational import join_skewed_aggregate, union_all
from tuneprep.runtime import spread, stage

# Texts rarely match on this many tokens by chance, so most end up in singleton nodes after the first shuffle.
LEVELS_PER_SHUFFLE = 3

# A large node is dense if more than this fraction of its members are stuck (see ``build_trees``).
DENSE_NODE_THRESHOLD = 0.8

PAIR_BATCH_SIZE = 1 << 12

DEFAULT_TREES = PathTreeConfig()


def duplicate_components(
    docs: DataFrame,
    config: PathTreeConfig = DEFAULT_TREES,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the minimum id in the document's connected component, and the document with that id is kept.
    Null, empty or blank texts have no shingles and are never linked. Texts are compared in full regardless of length,
    other columns are ignored, empty input returns no rows and ``block_bytes`` does not affect the result.

    Each row is matched on its own text, even if its id is null or duplicated, and duplicate rows are preserved. If all
    ids in a component are null, its ``component_id`` is null and its rows are marked as kept.
    """
    labelled = _label_components(
        select_keyed_texts(docs, id_col, text_col), config, block_bytes
    )
    is_kept = expr("key.id <=> leader.id AS kept")
    return labelled.select(
        col("key.id").alias(id_col),
        "n_shingles",
        col("leader.id").alias("component_id"),
        is_kept,
    )


def drop_duplicates(
    docs: DataFrame,
    config: PathTreeConfig = DEFAULT_TREES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each component, plus all rows without words. The schema is unchanged.

    If that row is duplicated, one copy is kept. Ties between texts with the same id are broken by the lowest hash.
    """
    labelled = _label_components(
        select_keyed_texts(docs, id_col, text_col), config, BLOCK_BYTES
    ).where("n_shingles > 0")
    key_counts = labelled.groupBy("key", expr("key <=> leader AS stays")).count()
    duplicate_keys = stage(key_counts.where("count > 1 OR NOT stays"), "surplus")
    deduplicated = with_texts(
        docs, id_col, text_col, duplicate_keys.where("stays").select("key")
    ).dropDuplicates([id_col, text_col])
    return without_texts(docs, id_col, text_col, duplicate_keys.select("key")).union(
        deduplicated
    )


def _label_components(
    texts: DataFrame, config: PathTreeConfig, block_bytes: int
) -> DataFrame:
    """Return each text's ``key`` and ``n_shingles``, with the canonical key of its component as ``leader``."""
    weight = (
        greatest(octet_length("text"), lit(MIN_TEXT_BYTES)).cast("long").alias("weight")
    )
    digest = unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")
    sketched = spread(texts, "key").select(
        "key", digest, weight, _sketch(config).alias("sketch")
    )
    sketches = stage(sketched.select("key", "digest", "weight", "sketch.*"), "sketches")
    grouped_by_text = sketches.where("n_shingles > 0").groupBy(
        "digest", "weight", "n_shingles", "tokens"
    )
    unique_texts = grouped_by_text.agg(_min_key_by_id("key").alias("key"))
    # Document ids may not be unique, so members get a surrogate key. Staging keeps the generated values stable.
    members = stage(
        unique_texts.withColumn("member", monotonically_increasing_id()), "members"
    )

    candidate_roots = component_roots(
        candidate_links(members.select("member", "tokens"), config)
    )
    families = candidate_roots.union(
        candidate_roots.select("root", "root").distinct()
    ).toDF("member", "family")
    candidates = stage(members.drop("digest").join(families, "member"), "suspects")
    filtered_texts = filter_by_ids(texts, "key", candidates.select("key")).distinct()
    candidate_texts = (
        candidates.hint("merge")
        .join(filtered_texts, "key")
        .withColumn("text", make_valid_utf8("text"))
    )
    roots = verify_links(
        candidates.select("member", "family", "weight"),
        candidate_texts.drop("key"),
        config,
        block_bytes,
    )

    member_roots = members.join(roots, "member", "left").select(
        "digest", "key", coalesce("root", "member").alias("root")
    )
    member_roots = stage(member_roots, "rooted")
    canonical_keys = join_skewed_aggregate(
        member_roots.drop("key"),
        member_roots.groupBy("root").agg(_min_key_by_id("key").alias("leader")),
        "root",
    )
    labelled = join_skewed_aggregate(sketches, canonical_keys, "digest", "left")
    return labelled.select(
        "key", "n_shingles", coalesce("leader", "key").alias("leader")
    )


def _min_key_by_id(key_col: str) -> Column:
    """Aggregate each group to the key with the minimum id, ordering null ids last."""
    return min_by(key_col, struct(col(key_col)["id"].isNull(), key_col))


def _sketch(config: PathTreeConfig) -> Column:
    def sketch_texts(texts: pa.Array) -> pa.Array:
        n_shingles, tokens = config.sketch(texts)
        return make_struct_array(n_shingles=n_shingles, tokens=tokens)

    return map_texts(sketch_texts, "text", "n_shingles long, tokens binary")


def candidate_links(members: DataFrame, config: PathTreeConfig) -> DataFrame:
    """Return edges connecting all (``member``, ``tokens``) rows that the trees select for exact comparison."""
    terminal_nodes = union_all(list(build_trees(members, config)))
    is_leaf = col("size") <= config.leaf_size
    # Near-duplicates produce the same leaf in most trees, so deduplicate the leaves to compare each only once.
    leaves = (
        terminal_nodes.where(is_leaf)
        .groupBy("path")
        .agg(sort_array(collect_list("member")).alias("members"))
    )
    leaf_members = (
        leaves.select("members")
        .distinct()
        .selectExpr("xxhash64(members) AS leaf", "explode(members) AS member")
    )
    leaf_sketches = (
        leaf_members.join(members, "member")
        .groupBy("leaf")
        .agg(expr("collect_list(struct(member, tokens)) AS seated"))
    )
    leaf_edges = leaf_sketches.select("seated").mapInArrow(
        lambda batches: _compare_leaves(batches, config), "member long, least long"
    )
    return stage(
        leaf_edges.union(
            terminal_nodes.where(~is_leaf).select("member", "least")
        ).distinct(),
        "candidates",
    )


def build_trees(members: DataFrame, config: PathTreeConfig) -> Iterator[DataFrame]:
    """Yield each ``member`` of the leaves and dense nodes, with the node's ``path``, ``size`` and ``least`` member.

    A member is *stuck* if a shuffle does not reduce its number of large nodes, which means it shares most of its
    tokens with many others. Nodes dominated by stuck members are not split, so the row count falls with each shuffle.
    """
    frontier = members.withColumn("paths", expr(f"sequence(1L, {config.n_trees}L)"))
    while True:
        children = frontier.select(
            "member",
            array_size("paths").alias("had"),
            explode(_child_paths(config)).alias("path"),
        )
        node_stats = children.groupBy("path").agg(
            count("*").alias("size"), F.min("member").alias("least")
        )
        level = stage(
            join_skewed_aggregate(children, node_stats.where("size > 1"), "path"),
            "tree-level",
        )
        yield level.where(col("size") <= config.leaf_size)
        large_nodes = level.where(col("size") > config.leaf_size)
        if large_nodes.isEmpty():
            return

        member_paths = large_nodes.groupBy("member", "had").agg(
            collect_list("path").alias("paths")
        )
        stuck_flags = member_paths.selectExpr(
            "int(size(paths) >= had) AS stuck", "explode(paths) AS path"
        )
        dense_flags = stuck_flags.groupBy("path").agg(
            (avg("stuck") > DENSE_NODE_THRESHOLD).alias("dense")
        )
        classified_nodes = stage(
            join_skewed_aggregate(large_nodes, dense_flags, "path"), "large-nodes"
        )
        yield classified_nodes.where("dense")
        nodes_to_split = classified_nodes.where("NOT dense")
        if nodes_to_split.isEmpty():
            return
        frontier = members.join(
            nodes_to_split.groupBy("member").agg(collect_list("path").alias("paths")),
            "member",
        )


def _child_paths(config: PathTreeConfig) -> Column:
    """Return the paths reached by descending ``LEVELS_PER_SHUFFLE`` levels from ``paths`` using a text's ``tokens``."""

    @batch_udf("array<long>")
    def expand_paths(sketches: pa.Array, paths: pa.Array) -> pa.Array:
        tokens = config.unpack(sketches)
        parent_paths = Ragged.from_arrow(paths)
        current_paths = parent_paths.values.view(np.uint64)
        row_indices = parent_paths.rows
        for _ in range(LEVELS_PER_SHUFFLE):
            current_paths, row_indices = config.descend(
                current_paths, row_indices, tokens
            )
        return Ragged(
            current_paths.view(np.int64),
            np.bincount(row_indices, minlength=len(parent_paths)),
        ).to_arrow()

    return expand_paths("tokens", "paths")


def _compare_leaves(
    batches: Iterator[pa.RecordBatch], config: PathTreeConfig
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each leaf, and link each member to the smallest one reachable through similar pairs."""
    for batch in slice_batches(batches):
        member_ids, sketches = batch["seated"].flatten().flatten()
        leaves = Ragged(
            member_ids.to_numpy(), batch["seated"].value_lengths().to_numpy()
        )
        tokens = config.unpack(sketches)
        rows = np.arange(len(tokens))
        n_preceding = leaves.places
        pairs = []
        for chunk in weighted_slices(n_preceding, PAIR_BATCH_SIZE):
            left = np.repeat(rows[chunk], n_preceding[chunk])
            right = concat_ranges((rows - n_preceding)[chunk], n_preceding[chunk])
            is_similar = config.alike(tokens[left], tokens[right])
            pairs.append((left[is_similar], right[is_similar]))
        roots = local_component_roots(leaves.values, *map(np.concatenate, zip(*pairs)))
        yield pa.record_batch({"member": leaves.values, "least": roots}).filter(
            roots != leaves.values
        )
