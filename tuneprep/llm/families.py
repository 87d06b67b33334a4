"""Verify which members of a candidate cluster (a ``family``) are connected, using their full shingle sets.

Only connected components are needed, so texts already known to be connected are never compared. A family that fits in
one block is verified in a single task. A larger one is hash-partitioned into blocks, with a few pivots replicated to
each, which connects large groups of near-duplicates in linear time. Members still outside the family's largest component
are then compared against every other block in tiles (block pairs), so no link between components is missed. If that
would require many tiles, texts with too many unique shingles to match anything are pruned first, so pages that only
share a template also take linear time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from tuneprep.functions.batches import fill_null_strings
from tuneprep.llm.components import component_roots
from tuneprep.llm.path_trees import PathTreeConfig
from tuneprep.llm.texts import build_bitsets, map_texts
from tuneprep.operators.relational import join_skewed_aggregate
from tuneprep.runtime import stage

# Target bytes of text per block. Short texts count as MIN_TEXT_BYTES, which caps a block at about 2,000 texts.
BLOCK_BYTES = 3 << 20
MIN_TEXT_BYTES = 1536

N_PIVOTS = 16


def verify_links(
    families: DataFrame, texts: DataFrame, trees: PathTreeConfig, block_bytes: int
) -> DataFrame:
    """Return ``member`` and its component ID, ``root``, for each member that is linked to another.

    ``families`` has ``member``, ``family`` and ``weight`` columns. ``texts`` additionally has ``n_shingles``,
    ``tokens`` and ``text``.
    """
    family_sizes = stage(
        families.groupBy("family").agg(
            _n_blocks("true", block_bytes).alias("n_blocks")
        ),
        "family-sizes",
    )
    large_families = family_sizes.where("n_blocks > 1")
    if large_families.isEmpty():
        return _settle(
            texts.withColumns({"root": col("member"), "side": col("member")}),
            ["family"],
            trees,
        )

    texts = stage(join_skewed_aggregate(texts, family_sizes, "family"), "family-texts")
    pivots = (
        _select_pivots(families, block_bytes)
        .join(large_families, "family")
        .selectExpr("member", "true AS witness")
    )
    block_expr = "explode(if(witness, sequence(0, n_blocks - 1), array(pmod(hash(member), n_blocks)))) AS block"
    blocks = texts.join(pivots, "member", "left").selectExpr(
        "*", "member AS root", "member AS side", block_expr
    )
    known_roots = component_roots(_settle(blocks, ["family", "block"], trees)).toDF(
        "member", "root"
    )

    unresolved_members = join_skewed_aggregate(families, large_families, "family")
    member_roots = unresolved_members.join(known_roots, "member", "left").withColumn(
        "root", coalesce("root", "member")
    )
    flagged_members = _mark_largest_component(
        stage(member_roots.select("member", "family", "weight", "root"), "family-parts")
    )
    fragmented_families = _block_counts(flagged_members, block_bytes).where(
        "n_open > 1"
    )
    if not fragmented_families.isEmpty():
        unlinkable = find_unlinkable_members(
            join_skewed_aggregate(
                texts.where("n_blocks > 1"), fragmented_families, "family", "left_semi"
            ),
            trees,
        )
        flagged_members = stage(
            flagged_members.join(unlinkable, "member", "left_anti"), "sides"
        )
    tiles = (
        texts.where("n_blocks > 1")
        .join(_assign_tiles(flagged_members, block_bytes), "member")
        .select("*", inline("tiles"))
    )
    return component_roots(
        known_roots.union(_settle(tiles, ["family", "low", "high"], trees))
    ).toDF("member", "root")


def find_unlinkable_members(texts: DataFrame, trees: PathTreeConfig) -> DataFrame:
    """Return each ``member`` whose similarity upper bound within its ``family`` fails the threshold.

    A shingle is *unique* if it occurs in only one text of the family. The best possible match shares all of a text's
    other shingles, and has the family's minimum size and minimum unique shingle count. Hash collisions only make a
    shingle appear shared, so a linked member is never returned. Template shingles are aggregated map-side before the
    shuffle.
    """
    hashes = map_texts(trees.shingle_hashes, "text", "array<long>")
    shingles = texts.select("family", "member", explode(hashes).alias("shingle"))
    frequencies = shingles.groupBy("family", "shingle").agg(
        F.min("member").alias("member"), count("*").alias("n_holders")
    )
    unique_counts = (
        frequencies.where("n_holders = 1")
        .groupBy("member")
        .agg(count("*").alias("n_own"))
    )
    member_stats = (
        texts.select("member", "family", "n_shingles")
        .join(unique_counts, "member", "left")
        .fillna(0, ["n_own"])
    )
    member_stats = stage(member_stats, "own-shingles")
    family_minimums = member_stats.groupBy("family").agg(
        F.min("n_own").alias("least_own"), F.min("n_shingles").alias("least_size")
    )
    max_intersection = col("n_shingles") - col("n_own")
    min_union = col("n_shingles") + greatest(
        "least_own", col("least_size") - max_intersection
    )
    return (
        join_skewed_aggregate(member_stats, family_minimums, "family")
        .where(~trees.linked(max_intersection, min_union))
        .select("member")
    )


def _select_pivots(families: DataFrame, block_bytes: int) -> DataFrame:
    """Select one pivot ``member`` per hash bucket of each ``family``. Long texts qualify only in the first buckets."""
    buckets = families.groupBy(
        "family", pmod(xxhash64("member"), N_PIVOTS).alias("lot")
    )
    pivots = buckets.agg(
        F.min("member").alias("member"), min_by("weight", "member").alias("weight")
    )
    return pivots.where(col("lot") * col("weight") < block_bytes)


def _n_blocks(condition: str, block_bytes: int) -> Column:
    return expr(
        f"int(ceil(sum(if({condition}, least(weight, {block_bytes}), 0)) / {block_bytes}))"
    )


def _mark_largest_component(member_roots: DataFrame) -> DataFrame:
    """Mark the members of each family's largest component as ``closed``."""
    component_weights = member_roots.groupBy("family", "root").agg(
        F.sum("weight").alias("weight")
    )
    largest_components = component_weights.groupBy("family").agg(
        max_by("root", struct("weight", "root")).alias("largest")
    )
    # Without staging, downstream steps would inherit this join's partitioning and process a whole family in one task.
    return stage(
        join_skewed_aggregate(member_roots, largest_components, "family").withColumn(
            "closed", expr("root = largest")
        ),
        "sides",
    )


def _block_counts(flagged_members: DataFrame, block_bytes: int) -> DataFrame:
    return flagged_members.groupBy("family").agg(
        _n_blocks("closed", block_bytes).alias("n_closed"),
        _n_blocks("NOT closed", block_bytes).alias("n_open"),
    )


def _assign_tiles(flagged_members: DataFrame, block_bytes: int) -> DataFrame:
    """Return each ``member`` with its ``root`` and the ``tiles`` it is assigned to, if any.

    A family's largest component is assigned to closed blocks and the rest to open blocks, which are numbered first.
    A tile is a pair of blocks with at least one open. Within a tile, only members whose ``side`` differs are compared.
    """
    block_counts = _block_counts(flagged_members, block_bytes)
    block_expr = (
        "if(closed, n_open + pmod(hash(member), n_closed), pmod(hash(member), n_open))"
    )
    side_expr = "if(block = other, member, block)"
    tile_expr = f"struct(least(block, other) AS low, greatest(block, other) AS high, {side_expr} AS side)"
    tiles_expr = f"transform(sequence(0, n_open + if(closed, 0, n_closed) - 1), other -> {tile_expr}) AS tiles"
    member_blocks = join_skewed_aggregate(
        flagged_members, block_counts.where("n_open > 0"), "family"
    ).withColumn("block", expr(block_expr))
    return member_blocks.selectExpr("member", "root", tiles_expr)


def _settle(rows: DataFrame, keys: list[str], trees: PathTreeConfig) -> DataFrame:
    """Return edges between known components, identified by ``root``, that are linked within a size-bounded group."""

    def verify_group(group: pa.Table) -> pa.Table:
        roots, labels = np.unique(group["root"].to_numpy(), return_inverse=True)
        merged_roots = roots[_flood_fill_components(group, labels, trees)]
        return pa.table({"member": roots, "root": merged_roots}).filter(
            roots != merged_roots
        )

    grouped = rows.select(*keys, "root", "side", "tokens", "text").groupBy(*keys)
    return stage(
        grouped.applyInArrow(verify_group, "member long, root long"), "confirmed"
    )


def _flood_fill_components(
    group: pa.Table, labels: np.ndarray, trees: PathTreeConfig
) -> np.ndarray:
    """Map each component label to the smallest label connected to it, comparing each text only with unvisited ones."""
    shingle_sets = trees.shingle_sets(fill_null_strings(group["text"].combine_chunks()))
    bitsets, tokens, sides = (
        build_bitsets(shingle_sets),
        trees.unpack(group["tokens"]),
        group["side"].to_numpy(),
    )
    roots = np.full(labels.max() + 1, -1)
    unvisited = np.argsort(labels, kind="stable")

    def visit_components(linked_labels: np.ndarray, root: int) -> list[int]:
        nonlocal unvisited
        roots[linked_labels] = root
        is_visited = roots[labels[unvisited]] >= 0
        newly_visited, unvisited = unvisited[is_visited], unvisited[~is_visited]
        return newly_visited.tolist()

    while len(unvisited):
        root = labels[unvisited[0]]
        stack = visit_components(root, root)
        while stack and len(unvisited):
            row = stack.pop()
            candidates = unvisited[sides[unvisited] != sides[row]]
            candidates = candidates[trees.alike(tokens[candidates], tokens[row])]
            n_shared = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
                axis=1, dtype=np.int64
            )
            matches = candidates[
                trees.linked(
                    n_shared,
                    shingle_sets.lengths[candidates]
                    + shingle_sets.lengths[row]
                    - n_shared,
                )
            ]
            if len(matches):
                stack += visit_components(labels[matches], root)
    return roots
