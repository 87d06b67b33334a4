"""A Jaccard self-join on word shingles with Bayesian candidate pruning (Satuluri and Parthasarathy, 2012).

1. Deduplicate identical texts into one node, so exact duplicates cost no more than a single document.
2. Group nodes into LSH buckets by MinHash band. Buckets larger than one block are split into tiles (block pairs),
   which are distributed across executors and together cover every pair. A group of nodes that fills hot buckets in
   many bands is tiled only once, and pairs within its verified clique are skipped; see ``crowds``.
3. Compare signatures incrementally within each tile and prune pairs whose posterior falls below the tolerance.
4. Fetch the remaining candidates' texts (or deltas, within a hot group) and verify them on exact shingle sets.
5. Emit link counts and a spanning forest per tile instead of pairs. The connected components are the clusters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from tuneprep.llm.components import component_roots
from tuneprep.llm.crowds import delta_encode_groups
from tuneprep.llm.minhash import VALUE_TYPE, MinHashConfig
from tuneprep.llm.tables import (
    select_keyed_texts,
    filter_by_ids,
    with_texts,
    without_texts,
)
from tuneprep.llm.texts import map_texts
from tuneprep.llm.tiles import TILE_KEYS, find_suspects, verify_links
from tuneprep.operators.relational import join_skewed_aggregate
from tuneprep.runtime import spread, stage

# Target bytes of text per block. Short texts count as MIN_TEXT_BYTES, which caps a block at about 1,000 texts.
BLOCK_BYTES = 4 << 20
MIN_TEXT_BYTES = 4 << 10

# A bucket larger than this fraction of a block is hot, and its members are assigned to a hot group (``crowd``).
HOT_BUCKET_FRACTION = 0.25

DEFAULT_MINHASH_CONFIG = MinHashConfig()


def cluster_near_duplicates(
    docs: DataFrame,
    resemblance: MinHashConfig = DEFAULT_MINHASH_CONFIG,
    id: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicates, returning one row per document with its integer ``id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents that meet the similarity threshold, including exact duplicates.
    ``class_id`` is the minimum id in the connected component, or the document's own id if it has no links. Null,
    empty and blank texts are all linked to each other. Texts are never truncated. Duplicate rows count as extra
    copies, other columns are ignored, and empty input gives empty output. ``block_bytes`` never affects the result.

    Each row is clustered by its own text, even if its id is null or duplicated. A cluster with only null ids has a
    null ``class_id``, and clusters with the same minimum id share a ``class_id``.
    """
    clustered = _cluster_texts(
        select_keyed_texts(docs, id, text), resemblance, block_bytes
    )
    return clustered.select(col("id").alias(id), "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: MinHashConfig = DEFAULT_MINHASH_CONFIG,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate cluster, with all columns unchanged.

    Duplicates of that row are dropped, and ties between texts with that id go to the smallest hash. A row with a
    null id is kept only if all ids in its cluster are null. A text is never dropped just for sharing an id.
    Null, empty and blank texts form one cluster, so one of them is kept. Empty input gives empty output.
    """
    clustered = _cluster_texts(
        select_keyed_texts(docs, id, text), resemblance, BLOCK_BYTES
    )
    linked = stage(
        clustered.where("n_links > 0").groupBy("root", "class_id", "id", "key").count(),
        "linked",
    )
    canonical_keys = (
        linked.where("id <=> class_id")
        .groupBy("root")
        .agg(F.min("key").alias("leader"))
    )
    flagged = join_skewed_aggregate(linked, canonical_keys, "root").selectExpr(
        "key", "key <=> leader AS stays", "count > 1 AS repeated"
    )
    duplicates = stage(flagged.where("repeated OR NOT stays"), "surplus")
    deduplicated = with_texts(
        docs, id, text, duplicates.where("stays").select("key")
    ).dropDuplicates([id, text])
    return without_texts(docs, id, text, duplicates.select("key")).union(deduplicated)


def _cluster_texts(
    texts: DataFrame, resemblance: MinHashConfig, block_bytes: int
) -> DataFrame:
    """Return each keyed text's ``key``, ``id``, ``class_id`` and ``n_links``, plus a ``root`` unique to its cluster."""
    rows = texts.selectExpr(
        "key", "CAST(key.id AS long) AS id", "coalesce(text, '') AS text"
    )
    sketches = stage(
        spread(rows, "key").select(
            "key",
            "id",
            _text_digest(),
            greatest(octet_length("text"), lit(MIN_TEXT_BYTES))
            .cast("long")
            .alias("weight"),
            map_texts(resemblance.signatures, "text", "binary").alias("signature"),
        ),
        "sketches",
    )
    distinct_sketches = sketches.groupBy("digest", "weight", "signature").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    # Nodes need a surrogate key because several texts may share an id. Staging keeps the generated keys stable.
    nodes = stage(
        distinct_sketches.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    links = stage(_links(nodes, rows, resemblance, block_bytes), "links")

    members = stage(
        nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(component_roots(links.select("node", "root")), "node", "left")
        .selectExpr(
            "id",
            "digest",
            "coalesce(root, node) AS root",
            "copies - 1 + coalesce(links, 0) AS n_links",
        ),
        "members",
    )
    clusters = join_skewed_aggregate(
        members.drop("id"),
        members.groupBy("root").agg(F.min("id").alias("class_id")),
        "root",
    )
    return join_skewed_aggregate(sketches, clusters, "digest").select(
        "key", "id", "root", "class_id", "n_links"
    )


def _links(
    nodes: DataFrame, rows: DataFrame, resemblance: MinHashConfig, block_bytes: int
) -> DataFrame:
    """Return edges from ``node`` to a connected ``root``, with partial ``links`` counts to be summed per node."""
    buckets = stage(_get_bucket_memberships(nodes, resemblance), "buckets")
    hot_buckets = buckets.where(
        col("bucket_weight") > HOT_BUCKET_FRACTION * block_bytes
    )
    hot_groups = nodes.selectExpr(
        "node", "weight", "NULL kept", "NULL added", "node crowd", "node clique"
    ).limit(0)
    if not hot_buckets.isEmpty():
        hot_groups = delta_encode_groups(
            hot_buckets,
            _lookup_node_texts(hot_buckets, nodes, rows),
            resemblance,
            block_bytes,
        )

    bucket_members = buckets.join(hot_groups.select("node", "crowd"), "node", "left")
    memberships = bucket_members.selectExpr(
        "node", "weight", "bucket", "band", "crowd AS side", "false AS in_crowd"
    ).union(
        hot_groups.selectExpr(
            "node", "weight", "xxhash64(crowd)", "0", "clique", "true"
        )
    )
    tiles = _assign_tiles(
        nodes.drop("id", "digest"), stage(memberships, "seats"), block_bytes
    )
    candidates = stage(
        _map_tiles(tiles, find_suspects, resemblance, tiles.schema), "suspects"
    )

    bucket_candidates = candidates.where("NOT in_crowd")
    full_texts = _lookup_node_texts(bucket_candidates, nodes, rows).selectExpr(
        "node", "CAST(NULL AS array<int>) kept", "array(text) added"
    )
    candidate_texts = bucket_candidates.join(full_texts, "node").union(
        candidates.where("in_crowd").join(
            hot_groups.select("node", "kept", "added"), "node"
        )
    )
    verified = _map_tiles(
        candidate_texts, verify_links, resemblance, "node long, root long, links long"
    )
    return verified.union(
        _get_clique_links(
            nodes.join(hot_groups.select("node", "clique").dropna(), "node")
        )
    )


def _text_digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _lookup_node_texts(
    requested: DataFrame, nodes: DataFrame, rows: DataFrame
) -> DataFrame:
    """Look up the ``text`` of each ``node`` in ``requested``, prefiltering by id and then joining on digest."""
    lookup_keys = stage(
        nodes.select("node", "id", "digest").join(
            requested.select("node").distinct(), "node"
        ),
        "wanted",
    )
    matching_rows = filter_by_ids(rows, "id", lookup_keys.select("id").distinct())
    texts = matching_rows.groupBy(_text_digest()).agg(
        make_valid_utf8(F.min("text")).alias("text")
    )
    return texts.join(lookup_keys.hint("merge"), "digest").select("node", "text")


def _get_bucket_memberships(nodes: DataFrame, resemblance: MinHashConfig) -> DataFrame:
    """Return one row per node and LSH bucket, excluding singleton buckets, which are the majority."""
    band_bytes = resemblance.band_values * VALUE_TYPE.itemsize
    band = explode(sequence(lit(0), lit(resemblance.bands - 1))).alias("band")
    entries = nodes.select("*", band).selectExpr(
        "node",
        "weight",
        "band",
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) bucket",
    )
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("members"), F.sum("weight").alias("bucket_weight")
    )
    return join_skewed_aggregate(
        entries, buckets.where("members > 1").drop("members"), "bucket"
    )


def _assign_tiles(
    nodes: DataFrame, memberships: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign nodes to tiles, returning one row per node and tile.

    Bucket members with the same ``side`` need no comparison. The largest side goes into "closed" blocks and all other
    members into "open" blocks, which are numbered first. Each block pair with at least one open block forms a tile.
    """
    block_counts = (
        memberships.groupBy("bucket", "side")
        .agg(F.sum(least("weight", lit(block_bytes))).alias("weight"))
        .withColumn("closed", when(col("side").isNotNull(), struct("weight", "side")))
        .groupBy("bucket")
        .agg(F.sum("weight").alias("weight"), F.max("closed").alias("closed"))
        .selectExpr(
            "bucket",
            "closed.side AS largest",
            f"int(ceil(coalesce(closed.weight, 0) / {block_bytes})) AS n_closed",
            f"int(ceil((weight - coalesce(closed.weight, 0)) / {block_bytes})) AS n_open",
        )
    )
    assignment_expr = """struct(bucket, band, in_crowd, coalesce(side, node) AS side,
        if(side = largest, n_open + pmod(hash(node), n_closed), pmod(hash(node), n_open)) AS block,
        if(side = largest, n_open, n_open + n_closed) AS n_others)"""
    by_node = join_skewed_aggregate(
        memberships, block_counts.where("n_open > 0"), "bucket"
    ).groupBy("node")
    return (
        nodes.join(
            by_node.agg(collect_list(expr(assignment_expr)).alias("places")), "node"
        )
        .select(*nodes.columns, inline("places"))
        .selectExpr("*", "explode(sequence(0, n_others - 1)) AS other")
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        .drop("n_others", "other")
    )


def _get_clique_links(members: DataFrame) -> DataFrame:
    """Return edges and link counts for the nodes of each ``clique``, in the same layout as tile output."""
    sizes = members.groupBy("clique").agg(F.sum("copies").alias("documents"))
    return join_skewed_aggregate(members, sizes, "clique").selectExpr(
        "node", "clique", "documents - copies"
    )


def _map_tiles(
    rows: DataFrame,
    func: Callable,
    resemblance: MinHashConfig,
    schema: StructType | str,
) -> DataFrame:
    sorted_rows = rows.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS, "block")
    return sorted_rows.mapInArrow(lambda batches: func(batches, resemblance), schema)
