"""Exact k-means over integer vectors, using a VA-file (Weber et al., 1998) for nearest-centroid search.

Each dimension is divided into a few cells, and a vector's *approximation* is its cell index in every dimension. Each
iteration looks the cells up in two tables to get lower and upper bounds on the distance to each centroid. A centroid is
pruned if its lower bound exceeds another's upper bound. The full vector is passed to the UDF only if several candidates
remain, and is compared with just those centroids. The assignment is identical to that of a brute-force search.

The approximation and the vector are stored in the same row, so fetching the vector needs no join. An iteration shuffles
only one partial sum per task, cluster and dimension. Integer sums make the result independent of the partitioning.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    concat,
    expr,
    from_json,
    lit,
    posexplode,
    sha2,
    stddev_pop,
    zip_with,
)

from tuneprep.functions.batches import Ragged, batch_udf
from tuneprep.runtime import broadcast_model, stage
from tuneprep.settings import require_positive

# Number of (vector, centroid) pairs whose distance bounds are summed per batch, sized to fit in the CPU cache.
INTERVAL_BATCH_SIZE = 1 << 15

# Limit on cells times centroids, which caps the size of the lookup tables on each worker (16 bytes per entry).
MAX_TABLE_ENTRIES = 1 << 24


@dataclass(frozen=True)
class KMeansConfig:
    """K-means parameters. Each component x is quantized to floor(``scale`` * x); ``bits`` affects only performance."""

    n_clusters: int = 40
    rounds: int = 5
    dimensions: int = 64
    scale: int = 256
    bits: int = 6
    seed: int = 2

    def __post_init__(self) -> None:
        require_positive(
            n_clusters=self.n_clusters, dimensions=self.dimensions, scale=self.scale
        )
        if not (1 <= self.bits <= 8 and self.rounds >= 0):
            raise ValueError(
                "bits must lie between 1 and 8, and rounds must not be negative"
            )
        if self.n_clusters * self.dimensions << self.bits > MAX_TABLE_ENTRIES:
            raise ValueError(
                f"the lookup tables would exceed {MAX_TABLE_ENTRIES:,} entries; take fewer bits"
            )


DEFAULT_KMEANS_CONFIG = KMeansConfig()


@dataclass(frozen=True)
class Grid:
    """Cell boundaries of a VA-file. Cell c of dimension d covers ``marks[d, c] <= x < marks[d, c + 1]``."""

    marks: np.ndarray
    bits: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of packed bytes, using ``bits`` bits per dimension."""
        cells = np.column_stack(
            [
                np.searchsorted(boundaries[1:-1], x, "right")
                for boundaries, x in zip(self.marks, vectors.T)
            ]
        )
        cell_bits = np.unpackbits(
            cells.astype(np.uint8)[..., None],
            axis=2,
            count=self.bits,
            bitorder="little",
        )
        return np.packbits(cell_bits.reshape(len(vectors), -1), axis=1)

    def cells(self, encoded: np.ndarray) -> np.ndarray:
        cell_bits = np.unpackbits(encoded, axis=1, count=len(self.marks) * self.bits)
        return cell_bits.reshape(len(encoded), -1, self.bits) @ (
            1 << np.arange(self.bits, dtype=np.uint8)
        )

    def lookup_tables(self, centroids: np.ndarray) -> np.ndarray:
        """Return lower and upper bounds on the squared difference from each centroid, indexed by dimension and cell."""
        from_low = centroids.T[:, None, :] - self.marks[:, :-1, None]
        to_high = self.marks[:, 1:, None] - 1 - centroids.T[:, None, :]
        return (
            np.stack(
                [
                    np.minimum(np.minimum(from_low, to_high), 0),
                    np.maximum(from_low, to_high),
                ],
                axis=2,
            )
            ** 2
        )

    def contenders(self, encoded: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return a mask, per approximation, of the centroids whose lower bound is at most the smallest upper bound."""
        bounds = sum(table[cell] for table, cell in zip(tables, self.cells(encoded).T))
        return bounds[:, 0] <= bounds[:, 1].min(axis=1, keepdims=True)


@dataclass(frozen=True)
class ClusteringResult:
    """``members`` has each vector's id, ``cluster`` and squared ``distance``; ``centroids`` has a row per cluster."""

    members: DataFrame
    centroids: np.ndarray


def cluster_vectors(
    df: DataFrame,
    config: KMeansConfig = DEFAULT_KMEANS_CONFIG,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> ClusteringResult:
    """Run Lloyd's algorithm on all vectors, then assign each vector to its nearest final centroid.

    Vectors that are null, have the wrong number of dimensions or contain a null, NaN or infinity are dropped. The
    initial centroids are the vectors with the lowest SHA-256 of ``seed:id``, with null ids last and ties broken by
    vector. The number of clusters is capped at the number of vectors, so empty input gives no clusters. Distance ties
    go to the lowest cluster index. Each centroid is updated to the floor of its members' mean, or left unchanged if
    its cluster is empty. Duplicate rows are counted separately, and other columns are ignored.

    Raises ``ValueError`` if a squared distance could overflow 64 bits; use a smaller ``scale`` in that case.
    """
    points = stage(
        _quantize_vectors(
            df.select(df[id_col].alias("id"), df[vector_col].alias("raw")), config
        ),
        "points",
    )
    sample_key = sha2(concat(lit(f"{config.seed}:"), col("id").cast("string")), 256)
    initial_rows = (
        points.orderBy(sample_key.asc_nulls_last(), "vector")
        .limit(config.n_clusters)
        .collect()
    )
    centroids = np.array([row.vector for row in initial_rows], np.int64).reshape(
        -1, config.dimensions
    )
    if not initial_rows:
        return ClusteringResult(
            points.selectExpr("id", "0", "0L").toDF(id_col, "cluster", "distance"),
            centroids,
        )

    grid = fit_grid(points, config.bits)
    indexed = stage(
        points.withColumn("approximation", _approximate_vectors(grid)), "va-file"
    )
    for _ in range(config.rounds):
        new_centroids = _update_centroids(
            assign_nearest(indexed, grid, centroids), centroids
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids

    assigned_centroid = from_json(
        lit(json.dumps(centroids.tolist())), "array<array<long>>"
    )[col("cluster")]
    squared_diffs = zip_with(
        "vector", assigned_centroid, lambda x, centre: (x - centre) * (x - centre)
    )
    distance = aggregate(squared_diffs, lit(0).cast("long"), lambda acc, x: acc + x)
    members = assign_nearest(indexed, grid, centroids).select(
        "id", "cluster", distance.alias("distance")
    )
    return ClusteringResult(
        stage(members, "clusters").withColumnRenamed("id", id_col), centroids
    )


def fit_grid(points: DataFrame, bits: int) -> Grid:
    """Fit equal-width cells over mean +/- 3 stddev of each ``vector`` dimension; outer cells reach the min and max."""
    values = points.select(posexplode("vector").alias("dimension", "x"))
    stats = (
        values.groupBy("dimension")
        .agg(F.min("x"), F.max("x"), avg("x"), stddev_pop("x"))
        .toArrow()
    )
    _, minimum, maximum, mean, stddev = (
        column.to_numpy() for column in stats.sort_by("dimension").columns
    )
    span = maximum.astype(float) - minimum + 1
    if span @ span >= 2.0**62 or np.abs(mean).max() >= 2.0**62:
        raise ValueError(
            "the vectors lie too far apart for exact 64-bit distances; take a smaller scale"
        )
    inner_bounds = np.ceil(
        mean[:, None] + stddev[:, None] * np.linspace(-3, 3, 2**bits + 1)[1:-1]
    ).astype(np.int64)
    return Grid(
        np.column_stack(
            [
                minimum,
                inner_bounds.clip(minimum[:, None], maximum[:, None] + 1),
                maximum + 1,
            ]
        ),
        bits,
    )


def assign_nearest(indexed: DataFrame, grid: Grid, centroids: np.ndarray) -> DataFrame:
    """Add the candidate centroids for each row's ``approximation`` as ``contenders``, and the nearest as ``cluster``."""
    model_broadcast = broadcast_model(
        indexed.sparkSession, (grid.lookup_tables(centroids), centroids)
    )
    batch_size = max(INTERVAL_BATCH_SIZE // len(centroids), 1)

    @batch_udf("array<int>", batch_size)
    def find_candidates(approximations: pa.Array) -> pa.Array:
        encoded = np.frombuffer(b"".join(approximations.to_pylist()), np.uint8).reshape(
            len(approximations), -1
        )
        is_candidate = grid.contenders(encoded, model_broadcast.value[0])
        return Ragged(
            np.nonzero(is_candidate)[1].astype(np.int32), is_candidate.sum(axis=1)
        ).to_arrow()

    @batch_udf("int", batch_size)
    def find_nearest(candidates: pa.Array, vectors: pa.Array) -> pa.Array:
        all_candidates = Ragged.from_arrow(candidates)
        is_ambiguous = vectors.is_valid()
        cluster_ids = all_candidates.values[all_candidates.bounds[:-1]]
        if is_ambiguous.true_count:
            ambiguous = Ragged.from_arrow(candidates.filter(is_ambiguous))
            differences = (
                _to_matrix(vectors.drop_null())[ambiguous.rows]
                - model_broadcast.value[1][ambiguous.values]
            )
            distance_order = np.lexsort(
                (np.einsum("ij,ij->i", differences, differences), ambiguous.rows)
            )
            cluster_ids[np.asarray(is_ambiguous)] = ambiguous.values[
                distance_order[ambiguous.bounds[:-1]]
            ]
        return pa.array(cluster_ids)

    with_candidates = indexed.withColumn("contenders", find_candidates("approximation"))
    return with_candidates.withColumn(
        "cluster",
        find_nearest("contenders", expr("if(size(contenders) > 1, vector, NULL)")),
    )


def with_inertia(members: DataFrame) -> DataFrame:
    """Add the sum of squared distances per cluster (``cluster_inertia``) and across all clusters (``inertia``)."""
    sums = dict(members.groupBy("cluster").agg(F.sum("distance")).collect())
    inertia_by_cluster = lit(
        [sums.get(cluster, 0) for cluster in range(max(sums, default=0) + 1)]
    ).cast("array<long>")
    total = lit(sum(sums.values())).cast("long")
    return members.withColumns(
        {"cluster_inertia": inertia_by_cluster[col("cluster")], "inertia": total}
    )


def _quantize_vectors(df: DataFrame, config: KMeansConfig) -> DataFrame:
    # Spark orders NaN above infinity, so the max check also rejects NaN. array_compact detects nulls by removing them.
    is_complete = f"array_size(raw) = {config.dimensions} AND array_size(array_compact(raw)) = {config.dimensions}"
    is_finite = "array_max(raw) < double('inf') AND array_min(raw) > double('-inf')"
    quantize_expr = f"transform(raw, x -> floor({config.scale} * double(x))) AS vector"
    return df.where(f"{is_complete} AND {is_finite}").selectExpr("id", quantize_expr)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _approximate_vectors(grid: Grid) -> Column:
    @batch_udf("binary")
    def approximate(vectors: pa.Array) -> pa.Array:
        return pa.array(map(bytes, grid.encode(_to_matrix(vectors))), pa.binary())

    return approximate("vector")


def _update_centroids(assignments: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Compute the next centroids, collecting only one row per cluster and dimension to the driver."""
    values = assignments.select("cluster", posexplode("vector").alias("dimension", "x"))
    sums = (
        values.groupBy("cluster", "dimension").agg(F.sum("x"), F.count("*")).toArrow()
    )
    cluster, dimension, total, count = (column.to_numpy() for column in sums.columns)
    new_centroids = centroids.copy()
    new_centroids[cluster, dimension] = total // count
    return new_centroids
