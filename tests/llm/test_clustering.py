"""Test VA-file k-means clustering against a brute-force implementation of Lloyd's algorithm."""

import hashlib
import math
import random

import numpy as np
import pytest

from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpus import with_conflicting_columns
from tuneprep.llm import plans
from tuneprep.llm.clustering import (
    KMeansConfig,
    assign_nearest,
    cluster_vectors,
    fit_grid,
    with_inertia,
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(rows, n_clusters=40, dimensions=64, n_iterations=5):
    """Return ``(id, cluster, squared distance)`` for each valid vector, along with the centroids."""
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or []) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    sorted_rows = sorted(
        valid_rows, key=lambda row: (row[0] is None, sha256(f"2:{row[0]}"), row[1])
    )
    points, centroids = (
        np.array([vector for _, vector in subset])
        for subset in (valid_rows, sorted_rows[:n_clusters])
    )
    for iteration in range(n_iterations + 1):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for cluster in set(nearest) if iteration < n_iterations else ():
            centroids[cluster] = (
                points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
            )
    return (
        list(
            zip(
                [row[0] for row in valid_rows],
                nearest.tolist(),
                distances.min(axis=1).tolist(),
            )
        ),
        centroids,
    )


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_sample_embeddings_match_reference_kmeans(spark, sample_dir):
    members, centroids = reference_kmeans(
        [
            (r["vec_id"], r["embedding"])
            for r in read_table_rows(sample_dir, "embeddings")
        ]
    )
    expected = [
        {
            "vec_id": vec_id,
            "cluster": cluster,
            "distance": distance,
            "cluster_inertia": sum(
                member[2] for member in members if member[1] == cluster
            ),
            "inertia": sum(member[2] for member in members),
            "centroid_sha256": sha256(",".join(map(str, centroids[cluster]))),
        }
        for vec_id, cluster, distance in members
    ]
    assert_same_rows(
        collect_rows(plans.embedding_clusters(spark, sample_dir)), expected
    )


@pytest.mark.parametrize("bits", [1, 8])
def test_handles_ties_duplicates_outliers_and_invalid_vectors(spark, bits):
    rng = random.Random(bits)
    rows = [
        (n, [rng.randrange(-3, 4) / 256, rng.randrange(-3, 4) / 300, 0.5])
        for n in range(150)
    ]
    rows += (
        [(n, [0.0, 0.0, 0.5]) for n in range(150, 300)]
        + rows[:20]
        + [(7, [9000.0, -9000.0, 0.5])]
    )
    invalid_vectors = [
        None,
        [],
        [1.0] * 2,
        [1.0] * 4,
        *([1.0, x, 1.0] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    rows += [(None, [0.25, 0.0, 0.5]), *enumerate(invalid_vectors, 1000)]

    result = cluster_vectors(
        with_conflicting_columns(vectors(spark, rows)),
        KMeansConfig(n_clusters=12, dimensions=3, bits=bits),
    )
    members, centroids = reference_kmeans(rows, 12, 3)
    assert sorted(map(tuple, result.members.collect()), key=repr) == sorted(
        members, key=repr
    )
    assert result.centroids.tolist() == centroids.tolist()
    assert len({cluster for _, cluster, _ in members}) < 12


def test_handles_fewer_vectors_than_clusters_and_empty_input(spark):
    rows = [(None, [0.0]), (1, [1.0]), (2, None)]
    config = KMeansConfig(dimensions=1)
    small_result = cluster_vectors(vectors(spark, rows), config)
    assert set(with_inertia(small_result.members).collect()) == {
        (1, 0, 0, 0, 0),
        (None, 1, 0, 0, 0),
    }
    for input_rows in (rows[2:], []):
        empty_result = cluster_vectors(vectors(spark, input_rows), config)
        assert (
            with_inertia(empty_result.members).collect(),
            len(empty_result.centroids),
        ) == ([], 0)
        assert empty_result.members.dtypes == small_result.members.dtypes


def test_rejects_distance_overflow_and_oversized_lookup_tables(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        cluster_vectors(
            vectors(spark, [(1, [1e9]), (2, [-1e9])]), KMeansConfig(dimensions=1)
        )
    with pytest.raises(ValueError, match="fewer bits"):
        KMeansConfig(n_clusters=100_000)


def test_distance_bounds_hold_and_assign_most_vectors_without_exact_distances(spark):
    rng = np.random.default_rng(1)
    centroids = rng.integers(-100, 100, (20, 16))
    points = centroids[rng.integers(20, size=2000)] + rng.integers(-70, 70, (2000, 16))
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    grid = fit_grid(
        spark.createDataFrame(zip(points.tolist()), "vector array<long>"), bits=5
    )

    encoded = grid.encode(points)
    tables = grid.lookup_tables(centroids)
    bounds = tables[np.arange(16), grid.cells(encoded)].sum(axis=1)
    assert encoded.shape == (2000, 10)
    assert (bounds[:, 0] <= distances).all() and (distances <= bounds[:, 1]).all()

    # Zero out vectors that the bounds alone can assign, to verify that their exact values are not used.
    is_resolved = grid.contenders(encoded, tables).sum(axis=1) == 1
    assert 0.5 < is_resolved.mean() < 1
    rows = zip(
        range(2000),
        np.where(is_resolved[:, None], 0, points).tolist(),
        map(bytes, encoded),
    )
    indexed_df = spark.createDataFrame(
        rows, "id long, vector array<long>, approximation binary"
    )
    assigned_df = assign_nearest(indexed_df, grid, centroids).select("id", "cluster")
    assert sorted(assigned_df.collect()) == list(enumerate(distances.argmin(axis=1)))
