"""Tests that shards are k-d tree leaves with balanced sizes and contiguous row numbers."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import index_by_key, collect_rows, read_table_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    without_python,
    write_corpus,
)
from tuneprep.llm import plans
from tuneprep.llm.sharding import assign_shards, write_shards


def assert_balanced(rows, n_shards, tolerance):
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row["shard"]] += max(row["size"] or 0, 0)
        slots_by_shard[row["shard"]].append(row["slot"])
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / n_shards) <= tolerance + 1
        for shard in range(n_shards)
    )


def reference_shard_assignments(points, n_shards):
    """Map the ID of each ``(id, size, x, y)`` point to its shard using a sort-based k-d tree."""
    total_size = sum(point[1] for point in points)

    def get_extent(subset, axis):
        return max(point[axis] for point in subset) - min(
            point[axis] for point in subset
        )

    def split(subset, first_shard, shard_count, offset):
        if shard_count == 1:
            return {point[0]: first_shard for point in subset}
        axis = max(
            (2, 3), key=lambda axis: get_extent(subset, axis) / get_extent(points, axis)
        )
        subset, half = sorted(subset, key=lambda point: point[axis]), shard_count // 2
        prefix_sums = list(accumulate((point[1] for point in subset), initial=offset))
        target = total_size * (first_shard + half) // n_shards
        split_idx = min(
            range(len(prefix_sums)), key=lambda i: (abs(prefix_sums[i] - target), -i)
        )
        return split(subset[:split_idx], first_shard, half, offset) | split(
            subset[split_idx:],
            first_shard + half,
            shard_count - half,
            prefix_sums[split_idx],
        )

    return split(points, 0, n_shards, 0)


def test_shard_assignments_match_reference(spark):
    rng, n = random.Random(1), 3000
    sizes = [int(rng.lognormvariate(5, 1)) + 1 for _ in range(n)]
    points = list(
        zip(
            range(n),
            sizes,
            rng.sample(range(-50_000, 50_000), n),
            rng.sample(range(9000), n),
        )
    )
    df = spark.createDataFrame(points, "doc_id long, size long, x long, y long")
    rows = collect_rows(
        assign_shards(df, "size", ["x", "y"], target_bytes=math.ceil(sum(sizes) / 7))
    )
    assert {row["doc_id"]: row["shard"] for row in rows} == reference_shard_assignments(
        points, 7
    )
    assert_balanced(rows, 7, max(sizes))


def test_splits_ties_and_skewed_group_but_not_small_groups(spark):
    df = spark.range(6000).selectExpr(
        "id AS doc_id", "10 AS size", "if(id < 2500, -1, id div 3) AS copy"
    )
    rows = collect_rows(
        assign_shards(df, "size", [lit("one source")], n_shards=4, group="copy")
    )
    assert_balanced(rows, 4, 30)
    shards_per_group = Counter(
        group for group, _ in {(row["copy"], row["shard"]) for row in rows}
    )
    assert [group for group, count in shards_per_group.items() if count > 1] == [-1]


def test_assigns_and_writes_edge_case_rows(spark, tmp_path):
    edge_values = [None, math.nan, math.inf, -math.inf, 1.7e308, -1.7e308, 0.0]
    points = [
        (n, [None, -5, 0, 3, 4][n % 5], edge_values[n % 7], [None, "", "é"][n % 3])
        for n in range(60)
    ]
    points += [(None, 1, None, None), (60, 10**12, 1.0, "huge"), points[3]]
    df = with_conflicting_columns(
        spark.createDataFrame(points, "doc_id long, size long, x double, source string")
    )
    assigned_df = assign_shards(
        df, col("size"), ["x", "source", lit(None).cast("int")], n_shards=3
    )
    rows = collect_rows(assigned_df)
    assert Counter(row["doc_id"] for row in rows) == Counter(
        point[0] for point in points
    )
    assert_balanced(rows, 3, 10**12)
    assert_conflicting_columns_preserved(assigned_df, "shard", "slot", "size")

    write_shards(df, assigned_df, str(tmp_path / "shards"))
    for shard in {row["shard"] for row in rows}:
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        written_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert written_rows == sorted(written_rows, key=lambda row: row["slot"])
        assert Counter(row["doc_id"] for row in written_rows) == Counter(
            r["doc_id"] for r in rows if r["shard"] == shard
        )


def test_empty_input_and_invalid_arguments(no_docs):
    assert (
        assign_shards(no_docs, "doc_id", ["text"], n_shards=40, group="text").collect()
        == []
    )
    for kwargs in (
        {},
        {"n_shards": 0},
        {"n_shards": 2, "target_bytes": 9},
        {"n_shards": 10**9},
    ):
        with pytest.raises(ValueError, match="shards"):
            assign_shards(no_docs, "doc_id", ["text"], **kwargs)


def test_shards_sample_documents_without_python_udfs(spark, sample_dir):
    with without_python(spark):
        rows_by_id = index_by_key(
            collect_rows(plans.assign_document_shards(spark, sample_dir)), "doc_id"
        )
    shard_by_text = {}
    for document in read_table_rows(sample_dir, "documents"):
        row, content = rows_by_id[document["doc_id"]], document["text"].encode()
        expected = len(content) + 16, zlib.crc32(content), "bytes", None
        assert (
            row["size"],
            row["text_crc32"],
            row["law"],
            row["grown_shard"],
        ) == expected
        assert shard_by_text.setdefault(content, row["shard"]) == row["shard"]
    assert_balanced(
        rows_by_id.values(), 40, max(row["size"] for row in rows_by_id.values())
    )


@pytest.mark.parametrize(("hot_id", "group"), [(7, None), (None, "source")])
def test_shards_stay_balanced_with_heavily_duplicated_row(spark, hot_id, group):
    rows = [(hot_id, "hot", 10)] * 1000 + [
        (doc_id, f"site {doc_id}", 10) for doc_id in range(1000)
    ]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    assigned_rows = assign_shards(df, "size", ["source"], 4, group=group).collect()
    assert Counter(row[:3] for row in assigned_rows) == Counter(rows)
    counts = Counter(row.shard for row in assigned_rows)
    assert all(abs(counts[shard] - 500) <= 2 for shard in range(4))
    assert sorted(row[3:] for row in assigned_rows) == [
        (shard, slot) for shard in range(4) for slot in range(counts[shard])
    ]


def test_null_and_empty_text_sizes_equal_row_overhead(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=[(1, None), (2, ""), (3, "é" * 8, "fr", "web", 8)]
    )
    rows = sorted(plans.assign_document_shards(spark, data_dir, n_shards=2).collect())
    assert [row[:3] for row in rows] == [
        (1, 16, 0),
        (2, 16, 0),
        (3, 32, zlib.crc32("é".encode() * 8)),
    ]
    assert rows[0].shard == rows[1].shard != rows[2].shard
