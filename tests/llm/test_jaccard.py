"""Tests that the similarity join finds the same links as a brute-force all-pairs comparison."""

import math
import random
import re
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit

from tests.helpers import task_metrics
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    assert_matches_corpus_sql,
    documents,
    make_text,
    words,
)
from tuneprep.llm import jaccard, plans, plans_sql, tables
from tuneprep.llm.crowds import differences, decode_shingle_sets
from tuneprep.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tuneprep.llm.minhash import VALUE_TYPE, MinHashConfig


def reference_classes(rows, threshold=0.8):
    def extract_shingles(text):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}

    shingle_sets = [extract_shingles(text) for _, text in rows]
    adjacency = [
        [n for n, b in enumerate(shingle_sets) if len(a & b) / len(a | b) >= threshold]
        for a in shingle_sets
    ]
    labels, previous_labels = [
        math.inf if doc_id is None else doc_id for doc_id, _ in rows
    ], None
    while labels != previous_labels:
        labels, previous_labels = [
            min(labels[n] for n in neighbors) for neighbors in adjacency
        ], labels
    labels = [None if label == math.inf else label for label in labels]
    return Counter(
        (doc_id, label, len(neighbors) - 1)
        for (doc_id, _), label, neighbors in zip(rows, labels, adjacency)
    )


def apply_random_edits(original, n_edits, rng):
    edited = list(original)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = f"edit{rng.random()}"
    return edited


def compute_signatures(*texts):
    serialized = MinHashConfig().signatures(pa.array(texts)).to_pylist()
    return np.frombuffer(b"".join(serialized), VALUE_TYPE).reshape(len(texts), -1)


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(200_000) + 0.5) / 200_000
    for n_matches in (0, 12, 25, 32):
        likelihood = grid**n_matches * (1 - grid) ** (32 - n_matches)
        expected = likelihood[grid >= 0.8].sum() / likelihood.sum()
        assert MinHashConfig().posteriors(32)[n_matches] == pytest.approx(
            expected, rel=1e-6
        )


@pytest.mark.parametrize(("similarity", "promised"), [(0.8, 1e-5), (0.85, 1e-8)])
def test_false_negative_rate_is_within_bound(similarity, promised):
    config = MinHashConfig()
    survival_probs = np.ones(1)
    pruned_prob = 0
    step_pmf = [
        math.comb(32, k) * similarity**k * (1 - similarity) ** (32 - k)
        for k in range(33)
    ]
    for _, min_matches in config.steps:
        survival_probs = np.convolve(survival_probs, step_pmf)
        pruned_prob += survival_probs[:min_matches].sum()
        survival_probs[:min_matches] = 0
    assert pruned_prob + (1 - similarity**config.band_values) ** config.bands < promised


def test_minhash_match_counts_have_binomial_mean_and_variance():
    pairs = [
        (make_text(104, seed), " ".join(words(104, seed)[:84])) for seed in range(300)
    ]
    match_counts = [
        (left == right).sum()
        for left, right in (compute_signatures(*pair) for pair in pairs)
    ]
    assert np.mean(match_counts) == pytest.approx(160 * 0.8, rel=0.01)
    assert np.var(match_counts) == pytest.approx(160 * 0.8 * 0.2, rel=0.3)


def test_prunes_dissimilar_candidates_before_comparing_text():
    original = words(204)
    signatures = compute_signatures(
        *(
            " ".join(original[: 4 + n_shingles])
            for n_shingles in (200, 190, 160, 80, 20)
        )
    )
    _, candidates = MinHashConfig().promising(
        signatures, np.zeros(4, int), np.arange(1, 5)
    )
    assert candidates.tolist() == [1, 2]


@pytest.mark.parametrize(
    "block_bytes", [4 << 20, 30_000], ids=["whole buckets", "tiles and cliques"]
)
def test_clusters_dense_groups_chains_and_borderline_pairs(spark, block_bytes):
    rng = random.Random(1)
    template = words(120, 1)
    passage = words(60, 2)
    chain = [words(150, 3)]
    for _ in range(15):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    texts = [
        apply_random_edits(template, rng.randrange(4), rng) for _ in range(150)
    ] + chain
    texts += [passage + words(rng.randrange(3, 40), seed) for seed in range(100, 160)]
    texts += [words(104, 4), words(84, 4), words(1004, 5), words(803, 5)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))

    expected = reference_classes(rows)
    assert (
        Counter(
            cluster_near_duplicates(
                documents(spark, rows), block_bytes=block_bytes
            ).collect()
        )
        == expected
    )
    link_counts = {doc_id: n_links for doc_id, _, n_links in expected}
    assert [link_counts[doc_id] for doc_id, _ in rows[-4:]] == [1, 1, 0, 0]


def test_shuffle_size_is_linear_for_large_near_duplicate_cluster(spark):
    n, template = 20_000, words(150, 7)
    page = concat(
        lit(" ".join(template[:70]) + " "),
        col("id") % (n - 100),
        lit(" " + " ".join(template[70:])),
    )
    other_docs = documents(
        spark,
        [
            (-1, " ".join(template[:135])),
            (-2, " ".join(template[:110])),
            (-3, make_text(150)),
        ],
    )
    docs = (
        spark.range(n)
        .select(col("id").alias("doc_id"), page.alias("text"))
        .union(other_docs)
    )
    with task_metrics(spark) as tasks:
        counts = (
            cluster_near_duplicates(docs, block_bytes=400_000)
            .groupBy("class_id", "n_links")
            .count()
            .collect()
        )
    assert sorted(counts) == [(-3, 0, 1), (-2, 1, 1), (-2, n, n), (-2, n + 1, 1)]
    assert sum(task.shuffled for task in tasks) < 400 * n


def count_shared_shingles(texts):
    """Return a matrix of shared shingle counts for every pair of tokenized texts."""
    shingle_sets = [
        {tuple(text[i : i + 5]) for i in range(max(len(text) - 4, 1))} for text in texts
    ]
    doc_frequencies = Counter(
        shingle for shingles in shingle_sets for shingle in shingles
    )
    shared_shingles = [
        shingle for shingle, count in doc_frequencies.items() if count > 1
    ]
    incidence = np.array(
        [
            [shingle in shingles for shingle in shared_shingles]
            for shingles in shingle_sets
        ],
        np.float32,
    )
    overlaps = (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(overlaps, list(map(len, shingle_sets)))
    return overlaps


def test_delta_encoding_preserves_overlaps_across_blocks():
    rng, original = random.Random(2), words(60, 8)
    texts = [apply_random_edits(original, rng.randrange(4), rng) for _ in range(20)]
    texts += [
        original + words(9, 9),
        original[:30] + words(9, 9),
        original * 2,
        original[:3],
        original[:3],
        [],
    ]

    def encode_block(nodes):
        rows = [(node, False) for node in nodes] + [(node, True) for node in (3, 1, 2)]
        records = [
            dict(node=node, weight=1, crowd=0, witness=flag, text=" ".join(texts[node]))
            for node, flag in rows
        ]
        return differences(pa.Table.from_pylist(records), MinHashConfig())

    encoded = pa.concat_tables(
        encode_block(range(start, len(texts), 2)) for start in (0, 1)
    ).sort_by("node")
    shingle_sets = [
        set(shingles.tolist())
        for shingles in decode_shingle_sets(encoded, MinHashConfig())
    ]
    assert [
        [len(a & b) for b in shingle_sets] for a in shingle_sets
    ] == count_shared_shingles(texts).tolist()


@pytest.mark.parametrize(("n", "n_edits"), [(2000, 2), (4000, 2), (2000, 3)])
def test_large_group_near_threshold_does_not_shuffle_texts_to_tiles(spark, n, n_edits):
    rng = random.Random(n)
    original = words(150, 7)
    staged = {}
    original_stage = jaccard.stage
    texts = [apply_random_edits(original, n_edits, rng) for _ in range(n)]

    def capture_stage(df, label):
        staged[label] = original_stage(df, label)
        return staged[label]

    with mock.patch.object(jaccard, "stage", capture_stage):
        actual = sorted(
            cluster_near_duplicates(
                documents(spark, list(map(" ".join, texts)))
            ).collect()
        )
    overlaps = count_shared_shingles(texts)
    adjacency = 5 * overlaps >= 4 * (
        overlaps.diagonal() + overlaps.diagonal()[:, None] - overlaps
    )
    assert [row.n_links for row in actual] == (adjacency.sum(axis=1) - 1).tolist()
    assert staged["suspects"].where("NOT in_crowd").count() < n


def test_handles_edge_case_rows(spark, odd_docs):
    # The second long text differs from the first only in its second half.
    extra_rows = [
        (20, LONG_TEXT + " and more"),
        (21, LONG_TEXT[:700_000] + make_text(90_000)),
        (22, " ONE\n"),
    ]
    docs = odd_docs.unionByName(
        documents(spark, [*extra_rows, (None, "one")]), allowMissingColumns=True
    )
    assert Counter(cluster_near_duplicates(docs).collect()) == reference_classes(
        [*EDGE_CASE_ROWS, *extra_rows, (None, "one")]
    )


A, B, C, D, E, G = (make_text(100, seed) for seed in range(6))
CLASS_REPRESENTATIVES = [(1, A), (1, B), (2, C), (None, D), (None, E), (4, G)]
DUPLICATE_ROWS = [
    (2, A + " more"),
    (3, B + " more"),
    (1, B),
    (None, C + " more"),
    (None, D),
    (5, G + " a"),
    (5, G + " b"),
]


def test_clusters_rows_with_null_or_duplicate_ids_independently(spark):
    rows = CLASS_REPRESENTATIVES + DUPLICATE_ROWS
    assert Counter(
        cluster_near_duplicates(documents(spark, rows)).collect()
    ) == reference_classes(rows)


@pytest.mark.parametrize(
    "max_broadcast", [tables.MAX_BROADCAST_IDS, -1], ids=["broadcast", "shuffled"]
)
def test_drops_rows_with_null_or_duplicate_ids_independently(spark, max_broadcast):
    tied_rows = [(6, make_text(100, 6)), (6, make_text(101, 6))]
    with mock.patch.object(tables, "MAX_BROADCAST_IDS", max_broadcast):
        actual = drop_near_duplicates(
            documents(spark, CLASS_REPRESENTATIVES + DUPLICATE_ROWS + tied_rows)
        ).collect()
    assert Counter(actual) in [
        Counter([*CLASS_REPRESENTATIVES, row]) for row in tied_rows
    ]


@pytest.mark.parametrize(
    "max_broadcast", [tables.MAX_BROADCAST_IDS, -1], ids=["broadcast", "shuffled"]
)
def test_keeps_one_row_per_cluster(odd_docs, max_broadcast):
    with mock.patch.object(tables, "MAX_BROADCAST_IDS", max_broadcast):
        deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    representative_ids = {
        class_id for _, class_id, _ in reference_classes(EDGE_CASE_ROWS)
    }
    assert Counter(
        row.doc_id for row in deduplicated_df.select("doc_id").collect()
    ) == Counter(representative_ids)
    assert_conflicting_columns_preserved(deduplicated_df)


def test_handles_empty_input(no_docs):
    assert cluster_near_duplicates(no_docs).collect() == []


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        MinHashConfig(threshold=0)


def test_sample_corpus_matches_sql(spark, sample_dir):
    clusters_df = plans.near_duplicate_classes(spark, sample_dir)
    assert_matches_corpus_sql(clusters_df, sample_dir, plans_sql.NEAR_DUPLICATE_CLASSES)
