"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import read_table_rows, task_metrics
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    make_text,
    with_conflicting_columns,
)
from tuneprep.llm import families, plans
from tuneprep.llm.chosen_paths import (
    candidate_links,
    drop_duplicates,
    duplicate_components,
)
from tuneprep.llm.path_trees import PathTreeConfig


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    }


def brute_force_components(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    components = [{i} for i in range(len(rows))]
    for i, shingle_set in enumerate(shingle_sets):
        for j, overlap in Counter(
            j for shingle in shingle_set for j in inverted_index[shingle]
        ).items():
            if (
                100 * overlap
                >= 80 * (len(shingle_set) + len(shingle_sets[j]) - overlap)
                and j not in components[i]
            ):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    min_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (row[0], len(shingle_set), min_id, row[0] == min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    )


def make_numbered_words(start, stop, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def make_near_duplicates(n, n_words, max_edits):
    rng = random.Random(n)
    original = make_numbered_words(0, n_words).split()
    edits = (
        set(rng.sample(range(n_words), rng.randint(1, max_edits))) for _ in range(n)
    )
    return [
        " ".join(
            f"own{copy_id}" if position in edit_positions else word
            for position, word in enumerate(original)
        )
        for copy_id, edit_positions in enumerate(edits)
    ]


def make_sketch_df(spark, texts):
    _, tokens = PathTreeConfig().sketch(pa.array(texts))
    return spark.createDataFrame(
        pa.table({"member": range(len(texts)), "tokens": tokens})
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force_components(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        ]
    )
    assert (
        Counter(plans.near_duplicate_components(spark, sample_dir).collect())
        == expected
    )
    assert sum(not is_kept for *_, is_kept in expected) > 50


EDGE_CASE_CORPUS = [
    *EDGE_CASE_ROWS,
    (20, None),
    (21, LONG_TEXT + " and more"),
    (22, "  ONE\n"),
    (23, "one one"),
    (24, "Şu"),
    (25, "şu"),
    (None, make_text(60, seed=1)),
    (None, make_text(50, seed=7)),
    (None, make_text(50, seed=7) + " too"),
    (7, make_text(50, seed=8)),
    # With 40, 50, 62 and 78 shingles, consecutive pairs are exactly at, above and just below the threshold.
    *(
        (doc_id, make_numbered_words(0, n + 3))
        for doc_id, n in [(33, 40), (32, 50), (31, 62), (30, 78)]
    ),
]


def test_handles_edge_cases_transitive_links_and_threshold_boundary(spark):
    actual = Counter(
        duplicate_components(
            with_conflicting_columns(documents(spark, EDGE_CASE_CORPUS))
        ).collect()
    )
    assert actual == brute_force_components(EDGE_CASE_CORPUS)
    assert {
        (20, 0, 20, True),
        (22, 1, 3, False),
        (25, 1, 25, True),
        (33, 40, 31, False),
        (30, 78, 30, True),
    } < {*actual}


def test_drop_duplicates_keeps_one_row_per_component(spark):
    deduplicated_df = drop_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_CORPUS))
    )
    assert_conflicting_columns_preserved(deduplicated_df)
    expected_ids = [None, -(2**63), *range(9), 20, 23, 24, 25, 30, 31, 2**63 - 1]
    assert Counter(
        row.doc_id for row in deduplicated_df.select("doc_id").collect()
    ) == Counter(expected_ids)


def test_empty_input_returns_no_components(no_docs):
    assert duplicate_components(no_docs).collect() == []


def test_tiling_large_family_near_threshold_preserves_all_links(spark):
    sliding_windows = [
        make_numbered_words(4 * step, 4 * step + 43, "s") for step in range(40)
    ]
    rows = list(
        enumerate(
            make_near_duplicates(300, 100, 5)
            + sliding_windows
            + [make_text(30, seed) for seed in range(50)]
        )
    )
    expected = brute_force_components(rows)
    assert 100 < sum(is_kept for *_, is_kept in expected) < 300
    assert (
        Counter(
            duplicate_components(documents(spark, rows), block_bytes=50_000).collect()
        )
        == expected
    )


def test_large_duplicate_groups_shuffle_bounded_rows_per_document(spark):
    texts = make_near_duplicates(3000, 100, 1) + [make_text(40)] * 3000
    with task_metrics(spark) as tasks:
        counts_df = (
            duplicate_components(documents(spark, texts), block_bytes=100_000)
            .groupBy("component_id")
            .count()
        )
        assert sorted(counts_df.collect()) == [(0, 3000), (3000, 3000)]
    assert sum(task.shuffled for task in tasks) < 400 * 3000


def make_templated_pages(n):
    """Generate pages with 97 shared and 14 to 20 unique shingles, giving pairwise Jaccard similarity of 0.71 to 0.78."""
    return [
        f"{make_numbered_words(0, 100)} {make_numbered_words(0, 14 + page % 7, f'p{page}-')}"
        for page in range(n)
    ]


def test_unlinked_templated_pages_are_pruned_before_tiling(spark):
    pages = make_templated_pages(600)
    rows = list(enumerate(pages + [f"{page} again" for page in pages[:600:60]]))
    with mock.patch.object(families, "_settle", wraps=families._settle) as settle_spy:
        actual = Counter(
            duplicate_components(documents(spark, rows), block_bytes=50_000).collect()
        )
    assert actual == brute_force_components(rows)
    assert sum(not is_kept for *_, is_kept in actual) == 10
    assert settle_spy.call_args.args[0].count() == 20


def test_linked_members_are_never_pruned(spark):
    rng = random.Random(3)
    members = []
    linked_ids = set()
    for family in range(300):
        text_specs = [
            (rng.randint(0, 3), rng.randint(41, 45), rng.randint(0, 12))
            for _ in range(rng.randint(1, 5))
        ]
        texts = [
            f"{make_numbered_words(start, stop)} {make_numbered_words(0, n_unique, f'm{n}-')}"
            for n, (start, stop, n_unique) in enumerate(text_specs)
        ]
        rows = list(
            enumerate(
                texts + ["Short", "short", "brief"] * (family % 50 == 0), len(members)
            )
        )
        members += [
            (member, family, len(shingles(text)), text) for member, text in rows
        ]
        linked_ids |= {
            node
            for member, _, min_id, is_kept in brute_force_components(rows)
            if not is_kept
            for node in (member, min_id)
        }
    members_df = spark.createDataFrame(
        members, "member long, family long, n_shingles long, text string"
    )
    pruned_ids = {
        row.member
        for row in families.find_unlinkable_members(
            members_df, PathTreeConfig()
        ).collect()
    }
    assert not pruned_ids & linked_ids
    assert (
        len(linked_ids) > 100 and len(pruned_ids) > (len(members) - len(linked_ids)) / 2
    )


def test_shared_passage_produces_few_false_positive_candidates(spark):
    texts = [
        f"{make_numbered_words(0, 40)} {make_text(40, seed)}" for seed in range(1500)
    ]
    links = candidate_links(
        make_sketch_df(spark, [*texts, texts[0] + " too"]), PathTreeConfig()
    ).collect()
    assert (1500, 0) in links and len(links) < 15


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_trees_meet_target_recall_at_threshold(recall):
    config = PathTreeConfig(recall=recall)
    n_pairs = 1000
    traversals = []
    for n_words in (43, 53):
        tokens = config.unpack(
            config.sketch(
                pa.array(
                    [make_numbered_words(0, n_words, f"{n}-") for n in range(n_pairs)]
                )
            )[1]
        )
        pair_ids, paths = np.divmod(
            np.arange(n_pairs * config.n_trees, dtype=np.uint64), config.n_trees
        )
        for _ in range(9):
            paths, pair_ids = config.descend(paths, pair_ids, tokens)
        traversals.append((tokens, set(zip(pair_ids.tolist(), paths.tolist()))))
    colliding_pairs = list(
        {pair_id for pair_id, _ in traversals[0][1] & traversals[1][1]}
    )
    assert (
        config.alike(traversals[0][0], traversals[1][0])[colliding_pairs].sum()
        >= recall * n_pairs
    )
    assert (
        config.miss_probability(config.n_trees)
        <= 1 - recall
        < config.miss_probability(config.n_trees - 1)
    )
