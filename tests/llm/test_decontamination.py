"""Tests that the containment search matches a brute-force comparison of every document with every item."""

import random
from collections import Counter
from unittest import mock

import pytest
import regex

from tests.helpers import session_setting, task_metrics
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    assert_matches_corpus_sql,
    documents,
    make_text,
    with_conflicting_columns,
    without_python,
    words,
)
from tuneprep.llm import decontamination, plans, plans_sql, tables
from tuneprep.llm.decontamination import drop_contaminated, find_contamination

EDGE_CASE_ITEMS = [
    (0, None),
    (1, ""),
    (2, "one"),
    (3, " ".join(LONG_TEXT.split()[-12:])),
    (4, make_text(20, seed=3).title().replace(" ", ",\n")),
    (4, make_text(20, seed=3)),
    (5, "a line a line a line"),
    (None, make_text(60, seed=1)),
]


def make_items_df(spark, rows):
    return with_conflicting_columns(
        documents(spark, rows).withColumnRenamed("doc_id", "item_id")
    )


def reference_matches(docs, items, threshold=0.8):
    def extract_shingles(text, is_item):
        spaced_text = regex.sub(
            r"[\p{Han}\p{Hiragana}\p{Thai}]", r" \g<0> ", (text or "").lower()
        )
        tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+", spaced_text)
        widths = [min(len(tokens), 5)] if is_item else range(1, 6)
        return {
            shingle
            for width in widths
            for shingle in zip(*(tokens[start:] for start in range(width)))
        }

    doc_sets, item_sets = (
        {
            key: extract_shingles(text, rows is items)
            for key, text in rows
            if key is not None
        }
        for rows in (docs, items)
    )
    return sorted(
        (doc_id, item_id, len(item & doc), len(item), len(item & doc) / len(item))
        for doc_id, doc in doc_sets.items()
        for item_id, item in item_sets.items()
        if item and len(item & doc) / len(item) >= threshold
    )


@pytest.mark.parametrize(
    ("threshold", "max_broadcast"), [(0.8, 10**6), (0.3, -1), (1.0, 10**6)]
)
def test_finds_full_and_partial_matches_across_item_sizes(
    spark, threshold, max_broadcast
):
    rng = random.Random(1)
    items = [
        words(size, seed=size) for size in (5, 6, 9, 14, 20, 21, 36, 37, 54, 104, 600)
    ]
    docs = []
    for item in items:
        for n_words in {
            len(item),
            len(item) - 1,
            *(4 + (len(item) - 4) * tenths // 10 for tenths in (2, 3, 7, 8)),
        }:
            for excerpt in (item[:n_words], item[-n_words:], item[: n_words - 1]):
                docs.append(
                    words(rng.choice([0, 300]), rng.random())
                    + excerpt
                    + rng.choice([[], rng.choice(items)])
                )
    docs, items = (list(enumerate(map(" ".join, texts))) for texts in (docs, items))

    with (
        mock.patch.object(tables, "MAX_BROADCAST_IDS", max_broadcast),
        mock.patch.object(decontamination, "MAX_BROADCAST_IDS", max_broadcast),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        matches = find_contamination(
            documents(spark, docs), make_items_df(spark, items), threshold
        ).collect()
    assert sorted(matches) == reference_matches(docs, items, threshold)
    assert threshold in {row.containment for row in matches}


def test_template_shared_by_all_items_does_not_cause_cross_join(spark):
    template = make_text(30, seed=1000)
    items = [(i, f"{template} {make_text(10, i)}") for i in range(400)]
    docs = [
        (i, f"{make_text(20, 2000 + i)} {text if i % 2 else template}")
        for i, text in items
    ]
    items.append((400, f"{template} and little else"))

    with task_metrics(spark) as tasks:
        matches = find_contamination(
            documents(spark, docs), make_items_df(spark, items)
        ).collect()
    assert sorted(matches) == reference_matches(docs, items)
    assert len(matches) == 600
    assert sum(task.shuffled for task in tasks) < len(docs) * len(items)


def test_shuffle_size_is_linear_for_template_heavy_items(spark):
    template = words(30, seed=1000)
    items = [
        (item_id, " ".join([*template, *words(5, item_id)])) for item_id in range(500)
    ]
    docs = [
        (n, " ".join([*words(20, 2000 + n), *template[n % 16 :][: 15 + n % 13]]))
        for n in range(1000)
    ]
    docs += [
        (1000, " ".join(template[1:])),
        (1001, items[7][1].split(" ", 6)[-1]),
        (1002, items[9][1]),
    ]

    with task_metrics(spark) as tasks:
        matches = find_contamination(
            documents(spark, docs), make_items_df(spark, items)
        ).collect()
    assert sorted(matches) == reference_matches(docs, items)
    assert Counter(row.doc_id for row in matches) == {1000: 500, 1001: 1, 1002: 500}
    assert sum(task.shuffled for task in tasks) < 100 * (len(docs) + len(items))


def test_matches_short_items_and_scripts_without_spaces(spark):
    short_items = [
        "Zyzzyva",
        "blood pressure",
        "What causes fever?",
        "Baş ağrısı neden olur",
        "!",
    ]
    items = list(
        enumerate(
            [
                *short_items,
                "高血压的常见症状有哪些",
                "頭が痛い",
                "ปวดหัวมาก",
                make_text(12, 1),
            ]
        )
    )
    contaminated = (
        prefix + text + suffix
        for _, text in items
        for prefix in ("", f"{make_text(9)} ")
        for suffix in ("", " ve")
    )
    near_misses = [
        "pressure, blood",
        "what causes a fever",
        "baş ağrısı neden",
        "zyzzyvas",
        "高血压的常见原因有哪些",
    ]
    docs = list(
        enumerate(
            [
                *near_misses,
                "请问高血压的常见症状有哪些呢",
                "abc頭が痛いdef",
                *contaminated,
            ]
        )
    )
    matches = sorted(
        find_contamination(
            documents(spark, docs), make_items_df(spark, items)
        ).collect()
    )
    assert matches == reference_matches(docs, items)
    assert [row[:2] for row in matches[:3]] == [(5, 5), (6, 6), (7, 0)] and len(
        matches
    ) == 2 + 4 * 8


def test_reports_highest_containment_for_duplicate_ids(spark):
    item = words(14, seed=5)
    docs = [
        (1, " ".join(item[:9])),
        (1, " ".join(item[5:])),
        (2, " ".join(item[:-1])),
        (2, " ".join(item[2:])),
    ]
    matches_df = find_contamination(
        documents(spark, docs), make_items_df(spark, [" ".join(item)])
    )
    assert matches_df.collect() == [(2, 0, 9, 10, 0.9)]


def test_handles_edge_case_rows(spark, odd_docs):
    matches = sorted(
        find_contamination(odd_docs, make_items_df(spark, EDGE_CASE_ITEMS)).collect()
    )
    assert matches == reference_matches(EDGE_CASE_ROWS, EDGE_CASE_ITEMS)
    assert [row[:2] for row in matches] == [(3, 2), (5, 5), (8, 3), (2**63 - 1, 4)]

    clean_df = drop_contaminated(odd_docs, make_items_df(spark, EDGE_CASE_ITEMS))
    assert sorted(row.doc_id for row in clean_df.select("doc_id").collect()) == [
        -(2**63),
        0,
        1,
        2,
        4,
        6,
        7,
    ]
    assert_conflicting_columns_preserved(clean_df)


def test_drops_rows_with_null_or_duplicate_ids_independently(spark):
    item = make_text(20, seed=5)
    clean_rows = [(None, make_text(30, 1)), (1, make_text(30, 2))]
    docs = documents(
        spark,
        [*clean_rows, *((doc_id, f"{text} {item}") for doc_id, text in clean_rows)],
    )
    assert Counter(
        map(tuple, drop_contaminated(docs, make_items_df(spark, [item])).collect())
    ) == Counter(clean_rows)


def test_handles_empty_input_and_rejects_invalid_threshold(spark, no_docs):
    assert (
        find_contamination(no_docs, make_items_df(spark, EDGE_CASE_ITEMS)).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [make_text(9)]), make_items_df(spark, [])
        ).count()
        == 1
    )
    with pytest.raises(ValueError, match="threshold"):
        find_contamination(no_docs, no_docs, threshold=0)


def test_sample_corpus_matches_sql_without_python_udfs(spark, sample_dir):
    with without_python(spark):
        assert_matches_corpus_sql(
            plans.find_benchmark_leaks(spark, sample_dir),
            sample_dir,
            plans_sql.BENCHMARK_LEAKS,
        )
