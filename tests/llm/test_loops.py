"""Tests that periodic run detection matches a brute-force search over every start position and period."""

import hashlib
import random
import re
import time
from fractions import Fraction
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import (
    assert_same_rows,
    executed_plans,
    collect_rows,
    read_table_rows,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    make_text,
    words,
)
from tuneprep.llm import loops, plans
from tuneprep.llm.loops import RepetitionConfig, find_runs, summarize_runs


def reference_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(tokens, min_words=6, min_repeats=4):
    token_ids = np.unique(tokens, return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(tokens) // min_repeats + 1):
        bounds = np.flatnonzero(
            np.diff(np.r_[False, token_ids[period:] == token_ids[:-period], False])
        ).reshape(-1, 2)
        for start, stop in bounds[
            np.diff(bounds)[:, 0] + period >= max(min_words, min_repeats * period)
        ].tolist():
            min_periods.setdefault((start, stop - start + period), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_summary(doc_id, tokens):
    runs = reference_runs(tokens)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    start, length, period = max(
        runs, key=lambda run: Fraction(run[1], run[2]), default=[None] * 3
    )
    collapsed_text = " ".join(
        word for i, word in enumerate(tokens) if i not in dropped_indices
    )
    return {
        "doc_id": doc_id,
        "n_runs": len(runs),
        "start": start,
        "length": length,
        "period": period,
        "exponent_milli": length and 1000 * length // period,
        "runs_sha256": hashlib.sha256(
            "".join("{},{},{}\n".format(*run) for run in runs).encode()
        ).hexdigest(),
        "collapsed_sha256": hashlib.sha256(collapsed_text.encode()).hexdigest(),
    }


def fibonacci_word(n):
    previous, current = [0], [0, 1]
    while len(current) < n:
        previous, current = current, current + previous
    return current[:n]


NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 2), max_size=5),
    lambda children: st.lists(st.tuples(children, st.integers(1, 5)), max_size=3).map(
        lambda parts: [
            token for part, n_repeats in parts for token in part * n_repeats
        ][:600]
    ),
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    NESTED_REPEATS, st.sampled_from([0, 2, 32]), st.integers(1, 8), st.integers(3, 5)
)
def test_finds_all_runs_regardless_of_near_lags(items, near, min_words, min_repeats):
    with mock.patch.object(loops, "NEAR_LAGS", near):
        actual = RepetitionConfig(min_words, min_repeats).runs(
            np.array(items, np.int32)
        )
        assert sorted(actual) == sorted(reference_runs(items, min_words, min_repeats))


@pytest.mark.parametrize("period", [31, 32, 33, 63, 64, 65, 129])
def test_finds_four_period_runs_at_any_offset_and_ignores_shorter_runs(period):
    for start in range(2 * period + 2):
        tokens = np.r_[1000 + np.arange(start), np.tile(np.arange(period), 4)]
        assert list(RepetitionConfig().runs(tokens)) == [(start, 4 * period, period)]
        assert list(RepetitionConfig().runs(tokens[:-1])) == []


@pytest.mark.parametrize(
    ("items", "n_runs"),
    [
        ([0] * 50_000, 1),
        (fibonacci_word(50_000), 0),
        ([i % 1000 == 0 and i for i in range(50_000)], 50),
        (random.Random(1).choices(range(30), k=50_000), 0),
    ],
    ids=["one word", "squares everywhere", "broken runs", "few words"],
)
def test_highly_repetitive_input_runs_in_subquadratic_time(items, n_runs):
    start_time = time.process_time()
    assert len(list(RepetitionConfig().runs(np.array(items)))) == n_runs
    assert time.process_time() - start_time < 20


def test_collapses_nested_runs_and_preserves_whitespace(spark):
    chorus = "la la la la la la hey"
    text = f"  Verse:\n\n{chorus}\n{chorus}\n{chorus}\n{chorus}\n\nThe\tend. Ha ha ha ha ha ha\n"
    (row,) = find_runs(documents(spark, [text])).collect()
    assert row.runs == [(1, 6, 1), (1, 28, 7), (8, 6, 1), (15, 6, 1), (22, 6, 1)]
    assert row.collapsed == "  Verse:\n\nla hey\n\nThe\tend. Ha ha ha ha ha ha\n"


def test_reports_first_run_when_exponents_tie(spark):
    summary_df = summarize_runs(
        find_runs(documents(spark, ["x " + "a b " * 6 + "c " * 6, "a b c " * 4 + "a"]))
    )
    assert sorted(row[:6] for row in summary_df.collect()) == [
        (0, 2, 1, 12, 2, 6000),
        (1, 1, 0, 13, 3, 4333),
    ]


def test_finds_long_period_run_at_end_of_long_text(spark):
    repeated_text = " ".join(["<", *words(4998, seed=5), ">"] * 4)
    (row,) = find_runs(documents(spark, [f"{LONG_TEXT} {repeated_text}"])).collect()
    assert row.runs == [(200_000, 20_000, 5000)]
    assert row.collapsed == f"{LONG_TEXT} < {make_text(4998, seed=5)} >"


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    runs_df = find_runs(
        odd_docs.withColumnRenamed("status", "runs").withColumn(
            "status", odd_docs["label"]
        )
    )
    assert_conflicting_columns_preserved(runs_df)
    expected = [(doc_id, [], text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert sorted(runs_df.select("doc_id", "runs", "collapsed").collect()) == sorted(
        expected
    )
    assert summarize_runs(find_runs(no_docs)).collect() == []
    with pytest.raises(ValueError, match="min_repeats"):
        RepetitionConfig(min_repeats=2)


def test_sample_corpus_matches_reference(spark, sample_dir):
    with executed_plans(spark) as query_plans:
        actual = collect_rows(plans.summarize_document_repetition(spark, sample_dir))
    expected = [
        reference_summary(row["doc_id"], reference_words(row["text"]))
        for row in read_table_rows(sample_dir, "documents")
    ]
    assert_same_rows(actual, expected)
    assert any(row["n_runs"] for row in expected)
    assert query_plans[-1].partition("Initial Plan")[0].count("ArrowEvalPython") == 1
