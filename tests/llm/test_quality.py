"""Tests that quality signals are exact and the label model learns rule accuracies without ground-truth labels."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, least

from tests.helpers import index_by_key, collect_rows, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    make_text,
    words,
)
from tuneprep.llm import plans
from tuneprep.llm.quality import (
    LABELING_RULES,
    LabelingRule,
    drop_low_quality,
    fit_label_model,
    score_quality,
    compute_quality_signals,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counts_by_hand(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    tokens = word_pattern.findall(text or "")
    lines = list(filter(word_pattern.search, (text or "").split("\n")))
    ngrams = [tuple(tokens[pos : pos + 8]) for pos in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + offset
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signal_counts_match_reference_on_repetitive_texts(spark):
    rng, fragments = np.random.default_rng(1), [
        "a ",
        "a ",
        "a ",
        "b\n",
        "\n",
        " \r\n",
        "é#\t",
        "\u00a0 ",
    ]
    texts = ["".join(rng.choice(fragments, size)) for size in rng.integers(0, 120, 600)]
    actual = sorted(
        compute_quality_signals(documents(spark, texts))
        .select("doc_id", *COUNT_COLUMNS)
        .collect()
    )
    assert [row[1:] for row in actual] == list(map(counts_by_hand, texts))


def test_expectation_maximisation_recovers_accuracies_and_beats_majority_vote(spark):
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.6, 0.6, 0.55])
    n = 40_000
    truth = np.where(rng.random(n) < 0.7, 1, -1)
    votes = (
        np.where(rng.random((n, 5)) < accuracies, 1, -1)
        * truth[:, None]
        * (rng.random((n, 5)) < 0.8)
    )
    votes_df = spark.createDataFrame(
        pa.table({"truth": truth, **{f"v{k}": votes[:, k] for k in range(5)}})
    )

    model = fit_label_model(
        votes_df,
        [
            LabelingRule(f"rule {k}", bad=f"v{k} < 0", good=f"v{k} > 0")
            for k in range(5)
        ],
    )
    assert [model.good_share, *model.accuracies.values()] == pytest.approx(
        [0.7, *accuracies], abs=0.02
    )
    n_correct = votes_df.where((model.posterior() >= 0.5) == (col("truth") > 0)).count()
    assert n_correct / n > np.mean((votes.sum(axis=1) >= 0) == (truth > 0)) + 0.05


def test_fitted_parameters_and_posteriors_match_reference(spark):
    rng = np.random.default_rng(2)
    truth = np.where(rng.random(300) < 0.7, 1, -1)
    votes = (
        np.where(rng.random((300, 3)) < [0.9, 0.8, 0.7], 1, -1)
        * truth[:, None]
        * (rng.random((300, 3)) < 0.8)
    )

    def compute_posterior(row):
        p_good, p_bad = (
            math.prod(a if v == label else 1 - a for v, a in zip(row, accuracies) if v)
            for label in (1, -1)
        )
        return prior * p_good / (prior * p_good + (1 - prior) * p_bad)

    prior, accuracies = 0.5, [0.9] * 3
    for _ in range(300):
        posteriors = list(map(compute_posterior, votes.tolist()))
        p_correct = [
            [p if v > 0 else 1 - p for p, v in zip(posteriors, rule_votes) if v]
            for rule_votes in votes.T.tolist()
        ]
        prior, accuracies = (sum(posteriors) + 1) / 302, [
            (sum(probs) + 18) / (len(probs) + 20) for probs in p_correct
        ]

    votes_df = spark.createDataFrame(pa.table({f"v{k}": votes[:, k] for k in range(3)}))
    model = fit_label_model(
        votes_df,
        [
            LabelingRule(f"rule {k}", bad=f"v{k} < 0", good=f"v{k} > 0")
            for k in range(3)
        ],
    )
    assert [model.good_share, *model.accuracies.values()] == pytest.approx(
        [prior, *accuracies]
    )
    assert all(
        row[3] == pytest.approx(compute_posterior(row[:3]))
        for row in votes_df.select("*", model.posterior()).collect()
    )


def test_min_quality_threshold_is_inclusive(spark):
    docs = documents(spark, [make_text(80)])
    quality = score_quality(docs).first().quality
    assert [
        score_quality(docs, min_quality=q).first().kept
        for q in (quality, math.nextafter(quality, 1))
    ] == [1, 0]


def test_rejects_low_quality_but_tolerates_single_negative_vote(spark):
    clean = [make_text(80, seed) for seed in range(60)]
    borderline = "\n".join([make_text(80, 60), *["the refrain"] * 3])
    low_quality = [
        separator.join(words(80, seed))
        for seed in (61, 62)
        for separator in (" | ", "### ", " 12 ")
    ]
    low_quality += ["!! ".join(words(80, 63)).upper(), "buy now " * 40, make_text(19)]
    low_quality += [" ".join(word for word in words(12, 64) for _ in range(7))]
    scored_df = score_quality(documents(spark, [*clean, borderline, *low_quality]))
    rows = sorted(
        scored_df.select(
            "doc_id",
            "kept",
            least(*(rule.vote() for rule in LABELING_RULES)).alias("worst"),
        ).collect()
    )
    assert [row.kept for row in rows] == [True] * 61 + [False] * len(low_quality)
    assert rows[60].worst == -1


def test_keeps_clean_document_when_repetitive_prose_dominates(spark):
    texts = [make_text(80, 1), *[f"{make_text(80, 2)} {make_text(80, 2)}"] * 500]
    assert score_quality(documents(spark, texts)).where("kept").select(
        "doc_id"
    ).collect() == [(0,)]


def test_edge_case_rows(spark, odd_docs):
    docs = odd_docs.unionByName(
        documents(spark, [(None, "no id")]), allowMissingColumns=True
    )
    scored_rows = score_quality(docs).select("doc_id", *COUNT_COLUMNS).collect()
    assert Counter(map(tuple, scored_rows)) == Counter(
        (doc_id, *counts_by_hand(text))
        for doc_id, text in [*EDGE_CASE_ROWS, (None, "no id")]
    )

    filtered_df = drop_low_quality(docs)
    assert sorted(row.doc_id for row in filtered_df.select("doc_id").collect()) == [
        -(2**63),
        6,
        7,
        8,
        2**63 - 1,
        2**63 - 1,
    ]
    assert_conflicting_columns_preserved(filtered_df)


def test_keeps_clean_text_sharing_an_id_with_low_quality_text(spark):
    clean_rows = [(None, make_text(80, 1)), (1, make_text(80, 2))]
    filtered_df = drop_low_quality(
        documents(spark, [*clean_rows, (None, "buy now " * 40), (None, None), (1, "")])
    )
    assert Counter(map(tuple, filtered_df.collect())) == Counter(clean_rows)


def test_empty_input(no_docs):
    assert score_quality(no_docs).collect() == []


def test_sample_predictions_agree_with_unseen_labels(spark, sample_dir):
    predictions = index_by_key(
        collect_rows(plans.assess_document_quality(spark, sample_dir)), "doc_id"
    )
    for row in read_table_rows(sample_dir, "documents"):
        prediction, expected = predictions[row["doc_id"]], counts_by_hand(row["text"])
        assert tuple(prediction[name] for name in COUNT_COLUMNS) == expected
        assert prediction["base_failed"] == (
            expected[0] < 20 or 100 * expected[-1] > 30 * expected[0]
        )
        assert not (prediction["base_failed"] and prediction["kept"])
    labels = [
        row
        for row in read_table_rows(sample_dir, "labels")
        if not predictions[row["doc_id"]]["base_failed"]
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]]["kept"] == row["quality"] for row in labels]
        )
        > 0.98
    )
