"""Test metrics on hand-computed cases and random texts, and check the bootstrap's statistical properties."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests import by_hand
from tuneprep.operators import bootstrap, metrics
from tuneprep.operators.alignment import align_predictions
from tuneprep.operators.numbering import shuffled

PAIR_SCHEMA = "prediction string, reference string"

GOLDEN_PAIRS = [
    ("the cat sat on the mat", "the cat sat on the mat"),
    ("the cat sat on a mat", "the cat sat on the red mat"),
    ("the the the the", "the cat the"),
    ("", "the cat"),
    ("d c b a", "a b c d"),
    ("baş", "bağ"),
]


def test_corpus_metrics_match_hand_computed_values(spark):
    pairs_df = spark.createDataFrame(GOLDEN_PAIRS, PAIR_SCHEMA)
    expected_bleu = (21, 23, 17 / 21, 8 / 16, 6 / 12, 4 / 8, 0.909156, 0.512771)
    assert tuple(metrics.corpus_bleu(pairs_df).first()) == pytest.approx(
        expected_bleu, abs=1e-6
    )
    metric_rows = (
        metrics.scorecard_long(metrics.scorecard(pairs_df))
        .select("metric_order", "metric", "label")
        .collect()
    )
    assert metric_rows == [
        (1, "bleu", "0.5128"),
        (2, "rouge1", "0.7234"),
        (3, "rouge2", "0.2576"),
        (4, "rougeL", "0.5984"),
    ]


def test_empty_input_returns_null_scores(spark):
    assert metrics.scorecard(spark.createDataFrame([], PAIR_SCHEMA)).collect() == [
        (0, None, None, None, None)
    ]


def test_ngram_counts_and_lcs_match_reference_on_random_texts(spark):
    rng = random.Random(1)

    def make_random_text():
        return " ".join(
            rng.choices(
                "abcdef"[: rng.randint(1, 6)], k=rng.choice([0, 1, 2, 3, 5, 20, 70])
            )
        )

    pairs_df = spark.createDataFrame(
        [(make_random_text(), make_random_text()) for _ in range(2500)], PAIR_SCHEMA
    ).coalesce(1)
    for row in metrics.rouge_l(metrics.bleu_stats(pairs_df)).collect():
        token_lists = row.prediction.split(), row.reference.split()
        assert row.matches == [
            by_hand.count_clipped_matches(*token_lists, n) for n in (1, 2, 3, 4)
        ]
        assert row.lcs_length == by_hand.lcs_length(*token_lists)


def test_long_texts_are_scored_without_truncation(spark):
    reference_words = [f"w{i % 5000}" for i in range(30_000)]
    predicted_words = [word for i, word in enumerate(reference_words) if i % 3]
    pair_df = spark.createDataFrame(
        [(" ".join(predicted_words), " ".join(reference_words))], PAIR_SCHEMA
    )
    assert metrics.rouge_l(pair_df).select("lcs_length", "precision", "f1").first() == (
        20_000,
        1.0,
        0.8,
    )


def test_scorecards_are_bit_identical_regardless_of_row_order(inputs):
    aligned_df = inputs.aligned()
    encoder = inputs.encoder()
    scorecards = [
        sorted(
            metrics.scorecard(aligned_df.repartition(n), encoder, ["run_id"]).collect()
        )
        for n in (1, 7)
    ]
    assert scorecards[0] == scorecards[1]


def test_blocks_combine_into_exact_paired_resample(spark):
    n = 203
    scored_df = spark.range(2 * n).selectExpr(
        f"id div {n} AS run_id",
        f"id % {n} AS example_id",
        f"{n} AS n_pairs",
        "1 AS one",
        f"id % {n} AS value",
    )
    order = shuffled(scored_df, ["example_id"], seed=1)
    sums_df = bootstrap.compute_resampled_sums(
        scored_df, ["one", "value"], order, resamples=2000, seed=1, block_rows=16
    )
    first_run, second_run = np.array(sorted(sums_df.collect())).reshape(2, 2000, 4)
    assert (first_run[:, 2] == n).all()
    assert (first_run[:, 3] == second_run[:, 3]).all()
    standard_error = np.std(range(n)) / n**0.5
    assert (first_run[:, 3] / n).mean() == pytest.approx(
        (n - 1) / 2, abs=0.1 * standard_error
    )
    assert (first_run[:, 3] / n).std() == pytest.approx(standard_error, rel=0.05)


def test_resampling_is_deterministic(inputs):
    aligned_df = inputs.aligned()
    reordered_df = aligned_df.orderBy(desc("prediction")).repartition(3)
    first, second = (
        set(bootstrap.rouge_bootstrap(df, resamples=50).collect())
        for df in (aligned_df, reordered_df)
    )
    assert first == second
