"""Tests that the language classifier matches kernel ridge regression and generalizes to unseen texts."""

import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import index_by_key, collect_rows, read_table_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_text,
    with_conflicting_columns,
    write_corpus,
)
from tuneprep.llm import plans
from tuneprep.llm.language import (
    NgramMatrix,
    KernelSettings,
    fit_language_classifier,
    identify_languages,
)

# Two synthetic languages besides the one ``make_text`` uses. They share an alphabet and differ only in letter order.
SYLLABLES = {"ab": ["abc", "bca", "cab"], "ba": ["cba", "acb", "bac"]}


def make_sentence(language, n_words, seed):
    if language not in SYLLABLES:
        return make_text(n_words, seed)
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(n_words)
    )


LABELLED_ROWS = [
    (make_sentence(language, 12, seed), language)
    for language in ("ab", "ba", "ka")
    for seed in range(10)
]


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )


def reference_kernel_matrix(texts, landmarks):
    def ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in map(ngrams, landmarks)]
            for a in map(ngrams, texts)
        ]
    )


@pytest.fixture(scope="module")
def classifier(spark):
    invalid_rows = [(None, "zz"), ("", "zz"), ("123", "zz"), ("no label", None)]
    return fit_language_classifier(
        make_labelled_df(spark, LABELLED_ROWS * 2 + invalid_rows),
        KernelSettings(landmarks=12),
    )


def test_matrix_product_matches_blended_presence_kernel():
    texts = ["Abab ab", "", "é🙂é🙂", "a"]
    landmarks = ["abba", "🙂é", "b a"]
    matrix = NgramMatrix.of_landmarks(pa.array(landmarks), 4)
    actual = matrix.times(pa.array(texts)) / np.sqrt(matrix.values.column_sums())
    np.testing.assert_allclose(actual, reference_kernel_matrix(texts, landmarks))


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    texts, labels = zip(*LABELLED_ROWS)
    queries = [
        make_sentence(language, 3, 99) + " " + make_sentence("ka", 1, 5)
        for language in ("ab", "ba", "ka")
    ]
    targets = np.array(labels)[:, None] == ["ab", "ba", "ka"]
    expected_scores = reference_kernel_matrix(queries, texts) @ np.linalg.solve(
        reference_kernel_matrix(texts, texts) + 0.01 * 30 * np.eye(30), targets
    )

    model = fit_language_classifier(
        make_labelled_df(spark, LABELLED_ROWS), KernelSettings(landmarks=30, ridge=0.01)
    )
    predictions = model.predict(pa.array(queries)).to_pylist()
    assert [row["lang_pred"] for row in predictions] == ["ab", "ba", "ka"]
    assert [row["score"] for row in predictions] == pytest.approx(
        expected_scores.max(axis=1), abs=1e-6
    )


def test_prediction_uses_end_of_long_text(classifier):
    text = "x " * 300_000 + make_sentence("ba", 30, 50)
    assert classifier.predict(pa.array([text]))[0]["lang_pred"].as_py() == "ba"


def test_long_training_text_with_large_alphabet_uses_bounded_memory():
    text = "".join(
        map(chr, random.Random(1).choices(range(0x4E00, 0x9FFF), k=1_000_000))
    )
    tracemalloc.start()
    matrix = NgramMatrix.of_landmarks(
        pa.array([text[3000 * n : 3000 * n + 3000] for n in range(256)]), 4
    )
    kernel_values = matrix.times(pa.array([text]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 250e6 and kernel_values.min() > 1


def test_handles_edge_case_rows(spark, classifier, odd_docs, no_docs):
    predictions_df = identify_languages(odd_docs, classifier)
    rows = predictions_df.select("lang_pred", "score").collect()
    assert rows[:3] == [("und", 0)] * 3
    assert all(
        row.lang_pred in ("ab", "ba", "ka") and 0 <= row.score <= 1 for row in rows[3:]
    )
    assert {row.lang_pred for row in rows[6:]} == {"ka"}
    assert_conflicting_columns_preserved(predictions_df, "lang_pred", "score")
    assert (
        identify_languages(documents(spark, ["12 + 3 🙂"]), classifier)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(no_docs, classifier).collect() == []


def test_handles_empty_training_set_and_tied_scores(spark):
    for rows, expected in (([], "und"), ([("same", "y"), ("same", "x")], "x")):
        model = fit_language_classifier(make_labelled_df(spark, rows))
        assert (
            identify_languages(documents(spark, ["same"]), model).first().lang_pred
            == expected
        )


def test_duplicate_rows_do_not_exclude_language_from_training_sample(spark):
    skewed_df = make_labelled_df(spark, LABELLED_ROWS + LABELLED_ROWS[:1] * 5000)
    model = fit_language_classifier(skewed_df, KernelSettings(examples_per_language=10))
    assert (
        model.predict(pa.array([make_sentence("ab", 12, 99)]))[0]["lang_pred"].as_py()
        == "ab"
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, text, "zz" if zlib.crc32(b"%d" % n) % 4 == 2 else label)
        for n, (text, label) in enumerate(LABELLED_ROWS)
    ]
    predictions = sorted(
        plans.predict_document_languages(
            spark, write_corpus(tmp_path, documents=rows)
        ).collect()
    )
    assert [(row.held_out, row.lang_pred) for row in predictions] == [
        (r[2] == "zz", LABELLED_ROWS[r[0]][1]) for r in rows
    ]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    ground_truth = index_by_key(read_table_rows(sample_dir, "documents"), "doc_id")
    settings = KernelSettings(examples_per_language=60, landmarks=64)
    held_out = collect_rows(
        plans.predict_document_languages(spark, sample_dir, settings).where("held_out")
    )
    assert len(held_out) > 200
    assert (
        np.mean(
            [
                row["lang_pred"] == ground_truth[row["doc_id"]]["lang"]
                for row in held_out
            ]
        )
        > 0.98
    )
