"""Language identification with a string kernel (Ionescu et al., 2014) and Nystroem kernel ridge regression.

The kernel is the number of distinct character n-grams, across all orders, that two texts share, divided by the
geometric mean of their n-gram counts. The model is one-vs-rest: each language has a weighted sum of kernels against
a small set of landmark texts. Tasks aggregate the training texts into the normal equations, whose size depends on
the landmarks rather than the training set. Scoring is a matrix product per batch of texts and needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from tuneprep.functions.batches import Ragged, fill_null_strings, make_struct_array
from tuneprep.llm.minhash import mix
from tuneprep.llm.tables import add_fields
from tuneprep.llm.texts import map_texts, concat_ranges, text_slices, window_starts
from tuneprep.runtime import broadcast_model, collect_bounded, stage
from tuneprep.settings import SEED, require_positive

UNDETERMINED = "und"

MAX_LANGUAGES = 500
MAX_LANDMARK_CHARS = 20_000_000

# Maximum number of n-gram rows converted to a dense matrix at a time.
NGRAM_BATCH_SIZE = 8192

# Limits on the texts in one presence matrix, which has a column for each distinct n-gram in the batch.
BATCH_LIMITS = {"max_bytes": 256 << 10, "max_rows": 128}

# Maximum number of training tasks, each of which returns a partial sum of the normal equations.
FIT_TASKS = 32


@dataclass(frozen=True)
class KernelSettings:
    """Hyperparameters: n-grams of 1 to ``max_order`` characters, about ``landmarks`` landmarks, ``ridge`` per example.

    Each language's distinct labelled texts are randomly downsampled to about ``examples_per_language`` if there are
    more. To bound the model size, landmarks are sampled from texts of up to ``landmark_chars`` characters; longer
    texts are used only if a language has too few short ones. Training texts are never truncated.
    """

    max_order: int = 4
    landmarks: int = 256
    landmark_chars: int = 3000
    examples_per_language: int = 4000
    ridge: float = 1e-5
    seed: int = SEED

    def __post_init__(self) -> None:
        require_positive(
            **{name: value for name, value in vars(self).items() if name != "seed"}
        )


DEFAULT_KERNEL = KernelSettings()


def iter_ngram_presence(
    texts: pa.Array, max_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the lowercased texts' n-gram hashes and a binary presence matrix with one row per text."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    chars = Ragged(
        np.maximum(code_points, ord(" ")), np.fromiter(map(len, padded), np.int64)
    )
    hashes = np.ones(len(code_points) + 1, np.uint64)
    rows = chars.rows
    for order in range(1, max_order + 1):
        hashes = mix(hashes[:-1], chars.values[order - 1 :])
        starts = window_starts(chars, order).values
        ngrams = pa.array(hashes[starts]).dictionary_encode()
        presence = np.zeros((len(texts), len(ngrams.dictionary)), np.float32)
        presence.ravel()[
            rows[starts] * presence.shape[1] + ngrams.indices.to_numpy()
        ] = 1
        yield ngrams.dictionary.to_numpy(), presence


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary matrix in CSR format: row r has ones at ``columns[bounds[r]:bounds[r + 1]]``."""

    columns: np.ndarray
    bounds: np.ndarray
    shape: tuple[int, int]

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        dense = np.zeros((len(rows), self.shape[1]), np.float32)
        counts = self.bounds[rows + 1] - self.bounds[rows]
        dense[
            np.repeat(np.arange(len(rows)), counts),
            self.columns[concat_ranges(self.bounds[rows], counts)],
        ] = 1
        return dense

    def column_sums(self) -> np.ndarray:
        return np.bincount(self.columns, minlength=self.shape[1])


@dataclass(frozen=True)
class NgramMatrix:
    """A matrix with one row of ``values`` per sorted n-gram hash in ``grams``. Unknown n-grams map to zero rows."""

    grams: np.ndarray
    values: np.ndarray | SparseBinaryMatrix
    max_order: int

    @classmethod
    def of_landmarks(cls, texts: pa.Array, max_order: int) -> NgramMatrix:
        """Build a binary presence matrix with one column per landmark."""
        per_text = [
            np.concatenate(
                [g for g, _ in iter_ngram_presence(texts[i : i + 1], max_order)]
            )
            for i in range(len(texts))
        ]
        hashes = np.concatenate(per_text)
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.int32), list(map(len, per_text))
        )
        ngrams, counts = np.unique(hashes, return_counts=True)
        postings = SparseBinaryMatrix(
            text_ids[np.argsort(hashes)],
            np.r_[0, np.cumsum(counts)],
            (len(ngrams), len(texts)),
        )
        return cls(ngrams, postings, max_order)

    def times(self, texts: pa.Array) -> np.ndarray:
        """Multiply the texts' L2-normalized presence vectors by this matrix."""
        product = np.zeros((len(texts), self.values.shape[1]))
        ngram_counts = np.zeros(len(texts))
        for ngrams, presence in iter_ngram_presence(texts, self.max_order):
            rows = np.searchsorted(self.grams, ngrams) % len(self.grams)
            for matched in _iter_chunks(np.flatnonzero(self.grams[rows] == ngrams)):
                product += presence.take(matched, axis=1) @ self.values[rows[matched]]
            ngram_counts += presence.sum(axis=1)
        return product / np.sqrt(ngram_counts)[:, None]


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted model. ``weights`` is the landmark matrix times the coefficients, so scoring is one matrix product."""

    languages: list[str]
    weights: NgramMatrix | None

    def predict(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            return make_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        outputs = self.weights.times(texts).round(9)
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        best = np.where(has_letter, outputs.argmax(axis=1), len(self.languages))
        score = outputs.max(axis=1).clip(0, 1) * has_letter
        return make_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(best), score=score
        )


def fit_language_classifier(
    labelled: DataFrame,
    settings: KernelSettings = DEFAULT_KERNEL,
    text: str = "text",
    label: str = "lang",
) -> LanguageClassifier:
    """Fit on full texts that have a label and contain a letter. Duplicates count once; other columns are ignored."""
    examples = labelled.select(
        make_valid_utf8(text).alias("text"), col(label).cast("string").alias("label")
    )
    examples = examples.where(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    distinct_counts = examples.groupBy("label").agg(
        approx_count_distinct("text").alias("count")
    )
    counts = collect_bounded(
        distinct_counts, MAX_LANGUAGES, "the list of languages"
    ).sort_by("label")
    languages = counts["label"].to_pylist()
    if not languages:
        return LanguageClassifier([], None)

    fractions = lit(
        [
            settings.examples_per_language / count
            for count in counts["count"].to_pylist()
        ]
    )
    candidates = examples.select(
        "text",
        (array_position(lit(languages), col("label")) - 1)
        .cast("int")
        .alias("language"),
        (shiftrightunsigned(xxhash64(lit(settings.seed), "text"), 11) / 2**53).alias(
            "draw"
        ),
    )
    sample = stage(
        candidates.where(col("draw") < get(fractions, "language")).distinct(),
        "examples",
    )

    landmark_texts = _sample_landmarks(
        sample, math.ceil(settings.landmarks / len(languages)), settings.landmark_chars
    )
    landmarks = NgramMatrix.of_landmarks(landmark_texts, settings.max_order)
    scales = 1 / np.sqrt(landmarks.values.column_sums())
    landmark_kernel = (
        np.vstack(
            [
                landmarks.times(landmark_texts[chunk])
                for chunk in _batches(landmark_texts)
            ]
        )
        * scales
    )

    gram, moments, n_examples = _build_normal_equations(
        sample, landmarks, scales, len(languages)
    )
    coefficients = np.linalg.lstsq(
        gram + settings.ridge * n_examples * landmark_kernel, moments, rcond=1e-12
    )[0]
    scaled = coefficients * scales[:, None]
    weights = np.vstack(
        [
            landmarks.values[rows] @ scaled
            for rows in _iter_chunks(np.arange(len(landmarks.grams)))
        ]
    )
    return LanguageClassifier(
        languages, NgramMatrix(landmarks.grams, weights, settings.max_order)
    )


def identify_languages(
    docs: DataFrame, classifier: LanguageClassifier, text: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, the highest regression output clipped to [0, 1].

    Predictions use only the text, which is never truncated. If it is null or has no letters, or the classifier had no
    training examples, the language is ``und`` with score 0. Ties are broken alphabetically. All rows, including
    duplicates, and all other columns are preserved. Empty input gives empty output.
    """
    classifier_bc = broadcast_model(docs.sparkSession, classifier)

    def predict_languages(texts: pa.Array) -> pa.Array:
        return classifier_bc.value.predict(texts)

    return add_fields(
        docs,
        map_texts(
            predict_languages, text, "lang_pred string, score double", **BATCH_LIMITS
        ),
    )


def _batches(texts: pa.Array) -> Iterator[slice]:
    return text_slices(texts, **BATCH_LIMITS)


def _iter_chunks(indices: np.ndarray) -> Iterator[np.ndarray]:
    return (
        indices[start : start + NGRAM_BATCH_SIZE]
        for start in range(0, len(indices), NGRAM_BATCH_SIZE)
    )


def _sample_landmarks(
    sample: DataFrame, per_language: int, soft_max_chars: int
) -> pa.Array:
    """Select landmarks by language, length and random draw, checking their total size before collecting any text."""
    keys = sample.select(
        "language", greatest(length("text"), lit(soft_max_chars)).alias("chars"), "draw"
    )
    selected = (
        keys.toArrow()
        .to_pandas()
        .sort_values(keys.columns)
        .groupby("language")
        .head(per_language)
    )
    if selected["chars"].sum() > MAX_LANDMARK_CHARS:
        raise ValueError(
            f"the landmarks hold more than {MAX_LANDMARK_CHARS:,} characters; use fewer"
        )
    texts = (
        sample.where(col("draw").isin(selected["draw"].tolist()))
        .select("text")
        .toArrow()["text"]
    )
    return fill_null_strings(texts.unique()).sort()


def _build_normal_equations(
    sample: DataFrame, landmarks: NgramMatrix, scales: np.ndarray, n_languages: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return K'K, K'Y and the example count, where K is the example-landmark kernel matrix and Y the one-hot labels."""
    landmarks_bc = broadcast_model(sample.sparkSession, landmarks)
    width = len(scales) + n_languages

    def sum_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            texts = fill_null_strings(batch["text"])
            labels = np.eye(n_languages)[batch["language"].to_numpy()]
            for chunk in _batches(texts):
                augmented = np.hstack(
                    [landmarks_bc.value.times(texts[chunk]) * scales, labels[chunk]]
                )
                total += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partials = (
        sample.select("text", "language")
        .coalesce(FIT_TASKS)
        .mapInArrow(sum_cross_products, "cell long, value double")
    )
    cells = (
        partials.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    total = cells["value"].to_numpy().reshape(width, width)
    m = len(scales)
    return total[:m, :m], total[:m, m:], np.trace(total[m:, m:])
