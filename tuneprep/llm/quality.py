"""Quality filtering by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each labeling rule votes good, votes bad or abstains based on a document's signals. Expectation-maximisation estimates
the rules' accuracies from their agreement, without labels, and each document is scored by its posterior probability
of being good. A single low-weight rule therefore cannot reject a document that more accurate rules label as good.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit, struct

from tuneprep.functions.batches import Ragged, make_struct_array
from tuneprep.llm.texts import (
    Coded,
    distinct,
    map_texts,
    pair_codes,
    split_words,
    window_starts,
    windows,
)
from tuneprep.runtime import collect_bounded, spread, stage

REPEAT_WIDTH = 8

# The most common function words in English, German, French, Spanish and Turkish.
STOP_WORDS = (
    *"the of and to a in is that it for was with as be on".split(),
    *"der die und das den von zu mit ist nicht ein eine sich für des".split(),
    *"de la le et les en un une du que est pour qui dans par".split(),
    *"el y los las del se por con una para no es su al lo".split(),
    *"ve bir bu da için ile olarak çok daha gibi ama her veya ne o".split(),
)

# Counts per text: words; code points, symbols and non-letter characters in words; non-blank lines and duplicate
# lines; words in repeated n-grams; distinct words; consecutive duplicate words; stop words; and words that are
# uppercase, end in a run of punctuation or symbols, contain no letters, or are plain (none of those three).
SIGNALS = (
    "n_words word_chars n_symbols n_non_letters n_lines n_dup_lines n_repeat_words n_distinct_words n_stutters "
    "n_stop_words n_shouted_words n_decorated_words n_letterless_words n_plain_words"
).split()

# Hard filters: reject documents that are too short or too repetitive, regardless of the rules' votes.
IS_REPETITIVE = "100 * n_repeat_words > 30 * n_words"
BASE_FAILED = f"n_words < 20 OR {IS_REPETITIVE}"

# Required for every positive vote, so that texts with very few distinct words never get one.
_HAS_DIVERSE_VOCABULARY = "n_distinct_words > 3 * sqrt(n_words)"

# Each rule starts with a prior of 18 correct votes out of 20, so a rule that rarely votes still has weight in a
# small corpus. Accuracies are clipped so that no rule is treated as worse than chance or as perfect.
PRIOR_RIGHT, PRIOR_VOTES = 18, 20
ACCURACY_RANGE = (0.5, 0.99)
MAX_ITERATIONS = 500

# Floor on the class prior: even in a noisy corpus, a document with no negative votes is at least as likely good as bad.
MIN_GOOD_FRACTION = 0.5

# Maximum number of distinct vote patterns used to fit a model. The default rules produce fewer than 30,000.
MAX_VOTE_PATTERNS = 2_000_000


@dataclass(frozen=True)
class LabelingRule:
    """Votes -1 if ``bad`` is true, else 1 if ``good`` is true, else 0. Both are SQL predicates over ``SIGNALS``."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return expr(f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END")


LABELING_RULES = (
    LabelingRule(
        "letters",
        bad="n_non_letters > 0.2 * word_chars",
        good=f"n_non_letters < 0.1 * word_chars AND {_HAS_DIVERSE_VOCABULARY}",
    ),
    LabelingRule(
        "plain_words",
        bad="n_plain_words < 0.75 * n_words",
        good=f"n_plain_words > 0.9 * n_words AND {_HAS_DIVERSE_VOCABULARY}",
    ),
    LabelingRule(
        "stop_words",
        bad="n_words >= 50 AND n_stop_words < 0.02 * n_words",
        good=f"n_stop_words > 0.1 * n_words AND {_HAS_DIVERSE_VOCABULARY}",
    ),
    LabelingRule("symbols", bad="n_symbols > 0.1 * n_words"),
    LabelingRule("shouting", bad="n_shouted_words > 0.3 * n_words"),
    LabelingRule("decoration", bad="n_decorated_words > 0.2 * n_words"),
    LabelingRule("letterless_words", bad="n_letterless_words > 0.2 * n_words"),
    LabelingRule(
        "word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
    ),
    LabelingRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    LabelingRule("repeated_passages", bad="n_repeat_words > 0.2 * n_words"),
    LabelingRule("stutter", bad="n_stutters > 0.2 * n_words"),
    LabelingRule("small_vocabulary", bad="n_distinct_words < 2 * sqrt(n_words)"),
)


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: dict[LabelingRule, float]

    def posterior(self) -> Column:
        """Return the posterior probability that a document is good, given its signals."""
        evidence = [
            rule.vote() * float(_log_odds(accuracy))
            for rule, accuracy in self.accuracies.items()
        ]
        return 1 / (1 + exp(-sum(evidence, lit(float(_log_odds(self.good_share))))))


def compute_quality_signals(
    docs: DataFrame, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each document's ``id`` and ``SIGNALS``, computed over the full text."""
    signals = map_texts(_signals, text, ", ".join(f"{name} long" for name in SIGNALS))
    return docs.select(struct(id).alias("key"), signals.alias("signals")).select(
        "key.*", "signals.*"
    )


def fit_label_model(
    signals: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    known_bad: str = "false",
) -> LabelModel:
    """Estimate rule accuracies from all rows, which Spark first aggregates to a count per vote pattern.

    Rows matching ``known_bad`` anchor the fit as negative examples. Otherwise the few rules that detect one kind of
    low-quality text would be outvoted by the many that do not, and be estimated as uninformative.
    """
    keys = [expr(known_bad).cast("int"), *(rule.vote() for rule in rules)]
    pattern_counts = signals.groupBy(
        *(key.alias(f"key_{i}") for i, key in enumerate(keys))
    ).count()
    patterns = collect_bounded(
        pattern_counts, MAX_VOTE_PATTERNS, "the table of vote patterns"
    )
    patterns = np.unique(
        np.column_stack([column.to_numpy() for column in patterns.columns]), axis=0
    )
    is_known_bad = patterns[:, 0]
    votes = patterns[:, 1:-1]
    counts = patterns[:, -1]

    good_share = 0.5
    accuracies = np.full(len(rules), PRIOR_RIGHT / PRIOR_VOTES)
    for _ in range(MAX_ITERATIONS):
        n_good = (
            counts
            * (1 - is_known_bad)
            / (1 + np.exp(-_log_odds(good_share) - votes @ _log_odds(accuracies)))
        )
        n_correct = n_good @ (votes > 0) + (counts - n_good) @ (votes < 0)
        previous_params = np.r_[good_share, accuracies]
        good_share = max((n_good.sum() + 1) / (counts.sum() + 2), MIN_GOOD_FRACTION)
        accuracies = np.clip(
            (n_correct + PRIOR_RIGHT) / (counts @ (votes != 0) + PRIOR_VOTES),
            *ACCURACY_RANGE,
        )
        if np.allclose(
            previous_params, np.r_[good_share, accuracies], rtol=0, atol=1e-9
        ):
            break
    return LabelModel(float(good_share), dict(zip(rules, accuracies.tolist())))


def score_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    min_quality: float = 0.5,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``id``, the ``SIGNALS``, the posterior ``quality``, ``base_failed`` and ``kept`` for each input row.

    A document is kept if ``quality >= min_quality`` and it does not match ``BASE_FAILED``. Null or empty text has no
    words and is rejected. Texts are never truncated. Duplicate rows each count, null ids are preserved, other
    columns are ignored, and empty input produces empty output.
    """
    return _score_signals(
        compute_quality_signals(spread(docs.select(id, text), id), id, text),
        rules,
        min_quality,
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    min_quality: float = 0.5,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``score_quality`` keeps, with all columns. Null or duplicate ids do not affect other rows.

    Signals are staged alongside the original rows, so no join back is needed, however many rows are rejected.
    """
    rows = spread(docs, id).select(struct("*").alias("row"), docs[text].alias("text"))
    return (
        _score_signals(compute_quality_signals(rows, id="row"), rules, min_quality)
        .where("kept")
        .select("row.*")
    )


def _score_signals(
    df: DataFrame, rules: Sequence[LabelingRule], min_quality: float
) -> DataFrame:
    signals = stage(df, "signals")
    model = fit_label_model(signals, rules, IS_REPETITIVE)
    scored = signals.withColumns(
        {"quality": model.posterior(), "base_failed": expr(BASE_FAILED)}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_quality)
    )


def _log_odds(probability: float | np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _signals(texts: pa.Array) -> pa.Array:
    """Compute signals for a batch, matching patterns once per distinct word and summing the results per text."""
    words = split_words(texts)
    vocab = words.keys
    doc_word_codes = words.codes.like(pair_codes(words.codes.rows, words.codes.values))
    lines = _lines_with_words(texts)

    chars = np.asarray(pc.utf8_length(vocab))
    non_letters = np.asarray(pc.count_substring_regex(vocab, r"[^\pL\pM]"))
    is_uppercase = np.asarray(pc.utf8_is_upper(vocab)) & (chars > 1)
    has_trailing_symbols = np.asarray(
        pc.match_substring_regex(vocab, r"[!?#*$%&|<>~=_^+@]{2}$")
    )
    has_no_letters = non_letters == chars
    return make_struct_array(
        n_words=words.codes.lengths,
        word_chars=words.total(chars),
        n_symbols=words.total(pc.count_substring_regex(vocab, r"[#*$%&|<>]")),
        n_non_letters=words.total(non_letters),
        n_lines=lines.lengths,
        n_dup_lines=lines.lengths - distinct(lines).lengths,
        n_repeat_words=_count_repeated_ngram_words(doc_word_codes),
        n_distinct_words=distinct(words.codes).lengths,
        n_stutters=doc_word_codes.like(
            np.diff(doc_word_codes.values, prepend=-1) == 0
        ).sums(),
        n_stop_words=words.total(pc.is_in(pc.utf8_lower(vocab), pa.array(STOP_WORDS))),
        n_shouted_words=words.total(is_uppercase),
        n_decorated_words=words.total(has_trailing_symbols),
        n_letterless_words=words.total(has_no_letters),
        n_plain_words=words.total(
            ~(is_uppercase | has_trailing_symbols | has_no_letters)
        ),
    )


def _lines_with_words(texts: pa.Array) -> Ragged:
    line_lists = pc.split_pattern(texts, "\n")
    lines = Coded.of(line_lists.flatten(), pc.list_value_length(line_lists).to_numpy())
    has_word = np.asarray(pc.binary_length(pc.ascii_trim_whitespace(lines.keys))) > 0
    return lines.codes.where(has_word[lines.codes.values])


def _count_repeated_ngram_words(words: Ragged) -> np.ndarray:
    """Count the words covered by n-grams that repeat within each text. Word codes must not be shared across texts."""
    ngram_codes = windows(words, REPEAT_WIDTH).values
    starts = window_starts(words, REPEAT_WIDTH).where(
        np.bincount(ngram_codes)[ngram_codes] > 1
    )
    distance_to_next = np.diff(starts.values, append=len(words.values))
    return starts.like(np.minimum(distance_to_next, REPEAT_WIDTH)).sums()
