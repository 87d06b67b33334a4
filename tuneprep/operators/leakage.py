"""Detect and remove data leakage: questions that appear in more than one split.

Texts are read once, normalized and hashed, so comparisons shuffle only digests. Digests are partially aggregated or
deduplicated within each task first, which avoids skew even if one question makes up a third of the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    nth_value,
    nullif,
    struct,
    when,
)

from tuneprep.functions.normal_form import normalize_text, text_digest
from tuneprep.operators.dataset import select_split
from tuneprep.operators.relational import join_skewed_aggregate, union_all
from tuneprep.runtime import broadcast_if_small, spread, stage
from tuneprep.settings import TEST, TRAIN, VALIDATION

# A text found in multiple splits is kept in the first of these that contains it.
SPLIT_PRECEDENCE = (TEST, VALIDATION, TRAIN)

MatchKey = Literal["question", "pair"]


def compute_pair_digests(pairs: DataFrame, turkish: bool = True) -> DataFrame:
    """Return each row's ``example_id`` and ``split``, with digests of its ``question`` and of the whole ``pair``.

    Both digests are null if the question is null or blank, and the pair digest is also null if the answer is null.
    Null digests never match.
    """
    question, answer = (
        normalize_text(col(name), turkish) for name in ("instruction", "output")
    )
    raw_digests = spread(pairs, "example_id").select(
        "example_id",
        "split",
        text_digest(question).alias("question"),
        text_digest(answer).alias("answer"),
    )
    digests = raw_digests.withColumn(
        "question", nullif("question", text_digest(lit("")))
    )
    return stage(
        digests.withColumn("pair", text_digest(concat("question", "answer"))).drop(
            "answer"
        ),
        "digests",
    )


def measure_split_leakage(digests: DataFrame) -> DataFrame:
    """Count each row's question and pair matches in other splits, and report the question match with the lowest id."""
    question_matches = _count_cross_split_matches(
        digests, "question"
    ).withColumnRenamed("n_elsewhere", "n_same_question")
    pair_matches = _count_cross_split_matches(digests, "pair").selectExpr(
        "pair", "split", "n_elsewhere AS n_same_pair"
    )
    joined = join_skewed_aggregate(digests, pair_matches, ["pair", "split"], "left")
    joined = join_skewed_aggregate(
        joined, question_matches, ["question", "split"], "left"
    )
    count_cols = ["n_same_question", "n_same_pair"]
    return joined.fillna(0, count_cols).select(
        "example_id", "split", *count_cols, "first.match_id", "first.match_split"
    )


def find_leaked_ids(
    digests: DataFrame,
    match: MatchKey = "question",
    precedence: Sequence[str] = SPLIT_PRECEDENCE,
) -> DataFrame:
    """Return ``example_id`` and ``split`` for rows whose ``match`` digest also appears in a higher-precedence split.

    Splits not listed in ``precedence`` are ignored on both sides of the comparison.
    """
    if match not in ("question", "pair"):
        raise ValueError(f"match must be 'question' or 'pair', got {match!r}")
    if len(set(precedence)) < max(len(precedence), 2):
        raise ValueError(
            f"precedence must name two or more different splits, got {precedence!r}"
        )

    def get_distinct_digests(*splits: str) -> DataFrame:
        return select_split(digests, *splits).select(match).dropna().distinct()

    overlaps = [
        get_distinct_digests(split)
        .intersect(get_distinct_digests(*precedence[:rank]))
        .withColumn("split", lit(split))
        for rank, split in enumerate(precedence[1:], 1)
    ]
    return join_skewed_aggregate(
        digests, union_all(overlaps), [match, "split"], "left_semi"
    ).select("example_id", "split")


def find_clean_ids(
    digests: DataFrame,
    match: MatchKey = "question",
    precedence: Sequence[str] = SPLIT_PRECEDENCE,
) -> DataFrame:
    """Return ``example_id`` and ``split`` for the non-leaked rows, leaving the splits disjoint on ``match``."""
    return digests.select("example_id", "split").exceptAll(
        find_leaked_ids(digests, match, precedence)
    )


def drop_leaked_pairs(
    pairs: DataFrame,
    match: MatchKey = "question",
    precedence: Sequence[str] = SPLIT_PRECEDENCE,
) -> DataFrame:
    """Return the full rows for ``find_clean_ids``. Texts are shuffled only if there are too many leaked ids to broadcast."""
    leaked = stage(
        find_leaked_ids(compute_pair_digests(pairs), match, precedence).select(
            "example_id"
        ),
        "leaked",
    )
    return pairs.join(broadcast_if_small(leaked), "example_id", "left_anti")


def exposures(
    digests: DataFrame,
    held_out_split: str = TEST,
    training_splits: Sequence[str] = (TRAIN,),
) -> DataFrame:
    """Label each held-out ``example_id`` with what was ``seen`` in the training splits: pair, question or none."""
    held_out = select_split(digests, held_out_split)
    training = select_split(digests, *training_splits)
    flagged = held_out
    for match in ("pair", "question"):
        overlap = (
            held_out.select(match)
            .dropna()
            .distinct()
            .intersect(training.select(match).distinct())
        )
        flagged = join_skewed_aggregate(
            flagged, overlap.withColumn(f"seen_{match}", lit(match)), match, "left"
        )
    return flagged.selectExpr(
        "example_id", "coalesce(seen_pair, seen_question, 'none') AS seen"
    )


def with_seen_flag(
    gold: DataFrame, digests: DataFrame, training_splits: Sequence[str] = (TRAIN,)
) -> DataFrame:
    """Add ``seen`` to the test pairs. Texts are shuffled only if there are too many leaked ids to broadcast."""
    leaked = stage(
        exposures(digests, TEST, training_splits).where("seen != 'none'"), "exposures"
    )
    return gold.join(broadcast_if_small(leaked), "example_id", "left").fillna(
        "none", ["seen"]
    )


def _count_cross_split_matches(digests: DataFrame, digest_col: str) -> DataFrame:
    """Count matches in other splits (``n_elsewhere``) per shared digest and split. ``first`` is the lowest-id match."""
    per_split = (
        digests.dropna(subset=digest_col)
        .groupBy(digest_col, "split")
        .agg(count("*").alias("n_rows"), F.min("example_id").alias("match_id"))
    )
    window = Window.partitionBy(digest_col).orderBy("match_id", "split")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    candidate = struct("match_id", col("split").alias("match_split"))
    first_match, second_match = (
        nth_value(candidate, rank).over(window) for rank in (1, 2)
    )
    return per_split.select(
        digest_col,
        "split",
        (F.sum("n_rows").over(window) - col("n_rows")).alias("n_elsewhere"),
        when(first_match["match_split"] == col("split"), second_match)
        .otherwise(first_match)
        .alias("first"),
    ).where("n_elsewhere > 0")
