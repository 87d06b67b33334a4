"""Merge new pairs into a dataset without introducing leakage between splits.

The dataset is append-only: a model may already have trained on existing pairs, and earlier scores must stay comparable.
Incoming pairs that would cause leakage are therefore rejected. Classification uses the digests from ``leakage``,
partially aggregated to one row per text in each task, which avoids shuffling texts and skew from frequent questions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from tuneprep.operators.leakage import SPLIT_PRECEDENCE
from tuneprep.operators.numbering import ascending, with_row_index
from tuneprep.operators.relational import join_skewed_aggregate

NEW = "new"
NEW_ANSWER = "new_answer"
COPY = "copy"
LEAK = "leak"
NO_QUESTION = "no_question"
ACCEPTED_VERDICTS = (NEW, NEW_ANSWER)


def classify_incoming_pairs(
    existing: DataFrame,
    incoming: DataFrame,
    precedence: Sequence[str] = SPLIT_PRECEDENCE,
) -> DataFrame:
    """Return each incoming ``example_id`` and ``split`` with its ``verdict``. Inputs come from ``compute_pair_digests``.

    The verdict is the first of these that applies:

    - ``no_question``: the question is null or blank.
    - ``leak``: the question already exists in another split, or is new and also incoming in a higher-precedence split.
      Splits not listed in ``precedence`` rank last, ordered by name.
    - ``copy``: the pair already exists in its split, or is also incoming there with a lower id. Pairs with a null
      answer are never duplicates.
    - ``new_answer``: the question already exists in its split, with different answers.
    - ``new``: the question is not in the existing data.

    Ids must be unique within ``incoming``, but may overlap with existing ids.
    """
    joined = join_skewed_aggregate(
        incoming,
        _resolve_question_splits(existing, incoming, precedence),
        "question",
        "left",
    )
    joined = joined.join(
        _deduplicate_new_pairs(existing, incoming), "example_id", "left"
    )
    verdict = (
        when(col("question").isNull(), NO_QUESTION)
        .when(~col("split").eqNullSafe(col("owner")), LEAK)
        .when(expr("pair IS NOT NULL AND is_first IS NULL"), COPY)
        .when(col("is_stored"), NEW_ANSWER)
        .otherwise(NEW)
    )
    return joined.select("example_id", "split", verdict.alias("verdict"))


def with_next_ids(
    new_pairs: DataFrame, existing: DataFrame, order_by: str
) -> DataFrame:
    """Assign sequential ``example_id`` values after the highest existing id, ordered by a unique integer column.

    Ids define the dataset's row order, so existing pairs keep their positions and the first test pairs stay the same.
    """
    max_id = existing.agg(F.max("example_id")).first()[0]
    indexed = with_row_index(
        new_pairs, ascending(new_pairs, order_by), name="example_id"
    )
    return indexed.withColumn(
        "example_id", col("example_id") + (0 if max_id is None else max_id + 1)
    )


def _resolve_question_splits(
    existing: DataFrame, incoming: DataFrame, precedence: Sequence[str]
) -> DataFrame:
    """Assign each incoming ``question`` to one split, its ``owner``, or null if it already exists in multiple splits."""
    split_rank = nullif(
        array_position(lit(list(precedence)).cast("array<string>"), col("split")),
        lit(0),
    )
    preferred_split = min_by(
        "split", struct(coalesce(split_rank, lit(len(precedence) + 1)), "split")
    )
    incoming_splits = (
        incoming.dropna(subset="question")
        .groupBy("question")
        .agg(preferred_split.alias("claimant"))
    )
    existing_splits = existing.groupBy("question").agg(
        F.min("split").alias("least"), F.max("split").alias("greatest")
    )
    return incoming_splits.join(existing_splits, "question", "left").selectExpr(
        "question",
        "least IS NOT NULL AS is_stored",
        "CASE WHEN least IS NULL THEN claimant WHEN least = greatest THEN least END AS owner",
    )


def _deduplicate_new_pairs(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    keys = ["pair", "split"]
    first_occurrences = (
        incoming.dropna(subset="pair")
        .groupBy(*keys)
        .agg(F.min("example_id").alias("example_id"))
    )
    return first_occurrences.join(
        existing.select(*keys).distinct(), keys, "left_anti"
    ).selectExpr("example_id", "true AS is_first")
