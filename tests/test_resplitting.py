"""Test that resplitting keeps every pair, avoids question leakage and meets target sizes. All texts are synthetic."""

import math
import random
from collections import Counter

import pytest

from tests.test_leakage import TEXT_VARIANTS, normal
from tuneprep.operators.leakage import compute_pair_digests
from tuneprep.operators.resplitting import HoldoutConfig, split_by_question
from tuneprep.plans import dataset
from tuneprep.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def questions():
    """Map example IDs to questions: a third share one question, and about a tenth of the rest are null or blank."""
    rng = random.Random(1)
    other_questions = [*[None, " "] * 40, *map(str, range(720))]
    return {
        example_id: rng.choice(other_questions if example_id % 3 else TEXT_VARIANTS[:3])
        for example_id in range(3000)
    }


@pytest.fixture(scope="module")
def digests(spark, questions):
    rows = [
        (example_id, "test", question, None)
        for example_id, question in questions.items()
    ]
    return compute_pair_digests(spark.createDataFrame(rows, SCHEMAS["qa_pairs"]))


def get_split_assignments(digests_df, holdout_config):
    rows = split_by_question(digests_df, holdout_config).collect()
    assert sorted((row.example_id, row.former_split) for row in rows) == [
        (example_id, "test") for example_id in range(3000)
    ]
    return {row.example_id: row.split for row in rows}


@pytest.mark.parametrize(
    "hold_out",
    [
        HoldoutConfig(),
        HoldoutConfig(0.05, 0.02, max_rows=1),
        HoldoutConfig(0, 0.4, max_rows=5),
    ],
)
def test_splits_meet_target_sizes_without_question_leakage(
    digests, questions, hold_out
):
    splits = get_split_assignments(digests, hold_out)
    sizes = Counter(splits.values())
    assert (
        abs(sizes["test"] - math.ceil(3000 * hold_out.test_share)) < hold_out.max_rows
    )
    assert (
        abs(sizes["validation"] - math.ceil(3000 * hold_out.validation_share))
        < hold_out.max_rows
    )

    row_counts = Counter(
        (normal(text), splits[example_id])
        for example_id, text in questions.items()
        if normal(text)
    )
    assert len({question for question, _ in row_counts}) == len(row_counts)
    assert all(
        n_rows <= hold_out.max_rows
        for (_, split), n_rows in row_counts.items()
        if split != "train"
    )
    assert (
        len(
            {
                splits[example_id]
                for example_id, text in questions.items()
                if not normal(text)
            }
        )
        > 1
    )


def test_splits_depend_on_seed_not_partitioning(digests):
    baseline = get_split_assignments(digests, HoldoutConfig())
    assert baseline == get_split_assignments(digests.repartition(3), HoldoutConfig())
    assert baseline != get_split_assignments(digests, HoldoutConfig(seed=1))


def test_fills_test_split_first_when_eligible_questions_run_out(digests):
    assert Counter(
        get_split_assignments(digests, HoldoutConfig(0.8, 0.2, max_rows=100)).values()
    ) == {"test": 2000, "train": 1000}


def test_handles_empty_dataset_and_rejects_invalid_shares(spark, empty_dir):
    assert dataset.split_by_question(spark, empty_dir).isEmpty()
    for shares in [(0.6, 0.5), (-0.1, 0.1)]:
        with pytest.raises(ValueError, match="shares"):
            HoldoutConfig(*shares)
