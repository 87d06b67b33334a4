"""Check the curated training set against outcomes computed in plain Python. Inline pairs are synthetic."""

from collections import defaultdict

import pytest

from tests import by_hand
from tests.helpers import stop_after_writing, read_table_rows
from tests.test_leakage import normal
from tuneprep.jobs.curate import curate_training_set, read_pair_outcomes
from tuneprep.jobs.prepare import read_prepared_gold, read_prepared_packs
from tuneprep.operators.curation import find_rejected_examples
from tuneprep.operators.packing import unpack
from tuneprep.plans import runs, training
from tuneprep.plans.inputs import InputTables
from tuneprep.sources.tables import SCHEMAS

HIGHER_PRIORITY_SPLITS = {
    "train": {"validation", "test"},
    "validation": {"test"},
    "test": set(),
}


def test_duplicates_share_spike_counts_and_leaks_take_precedence(spark):
    rows = [
        *[
            (1, "train", "why", "so"),
            (2, "train", "WHY ", "so"),
            (3, "train", "why", "so"),
            (4, "train", "why", "no"),
        ],
        *[
            (5, "train", "once", "a"),
            (6, "train", "leaked", "a"),
            (7, "test", "Leaked", "b"),
        ],
        *[
            (8, "train", "unanswered", "a"),
            (9, "test", "unanswered", None),
            (10, "validation", "hard", "a"),
        ],
        *[(11, "train", " ", "blank"), (12, "train", " ", "blank")],
    ]
    spikes = [
        (1, 1),
        (2, 2),
        (5, 1),
        (5, 1),
        *((example, run) for example in (6, 10, 11, 99) for run in (1, 2)),
    ]
    pairs = spark.createDataFrame(rows, SCHEMAS["qa_pairs"])
    rejected = find_rejected_examples(
        pairs, spark.createDataFrame(spikes, "example_id long, run_id long")
    )
    assert sorted(rejected.collect()) == [
        (1, "spike"),
        (2, "spike"),
        (3, "spike"),
        (6, "leak"),
        (11, "spike"),
    ]


@pytest.mark.parametrize("min_runs", [1, 2])
def test_each_pair_has_one_outcome_and_retained_answers_are_complete(
    spark, sample_dir, store, min_runs
):
    outcomes = training.curate_training_set(
        spark, sample_dir, store.folder, min_runs, max_length=300
    ).collect()
    reference = by_hand.ReferenceModel(sample_dir)
    splits_by_question = defaultdict(set)
    runs_by_pair = defaultdict(set)
    texts = {
        pair_id: (normal(row["instruction"]), normal(row["output"]))
        for pair_id, row in reference.pairs().items()
    }
    train_keys = {
        pair_id: texts[pair_id] if texts[pair_id][0] else pair_id
        for pair_id in reference.pairs("train")
    }
    for pair_id, pair in reference.pairs().items():
        splits_by_question[texts[pair_id][0] or pair_id].add(pair["split"])
    for spike in runs.loss_spikes(spark, sample_dir).collect():
        runs_by_pair[train_keys.get(spike.example_id)].add(spike.run_id)

    expected, expected_labels = [], {}
    for pair in read_table_rows(sample_dir, "qa_pairs"):
        pair_id, split = pair["example_id"], pair["split"]
        if pair_id not in texts:
            outcome = (
                "null_instruction" if pair["instruction"] is None else "null_output"
            )
        elif splits_by_question[texts[pair_id][0]] & HIGHER_PRIORITY_SPLITS[split]:
            outcome = "leak"
        elif (
            pair_id in train_keys and len(runs_by_pair[train_keys[pair_id]]) >= min_runs
        ):
            outcome = "spike"
        elif split == "test":
            outcome = "held_out"
        elif (labels := reference.example(pair, cap=None)[1]).count(-100) >= 300:
            outcome = "no_room"
        else:
            outcome, expected_labels[pair_id] = (
                "cut" if len(labels) > 300 else "whole"
            ), sorted(labels)[labels.count(-100) :]
        expected.append((pair_id, split, outcome))
    assert sorted(row[:3] for row in outcomes) == sorted(expected)
    assert min_runs > 1 or {"leak", "spike", "held_out", "cut", "whole"} < {
        row.fate for row in outcomes
    }

    actual_labels = defaultdict(list)
    chunk_lengths = defaultdict(list)
    for chunk in unpack(
        read_prepared_packs(store, InputTables(spark, sample_dir).tokenizer())
    ).collect():
        actual_labels[chunk.example_id] += [
            label for label in chunk.labels if label != -100
        ]
        chunk_lengths[chunk.example_id].append(len(chunk.input_ids))
    assert {
        pair_id: sorted(labels) for pair_id, labels in actual_labels.items()
    } == expected_labels
    assert all(
        row[3:]
        == (len(chunk_lengths[row.example_id]), sum(chunk_lengths[row.example_id]))
        for row in outcomes
    )
    assert read_prepared_gold(store).count() == sum(
        row.fate == "held_out" for row in outcomes
    )


def test_manual_rejections_persist_after_interrupted_rerun(spark, inputs, store):
    splits = ["train", "train", "test", "test", "dev", None, "validation"]
    rows = [
        (pair_id, split, "the cat", "sat") for pair_id, split in enumerate(splits)
    ] + [(7, "test", "the cat", None)]
    pairs = spark.createDataFrame(rows, SCHEMAS["qa_pairs"])
    rejected_rows = [
        (1, "wrong"),
        (1, "rude"),
        (3, "wrong"),
        (6, None),
        (7, "wrong"),
        (99, "wrong"),
    ]
    rejected = spark.createDataFrame(rejected_rows, "example_id long, reason string")
    curate_training_set(pairs, rejected, inputs.tokenizer(), store)
    with stop_after_writing("test_pairs"):
        curate_training_set(pairs, rejected.limit(0), inputs.tokenizer(), store)
    outcomes = [row.fate for row in sorted(read_pair_outcomes(store).collect())]
    assert outcomes == [
        "whole",
        "rude",
        "held_out",
        "wrong",
        "unknown_split",
        "unknown_split",
        "rejected",
        "null_output",
    ]


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert training.curate_training_set(spark, empty_dir).collect() == []
