"""Test raw lines to scorecard end to end, checking prompts, losses and scores against the reference model."""

import json
from pathlib import Path
from unittest import mock

import numpy as np
import pytest

from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_sql,
    read_table_rows,
)
from tuneprep.jobs import answer, finetune
from tuneprep.operators.metrics import METRICS
from tuneprep.plans import dataset_sql, generation, training
from tuneprep.sources.store import Store

FINETUNE_CONFIG = finetune.FinetuneConfig(system_prompt="Kısa yanıtla.")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("experiment"))


@pytest.fixture(scope="module")
def result(spark, sample_dir, folder):
    with mock.patch.object(
        finetune,
        "training_examples",
        side_effect=AssertionError("the packs were not used"),
    ):
        return collect_rows(
            training.dataset_files_to_scorecard(
                spark, sample_dir, folder, recipe=FINETUNE_CONFIG
            )
        )


@pytest.fixture(scope="module")
def tables(sample_dir):
    return by_hand.ReferenceModel(sample_dir)


@pytest.fixture(scope="module")
def system_prompt(sample_dir):
    templates = index_by_key(
        read_table_rows(sample_dir, "chat_templates"), "template_name"
    )
    return templates["headers_dated"]["system_preamble"] + FINETUNE_CONFIG.system_prompt


def read_valid_lines(data_dir, split):
    sql = f"FROM ({dataset_sql.VALIDATED_LINES}) WHERE status = 'ok' AND split = '{split}'"
    return index_by_key(run_sql(data_dir, sql).to_pylist(), "line_id")


def make_adapter_scorer(reference, result):
    weights = sorted(
        (row["item_id"], row["lora_a"], row["lora_b"])
        for row in result
        if row["kind"] == "weights"
    )
    token_ids, lora_a, lora_b = map(np.array, zip(*weights))
    assert (
        token_ids.tolist() == list(range(len(reference.ids)))
        and lora_a.shape[1] == lora_b.shape[1] == 16
    )
    return lambda sequence: reference.adapted_scores(sequence, lora_a, lora_b)


def test_answers_and_scores_test_split_with_training_prompt_format(
    sample_dir, folder, result, tables, system_prompt
):
    lines = read_valid_lines(sample_dir, "test")
    answers = [row for row in result if row["kind"] == "answer"]
    assert index_by_key(answers, "item_id").keys() == lines.keys() != set()
    score_fn = make_adapter_scorer(tables, result)
    for row in answers:
        line = lines[row["item_id"]]
        assert (row["reference"], row["lora_a"]) == (line["output"], None)
        assert row["prompt_ids"] == tables.encode(
            by_hand.format_prompt(line["instruction"].strip(), system_prompt)
        )
        tables.assert_drawn(
            row["prompt_ids"], score_fn, row["new_ids"], row["response"]
        )

    (reported,) = {tuple(row[name] for name in METRICS) for row in result}
    assert reported == pytest.approx(
        tables.scorecard([(row["response"], row["reference"]) for row in answers])
    )
    assert list(
        json.loads(Path(folder, "evaluation/results.json").read_text()).items()
    ) == list(zip(METRICS, reported))


def test_reported_losses_match_unpacked_validation_examples(
    sample_dir, result, tables, system_prompt
):
    lines = read_valid_lines(sample_dir, "validation").values()
    trimmed = (
        {name: line[name].strip() for name in ("instruction", "output")}
        for line in lines
    )
    examples = [tables.example(pair, system_prompt) for pair in trimmed]
    targets = [
        (ids[:pos], label)
        for ids, labels in examples
        for pos, label in enumerate(labels)
        if label != -100
    ]

    def mean_loss(score_fn):
        return np.mean(
            [
                np.log(np.exp(logits := score_fn(prefix)).sum()) - logits[label]
                for prefix, label in targets
            ]
        )

    ((loss_before, loss_after),) = {
        (row["loss_before"], row["loss_after"]) for row in result
    }
    assert loss_before == pytest.approx(
        mean_loss(lambda sequence: tables.scores("base", sequence))
    )
    assert loss_after == pytest.approx(mean_loss(make_adapter_scorer(tables, result)))
    assert loss_after < 0.9 * loss_before


def test_rerun_skips_training_and_generation(spark, sample_dir, folder, result):
    with (
        mock.patch.object(
            finetune, "transition_sums", side_effect=AssertionError("trained again")
        ),
        mock.patch.object(
            answer, "generate", side_effect=AssertionError("answered again")
        ),
    ):
        assert_same_rows(
            collect_rows(
                training.dataset_files_to_scorecard(
                    spark, sample_dir, folder, recipe=FINETUNE_CONFIG
                )
            ),
            result,
        )


def test_any_model_can_be_evaluated_on_prepared_set(
    spark, sample_dir, folder, result, tables, system_prompt
):
    lines = read_valid_lines(sample_dir, "test")
    rows = collect_rows(
        generation.evaluate_model(
            spark, sample_dir, n_examples=3, training_set=f"{folder}/training_set"
        )
    )
    assert sorted(row["example_id"] for row in rows) == sorted(lines)[:3]
    for row in rows:
        prompt_ids = tables.encode(
            by_hand.format_prompt(
                lines[row["example_id"]]["instruction"].strip(), system_prompt
            )
        )
        tables.assert_drawn(
            prompt_ids,
            lambda ids: tables.scores("tuned", ids),
            row["new_ids"],
            row["prediction"],
        )


def test_rejects_vocabulary_mismatch_and_missing_training_set(
    spark, awkward_dir, folder, result
):
    with pytest.raises(ValueError, match="another vocabulary"):
        training.finetune_on_training_set(spark, awkward_dir, f"{folder}/training_set")
    with pytest.raises(ValueError, match="no training set"):
        training.finetune_on_training_set(
            spark, awkward_dir, Store(spark, folder).child("adapter").folder
        )
