"""Test that generation follows the model and sampling settings, is deterministic, and reuses saved answers."""

import json
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, when

from tests import awkward, by_hand
from tests.helpers import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_sql,
    stop_after_writing,
    read_table_rows,
)
from tuneprep.functions.batches import Ragged
from tuneprep.jobs import answer, evaluate
from tuneprep.models.language import Assistant
from tuneprep.models.sampling import sample_from_scores, uniform_draws
from tuneprep.models.tokenizers import VocabularyTokenizer
from tuneprep.operators.generation import generate, validation_loss
from tuneprep.operators.metrics import METRICS
from tuneprep.plans import generation, scoring_sql
from tuneprep.settings import Sampling


def make_custom_model(fingerprint="echo", allowed=True):
    """Return a stub model that repeats the prompt's first token, or raises on generation if not `allowed`."""

    class EchoModel:
        batch_rows = 3

        def generate(self, prompts, limits, seeds, sampling, stop_id):
            if not allowed:
                raise RuntimeError("the model must not be asked again")
            return Ragged(
                np.repeat(prompts.values[prompts.bounds[:-1]], limits), limits
            )

        def token_losses(self, sequences, is_target):
            return sequences.values[is_target] / 2

    model = EchoModel()
    model.fingerprint = fingerprint
    return model


def with_generation_forbidden(assistant):
    return replace(
        assistant, model=make_custom_model(assistant.model.fingerprint, allowed=False)
    )


@pytest.mark.parametrize(
    ("scores", "sampling"),
    [
        ([0.0] * 30, Sampling()),
        ([1.0, 1.1, 0.9, 1.1, -3.0, 1.05], Sampling()),
        ([1.0, 3.0, 2.5, 0.0, 2.5], Sampling(temperature=0.7, top_p=0.9, top_k=2)),
        ([900.0, 899.5, 0.0], Sampling(temperature=1.0, top_p=1.0)),
    ],
)
def test_sample_frequencies_match_nucleus_probabilities(scores, sampling):
    n = 40_000
    counts = Counter(
        sample_from_scores(
            np.tile(scores, (n, 1)), uniform_draws(np.arange(n), 3), sampling
        ).tolist()
    )
    expected = by_hand.nucleus_probabilities(
        scores, sampling.temperature, sampling.top_p, sampling.top_k
    )
    assert {token: count / n for token, count in counts.items()} == pytest.approx(
        expected, abs=0.01
    )


@pytest.mark.parametrize(
    "setting", [{"temperature": 0}, {"top_p": 1.5}, {"top_k": 0}, {"max_new_tokens": 0}]
)
def test_rejects_invalid_sampling_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Sampling(**setting)


def test_requests_are_answered_or_rejected(spark, data_dir, store):
    reference = by_hand.ReferenceModel(data_dir)
    requests = {
        row["request_id"]: row for row in read_table_rows(data_dir, "prompt_requests")
    }
    answers = index_by_key(
        collect_rows(generation.answer_prompts(spark, data_dir, store.folder)),
        "request_id",
    )
    reasons = dict(
        store.read(answer.REJECTED_REQUESTS).select("request_id", "reason").collect()
    )
    assert answers.keys() == requests.keys()
    for request_id, row in answers.items():
        prompt = requests[request_id]["prompt"]
        limit = requests[request_id]["max_new_tokens"]
        limit = 256 if limit is None else limit
        if prompt is None or limit < 1:
            assert list(row.values()) == [request_id, "rejected", None, None, None]
            assert reasons[request_id] == (
                "null_prompt" if prompt is None else "limit_below_one"
            )
        else:
            assert row["status"] == "answered"
            assert row["prompt_tokens"] == len(
                reference.encode(by_hand.format_prompt(prompt))
            )
            reference.assert_possible_answer(
                prompt, row["new_ids"], row["response"], limit
            )


def test_duplicate_prompts_are_sampled_independently(spark, inputs):
    requests = spark.range(41).withColumn("prompt", when(col("id") > 0, "the cat"))
    answers = generate(
        requests, inputs.assistant(sampling=Sampling(temperature=1.0)), "prompt", ["id"]
    )
    assert answers.where("id = 0").first() == (0, None, None, None, None, None)
    assert answers.select("new_ids").distinct().count() > 30


def test_generate_preserves_input_columns(spark, inputs):
    df = spark.createDataFrame([("the cat", 7)], "text string, messages int")
    answers = generate(df, inputs.assistant(), "text", ["text"])
    assert answers.columns == [
        "text",
        "messages",
        "prompt_tokens",
        "new_ids",
        "response",
        "finish_reason",
    ]
    assert answers.first()[:2] == ("the cat", 7)


def test_resumed_generation_matches_uninterrupted_run(inputs, store):
    requests = inputs.table("prompt_requests")
    assistant = inputs.assistant()
    uninterrupted_store = store.child("at-once")
    answer.answer_requests(requests, assistant, uninterrupted_store)
    expected = collect_rows(answer.read_answered_requests(uninterrupted_store))

    with stop_after_writing("answers", times=2):
        answer.answer_requests(requests, assistant, store, rows_per_task=1)
    assert 0 < answer.read_answered_requests(store).count() < len(expected)
    answer.answer_requests(requests.repartition(5), assistant, store)
    answer.answer_requests(requests, with_generation_forbidden(assistant), store)
    assert_same_rows(collect_rows(answer.read_answered_requests(store)), expected)


def test_rerun_rejects_changed_assistant_or_requests(spark, awkward_dir, inputs, store):
    requests = inputs.table("prompt_requests")
    assistant = inputs.assistant()
    answer.answer_requests(requests, assistant, store)
    with pytest.raises(ValueError, match="different assistant"):
        generation.answer_prompts(spark, awkward_dir, store.folder, model="base")
    overrides = {
        "tokenizer": VocabularyTokenizer(awkward.TOKENS[::-1], awkward.SPECIAL_TOKENS),
        "sampling": Sampling(seed=1),
        "system_prompt": "another",
        "template": inputs.template("headers_dated"),
    }
    for name, value in overrides.items():
        with pytest.raises(ValueError, match="different assistant"):
            answer.answer_requests(requests, replace(assistant, **{name: value}), store)
    modified_requests = requests.withColumn(
        "prompt", expr("if(request_id = 3, 'new', prompt)")
    )
    with pytest.raises(PySparkException, match="different row of request_id 3;"):
        answer.answer_requests(modified_requests, assistant, store)


def test_custom_model_supports_generation_and_validation_loss(spark, inputs):
    assistant = Assistant(
        make_custom_model(),
        inputs.tokenizer(),
        Sampling(max_new_tokens=2),
        system_prompt="S",
    )
    answers = generate(
        spark.range(7).withColumn("q", lit("q")), assistant, "q", ["id"]
    ).drop("id", "q")
    bos_id = inputs.tokenizer().token_id("<|begin_of_text|>")
    assert answers.distinct().collect() == [(20, [bos_id] * 2, "", "length")]

    rows = [([6, 6, 6], [6, 6, 6]), ([9] + [2] * 8, [-100] + [2] * 8), ([9], [-100])]
    examples = spark.createDataFrame(rows, "input_ids array<int>, labels array<int>")
    assert validation_loss(examples, {"own": make_custom_model()}).collect() == [
        ("own", 3, 10, 14.0, 1.4)
    ]


def test_decoding_sweep_applies_each_sampling_setting(spark, awkward_dir):
    reference = by_hand.ReferenceModel(awkward_dir)
    pairs = reference.pairs("test")
    settings = {"default": (0.1, 0.8), "wide": (0.1, 0.9), "warm": (0.7, 0.8)}
    rows = index_by_key(
        collect_rows(generation.decoding_sweep(spark, awkward_dir)),
        "setting",
        "example_id",
    )
    assert rows.keys() == {
        (name, example_id) for name in settings for example_id in pairs
    }
    for (name, example_id), row in rows.items():
        assert (row["temperature"], row["top_p"]) == settings[name]
        question = pairs[example_id]["instruction"]
        reference.assert_possible_answer(
            question, row["new_ids"], row["prediction"], 256, *settings[name]
        )
        word_lists = by_hand.ascii_words(row["prediction"]), by_hand.ascii_words(
            pairs[example_id]["output"]
        )
        assert row["rougeL"] == 2 * by_hand.lcs_length(*word_lists) / max(
            sum(map(len, word_lists)), 1
        )


def test_generates_only_missing_predictions(awkward_dir, inputs, store):
    reference = by_hand.ReferenceModel(awkward_dir)
    gold = inputs.gold()
    predictions = inputs.table("run_predictions")
    assistant = inputs.assistant()
    completed = collect_rows(
        answer.complete_predictions(
            gold, predictions, assistant, store.child("at-once")
        )
    )
    aligned = index_by_key(
        run_sql(awkward_dir, scoring_sql.ALIGNED_PREDICTIONS).to_pylist(),
        "run_id",
        "example_id",
    )
    assert index_by_key(completed, "run_id", "example_id").keys() == aligned.keys()
    for row in completed:
        saved = aligned[row["run_id"], row["example_id"]]
        if saved["missing"]:
            assert (row["origin"], row["prediction_id"]) == ("new", None)
            question = reference.pairs("test")[row["example_id"]]["instruction"]
            reference.assert_possible_answer(
                question, row["new_ids"], row["prediction"]
            )
        else:
            assert list(row.values())[2:] == [
                "saved",
                saved["prediction_id"],
                None,
                saved["prediction"],
            ]

    with stop_after_writing("predictions", times=2):
        answer.complete_predictions(gold, predictions, assistant, store)
    answer.complete_predictions(gold, predictions, assistant, store)
    assert_same_rows(
        collect_rows(
            answer.complete_predictions(
                gold, predictions, with_generation_forbidden(assistant), store
            )
        ),
        completed,
    )


def test_new_attempts_or_model_change_overwrite_completed_predictions(inputs, store):
    gold = inputs.gold()
    predictions = inputs.table("run_predictions")
    assistant = inputs.assistant()
    earlier_df = predictions.where("prediction_id % 2 = 0")
    answer.complete_predictions(
        gold,
        earlier_df.union(earlier_df.withColumn("run_id", lit(500))),
        assistant,
        store,
    )
    for i, current_assistant in enumerate([assistant, inputs.assistant("base")]):
        fresh = answer.complete_predictions(
            gold, predictions, current_assistant, store.child(f"fresh-{i}")
        )
        assert_same_rows(
            collect_rows(
                answer.complete_predictions(gold, predictions, current_assistant, store)
            ),
            collect_rows(fresh),
        )


def test_evaluation_metrics_match_generated_answers(spark, data_dir, store, tmp_path):
    reference = by_hand.ReferenceModel(data_dir)
    pairs = reference.pairs("test")
    result = generation.evaluate_model(spark, data_dir, store.folder, n_examples=30)
    rows = collect_rows(result)
    assert sorted(row["example_id"] for row in rows) == sorted(pairs)[:30]

    result.write.parquet(str(tmp_path / "rows"))
    predictions_sql = f"SELECT 0 AS run_id, example_id, prediction, reference FROM '{tmp_path}/rows/*.parquet'"
    metrics_sql = scoring_sql.aggregate_per_run(
        scoring_sql.ALL_METRICS, scoring_sql.SCORED_PAIRS, predictions_sql
    )
    (expected,) = run_sql(data_dir, metrics_sql).select(METRICS).to_pylist()
    for row in rows:
        pair = pairs[row["example_id"]]
        reference.assert_possible_answer(
            pair["instruction"], row["new_ids"], row["prediction"]
        )
        assert row["reference"] == pair["output"]
        assert {name: row[name] for name in METRICS} == pytest.approx(
            expected, abs=1e-12
        )

    (scorecard_path,) = Path(store.folder).glob("scorecards/*/*.json")
    for path in (scorecard_path, Path(store.folder, "results.json")):
        assert list(json.loads(path.read_text("utf-8")).items()) == [
            (name, rows[0][name]) for name in METRICS
        ]
    (chart_path,) = Path(store.folder).glob("chart/*/*.json")
    bars = [json.loads(line) for line in chart_path.read_text("utf-8").splitlines()]
    assert [(bar["metric"], bar["label"]) for bar in bars] == [
        (name, f"{rows[0][name]:.4f}") for name in METRICS
    ]


def test_saved_answers_are_reused_only_for_the_same_assistant(inputs, store):
    gold = inputs.gold()
    assistant = inputs.assistant()
    encoder = inputs.encoder()
    with stop_after_writing("scorecards"):
        evaluate.evaluate_model(gold, assistant, encoder, store)
    tuned_rows = evaluate.evaluate_model(
        gold, with_generation_forbidden(assistant), encoder, store
    ).collect()
    base_rows = evaluate.evaluate_model(
        gold, inputs.assistant("base"), encoder, store
    ).collect()
    assert len(tuned_rows) == len(base_rows) == gold.count()
    assert (
        json.loads(Path(store.folder, "results.json").read_text())["bertscore_f1"]
        == base_rows[0].bertscore_f1
    )
    assert {row.prediction for row in tuned_rows} != {
        row.prediction for row in base_rows
    }
