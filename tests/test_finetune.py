"""Test LoRA fine-tuning: answer-only loss, loss reporting, checkpoint recovery and inference from a saved adapter."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, reverse

from tests import awkward, by_hand
from tests.awkward import TOKENS
from tests.helpers import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    stop_after_writing,
    read_table_rows,
)
from tuneprep.jobs import answer, finetune
from tuneprep.models.adapter import Adapter
from tuneprep.models.language import Assistant
from tuneprep.operators.generation import generate
from tuneprep.operators.metrics import METRICS
from tuneprep.operators.ordering import head
from tuneprep.operators.training import (
    compute_adapter_gradients,
    shard_transition_sums,
    transition_sums,
)
from tuneprep.plans import generation, streams, training
from tuneprep.plans.inputs import InputTables
from tuneprep.settings import GREEDY, SYSTEM_PROMPT, Sampling
from tuneprep.sources.adapters import VOCABULARY

SHORT_CONFIG = finetune.FinetuneConfig(rank=4, steps=3, checkpoint_every=2, alpha=8.0)


def mean_loss(reference, split, lora_a, lora_b):
    losses = []
    for pair in reference.pairs(split).values():
        ids, labels = reference.example(pair)
        for pos, label in enumerate(labels):
            if label != -100:
                logits = np.array(reference.scores("base", ids[:pos])) + 2 * (
                    lora_b @ lora_a[ids[pos - 1]]
                )
                losses.append(np.log(np.exp(logits).sum()) - logits[label])
    return np.mean(losses)


def extract_lora_weights(adapter_df):
    rows = sorted(adapter_df.collect())
    return np.array([row.lora_a for row in rows]), np.array(
        [row.lora_b for row in rows]
    )


def random_weights(seed):
    return np.random.default_rng(seed).normal(0, 0.4, (2, len(TOKENS), 4))


def test_adapter_reduces_validation_loss_and_reports_correct_metrics(
    spark, data_dir, store
):
    reference = by_hand.ReferenceModel(data_dir)
    adapter_df = training.finetune_adapter(spark, data_dir, store.folder)
    lora_a, lora_b = extract_lora_weights(adapter_df)
    assert lora_a.shape == lora_b.shape == (len(reference.ids), 16)
    assert store.read(VOCABULARY).count() == len(reference.ids)

    ((loss_before, loss_after),) = (
        adapter_df.select("loss_before", "loss_after").distinct().collect()
    )
    assert loss_before == pytest.approx(
        mean_loss(reference, "validation", lora_a, 0 * lora_b), rel=1e-10
    )
    assert loss_after == pytest.approx(
        mean_loss(reference, "validation", lora_a, lora_b), rel=1e-10
    )
    assert loss_after < 0.8 * loss_before

    eval_store = store.child("evaluation")
    gold = reference.pairs("test")
    scorecards = index_by_key(
        collect_rows(
            generation.evaluate_adapter(
                spark, data_dir, eval_store.folder, store.folder
            )
        ),
        "model_name",
    )
    inputs = InputTables(spark, data_dir)
    models = {
        "base": (inputs.assistant("base"), 0),
        "base+adapter": (inputs.assistant(adapter_dir=store.folder), 1),
    }
    assert scorecards.keys() == models.keys()
    for name, (assistant, adapter_scale) in models.items():
        answers = (
            eval_store.child(f"answers/{assistant.fingerprint}")
            .read(answer.TEST_ANSWERS)
            .collect()
        )
        score_fn = partial(
            reference.adapted_scores, lora_a=lora_a, lora_b=adapter_scale * lora_b
        )
        for row in answers[:5]:
            prompt_ids = reference.encode(
                by_hand.format_prompt(gold[row.example_id]["instruction"])
            )
            reference.assert_drawn(prompt_ids, score_fn, row.new_ids, row.prediction)
        expected = reference.scorecard(
            [(row.prediction, gold[row.example_id]["output"]) for row in answers]
        )
        assert scorecards[name]["n_pairs"] == len(answers) == len(gold)
        assert [scorecards[name][metric] for metric in METRICS] == pytest.approx(
            expected, rel=1e-9
        )


def test_training_on_500_pairs_reduces_loss(spark, sample_dir, store):
    sample = InputTables(spark, sample_dir)
    pairs = (
        head(sample.pairs("train"), 500)
        .drop("position")
        .unionByName(sample.pairs("validation"))
    )
    row = finetune.finetune_adapter(
        pairs, sample.table("token_vocab"), sample.model("base"), store
    ).first()
    assert row.loss_after < 0.8 * row.loss_before


def test_training_loss_is_tight_upper_bound_with_correct_gradient(awkward_dir, inputs):
    reference = by_hand.ReferenceModel(awkward_dir)
    shards = shard_transition_sums(
        transition_sums(inputs.examples("train"), inputs.model("base")), len(TOKENS)
    )

    def compute_bound_and_gradient(weights):
        sums = (
            compute_adapter_gradients(shards, Adapter(*weights, alpha=8.0))
            .toArrow()
            .sort_by("token_no")
            .to_pydict()
        )
        gradient = np.stack(np.hsplit(np.array(sums["gradient"]), 2))
        return sum(sums["loss_sum"]) / sum(sums["n_targets"]), gradient / sum(
            sums["n_targets"]
        )

    weights = random_weights(1)
    delta = 1e-5 * random_weights(2)
    assert compute_bound_and_gradient(0 * weights)[0] == pytest.approx(
        mean_loss(reference, "train", *(0 * weights))
    )
    bound, gradient = compute_bound_and_gradient(weights)
    assert 0 <= bound - mean_loss(reference, "train", *weights) < 0.05
    finite_diff = (
        compute_bound_and_gradient(weights + delta)[0]
        - compute_bound_and_gradient(weights - delta)[0]
    ) / 2
    assert finite_diff == pytest.approx(np.vdot(gradient, delta), rel=1e-5)


def test_training_resumes_and_ignores_other_splits(inputs, store, caplog):
    pairs = inputs.table("qa_pairs")
    vocabulary = inputs.table("token_vocab")
    base = inputs.model("base")
    train_only = pairs.where(col("split") == "train")
    uninterrupted = finetune.finetune_adapter(
        train_only, vocabulary, base, store.child("at-once"), SHORT_CONFIG
    )
    assert uninterrupted.first().loss_after is None

    with stop_after_writing("state", times=2):
        finetune.finetune_adapter(pairs, vocabulary, base, store, SHORT_CONFIG)
    caplog.clear()
    with caplog.at_level("INFO", "tuneprep"):
        resumed = finetune.finetune_adapter(
            pairs, vocabulary, base, store, SHORT_CONFIG
        )
    assert [
        message[:11] for message in caplog.messages if "training loss" in message
    ] == ["step 3 of 3"]
    np.testing.assert_allclose(
        extract_lora_weights(resumed), extract_lora_weights(uninterrupted), atol=1e-9
    )

    checkpoints = finetune.get_checkpoint_store(
        store, pairs.repartition(3), inputs.tokenizer(), base, SHORT_CONFIG
    )
    log = sorted(checkpoints.read(finetune.TRAINING_LOG).collect())
    assert [(row.step, row.validation_loss is not None) for row in log] == [
        (1, False),
        (2, True),
        (3, True),
    ]
    assert log[0].train_loss > log[-1].train_loss


@pytest.mark.parametrize("changed", ["pairs", "vocabulary"])
def test_changed_inputs_trigger_retraining_in_same_store(inputs, store, changed):
    original = {
        "pairs": inputs.table("qa_pairs"),
        "vocabulary": inputs.table("token_vocab"),
    }
    modified = {
        "pairs": original["pairs"].withColumn("output", reverse("output")),
        "vocabulary": original["vocabulary"].withColumn(
            "token_no", len(TOKENS) - 1 - col("token_no")
        ),
    }
    train = partial(
        finetune.finetune_adapter,
        base=inputs.model("base"),
        recipe=replace(SHORT_CONFIG, steps=1),
        **original,
    )
    initial_row = train(store=store).first()
    retrained, fresh = (
        train(store=target, **{changed: modified[changed]})
        for target in (store, store.child("fresh"))
    )
    np.testing.assert_allclose(
        extract_lora_weights(retrained), extract_lora_weights(fresh), atol=1e-9
    )
    assert (
        retrained.first().loss_before
        == pytest.approx(fresh.first().loss_before)
        != initial_row.loss_before
    )


def test_all_inference_paths_use_adapter_vocabulary_and_prompt_format(
    spark, awkward_dir, folder_with, store
):
    reference = by_hand.ReferenceModel(awkward_dir)
    config = replace(SHORT_CONFIG, system_prompt=" the mat ")
    greedy_rows = collect_rows(
        generation.train_and_answer(
            spark, awkward_dir, store.folder, "base", config, "headers_dated"
        )
    )
    lora_a, lora_b = extract_lora_weights(store.read(finetune.ADAPTER))

    def assert_greedy(question, new_ids, text, limit=256):
        prompt_ids = reference.encode(
            by_hand.format_prompt(question.strip(), by_hand.PREAMBLE + "the mat")
        )
        score_fn = partial(reference.adapted_scores, lora_a=lora_a, lora_b=lora_b)
        reference.assert_drawn(prompt_ids, score_fn, new_ids, text, limit, top_k=1)

    gold = reference.pairs("test")
    assert index_by_key(greedy_rows, "example_id").keys() == gold.keys()
    for row in greedy_rows:
        assert_greedy(
            gold[row["example_id"]]["instruction"], row["new_ids"], row["response"]
        )
    scored = generation.evaluate_model(
        spark, awkward_dir, sampling=GREEDY, adapter_dir=store.folder
    )
    assert dict(scored.select("example_id", "new_ids").collect()) == {
        r["example_id"]: r["new_ids"] for r in greedy_rows
    }

    minimal_dir = folder_with(token_vocab=[], chat_templates=[], adapter_weights=[])
    requests = {
        request_id: (prompt, limit)
        for request_id, prompt, limit, _ in awkward.TABLES["prompt_requests"]
    }
    answers = generation.answer_from_adapter(
        spark, minimal_dir, adapter_dir=store.folder, sampling=GREEDY
    )
    for row in answers.where("status = 'answered'").collect():
        assert_greedy(
            requests[row.request_id][0],
            row.new_ids,
            row.response,
            requests[row.request_id][1] or 256,
        )

    input_glob = f"{minimal_dir}/prompt_requests*"
    output_dir = store.child("stream").folder
    streamed = streams.stream_answer_prompts(
        spark, minimal_dir, input_glob, output_dir, adapter_dir=store.folder
    )
    batch_rows = collect_rows(
        generation.answer_prompts(spark, minimal_dir, adapter_dir=store.folder)
    )
    assert_same_rows(collect_rows(streamed.drop("requested_at")), batch_rows)
    with pytest.raises(ValueError, match="different assistant"):
        streams.stream_answer_prompts(spark, awkward_dir, input_glob, output_dir)
    with pytest.raises(ValueError, match="none of the given models"):
        generation.generate_greedy(spark, minimal_dir, "tuned", store.folder)
    with pytest.raises(ValueError, match="no saved adapter"):
        generation.generate_greedy(spark, minimal_dir, adapter_dir=minimal_dir)


def test_provided_weights_are_packaged_and_used_for_sampling(spark, data_dir, store):
    reference = by_hand.ReferenceModel(data_dir)
    weights = InputTables(spark, data_dir).table("adapter_weights")
    lora_a, lora_b = extract_lora_weights(weights)
    requests = {
        row["request_id"]: row for row in read_table_rows(data_dir, "prompt_requests")
    }
    answers = index_by_key(
        collect_rows(generation.answer_from_adapter(spark, data_dir, store.folder)),
        "request_id",
    )
    assert answers.keys() == requests.keys()
    for request_id, row in sorted(answers.items())[:60]:
        prompt = requests[request_id]["prompt"]
        limit = requests[request_id]["max_new_tokens"]
        if prompt is None or (limit is not None and limit < 1):
            assert list(row.values()) == [request_id, "rejected", None, None, None]
            continue
        assert row["prompt_ids"] == reference.encode(
            by_hand.format_prompt(prompt.strip(), by_hand.PREAMBLE + SYSTEM_PROMPT)
        )
        score_fn = partial(reference.adapted_scores, lora_a=lora_a, lora_b=lora_b)
        reference.assert_drawn(
            row["prompt_ids"], score_fn, row["new_ids"], row["response"], limit or 256
        )
    with pytest.raises(ValueError, match="different assistant"):
        generation.answer_from_adapter(
            spark, data_dir, store.folder, sampling=Sampling(top_k=5)
        )


def test_greedy_decoding_with_adapter_takes_argmax_over_full_vocabulary(
    awkward_dir, inputs
):
    reference, (lora_a, lora_b) = by_hand.ReferenceModel(
        awkward_dir
    ), 2 * random_weights(3)
    model = inputs.model("base").with_adapter(Adapter(lora_a, lora_b, alpha=8.0))
    answers = generate(
        inputs.gold(),
        Assistant(model, inputs.tokenizer(), GREEDY),
        "instruction",
        ["example_id"],
    )
    for row in answers.collect():
        sequence = reference.encode(by_hand.format_prompt(row.instruction))
        for token in row.new_ids:
            assert token == np.argmax(
                reference.scores("base", sequence) + 2 * (lora_b @ lora_a[sequence[-1]])
            )
            sequence.append(token)
