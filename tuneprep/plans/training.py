"""Plans for preparing training data and fine-tuning models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import least, lit

from tuneprep.jobs import curate, experiment, feeds, finetune, prepare
from tuneprep.models.language import LanguageModel
from tuneprep.operators import (
    balancing,
    curation,
    generation,
    leakage,
    lengths,
    ordering,
    packing,
    spikes,
)
from tuneprep.operators.chat import with_training_messages
from tuneprep.operators.dataset import select_complete_pairs
from tuneprep.plans.inputs import (
    BASE_MODEL,
    DATED_TEMPLATE,
    InputTables,
    get_output_store,
)
from tuneprep.runtime import materialize
from tuneprep.settings import (
    DEFAULT_SCHEDULE,
    LEARNING_RATE,
    MAX_LENGTH,
    SEED,
    SYSTEM_PROMPT,
    TRAIN,
    VALIDATION,
    WARMUP_STEPS,
    TrainingSchedule,
)
from tuneprep.sources.store import Store

_PACKED_EXAMPLE_COLUMNS = (
    "example_id",
    "split",
    "pack_position",
    "pack_offset",
    "input_ids",
    "labels",
    "position_ids",
)


def prepare_training_set(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_length: int = MAX_LENGTH,
    seed: int = SEED,
    system_prompt: str = SYSTEM_PROMPT,
    template: str | None = None,
    drop_leaks: bool = False,
) -> DataFrame:
    """Write the labelled, truncated, packed and shuffled training set, and return each example's pack location.

    If ``drop_leaks`` is set, only the pairs retained by ``clean_splits`` are used.
    """
    inputs = InputTables(spark, data_dir, checked=True)
    store = get_output_store(spark, output, "training-set")
    pairs = inputs.table("qa_pairs")
    chat_template = inputs.template(template)
    if drop_leaks:
        pairs = leakage.drop_leaked_pairs(pairs)
    packs = prepare.prepare_training_set(
        pairs,
        inputs.tokenizer(),
        store,
        system_prompt,
        chat_template,
        max_length,
        seed=seed,
    )
    return packing.unpack(packs).select(*_PACKED_EXAMPLE_COLUMNS)


def prepare_uncut_training_set(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_length: int = MAX_LENGTH,
    seed: int = SEED,
    system_prompt: str = SYSTEM_PROMPT,
    template: str | None = None,
) -> DataFrame:
    """Write a training set with long answers chunked instead of truncated, and return each chunk's pack location."""
    inputs = InputTables(spark, data_dir, checked=True)
    store = get_output_store(spark, output, "training-set")
    format_args = system_prompt, inputs.template(template), max_length
    packs = prepare.prepare_uncut_training_set(
        inputs.table("qa_pairs"), inputs.tokenizer(), store, *format_args, seed
    )
    return packing.unpack(packs).select(*_PACKED_EXAMPLE_COLUMNS)


def curate_training_set(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_runs: int = curation.MIN_RUNS,
    rule: spikes.SpikeRule = spikes.DEFAULT_SPIKE_RULE,
    max_length: int = MAX_LENGTH,
    seed: int = SEED,
    system_prompt: str = SYSTEM_PROMPT,
    template: str | None = None,
) -> DataFrame:
    """Write a curated, untruncated training set and return each pair's outcome.

    Leaked pairs and pairs that caused loss spikes in several runs are excluded.
    """
    inputs = InputTables(spark, data_dir, checked=True)
    store = get_output_store(spark, output, "training-set")
    pairs = inputs.table("qa_pairs")
    format_args = (system_prompt, inputs.template(template), max_length)
    rejected = curation.find_rejected_examples(
        pairs, spikes.find_loss_spikes(inputs.table("loss_records"), rule), min_runs
    )
    curate.curate_training_set(
        pairs, rejected, inputs.tokenizer(), store, *format_args, seed
    )
    return curate.read_pair_outcomes(store)


def prepare_from_dataset_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_length: int = MAX_LENGTH,
    seed: int = SEED,
    system_prompt: str = SYSTEM_PROMPT,
    template: str = DATED_TEMPLATE,
) -> DataFrame:
    """Write a training set in the given chat format from raw dataset lines, and return each line's outcome."""
    inputs = InputTables(spark, data_dir, checked=True)
    store = get_output_store(spark, output, "training-set")
    lines = inputs.table("dataset_lines")
    chat_template = inputs.template(template)
    prepare.prepare_from_lines(
        lines, inputs.tokenizer(), store, system_prompt, chat_template, max_length, seed
    )
    return prepare.read_prepared_lines(store)


def pack_whole_examples(
    spark: SparkSession, data_dir: str, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Bin-pack the train and validation examples into a near-minimal number of rows without splitting any."""
    examples = InputTables(spark, data_dir).examples(
        TRAIN, VALIDATION, max_length=max_length
    )
    return packing.pack_sequences(examples, max_length, "best_fit")


def pack_concat(
    spark: SparkSession, data_dir: str, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Pack the train and validation examples by concatenation to avoid wasting capacity."""
    examples = InputTables(spark, data_dir).examples(
        TRAIN, VALIDATION, max_length=max_length
    )
    return packing.pack_sequences(examples, max_length, "concat")


def epoch_order(
    spark: SparkSession, data_dir: str, epochs: int = 3, seed: int = SEED
) -> DataFrame:
    """Assign every training example a reproducible shuffled position in each epoch."""
    example_ids = materialize(
        select_complete_pairs(
            InputTables(spark, data_dir).table("qa_pairs"), TRAIN
        ).select("example_id")
    )
    return ordering.epoch_order(example_ids, epochs, seed).select(
        "epoch", "example_id", "position"
    )


def assign_batches(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign the first epoch's examples to micro-batches, optimiser steps and checkpoint intervals."""
    batched = ordering.assign_batches(epoch_order(spark, data_dir, epochs=1, seed=seed))
    return batched.select(
        "position", "example_id", "micro_batch", "step", "checkpoint_interval"
    )


def balance_step_ranks(
    spark: SparkSession,
    data_dir: str,
    devices: int = balancing.DEVICES,
    max_length: int = MAX_LENGTH,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
    seed: int = SEED,
) -> DataFrame:
    """Assign the first epoch's examples to device ranks, balancing token counts within each step."""
    inputs = InputTables(spark, data_dir)
    with_lengths = lengths.with_token_lengths(
        with_training_messages(inputs.pairs(TRAIN)), inputs.tokenizer()
    )
    token_counts = materialize(
        with_lengths.select(
            "example_id", least("n_tokens", lit(max_length)).alias("n_tokens")
        )
    )
    balanced = balancing.balance_ranks(
        ordering.epoch_order(token_counts, seed=seed).drop("epoch"), devices, schedule
    )
    return balanced.select("example_id", "position", "step", "rank", "n_tokens")


def step_load_report(
    spark: SparkSession,
    data_dir: str,
    devices: int = balancing.DEVICES,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Compare per-step device load under balanced and round-robin assignment."""
    return balancing.summarize_step_loads(
        balance_step_ranks(spark, data_dir, devices, schedule=schedule), devices
    )


def write_rank_feeds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    devices: int = balancing.DEVICES,
    epoch: int = 0,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
    max_length: int = MAX_LENGTH,
    seed: int = SEED,
    system_prompt: str = SYSTEM_PROMPT,
    template: str | None = None,
) -> DataFrame:
    """Write an epoch as one feed per device, with load-balanced steps and micro-batches that minimise padding."""
    inputs = InputTables(spark, data_dir, checked=True)
    store = get_output_store(spark, output, "feeds")
    pairs = inputs.table("qa_pairs")
    format_args = (system_prompt, inputs.template(template), max_length)
    return feeds.write_rank_feeds(
        pairs, inputs.tokenizer(), store, devices, epoch, schedule, *format_args, seed
    )


def packed_step_plan(
    spark: SparkSession,
    data_dir: str,
    max_length: int = MAX_LENGTH,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
    seed: int = SEED,
    learning_rate: float = LEARNING_RATE,
    warmup_steps: int = WARMUP_STEPS,
) -> DataFrame:
    """Summarise the training data and learning rate of each optimiser step in a packed epoch."""
    examples = InputTables(spark, data_dir).examples(TRAIN, max_length=max_length)
    steps = packing.summarize_steps(
        packing.compute_pack_layout(packing.with_token_counts(examples), max_length),
        schedule,
        seed,
    )
    return ordering.with_learning_rate(materialize(steps), learning_rate, warmup_steps)


def resume_training_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stopped_in: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Write the rest of the epoch for a run interrupted during step ``stopped_in`` (default: the last step)."""
    pairs = InputTables(spark, data_dir, checked=True).table("qa_pairs")
    feed = prepare.resume_training_feed(
        pairs, get_output_store(spark, output, "feed"), stopped_in, seed=seed
    )
    return feed.drop("instruction", "output")


def resume_packed_epoch(
    spark: SparkSession,
    training_set: str,
    stopped_in: int,
    output: str | None = None,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Write the remaining packs of a prepared ``training_set`` for a run interrupted during step ``stopped_in``."""
    store = get_output_store(spark, output, "packed-feed")
    feed = prepare.resume_packed_epoch(
        Store(spark, training_set), store, stopped_in, schedule
    )
    return feed.select(
        "pack_position",
        *(name for name in feed.columns if name not in ("pack_position", "split")),
    )


def finetune_adapter(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = BASE_MODEL,
    recipe: finetune.FinetuneConfig = finetune.DEFAULT_FINETUNE_CONFIG,
    template: str | None = None,
) -> DataFrame:
    """Train a LoRA adapter for a frozen model on the answer tokens, then validate and save it."""
    inputs = InputTables(spark, data_dir, checked=True)
    pairs = inputs.table("qa_pairs")
    vocabulary = inputs.table("token_vocab")
    store = get_output_store(spark, output, "adapter")
    chat_template = inputs.template(template)
    return finetune.finetune_adapter(
        pairs, vocabulary, inputs.model(model), store, recipe, chat_template
    ).drop("alpha")


def finetune_on_training_set(
    spark: SparkSession,
    data_dir: str,
    training_set: str,
    output: str | None = None,
    model: str = BASE_MODEL,
    recipe: finetune.FinetuneConfig = finetune.DEFAULT_FINETUNE_CONFIG,
) -> DataFrame:
    """Train an adapter on the packs of a prepared ``training_set``, and save it with that set's chat format."""
    inputs = InputTables(spark, data_dir, checked=True)
    store = get_output_store(spark, output, "adapter")
    training_store = Store(spark, training_set)
    vocabulary = inputs.table("token_vocab")
    return finetune.finetune_on_packs(
        training_store, vocabulary, inputs.model(model), store, recipe
    ).drop("alpha")


def dataset_files_to_scorecard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = BASE_MODEL,
    recipe: finetune.FinetuneConfig = finetune.DEFAULT_FINETUNE_CONFIG,
    template: str = DATED_TEMPLATE,
) -> DataFrame:
    """Build a scorecard from raw dataset lines: prepare the data, train on its packs and evaluate on its test split.

    The system prompt comes from ``recipe``. The result contains the saved weights, the answers and all metrics.
    """
    inputs = InputTables(spark, data_dir, checked=True)
    store = get_output_store(spark, output, "experiment")
    sources = (
        inputs.table("dataset_lines"),
        inputs.table("token_vocab"),
        inputs.model(model),
        inputs.encoder(),
    )
    return experiment.run_experiment(*sources, store, inputs.template(template), recipe)


def validation_loss(
    spark: SparkSession,
    data_dir: str,
    models: Mapping[str, LanguageModel] | None = None,
) -> DataFrame:
    """Compute each model's mean validation loss over answer tokens, using the stored models by default."""
    inputs = InputTables(spark, data_dir)
    return generation.validation_loss(
        inputs.examples(VALIDATION), models or inputs.models()
    )
