"""Fine-tuning jobs: train a LoRA adapter on answer tokens, with checkpointing, and save it."""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tuneprep.functions.batches import Ragged
from tuneprep.jobs.prepare import read_prepared_packs
from tuneprep.models.adapter import Adapter
from tuneprep.models.language import TableModel
from tuneprep.models.tokenizers import Tokenizer
from tuneprep.operators.dataset import select_complete_pairs, select_split
from tuneprep.operators.generation import validation_loss
from tuneprep.operators.packing import unpack
from tuneprep.operators.relational import content_digest
from tuneprep.operators.tokens import training_examples
from tuneprep.operators.training import (
    compute_adapter_gradients,
    shard_transition_sums,
    transition_sums,
)
from tuneprep.runtime import collect_bounded, materialize, spread
from tuneprep.settings import (
    ADAPTER_ALPHA,
    DEFAULT_TEMPLATE,
    MAX_LENGTH,
    SEED,
    SYSTEM_PROMPT,
    TRAIN,
    VALIDATION,
    ChatTemplate,
    require_positive,
)
from tuneprep.sources.adapters import ADAPTER, WEIGHT_COLUMNS, save_adapter
from tuneprep.sources.models import (
    MAX_VOCABULARY,
    sort_by_token,
    load_tokenizer,
    to_matrix,
)
from tuneprep.sources.sinks import read_chat_format
from tuneprep.sources.store import Store, Table

logger = logging.getLogger(__name__)

CHECKPOINT = Table(
    "state",
    WEIGHT_COLUMNS + ", step int, momentum array<double>, variance array<double>",
    whole=True,
)
TRAINING_LOG = Table(
    "log", "step int, train_loss double, validation_loss double", format="json"
)


@dataclass(frozen=True)
class FinetuneConfig:
    """LoRA and AdamW hyperparameters, and example formatting settings.

    Training is full-batch, so a few steps with a high, linearly decaying learning rate are enough.
    """

    rank: int = 16
    alpha: float = ADAPTER_ALPHA
    steps: int = 8
    checkpoint_every: int = 4
    learning_rate: float = 0.2
    weight_decay: float = 0.01
    betas: tuple[float, float] = (0.7, 0.99)
    epsilon: float = 1e-5
    seed: int = SEED
    system_prompt: str = SYSTEM_PROMPT
    max_length: int = MAX_LENGTH

    def __post_init__(self) -> None:
        require_positive(
            rank=self.rank, steps=self.steps, checkpoint_every=self.checkpoint_every
        )


DEFAULT_FINETUNE_CONFIG = FinetuneConfig()


@dataclass(frozen=True)
class _OptimizerState:
    """Optimizer state after ``step`` steps. Each array row concatenates a token's ``lora_a`` and ``lora_b`` values."""

    step: int
    weights: np.ndarray
    momentum: np.ndarray
    variance: np.ndarray

    @classmethod
    def initial(cls, size: int, recipe: FinetuneConfig) -> _OptimizerState:
        lora_a = np.random.default_rng(recipe.seed).normal(
            0, recipe.rank**-0.5, (size, recipe.rank)
        )
        weights = np.hstack([lora_a, np.zeros_like(lora_a)])
        return cls(0, weights, np.zeros_like(weights), np.zeros_like(weights))

    @classmethod
    def load(cls, checkpoint: DataFrame) -> _OptimizerState:
        rows = _collect_token_rows(checkpoint, "the checkpoint")
        weights = np.hstack([to_matrix(rows["lora_a"]), to_matrix(rows["lora_b"])])
        return cls(
            rows["step"][0].as_py(),
            weights,
            to_matrix(rows["momentum"]),
            to_matrix(rows["variance"]),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        lora_a, lora_b = np.hsplit(self.weights, 2)
        arrays = {
            "lora_a": lora_a,
            "lora_b": lora_b,
            "momentum": self.momentum,
            "variance": self.variance,
        }
        columns = {
            name: Ragged.from_matrix(values).to_arrow()
            for name, values in arrays.items()
        }
        df = spark.createDataFrame(
            pa.table({"token_no": np.arange(len(lora_a)), **columns})
        )
        return df.withColumn("step", lit(self.step))

    def adapter(self, recipe: FinetuneConfig) -> Adapter:
        return Adapter(
            *map(np.ascontiguousarray, np.hsplit(self.weights, 2)), recipe.alpha
        )

    def advanced(self, gradient: np.ndarray, recipe: FinetuneConfig) -> _OptimizerState:
        step, (beta_1, beta_2) = self.step + 1, recipe.betas
        momentum = beta_1 * self.momentum + (1 - beta_1) * gradient
        variance = beta_2 * self.variance + (1 - beta_2) * gradient**2
        direction = (
            momentum
            / (1 - beta_1**step)
            / (np.sqrt(variance / (1 - beta_2**step)) + recipe.epsilon)
        )
        learning_rate = recipe.learning_rate * (1 - self.step / recipe.steps)
        weights = self.weights - learning_rate * (
            direction + recipe.weight_decay * self.weights
        )
        return _OptimizerState(step, weights, momentum, variance)


def _collect_token_rows(df: DataFrame, label: str) -> pa.Table:
    return sort_by_token(
        collect_bounded(df.drop("loss_before", "loss_after"), MAX_VOCABULARY, label),
        "token_no",
        label,
    )


def get_checkpoint_store(
    store: Store,
    pairs: DataFrame,
    tokenizer: Tokenizer,
    base: TableModel,
    recipe: FinetuneConfig = DEFAULT_FINETUNE_CONFIG,
    template: ChatTemplate = DEFAULT_TEMPLATE,
) -> Store:
    """Return the store for ``CHECKPOINT`` and ``TRAINING_LOG``, keyed by a hash of all training inputs and settings."""
    input_pairs = select_complete_pairs(pairs, TRAIN, VALIDATION).select(
        "split", "instruction", "output"
    )
    return _get_hashed_checkpoint_store(
        store,
        content_digest(input_pairs),
        tokenizer.fingerprint,
        base.fingerprint,
        recipe,
        template,
    )


def _get_hashed_checkpoint_store(store: Store, *key_parts: object) -> Store:
    return store.child(
        "checkpoints/" + hashlib.sha256(repr(key_parts).encode()).hexdigest()[:16]
    )


def finetune_adapter(
    pairs: DataFrame,
    vocabulary: DataFrame,
    base: TableModel,
    store: Store,
    recipe: FinetuneConfig = DEFAULT_FINETUNE_CONFIG,
    template: ChatTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Train on the train split's answers, save the adapter with its vocabulary and chat format, and return it.

    Validation pairs are used only for scoring at each checkpoint. Training resumes from a checkpoint only if the pairs,
    vocabulary, base model and all settings are unchanged; otherwise it starts from scratch.
    """
    tokenizer = load_tokenizer(vocabulary)
    checkpoints = get_checkpoint_store(store, pairs, tokenizer, base, recipe, template)
    train, validation = (
        spread(select_complete_pairs(pairs, split), "example_id").transform(
            training_examples,
            tokenizer,
            recipe.system_prompt,
            template,
            recipe.max_length,
        )
        for split in (TRAIN, VALIDATION)
    )
    _train(train, validation, base, checkpoints, recipe)
    save_adapter(
        store,
        checkpoints.read(CHECKPOINT),
        vocabulary,
        base,
        recipe.system_prompt,
        template,
    )
    return store.read(ADAPTER).drop("base_fingerprint")


def finetune_on_packs(
    dataset_store: Store,
    vocabulary: DataFrame,
    base: TableModel,
    store: Store,
    recipe: FinetuneConfig = DEFAULT_FINETUNE_CONFIG,
) -> DataFrame:
    """Like ``finetune_adapter``, but train on the packs in ``dataset_store`` to avoid tokenizing again.

    Each sequence in a pack is processed independently, as if attention were masked at sequence boundaries. The adapter
    is saved with the dataset's system prompt and template.
    """
    packs = read_prepared_packs(dataset_store, load_tokenizer(vocabulary))
    checkpoints = _get_hashed_checkpoint_store(
        store, content_digest(packs.drop("position_ids")), base.fingerprint, recipe
    )
    _train(
        *(unpack(select_split(packs, split)) for split in (TRAIN, VALIDATION)),
        base,
        checkpoints,
        recipe,
    )
    save_adapter(
        store,
        checkpoints.read(CHECKPOINT),
        vocabulary,
        base,
        *read_chat_format(dataset_store),
    )
    return store.read(ADAPTER).drop("base_fingerprint")


def _train(
    train: DataFrame,
    validation: DataFrame,
    base: TableModel,
    checkpoints: Store,
    recipe: FinetuneConfig,
) -> None:
    """Run the training loop, resuming from the latest checkpoint if any. The final step is always checkpointed."""
    checkpoint_paths = checkpoints.paths(CHECKPOINT)
    state = (
        _OptimizerState.load(checkpoints.read(CHECKPOINT))
        if checkpoint_paths
        else _OptimizerState.initial(base.size, recipe)
    )
    if state.step >= recipe.steps:
        return
    validation = materialize(validation.select("input_ids", "labels"))
    shards = shard_transition_sums(transition_sums(train, base), base.size)
    train_losses, val_losses = {}, {}
    while state.step < recipe.steps:
        state, loss = _train_step(shards, state, recipe)
        train_losses[state.step] = loss
        logger.info("step %d of %d: training loss %.4f", state.step, recipe.steps, loss)
        if state.step % recipe.checkpoint_every == 0 or state.step == recipe.steps:
            models = {"loss_after": base.with_adapter(state.adapter(recipe))}
            if not val_losses:
                models["loss_before"] = base
            val_losses.update(
                validation_loss(validation, models)
                .select("model_name", "mean_loss")
                .collect()
            )
            _save_checkpoint(checkpoints, state, train_losses, val_losses, recipe)
            train_losses = {}


def _train_step(
    shards: DataFrame, state: _OptimizerState, recipe: FinetuneConfig
) -> tuple[_OptimizerState, float]:
    """The next state, and the bound on the mean training loss that the step started from."""
    sums = _collect_token_rows(
        compute_adapter_gradients(shards, state.adapter(recipe)), "the gradient"
    )
    n_targets = max(sums["n_targets"].to_numpy().sum(), 1)
    loss = float(sums["loss_sum"].to_numpy().sum() / n_targets)
    return state.advanced(to_matrix(sums["gradient"]) / n_targets, recipe), loss


def _save_checkpoint(
    checkpoints: Store,
    state: _OptimizerState,
    train_losses: dict[int, float],
    val_losses: dict[str, float],
    recipe: FinetuneConfig,
) -> None:
    logger.info(
        "step %d: validation loss %s, down from %s",
        state.step,
        val_losses["loss_after"],
        val_losses["loss_before"],
    )

    metadata_cols = {
        name: lit(value).cast("double")
        for name, value in {"alpha": recipe.alpha, **val_losses}.items()
    }
    steps = pa.table(
        {
            "step": pa.array(list(train_losses), pa.int32()),
            "train_loss": list(train_losses.values()),
        }
    )
    log = checkpoints.spark.createDataFrame(steps).withColumn(
        "validation_loss", when(col("step") == state.step, metadata_cols["loss_after"])
    )
    with checkpoints.commit() as commit:
        commit.write(
            CHECKPOINT,
            state.to_frame(checkpoints.spark).withColumns(metadata_cols).coalesce(1),
        )
        commit.write(TRAINING_LOG, log.coalesce(1))
