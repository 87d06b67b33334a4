"""Write one epoch of examples, partitioned by device rank, for data-parallel training without sequence packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tuneprep.functions.sql import aliased_exprs
from tuneprep.models.tokenizers import Tokenizer
from tuneprep.operators.balancing import DEVICES, assign_micro_batches, balance_ranks
from tuneprep.operators.chat import with_training_messages
from tuneprep.operators.dataset import select_complete_pairs, project_pairs
from tuneprep.operators.lengths import with_token_lengths
from tuneprep.operators.ordering import epoch_order, join_in_epoch_order
from tuneprep.operators.tokens import training_examples
from tuneprep.runtime import materialize, spread
from tuneprep.settings import (
    DEFAULT_SCHEDULE,
    DEFAULT_TEMPLATE,
    MAX_LENGTH,
    SEED,
    SYSTEM_PROMPT,
    TRAIN,
    ChatTemplate,
    TrainingSchedule,
)
from tuneprep.sources.sinks import write_chat_format
from tuneprep.sources.store import Store, Table

RANK_FEEDS = Table(
    "feeds",
    "example_id long, position long, step long, micro_batch int, step_supervised long, "
    "input_ids array<int>, labels array<int>, rank int",
    partition_by=["rank"],
)


def write_rank_feeds(
    pairs: DataFrame,
    tokenizer: Tokenizer,
    store: Store,
    devices: int = DEVICES,
    epoch: int = 0,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
    system_prompt: str = SYSTEM_PROMPT,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    max_length: int = MAX_LENGTH,
    seed: int = SEED,
) -> DataFrame:
    """Overwrite the store's feeds with labelled, truncated train examples for a zero-based ``epoch``; return them.

    Reading a rank's files in name order yields its examples by ``position``, and therefore by step. Each step's tokens
    are balanced across ranks, and each rank's share is split into up to ``schedule.accumulation`` micro-batches.
    These vary in size, so a trainer must divide its summed loss by ``step_supervised``, the step's total supervised
    token count, and sum gradients across ranks. A rank may have no examples in a partial final step.

    Assignments are computed from lengths alone. Texts are then shuffled once; token ids are never shuffled.
    """
    train = project_pairs(select_complete_pairs(pairs, TRAIN))
    token_counts = with_token_lengths(
        with_training_messages(spread(train, "example_id"), system_prompt),
        tokenizer,
        template,
    )
    truncated_len = f"least(n_tokens, {max_length})"
    lengths = token_counts.select(
        "example_id",
        *aliased_exprs(
            n_tokens=truncated_len,
            n_supervised=f"greatest({truncated_len} - n_prompt, 0)",
        ),
    )
    ordered = epoch_order(materialize(lengths), epoch + 1, seed).where(
        col("epoch") == epoch
    )
    batched = assign_micro_batches(
        balance_ranks(ordered, devices, schedule), schedule.accumulation
    )
    step_supervised = (
        F.sum("n_supervised").over(Window.partitionBy("step")).alias("step_supervised")
    )
    assignments = batched.select(
        "example_id", "position", "step", "rank", "micro_batch", step_supervised
    )

    assigned_pairs = join_in_epoch_order(train, assignments, epoch, seed)
    examples = training_examples(
        assigned_pairs, tokenizer, system_prompt, template, max_length
    )
    with store.commit(replace=True, note=tokenizer.fingerprint) as commit:
        write_chat_format(commit, system_prompt, template)
        commit.write(RANK_FEEDS, examples.sortWithinPartitions("rank", "position"))
    return store.read(RANK_FEEDS)
