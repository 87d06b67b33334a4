"""Jobs that build the packed training set and the data feeds for resuming an interrupted run."""

from __future__ import annotations

import math
from dataclasses import replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tuneprep.jobs.ingest import (
    INVALID_LINES,
    validate_with_quarantine_columns,
    quarantine,
)
from tuneprep.models.tokenizers import Tokenizer
from tuneprep.operators.cutting import split_long_pairs
from tuneprep.operators.dataset import (
    select_complete_pairs,
    select_gold_pairs,
    is_complete,
    select_split,
)
from tuneprep.operators.lines import OK
from tuneprep.operators.ordering import (
    assign_batches,
    epoch_order,
    get_rows_after_checkpoint,
)
from tuneprep.operators.packing import (
    pack_best_fit,
    pack_and_shuffle,
    pack_summary,
    shuffle_packs,
    unpack,
)
from tuneprep.operators.relational import union_all
from tuneprep.operators.tokens import training_examples
from tuneprep.runtime import broadcast_if_small, spread, stage, choose_partition_count
from tuneprep.settings import (
    DEFAULT_SCHEDULE,
    DEFAULT_TEMPLATE,
    MAX_LENGTH,
    SEED,
    SYSTEM_PROMPT,
    TEST,
    TRAIN,
    VALIDATION,
    ChatTemplate,
    TrainingSchedule,
)
from tuneprep.sources.sinks import TRAINING_SET, write_chat_format, write_training_set
from tuneprep.sources.store import Commit, Store, Table
from tuneprep.sources.tables import SCHEMAS, require_columns

INCOMPLETE_PAIRS = Table("quarantine", SCHEMAS["qa_pairs"] + ", reason string")
PACK_REPORT = Table(
    "report",
    "split string, n_examples long, n_packs long, n_tokens long, fill_ratio double",
    format="json",
)
TEST_PAIRS = Table("test_pairs", SCHEMAS["qa_pairs"])
FEED = Table(
    "feed",
    "position long, example_id long, micro_batch long, step long, checkpoint_step long, "
    "instruction string, output string",
)
PACKED_FEED = Table(
    "feed",
    f"epoch_packs long, checkpoint_step long, micro_batch long, step long, {TRAINING_SET.schema}",
    partition_by=TRAINING_SET.partition_by,
)


def prepare_training_set(
    pairs: DataFrame,
    tokenizer: Tokenizer,
    store: Store,
    system_prompt: str = SYSTEM_PROMPT,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    max_length: int = MAX_LENGTH,
    packing: Literal["best_fit", "concat"] = "best_fit",
    seed: int = SEED,
    file_format: Literal["parquet", "json"] = "parquet",
) -> DataFrame:
    """Pack and shuffle the train and validation pairs, overwrite the store's training set and return the packs.

    The packs, chat format, ``INCOMPLETE_PAIRS`` and ``PACK_REPORT`` are committed atomically.
    """
    require_columns(pairs, SCHEMAS["qa_pairs"], "the table of pairs")
    pairs = select_split(pairs, TRAIN, VALIDATION)
    valid_pairs = spread(select_complete_pairs(pairs), "example_id")
    examples = training_examples(
        valid_pairs, tokenizer, system_prompt, template, max_length
    )
    packs = pack_and_shuffle(examples, max_length, packing, seed)

    with store.commit(replace=True, note=tokenizer.fingerprint) as commit:
        commit.write(INCOMPLETE_PAIRS, _get_incomplete_pairs(pairs).hint("rebalance"))
        write_chat_format(commit, system_prompt, template)
        table = _write_packs(packs, commit, max_length, file_format)
    return store.read(table)


def prepare_uncut_training_set(
    pairs: DataFrame,
    tokenizer: Tokenizer,
    store: Store,
    system_prompt: str = SYSTEM_PROMPT,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    max_length: int = MAX_LENGTH,
    seed: int = SEED,
) -> DataFrame:
    """Like ``prepare_training_set``, but split long answers at sentence boundaries instead of truncating them.

    Each chunk is prefixed with its question and keeps the pair's id. A pair whose question alone fills a sequence is
    quarantined in ``INCOMPLETE_PAIRS`` with the reason ``no_room``.
    """
    require_columns(pairs, SCHEMAS["qa_pairs"], "the table of pairs")
    pairs = select_split(pairs, TRAIN, VALIDATION)
    with store.commit(replace=True, note=tokenizer.fingerprint) as commit:
        write_uncut_set(
            pairs, tokenizer, commit, system_prompt, template, max_length, seed
        )
    return store.read(TRAINING_SET)


def write_uncut_set(
    pairs: DataFrame,
    tokenizer: Tokenizer,
    commit: Commit,
    system_prompt: str,
    template: ChatTemplate,
    max_length: int,
    seed: int,
    rejected: DataFrame | None = None,
) -> None:
    """Write an untruncated training set to ``commit``.

    Pairs listed in ``rejected``, which must be unique on ``example_id``, are quarantined with their ``reason``.
    """
    valid_pairs = select_complete_pairs(pairs, TRAIN, VALIDATION)
    if rejected is not None:
        valid_pairs = valid_pairs.join(
            broadcast_if_small(rejected), "example_id", "left_anti"
        )
    chunks = split_long_pairs(
        spread(valid_pairs, "example_id"),
        tokenizer,
        system_prompt,
        template,
        max_length,
    )
    chunks = stage(chunks, "pieces")
    packs = stage(
        pack_best_fit(chunks.where("status != 'no_room'"), max_length), "packs"
    )
    oversized = chunks.where("status = 'no_room'").selectExpr(
        "example_id", "status AS reason"
    )
    reasons = broadcast_if_small(
        oversized if rejected is None else oversized.unionByName(rejected)
    )
    quarantined = union_all(
        [
            _get_incomplete_pairs(pairs),
            select_complete_pairs(pairs).drop("reason").join(reasons, "example_id"),
        ]
    )

    commit.write(INCOMPLETE_PAIRS, quarantined.hint("rebalance"))
    write_chat_format(commit, system_prompt, template)
    _write_packs(shuffle_packs(packs, seed), commit, max_length)


def _get_incomplete_pairs(pairs: DataFrame) -> DataFrame:
    reason = when(col("instruction").isNull(), "null_instruction").otherwise(
        "null_output"
    )
    return pairs.where(~is_complete()).withColumn("reason", reason)


def prepare_from_lines(
    lines: DataFrame,
    tokenizer: Tokenizer,
    store: Store,
    system_prompt: str = SYSTEM_PROMPT,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    max_length: int = MAX_LENGTH,
    seed: int = SEED,
) -> None:
    """Overwrite the store's training set with one built from raw dataset lines, using line ids as example ids.

    Each line goes to exactly one output: the packs, ``TEST_PAIRS`` or ``INVALID_LINES``. All three are committed
    atomically with the chat format and ``PACK_REPORT``.
    """
    unique_lines = lines.select("line_id", "file_path", "line").dropDuplicates(
        ["line_id"]
    )
    validated_lines = stage(validate_with_quarantine_columns(unique_lines), "lines")
    with store.commit(replace=True, note=tokenizer.fingerprint) as commit:
        pairs = (
            quarantine(validated_lines, commit)
            .withColumnRenamed("line_id", "example_id")
            .select(*TEST_PAIRS.columns)
        )
        commit.write(TEST_PAIRS, select_split(pairs, TEST).hint("rebalance"))
        write_chat_format(commit, system_prompt, template)
        valid_pairs = spread(select_split(pairs, TRAIN, VALIDATION), "example_id")
        examples = training_examples(
            valid_pairs, tokenizer, system_prompt, template, max_length
        )
        _write_packs(
            pack_and_shuffle(examples, max_length, seed=seed), commit, max_length
        )


def read_prepared_lines(store: Store) -> DataFrame:
    """Return each line from ``prepare_from_lines`` with its ``status`` and, if packed, its position and tokens."""
    valid_lines = union_all(
        [unpack(store.read(TRAINING_SET)), store.read(TEST_PAIRS)]
    ).withColumn("status", lit(OK))
    invalid_lines = store.read(INVALID_LINES).withColumnRenamed("reason", "status")
    return union_all(
        [valid_lines.withColumnRenamed("example_id", "line_id"), invalid_lines]
    ).select(
        "line_id",
        "split",
        "status",
        "pack_position",
        "pack_offset",
        "input_ids",
        "labels",
        "position_ids",
    )


def read_prepared_packs(store: Store, tokenizer: Tokenizer) -> DataFrame:
    """Read the packs of a Parquet training set, validating that it was built with the vocabulary of ``tokenizer``."""
    if not store.paths(TRAINING_SET):
        raise ValueError(f"{store.folder} holds no training set")
    if store.note() != tokenizer.fingerprint:
        raise ValueError(
            f"the training set in {store.folder} was made with another vocabulary"
        )
    return store.read(TRAINING_SET)


def read_prepared_gold(store: Store) -> DataFrame:
    """Read the test pairs held out by ``prepare_from_lines``."""
    if not store.paths(TEST_PAIRS):
        raise ValueError(f"{store.folder} holds no test pairs")
    return select_gold_pairs(store.read(TEST_PAIRS))


def _write_packs(
    packs: DataFrame, commit: Commit, max_length: int, file_format: str = "parquet"
) -> Table:
    table = write_training_set(packs, commit, file_format)
    commit.write(PACK_REPORT, pack_summary(commit.written(table), max_length))
    return table


def resume_packed_epoch(
    source_store: Store,
    store: Store,
    interrupted_step: int,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
    file_format: Literal["parquet", "json"] = "parquet",
) -> DataFrame:
    """Write and return the prepared train packs that follow the last checkpoint before ``interrupted_step``.

    The feed keeps the training set's format and order and overwrites any existing feed. The training set is only read.
    """
    if not source_store.paths(TRAINING_SET):
        raise ValueError(f"{source_store.folder} holds no training set")
    packs = select_split(
        source_store.read(replace(TRAINING_SET, format=file_format)), TRAIN
    )
    n_packs = packs.count()
    n_partitions = choose_partition_count(packs)
    epoch = packs.withColumns(
        {"position": col("pack_position"), "epoch_packs": lit(n_packs).cast("long")}
    )
    remaining = get_rows_after_checkpoint(
        assign_batches(epoch, schedule), interrupted_step, schedule
    )

    # Positions are contiguous, so evenly sized partitions can be computed directly, without a sampling pass.
    consumed_rows_sql = f"checkpoint_step * {schedule.rows_per_step}"
    partition_id = expr(
        f"int((position - {consumed_rows_sql}) * {n_partitions} div ({n_packs} - {consumed_rows_sql}))"
    )
    with store.commit(replace=True) as commit:
        table = write_training_set(
            remaining.repartitionById(n_partitions, partition_id),
            commit,
            file_format,
            PACKED_FEED,
        )
    return store.read(table)


def resume_training_feed(
    pairs: DataFrame,
    store: Store,
    interrupted_step: int | None = None,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
    seed: int = SEED,
) -> DataFrame:
    """Write and return the rest of the shuffled epoch from the last checkpoint before ``interrupted_step``.

    ``interrupted_step`` defaults to the epoch's final step. Reading the files in name order gives the rows in order.
    """
    train_pairs = select_complete_pairs(pairs, TRAIN)
    if interrupted_step is None:
        interrupted_step = math.ceil(train_pairs.count() / schedule.rows_per_step)
    remaining = get_rows_after_checkpoint(
        assign_batches(epoch_order(train_pairs, seed=seed), schedule),
        interrupted_step,
        schedule,
    )
    with store.commit(replace=True) as commit:
        commit.write(FEED, remaining.sortWithinPartitions("position"))
    return store.read(FEED)
