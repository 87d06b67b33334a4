"""Outputs for downstream consumers: training sets, their chat format and scorecards."""

from __future__ import annotations

from dataclasses import asdict, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tuneprep.settings import ChatTemplate
from tuneprep.sources.store import Commit, Store, Table

TRAINING_SET = Table(
    "packs",
    "pack_position long, example_ids array<long>, seq_lengths array<int>, input_ids array<int>, "
    "labels array<int>, position_ids array<int>, split string",
    partition_by=["split"],
)
CHAT_FORMAT = Table(
    "chat_format",
    "system_prompt string, begin_text string, header_open string, header_close string, turn_end string, "
    "system_preamble string, trim_content boolean",
    whole=True,
    format="json",
)

# Each pack holds thousands of values. Small row groups keep read batches within a typical executor's memory.
PACKS_PER_ROW_GROUP = 512


def write_training_set(
    packs: DataFrame,
    commit: Commit,
    file_format: Literal["parquet", "json"] = "parquet",
    table: Table = TRAINING_SET,
) -> Table:
    """Write shuffled packs partitioned by split, and return the table definition for reading them back.

    ``packs`` must already be range-partitioned by position, so that reading a split's files in name order
    yields the packs in order.
    """
    table = replace(table, format=file_format)
    options = {"parquet.block.row.count.limit": PACKS_PER_ROW_GROUP}
    commit.write(table, packs.sortWithinPartitions("split", "pack_position"), **options)
    return table


def write_chat_format(
    commit: Commit, system_prompt: str, template: ChatTemplate
) -> None:
    """Save the system prompt and template with the output, so that inference prompts can match the training format."""
    values = {"system_prompt": system_prompt, **asdict(template)}
    format_df = commit.spark.range(1, numPartitions=1).withColumns(
        {name: lit(value) for name, value in values.items()}
    )
    commit.write(CHAT_FORMAT, format_df, ignoreNullFields=False)


def read_chat_format(store: Store) -> tuple[str, ChatTemplate]:
    """Return the system prompt and template saved with a training set or adapter."""
    row = store.read(CHAT_FORMAT).first()
    if row is None:
        raise ValueError(f"{store.folder} holds no chat format")
    values = row.asDict()
    return values.pop("system_prompt"), ChatTemplate(**values)


def write_metrics(
    metrics: DataFrame, commit: Commit, name: str = "scorecards"
) -> Table:
    """Write UTF-8 JSON Lines with keys in column order and explicit nulls, and return the table definition."""
    table = Table(
        name,
        ", ".join(f"{column} {dtype}" for column, dtype in metrics.dtypes),
        format="json",
    )
    commit.write(table, metrics, ignoreNullFields=False)
    return table
