"""Ingest raw dataset lines as pairs, tokenized examples or formatted JSON Lines shards."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    row_number,
    substring_index,
    when,
)

from tuneprep.functions.sql import with_formulas
from tuneprep.models.tokenizers import Tokenizer
from tuneprep.operators.chat import render_training_text, with_training_messages
from tuneprep.operators.lines import OK, validate_lines
from tuneprep.operators.relational import union_all
from tuneprep.operators.tokens import training_examples
from tuneprep.runtime import cached
from tuneprep.settings import DEFAULT_TEMPLATE, MAX_LENGTH, SYSTEM_PROMPT, ChatTemplate
from tuneprep.sources.store import Commit, Store, Table

INVALID_LINES = Table(
    "quarantine",
    "line_id long, file_path string, line string, split string, reason string",
)
CHAT_SHARDS = Table(
    "chat",
    "line_id long, instruction string, output string, text string, split string",
    partition_by=["split"],
    format="json",
)

SHARD_ROWS = 100_000


def _make_outcome_table(name: str, columns: str) -> Table:
    return Table(
        "lines",
        f"line_id long, {columns}, digest long, split string",
        partition_by=["split"],
        outcome=name,
    )


PAIRS = _make_outcome_table("pairs", "instruction string, output string")
EXAMPLES = _make_outcome_table(
    "examples", "input_ids array<int>, labels array<int>, truncated boolean"
)
QUARANTINED_LINES = _make_outcome_table(
    "quarantine", "file_path string, line string, reason string"
)


def validate_with_quarantine_columns(lines: DataFrame) -> DataFrame:
    """Validate lines, populating ``reason``, ``file_path`` and ``line`` only for rows that will be quarantined."""
    source_cols = {"reason": "status", "file_path": "file_path", "line": "line"}
    exprs = {
        name: f"if(status = '{OK}', NULL, {source})"
        for name, source in source_cols.items()
    }
    return with_formulas(validate_lines(lines), **exprs)


def quarantine(validated: DataFrame, commit: Commit) -> DataFrame:
    """Write invalid lines to ``INVALID_LINES`` and return the valid ones."""
    is_valid = col("status") == OK
    commit.write(INVALID_LINES, validated.where(~is_valid).hint("rebalance"))
    return validated.where(is_valid)


def _append_lines(
    lines: DataFrame,
    store: Store,
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Parse, transform and append new lines, writing valid and invalid rows in a single pass."""
    new_lines = store.unseen(
        lines.select("line_id", "file_path", "line"),
        "line_id",
        table,
        QUARANTINED_LINES,
    )
    outcome = when(col("status") == OK, table.outcome).otherwise(
        QUARANTINED_LINES.outcome
    )
    rows = transform(validate_with_quarantine_columns(new_lines)).withColumn(
        "outcome", outcome
    )
    with store.commit() as commit:
        commit.write_by_outcome(
            [table, QUARANTINED_LINES],
            rows.sortWithinPartitions("outcome", "split", "line_id"),
        )


def ingest_lines(lines: DataFrame, store: Store) -> None:
    """Append new lines to ``PAIRS``, or to ``QUARANTINED_LINES`` with a reason if they are invalid."""
    _append_lines(lines, store, PAIRS, lambda pairs: pairs)


def read_ingested_lines(store: Store) -> DataFrame:
    """Read all valid and quarantined lines with their ``status``."""
    valid = store.read(PAIRS).withColumn("status", lit(OK))
    quarantined = store.read(QUARANTINED_LINES).withColumnRenamed("reason", "status")
    return union_all([valid, quarantined]).select(
        "line_id", "split", "status", "instruction", "output"
    )


def prepare_lines(
    lines: DataFrame,
    tokenizer: Tokenizer,
    store: Store,
    system_prompt: str = SYSTEM_PROMPT,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    max_length: int = MAX_LENGTH,
) -> None:
    """Append new lines to ``EXAMPLES``, labelled and truncated, or to ``QUARANTINED_LINES`` if they are invalid."""
    settings = tokenizer, system_prompt, template, max_length
    reserve_example_store(store, *settings)
    _append_lines(
        lines, store, EXAMPLES, lambda pairs: training_examples(pairs, *settings)
    )


def reserve_example_store(
    store: Store, tokenizer: Tokenizer, *settings: object
) -> None:
    """Reserve a store for examples with one vocabulary, chat format and maximum length."""
    store.claim("format", (tokenizer.fingerprint, *settings))


def export_chat_dataset(
    lines: DataFrame,
    store: Store,
    system_prompt: str = SYSTEM_PROMPT,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    shard_rows: int = SHARD_ROWS,
) -> None:
    """Overwrite the export with valid lines and their chat text, as JSON Lines shards per split in line order."""
    deduplicated = lines.select("line_id", "file_path", "line").dropDuplicates(
        ["line_id"]
    )
    with cached(
        validate_with_quarantine_columns(deduplicated)
    ) as validated, store.commit(replace=True) as commit:
        sorted_lines = quarantine(validated, commit).orderBy("split", "line_id")
        texts = render_training_text(
            with_training_messages(sorted_lines, system_prompt), template
        )
        commit.write(CHAT_SHARDS, texts, maxRecordsPerFile=shard_rows)


def read_exported_lines(store: Store) -> DataFrame:
    """Read the exported lines with the index of the ``shard`` that contains each one."""
    # Spark numbers a folder's files by task and then within the task. Only file names are read to derive the index.
    task_id, file_index = (
        regexp_extract("file", r"/part-(\d+)-[^/]*c(\d+)\.json$", group).cast("int")
        for group in (1, 2)
    )
    folder_window = Window.partitionBy(regexp_replace("file", "[^/]*$", "")).orderBy(
        task_id, file_index
    )
    relative_path = substring_index("_metadata.file_path", "/", -2).alias("file")
    files = (
        store.spark.read.format("binaryFile")
        .load(store.paths(CHAT_SHARDS))
        .select(relative_path)
    )
    shards = files.withColumn("shard", row_number().over(folder_window) - 1)
    rows = store.read(CHAT_SHARDS).select("*", relative_path)
    return rows.join(shards, "file", "left").select(
        "line_id", "split", "shard", "instruction", "output", "text"
    )
