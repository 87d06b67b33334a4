"""Plans for ingesting, profiling and selecting rows from a dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tuneprep.jobs import ingest, merge
from tuneprep.operators import conversations, dataset, leakage, ordering, resplitting
from tuneprep.operators.chat import render_training_text, with_training_messages
from tuneprep.plans.inputs import InputTables, get_output_store
from tuneprep.settings import (
    ASSISTANT,
    DEFAULT_TEMPLATE,
    EVALUATION_SIZE,
    SPLITS,
    SYSTEM,
    SYSTEM_PROMPT,
    TEST,
    USER,
)
from tuneprep.sources import splits


def load_splits(
    spark: SparkSession,
    dataset_dir: str,
    file_format: str = "parquet",
    names: Sequence[str] = SPLITS,
    schema: str = splits.PAIR_SCHEMA,
) -> DataFrame:
    """Load a dataset with one subdirectory per split into a single DataFrame of pairs."""
    split_dirs = {name: f"{dataset_dir}/{name}" for name in names}
    return dataset.project_pairs(
        splits.load_splits(spark, split_dirs, file_format, schema=schema),
        keep=["split"],
    )


def ingest_dataset_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the raw dataset lines, write the valid ones by split and quarantine the rest."""
    store = get_output_store(spark, output, "ingest")
    ingest.ingest_lines(
        InputTables(spark, data_dir, checked=True).table("dataset_lines"), store
    )
    return ingest.read_ingested_lines(store)


def export_chat_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    system_prompt: str = SYSTEM_PROMPT,
    template: str | None = None,
) -> DataFrame:
    """Export the raw dataset lines as chat text in JSON Lines shards, for trainers that do their own tokenization."""
    inputs = InputTables(spark, data_dir, checked=True)
    store = get_output_store(spark, output, "export")
    ingest.export_chat_dataset(
        inputs.table("dataset_lines"), store, system_prompt, inputs.template(template)
    )
    return ingest.read_exported_lines(store)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's row count, share of the dataset and number of rows with null or empty fields."""
    return dataset.summarize_splits(InputTables(spark, data_dir).table("qa_pairs"))


def split_leakage(
    spark: SparkSession, data_dir: str, turkish: bool = True
) -> DataFrame:
    """Report each pair's question and full-pair matches in other splits, after normalizing case and whitespace."""
    return leakage.measure_split_leakage(
        leakage.compute_pair_digests(
            InputTables(spark, data_dir).table("qa_pairs"), turkish
        )
    )


def clean_splits(
    spark: SparkSession,
    data_dir: str,
    match: str = "question",
    precedence: Sequence[str] = leakage.SPLIT_PRECEDENCE,
    turkish: bool = True,
) -> DataFrame:
    """Return the ids left after deduplicating across splits by question or pair, in ``precedence`` order."""
    digests = leakage.compute_pair_digests(
        InputTables(spark, data_dir).table("qa_pairs"), turkish
    )
    return leakage.find_clean_ids(digests, match, precedence)


def split_by_question(
    spark: SparkSession,
    data_dir: str,
    hold_out: resplitting.HoldoutConfig = resplitting.DEFAULT_HOLDOUT_CONFIG,
    turkish: bool = True,
) -> DataFrame:
    """Reassign all pairs to splits of the given sizes so that no question appears in more than one split."""
    digests = leakage.compute_pair_digests(
        InputTables(spark, data_dir).table("qa_pairs"), turkish
    )
    return resplitting.split_by_question(digests, hold_out)


def screen_dataset_files(
    spark: SparkSession,
    data_dir: str,
    precedence: Sequence[str] = leakage.SPLIT_PRECEDENCE,
    turkish: bool = True,
) -> DataFrame:
    """Classify each raw line by whether it is new, duplicates an existing pair or would leak across splits."""
    inputs = InputTables(spark, data_dir, checked=True)
    return merge.classify_lines(
        inputs.table("qa_pairs"), inputs.table("dataset_lines"), precedence, turkish
    )


def merge_dataset_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    precedence: Sequence[str] = leakage.SPLIT_PRECEDENCE,
    turkish: bool = True,
) -> DataFrame:
    """Write the next dataset version: all existing pairs, plus non-duplicate, non-leaking raw lines with new ids."""
    inputs = InputTables(spark, data_dir, checked=True)
    store = get_output_store(spark, output, "merge")
    merge.merge_lines(
        inputs.table("qa_pairs"),
        inputs.table("dataset_lines"),
        store,
        precedence,
        turkish,
    )
    return store.read(merge.MERGED_PAIRS).select(
        "example_id", "split", "line_id", "instruction", "output"
    )


def evaluation_head(
    spark: SparkSession, data_dir: str, n_examples: int = EVALUATION_SIZE
) -> DataFrame:
    """Return the first ``n_examples`` complete test pairs for a quick evaluation."""
    test_pairs = dataset.select_complete_pairs(
        InputTables(spark, data_dir).table("qa_pairs"), TEST
    )
    eval_pairs = ordering.head(dataset.project_pairs(test_pairs), n_examples)
    return eval_pairs.select("example_id", "position", "instruction", "output")


def rows_at(
    spark: SparkSession, data_dir: str, positions: Sequence[int] = (0, 5)
) -> DataFrame:
    """Return the rows at the given positions in each split with their chat text, for spot checks."""
    selected_rows = ordering.rows_at(
        InputTables(spark, data_dir).table("qa_pairs"), positions
    )
    rendered_rows = render_training_text(with_training_messages(selected_rows))
    return rendered_rows.select(
        "split", "position", "example_id", "instruction", "output", "text"
    )


def chat_formatter(batch: dict[str, list]) -> dict[str, list]:
    """Return each pair's chat ``text`` and its length ``n_chars``. An example of a user-defined batch formatter."""
    template = DEFAULT_TEMPLATE
    prefix = (
        template.begin_text
        + template.header(SYSTEM)
        + SYSTEM_PROMPT
        + template.turn_end
        + template.header(USER)
    )
    separator = template.turn_end + template.header(ASSISTANT)
    texts = [
        None if None in pair else prefix + separator.join(pair) + template.turn_end
        for pair in zip(batch["instruction"], batch["output"])
    ]
    return {
        "text": texts,
        "n_chars": [None if text is None else len(text) for text in texts],
    }


def map_batches(
    spark: SparkSession,
    data_dir: str,
    formatter: dataset.Formatter = chat_formatter,
    schema: str = "text string, n_chars long",
) -> DataFrame:
    """Apply a batch formatter to the pairs in all splits and append the columns it returns."""
    return dataset.map_batches(
        InputTables(spark, data_dir).table("qa_pairs"), formatter, schema
    )


def pairs_from_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert conversations stored as turns into question/answer pairs."""
    return conversations.pairs_from_conversations(
        InputTables(spark, data_dir).table("conversations")
    )
