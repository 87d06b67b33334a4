"""Input table schemas and readers. Each table is stored as ``<name>.parquet`` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "qa_pairs": "example_id long, split string, instruction string, output string",
    "dataset_lines": "line_id long, file_path string, line string, written_at timestamp_ntz",
    "conversations": "conv_id long, turn long, role string, text string",
    "prompt_requests": "request_id long, prompt string, max_new_tokens int, requested_at timestamp_ntz",
    "raw_generations": (
        "generation_id long, run_id long, prompt_len int, output_ids array<int>, finished_at timestamp_ntz"
    ),
    "run_predictions": (
        "prediction_id long, run_id long, example_id long, prediction string, generated_at timestamp_ntz"
    ),
    "loss_records": (
        "record_id long, run_id long, split string, step int, example_id long, loss_sum double, "
        "n_tokens int, logged_at timestamp_ntz"
    ),
    "training_runs": (
        "run_id long, run_name string, base_model string, lora_rank int, learning_rate double, "
        "planned_steps int, started_at timestamp_ntz"
    ),
    "chat_templates": (
        "template_name string, begin_text string, header_open string, header_close string, "
        "turn_end string, system_preamble string, trim_content boolean"
    ),
    "token_vocab": "token string, token_no long, is_special boolean, embedding array<float>",
    "model_weights": (
        "model_name string, prev_no long, "
        "candidates array<struct<token_no: int, logit: double, repeat_weight: double>>"
    ),
    "adapter_weights": "model_name string, token_no long, lora_a array<double>, lora_b array<double>",
}

FILES_PER_BATCH = 1000


def require_columns(df: DataFrame, schema: str, description: str) -> None:
    """Validate ``df`` against ``schema``, raising an error that lists every missing column and type mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in StructType.fromDDL(schema)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"{description} has the wrong schema: {'; '.join(mismatches)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read an input table with its declared schema; no files are opened yet."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, validating its file schema against the declared schema.

    Jobs that persist results use this because a column missing from the files would otherwise be read as null.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(df, SCHEMAS[name], name)
    return df.select(*StructType.fromDDL(SCHEMAS[name]).names)


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the path, size and modification time of a table's files without opening them."""
    files = spark.read.format("binaryFile").load(f"{data_dir}/{name}.parquet")
    return files.select("path", "length", "modificationTime")


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files arriving in ``input_dir``, oldest first, using the schema of table ``name``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )
