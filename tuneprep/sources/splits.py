"""Read and write datasets stored as one directory per split, in Parquet, JSON Lines or CSV."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    monotonically_increasing_id,
    raise_error,
)

from tuneprep.operators.numbering import order_by_file_blocks, with_row_index
from tuneprep.operators.relational import union_all

TEXTS_SCHEMA = "instruction string, output string"
PAIR_SCHEMA = f"example_id long, {TEXTS_SCHEMA}"

# RFC 4180 CSV with whitespace preserved. An unquoted empty field is null; a quoted one is the empty string.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_SPARK_FORMATS = {"parquet": "parquet", "jsonl": "json", "csv": "csv"}
FILE_FORMATS = tuple(_SPARK_FORMATS)


def _spark_format(file_format: str) -> str:
    if file_format not in _SPARK_FORMATS:
        raise ValueError(
            f"unknown file format {file_format!r}; choose from {FILE_FORMATS}"
        )
    return _SPARK_FORMATS[file_format]


def load_splits(
    spark: SparkSession,
    split_paths: Mapping[str, str],
    file_format: str = "parquet",
    splits: Sequence[str] | None = None,
    schema: str = PAIR_SCHEMA,
    csv_line_sep: str = "\n",
) -> DataFrame:
    """Read ``splits`` (default: all) into one DataFrame, with each ``split_paths`` key in the ``split`` column.

    The schema is never inferred, a malformed row fails the read, and unselected splits are not opened.
    If the schema has no ``example_id``, rows are numbered from 0 by split, file name and position in the file;
    otherwise a null ID fails the read. CSV fields may span lines, so each CSV file is read by a single task.
    ``csv_line_sep`` must be explicit because auto-detection would also rewrite line breaks inside fields.
    """
    selected_splits = list(split_paths if splits is None else splits)
    unknown_splits = [split for split in selected_splits if split not in split_paths]
    if unknown_splits or not selected_splits:
        raise ValueError(
            f"cannot read splits {unknown_splits or selected_splits}; the dataset has {list(split_paths)}"
        )

    reader = (
        spark.read.format(_spark_format(file_format))
        .schema(schema)
        .option("mode", "FAILFAST")
    )
    if file_format == "csv":
        # Use a null sentinel that never occurs in the data, so only unquoted empty fields are read as null.
        reader = reader.options(
            **_CSV_OPTIONS,
            multiLine=True,
            lineSep=csv_line_sep,
            enforceSchema=False,
            nullValue=uuid.uuid4().hex,
        )
    split_dfs = [
        reader.load(split_paths[split]).withColumn("split", lit(split))
        for split in selected_splits
    ]
    return (
        _with_validated_ids(union_all(split_dfs))
        if "example_id" in split_dfs[0].columns
        else _assign_ids_in_file_order(split_dfs)
    )


def _with_validated_ids(df: DataFrame) -> DataFrame:
    error_suffix = lit(
        f' has no example_id; to number the rows of files without ids, pass schema="{TEXTS_SCHEMA}"'
    )
    missing_id_error = raise_error(
        concat(lit("a row of split "), "split", error_suffix)
    )
    return df.withColumn("example_id", coalesce("example_id", missing_id_error))


def _assign_ids_in_file_order(split_dfs: Sequence[DataFrame]) -> DataFrame:
    def with_file_position(split_index: int, split_df: DataFrame) -> DataFrame:
        block_key = format_string(
            "%06d %s %020d",
            lit(split_index),
            "_metadata.file_path",
            "_metadata.file_block_start",
        )
        return split_df.withColumns(
            {"_block": block_key, "_place": monotonically_increasing_id()}
        )

    df = union_all(
        [
            with_file_position(split_index, split_df)
            for split_index, split_df in enumerate(split_dfs)
        ]
    )
    return with_row_index(
        df, order_by_file_blocks(df, "_block", "_place"), name="example_id"
    ).drop("_block", "_place")


def dataset_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Return a writer whose output round-trips losslessly through ``load_splits``."""
    writer = df.write.format(_spark_format(file_format))
    return (
        writer.options(**_CSV_OPTIONS, lineSep="\n") if file_format == "csv" else writer
    )
