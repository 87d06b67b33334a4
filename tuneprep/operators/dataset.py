"""Select, reshape and summarize a dataset of question/answer pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tuneprep.functions.batches import slice_batches
from tuneprep.settings import TEST, require_positive

Formatter = Callable[[dict[str, list]], Mapping[str, Sequence]]


def project_pairs(
    df: DataFrame,
    example_id: str = "example_id",
    instruction: str = "instruction",
    output: str = "output",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the id, question and answer columns under the names that all other operators expect."""
    return df.select(
        col(example_id).cast("long").alias("example_id"),
        *keep,
        col(instruction).alias("instruction"),
        col(output).alias("output"),
    )


def select_split(df: DataFrame, *splits: str) -> DataFrame:
    """Filter to the given splits. The filter is pushed down to the scan for partition pruning."""
    return df.where(col("split").isin(*splits))


def is_complete() -> Column:
    """Return whether both the question and the answer are non-null."""
    return expr("instruction IS NOT NULL AND output IS NOT NULL")


def select_complete_pairs(pairs: DataFrame, *splits: str) -> DataFrame:
    """Return the pairs usable for training or evaluation, optionally restricted to the given splits."""
    return (select_split(pairs, *splits) if splits else pairs).where(is_complete())


def select_gold_pairs(pairs: DataFrame) -> DataFrame:
    """Return the complete test pairs, with the expected answer as ``reference``."""
    return select_complete_pairs(pairs, TEST).selectExpr(
        "example_id", "instruction", "output AS reference"
    )


def summarize_splits(pairs: DataFrame) -> DataFrame:
    """Return each split's row count, share of all rows, and counts of rows with null or empty text."""
    is_empty = (col("instruction") == "") | (col("output") == "")
    total_rows = pairs.agg(count("*")).scalar()
    counts = pairs.groupBy("split").agg(
        count("*").alias("n_rows"),
        count_if(~is_complete()).alias("n_null"),
        count_if(is_complete() & is_empty).alias("n_empty"),
    )
    return counts.select(
        "split",
        "n_rows",
        (col("n_rows") / total_rows).alias("share"),
        "n_null",
        "n_empty",
    )


def map_batches(
    df: DataFrame, formatter: Formatter, schema: str, batch_rows: int = 1000
) -> DataFrame:
    """Apply a user-defined formatter to each batch and add the columns declared in ``schema``.

    The formatter receives a dict of column name to list of values and returns one list per declared column, with one
    value per row. A declared column replaces an existing column of the same name.
    """
    require_positive(batch_rows=batch_rows)
    declared_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(declared_schema)
    passthrough_schema = StructType(
        [field for field in df.schema if field.name not in declared_schema.names]
    )

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, batch_rows):
            formatted = formatter(batch.to_pydict())
            if set(formatted) != set(arrow_schema.names):
                raise ValueError(
                    f"the formatter returned columns {list(formatted)} instead of {arrow_schema.names}"
                )
            result = batch.select(passthrough_schema.names)
            for field in arrow_schema:
                values = formatted[field.name]
                if len(values) != batch.num_rows:
                    raise ValueError(
                        f"the formatter returned {len(values)} values of {field.name} for {batch.num_rows} rows"
                    )
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    return df.mapInArrow(
        format_batches, StructType(passthrough_schema.fields + declared_schema.fields)
    )
