"""Plans for profiling token lengths before training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tuneprep.operators import lengths
from tuneprep.operators.chat import with_training_messages
from tuneprep.operators.ordering import assign_batches_by_key
from tuneprep.plans.inputs import InputTables
from tuneprep.settings import DEFAULT_SCHEDULE, MAX_LENGTH, MAX_NEW_TOKENS


def _token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    lengths_df = lengths.with_token_lengths(
        with_training_messages(inputs.pairs()), inputs.tokenizer()
    )
    return lengths_df.select("example_id", "split", "n_tokens", "n_prompt", "n_answer")


def length_profile(
    spark: SparkSession, data_dir: str, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Summarize each split's token lengths and the tokens lost to truncation at ``max_length``."""
    return lengths.length_profile(_token_lengths(spark, data_dir), max_length)


def length_quantiles_approx(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = lengths.PERCENTS
) -> DataFrame:
    """Compute prompt, answer and total length quantiles in one pass. They come from a histogram, so are exact."""
    return lengths.length_quantiles(_token_lengths(spark, data_dir), percents)


def max_length_sweep(
    spark: SparkSession,
    data_dir: str,
    caps: Sequence[int] = lengths.CANDIDATE_MAX_LENGTHS,
) -> DataFrame:
    """Compare candidate maximum lengths by the examples and answer tokens lost to truncation."""
    return lengths.max_length_sweep(_token_lengths(spark, data_dir), caps)


def packing_gain(
    spark: SparkSession, data_dir: str, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Estimate the padding tokens and optimizer steps saved by sequence packing."""
    batched = assign_batches_by_key(
        _token_lengths(spark, data_dir),
        "example_id",
        DEFAULT_SCHEDULE.batch_size,
        ["split"],
    )
    return lengths.estimate_packing_gain(batched, max_length)


def generation_budget(
    spark: SparkSession,
    data_dir: str,
    max_new_tokens: int = MAX_NEW_TOKENS,
    context: int = MAX_LENGTH,
) -> DataFrame:
    """Check whether gold answers fit in ``max_new_tokens`` and prompts leave that much room in the context window."""
    return lengths.generation_budget(
        _token_lengths(spark, data_dir), max_new_tokens, context
    )
