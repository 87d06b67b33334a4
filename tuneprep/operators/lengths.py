"""Token length reports for choosing a maximum sequence length, a generation limit and whether to use packing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tuneprep.functions.chat import assistant_mask_runs, render_chat_text
from tuneprep.functions.numbers import ceil_div, sum_if
from tuneprep.functions.sql import with_fields
from tuneprep.functions.tokens import count_tokens
from tuneprep.models.tokenizers import Tokenizer
from tuneprep.runtime import broadcast_model
from tuneprep.settings import (
    DEFAULT_SCHEDULE,
    DEFAULT_TEMPLATE,
    MAX_LENGTH,
    MAX_NEW_TOKENS,
    ChatTemplate,
    TrainingSchedule,
)

BY_SPLIT = ("split",)
PERCENTS = (50, 90, 95, 99)
CANDIDATE_MAX_LENGTHS = (256, 512, 1024, 2048, 4096)


def with_token_lengths(
    df: DataFrame, tokenizer: Tokenizer, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Add untruncated token counts of the rendered ``messages``: ``n_answer``, ``n_prompt`` and their sum ``n_tokens``."""
    tokenizer_broadcast = broadcast_model(df.sparkSession, tokenizer)
    counts = count_tokens(
        render_chat_text(template),
        tokenizer_broadcast,
        n_answer=assistant_mask_runs(template),
    )
    return with_fields(df, counts).withColumn(
        "n_prompt", col("n_tokens") - col("n_answer")
    )


def _histogram(lengths: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the example count ``n``, cumulative count and group total for each group and distinct ``n_tokens``.

    Lengths are small integers, so the histogram stays small and gives exact quantiles without sorting the full data.
    """
    window = Window.partitionBy(*by)
    return (
        lengths.groupBy(*by, "n_tokens")
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "n_up_to": F.sum("n").over(window.orderBy("n_tokens")),
                "n_all": F.sum("n").over(window),
            }
        )
    )


def _quantile(percent: int) -> Column:
    """Return the smallest length in a histogram whose cumulative count covers at least ``percent`` of the examples."""
    return F.min(when(col("n_up_to") * 100 >= col("n_all") * percent, col("n_tokens")))


def length_profile(
    lengths: DataFrame, max_length: int = MAX_LENGTH, by: Sequence[str] = BY_SPLIT
) -> DataFrame:
    """Compute each group's mean, quantile and maximum lengths, and the effect of truncating at ``max_length``."""
    n = col("n")
    length = col("n_tokens").cast("long")
    return (
        _histogram(lengths, by)
        .groupBy(*by)
        .agg(
            F.sum(n).alias("n_examples"),
            F.sum(n * length).alias("total_tokens"),
            (F.sum(n * length) / F.sum(n)).alias("mean_length"),
            *(_quantile(percent).alias(f"p{percent}") for percent in (50, 90, 99)),
            F.max("n_tokens").alias("max_length"),
            sum_if(length > max_length, n).alias("n_truncated"),
            sum_if(length > max_length, n * (length - max_length)).alias("tokens_lost"),
        )
    )


def length_quantiles(
    lengths: DataFrame, percents: Sequence[int] = PERCENTS, by: Sequence[str] = BY_SPLIT
) -> DataFrame:
    """Compute the length quantile for each group, ``segment`` (total, answer or prompt) and ``percent``."""
    segments = lengths.select(
        *by,
        col("n_tokens").alias("total"),
        col("n_answer").alias("answer"),
        col("n_prompt").alias("prompt"),
    ).unpivot(list(by), None, "segment", "n_tokens")
    quantiles = array(
        *(
            struct(lit(p).alias("percent"), _quantile(p).alias("n_tokens"))
            for p in percents
        )
    )
    return (
        _histogram(segments, [*by, "segment"])
        .groupBy(*by, "segment")
        .agg(F.sum("n").alias("n_examples"), inline(quantiles))
        .select(*by, "segment", "percent", "n_examples", "n_tokens")
    )


def max_length_sweep(
    lengths: DataFrame,
    max_lengths: Sequence[int] = CANDIDATE_MAX_LENGTHS,
    by: Sequence[str] = BY_SPLIT,
) -> DataFrame:
    """Count truncated examples and retained and lost answer tokens for each group and candidate ``max_len``."""
    max_length = col("max_len")
    retained_tokens = least("n_tokens", max_length)
    retained_answer_tokens = greatest(retained_tokens - col("n_prompt"), lit(0))
    return (
        lengths.withColumn("max_len", explode(lit(sorted(set(max_lengths)))))
        .groupBy(*by, "max_len")
        .agg(
            count("*").alias("n_examples"),
            count_if(col("n_tokens") > max_length).alias("n_truncated"),
            count_if(retained_answer_tokens == 0).alias("n_unsupervised"),
            F.sum(retained_tokens).alias("tokens_kept"),
            F.sum(retained_answer_tokens).alias("supervised_kept"),
            F.sum(col("n_answer") - retained_answer_tokens).alias("supervised_lost"),
        )
    )


def generation_budget(
    lengths: DataFrame,
    max_new_tokens: int = MAX_NEW_TOKENS,
    context_length: int = MAX_LENGTH,
    by: Sequence[str] = BY_SPLIT,
) -> DataFrame:
    """Count each group's over-budget answers and prompts, and report the share of answer tokens within the limit."""
    return lengths.groupBy(*by).agg(
        count("*").alias("n_examples"),
        count_if(col("n_answer") > max_new_tokens).alias("n_long_answers"),
        count_if(col("n_prompt") > context_length - max_new_tokens).alias(
            "n_tight_prompts"
        ),
        try_divide(
            F.sum(least("n_answer", lit(max_new_tokens))), F.sum("n_answer")
        ).alias("reachable_share"),
    )


def estimate_packing_gain(
    batched_lengths: DataFrame,
    max_length: int = MAX_LENGTH,
    schedule: TrainingSchedule = DEFAULT_SCHEDULE,
    by: Sequence[str] = BY_SPLIT,
) -> DataFrame:
    """Compare the padding and step count of each group's unpacked batches (``batch_no``) with ideal packing."""
    length = least("n_tokens", lit(max_length))
    batches = batched_lengths.groupBy(*by, "batch_no").agg(
        count("*").alias("n_examples"),
        F.sum(length).alias("n_tokens"),
        (count("*") * F.max(length) - F.sum(length)).alias("padding_tokens"),
    )
    return (
        batches.groupBy(*by)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_examples", "n_tokens", "padding_tokens")
            )
        )
        .withColumn(
            "unpacked_steps", ceil_div(col("n_examples"), schedule.rows_per_step)
        )
        .withColumn("n_packs", ceil_div(col("n_tokens"), max_length))
        .withColumn("packed_steps", ceil_div(col("n_packs"), schedule.rows_per_step))
        .withColumn("step_ratio", try_divide("unpacked_steps", "packed_steps"))
    )
