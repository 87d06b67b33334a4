"""Batch inference with a language model: answer generation, validation loss and stop reason statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    expr,
    lit,
    try_divide,
    when,
    xxhash64,
)

from tuneprep.functions.batches import (
    Ragged,
    fill_null_strings,
    batch_udf,
    make_struct_array,
)
from tuneprep.functions.sql import to_sql_literal, aliased_exprs, with_fields
from tuneprep.models.language import Assistant, LanguageModel, TableModel
from tuneprep.operators.chat import prompt_messages, render_generation_prompt
from tuneprep.operators.tokens import strip_prompt
from tuneprep.runtime import broadcast_model
from tuneprep.settings import IGNORED_LABEL, MAX_NEW_TOKENS
from tuneprep.sources.models import to_matrix


def generate(
    df: DataFrame,
    assistant: Assistant,
    question_col: str,
    keys: Sequence[str],
    limit: str | None = None,
    keep_prompt: bool = False,
) -> DataFrame:
    """Answer each non-null question, adding ``prompt_tokens``, ``new_ids``, ``response`` and ``finish_reason``.

    Sampling is seeded per row from ``keys``, so retries, batching and row order never change an answer.
    Non-null values in the optional ``limit`` column override ``max_new_tokens``. ``keep_prompt`` also adds
    ``prompt_ids``. This is a narrow transformation, so repartition the input across the cluster first.
    """
    prepared_model = _prepare_model(
        df.sparkSession, assistant.model, assistant.sampling.top_k
    )
    assistant_broadcast = broadcast_model(
        df.sparkSession, replace(assistant, model=prepared_model)
    )
    sampling = assistant.sampling
    stop_id = assistant.tokenizer.token_id(assistant.template.turn_end.strip())
    result_schema = (
        "prompt_tokens int, new_ids array<int>, response string"
        + keep_prompt * ", prompt_ids array<int>"
    )

    @batch_udf(result_schema, assistant.model.batch_rows)
    def generate_answers(
        texts: pa.Array, limits: pa.Array, seeds: pa.Array
    ) -> pa.Array:
        model = assistant_broadcast.value.model
        tokenizer = assistant_broadcast.value.tokenizer
        prompts, _ = tokenizer.encode(fill_null_strings(texts))
        row_limits = np.where(prompts.lengths > 0, limits.to_numpy(), 0)
        new_ids = model.generate(
            prompts, row_limits, seeds.to_numpy(), sampling, stop_id
        )
        return make_struct_array(
            texts.is_null(),
            prompt_tokens=prompts.lengths.astype(np.int32),
            new_ids=new_ids,
            response=tokenizer.decode(new_ids, skip_special=True),
            **({"prompt_ids": prompts} if keep_prompt else {}),
        )

    default_limit = lit(sampling.max_new_tokens)
    limits = coalesce(limit, default_limit) if limit else default_limit
    seeds = xxhash64(lit(sampling.seed), *keys)
    has_stop_token = array_contains("new_ids", stop_id)
    temp_names = {"messages": "_messages", "text": "_text"}
    return (
        df.withColumns({"_question": col(question_col), "_seed": seeds})
        .withColumnsRenamed(temp_names)
        .transform(prompt_messages, assistant.system_prompt, "_question")
        .transform(render_generation_prompt, assistant.template)
        .transform(with_fields, generate_answers("text", limits, "_seed"))
        .withColumn(
            "finish_reason",
            when(has_stop_token, "stop").when(~has_stop_token, "length"),
        )
        .drop("_question", "_seed", *temp_names)
        .withColumnsRenamed({temp_name: name for name, temp_name in temp_names.items()})
    )


def _prepare_model(
    spark: SparkSession, model: LanguageModel, top_k: int = 0
) -> LanguageModel:
    """Precompute next-token score summaries for a table model with an adapter, distributing the work across tasks."""
    if not isinstance(model, TableModel) or model.adapter is None:
        return model
    model_broadcast = broadcast_model(spark, model)

    @batch_udf("array<double>")
    def summarize(previous_ids: pa.Array) -> pa.Array:
        return Ragged.from_matrix(
            model_broadcast.value.unlisted_summary(previous_ids.to_numpy(), top_k)
        ).to_arrow()

    summaries = (
        spark.range(model.size)
        .withColumn("summary", summarize("id"))
        .toArrow()
        .sort_by("id")
    )
    return model.with_summary(to_matrix(summaries["summary"]), top_k)


def get_target_mask(labels: Ragged) -> np.ndarray:
    """Return a mask of the supervised tokens. Each row's first token is excluded, as no earlier token predicts it."""
    return (labels.values != IGNORED_LABEL) & (labels.places > 0)


def _example_loss(examples: DataFrame, model: LanguageModel) -> Column:
    model_broadcast = broadcast_model(
        examples.sparkSession, _prepare_model(examples.sparkSession, model)
    )

    @batch_udf("n_tokens long, loss_sum double", model.batch_rows)
    def score_examples(input_ids: pa.Array, labels: pa.Array) -> pa.Array:
        sequences = Ragged.from_arrow(input_ids)
        is_target = get_target_mask(Ragged.from_arrow(labels))
        losses = model_broadcast.value.token_losses(sequences, is_target)
        return make_struct_array(
            n_tokens=sequences.like(is_target).sums(),
            loss_sum=np.bincount(
                sequences.rows[is_target], losses, len(sequences)
            ).astype(np.float64),
        )

    return score_examples("input_ids", "labels")


def validation_loss(
    examples: DataFrame, models: Mapping[str, LanguageModel], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the total and mean loss over supervised tokens for each group and ``model_name``.

    All models are evaluated in a single pass over the examples.
    """
    losses = {
        f"loss_{i}": _example_loss(examples, model)
        for i, model in enumerate(models.values())
    }
    totals_sql = ", ".join(
        f"""struct({to_sql_literal(name)} AS model_name, count(*) AS n_examples,
                   coalesce(sum({loss_col}.n_tokens), 0) AS n_tokens, coalesce(sum({loss_col}.loss_sum), 0) AS loss_sum)"""
        for name, loss_col in zip(models, losses)
    )
    per_model = (
        examples.withColumns(losses)
        .groupBy(*by)
        .agg(expr(f"inline(array({totals_sql}))"))
    )
    return per_model.withColumn("mean_loss", try_divide("loss_sum", "n_tokens"))


def summarize_stop_reasons(
    generations: DataFrame,
    stop_id: int,
    max_new_tokens: int = MAX_NEW_TOKENS,
    by: Sequence[str] = ("run_id",),
) -> DataFrame:
    """Count the raw generations in each group that emitted the stop token, hit the token limit or failed.

    Rows are reduced to their outcome first, so deduplicating a repeated ``generation_id`` shuffles no token arrays.
    """
    stop_position = f"array_position(new_ids, {stop_id})"
    outcomes = strip_prompt(generations).selectExpr(
        "generation_id",
        *by,
        f"{stop_position} > 0 AS stopped",
        f"CASE WHEN {stop_position} > 0 THEN {stop_position} - 1 WHEN n_new >= {max_new_tokens} THEN n_new END AS length",
    )
    aggregates = aliased_exprs(
        n_generations="count(*)",
        n_stopped="count_if(stopped)",
        n_capped="count(length) - count_if(stopped)",
        n_failed="count(*) - count(length)",
        mean_answer_tokens="avg(length)",
    )
    return outcomes.distinct().groupBy(*by).agg(*aggregates)
