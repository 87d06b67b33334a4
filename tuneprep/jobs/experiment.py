"""Run an experiment from raw lines to evaluation metrics. Each stage reads the previous stage's output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tuneprep.jobs.answer import TEST_ANSWERS_WITH_PROMPTS, answer_gold_pairs
from tuneprep.jobs.evaluate import publish_results
from tuneprep.jobs.finetune import (
    DEFAULT_FINETUNE_CONFIG,
    FinetuneConfig,
    finetune_on_packs,
)
from tuneprep.jobs.prepare import prepare_from_lines, read_prepared_gold
from tuneprep.models.encoders import TokenEncoder
from tuneprep.models.language import TableModel
from tuneprep.operators.relational import union_all
from tuneprep.settings import DEFAULT_SAMPLING, DEFAULT_TEMPLATE, ChatTemplate, Sampling
from tuneprep.sources.adapters import load_assistant
from tuneprep.sources.models import load_tokenizer
from tuneprep.sources.store import Store

# Output subfolder for each experiment stage.
STAGES = ("training_set", "adapter", "evaluation")


def run_experiment(
    lines: DataFrame,
    vocabulary: DataFrame,
    base: TableModel,
    encoder: TokenEncoder,
    store: Store,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    recipe: FinetuneConfig = DEFAULT_FINETUNE_CONFIG,
    sampling: Sampling = DEFAULT_SAMPLING,
) -> DataFrame:
    """Prepare a dataset from raw lines, train an adapter on its packs and evaluate on its test pairs.

    Returns the stored results: a ``weights`` row per token and an ``answer`` row per test pair (see ``kind``), each
    with the validation losses and the seven metrics. A rerun prepares the lines again; if the packs are unchanged,
    training resumes from the last checkpoint and saved answers are reused.
    """
    dataset_store, adapter_store, eval_store = map(store.child, STAGES)
    format_args = recipe.system_prompt, template, recipe.max_length
    prepare_from_lines(
        lines, load_tokenizer(vocabulary), dataset_store, *format_args, recipe.seed
    )
    weights = finetune_on_packs(dataset_store, vocabulary, base, adapter_store, recipe)
    assistant = load_assistant(adapter_store, [base], sampling)
    predictions = answer_gold_pairs(
        read_prepared_gold(dataset_store),
        assistant,
        eval_store,
        TEST_ANSWERS_WITH_PROMPTS,
    )
    metrics = weights.select("loss_before", "loss_after").first().asDict()
    metrics |= publish_results(predictions, encoder, eval_store)

    answer_cols = "reference", "prompt_ids", "new_ids", "prediction AS response"
    outputs = [
        weights.selectExpr(
            "'weights' AS kind", "token_no AS item_id", "lora_a", "lora_b"
        ),
        predictions.selectExpr(
            "'answer' AS kind", "example_id AS item_id", *answer_cols
        ),
    ]
    return union_all(outputs).withColumns(
        {name: lit(value).cast("double") for name, value in metrics.items()}
    )
