"""Plans for generating answers with a language model.

Where accepted, ``model``, ``system_prompt``, ``template`` and ``adapter_dir`` select the model and the
chat format; see ``InputTables.assistant``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tuneprep.jobs import answer, evaluate, finetune, prepare
from tuneprep.models.encoders import TokenEncoder
from tuneprep.models.language import Assistant, LanguageModel
from tuneprep.operators.chat import prompt_messages, render_generation_prompt
from tuneprep.operators.generation import generate, summarize_stop_reasons
from tuneprep.operators.metrics import METRICS, rouge_l
from tuneprep.operators.prefixes import compute_shared_prefixes
from tuneprep.operators.relational import union_all
from tuneprep.operators.tokens import tokenize
from tuneprep.plans import training
from tuneprep.plans.inputs import (
    BASE_MODEL,
    DATED_TEMPLATE,
    InputTables,
    get_output_store,
)
from tuneprep.runtime import spread
from tuneprep.settings import (
    ADAPTER_ALPHA,
    DEFAULT_SAMPLING,
    END_OF_TURN,
    EVALUATION_SIZE,
    GREEDY,
    SYSTEM_PROMPT,
    Sampling,
)
from tuneprep.sources.adapters import ADAPTER, save_adapter
from tuneprep.sources.sinks import read_chat_format
from tuneprep.sources.store import Store

SWEEP_SETTINGS = {
    "default": DEFAULT_SAMPLING,
    "wide": Sampling(top_p=0.9),
    "warm": Sampling(temperature=0.7),
}


def answer_prompts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | LanguageModel | None = None,
    sampling: Sampling = DEFAULT_SAMPLING,
    system_prompt: str | None = None,
    template: str | None = None,
    adapter_dir: str | None = None,
) -> DataFrame:
    """Answer every request that has no stored answer yet, and return all requests from the store."""
    inputs = InputTables(spark, data_dir, checked=True)
    requests = inputs.table("prompt_requests")
    store = get_output_store(spark, output, "answers")
    assistant = inputs.assistant(model, sampling, system_prompt, template, adapter_dir)
    answer.answer_requests(requests, assistant, store)
    return answer.read_answered_requests(store, among=requests).drop("requested_at")


def shared_prefix_plan(
    spark: SparkSession,
    data_dir: str,
    system_prompt: str = SYSTEM_PROMPT,
    template: str | None = None,
) -> DataFrame:
    """Sort pending prompts for prefix caching and count the reusable tokens in each."""
    inputs = InputTables(spark, data_dir)
    accepted = (
        inputs.table("prompt_requests")
        .where(answer.rejection_reason().isNull())
        .select("request_id", "prompt")
    )
    messages = prompt_messages(spread(accepted, "request_id").distinct(), system_prompt)
    return compute_shared_prefixes(
        tokenize(
            render_generation_prompt(messages, inputs.template(template)),
            inputs.tokenizer(),
        )
    )


def answer_from_adapter(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    adapter_dir: str | None = None,
    model: str = BASE_MODEL,
    sampling: Sampling = DEFAULT_SAMPLING,
) -> DataFrame:
    """Answer every request using only a saved adapter and its base model, retaining the prompt token ids.

    ``adapter_dir`` is the output of ``finetune_adapter`` or ``package_adapter``. If omitted, the latter runs first.
    """
    inputs = InputTables(spark, data_dir, checked=True)
    requests = inputs.table("prompt_requests")
    store = get_output_store(spark, output, "adapter-answers")
    if adapter_dir is None:
        package_adapter(
            spark, data_dir, adapter_dir := f"{store.folder}/adapter", model
        )
    assistant = inputs.assistant(model, sampling, adapter_dir=adapter_dir)
    answer.answer_requests(requests, assistant, store, answer.ANSWERS_WITH_PROMPTS)
    answered_requests = answer.read_answered_requests(
        store, answer.ANSWERS_WITH_PROMPTS, requests
    )
    return answered_requests.select(
        "request_id", "status", "prompt_ids", "new_ids", "response"
    )


def package_adapter(
    spark: SparkSession,
    data_dir: str,
    output: str,
    model: str = BASE_MODEL,
    alpha: float = ADAPTER_ALPHA,
    system_prompt: str = SYSTEM_PROMPT,
    template: str = DATED_TEMPLATE,
) -> DataFrame:
    """Save externally trained adapter weights to one directory, along with their vocabulary and chat format."""
    inputs = InputTables(spark, data_dir, checked=True)
    store = get_output_store(spark, output, "adapter")
    weights = inputs.table("adapter_weights").where(col("model_name") == model)
    adapter_df = weights.withColumn("alpha", lit(float(alpha)))
    vocabulary = inputs.table("token_vocab")
    save_adapter(
        store,
        adapter_df,
        vocabulary,
        inputs.model(model),
        system_prompt,
        inputs.template(template),
    )
    return store.read(ADAPTER)


def generate_greedy(
    spark: SparkSession,
    data_dir: str,
    model: str | LanguageModel | None = None,
    adapter_dir: str | None = None,
) -> DataFrame:
    """Answer every test question with greedy decoding so that outputs can be compared exactly."""
    inputs = InputTables(spark, data_dir)
    questions = spread(inputs.gold(), "example_id")
    assistant = inputs.assistant(model, GREEDY, adapter_dir=adapter_dir)
    answers = generate(questions, assistant, "instruction", ["example_id"])
    return answers.select(
        "example_id", "prompt_tokens", "new_ids", "finish_reason", "response"
    )


def train_and_answer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = BASE_MODEL,
    recipe: finetune.FinetuneConfig = finetune.DEFAULT_FINETUNE_CONFIG,
    template: str | None = None,
) -> DataFrame:
    """Train and save an adapter, then reload it and answer every test question with greedy decoding."""
    adapter_dir = get_output_store(spark, output, "adapter").folder
    training.finetune_adapter(spark, data_dir, adapter_dir, model, recipe, template)
    return generate_greedy(spark, data_dir, model, adapter_dir=adapter_dir)


def decoding_sweep(
    spark: SparkSession,
    data_dir: str,
    model: str | LanguageModel | None = None,
    settings: Mapping[str, Sampling] = SWEEP_SETTINGS,
    adapter_dir: str | None = None,
) -> DataFrame:
    """Compare sampling settings by generating and scoring answers to the test questions under each one."""
    inputs = InputTables(spark, data_dir)
    questions = spread(inputs.gold(), "example_id")
    assistant = inputs.assistant(model, adapter_dir=adapter_dir)

    def generate_for_setting(name: str, sampling: Sampling) -> DataFrame:
        setting_columns = {
            "setting": name,
            "temperature": float(sampling.temperature),
            "top_p": float(sampling.top_p),
        }
        tagged_df = questions.withColumns(
            {column: lit(value) for column, value in setting_columns.items()}
        )
        return generate(
            tagged_df,
            replace(assistant, sampling=sampling),
            "instruction",
            ["setting", "example_id"],
        )

    answers = union_all(
        [generate_for_setting(name, sampling) for name, sampling in settings.items()]
    )
    return rouge_l(answers.withColumnRenamed("response", "prediction")).select(
        "setting",
        "example_id",
        "temperature",
        "top_p",
        "new_ids",
        "prediction",
        col("f1").alias("rougeL"),
    )


def resume_test_generation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | LanguageModel | None = None,
    adapter_dir: str | None = None,
) -> DataFrame:
    """Resume interrupted evaluations, keeping each run's saved predictions and generating only the missing ones."""
    inputs = InputTables(spark, data_dir, checked=True)
    store = get_output_store(spark, output, "completed")
    assistant = inputs.assistant(model, adapter_dir=adapter_dir)
    return answer.complete_predictions(
        inputs.gold(), inputs.table("run_predictions"), assistant, store
    )


def evaluate_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | LanguageModel | None = None,
    sampling: Sampling = DEFAULT_SAMPLING,
    encoder: TokenEncoder | None = None,
    n_examples: int = EVALUATION_SIZE,
    system_prompt: str | None = None,
    template: str | None = None,
    adapter_dir: str | None = None,
    training_set: str | None = None,
) -> DataFrame:
    """Evaluate a model on the first ``n_examples`` test questions with all seven metrics and write the results.

    If ``training_set`` (an output of ``prepare_from_dataset_files``) is given, use its test pairs and chat format.
    """
    inputs = InputTables(spark, data_dir, checked=True)
    store = get_output_store(spark, output, "evaluation")
    encoder = encoder or inputs.encoder()
    assistant = inputs.assistant(model, sampling, system_prompt, template, adapter_dir)
    if training_set is None:
        gold = inputs.gold()
    else:
        training_store = Store(spark, training_set)
        saved_prompt, saved_template = read_chat_format(training_store)
        assistant = replace(
            assistant, system_prompt=saved_prompt, template=saved_template
        )
        gold = prepare.read_prepared_gold(training_store)
    scored_df = evaluate.evaluate_model(gold, assistant, encoder, store, n_examples)
    return scored_df.select(
        "example_id", "reference", "new_ids", "prediction", *METRICS
    )


def compare_base_and_tuned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure fine-tuning gains by evaluating every stored model on the full test split with greedy decoding."""
    inputs = InputTables(spark, data_dir, checked=True)
    gold, encoder = inputs.gold(), inputs.encoder()
    assistants = {
        name: Assistant(model, inputs.tokenizer(), GREEDY)
        for name, model in inputs.models().items()
    }
    return evaluate.compare_models(
        gold, assistants, encoder, get_output_store(spark, output, "comparison")
    )


def evaluate_adapter(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    adapter_dir: str | None = None,
    model: str = BASE_MODEL,
    sampling: Sampling = DEFAULT_SAMPLING,
) -> DataFrame:
    """Evaluate the frozen base model on the full test split with and without a saved adapter.

    ``adapter_dir`` is the output of ``finetune_adapter``. If omitted, an adapter is trained first. Both variants use
    the chat format saved with the adapter.
    """
    inputs = InputTables(spark, data_dir, checked=True)
    store = get_output_store(spark, output, "adapter-evaluation")
    if adapter_dir is None:
        training.finetune_adapter(
            spark, data_dir, adapter_dir := f"{store.folder}/training", model
        )
    adapted = inputs.assistant(model, sampling, adapter_dir=adapter_dir)
    assistants = {
        model: replace(adapted, model=adapted.model.with_adapter(None)),
        f"{model}+adapter": adapted,
    }
    return evaluate.compare_models(inputs.gold(), assistants, inputs.encoder(), store)


def generation_stop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's generations that emitted a stop token, hit the token limit or failed."""
    inputs = InputTables(spark, data_dir)
    return summarize_stop_reasons(
        inputs.table("raw_generations"), inputs.tokenizer().token_id(END_OF_TURN)
    )
