"""Save and load adapter weights together with the vocabulary and chat format they depend on."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tuneprep.models.adapter import Adapter
from tuneprep.models.language import Assistant, TableModel
from tuneprep.runtime import collect_bounded
from tuneprep.settings import DEFAULT_SAMPLING, ChatTemplate, Sampling
from tuneprep.sources.models import (
    MAX_VOCABULARY,
    sort_by_token,
    load_tokenizer,
    to_matrix,
)
from tuneprep.sources.sinks import read_chat_format, write_chat_format
from tuneprep.sources.store import Store, Table
from tuneprep.sources.tables import SCHEMAS

WEIGHT_COLUMNS = "token_no long, lora_a array<double>, lora_b array<double>, alpha double, loss_before double, loss_after double"

ADAPTER = Table("adapter", WEIGHT_COLUMNS + ", base_fingerprint string")
VOCABULARY = Table("vocabulary", SCHEMAS["token_vocab"])


def save_adapter(
    store: Store,
    weights: DataFrame,
    vocabulary: DataFrame,
    base: TableModel,
    system_prompt: str,
    template: ChatTemplate,
) -> None:
    """Atomically replace the stored adapter with one for ``base``. Missing loss columns are written as null."""
    missing_loss_columns = dict.fromkeys(
        {"loss_before", "loss_after"} - set(weights.columns), lit(None).cast("double")
    )
    with store.commit(replace=True) as commit:
        commit.write(
            ADAPTER,
            weights.withColumns(
                {**missing_loss_columns, "base_fingerprint": lit(base.fingerprint)}
            ),
        )
        commit.write(VOCABULARY, vocabulary)
        write_chat_format(commit, system_prompt, template)


def load_assistant(
    store: Store,
    base_models: Iterable[TableModel],
    sampling: Sampling = DEFAULT_SAMPLING,
) -> Assistant:
    """Build an assistant from the saved adapter, vocabulary and chat format, matching the base model by fingerprint."""
    if not store.paths(ADAPTER):
        raise ValueError(f"{store.folder} holds no saved adapter")
    weights = store.read(ADAPTER).drop("loss_before", "loss_after")
    rows = sort_by_token(
        collect_bounded(weights, MAX_VOCABULARY, "the saved adapter"),
        "token_no",
        "the saved adapter",
    )
    base = next(
        (
            model
            for model in base_models
            if model.fingerprint == rows["base_fingerprint"][0].as_py()
        ),
        None,
    )
    if base is None:
        raise ValueError(
            f"the adapter in {store.folder} was made for none of the given models"
        )
    tokenizer = load_tokenizer(store.read(VOCABULARY))
    if not tokenizer.size == base.size == rows.num_rows:
        raise ValueError(
            f"the adapter in {store.folder}, its vocabulary and its model differ in size"
        )
    adapter = Adapter(
        to_matrix(rows["lora_a"]), to_matrix(rows["lora_b"]), rows["alpha"][0].as_py()
    )
    return Assistant(
        base.with_adapter(adapter), tokenizer, sampling, *read_chat_format(store)
    )
