"""Input loaders shared across plans."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tuneprep.models.encoders import StaticEncoder
from tuneprep.models.language import Assistant, LanguageModel, TableModel
from tuneprep.models.tokenizers import VocabularyTokenizer
from tuneprep.operators.alignment import align_predictions
from tuneprep.operators.dataset import select_complete_pairs, select_gold_pairs
from tuneprep.operators.tokens import training_examples
from tuneprep.runtime import new_scratch_path, spread
from tuneprep.settings import (
    DEFAULT_SAMPLING,
    DEFAULT_TEMPLATE,
    MAX_LENGTH,
    ChatTemplate,
    Sampling,
)
from tuneprep.sources.adapters import load_assistant
from tuneprep.sources.models import (
    load_encoder,
    load_model,
    load_models,
    load_template,
    load_tokenizer,
)
from tuneprep.sources.store import Store
from tuneprep.sources.tables import read_checked_table, read_table

BASE_MODEL, TUNED_MODEL = "base", "tuned"

# The stored template that trims each message and adds a date to the system turn.
DATED_TEMPLATE = "headers_dated"


class InputTables:
    """Reader for the tables in a data directory. If ``checked`` is set, each stored schema is validated on read."""

    def __init__(self, spark: SparkSession, data_dir: str, checked: bool = False):
        self._spark, self._data_dir = spark, data_dir
        self._read = read_checked_table if checked else read_table
        self._tokenizer: VocabularyTokenizer | None = None

    def table(self, name: str) -> DataFrame:
        return self._read(self._spark, self._data_dir, name)

    def pairs(self, *splits: str) -> DataFrame:
        """Return the complete pairs in the given splits (default: all), repartitioned for expensive per-row work."""
        return spread(
            select_complete_pairs(self.table("qa_pairs"), *splits), "example_id"
        )

    def examples(self, *splits: str, max_length: int = MAX_LENGTH) -> DataFrame:
        """Return the complete pairs as token ids and labels, truncated to ``max_length``."""
        return training_examples(
            self.pairs(*splits), self.tokenizer(), max_length=max_length
        )

    def gold(self) -> DataFrame:
        return select_gold_pairs(self.table("qa_pairs"))

    def aligned(self) -> DataFrame:
        """Return each run's prediction for each gold pair, ready for scoring."""
        return align_predictions(self.gold(), self.table("run_predictions"))

    def requests(self) -> DataFrame:
        return self.table("prompt_requests").dropDuplicates(["request_id"])

    def generations(self) -> DataFrame:
        return self.table("raw_generations").dropDuplicates(["generation_id"])

    def _parameters(self, name: str) -> DataFrame:
        """Read a model parameter table, skipping the schema check because its loader validates every value."""
        return read_table(self._spark, self._data_dir, name)

    def tokenizer(self) -> VocabularyTokenizer:
        if self._tokenizer is None:
            self._tokenizer = load_tokenizer(self._parameters("token_vocab"))
        return self._tokenizer

    def encoder(self) -> StaticEncoder:
        encoder = load_encoder(self._parameters("token_vocab"))
        self._tokenizer = encoder.tokenizer
        return encoder

    def model(self, name: str) -> TableModel:
        return load_model(self._parameters("model_weights"), name)

    def models(self) -> dict[str, TableModel]:
        return load_models(self._parameters("model_weights"))

    def template(self, name: str | None) -> ChatTemplate:
        """Load a stored template by name, or return the default if ``name`` is None."""
        return (
            DEFAULT_TEMPLATE
            if name is None
            else load_template(self.table("chat_templates"), name)
        )

    def assistant(
        self,
        model: str | LanguageModel | None = None,
        sampling: Sampling = DEFAULT_SAMPLING,
        system_prompt: str | None = None,
        template: str | None = None,
        adapter_dir: str | None = None,
    ) -> Assistant:
        """Build an assistant from a model name or instance (default: the tuned model) and this directory's tokenizer.

        If ``adapter_dir`` is given, load that adapter onto its base model instead, using its saved vocabulary
        and chat format. An explicit ``system_prompt`` or ``template`` overrides the default or saved value.
        """
        if isinstance(model, str) or (model is None and adapter_dir is None):
            model = self.model(model or TUNED_MODEL)
        if adapter_dir is None:
            assistant = Assistant(model, self.tokenizer(), sampling)
        else:
            base_models = self.models().values() if model is None else [model]
            assistant = load_assistant(
                Store(self._spark, adapter_dir), base_models, sampling
            )
        if system_prompt is not None:
            assistant = replace(assistant, system_prompt=system_prompt)
        return (
            assistant
            if template is None
            else replace(assistant, template=self.template(template))
        )


def get_output_store(spark: SparkSession, output: str | None, label: str) -> Store:
    """Return the store at ``output``, defaulting to a new path in the shared scratch directory."""
    return Store(spark, output or new_scratch_path(spark, label))
