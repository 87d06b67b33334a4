"""Load tokenizers, encoders, templates and models from their tables, enforcing size limits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tuneprep.models.encoders import StaticEncoder
from tuneprep.models.language import TableModel
from tuneprep.models.tokenizers import VocabularyTokenizer
from tuneprep.runtime import collect_bounded
from tuneprep.settings import ChatTemplate

MAX_VOCABULARY = 300_000
MAX_WEIGHT_ROWS = 1_000_000


def sort_by_token(rows: pa.Table, id_column: str, description: str) -> pa.Table:
    """Sort rows by token ID, validating that there are no nulls and that the IDs are consecutive from 0."""
    columns_with_nulls = [name for name in rows.column_names if rows[name].null_count]
    if columns_with_nulls:
        raise ValueError(f"{description} lacks values of {columns_with_nulls}")
    rows = rows.sort_by(id_column)
    if not rows.num_rows or not np.array_equal(
        rows[id_column].to_numpy(), np.arange(rows.num_rows)
    ):
        raise ValueError(
            f"{description} must have one row for each {id_column} from 0, without gaps"
        )
    return rows


def to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_column).to_numpy().reshape(len(list_column), -1)


def _collect_vocabulary(vocabulary: DataFrame, *extra_columns: str) -> pa.Table:
    selected = vocabulary.select("token_no", "token", "is_special", *extra_columns)
    return sort_by_token(
        collect_bounded(selected, MAX_VOCABULARY, "the vocabulary"),
        "token_no",
        "the vocabulary",
    )


def _tokenizer(rows: pa.Table) -> VocabularyTokenizer:
    return VocabularyTokenizer(
        rows["token"].to_pylist(), rows["token"].filter(rows["is_special"]).to_pylist()
    )


def load_tokenizer(vocabulary: DataFrame) -> VocabularyTokenizer:
    """Load a tokenizer from a ``token_vocab`` table."""
    return _tokenizer(_collect_vocabulary(vocabulary))


def load_encoder(vocabulary: DataFrame) -> StaticEncoder:
    """Load a token encoder, including its tokenizer, from a ``token_vocab`` table."""
    rows = _collect_vocabulary(vocabulary, "embedding")
    return StaticEncoder(_tokenizer(rows), to_matrix(rows["embedding"]))


def load_template(templates: DataFrame, name: str) -> ChatTemplate:
    """Load the named template from a ``chat_templates`` table."""
    row = templates.where(col("template_name") == name).drop("template_name").first()
    if row is None:
        raise ValueError(f"there is no chat template named {name!r}")
    return ChatTemplate(**row.asDict())


def load_models(weights: DataFrame) -> dict[str, TableModel]:
    """Load all models from a ``model_weights`` table, keyed by name."""
    selected = weights.select(
        "model_name",
        "prev_no",
        "candidates.token_no",
        "candidates.logit",
        "candidates.repeat_weight",
    )
    rows = collect_bounded(selected, MAX_WEIGHT_ROWS, "the table of model weights")
    return {
        name: _build_model(
            sort_by_token(
                rows.filter(pc.field("model_name") == name), "prev_no", f"model {name}"
            )
        )
        for name in sorted(rows["model_name"].unique().to_pylist())
    }


def load_model(weights: DataFrame, name: str) -> TableModel:
    """Load the named model from a ``model_weights`` table."""
    models = load_models(weights.where(col("model_name") == name))
    if name not in models:
        raise ValueError(f"there is no model named {name!r}")
    return models[name]


def _build_model(rows: pa.Table) -> TableModel:
    n_candidates = pc.list_value_length(rows["token_no"]).to_numpy()
    candidate_mask = np.arange(max(1, n_candidates.max())) < n_candidates[:, None]

    def pad_column(column: str, pad_value: np.generic) -> np.ndarray:
        values = np.full(candidate_mask.shape, pad_value)
        values[candidate_mask] = pc.list_flatten(rows[column]).to_numpy()
        return values

    return TableModel(
        candidates=pad_column("token_no", np.int32(0)),
        logits=pad_column("logit", np.float64("-inf")),
        repeat_weights=pad_column("repeat_weight", np.float64(0)),
    )
