"""Token-level transforms: encode, label, truncate, pad and decode. Only padding requires a shuffle."""

from __future__ import annotations

import re
from os.path import commonprefix
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    col,
    concat,
    least,
    lit,
    regexp_count,
    when,
)

from tuneprep.functions import tokens
from tuneprep.functions.chat import (
    assistant_mask_runs,
    render_chat_text,
    header_search_mask_runs,
)
from tuneprep.functions.sql import with_fields, with_formulas
from tuneprep.models.tokenizers import Tokenizer
from tuneprep.operators.chat import with_training_messages
from tuneprep.runtime import broadcast_model
from tuneprep.settings import (
    DEFAULT_TEMPLATE,
    IGNORED_LABEL,
    MAX_LENGTH,
    SYSTEM_PROMPT,
    ChatTemplate,
    require_positive,
)


def tokenize(df: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Add ``input_ids``, their ``offsets`` in code points and ``n_tokens``; all are null if the text is null."""
    encoded = tokens.encode(col(text), broadcast_model(df.sparkSession, tokenizer))
    return with_fields(df, encoded).withColumn("n_tokens", array_size("input_ids"))


def response_labels(
    df: DataFrame, tokenizer: Tokenizer, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Add the ``input_ids`` of the rendered ``messages``, response-only ``labels`` and ``n_supervised``.

    Labels equal the token ids for assistant content and its end-of-turn marker, and are -100 elsewhere.
    Labels are not shifted.
    """
    broadcast_tokenizer = broadcast_model(df.sparkSession, tokenizer)
    return with_fields(
        df,
        tokens.encode_with_labels(
            render_chat_text(template),
            assistant_mask_runs(template),
            broadcast_tokenizer,
        ),
    )


def truncate(labelled: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """Keep the first ``max_length`` ids and labels. Adds ``full_length`` and ``truncated``.

    Truncation can remove an entire response; such rows are kept, with ``n_supervised`` set to 0.
    """
    require_positive(max_length=max_length)
    truncated_labels = f"slice(labels, 1, {max_length})"
    return with_formulas(
        with_formulas(
            labelled,
            full_length="array_size(labels)",
            truncated=f"array_size(labels) > {max_length}",
        ),
        input_ids=f"if(truncated, slice(input_ids, 1, {max_length}), input_ids)",
        labels=f"if(truncated, {truncated_labels}, labels)",
        n_supervised=f"if(truncated, array_size(array_remove({truncated_labels}, {IGNORED_LABEL})), n_supervised)",
    )


def training_examples(
    pairs: DataFrame,
    tokenizer: Tokenizer,
    system_prompt: str = SYSTEM_PROMPT,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Convert complete pairs into labelled, truncated training examples in one narrow stage."""
    labelled = response_labels(
        with_training_messages(pairs, system_prompt), tokenizer, template
    )
    return truncate(labelled, max_length).drop("messages")


def marker_conflicts(
    pairs: DataFrame,
    tokenizer: Tokenizer,
    system_prompt: str = SYSTEM_PROMPT,
    template: ChatTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Return the complete pairs whose content contains special tokens, counted in ``n_markers``.

    ``n_supervised`` is the true response length, and ``n_supervised_by_search`` is the number of tokens that a
    trainer would supervise if it searched the text for headers instead.
    """
    marker_pattern = lit("|".join(map(re.escape, tokenizer.special_tokens)))
    n_markers = regexp_count("instruction", marker_pattern) + regexp_count(
        "output", marker_pattern
    )
    counts = tokens.count_tokens(
        render_chat_text(template),
        broadcast_model(pairs.sparkSession, tokenizer),
        n_supervised=assistant_mask_runs(template),
        n_supervised_by_search=header_search_mask_runs(template),
    )
    # Prefilter on the markers' common prefix: a substring search rules out nearly every pair far faster than the regex.
    marker_prefix = commonprefix(list(tokenizer.special_tokens))
    candidates = pairs.where(
        col("instruction").contains(marker_prefix)
        | col("output").contains(marker_prefix)
    )
    conflicts = candidates.withColumn("n_markers", n_markers).where(
        col("n_markers") > 0
    )
    return with_fields(with_training_messages(conflicts, system_prompt), counts).drop(
        "messages"
    )


def pad_batch(
    df: DataFrame, pad_id: int, side: Literal["left", "right"], batch: str = "batch_no"
) -> DataFrame:
    """Pad ``input_ids``, and ``labels`` if present, to the longest row of each batch.

    Adds that length as ``padded_length``, and an ``attention_mask``. The mask is derived from lengths, because
    the padding id also occurs as a real token.
    """
    if side not in ("left", "right"):
        raise ValueError(f"side must be 'left' or 'right', got {side!r}")
    length = array_size("input_ids")

    def pad(values: Column, pad_value: int) -> Column:
        padding = array_repeat(lit(pad_value), col("padded_length") - length)
        return concat(padding, values) if side == "left" else concat(values, padding)

    padded_cols = {
        "input_ids": pad(col("input_ids"), pad_id),
        "attention_mask": pad(array_repeat(lit(1), length), 0),
    }
    if "labels" in df.columns:
        padded_cols["labels"] = pad(col("labels"), IGNORED_LABEL)
    return df.withColumn(
        "padded_length", F.max(length).over(Window.partitionBy(batch))
    ).withColumns(padded_cols)


def strip_prompt(generations: DataFrame) -> DataFrame:
    """Add ``new_ids``, the ``output_ids`` after the first ``prompt_len``, and ``n_new``.

    Both are null where the prompt length is null or negative.
    """
    n_ids = array_size("output_ids")
    response_ids = F.slice("output_ids", least("prompt_len", n_ids) + 1, n_ids)
    stripped = generations.withColumn(
        "new_ids", when(col("prompt_len") >= 0, response_ids)
    )
    return stripped.withColumn("n_new", array_size("new_ids"))


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids: str, text: str, skip_special: bool = False
) -> DataFrame:
    """Decode column ``ids`` into column ``text``, optionally skipping special tokens."""
    broadcast_tokenizer = broadcast_model(df.sparkSession, tokenizer)
    return df.withColumn(
        text, tokens.decode(col(ids), broadcast_tokenizer, skip_special)
    )


def decode_generations(generations: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode new tokens as ``response`` and all ``output_ids`` as ``full_text``. ``n_invalid`` counts skipped ids."""
    invalid_ids = F.filter(
        "output_ids",
        lambda token: token.isNull() | ~token.between(0, tokenizer.size - 1),
    )
    return (
        strip_prompt(generations)
        .transform(decode, tokenizer, "new_ids", "response", skip_special=True)
        .transform(decode, tokenizer, "output_ids", "full_text")
        .withColumn("n_invalid", array_size(invalid_ids))
    )
