"""Column functions over a broadcast ``Tokenizer``. A null input gives a null result."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql.functions import when

from tuneprep.functions.batches import (
    Ragged,
    fill_null_strings,
    batch_udf,
    make_struct_array,
)
from tuneprep.settings import IGNORED_LABEL


def encode(text: Column, tokenizer: Broadcast) -> Column:
    """Tokenize text into ``input_ids`` and token start ``offsets``, measured in code points."""

    @batch_udf("input_ids array<int>, offsets array<int>", streamed=True)
    def encode_texts(texts: pa.Array) -> pa.Array:
        ids, offsets = tokenizer.value.encode(fill_null_strings(texts))
        return make_struct_array(
            texts.is_null(), input_ids=ids, offsets=ids.like(offsets.astype(np.int32))
        )

    return encode_texts(text)


def encode_with_labels(text: Column, spans: Column, tokenizer: Broadcast) -> Column:
    """Tokenize text into ``input_ids``, ``labels`` and ``n_supervised``.

    ``spans`` holds the lengths of alternating masked and supervised text spans. A token belongs to the
    span in which it starts.
    """

    @batch_udf(
        "input_ids array<int>, labels array<int>, n_supervised int", streamed=True
    )
    def label_texts(texts: pa.Array, span_lengths: pa.Array) -> pa.Array:
        ids, offsets = tokenizer.value.encode(fill_null_strings(texts))
        supervised = _supervised_mask(
            ids.like(offsets), Ragged.from_arrow(span_lengths, null=0)
        )
        return make_struct_array(
            texts.is_null(),
            input_ids=ids,
            labels=ids.like(np.where(supervised.values, ids.values, IGNORED_LABEL)),
            n_supervised=supervised.sums().astype(np.int32),
        )

    return label_texts(text, spans)


def count_tokens(text: Column, tokenizer: Broadcast, **spans: Column) -> Column:
    """Count all tokens as ``n_tokens``, and the supervised tokens for each named column in ``spans``.

    The worker returns only counts, which is much cheaper than returning the ids.
    """
    names = list(spans)

    @batch_udf(", ".join(f"{name} int" for name in ["n_tokens", *names]))
    def count_texts(texts: pa.Array, *span_lengths: pa.Array) -> pa.Array:
        ids, offsets = tokenizer.value.encode(fill_null_strings(texts))
        counts = {"n_tokens": ids.lengths}
        for name, lengths in zip(names, span_lengths):
            counts[name] = _supervised_mask(
                ids.like(offsets), Ragged.from_arrow(lengths, null=0)
            ).sums()
        return make_struct_array(
            texts.is_null(),
            **{name: values.astype(np.int32) for name, values in counts.items()},
        )

    return count_texts(text, *spans.values())


def decode(ids: Column, tokenizer: Broadcast, skip_special: bool) -> Column:
    """Decode an array of token ids to text, skipping null and out-of-vocabulary ids."""

    @batch_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return tokenizer.value.decode(Ragged.from_arrow(id_lists), skip_special)

    return when(ids.isNotNull(), decode_ids(ids))


def _supervised_mask(offsets: Ragged, spans: Ragged) -> Ragged:
    """Flag the tokens that start in a supervised span. Every row must have an even number of spans."""
    token_starts = (offsets.rows << 32) + offsets.values
    span_ends = (spans.rows << 32) + spans.sums_before() + spans.values
    tokens_per_span = np.diff(
        np.searchsorted(token_starts, span_ends), prepend=0, append=len(token_starts)
    )
    return offsets.like(
        np.repeat(np.arange(len(tokens_per_span)) % 2 == 1, tokens_per_span)
    )
