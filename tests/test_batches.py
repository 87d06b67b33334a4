"""Tests that worker memory during tokenization scales with slice size rather than Spark batch size."""

import weakref

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, count

from tests import awkward
from tests.helpers import measure_peak_memory
from tuneprep.functions.batches import SLICE_BYTES, Ragged, slice_batches
from tuneprep.models.tokenizers import VocabularyTokenizer
from tuneprep.operators import chat, tokens


@pytest.mark.parametrize(
    "long",
    ["x" * 100_000, [1] * 12_500, [{"content": "x" * 50_000}, None] * 2],
    ids=["text", "ids", "messages"],
)
def test_slice_size_is_bounded_with_consecutive_large_rows(long):
    batch = pa.record_batch(
        {"value": [None] * 2000 + [long] * 100 + [None] * 7900, "number": range(10_000)}
    )[1:]
    slices = list(slice_batches([batch], rows=3000))
    assert pa.Table.from_batches(slices) == pa.Table.from_batches([batch])
    assert max(batch_slice.nbytes for batch_slice in slices) < 1.05 * SLICE_BYTES
    assert max(batch_slice.num_rows for batch_slice in slices) == 3000


def test_encoding_peak_memory_is_proportional_to_output_size():
    tokenizer = VocabularyTokenizer(awkward.TOKENS, awkward.SPECIAL_TOKENS)
    texts = ["the" + " cat" * 250, "", "ğ🙂<|eot_id|>"]
    n_copies = 4000
    repeated_texts = pa.array(texts * n_copies)
    (ids, offsets), peak_bytes = measure_peak_memory(
        lambda: tokenizer.encode(repeated_texts)
    )
    assert peak_bytes < 3 * (ids.values.nbytes + offsets.nbytes)

    base_ids, base_offsets = tokenizer.encode(pa.array(texts))
    for actual, base in [
        (ids.values, base_ids.values),
        (ids.lengths, base_ids.lengths),
        (offsets, base_offsets),
    ]:
        assert np.array_equal(actual, np.tile(base, n_copies))
    assert len(tokenizer.encode(repeated_texts[:0])[0]) == 0


@pytest.mark.parametrize("operator", [tokens.tokenize, tokens.response_labels])
def test_worker_streams_token_ids_per_slice(spark, operator):
    class TrackingTokenizer:
        """Encodes each text as one token whose ID is the number of earlier results still in memory."""

        def __init__(self):
            self.results = []

        def encode(self, texts):
            values = np.full(
                len(texts), sum(ref() is not None for ref in self.results), np.int32
            )
            self.results.append(weakref.ref(values))
            return Ragged(values, np.ones(len(texts), np.int64)), np.zeros(
                len(texts), np.int64
            )

    pairs_df = spark.range(200, numPartitions=1).selectExpr(
        "string(id) AS instruction", "repeat('x', 100000) AS output"
    )
    encoded_df = operator(
        chat.render_training_text(chat.with_training_messages(pairs_df)),
        TrackingTokenizer(),
    )
    n_rows, max_live_results = encoded_df.agg(
        count("input_ids"), F.max(array_max("input_ids"))
    ).first()
    assert n_rows == 200
    assert max_live_results <= 2
