"""Test BERTScore with a custom encoder and with an exported ONNX model."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import index_by_key, collect_rows, run_sql
from tuneprep.models.encoders import OnnxEncoder, normalize_rows
from tuneprep.operators.metrics import BERTSCORE_METRICS, bertscore
from tuneprep.plans import scoring, scoring_sql

NETWORK_TOKENS = ["[UNK]", "[CLS]", "[SEP]", "the", "cat", "sat", "on", "mat"]
NETWORK_VECTORS = (
    np.random.default_rng(1).normal(size=(len(NETWORK_TOKENS), 5)).astype(np.float32)
)


def compute_bertscores(spark, encoder, *pairs):
    df = spark.createDataFrame(pairs, "prediction string, reference string")
    return np.array(bertscore(df, encoder).select(*BERTSCORE_METRICS).collect())


def test_greedy_matching_with_custom_encoder(spark):
    class UnitVectorEncoder:
        def encode(self, texts):
            embeddings = {"e": (1, 0), "n": (0, 1), "w": (-1, 0), "d": (0.6, 0.8)}
            for text in texts.to_pylist():
                yield np.array([embeddings[letter] for letter in text], float), np.ones(
                    len(text)
                )

    long_pair = "e" * 3000 + "n" * 3000, "e" * 1000 + "d" * 1000 + "w" * 1000
    scores = compute_bertscores(
        spark,
        UnitVectorEncoder(),
        ("en", "edw"),
        ("edw", "en"),
        ("", "e"),
        ("e", "n"),
        long_pair,
    )
    np.testing.assert_allclose(
        scores,
        [(0.9, 0.6, 0.72), (0.6, 0.9, 0.72), (0, 0, 0), (0, 0, 0), (0.9, 0.6, 0.72)],
    )


def encode_protobuf(*fields):
    """Serialize (field number, value) pairs as a protobuf message. Values may be int, str or bytes."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(8 * field_number) + encode_varint(value)
        value = value.encode() if isinstance(value, str) else value
        return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value

    return b"".join(encode_field(*field) for field in fields)


@pytest.fixture(scope="module")
def network_dir(tmp_path_factory):
    """Write a synthetic ONNX encoder whose hidden states are the cumulative sum of the token embeddings."""
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    model_dir = tmp_path_factory.mktemp("encoder")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(
            {t: i for i, t in enumerate(NETWORK_TOKENS)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.BertProcessing(
        ("[SEP]", 2), ("[CLS]", 1)
    )
    tokenizer.save(str(model_dir / "tokenizer.json"))

    onnx_float, onnx_int64 = 1, 7
    shape = [(1, dim) for dim in NETWORK_VECTORS.shape]
    graph = encode_protobuf(
        (
            1,
            encode_protobuf(
                (1, "table"), (1, "input_ids"), (2, "embedded"), (4, "Gather")
            ),
        ),
        (
            1,
            encode_protobuf((1, "embedded"), (1, "axis"), (2, "states"), (4, "CumSum")),
        ),
        (2, "encoder"),
        (
            5,
            encode_protobuf(
                *shape, (2, onnx_float), (8, "table"), (9, NETWORK_VECTORS.tobytes())
            ),
        ),
        (5, encode_protobuf((2, onnx_int64), (8, "axis"), (9, np.int64(1).tobytes()))),
        (
            11,
            encode_protobuf(
                (1, "input_ids"),
                (2, encode_protobuf((1, encode_protobuf((1, onnx_int64))))),
            ),
        ),
        (
            12,
            encode_protobuf(
                (1, "states"),
                (2, encode_protobuf((1, encode_protobuf((1, onnx_float))))),
            ),
        ),
    )
    (model_dir / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 14))))
    )
    return str(model_dir)


def test_onnx_encoder_splits_long_text_into_windows(network_dir):
    (vectors, weights), (_, empty_weights) = OnnxEncoder(network_dir, window=5).encode(
        pa.array(["the cat sat on mat", ""])
    )
    states = [
        NETWORK_VECTORS[window].cumsum(axis=0)
        for window in ([1, 3, 4, 5, 2], [1, 6, 7, 2])
    ]
    np.testing.assert_allclose(vectors, normalize_rows(np.vstack(states)), atol=1e-6)
    assert (weights.tolist(), empty_weights.tolist()) == (
        [0, 1, 1, 1, 0, 0, 1, 1, 0],
        [0, 0],
    )


def test_padded_batches_match_unbatched_encoding(network_dir):
    texts = pa.array([" ".join((NETWORK_TOKENS[3:] * 9)[n % 5 : n]) for n in range(40)])
    batched, unbatched = (
        OnnxEncoder(network_dir, window=9, batch_windows=size) for size in (16, 1)
    )
    with mock.patch.object(
        batched, "_run_padded", wraps=batched._run_padded
    ) as run_spy:
        for actual, expected in zip(
            batched.encode(texts), unbatched.encode(texts), strict=True
        ):
            np.testing.assert_equal(actual, expected)
    assert run_spy.call_count < len(texts) / 4


def test_every_aligned_pair_gets_a_contextual_score(spark, awkward_dir, network_dir):
    aligned = index_by_key(
        run_sql(awkward_dir, scoring_sql.ALIGNED_PREDICTIONS).to_pylist(),
        "run_id",
        "example_id",
    )
    result = scoring.bertscore_pairs(spark, awkward_dir, encoder_dir=network_dir)
    scores = index_by_key(collect_rows(result), "run_id", "example_id")
    assert scores.keys() == aligned.keys()
    assert all(
        scores[key]["f1"] == 0 for key, pair in aligned.items() if pair["missing"]
    )
    exact_matches = [
        key
        for key, row in aligned.items()
        if row["prediction"] == row["reference"] and "a" in row["reference"]
    ]
    assert exact_matches
    assert all(scores[key]["f1"] == pytest.approx(1) for key in exact_matches)
