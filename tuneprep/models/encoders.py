"""Token encoders that produce the embeddings compared by BERTScore."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa

from tuneprep.functions.batches import Ragged
from tuneprep.models.tokenizers import VocabularyTokenizer


class TokenEncoder(Protocol):
    """Encoder interface required by BERTScore."""

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's L2-normalized token embeddings and their weights in the text's mean."""


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


class StaticEncoder:
    """Encodes tokens with context-independent embeddings, so a repeated token is compared only once."""

    def __init__(self, tokenizer: VocabularyTokenizer, embeddings: np.ndarray):
        self.tokenizer = tokenizer
        self._vectors = normalize_rows(embeddings.astype(np.float64))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids, _ = self.tokenizer.encode(texts)
        ids = ids.where(~self.tokenizer.is_special[ids.values])
        row_token_keys, counts = np.unique(
            ids.rows * self.tokenizer.size + ids.values, return_counts=True
        )
        rows, tokens = np.divmod(row_token_keys, self.tokenizer.size)
        distinct_ids = Ragged(tokens, np.bincount(rows, minlength=len(texts)))
        for token_ids, token_counts in zip(
            distinct_ids, distinct_ids.like(counts.astype(np.float64))
        ):
            yield self._vectors.take(token_ids, axis=0), token_counts


class OnnxEncoder:
    """A pretrained transformer encoder, exported to a folder as ``model.onnx`` and ``tokenizer.json``.

    The network's first output must be the hidden states of the layer to compare. A text longer than the
    network's ``window`` is encoded window by window, so none of it is lost. As in published BERTScore, the
    network's framing tokens can be matched but do not count. Windows of similar length are padded and run
    ``batch_windows`` at a time, so the network must heed its ``attention_mask``.
    """

    def __init__(self, model_dir: str, window: int = 512, batch_windows: int = 16):
        import tokenizers

        self._network = Path(model_dir, "model.onnx").read_bytes()
        self._tokenizer = tokenizers.Tokenizer.from_file(
            str(Path(model_dir, "tokenizer.json"))
        )
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._text_tokens = window - self._tokenizer.num_special_tokens_to_add(
            is_pair=False
        )
        self._batch_windows = batch_windows
        self._session = None

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # Sort several batches of texts by length together to minimize padding.
        step = 8 * self._batch_windows
        for start in range(0, len(texts), step):
            windows_by_text = [
                self._windows(text) for text in texts[start : start + step].to_pylist()
            ]
            states = iter(
                self._hidden_states(
                    [window for windows in windows_by_text for window in windows]
                )
            )
            for windows in windows_by_text:
                vectors = np.concatenate(
                    [next(states) for _ in windows], dtype=np.float64
                )
                yield normalize_rows(vectors), 1.0 - np.concatenate(
                    [window.special_tokens_mask for window in windows]
                )

    def _windows(self, text: str) -> list:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(self._text_tokens)
        with_special_tokens = self._tokenizer.post_process(encoding)
        return [with_special_tokens, *with_special_tokens.overflowing]

    def _hidden_states(self, windows: list) -> list[np.ndarray]:
        sorted_indices = sorted(range(len(windows)), key=lambda i: len(windows[i]))
        states = {}
        for start in range(0, len(windows), self._batch_windows):
            batch_indices = sorted_indices[start : start + self._batch_windows]
            states.update(
                zip(
                    batch_indices, self._run_padded([windows[i] for i in batch_indices])
                )
            )
        return [states[i][: len(window)] for i, window in enumerate(windows)]

    def _run_padded(self, windows: list) -> np.ndarray:
        if self._session is None:
            import onnxruntime

            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1
            self._session = onnxruntime.InferenceSession(
                self._network, options, ["CPUExecutionProvider"]
            )
        padded = np.zeros((3, len(windows), max(1, *map(len, windows))), np.int64)
        for row, window in enumerate(windows):
            padded[:, row, : len(window)] = (
                window.ids,
                window.attention_mask,
                window.type_ids,
            )
        inputs = dict(zip(("input_ids", "attention_mask", "token_type_ids"), padded))
        return self._session.run(
            None, {spec.name: inputs[spec.name] for spec in self._session.get_inputs()}
        )[0]
