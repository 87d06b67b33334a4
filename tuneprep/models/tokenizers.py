"""Tokenizers that convert between text and token ids."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Sequence
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tuneprep.functions.batches import (
    Ragged,
    flatten_non_empty,
    row_bytes,
    weighted_slices,
)
from tuneprep.settings import CHAT_MARKERS, UNKNOWN

CONTROL_TOKEN = re.compile(r"<\|[a-z_]+\|>")

# This byte never occurs in UTF-8, so it is a safe delimiter for any text.
_SEPARATOR = b"\xff"

# Pre-tokenization needs dozens of bytes per character, so texts are encoded in blocks of this size.
BLOCK_BYTES = 1 << 18

# Size limit, in characters, of the encoded-word cache that each worker keeps across batches.
MAX_CACHE_CHARS = 2_000_000


class Tokenizer(Protocol):
    """Tokenizer interface for operators. Ids range from 0 to ``size - 1``, and ``fingerprint`` changes with them."""

    size: int
    fingerprint: str
    special_tokens: Sequence[str]

    def token_id(self, token: str) -> int:
        """Return the id of a single token."""

    def encode(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return each text's token ids and each token's start offset within its text, in code points."""

    def decode(self, ids: Ragged, skip_special: bool) -> pa.Array:
        """Decode each row to text, skipping out-of-vocabulary ids."""


class VocabularyTokenizer:
    r"""Tokenizer that looks up whole pieces in a vocabulary, with a character-level fallback for unknown pieces.

    A piece is a control token, an alphanumeric run with an optional leading space, or any other character:
    the successive matches of ``<\|[a-z_]+\|>| ?[\p{L}\p{N}]+|[^\p{L}\p{N}]``, vectorised across texts.
    """

    def __init__(self, tokens: Sequence[str], special_tokens: Sequence[str]):
        self.tokens = pa.array(tokens, pa.string())
        self.size = len(tokens)
        self.special_tokens = tuple(special_tokens)
        self.fingerprint = hashlib.sha256(
            repr((list(tokens), self.special_tokens)).encode()
        ).hexdigest()
        self.is_special = np.zeros(self.size, bool)
        self.is_special[[self.token_id(token) for token in special_tokens]] = True

        # The last entry maps all higher code points to the unknown token.
        code_point_to_id = {
            ord(token): token_id
            for token_id, token in enumerate(tokens)
            if len(token) == 1
        }
        self._character_ids = np.full(
            max(code_point_to_id, default=0) + 2, self.token_id(UNKNOWN), np.int32
        )
        self._character_ids[list(code_point_to_id)] = list(code_point_to_id.values())

    def token_id(self, token: str) -> int:
        token_id = self.tokens.index(token).as_py()
        if token_id < 0:
            raise ValueError(f"the vocabulary has no token {token!r}")
        return token_id

    def encode(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        # Arrow rehashes the vocabulary for each block, so blocks must be at least that large to amortise the cost.
        blocks = list(
            weighted_slices(row_bytes(texts), max(BLOCK_BYTES, self.tokens.nbytes))
        ) or [slice(0)]
        values, lengths, offsets = map(
            np.concatenate, zip(*(self._encode_block(texts[block]) for block in blocks))
        )
        return Ragged(values, lengths), offsets

    def _encode_block(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids, the token count per text and the token offsets."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[0]
        joined_text = joined.as_py()
        rows = Ragged(
            np.frombuffer(joined_text.encode("utf-32-le"), np.uint32),
            pc.utf8_length(texts).to_numpy(),
        )
        piece_bounds = _piece_bounds(joined_text, rows)

        # A known piece maps to one token. An unknown piece (-1) falls back to one token per character.
        piece_ids = (
            pc.index_in(_substrings(joined.as_buffer(), piece_bounds), self.tokens)
            .fill_null(-1)
            .to_numpy()
        )
        n_tokens = np.where(piece_ids < 0, np.diff(piece_bounds), 1)
        values = np.repeat(piece_ids, n_tokens)
        starts = np.repeat(piece_bounds[:-1], n_tokens)
        fallback = Ragged(np.flatnonzero(values < 0), n_tokens[piece_ids < 0])
        starts[fallback.values] += fallback.places
        values[fallback.values] = self._character_ids.take(
            rows.values[starts[fallback.values]], mode="clip"
        )

        ids = Ragged(values, np.diff(np.searchsorted(starts, rows.bounds)))
        return (
            ids.values,
            ids.lengths,
            starts - np.repeat(rows.bounds[:-1], ids.lengths),
        )

    def decode(self, ids: Ragged, skip_special: bool) -> pa.Array:
        ids = _filter_valid_ids(ids, self.size)
        if skip_special:
            ids = ids.where(~self.is_special[ids.values])
        return pc.binary_join(
            pa.ListArray.from_arrays(ids.bounds, self.tokens.take(ids.values)), ""
        )


class BytePairTokenizer:
    """Subword tokenizer loaded from a ``tokenizers`` JSON file, with the chat markers added as special tokens."""

    def __init__(self, vocabulary_file: str, markers: Sequence[str] = CHAT_MARKERS):
        import tokenizers

        backend = self._backend = tokenizers.Tokenizer.from_file(vocabulary_file)
        backend.add_special_tokens(list(markers))
        backend.no_truncation()
        backend.no_padding()
        backend.post_processor = None
        self.size = backend.get_vocab_size()
        self.special_tokens = [
            t.content for t in backend.get_added_tokens_decoder().values() if t.special
        ]
        self._remembered: dict[str, tuple[tuple[int, ...], tuple[int, ...]]] = {}

        pre_tokenizer = backend.pre_tokenizer
        self._words_are_independent = (
            backend.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                " " in t.content or t.rstrip
                for t in backend.get_added_tokens_decoder().values()
            )
        )

    @property
    def fingerprint(self) -> str:
        return hashlib.sha256(self._backend.to_str().encode()).hexdigest()

    def token_id(self, token: str) -> int:
        token_id = self._backend.token_to_id(token)
        if token_id is None:
            raise ValueError(f"the vocabulary has no token {token!r}")
        return token_id

    def encode(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        # If no token can span a word and the following space, encode each distinct word only once.
        if self._words_are_independent:
            chunks, chunks_per_text = _split_at_word_boundaries(texts)
        else:
            chunks = texts
            chunks_per_text = np.ones(len(texts), np.int64)
        distinct = chunks.dictionary_encode()
        encoded = self._encode_chunks(distinct.dictionary.to_pylist())
        ids, offsets = (
            Ragged.from_arrow(
                pa.array([pair[i] for pair in encoded], pa.list_(pa.int32())).take(
                    distinct.indices
                )
            )
            for i in (0, 1)
        )
        chunk_starts = Ragged(
            pc.utf8_length(chunks).to_numpy(), chunks_per_text
        ).sums_before()
        return (
            Ragged(ids.values, Ragged(ids.lengths, chunks_per_text).sums()),
            offsets.values + np.repeat(chunk_starts, ids.lengths),
        )

    def _encode_chunks(
        self, chunks: list[str]
    ) -> list[tuple[tuple[int, ...], tuple[int, ...]]]:
        """Return each chunk's token ids and start offsets, sending only cache misses to the backend."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if sum(map(len, self._remembered)) > MAX_CACHE_CHARS:
            self._remembered.clear()
        uncached = [chunk for chunk in chunks if chunk not in self._remembered]
        for chunk, encoding in zip(
            uncached, self._backend.encode_batch(uncached, add_special_tokens=False)
        ):
            self._remembered[chunk] = tuple(encoding.ids), tuple(
                start for start, _ in encoding.offsets
            )
        return [self._remembered[chunk] for chunk in chunks]

    def decode(self, ids: Ragged, skip_special: bool) -> pa.Array:
        rows = [row.tolist() for row in _filter_valid_ids(ids, self.size)]
        return pa.array(
            self._backend.decode_batch(rows, skip_special_tokens=skip_special),
            pa.string(),
        )


def _piece_bounds(joined_text: str, texts: Ragged) -> np.ndarray:
    """Return each piece's start offset plus the final end offset. ``texts`` holds the code points of each text."""
    code_points = texts.values
    text_bounds = texts.bounds
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype=np.uint32).view("U1")
    is_alnum = np.strings.isalnum(alphabet).take(code_points)
    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = ~(
        is_alnum[1:] & (is_alnum[:-1] | (code_points[:-1] == ord(" ")))
    )
    is_boundary[text_bounds] = True

    # The rule above splits control tokens, so remove the boundaries inside them.
    spans = np.fromiter(
        chain.from_iterable(map(re.Match.span, CONTROL_TOKEN.finditer(joined_text))),
        np.int64,
    )
    starts, ends = spans[::2], spans[1::2]
    within_one_text = text_bounds[np.searchsorted(text_bounds, starts, "right")] >= ends
    n_inner = np.where(within_one_text, ends - starts - 1, 0)
    inner = Ragged(np.repeat(starts + 1, n_inner), n_inner)
    is_boundary[inner.values + inner.places] = False
    return np.flatnonzero(is_boundary)


def _substrings(utf8: pa.Buffer, bounds: np.ndarray) -> pa.Array:
    """Split a UTF-8 buffer at the code point offsets in ``bounds``, without copying it."""
    is_char_start = np.append(np.frombuffer(utf8, np.uint8) >> 6 != 0b10, True)
    offsets = np.flatnonzero(is_char_start)[bounds].astype(np.int32)
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets), utf8)


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space that follows a letter, number or punctuation mark. Return chunks and per-text counts."""
    delimited = pc.replace_substring_regex(
        texts, r"([\p{L}\p{N}\p{P}]) ", rb"\1" + _SEPARATOR + b" "
    ).view(pa.binary())
    chunks, counts = flatten_non_empty(pc.split_pattern(delimited, _SEPARATOR))
    return chunks.view(pa.string()), counts


def _filter_valid_ids(ids: Ragged, vocab_size: int) -> Ragged:
    return ids.where((ids.values >= 0) & (ids.values < vocab_size))
