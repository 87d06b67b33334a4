"""Corpus-level subword tokenization that encodes each distinct word only once."""

from __future__ import annotations

import json
import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tuneprep.functions.batches import Ragged
from tuneprep.llm.texts import text_slices, utf8_bytes

ID_TYPE = np.dtype("<u4")

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Each worker caches token ids for the first words it sees. Documents arrive shuffled, so these include the frequent
# words. A cache miss is slower but produces the same ids.
MAX_CACHE_BYTES = 20 << 20

# Limit the batch size, because the tokenizer returns a large object per word.
WORDS_PER_CALL = 1 << 15

# Punctuation to split from the preceding word, so the word is cached once rather than once per trailing character.
_PUNCTUATION = ".,;:!?"

_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# The UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


class CorpusTokenizer:
    """The ids that a ``tokenizer.json`` gives with ``add_special_tokens=False``.

    The file is read where the job is started and travels with this object. It defaults to the byte-pair vocabulary
    in the folder that ``TOKENIZER_DIR`` names.
    """

    def __init__(self, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"give a vocabulary file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
            )
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        config = json.loads(self._definition)
        self._by_word = _words_are_independent(config)
        # The pre-tokenizer regex sees an added token as the end of the text, not as a word.
        added_token_lead_bytes = [
            token["content"].encode()[0] for token in config.get("added_tokens", [])
        ]
        self._begins_word = ~np.isin(
            np.arange(256), [*_WHITESPACE_LEAD_BYTES, *added_token_lead_bytes]
        )
        self._tokenizer: Tokenizer | None = None
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Ragged:
        unsplit = texts, np.ones(len(texts), np.int64)
        words, n_words = (
            _split_at_word_boundaries(texts, self._begins_word)
            if self._by_word
            else unsplit
        )
        dict_encoded = words.dictionary_encode()
        token_ids = Ragged.from_arrow(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices), null=0
        )
        return Ragged(
            token_ids.values.astype(ID_TYPE, copy=False),
            Ragged(token_ids.lengths, n_words).sums(),
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct ``words``. The hash table is built on them, as the cache is much larger."""
        word_indices = pc.index_in(self._words, words)
        cache_hits = word_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words)), cache_hits)
        new_words = words.take(cache_misses)
        new_ids = [
            self._tokenize(new_words[batch])
            for batch in text_slices(new_words, max_rows=WORDS_PER_CALL)
        ]
        ids = pa.concat_arrays([self._ids.filter(word_indices.is_valid()), *new_ids])
        if (
            sum(array.nbytes for array in (self._words, self._ids, new_words, *new_ids))
            <= MAX_CACHE_BYTES
        ):
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, *new_ids])
        return ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _tokenize(self, words: pa.Array) -> pa.Array:
        if self._tokenizer is None:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        encodings = self._tokenizer.encode_batch_fast(
            np.asarray(words).tolist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)


def _words_are_independent(config: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer that encodes each word independently of its context."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or re.search(rf"[\s{_PUNCTUATION}]", token["content"])
            for token in config.get("added_tokens", [])
        )
    )


def _split_at_word_boundaries(
    texts: pa.Array, begins_word: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts only where the byte-level pre-tokenizer also splits: before the last whitespace preceding a word.

    A space stays attached to the following word, while any other whitespace character is split off. Punctuation
    after a letter also starts a new word. Returns the flattened words and the word count of each text.
    """
    data = utf8_bytes(texts)
    spaces = np.flatnonzero(data.values[:-1] <= ord(" "))
    spaces = spaces[
        _IS_ASCII_SPACE[data.values[spaces]] & begins_word[data.values[spaces + 1]]
    ]
    is_boundary = np.zeros(len(data.values) + 1, bool)
    is_boundary[data.bounds] = True
    spaces = spaces[~is_boundary[spaces + 1]]
    is_boundary[spaces] = is_boundary[spaces[data.values[spaces] != ord(" ")] + 1] = (
        True
    )
    punctuation = np.flatnonzero(_IS_PUNCTUATION.take(data.values[1:])) + 1
    is_boundary[punctuation[_IS_ASCII_LETTER[data.values[punctuation - 1]]]] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data.values)
    )
    return words, np.diff(np.searchsorted(offsets, data.bounds))
