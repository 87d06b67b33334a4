"""Word tokenizers for BLEU and ROUGE.

Each tokenizer takes an Arrow array of texts and returns one list of strings per text; empty strings are not words.
The tokenizers use Arrow's string kernels, which are several times faster here than JVM regular expressions.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WordTokenizer = Callable[[pa.Array], pa.Array]

# BLEU's standard "13a" tokenization: literal replacements, then spacing patterns, each applied in this order.
BLEU_REPLACEMENTS = (
    ("<skipped>", ""),
    ("-\n", ""),
    ("\n", " "),
    ("&quot;", '"'),
    ("&amp;", "&"),
    ("&lt;", "<"),
    ("&gt;", ">"),
)
BLEU_SPACING = (
    (r"""([!"#$%&()*+/:;<=>?@\[\\\]^_`{|}~])""", r" \1 "),
    (r"([^0-9])([.,])", r"\1 \2 "),
    (r"([.,])([^0-9])", r" \1 \2"),
    (r"([0-9])(-)", r"\1 \2 "),
)

# Non-ASCII Unicode whitespace, and the separators U+001C to U+001F.
RARE_WHITE_SPACE = r"[^\P{Z} ]|[\x1c-\x1f\x85]"

# The only non-ASCII characters whose lowercase form contains an ASCII letter: dotted capital I and the Kelvin sign.
NON_ASCII_WITH_ASCII_LOWERCASE = "İ\N{KELVIN SIGN}"

_ASCII_WORD_BYTES = np.array(
    [
        ord(c.lower() if c in string.ascii_letters + string.digits else " ")
        for c in map(chr, range(256))
    ],
    np.uint8,
)


def bleu_words(texts: pa.Array) -> pa.Array:
    """Split texts into case-sensitive words, separating punctuation except inside numbers."""
    for old, new in BLEU_REPLACEMENTS:
        texts = pc.replace_substring(texts, old, new)
    texts = pc.binary_join_element_wise(" ", texts, " ", "")
    for pattern, replacement in BLEU_SPACING:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    # Arrow's Unicode whitespace split can return a trailing space of the last text as a word.
    return pc.ascii_split_whitespace(
        pc.replace_substring_regex(texts, RARE_WHITE_SPACE, " ")
    )


def ascii_words(texts: pa.Array) -> pa.Array:
    """Lowercase and extract runs of a-z and 0-9, as in standard ROUGE. Non-ASCII letters act as separators."""
    for capital in NON_ASCII_WITH_ASCII_LOWERCASE:
        texts = pc.replace_substring(texts, capital, capital.lower())
    _, offsets, data = texts.buffers()
    normalized = pa.py_buffer(_ASCII_WORD_BYTES[np.frombuffer(data, np.uint8)])
    return pc.ascii_split_whitespace(
        pa.StringArray.from_buffers(len(texts), offsets, normalized)
    )


def unicode_words(texts: pa.Array) -> pa.Array:
    """Lowercase and extract runs of letters, marks and numbers in any script."""
    # Arrow lowercases one code point at a time, which is wrong for dotted capital I and for final sigma.
    lowercased = pa.array([text.lower() for text in texts.to_pylist()], pa.string())
    return pc.ascii_split_whitespace(
        pc.replace_substring_regex(lowercased, r"[^\p{L}\p{M}\p{N} ]+", " ")
    )
