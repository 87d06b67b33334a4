"""Text normalization for comparisons that ignore case, whitespace and Unicode composition differences."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    sha2,
    trim,
    unhex,
    when,
)

from tuneprep.functions.batches import batch_udf

# Characters below U+0300 are unchanged by NFC and never combine with the preceding character.
_NFC_CANDIDATE_PATTERN = r"[^\x00-\x{2FF}]"


def normalize_text(text: Column, turkish: bool = True) -> Column:
    """Normalize text to NFC, lowercase it, and collapse and trim whitespace. Punctuation is preserved.

    With ``turkish``, İ and I become i and ı. Only text that NFC could change is sent to the Python UDF.
    """

    @batch_udf("string")
    def to_nfc(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                value and unicodedata.normalize("NFC", value)
                for value in texts.to_pylist()
            ],
            pa.string(),
        )

    normalized = coalesce(
        to_nfc(when(text.rlike(_NFC_CANDIDATE_PATTERN), make_valid_utf8(text))), text
    )
    for upper, lower in ("İi", "Iı") if turkish else ():
        normalized = replace(normalized, lit(upper), lit(lower))
    return trim(regexp_replace(F.lower(normalized), r"\p{IsWhite_Space}+", " "))


def text_digest(text: Column) -> Column:
    """Return a 32-byte SHA-256 digest for use as a key in joins and set operations, or null for null input."""
    return unhex(sha2(text, 256))
