"""Credential detection and redaction in three steps of increasing cost, without a shuffle.

A single Aho-Corasick pass finds the keywords of all detectors. Each detector's regex is then tried only where one of
its keywords starts. Finally, matches are validated against the detector's minimum length and any embedded checksum.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tuneprep.llm.checksums import has_crc32_suffix, is_base58check, is_bech32
from tuneprep.llm.texts import map_texts

PLACEHOLDER = "[SECRET]"

Span = tuple[str, int, int]

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

_KEYWORD_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(code) in string.hexdigits else code
    for code in bytes(range(256)).lower()
)


@dataclass(frozen=True)
class SecretDetector:
    """The detection rule for one kind of secret.

    Every match of ``pattern`` must start with one of ``keywords``, and no keyword may be a substring of another.
    Keyword matching is case-insensitive and treats all hex digits as equal, so a run of zeros matches any run of hex
    digits. The secret is the pattern's capture group, or the whole match if it has none.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 0
    checksum: Callable[[str], bool] | None = None

    def accepts(self, secret: str) -> bool:
        return len(secret) >= self.min_length and (
            self.checksum is None or self.checksum(secret)
        )


# Patterns without a checksum: assignments to credential-like names, cloud access key ids and long hex strings.
GENERIC_DETECTORS = (
    SecretDetector(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
    ),
    SecretDetector("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=18),
    SecretDetector("hex", ("0" * 16,), r"[0-9a-f]+", min_length=16),
)

# Published credential formats, validated by their embedded checksums where available.
FORMAT_DETECTORS = (
    SecretDetector(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}",
        checksum=has_crc32_suffix,
    ),
    SecretDetector("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}", checksum=has_crc32_suffix),
    SecretDetector(
        "age",
        ("AGE-SECRET-KEY-1",),
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}",
        checksum=is_bech32,
    ),
    SecretDetector(
        "wallet",
        ("xprv", "yprv", "zprv"),
        r"[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}",
        checksum=is_base58check,
    ),
    SecretDetector(
        "pem",
        ("-----BEGIN ",),
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
)

DETECTORS = GENERIC_DETECTORS + FORMAT_DETECTORS


def _normalize_for_keywords(text: str) -> str:
    """Normalize text for keyword matching, keeping one character per code point to preserve offsets."""
    return (
        text.encode("ascii", "replace")
        .translate(_KEYWORD_NORMALIZATION_TABLE)
        .decode("ascii")
    )


class SecretScanner:
    """Scans text for secrets using the detectors' compiled regexes and a shared keyword automaton."""

    def __init__(self, detectors: Sequence[SecretDetector] = DETECTORS):
        self._detectors = [
            (detector, re.compile(detector.pattern, re.ASCII)) for detector in detectors
        ]
        detector_ids_by_keyword = defaultdict(list)
        for detector_id, detector in enumerate(detectors):
            for keyword in detector.keywords:
                detector_ids_by_keyword[_normalize_for_keywords(keyword)].append(
                    detector_id
                )
        self._keywords = ahocorasick.Automaton()
        for keyword, detector_ids in detector_ids_by_keyword.items():
            self._keywords.add_word(keyword, (len(keyword), detector_ids))
        self._keywords.make_automaton()

    def spans(self, text: str, whole_matches: bool = False) -> list[Span]:
        matches = []
        resume_at = [0] * len(self._detectors)
        for last_index, (length, detector_ids) in self._keywords.iter(
            _normalize_for_keywords(text)
        ):
            start = last_index + 1 - length
            for detector_id in detector_ids:
                detector, pattern = self._detectors[detector_id]
                if start >= resume_at[detector_id] and (
                    match := pattern.match(text, start)
                ):
                    resume_at[detector_id] = match.end()
                    if detector.accepts(match[pattern.groups]):
                        group = 0 if whole_matches else pattern.groups
                        matches.append(
                            (
                                match.start(group),
                                detector_id,
                                match.end(group),
                                detector.kind,
                            )
                        )
        return [(kind, start, end) for start, _, end, kind in sorted(matches)]

    def redacted(self, text: str, placeholder: str) -> str | None:
        """Replace secrets with ``placeholder``, merging overlapping spans. Return None if there are no secrets."""
        parts, cursor = [], 0
        for _, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[SecretDetector] = DETECTORS,
    text: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace ``secrets``: an array of spans with ``kind``, ``start`` and exclusive ``end``, in code points.

    By default a span covers only the secret. With ``whole_matches`` it covers the full regex match, so an assignment
    starts at its keyword rather than its value.

    Matches of the same kind are leftmost and never overlap, even with a match that failed validation. Different kinds
    may overlap; spans are sorted by start, then by order in ``detectors``. Texts are never truncated, and null or
    empty text has no secrets. All rows (including duplicates) and other columns are preserved; empty input stays empty.
    """
    scanner = SecretScanner(detectors)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.spans(value, whole_matches) for value in texts.to_pylist()],
            _SPANS_TYPE,
        )

    return docs.withColumn(
        "secrets",
        map_texts(scan_batch, text, "array<struct<kind:string,start:long,end:long>>"),
    )


def redact_secrets(
    docs: DataFrame,
    detectors: Sequence[SecretDetector] = DETECTORS,
    placeholder: str = PLACEHOLDER,
    text: str = "text",
) -> DataFrame:
    """Replace the spans from ``find_secrets`` with ``placeholder``. Other data, including null text, is unchanged."""
    scanner = SecretScanner(detectors)

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.redacted(value, placeholder) for value in texts.to_pylist()],
            pa.string(),
        )

    return docs.withColumn(
        text, coalesce(map_texts(redact_batch, text, "string"), text)
    )
