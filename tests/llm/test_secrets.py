"""Tests that the prefilter retains every match of the reference patterns. All credentials are synthetic."""

import hashlib
import re
import string
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import index_by_key, collect_rows, read_table_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
    write_corpus,
)
from tuneprep.llm import plans
from tuneprep.llm.checksums import (
    BASE58_ALPHABET,
    BECH32_ALPHABET,
    is_base58check,
    is_bech32,
)
from tuneprep.llm.secrets import (
    GENERIC_DETECTORS,
    SecretScanner,
    find_secrets,
    redact_secrets,
)

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def reference_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(width))
    )


def make_crc_token(prefix):
    body = "MadeUpForThisTestOnlyXYZ012345"
    alphabet = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), alphabet, 6)


def make_wallet_key():
    raw = bytes.fromhex("0488ade4") + bytes(range(74))
    return encode_base_n(
        int.from_bytes(raw + hashlib.sha256(hashlib.sha256(raw).digest()).digest()[:4]),
        BASE58_ALPHABET,
        111,
    )


def make_age_key():
    """Build a valid age key. Bech32 is linear, so each incorrect remainder bit identifies a checksum bit to flip."""
    body = "age-secret-key-1" + BECH32_ALPHABET + BECH32_ALPHABET[:20]
    prefix, remainder = body[:15].encode(), 1
    for value in [
        *(c >> 5 for c in prefix),
        0,
        *(c & 31 for c in prefix),
        *range(32),
        *range(20),
        *[0] * 6,
    ]:
        terms = zip(
            f"{remainder >> 25:05b}",
            (0x2A1462B3, 0x3D4233DD, 0x1EA119FA, 0x26508E6D, 0x3B6A57B2),
        )
        remainder = remainder % 2**25 * 32 ^ value
        for bit, term in terms:
            remainder ^= int(bit) * term
    return (body + encode_base_n(remainder ^ 1, BECH32_ALPHABET, 6)).upper()


TEXT_FRAGMENTS = [
    *[
        "password",
        "PassWd",
        "secret",
        "TOKEN",
        "api_key",
        "apikey",
        "\u017fecret",
        "to\u212aen",
        "s00r0t",
    ],
    *[
        "AKIA",
        "akia",
        " ",
        "=",
        ":",
        '"',
        "'",
        "\n",
        "🙂",
        "é",
        "deadbeef",
        "DEADBEEF",
        "0123456789",
        "XYZXYZ",
    ],
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=30).map("".join))
def test_generic_detectors_match_reference_patterns(text):
    assert SecretScanner(GENERIC_DETECTORS).spans(text) == reference_spans(text)
    assert SecretScanner(GENERIC_DETECTORS).spans(
        text, whole_matches=True
    ) == reference_spans(text, whole_matches=True)


def test_rejected_match_still_consumes_input():
    assert SecretScanner().spans("token=secret : xxxxxxxxxxxxxxxx") == []
    assert SecretScanner().spans("🙂 secretoken='0123456789abcdef'") == [
        ("assign", 14, 30),
        ("hex", 14, 30),
    ]


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github", make_crc_token("ghp_")),
        ("npm", make_crc_token("npm_")),
        ("wallet", make_wallet_key()),
        ("age", make_age_key()),
    ],
    ids=["github", "npm", "wallet", "age"],
)
def test_detection_requires_valid_checksum(kind, secret):
    assert SecretScanner().spans(f"é {secret}.") == [(kind, 2, 2 + len(secret))]
    for pos in range(20, len(secret)):
        corrupted = (
            secret[:pos] + ("Q" if secret[pos] != "Q" else "P") + secret[pos + 1 :]
        )
        assert SecretScanner().spans(corrupted) == []


def test_checksums_accept_published_test_vectors():
    assert is_bech32("A12UEL5L") and is_bech32(
        "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    )
    assert is_base58check("1111111111111111111114oLvT2")


def test_redacts_private_key_block_with_overlapping_matches():
    begin, end = (f"-----{word} RSA PRIVATE KEY-----" for word in ("BEGIN", "END"))
    text = f"a {begin}\nProc-Type: made-up\n{'0' * 20}\n{end} b {begin} c passwd: {'x' * 12}"
    assert SecretScanner().redacted(text, "#") == f"a # b {begin} c passwd: #"


def test_edge_case_rows(spark, no_docs):
    text_with_secret = LONG_TEXT + ' token = "0123456789abcdef"'
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (None, text_with_secret)])
    )
    findings_df = find_secrets(docs)
    assert [row.secrets for row in findings_df.select("secrets").collect()] == [
        []
    ] * len(EDGE_CASE_ROWS) + [reference_spans(text_with_secret)]
    assert_conflicting_columns_preserved(findings_df, "secrets")

    redacted_df = redact_secrets(docs)
    assert redacted_df.select("doc_id", "text").collect() == [
        *EDGE_CASE_ROWS,
        (None, LONG_TEXT + ' token = "[SECRET]"'),
    ]
    assert find_secrets(no_docs).collect() == redact_secrets(no_docs).collect() == []


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    expected = {
        "🙂 Token = '0123456789abcdef'": (1, 0, 1, "assign:2:27,hex:11:27"),
        "my_api_key: AKIAMADEUPMADEUPXY": (1, 1, 0, "assign:3:30,access:12:30"),
        "password = too-short": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    data_dir = write_corpus(tmp_path, documents=list(enumerate(expected)))
    assert sorted(plans.report_secret_findings(spark, data_dir).collect()) == [
        (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
        for doc_id, (*counts, serialized_spans) in enumerate(expected.values())
    ]


def test_sample_findings_match_reference(spark, sample_dir):
    findings = index_by_key(
        collect_rows(plans.report_secret_findings(spark, sample_dir)), "doc_id"
    )
    assert any(row["n_assign"] for row in findings.values())
    for row in read_table_rows(sample_dir, "documents"):
        spans = reference_spans(row["text"], whole_matches=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [serialized_spans.count(kind) for kind in REFERENCE_PATTERNS]
        expected = [
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ]
        assert list(findings[row["doc_id"]].values()) == expected
