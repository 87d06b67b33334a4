"""Tests that derived WARC records preserve their provenance. All pages and corrupt records here are synthetic."""

import base64
import gzip
import hashlib
import json
import time
import tracemalloc
import zlib
from html.parser import HTMLParser
from pathlib import Path

import pyarrow as pa
import pytest

from tests.helpers import collect_rows, read_table_rows
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns
from tuneprep.llm import derivatives, payloads, plans
from tuneprep.llm.derivatives import build_derivatives
from tuneprep.llm.html_lines import BLOCK_TAGS
from tuneprep.llm.warc import read_records, split_file, write_records

PAGE = """<!DOCTYPE html><html><head><title>Çay &amp; su</title><meta name=author content="A > B">
<script src='/app.js'>if (1 < 2) document.write("</p>")</script><style>p {}</style></head>
<body><!-- <p>gone</p> --><h1>Çay</h1><p>One <b>bold</b>er   <a href="/x?a=1&amp;b=2">link</a>, 1 < 2<br>Two</p>"""
PAGE_TEXT = "Çay & su\nÇay\nOne bolder link, 1 < 2\nTwo"


def derive(raw_record, max_payload_bytes=None):
    return list(derivatives.derive_records(raw_record, max_payload_bytes))


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(body, *http_headers, number=1, **overrides):
    http_headers = http_headers or ("Content-Type: text/html",)
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    headers = {
        "Type": "response",
        "Record-ID": f"<urn:example:{number}>",
        "Date": "2020-02-29T12:00:00Z",
        "Target-URI": f"https://example.org/{number}",
        "Block-Digest": sha1(block),
        "Payload-Digest": sha1(body),
    } | {name.replace("_", "-"): value for name, value in overrides.items()}
    lines = [
        "WARC/1.0",
        *(f"WARC-{name}: {value}" for name, value in headers.items() if value),
    ]
    return (
        "\r\n".join([*lines, f"content-length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def opened(row):
    """Parse a derived record into its headers and block, asserting that its framing and digest are valid."""
    header_bytes, _, rest = bytes(row["record"]).partition(b"\r\n\r\n")
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    block = rest[:-4]
    assert (version, rest[-4:], int(headers["Content-Length"])) == (
        "WARC/1.1",
        b"\r\n\r\n",
        len(block),
    )
    assert headers["WARC-Block-Digest"] == row["block_digest"] == sha1(block)
    return headers, block.decode()


def test_derived_records_are_linked_and_preserve_source_headers_and_digests():
    http_headers = (
        "Content-Type: text/html",
        "Set-Cookie: a=1",
        "Set-Cookie: b=2",
        "X-Folded: one\r\n two",
    )
    rows = derive(response(PAGE.encode(), *http_headers, IP_Address="192.0.2.1"))
    (metadata, envelope), (conversion, text) = map(opened, rows)
    assert (metadata["WARC-Type"], conversion["WARC-Type"], text) == (
        "metadata",
        "conversion",
        PAGE_TEXT,
    )
    assert (
        metadata["WARC-Concurrent-To"]
        == conversion["WARC-Record-ID"]
        != metadata["WARC-Record-ID"]
    )
    for headers, row in zip((metadata, conversion), rows):
        assert headers["WARC-Refers-To"] == row["refers_to"] == "<urn:example:1>"
        assert (headers["WARC-Target-URI"], headers["WARC-Date"]) == (
            "https://example.org/1",
            "2020-02-29T12:00:00Z",
        )
        assert (row["source_payload_digest"], row["digests_match"]) == (
            sha1(PAGE.encode()),
            True,
        )

    envelope = json.loads(envelope)["Envelope"]
    source = envelope["WARC-Header-Metadata"]
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert (source["WARC-IP-Address"], source["WARC-Block-Digest"]) == (
        "192.0.2.1",
        rows[0]["source_block_digest"],
    )
    assert http["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a=1", "b=2"],
        "X-Folded": "one two",
    }
    assert http["HTML-Metadata"] == {
        "Head": {
            "Title": "Çay & su",
            "Metas": [{"name": "author", "content": "A > B"}],
        },
        "Links": [
            {"path": "SCRIPT@/src", "url": "/app.js"},
            {"path": "A@/href", "url": "/x?a=1&b=2"},
        ],
    }


def chunked(body):
    return b"%x;x=y\r\n%s\r\n%X\r\n%s\r\n0\r\n\r\n" % (
        3,
        body[:3],
        len(body) - 3,
        body[3:],
    )


@pytest.mark.parametrize(
    ("body", "http_fields"),
    [
        (
            "<p>ağrı".encode("iso-8859-9"),
            ["Content-Type: text/html; charset=ISO-8859-9"],
        ),
        ('<meta charset="windows-1254"><p>ağrı'.encode("cp1254"), ["Server: untyped"]),
        ("ağrı".encode("utf-16"), ["Content-Type: text/plain; charset=utf-8"]),
        ("ağrı".encode(), ["Content-Type: text/plain; charset=no-such-thing"]),
        (
            chunked(gzip.compress("<p>ağrı".encode())),
            ["Transfer-Encoding: chunked", "Content-Encoding: gzip"],
        ),
        (zlib.compress("<p>ağrı".encode()), ["Content-Encoding: deflate"]),
        (zlib.compress("<p>ağrı".encode(), wbits=-15), ["Content-Encoding: deflate"]),
        ("<p>ağrı".encode(), ["Transfer-Encoding: chunked"]),
        (
            pa.compress("<p>ağrı".encode(), "brotli", asbytes=True),
            ["Content-Encoding: br"],
        ),
        (
            pa.compress("<p>ağrı".encode(), "zstd", asbytes=True),
            ["Content-Encoding: zstd"],
        ),
        ("ağrı".encode("utf-16-le"), ["Content-Type: text/plain; charset=utf-16"]),
        ("ağrı".encode(), ["Content-Type: text/plain; charset=base64"]),
    ],
)
def test_decodes_charsets_and_http_encodings(body, http_fields):
    assert opened(derive(response(body, *http_fields))[1])[1] == "ağrı"


def test_decodes_latin_1_as_windows_1252_like_browsers():
    assert (
        opened(
            derive(
                response(
                    b"\x93caf\xe9\x94", "Content-Type: text/html; charset=ISO-8859-1"
                )
            )[1]
        )[1]
        == "“café”"
    )


@pytest.mark.parametrize("piece_bytes", [41, 64, 100, 333])
def test_conversion_segments_reassemble_to_full_text(monkeypatch, piece_bytes):
    raw = response(
        gzip.compress((PAGE + " çok" * 90 + "<i>x</i>" * 50).encode() * 9),
        "Content-Encoding: gzip",
    )
    metadata, unsegmented = derive(raw)
    monkeypatch.setattr(payloads, "PIECE_BYTES", piece_bytes)
    segmented_metadata, *segments = derive(raw)
    (first, *continuations), texts = zip(*map(opened, segments))
    assert (segmented_metadata, "".join(texts)) == (metadata, opened(unsegmented)[1])
    assert (first["WARC-Record-ID"], first["WARC-Segment-Number"]) == (
        unsegmented["record_id"],
        "1",
    )
    assert [
        (h["WARC-Type"], h["WARC-Segment-Origin-ID"], h["WARC-Segment-Number"])
        for h in continuations
    ] == [
        ("continuation", unsegmented["record_id"], str(number))
        for number in range(2, len(segments) + 1)
    ]
    assert (
        continuations[-1]["WARC-Segment-Total-Length"]
        == opened(unsegmented)[0]["Content-Length"]
    )


def test_converts_300_mb_payload_in_bounded_memory():
    compressor = zlib.compressobj(1)
    chunk = b"one line\n" * 111_111 + b"\n"
    body = b"".join(compressor.compress(chunk) for _ in range(300)) + compressor.flush()
    tracemalloc.start()
    rows = derivatives.derive_records(
        response(body, "Content-Type: text/plain", "Content-Encoding: deflate")
    )
    assert next(rows)["status"] == "ok"
    n_lines = sum(
        row["record"].count(b"o", row["record"].index(b"\r\n\r\n")) for row in rows
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_lines == 300 * 111_111 and peak_bytes < 150e6


def test_unconvertible_records_report_failure_status():
    cases = {
        response(b"\x89PNG", "Content-Type: image/png"): ("not_text", "metadata"),
        response(b"not gzip", "Content-Encoding: gzip"): ("undecodable", "metadata"),
        response(gzip.compress(b"<p>" * 99)[:-9], "Content-Encoding: gzip"): (
            "undecodable",
            "metadata",
        ),
        response(b"not brotli", "Content-Encoding: br"): ("undecodable", "metadata"),
        response(gzip.compress(b" " * 2000), "Content-Encoding: gzip"): (
            "too_large",
            "metadata",
        ),
        response(b"", Type="request"): ("not_response", None),
        response(b"", Record_ID=None): ("malformed", None),
        response(b"cut short")[:-9]: ("malformed", None),
        b"\xff\x00": ("malformed", None),
    }
    for raw, expected in cases.items():
        assert [(row["status"], row.get("warc_type")) for row in derive(raw, 1000)] == [
            expected
        ]


def test_preserves_and_verifies_declared_digest_or_computes_missing_one():
    hex_digest = "SHA-256:" + hashlib.sha256(b"<p>a").hexdigest()
    for declared, matches in (
        (sha1(b"other"), False),
        (hex_digest, True),
        ("unknown:1", None),
        (None, None),
    ):
        row = derive(response(b"<p>a", Payload_Digest=declared, Block_Digest=None))[0]
        assert (row["source_payload_digest"], row["digests_match"]) == (
            declared or sha1(b"<p>a"),
            matches,
        )


@pytest.mark.parametrize(
    "scrap",
    ["<!--", "<a ", "<script>", '<a b="', "<a b=' ", "<", "<a =", "<title></title"],
)
def test_parses_unclosed_markup_in_linear_time(scrap):
    start_time = time.process_time()
    derive(response(scrap.encode() * 50_000))
    assert time.process_time() - start_time < 3


def test_handles_edge_case_rows(spark):
    records = [
        None,
        b"",
        response(b""),
        response(b"<p>" + LONG_TEXT.encode(), number=2),
        *[response(PAGE.encode())] * 2,
    ]
    responses = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(records)), "n int, record binary")
    )
    rows = sorted(
        collect_rows(build_derivatives(responses, keep=("n", "status", "a.b"))),
        key=lambda row: row.pop("n"),
    )
    assert [(row["status"], row["a.b"]) for row in rows] == [
        ("malformed", "mine")
    ] * 2 + [("ok", "mine")] * 8
    assert [opened(row)[1] for row in rows[3::2]] == [
        "",
        LONG_TEXT,
        PAGE_TEXT,
        PAGE_TEXT,
    ]
    assert rows[6:8] == rows[8:]
    assert build_derivatives(responses.limit(0)).collect() == []


def test_converts_crawl_files_to_derivative_files(spark, tmp_path):
    records = [
        response(b"<p>\xff\r\n\r\nWARC/1.0\r\n%d" % number, number=number)
        for number in range(5)
    ]
    crawl_dir = tmp_path / "crawl"
    crawl_dir.mkdir()
    (crawl_dir / "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[:2])) + gzip.compress(records[4])[:20]
    )
    (crawl_dir / "b.warc").write_bytes(
        records[2] + b"some\ndamage\n" + records[3] + records[4][:-10]
    )
    records_df = read_records(spark, str(crawl_dir))
    assert set(records[:4]) < {bytes(row.record) for row in records_df.collect()}

    derived = build_derivatives(records_df)
    assert dict(derived.groupBy("status").count().collect()) == {
        "ok": 8,
        "malformed": 3,
    }
    write_records(derived, str(tmp_path / "derived"), partition_by=("warc_type",))
    written = read_records(
        spark, str(tmp_path / "derived" / "warc_type=conversion")
    ).select("record")
    assert sorted(written.collect()) == sorted(
        derived.where("warc_type = 'conversion'").select("record").collect()
    )

    write_records(
        spark.createDataFrame([(raw,) for raw in records], "record binary"),
        str(tmp_path / "copy"),
    )
    assert sorted(
        bytes(row.record)
        for row in read_records(spark, str(tmp_path / "copy")).collect()
    ) == sorted(records)


def test_corrupt_byte_affects_only_its_gzip_member():
    records = [response(b"<p>%d" % number, number=number) for number in range(100)]
    members = [gzip.compress(raw) for raw in records]
    member_start = len(members[0] + members[1])
    # Skip bytes 4 to 9 of the gzip header (MTIME, XFL and OS), which no checksum covers.
    for offset in (*range(4), *range(10, len(members[2]))):
        corrupted = bytearray(b"".join(members))
        corrupted[member_start + offset] ^= 0xFF
        assert [raw for _, raw in split_file(memoryview(bytes(corrupted)))] == [
            *records[:2],
            b"",
            *records[3:],
        ]
    assert [raw for _, raw in split_file(memoryview(b"".join(members)[1:]))] == [
        b"",
        *records[1:],
    ]
    assert [
        raw for _, raw in split_file(memoryview(gzip.compress(b"".join(records))))
    ] == records


class ReferenceConverter(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.lines = [""]
        self.feed(page)

    def handle_starttag(self, tag, attrs=()):
        self.lines += [""] * (tag in BLOCK_TAGS or tag in ("br", "title"))

    handle_endtag = handle_starttag

    def handle_data(self, data):
        self.lines[-1] += "" if self.cdata_elem in ("script", "style") else data


def test_sample_pages_convert_end_to_end_and_are_readable_by_offset(
    spark, sample_dir, tmp_path
):
    pages = {
        f"<urn:example:{n}>": row["html"]
        for n, row in enumerate(read_table_rows(sample_dir, "pages"))
    }
    records = {
        urn: response(page.encode(), Record_ID=urn) for urn, page in pages.items()
    }
    records["<big>"] = response(
        b"\0" * (17 << 20), "Content-Type: image/bmp", Record_ID="<big>"
    )
    responses = spark.createDataFrame(pa.table({"record": list(records.values())}))
    write_records(responses, f"{tmp_path}/crawl", file_records=40)
    rows = collect_rows(
        plans.crawl_derivatives(spark, f"{tmp_path}/crawl", f"{tmp_path}/derived")
    )

    texts = {
        row["refers_to"]: opened(row)[1].split("\n")
        for row in rows
        if row["warc_type"] == "conversion"
    }
    expected = {urn: ReferenceConverter(page).lines for urn, page in pages.items()}
    assert texts == {
        urn: [" ".join(line.split()) for line in lines if line.strip()]
        for urn, lines in expected.items()
    }
    for row in rows:
        file_bytes = Path(row["file"].removeprefix("file:")).read_bytes()
        assert (
            zlib.decompressobj(31).decompress(file_bytes[row["offset"] :])
            == records[row["refers_to"]]
        )
    written = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("derived/*/part-*")
    )
    assert len(written) == sum(len(row["record"]) for row in rows) and all(
        row["record"] in written for row in rows
    )
