"""Read and write WARC records and files (ISO 28500). Each DataFrame row holds one complete record as bytes."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tuneprep.functions.batches import batch_udf

VERSION = "WARC/1.1"
RECORD_END = b"\r\n\r\n"

BATCH_BYTES = 8 << 20

# Magic bytes that start a gzip member, and the chunk size for decompressing or splitting a file.
GZIP_MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 16 << 10

_EMPTY_LINE = re.compile(rb"\n\r?\n")
_FIRST_LINE = re.compile(rb"WARC/[0-9]{1,2}\.[0-9]{1,2}\r?\n")
_LENGTH_FIELD = re.compile(
    rb"\nContent-Length\s*:\s*([0-9]{1,18})[ \t]*\r?\n", re.IGNORECASE
)
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass(frozen=True)
class Message:
    """A start line, header fields and a body. Represents either a WARC record or the HTTP response inside it."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, raw: bytes) -> Message:
        header, *body = _EMPTY_LINE.split(raw, maxsplit=1)
        try:
            text = header.decode()
        except UnicodeDecodeError:
            text = header.decode("latin-1")
        first_line, *lines = _HEADER_CONTINUATION.sub(" ", text).split("\n")
        fields = [
            (name.strip(), value.strip())
            for name, colon, value in (s.partition(":") for s in lines)
            if colon
        ]
        return cls(first_line.strip(), fields, b"".join(body))

    def get(self, name: str) -> str | None:
        """Return the value of the first header field with this name (case-insensitive)."""
        lower_name = name.lower()
        return next(
            (value for field, value in self.fields if field.lower() == lower_name), None
        )


def parse_record(raw: bytes) -> Message | None:
    """Parse a record, trimming the body to its content block. Return None if ``raw`` is invalid or truncated."""
    record = Message.parse(raw)
    length = _block_length(record)
    if length is None or length > len(record.body):
        return None
    return Message(record.first_line, record.fields, record.body[:length])


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting empty fields and adding ``Content-Length``."""
    lines = [
        VERSION,
        *(f"{name}: {value}" for name, value in fields.items() if value),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(("\r\n".join(lines).encode(), RECORD_END, block, RECORD_END))


def digest(data: bytes) -> str:
    """Return the conventional WARC labelled digest: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(labelled_digest: str | None, data: bytes) -> bool | None:
    """Check a Base32 or hex digest against ``data``. Return None if it is missing or its algorithm is unknown."""
    algorithm, _, expected = (labelled_digest or "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``file``, ``offset`` and ``record``, with one task per file.

    The offset is the start of the record or of the gzip member that contains it. Each task loads its raw file, which
    Spark limits to 2 GB, and decompresses it one batch of records at a time. A corrupt byte range or gzip member
    produces one row with an invalid record, and reading resumes at the next record or member.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file"].to_pylist(), batch["record"]):
                records = split_file(memoryview(content.as_buffer()).cast("B"))
                for rows in batch_records(
                    {"file": name, "offset": offset, "record": raw}
                    for offset, raw in records
                ):
                    yield pa.RecordBatch.from_pylist(rows, batch.schema)

    files = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path AS file", "0L AS offset", "content AS record")
    )
    return files.mapInArrow(extract_records, "file string, offset long, record binary")


def write_records(
    records: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    level: int = 6,
    file_records: int = 20_000,
) -> None:
    """Write the non-null ``record`` values to a new directory of WARC files with Spark's part-file names.

    Each record is compressed as a separate gzip member to allow random access by offset.
    """

    # The text writer passes bytes through and appends a line separator, so strip each gzip member's trailing zero byte
    # and let the separator restore it. A member of 16 MB or more doesn't end in zero, so an empty member is appended.
    @batch_udf("binary")
    def compress_records(raw_records: pa.Array) -> pa.Array:
        members = (
            gzip.compress(raw, level, mtime=0) for raw in raw_records.to_pylist()
        )
        return pa.array(
            [(m + gzip.compress(b"", mtime=0) if m[-1] else m)[:-1] for m in members],
            pa.binary(),
        )

    members = compress_records("record").cast("string").alias("record")
    compressed = records.where("record IS NOT NULL").select(*partition_by, members)
    compressed.write.option("maxRecordsPerFile", file_records).partitionBy(
        *partition_by
    ).text(path, lineSep="\0")


def split_file(content: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of each record in a file, with empty bytes for each corrupt byte range."""
    first_marker = re.search(GZIP_MAGIC + b"|" + _FIRST_LINE.pattern, content)
    if first_marker and first_marker[0] == GZIP_MAGIC:
        records = _split_members(content)
    else:
        records = _split_stream(
            content[start : start + READ_BYTES]
            for start in range(0, len(content), READ_BYTES)
        )
    previous_valid = True
    for offset, raw in records:
        if raw or previous_valid:
            yield offset, raw
        previous_valid = bool(raw)


def batch_records(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Group rows into batches whose ``record`` values total about ``BATCH_BYTES``."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row.get("record", b""))
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _block_length(record: Message) -> int | None:
    length = record.get("Content-Length") or ""
    return (
        int(length)
        if record.first_line.startswith("WARC/")
        and re.fullmatch(r"[0-9]{1,18}", length)
        else None
    )


def _split_members(content: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the records of each gzip member, buffering the last one until the member's checksum is verified."""
    position = 0

    def decompress_member() -> Iterator[bytes]:
        nonlocal position
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        while not decompressor.eof:
            if not (compressed := content[position : position + READ_BYTES]):
                raise zlib.error("the member is cut short")
            yield decompressor.decompress(compressed)
            position += len(compressed) - len(decompressor.unused_data)

    while (start := position) < len(content):
        pending = []
        try:
            for _, raw in _split_stream(decompress_member()):
                yield from pending
                pending = [(start, raw)]
        except zlib.error:
            next_member = re.compile(GZIP_MAGIC).search(content, start + 1)
            position, pending = next_member.start() if next_member else len(content), [
                (start, b"")
            ]
        yield from pending


def _split_stream(chunks: Iterator[bytes]) -> Iterator[tuple[int, bytes]]:
    buffer, offset = bytearray(), 0

    def read_chunk() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    def find(pattern: re.Pattern) -> tuple[int, int]:
        """Return the span of the next match, or the end of the stream if there is none. Matches must be short."""
        search_start = 0
        while not (match := pattern.search(buffer, search_start)):
            search_start = max(len(buffer) - 16, 0)
            if not read_chunk():
                return len(buffer), len(buffer)
        return match.span()

    def consume(size: int) -> bytes:
        nonlocal offset
        while len(buffer) < size and read_chunk():
            pass
        data = bytes(buffer[:size])
        del buffer[:size]
        offset += len(data)
        return data

    while True:
        start = offset
        if consume(find(_FIRST_LINE)[0]).strip():
            yield start, b""
        if not buffer:
            return
        start, header = offset, consume(find(_EMPTY_LINE)[1])
        length_match = _LENGTH_FIELD.search(header)
        block = consume(int(length_match[1])) if length_match else b""
        yield start, (
            header + block + RECORD_END
            if length_match and len(block) == int(length_match[1])
            else b""
        )
