"""Extract text from HTTP responses as a stream of chunks, so payloads of any size are read in bounded memory."""

from __future__ import annotations

import codecs
import html
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa

from tuneprep.llm.html_lines import BLOCK_TAGS, sanitize_overlong_references
from tuneprep.llm.warc import Message

# Chunk size for payload decompression.
PIECE_BYTES = 8 << 20

HTML_TYPES = ("text/html", "application/xhtml+xml")

# Content encodings that Arrow decompresses, and the supersets browsers substitute for two legacy charsets and ASCII.
ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
BROWSER_CHARSETS = {"iso8859-1": "cp1252", "iso8859-9": "cp1254", "ascii": "cp1252"}

# Every pattern also matches at end of input, so unclosed markup is scanned only once.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|(script|style|title)\b({_ATTRIBUTES})>?(.*?)(?:</\1[^>]*+>?|\Z)"
    rf"|/?([a-z][^\s/>]*+)({_ATTRIBUTES})>?|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CHARSET = re.compile(r"""charset\s*+=\s*+["']?([\w-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"\s*+([0-9a-fA-F]{1,15})[ \t]*+(?:;[^\r\n]*+)?\r?\n")
_LINE_BREAK_TAGS = BLOCK_TAGS | {"br", "title", "option"}


class PayloadConversionError(Exception):
    """Raised when text extraction fails. The message is ``not_text``, ``undecodable`` or ``too_large``."""


def extract_payload_text(
    response: Message, metadata: dict, max_bytes: int | None = None
) -> Iterator[str]:
    """Return the payload's plain text as one or more chunks. For HTML pages, also populate ``metadata`` in place."""
    content_type = (response.get("Content-Type") or "").lower()
    if content_type and not content_type.startswith(("text/", *HTML_TYPES)):
        raise PayloadConversionError("not_text")
    body = _validate_body(_decompress_body(response), max_bytes)
    first_chunk = next(body, b"")
    is_html = content_type.startswith(HTML_TYPES) or (
        not content_type and first_chunk.lstrip().startswith(b"<")
    )
    if not (is_html or content_type):
        raise PayloadConversionError("not_text")
    texts = _decode_chunks(
        first_chunk, body, _detect_charset(first_chunk, content_type)
    )
    return _extract_page_text(texts, metadata) if is_html else texts


def _validate_body(body: Iterator[bytes], max_bytes: int | None) -> Iterator[bytes]:
    size = 0
    try:
        for chunk in body:
            size += len(chunk)
            if max_bytes is not None and size > max_bytes:
                raise PayloadConversionError("too_large")
            yield chunk
    except (OSError, zlib.error) as error:
        raise PayloadConversionError("undecodable") from error


def _decompress_body(response: Message) -> Iterator[bytes]:
    """Yield the body in chunks after decoding its transfer and content encodings."""
    body = response.body
    if "chunked" in (response.get("Transfer-Encoding") or "").lower():
        http_chunks, position = [], 0
        while size_match := _CHUNK_SIZE.match(body, position):
            position = size_match.end() + int(size_match[1], 16)
            http_chunks.append(body[size_match.end() : position])
        # Some crawlers store the de-chunked body but keep the original header.
        body = b"".join(http_chunks) if http_chunks else body

    encoding = (response.get("Content-Encoding") or "identity").lower()
    if encoding == "identity" or not body:
        yield from (
            body[start : start + PIECE_BYTES]
            for start in range(0, len(body), PIECE_BYTES)
        )
    elif encoding in ARROW_CODECS:
        stream = pa.CompressedInputStream(pa.BufferReader(body), ARROW_CODECS[encoding])
        yield from iter(lambda: stream.read(PIECE_BYTES), b"")
    elif encoding in ("gzip", "x-gzip", "deflate"):
        has_header = body.startswith(b"\x1f\x8b") or (
            body[0] & 0x0F == 8 and int.from_bytes(body[:2]) % 31 == 0
        )
        decompressor = zlib.decompressobj(
            zlib.MAX_WBITS | 32 if has_header else -zlib.MAX_WBITS
        )
        while not decompressor.eof and (
            chunk := decompressor.decompress(body, PIECE_BYTES)
        ):
            body = decompressor.unconsumed_tail
            yield chunk
        if not decompressor.eof:
            raise PayloadConversionError("undecodable")
    else:
        raise PayloadConversionError("undecodable")


def _detect_charset(first_chunk: bytes, content_type: str) -> str:
    """Detect the charset from the byte order mark, header or in-page declaration, in that order. Default to UTF-8."""
    if first_chunk.startswith(
        (codecs.BOM_UTF8, codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)
    ):
        return "utf-8-sig" if first_chunk.startswith(codecs.BOM_UTF8) else "utf-16"
    # HTML requires the charset declaration to appear within the first 1,024 bytes.
    declared = _CHARSET.search(content_type) or _CHARSET.search(
        first_chunk[:1024].decode("latin-1")
    )
    try:
        name = codecs.lookup(declared[1] if declared else "utf-8").name
        b"only text codecs decode".decode(name, "replace")
    except (LookupError, UnicodeError):
        return "utf-8"
    return (
        f"{name}-le"
        if name in ("utf-16", "utf-32")
        else BROWSER_CHARSETS.get(name, name)
    )


def _decode_chunks(chunk: bytes, rest: Iterator[bytes], charset: str) -> Iterator[str]:
    decoder = codecs.getincrementaldecoder(charset)("replace")
    try:
        for next_chunk in chain(rest, [b""]):
            yield decoder.decode(chunk, final=not next_chunk)
            chunk = next_chunk
    except UnicodeError as error:
        raise PayloadConversionError("undecodable") from error


def _extract_page_text(texts: Iterator[str], metadata: dict) -> Iterator[str]:
    """Yield all visible text, with one line per block element."""
    metadata |= {"Head": {"Title": None, "Metas": []}, "Links": []}
    separator = ""
    for chunk in _split_at_word_boundaries(texts):
        lines = _parse_lines(sanitize_overlong_references(chunk), metadata)
        text = "\n".join(filter(None, lines))
        if separator and len(lines) > 1 and not lines[0]:
            separator = "\n"
        yield text and separator + text
        if text:
            separator = " " if lines[-1] else "\n"


def _split_at_word_boundaries(texts: Iterator[str]) -> Iterator[str]:
    """Re-chunk the page so each chunk ends at whitespace outside markup or just before a line-breaking tag."""
    buffer = next(texts)
    for next_chunk in texts:
        limit = len(buffer)
        buffer = buffer + next_chunk
        split_at = 0
        position = 0
        for markup in chain(_MARKUP.finditer(buffer), [None]):
            end = min(markup.start(), limit) if markup else limit
            split_at = max(
                split_at,
                buffer.rfind(" ", position, end),
                buffer.rfind("\n", position, end),
            )
            if end == limit:
                break
            split_at = (
                end if (markup[4] or "").lower() in _LINE_BREAK_TAGS else split_at
            )
            position = markup.end()
        yield buffer[:split_at]
        buffer = buffer[split_at:]
    yield buffer


def _parse_lines(chunk: str, metadata: dict) -> list[str]:
    """Return the chunk's text lines, including empty ones, and add its title, meta tags and links to ``metadata``."""
    lines, head, position = [[]], metadata["Head"], 0
    for markup in _MARKUP.finditer(chunk):
        lines[-1].append(chunk[position : markup.start()])
        position = markup.end()
        tag, raw_attrs = (markup[1] or markup[4] or "").lower(), markup[2] or markup[5]
        if tag == "title" and markup[3]:
            head["Title"] = head["Title"] or _normalize_text([markup[3]])
            lines.append([markup[3]])
        if tag in _LINE_BREAK_TAGS:
            lines.append([])
        if raw_attrs:
            attrs = {
                name.lower(): html.unescape("".join(value))
                for name, *value in _ATTRIBUTE.findall(raw_attrs)
            }
            link_keys = (key for key in ("href", "src") if key in attrs)
            metadata["Links"] += (
                {"path": f"{tag.upper()}@/{key}", "url": attrs[key]}
                for key in link_keys
            )
            if tag == "meta":
                head["Metas"].append(attrs)
    lines[-1].append(chunk[position:])
    return [_normalize_text(parts) if any(parts) else "" for parts in lines]


def _normalize_text(parts: list[str]) -> str:
    return " ".join("".join(map(html.unescape, parts)).split())
