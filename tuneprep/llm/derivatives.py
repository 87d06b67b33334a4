"""Build the metadata (WAT) and plain-text (WET) derivatives of a web crawl.

Each response record produces a ``metadata`` record and, if its payload is text, a ``conversion`` record. Both reference
the response, and the metadata also references the conversion. Their IDs are derived deterministically from the response
ID, so a retried task writes identical bytes.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tuneprep.llm.payloads import PayloadConversionError, extract_payload_text
from tuneprep.llm.warc import (
    Message,
    digest,
    digest_matches,
    format_record,
    batch_records,
    parse_record,
)

SCHEMA = (
    "status string, warc_type string, record_id string, refers_to string, target_uri string, warc_date string, "
    "block_digest string, source_block_digest string, source_payload_digest string, digests_match boolean, "
    "record binary"
)

_STATUS_LINE = re.compile(r"HTTP/\S+\s+([0-9]{3})")


def build_derivatives(
    responses: DataFrame,
    keep: tuple[str, ...] = (),
    record: str = "record",
    max_payload_bytes: int | None = None,
) -> DataFrame:
    """Convert a DataFrame of WARC records to derived records, one per row, in a single pass without a shuffle.

    The output has the ``keep`` columns and the ``SCHEMA`` columns, which take precedence on a name collision. Source
    digests come from the response, or are computed if absent; ``digests_match`` is false if a declared digest is wrong.
    ``status`` is ``ok``, or the reason the response has only a metadata record: ``not_text`` or ``undecodable``. Any
    other input produces one row with a null record: ``malformed`` if it is null, empty, truncated or missing an ID,
    otherwise ``not_response``.

    An empty page produces an empty conversion. Payloads are never truncated; beyond a few megabytes, the conversion is
    split into ``continuation`` records. To guard against decompression bombs, payloads over ``max_payload_bytes`` get
    the status ``too_large``. Duplicate records produce identical derivatives, and empty input returns no rows.
    """
    derived_schema = StructType.fromDDL(SCHEMA)
    passthrough_names = [
        name for name in keep if name.lower() not in derived_schema.names
    ]
    *passthrough_cols, record_col = (
        col("`" + name.replace("`", "``") + "`")
        for name in (*passthrough_names, record)
    )
    # Use temporary aliases because some column names do not round-trip through a Python worker.
    aliases = [f"kept_{idx}" for idx in range(len(passthrough_names))]
    input_df = responses.select(
        *passthrough_cols, coalesce(record_col.cast("binary"), lit(b""))
    ).toDF(*aliases, "record")

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrow_schema = to_arrow_schema(
                derived_schema,
                prefers_large_types=pa.types.is_large_binary(batch["record"].type),
            )
            groups = (
                derive_records(source.as_py(), max_payload_bytes)
                for source in batch["record"]
            )
            for chunk in batch_records(
                row | {"source": idx}
                for idx, group in enumerate(groups)
                for row in group
            ):
                passthrough_batch = batch.select(aliases).take(
                    [row["source"] for row in chunk]
                )
                derived_batch = pa.RecordBatch.from_pylist(chunk, arrow_schema)
                yield pa.record_batch(
                    passthrough_batch.columns + derived_batch.columns,
                    names=aliases + derived_schema.names,
                )

    derived_df = input_df.mapInArrow(
        derive_batches, StructType(input_df.schema.fields[:-1] + derived_schema.fields)
    )
    return derived_df.toDF(*passthrough_names, *derived_schema.names)


def derive_records(
    raw_record: bytes, max_payload_bytes: int | None = None
) -> Iterator[dict]:
    """Yield the derived rows for a single WARC record."""
    source = parse_record(raw_record)
    source_id = source and source.get("WARC-Record-ID")
    if not source_id:
        yield {"status": "malformed"}
        return
    base_row = {
        "refers_to": source_id,
        "target_uri": source.get("WARC-Target-URI"),
        "warc_date": source.get("WARC-Date"),
    }
    if (source.get("WARC-Type") or "").lower() != "response":
        yield base_row | {"status": "not_response"}
        return

    response = (
        Message.parse(source.body)
        if source.body.startswith(b"HTTP/")
        else Message("", [], source.body)
    )
    block_digest = source.get("WARC-Block-Digest")
    payload_digest = source.get("WARC-Payload-Digest")
    digest_checks = {
        digest_matches(block_digest, source.body),
        digest_matches(payload_digest, response.body),
    } - {None}
    base_row |= {
        "status": "ok",
        "source_block_digest": block_digest or digest(source.body),
        "source_payload_digest": payload_digest or digest(response.body),
        "digests_match": all(digest_checks) if digest_checks else None,
    }

    # The metadata requires a full pass over the payload. Multi-segment payloads are re-read rather than held in memory.
    html_metadata = {}
    try:
        segments = extract_payload_text(response, html_metadata, max_payload_bytes)
        first_segment, n_segments = next(segments), 1 + sum(1 for _ in segments)
    except PayloadConversionError as error:
        base_row["status"], html_metadata, n_segments = str(error), {}, 0
    conversion_id = _make_record_id(source_id, "conversion") if n_segments else None
    headers = {"WARC-Concurrent-To": conversion_id, "Content-Type": "application/json"}
    envelope = _build_wat_envelope(
        source, response, html_metadata or None, base_row
    ).encode(errors="replace")
    yield _build_row(
        base_row, "metadata", _make_record_id(source_id, "metadata"), headers, envelope
    )
    if n_segments:
        yield from _build_conversion_records(
            base_row,
            conversion_id,
            extract_payload_text(response, {}) if n_segments > 1 else [first_segment],
            n_segments,
        )


def _build_conversion_records(
    base_row: dict, record_id: str, segments: Iterable[str], n_segments: int
) -> Iterator[dict]:
    """Yield the conversion record, followed by a WARC continuation record for each additional text segment."""
    total_length = 0
    for segment_number, text in enumerate(segments, 1):
        block = text.encode(errors="replace")
        total_length += len(block)
        headers = {
            "WARC-Segment-Number": str(segment_number) if n_segments > 1 else None
        }
        if segment_number == 1:
            yield _build_row(
                base_row,
                "conversion",
                record_id,
                headers | {"Content-Type": "text/plain; charset=utf-8"},
                block,
            )
        else:
            headers["WARC-Segment-Origin-ID"] = record_id
            headers["WARC-Segment-Total-Length"] = (
                str(total_length) if segment_number == n_segments else None
            )
            yield _build_row(
                base_row,
                "continuation",
                _make_record_id(record_id, str(segment_number)),
                headers,
                block,
            )


def _make_record_id(source_id: str, suffix: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{suffix}').urn}>"


def _build_row(
    base_row: dict,
    warc_type: str,
    record_id: str,
    extra_headers: dict[str, str | None],
    block: bytes,
) -> dict:
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": base_row["warc_date"],
        "WARC-Target-URI": base_row["target_uri"],
        "WARC-Refers-To": base_row["refers_to"],
        "WARC-Block-Digest": digest(block),
    }
    record_columns = {
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": headers["WARC-Block-Digest"],
    }
    return (
        base_row
        | record_columns
        | {"record": format_record(headers | extra_headers, block)}
    )


def _build_wat_envelope(
    source: Message, response: Message, html_metadata: dict | None, base_row: dict
) -> str:
    """Build the JSON body of a metadata record in the conventional WAT layout."""
    status_match = _STATUS_LINE.match(response.first_line)
    http_metadata = {
        "Response-Message": {
            "Line": response.first_line,
            "Status": status_match and status_match[1],
        },
        "Headers": _group_fields_by_name(response.fields),
        "Entity-Length": len(response.body),
        "Entity-Digest": base_row["source_payload_digest"],
        "HTML-Metadata": html_metadata,
    }
    payload_metadata = {
        "Actual-Content-Length": len(source.body),
        "Block-Digest": base_row["source_block_digest"],
        "HTTP-Response-Metadata": http_metadata,
    }
    headers = _group_fields_by_name(source.fields)
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": headers,
        "Payload-Metadata": payload_metadata,
    }
    return json.dumps({"Envelope": envelope}, ensure_ascii=False, separators=(",", ":"))


def _group_fields_by_name(fields: list[tuple[str, str]]) -> dict[str, str | list[str]]:
    """Map each field name to its value, or to a list of values if the field is repeated."""
    grouped: dict[str, list[str]] = {}
    for name, value in fields:
        grouped.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in grouped.items()
    }
