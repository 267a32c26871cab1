"""Derive linked metadata (WAT) and plain-text (WET) records from WARC response records.

Both records reference the source response by its record id, and the metadata record also references
the text record. The metadata preserves every WARC and HTTP header of the response, so extracted
text can be traced back to its source bytes. No shuffle is required.
"""

import codecs
import json
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from tallyward.llm.arrays import parent_indices, iter_slices
from tallyward.llm.markup import Page, parse_html
from tallyward.llm.warc import (
    Message,
    digest,
    digest_matches,
    format_record,
    parse_message,
    parse_record,
)

# Payloads that decompress to more than this size are reported as undecodable.
MAX_DECOMPRESSED_BYTES = 256 << 20

_DERIVED_SCHEMA = pa.schema(
    {
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "source_payload_digest": pa.string(),
        "source_digests_match": pa.bool_(),
        "block_digest": pa.string(),
        "content_length": pa.int64(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_CHARSET_PATTERN = re.compile(
    r"""charset\s*=\s*["']?([\w-]+)""", re.ASCII | re.IGNORECASE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\n]*\n")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


def _extract_payload(http: Message) -> bytes:
    """Decode any chunked transfer encoding. Some crawlers de-chunk the body but keep the header."""
    if "chunked" not in (http.get("transfer-encoding") or "").lower():
        return http.body
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE_PATTERN.match(http.body, offset)) and (
        size := int(size_match[1], 16)
    ):
        offset = size_match.end() + size
        chunks.append(http.body[size_match.end() : offset])
    return b"".join(chunks) if chunks or size_match else http.body


def _decompress_payload(payload: bytes, content_encoding: str) -> bytes | None:
    if content_encoding in ("", "identity"):
        return payload
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return content
    return None


def _decode_content(content: bytes, content_type: str) -> str:
    """Decode using the BOM, the header charset, the in-page charset or UTF-8, in that order."""
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    declared_charsets = _CHARSET_PATTERN.findall(
        f"{content_type} {content[:1024].decode('latin-1')}"
    )
    for charset in [*bom_charsets, *declared_charsets]:
        try:
            return content.decode(charset, "replace")
        except (LookupError, UnicodeError):
            continue
    return content.decode(errors="replace")


def _parse_page(
    http: Message, payload: bytes, content_type: str
) -> tuple[Page | None, str | None]:
    """Parse a response, returning (page, None) on success or (None, reason) on failure."""
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None, "not_text"
    content = _decompress_payload(payload, (http.get("content-encoding") or "").lower())
    if content is None:
        return None, "undecodable"
    text = _decode_content(content, content_type)
    return parse_html(text) if media_type in _HTML_TYPES else Page(text, None, []), None


def _build_derived_record(
    source: Message, warc_type: str, extra_headers: dict, block: bytes
) -> dict:
    """Build a record of the given type that references the source. Its id is deterministic."""
    source_id, uri, date = map(
        source.get, ("warc-record-id", "warc-target-uri", "warc-date")
    )
    block_digest = digest(block)
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {warc_type} {block_digest}').urn}>"
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Refers-To": source_id,
        "WARC-Block-Digest": block_digest,
        **extra_headers,
    }
    return {
        "warc_type": warc_type,
        "record_id": record_id,
        "refers_to": source_id,
        "target_uri": uri,
        "block_digest": block_digest,
        "content_length": len(block),
        "record": format_record(headers, block),
    }


def _derive_from_response(raw_record: bytes | None) -> list[dict]:
    source = parse_record(raw_record or b"")
    if source is None or not source.get("warc-record-id"):
        return [{"problem": "malformed"}]
    if (source.get("warc-type") or "").lower() != "response":
        return []

    is_http = source.body.startswith(b"HTTP/")
    http = parse_message(source.body) if is_http else Message("", [], source.body)
    payload = _extract_payload(http)
    declared_digest = source.get("warc-payload-digest")
    # Archives differ on whether the payload digest includes the transfer encoding, so accept both.
    digest_checks = {
        digest_matches(source.get("warc-block-digest"), source.body),
        digest_matches(declared_digest, payload)
        or digest_matches(declared_digest, http.body),
    } - {None}
    content_type = (http if is_http else source).get("content-type") or ""
    page, problem = _parse_page(http, payload, content_type)
    validation_fields = {
        "source_payload_digest": declared_digest or digest(payload),
        "source_digests_match": all(digest_checks) if digest_checks else None,
        "problem": problem,
    }

    records = []
    if page:
        text_headers = {"Content-Type": "text/plain; charset=utf-8"}
        text = page.text.encode(errors="replace")
        records.append(_build_derived_record(source, "conversion", text_headers, text))
    metadata = {
        "warc_headers": source.fields,
        "http_status_line": http.first_line,
        "http_headers": http.fields,
        "payload_length": len(payload),
        "title": page and page.title,
        "links": page and page.links,
        **validation_fields,
    }
    metadata_headers = {
        "WARC-Concurrent-To": records[0]["record_id"] if records else None,
        "Content-Type": "application/json",
    }
    records.append(
        _build_derived_record(
            source, "metadata", metadata_headers, json.dumps(metadata).encode()
        )
    )
    return [record | validation_fields for record in records]


def derive_records(records_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return a ``metadata`` and a ``conversion`` row for each response in the ``record`` column.

    Each row holds the derived ``record``, its main header fields, the source's payload digest, and
    whether the source's declared digests are valid (null if it declares none). Columns in ``keep``
    are passed through unless they collide with an output column; all others are ignored.

    A response that is not text or cannot be decompressed produces only a metadata row, with the
    reason in ``problem``. A null, empty or truncated record produces one row with the problem
    ``malformed`` and a null record. An empty page produces empty text. Other record types are
    skipped, duplicate records produce duplicate rows, and empty input produces an empty result.
    """
    keep = [name for name in keep if name.lower() not in _DERIVED_SCHEMA.names]

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["record"])
        ):
            rows_per_source = [
                _derive_from_response(raw_record)
                for raw_record in source_batch["record"].to_pylist()
            ]
            derived_batch = pa.RecordBatch.from_pylist(
                [row for rows in rows_per_source for row in rows], _DERIVED_SCHEMA
            )
            source_indices = parent_indices([len(rows) for rows in rows_per_source])
            passthrough_columns = [
                source_batch[name].take(source_indices) for name in keep
            ]
            yield pa.record_batch(
                [*passthrough_columns, *derived_batch.columns],
                [*keep, *_DERIVED_SCHEMA.names],
            )

    schema = StructType(
        [*records_df.select(*keep).schema, *from_arrow_schema(_DERIVED_SCHEMA)]
    )
    return records_df.select(*keep, "record").mapInArrow(derive_batches, schema)
