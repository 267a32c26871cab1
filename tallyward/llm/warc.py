"""WARC (ISO 28500) support: record parsing and serialization, digests, and archive I/O.

DataFrames store each record in the binary column ``record``, including its header, content block
and trailing blank lines.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = b"\r\n\r\n"

_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BATCH_BYTES = 8 << 20


class Message(NamedTuple):
    """A WARC or HTTP message: start line, ordered header fields and body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, or None. ``name`` must be lowercase."""
        for field, value in self.fields:
            if field.lower() == name:
                return value
        return None


def parse_message(data: bytes) -> Message:
    """Split a message into header and body at the first blank line, unfolding header lines."""
    header, *body = _BLANK_LINE_PATTERN.split(data, maxsplit=1)
    first_line, *lines = header.decode(errors="replace").split("\n")
    fields = []
    for line in lines:
        if line.startswith((" ", "\t")) and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        elif ":" in line:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return Message(first_line.strip(), fields, b"".join(body))


def _declared_length(record: Message) -> int | None:
    length = record.get("content-length") or ""
    is_valid = record.first_line.startswith("WARC/") and re.fullmatch(
        "[0-9]{1,10}", length
    )
    return int(length) if is_valid else None


def parse_record(data: bytes) -> Message | None:
    """Parse a record with its content block as the body. Return None if invalid or truncated."""
    record = parse_message(data)
    length = _declared_length(record)
    if length is None or len(record.body) < length:
        return None
    return record._replace(body=record.body[:length])


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting fields set to None and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), RECORD_END, block, RECORD_END])


def digest(data: bytes) -> str:
    """Return the conventional WARC labelled digest: ``sha1:`` followed by the Base32 hash."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(labelled_digest: str | None, data: bytes) -> bool | None:
    """Verify a hex or Base32 digest against ``data``. Return None if missing or unsupported."""
    algorithm, _, expected = (labelled_digest or "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    if expected == actual.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def split_records(stream: BinaryIO) -> Iterator[bytes | None]:
    """Yield an archive's records, with one None for each corrupt section up to the next record."""
    is_corrupt = False
    try:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                if line.strip() and not is_corrupt:
                    is_corrupt = True
                    yield None
                continue
            lines = [line]
            while lines[-1].strip():
                lines.append(stream.readline())
            header = b"".join(lines)
            length = _declared_length(parse_message(header))
            block = stream.read(length or 0)
            is_corrupt = len(block) != length
            yield None if is_corrupt else header + block + RECORD_END
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives, each under 2 GB, into (file, record) rows.

    A task holds one raw file in memory and decompresses it as a stream. Corrupt sections produce
    null records.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def to_record_batch(file_path: pa.Scalar, records: list) -> pa.RecordBatch:
            columns = [
                pa.repeat(file_path, len(records)),
                pa.array(records, pa.binary()),
            ]
            return pa.record_batch(columns, ["file", "record"])

        for file_path, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            is_gzipped = stream.peek(2).startswith(b"\x1f\x8b")
            records, buffered_bytes = [], 0
            for record in split_records(
                gzip.GzipFile(fileobj=stream) if is_gzipped else stream
            ):
                records.append(record)
                buffered_bytes += len(record or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield to_record_batch(file_path, records)
                    records, buffered_bytes = [], 0
            yield to_record_batch(file_path, records)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(extract_records, "file string, record binary")


def write_archives(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the non-null records to a new directory, one archive per partition."""
    without_terminator = F.substring(
        "record", 1, F.length("record") - len(RECORD_END)
    ).cast("string")
    non_null_records = records.filter(F.col("record").isNotNull()).select(
        without_terminator
    )
    non_null_records.write.text(
        path, compression=compression, lineSep=RECORD_END.decode()
    )
