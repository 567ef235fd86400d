"""Read and write web archives (WARC 1.1) on any Spark-supported file system, using Spark's built-in data sources.

Each record is a row of `RECORD_COLUMNS`. For a response, `http_head` holds the status line, headers and trailing blank
line, and `payload` holds the body. A revisit has only `http_head`. Fields without a dedicated column are preserved, in
order, in `other_fields`.
"""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lower, regexp_replace, struct, to_json
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm.words import batch_by_size
from blotter.sources import files

# WARC header fields that have a dedicated column.
COLUMN_TO_FIELD = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
}
_RECORD_SCHEMA = pa.schema(
    [
        *((column, pa.string()) for column in COLUMN_TO_FIELD),
        (
            "other_fields",
            pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        ),
        ("http_head", pa.binary()),
        ("payload", pa.binary()),
    ]
)
RECORD_COLUMNS = _RECORD_SCHEMA.names

_FIELD_TO_COLUMN = {field.lower(): column for column, field in COLUMN_TO_FIELD.items()}
_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES = 4 * 2**20


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains a malformed record."""


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all `*.warc.gz` files in a directory. Each file is streamed record by record in a single task.

    `payload_digest` is computed from the payload for responses and taken from the header for revisits. SHA-1 digests
    are normalised to lower-case hex; others are left unchanged. A corrupt file fails the job with an error naming it.
    """
    raw_df = spark.read.text(
        input_dir, lineSep=_BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    ordered_chunks = raw_df.select("_metadata.file_name", col("value").cast("binary"))
    return ordered_chunks.mapInArrow(_parse_batches, from_arrow_schema(_RECORD_SCHEMA))


def write_archives(records: DataFrame, output_dir: str) -> None:
    """Write records to a new directory, one `.warc.gz` per partition, recomputing lengths and block digests.

    Each record is a separate gzip member, as indexing tools expect. Spark commits the files, so task retries leave no
    duplicate output.
    """
    members = records.select(RECORD_COLUMNS).mapInArrow(
        _compress_batches, "value binary"
    )
    members.select(col("value").cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )
    files.change_file_extensions(records.sparkSession, output_dir, ".txt", ".warc.gz")


def get_other_field(name: str) -> Column:
    """Return the value of the first `other_fields` entry matching `name` case-insensitively, or null if absent."""
    return get(
        F.filter("other_fields", lambda field: lower(field["name"]) == name.lower()), 0
    )["value"]


def deterministic_record_id(*parts: Column) -> Column:
    """Build a record id from a name-based UUID, so task retries produce the same ids."""
    digest = F.sha1(
        to_json(struct(*(part.alias(f"part{i}") for i, part in enumerate(parts))))
    )
    return regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-a$4-$5>"
    )


def serialise_record(record: dict[str, Any]) -> bytes:
    """Serialise a record to WARC bytes. Control characters in header values are percent-encoded."""
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    if re.fullmatch("[0-9a-f]{40}", record["payload_digest"] or ""):
        record = {
            **record,
            "payload_digest": _format_digest(bytes.fromhex(record["payload_digest"])),
        }
    fields = [
        *((field, record[column]) for column, field in COLUMN_TO_FIELD.items()),
        *((field["name"], field["value"]) for field in record["other_fields"] or ()),
        ("WARC-Block-Digest", _format_digest(hashlib.sha1(block).digest())),
        ("Content-Length", str(len(block))),
    ]
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields if value is not None),
    ]
    header = "\r\n".join(
        re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_records(chunks: Iterable[tuple[str, bytes]]) -> Iterator[dict[str, Any]]:
    """Parse records from (file name, chunk) pairs produced by splitting WARC files on blank lines."""
    chunks = iter(chunks)
    for file_name, header in chunks:
        if not header.strip():
            continue
        version, *lines = re.sub(
            r"\r\n[ \t]+", " ", header.strip().decode(errors="replace")
        ).split("\r\n")
        fields = [
            (name.strip(), value.strip())
            for name, _, value in (line.partition(":") for line in lines)
        ]
        length = next(
            (value for name, value in fields if name.lower() == "content-length"), ""
        )
        if not version.startswith("WARC/") or not length.isdecimal():
            raise CorruptArchiveError(
                f"{file_name} has {header[:40]!r} where a record should start"
            )
        block = bytearray()
        while len(block) < int(length) + 2:
            chunk_file_name, chunk = next(chunks, (None, b""))
            if chunk_file_name != file_name:
                raise CorruptArchiveError(f"{file_name} ends inside a record")
            block += chunk + _BLANK_LINE
        if block[int(length) :].strip():
            raise CorruptArchiveError(
                f"{file_name} has a record that is longer than its header says"
            )
        yield _as_row(fields, bytes(block[: int(length)]))


def _as_row(fields: list[tuple[str, str]], block: bytes) -> dict[str, Any]:
    record = {"other_fields": [], "http_head": b"", "payload": block}
    for name, value in fields:
        if name.lower() in _FIELD_TO_COLUMN:
            record[_FIELD_TO_COLUMN[name.lower()]] = value
        elif name.lower() not in ("content-length", "warc-block-digest"):
            record["other_fields"].append({"name": name, "value": value})
    if record.get("content_type", "").startswith("application/http"):
        blank_line = re.search(rb"\r?\n\r?\n", block)
        body_start = blank_line.end() if blank_line else len(block)
        record["http_head"], record["payload"] = block[:body_start], block[body_start:]
    if record.get("record_type") == "response":
        record["payload_digest"] = hashlib.sha1(record["payload"]).hexdigest()
    elif match := re.fullmatch(
        "(?i)sha-?1:(?:([A-Z2-7]{32})|([0-9a-f]{40}))", record.get("payload_digest", "")
    ):
        record["payload_digest"] = (
            base64.b32decode(match[1].upper()).hex() if match[1] else match[2].lower()
        )
    return record


def _format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        (name.as_py(), chunk.as_py())
        for batch in batches
        for name, chunk in zip(*batch.columns)
    )
    for records in batch_by_size(
        parse_records(chunks),
        _BATCH_BYTES,
        lambda record: len(record["payload"]) + 1_000,
    ):
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            members = [
                _truncated_gzip_member(serialise_record(record))
                for record in batch.slice(start, 500).to_pylist()
            ]
            yield pa.record_batch({"value": pa.array(members, pa.binary())})


def _truncated_gzip_member(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which Spark's text writer restores as the line separator.

    That byte is the most significant byte of the uncompressed size. It is non-zero for records of 16 MiB or more, so
    an empty gzip member is appended and truncated instead.
    """
    member = gzip.compress(record, compresslevel=4, mtime=0)
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]
