"""Read and write web archives (WARC 1.1, ISO 28500) with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from sinkready import storage
from sinkready.bounds import broadcast_if_small
from sinkready.llm.batches import iter_chunks
from sinkready.llm.frames import deduplicate_by_key

RECORD_ID_PREFIX = "<urn:page:"
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

# Maps RECORD_SCHEMA columns to the WARC header fields they are read from.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 2**14
_BATCH_BYTES = 2**23


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one valid record."""


def write_warc(
    pages: DataFrame,
    output_dir: str,
    date: datetime | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 3,
) -> None:
    """Write (page_id, url, html) as ``.warc.gz`` files in a new directory, one file per task.

    Each page becomes a response record with its UTF-8 encoded html as the payload. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as the
    response and the others as revisit records referring to it. Record ids are ``<urn:page:ID>``.

    A null html becomes an empty payload, a null or empty url becomes ``about:blank``, and characters
    not allowed in a header are percent-encoded. Null and duplicate ids are handled as in
    ``deduplicate_by_key``; other columns are ignored. ``date`` defaults to now.
    """
    timestamp = (
        (date or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, _ in iter_chunks(batch["payload"]):
                members = [
                    _encode_for_text_sink(
                        _gzip_compress(
                            _build_record(**page, date=timestamp), compression_level
                        )
                    )
                    for page in batch[row_slice].to_pylist()
                ]
                yield pa.record_batch({"member": pa.array(members, pa.binary())})

    payload = coalesce("html", lit("")).cast("binary")
    pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    payload_groups = pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicate_payloads = (
        payload_groups.agg(F.max("page_id").alias("original"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    with storage.staged(duplicate_payloads) as originals:
        records = pages.join(broadcast_if_small(originals), "content", "left").drop(
            "content"
        )
        # Spark's text sink writes raw bytes unchanged, works on any file system, and commits each task once.
        members = records.mapInArrow(compress, "member BINARY").select(
            col("member").cast("string")
        )
        members.write.text(output_dir, compression="none", lineSep="\0")
    storage.replace_suffix(pages.sparkSession, output_dir, ".txt", ".warc.gz")


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: int = 2**30
) -> DataFrame:
    """Read all ``.warc.gz`` files under ``path`` into a DataFrame with ``RECORD_SCHEMA``.

    Each file is read sequentially by one task and held in memory compressed, subject to Spark's 2 GiB limit.
    ``payload`` is the HTTP body, or the whole block for non-HTTP records. Revisit records have no payload
    and take ``payload_bytes`` from the HTTP Content-Length header. Block and payload digests are
    verified. A corrupt gzip member yields a row with ``error`` set, and reading resumes at the next member.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file, content in chain.from_iterable(
            zip(batch["path"], batch["content"]) for batch in batches
        ):
            for record in read_records(
                memoryview(content.as_buffer()), max_record_bytes
            ):
                rows.append(record | {"file": file.as_py()})
                buffered_bytes += len(record.get("payload") or b"") + 512
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    return files.select("path", "content").mapInArrow(
        parse, from_arrow_schema(RECORD_SCHEMA)
    )


def read_records(archive: memoryview, max_record_bytes: int = 2**30) -> Iterator[dict]:
    """Yield the records of one archive in order."""
    offset = 0
    while offset < len(archive):
        end = None
        try:
            member, end = _inflate(archive, offset, max_record_bytes)
            yield {"offset": offset, **_parse_record(member)}
        except CorruptRecordError as error:
            yield {"offset": offset, "error": str(error)}
        offset = end or _find_next_member(archive, offset + 1)


def _inflate(archive: memoryview, offset: int, max_bytes: int) -> tuple[bytes, int]:
    """Decompress the gzip member at ``offset`` in chunks and return its content and end offset."""
    decompressor = zlib.decompressobj(_GZIP)
    parts = []
    size = 0
    while not decompressor.eof:
        chunk = archive[offset : offset + _READ_BYTES]
        if not chunk:
            raise CorruptRecordError("gzip member cut short")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise CorruptRecordError("invalid gzip member") from error
        offset = offset + len(chunk)
        size = size + len(parts[-1])
        if size > max_bytes:
            raise CorruptRecordError("record too large")
    return b"".join(parts), offset - len(decompressor.unused_data)


def _find_next_member(archive: memoryview, offset: int) -> int:
    for start in range(offset, len(archive), _READ_BYTES):
        index = bytes(archive[start : start + _READ_BYTES + len(_GZIP_MAGIC) - 1]).find(
            _GZIP_MAGIC
        )
        if index >= 0:
            return start + index
    return len(archive)


def _parse_record(member: bytes) -> dict:
    header, _, rest = member.partition(_BLANK_LINE)
    if not header.startswith(b"WARC/"):
        raise CorruptRecordError("no WARC header")
    fields = _parse_headers(header)
    length = _content_length(fields)
    if length is None or rest[length:] != _BLANK_LINE:
        raise CorruptRecordError("wrong Content-Length")
    block = payload = rest[:length]
    _verify_digest(fields.get("warc-block-digest"), block, "block")

    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    record = {column: fields.get(name) for column, name in _HEADER_COLUMNS.items()}
    if record["record_type"] == "revisit":
        return record | {"payload_bytes": _content_length(_parse_headers(http_header))}
    _verify_digest(record["payload_digest"], payload, "payload")
    return record | {"payload_bytes": len(payload), "payload": payload}


def _parse_headers(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, skipping the first line and joining folded lines."""
    lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines[1:])
    }


def _content_length(fields: dict[str, str]) -> int | None:
    digits = fields.get("content-length", "")
    return int(digits) if digits.isdecimal() and len(digits) < 19 else None


def _verify_digest(expected_digest: str | None, data: bytes, label: str) -> None:
    """Verify ``data`` against an ``algorithm:value`` digest in base32 or hex. Unknown algorithms are skipped."""
    algorithm, _, value = (expected_digest or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        value = value.rstrip("=").upper()
        if (
            value != base64.b32encode(digest).decode().rstrip("=")
            and value != digest.hex().upper()
        ):
            raise CorruptRecordError(f"wrong {label} digest")


def _build_record(
    page_id: int, url: str | None, payload: bytes, original: int | None, date: str
) -> bytes:
    is_revisit = original not in (None, page_id)
    block = _format_headers(
        "HTTP/1.1 200 OK",
        [
            ("Content-Type", "text/html; charset=utf-8"),
            ("Content-Length", len(payload)),
        ],
    )
    fields = [
        ("WARC-Type", "revisit" if is_revisit else "response"),
        ("WARC-Record-ID", f"{RECORD_ID_PREFIX}{page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url or "about:blank", _URL_PUNCTUATION)),
        ("WARC-Payload-Digest", _sha1(payload)),
    ]
    if is_revisit:
        fields += [
            ("WARC-Profile", _REVISIT_PROFILE),
            ("WARC-Refers-To", f"{RECORD_ID_PREFIX}{original}>"),
        ]
    else:
        block += payload
    fields += [
        ("WARC-Block-Digest", _sha1(block)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _format_headers(first_line: str, fields: Iterable[tuple[str, object]]) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in fields)]
        ).encode()
        + _BLANK_LINE
    )


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _gzip_compress(data: bytes, level: int) -> bytes:
    compressor = zlib.compressobj(level, wbits=_GZIP)
    return compressor.compress(data) + compressor.flush()


def _encode_for_text_sink(member: bytes) -> bytes:
    """Strip the gzip member's trailing zero byte, which the text sink restores as the line separator.

    A gzip member ends with its uncompressed size, whose last byte is zero below 16 MiB. Larger members
    get a small metadata record appended so that the output still ends in a zero byte.
    """
    if member[-1]:
        fields = [
            ("WARC-Type", "metadata"),
            ("WARC-Record-ID", f"<urn:{_sha1(member)}>"),
        ]
        fields += [("WARC-Date", "1970-01-01T00:00:00Z"), ("Content-Length", 0)]
        member += _gzip_compress(_format_headers("WARC/1.1", fields) + _BLANK_LINE, 1)
    return member[:-1]
