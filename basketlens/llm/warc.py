"""Read and write web archives in the Zstandard WARC format (``.warc.zst``).

A file starts with a skippable frame containing a compression dictionary, followed by one frame per
record. This allows random access to records by offset, while the shared dictionary still compresses
common markup and headers.
"""

from __future__ import annotations

import base64
import hashlib
import io
import posixpath
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from basketlens import limits
from basketlens.llm.arrays import Batches, iter_rows, rebatch
from basketlens.llm.corpus import (
    join_by_id,
    deduplicate_by_id,
    reliable_checkpoint,
    sanitize_text,
)
from basketlens.operators.joins import lookup_join
from basketlens.sources.storage import glob_paths

SUFFIX = ".warc.zst"
# Smaller payloads are not deduplicated, since a revisit record would save almost no space.
MIN_REVISIT_BYTES = 1000
# Target payload bytes per output archive.
ARCHIVE_BYTES = limits.Limit("spark.basketlens.llm.archiveBytes", 16 * 2**20)
# Spark loads archives up to this size into memory. Larger ones are streamed through PyArrow filesystems.
MAX_LOADED_BYTES = limits.Limit("spark.basketlens.llm.loadedArchiveBytes", 64 * 2**20)

# Magic numbers for the first of the 16 skippable frame types and for the dictionary frame.
_SKIPPABLE = 0x184D2A50
_DICTIONARY_FRAME = 0x184D2A5D
_DICTIONARY_BYTES = 2**15
_SAMPLE_RECORDS = 256
_SAMPLE_BYTES = 2**12
_READ_BYTES, _BATCH_BYTES = 2**14, 2**23

# Header fields required in every WARC record.
_REQUIRED_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_PAGE_URN = "<urn:page:{}>"
_BLANK_LINE = b"\r\n\r\n"

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "http_status": pa.int32(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _serialize_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    fields = {
        "WARC-Type": "response" if page["original"] is None else "revisit",
        "WARC-Record-ID": _PAGE_URN.format(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe="%/:?#[]@!$&'()*+,;=")
        or "about:blank",
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if page["original"] is None:
        block += payload
    else:
        fields["WARC-Refers-To"] = _PAGE_URN.format(page["original"])
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )


def _build_archive(records: list[bytes]) -> bytes:
    """Build an archive minus its last byte: a final skippable frame absorbs the newline Spark appends."""
    try:
        samples = [record[:_SAMPLE_BYTES] for record in records[:_SAMPLE_RECORDS]]
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, f=16
        )
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        dict_frame = (
            struct.pack("<II", _DICTIONARY_FRAME, len(compressed_dict))
            + compressed_dict
        )
    except zstandard.ZstdError:
        # Training fails with too few samples. The dictionary is optional in this format, so omit it.
        dictionary, dict_frame = None, b""
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join(
        [
            dict_frame,
            *map(compressor.compress, records),
            struct.pack("<II", _SKIPPABLE, 1),
        ]
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(page_id, original)`` for duplicate payloads. Uses SHA-256, as SHA-1 collisions can be crafted."""
    large_pages = pages.where(length("payload") >= min_bytes)
    digests = reliable_checkpoint(
        large_pages.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
    )
    digest_groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    )
    duplicates = lookup_join(
        digests, digest_groups.where(col("copies") > 1).drop("copies"), "digest"
    )
    return duplicates.where(col("page_id") != col("original")).drop("digest")


def _rename_part_files(spark: SparkSession, output_dir: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    for part_file in glob_paths(spark, posixpath.join(output_dir, "part-*.txt")):
        if not fs.rename(
            hadoop_path(part_file), hadoop_path(part_file.removesuffix(".txt") + SUFFIX)
        ):
            raise OSError(f"could not give {part_file} its final name")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to ``output_dir``, which must not exist.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
    is written as a response record and the others as revisit records that refer to it. Files are
    committed by Spark's writer, so task retries leave no partial archives.

    Null html is written as an empty payload, long html is not truncated, and a missing url becomes
    ``about:blank``. Rows with a null id are dropped and the rest are deduplicated by id. Empty input
    produces an empty archive. Other columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = sanitize_text("html").cast("binary").alias("payload")
    archive_bytes = ARCHIVE_BYTES.of(pages)
    pages = pages.select(
        col("page_id").cast("long"), sanitize_text("url").alias("url"), payload
    )
    pages = deduplicate_by_id(pages, "page_id", "payload")

    def build_archives(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, archive_bytes, "payload"):
            yield pa.record_batch(
                {
                    "archive": [
                        _build_archive(
                            [
                                _serialize_record(page, date)
                                for page in batch.to_pylist()
                            ]
                        )
                    ]
                }
            )

    archives = join_by_id(
        pages, _find_revisits(pages, min_revisit_bytes), "left", "page_id"
    ).mapInArrow(build_archives, "archive binary")
    writer = archives.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep="\n")
    _rename_part_files(pages.sparkSession, output_dir)


class _FrameReader:
    """Iterate over the Zstandard data frames in a stream, decompressing one at a time."""

    def __init__(self, stream: BinaryIO) -> None:
        self.stream = stream
        self.unread = b""
        self.position = 0
        self.offset = 0
        """Start offset of the most recent frame, in bytes."""

    def _read(self, size: int) -> bytes:
        if len(self.unread) < size:
            self.unread += self.stream.read(size - len(self.unread))
        data, self.unread = self.unread[:size], self.unread[size:]
        self.position += len(data)
        return data

    def _read_exactly(self, size: int) -> bytes:
        if len(data := self._read(size)) < size:
            raise ValueError("the file ends inside a frame")
        return data

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zstandard.ZstdDecompressor()
        while magic := self._read(4):
            self.offset, frame_type = self.position - len(magic), int.from_bytes(
                magic, "little"
            )
            if frame_type & ~0xF == _SKIPPABLE:
                content = self._read_exactly(
                    int.from_bytes(self._read_exactly(4), "little")
                )
                if frame_type == _DICTIONARY_FRAME:
                    if content.startswith(zstandard.FRAME_HEADER):
                        content = (
                            zstandard.ZstdDecompressor()
                            .decompressobj()
                            .decompress(content)
                        )
                    decompressor = zstandard.ZstdDecompressor(
                        zstandard.ZstdCompressionDict(content)
                    )
                continue
            decoder = decompressor.decompressobj()
            chunks = [decoder.decompress(magic)]
            while not decoder.eof:
                chunks.append(
                    decoder.decompress(self._read(_READ_BYTES) or self._read_exactly(1))
                )
            self.unread, self.position = (
                decoder.unused_data + self.unread,
                self.position - len(decoder.unused_data),
            )
            yield b"".join(chunks)


def _fields(header: bytes) -> tuple[str, dict[str, str], bool]:
    """Parse a header into its start line, fields keyed by lowercase name, and whether all fields are well formed."""
    start_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\r\n")
    parts = [line.partition(":") for line in lines]
    return (
        start_line,
        {name.lower(): value.strip() for name, _, value in parts},
        all(colon for _, colon, _ in parts),
    )


def _parse_length(value: str | None) -> int | None:
    return int(value) if re.fullmatch(r"[0-9]{1,18}", value or "") else None


def _parse_sha1(value: str | None) -> str | None:
    """Convert a ``sha1:``-prefixed Base32 or hex digest to lowercase hex without the prefix."""
    algorithm, _, digest = (value or "").lower().partition(":")
    if algorithm != "sha1":
        return None
    return (
        bytes.fromhex(digest)
        if len(digest) == 40
        else base64.b32decode(digest, casefold=True)
    ).hex()


def _parse_record(frame: bytes) -> dict:
    """Parse the WARC record in a frame. Raises ``ValueError`` if it is malformed."""
    header, _, body = frame.partition(_BLANK_LINE)
    version, fields, well_formed = _fields(header)
    if version not in ("WARC/1.0", "WARC/1.1") or not well_formed:
        raise ValueError("the frame does not start with a WARC header")
    if missing := [name for name in _REQUIRED_HEADERS if not fields.get(name)]:
        raise ValueError(f"the header lacks {', '.join(missing)}")
    datetime.fromisoformat(fields["warc-date"])
    if not body.endswith(_BLANK_LINE) or _parse_length(fields["content-length"]) != len(
        body
    ) - len(_BLANK_LINE):
        raise ValueError("the block does not have the stated length")
    payload = body.removesuffix(_BLANK_LINE)
    status = None
    http_fields = {}
    if (
        expected_digest := _parse_sha1(fields.get("warc-block-digest"))
    ) and expected_digest != hashlib.sha1(payload).hexdigest():
        raise ValueError("the block does not have the stated digest")
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
        status_line, http_fields, _ = _fields(http_header)
        status = re.match(r"HTTP/\S+ ([0-9]{3})", status_line)

    expected_digest = _parse_sha1(fields.get("warc-payload-digest"))
    if fields["warc-type"] == "revisit":
        size = _parse_length(http_fields.get("content-length"))
        digest = expected_digest
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
        if expected_digest not in (None, digest) and "warc-truncated" not in fields:
            raise ValueError("the payload does not have the stated digest")
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "refers_to": fields.get("warc-refers-to"),
        "http_status": int(status[1]) if status else None,
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _iter_records(stream: BinaryIO) -> Iterator[dict]:
    reader = _FrameReader(stream)
    try:
        for frame in reader:
            try:
                yield {"offset": reader.offset, **_parse_record(frame)}
            except ValueError as error:
                yield {"offset": reader.offset, "error": str(error)}
    except (ValueError, zstandard.ZstdError) as error:
        yield {"offset": reader.offset, "error": f"unreadable from here on: {error}"}


def _open_archive(file: dict) -> BinaryIO:
    if file["content"] is not None:
        return io.BytesIO(file["content"])
    fs, path = pyarrow.fs.FileSystem.from_uri(
        quote(re.sub(r"^s3a:", "s3:", file["path"]), safe="/:@")
    )
    return fs.open_input_stream(path, compression=None, buffer_size=_BATCH_BYTES)


def _read(batches: Batches, strict: bool) -> Iterator[pa.RecordBatch]:
    rows, remaining_bytes = [], _BATCH_BYTES
    for file in iter_rows(batches):
        with _open_archive(file) as stream:
            for record in _iter_records(stream):
                if strict and "error" in record:
                    raise ValueError(
                        f"{file['path']} at byte {record['offset']}: {record['error']}"
                    )
                rows.append({"path": file["path"], **record})
                if (
                    remaining_bytes := remaining_bytes
                    - max(len(record.get("payload", b"")), _SAMPLE_BYTES)
                ) <= 0:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, remaining_bytes = [], _BATCH_BYTES
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` into one row per record, with its file path and offset.

    For HTTP records, the payload is the message body. ``payload_bytes`` and ``payload_digest`` (SHA-1
    hex) are computed from the payload. Revisit records store no payload, so both values come from
    their headers and describe the original payload.

    Validates frame checksums, the version line, required fields, the date, the content length and SHA-1
    digests. A validation error fails the job, or produces a row with ``error`` set if ``strict`` is false.
    In that mode, reading continues after a malformed record, but a corrupt frame skips the rest of its
    file. Empty files produce no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    is_small = col("length") <= MAX_LOADED_BYTES.of(files)
    small_files = files.where(is_small).select("path", "content")
    large_files = files.where(~is_small).select("path")
    archives = small_files.unionByName(large_files, allowMissingColumns=True)
    return archives.mapInArrow(
        partial(_read, strict=strict), from_arrow_schema(_RECORD_SCHEMA)
    )
