"""Tests for writing and reading Zstandard-compressed WARC files. The records and their corruptions are synthetic."""

import struct

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, when

from basketlens.llm import queries, queries_sql, warc
from tests.llm.corpora import (
    texts_by_id,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
)
from tests.support import assert_same_rows, rows, run_sql, get_sample_data_dir

_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:1>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
    b"WARC-Payload-Digest: sha1:aaf4c61ddcc5e8a2dabede0f3b482cd9aea9434d\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def _make_pages_df(spark, input_rows):
    pages_df = make_documents_df(spark, input_rows, 2).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )
    url = when(col("page_id") > 0, "http://example.com/a b\r\nWARC-Type: forged")
    return pages_df.withColumns({"url": url, "payload": lit(1), "original": lit(2)})


def test_round_trip_with_revisit_records_in_memory_and_streamed(
    spark, tmp_path, configure
):
    large_text = "é" * 500
    small_text = "x" * 999
    nested_records = _RECORD.decode() * 3
    texts = [
        large_text,
        small_text,
        large_text,
        small_text,
        large_text,
        nested_records,
        make_random_text(0, 300_000),
        *(make_random_text(seed, 200) for seed in range(10, 200)),
    ]
    input_rows = [*enumerate(texts), *make_edge_case_rows()]
    archive_dir = tmp_path / "web archives"
    warc.write_archives(_make_pages_df(spark, input_rows), str(archive_dir))
    records_df = warc.read_archives(spark, str(archive_dir))
    expected = [
        (
            f"<urn:page:{page_id}>",
            len(text.encode()),
            *(
                ("revisit", "<urn:page:4>", b"")
                if page_id in (0, 2)
                else ("response", None, text.encode())
            ),
        )
        for page_id, text in texts_by_id(input_rows).items()
    ]
    assert rows(
        records_df, "record_id", "payload_bytes", "record_type", "refers_to", "payload"
    ) == sorted(expected)

    in_memory_rows = rows(records_df)
    configure(warc.MAX_LOADED_BYTES.key, 0)
    assert rows(warc.read_archives(spark, str(archive_dir))) == in_memory_rows

    record = records_df.filter("record_id = '<urn:page:20>'").first()
    data = (archive_dir / record.path.rpartition("/")[2]).read_bytes()
    magic, size = struct.unpack_from("<II", data)
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    assert (
        magic == 0x184D2A5D
        and zstandard.get_frame_parameters(data[record.offset :]).dict_id
        == dictionary.dict_id()
    )
    record_bytes = (
        zstandard.ZstdDecompressor(dictionary)
        .decompressobj()
        .decompress(data[record.offset :])
    )
    assert record_bytes.startswith(b"WARC/1.1\r\n") and record_bytes.endswith(
        record.payload + b"\r\n\r\n"
    )


def test_corrupt_records_are_reported_at_their_location(spark, tmp_path):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    error_by_corruption = {
        (b"WARC/1.0", b"HTTP/1.0"): "the frame does not start with a WARC header",
        (b"warc-type", b"warc-kind"): "the header lacks warc-type",
        (b"Length: 5", b"Length: 4"): "the block does not have the stated length",
        (b"Length: 5", b"Length: five"): "the block does not have the stated length",
        (
            b"hello\r\n\r\n",
            b"hello\r\n\r\n" + _RECORD,
        ): "the block does not have the stated length",
        (b"hello", b"jello"): "the payload does not have the stated digest",
    }
    valid_frame = compress(_RECORD)
    files = [
        b"".join(
            compress(_RECORD.replace(*corruption)) for corruption in error_by_corruption
        )
        + valid_frame,
        valid_frame + valid_frame[:-9],
        valid_frame[:-1] + b"?",
        b"",
    ]
    for i, content in enumerate(files):
        (tmp_path / f"{i}.warc.zst").write_bytes(content)

    *errors, checksum_error = [
        row[-1] for row in rows(warc.read_archives(spark, str(tmp_path), strict=False))
    ]
    assert errors == [
        *error_by_corruption.values(),
        None,
        None,
        "unreadable from here on: the file ends inside a frame",
    ]
    assert "checksum" in checksum_error
    with pytest.raises(PythonException, match="warc.zst at byte"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_reads_archive_with_uncompressed_dictionary(spark, tmp_path):
    dictionary = zstandard.train_dictionary(
        2000, [_RECORD + make_random_text(seed, 20).encode() for seed in range(200)]
    )
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary.as_bytes()))
        + dictionary.as_bytes()
    )
    (tmp_path / "a.warc.zst").write_bytes(
        dictionary_frame
        + zstandard.ZstdCompressor(dict_data=dictionary).compress(_RECORD)
    )
    assert rows(
        warc.read_archives(spark, str(tmp_path)), "offset", "record_id", "payload"
    ) == [
        (len(dictionary_frame), "<urn:test:1>", b"hello"),
    ]


def test_empty_table(spark, tmp_path):
    warc.write_archives(_make_pages_df(spark, []), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).isEmpty()


def test_query_matches_reference_sql(spark, tmp_path):
    _make_pages_df(
        spark, enumerate([None, "", "a" * 1000, "a" * 1000, "b", "b"])
    ).write.parquet(str(tmp_path / "pages.parquet"))
    for data_dir in (get_sample_data_dir("sf0.01"), str(tmp_path)):
        assert_same_rows(
            queries.archived_pages(spark, data_dir),
            run_sql(data_dir, queries_sql.ARCHIVED_PAGES),
        )
