import base64
import hashlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from loadgate.files import Location
from loadgate.llm import queries
from loadgate.llm.warc import (
    ArchiveOptions,
    fetch_records,
    read_archives,
    read_index,
    resolve_revisits,
    write_archives,
)
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_rows, with_conflicting_columns


def write_test_archives(spark, tmp_path, pages, **options):
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", *pages)
    )
    return write_archives(
        pages_df,
        Location(spark, tmp_path),
        datetime(2024, 5, 1, tzinfo=UTC),
        ArchiveOptions(**options),
    )


def test_matches_reference_on_sample_table(spark, data_dir):
    payloads = [
        (page_id, html.encode())
        for page_id, html in read_sample_rows(data_dir, "pages", "page_id", "html")
    ]
    canonical_ids = {payload: page_id for page_id, payload in sorted(payloads)}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in payloads
    ]
    assert_same_rows(queries.archived_pages(spark, data_dir), expected)


def test_edge_case_pages_round_trip(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        "é" * 3_000_000,
        *["common"] * 300,
    ]
    pages = [(n, f"http://example.com/{n}", html) for n, html in enumerate(texts)]
    pages += [
        pages[3],
        (None, None, "common"),
        (None, "http://a/\r\nWARC-Type: x y", "only mine"),
    ]
    records = resolve_revisits(
        read_archives(write_test_archives(spark, tmp_path, pages, file_bytes=20_000))
    ).collect()
    canonical_ids = {"": 1, "common": 307}
    expected = [
        (
            page_id,
            (html or "").encode(),
            (
                None
                if canonical_ids.get(html or "") == page_id
                else canonical_ids.get(html or "")
            ),
        )
        for page_id, _, html in pages
    ]
    assert_same_rows(
        [(row.page_id, bytes(row.payload), row.refers_to) for row in records], expected
    )
    assert {row.url for row in records if row.page_id is None} == {
        "about:blank",
        "http://a/%0D%0AWARC-Type:%20x%20y",
    }


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    pages = [
        (n, "http://example.com/", html)
        for n, html in enumerate(["abc", "abc", "abcd", "abcd"])
    ]
    records = (
        read_archives(write_test_archives(spark, tmp_path, pages, revisit_bytes=4))
        .orderBy("page_id")
        .collect()
    )
    assert [row.record_type for row in records] == [
        "response",
        "response",
        "revisit",
        "response",
    ]


def test_each_record_is_a_zstd_frame_compressed_with_embedded_dictionary(
    spark, tmp_path, data_dir
):
    archive_dir = write_test_archives(
        spark, tmp_path, read_sample_rows(data_dir, "pages", "page_id", "url", "html")
    )
    size_with_dict = size_without_dict = 0
    for page_id, file_name, offset, length in read_index(archive_dir).collect():
        data = Path(archive_dir.path, file_name).read_bytes()
        assert data[:4] == b"\x5d\x2a\x4d\x18"
        dictionary = zstandard.ZstdCompressionDict(
            data[8 : 8 + int.from_bytes(data[4:8], "little")]
        )
        assert (
            zstandard.get_frame_parameters(data[offset:]).dict_id
            == dictionary.dict_id()
            != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            data[offset : offset + length]
        )
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and f"WARC-Page-ID: {page_id}\r\n".encode() in record
        )
        assert b"WARC-Date: 2024-05-01T00:00:00Z\r\n" in record
        size_with_dict = size_with_dict + length
        size_without_dict = size_without_dict + len(zstandard.compress(record))
    assert size_with_dict < 0.8 * size_without_dict


def test_fetch_reads_only_requested_records_by_offset(spark, tmp_path):
    pages = [(n, "http://example.com/", f"text {min(n, 38)}") for n in range(40)]
    archive_dir = write_test_archives(spark, tmp_path, pages)
    requested_ids = [3, 3, 21, 38, 39, 1000, None]
    # Deliberately corrupt all other records to verify that they are not read.
    for page_id, file_name, offset, length in read_index(archive_dir).collect():
        if page_id not in requested_ids:
            with Path(archive_dir.path, file_name).open("r+b") as file:
                file.seek(offset)
                file.write(bytes(length))
    fetched_df = fetch_records(
        archive_dir,
        with_conflicting_columns(make_df(spark, "page_id long", *zip(requested_ids))),
    )
    assert_same_rows(
        resolve_revisits(fetched_df).selectExpr(
            "page_id", "string(payload)", "refers_to"
        ),
        [
            (3, "text 3", None),
            (21, "text 21", None),
            (38, "text 38", 39),
            (39, "text 38", None),
        ],
    )


def test_truncated_archive_raises(spark, tmp_path):
    archive_dir = write_test_archives(
        spark, tmp_path, [(1, "http://example.com/", "some text")]
    )
    [file] = Path(archive_dir.path).glob("*.warc.zst")
    file.write_bytes(file.read_bytes()[:-20])
    with pytest.raises(Exception, match="holds 0 of 1 records"):
        read_archives(archive_dir).collect()
    with pytest.raises(Exception, match="lacks the end of its record"):
        fetch_records(archive_dir, read_index(archive_dir)).collect()


def test_empty_table(spark, tmp_path):
    assert (
        resolve_revisits(
            read_archives(write_test_archives(spark, tmp_path, []))
        ).collect()
        == []
    )
