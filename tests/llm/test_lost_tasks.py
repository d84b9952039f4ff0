"""Retry tests for operators that number rows or write files. Each task fails once after emitting its output."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from loadgate.llm.packing import pack_documents
from loadgate.llm.warc import read_archives, read_index
from tests.helpers import assert_same_rows
from tests.llm.corpus import make_documents
from tests.llm.test_packing import assert_contiguous, tokenizer_file
from tests.llm.test_warc import write_test_archives


@pytest.fixture(autouse=True)
def dying_once(spark, monkeypatch):
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def failing_map_in_arrow(df, func, schema):
        def run_and_fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")

        return original_map_in_arrow(df, run_and_fail_first_attempt, schema)

    monkeypatch.setattr(df_class, "mapInArrow", failing_map_in_arrow)


def test_offsets_are_contiguous_after_retry(spark):
    docs_df = make_documents(spark, [(n, "word " * n) for n in range(100)])
    segments = pack_documents(docs_df, tokenizer_file(), end_id=2, window=64).collect()
    assert_contiguous(segments, 64)
    assert sum(segment.length for segment in segments) == sum(range(101))


def test_archives_contain_each_page_exactly_once_after_retry(spark, tmp_path):
    pages = [(n, f"http://example.com/{n}", f"page {n}") for n in range(300)]
    archive_dir = write_test_archives(
        spark, tmp_path, pages, dictionary_bytes=1000, file_bytes=5000
    )
    assert_same_rows(
        read_archives(archive_dir).selectExpr("page_id", "url", "string(payload)"),
        pages,
    )
    indexed_files = {row.file_name for row in read_index(archive_dir).collect()}
    assert len(indexed_files) > 1 and indexed_files == {
        file.name for file in Path(archive_dir.path).glob("*.warc.zst")
    }
