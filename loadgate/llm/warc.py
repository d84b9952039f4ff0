"""Read and write WARC archives compressed with a shared Zstandard dictionary.

Compressing records individually allows random access by offset, but cannot exploit redundancy across
pages. A dictionary trained on the archived records makes up for that. Each file embeds the dictionary in
a leading skippable frame, so it is self-contained.

Each task writes to hidden temporary files and then renames them. Final names and contents are
deterministic, so task retries are idempotent. The ``_index`` table is committed last.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadgate.files import TempLocation, Location, task_filesystem
from loadgate.frames import quoted
from loadgate.llm.runtime import (
    CHUNK_BYTES,
    bounded_sample,
    materialize,
    sanitize_text_column,
)
from loadgate.llm.warc_format import (
    decode_records,
    encode_dictionary_frame,
    encode_record,
    read_dictionary,
)
from loadgate.operators.joins import lookup_join

_INDEX_DIR = "_index"
_INDEX_SCHEMA = "page_id long, file_name string, offset long, length long"
_RECORD_SCHEMA = """
    page_id long, url string, record_type string, record_id string, refers_to_record string,
    payload_digest string, payload binary"""
_HEADER_BYTES = 500
_MIN_SAMPLES = 32


@dataclass(frozen=True)
class ArchiveOptions:
    """Options for writing archives. Payloads of at least ``revisit_bytes`` are deduplicated.

    The dictionary is trained on at most ``sample_records`` records, with payload and URL each truncated to
    ``sample_bytes``. The writer rolls over to a new file once the current one reaches ``file_bytes``.
    """

    revisit_bytes: int = 0
    level: int = 3
    dictionary_bytes: int = 110 << 10
    sample_records: int = 1000
    sample_bytes: int = 16 << 10
    file_bytes: int = 256 << 20


def write_archives(
    pages: DataFrame,
    parent_dir: Location,
    captured_at: datetime,
    options: ArchiveOptions = ArchiveOptions(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> Location:
    """Write one record per page to a new directory under ``parent_dir`` and return its location.

    Among pages with identical payloads, the largest id is written as a response and the rest as revisit
    records. Rows tied on that id are all responses, and null ids rank lowest. Null HTML becomes an empty
    payload, a missing URL becomes ``about:blank``, and invalid URL characters are percent-encoded. Empty
    input produces no archive files. Payloads are never truncated, and other columns are ignored.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    df = pages.select(
        F.col(quoted(id_column)).cast("long").alias("page_id"),
        sanitize_text_column(url_column).alias("url"),
        sanitize_text_column(html_column).cast("binary").alias("payload"),
    )
    dictionary = _fit_dictionary(df, date, options)
    df = df.withColumn("digest", F.unhex(F.sha1("payload")))
    dedup_candidates = df.where(F.length("payload") >= options.revisit_bytes).select(
        "digest", "page_id"
    )
    with materialize(dedup_candidates) as digests, TempLocation(
        parent_dir, "archives"
    ) as archive_dir:
        groups = digests.rows.groupBy("digest").agg(
            F.expr("max(page_id) AS stored"), F.expr("count(*) AS n")
        )
        records = (
            lookup_join(
                df, groups.where("n > 1").drop("n"), ["digest"], hot_in=digests.rows
            )
            .sortWithinPartitions("page_id", "url", "digest")
            .selectExpr(
                "page_id",
                "url",
                "payload",
                "if(stored <=> page_id, NULL, stored) AS revisits",
            )
        )
        _write_files(records, archive_dir, dictionary, date, options).write.parquet(
            (archive_dir / _INDEX_DIR).path
        )
    return Location(parent_dir.spark, archive_dir.path)


def read_index(archive_dir: Location) -> DataFrame:
    """Return ``(page_id, file_name, offset, length)`` for each record's compressed frame."""
    return archive_dir.spark.read.schema(_INDEX_SCHEMA).parquet(
        f"{(archive_dir / _INDEX_DIR).as_pattern()}/part-*"
    )


def read_archives(archive_dir: Location) -> DataFrame:
    """Read all records written by ``write_archives``, failing on corrupt files. Revisits have no payload."""
    filesystem, path = task_filesystem(archive_dir)

    def read_partition(file_counts: Iterator[tuple]) -> Iterator[dict]:
        for file_name, expected_count in file_counts:
            actual_count = 0
            with filesystem.open_input_stream(
                f"{path}/{file_name}", compression=None
            ) as file:
                for record in decode_records(file, read_dictionary(file)):
                    actual_count += 1
                    yield record
            if actual_count != expected_count:
                raise ValueError(
                    f"{file_name} holds {actual_count} of {expected_count} records"
                )

    num_partitions = int(archive_dir.spark.conf.get("spark.sql.shuffle.partitions"))
    return _read_records(
        read_index(archive_dir)
        .groupBy("file_name")
        .count()
        .repartition(num_partitions),
        read_partition,
    )


def fetch_records(
    archive_dir: Location, pages: DataFrame, id_column: str = "page_id"
) -> DataFrame:
    """Return the ``read_archives`` rows for ``pages``, reading by offset to avoid a full scan.

    Null and unknown ids are ignored, and repeated ids are deduplicated.
    """
    filesystem, path = task_filesystem(archive_dir)

    def read_partition(index_entries: Iterator[tuple]) -> Iterator[dict]:
        for file_name, frames in groupby(index_entries, key=itemgetter(0)):
            with filesystem.open_input_file(f"{path}/{file_name}") as file:
                decompressor = read_dictionary(file)
                for _, offset, length in frames:
                    if offset + length > file.size():
                        raise ValueError(
                            f"{file_name} lacks the end of its record at {offset}"
                        )
                    yield from decode_records(
                        file.read_at(length, offset), decompressor
                    )

    page_ids = pages.select(F.col(quoted(id_column)).alias("page_id")).distinct()
    index_df = (
        read_index(archive_dir)
        .join(page_ids, "page_id", "semi")
        .select("file_name", "offset", "length")
    )
    return _read_records(
        index_df.repartition("file_name").sortWithinPartitions("file_name", "offset"),
        read_partition,
    )


def resolve_revisits(
    records: DataFrame, inherited_columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Join each revisit to its response, copying ``inherited_columns`` and the page id as ``refers_to``.

    ``records`` is scanned several times, so materialize it first if it is read directly from the archives.
    """
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *inherited_columns
    )
    join_keys = ["refers_to_record"]
    resolved = lookup_join(
        revisits.drop(*inherited_columns),
        originals.dropDuplicates(join_keys),
        join_keys,
        hot_in=revisits,
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _fit_dictionary(df: DataFrame, date: str, options: ArchiveOptions) -> bytes:
    truncated_columns = (
        F.substring(name, 1, options.sample_bytes).alias(name)
        for name in ("url", "payload")
    )
    sample = bounded_sample(
        df.select("page_id", *truncated_columns),
        options.sample_records,
        "page_id",
        "url",
    )
    records = [
        encode_record(*page, date)
        for page in _iter_tuples(sample.toArrow().to_batches())
    ]
    # Training fails with too few samples. Pad with empty records, which still contribute their headers.
    records += [
        encode_record(page_id, None, b"", date)
        for page_id in range(_MIN_SAMPLES - len(records))
    ]
    return zstandard.train_dictionary(
        options.dictionary_bytes, records, k=512, d=8, level=options.level
    ).as_bytes()


def _write_files(
    records: DataFrame,
    archive_dir: TempLocation,
    dictionary: bytes,
    date: str,
    options: ArchiveOptions,
) -> DataFrame:
    archive_dir.make_folder()
    filesystem, path = task_filesystem(archive_dir)

    def write_file(
        file_name: str, frames: Iterator[tuple[int | None, bytes]]
    ) -> pa.RecordBatch:
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        index_entries = []
        with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as file:
            offset = file.write(encode_dictionary_frame(dictionary))
            for page_id, frame in frames:
                index_entries.append((page_id, file_name, offset, len(frame)))
                offset += file.write(frame)
                if offset >= options.file_bytes:
                    break
        filesystem.move(temp_path, f"{path}/{file_name}")
        return pa.record_batch(list(zip(*index_entries)), schema=schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            options.level, compression_dict, write_checksum=True
        )
        frames = (
            (
                page_id,
                compressor.compress(
                    encode_record(page_id, url, payload, date, original_page_id)
                ),
            )
            for page_id, url, payload, original_page_id in _iter_tuples(batches)
        )
        partition_id = TaskContext.get().partitionId()
        for file_number, first_frame in enumerate(frames):
            yield write_file(
                f"part-{partition_id:06d}-{file_number:04d}.warc.zst",
                chain([first_frame], frames),
            )

    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))
    return records.mapInArrow(write_partition, _INDEX_SCHEMA)


def _read_records(
    index_df: DataFrame, read_partition: Callable[[Iterator[tuple]], Iterator[dict]]
) -> DataFrame:
    """Apply ``read_partition`` to each partition of ``index_df``, emitting records in size-bounded batches."""
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in read_partition(_iter_tuples(batches)):
            buffer.append(record)
            buffered_bytes += _HEADER_BYTES + len(record["payload"] or b"")
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return index_df.mapInArrow(read_batches, _RECORD_SCHEMA)


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
