"""Pack documents into training sequences by concatenating and chunking their tokens.

The first pass tokenizes each document and records its token offset within its partition. Prefix sums over
the partition totals convert these to offsets in a global token stream. The second pass splits that stream
into fixed-size windows. Tokens are never shuffled or sorted, and only the last window needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.files import Location
from loadgate.frames import quoted, create_status_df
from loadgate.llm.runtime import (
    materialize,
    broadcast_with_worker_cache,
    iter_chunk_slices,
    sanitize_text_column,
)
from loadgate.llm.tokenizing import ID_BYTES, Encoder, serialize_ids
from loadgate.llm.words import sizes_to_offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per segment.

    ``start`` and ``length`` locate the segment within its document's ``doc_tokens``, which end with ``end_id``.
    ``sequence_id`` and ``offset`` locate it in the output, and ``ids`` holds its little-endian 32-bit token ids.
    ``tokenizer_file`` is a ``tokenizers`` JSON file at any path that Spark can read.

    A null or empty text yields only ``end_id``, and a long text spans as many sequences as needed. Rows are
    packed in input order, including duplicates and rows with a null id. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window holds at least one token")
    texts = docs.select(
        F.col(quoted(id_column)).alias("id"),
        sanitize_text_column(text_column).alias("text"),
    )
    # Materialize because the offsets are only valid for the exact partitions they were computed on.
    tokenized = materialize(
        _tokenize_texts(texts, tokenizer_file, serialize_ids([end_id]))
    ).rows
    return (
        tokenized.join(F.broadcast(_partition_offsets(tokenized)), "part")
        .selectExpr("id", "ids", "doc_tokens", "part_offset + local_offset AS first")
        .selectExpr(
            "*",
            f"explode(sequence(first DIV {window}, (first + doc_tokens - 1) DIV {window})) AS number",
        )
        .selectExpr(
            "*",
            f"greatest(number * {window} - first, 0) AS start",
            f"least((number + 1) * {window} - first, doc_tokens) AS stop",
        )
        .selectExpr(
            f"id AS {quoted(id_column)}",
            "start",
            "stop - start AS length",
            "doc_tokens",
            "number AS sequence_id",
            f"(first + start) % {window} AS offset",
            f"substring(ids, int(start * {ID_BYTES} + 1), int((stop - start) * {ID_BYTES})) AS ids",
        )
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = 4096, id_column: str = "doc_id"
) -> DataFrame:
    """Concatenate the segments from ``pack_documents`` into ``(sequence_id, ids, padding, boundaries)``.

    A sequence is padded to ``window`` unless its length is a power of two. No group exceeds one window.
    """
    segment = F.struct("offset", "length", F.col(quoted(id_column)), "start", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(segment)).alias("pieces"),
        F.sum("length").alias("tokens"),
    )
    pad_length = F.expr(f"int(if(bit_count(tokens) = 1, 0, {window} - tokens))")
    pad_bytes = F.substring(
        F.lit(serialize_ids([pad_id] * window)), 1, pad_length * ID_BYTES
    )
    token_bytes = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return grouped.select(
        "sequence_id",
        F.concat(token_bytes, pad_bytes).alias("ids"),
        pad_length.alias("padding"),
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenize_texts(
    texts: DataFrame, tokenizer_file: str, eos_bytes: bytes
) -> DataFrame:
    spark = texts.sparkSession
    get_encoder = broadcast_with_worker_cache(
        spark, Encoder, Location(spark, tokenizer_file).read_text()
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_offset = 0
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                ids = pc.binary_join_element_wise(
                    get_encoder()(batch["text"][chunk]), eos_bytes, b""
                )
                token_counts = (
                    pc.binary_length(ids).cast(pa.int64()).to_numpy() // ID_BYTES
                )
                offsets = next_offset + sizes_to_offsets(token_counts)
                next_offset = offsets[-1]
                yield pa.record_batch(
                    {
                        "id": batch["id"][chunk],
                        "ids": ids,
                        "doc_tokens": token_counts,
                        "local_offset": offsets[:-1],
                    }
                )

    schema = f"id {texts.dtypes[0][1]}, ids binary, doc_tokens long, local_offset long"
    return texts.mapInArrow(tokenize, schema).withColumn("part", F.spark_partition_id())


def _partition_offsets(tokenized: DataFrame) -> DataFrame:
    """Compute the starting token offset of each partition.

    This collects one row per task to the driver, which is less than the scheduler already tracks.
    """
    totals = dict(sorted(tokenized.groupBy("part").sum("doc_tokens").collect()))
    offsets = list(zip(totals, accumulate(totals.values(), initial=0)))
    return create_status_df(
        tokenized.sparkSession, offsets, "part int, part_offset long"
    )
