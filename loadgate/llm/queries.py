"""Predefined queries over the corpus operators, each taking a Spark session and a data directory.

The directory contains the ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` tables. Each
query processes its full input table and reduces large outputs, such as token ids and payloads, to checksums.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.files import Location
from loadgate.frames import create_status_df
from loadgate.llm import neighbours, toxicity, warc
from loadgate.llm.decontamination import find_contamination
from loadgate.llm.near_duplicates import find_near_duplicate_groups
from loadgate.llm.packing import pack_documents
from loadgate.llm.pii import find_personal_data
from loadgate.llm.runtime import materialize, use_small_batches
from loadgate.llm.secret_scan import PATTERN_KINDS, find_secrets
from loadgate.llm.sentence_dedup import remove_repeated_spans
from loadgate.llm.url_filter import ALLOW, BLOCK, classify_urls
from loadgate.session import get_shared_folder
from loadgate.sources.tables import TableFolder

URL_RULES = (
    ("net/", BLOCK),
    ("example.net/en/", ALLOW),
    ("example.com/de/", BLOCK),
    ("org/fr/", ALLOW),
)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return TableFolder(spark, data_dir).read(name)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours_df = neighbours.search(
        neighbours.build_index(embeddings), embeddings.where("vec_id % 100 = 0")
    )
    return neighbours_df.toDF("query_id", "rank", "vec_id", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page against ``URL_RULES``, reporting the host as it appears in the URL."""
    rules = create_status_df(spark, URL_RULES, "rule string, verdict string")
    return classify_urls(read_table(spark, data_dir, "pages"), rules, bare_hosts=False)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the position of each document chunk."""
    return tokenize_and_pack(read_table(spark, data_dir, "documents")).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentences that duplicate an earlier passage from each document."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    base_dir = Location(spark, get_shared_folder(spark)) / "loadgate"
    archive_dir = warc.write_archives(
        read_table(spark, data_dir, "pages"), base_dir, datetime.now(UTC)
    )
    archive_df = warc.read_archives(archive_dir).withColumn(
        "payload_bytes", F.expr("bigint(length(payload))")
    )
    resolved_df = warc.resolve_revisits(
        materialize(archive_df.drop("payload", "url")).rows, ["payload_bytes"]
    )
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return benchmark contamination metrics and a checksum of the matched item ids for each document."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.expr(
        "array_sort(array_distinct(CAST(matches.item_id AS array<string>)))"
    )
    return (
        find_contamination(docs, benchmark)
        .withColumn("items", item_ids)
        .selectExpr(
            "doc_id",
            "n_words",
            "n_hit",
            "bigint(size(items)) AS n_items",
            "sha2(array_join(items, ','), 256) AS items_sha256",
            "n_hit > 0 AS contaminated",
            "coalesce(array_max(matches.words), 0) AS longest_match",
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a 75% similarity threshold."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII detected in each document."""
    spans_df = find_personal_data(read_table(spark, data_dir, "documents"))
    return _summarize_spans(spans_df, ("email", "ip", "card", "phone"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out 20% of documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs, train_toxicity_model(docs, data_dir)
    ).selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "array_join(transform(spans, span -> concat(span.start, ':', span.end)), ',') AS spans",
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the credentials detected in each document."""
    return _summarize_spans(
        find_secrets(read_table(spark, data_dir, "documents")), PATTERN_KINDS
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a model on the labelled documents in ``docs``, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train(docs, labels.where(f"NOT ({_HOLDOUT_CONDITION})"))


def tokenize_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs`` using ``TOKENIZER_FILE``, loaded from ``$TOKENIZER_DIR`` by default."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(
        docs, f"{folder}/{TOKENIZER_FILE}", END_OF_DOCUMENT
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _summarize_spans(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Count and checksum the spans of the given ``kinds``, and format all spans as ``kind:start:end``."""

    def filter_spans(*span_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*span_kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return spans_df.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
