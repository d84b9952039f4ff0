"""Derive token labels from document-level labels using distant supervision."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.frames import quoted, union_by_name
from loadgate.llm.crf import PREFIX_LENGTHS
from loadgate.llm.runtime import (
    bounded_sample,
    materialize,
    make_text_udf,
    sanitize_text_column,
)
from loadgate.llm.shingles import compute_shingle_sets

_TOKEN_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_SKETCH_SIZE = 4


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Sample at most ``max_per_label`` documents from each class and return them as ``(text, toxic)``.

    ``labels`` has the id and ``toxic`` columns. Null labels are ignored, and conflicting labels resolve to toxic.
    Exact and near duplicates are dropped; otherwise every word of a heavily duplicated toxic text would look toxic.
    """
    labels_df = labels.groupBy(F.col(quoted(id_column)).alias("id")).agg(
        F.expr("max(int(toxic)) > 0 AS toxic")
    )
    sampled_df = union_by_name(
        bounded_sample(labels_df.where(condition), max_per_label, "id")
        for condition in ("toxic", "NOT toxic")
    )
    texts_df = docs.select(
        F.col(quoted(id_column)).alias("id"),
        sanitize_text_column(text_column).alias("text"),
    )

    def compute_sketches(batch: pa.Array) -> list:
        return [shingles[:_SKETCH_SIZE] for shingles in compute_shingle_sets(batch, 5)]

    sketch = make_text_udf(compute_sketches, "array<long>")("text").alias("sketch")
    distinct_df = (
        texts_df.join(F.broadcast(sampled_df), "id").select("text", "toxic").distinct()
    )
    examples = materialize(
        distinct_df.select("*", F.xxhash64("text", "toxic").alias("example"), sketch)
    ).rows
    near_duplicates_df = (
        examples.selectExpr("example", "toxic", "explode(sketch) AS shingle")
        .withColumn("first", F.expr("min(example) OVER (PARTITION BY toxic, shingle)"))
        .where("example > first")
    )
    return examples.join(
        F.broadcast(near_duplicates_df.select("example")), "example", "anti"
    ).select("text", "toxic")


def tag_tokens(
    examples: DataFrame, min_lift: float = 30, max_cues: int = 10_000
) -> DataFrame:
    """Convert ``(text, toxic)`` to ``(tokens, tags)``, tagging the tokens in toxic texts that match a cue.

    A cue is a word or prefix that is at least ``min_lift`` times as frequent in toxic texts as in clean ones, and
    scores higher than the best candidate would by chance. Only the top ``max_cues`` cues are used.
    """
    tokenized_df = examples.select(
        "toxic",
        F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN_PATTERN), 0).alias("tokens"),
    )
    cues = _select_cues(tokenized_df, min_lift, max_cues)
    tags = F.transform(
        "tokens",
        lambda token: F.col("toxic")
        & F.exists(_extract_cue_candidates(token), lambda c: c.isin(cues)),
    )
    return tokenized_df.select("tokens", tags.alias("tags"))


def _select_cues(tokenized_df: DataFrame, min_lift: float, max_cues: int) -> list[str]:
    word_counts_df = (
        tokenized_df.selectExpr("toxic", "explode(array_distinct(tokens)) AS word")
        .groupBy("word")
        .agg(F.expr("count_if(toxic) AS hits"), F.expr("count_if(NOT toxic) AS misses"))
    )
    with materialize(
        word_counts_df, hits="sum(hits)", misses="sum(misses)"
    ) as snapshot:
        total_toxic = snapshot.metrics["hits"]
        total_clean = snapshot.metrics["misses"]
        if not (total_toxic and total_clean):
            return []
        base_rate = total_toxic / (total_toxic + total_clean)
        toxic_count = F.sum("hits")
        clean_count = F.sum("misses")
        log_likelihood_ratio = sum(
            observed
            * F.log(
                F.greatest(observed, F.lit(1))
                / ((toxic_count + clean_count) * expected_rate)
            )
            for observed, expected_rate in (
                (toxic_count, base_rate),
                (clean_count, 1 - base_rate),
            )
        )
        meets_min_lift = (
            toxic_count / total_toxic >= min_lift * clean_count / total_clean
        )
        top_cues_df = (
            snapshot.rows.select(
                "hits",
                "misses",
                F.explode(_extract_cue_candidates(F.col("word"))).alias("cue"),
            )
            .groupBy("cue")
            .agg(F.when(meets_min_lift, log_likelihood_ratio).alias("strength"))
            .where(F.col("strength") > math.log(snapshot.count))
            .orderBy(F.desc("strength"), "cue")
            .limit(max_cues)
        )
        return [row.cue for row in top_cues_df.collect()]


def _extract_cue_candidates(word: Column) -> Column:
    padded_word = F.concat(word, F.lit(" "))
    return F.array_distinct(
        F.array(
            padded_word,
            *(F.substring(padded_word, 1, length) for length in PREFIX_LENGTHS),
        )
    )
