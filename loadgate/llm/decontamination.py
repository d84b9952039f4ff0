"""Detect benchmark contamination in a training corpus using suffix arrays (based on Lee et al., 2022).

Each task splits its documents into shards of a few megabytes and builds a word-level suffix array for
each. Every suffix of every benchmark item is binary-searched in every shard, which yields the longest
exact matches and their positions. The corpus is never shuffled, and shards read the benchmark in batches.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are case-folded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from loadgate.frames import quoted
from loadgate.llm.runtime import (
    iter_chunk_slices,
    write_side_table,
    make_text_udf,
    sanitize_text_column,
)
from loadgate.llm.suffix_array import SuffixArray
from loadgate.llm.words import (
    ALPHANUMERIC,
    WordBatch,
    expand_ranges,
    sizes_to_offsets,
    make_struct_array,
)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``(id, n_words, n_hit, matches)`` per document, matched against ``(item_id, text)`` benchmark rows.

    Matches are maximal and cover at least ``window`` words, or all of a shorter item. Each has the
    ``item_id``, its first word's index in the item (``item_word``) and the document (``word``), its length in
    ``words``, and its ``start`` and ``end`` in code points. ``n_hit`` counts the words covered by any match.

    Null and empty texts in either input have no words and never match; long texts are not truncated.
    Duplicate documents are reported separately, as are matches of duplicate items. IDs may be null.
    Other columns are ignored.
    """
    match_result = _find_benchmark_matches(
        sanitize_text_column(text_column), benchmark_df, window
    )
    scanned_df = docs_df.select(
        F.col(quoted(id_column)).alias("id"), match_result.alias("found")
    )
    return scanned_df.select(F.col("id").alias(id_column), "found.*")


def remove_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    text_column: str = "text",
) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a match, preserving all columns."""
    return docs_df.where(
        _find_benchmark_matches(
            sanitize_text_column(text_column), benchmark_df, window
        )["n_hit"]
        == 0
    )


def summarize_leaked_items(
    contamination_df: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return the number of ``matches`` across all shards and the longest match for each leaked item.

    Ties are broken by smallest document ID, then by earliest position.
    """
    matches_df = contamination_df.selectExpr(
        f"{quoted(id_column)} AS id", "inline(matches)"
    )
    longest_match_sql = (
        "min(struct(-words, id, word, item_word, words, start, end)) AS longest"
    )
    summary_df = matches_df.groupBy("item_id").agg(
        F.expr("count(*) AS matches"), F.expr(longest_match_sql)
    )
    position_columns = (
        f"longest.{name}" for name in ("item_word", "word", "words", "start", "end")
    )
    return summary_df.select(
        "item_id", "matches", F.col("longest.id").alias(id_column), *position_columns
    )


class _Shard:
    """A batch of complete documents, indexed by a word-level suffix array."""

    def __init__(self, texts: pa.Array):
        self.words = WordBatch.split(pc.ascii_lower(texts), ALPHANUMERIC)
        self.suffixes = SuffixArray(
            np.insert(self.words.ids + 1, self.words.bounds[1:], 0)
        )

    def matches(self, items: pa.RecordBatch, window: int) -> pa.Table:
        """Find matches for a batch of benchmark items. ``first`` is the word offset within the shard."""
        words = WordBatch.split(pc.ascii_lower(items["text"]), ALPHANUMERIC)
        shard_word_ids = (
            pc.add(pc.index_in(words.vocabulary, self.words.vocabulary), 1)
            .fill_null(-1)
            .to_numpy()
        )
        probe = np.insert(shard_word_ids[words.ids], words.bounds[1:], -1)
        offsets = _text_start_offsets(words)
        min_lengths = np.minimum(words.counts, window)
        item_idx, starts = expand_ranges(
            offsets, offsets + np.where(min_lengths, words.counts - min_lengths + 1, 0)
        )
        probe_pos, shard_pos, lengths = self.suffixes.maximal_matches(
            probe, starts, min_lengths[item_idx]
        )

        item_idx = np.searchsorted(offsets, probe_pos, "right") - 1
        separators_before = (
            np.searchsorted(_text_start_offsets(self.words), shard_pos, "right") - 1
        )
        columns = [
            items["item_id"].take(item_idx),
            probe_pos - offsets[item_idx],
            shard_pos - separators_before,
            lengths,
        ]
        return pa.table(columns, ["item_id", "item_word", "first", "words"])

    def report(self, matches: pa.Table) -> pa.Array:
        sort_keys = [
            (name, "ascending") for name in ("first", "item_id", "item_word", "words")
        ]
        item_id, *numeric_columns = (
            column.combine_chunks() for column in matches.sort_by(sort_keys).columns
        )
        item_word, first_word, lengths = (
            column.to_numpy() for column in numeric_columns
        )
        words = self.words
        n_bins = len(self.words.ids) + 1
        coverage = np.cumsum(
            np.bincount(first_word, None, n_bins)
            - np.bincount(first_word + lengths, None, n_bins)
        )
        doc_word = first_word - words.bounds[words.text_at(first_word)]
        start, end = words.spans(first_word, first_word + lengths - 1)
        return make_struct_array(
            n_words=words.counts,
            n_hit=np.diff(sizes_to_offsets(coverage > 0)[words.bounds]),
            matches=words.by_text(
                first_word,
                item_id=item_id,
                item_word=item_word,
                word=doc_word,
                words=lengths,
                start=start,
                end=end,
            ),
        )


def _find_benchmark_matches(
    text: Column, benchmark_df: DataFrame, window: int
) -> Column:
    if window < 1:
        raise ValueError("A window holds at least one word")
    items_df = benchmark_df.select(
        "item_id", sanitize_text_column("text").alias("text")
    )
    read_batches = write_side_table(items_df, block_rows=10_000)
    empty_batch = pa.RecordBatch.from_pylist([], to_arrow_schema(items_df.schema))

    def scan_shard(texts: pa.Array) -> pa.Array:
        shard = _Shard(texts)
        matches = [
            shard.matches(batch[chunk], window)
            for batch in read_batches()
            for chunk in iter_chunk_slices(batch["text"])
        ]
        return shard.report(
            pa.concat_tables(matches or [shard.matches(empty_batch, window)])
        )

    match_schema = f"item_id: {items_df.dtypes[0][1]}, item_word: long, word: long, words: long, start: long, end: long"
    return make_text_udf(
        scan_shard,
        f"struct<n_words: long, n_hit: long, matches: array<struct<{match_schema}>>>",
    )(text)


def _text_start_offsets(words: WordBatch) -> np.ndarray:
    """Return the start offset of each text, accounting for one separator after every text."""
    return words.bounds[:-1] + np.arange(len(words.counts))
