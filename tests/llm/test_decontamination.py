import hashlib
import random
import re
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from loadgate.llm import queries
from loadgate.llm.decontamination import (
    find_contamination,
    summarize_leaked_items,
    remove_contaminated,
)
from loadgate.llm.suffix_array import SuffixArray
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    read_sample_rows,
    words,
)


def items(spark, rows):
    return make_df(spark, "item_id long, text string", *rows)


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(docs, benchmark):
    ngram_index = defaultdict(set)
    for item_id, item in (
        (item_id, tokenize_words(text)) for item_id, text in benchmark
    ):
        for start in range(max(len(item) - 9, bool(item))):
            ngram_index[item[start : start + 10]].add(str(item_id))
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, doc in ((doc_id, tokenize_words(text)) for doc_id, text in docs):
        spans = [
            (i, i + size)
            for size in ngram_sizes
            for i in range(len(doc) - size + 1)
            if doc[i : i + size] in ngram_index
        ]
        matched_positions = {position for span in spans for position in range(*span)}
        item_ids = sorted(
            {
                item_id
                for start, stop in spans
                for item_id in ngram_index[doc[start:stop]]
            }
        )
        yield doc_id, len(doc), len(matched_positions), len(item_ids), hashlib.sha256(
            ",".join(item_ids).encode()
        ).hexdigest(), bool(matched_positions)


@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffixes_are_fully_sorted(ids):
    tokens = [*ids, 0]
    assert SuffixArray(np.array(tokens)).order.tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i:]
    )


def test_matches_brute_force_on_sample_data_and_edge_cases(spark, data_dir, tmp_path):
    docs = read_sample_rows(data_dir, "documents", "doc_id", "text")
    docs += [
        *enumerate([*EDGE_CASE_TEXTS, "Un, DEUX; école!", "la " * 300_000], 5000),
        docs[0],
        (None, "un deux"),
    ]
    benchmark = read_sample_rows(data_dir, "benchmark", "item_id", "text")
    benchmark += [
        *enumerate([None, "", "?!", "un deux", "ÉCOLE", "la " * 500], 98),
        benchmark[0],
    ]
    make_documents(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    items(spark, benchmark).write.parquet(str(tmp_path / "benchmark.parquet"))
    leaks_df = queries.benchmark_leaks(spark, str(tmp_path))
    assert (
        "Exchange" not in get_executed_plan(leaks_df)
        and get_executed_plan(leaks_df).count("EvalPython") == 1
    )
    assert_same_rows(
        leaks_df.drop("longest_match"), brute_force_contamination(docs, benchmark)
    )


def test_finds_all_maximal_matches(spark):
    rng = random.Random(0)
    docs, benchmark = (
        [words(rng, rng.randrange(25), vocabulary=2) for _ in range(n)]
        for n in (30, 12)
    )
    expected = []
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(benchmark):
            for shift in range(-len(item), len(doc)):
                aligned_words = dict(enumerate(doc, -shift))
                match_mask = "".join(
                    "=" if aligned_words.get(n) == word else " "
                    for n, word in enumerate(item)
                )
                runs = re.finditer(f"={{{max(1, min(4, len(item)))},}}", match_mask)
                expected += [
                    (doc_id, item_id, run.start(), run.start() + shift, len(run[0]))
                    for run in runs
                ]
    docs, benchmark = (
        list(enumerate(map(" ".join, texts))) for texts in (docs, benchmark)
    )
    result_df = find_contamination(
        make_documents(spark, docs), items(spark, benchmark), window=4
    )
    assert_same_rows(
        result_df.selectExpr("doc_id", "inline(matches)").drop("start", "end"), expected
    )


def test_finds_longest_match_across_partitions_and_removes_contaminated_docs(spark):
    item = words(random.Random(1), 50_000)
    excerpts = [item[:9], item[9:12], item[5:15], item[7:], item[7:]]
    docs_df = make_documents(
        spark,
        [
            (n, "Ça 😀: " * (n > 1) + " ".join(excerpt))
            for n, excerpt in enumerate(excerpts)
        ],
        1,
    )
    benchmark_df = items(spark, [(7, " ".join(item))])
    summary_df = summarize_leaked_items(
        find_contamination(docs_df.repartition(5), benchmark_df)
    )
    assert summary_df.collect() == [
        (7, 3, 3, 7, 2, 49_993, 6, 6 + len(" ".join(item[7:])))
    ]
    assert_same_rows(
        remove_contaminated(docs_df, benchmark_df), docs_df.where("doc_id < 2")
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents(spark, []), items(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert find_contamination(
        make_documents(spark, [(1, "a")]), items(spark, [])
    ).collect() == [(1, 1, 0, [])]
    assert find_contamination(
        make_documents(spark, [(1, None)]), items(spark, [(None, "a")])
    ).collect() == [(1, 0, 0, [])]
