"""Toxicity model tests. All toxic terms are synthetic test data."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from loadgate.llm import queries
from loadgate.llm.crf import forward_backward
from loadgate.llm.token_labels import sample_labelled_examples
from loadgate.llm.toxicity import (
    ToxicityModel,
    remove_toxic,
    score_toxicity,
    train,
    train_tagger,
)
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, read_sample_rows, words


def create_labels_df(spark, rows):
    return make_df(spark, "doc_id long, toxic int", *rows)


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(300):
        tokens = words(rng, rng.randint(5, 200), vocabulary=500) + rng.choices(
            ["blorf", "zündi"], k=3 * (doc_id < 60)
        )
        rows.append((doc_id, " ".join(rng.sample(tokens, len(tokens)))))
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(302)] + [
        (0, 0),
        (70, None),
        (None, 1),
    ]
    return train(
        make_documents(spark, [*rows, rows[0], (300, None), (301, "")]),
        create_labels_df(spark, labels),
    )


@pytest.mark.parametrize("length", [1, 2, 7, 10])
def test_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    scores = rng.normal(0, 4, length)
    transitions = rng.normal(0, 3, length - 1)
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    adjacent_pairs = tag_sequences[:, :-1] * tag_sequences[:, 1:]
    weights = np.exp(tag_sequences @ scores + adjacent_pairs @ transitions)
    unary_marginals, pairwise_marginals, log_partition = forward_backward(
        scores, transitions
    )
    assert unary_marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ adjacent_pairs / weights.sum())
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_held_out_recall_per_class_on_sample_table(spark, data_dir):
    true_labels = dict(read_sample_rows(data_dir, "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    for label, min_recall in ((0, 0.97), (1, 0.85)):
        held_out = [
            row
            for row in scored
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= min_recall


def test_spans_use_code_point_offsets_and_clean_documents_are_kept(spark, model):
    text = "😀 w1 “Blorf”, w2 w3 ZÜNDI!"
    clean_rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                " ".join(words(random.Random(1), 200_000, vocabulary=500)),
            ],
            1,
        ),
        (None, "w1"),
    ]
    docs_df = make_documents(
        spark,
        [
            (0, text),
            (0, text),
            (9, f"{clean_rows[-2][1]} {'blorf w1 ' * 20}"),
            *clean_rows,
        ],
    )
    scored = {row.doc_id: row for row in score_toxicity(docs_df, model).collect()}
    assert [text[span.start : span.end] for span in scored[0].spans] == [
        "Blorf",
        "ZÜNDI",
    ]
    assert len(scored[9].spans) == 20 and scored[1].score == scored[2].score == 0
    assert_same_rows(remove_toxic(docs_df, model), make_documents(spark, clean_rows))


def test_tagger_learns_context_dependent_spans(spark):
    rng, rows = random.Random(2), []
    for phrase, is_toxic in [
        (["wet", "sock"], True),
        (["wet", "grass"], False),
        (["red", "sock"], False),
    ] * 100:
        prefix = words(rng, 4, vocabulary=50)
        suffix = words(rng, 4, vocabulary=50)
        rows.append(
            (prefix + phrase + suffix, [False] * 4 + [is_toxic] * 2 + [False] * 4)
        )
    rows += [(None, None), ([], []), (["a"], [True, True]), ([None], [None])]
    tagger = train_tagger(
        make_df(spark, "tokens array<string>, tags array<boolean>", *rows)
    )
    texts = ["w1 wet sock w2", "w1 wet grass w2 red sock", "w3 w1 wet", "sock w2"]
    docs_df = make_documents(spark, list(enumerate(texts)), 1).sortWithinPartitions(
        "doc_id"
    )
    scored = score_toxicity(docs_df, ToxicityModel(tagger)).collect()
    assert [[span[:2] for span in row.spans] for row in scored] == [
        [(3, 11)],
        [],
        [],
        [],
    ]


def test_sampling_caps_size_and_removes_near_duplicates(spark):
    rng = random.Random(3)
    original = " ".join(words(rng, 200))
    rows = [
        (n, f"{original} w{n}" if n < 50 else " ".join(words(rng, 20)))
        for n in range(200)
    ]
    labels_df = create_labels_df(spark, [(n, int(n < 50)) for n in range(200)])
    examples_df = sample_labelled_examples(
        make_documents(spark, rows), labels_df, 30, "doc_id", "text"
    )
    assert_same_rows(examples_df.groupBy("toxic").count(), [(True, 1), (False, 30)])


@pytest.mark.parametrize("marks", [[], [(1, 1), (2, 1)]])
def test_keeps_all_documents_when_labels_are_empty_or_single_class(spark, marks):
    docs_df = make_documents(spark, [(1, "a b"), (2, "c " * 1000)])
    model = train(docs_df, create_labels_df(spark, marks))
    assert_same_rows(remove_toxic(docs_df, model), docs_df)
    assert score_toxicity(make_documents(spark, []), model).collect() == []
