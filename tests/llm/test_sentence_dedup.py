import random

from hypothesis import given
from hypothesis import strategies as st

from loadgate.llm import queries
from loadgate.llm.sentence_dedup import (
    SpanRule,
    remove_repeated_spans,
    split_clauses,
    split_sentences,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, read_sample_rows, words


def random_sentences(rng, num_sentences, length=8):
    return "".join(" ".join(words(rng, length)) + ". " for _ in range(num_sentences))


def run_span_dedup(spark, rows, **options):
    return remove_repeated_spans(make_documents(spark, rows), **options).select(
        "doc_id", "text"
    )


def test_split_sentences_is_lossless():
    sentences = [
        "Is 3.5 enough?  ",
        '"Yes." ',
        "A line\n\n",
        "好。",
        "Wait... ",
        "no end",
    ]
    assert split_sentences("".join(sentences)) == sentences


@given(st.text("abİ \t\u3000", max_size=200))
def test_split_clauses_is_lossless_and_limits_clause_length(sentence):
    clauses = split_clauses(sentence)
    assert "".join(clauses) == sentence and all(
        len(clause.split()) <= 6 for clause in clauses
    )


def test_matches_sequential_reference_dedup(spark):
    rng, seen, expected = random.Random(0), set(), []
    corpus = [
        rng.choices([f"Sentence {n}. " for n in range(9)], k=rng.randrange(14))
        for _ in range(80)
    ]
    for doc_id, sentences in enumerate(corpus):
        duplicate_indices = set()
        for start, span in enumerate(zip(sentences, sentences[1:], sentences[2:])):
            duplicate_indices |= (
                {start, start + 1, start + 2} if span in seen else set()
            )
            seen.add(span)
        expected.append(
            (
                doc_id,
                "".join(
                    text
                    for n, text in enumerate(sentences)
                    if n not in duplicate_indices
                ),
            )
        )
    rows = list(enumerate(map("".join, corpus)))
    assert_same_rows(run_span_dedup(spark, rows, rule=SpanRule(min_chars=0)), expected)


def test_keeps_duplicate_passage_only_in_first_document(spark):
    rng = random.Random(1)
    passage = random_sentences(rng, 7)
    contexts = [(random_sentences(rng, 2), random_sentences(rng, 2)) for _ in range(60)]
    variants = [passage, passage.upper(), passage.replace(" ", "  ")]
    rows = [
        (n, prefix + variants[n % 3] + suffix)
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    assert_same_rows(
        run_span_dedup(spark, rows),
        [rows[0], *enumerate(map("".join, contexts[1:]), 1)],
    )


def test_keeps_short_duplicate_spans_and_removes_long_duplicate_sentence(spark):
    long_sentence = random_sentences(random.Random(2), 1, length=55)
    rows = [
        (1, "Yes. No. Thanks."),
        (2, "Yes. No. Thanks."),
        (3, f"Mine. {long_sentence}"),
        (4, f"Yours. {long_sentence}"),
    ]
    assert_same_rows(run_span_dedup(spark, rows), [*rows[:3], (4, "Yours. ")])


def test_deduplicates_unpunctuated_passage_and_preserves_context(spark):
    rng = random.Random(4)
    passage = [f"shared{n}" for n in range(51)]
    contexts = [
        (words(rng, rng.randrange(60)), words(rng, rng.randrange(60)))
        for _ in range(50)
    ]
    rows = [
        (n, " ".join(prefix + passage + suffix))
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    first_row, *other_rows = run_span_dedup(spark, rows).orderBy("doc_id").collect()
    assert first_row.text == rows[0][1]
    for row, (prefix, suffix) in zip(other_rows, contexts[1:], strict=True):
        assert [
            word for word in row.text.split() if word not in passage
        ] == prefix + suffix
        assert not set(row.text.split()) & set(passage[11:-11])


def test_long_sentence_is_not_a_duplicate_of_its_own_clauses(spark):
    rng = random.Random(5)
    rows = [(length, random_sentences(rng, 1, length)) for length in range(15, 80)]
    assert_same_rows(run_span_dedup(spark, rows), rows)


def test_edge_case_rows(spark):
    rng = random.Random(3)
    passage = random_sentences(rng, 4)
    repeated_span = random_sentences(rng, 3)
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, passage),
        (10, passage),
        (11, None),
        (None, random_sentences(rng, 4)),
    ]
    rows = [*unchanged, (None, passage), (12, repeated_span * 5000)]
    assert_same_rows(
        run_span_dedup(spark, rows), [*unchanged, (None, ""), (12, repeated_span)]
    )
    assert run_span_dedup(spark, []).collect() == []


def test_removed_spans_are_consistent_with_output_text(spark, data_dir):
    originals = dict(read_sample_rows(data_dir, "documents", "doc_id", "text"))
    result = queries.repeated_passages(spark, data_dir).collect()
    assert (
        len(result) == len(originals)
        and 0 < sum(row.removed_sentences > 0 for row in result) < len(result) / 2
    )
    for row in result:
        text = originals[row.doc_id]
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert (row.text, row.removed_chars) == (
            text,
            len(originals[row.doc_id]) - len(text),
        )
