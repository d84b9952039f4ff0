import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadgate.llm import queries
from loadgate.llm.packing import pack_documents, assemble_sequences
from loadgate.llm.tokenizing import Encoder, serialize_ids
from tests import helpers
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    read_sample_rows,
)


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous(segments, window):
    position = 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (segment.sequence_id, segment.offset) == divmod(position, window)
        assert 0 < segment.length <= window - segment.offset
        position += segment.length


def test_packed_segments_match_tokenized_sample_data(spark, small_data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    docs = read_sample_rows(small_data_dir, "documents", "doc_id", "text")
    token_ids = {
        doc_id: [*encode_token_ids(tokenizer, text), 2] for doc_id, text in docs
    }
    segments = queries.packed_sequences(spark, small_data_dir).collect()
    assert_contiguous(segments, 4096)
    assert sum(segment.length for segment in segments) == sum(
        map(len, token_ids.values())
    )
    for doc_id, start, length, checksum, doc_tokens, *_ in segments:
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )
        assert doc_tokens == len(token_ids[doc_id])


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "Many words, again. " * 900, "a <|endoftext|> b"]
        ),
        (3, "one"),
        (None, "no id"),
    ]
    with helpers.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        packed_df = pack_documents(
            make_documents(spark, rows), tokenizer_file(name), end_id=2, window=1000
        )
    assert_contiguous(packed_df.collect(), 1000)
    assert "hashpartitioning" not in get_executed_plan(packed_df)

    restored = []
    for sequence in (
        assemble_sequences(packed_df, pad_id=7, window=1000)
        .orderBy("sequence_id")
        .collect()
    ):
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert (
            len(token_ids) == 1000
            and token_ids[1000 - sequence.padding :] == [7] * sequence.padding
        )
        for offset, length, doc_id, start in sequence.boundaries:
            prefix_ids = restored.pop()[1] if start else ()
            restored.append(
                (doc_id, (*prefix_ids, *token_ids[offset : offset + length]))
            )
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    helpers.assert_same_rows(
        restored,
        [(doc_id, (*encode_token_ids(tokenizer, text), 2)) for doc_id, text in rows],
    )


def test_per_word_encoding_matches_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoder = Encoder(tokenizer.to_str())
    assert encoder.by_word
    edge_cases = st.sampled_from(
        [*" \n\x0b\x1c\u00a0\u0301Σ~", "'s", "J\u030c", "<|endoftext|>"]
    )

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(st.lists(edge_cases | st.text(max_size=4)).map("".join), max_size=4)
    )
    def assert_encodings_match(texts):
        expected = [serialize_ids(encode_token_ids(tokenizer, text)) for text in texts]
        assert encoder(pa.array(texts, pa.string())).to_pylist() == expected

    assert_encodings_match()


@pytest.mark.parametrize(
    ("docs", "paddings"), [(0, []), (8, [0]), (11, [0, 5]), (12, [0, 0])]
)
def test_power_of_two_length_is_not_padded(spark, docs, paddings):
    packed_df = pack_documents(
        make_documents(spark, [(n, None) for n in range(docs)]),
        tokenizer_file(),
        end_id=2,
        window=8,
    )
    assert [
        row.padding
        for row in sorted(assemble_sequences(packed_df, 0, window=8).collect())
    ] == paddings
