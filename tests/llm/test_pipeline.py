import random

import numpy as np

import corpus_pipeline
from loadgate.llm.queries import read_table
from tests.helpers import make_df
from tests.llm.corpus import with_conflicting_columns, words


def write_tables(spark, folder, docs, labels, benchmark):
    rows = [(doc_id, text, None, "src", len(text or "")) for doc_id, text in docs]
    tables = {
        "documents": make_df(
            spark,
            "doc_id long, text string, lang string, source string, n_chars long",
            *rows,
        ),
        "labels": make_df(spark, "doc_id long, toxic int", *labels),
        "benchmark": make_df(spark, "item_id long, text string", *benchmark),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    # The toxic term and the email address are synthetic test data.
    texts = {
        n: " ".join(words(rng, 80, vocabulary=300)) + " blorf, w1 blorf" * (n < 40)
        for n in range(160)
    }
    texts |= {200: texts[50], 201: f"{texts[51]} more", 202: None, 203: ""}
    texts |= {204: "Ask ann@example.com", 205: "ab " * 9000}
    docs = [*texts.items(), (60, texts[60])]
    labels = [(n, int(n < 40)) for n in range(5, 150)]
    folder = write_tables(spark, tmp_path, docs, labels, [(1, texts[70][100:300])])

    current_df = read_table(spark, folder, "documents")
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(40), (200, 201), (70,), ()]
    ):
        stage(spark, current_df, folder).write.parquet(f"{folder}/{name}")
        assert spark.read.parquet(f"{folder}/{name}").schema == current_df.schema
        current_df = spark.read.parquet(f"{folder}/{name}")
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert {row.doc_id for row in current_df.collect()} == set(texts)
    texts[204] = "Ask [EMAIL]"
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in texts.items()
    ]
    assert sorted(current_df.select("doc_id", "text", "n_chars").collect()) == expected

    chunks = corpus_pipeline.run(spark, folder).collect()
    assert sorted(chunk.doc_id for chunk in chunks if chunk.start == 0) == list(texts)
    last_chunks = [
        chunk for chunk in chunks if chunk.start + chunk.length == chunk.doc_tokens
    ]
    assert [np.frombuffer(chunk.ids, "<u4")[-1] for chunk in last_chunks] == [2] * len(
        texts
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
