"""Detect toxic spans and score documents with a conditional random field (CRF).

The tagger is trained on labelled tokens. The forward-backward algorithm computes each token's marginal
probability of being toxic. Consecutive high-probability tokens form the toxic spans, and logistic regression on
the aggregated marginals and document length gives the document score. Scoring is a single pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.frames import quoted, union_by_name
from loadgate.llm.crf import CrfModel, fit_crf, minimize
from loadgate.llm.runtime import (
    bounded_sample,
    materialize,
    make_text_udf,
    sanitize_text_column,
)
from loadgate.llm.token_labels import sample_labelled_examples, tag_tokens
from loadgate.llm.words import ALPHANUMERIC, WordBatch, make_struct_array

_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"
_PREDICTION_SCHEMA = """struct<
    score: double, toxic_mass: double, n_tokens: long, spans: array<struct<start: long, end: long, peak: double>>>"""
_SNIPPET_TOKENS = 32


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF token tagger combined with a document-level logistic regression.

    ``curve`` holds the intercept and the coefficients of log(1 + toxic mass) and log(1 + token count).
    The unfitted defaults flag documents with about 1.5 or more toxic tokens.
    """

    tagger: CrfModel
    curve: tuple[float, float, float] = (-4.5, 5.0, 0.0)


def train_tagger(labelled_df: DataFrame, max_snippets: int = 6000) -> CrfModel:
    """Fit the tagger on ``tokens`` and boolean ``tags``, skipping rows where they are null, empty or unequal in length.

    Training samples at most ``max_snippets`` snippets of up to 32 tokens. Half of that quota is reserved for
    snippets containing a toxic token.
    """
    slice_exprs = (
        f"slice({name}, first, {_SNIPPET_TOKENS}) AS {name}"
        for name in ("tokens", "tags")
    )
    snippets_expr = f"transform(sequence(1, size(tokens), {_SNIPPET_TOKENS}), first -> struct({', '.join(slice_exprs)}))"
    is_valid = "size(tokens) > 0 AND size(tokens) = size(tags)"
    with materialize(
        labelled_df.selectExpr(f"inline(if({is_valid}, {snippets_expr}, NULL))")
    ) as snippets:
        strata = (
            snippets.rows.where(f"array_contains(tags, true) IS {value}")
            for value in ("TRUE", "NOT TRUE")
        )
        sample = union_by_name(
            bounded_sample(stratum, max_snippets // 2, "tokens") for stratum in strata
        ).toArrow()
    return fit_crf(sample["tokens"].combine_chunks(), sample["tags"].combine_chunks())


def train(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 5000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a model from document-level ``(id, toxic)`` labels, using at most ``examples_per_label`` per class.

    Token labels are derived by ``tag_tokens``, and text is the model's only input. If no toxic words can be
    identified, for example when the labels are missing or all of one class, the model flags no documents.
    """
    with materialize(
        sample_labelled_examples(
            docs, labels, examples_per_label, id_column, text_column
        )
    ) as examples:
        model = ToxicityModel(train_tagger(tag_tokens(examples.rows)))
        predictions_df = examples.rows.select(
            "toxic", _predict_toxicity(F.col("text"), model).alias("verdict")
        )
        training_table = predictions_df.select(
            "toxic", "verdict.toxic_mass", "verdict.n_tokens"
        ).toArrow()
    is_toxic, toxic_mass, token_counts = (
        column.to_numpy() for column in training_table.columns
    )
    if toxic_mass.max(initial=0) < 0.5:
        return ToxicityModel(model.tagger, (model.curve[0], 0.0, 0.0))
    features = _build_feature_matrix(toxic_mass, token_counts)
    prior = np.array(model.curve)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        delta = weights - prior
        loss = (
            np.logaddexp(0, log_odds).sum()
            - log_odds[is_toxic].sum()
            + delta @ delta / 2
        )
        return loss, (_sigmoid(log_odds) - is_toxic) @ features + delta

    return ToxicityModel(
        model.tagger, tuple(minimize(loss_and_gradient, prior, iterations=100).tolist())
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``(id, score, toxic_mass, n_tokens, spans)`` for each document.

    Each span covers consecutive tokens with a toxic probability of at least 0.5, and has end-exclusive code point
    offsets and its ``peak`` marginal. Null texts and texts with no tokens score 0, and long texts are not
    truncated. Duplicate rows are scored separately, ids may be null, and other columns are ignored.
    """
    scored_df = docs.select(
        F.col(quoted(id_column)).alias("id"),
        _predict_toxicity(sanitize_text_column(text_column), model).alias("v"),
    )
    return scored_df.select(F.col("id").alias(id_column), "v.*")


def remove_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.where(
        _predict_toxicity(sanitize_text_column(text_column), model)["score"] < threshold
    )


def _predict_toxicity(text: Column, model: ToxicityModel) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        words = WordBatch.split(
            pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " "), ALPHANUMERIC
        )
        marginals = model.tagger.marginals(words.vocabulary, words.ids, words.bounds)
        text_idx = np.repeat(np.arange(len(texts)), words.counts)
        # Square the marginals so that small values in a long clean text do not sum to the mass of a toxic word.
        toxic_mass = np.bincount(text_idx, np.square(marginals), len(texts)).astype(
            float
        )
        scores = _sigmoid(
            _build_feature_matrix(toxic_mass, words.counts) @ model.curve
        ) * (words.counts > 0)

        toxic_idx = np.flatnonzero(marginals >= 0.5)
        run_starts = np.flatnonzero(
            np.diff(toxic_idx + text_idx[toxic_idx], prepend=-2) > 1
        )
        first = toxic_idx[run_starts]
        last = np.maximum.reduceat(toxic_idx, run_starts)
        start, end = words.spans(first, last)
        spans = words.by_text(
            first,
            start=start,
            end=end,
            peak=np.maximum.reduceat(marginals[toxic_idx], run_starts),
        )
        return make_struct_array(
            score=scores, toxic_mass=toxic_mass, n_tokens=words.counts, spans=spans
        )

    return make_text_udf(predict_batch, _PREDICTION_SCHEMA)(text)


def _build_feature_matrix(
    toxic_mass: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(toxic_mass)), np.log1p(toxic_mass), np.log1p(token_counts)]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
