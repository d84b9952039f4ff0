"""Predict an engineering type for items that were staged without one."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.frames import union_by_name
from loadgate.functions.text import clean_id, words
from loadgate.operators.cleaning import clean_columns
from loadgate.operators.decision_list import apply_rules, learn_rules
from loadgate.operators.joins import lookup_join
from loadgate.snapshots import create_snapshot

logger = logging.getLogger(__name__)

TEXT_COLUMNS = ("name", "name2", "description")

# Deterministically hold out 3/16 of the items for evaluation.
_HOLDOUT_CONDITION = "left(md5(tc_id), 1) IN ('0', '1', '2')"
# Reported as the deciding feature when no rule matches and the prediction falls back to the most common type.
_BASELINE_FEATURE = "any item"


@dataclass(frozen=True)
class TypePredictions:
    """Predictions for the unlabelled and holdout items, and the accuracy on the holdout set."""

    rows: DataFrame
    accuracy: float | None


def predict_item_types(stage_df: DataFrame) -> TypePredictions:
    """Train a decision list on the text of labelled items and predict types for unlabelled and holdout items.

    An item's ``known_type`` is the most frequent type among its rows. ``deciding_clue`` holds the token
    that determined each prediction, to support manual review.
    """
    with create_snapshot(_build_labelled_texts(stage_df)) as item_texts:
        is_training = f"known_type IS NOT NULL AND NOT {_HOLDOUT_CONDITION}"
        train_df = item_texts.rows.where(is_training).withColumnRenamed(
            "known_type", "label"
        )
        rules_df = learn_rules(_extract_features(train_df).dropna(subset="clue"))
        baseline_rule = learn_rules(
            train_df.withColumn("clue", F.lit(_BASELINE_FEATURE))
        ).first()
        prediction_columns = {
            "predicted_type": F.coalesce(
                "prediction", F.lit(baseline_rule and baseline_rule.label)
            ),
            "deciding_clue": F.coalesce(
                "deciding_clue", F.lit(baseline_rule and baseline_rule.clue)
            ),
        }
        inference_df = _extract_features(
            item_texts.rows.where(f"NOT ({is_training})")
        ).drop("weight")
        predictions = create_snapshot(
            apply_rules(inference_df, rules_df)
            .withColumns(prediction_columns)
            .select("tc_id", "known_type", *prediction_columns),
            accuracy="try_divide(count_if(predicted_type = known_type), count(known_type))",
        )
    logger.info("Accuracy on the held-out items: %s", predictions.metrics["accuracy"])
    return TypePredictions(predictions.rows, predictions.metrics["accuracy"])


def _build_labelled_texts(stage_df: DataFrame) -> DataFrame:
    """Return each item's distinct texts with its ``known_type`` and a ``weight`` that sums to 1 per item."""
    cleaned_df = clean_columns(stage_df, {"tc_id": clean_id}).where("tc_id IS NOT NULL")
    texts_df = cleaned_df.select("tc_id", *TEXT_COLUMNS).distinct()
    type_counts_df = (
        cleaned_df.where("engineering_type IS NOT NULL")
        .groupBy("tc_id", "engineering_type")
        .count()
    )
    most_frequent_type_sql = (
        "min(nvl2(count, struct(-count, engineering_type), NULL)).engineering_type"
    )
    labels_df = (
        union_by_name([type_counts_df, texts_df.select("tc_id")])
        .groupBy("tc_id")
        .agg(
            F.expr(f"{most_frequent_type_sql} AS known_type"),
            F.expr("1 / count_if(count IS NULL) AS weight"),
        )
    )
    return lookup_join(texts_df, labels_df, ["tc_id"], "inner", hot_in=cleaned_df)


def _extract_features(texts_df: DataFrame) -> DataFrame:
    """Tokenize the text columns and explode them into one row per ``<column>:<token>`` feature (``clue``)."""
    feature_exprs = (
        f"ifnull(transform({c}, word -> '{c}:' || word), array())" for c in TEXT_COLUMNS
    )
    tokenized_df = texts_df.withColumns(
        {column: words(column) for column in TEXT_COLUMNS}
    )
    return tokenized_df.selectExpr(
        "*", f"explode_outer(concat({', '.join(feature_exprs)})) AS clue"
    ).drop(*TEXT_COLUMNS)
