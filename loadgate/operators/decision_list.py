"""A decision list classifier (Yarowsky, 1994) that predicts from the single most reliable feature.

The model is a table with one rule per feature (``clue``), so it is trained by aggregation, applied with a
join, and never has to fit on one machine. Each prediction reports the feature that determined it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.operators.joins import lookup_join

# Z-score for the Wilson lower bound. It must be this high to keep the many rare features from
# outranking well-supported ones by chance.
_WILSON_Z_SCORE = 3.0


def learn_rules(examples: DataFrame) -> DataFrame:
    """Learn ``(clue, label, reliability)`` rules from one ``(clue, label, weight)`` row per example and feature.

    Each feature predicts its most frequent label. Its reliability is the Wilson lower bound of that
    label's proportion.
    """
    z = f"{_WILSON_Z_SCORE}D"
    z2 = f"{_WILSON_Z_SCORE**2}D"
    margin = f"{z} * sqrt(hits * (1 - hits / seen) + {z2} / 4)"
    # Integer sums are order-independent, which keeps tie-breaking deterministic across runs.
    exact_sum = "sum(ceil(weight * 720720)) / 720720"
    return (
        examples.groupBy("clue", "label")
        .agg(F.expr(f"{exact_sum} AS count"))
        .groupBy("clue")
        .agg(
            F.expr("min(struct(-count, label)).label AS label"),
            F.expr("max(count) AS hits"),
            F.expr("sum(count) AS seen"),
        )
        .selectExpr(
            "clue",
            "label",
            f"(hits + {z2} / 2 - {margin}) / (seen + {z2}) AS reliability",
        )
    )


def apply_rules(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each sample's ``prediction`` and ``deciding_clue``, given one row per sample and ``clue``.

    A sample is keyed by all columns except ``clue``. Samples with no matching rule get nulls.
    """
    key_columns = [name for name in samples.columns if name != "clue"]
    best_rule = "min(if(label IS NULL, NULL, struct(-reliability, clue, label)))"
    return (
        lookup_join(samples, rules, ["clue"], hot_in=samples)
        .groupBy(*key_columns)
        .agg(F.expr(f"{best_rule} AS rule"))
        .selectExpr(
            *key_columns, "rule.label AS prediction", "rule.clue AS deciding_clue"
        )
    )
