from hashlib import md5

from loadgate.plans.propose import predict_item_types
from tests.builders import table

TYPES = {"bolt": "Fastener", "nut": "Fastener", "hose": "Hydraulic"}


def items(holdout_label=None):
    rows = [
        {"tc_id": " untyped ", "name": "Hose, long"},
        {"tc_id": "WORDLESS"},
        {"name": "no id"},
    ]
    for i in range(120):
        noun, label = list(TYPES.items())[i % 3]
        if holdout_label and md5(f"I{i}".encode()).hexdigest() < "3":
            label = holdout_label
        rows.append(
            {"tc_id": f"I{i}", "name": f"{noun}, m{i % 7}", "engineering_type": label}
        )
    return rows


def collect_predictions(predictions):
    return {
        row.tc_id: (row.predicted_type, row.deciding_clue)
        for row in predictions.rows.collect()
    }


def test_holdout_labels_affect_accuracy_without_leaking_into_training(spark):
    baseline = predict_item_types(table(spark, "item_stage", *items()))
    assert baseline.accuracy == 1
    assert collect_predictions(baseline)["UNTYPED"] == ("Hydraulic", "name:HOSE")
    assert collect_predictions(baseline)["WORDLESS"] == ("Fastener", "any item")

    mislabeled = predict_item_types(
        table(spark, "item_stage", *items("Spoiled")).repartition(5)
    )
    assert mislabeled.accuracy == 0
    assert collect_predictions(mislabeled) == collect_predictions(baseline)


def test_predictions_are_null_without_training_data(spark):
    predictions = predict_item_types(
        table(spark, "item_stage", {"tc_id": "A", "name": "bolt"})
    )
    assert collect_predictions(predictions) == {"A": (None, None)}
    assert predictions.accuracy is None
