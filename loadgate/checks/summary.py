"""Combine the metrics of a package's counting checks into one summary table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadgate.checks.model import CheckInputs, Figures, Package, group_by_shared_pass
from loadgate.frames import union_by_name, create_status_df


def summarize(package: Package, inputs: CheckInputs) -> DataFrame:
    """Return ``(check_no, label, cnt)`` for every result row of every counting check, without writing output."""
    counting_checks = {
        check_no: check.in_summary()
        for check_no, check in package.checks.items()
        if check.counting
    }
    summaries = [
        create_status_df(
            inputs.stage.sparkSession, [], "check_no int, label string, cnt bigint"
        )
    ]
    for group in group_by_shared_pass(counting_checks):
        first_check = next(iter(group.values()))
        if isinstance(first_check, Figures):
            metrics = first_check.shared_pass(inputs, group)
            for check_no, check in group.items():
                metrics = check.summarized(metrics, check_no, inputs)
            summaries.append(metrics)
        else:
            for check_no, check in group.items():
                summaries.append(
                    check.counts(inputs).selectExpr(
                        f"{check_no} AS check_no", "label", "cnt"
                    )
                )
    return union_by_name(summaries)
