"""Checks that count or group the staged rows.

Each metric check type has a function that evaluates several checks of that type in one scan. All of them
aggregate before the shuffle, so a skewed key covering a third of the table costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadgate.checks.model import Check, CheckInputs, Figures, get_batch_columns
from loadgate.operators.joins import sort_balanced, with_group_size


@dataclass(frozen=True)
class Total(Figures):
    """Computes a single count from the SQL expression ``aggregate``."""

    aggregate: str

    @staticmethod
    def shared_pass(inputs: CheckInputs, checks: Mapping[int, Total]) -> DataFrame:
        return compute_totals(inputs.stage, checks)

    def finished(self, metrics: DataFrame, inputs: CheckInputs) -> DataFrame:
        return metrics.select(*get_batch_columns(metrics), "cnt")


def compute_totals(stage: DataFrame, checks: Mapping[int, Total]) -> DataFrame:
    """Return ``(check_no, label, cnt)`` with one row per check and a null label."""
    metrics = stage.groupBy(get_batch_columns(stage)).agg(
        *(
            F.expr(f"{check.aggregate} AS n{check_no}")
            for check_no, check in checks.items()
        )
    )
    stack_args = ", ".join(
        f"{check_no}, string(NULL), n{check_no}" for check_no in checks
    )
    return metrics.selectExpr(
        *get_batch_columns(stage),
        f"stack({len(checks)}, {stack_args}) AS (check_no, label, cnt)",
    )


@dataclass(frozen=True)
class Frequency(Figures):
    """Counts rows per value of ``column``, or per category derived with ``by``. Nulls form their own group."""

    column: str
    by: Callable[[str], Column] | None = None
    ordered: bool = False

    def label(self) -> Column:
        return self.by(self.column) if self.by else F.col(self.column)

    @staticmethod
    def shared_pass(inputs: CheckInputs, checks: Mapping[int, Frequency]) -> DataFrame:
        return compute_frequencies(inputs.stage, checks)

    def finished(self, metrics: DataFrame, inputs: CheckInputs) -> DataFrame:
        label_name = self.by.__name__ if self.by else self.column
        label_type = inputs.stage.select(self.label()).schema[0].dataType
        counts = metrics.select(
            *get_batch_columns(metrics),
            F.col("label").cast(label_type).alias(label_name),
            "cnt",
        )
        return counts.orderBy(F.asc_nulls_last(label_name)) if self.ordered else counts


def compute_frequencies(stage: DataFrame, checks: Mapping[int, Frequency]) -> DataFrame:
    """Return ``(check_no, label, cnt)`` with one row per check and value."""
    labels = F.array(*(check.label().cast("string") for check in checks.values()))
    return (
        stage.select(
            *get_batch_columns(stage), F.posexplode(labels).alias("position", "label")
        )
        .groupBy(*get_batch_columns(stage), "position", "label")
        .agg(F.expr("count(*) AS cnt"))
        .selectExpr(*get_batch_columns(stage), _check_no_expr(checks), "label", "cnt")
    )


@dataclass(frozen=True)
class Conflict(Figures):
    """Finds each ``key`` that maps to more than one distinct ``value``. Keys are upper-cased if ``folded``."""

    key: str
    value: str
    null_is_a_key: bool = True
    folded: bool = True

    def pair(self) -> str:
        value_expr = (
            self.value
            if self.null_is_a_key
            else f"nvl2({self.key}, {self.value}, NULL)"
        )
        label_expr = f"upper({self.key})" if self.folded else f"string({self.key})"
        return f"named_struct('label', {label_expr}, 'value', string({value_expr}))"

    @staticmethod
    def shared_pass(inputs: CheckInputs, checks: Mapping[int, Conflict]) -> DataFrame:
        return find_conflicts(inputs.stage, checks)

    def finished(self, metrics: DataFrame, inputs: CheckInputs) -> DataFrame:
        return metrics.selectExpr(
            *get_batch_columns(metrics), f"label AS {self.key}", "cnt"
        )


def find_conflicts(stage: DataFrame, checks: Mapping[int, Conflict]) -> DataFrame:
    """Return ``(check_no, label, cnt)`` with one row per check and conflicting key."""
    pairs = ", ".join(check.pair() for check in checks.values())
    return (
        stage.selectExpr(
            *get_batch_columns(stage), f"posexplode(array({pairs})) AS (position, pair)"
        )
        .groupBy(*get_batch_columns(stage), "position", "pair.label")
        .agg(F.expr("count(DISTINCT pair.value) AS cnt"))
        .where("cnt > 1")
        .selectExpr(*get_batch_columns(stage), _check_no_expr(checks), "label", "cnt")
    )


@dataclass(frozen=True)
class MultipleValuesCheck(Check):
    """Finds groups of ``keys`` with more than one distinct ``value``, with the count and a sorted value list."""

    keys: tuple[str, ...]
    value: str
    count_as: str
    list_as: str
    list_repeats: bool = False
    ordered: bool = False

    def result(self, inputs: CheckInputs) -> DataFrame:
        groups = self._groups(inputs.stage)
        return (
            groups.orderBy(*map(F.asc_nulls_last, self.keys))
            if self.ordered
            else groups
        )

    def counts(self, inputs: CheckInputs) -> DataFrame:
        groups = self._groups(inputs.stage)
        return groups.selectExpr(
            f"string({self.keys[0]}) AS label", f"{self.count_as} AS cnt"
        )

    def in_summary(self) -> Check:
        return (
            Conflict(self.title, self.keys[0], self.value, folded=False)
            if len(self.keys) == 1
            else self
        )

    def _groups(self, stage: DataFrame) -> DataFrame:
        values = stage.where(f"{self.value} IS NOT NULL").withColumn(
            "value", F.col(self.value)
        )
        if self.list_repeats:
            # Pre-aggregate duplicates to shuffle only their count, then expand them in the output list.
            values = values.groupBy(
                *get_batch_columns(stage), *self.keys, "value"
            ).count()
            count_expr = "count(*)"
            list_expr = """transform(sort_array(collect_list(struct(value, count))),
                                   v -> v.value || repeat(', ' || v.value, v.count - 1))"""
        else:
            count_expr = "bigint(size(collect_set(value)))"
            list_expr = "sort_array(collect_set(value))"
        groups = values.groupBy(*get_batch_columns(stage), *self.keys).agg(
            F.expr(count_expr).alias(self.count_as),
            F.expr(f"array_join({list_expr}, ', ')").alias(self.list_as),
        )
        return groups.where(f"{self.count_as} > 1")


@dataclass(frozen=True)
class DuplicateKeyCheck(Check):
    """Returns every row whose upper-cased ``keys`` are duplicated, along with its group size."""

    keys: tuple[str, ...]

    def result(self, inputs: CheckInputs) -> DataFrame:
        group_keys = {f"_folded_{key}": F.upper(key) for key in self.keys}
        group_keys |= {
            f"_own{name}": F.col(name) for name in get_batch_columns(inputs.stage)
        }
        duplicates = with_group_size(inputs.stage, group_keys, "cnt", at_least=2)
        return sort_balanced(duplicates, F.asc_nulls_last(self.keys[0]))


@dataclass(frozen=True)
class SampleCheck(Check):
    """Returns up to ``rows`` arbitrary rows as a preview of the data."""

    rows: int

    def result(self, inputs: CheckInputs) -> DataFrame:
        if not (batch_columns := get_batch_columns(inputs.stage)):
            return inputs.stage.limit(self.rows)
        # Spark applies this limit in each task before the shuffle, so a large batch does not cause skew.
        numbered = inputs.stage.withColumn(
            "_number",
            F.row_number().over(
                Window.partitionBy(batch_columns).orderBy(batch_columns)
            ),
        )
        return numbered.where(f"_number <= {self.rows}").drop("_number")


def _check_no_expr(checks: Mapping[int, Check]) -> str:
    return f"array({', '.join(map(str, checks))})[position] AS check_no"
