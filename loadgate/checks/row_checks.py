"""Row-level validation checks. Any number of them can share one scan."""

from __future__ import annotations

import operator
from abc import abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.checks.model import Check, CheckInputs, Package, get_batch_columns
from loadgate.frames import sql_string
from loadgate.functions.text import CONTROL_CHARACTER, ascii_escaped, needs_ascii_escape


@dataclass(frozen=True)
class RowCheck(Check):
    """Returns the rows whose ``column`` fails validation, identified by their ``keys``."""

    column: str
    keys: tuple[str, ...] = field(default=(), kw_only=True)
    distinct: bool = field(default=False, kw_only=True)

    @abstractmethod
    def fails(self) -> Column: ...

    def shown(self) -> list[Column | str]:
        """Return the output columns of a finding."""
        return [*self.keys, self.column]

    def reads(self) -> set[str]:
        return {*self.keys, self.column}

    @staticmethod
    def shared_pass(inputs: CheckInputs, checks: Mapping[int, RowCheck]) -> DataFrame:
        return filter_failing_rows(inputs.stage, checks.values())

    def result(self, inputs: CheckInputs) -> DataFrame:
        findings = inputs.stage.where(self.fails()).select(
            *get_batch_columns(inputs.stage), *self.shown()
        )
        return findings.distinct() if self.distinct else findings


@dataclass(frozen=True)
class MissingValueCheck(RowCheck):
    def fails(self) -> Column:
        return F.isnull(self.column)

    def shown(self) -> list[Column | str]:
        return [F.lit(self.column).alias("missing_column"), *self.keys]


@dataclass(frozen=True)
class MaxLengthCheck(RowCheck):
    limit: int

    def fails(self) -> Column:
        return F.length(self.column) > self.limit

    def shown(self) -> list[Column | str]:
        return [*super().shown(), F.length(self.column).alias("length")]


@dataclass(frozen=True)
class ForbiddenPatternCheck(RowCheck):
    """Fails if the Java regular expression ``pattern`` matches anywhere in the value."""

    pattern: str

    def fails(self) -> Column:
        return F.rlike(self.column, F.lit(self.pattern))


@dataclass(frozen=True)
class NonAsciiCheck(RowCheck):
    def fails(self) -> Column:
        return needs_ascii_escape(self.column)

    def shown(self) -> list[Column | str]:
        return [*super().shown(), ascii_escaped(self.column).alias("escaped")]


@dataclass(frozen=True)
class ControlCharacterCheck(RowCheck):
    """Fails on a control character in ``column`` or ``others``, and outputs a cleaned copy of ``column``."""

    others: tuple[str, ...] = ()

    def fails(self) -> Column:
        return F.concat_ws("", self.column, *self.others).rlike(CONTROL_CHARACTER)

    def shown(self) -> list[Column | str]:
        cleaned = F.regexp_replace(self.column, CONTROL_CHARACTER, " ")
        return [*super().shown(), cleaned.alias(f"cleaned_{self.column}")]

    def reads(self) -> set[str]:
        return super().reads() | set(self.others)


def filter_failing_rows(stage: DataFrame, checks: Collection[RowCheck]) -> DataFrame:
    """Return rows that fail any check. Each check gives the same result on this subset as on the full table."""
    columns = sorted(set().union(*(check.reads() for check in checks)))
    return stage.where(
        reduce(operator.or_, (check.fails() for check in checks))
    ).select(*get_batch_columns(stage), *columns)


def compute_findings(
    stage: DataFrame, checks: Mapping[int, RowCheck], columns: Sequence[str]
) -> DataFrame:
    """Return one finding per staged row and failed ``check_no``, using a single scan.

    Each check's output columns are mapped by position to the names in ``columns``.
    """
    struct_fields = ", ".join(
        ["check_no: int", *(f"{name}: string" for name in columns)]
    )

    def build_finding(check_no: int, check: RowCheck) -> Column:
        output_columns = check.shown()[: len(columns)]
        padding = [F.lit(None)] * (len(columns) - len(output_columns))
        return F.when(
            check.fails(),
            F.struct(F.lit(check_no), *output_columns, *padding).cast(
                f"struct<{struct_fields}>"
            ),
        )

    candidates = F.array(
        *(build_finding(check_no, check) for check_no, check in checks.items())
    )
    return stage.select(F.inline(candidates)).where("check_no IS NOT NULL")


def explode_failures(stage: DataFrame, checks: Mapping[int, RowCheck]) -> DataFrame:
    """Explode each staged row into one row per failed check, using a single scan.

    Adds ``check_no``, ``severity``, ``column_name`` and that column's ``field_value``.
    """

    def build_failure(check_no: int, check: RowCheck) -> Column:
        details = f"""struct({check_no} AS check_no, {sql_string(check.severity)} AS severity,
            {sql_string(check.column)} AS column_name, string({check.column}) AS field_value)"""
        return F.when(check.fails(), F.expr(details))

    candidates = F.array(
        *(build_failure(check_no, check) for check_no, check in checks.items())
    )
    return stage.select("*", F.inline(candidates)).where("check_no IS NOT NULL")


def get_row_checks(package: Package) -> dict[int, RowCheck]:
    return {
        check_no: check
        for check_no, check in package.checks.items()
        if isinstance(check, RowCheck)
    }
