"""Core types for checks, their inputs and check packages."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from typing import Any

from pyspark.sql import DataFrame

from loadgate.files import safe_file_name
from loadgate.operators.cleaning import blanks_to_null
from loadgate.sources.master import MasterData
from loadgate.sources.sites import DEFAULT_SITE
from loadgate.sources.tables import TableSource

# A package produces a report, input for the load utility or input for the bulk loader.
MODES = ("report", "input_util", "input_bulk")

# If the staging table has this column, each batch is validated independently within the same passes.
BATCH_COLUMN = "_batch"


def get_batch_columns(df: DataFrame) -> list[str]:
    """Return the batch column, if present, for checks to group by and include in their results."""
    return [BATCH_COLUMN] if BATCH_COLUMN in df.columns else []


@dataclass(frozen=True)
class CheckInputs:
    """A staging table with blanks converted to null, the master data, and arbitrary parameters.

    ``stored`` is the raw staging table, before blanks are converted.
    """

    table_name: str
    stage: DataFrame
    master: MasterData
    parameters: Mapping[str, Any] = field(default_factory=dict)
    stored: DataFrame | None = None

    @classmethod
    def of(
        cls,
        tables: TableSource,
        table_name: str,
        site: str | MasterData = DEFAULT_SITE,
        parameters: Mapping[str, Any] | None = None,
    ) -> CheckInputs:
        """Read a staging table. ``site`` is a ``MasterData`` instance or the name of a site in ``tables``."""
        master = MasterData(tables, site) if isinstance(site, str) else site
        raw_stage = tables.read(table_name)
        return cls(
            table_name, blanks_to_null(raw_stage), master, parameters or {}, raw_stage
        )


# A single pass over the staging table that produces the data for several checks, keyed by check number.
SharedPass = Callable[[CheckInputs, Mapping[int, Any]], DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """A query with a title whose first word is its severity, by convention ``ISSUE`` or ``INFO``.

    Checks with ``counting`` set are also included in summaries.
    """

    title: str
    counting: bool = field(default=False, kw_only=True)

    @property
    def severity(self) -> str:
        return self.title.split()[0]

    @abstractmethod
    def result(self, inputs: CheckInputs) -> DataFrame:
        """Return the check's findings or metrics."""

    def counts(self, inputs: CheckInputs) -> DataFrame:
        """Return the result of a counting check as ``(label, cnt)``."""
        raise TypeError(f"{self.title} does not count anything")

    @property
    def shared_pass(self) -> SharedPass | None:
        """The shared pass, if any. Checks with the same pass can reuse its output via ``from_shared``."""
        return None

    def from_shared(
        self, shared_df: DataFrame, check_no: int, inputs: CheckInputs
    ) -> DataFrame:
        """Compute ``result`` from the shared pass output, by default the relevant subset of the staging table."""
        return self.result(replace(inputs, stage=shared_df))

    def in_summary(self) -> Check:
        """Return a check that produces the same ``counts``, possibly at lower cost."""
        return self

    def definition(self, inputs: CheckInputs) -> str:
        """Describe the check and its settings for the audit log."""
        subclass_fields = fields(self)[len(fields(Check)) :]
        values = ((f.name, getattr(self, f.name)) for f in subclass_fields)
        settings = (
            f"{name}={getattr(value, '__name__', repr(value))}"
            for name, value in values
        )
        return f"{type(self).__name__}({', '.join(settings)}) on {inputs.table_name}"


@dataclass(frozen=True)
class Figures(Check):
    """A check whose shared pass returns the summary schema ``(check_no, label, cnt)``."""

    def from_shared(
        self, shared_df: DataFrame, check_no: int, inputs: CheckInputs
    ) -> DataFrame:
        return self.finished(shared_df.where(f"check_no = {check_no}"), inputs)

    def result(self, inputs: CheckInputs) -> DataFrame:
        return self.finished(self.shared_pass(inputs, {0: self}), inputs)

    @abstractmethod
    def finished(self, metrics: DataFrame, inputs: CheckInputs) -> DataFrame:
        """Build the final result from this check's rows of the shared pass."""

    def summarized(
        self, metrics: DataFrame, check_no: int, inputs: CheckInputs
    ) -> DataFrame:
        """Return all rows of the shared pass, with this check's rows adjusted for the summary."""
        return metrics


def group_by_shared_pass(checks: Mapping[int, Check]) -> list[dict[int, Check]]:
    """Group checks by their shared pass. A check without one gets its own group."""
    groups: dict[object, dict[int, Check]] = {}
    for check_no, check in checks.items():
        groups.setdefault(check.shared_pass or check_no, {})[check_no] = check
    return list(groups.values())


@dataclass(frozen=True)
class Package:
    """Numbered checks that run together in one mode."""

    name: str
    mode: str
    checks: Mapping[int, Check]

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(
                f"Unknown mode {self.mode!r}; choose one of {', '.join(MODES)}"
            )
        # Titles are used as output file names, so they must stay unique after sanitization.
        title_counts = Counter(
            safe_file_name(check.title.strip()) for check in self.checks.values()
        )
        if "" in title_counts:
            raise ValueError(f"A check of package {self.name!r} has no title")
        if duplicates := [title for title, count in title_counts.items() if count > 1]:
            raise ValueError(
                f"Package {self.name!r} repeats the title {duplicates[0]!r}"
            )

    @classmethod
    def of(cls, name: str, checks: Sequence[Check], mode: str = "report") -> Package:
        """Create a package with the checks numbered from 1 in the order given."""
        return cls(name, mode, dict(enumerate(checks, start=1)))

    def only(self, *check_numbers: int) -> Package:
        """Return a package with only the given checks, preserving their original numbers."""
        return Package(
            self.name,
            self.mode,
            {check_no: self.checks[check_no] for check_no in check_numbers},
        )
