"""Data cleaning rules based on column naming conventions."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loadgate.frames import quoted
from loadgate.functions.text import WHITE_SPACE, clean_id, clean_status

CLEANERS = {"id": clean_id, "status": clean_status}
# Column metadata key for the storage type.
STORAGE_TYPE = "storage_type"


@dataclass(frozen=True)
class NamingRules:
    """Keywords that determine how a column is handled, matched as substrings of its name.

    The defaults treat ``WIDTH`` as an id column; add it to ``verbatim`` to prevent that.
    """

    verbatim: tuple[str, ...] = ("PUID",)
    ids: tuple[str, ...] = ("ID",)
    statuses: tuple[str, ...] = ("STATUS",)
    dates: tuple[str, ...] = ("DATE",)
    unbounded: tuple[str, ...] = ("CLOB",)
    roomy: tuple[str, ...] = ("DESCRIPTION",)

    def cleaning_rule(self, name: str) -> str:
        """Return the cleaning rule for a column name: ``id``, ``status`` or ``none``."""
        return next(
            (
                rule
                for keywords, rule in self._precedence
                if contains_keyword(name, keywords)
            ),
            "none",
        )

    def cleaning_rule_of(self, name: Column) -> Column:
        """Like ``cleaning_rule``, but for names stored as data, such as sheet headers. Null names yield null."""
        rule_expr = F.when(name.isNull(), None)
        for keywords, rule in self._precedence:
            rule_expr = rule_expr.when(contains_keyword_expr(name, keywords), rule)
        return rule_expr.otherwise("none")

    @property
    def _precedence(self) -> list[tuple[tuple[str, ...], str]]:
        return [(self.verbatim, "none"), (self.ids, "id"), (self.statuses, "status")]


DEFAULT_RULES = NamingRules()


def contains_keyword(name: str, keywords: Sequence[str]) -> bool:
    return any(keyword in name.upper() for keyword in keywords)


def contains_keyword_expr(name: Column, keywords: Sequence[str]) -> Column:
    """Return an expression that checks whether an uppercase name contains any of the keywords."""
    return (
        name.rlike("|".join(rf"\Q{keyword}\E" for keyword in keywords))
        if keywords
        else F.lit(False)
    )


def column_name(header: str) -> str:
    """Convert a header to a column name: trim, uppercase and replace each space with an underscore."""
    return header.strip(WHITE_SPACE).upper().replace(" ", "_")


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column using ``column_name``. Raise ``ValueError`` if the new names collide."""
    names = [column_name(name) for name in df.columns]
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise ValueError(f"Columns collide after normalising: {', '.join(duplicates)}")
    return df.toDF(*names)


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with nulls in every string column.

    This prevents predicate pushdown on the affected columns; see ``has_blank_expr``. Columns with a
    recorded storage type were already cleaned during staging and are skipped.
    """
    return clean_columns(df, {})


def has_blank_expr(df: DataFrame, condition: str) -> str:
    """Return a SQL predicate that is true if any string column referenced by ``condition`` is empty.

    For all other rows, ``condition`` evaluates the same before and after ``blanks_to_null``. Combining the
    two with OR therefore gives a safe prefilter on the stored table that can be pushed down to the scan.
    """
    referenced = (
        name
        for name in text_columns(df)
        if re.search(rf"(?i)(?<!\w){re.escape(name)}(?!\w)", condition)
    )
    return " OR ".join(["false", *(f"{quoted(name)} = ''" for name in referenced)])


def clean_columns(
    df: DataFrame, cleaners: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Apply each cleaner to its column, and replace empty strings with nulls in other unstaged string columns."""
    staged_columns = {
        field.name for field in df.schema if STORAGE_TYPE in field.metadata
    }
    nullif_columns = set(text_columns(df)) - set(cleaners) - staged_columns
    select_exprs = (
        (
            f"nullif({quoted(name)}, '') AS {quoted(name)}"
            if name in nullif_columns
            else quoted(name)
        )
        for name in df.columns
    )
    cleaned_columns = {
        name: cleaner(quoted(name)) for name, cleaner in cleaners.items()
    }
    return df.selectExpr(*select_exprs).withColumns(cleaned_columns)


def clean_table(df: DataFrame, rules: NamingRules = DEFAULT_RULES) -> DataFrame:
    """Normalize id and status columns and replace empty strings with nulls. Idempotent."""
    column_rules = {name: rules.cleaning_rule(name) for name in text_columns(df)}
    return clean_columns(
        df,
        {
            name: CLEANERS[rule]
            for name, rule in column_rules.items()
            if rule in CLEANERS
        },
    )
