"""Sites: separate systems of record that share one schema."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import DataFrame

from loadgate.frames import sql_string
from loadgate.sources.sql import find_referenced_tables, query_tables
from loadgate.sources.tables import SITE_TABLES, TableSource

KNOWN_SITES = ("east", "west", "north", "south", "standby", "primary", "warehouse")
DEFAULT_SITE = "standby"

# The sites selected by "all". The standby replicates the primary and the warehouse replicates every
# site, so including the primary or the warehouse would produce duplicate rows.
OPERATING_SITES = ("east", "west", "north", "south", "standby")

# The fallback site to use when a replica rejects a query because it is read-only.
PRIMARY_BY_REPLICA = {"standby": "primary"}


class Site(TableSource, Protocol):
    """A table source that can also execute queries, such as a ``Database``."""

    def extract(self, query: str) -> DataFrame: ...


class ReplicatedSite:
    """A site whose tables are replicated into shared tables with a ``site`` column."""

    def __init__(self, tables: TableSource, name: str):
        self.spark = tables.spark
        self.tables = tables
        self.name = name

    def read(self, name: str) -> DataFrame:
        return self.tables.read(name).where(f"site = {sql_string(self.name)}")

    def extract(self, query: str) -> DataFrame:
        """Run a Spark SQL query against the site tables, filtered to this site."""
        tables = {
            name: self.read(name) for name in find_referenced_tables(SITE_TABLES, query)
        }
        return query_tables(self.spark, query, tables)


def build_replicated_sites(
    tables: TableSource, site_names: Iterable[str] = KNOWN_SITES
) -> dict[str, Site]:
    return {name: ReplicatedSite(tables, name) for name in site_names}
