"""Master data that staged rows are validated against."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.frames import sql_string
from loadgate.functions.text import substring_before
from loadgate.operators.cleaning import blanks_to_null
from loadgate.sources.sites import DEFAULT_SITE, Site, build_replicated_sites
from loadgate.sources.tables import SITE_TABLES, TableSource


@dataclass(frozen=True)
class MasterNames:
    """Installation-specific names of master data entries."""

    unit_list: str = "units"
    approval_marker: str = "APPROVED"
    master_form: str = "master_form"


class MasterData:
    """The central master tables and one site's tables, with blank values converted to null.

    ``sites`` maps site names to their sources, which default to the central tables filtered by site.
    """

    def __init__(
        self,
        central_source: TableSource,
        site: str = DEFAULT_SITE,
        sites: Mapping[str, Site] | None = None,
        names: MasterNames = MasterNames(),
    ):
        sites = build_replicated_sites(central_source) if sites is None else sites
        if site not in sites:
            raise ValueError(f"Unknown site {site!r}; choose one of {', '.join(sites)}")
        self.site = site
        self.names = names
        self._central = central_source
        self._site_source = sites[site]
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            source = self._site_source if name in SITE_TABLES else self._central
            self._tables[name] = blanks_to_null(source.read(name))
        return self._tables[name]

    def lookup(self, kind: str) -> DataFrame:
        """Return the small lookup table stored in ``master_lookups`` under ``kind``."""
        return self.table("master_lookups").where(f"kind = {sql_string(kind)}")

    def items(self) -> DataFrame:
        """Return master items with ``tc_id`` uppercased for matching and the original value in ``master_tc_id``."""
        return self.table("item_master").selectExpr(
            "upper(tc_id) AS tc_id", "tc_id AS master_tc_id", "* EXCEPT (tc_id)"
        )

    def item_ids(self) -> DataFrame:
        return self.items().select("tc_id")

    def allowed_units(self) -> DataFrame:
        """Return the distinct ``(code, symbol)`` pairs of the units allowed in a load.

        The unit value list describes each code as ``<symbol>,<remarks>``. A code is allowed if its
        description contains the approval marker and its symbol case-insensitively matches a known unit.
        """
        unit_lists_df = self.lookup("value_list").where(
            f"entry = {sql_string(self.names.unit_list)}"
        )
        codes_df = self.lookup("value_list_code").selectExpr(
            "puid", "seq", "entry AS code"
        )
        approvals_df = (
            self.lookup("value_list_text")
            .where(f"contains(entry, {sql_string(self.names.approval_marker)})")
            .select(
                "puid", "seq", F.upper(substring_before("entry", ",")).alias("unit")
            )
        )
        units_df = self.lookup("unit").selectExpr(
            "upper(entry) AS unit", "entry AS symbol"
        )
        return (
            approvals_df.join(unit_lists_df, "puid", "left_semi")
            .join(codes_df, ["puid", "seq"])
            .join(units_df, "unit")
            .select("code", "symbol")
            .distinct()
        )
