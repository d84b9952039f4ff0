"""Checks that compare staged items with the master data.

Ids match when the upper-cased master id equals the unmodified staged id, mirroring the loader.
Duplicate rows on either side fan out in the join by design, since each resulting row needs
review. Every check builds its master side first and then joins the large, skewed staging table once,
so that table is shuffled at most once, with its hot keys salted. Checks on existing items
share one pass that filters out nearly all other rows without shuffling the staging table.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadgate.checks.group_checks import Frequency
from loadgate.checks.model import Check, CheckInputs, Figures, get_batch_columns
from loadgate.frames import sql_string
from loadgate.functions.records import IGNORE_MARKER, format_loader_record
from loadgate.functions.text import CONTROL_CHARACTER, differs_after_normalization
from loadgate.operators.cleaning import text_columns
from loadgate.operators.joins import lookup_join, prefilter_by_keys, salted_join
from loadgate.sources.master import MasterData

BULK_LOADER_COLUMNS = (
    "tc_id",
    "alternateid",
    "revision",
    "rev_creation_date",
    "name",
    "description",
    "uom",
    "item_status",
)
_GROUP_DETAIL_COLUMNS = ("primary_site", "business_unit", "parent_name")
_COMPARED_COLUMNS = (
    "tc_id",
    "revision",
    "item_status",
    "name",
    "description",
    "engineering_type",
    "uom",
)


@dataclass(frozen=True)
class MasterCheck(Check):
    """Applies ``compare`` to the staging table and master data, optionally selecting only ``columns``.

    If ``counting`` is set, the result must have a ``cnt`` column; ``label`` names the column describing it.
    """

    compare: Callable[[DataFrame, MasterData], DataFrame]
    columns: tuple[str, ...] = ("*",)
    label: str | None = None

    def result(self, inputs: CheckInputs) -> DataFrame:
        return self.compare(inputs.stage, inputs.master).select(*self.columns)

    def counts(self, inputs: CheckInputs) -> DataFrame:
        return self.result(inputs).selectExpr(
            f"string({self.label or 'NULL'}) AS label", "cnt"
        )

    def definition(self, inputs: CheckInputs) -> str:
        doc_summary = (inspect.getdoc(self.compare) or "").partition("\n\n")[0]
        return f"{self.compare.__name__}({inputs.table_name}, site {inputs.master.site}): {doc_summary}"


@dataclass(frozen=True)
class ExistingItemCheck(MasterCheck):
    """A master check that reads only the compared columns of items already in the master.

    The shared prefilter allows false positives, so ``compare`` must still join with the master items.
    """

    @staticmethod
    def shared_pass(
        inputs: CheckInputs, checks: Mapping[int, ExistingItemCheck]
    ) -> DataFrame:
        stage = inputs.stage
        projected = stage.select(
            *get_batch_columns(stage),
            *(name for name in stage.columns if name.lower() in _COMPARED_COLUMNS),
        )
        return prefilter_by_keys(projected, inputs.master.item_ids(), ["tc_id"])


@dataclass(frozen=True)
class UnknownUnits(Figures):
    """Counts items per staged unit that is not allowed in the given ``form`` (symbol or code)."""

    form: str

    @staticmethod
    def shared_pass(
        inputs: CheckInputs, checks: Mapping[int, UnknownUnits]
    ) -> DataFrame:
        check_no_exprs = ", ".join(
            f"if(form = {sql_string(check.form)}, {check_no}, NULL)"
            for check_no, check in checks.items()
        )
        return find_invalid_units(inputs.stage, inputs.master).selectExpr(
            *get_batch_columns(inputs.stage),
            f"explode(array_compact(array({check_no_exprs}))) AS check_no",
            "given_uom AS label",
            "cnt",
        )

    def finished(self, metrics: DataFrame, inputs: CheckInputs) -> DataFrame:
        return metrics.selectExpr(
            *get_batch_columns(metrics), "label AS given_uom", "cnt"
        ).orderBy(F.asc_nulls_last("given_uom"))


@dataclass(frozen=True)
class GroupFrequencyCheck(Frequency):
    """Equivalent to ``count_by_owning_group``, but shares a pass with the other frequency checks."""

    def finished(self, metrics: DataFrame, inputs: CheckInputs) -> DataFrame:
        return _join_group_details(
            metrics.selectExpr(
                *get_batch_columns(metrics), "label AS grp", "cnt AS staged"
            ),
            inputs.master,
        )

    def summarized(
        self, metrics: DataFrame, check_no: int, inputs: CheckInputs
    ) -> DataFrame:
        join_condition = F.expr(f"check_no = {check_no} AND upper(label) = group_key")
        joined = metrics.join(_get_group_lookup(inputs.master), join_condition, "left")
        return joined.selectExpr(
            "check_no", "label", "cnt * coalesce(entries, 1) AS cnt"
        )


def existing_items(stage: DataFrame, master: MasterData) -> DataFrame:
    """Staged rows paired with the master rows of the same id."""
    return salted_join(
        stage.select(*get_batch_columns(stage), "tc_id"),
        master.items(),
        ["tc_id"],
        stage,
    )


def new_items(stage: DataFrame, master: MasterData) -> DataFrame:
    """The distinct staged rows whose id the master lacks, control characters made spaces."""
    staged = stage.select(*BULK_LOADER_COLUMNS).where("tc_id IS NOT NULL")
    unmatched = lookup_join(
        staged, master.item_ids().distinct(), ["tc_id"], "left_anti", hot_in=staged
    )
    cleaned_columns = {
        name: F.regexp_replace(name, CONTROL_CHARACTER, " ")
        for name in text_columns(unmatched)
    }
    return unmatched.withColumns(cleaned_columns).distinct()


def count_owned_matches_per_site(stage: DataFrame, site_items: DataFrame) -> DataFrame:
    """Count, per site, the matches between staged rows and items owned by that site."""
    staged_counts = (
        stage.where("tc_id IS NOT NULL")
        .groupBy("tc_id")
        .agg(F.expr("count(*) AS staged"))
    )
    owned_id = F.expr("if(owning_site IS NULL, upper(item_id), NULL) AS tc_id")
    owned_counts = site_items.groupBy("site", owned_id).agg(F.expr("count(*) AS owned"))
    return (
        owned_counts.join(staged_counts, "tc_id", "left")
        .groupBy("site")
        .agg(F.expr("coalesce(sum(owned * staged), 0) AS cnt"))
    )


def owned_matches(stage: DataFrame, master: MasterData) -> DataFrame:
    """The number of pairs of a staged row and an item that the chosen site owns."""
    staged_counts = stage.groupBy(*get_batch_columns(stage), "tc_id").agg(
        F.expr("count(*) AS staged")
    )
    owned_items = master.table("site_items").where("owning_site IS NULL")
    owned_counts = owned_items.groupBy(F.expr("upper(item_id) AS tc_id")).agg(
        F.expr("count(*) AS owned")
    )
    match_count = F.expr("coalesce(sum(owned * staged), 0) AS cnt")
    return (
        staged_counts.join(owned_counts, "tc_id", "left")
        .groupBy(get_batch_columns(stage))
        .agg(match_count)
    )


def registered_alternate_ids(stage: DataFrame, master: MasterData) -> DataFrame:
    """Staged alternate ids that are registered already, with the item they are registered for."""
    registered = master.table("alt_ids").selectExpr(
        "upper(alt_id) AS given_altid",
        "context AS cxt",
        "item_id AS actual_related_item",
        "item_group",
        "local_site",
    )
    staged = stage.selectExpr(
        *get_batch_columns(stage), "tc_id", "alternateid AS given_altid"
    )
    return salted_join(staged, registered, ["given_altid"]).select(
        *get_batch_columns(stage), "tc_id", *registered.columns
    )


def differing_alternate_ids(stage: DataFrame, master: MasterData) -> DataFrame:
    """Staged items that are registered under another alternate id than the staged one."""
    registered = master.table("alt_ids").selectExpr(
        "upper(item_id) AS tc_id", "alt_id AS current_altid"
    )
    staged = stage.select(*get_batch_columns(stage), "tc_id", "alternateid")
    return salted_join(staged, registered, ["tc_id"], stage).where(
        "alternateid <> current_altid"
    )


def find_invalid_units(stage: DataFrame, master: MasterData) -> DataFrame:
    """Return staged units that are not an allowed ``symbol`` or ``code``, with ``form`` indicating which.

    ``cnt`` is the number of distinct items with the unit. A null unit is invalid in both forms.
    """
    staged_units = (
        stage.groupBy(*get_batch_columns(stage), F.expr("uom AS given_uom"))
        .agg(F.expr("count(DISTINCT tc_id) AS cnt"))
        .selectExpr("explode(array('symbol', 'code')) AS form", "*")
    )
    allowed_units = master.allowed_units().unpivot(
        [], ["symbol", "code"], "form", "given_uom"
    )
    return staged_units.join(allowed_units, ["form", "given_uom"], "left_anti")


def count_by_owning_group(stage: DataFrame, master: MasterData) -> DataFrame:
    """Count staged rows per owning group, join the group master details and sort by descending count.

    A group listed twice in the master has its rows counted twice, which exposes the duplicate entry.
    """
    counts = stage.groupBy(*get_batch_columns(stage), F.expr("owninggroup AS grp")).agg(
        F.expr("count(*) AS staged")
    )
    return _join_group_details(counts, master)


def _join_group_details(counts: DataFrame, master: MasterData) -> DataFrame:
    return (
        counts.join(_get_group_lookup(master), F.expr("upper(grp) = group_key"), "left")
        .selectExpr(
            *get_batch_columns(counts),
            *_GROUP_DETAIL_COLUMNS,
            "grp",
            "erps",
            "staged * coalesce(entries, 1) AS cnt",
        )
        .orderBy(F.desc("cnt"), "grp")
    )


def _get_group_lookup(master: MasterData) -> DataFrame:
    return (
        master.lookup("group_master")
        .selectExpr("upper(entry) AS group_key", *_GROUP_DETAIL_COLUMNS, "erps")
        .withColumn("entries", F.count("*").over(Window.partitionBy("group_key")))
        .distinct()
    )


def revision_changes(stage: DataFrame, master: MasterData) -> DataFrame:
    """Stored revisions of existing items that differ from the staged one, with loader records."""
    record = format_loader_record("master_tc_id", "rev_current", "rev_new")
    return (
        stage.selectExpr(*get_batch_columns(stage), "tc_id", "revision AS rev_new")
        .transform(
            salted_join, _join_revisions(master.items(), master), ["tc_id"], stage
        )
        .where("rev_new <> rev_current")
        .select(
            *get_batch_columns(stage),
            record.alias("inp"),
            "tc_id",
            "rev_current",
            "rev_new",
        )
    )


def ambiguous_revisions(stage: DataFrame, master: MasterData) -> DataFrame:
    """Pairs of a staged row and a stored revision, for items that have more than one such pair."""
    # Multiply the staged row count by the stored revision count to avoid materializing pairs just to count them.
    item_keys = [*get_batch_columns(stage), "tc_id"]
    staged_counts = stage.groupBy(item_keys).agg(F.expr("count(*) AS staged"))
    revision_counts = (
        _join_revisions(master.items(), master)
        .groupBy("tc_id")
        .agg(F.expr("count(*) AS stored"))
    )
    pair_counts = (
        staged_counts.join(revision_counts, "tc_id")
        .selectExpr(*item_keys, "staged * stored AS cnt")
        .where("cnt > 1")
    )
    items = lookup_join(
        master.items(), pair_counts, ["tc_id"], "inner", hot_in=master.item_ids()
    )
    ambiguous = _join_revisions(items, master).select(*item_keys, "rev_current", "cnt")
    return salted_join(stage.select(item_keys), ambiguous, item_keys, stage)


def status_changes(stage: DataFrame, master: MasterData) -> DataFrame:
    """Statuses that the site holds for existing items and that differ from the staged one.

    The comparison is case-insensitive and null-safe: a missing status differs from any non-null status.
    """
    status_links = master.table("site_items").selectExpr(
        "puid", "explode(status_puids) AS status_puid"
    )
    status_names = master.lookup("status").selectExpr(
        "puid AS status_puid", "upper(entry) AS at_site"
    )
    current_items = master.items().join(
        status_links.join(status_names, "status_puid", "left"), "puid", "left"
    )
    return (
        stage.selectExpr(
            *get_batch_columns(stage), "tc_id", "item_status AS status_new"
        )
        .transform(salted_join, current_items, ["tc_id"], stage)
        .where("nullif(upper(trim(status_new)), '') IS DISTINCT FROM at_site")
        .withColumn("inp", format_loader_record("master_tc_id", "status_new"))
        .selectExpr(
            *get_batch_columns(stage),
            "inp",
            "tc_id",
            "status AS status_current",
            "status_new",
        )
    )


def name_changes(stage: DataFrame, master: MasterData) -> DataFrame:
    """Existing items whose staged name really differs from the site's, with loader records."""
    return (
        _find_text_changes(stage, master, "name")
        .withColumn(
            "inp",
            format_loader_record("master_tc_id", "name_new", F.lit(IGNORE_MARKER)),
        )
        .selectExpr(
            *get_batch_columns(stage),
            "inp",
            "tc_id",
            "name_current",
            "length(name_current) AS length_current",
            "name_new",
            "length(name_new) AS length_new",
        )
    )


def description_changes(stage: DataFrame, master: MasterData) -> DataFrame:
    """Existing items whose staged description really differs from the site's, with loader records."""
    record = format_loader_record(
        "master_tc_id", F.lit(IGNORE_MARKER), "description_new"
    )
    return _find_text_changes(stage, master, "description").select(
        *get_batch_columns(stage),
        record.alias("inp"),
        "tc_id",
        "description_current",
        "description_new",
    )


def type_changes(stage: DataFrame, master: MasterData) -> DataFrame:
    """Existing items whose staged engineering type differs from a type on their master form."""
    master_form = (
        master.lookup("relation_type")
        .where(f"entry = {sql_string(master.names.master_form)}")
        .selectExpr("puid AS type_puid")
    )
    # The two type masters yield two distinct types per form, one type, or a single null if neither is set.
    types_expr = (
        "if(type_a <> type_b, array(type_a, type_b), array(coalesce(type_a, type_b)))"
    )
    forms = (
        master.table("item_forms")
        .where("data_puid IS NOT NULL")
        .join(master_form, "type_puid", "left_semi")
        .selectExpr("primary_puid AS puid", f"explode({types_expr}) AS type_current")
    )
    return (
        stage.selectExpr(
            *get_batch_columns(stage), "tc_id", "engineering_type AS type_new"
        )
        .transform(
            salted_join, salted_join(forms, master.items(), ["puid"]), ["tc_id"], stage
        )
        .where("type_new IS DISTINCT FROM type_current")
        .select(*get_batch_columns(stage), "tc_id", "type_current", "type_new")
    )


def unit_changes(stage: DataFrame, master: MasterData) -> DataFrame:
    """Existing items whose staged unit differs from the one the site holds."""
    units = master.lookup("unit").selectExpr(
        "puid AS unit_puid", "entry AS uom_current"
    )
    site_units = (
        master.table("site_items").select("puid", "unit_puid").join(units, "unit_puid")
    )
    return (
        stage.selectExpr(*get_batch_columns(stage), "tc_id", "uom AS uom_new")
        .transform(
            salted_join, master.items().join(site_units, "puid"), ["tc_id"], stage
        )
        .where("uom_new IS DISTINCT FROM uom_current")
        .select(*get_batch_columns(stage), "tc_id", "uom_current", "uom_new")
    )


def _join_revisions(items: DataFrame, master: MasterData) -> DataFrame:
    item_revisions = master.table("item_revisions")
    revisions = item_revisions.selectExpr("item_puid", "revision_id AS rev_current")
    return salted_join(
        revisions,
        items.withColumnRenamed("puid", "item_puid"),
        ["item_puid"],
        item_revisions,
    )


def _find_text_changes(stage: DataFrame, master: MasterData, column: str) -> DataFrame:
    """Detect changes against the site's live text, but report the central master's text as current."""
    site_text = master.table("site_items").selectExpr("puid", f"{column} AS at_site")
    current_items = (
        master.items()
        .withColumnRenamed(column, f"{column}_current")
        .join(site_text, "puid")
    )
    return (
        stage.selectExpr(
            *get_batch_columns(stage), "tc_id", f"{column} AS {column}_new"
        )
        .transform(salted_join, current_items, ["tc_id"], stage)
        .where(differs_after_normalization(F.col(f"{column}_new"), F.col("at_site")))
    )
