"""Run the item package's checks on ``item_stage``, individually or in groups that share one scan.

``check_no`` is a check's number in the package. Values are checked as stored, with blanks treated as null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.checks import item_load, master_checks
from loadgate.checks.group_checks import (
    find_conflicts,
    compute_frequencies,
    compute_totals,
)
from loadgate.checks.model import Check, CheckInputs
from loadgate.checks.row_checks import (
    explode_failures,
    compute_findings,
    get_row_checks,
)
from loadgate.operators.cleaning import blanks_to_null
from loadgate.sources.master import MasterData
from loadgate.sources.tables import TableFolder


def allowed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit codes and symbols approved in the master's value lists."""
    return MasterData(TableFolder(spark, data_dir)).allowed_units()


def check_stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct items and missing optional values."""
    return compute_totals(
        _stage(spark, data_dir), _select_checks(1, 2, 32, 35, 39, 40)
    ).drop("label")


def check_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 200 arbitrary rows as a preview."""
    return _run_check(spark, data_dir, 3)


def check_staged_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged rows with a duplicate (item, revision) key."""
    return _run_check(spark, data_dir, 4)


def check_exists_in_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged items that already exist in the master."""
    return _run_check(spark, data_dir, 5)


def check_exists_at_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per site, the staged rows that match an item owned by that site."""
    site_items = blanks_to_null(TableFolder(spark, data_dir).read("site_items"))
    return master_checks.count_owned_matches_per_site(
        _stage(spark, data_dir), site_items
    )


def check_altid_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged alternate IDs that are already registered, with the items they belong to."""
    return _run_check(spark, data_dir, 7)


def check_altid_differs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged items that are registered under a different alternate ID."""
    return _run_check(spark, data_dir, 8)


def check_suffix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per item ID suffix."""
    return _run_check(spark, data_dir, 9).toDF("suffix", "cnt")


def check_suffix_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct item IDs with multiple suffixes or no suffix ending in P."""
    return compute_findings(
        _stage(spark, data_dir), _select_checks(10, 11), ["tc_id"]
    ).distinct()


def check_multiple_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with multiple revisions, listing the revision of each staged row."""
    return _run_check(spark, data_dir, 12)


def check_revisions_same_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revisions of an item that share a creation timestamp, which makes their order ambiguous."""
    return _run_check(spark, data_dir, 13)


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a missing revision or name."""
    return compute_findings(
        _stage(spark, data_dir), _select_checks(14, 28), ["column_name", "tc_id"]
    )


def check_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per revision, per item status and per revision status."""
    counts = compute_frequencies(_stage(spark, data_dir), _select_checks(15, 46, 47))
    return _sort_counts(counts.toDF("check_no", "field_value", "cnt"))


def check_item_id_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item IDs that are too long or contain whitespace or forbidden characters."""
    findings = compute_findings(
        _stage(spark, data_dir), _select_checks(16, 17, 18, 19, 20), ["tc_id"]
    )
    return findings.withColumn("id_length", F.length("tc_id"))


def check_altid_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with multiple alternate IDs, and alternate IDs shared by multiple items."""
    return find_conflicts(_stage(spark, data_dir), _select_checks(21, 22)).toDF(
        "check_no", "id_value", "cnt"
    )


def check_altid_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alternate IDs that are too long or contain whitespace, colons or forbidden characters."""
    findings = compute_findings(
        _stage(spark, data_dir), _select_checks(23, 24, 25, 26, 27), ["alternateid"]
    )
    return findings.withColumn("id_length", F.length("alternateid"))


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names and descriptions that exceed the target systems' field length limits."""
    findings = compute_findings(
        _stage(spark, data_dir),
        _select_checks(29, 30, 33, 36),
        ["tc_id", "field_value"],
    )
    return findings.withColumn("text_length", F.length("field_value"))


def check_non_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names that contain non-ASCII characters, along with their escaped form."""
    return compute_findings(
        _stage(spark, data_dir),
        _select_checks(31, 34),
        ["tc_id", "field_value", "escaped"],
    )


def check_loader_breakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with pipes or control characters that would corrupt the delimited loader records."""
    columns = ["tc_id", "description", "cleaned_description"]
    return compute_findings(_stage(spark, data_dir), _select_checks(37, 38), columns)


def check_date_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count release and creation dates per decade to reveal outliers."""
    counts = compute_frequencies(_stage(spark, data_dir), _select_checks(41, 42))
    return _sort_counts(counts.toDF("check_no", "decade", "cnt"))


def check_invalid_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units that are not an allowed symbol or not an allowed code, with their item counts."""
    inputs = _load_inputs(spark, data_dir)
    invalid_units = master_checks.find_invalid_units(inputs.stage, inputs.master)
    return _sort_counts(
        invalid_units.selectExpr(
            "if(form = 'symbol', 43, 44) AS check_no", "given_uom", "cnt"
        )
    )


def check_owning_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per owning group, with its site and business unit. Unknown groups are included."""
    return _run_check(spark, data_dir, 45)


def check_delta_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing revisions that differ from the staged revision, with their update records."""
    return _run_check(spark, data_dir, 48)


def check_existing_many_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing items for which a revision update would be ambiguous."""
    return _run_check(spark, data_dir, 49)


def check_delta_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing items whose status changed, with their update records."""
    return _run_check(spark, data_dir, 50)


def check_delta_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing items whose normalized name changed, with their update records."""
    return _run_check(spark, data_dir, 51)


def check_delta_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing items whose normalized description changed, with their update records."""
    return _run_check(spark, data_dir, 52)


def check_delta_item_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing items whose staged engineering type differs from the type on their master form."""
    return _run_check(spark, data_dir, 53)


def check_delta_uom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing items whose unit of measure changed."""
    return _run_check(spark, data_dir, 54)


def item_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the findings of all row checks into one worklist for the batch submitters."""
    findings = explode_failures(
        _stage(spark, data_dir), get_row_checks(item_load.REPORT_PACKAGE)
    )
    group_columns = (
        "loadidentifier",
        "tc_id",
        "check_no",
        "severity",
        "column_name",
        "field_value",
    )
    return findings.groupBy(*group_columns).agg(F.expr("count(*) AS staged_rows"))


def _load_inputs(spark: SparkSession, data_dir: str) -> CheckInputs:
    return CheckInputs.of(TableFolder(spark, data_dir), "item_stage")


def _stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_inputs(spark, data_dir).stage


def _select_checks(*check_nos: int) -> Mapping[int, Check]:
    return item_load.REPORT_PACKAGE.only(*check_nos).checks


def _run_check(spark: SparkSession, data_dir: str, check_no: int) -> DataFrame:
    return item_load.REPORT_PACKAGE.checks[check_no].result(
        _load_inputs(spark, data_dir)
    )


def _sort_counts(counts: DataFrame) -> DataFrame:
    return counts.orderBy("check_no", F.asc_nulls_last(counts.columns[1]))
