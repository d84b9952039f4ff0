"""Test each predefined query against its reference SQL."""

import math
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadgate.plans.estimates import ID_COLUMNS
from loadgate.queries import (
    item_checks,
    item_checks_sql,
    reports,
    reports_sql,
    sites,
    sites_sql,
    staging,
    staging_sql,
)
from loadgate.queries.duckdb_terms import STAGE, clean_id, union_all
from tests.helpers import assert_matches_sql, assert_same_rows, to_multiset, run_sql
from tests.odd_rows import copy_with_edge_case_rows

SQL_EQUIVALENTS = {
    item_checks.allowed_units: item_checks_sql.ALLOWED_UNITS,
    item_checks.check_stage_totals: item_checks_sql.STAGE_TOTALS,
    item_checks.check_staged_twice: item_checks_sql.STAGED_DUPLICATES,
    item_checks.check_exists_in_master: item_checks_sql.EXISTS_IN_MASTER,
    item_checks.check_exists_at_site: item_checks_sql.EXISTS_AT_SITE,
    item_checks.check_altid_exists: item_checks_sql.ALTID_EXISTS,
    item_checks.check_altid_differs: item_checks_sql.ALTID_DIFFERS,
    item_checks.check_suffix_counts: item_checks_sql.SUFFIX_COUNTS,
    item_checks.check_suffix_faults: item_checks_sql.SUFFIX_VIOLATIONS,
    item_checks.check_multiple_revisions: item_checks_sql.MULTIPLE_REVISIONS,
    item_checks.check_revisions_same_date: item_checks_sql.REVISIONS_SAME_DATE,
    item_checks.check_required_fields: item_checks_sql.REQUIRED_FIELDS,
    item_checks.check_value_counts: item_checks_sql.VALUE_COUNTS,
    item_checks.check_item_id_format: item_checks_sql.ITEM_ID_FORMAT,
    item_checks.check_altid_conflicts: item_checks_sql.ALTID_CONFLICTS,
    item_checks.check_altid_format: item_checks_sql.ALTID_FORMAT,
    item_checks.check_text_lengths: item_checks_sql.TEXT_LENGTHS,
    item_checks.check_non_ascii: item_checks_sql.NON_ASCII,
    item_checks.check_loader_breakers: item_checks_sql.LOADER_UNSAFE_CHARS,
    item_checks.check_date_decades: item_checks_sql.DATE_DECADES,
    item_checks.check_invalid_units: item_checks_sql.INVALID_UNITS,
    item_checks.check_owning_groups: item_checks_sql.OWNING_GROUPS,
    item_checks.check_delta_revision: item_checks_sql.DELTA_REVISION,
    item_checks.check_existing_many_revisions: item_checks_sql.EXISTING_MANY_REVISIONS,
    item_checks.check_delta_status: item_checks_sql.DELTA_STATUS,
    item_checks.check_delta_name: item_checks_sql.DELTA_NAME,
    item_checks.check_delta_description: item_checks_sql.DELTA_DESCRIPTION,
    item_checks.check_delta_item_type: item_checks_sql.DELTA_ITEM_TYPE,
    item_checks.check_delta_uom: item_checks_sql.DELTA_UOM,
    item_checks.item_worklist: item_checks_sql.WORKLIST,
    reports.report_summary: reports_sql.ITEM_SUMMARY,
    reports.report_sql_package: reports_sql.BOM_SCORECARD,
    reports.report_resume: reports_sql.RESUMED_LOG,
    reports.report_parameterized_check: reports_sql.GROUP_ITEMS_AT_SITE,
    reports.loader_text_files: reports_sql.LOADER_TEXT_SIZES,
    reports.validate_loader_records: reports_sql.LOADER_RECORD_VIOLATIONS,
    reports.loader_bulk_workbooks: reports_sql.NEW_ITEMS,
    reports.patch_and_recheck: reports_sql.PATCH_ROW_COUNTS,
    reports.report_item_load: reports_sql.ITEM_SCORECARD,
    reports.report_fault_isolation: reports_sql.FAULT_INJECTION_SCORECARD,
    reports.report_audit_log: reports_sql.BASIC_AUDIT_LOG,
    staging.clone_item_batch: staging_sql.CUTOVER_ITEMS,
    staging.clone_bom_batch: staging_sql.CUTOVER_BOMS,
    staging.clone_document_batch: staging_sql.CUTOVER_DOCUMENTS,
    staging.clone_all_batches: staging_sql.BATCH_ROW_COUNTS,
    staging.stage_select: staging_sql.INACTIVE_PARTS,
    staging.stage_distinct_counts: staging_sql.COMBINATION_COUNTS,
    staging.stage_describe: staging_sql.COLUMN_DESCRIPTIONS,
    staging.profile_widths: staging_sql.CLEANED_STORAGE_TYPES,
    staging.stage_update_commit: staging_sql.LEGACY_ITEMS_RENAMED,
    staging.stage_update_preview: staging_sql.NAME_SPLIT_PREVIEW,
    staging.gate_item_batches: staging_sql.GATE_VERDICTS,
    staging.upsert_item_master: staging_sql.MERGED_MASTER,
    sites.consolidate_sites: sites_sql.ALL_ITEMS,
    sites.consolidate_to_workbooks: sites_sql.OWNED_REVISIONS,
    sites.reconcile_sites: sites_sql.SITE_DISCREPANCIES,
    sites.standby_lag: sites_sql.STANDBY_DRIFT,
    sites.verify_after_load: sites_sql.REVISION_RECONCILIATION,
}

FREE_TEXT_COLUMNS = {
    reports.report_item_load: ["title"],
    reports.report_fault_isolation: ["error_text"],
    reports.report_audit_log: ["sql_definition"],
}


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory):
    return copy_with_edge_case_rows(data_dir, tmp_path_factory.mktemp("tables"))


@pytest.mark.parametrize("query", SQL_EQUIVALENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    result_df = query(spark, folder).drop(*FREE_TEXT_COLUMNS.get(query, []))
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, SQL_EQUIVALENTS[query], folder)


def test_per_batch_scorecards_match_standalone_reports(spark, folder, tmp_path):
    scorecards = reports.clone_and_report_batches(spark, folder).collect()
    cleaned_sql = f"SELECT DISTINCT * FROM {staging_sql.CLEANED_TABLES['item_stage']} WHERE batch <> ''"
    columns, rows = run_sql(cleaned_sql, folder)
    batches = {}
    for row in (dict(zip(columns, row)) for row in rows):
        batches.setdefault(row["batch"], []).append(row)
    assert_same_rows([row[:1] for row in scorecards], list(zip(batches)) * 54)

    stage_path = shutil.copytree(folder, tmp_path / "alone") / "item_stage.parquet"
    by_size = sorted(batches, key=lambda batch: (len(batches[batch]), batch))
    for batch in (by_size[0], by_size[len(by_size) // 2], *by_size[-3:]):
        pq.write_table(
            pa.Table.from_pylist(batches[batch], pq.read_schema(stage_path)), stage_path
        )
        expected = [
            row[:3] for row in run_sql(reports_sql.ITEM_SCORECARD, stage_path.parent)[1]
        ]
        assert_same_rows(
            [row[1:] for row in scorecards if row.loadidentifier == batch], expected
        )


def test_sample_is_subset_of_staging_table(spark, folder):
    sample = to_multiset(item_checks.check_sample_rows(spark, folder))
    assert sample.total() == 200
    assert sample <= to_multiset(run_sql(f"FROM {STAGE}", folder)[1])


def test_batch_estimates_are_within_five_percent(spark, folder):
    count_exprs = "count(*), count(DISTINCT tc_id), count(DISTINCT alternateid)"
    _, exact = run_sql(
        f"SELECT loadidentifier, {count_exprs} FROM {STAGE} GROUP BY 1", folder
    )
    estimates = {
        row[0]: row[1:] for row in staging.approx_batch_profile(spark, folder).collect()
    }
    assert len(estimates) == len(exact)
    for batch, row_count, *distinct_counts in exact:
        assert estimates[batch][0] == row_count
        assert estimates[batch][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_frequent_ids_include_all_heavy_hitters_and_exclude_rare_values(spark, folder):
    estimates = {
        row[:2]: row[2:] for row in staging.approx_frequent_ids(spark, folder).collect()
    }
    count_queries = (
        f"""SELECT '{table}.{column}', {clean_id(column)} AS id, sum(count(*)) OVER (), count(*)
            FROM {table} WHERE id IS NOT NULL GROUP BY id"""
        for table, columns in ID_COLUMNS.items()
        for column in columns
    )
    exact = {row[:2]: row[2:] for row in run_sql(union_all(*count_queries), folder)[1]}
    assert {
        key
        for key, (non_null_count, count) in exact.items()
        if count >= 0.005 * non_null_count
    } <= set(estimates)
    for key, (non_null_count, estimate) in estimates.items():
        assert non_null_count == exact[key][0]
        assert exact[key][1] >= 0.0025 * non_null_count
        assert abs(estimate - exact[key][1]) <= math.ceil(0.001 * non_null_count)
