"""Schemas and sources for migration tables: spreadsheets, staging tables and master data."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "drop_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "tabbed_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "sheet_rows": """
        workbook_id bigint, modified_at timestamp_ntz, sheet_index int, sheet_name string,
        row_no int, cells array<string>""",
    "item_stage": """
        loadidentifier string, tc_id string, alternateid string, revision string,
        rev_creation_date timestamp_ntz, name string, name2 string, description string,
        uom string, engineering_type string, item_status string, revision_status string,
        rev_release_date timestamp_ntz, traceability string, owninggroup string,
        staged_date timestamp_ntz""",
    "bom_stage": """
        loadidentifier string, parent_tc_id string, parent_gid_id string, parent_revision string,
        child_tc_id string, child_gid_id string, seq_no string, quantity string,
        refdefcomments string, staged_date timestamp_ntz""",
    "doc_stage": """
        loadidentifier string, doc_id string, name string, description string, revision string,
        revision_status string, rev_creation_date string, rev_release_date string,
        document_status string, document_category string, document_type string,
        dataset_name string, path_location string, staged_date timestamp_ntz""",
    "relation_stage": """
        loadidentifier string, item_id string, revision string, doc_id string,
        relationship_type string, staged_date timestamp_ntz""",
    "item_master": "tc_id string, puid string, status string, name string, description string",
    "site_items": """
        site string, puid string, item_id string, unit_puid string, owning_site string,
        name string, description string, status_puids array<string>, weight_kg decimal(12,3),
        modified_date timestamp_ntz""",
    "item_revisions": "site string, item_puid string, revision_id string",
    "item_forms": """
        site string, primary_puid string, type_puid string, secondary_puid string,
        data_puid string, type_a string, type_b string""",
    "alt_ids": """
        alt_id string, context string, item_id string, item_group string, local_site string""",
    "master_lookups": """
        kind string, puid string, seq int, entry string, primary_site string,
        business_unit string, parent_name string, erps string""",
}

STAGING_TABLES = ("item_stage", "bom_stage", "doc_stage", "relation_stage")
CENTRAL_TABLES = ("item_master", "alt_ids", "master_lookups")
SITE_TABLES = ("site_items", "item_revisions", "item_forms")


class TableSource(Protocol):
    """A source that reads tables by name, such as a table folder, warehouse or database."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame: ...


class TableFolder:
    """A read-only folder with one Parquet file or directory, ``<name>.parquet``, per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name.lower()}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the table as stored, using its declared schema, if any, to avoid a schema inference job."""
        reader = self.spark.read
        if schema := SCHEMAS.get(name.lower()):
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))
