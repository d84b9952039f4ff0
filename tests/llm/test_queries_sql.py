"""Compare the built-in queries with their reference SQL on the sample tables plus synthetic edge-case rows."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadgate.llm import queries, queries_sql
from tests.helpers import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS

REFERENCE_SQL_BY_QUERY = {
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.archived_pages: queries_sql.ARCHIVE_RECORDS,
    queries.benchmark_leaks: queries_sql.BENCHMARK_LEAKS,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS,
}
EDGE_CASE_URLS = (
    None,
    "example.net/en/",
    "x://WWW.Example.NET/en/a?b",
    "x://example.net",
    "x://anet/",
    "x://a.org/fr/#://",
)
EDGE_CASE_COLUMNS = {
    "documents": {"text": [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one, One one"]},
    "benchmark": {"text": EDGE_CASE_TEXTS},
    "pages": {"url": EDGE_CASE_URLS, "html": EDGE_CASE_TEXTS},
}


@pytest.fixture(scope="module")
def tables(data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    for name, columns in EDGE_CASE_COLUMNS.items():
        sample = pq.read_table(Path(data_dir, f"{name}.parquet"))
        edge_cases = pa.table(columns)
        key_field = sample.field(0)
        edge_cases = edge_cases.append_column(
            key_field, pa.array(range(-len(edge_cases), 0)).cast(key_field.type)
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases], promote_options="permissive"),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize("run", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, tables, run):
    assert_matches_sql(run(spark, tables), REFERENCE_SQL_BY_QUERY[run], tables)
