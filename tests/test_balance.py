"""Join skew tests: run full jobs on tables where one hot key holds a third of the rows, with auto-broadcast off."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadgate.plans import structure
from loadgate.plans.gate import validate_items
from loadgate.plans.propose import predict_item_types
from loadgate.plans.validate import find_orphaned_relations
from loadgate.sources.master import MasterData
from loadgate.sources.tables import SCHEMAS
from tests.builders import InMemoryTables
from tests.helpers import settings

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
ROW_COUNT = 3000
SKEWED = "if(id % 3 = 0, 'HOT', 'K' || id)"
UNIQUE = "'V' || id"


def create_staging_df(spark, table_name, **column_exprs):
    schema = StructType.fromDDL(SCHEMAS[table_name])
    columns = (
        F.expr(column_exprs.get(field.name, "NULL"))
        .cast(field.dataType)
        .alias(field.name)
        for field in schema
    )
    return spark.range(ROW_COUNT, numPartitions=2).select(*columns)


@pytest.fixture
def shares(spark, monkeypatch):
    """Record, for each large join, the fraction of left-side rows in the largest of 32 hash partitions."""
    dataframe_cls = type(spark.range(0))
    max_partition_shares = []
    original_join = dataframe_cls.join

    def instrumented_join(left_df, right_df, on, how=None):
        join_keys = [on] if isinstance(on, str) else on
        if not isinstance(join_keys, list):
            join_keys = [name for name in left_df.columns if f"`{name}` <=>" in str(on)]
        partition_sizes = [
            size
            for _, size in left_df.groupBy(F.pmod(F.hash(*join_keys), F.lit(32)))
            .count()
            .collect()
        ]
        if sum(partition_sizes) > ROW_COUNT / 10:
            max_partition_shares.append(max(partition_sizes) / sum(partition_sizes))
        return original_join(left_df, right_df, on, how)

    monkeypatch.setattr(dataframe_cls, "join", instrumented_join)
    with settings(spark, LARGE_TABLE_CONF):
        yield max_partition_shares


@pytest.mark.parametrize("job", ["gate", "relations", "types", "cycles", "explosion"])
def test_largest_join_partition_has_under_20_percent_of_rows(spark, shares, job):
    master = MasterData(InMemoryTables(spark))
    items_df = create_staging_df(
        spark,
        "item_stage",
        tc_id=SKEWED,
        name="'bolt v' || id",
        engineering_type="if(id < 99, 'P', NULL)",
    )
    relations_df = create_staging_df(
        spark, "relation_stage", item_id=SKEWED, revision=UNIQUE, doc_id=SKEWED
    )
    boms_df = create_staging_df(
        spark, "bom_stage", parent_tc_id=UNIQUE, child_tc_id=SKEWED
    )
    {
        "gate": lambda: validate_items(items_df, master),
        "relations": lambda: find_orphaned_relations(
            relations_df, items_df, relations_df, master
        ),
        "types": lambda: predict_item_types(items_df),
        "cycles": lambda: structure.find_cycles(boms_df),
        "explosion": lambda: structure.explode_boms(boms_df, master),
    }[job]()
    assert shares and max(shares) < 0.2
