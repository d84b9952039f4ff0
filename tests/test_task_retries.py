"""Every sink must produce the same output when its tasks fail mid-write and are retried."""

import pytest
from pyspark import TaskContext

from loadgate.files import TempLocation, Location
from tests.helpers import assert_same_rows, settings

ROW_COUNT = 6_000
EXPECTED_ROWS = [(number,) for number in range(ROW_COUNT)]


@pytest.fixture
def dying_once(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        yield spark.range(0, ROW_COUNT, 1, 2).mapInArrow(
            fail_first_attempt, "id bigint"
        )


@pytest.fixture
def folder(spark, tmp_path):
    return TempLocation(Location(spark, str(tmp_path)), "out")


def test_table_write_is_idempotent_on_task_retry(dying_once, warehouse):
    assert warehouse.replace("numbers", dying_once) == ROW_COUNT
    assert_same_rows(warehouse.read("numbers"), EXPECTED_ROWS)
