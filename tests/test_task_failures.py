"""Tests for jobs whose tasks fail partway through and are retried, as happens on executor loss."""

import pytest
from pyspark import TaskContext

from starloom.operators.ordering import add_row_numbers
from starloom.storage.buckets import BUCKET, IdRangeBuckets
from starloom.storage.loads import Load, append_once, merge_once
from starloom.storage.table import TableSpec
from tests.comparison import collect_sorted

ROW_COUNT = 400
ALL_IDS = [(i,) for i in range(ROW_COUNT)]


@pytest.fixture
def flaky_ids(spark, settings):
    """Return a DataFrame of IDs whose tasks each fail on the first attempt, after emitting partial output."""

    def fail_once(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 5 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("this task is lost on purpose")
            yield batch

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})
    return spark.range(ROW_COUNT, numPartitions=2).mapInArrow(fail_once, "id bigint")


def test_append_writes_each_row_exactly_once(warehouse, flaky_ids):
    table = warehouse.table(TableSpec("appended"))
    append_once(table, flaky_ids, Load("ids"))
    assert collect_sorted(table.read().select("id")) == ALL_IDS


def test_merge_writes_each_row_exactly_once(spark, warehouse, flaky_ids):
    table = warehouse.table(TableSpec("merged", partition=BUCKET))
    for load_number, batch_df in enumerate([spark.range(-1, 0), flaky_ids]):
        merge_once(
            table,
            batch_df,
            Load("ids", load_number),
            IdRangeBuckets("id"),
            lambda df: df,
        )
    assert collect_sorted(table.read().select("id")) == [(-1,), *ALL_IDS]


def test_row_numbers_have_no_gaps(flaky_ids):
    assert collect_sorted(add_row_numbers(flaky_ids, ["id"], "no", start=0)) == [
        (i, i) for i in range(ROW_COUNT)
    ]
