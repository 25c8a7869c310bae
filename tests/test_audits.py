"""Tests for key audits, record validation and quarantining."""

import pytest

from starloom.plans import audits, customers
from starloom.schemas import RECORD_KEY
from starloom.sources.extracts import Extracts
from starloom.storage.loads import Load
from tests.comparison import create_df, collect_sorted


def test_key_violations_warn_or_raise(spark, caplog):
    clean = {
        "clean": audits.KeyedSource(create_df(spark, [(1,), (2,)], "id bigint"), "id")
    }
    duplicated = {
        "repeated": audits.KeyedSource(
            create_df(spark, [(1,), (1,)], "id bigint"), "id"
        )
    }
    assert audits.audit_keys(clean, "stop").isEmpty()
    assert collect_sorted(audits.audit_keys(clean | duplicated, "warn")) == [
        ("repeated", 1, 2, 1, "copies")
    ]
    assert "repeated has 1 missing or repeated values of id" in caplog.text
    with pytest.raises(audits.KeyAuditError):
        audits.audit_keys(clean | duplicated, "stop")


def test_each_record_is_either_valid_or_quarantined(spark, warehouse, rough_dir):
    lines_df = Extracts(spark, rough_dir).read("order_lines")
    invalid_keys = collect_sorted(
        audits.validate_lines(warehouse, lines_df).select(*RECORD_KEY)
    )
    valid_keys = collect_sorted(warehouse.read(audits.VALID_LINES).select(*RECORD_KEY))
    assert sorted(invalid_keys + valid_keys) == collect_sorted(
        lines_df.select(*RECORD_KEY)
    )
    assert invalid_keys and valid_keys and set(invalid_keys).isdisjoint(valid_keys)


def test_customer_upserts_are_order_independent_and_idempotent(
    spark, warehouse, rough_dir
):
    extracts = Extracts(spark, rough_dir)
    sources = ("customer_updates", "customer_docs")
    for source in (*sources, sources[0]):
        customers.upsert_customers(warehouse, extracts.read(source), Load(source))
    expected_df = customers.customer_dimension_upsert(spark, rough_dir)
    assert collect_sorted(
        warehouse.read(customers.CURRENT_CUSTOMERS).select(*expected_df.columns)
    ) == collect_sorted(expected_df)
    null_key_count = sum(
        extracts.read(source).where("customer_id IS NULL").count() for source in sources
    )
    assert (
        warehouse.read(customers.CURRENT_CUSTOMERS.quarantine).count()
        == null_key_count
        > 0
    )
