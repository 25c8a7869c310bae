"""End-to-end tests of the order warehouse CLI on raw files that arrive over several days."""

import json
import os
from pathlib import Path
from urllib.parse import urlparse

import pytest

from starloom import cli
from starloom.plans.audits import KeyAuditError
from starloom.plans.erasure import customer_erasure
from starloom.plans.silver import REJECTS, SILVER
from starloom.sources.files import stream_files
from starloom.storage.folders import make_unique_name
from starloom.storage.table import Table
from starloom.storage.warehouse import Warehouse
from starloom.streaming.bronze import BRONZE, RESCUED_VALUES, UNUSABLE_FILES
from starloom.streaming.order_warehouse import start_order_streams
from starloom.streaming.runner import running
from tests.comparison import connect, collect_sorted
from tests.conftest import scale_dir


class Site:
    """A test deployment with input folders and a warehouse, using synthetic customers and orders."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark = spark
        self.folder = folder
        self.database = make_unique_name("shop")
        self.product = (
            connect(scale_dir("sf0.001"))
            .sql("SELECT min(product_id) FROM products")
            .fetchall()[0][0]
        )
        self.write(
            "exports/addresses/all.csv",
            'id,a,b,city,state,code\n 07 ,"1, Quay",,Town,State,00123\n',
        )
        self.export_customers({1: "Ann"})
        (folder / "landing").mkdir()

    def write(self, name: str, text: str) -> Path:
        """Write a file atomically, as producers must, so a running stream never reads a partial file."""
        path = self.folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        staging_path = self.folder / "unfinished"
        staging_path.write_text(text)
        return staging_path.replace(path)

    def export_customers(self, names_by_id: dict[int, str]) -> None:
        customers = [
            {"CustomerID": key, "FirstName": name, "LastName": "Lee"}
            for key, name in names_by_id.items()
        ]
        self.write("exports/customers/all.json", json.dumps(customers))

    def land(self, name: str, *orders: tuple[int, int], **overrides) -> Path:
        """Write a landing file with one order line per (customer ID, month) pair."""
        common_fields = {
            "ProductID": self.product,
            "ShipToAddressID": 7,
            "BillToAddressID": 7,
            **overrides,
        }
        date_fields = ("OrderDate", "DueDate", "ShipDate")
        lines = [
            {
                "CustomerID": customer_id,
                **dict.fromkeys(date_fields, f"2024-{month:02}-28T23:59:59"),
                **common_fields,
            }
            for customer_id, month in orders
        ]
        return self.write(f"landing/{name}.json", json.dumps(lines, indent=2))

    def run(self, command: str, *options: str) -> list[tuple]:
        output_path = str(self.folder / make_unique_name("result"))
        cli.main(
            ["--output", output_path, command, "--database", self.database, *options]
        )
        return collect_sorted(self.spark.read.parquet(output_path))

    def load(self, *options: str) -> list[tuple]:
        folder_args = [
            f"--{name}={self.folder / name}"
            for name in ("landing", "exports", "location")
        ]
        gold_rows = self.run(
            "orders", *folder_args, "--extracts", scale_dir("sf0.001"), *options
        )
        return [row[2:] for row in gold_rows]

    def table(self, spec) -> Table:
        return Warehouse.open(self.spark, self.database).table(spec)


@pytest.fixture
def site(spark, tmp_path) -> Site:
    return Site(spark, tmp_path)


def test_each_run_ingests_only_new_files(site):
    assert site.load() == []
    site.land("monday", (1, 1), (1, 1), (1, 2))
    assert site.load() == site.load() == [("Ann", "February", 1), ("Ann", "January", 2)]
    assert site.table(BRONZE).read().count() == 3
    os.utime(site.land("found in an archive", (1, 1)), (86400, 86400))
    assert site.load() == [("Ann", "February", 1), ("Ann", "January", 3)]
    assert site.table(BRONZE).read().count() == 4

    assert site.run("compact") == [(202401, 2, 1), (202402, 1, 1)]
    row_counts = {row[0]: row[4] for row in site.run("inventory")}
    assert (
        row_counts["orders_bronze"],
        row_counts["fact_orders_silver"],
        row_counts["dim_address"],
    ) == (4, 4, 1)
    assert site.load("--fresh") == [("Ann", "February", 1), ("Ann", "January", 3)]


def test_long_running_streams_and_one_off_runs_share_checkpoints(site):
    site.land("monday", (1, 1))
    site.load()
    landing_df = stream_files(site.spark, str(site.folder / "landing"))
    streams = start_order_streams(
        Warehouse.open(site.spark, site.database), landing_df, "100 milliseconds"
    )
    with running(*streams):
        site.land("tuesday", (1, 1))
        for stream in streams:
            stream.processAllAvailable()
    assert site.run("sql", "SELECT count(*) AS rows FROM fact_orders_silver") == [(2,)]
    assert site.load() == [("Ann", "January", 2)]


def test_rejects_are_quarantined_and_replayed_exactly_once(site, monkeypatch):
    site.land("monday", (1, 1), (2, 1), (3, 1), OrderQty="two")
    site.write("landing/cut short.json", '[{"CustomerID": 1}, {"Cust')
    assert site.load("--keep-losses") == [("Ann", "January", 1)]
    assert collect_sorted(site.table(UNUSABLE_FILES).read().select("problem")) == [
        ("broken",)
    ]
    assert (
        collect_sorted(
            site.table(RESCUED_VALUES).read().select("field_name", "raw_value")
        )
        == [("OrderQty", "two")] * 3
    )

    site.export_customers({1: "Ann", 2: "Bo"})
    site.load("--keep-losses")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "rewrite", lambda *args, **kwargs: 1 / 0)
        site.run("replay")
    assert site.run("replay") == [(2024, "January", 1, None)]
    assert site.run("replay") == []
    assert site.load() == [("Ann", "January", 1), ("Bo", "January", 1)]
    unresolved_df = site.table(REJECTS).read().selectExpr("inline(failures)")
    assert collect_sorted(unresolved_df) == [("customer", "no_match", "3")]


def test_extending_calendar_recovers_lines_with_out_of_range_ship_dates(site):
    site.load("--keep-losses")
    site.land("new year", (1, 12), ShipDate="2025-01-02T08:00:00")
    assert site.load() == []
    assert [len(site.run("calendar")) for _ in range(2)] == [365, 0]
    assert site.run("replay") == [(2024, "December", 1, None)]


def test_key_audit_aborts_load_before_duplicate_keys_fan_out(site):
    site.land("monday", (1, 1))
    site.write("exports/customers/again.json", '[{"CustomerID": 1}]')
    with pytest.raises(KeyAuditError, match="dim_customer"):
        site.load("--audit-keys", "stop")
    site.write("exports/customers/again.json", "[]")
    assert site.load("--audit-keys", "stop") == [("Ann", "January", 1)]


def test_backfill_overwrites_only_requested_months(site):
    site.land("monday", (1, 1), (1, 2), (2, 2))
    site.load("--keep-losses")
    january_files = [
        file for file in site.table(SILVER).read().inputFiles() if "=202401" in file
    ]
    site.export_customers({1: "Anne", 2: "Bo"})
    site.load("--keep-losses")
    for _ in range(2):
        site.run("backfill", "--first", "2024-02", "--last", "2024-03")
    assert set(january_files) < set(site.table(SILVER).read().inputFiles())
    assert site.run("replay") == []

    site.land("tuesday", (2, 2))
    assert site.load() == [
        ("Ann", "January", 1),
        ("Anne", "February", 1),
        ("Bo", "February", 2),
    ]


def test_bronze_evolves_schema_and_compacts_without_duplicating_silver_rows(site):
    for day, extra_fields in [("monday", {}), ("tuesday", {"GiftWrap": "red"})]:
        site.land(day, (1, 1), **extra_fields)
        site.load()
    assert site.run("compact", "--layer", "bronze") == [(0, 2, 1)]
    site.land("wednesday", (1, 1), GiftWrap=True)
    assert site.load() == [("Ann", "January", 3)]
    assert site.run("sql", "SELECT string(added_gift_wrap) FROM order_intake") == [
        (None,),
        ("red",),
        ("true",),
    ]
    assert site.run("find", "customers", "--filter", '{"FirstName": "Bo"}') == []


def test_interrupted_erasure_loses_no_rows_and_can_be_retried(
    site, monkeypatch, capsys
):
    site.export_customers({1: "Ann", 2: "Bo"})
    site.land("monday", (1, 1), (1, 2), (2, 2), (2, 3))
    site.load("--keep-losses")
    site.spark.range(1, 2).toDF("customer_id").write.parquet(
        request_path := str(site.folder / "request")
    )
    erase_args = ["erase", "--database", site.database, request_path]
    outcomes = iter([1, 0])
    real_alter = Table.alter

    def fail_on_second_partition_swap(table: Table, clause: str) -> None:
        if "order_period" in clause and not next(outcomes):
            raise InterruptedError
        real_alter(table, clause)

    def collect_silver_rows() -> list[tuple]:
        return collect_sorted(
            site.table(SILVER).read().select("first_name", "ship_to_city")
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "alter", fail_on_second_partition_swap)
        cli.main(erase_args)
    assert collect_silver_rows() == [("Ann", "Town")] * 2 + [("Bo", "Town")] * 2
    cli.main(erase_args)
    assert collect_silver_rows() == [(None, None)] * 2 + [("Bo", "Town")] * 2
    assert site.run("sql", "SELECT customer_id FROM orders_bronze") == [
        (None,),
        (None,),
        (2,),
        (2,),
    ]
    assert site.run("sql", "SELECT customer_id FROM dim_customer") == [(2,)]
    assert "order_period=202401" in capsys.readouterr().out


def test_erasure_leaves_no_stale_files_from_its_own_run(spark, rough_dir):
    silver_df = customer_erasure(spark, rough_dir)
    tables_dir = Path(urlparse(silver_df.inputFiles()[0]).path).parents[3]
    ids_by_table = {}
    for table_dir in tables_dir.iterdir():
        on_disk_df = spark.read.parquet(str(table_dir), recursiveFileLookup=True)
        ids_by_table[table_dir.name] = {
            key for (key,) in on_disk_df.select("customer_id").collect()
        }
    erased_ids = {
        key
        for (key,) in connect(rough_dir)
        .sql("SELECT customer_id FROM customer_docs")
        .fetchall()
    }
    erased_ids -= ids_by_table["dim_customer"]
    assert (
        erased_ids
        and len(ids_by_table) == 3
        and not any(erased_ids & ids for ids in ids_by_table.values())
    )
