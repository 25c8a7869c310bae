"""Tests for warehouses, tables and loads, with a focus on crash recovery."""

import shutil
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from starloom.plans.bronze_archive import BRONZE_ARCHIVE, archive_lines, compact_archive
from starloom.session import run_concurrently
from starloom.sources.extracts import Extracts
from starloom.storage import folders
from starloom.storage.buckets import BUCKET, IdRangeBuckets
from starloom.storage.compaction import compact
from starloom.storage.inventory import inventory, find_orphaned_folders
from starloom.storage.loads import LOAD_ID, Load, append_once, merge_once
from starloom.storage.table import Table, TableSpec
from starloom.storage.warehouse import Warehouse
from tests.comparison import create_df, sort_rows, collect_sorted

UNPARTITIONED_SPEC = TableSpec("plain", "It's a test table")
PARTITIONED_SPEC = TableSpec("by_part", partition="part")
BUCKETED_SPEC = TableSpec("bucketed", partition=BUCKET)
MAX_ID = 2**63 - 1
FULL_RANGE_IDS = (-(2**63), -1, None, 1, 10, 100, MAX_ID)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping(method: str, when):
    """Inject and expect a crash on the first call to a ``Table`` method whose argument satisfies ``when``."""
    original = getattr(Table, method)

    def crash_on_match(table, argument):
        if when(argument):
            raise SimulatedCrash
        return original(table, argument)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, method, crash_on_match)
        yield


def match_second_set_location():
    should_crash = iter([False, True])
    return lambda clause: "SET LOCATION" in clause and next(should_crash)


def parts(spark, *rows):
    return create_df(spark, list(rows), "id int, part int")


def local(location: str) -> Path:
    return Path(urlparse(location).path)


def test_insert_mode_overwrites_and_update_mode_appends_by_name(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    table.write(parts(spark, (0, 0)), "insert")
    table.write(parts(spark, (1, 2)), "insert")
    table.write(parts(spark, (1, 2), (3, None)).select("part", "id"), "update")
    with pytest.raises(ValueError, match="unknown write mode"):
        table.write(parts(spark), "upsert")
    with pytest.raises(ValueError, match="lack"):
        table.write(parts(spark, (5, 6)).toDF("id", "other"), "update")
    with pytest.raises(AnalysisException):
        table.write(parts(spark, (5, 6)).withColumn("other", F.lit(7)), "update")
    assert collect_sorted(table.read()) == [(1, 2), (1, 2), (3, None)]


@pytest.mark.parametrize(
    "spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_replace_supports_self_overwrite_and_schema_change(spark, warehouse, spec):
    stored_df = warehouse.replace(spec, parts(spark, (1, 1), (2, 2)))
    stored_df = warehouse.replace(spec, stored_df.where("id = 2"))
    assert collect_sorted(
        warehouse.replace(spec, stored_df.select(F.lit("new").alias("note"), "part"))
    ) == [("new", 2)]


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    stored_df = warehouse.replace(UNPARTITIONED_SPEC, parts(spark, (1, 1), (2, 0)))
    with pytest.raises(PySparkException):
        warehouse.replace(
            UNPARTITIONED_SPEC, stored_df.withColumn("id", F.col("id") % F.col("part"))
        )
    assert collect_sorted(warehouse.read(UNPARTITIONED_SPEC)) == [(1, 1), (2, 0)]


def test_create_from_view_is_noop_if_table_exists(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    for row in [(1, 1), (2, 2)]:
        parts(spark, row).createOrReplaceTempView("copied")
        table.create_from_view("copied")
    assert collect_sorted(table.read()) == [(1, 1)]
    assert table.details()[
        "Comment"
    ] == UNPARTITIONED_SPEC.comment and table.location().startswith(warehouse.folder)


def test_insert_validates_before_writing(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    df = parts(spark, (1, 2))
    with pytest.raises(ValueError, match="no such table"):
        table.insert(["1.1", "a b"], df)
    table.create("`a b` int, `1.1` int, unused string")
    with pytest.raises(ValueError, match="3 columns named, 2 selected"):
        table.insert(["1.1", "a b", "unused"], df)
    table.insert(["1.1", "a b"], df)
    assert collect_sorted(table.read()) == [(2, 1, None)]


def test_rewrite_preserves_files_in_other_partitions(spark, warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    untouched_files = [
        file
        for file in table.replace(parts(spark, (1, 1), (2, 2), (3, 3))).inputFiles()
        if "part=1" in file
    ]
    table.rewrite(parts(spark, (20, 2), (40, 4)), clear=[2, 3, 5])
    assert collect_sorted(table.read()) == [(1, 1), (20, 2), (40, 4)]
    assert set(untouched_files) < set(table.read().inputFiles())


def test_append_to_cleared_partition_does_not_restore_deleted_rows(spark, warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    table.append(parts(spark, (1, 1)))
    table.rewrite(parts(spark), clear=[1])
    table.append(parts(spark, (2, 1)))
    assert collect_sorted(table.read()) == [(2, 1)]


def test_append_ignores_task_output_from_killed_job(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    table.append(parts(spark, (1, 1)).coalesce(1))
    stale_task_dir = (
        local(table.location()) / "_temporary" / "0" / "task_0_0000_m_000000"
    )
    stale_task_dir.mkdir(parents=True)
    shutil.copy(
        local(table.read().inputFiles()[0]), stale_task_dir / "part-killed.parquet"
    )
    table.append(parts(spark, (2, 2)))
    assert collect_sorted(table.read()) == [(1, 1), (2, 2)]


@pytest.mark.parametrize(
    "spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC], ids=lambda spec: spec.name
)
@pytest.mark.parametrize(
    "method, when",
    [
        ("append", lambda df: True),
        ("set_notes", lambda notes: "applied hourly" in notes),
    ],
    ids=["before writing", "after writing"],
)
def test_append_once_is_idempotent_after_crash(spark, warehouse, spec, method, when):
    table = warehouse.table(spec)
    second_batch_df = parts(spark, (2, 1), (3, 2))
    append_once(table, parts(spark, (1, 1)), Load("hourly", 0))
    with stopping(method, when):
        append_once(table, second_batch_df, Load("hourly", 1))
    for _ in range(2):
        append_once(
            Warehouse.open(spark, warehouse.name).table(spec),
            second_batch_df,
            Load("hourly", 1),
        )
    assert collect_sorted(table.read().drop(LOAD_ID)) == [(1, 1), (2, 1), (3, 2)]


def test_append_once_recovers_from_crash_before_partition_registration(
    spark, warehouse
):
    table = warehouse.table(PARTITIONED_SPEC)
    append_once(table, parts(spark, (0, 1)), Load("feed", 0))
    table.rewrite(Load("repair").mark(parts(spark, (1, 1))))
    with stopping("set_notes", lambda notes: "applied feed" in notes):
        append_once(table, parts(spark, (2, 2)), Load("feed", 1))
    table.alter("DROP PARTITION (part = 2)")
    append_once(table, parts(spark, (2, 2)), Load("feed", 1))
    assert collect_sorted(table.read().drop(LOAD_ID)) == [(1, 1), (2, 2)]


def merge_counts(table, load_number, *ids):
    counts = create_df(
        table.spark, [(key, 1) for key in ids], "id bigint, count bigint"
    )
    merge_once(
        table,
        counts,
        Load("counts", load_number),
        IdRangeBuckets("id", bucket_rows=2),
        summed,
    )


def summed(counts):
    return counts.groupBy("id").agg(F.sum("count").alias("count"))


@pytest.mark.parametrize("first, step", [(10**8, 1), (10**12, 1), (-(10**18), 10**13)])
def test_small_merge_of_recent_ids_rewrites_few_rows_for_any_id_range(
    spark, warehouse, first, step
):
    table = warehouse.table(BUCKETED_SPEC)
    input_row_counts = []

    def combine_spy(df):
        input_row_counts.append(df.count())
        return summed(df).withColumn("count", F.col("count").cast("bigint"))

    def merge_range(load_number, start, end):
        counts = spark.range(first + start * step, first + end * step, step).withColumn(
            "count", F.lit(1)
        )
        merge_once(
            table,
            counts,
            Load("counts", load_number),
            IdRangeBuckets("id"),
            combine_spy,
        )
        return set(table.read().inputFiles())

    old_files = merge_range(0, 0, 200_000)
    new_files = merge_range(1, 199_950, 200_050) - old_files
    assert len(old_files) > 10 and spark.read.parquet(*new_files).count() < 20_000
    assert input_row_counts == [200_000, 150]
    assert collect_sorted(table.read().groupBy("count").agg(F.count("*"))) == [
        (1, 200_000),
        (2, 50),
    ]


def test_buckets_split_as_they_fill(warehouse):
    table = warehouse.table(BUCKETED_SPEC)
    for load_number in range(3):
        merge_counts(table, load_number, *range(load_number * 8, load_number * 8 + 8))
    sizes = [
        size
        for _, size in collect_sorted(table.read().groupBy(BUCKET).agg(F.count("*")))
    ]
    assert sum(sizes) == 24 and max(sizes) <= 4


def test_merge_rewrites_only_affected_buckets(warehouse):
    table = warehouse.table(BUCKETED_SPEC)
    merge_counts(table, 0, *FULL_RANGE_IDS)
    last_bucket = max(map(int, table.partitions()))
    original_location = table.location(last_bucket)
    merge_counts(table, 1, 1, 2)
    merge_counts(table, 1, 1, 2)
    merge_counts(table, 2)
    assert dict(collect_sorted(table.read().drop(BUCKET))) == dict.fromkeys(
        FULL_RANGE_IDS, 1
    ) | {1: 2, 2: 1}
    assert (
        table.read().count() == 8 and table.location(last_bucket) == original_location
    )


def test_merge_is_atomic_and_idempotent_after_crash_between_buckets(spark, warehouse):
    table = warehouse.table(BUCKETED_SPEC)
    incoming_ids = [*FULL_RANGE_IDS, *range(200, 210)]
    merge_counts(table, 0, *FULL_RANGE_IDS)
    original_rows = collect_sorted(table.read())
    with stopping("alter", match_second_set_location()):
        merge_counts(table, 1, *incoming_ids)
    assert collect_sorted(table.read()) == original_rows and collect_sorted(
        table.snapshot()
    ) == [row[:2] for row in original_rows]
    merge_counts(
        Warehouse.open(spark, warehouse.name).table(BUCKETED_SPEC), 1, *incoming_ids
    )
    assert collect_sorted(table.read().drop(BUCKET)) == sort_rows(
        (key, 1 + (key in FULL_RANGE_IDS)) for key in incoming_ids
    )


def test_archive_compacts_to_one_file_per_month(spark, warehouse, rough_dir):
    lines_df = (
        Extracts(spark, rough_dir).read("order_lines").where("month(arrived_at) = 3")
    )
    for _ in range(2):
        archive_lines(warehouse, lines_df)
    monthly_stats = compact_archive(warehouse).collect()
    assert monthly_stats and all(
        stats.files_before > stats.files_after == 1 for stats in monthly_stats
    )
    assert sum(stats.row_count for stats in monthly_stats) == 2 * lines_df.count()
    assert (
        warehouse.read(BRONZE_ARCHIVE)
        .select(*lines_df.columns)
        .exceptAll(lines_df.union(lines_df))
        .isEmpty()
    )


def test_scratch_scope_cleans_up_only_its_own_data(spark, warehouse):
    def write_scratch_file():
        return local(folders.materialize(parts(spark, (1, 1)), "rows").inputFiles()[0])

    unscoped_path = write_scratch_file()
    with folders.scratch_scope():
        scratch_warehouse = Warehouse.scratch(spark, "scoped")
        scratch_warehouse.replace(UNPARTITIONED_SPEC, parts(spark, (1, 1)))
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
            local(scratch_warehouse.folder),
        ]
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)
    assert Warehouse.exists(spark, warehouse.name) and not Warehouse.exists(
        spark, scratch_warehouse.name
    )


def test_compaction_preserves_rows_even_after_crash(spark, warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    for _ in range(3):
        table.append(parts(spark, (1, 1), (2, 2)))
    table.append(parts(spark, (3, 3)))
    original_rows = collect_sorted(table.read())
    assert collect_sorted(compact(table, target_bytes=1)) == [
        (1, 3, 3),
        (2, 3, 3),
        (3, 1, 1),
    ]
    with stopping("alter", match_second_set_location()):
        compact(table)
    assert collect_sorted(table.read()) == original_rows
    assert collect_sorted(compact(table).drop("files_before")) == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert collect_sorted(table.read()) == original_rows


def test_cleanup_deletes_only_folders_created_in_same_run(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(folders, "READER_GRACE_SECONDS", 0)
    later_run = Warehouse.open(spark, warehouse.name)
    version_dirs = []
    for run in (warehouse, later_run, later_run):
        run.replace(UNPARTITIONED_SPEC, parts(spark, (1, 1)))
        version_dirs.append(local(run.table(UNPARTITIONED_SPEC).location()))
    assert [version_dir.exists() for version_dir in version_dirs] == [True, False, True]


def test_find_orphaned_folders_returns_exactly_the_unreferenced_folders(
    spark, tmp_path
):
    warehouse = Warehouse.create(spark, "with_leftovers", str(tmp_path / "odd name é"))
    unpartitioned = warehouse.table(UNPARTITIONED_SPEC)
    partitioned = warehouse.table(PARTITIONED_SPEC)
    for table in (unpartitioned, partitioned):
        table.append(parts(spark, (1, 1), (2, 2)))
    warehouse.create_view("a_view", f"SELECT * FROM {unpartitioned.name}")
    snapshot_df = partitioned.snapshot()
    old_folders = [partitioned.location(2), unpartitioned.location()]
    assert find_orphaned_folders(warehouse) == []

    for table in (unpartitioned, partitioned):
        table.rewrite(parts(spark, (3, 2)))
        table.append(parts(spark, (4, 2)))
    assert find_orphaned_folders(Warehouse.open(spark, warehouse.name)) == old_folders
    assert collect_sorted(snapshot_df) == [(1,), (2,)]
    assert collect_sorted(partitioned.read()) == [(1, 1), (3, 2), (4, 2)]


def test_recreating_warehouse_drops_tables_but_keeps_data_files(spark, tmp_path):
    old_warehouse = Warehouse.create(
        spark, "recreated", str(tmp_path), "First", {"purpose": "test"}
    )
    files = old_warehouse.replace(UNPARTITIONED_SPEC, parts(spark, (1, 1))).inputFiles()
    new_warehouse = Warehouse.create(spark, "recreated", str(tmp_path), "Second")
    assert (
        new_warehouse.table_names() == []
        and spark.catalog.getDatabase("recreated").description == "Second"
    )
    assert all(local(file).exists() for file in files)
    with pytest.raises(LookupError, match="plain"):
        new_warehouse.require(UNPARTITIONED_SPEC)


def test_database_with_managed_tables_is_not_dropped(spark, tmp_path):
    spark.sql(f"CREATE DATABASE foreign_data LOCATION '{tmp_path}'")
    parts(spark, (1, 1)).write.saveAsTable("foreign_data.managed")
    with pytest.raises(ValueError, match="would delete"):
        Warehouse.create(spark, "foreign_data", str(tmp_path))
    assert spark.table("foreign_data.managed").count() == 1


def test_inventory_lists_only_warehouse_tables(spark, warehouse):
    assert inventory(warehouse).isEmpty()
    warehouse.replace(
        UNPARTITIONED_SPEC, parts(spark, (1, 1), (1, 1))
    ).createOrReplaceTempView("not_listed")
    metadata = (
        2,
        UNPARTITIONED_SPEC.comment,
        warehouse.table(UNPARTITIONED_SPEC).location(),
    )
    assert collect_sorted(inventory(warehouse)) == [
        ("plain", "id", 1, "int", *metadata),
        ("plain", "part", 2, "int", *metadata),
    ]


def test_sql_resolves_unqualified_tables_in_current_warehouse(spark, warehouse):
    warehouse.replace(UNPARTITIONED_SPEC, parts(spark, (1, 1)))
    session = spark.newSession()
    Warehouse.open(session, warehouse.name).use()
    assert collect_sorted(session.sql("SELECT * FROM plain")) == [(1, 1)]


def test_scratch_files_use_configured_checkpoint_dir(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": tmp_path,
        }
    )
    files = folders.materialize(parts(spark, (1, 1)), "rows").inputFiles()
    assert files and all(local(file).is_relative_to(tmp_path) for file in files)
