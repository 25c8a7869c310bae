"""Tests for CLI commands outside the order warehouse, and for query documentation."""

from pathlib import Path

import pytest

from starloom import cli
from starloom.plans import gold_sql, patients_sql
from starloom.storage.table import TableSpec
from tests.comparison import assert_matches_sql, collect_sorted

README = Path(__file__).parents[1] / "README.md"


def test_query_writes_full_result(spark, rough_dir, tmp_path):
    cli.main(
        ["--output", str(tmp_path / "gold"), "query", "gold_product_count", rough_dir]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "gold")), gold_sql.PRODUCT_COUNT, rough_dir
    )


def test_patient_warehouse_rebuild_is_idempotent(spark, rough_dir, tmp_path):
    for run in ("first", "second"):
        options = [
            "--database",
            "clinic",
            "--location",
            str(tmp_path),
            "--extracts",
            rough_dir,
        ]
        cli.main(["--output", str(tmp_path / run), "patients", *options])
    assert_matches_sql(
        spark.table("clinic.patient_facts"), patients_sql.PATIENT_FACTS, rough_dir
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "second")),
        patients_sql.FACTS_SUMMARY,
        rough_dir,
    )


def test_publish_writes_table_to_configured_database(
    spark, warehouse, settings, tmp_path
):
    settings(
        {
            "spark.starloom.jdbc.warehouse.url": f"jdbc:derby:{tmp_path}/target;create=true"
        }
    )
    warehouse.replace(TableSpec("numbers"), spark.range(3))
    cli.main(
        [
            "--output",
            str(tmp_path / "read"),
            "publish",
            "--database",
            warehouse.name,
            "--table",
            "numbers",
        ]
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "read"))) == [
        (0,),
        (1,),
        (2,),
    ]


def test_load_requires_relational_source(spark, tmp_path):
    with pytest.raises(SystemExit, match="no relational source"):
        cli.main(["patients", "--database", "clinic", "--location", str(tmp_path)])


def test_prints_result_without_output_option(spark, tmp_path, capsys):
    (tmp_path / "one.csv").write_text("1")
    cli.main(["manifest", str(tmp_path)])
    assert "one.csv" in capsys.readouterr().out


def test_help_and_readme_describe_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    readme_text = README.read_text()
    assert [
        name
        for name in cli.discover_queries()
        if name not in help_text or f"`{name}`" not in readme_text
    ] == []
