"""A warehouse: one catalog database, plus its table files and streaming checkpoints.

Each time a warehouse is created it gets a new folder under the given location::

    <location>/<name>_<id>/catalog       the database location, which stays empty
    <location>/<name>_<id>/tables/...    external tables
    <location>/<name>_<id>/checkpoints/...

Dropping the database therefore deletes no data, and a recreated warehouse never reuses the previous
one's files or checkpoints.
"""

from collections.abc import Mapping
from typing import Self
from urllib.parse import unquote as percent_decode

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.sql import string_literal, quote
from starloom.storage import folders
from starloom.storage.table import Table, TableSpec

_CATALOG_FOLDER = "catalog"


class Warehouse:
    """A database in the session's catalog. Use ``create``, ``open`` or ``scratch`` to get one."""

    def __init__(self, spark: SparkSession, name: str, folder: str) -> None:
        self.spark = spark
        self.name = name
        self.folder = folder
        self._tables: dict[TableSpec, Table] = {}

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        location: str,
        comment: str = "",
        properties: Mapping[str, str] | None = None,
    ) -> Self:
        """Create an empty warehouse, first dropping any database of the same name and its tables."""
        drop_database(spark, name)
        folder = (
            f"{folders.qualify_path(spark, location)}/{folders.make_unique_name(name)}"
        )
        db_properties = {"loader": "starloom", **(properties or {})}
        properties_sql = ", ".join(
            f"{string_literal(key)} = {string_literal(value)}"
            for key, value in db_properties.items()
        )
        spark.sql(
            f"CREATE DATABASE {quote(name)} COMMENT {string_literal(comment)} "
            f"LOCATION {string_literal(f'{folder}/{_CATALOG_FOLDER}')} WITH DBPROPERTIES ({properties_sql})"
        )
        return cls(spark, name, folder)

    @staticmethod
    def exists(spark: SparkSession, name: str) -> bool:
        """Return whether the database exists in the catalog."""
        return spark.catalog.databaseExists(quote(name))

    @classmethod
    def open(cls, spark: SparkSession, name: str) -> Self:
        """Open an existing warehouse, keeping its tables and checkpoints."""
        folder, _, last_segment = _get_database_location(spark, name).rpartition("/")
        if last_segment != _CATALOG_FOLDER:
            raise ValueError(f"database {name} wasn't created as a warehouse")
        return cls(spark, name, folder)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Self:
        """Create a uniquely named warehouse for a single run in the shared scratch folder."""
        return cls.create(
            spark, *allocate_scratch_warehouse(spark, label), "Scratch warehouse"
        )

    def table(self, spec: TableSpec) -> Table:
        """Return the handle for a table, which may not exist yet."""
        handle = Table(
            self.spark,
            self.qualify(spec.name),
            f"{self.folder}/tables/{spec.name}",
            spec,
        )
        return self._tables.setdefault(spec, handle)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current contents of a table."""
        return self.table(spec).read()

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored rows."""
        return self.table(spec).replace(df)

    def require(self, *specs: TableSpec) -> None:
        """Raise ``LookupError`` if any of the given tables is missing."""
        if missing := [spec.name for spec in specs if not self.table(spec).exists()]:
            raise LookupError(
                f"warehouse {self.name} lacks tables: {', '.join(missing)}"
            )

    def table_names(self) -> list[str]:
        """List the tables and views in this database, excluding temporary views."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {quote(self.name)}").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a view in this database from ``query``."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualify(name)} AS {query}")

    def use(self) -> None:
        """Set this as the session's current database so SQL can use unqualified table names."""
        self.spark.catalog.setCurrentDatabase(quote(self.name))

    def qualify(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{quote(self.name)}.{quote(name)}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the given stream."""
        return f"{self.folder}/checkpoints/{stream_name}"


def allocate_scratch_warehouse(spark: SparkSession, label: str) -> tuple[str, str]:
    """Return a name and location for a warehouse that is cleaned up when the current ``scratch_scope`` exits."""
    name = folders.make_unique_name(label)
    location = folders.new_scratch_folder(spark, "warehouse")
    folders.register_cleanup(lambda: drop_database(spark, name))
    return name, location


def drop_database(spark: SparkSession, name: str) -> None:
    """Drop a database and its tables from the catalog, if it exists. No data files are deleted.

    Raises ``ValueError`` if the database location contains files, because Spark would delete them.
    A warehouse never stores files there.
    """
    if not Warehouse.exists(spark, name):
        return
    location = _get_database_location(spark, name)
    if not folders.is_empty(spark, location):
        raise ValueError(
            f"dropping database {name} would delete the files in {location}; drop it yourself"
        )
    spark.sql(f"DROP DATABASE {quote(name)} CASCADE")


def _get_database_location(spark: SparkSession, name: str) -> str:
    return percent_decode(spark.catalog.getDatabase(quote(name)).locationUri)
