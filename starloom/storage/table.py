"""An external catalog table in a warehouse, updated without overwriting files in place.

New data is staged in a new folder, and ``ALTER TABLE ... SET LOCATION`` points the catalog to it
once the write completes. An interrupted job therefore leaves the previous data readable, and a table
can be rewritten from itself. Each table supports one writer at a time; any Spark session can read it.
"""

import json
import secrets
from collections.abc import Collection, Iterable, Mapping, Sequence, Set
from functools import partial, reduce
from itertools import dropwhile
from posixpath import basename
from typing import Any, NamedTuple
from urllib.parse import quote as percent_encode
from urllib.parse import unquote as percent_decode

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.sql import string_literal, quote, quoted, escape_braces
from starloom.session import run_concurrently
from starloom.storage import folders

_PROPERTY_PREFIX = "starloom.note."
_PENDING_SWAP_KEY = "switching"
_LAST_SWAP_KEY = "switched"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableSpec(NamedTuple):
    """A table's name and storage layout, independent of any warehouse."""

    name: str
    comment: str = ""
    partition: str | None = None
    file_format: str = "parquet"

    @property
    def quarantine(self) -> "TableSpec":
        """The spec of the quarantine table that holds this table's rejected rows."""
        return TableSpec(f"{self.name}_quarantine", f"Rows kept out of {self.name}")


class _LocationSwap(NamedTuple):
    """A swap to ``folder``, with each affected partition's previous location (if any) and the metadata to commit."""

    folder: str
    earlier: dict[str, str | None]
    notes: dict[str, Any]


class Table:
    """A handle to a table that may not exist yet. Get one from ``Warehouse.table``.

    No method triggers a shuffle: each task writes the rows it already holds.
    """

    def __init__(
        self, spark: SparkSession, name: str, folder: str, spec: TableSpec
    ) -> None:
        self.spark = spark
        self.name = name
        self.partition = spec.partition
        self._spec = spec
        self._folder = folder
        self._folders = folders.FolderManager(spark, folder)

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table. Returns the previous version until a rewrite has swapped all its partitions."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        if not (swap := self._pending_switch()):
            return df
        partition_col = F.col(quote(self.partition))
        partition_type = df.schema[self.partition].dataType
        unaffected_df = df.where(
            ~F.coalesce(partition_col.cast("string"), F.lit(_NULL_PARTITION)).isin(
                list(swap.earlier)
            )
        )
        previous_dfs = (
            self._read_folders(df, [folder]).withColumn(
                self.partition, _partition_literal(value).cast(partition_type)
            )
            for value, folder in swap.earlier.items()
            if folder
        )
        return reduce(DataFrame.unionByName, previous_dfs, unaffected_df)

    def snapshot(self) -> DataFrame:
        """Read a snapshot of the current files, unaffected by later writes. Omits the partition column."""
        df = self.spark.table(self.name)
        if not self.partition:
            return self._read_folders(df, [self.location()])
        # Retry if the metadata changes, since a rewrite may have committed during the location lookup.
        metadata, locations = None, {}
        while metadata != (metadata := self.notes()):
            locations = self._locations(self.partitions())
        if pending_swap := metadata.get(_PENDING_SWAP_KEY):
            locations |= _LocationSwap(*pending_swap).earlier
        return self._read_folders(
            df, [folder for folder in locations.values() if folder]
        )

    def partitions(self) -> set[str]:
        """Return the partition values registered in the catalog, as strings."""
        if not self.partition:
            return set()
        return {
            _parse_partition_value(row.partition)
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def details(self, partition: object = None) -> dict[str, str]:
        """Return the detailed section of ``DESCRIBE EXTENDED`` for the table or one partition."""
        partition_clause = (
            "" if partition is None else self._partition_clause(str(partition))
        )
        describe_rows = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} {partition_clause}"
        ).collect()
        detail_rows = list(
            dropwhile(
                lambda row: not row.col_name.startswith("# Detailed"), describe_rows
            )
        )
        return {row.col_name: row.data_type for row in reversed(detail_rows)}

    def location(self, partition: object = None) -> str:
        """Return the catalog location of the table or one partition."""
        return self.details(partition)["Location"]

    def unused_folders(self) -> list[str]:
        """List folders the catalog doesn't reference (old versions, incomplete writes); empty during a pending swap."""

        def to_relative_path(location: str) -> str:
            # The catalog may format the file system URI differently, so compare only relative paths.
            return location.rpartition(f"/{self._spec.name}/")[2]

        if self.notes().get(_PENDING_SWAP_KEY):
            return []
        used_paths = {
            to_relative_path(self.location(partition))
            for partition in (None, *self.partitions())
        }
        partly_used = {
            location.partition("/")[0] for location in used_paths if "/" in location
        }
        unused_paths = []
        for version in folders.list_subfolders(self.spark, self._folder):
            candidates = (
                folders.list_subfolders(self.spark, version)
                if to_relative_path(version) in partly_used
                else [version]
            )
            unused_paths += [
                folder
                for folder in candidates
                if to_relative_path(folder) not in used_paths
            ]
        return sorted(unused_paths)

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            self._register(schema, self._folders.new())

    def create_from_view(self, view: str) -> None:
        """Create the table as a copy of ``view``. An existing table is left unchanged."""
        storage_clause = self._storage_clause(self._folders.new())
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} {storage_clause} AS SELECT * FROM {quote(view)}"
        )

    def write(self, rows: DataFrame, mode: str) -> None:
        """Write using a loader mode: 'insert' overwrites the table, 'update' appends."""
        writers = {"insert": self.replace, "update": self.append}
        if mode not in writers:
            raise ValueError(
                f"unknown write mode {mode!r}; expected 'insert' or 'update'"
            )
        writers[mode](rows)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema with ``rows`` and return the stored rows."""
        if not self.exists():
            self._register(rows.schema, self._write_aside(rows))
        elif self.read().dtypes == rows.dtypes:
            self.finish_rewrite()
            self.rewrite(rows, clear=self.partitions())
        elif self.details()["Type"] == "EXTERNAL":
            folder = self._write_aside(rows)
            self.spark.sql(f"DROP TABLE {self.name}")
            self._register(rows.schema, folder)
        else:
            raise ValueError(
                f"{self.name} owns its files; drop it yourself to change its columns"
            )
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, matching columns by name. Creates the table if it doesn't exist."""
        self.create(rows.schema)
        if missing_columns := [
            column for column in self.read().columns if column not in rows.columns
        ]:
            raise ValueError(
                f"cannot append to {self.name}: the rows lack {missing_columns}"
            )
        self._insert(rows.columns, rows)

    def check_insert(self, columns: Sequence[str], rows: DataFrame) -> None:
        """Raise ``ValueError`` if the table is missing or the column count of ``rows`` doesn't match ``columns``."""
        if not self.exists():
            raise ValueError(f"cannot insert into {self.name}: no such table")
        if len(columns) != len(rows.columns):
            counts = f"{len(columns)} columns named, {len(rows.columns)} selected"
            raise ValueError(f"cannot insert into {self.name}: {counts}")

    def insert(self, columns: Sequence[str], rows: DataFrame) -> None:
        """Validate, then run ``INSERT INTO table (columns) SELECT ...``, matching columns by position."""
        self.check_insert(columns, rows)
        self._insert(columns, rows)

    def rewrite(
        self,
        rows: DataFrame,
        clear: Iterable[object] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite only the partitions present in ``rows``, or the whole table if it is unpartitioned.

        Partitions in ``clear`` are truncated if they receive no rows. The metadata in ``notes`` is
        committed together with the change.
        """
        if self.exists():
            self.finish_rewrite()
        else:
            self._register(rows.schema, self._folders.new())
        self._begin_switch(
            self._write_aside(rows), [str(value) for value in clear], dict(notes or {})
        )

    def rewrite_partitions(self, partition_dfs: Mapping[object, DataFrame]) -> None:
        """Overwrite each given partition with its DataFrame, running the write jobs concurrently."""
        self.finish_rewrite()
        folder = self._folders.new()

        def write_partition(value: object, rows: DataFrame) -> None:
            value_str = _NULL_PARTITION if value is None else str(value)
            rows.drop(self.partition).write.save(
                self._partition_folder(folder, value_str), self._spec.file_format
            )

        run_concurrently(
            self.spark,
            *(
                partial(write_partition, value, df)
                for value, df in partition_dfs.items()
            ),
        )
        self._begin_switch(folder, [], {})

    def finish_rewrite(self) -> dict[str, Any]:
        """Complete any rewrite interrupted after its files were written, and return the table metadata."""
        metadata = self.notes()
        if not metadata.get(_PENDING_SWAP_KEY):
            return metadata
        self._switch(_LocationSwap(*metadata[_PENDING_SWAP_KEY]))
        return self.notes()

    def purge_own_versions(self) -> None:
        """Immediately delete files this handle wrote and later replaced, even if they are still being read."""
        self._folders.purge()

    def adopt_partitions(self) -> None:
        """Register partitions that an interrupted append wrote but didn't add to the catalog.

        ``RECOVER PARTITIONS`` is unsafe here: it can point rewritten partitions back at their old files.
        """
        on_disk = self._partition_folders(self.location())
        self._add_partitions(
            {value: on_disk[value] for value in on_disk.keys() - self.partitions()}
        )

    def notes(self) -> dict[str, Any]:
        """Return the starloom metadata stored in the table properties."""
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        return {
            _decode_hex_json(key.removeprefix(_PROPERTY_PREFIX)): _decode_hex_json(
                value
            )
            for key, value in properties
            if key.startswith(_PROPERTY_PREFIX)
        }

    def set_notes(self, notes: Mapping[str, Any]) -> None:
        """Write metadata to the table properties in a single catalog update."""
        assignments = (
            f"'{_PROPERTY_PREFIX}{_encode(key)}' = '{_encode(value)}'"
            for key, value in notes.items()
        )
        self.alter(f"SET TBLPROPERTIES ({', '.join(assignments)})")

    def alter(self, clause: str) -> None:
        """Run ``ALTER TABLE`` with ``clause``."""
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _storage_clause(self, folder: str) -> str:
        partitioning = (
            f"PARTITIONED BY ({quote(self.partition)})" if self.partition else ""
        )
        comment = f"COMMENT {string_literal(self._spec.comment)}"
        return f"USING {self._spec.file_format} {partitioning} {comment} LOCATION {string_literal(folder)}"

    def _partition_clause(self, value: str) -> str:
        return f"PARTITION ({quote(self.partition)} = {string_literal(value)})"

    def _partition_folder(self, folder: str, value: str) -> str:
        return f"{folder}/{self.partition}={percent_encode(value, safe='')}"

    def _register(self, schema: StructType | str, folder: str) -> None:
        schema_ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
        folders.create_folder(self.spark, folder)
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema_ddl}) {self._storage_clause(folder)}"
        )
        if self.partition:
            self._add_partitions(self._partition_folders(folder))

    def _insert(self, columns: Sequence[str], rows: DataFrame) -> None:
        # With Hadoop's default attempt ID, this job would also commit leftover output from a killed job.
        attempt_option = (
            f"'mapreduce.job.application.attempt.id' = {1 + secrets.randbelow(2**30)}"
        )
        target = f"{self.name} WITH ({attempt_option}) ({', '.join(quoted(columns))})"
        # A micro-batch runs in its own session, whose cached file locations may be stale.
        rows.sparkSession.catalog.refreshTable(self.name)
        rows.sparkSession.sql(
            f"INSERT INTO {escape_braces(target)} SELECT * FROM {{rows}}", rows=rows
        )

    def _write_aside(self, rows: DataFrame) -> str:
        folder = self._folders.new()
        rows.write.save(folder, self._spec.file_format, partitionBy=self.partition)
        return folder

    def _read_folders(self, rows: DataFrame, locations: list[str]) -> DataFrame:
        data_df = rows.drop(self.partition) if self.partition else rows
        return (
            self.spark.read.load(locations, self._spec.file_format, data_df.schema)
            if locations
            else data_df.limit(0)
        )

    def _locations(self, partitions: Collection[str]) -> dict[str, str]:
        return dict(
            zip(
                partitions,
                run_concurrently(
                    self.spark, *(partial(self.location, value) for value in partitions)
                ),
            )
        )

    def _partition_folders(self, folder: str) -> dict[str, str]:
        return {
            _parse_partition_value(child): child
            for child in folders.list_subfolders(self.spark, folder)
        }

    def _pending_switch(self) -> _LocationSwap | None:
        pending_swap = self.partition and self.notes().get(_PENDING_SWAP_KEY)
        return _LocationSwap(*pending_swap) if pending_swap else None

    def _begin_switch(
        self, folder: str, clear: Sequence[str], notes: dict[str, Any]
    ) -> None:
        """Record the swap for readers and ``finish_rewrite`` before applying it, since partitions update one at a time."""
        staged_locations = self._partition_folders(folder) if self.partition else {}
        old_locations = dict.fromkeys(staged_locations) | self._locations(
            self.partitions() & {*staged_locations, *clear}
        )
        swap = _LocationSwap(folder, old_locations, notes)
        self.set_notes({_PENDING_SWAP_KEY: swap})
        self._switch(swap)

    def _switch(self, swap: _LocationSwap) -> None:
        if self.partition:
            old_folders = list(filter(None, swap.earlier.values()))
            self._point_partitions(swap.folder, swap.earlier.keys())
        else:
            old_folders = [
                folder
                for folder in [self.location()]
                if basename(folder) != basename(swap.folder)
            ]
            self.alter(f"SET LOCATION {string_literal(swap.folder)}")
        self.set_notes(
            {
                **swap.notes,
                _PENDING_SWAP_KEY: None,
                _LAST_SWAP_KEY: basename(swap.folder),
            }
        )
        for folder in old_folders:
            self._folders.retire(folder)

    def _point_partitions(self, folder: str, partition_values: Set[str]) -> None:
        locations = self._partition_folders(folder)
        existing_values = self.partitions()
        # Point truncated partitions at an empty folder. If they were dropped, the next append would
        # recreate them at their default location and expose the old files again.
        for value in partition_values - locations.keys():
            locations[value] = self._partition_folder(folder, value)
            folders.create_folder(self.spark, locations[value])
        self._add_partitions(
            {value: locations[value] for value in partition_values - existing_values}
        )
        for value in partition_values & existing_values:
            self.alter(
                f"{self._partition_clause(value)} SET LOCATION {string_literal(locations[value])}"
            )

    def _add_partitions(self, locations: Mapping[str, str]) -> None:
        clauses = [
            f"{self._partition_clause(value)} LOCATION {string_literal(folder)}"
            for value, folder in locations.items()
        ]
        if clauses:
            self.alter(f"ADD {' '.join(clauses)}")


def _parse_partition_value(folder: str) -> str:
    return percent_decode(folder.rpartition("=")[2])


def _partition_literal(value: str) -> Column:
    return F.lit(None if value == _NULL_PARTITION else value)


def _encode(value: Any) -> str:
    """Serialize to hex-encoded JSON, since Spark redacts properties containing 'url' or 'token' (e.g. 'hourly')."""
    return json.dumps(value).encode().hex()


def _decode_hex_json(encoded: str) -> Any:
    return json.loads(bytes.fromhex(encoded))
