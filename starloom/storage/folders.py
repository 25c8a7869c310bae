"""Manage folders and intermediate results on the cluster's shared storage.

All paths use the Hadoop FileSystem API, so HDFS and object stores work like local folders.
"""

import tempfile
import time
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Retention period for superseded files, so that in-flight queries can finish reading them.
READER_GRACE_SECONDS = 6 * 3600

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def make_unique_name(label: str) -> str:
    """Return ``label`` with a unique suffix, suitable as a folder, view or database name."""
    return f"{label}_{uuid4().hex[:16]}"


def get_shared_folder(spark: SparkSession) -> str:
    """The scratch folder that every executor sees: the one named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
        folder = sc.getCheckpointDir()
    return f"{qualify_path(spark, folder)}/starloom"


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder and register it for cleanup."""
    folder = f"{get_shared_folder(spark)}/{make_unique_name(label)}"
    register_cleanup(partial(_delete_owned_folder, spark, folder))
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, clean up the scratch folders and scratch warehouses created within this context.

    DataFrames created in the scope may depend on them, so write or collect those before it exits. Other
    threads' scratch data is unaffected, and data created outside any scope is not cleaned up.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register ``callback`` to run when the current ``scratch_scope`` exits. No-op outside a scope."""
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(callback)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and return a DataFrame that reads them back.

    Unlike caching, this survives executor loss, truncates the lineage and supports column pruning. Spark
    also gets accurate size statistics, so later joins broadcast the result if and only if it is small.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, label)
    rows.write.option("parquet.enable.dictionary", "false").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path that includes the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a regular file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_content_summary(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count and total size in bytes of a file or folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they don't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)


def is_empty(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` is empty or doesn't exist."""
    return not _list_status(spark, folder)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the immediate subfolders of ``folder``, excluding those that Spark treats as hidden."""
    names = (
        status.getPath().getName()
        for status in _list_status(spark, folder)
        if status.isDirectory()
    )
    return [f"{folder}/{name}" for name in names if not name.startswith(("_", "."))]


def list_files_recursive(
    spark: SparkSession, folder: str, hidden: bool = True
) -> Iterator[tuple[str, int, int]]:
    """Yield ``(path, size_bytes, modification_time_ms)`` for each file under ``folder``, using paginated listing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = file_system.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        path = status.getPath().toString()
        if not hidden and path.rpartition("/")[2].startswith(("_", ".")):
            continue
        if status.isDirectory():
            yield from list_files_recursive(spark, path, hidden)
        else:
            yield path, status.getLen(), status.getModificationTime()


def write_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Atomically create a marker file in ``folder`` containing its own name, unless it already exists."""
    file_system, marker_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    if not file_system.exists(marker_path):
        _, temp_path = _resolve_hadoop_path(
            spark, f"{folder}/{make_unique_name('.draft')}"
        )
        with closing(file_system.create(temp_path)) as stream:
            stream.write(name.encode())
        if not file_system.rename(temp_path, marker_path):
            raise OSError(f"cannot write {folder}/{name}")


def _delete_owned_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def _list_status(spark: SparkSession, folder: str) -> list[JavaObject]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        list(file_system.listStatus(hadoop_path))
        if file_system.exists(hadoop_path)
        else []
    )


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class FolderManager:
    """Allocates data folders and deletes them once superseded. Folders it did not allocate are never deleted.

    This prevents a long-running stream from accumulating old versions of the tables it rewrites.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self._parent = parent
        self._names: set[str] = set()
        self._superseded: deque[tuple[float, str]] = deque()

    def new(self) -> str:
        """Allocate a unique folder path without creating the folder."""
        name = make_unique_name("data")
        self._names.add(name)
        return f"{self._parent}/{name}"

    def retire(self, location: str) -> None:
        """Mark a table or partition ``location`` as superseded if it was allocated here, then purge expired folders."""
        *_, parent_name, base_name = location.split("/")
        if owned_names := self._names & {parent_name, base_name}:
            relative_path = (
                base_name if base_name in owned_names else f"{parent_name}/{base_name}"
            )
            self._superseded.append(
                (time.monotonic(), f"{self._parent}/{relative_path}")
            )
        self.purge(READER_GRACE_SECONDS)

    def purge(self, grace_seconds: float = 0) -> None:
        """Delete the folders that were retired at least ``grace_seconds`` ago."""
        while (
            self._superseded
            and time.monotonic() - self._superseded[0][0] >= grace_seconds
        ):
            _delete_owned_folder(self._spark, self._superseded.popleft()[1])
