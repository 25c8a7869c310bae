"""Helpers for starting and awaiting a warehouse's streaming queries.

Each ``start_*`` function takes a trigger interval, ``every``. A value such as '1 minute' runs the
stream indefinitely, while None processes the available data and then stops.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple, Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starloom.storage.folders import scratch_scope, make_unique_name
from starloom.storage.loads import Load
from starloom.storage.table import TableSpec
from starloom.storage.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, Load], None]


class ChangeFeed(NamedTuple):
    """A stream whose batches only identify new rows, paired with a function that reads those rows."""

    stream: DataFrame
    rows_of: Callable[[DataFrame], DataFrame]

    @classmethod
    def of(cls, source: Self | DataFrame) -> Self:
        """Wrap a plain stream in a pass-through feed, or return an existing feed unchanged."""
        return source if isinstance(source, cls) else cls(source, lambda batch: batch)

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the feed's output schema."""
        return self.rows_of(
            self.stream.sparkSession.range(0)
            .select()
            .to(self.stream.schema.toNullable())
        )


def start_foreach_batch(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    every: str | None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its ``Load``. A retried batch gets the same ``Load``."""

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch, Load(name, batch_id))

    return (
        _build_stream_writer(warehouse, name, stream, every)
        .outputMode("update")
        .foreachBatch(handle_batch)
        .start()
    )


def start_append_stream(
    warehouse: Warehouse, target: TableSpec, stream: DataFrame, every: str | None
) -> StreamingQuery:
    """Append through Spark's file sink, exactly once. Only this stream may write to the table."""
    table = warehouse.table(target)
    table.create(stream.schema)
    return (
        _build_stream_writer(warehouse, target.name, stream, every)
        .format(target.file_format)
        .toTable(table.name)
    )


def with_state_partitions(stream: DataFrame, num_partitions: int) -> DataFrame:
    """Return ``stream`` in a new session with ``num_partitions`` state partitions and otherwise the same config.

    Spark creates one state store per shuffle partition, and each writes files for every batch. That
    is unnecessary overhead when the state is small.
    """
    shared_session = stream.sparkSession
    isolated_session = shared_session.newSession()
    view_name = make_unique_name("stream")
    for key, value in (
        shared_session.conf.getAll.items() - isolated_session.conf.getAll.items()
    ):
        try:
            isolated_session.conf.set(key, value)
        except AnalysisException as error:
            # A builder that reuses a running session leaves startup-only configs in it, where they have no effect.
            if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    isolated_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    stream.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{shared_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        shared_session.catalog.dropGlobalTempView(view_name)


@contextmanager
def running(*queries: StreamingQuery) -> Iterator[None]:
    """Stop ``queries`` on exit, so that none are left running after a failure."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error."""
    with running(*queries):
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


def _build_stream_writer(
    warehouse: Warehouse, name: str, stream: DataFrame, every: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.queryName(f"{warehouse.name}.{name}")
    writer = writer.option("checkpointLocation", warehouse.checkpoint(name))
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
