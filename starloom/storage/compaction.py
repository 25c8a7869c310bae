"""Compact the small files that frequent appends create in a partitioned table."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.sql import quote
from starloom.storage.folders import materialize
from starloom.storage.loads import recover_table
from starloom.storage.table import Table

TARGET_FILE_BYTES = 256 * 1024**2


def file_counts(table: Table) -> DataFrame:
    """Return the number of data ``files`` and total ``bytes`` per partition, without reading column data."""
    partition_column = quote(table.partition)
    files_df = (
        table.read()
        .where(F.col("_metadata.row_index") == 0)
        .select(partition_column, "_metadata.file_size")
    )
    return files_df.groupBy(partition_column).agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact only the partitions that would fit in fewer files of ``target_bytes``.

    No shuffle is needed: each task coalesces several small files into one. Each partition switches
    to its new files atomically, so an interruption cannot lose or duplicate rows. Returns
    ``files_before`` and ``files_after`` for each partition.
    """
    recover_table(table)
    existing_df = table.read()
    before_df = materialize(file_counts(table), "file_counts")
    compacted_partitions = {
        partition_value: existing_df.where(
            F.col(quote(table.partition)) == partition_value
        ).coalesce(target_files)
        for partition_value, file_count, total_bytes in before_df.collect()
        if (target_files := ceil(total_bytes / target_bytes)) < file_count
    }
    if compacted_partitions:
        table.rewrite_partitions(compacted_partitions)

    def alias_count(counts_df: DataFrame, name: str) -> DataFrame:
        return counts_df.drop("bytes").withColumnRenamed("files", name)

    return alias_count(before_df, "files_before").join(
        alias_count(file_counts(table), "files_after"), table.partition
    )
