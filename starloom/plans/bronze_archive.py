"""Archive of decoded bronze records, partitioned by arrival month, with small-file compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.storage.compaction import TARGET_FILE_BYTES, compact
from starloom.storage.table import TableSpec
from starloom.storage.warehouse import Warehouse

BRONZE_ARCHIVE = TableSpec(
    "orders_bronze_by_month", "Order records by month of arrival", "arrival_month"
)


def archive_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append one batch without a shuffle. Each task writes one file per month present in its data."""
    month = F.trunc(F.to_date("arrived_at"), "month")
    warehouse.table(BRONZE_ARCHIVE).append(
        lines.withColumn(BRONZE_ARCHIVE.partition, month)
    )


def compact_archive(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the archive into files of about ``target_bytes``, leaving the data unchanged.

    Returns the file counts per month before and after, with control totals read from the new files.
    """
    table = warehouse.table(BRONZE_ARCHIVE)
    file_counts = compact(table, target_bytes)
    return (
        table.read()
        .groupBy(table.partition)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_file").alias("source_files"),
            F.sum("line_total").alias("line_total"),
        )
        .join(file_counts, table.partition)
    )
