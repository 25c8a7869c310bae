"""Read a folder of Parquet extracts, with one ``<name>.parquet`` file or folder per source."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.sql import to_ddl
from starloom.functions.values import timestamp_ntz_literal
from starloom.schemas import EXTRACTS
from starloom.sources.files import BYTES_PER_BATCH, file_stream_reader
from starloom.storage import folders

# Raw files compress tenfold and are expensive to parse, so even this small an input justifies a task.
_LEAST_BYTES_PER_TASK = 1024**2
# By default, Spark may assign this much to a single task, since it never splits a row group.
_USUAL_BYTES_PER_TASK = 128 * 1024**2


@dataclass(frozen=True)
class Extracts:
    """Reads the extracts in ``folder`` using their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read the full extract as a batch DataFrame."""
        return self.spark.read.schema(to_ddl(EXTRACTS[name])).parquet(self._path(name))

    def stream(self, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Read the extract as a stream that ingests each Parquet file once, oldest first."""
        path = self._path(name)
        if folders.is_file(self.spark, path):
            # The file stream source requires a directory or a glob pattern, not a plain file path.
            path = f"{self.folder}/{{{name}.parquet}}"
        return (
            file_stream_reader(self.spark, bytes_per_batch)
            .schema(to_ddl(EXTRACTS[name]))
            .parquet(path)
        )

    def read_files(self, name: str) -> DataFrame:
        """Read an extract of raw files, repartitioning if needed to parallelize parsing."""
        return self._spread(name, self.read(name))

    def stream_files(self, name: str) -> DataFrame:
        """Stream an extract of raw files, repartitioning if needed to parallelize parsing."""
        return self._spread(name, self.stream(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _spread(self, name: str, files: DataFrame) -> DataFrame:
        num_partitions = tasks_to_fill_cores(self.spark, self._path(name))
        return (
            files.repartition(num_partitions, "file_path") if num_partitions else files
        )


def tasks_to_fill_cores(spark: SparkSession, path: str) -> int | None:
    """Return a target partition count for a text table whose default scan would leave cores idle, otherwise None."""
    num_files, size_bytes = folders.get_content_summary(spark, path)
    num_partitions = min(
        size_bytes // _LEAST_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        num_partitions
        if num_partitions > max(num_files, size_bytes // _USUAL_BYTES_PER_TASK)
        else None
    )


def split_by_arrival(df: DataFrame, *cutoffs: datetime) -> list[DataFrame]:
    """Split rows by ``arrived_at``: before the first cutoff, between consecutive cutoffs, and from the last onward."""
    arrived_at = F.col("arrived_at")
    lower_bounds = [
        F.lit(True),
        *(arrived_at >= timestamp_ntz_literal(cutoff) for cutoff in cutoffs),
    ]
    upper_bounds = [
        *(arrived_at < timestamp_ntz_literal(cutoff) for cutoff in cutoffs),
        F.lit(True),
    ]
    return [df.where(lower & upper) for lower, upper in zip(lower_bounds, upper_bounds)]
