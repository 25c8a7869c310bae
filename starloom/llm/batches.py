"""Helpers for running NumPy and Arrow code on text inside Spark tasks, in chunks of bounded byte size."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Working memory scales with this chunk size or the longest single text, whichever is larger.
CHUNK_BYTES = 1 << 19


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over consecutive slices of about ``CHUNK_BYTES`` each, without splitting any text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    )
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*chunk_starts, len(texts)]))


def apply_text_udf(
    func: Callable[..., pa.Array | list], result_type: str, *extra_cols: Column | str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF that returns one value per row.

    ``func`` receives a list of texts as bytes, and ``extra_cols`` as Arrow arrays. No other column leaves the JVM.
    Results are yielded per chunk because the output for a whole batch can be larger than its input.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def cast_result(values: pa.Array | list) -> pa.Array:
        return (
            values.cast(arrow_type)
            if isinstance(values, pa.Array)
            else pa.array(values, arrow_type)
        )

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            texts, *extra_arrays = columns if isinstance(columns, tuple) else [columns]
            for chunk in iter_chunk_slices(texts):
                yield cast_result(
                    func(
                        texts[chunk].to_pylist(),
                        *(column[chunk] for column in extra_arrays)
                    )
                )

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate the call in each filter on its result.
    return F.arrow_udf(process_batches, spark_type).asNondeterministic()(
        text_bytes(), *extra_cols
    )


class _PickleByValue:
    """Wrapper that serializes a value with the classes and functions it needs, and unpickles as that value."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an instance of one of this package's classes without requiring the package on executors."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    lengths = (
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    )
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of ``values`` between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_by_parent_index(
    parent_indices: np.ndarray, parent_count: int, values: pa.Array
) -> pa.ListArray:
    """Group ``values`` into one list for each parent index in ``range(parent_count)``."""
    offsets = lengths_to_offsets(np.bincount(parent_indices, minlength=parent_count))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.take(np.argsort(parent_indices, kind="stable"))
    )
