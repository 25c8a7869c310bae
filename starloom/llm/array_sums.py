"""Element-wise sum of one fixed-size array per task, for example to merge counts or model weights.

The arrays are shuffled as sparse blocks. The per-block sums are distributed across tasks and only the
total is collected, so no single node becomes a bottleneck as the number of tasks grows.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCKS_DDL = "block int, places binary, amounts binary"

_BLOCK_SIZE = 1 << 13
_BLOCKS_PER_BATCH = 32
_BLOCK_SCHEMA = pa.schema(
    {"block": pa.int32(), "places": pa.binary(), "amounts": pa.binary()}
)


def to_block_batches(values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Encode a task's array as record batches of sparse blocks with the ``BLOCKS_DDL`` schema."""

    def encode_block(block_id: int, block: np.ndarray) -> dict:
        indices = np.flatnonzero(block).astype("<u2")
        return {
            "block": block_id,
            "places": indices.tobytes(),
            "amounts": block[indices].astype("<f8").tobytes(),
        }

    blocks = np.split(values.ravel(), range(_BLOCK_SIZE, values.size, _BLOCK_SIZE))
    rows = (
        encode_block(block_id, block)
        for block_id, block in enumerate(blocks)
        if block.any()
    )
    return (
        pa.RecordBatch.from_pylist(batch, _BLOCK_SCHEMA)
        for batch in batched(rows, _BLOCKS_PER_BATCH)
    )


def total_of(blocks_df: DataFrame, size: int, dtype: type = np.float64) -> np.ndarray:
    """Sum the sparse blocks in ``blocks_df`` and collect the result as a dense array of length ``size``."""

    def sum_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block_sum = np.zeros(_BLOCK_SIZE)
        for batch in batches:
            for indices, values in zip(
                batch["places"].to_pylist(), batch["amounts"].to_pylist()
            ):
                block_sum[np.frombuffer(indices, "<u2")] += np.frombuffer(values, "<f8")
        yield pa.record_batch(
            {"block": pa.array(key), "cells": [block_sum.astype(dtype).tobytes()]}
        )

    sums = (
        blocks_df.groupBy("block")
        .applyInArrow(sum_block, "block int, cells binary")
        .toArrow()
    )
    total = np.zeros((-(-size // _BLOCK_SIZE), _BLOCK_SIZE), dtype)
    for block_id, block_sum in zip(sums["block"].to_pylist(), sums["cells"]):
        total[block_id] = np.frombuffer(block_sum.as_buffer(), dtype)
    return total.ravel()[:size]
