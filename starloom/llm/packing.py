"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import (
    lengths_to_offsets,
    broadcast_with_code,
    apply_text_udf,
    to_binary_array,
    to_struct_array,
)
from starloom.llm.corpus import unpack_row, pack_row
from starloom.llm.fragment_cache import ID_TYPE
from starloom.llm.packing_plan import PackingPattern, plan_patterns
from starloom.llm.tokens import TokenEncoder
from starloom.operators.ordering import add_row_numbers
from starloom.storage.folders import materialize

CAPACITY = 1024


def tokenize_into_chunks(
    docs: DataFrame, encoder: TokenEncoder, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize documents and return one row per chunk: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian 32-bit token IDs. Only a document's first chunk can be shorter than the capacity.
    A null or empty text yields one chunk containing only the end token. Duplicate rows yield duplicate chunks,
    a null ``doc_id`` is preserved, and other columns are ignored.
    """
    chunk_texts = partial(
        _encode_and_chunk,
        encoder=broadcast_with_code(docs.sparkSession, encoder),
        capacity=capacity,
    )
    chunks = apply_text_udf(
        chunk_texts,
        "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>",
    )
    return docs.select("doc_id", chunks.alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )


def pack_sequences(
    chunks_df: DataFrame,
    capacity: int = CAPACITY,
    order: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Bin-pack chunks into sequences, adding a ``sequence_id`` and ``offset``, both zero-based and without gaps.

    Raises ValueError unless every ``length`` is between 1 and the capacity. Equal-length chunks are assigned
    by ``order``, and duplicate rows each get their own position. Other columns pass through.
    Only the length histogram is collected to the driver, and frequent lengths are spread across tasks to avoid skew.
    """
    rows_df = materialize(
        chunks_df.select(pack_row(), F.monotonically_increasing_id().alias("id")),
        "pieces",
    )
    lengths_df = rows_df.select(
        "id",
        "row.length",
        F.struct(*(F.col("row")[name] for name in order)).alias("rank"),
    )
    counts = dict(
        lengths_df.groupBy(
            F.when(F.col("length").between(1, capacity), F.col("length"))
        )
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    patterns = plan_patterns(
        np.array([counts.get(length, 0) for length in range(capacity + 1)])
    )
    runs = chunks_df.sparkSession.sparkContext.broadcast(_patterns_to_runs(patterns))

    numbered_df = add_row_numbers(
        lengths_df, ["length", "rank", "id"], "number", start=0
    )
    positions_df = numbered_df.select(
        "id", _place_of(F.col("number"), runs).alias("place")
    ).select("id", "place.*")
    return unpack_row(rows_df.join(positions_df, "id"), "sequence_id", "offset")


def assemble_sequences(
    packed_df: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to capacity and its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = F.aggregate(
        "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        token_ids,
        capacity * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("members"))
        .select(
            "sequence_id",
            padded_ids.alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.length").alias("lengths"),
        )
    )


def _patterns_to_runs(patterns: list[PackingPattern]) -> np.ndarray:
    """Convert a plan to runs of equal-length chunks that occupy the same offsets in consecutive sequences.

    Each column is a run: first row number (in length order), length, first sequence, first offset, chunks per sequence.
    """
    runs, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in pattern.pieces.items():
            runs.append(
                (
                    per_sequence * pattern.repeats,
                    length,
                    sequence_id,
                    offset,
                    per_sequence,
                )
            )
            offset += per_sequence * length
        sequence_id += pattern.repeats
    run_table = (
        np.array(sorted(runs, key=lambda run: run[1:]), np.int64).reshape(-1, 5).T
    )
    return np.vstack([lengths_to_offsets(run_table[0])[:-1], run_table[1:]])


def _place_of(row_number: Column, runs: Broadcast) -> Column:
    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def lookup_positions(row_numbers: pa.Array) -> pa.Array:
        indices = row_numbers.to_numpy()
        run_start, length, sequence_id, offset, per_sequence = runs.value[
            :, np.searchsorted(runs.value[0], indices, "right") - 1
        ]
        sequence_index, chunk_index = np.divmod(indices - run_start, per_sequence)
        return to_struct_array(
            sequence_id=sequence_id + sequence_index,
            offset=offset + chunk_index * length,
        )

    return lookup_positions(row_number)


def _encode_and_chunk(
    texts: list[bytes], encoder: Broadcast, capacity: int
) -> pa.Array:
    token_ids, token_offsets = encoder.value.encode(texts)
    token_counts = np.diff(token_offsets)
    chunk_counts = -(-token_counts // capacity)
    doc_index = np.repeat(np.arange(len(texts)), chunk_counts)
    chunk_offsets = lengths_to_offsets(chunk_counts)
    chunk_index = np.arange(len(doc_index)) - chunk_offsets[doc_index]
    stop = (
        token_counts[doc_index] - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
    )
    start = np.maximum(stop - capacity, 0)
    chunks = to_struct_array(
        piece=chunk_index,
        start=start,
        length=stop - start,
        ids=to_binary_array(token_ids, lengths_to_offsets(stop - start)),
    )
    return pa.ListArray.from_arrays(chunk_offsets.astype(np.int32), chunks)
