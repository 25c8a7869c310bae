"""Write a corpus as binary token shards, pre-shuffled into training order."""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import (
    lengths_to_offsets,
    broadcast_with_code,
    iter_chunk_slices,
    apply_text_udf,
    to_binary_array,
    text_bytes,
)
from starloom.llm.feistel import FeistelPermutation
from starloom.llm.token_shards import (
    ShardLayout,
    resolve_filesystem,
    new_file,
    shard_name,
    write_layout,
)
from starloom.llm.tokens import TokenEncoder
from starloom.storage import folders

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_SHARD = 8192
DEFAULT_SHUFFLE_KEY = "epoch-0"

_PLACEMENT_SCHEMA = "start bigint, length bigint, sequence_id bigint, slot bigint, shard int, offset bigint"
_INPUT_CHANGED_MESSAGE = "the documents changed between two reads; store them first"
# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def write_training_order(
    docs: DataFrame,
    folder: str,
    encoder: TokenEncoder,
    shuffle_key: str = DEFAULT_SHUFFLE_KEY,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
) -> DataFrame:
    """Pack the documents' token ids into fixed-length sequences and write them shuffled by ``shuffle_key``.

    ``folder`` must be new or empty. Both it and the scratch folders must be accessible to PyArrow on the
    executors. Returns the index written to ``folder``, with one row per document segment in a sequence:
    ``doc_id``, ``start`` in the document, ``length``, ``sequence_id``, its ``slot`` and ``shard``, the
    ``offset`` in the sequence, and the ``crc32`` of the bytes as written.

    Documents are ordered by ``doc_id`` (nulls first) and then by text hash, so the shards don't depend on
    how ``docs`` is ordered or partitioned. Duplicate rows are kept. A null or empty text encodes to just
    the end id, empty input produces no shards, and other columns are ignored.

    Texts are tokenized twice, the first time only to count tokens, so that a single shuffle is the only
    intermediate copy of the corpus. ``docs`` must therefore be deterministic across reads, like a stored
    table. Otherwise the write fails.
    """
    spark = docs.sparkSession
    folder = folders.qualify_path(spark, folder)
    if not folders.is_empty(spark, folder):
        raise FileExistsError(f"{folder} isn't empty")
    texts = docs.select("doc_id", text_bytes().alias("text")).withColumns(
        {"text_hash": F.xxhash64("text"), "row_id": F.monotonically_increasing_id()}
    )
    doc_id_ddl = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}"
    broadcast_encoder = broadcast_with_code(spark, encoder)

    token_count = apply_text_udf(partial(_count, encoder=broadcast_encoder), "bigint")
    counts = folders.materialize(
        texts.withColumn("tokens", token_count).drop("text"), "token_counts"
    )
    positions_path, total_tokens = _write_positions(counts)
    id_type = "<u2" if encoder.greatest_id < 2**16 else "<u4"
    layout = ShardLayout(
        total_tokens,
        sequence_length,
        sequences_per_shard,
        id_type,
        encoder.end_id,
        shuffle_key,
    )

    split_docs = partial(
        _split_at_sequence_boundaries,
        encoder=broadcast_encoder,
        stored_positions=positions_path,
        layout=layout,
    )
    index = (
        texts.select("doc_id", "text", "row_id", _row_checksum())
        .mapInArrow(split_docs, f"{doc_id_ddl}, {_PLACEMENT_SCHEMA}, ids binary")
        .repartitionById(max(layout.shards, 1), "shard")
        .sortWithinPartitions("slot", "offset")
        .mapInArrow(
            partial(_write_shards, folder=folder, layout=layout),
            f"{doc_id_ddl}, {_PLACEMENT_SCHEMA}, crc32 bigint",
        )
    )
    index.write.parquet(f"{folder}/index")
    stored_index = spark.read.schema(index.schema).parquet(f"{folder}/index")
    if (stored_index.agg(F.sum("length")).first()[0] or 0) != total_tokens:
        raise RuntimeError(_INPUT_CHANGED_MESSAGE)
    write_layout(folder, layout)
    return stored_index


def _row_checksum() -> Column:
    """Return a checksum for verifying that a ``row_id`` refers to the same document in both passes."""
    return F.hash("doc_id", "text_hash").alias("checksum")


def _count(texts: list[bytes], encoder: Broadcast) -> pa.Array:
    return pa.array(np.diff(encoder.value.encode(texts)[1]))


def _write_positions(counts: DataFrame) -> tuple[str, int]:
    """Write each row's starting token ``position`` by input partition, and return the path and total token count.

    The running sum is computed within range partitions, and only their totals are collected to the driver.
    The partitions are materialized first because their boundaries are sampled. ``row_id`` only breaks ties
    between identical documents.
    """
    sort_cols = ["doc_id", "text_hash", "tokens", "row_id"]
    partitioned = counts.repartitionByRange(*sort_cols).withColumn(
        "slice", F.spark_partition_id()
    )
    materialized = folders.materialize(partitioned, "sliced")
    totals = dict(materialized.groupBy("slice").agg(F.sum("tokens")).collect())
    offsets = lengths_to_offsets(
        totals.get(partition_id, 0)
        for partition_id in range(max(totals, default=0) + 1)
    ).tolist()
    window = (
        Window.partitionBy("slice")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    position = (
        F.get(F.lit(offsets), F.col("slice"))
        + F.sum("tokens").over(window)
        - F.col("tokens")
    )
    input_partition = F.shiftright("row_id", _ROW_BITS).alias("part")
    positions = materialized.select(
        input_partition, "row_id", _row_checksum(), position.alias("position")
    )
    positions_path = folders.qualify_path(
        counts.sparkSession,
        folders.new_scratch_folder(counts.sparkSession, "positions"),
    )
    positions.repartition("part").write.partitionBy("part").parquet(positions_path)
    return positions_path, offsets[-1]


def _read_positions(positions_path: str, partition_id: int) -> pa.Table:
    file_system, path = resolve_filesystem(f"{positions_path}/part={partition_id}")
    files = file_system.get_file_info(FileSelector(path, allow_not_found=True))
    tables = [
        pq.ParquetFile(file.path, filesystem=file_system).read()
        for file in files
        if file.extension == "parquet"
    ]
    if not tables:
        raise RuntimeError(_INPUT_CHANGED_MESSAGE)
    return pa.concat_tables(tables).sort_by("row_id")


def _with_positions(
    batches: Iterator[pa.RecordBatch], positions_path: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of a task's documents with their positions, read directly because a join would shuffle the texts."""
    cached_partition_id = cached_positions = None
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        partition_ids, row_indices = np.divmod(
            docs["row_id"].to_numpy(), 1 << _ROW_BITS
        )
        if partition_ids[0] != cached_partition_id:
            cached_partition_id = partition_ids[0]
            cached_positions = _read_positions(positions_path, partition_ids[0])
        chunk_positions = cached_positions.slice(row_indices[0], len(docs))
        if not np.array_equal(
            chunk_positions["checksum"].to_numpy(), docs["checksum"].to_numpy()
        ):
            raise RuntimeError(_INPUT_CHANGED_MESSAGE)
        yield docs, chunk_positions["position"].to_numpy()


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch],
    encoder: Broadcast,
    stored_positions: str,
    layout: ShardLayout,
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document, split it at sequence boundaries, and assign each segment to its shuffled slot."""
    permutation = FeistelPermutation(layout.sequences, layout.key)
    for docs, start_positions in _with_positions(batches, stored_positions):
        ids, doc_offsets = encoder.value.encode(docs["text"].to_pylist())
        positions = np.repeat(
            start_positions - doc_offsets[:-1], np.diff(doc_offsets)
        ) + np.arange(len(ids))
        split_points = np.union1d(
            doc_offsets, np.flatnonzero(positions % layout.sequence_length == 0)
        )
        doc_indices = np.searchsorted(doc_offsets, split_points[:-1], "right") - 1
        sequence_id, offset = np.divmod(
            positions[split_points[:-1]], layout.sequence_length
        )
        slot = permutation.forward(sequence_id)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "start": split_points[:-1] - doc_offsets[doc_indices],
                "length": np.diff(split_points),
                "sequence_id": sequence_id,
                "slot": slot,
                "shard": (slot // layout.sequences_per_shard).astype(np.int32),
                "offset": offset,
                "ids": to_binary_array(ids.astype(layout.id_type), split_points),
            }
        )


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Write segments, already sorted by slot, to their shard files and yield index rows without the token ids."""
    padding = np.full(
        -layout.tokens % layout.sequence_length, layout.pad_id, layout.id_type
    ).tobytes()
    for shard, group in groupby(_split_by_shard(batches), itemgetter(0)):
        with new_file(folder, shard_name(shard)) as stream:
            for _, segments in group:
                payloads = segments["ids"].to_pylist()
                yield segments.drop_columns("ids").append_column(
                    "crc32", pa.array(map(zlib.crc32, payloads), pa.int64())
                )
                sequence_id, offset, length = (
                    segments[name].to_numpy()
                    for name in ("sequence_id", "offset", "length")
                )
                for last_index in np.flatnonzero(
                    sequence_id * layout.sequence_length + offset + length
                    == layout.tokens
                ):
                    payloads[last_index] += padding
                stream.writelines(payloads)


def _split_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        shards, starts = np.unique(batch["shard"].to_numpy(), return_index=True)
        yield from zip(
            shards.tolist(),
            (batch[start:stop] for start, stop in pairwise([*starts, len(batch)])),
        )
