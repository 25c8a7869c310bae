"""Tests for task memory usage when processing a batch of texts."""

import pyarrow as pa
from pyspark.sql import functions as F

from starloom.llm.batches import CHUNK_BYTES, apply_text_udf


def test_worker_emits_results_in_chunks_to_bound_memory(spark):
    def copy_and_measure_memory(texts: list[bytes], ids: pa.Array) -> list[tuple]:
        return [
            (doc_id, text, pa.total_allocated_bytes())
            for doc_id, text in zip(ids.to_pylist(), texts)
        ]

    docs = spark.range(80, numPartitions=1).withColumn(
        "text", F.lpad("id", CHUNK_BYTES // 2, " ")
    )
    result = docs.withColumn(
        "copy",
        apply_text_udf(
            copy_and_measure_memory,
            "struct<id: bigint, text: string, held: bigint>",
            "id",
        ),
    )
    matches_input = (F.col("copy.id") == F.col("id")) & (
        F.col("copy.text") == F.col("text")
    )
    match_count, memory_growth = result.agg(
        F.count_if(matches_input), F.max("copy.held") - F.min("copy.held")
    ).first()
    assert match_count == 80
    assert memory_growth < 8 * CHUNK_BYTES
