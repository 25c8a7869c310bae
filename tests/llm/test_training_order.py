"""Tests for the keyed permutation and the write/read round trip of token shards."""

import zlib

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from starloom.llm.feistel import FeistelPermutation
from starloom.llm.token_shards import new_file, read_layout, read_sequences
from starloom.llm.tokens import END_ID
from starloom.llm.training_order import write_training_order
from tests.comparison import collect_sorted
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("size", [0, 1, 2, 5, 256, 257, 10_000])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert np.array_equal(np.sort(slots), indices) and np.array_equal(
        permutation.backward(slots), indices
    )
    with pytest.raises(ValueError, match="only numbers"):
        permutation.forward(np.array([size]))


def test_slots_are_uncorrelated_across_adjacent_indices_and_keys():
    indices = np.arange(20_000)
    slots_a, slots_b = (
        FeistelPermutation(10**13, key).forward(indices)
        for key in ("epoch-0", "epoch-1")
    )
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, np.roll(slots_a, 1), slots_b]) - np.eye(4)
        ).max()
        < 0.03
    )


def test_shards_round_trip_and_resume_from_any_slot(
    spark, settings, encoder, ids_of, tmp_path
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rows = [
        *((seed, generate_text(seed, seed * 9)) for seed in range(40)),
        *make_edge_case_rows(),
    ]
    output_dir = tmp_path / "odd name é%20"
    docs_df = with_conflicting_columns(documents(spark, rows))
    index = write_training_order(
        docs_df, str(output_dir), encoder, "secret", 100, sequences_per_shard=500
    ).collect()

    sorted_rows = (
        docs_df.orderBy("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))))
        .select("text")
        .collect()
    )
    expected_tokens = [token for (text,) in sorted_rows for token in ids_of(text)]
    layout = read_layout(str(output_dir))
    sequences = np.stack(list(read_sequences(str(output_dir))))
    slots = FeistelPermutation(layout.sequences, "secret").forward(
        np.arange(layout.sequences)
    )
    assert sequences[slots].ravel().tolist() == expected_tokens + [END_ID] * (
        -len(expected_tokens) % 100
    )
    assert {
        file.stat().st_size for file in sorted(output_dir.glob("shard-*"))[:-1]
    } == {500 * 200}
    assert sum(entry.length for entry in index) == len(expected_tokens) and sum(
        entry.start == 0 for entry in index
    ) == len(rows)
    assert all(
        zlib.crc32(sequences[entry.slot, entry.offset :][: entry.length]) == entry.crc32
        for entry in index
    )
    for start_slot in (1, 500, 777, len(sequences), len(sequences) + 1):
        assert [
            ids.tolist() for ids in read_sequences(str(output_dir), start_slot)
        ] == sequences[start_slot:].tolist()
    with pytest.raises(FileExistsError):
        write_training_order(docs_df, str(output_dir), encoder)


def test_output_is_independent_of_input_order_and_partitioning(
    spark, settings, encoder, tmp_path
):
    def write_and_read_back(docs_df, output_dir):
        index_df = write_training_order(
            docs_df,
            str(output_dir),
            encoder,
            sequence_length=64,
            sequences_per_shard=20,
        )
        return collect_sorted(index_df), [
            file.read_bytes() for file in sorted(output_dir.glob("shard-*"))
        ]

    rows = [
        *((seed % 7 or None, generate_text(seed, 30)) for seed in range(30)),
        *[(3, generate_text("copied", 9))] * 12,
        (None, None),
    ]
    single_partition_output = write_and_read_back(
        documents(spark, rows).coalesce(1), tmp_path / "one"
    )
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    assert (
        write_and_read_back(documents(spark, rows[::-1]), tmp_path / "several")
        == single_partition_output
    )


def test_task_retries_do_not_change_output(spark, settings, encoder, tmp_path):
    def fail_once(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("this task is lost on purpose")
            yield batch

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 4})
    docs_df = documents(spark, [(seed, generate_text(seed, 30)) for seed in range(60)])
    for name, input_df in {
        "calm": docs_df,
        "flaky": docs_df.mapInArrow(fail_once, docs_df.schema),
    }.items():
        write_training_order(
            input_df,
            str(tmp_path / name),
            encoder,
            sequence_length=64,
            sequences_per_shard=20,
        )
    assert np.array_equal(
        *(list(read_sequences(str(tmp_path / name))) for name in ("calm", "flaky"))
    )


def test_failed_write_does_not_commit_partial_shard(tmp_path):
    with pytest.raises(InterruptedError), new_file(str(tmp_path), "shard") as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "shard").exists()


def test_raises_when_documents_change_between_reads(spark, encoder, tmp_path):
    nondeterministic_text = F.expr("reflect('java.util.UUID', 'randomUUID')")
    docs_df = spark.range(50, numPartitions=1).select(
        F.col("id").alias("doc_id"), nondeterministic_text.alias("text")
    )
    with pytest.raises(PythonException, match="changed between two reads"):
        write_training_order(docs_df, str(tmp_path), encoder)
    assert not (tmp_path / "layout.json").exists()
