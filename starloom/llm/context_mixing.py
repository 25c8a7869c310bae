"""Distributed training and scoring for a byte-level context-mixing language model.

A byte's prediction depends only on its event: the byte plus a few preceding bytes. Spark first counts
the distinct events in the training texts, then aggregates them into a table with one row per context.
That table grows with the corpus and stays distributed. Mixers are trained online on the same counts in
parallel hash partitions (the ``lane`` column) and then merged. A join supplies each partition's contexts.
The model is therefore independent of input partitioning, and each distinct event is processed only once.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.array_sums import BLOCKS_DDL, to_block_batches, total_of
from starloom.llm.batches import (
    iter_chunk_slices,
    apply_text_udf,
    to_struct_array,
    text_bytes,
)
from starloom.llm.bit_model import (
    HISTORY_BYTES,
    NUM_PREDICTORS,
    Mixer,
    bit_counts,
    compute_context_keys,
    extract_events,
)
from starloom.llm.corpus import unpack_row
from starloom.llm.hashing import GOLDEN_RATIO, mix64
from starloom.llm.unigrams import END_TOKEN
from starloom.storage.folders import materialize

EVENTS_PER_LANE = 250_000
# Maximum number of frequent events to broadcast with their costs. The remaining costs come from a join.
MAX_BROADCAST_EVENTS = 1_500_000

_BATCH_SIZE = 1 << 16
_EVENTS_PER_MINIBATCH = 2048
_EVENTS_PER_SORT = 1 << 21
_EVENTS_PER_FLUSH = 1 << 20
_MIN_TABLE_BITS = 16
# Costs are fixed-point integers so that totals don't depend on summation order.
_COST_UNITS_PER_BIT = 1 << 22
_MISSING_COST = -1
_SENTINEL_EVENT = int.from_bytes(END_TOKEN * 8)
# Lowercases A-Z and maps ASCII whitespace to spaces.
_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b" " * 5))
)


@dataclass(frozen=True, eq=False)
class ContextMixingModel:
    """A trained model: the ``count`` per ``event``, next-byte counts (``followers``) per ``context``, and the mixer.

    Both tables are materialized in scratch folders, so the model is only valid within the scope it was trained in.
    """

    events: DataFrame
    contexts: DataFrame
    mixer: Mixer


def train_model(
    docs: DataFrame, *, events_per_lane: int = EVENTS_PER_LANE
) -> ContextMixingModel:
    """Train a model on every byte of every text. With no documents, the model assigns eight bits per byte."""
    partial_counts = docs.select(text_bytes().alias("text")).mapInArrow(
        _count_partition_events, "event bigint, count bigint"
    )
    # The counts are already pre-aggregated, so a map-side combine would rehash every event for little gain.
    totals = (
        partial_counts.repartition("event")
        .groupBy("event")
        .agg(F.sum("count").alias("count"))
    )
    events = materialize(totals, "event_counts")
    num_partitions = _compute_num_partitions(events, events_per_lane)
    next_byte_counts = (
        _repartition_events(events, num_partitions)
        .mapInArrow(_count_next_bytes, "context bigint, byte smallint, count bigint")
        .repartition("context")
        .groupBy("context", "byte")
        .agg(F.sum("count").alias("count"))
        .groupBy("context")
        .agg(F.sort_array(F.collect_list(F.struct("byte", "count"))).alias("followers"))
    )
    contexts = materialize(next_byte_counts, "context_counts")
    states = _copartition_with_contexts(events, contexts, num_partitions).mapInArrow(
        _train_mixer, BLOCKS_DDL
    )
    return ContextMixingModel(
        events, contexts, Mixer.from_state(total_of(states, Mixer.STATE_SIZE))
    )


def with_model_scores(
    docs: DataFrame,
    model: ContextMixingModel,
    max_broadcast_events: int = MAX_BROADCAST_EVENTS,
) -> DataFrame:
    """Add ``score`` (the log10 probability of each text) and ``bits_per_byte``.

    Texts are normalized by lowercasing A-Z, following each word with one space and appending an end token,
    so a null or empty text is just the end token. Scoring does not update the model, and identical texts get
    identical scores regardless of ``max_broadcast_events``. IDs are ignored and other columns pass through.
    """
    return finalize_scores(
        docs.withColumn("score", partial_scores(model, max_broadcast_events)), model
    )


def partial_scores(
    model: ContextMixingModel, max_broadcast_events: int = MAX_BROADCAST_EVENTS
) -> Column:
    """Sum the costs of each text's common events and list its rare ones. No later scoring step needs the text."""
    common_costs = (
        compute_event_costs(
            _most_frequent_events(model.events, max_broadcast_events), model
        )
        .toArrow()
        .sort_by("count")
    )
    cost_tables = _build_cost_tables(
        common_costs["event"].to_numpy(), common_costs["cost"].to_numpy()
    )
    score_texts = partial(
        _score_common_events,
        prices=model.events.sparkSession.sparkContext.broadcast(cost_tables),
    )
    return apply_text_udf(
        score_texts, "struct<n_bytes: bigint, common_cost: bigint, rare: array<bigint>>"
    )


def finalize_scores(docs: DataFrame, model: ContextMixingModel) -> DataFrame:
    """Convert a ``score`` column produced by ``partial_scores`` into the final ``score`` and ``bits_per_byte``."""
    row = F.struct("*").withField("score", F.lit(0.0)).alias("row")
    partially_scored = materialize(
        docs.select(row, "score.*", F.monotonically_increasing_id().alias("id")),
        "partial_scores",
    )
    rare_events = partially_scored.select("id", F.explode("rare").alias("event"))
    costs = materialize(
        compute_event_costs(
            materialize(rare_events.groupBy("event").count(), "rare_events"), model
        ),
        "rare_costs",
    )
    rare_costs = (
        rare_events.join(costs, "event")
        .groupBy("id")
        .agg(F.sum("cost").alias("rare_cost"))
    )
    bits = (
        F.col("common_cost") + F.coalesce("rare_cost", F.lit(0))
    ) / _COST_UNITS_PER_BIT
    scores = {
        "score": -bits * F.log10(F.lit(2)),
        "bits_per_byte": bits / F.col("n_bytes"),
    }
    return unpack_row(
        partially_scored.join(rare_costs, "id", "left").withColumns(scores), *scores
    )


def compute_event_costs(events: DataFrame, model: ContextMixingModel) -> DataFrame:
    """Return each ``event`` with its ``count`` and per-occurrence ``cost``. Events unseen in training are supported."""
    copartitioned = _copartition_with_contexts(
        events, model.contexts, _compute_num_partitions(events, EVENTS_PER_LANE)
    )
    return copartitioned.mapInArrow(
        partial(_compute_partition_costs, mixer=model.mixer),
        "event bigint, count bigint, cost bigint",
    )


def _build_cost_tables(events: np.ndarray, costs: np.ndarray) -> list[np.ndarray]:
    """Build multi-level hash tables of (event, cost) pairs from events sorted by ascending frequency.

    On a collision, the most frequent event keeps the slot and the rest overflow to the next table, so most
    cost lookups need a single memory read.
    """
    tables = []
    remaining = np.column_stack([events, costs])
    while len(remaining) or not tables:
        table_bits = max(len(remaining).bit_length() - 1, _MIN_TABLE_BITS)
        tables.append(np.full((1 << table_bits, 2), (_SENTINEL_EVENT, _MISSING_COST)))
        row_by_slot = np.full(1 << table_bits, -1)
        np.maximum.at(
            row_by_slot,
            _slots(remaining[:, 0], tables, len(tables) - 1),
            np.arange(len(remaining)),
        )
        is_occupied = row_by_slot >= 0
        tables[-1][is_occupied] = remaining[row_by_slot[is_occupied]]
        remaining = np.delete(remaining, row_by_slot[is_occupied], axis=0)
    return tables


def _slots(events: np.ndarray, tables: list[np.ndarray], level: int) -> np.ndarray:
    """Return each event's slot in the table at ``level``. Each level uses a different hash function."""
    hashes = events.view(np.uint64) * np.uint64(
        pow(int(GOLDEN_RATIO), level + 1, 1 << 64)
    )
    hashes >>= 64 - (len(tables[level]) - 1).bit_length()
    return hashes.view(np.int64)


def _look_up_costs(
    events: np.ndarray, tables: list[np.ndarray], level: int = 0
) -> np.ndarray:
    """Return each event's cost scaled by ``_COST_UNITS_PER_BIT``, or ``_MISSING_COST`` if it is not found."""
    stored_events, costs = tables[level].take(_slots(events, tables, level), axis=0).T
    misses = np.flatnonzero(stored_events != events)
    # An empty slot never overflowed, so there is no need to probe the next level.
    misses = misses[costs[misses] != _MISSING_COST]
    costs[misses] = (
        _look_up_costs(events[misses], tables, level + 1)
        if level + 1 < len(tables)
        else _MISSING_COST
    )
    return costs


def _most_frequent_events(events: DataFrame, max_events: int) -> DataFrame:
    """Return the most frequent events, using the lowest count bucket cutoff that keeps at most ``max_events``."""
    count_bucket = F.floor(F.log2("count") * 8)
    histogram = sorted(
        events.groupBy(count_bucket).agg(F.count("*")).collect(), reverse=True
    )
    running_totals = accumulate(size for _, size in histogram)
    return events.where(
        count_bucket.isin(
            [
                bucket
                for (bucket, _), total in zip(histogram, running_totals)
                if total <= max_events
            ]
        )
    )


def _compute_num_partitions(events: DataFrame, events_per_lane: int) -> int:
    return max(-(-events.count() // events_per_lane), 1)


def _event_partition_id(num_partitions: int) -> Column:
    """Hash each event's history to a partition ID. Events sharing a history (at most 256) need the same contexts."""
    return F.pmod(F.xxhash64(F.shiftright("event", 8)), F.lit(num_partitions)).cast(
        "int"
    )


def _repartition_events(events: DataFrame, num_partitions: int) -> DataFrame:
    return events.withColumn(
        "lane", _event_partition_id(num_partitions)
    ).repartitionById(num_partitions, "lane")


def _copartition_with_contexts(
    events: DataFrame, contexts: DataFrame, num_partitions: int
) -> DataFrame:
    """Co-partition events with the contexts they need: events first, then the sorted, deduplicated contexts."""
    context_rows = (
        _repartition_events(events, num_partitions)
        .mapInArrow(_emit_required_contexts, "lane int, context bigint")
        .join(contexts, "context")
    )
    # Use an empty array instead of null: Spark takes quadratic time to send a run of null lists to Python.
    empty_followers = F.array().cast(contexts.schema["followers"].dataType)
    event_rows = events.withColumns(
        {"lane": _event_partition_id(num_partitions), "followers": empty_followers}
    )
    combined = event_rows.unionByName(context_rows, allowMissingColumns=True)
    return combined.repartitionById(num_partitions, "lane").sortWithinPartitions(
        F.asc_nulls_first("context")
    )


def _build_event_stream(texts: list[bytes]) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return the events of the normalized texts in bounded-size chunks, along with the text boundary offsets."""
    normalized = (
        text.translate(_NORMALIZATION_TABLE) + b" " + END_TOKEN for text in texts
    )
    stream = np.frombuffer(b"".join([END_TOKEN * HISTORY_BYTES, *normalized]), np.uint8)
    is_space = stream == ord(" ")
    in_word = ~is_space & (stream != ord(END_TOKEN))
    stream = stream[~is_space | np.roll(in_word, 1)]
    chunk_starts = range(0, len(stream) - HISTORY_BYTES, _BATCH_SIZE)
    chunks = (
        extract_events(stream[start : start + HISTORY_BYTES + _BATCH_SIZE])
        for start in chunk_starts
    )
    return chunks, np.flatnonzero(stream[HISTORY_BYTES - 1 :] == ord(END_TOKEN))


def _score_common_events(texts: list[bytes], prices: Broadcast) -> pa.Array:
    chunks, offsets = _build_event_stream(texts)
    costs = np.empty(offsets[-1], np.int64)
    rare_events = []
    for start, events in zip(range(0, len(costs), _BATCH_SIZE), chunks):
        chunk_costs = costs[start : start + len(events)]
        chunk_costs[:] = _look_up_costs(events.view(np.int64), prices.value)
        rare_events.append(events[chunk_costs == _MISSING_COST].view(np.int64))
    misses = np.flatnonzero(costs == _MISSING_COST)
    costs[misses] = 0
    rare_by_text = pa.ListArray.from_arrays(
        np.searchsorted(misses, offsets).astype(np.int32), np.concatenate(rare_events)
    )
    return to_struct_array(
        n_bytes=np.diff(offsets),
        common_cost=np.add.reduceat(costs, offsets[:-1]),
        rare=rare_by_text,
    )


def _iter_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a partition's events in sorted runs. The buffer is reused, so each run overwrites the previous one."""
    buffer = np.empty(_EVENTS_PER_SORT, np.uint64)
    num_buffered = 0
    text_chunks = (
        batch["text"][row_slice].to_pylist()
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"])
    )
    for events in (
        events for texts in text_chunks for events in _build_event_stream(texts)[0]
    ):
        if num_buffered + len(events) > len(buffer):
            buffer[:num_buffered].sort()
            yield buffer[:num_buffered]
            num_buffered = 0
        buffer[num_buffered : num_buffered + len(events)] = events
        num_buffered += len(events)
    if num_buffered:
        buffer[:num_buffered].sort()
        yield buffer[:num_buffered]


def _count_partition_events(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    empty_state = np.empty(0, np.uint64), np.empty(0, np.int64)
    events, counts = empty_state
    for run in _iter_sorted_runs(batches):
        starts = _find_run_starts(run)
        events = np.append(events, run[starts])
        counts = np.append(counts, np.diff(starts, append=len(run)))
        counts = counts[np.argsort(events, kind="stable")]
        events.sort(kind="stable")
        starts = _find_run_starts(events)
        events = events[starts]
        counts = np.add.reduceat(counts, starts)
        if len(events) >= _EVENTS_PER_FLUSH:
            yield from pa.table(
                {"event": events.view(np.int64), "count": counts}
            ).to_batches(_BATCH_SIZE)
            events, counts = empty_state
    yield from pa.table({"event": events.view(np.int64), "count": counts}).to_batches(
        _BATCH_SIZE
    )


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1]))


def _read_shuffled_events(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a partition's events and counts in a deterministic pseudorandom order."""
    column_pairs = [(batch["event"], batch["count"]) for batch in batches]
    events, counts = (
        pa.chunked_array([pair[i] for pair in column_pairs], pa.int64()).to_numpy()
        for i in (0, 1)
    )
    order = np.argsort(mix64(events.view(np.uint64)))
    return events.view(np.uint64)[order], counts[order]


def _index_next_bytes(events: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct contexts, the distinct (context, byte) keys for ``bit_counts``, and each event's key indices."""
    contexts, context_indices = np.unique(
        compute_context_keys(events), return_inverse=True
    )
    return contexts, *np.unique(
        context_indices << 8 | events.astype(np.uint8), return_inverse=True
    )


def _count_next_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    events, occurrences = _read_shuffled_events(batches)
    contexts, keys, key_indices = _index_next_bytes(events)
    counts = np.zeros(len(keys), np.int64)
    np.add.at(counts, key_indices.ravel(), np.tile(occurrences, NUM_PREDICTORS))
    columns = {
        "context": contexts[keys >> 8],
        "byte": (keys & 255).astype(np.int16),
        "count": counts,
    }
    yield from pa.table(columns).to_batches(_BATCH_SIZE)


def _emit_required_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if event_batches := list(batches):
        contexts = np.sort(
            compute_context_keys(_read_shuffled_events(event_batches)[0]), axis=None
        )
        contexts = contexts[_find_run_starts(contexts)]
        partition_ids = np.full(
            len(contexts), event_batches[0]["lane"][0].as_py(), np.int32
        )
        yield pa.record_batch({"lane": partition_ids, "context": contexts})


def _iter_minibatches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (events, context bit counts, occurrences) minibatches from a ``_copartition_with_contexts`` partition."""
    batches = iter(batches)
    event_batches = []
    first_contexts = []
    for batch in batches:
        event_batches.append(
            batch[: batch["context"].null_count].select(["event", "count"])
        )
        if len(event_batches[-1]) < len(batch):
            first_contexts.append(batch[len(event_batches[-1]) :])
            break
    events, occurrences = _read_shuffled_events(event_batches)
    contexts, query_keys, key_indices = _index_next_bytes(events)

    counts = np.zeros((len(query_keys), 8, 2), np.float32)
    for batch in chain(first_contexts, batches):
        context_indices, next_byte_counts = (
            np.searchsorted(contexts, batch["context"].to_numpy()),
            batch["followers"],
        )
        byte, count = (
            field.to_numpy() for field in next_byte_counts.flatten().flatten()
        )
        observed_keys = (
            np.repeat(context_indices, next_byte_counts.value_lengths().to_numpy()) << 8
            | byte
        )
        key_slice = slice(
            *np.searchsorted(
                query_keys, [context_indices[0] << 8, context_indices[-1] + 1 << 8]
            )
        )
        counts[key_slice] = bit_counts(query_keys[key_slice], observed_keys, count)

    for start in range(0, len(events), _EVENTS_PER_MINIBATCH):
        minibatch = slice(start, start + _EVENTS_PER_MINIBATCH)
        yield events[minibatch], np.ascontiguousarray(
            counts[key_indices[:, minibatch]].swapaxes(1, 2)
        ), occurrences[minibatch]


def _train_mixer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    mixer = Mixer()
    for events, counts, occurrences in _iter_minibatches(batches):
        mixer.learn(events, counts, occurrences.astype(np.float32))
    yield from to_block_batches(mixer.state())


def _compute_partition_costs(
    batches: Iterator[pa.RecordBatch], mixer: Mixer
) -> Iterator[pa.RecordBatch]:
    for events, counts, occurrences in _iter_minibatches(batches):
        costs = np.rint(mixer.cost(events, counts) * _COST_UNITS_PER_BIT).astype(
            np.int64
        )
        yield pa.record_batch(
            {"event": events.view(np.int64), "count": occurrences, "cost": costs}
        )
