"""Exact substring deduplication using relative Lempel-Ziv parsing.

The corpus serves as its own reference. Factorizing every document against every reference block would be
quadratic, so blocks are partitioned by content: documents are split into overlapping passages, each keyed by
its anchor, the minimum k-gram hash of its windows. Identical windows have the same anchor, so the block for a
passage's anchor contains all its long factors, and parsing against it is equivalent to using the full corpus.

Hashes are used only for routing. Every span is verified by comparing the actual words.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starloom.llm.batches import (
    iter_chunk_slices,
    group_by_parent_index,
    apply_text_udf,
    to_struct_array,
)
from starloom.llm.corpus import DOCUMENT_KEY, document_key, unpack_row, pack_row
from starloom.llm.hashing import HashedWords
from starloom.llm.relative_lz import ReferenceBlock
from starloom.llm.spans import merge_spans, count_covered_words
from starloom.operators.skew import prepare_for_skew_join
from starloom.storage.folders import materialize

WINDOW_WORDS = 35
# An anchor with more passages than this is spread across multiple blocks if many of them are distinct.
PASSAGES_PER_BLOCK = 2000

_MAX_CACHED_PASSAGES = 100_000
_ROUTED_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "passage": pa.binary(),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    passages_per_block: int = PASSAGES_PER_BLOCK,
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs at another position in any document.

    Every row is returned with its deduplicated ``text``, the original ``n_words``, ``n_removed``, and
    ``removed_spans`` as word offsets. All occurrences are removed, including the first, and duplicate rows count
    as separate occurrences. Whitespace in the remaining text is preserved. Null texts and texts shorter than a
    window are unchanged. Other columns pass through unless an output column has the same name.
    """
    keyed_docs = docs.select(document_key().alias(DOCUMENT_KEY), pack_row())
    key_type = keyed_docs.schema[DOCUMENT_KEY].dataType.simpleString()
    # Use full rows in both joins so that Spark shuffles the texts once and reuses the exchange.
    spans = (
        keyed_docs.join(
            _find_candidate_passages(docs, window_words, passages_per_block),
            DOCUMENT_KEY,
        )
        .mapInArrow(
            partial(_route_passages, window_words=window_words),
            f"{DOCUMENT_KEY} {key_type}, block bigint, start int, stop int, passage binary",
        )
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(
            partial(_parse_blocks, window_words=window_words),
            f"{DOCUMENT_KEY} {key_type}, start int, stop int",
        )
        .groupBy(DOCUMENT_KEY)
        .agg(merge_spans(F.collect_set(F.struct("start", "stop"))).alias("spans"))
    )
    docs_with_spans = keyed_docs.join(
        prepare_for_skew_join(spans, DOCUMENT_KEY), DOCUMENT_KEY, "left"
    ).select(
        "row",
        F.col("row.text").alias("text"),
        F.coalesce("spans", F.array()).alias("spans"),
    )
    deduplicated = docs_with_spans.withColumn(
        "cut",
        apply_text_udf(
            _remove_spans_batch, "struct<n_words: bigint, rest: binary>", "spans"
        ),
    )
    output_cols = {
        "text": F.coalesce(F.col("cut.rest").cast("string"), "text"),
        "n_words": F.col("cut.n_words"),
        "n_removed": count_covered_words(F.col("spans")),
        "removed_spans": F.col("spans"),
    }
    return unpack_row(deduplicated.withColumns(output_cols), *output_cols)


def _find_candidate_passages(
    docs: DataFrame, window_words: int, passages_per_block: int
) -> DataFrame:
    """Return each document's ``passages`` whose anchor occurs more than once. Only these can contain duplicates."""
    anchors_col = apply_text_udf(
        partial(_extract_anchors, window_words=window_words),
        "array<struct<anchor: bigint, start: int, stop: int, variant: tinyint>>",
    )
    anchors = materialize(
        docs.select(
            document_key().alias(DOCUMENT_KEY), anchors_col.alias("found")
        ).select(DOCUMENT_KEY, F.inline("found")),
        "anchors",
    )
    # Identical passages share a variant, and it takes hundreds of distinct passages to cover all 64 variants.
    is_high_cardinality = F.bit_or(F.expr("shiftleft(1L, variant)")) == -1
    anchor_stats = anchors.groupBy("anchor").agg(
        F.count("*").alias("size"), is_high_cardinality.alias("is_varied")
    )
    is_hot = F.col("is_varied") & (F.col("size") > passages_per_block)
    shared_anchors = prepare_for_skew_join(
        anchor_stats.where(F.col("size") > 1).select(
            "anchor", is_hot.alias("is_crowded")
        ),
        "anchor",
    )
    passages = F.collect_set(F.struct("anchor", "start", "stop", "is_crowded")).alias(
        "passages"
    )
    return materialize(
        anchors.join(shared_anchors, "anchor").groupBy(DOCUMENT_KEY).agg(passages),
        "shared_passages",
    )


def _extract_anchors(texts: list[bytes], window_words: int) -> pa.Array:
    words = HashedWords(texts)
    passages = words.winnow(max(window_words // 4, 1), window_words)
    variant = (words.checksums(passages) >> 58).astype(np.int8)
    fields = to_struct_array(
        anchor=passages.fingerprint,
        start=passages.start,
        stop=passages.stop,
        variant=variant,
    )
    return group_by_parent_index(passages.owner, len(texts), fields)


class _PassageRouter:
    """Routes one task's passages to blocks while limiting skew.

    From its third occurrence in the task, a passage is a known duplicate and goes to an arbitrary block without
    its text. Passages with a hot anchor (``is_crowded``) are split into windows, each routed by its own hash.
    """

    def __init__(self, window_words: int) -> None:
        self._window_words = window_words
        self._sightings: Counter[bytes] = Counter()
        self._settled = 0

    def route(
        self, words: list[bytes], anchor: int, start: int, stop: int, is_crowded: bool
    ) -> Iterator[tuple]:
        """Yield the ``(block, start, stop, passage)`` rows for this passage."""
        if len(self._sightings) >= _MAX_CACHED_PASSAGES:
            self._sightings.clear()
        passage = b" ".join(words[start:stop])
        self._sightings[passage] += 1
        if self._sightings[passage] > 2:
            self._settled += 1
            yield self._settled, start, stop, None
        elif not is_crowded:
            yield anchor, start, stop, passage
        elif stop - start == self._window_words:
            yield xxh3_64_intdigest(passage) >> 1, start, stop, passage
        else:
            for window_start in range(start, stop - self._window_words + 1):
                yield from self.route(
                    words,
                    anchor,
                    window_start,
                    window_start + self._window_words,
                    is_crowded,
                )


def _route_passages(
    batches: Iterator[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    router = _PassageRouter(window_words)
    for batch in batches:
        texts = batch["row"].field("text").cast(pa.binary())
        for chunk in iter_chunk_slices(texts):
            doc_indices, routed = [], []
            for doc_index, passages in enumerate(
                batch["passages"][chunk].to_pylist(), chunk.start
            ):
                words = texts[doc_index].as_py().split()
                for passage in passages:
                    routed.extend(router.route(words, **passage))
                doc_indices.extend([doc_index] * (len(routed) - len(doc_indices)))
            yield pa.record_batch(list(zip(*routed)), _ROUTED_SCHEMA).add_column(
                0, DOCUMENT_KEY, batch[DOCUMENT_KEY].take(doc_indices)
            )


def _parse_blocks(
    batches: Iterator[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    """Index and parse passages one batch at a time, yielding duplicate spans. Input must be sorted by block.

    The last block of a batch may continue in the next batch, so its distinct passages are carried over.
    """
    carryover = []
    for batch in batches:
        has_text = batch["passage"].is_valid()
        yield batch.filter(batch["passage"].is_null()).select(
            [DOCUMENT_KEY, "start", "stop"]
        )
        if not has_text.true_count:
            continue
        rows = pa.concat_batches([*carryover, batch.filter(has_text)])
        encoded = rows["passage"].dictionary_encode()
        _, first_indices, counts = np.unique(
            encoded.indices.to_numpy(), return_index=True, return_counts=True
        )
        passage_ids, start, stop = ReferenceBlock(
            encoded.dictionary, counts
        ).repeated_spans(window_words)

        spans = pa.table(
            {"passage": passage_ids.astype(np.int32), "start": start, "stop": stop}
        )
        occurrences = pa.table(
            {"passage": encoded.indices, "row": np.arange(len(rows))}
        )
        row_spans = occurrences.join(
            spans, "passage", join_type="inner", use_threads=False
        )
        source_rows = rows.select([DOCUMENT_KEY, "start"]).take(
            row_spans["row"].to_numpy()
        )
        offset = source_rows["start"].to_numpy()
        endpoints = {
            name: (offset + row_spans[name].to_numpy()).astype(np.int32)
            for name in ("start", "stop")
        }
        yield pa.record_batch({DOCUMENT_KEY: source_rows[DOCUMENT_KEY], **endpoints})

        blocks = rows["block"].to_numpy()
        carryover = [rows.take(first_indices[blocks[first_indices] == blocks[-1]])]


def _remove_spans_batch(
    texts: list[bytes], spans: pa.Array
) -> list[tuple[int, bytes | None]]:
    """Return each text's original word count and its remaining text, which is None if it has no spans to remove."""
    return [
        _remove_spans(text, doc_spans) if doc_spans else (len(text.split()), None)
        for text, doc_spans in zip(texts, spans.to_pylist())
    ]


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> tuple[int, bytes]:
    codes = np.frombuffer(b" " + text, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    word_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [
        0,
        *(word_offsets[span[name]] for span in spans for name in ("start", "stop")),
        len(text),
    ]
    remaining = b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
    return len(word_offsets) - 1, (
        remaining.rstrip() if boundaries[-2] == len(text) else remaining
    )
