"""Column functions for arrays of word spans: zero-based, half-open ``[start, stop)`` intervals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.values import bind_once

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order. Null input returns an empty array."""

    def merge_sorted(starts: Column, stops: Column) -> Column:
        # With starts and stops sorted independently, there is a gap wherever a start exceeds the previous stop.
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(stops, i - 1))
        )
        merged_stops = F.filter(
            stops,
            lambda stop, i: (i == F.size(stops) - 1) | (F.get(starts, i + 1) > stop),
        )
        return F.zip_with(
            merged_starts,
            merged_stops,
            lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
        )

    endpoints = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["stop"]).alias("stops"),
    )
    return F.coalesce(
        bind_once(endpoints, lambda x: merge_sorted(x["starts"], x["stops"])),
        F.array().cast(SPANS_TYPE),
    )


def count_covered_words(spans: Column) -> Column:
    """Count the words covered by the spans, which must not overlap."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
