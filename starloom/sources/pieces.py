"""Split large files at record boundaries so that multiple tasks can read each file in parallel.

Whether a byte is inside quotes depends on all preceding bytes. Each byte range is therefore scanned for
both possible starting states, and a window over the scan results resolves its actual state. That state is
used to find the range's first record boundary, and each split extends from one boundary to the next.
"""

import re
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import quote as percent_encode

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.values import or_zero
from starloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

RANGE_BYTES = 16 * 1024**2

_LOOKAHEAD_BYTES = 64 * 1024
# These files are not splittable: PyArrow decompresses them on read, which only works from the start.
_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|gz|lz4|zst)$"


class Syntax(NamedTuple):
    """Format-specific rules for finding record boundaries in a byte range, decoded as one character per byte.

    A range may only end after a byte matching ``joint``. ``tally`` takes the range's text and starting quote
    state, and returns the ending quote state and the change in the running count. ``border`` also takes the
    running count, and returns the first offset where a split can start, or None if there is none.
    """

    joint: re.Pattern[bytes]
    tally: Callable[[str, bool], tuple[bool, int]]
    border: Callable[[str, bool, int], int | None]


def resolve_file_system(file_path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system for a listed file and its path within that file system."""
    return FileSystem.from_uri(percent_encode(file_path, safe="/:@"))


def divide(files: DataFrame, syntax: Syntax) -> DataFrame:
    """Return file splits as ``file_path``, ``folder``, byte offsets ``begin`` and ``end``, and starting ``count``.

    ``end`` is null for a file's last split. Small or compressed files produce a single split.
    """
    size = F.col("size_bytes")
    range_bytes = RANGE_BYTES
    should_split = (size > range_bytes) & ~F.col("file_path").rlike(
        _COMPRESSED_SUFFIX_PATTERN
    )
    bounds = {"begin": F.lit(0), "end": F.lit(None).cast("bigint"), "count": F.lit(0)}
    unsplit_df = (
        files.where(~should_split).select("file_path", "folder").withColumns(bounds)
    )
    num_partitions = (
        files.where(should_split).agg(F.sum(F.ceil(size / range_bytes))).first()[0]
    )
    if not num_partitions:
        return unsplit_df

    @F.udf("array<struct<quoted:boolean,added:bigint>>", useArrow=False)
    def scan_range(path: str, start: int) -> list[tuple[bool, int]]:
        _, text = _read_range(path, start, range_bytes, syntax.joint)
        return [syntax.tally(text, quoted) for quoted in (False, True)]

    @F.udf("bigint", useArrow=False)
    def find_first_boundary(
        path: str, start: int, quoted: bool, count: int
    ) -> int | None:
        if not start:
            return 0
        offset, text = _read_range(path, start, range_bytes, syntax.joint)
        boundary = syntax.border(text, quoted, count)
        return None if boundary is None else offset + boundary

    start_offsets = F.explode(F.sequence(F.lit(0), size - 1, F.lit(range_bytes))).alias(
        "start"
    )
    ranges_df = (
        files.where(should_split)
        .select("file_path", "folder", start_offsets)
        .repartition(num_partitions)
    )
    # A deterministic UDF would be inlined into the filter and pushed down below the repartition.
    begin = find_first_boundary.asNondeterministic()(
        "file_path", "start", "quoted", "count"
    )
    splits_df = (
        _with_parser_states(
            ranges_df.withColumn("tallies", scan_range("file_path", "start"))
        )
        .repartition(num_partitions)
        .withColumn("begin", begin)
        .dropna(subset="begin")
        .withColumn(
            "end",
            F.lead("begin").over(Window.partitionBy("file_path").orderBy("start")),
        )
    )
    return unsplit_df.union(
        splits_df.select(*unsplit_df.columns).repartition(num_partitions)
    )


def _with_parser_states(ranges_df: DataFrame) -> DataFrame:
    """Add each range's starting quote state (``quoted``) and running ``count``.

    A range preserves, flips or resets the quote state, so the parity of flips since the last reset determines it.
    """
    preceding = (
        Window.partitionBy("file_path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unquoted_scan = F.col("tallies")[0]
    quoted_scan = F.col("tallies")[1]
    flips_at_reset = F.last(
        F.when(unquoted_scan["quoted"] == quoted_scan["quoted"], F.col("flips")),
        ignorenulls=True,
    )
    count_delta = F.when(F.col("quoted"), quoted_scan["added"]).otherwise(
        unquoted_scan["added"]
    )
    return (
        ranges_df.withColumn(
            "flips", F.count_if(unquoted_scan["quoted"]).over(preceding)
        )
        .withColumn(
            "quoted",
            (F.col("flips") - or_zero(flips_at_reset.over(preceding))) % 2 == 1,
        )
        .withColumn("count", or_zero(F.sum(count_delta).over(preceding)))
    )


def _read_range(
    file_path: str, start: int, length: int, alignment_pattern: re.Pattern[bytes]
) -> tuple[int, str]:
    """Return a range's offset and text, advancing both ends until they follow a match of ``alignment_pattern``."""
    file_system, path = resolve_file_system(file_path)
    with file_system.open_input_file(path) as file:

        def align_offset(position: int, limit: int) -> int:
            while 0 < position < limit:
                if match := alignment_pattern.search(
                    file.read_at(_LOOKAHEAD_BYTES, position - 1)
                ):
                    return position + match.start()
                position += _LOOKAHEAD_BYTES
            return min(position, limit)

        end = min(start + length, file.size())
        if (offset := align_offset(start, end)) >= end:
            return offset, ""
        return offset, file.read_at(
            align_offset(end, file.size()) - offset, offset
        ).decode("latin-1")
