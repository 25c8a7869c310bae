"""Split files of any size into JSON documents or CSV records without loading them fully into memory.

Spark's built-in readers are unsuitable because they normalize numbers and line breaks, and return partial
results for malformed JSON files. This module only frames records. Fields are parsed later, in the JVM.
"""

import io
import json
import re
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from itertools import batched
from typing import Any, NamedTuple, TextIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.session import pickle_module_by_value
from starloom.sources.pieces import Syntax, divide, resolve_file_system

pickle_module_by_value(__name__)

BLOCK_CHARACTERS = 1 << 20

_ROWS_PER_BATCH = 10_000
_NON_WHITESPACE = re.compile(r"[^ \t\r\n]")
_LINE_BREAK = re.compile(r"[\r\n][ \t\r\n]*")
# A truncated non-string token starts at most this many characters before the end of the block.
_MAX_TRUNCATED_TOKEN_LENGTH = 12
_ENDS_IN_QUOTES = re.compile(
    r'(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+'
)
_ESCAPE = re.compile(r"\\.", re.DOTALL)
_PLAIN_STRING = re.compile(r'"[^"]*+"')
_STRING_OR_DELIMITER = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{},]', re.DOTALL)
_DEPTH_DELTAS = {"[": 1, "{": 1, "]": -1, "}": -1}


class FileSplit(NamedTuple):
    """A split's position in its file. ``count`` is the syntax's running count; ``whole_file`` opens the full file."""

    is_first: bool = True
    is_last: bool = True
    count: int = 0
    whole_file: Callable[[], AbstractContextManager[TextIO]] | None = None


_WHOLE_FILE_SPLIT = FileSplit()


def frame_records(
    files: DataFrame, cut: Callable[..., Iterator[tuple]], columns: str, syntax: Syntax
) -> DataFrame:
    """Apply ``cut`` to each file split and return its records as ``file_path``, ``folder`` and ``columns``.

    Content comes from the ``body`` column if present, and is otherwise read from the file path with PyArrow.
    Files with a large ``size_bytes`` are split at the boundaries found by ``syntax`` and read in parallel.
    """
    schema = StructType.fromDDL(f"file_path string, folder string, {columns}")
    arrow_schema = to_arrow_schema(schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for file in (
            file.as_py() for batch in batches for file in batch.to_struct_array()
        ):
            path, begin, end = file["file_path"], file.get("begin", 0), file.get("end")
            split = FileSplit(
                begin == 0,
                end is None,
                file.get("count", 0),
                partial(_open_text_range, path),
            )
            with (
                io.StringIO(file["body"], newline="\n")
                if "body" in file
                else _open_text_range(path, begin, end)
            ) as text:
                yield from (
                    (path, file["folder"], *row) for row in cut(text, piece=split)
                )

    def frame_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_rows(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), arrow_schema)

    if "size_bytes" in files.columns and "body" not in files.columns:
        return divide(files, syntax).mapInArrow(frame_batches, schema)
    return files.select(
        "file_path", "folder", *{"body"}.intersection(files.columns)
    ).mapInArrow(frame_batches, schema)


@contextmanager
def _open_text_range(
    file_path: str, begin: int = 0, end: int | None = None
) -> Iterator[TextIO]:
    file_system, path = resolve_file_system(file_path)
    is_whole_file = begin == 0 and end is None
    with (
        file_system.open_input_stream(path)
        if is_whole_file
        else file_system.open_input_file(path)
    ) as file:
        stream = (
            file
            if is_whole_file
            else file.get_stream(begin, (end or file.size()) - begin)
        )
        with io.TextIOWrapper(
            pa.BufferedInputStream(stream, BLOCK_CHARACTERS), "utf-8", "replace", "\n"
        ) as text:
            yield text


def json_documents(
    text: TextIO, piece: FileSplit = _WHOLE_FILE_SPLIT
) -> Iterator[tuple[str | None, bool | None]]:
    """Yield ``(document, None)`` for each object in a JSON array, followed by ``(None, is_valid)``.

    Each document is a single line. A file is one valid array of objects if and only if all its splits are valid.
    """
    try:
        yield from (
            (document, None) for document in _JsonArrayParser(text).objects(piece)
        )
    except (ValueError, RecursionError):
        yield None, False
    else:
        yield None, True


def _scan_json_state(text: str, quoted: bool) -> tuple[bool, int]:
    unquoted_text, open_quote, _ = _PLAIN_STRING.sub(
        "", _ESCAPE.sub("", '"' * quoted + text)
    ).partition('"')
    return bool(open_quote), sum(
        delta * unquoted_text.count(bracket) for bracket, delta in _DEPTH_DELTAS.items()
    )


def _find_json_boundary(text: str, quoted: bool, depth: int) -> int | None:
    for token in _STRING_OR_DELIMITER.finditer('"' * quoted + text):
        if token[0] == "," and depth == 1:
            return token.start() - quoted
        depth += _DEPTH_DELTAS.get(token[0], 0)
    return None


# The running count is the nesting depth, and splits start at a comma between two documents.
JSON_SYNTAX = Syntax(re.compile(rb"[^\\]"), _scan_json_state, _find_json_boundary)


class _JsonArrayParser:
    def __init__(self, text: TextIO) -> None:
        self._text, self._block, self._at = text, "", 0
        self._repeats_a_key = False
        self._decoder = json.JSONDecoder(
            object_pairs_hook=self._note_repeats, parse_constant=_reject_json_constant
        )

    def objects(self, piece: FileSplit) -> Iterator[str]:
        if piece.is_first:
            self._expect("[")
            if self._next_character() != "]":
                yield self._object()
        while self._expect(",", "]" if piece.is_last else "") == ",":
            yield self._object()
        self._expect("")

    def _object(self) -> str:
        """Return the next object's source text without line breaks, keeping the last value of any duplicate key."""
        if self._next_character() != "{":
            raise ValueError("not an object")
        self._repeats_a_key = False
        end = self._end_of_value()
        raw_json, self._at = self._block[self._at : end], end
        if self._repeats_a_key:
            return _serialize_json(
                json.loads(raw_json, parse_int=str.encode, parse_float=str.encode)
            )
        return _LINE_BREAK.sub("", raw_json)

    def _end_of_value(self) -> int:
        while True:
            try:
                return self._decoder.raw_decode(self._block, self._at)[1]
            except json.JSONDecodeError as error:
                may_be_truncated = (
                    error.pos >= len(self._block) - _MAX_TRUNCATED_TOKEN_LENGTH
                    or "Unterminated" in error.msg
                )
                if not (may_be_truncated and self._read_on()):
                    raise

    def _expect(self, *allowed: str) -> str:
        if (char := self._next_character()) not in allowed:
            raise ValueError(f"unexpected {char!r}")
        self._at += 1
        return char

    def _next_character(self) -> str:
        while not (match := _NON_WHITESPACE.search(self._block, self._at)):
            self._at = len(self._block)
            if not self._read_on():
                return ""
        self._at = match.start()
        return match[0]

    def _read_on(self) -> bool:
        remaining = self._block[self._at :]
        self._block, self._at = (
            remaining + self._text.read(max(BLOCK_CHARACTERS, len(remaining))),
            0,
        )
        return len(self._block) > len(remaining)

    def _note_repeats(self, pairs: list[tuple[str, Any]]) -> None:
        self._repeats_a_key |= len(dict(pairs)) < len(pairs)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} isn't JSON")


def _serialize_json(value: Any) -> str:
    """Serialize a value to JSON. Numbers are passed as bytes to preserve their original formatting."""
    match value:
        case bytes():
            return value.decode()
        case list():
            return f"[{','.join(map(_serialize_json, value))}]"
        case dict():
            return (
                "{"
                + ",".join(
                    f"{json.dumps(key)}:{_serialize_json(item)}"
                    for key, item in value.items()
                )
                + "}"
            )
    return json.dumps(value)


def csv_records(
    text: TextIO, quoting: bool, piece: FileSplit = _WHOLE_FILE_SPLIT
) -> Iterator[tuple[str, int, str]]:
    """Yield ``(header, position, record)`` for each non-empty record. Positions are zero-based within the file."""
    header = None
    if piece.count:
        with piece.whole_file() as file:
            header, _, _ = next(csv_records(file, quoting))
    records = filter(
        None, map(_strip_line_ending, _iter_csv_records(text) if quoting else text)
    )
    for position, record in enumerate(records, piece.count):
        header = header or record
        yield header, position, record


def csv_syntax(quoting: bool) -> Syntax:
    """Build the CSV syntax, which counts non-empty record starts and splits at line starts outside quotes."""

    def scan_state(text: str, quoted: bool) -> tuple[bool, int]:
        records_started = 0
        for line in io.StringIO(text, newline="\n"):
            records_started += not quoted and line not in ("\n", "\r\n")
            quoted = quoting and _ends_in_quotes(line, quoted)
        return quoted, records_started

    def find_boundary(text: str, quoted: bool, _: int) -> int | None:
        offset = 0
        for line in io.StringIO(text, newline="\n"):
            if not quoted:
                return offset
            offset = offset + len(line)
            quoted = _ends_in_quotes(line, quoted)
        return None

    return Syntax(re.compile(rb"\n"), scan_state, find_boundary)


def _ends_in_quotes(line: str, starts_in_quotes: bool) -> bool:
    return (
        bool(_ENDS_IN_QUOTES.fullmatch('"' * starts_in_quotes + line))
        if '"' in line
        else starts_in_quotes
    )


def _iter_csv_records(lines: TextIO) -> Iterator[str]:
    """Yield records, joining multiline quoted fields. Lines of an unterminated field are yielded individually."""
    pending_lines: list[str] = []
    for line in lines:
        if _ends_in_quotes(line, bool(pending_lines)):
            pending_lines.append(line)
        else:
            yield "".join(pending_lines) + line
            pending_lines.clear()
    yield from pending_lines


def _strip_line_ending(record: str) -> str:
    return record[:-2] if record.endswith("\r\n") else record.removesuffix("\n")
