"""Fixed-stride token id files that a trainer can read sequentially without Spark.

Slot ``s`` is record ``s % sequences_per_shard`` of shard ``s // sequences_per_shard``, so resuming only requires
the number of sequences consumed. The layout file is written last and marks the folder as complete.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from urllib.parse import quote
from uuid import uuid4

import numpy as np
from pyarrow import NativeFile
from pyarrow.fs import FileSystem

_LAYOUT_FILE = "layout.json"
_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class ShardLayout:
    """Metadata for a folder of shards. At most one sequence is incomplete, and it is padded with ``pad_id``."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_type: str
    pad_id: int
    key: str

    @property
    def sequences(self) -> int:
        """The total number of sequences, one per slot."""
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.id_type).itemsize


def shard_name(shard: int) -> str:
    """Return the file name for a shard."""
    return f"shard-{shard:06d}.bin"


@contextmanager
def new_file(folder: str, name: str) -> Iterator[NativeFile]:
    """Write to a temporary file and rename it on success, so retried or failed tasks can't corrupt the output."""
    file_system, path = resolve_filesystem(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid4().hex}"
    with file_system.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")


def write_layout(folder: str, layout: ShardLayout) -> None:
    """Write the layout file, marking the shards in ``folder`` as complete."""
    with new_file(folder, _LAYOUT_FILE) as stream:
        stream.write(json.dumps(asdict(layout), indent=2).encode())


def read_layout(folder: str) -> ShardLayout:
    """Read the layout of a completed shard folder."""
    file_system, path = resolve_filesystem(folder)
    with file_system.open_input_stream(f"{path}/{_LAYOUT_FILE}") as stream:
        return ShardLayout(**json.loads(stream.read()))


def read_sequences(folder: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``start_slot``."""
    layout = read_layout(folder)
    file_system, path = resolve_filesystem(folder)
    for shard in range(start_slot // layout.sequences_per_shard, layout.shards):
        records_to_skip = max(
            min(start_slot, layout.sequences) - shard * layout.sequences_per_shard, 0
        )
        with file_system.open_input_file(f"{path}/{shard_name(shard)}") as file:
            file.seek(records_to_skip * layout.stride)
            while record := file.read(layout.stride):
                yield np.frombuffer(record, layout.id_type)


def resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or an unescaped, Spark-style URI to a file system and path."""
    return FileSystem.from_uri(
        folder if folder.startswith("/") else quote(folder, safe="/:@")
    )
