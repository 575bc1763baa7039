"""Binary files that tasks write to the shared file system and map into memory."""

import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs

from echoless.llm.arrays import lengths_to_offsets

WORD_BYTES = 8


def write_sections(
    folder_uri: str, magic: bytes, sections: Sequence[np.ndarray]
) -> str:
    """Write arrays to a new file in the folder, and return its name.

    The file holds eight magic bytes, the number of sections, the size of each in bytes, and the sections, each padded
    to a multiple of eight bytes. Numbers are 64-bit and little-endian. Every attempt of a task takes a new name, and
    readers go by a table of the names that successful tasks returned, so a half-written file is never read.
    """
    name = f"{uuid.uuid4().hex}.bin"
    file_system, path = _resolve_filesystem(f"{folder_uri}/{name}")
    with file_system.open_output_stream(path) as file:
        file.write(
            magic
            + np.array(
                [len(sections), *(section.nbytes for section in sections)], "<u8"
            ).tobytes()
        )
        for section in sections:
            file.write(section.tobytes() + bytes(-section.nbytes % WORD_BYTES))
    return name


def mmap_sections(file_uri: str, magic: bytes) -> list[np.ndarray]:
    """The bytes of each section. A file on a mounted file system is mapped, and one in a remote store is fetched."""
    file_system, path = _resolve_filesystem(file_uri)
    is_mounted = isinstance(file_system, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_mounted else file_system.open_input_file(path)
    ) as file:
        content = np.frombuffer(file.read_buffer(), np.uint8)
    if content[:WORD_BYTES].tobytes() != magic:
        raise ValueError(f"{file_uri} is not a {magic.decode()} file")
    count = int(np.frombuffer(content, "<i8", 1, WORD_BYTES)[0])
    sizes = np.frombuffer(content, "<i8", count, 2 * WORD_BYTES)
    starts = (count + 2) * WORD_BYTES + lengths_to_offsets(sizes + -sizes % WORD_BYTES)
    if starts[-1] != len(content):
        raise ValueError(f"{file_uri} has {len(content)} bytes instead of {starts[-1]}")
    return [content[start : start + size] for start, size in zip(starts, sizes)]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
