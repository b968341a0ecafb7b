"""Open files in cluster storage from Python tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

BLOCK_BYTES = 1 << 20


def open_random_access(uri: str) -> pa.NativeFile:
    """Open the file at a Spark-style URI for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def create(uri: str) -> pa.NativeFile:
    """Create a file at a Spark-style URI for sequential writes."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_output_stream(
        path, compression=None, buffer_size=BLOCK_BYTES
    )


def iter_blocks(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Lazily read the byte range ``[start, end)`` in blocks."""
    for offset in range(start, end, BLOCK_BYTES):
        yield file.read_at(min(BLOCK_BYTES, end - offset), offset)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
