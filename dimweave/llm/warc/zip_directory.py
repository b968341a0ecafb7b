"""Locate the members of a ZIP or ZIP64 file by reading only its central directory."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# ZIP record formats as (signature, layout) pairs. Each layout unpacks only the fields used here.
_EOCD = b"PK\x05\x06", struct.Struct("<4s8xIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<4s4xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<4s36xQQ")
_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<4s4xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4s22xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_EXTRA_ID = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF_8_NAME = 0x0001, 0x0800


class Member(NamedTuple):
    """A file in the package. ``size`` is its size in the archive, after any compression."""

    name: str
    method: int
    header_offset: int
    size: int


def iter_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the central directory's entries. Raises ``ValueError`` if it is missing or corrupt."""
    directory = file.read_at(*_locate_central_directory(file))
    entry_offset = 0
    while entry_offset < len(directory):
        fields = _unpack(_DIRECTORY_ENTRY, directory, entry_offset)
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = fields
        name_offset = entry_offset + _DIRECTORY_ENTRY[1].size
        extra_offset = name_offset + name_len
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF_8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"the member {name} is encrypted")
        extra = directory[extra_offset : extra_offset + extra_len]
        _, size, header_offset = _resolve_zip64_values(
            [uncompressed_size, size, header_offset], extra
        )
        yield Member(name, method, header_offset, size)
        entry_offset = extra_offset + extra_len + comment_len


def read_data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data.

    This reads the local header, which may be longer than the central directory entry.
    """
    header_size = _LOCAL_HEADER[1].size
    name_len, extra_len = _unpack(
        _LOCAL_HEADER, file.read_at(header_size, member.header_offset)
    )
    return member.header_offset + header_size + name_len + extra_len


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    locator_size = _ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + _EOCD[1].size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    eocd_offset = _find_eocd_offset(tail)
    if eocd_offset >= locator_size and tail.startswith(
        _ZIP64_LOCATOR[0], eocd_offset - locator_size
    ):
        (zip64_eocd_offset,) = _unpack(_ZIP64_LOCATOR, tail, eocd_offset - locator_size)
        return _unpack(
            _ZIP64_EOCD, file.read_at(_ZIP64_EOCD[1].size, zip64_eocd_offset)
        )
    return _unpack(_EOCD, tail, eocd_offset)[:2]


def _find_eocd_offset(tail: bytes) -> int:
    """Return the offset of the end of central directory (EOCD) record in ``tail``.

    The signature can also appear inside a comment, so a match is accepted only if its own comment
    ends exactly at the end of the file.
    """
    signature, layout = _EOCD
    offset = len(tail)
    while (offset := tail.rfind(signature, 0, offset)) >= 0:
        trailing_len = len(tail) - offset - layout.size
        if trailing_len >= 0 and _unpack(_EOCD, tail, offset)[2] == trailing_len:
            return offset
    raise ValueError("not a ZIP file, or one that was cut off")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels, in order, with values from the ZIP64 extra field."""
    n_sentinels = values.count(_ZIP64_SENTINEL)
    while n_sentinels and len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if (
            header_id == _ZIP64_EXTRA_ID
            and min(size, len(extra) - 4) >= 8 * n_sentinels
        ):
            zip64_values = iter(struct.unpack_from(f"<{n_sentinels}Q", extra, 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + size :]
    return values


def _unpack(
    record_format: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple:
    signature, layout = record_format
    if not data.startswith(signature, offset) or offset + layout.size > len(data):
        raise ValueError("the ZIP directory is damaged")
    return layout.unpack_from(data, offset)[1:]
