"""Locate the members of a ZIP file with a few range reads, without extracting the archive."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

# Record layouts from the ZIP specification, as (signature, struct format) pairs. Unused fields are
# skipped with `x` pad bytes.
_EOCD_RECORD = b"PK\x05\x06", "<H4xHIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<4xQ4x"
_ZIP64_EOCD_RECORD = b"PK\x06\x06", "<12xI12xQQQ"
_CENTRAL_HEADER = b"PK\x01\x02", "<4xHH4xIIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<22xHH"

STORED, DEFLATED = 0, 8
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800
_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF

RAW_DEFLATE = -zlib.MAX_WBITS
GZIP = zlib.MAX_WBITS + 16
_CHUNK_BYTES = 1 << 20

RecordLayout = tuple[bytes, str]


class CorruptArchiveError(ValueError):
    """Raised when archive data does not match the expected format."""


@dataclass(frozen=True)
class ZipMember:
    """A central directory entry. `packed_size` is the compressed size, `size` the uncompressed."""

    name: str
    method: int
    crc32: int
    packed_size: int
    size: int
    header_offset: int


def members(file: pa.NativeFile) -> list[ZipMember]:
    """Read the central directory entries, using ZIP64 values where 32-bit fields overflowed."""
    entry_count, directory_size, offset = _locate_central_directory(file)
    directory = read_range(file, offset, directory_size)
    pos = 0
    entries = []
    for _ in range(entry_count):
        flags, method, crc32, packed_size, size, *field_lengths, header_offset = (
            _unpack_record(_CENTRAL_HEADER, directory, pos)
        )
        name_start = pos + _record_size(_CENTRAL_HEADER)
        extra_start = name_start + field_lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise CorruptArchiveError(f"{name} is encrypted")
        extra = directory[extra_start : extra_start + field_lengths[1]]
        size, packed_size, header_offset = _resolve_zip64_values(
            extra, [size, packed_size, header_offset]
        )
        entries.append(ZipMember(name, method, crc32, packed_size, size, header_offset))
        pos = name_start + sum(field_lengths)
    return entries


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return the file offset at which a member's data starts.

    Reads the local header, as its extra field may differ in length from the central directory's.
    """
    header = read_range(file, member.header_offset, _record_size(_LOCAL_HEADER))
    return (
        member.header_offset + len(header) + sum(_unpack_record(_LOCAL_HEADER, header))
    )


def contents(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream a stored or deflated member in bounded chunks, verifying its CRC-32 at the end."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} is packed by the unknown method {member.method}"
        )
    data_offset = read_data_offset(file, member)
    crc32 = 0
    raw_chunks = (
        read_range(
            file,
            data_offset + bytes_read,
            min(_CHUNK_BYTES, member.packed_size - bytes_read),
        )
        for bytes_read in range(0, member.packed_size, _CHUNK_BYTES)
    )
    for chunk in (
        raw_chunks if member.method == STORED else inflate(raw_chunks, RAW_DEFLATE)
    ):
        crc32 = zlib.crc32(chunk, crc32)
        yield chunk
    if crc32 != member.crc32:
        raise CorruptArchiveError(f"{member.name} does not have its checksum")


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(wbits)
    for pending in chunks:
        while pending:
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(pending, _CHUNK_BYTES)
            pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    if min(offset, length) < 0 or offset + length > file.size():
        raise CorruptArchiveError(
            f"bytes {offset} to {offset + length} lie outside the file"
        )
    return file.read_at(length, offset) if length else b""


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    locator_length = _record_size(_ZIP64_LOCATOR)
    tail_length = min(
        file.size(), locator_length + _record_size(_EOCD_RECORD) + _MAX_COMMENT_BYTES
    )
    tail = read_range(file, file.size() - tail_length, tail_length)
    eocd_offset = _find_eocd_offset(tail)
    disk_number, entry_count, size, offset, _ = _unpack_record(
        _EOCD_RECORD, tail, eocd_offset
    )
    if eocd_offset >= locator_length and tail.startswith(
        _ZIP64_LOCATOR[0], eocd_offset - locator_length
    ):
        (zip64_eocd_offset,) = _unpack_record(
            _ZIP64_LOCATOR, tail, eocd_offset - locator_length
        )
        record = read_range(file, zip64_eocd_offset, _record_size(_ZIP64_EOCD_RECORD))
        disk_number, entry_count, size, offset = _unpack_record(
            _ZIP64_EOCD_RECORD, record
        )
    if disk_number:
        raise CorruptArchiveError("the file is one part of a split ZIP file")
    return entry_count, size, offset


def _find_eocd_offset(tail: bytes) -> int:
    """Return the offset of the end of central directory (EOCD) record within `tail`.

    The signature can also appear in the archive comment, so a match is accepted only if its
    declared comment ends exactly at the end of the file.
    """
    pos = len(tail)
    while (pos := tail.rfind(_EOCD_RECORD[0], 0, pos)) >= 0:
        comment_length = len(tail) - pos - _record_size(_EOCD_RECORD)
        if (
            comment_length >= 0
            and _unpack_record(_EOCD_RECORD, tail, pos)[-1] == comment_length
        ):
            return pos
    raise CorruptArchiveError("the file does not end in a ZIP directory")


def _resolve_zip64_values(extra: bytes, values: list[int]) -> list[int]:
    """Replace the sentinels in `values` with their 64-bit values from the ZIP64 extra field.

    That field holds only the values that overflowed, in their original order.
    """
    if not (overflow_count := values.count(_ZIP64_SENTINEL)):
        return values
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        field = extra[4 : 4 + length]
        extra = extra[4 + length :]
        if header_id == _ZIP64_EXTRA_ID and len(field) >= 8 * overflow_count:
            zip64_values = iter(struct.unpack_from(f"<{overflow_count}Q", field))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
    raise CorruptArchiveError("a directory entry lacks its ZIP64 field")


def _record_size(layout: RecordLayout) -> int:
    return len(layout[0]) + struct.calcsize(layout[1])


def _unpack_record(layout: RecordLayout, data: bytes, offset: int = 0) -> tuple:
    signature, struct_format = layout
    if not data.startswith(signature, offset) or offset + _record_size(layout) > len(
        data
    ):
        raise CorruptArchiveError(
            f"a ZIP record that starts with {signature!r} is missing"
        )
    return struct.unpack_from(struct_format, data, offset + len(signature))
