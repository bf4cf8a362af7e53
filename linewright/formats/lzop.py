"""The lzop container: header, blocks, checksums and block index files.

All integers are big-endian.  A file is a 9-byte magic, a header, a run of
blocks and a 4-byte zero footer.  A block is ``raw_len`` (4), ``stored_len`` (4),
the checksums of the raw bytes that the header flags ask for (Adler-32, then
CRC-32), for compressed blocks the checksums of the stored bytes, then
``stored_len`` bytes of payload.  A block that did not shrink is stored raw.
An index file holds one 8-byte offset per block, pointing at its ``raw_len``.

These functions work on bytes (``bytes`` or ``memoryview``) and run inside
Spark tasks; they never decode LZO payloads except where a checksum or the text
is needed (see :mod:`linewright.formats.lzo1x`).
"""

from __future__ import annotations

import struct
import time
import zlib
from dataclasses import dataclass, field

# The 9 magic bytes that open every lzop file.
MAGIC = bytes([0x89, 0x4C, 0x5A, 0x4F, 0x00, 0x0D, 0x0A, 0x1A, 0x0A])
# Header field values written by this package and limits accepted on read.
LZOP_VERSION = 0x1010
LIBRARY_VERSION = 0x2080
VERSION_NEEDED = 0x0940
MIN_LIBRARY_VERSION = 0x0100
# Header flag bits.
F_ADLER32_D = 0x00000001
F_ADLER32_C = 0x00000002
F_H_EXTRA_FIELD = 0x00000040
F_CRC32_D = 0x00000100
F_CRC32_C = 0x00000200
F_MULTIPART = 0x00000400
F_H_FILTER = 0x00000800
F_H_CRC32 = 0x00001000
F_RESERVED = 0x000FC000
# Largest stored block accepted (64 MiB) and the raw bytes per block written.
MAX_STORED_BLOCK = 64 * 1024 * 1024
RAW_BLOCK_BYTES = 245693

_U32 = struct.Struct(">I")
_U16 = struct.Struct(">H")

# Verification statuses, in the order a reader meets the faults.
OK = "ok"
BAD_MAGIC = "bad_magic"
TRUNCATED = "truncated"
BAD_VERSION = "bad_version"
BAD_METHOD = "bad_method"
BAD_FLAGS = "bad_flags"
BAD_HEADER_CHECKSUM = "bad_header_checksum"
BLOCK_TOO_LARGE = "block_too_large"
BAD_BLOCK_CHECKSUM = "bad_block_checksum"


@dataclass
class Header:
    """A parsed header; ``end`` is the offset of the first block."""

    status: str
    end: int = 0
    flags: int = 0
    method: int = 0

    @property
    def ok(self) -> bool:
        return self.status == OK

    @property
    def raw_checksums(self) -> int:
        return bool(self.flags & F_ADLER32_D) + bool(self.flags & F_CRC32_D)

    @property
    def stored_checksums(self) -> int:
        return bool(self.flags & F_ADLER32_C) + bool(self.flags & F_CRC32_C)


class _Reader:
    def __init__(self, buf, pos: int = 0):
        self.buf = buf
        self.pos = pos

    def take(self, n: int):
        if self.pos + n > len(self.buf):
            return None
        out = self.buf[self.pos : self.pos + n]
        self.pos += n
        return out

    def u32(self):
        b = self.take(4)
        return None if b is None else _U32.unpack(b)[0]


def _checksum(data, use_crc: bool) -> int:
    return zlib.crc32(data) if use_crc else zlib.adler32(data)


def read_header(buf) -> Header:
    """Parse and check the header, naming the first fault met when reading it."""
    head = bytes(buf[: len(MAGIC)])
    if head != MAGIC[: len(head)]:
        return Header(BAD_MAGIC)
    if len(head) < len(MAGIC):
        return Header(TRUNCATED)
    r = _Reader(buf, len(MAGIC))
    start = r.pos
    fixed = r.take(6)
    if fixed is None:
        return Header(TRUNCATED)
    _version, library, needed = struct.unpack(">HHH", fixed)
    if library < MIN_LIBRARY_VERSION or needed > LZOP_VERSION:
        return Header(BAD_VERSION)
    method_level = r.take(2)
    if method_level is None:
        return Header(TRUNCATED)
    method = method_level[0]
    if not 1 <= method <= 3:
        return Header(BAD_METHOD)
    flags = r.u32()
    if flags is None:
        return Header(TRUNCATED)
    if flags & (F_MULTIPART | F_H_FILTER | F_RESERVED):
        return Header(BAD_FLAGS)
    # mode, mtime, GMT offset, then the file name's length and the name.
    rest = r.take(13)
    if rest is None:
        return Header(TRUNCATED)
    if r.take(rest[12]) is None:
        return Header(TRUNCATED)
    use_crc = bool(flags & F_H_CRC32)
    expected = _checksum(bytes(buf[start : r.pos]), use_crc)
    stored = r.u32()
    if stored is None:
        return Header(TRUNCATED)
    if stored != expected:
        return Header(BAD_HEADER_CHECKSUM)
    if flags & F_H_EXTRA_FIELD:
        extra_start = r.pos
        n = r.u32()
        if n is None or r.take(n) is None:
            return Header(TRUNCATED)
        expected = _checksum(bytes(buf[extra_start : r.pos]), use_crc)
        stored = r.u32()
        if stored is None:
            return Header(TRUNCATED)
        if stored != expected:
            return Header(BAD_HEADER_CHECKSUM)
    return Header(OK, r.pos, flags, method)


# Index walk --------------------------------------------------------------

INDEXED = "indexed"
TRUNCATED_FILE = "truncated"
EMPTY = "empty"
FAILED = "failed"


@dataclass
class BlockWalk:
    """Blocks found by walking block headers, without reading payloads."""

    header: Header
    offsets: list[int] = field(default_factory=list)
    raw_lens: list[int] = field(default_factory=list)
    stored_lens: list[int] = field(default_factory=list)
    footer: bool = False

    @property
    def index_status(self) -> str:
        if not self.header.ok:
            return FAILED
        if self.footer:
            return INDEXED if self.offsets else EMPTY
        return TRUNCATED_FILE


def walk_blocks(buf) -> BlockWalk:
    """List the blocks an indexer records, seeking from header to header.

    A block is listed when its 8-byte length header is complete and at least
    one byte follows its payload (checksums included).  The walk stops at the
    footer, at a cut, or at a zero stored length.
    """
    header = read_header(buf)
    walk = BlockWalk(header)
    if not header.ok:
        return walk
    size = len(buf)
    pos = header.end
    while True:
        if pos + 4 > size:
            return walk
        raw_len = _U32.unpack(buf[pos : pos + 4])[0]
        if raw_len == 0:
            walk.footer = True
            return walk
        if pos + 8 > size:
            return walk
        stored_len = _U32.unpack(buf[pos + 4 : pos + 8])[0]
        if stored_len == 0:
            return walk
        checksums = header.raw_checksums
        if stored_len != raw_len:
            checksums += header.stored_checksums
        nxt = pos + 8 + 4 * checksums + stored_len
        if nxt >= size:
            return walk
        walk.offsets.append(pos)
        walk.raw_lens.append(raw_len)
        walk.stored_lens.append(stored_len)
        pos = nxt


def index_bytes(offsets) -> bytes:
    """The content of an index file for these block offsets."""
    return b"".join(struct.pack(">q", o) for o in offsets)


def parse_index(data) -> list[int] | None:
    """Offsets stored in an index file, or ``None`` if its size is not a multiple of 8."""
    if len(data) % 8:
        return None
    return list(struct.unpack(f">{len(data) // 8}q", bytes(data)))


class FileBytes:
    """Random access to an open binary file through ``len`` and slicing.

    Lets :func:`walk_blocks` seek from block header to block header in a large
    file without reading the payloads.
    """

    def __init__(self, f, size: int):
        self.f = f
        self.size = size

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, s: slice) -> bytes:
        start = 0 if s.start is None else s.start
        stop = self.size if s.stop is None else min(s.stop, self.size)
        if stop <= start:
            return b""
        self.f.seek(start)
        return self.f.read(stop - start)


# Verification and decoding ----------------------------------------------


@dataclass
class Verified:
    """Result of reading a file from the start and checking everything."""

    status: str
    n_blocks: int = 0
    raw_bytes: int = 0
    header_ok: bool = False
    blocks: list = field(default_factory=list)


def _block_payload(header: Header, raw_len: int, stored, want_raw: bool):
    """Raw bytes of a block when ``want_raw``; compressed blocks are decoded only then."""
    if not want_raw:
        return None
    if len(stored) >= raw_len:
        return bytes(stored[:raw_len])
    from linewright.formats.lzo1x import decompress

    return decompress(bytes(stored), raw_len)


def verify(buf, keep_blocks: bool = False) -> Verified:
    """Check header, flags, block sizes and every block's checksums.

    ``status`` names the first fault met reading from the start (``ok`` when
    the footer is reached); ``n_blocks`` and ``raw_bytes`` count the blocks
    wholly present and verified before it.  With ``keep_blocks`` the raw bytes
    of those blocks are kept, in order.
    """
    header = read_header(buf)
    out = Verified(header.status, header_ok=header.ok)
    if not header.ok:
        return out
    use_adler_d = bool(header.flags & F_ADLER32_D)
    use_crc_d = bool(header.flags & F_CRC32_D)
    use_adler_c = bool(header.flags & F_ADLER32_C)
    use_crc_c = bool(header.flags & F_CRC32_C)
    r = _Reader(buf, header.end)
    while True:
        raw_len = r.u32()
        if raw_len is None:
            out.status = TRUNCATED
            return out
        if raw_len == 0:
            out.status = OK
            return out
        stored_len = r.u32()
        if stored_len is None:
            out.status = TRUNCATED
            return out
        if stored_len > MAX_STORED_BLOCK:
            out.status = BLOCK_TOO_LARGE
            return out
        compressed = stored_len < raw_len
        sums_d = [r.u32() if use_adler_d else -1, r.u32() if use_crc_d else -1]
        sums_c = [-1, -1]
        if compressed:
            sums_c = [r.u32() if use_adler_c else -1, r.u32() if use_crc_c else -1]
        payload = r.take(stored_len)
        if payload is None or None in sums_d or None in sums_c:
            out.status = TRUNCATED
            return out
        if compressed and (
            (use_adler_c and zlib.adler32(payload) != sums_c[0])
            or (use_crc_c and zlib.crc32(payload) != sums_c[1])
        ):
            out.status = BAD_BLOCK_CHECKSUM
            return out
        need_raw = keep_blocks or use_adler_d or use_crc_d
        try:
            raw = _block_payload(header, raw_len, payload, need_raw)
        except ValueError:
            out.status = BAD_BLOCK_CHECKSUM
            return out
        if (use_adler_d and zlib.adler32(raw) != sums_d[0]) or (
            use_crc_d and zlib.crc32(raw) != sums_d[1]
        ):
            out.status = BAD_BLOCK_CHECKSUM
            return out
        out.n_blocks += 1
        out.raw_bytes += raw_len
        if keep_blocks:
            out.blocks.append(raw)


def decode_block(
    buf, header: Header, offset: int, raw_len: int, stored_len: int, check: bool = False
) -> bytes:
    """Raw bytes of the block whose length header is at ``offset``.

    With ``check`` the block's flagged checksums (of the raw bytes, and of the
    stored bytes for a compressed block) are verified and a mismatch raises
    ``ValueError``; otherwise they are skipped.
    """
    compressed = stored_len < raw_len
    checksums = header.raw_checksums + (header.stored_checksums if compressed else 0)
    start = offset + 8 + 4 * checksums
    stored = buf[start : start + stored_len]
    raw = _block_payload(header, raw_len, stored, True)
    if check:
        sums = iter(_U32.unpack(buf[offset + 8 + 4 * i : offset + 12 + 4 * i])[0] for i in range(checksums))
        f = header.flags
        expect = []
        if f & F_ADLER32_D:
            expect.append(zlib.adler32(raw))
        if f & F_CRC32_D:
            expect.append(zlib.crc32(raw))
        if compressed:
            if f & F_ADLER32_C:
                expect.append(zlib.adler32(bytes(stored)))
            if f & F_CRC32_C:
                expect.append(zlib.crc32(bytes(stored)))
        if any(e != next(sums) for e in expect):
            raise ValueError(BAD_BLOCK_CHECKSUM)
    return raw


# Writing -----------------------------------------------------------------


def header_bytes(flags: int = F_ADLER32_D, mtime: int | None = None) -> bytes:
    """A header for method 1 (LZO1X-1), no file name, Adler-32 header checksum."""
    body = struct.pack(
        ">HHHBBIIIIB",
        LZOP_VERSION,
        LIBRARY_VERSION,
        VERSION_NEEDED,
        1,
        5,
        flags,
        0o100644,
        int(time.time()) if mtime is None else mtime,
        0,
        0,
    )
    return MAGIC + body + _U32.pack(_checksum(body, bool(flags & F_H_CRC32)))


def stored_file(data: bytes, block_bytes: int = RAW_BLOCK_BYTES, mtime: int | None = None):
    """An lzop file holding ``data`` in raw-stored blocks, and its block offsets.

    Blocks carry an Adler-32 of their bytes.  Raw storage needs no encoder and
    is what an lzop writer emits for blocks that do not shrink.
    """
    parts = [header_bytes(F_ADLER32_D, mtime)]
    offsets = []
    pos = len(parts[0])
    for start in range(0, len(data), block_bytes):
        chunk = data[start : start + block_bytes]
        offsets.append(pos)
        block = _U32.pack(len(chunk)) * 2 + _U32.pack(zlib.adler32(chunk)) + chunk
        parts.append(block)
        pos += len(block)
    parts.append(b"\0\0\0\0")
    return b"".join(parts), offsets
