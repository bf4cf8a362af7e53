"""The lzop container on hand-built files: headers, faults, block walks and splits.

Raw-stored blocks need no encoder, so every file here is built byte by byte;
deliberately damaged files are made up for the tests.
"""

from __future__ import annotations

import random
import struct
import zlib

import pytest

from linewright.formats import lzop

U32 = struct.Struct(">I")


def header(flags=lzop.F_ADLER32_D, method=1, library=0x2080, needed=0x0940, name=b"", extra=None):
    body = struct.pack(">HHHBBIIII", 0x1010, library, needed, method, 5, flags, 0o100644, 0, 0)
    body += bytes([len(name)]) + name
    crc = bool(flags & lzop.F_H_CRC32)
    out = lzop.MAGIC + body + U32.pack(zlib.crc32(body) if crc else zlib.adler32(body))
    if extra is not None:
        field = U32.pack(len(extra)) + extra
        out += field + U32.pack(zlib.crc32(field) if crc else zlib.adler32(field))
    return out


def block(chunk: bytes, flags=lzop.F_ADLER32_D) -> bytes:
    out = U32.pack(len(chunk)) * 2
    if flags & lzop.F_ADLER32_D:
        out += U32.pack(zlib.adler32(chunk))
    if flags & lzop.F_CRC32_D:
        out += U32.pack(zlib.crc32(chunk))
    return out + chunk


def lzop_file(data: bytes, size: int, flags=lzop.F_ADLER32_D, footer=True, **kw) -> bytes:
    out = header(flags, **kw)
    for i in range(0, len(data), size):
        out += block(data[i : i + size], flags)
    return out + (b"\0\0\0\0" if footer else b"")


TEXT = "".join(f"{i}\n" for i in range(1, 101)).encode()


def test_sound_file_offsets_follow_block_size():
    f = lzop_file(TEXT, 50)
    walk = lzop.walk_blocks(f)
    n = -(-len(TEXT) // 50)
    assert walk.offsets == [38 + i * (8 + 4 + 50) for i in range(n)]
    assert walk.index_status == lzop.INDEXED
    v = lzop.verify(f, keep_blocks=True)
    assert (v.status, v.n_blocks, v.raw_bytes) == ("ok", n, len(TEXT))
    assert b"".join(v.blocks) == TEXT


@pytest.mark.parametrize("k", [0, 1, 3])
def test_cut_inside_block_k(k):
    f = lzop_file(TEXT, 50)
    cut = f[: 38 + k * 62 + 20]
    walk = lzop.walk_blocks(cut)
    assert len(walk.offsets) == k and walk.index_status == "truncated"
    v = lzop.verify(cut, keep_blocks=True)
    assert v.status == "truncated" and v.n_blocks == k and v.header_ok
    assert b"".join(v.blocks) == TEXT[: 50 * k]


def test_whole_blocks_without_footer_omit_last_from_index():
    f = lzop_file(TEXT, 50, footer=False)
    n = -(-len(TEXT) // 50)
    assert len(lzop.walk_blocks(f).offsets) == n - 1
    v = lzop.verify(f, keep_blocks=True)
    assert v.status == "truncated" and v.n_blocks == n
    assert b"".join(v.blocks) == TEXT


def test_header_and_footer_only_is_empty():
    f = header() + b"\0\0\0\0"
    assert lzop.walk_blocks(f).index_status == "empty"
    assert lzop.verify(f).status == "ok"


@pytest.mark.parametrize(
    "make, status",
    [
        (lambda: b"", "truncated"),
        (lambda: lzop.MAGIC[:5], "truncated"),
        (lambda: b"\x89LZX" + lzop_file(TEXT, 50)[4:], "bad_magic"),
        (lambda: header(library=0x0090) + b"\0\0\0\0", "bad_version"),
        (lambda: header(needed=0x2000) + b"\0\0\0\0", "bad_version"),
        (lambda: header(method=4) + b"\0\0\0\0", "bad_method"),
        (lambda: header(flags=lzop.F_ADLER32_D | 0x400) + b"\0\0\0\0", "bad_flags"),
        (lambda: header(flags=0x4000) + b"\0\0\0\0", "bad_flags"),
        (lambda: header()[:-1] + b"\x00" + b"\0\0\0\0", "bad_header_checksum"),
        (lambda: header()[:30], "truncated"),
    ],
)
def test_header_faults(make, status):
    f = make()
    assert lzop.verify(f).status == status
    assert lzop.walk_blocks(f).index_status == ("failed" if status != "ok" else "indexed")


def test_bad_checksum_in_last_block_is_caught():
    f = bytearray(lzop_file(TEXT, 50))
    f[-5] ^= 0xFF
    v = lzop.verify(bytes(f))
    assert v.status == "bad_block_checksum"
    assert v.n_blocks == len(lzop.walk_blocks(bytes(f)).offsets) - 1


def test_crc_flags_names_and_extra_fields_are_read():
    flags = lzop.F_ADLER32_D | lzop.F_CRC32_D | lzop.F_H_CRC32 | lzop.F_H_EXTRA_FIELD
    f = lzop_file(TEXT, 64, flags=flags, method=3, name=b"x.txt", extra=b"hello")
    v = lzop.verify(f, keep_blocks=True)
    assert v.status == "ok" and b"".join(v.blocks) == TEXT
    walk = lzop.walk_blocks(f)
    assert walk.offsets[1] - walk.offsets[0] == 8 + 8 + 64


def test_block_too_large():
    f = header() + U32.pack(10) + U32.pack(lzop.MAX_STORED_BLOCK + 1) + b"\0" * 20
    assert lzop.verify(f).status == "block_too_large"


def test_index_round_trip():
    offsets = [38, 100, 4000]
    assert lzop.parse_index(lzop.index_bytes(offsets)) == offsets
    assert lzop.parse_index(b"\0" * 9) is None
