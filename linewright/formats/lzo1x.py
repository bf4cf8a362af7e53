"""Decoder for LZO1X compressed blocks (the payload of a compressed lzop block).

The bitstream is the public LZO1X format: literal runs and back-references
whose encodings depend on how many literals the previous instruction copied
(the ``state``).  Each lzop block is an independent stream ending in the
marker ``0x11 0x00 0x00``.  This pure-Python decoder is the slow path used only
for compressed blocks that Spark's own codec does not read (split reads and
checksum audits); raw-stored blocks never reach it.
"""

from __future__ import annotations


def _long_length(src, ip: int, base: int) -> tuple[int, int]:
    zeros = 0
    while src[ip] == 0:
        zeros += 1
        ip += 1
    return base + 255 * zeros + src[ip], ip + 1


def decompress(src: bytes, out_len: int) -> bytes:
    """Decode one LZO1X stream that expands to exactly ``out_len`` bytes.

    Raises ``ValueError`` on a malformed stream or a length mismatch.
    """
    out = bytearray()
    ip = 0
    n = len(src)
    try:
        state = 0
        if src[0] > 17:
            t = src[0] - 17
            ip = 1
            out += src[ip : ip + t]
            ip += t
            state = t if t < 4 else 4
        while True:
            t = src[ip]
            ip += 1
            if t < 16:
                if state == 0:
                    if t == 0:
                        t, ip = _long_length(src, ip, 15)
                    t += 3
                    if ip + t > n:
                        raise ValueError("literal run past end of input")
                    out += src[ip : ip + t]
                    ip += t
                    state = 4
                    continue
                if state != 4:
                    dist = (src[ip] << 2) + (t >> 2) + 1
                    length = 2
                else:
                    dist = (src[ip] << 2) + (t >> 2) + 2049
                    length = 3
                ip += 1
                nxt = t & 3
            elif t >= 64:
                dist = (src[ip] << 3) + ((t >> 2) & 7) + 1
                ip += 1
                length = (t >> 5) + 1
                nxt = t & 3
            elif t >= 32:
                length = t & 31
                if length == 0:
                    length, ip = _long_length(src, ip, 31)
                length += 2
                le16 = src[ip] | (src[ip + 1] << 8)
                ip += 2
                dist = (le16 >> 2) + 1
                nxt = le16 & 3
            else:
                length = t & 7
                if length == 0:
                    length, ip = _long_length(src, ip, 7)
                length += 2
                le16 = src[ip] | (src[ip + 1] << 8)
                ip += 2
                dist = ((t & 8) << 11) + (le16 >> 2)
                if dist == 0:
                    break
                dist += 0x4000
                nxt = le16 & 3
            start = len(out) - dist
            if start < 0:
                raise ValueError("back-reference before start of output")
            if dist >= length:
                out += out[start : start + length]
            else:
                # An overlapping copy repeats the last ``dist`` bytes.
                pattern = out[start:]
                out += (pattern * (length // dist + 1))[:length]
            state = nxt
            if nxt:
                out += src[ip : ip + nxt]
                ip += nxt
    except IndexError as err:
        raise ValueError("LZO1X stream ends early") from err
    if len(out) != out_len:
        raise ValueError(f"LZO1X stream gave {len(out)} bytes, expected {out_len}")
    return bytes(out)
