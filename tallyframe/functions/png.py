"""8-bit grayscale PNG codec that lets separate tasks compress the bands of an image.

Each band becomes a self-contained segment of the file's deflate stream, so assembling an image
only concatenates compressed bytes and never loads its pixels into memory.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np

BAND_TYPE = "struct<deflated: binary, n_bytes: bigint, adler: bigint>"

# PNG and zlib format constants.
_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_GRAY_8_BIT = bytes([8, 0, 0, 0, 0])
_ZLIB_HEADER = b"\x78\x9c"
_LAST_DEFLATE_BLOCK = b"\x03\x00"
_ADLER_MODULUS = 65521


def compress_band(pixels: np.ndarray, starts_rows: bool = True) -> dict:
    """Compress whole image rows, or the continuation of one row, into a `BAND_TYPE` value."""
    filter_bytes = np.zeros((len(pixels), int(starts_rows)), np.uint8)
    raw = np.hstack([filter_bytes, pixels]).tobytes()
    deflater = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    deflated = deflater.compress(raw) + deflater.flush(zlib.Z_SYNC_FLUSH)
    return {"deflated": deflated, "n_bytes": len(raw), "adler": zlib.adler32(raw, 0)}


def assemble_png(width: int, height: int, bands: Iterable[dict]) -> bytes:
    """Assemble a PNG file from compressed bands given in row-major order."""
    stream = [_ZLIB_HEADER]
    adler_low, adler_high = 1, 0
    for band in bands:
        stream.append(band["deflated"])
        adler_high = (
            adler_high + adler_low * band["n_bytes"] + (band["adler"] >> 16)
        ) % _ADLER_MODULUS
        adler_low = (adler_low + (band["adler"] & 0xFFFF)) % _ADLER_MODULUS
    stream.append(_LAST_DEFLATE_BLOCK + struct.pack(">HH", adler_high, adler_low))
    header = _encode_chunk(b"IHDR", struct.pack(">II", width, height) + _GRAY_8_BIT)
    data_chunks = (_encode_chunk(b"IDAT", part) for part in stream)
    return b"".join([_SIGNATURE, header, *data_chunks, _encode_chunk(b"IEND", b"")])


def encode(pixels: np.ndarray) -> bytes:
    height, width = pixels.shape
    return assemble_png(width, height, [compress_band(pixels)])


def image_size(png: bytes) -> tuple[int, int]:
    """Return the width and height of a PNG written by this module."""
    if png[:8] != _SIGNATURE or png[24:29] != _GRAY_8_BIT:
        raise ValueError("not an 8-bit gray PNG")
    return struct.unpack_from(">II", png, 16)


def decode(png: bytes) -> Iterator[np.ndarray]:
    """Yield the pixels of a PNG written by this module in row-major order, one band at a time."""
    stride = image_size(png)[0] + 1
    inflater = zlib.decompressobj()
    offset, n_inflated = len(_SIGNATURE), 0
    while offset < len(png):
        length, chunk_type = struct.unpack_from(">I4s", png, offset)
        if chunk_type == b"IDAT":
            raw = np.frombuffer(
                inflater.decompress(png[offset + 8 : offset + 8 + length]), np.uint8
            )
            filter_bytes = slice(-n_inflated % stride, None, stride)
            if raw[filter_bytes].any():
                raise ValueError("filtered PNG rows are not supported")
            if raw.size:
                yield np.delete(raw, filter_bytes)
            n_inflated += raw.size
        offset += length + 12
    if not inflater.eof:
        raise ValueError("PNG data is cut short")


def _encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )
