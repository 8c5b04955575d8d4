"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import math
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable

import numpy as np

from tests.helpers import read_table_rows


def compute_yearly_counts(tables_dir: str) -> dict[str, np.ndarray]:
    """Sum the positive counts by name and year."""
    counts_by_name = defaultdict(int)
    for _, name, *counts in read_table_rows(tables_dir, "name_counts"):
        if name is not None:
            counts_by_name[name] += np.array([max(count or 0, 0) for count in counts])
    return dict(counts_by_name)


def split_words(line: str | None) -> list[str]:
    return [word for word in re.split("[ \t\n\r\f]", line or "") if word]


def find_connected_components(
    nodes: Iterable[Hashable], get_neighbors: Callable
) -> list[set]:
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            new_neighbors = unvisited.intersection(get_neighbors(node))
            unvisited -= new_neighbors
            component += new_neighbors
        components.append(set(component))
    return components


def compute_escape_count(c: complex, max_iterations: int) -> int:
    z = 0j
    for iteration in range(max_iterations):
        if not z.real * z.real + z.imag * z.imag < 4:
            return iteration
        z = z * z + c
    return max_iterations


def is_valid(width, height, max_iterations, zoom, *offsets) -> bool:
    return (
        min(width, height, max_iterations) > 0
        and zoom > 0
        and all(map(math.isfinite, (zoom, *offsets)))
    )


def render(width, height, max_iterations, zoom, offset_x, offset_y) -> np.ndarray:
    def compute_axis_coords(size: int, offset: float) -> list[float]:
        return [(i - size / 2) * 4 / (size * zoom) + offset for i in range(size)]

    x_coords = compute_axis_coords(width, offset_x)
    y_coords = compute_axis_coords(height, offset_y)
    return np.array(
        [
            [compute_escape_count(complex(x, y), max_iterations) for x in x_coords]
            for y in y_coords
        ]
    )


def read_png(png_bytes: bytes) -> np.ndarray:
    """Decode an unfiltered grayscale PNG and verify all checksums."""
    assert png_bytes[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, offset = [], 8
    while offset < len(png_bytes):
        end = offset + 8 + int.from_bytes(png_bytes[offset : offset + 4])
        assert zlib.crc32(png_bytes[offset + 4 : end]) == int.from_bytes(
            png_bytes[end : end + 4]
        )
        chunks.append((png_bytes[offset + 4 : offset + 8], png_bytes[offset + 8 : end]))
        offset = end + 4
    assert (chunks[0][0], chunks[-1][0]) == (b"IHDR", b"IEND")
    width, height, *format_codes = struct.unpack(">IIBBBBB", chunks[0][1])
    assert format_codes == [8, 0, 0, 0, 0]
    raw = zlib.decompress(
        b"".join(data for chunk_type, data in chunks if chunk_type == b"IDAT")
    )
    scanlines = np.frombuffer(raw, np.uint8).reshape(height, width + 1)
    assert not scanlines[:, 0].any()
    return scanlines[:, 1:]
