"""Vectorized Mandelbrot escape counts for a batch of points.

Spark's ``aggregate`` could run the recurrence, but it cannot exit early, so every point would
cost the maximum number of iterations. Here points are dropped as soon as their count is known.
"""

from __future__ import annotations

import numpy as np

# Points iterated per chunk, sized so that the working arrays fit in a core's cache.
_CHUNK_SIZE = 1 << 14
# Maximum steps between removals of finished points. Must fit in the uint8 step counters.
_MAX_STEPS_PER_PASS = 120
# Safety margin from the boundary of a known interior region, far above any rounding error.
_MARGIN = 1e-6


def compute_escape_counts(
    cx: np.ndarray, cy: np.ndarray, max_iterations: np.ndarray
) -> np.ndarray:
    """Count each point's ``z -> z*z + c`` steps from 0 while ``|z|^2 < 4``, up to its limit."""
    counts = max_iterations.astype(np.int32)
    with np.errstate(over="ignore", invalid="ignore"):
        pending = np.flatnonzero(~_is_interior(cx, cy))
        # Rows are (real, imaginary) pairs: c, z, and a snapshot of z for cycle detection.
        state = np.zeros((6, pending.size))
        state[0], state[1] = cx[pending], cy[pending]
        steps, next_snapshot = 0, 1
        while pending.size:
            limit = counts[pending]
            pass_steps = min(
                max(4, steps // 2), _MAX_STEPS_PER_PASS, int(limit.max()) - steps
            )
            chunks = (
                state[:4, i : i + _CHUNK_SIZE]
                for i in range(0, pending.size, _CHUNK_SIZE)
            )
            steps_taken = np.concatenate(
                [_advance(*chunk, pass_steps) for chunk in chunks]
            )
            escaped = steps_taken < pass_steps
            escape_step = steps_taken[escaped].astype(np.int64) + steps
            counts[pending[escaped]] = np.minimum(escape_step, limit[escaped])
            steps += pass_steps
            # An orbit that revisits the exact same floating-point value is periodic.
            periodic = (state[2] == state[4]) & (state[3] == state[5])
            remaining = np.flatnonzero(~escaped & ~periodic & (limit > steps))
            pending, state = pending[remaining], state.take(remaining, axis=1)
            if steps >= next_snapshot:
                state[4:], next_snapshot = state[2:4], 2 * steps
    return counts


def _is_interior(cx: np.ndarray, cy: np.ndarray) -> np.ndarray:
    """Flag points safely inside the main cardioid or the period-2 bulb, which never escape."""
    shifted_x, y_squared = cx - 0.25, cy * cy
    radius_squared = shifted_x * shifted_x + y_squared
    in_cardioid = (
        radius_squared * (radius_squared + shifted_x) < 0.25 * y_squared - _MARGIN
    )
    return in_cardioid | ((cx + 1.0) ** 2 + y_squared < 0.0625 - _MARGIN)


def _advance(cx, cy, real, imag, steps: int) -> np.ndarray:
    """Iterate z in place and return how many steps each point started within the escape radius."""
    steps_taken = np.zeros(real.size, np.uint8)
    inside = np.ones(real.size, bool)
    real_squared, imag_squared, scratch = np.empty((3, real.size))
    for _ in range(steps):
        np.square(real, out=real_squared)
        np.square(imag, out=imag_squared)
        inside &= np.add(real_squared, imag_squared, out=scratch) < 4.0
        steps_taken += inside.view(np.uint8)
        imag *= np.add(real, real, out=scratch)
        imag += cy
        np.subtract(real_squared, imag_squared, out=real)
        real += cx
    return steps_taken


def gray_levels(counts: np.ndarray, max_iterations: int) -> np.ndarray:
    """Map escape counts to gray levels; NumPy version of `tallyframe.functions.plane.gray_level`."""
    return (255 - counts.astype(np.int64) * 255 // max_iterations).astype(np.uint8)
