"""Texts of an Arrow column as flat NumPy arrays, in chunks that fit the CPU's caches."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
"""Texts are grouped up to this many bytes; a longer text makes a chunk of its own."""

SPACES = b" \t\n\x0b\x0c\r"


def chunks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (UTF-8 bytes, offsets) for consecutive runs of texts; nulls count as empty.

    Text ``i`` of a chunk is ``data[offsets[i]:offsets[i + 1]]``.
    """
    if len(column) == 0:
        return
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(filled):
        stop = int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, side="right")) - 1
        stop = min(max(stop, start + 1), len(filled))
        yield data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]
        start = stop


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chunk's Unicode code points, and the offsets of its texts among them."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return points, starts[offsets]


def text_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one per position) within each text."""
    running = np.concatenate(([0], np.cumsum(values)))
    return running[offsets[1:]] - running[offsets[:-1]]


@lru_cache(maxsize=1)
def _word_tables() -> tuple[np.ndarray, np.ndarray]:
    """Per byte: a random 64-bit value (A-Z as a-z), and whether it separates words."""
    values = np.random.RandomState(7).randint(0, 2**63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    spaces = np.zeros(256, bool)
    spaces[list(SPACES)] = True
    return values, spaces


_BASE = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base modulo 2**64 and of its inverse."""
    up, down = np.full((2, size + 1), _BASE, np.uint64)
    down[:] = pow(_BASE, -1, 2**64)
    up[0] = down[0] = 1
    up, down = np.cumprod(up), np.cumprod(down)
    return up, down


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of a chunk, and the offsets of its texts among them.

    Words are runs of anything but ASCII white space; A-Z count as a-z. Each word's hash
    is the difference of two running polynomial sums, so the whole chunk takes a few
    vector operations.
    """
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    values, spaces = _word_tables()
    gap = np.concatenate(([True], spaces[data], [True]))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    word = ~gap
    starts = np.flatnonzero(word[1:-1] & (gap[:-2] | edge[:-1]))
    ends = np.flatnonzero(word[1:-1] & (gap[2:] | edge[1:])) + 1
    up, down = _powers(max(CHUNK_BYTES, 1 << (len(data) - 1).bit_length()))
    running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[data] * up[:len(data)], dtype=np.uint64)))
    hashes = mix((running[ends] - running[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)
