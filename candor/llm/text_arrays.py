"""NumPy views of Arrow text columns, for operators that work on whole batches of bytes.

Texts stay in Arrow's own layout (one byte buffer and offsets), so no Python string is made
per word. Work runs in slices of a few megabytes; a text longer than a slice is one slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: White space of the word definition: space and the control characters 9 to 13.
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) over a string column; NULL counts as empty."""
    yield from byte_slices(pc.fill_null(column, "").cast(pa.large_string()), max_bytes)


def byte_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The same over a binary column without NULLs."""
    column = column if pa.types.is_large_string(column.type) else column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        p = np.full(n, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


#: The first n of eight bytes read as one little-endian number, for n from 0 to 8.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each data[start:end]. Every eight bytes are scrambled with their place before
    they are added up, so patterns inside long words don't cancel out."""
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[: len(data)] = data
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    size = ends - starts
    total = mix((eights[starts] & _FIRST_BYTES[np.minimum(size, 8)]) + mix(size.astype(np.uint64)))
    long = np.flatnonzero(size > 8)
    if len(long):
        more = (size[long] - 1) // 8
        first = np.cumsum(more) - more
        place = 1 + np.arange(more.sum()) - np.repeat(first, more)
        left = np.repeat(size[long], more) - 8 * place
        rest = eights[np.repeat(starts[long], more) + 8 * place] & _FIRST_BYTES[np.minimum(left, 8)]
        total[long] += np.add.reduceat(mix(rest + mix(~place.astype(np.uint64))), first)
    return mix(total)


def running_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every `length` bytes in a row, from one running sum over the bytes. Texts made
    for it can collide, so equal hashes need a comparison of the bytes."""
    power, inverse = _powers(max(SLICE_BYTES, 1 << int(len(data)).bit_length()) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
    count = max(len(data) - length + 1, 0)
    return mix((sums[length:] - sums[:count]) * inverse[:count])


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in all texts, and the first word of each text (one entry
    more than texts). `breaks` marks positions where a word ends although no space does."""
    solid = ~SPACES[data]
    fresh = np.ones(len(data) + 1, dtype=bool)
    fresh[1:-1] = ~solid[:-1]
    fresh[offsets] = True
    if breaks is not None:
        fresh[:-1] |= breaks
    starts = np.flatnonzero(solid & fresh[:-1])
    closing = fresh[1:].copy()
    closing[:-1] |= ~solid[1:]
    ends = np.flatnonzero(solid & closing) + 1
    return starts, ends, np.searchsorted(starts, offsets)
