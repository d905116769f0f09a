"""Texts of an Arrow batch as flat byte arrays, and hashes computed over them.

Tasks work on slices of a few megabytes, so the memory of a task does not depend on
how many documents a batch holds; a single longer document forms its own slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

SLICE_BYTES = 2 << 20
#: For work that holds many numbers per byte of text.
FINE_BYTES = SLICE_BYTES // 4
ODD = np.uint64(0x9E3779B97F4A7C15)


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all values and the offsets of each; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(
    batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding at most ``limit`` bytes of ``text``."""
    for batch in batches:
        _, bounds = flat_text(batch.column(batch.schema.get_field_index(text)))
        start = 0
        while start < len(batch):
            end = int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
            end = min(max(end, start + 1), len(batch))
            yield batch.slice(start, end - start)
            start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def words8(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position packed in one integer (zeros past the end)."""
    x = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        x = x[:-step] | (x[step:] << np.uint64(8 * step))
    return x[: len(data)]


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes (8 to 16) from each position that has as many left."""
    count = max(0, len(data) - size + 1)
    packed = words8(data)
    return mix(packed[:count] * ODD + packed[size - 8 : size - 8 + count])


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def pack(values: np.ndarray | bytes) -> bytes:
    """Compressed bytes of an array, to move many values as one."""
    return zstandard.compress(values if isinstance(values, bytes) else values.tobytes(), 1)


def unpack(data: bytes, kind: type = np.uint8) -> np.ndarray:
    """The array that ``pack`` was given."""
    return np.frombuffer(zstandard.decompress(data), kind)
