"""Compact integer array encodings that reduce the shuffle size of per-token data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

from waystone.llm.batches import sizes_to_offsets

_VARINT_LIMITS = 1 << np.arange(7, 63, 7)


def compress_indices(indices: np.ndarray) -> bytes:
    """Compress a large array of 32-bit indices using byte stream splitting and Zstandard."""
    return zstandard.compress(
        indices.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def decompress_indices(data: bytes) -> np.ndarray:
    """Decompress the output of `compress_indices`."""
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(byte_planes.T).view("<u4").ravel().astype(np.int64)


def encode_varint_messages(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode non-negative integers as LEB128 varints, with `sizes` giving the number of values per message.

    Encoding is vectorized across messages, so many short messages take no longer than one long message.
    """
    offsets = sizes_to_offsets(
        1 + np.searchsorted(_VARINT_LIMITS, values, side="right")
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    message_offsets = offsets[sizes_to_offsets(sizes)].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, pa.py_buffer(message_offsets), pa.py_buffer(data)],
    )


def decode_varint_messages(messages: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode varint messages into a single flat integer array."""
    data = np.frombuffer(b"".join(messages.to_pylist()), np.uint8)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending_indices = np.arange(len(positions))
    while len(positions):
        # Decode backwards. Index -1 safely wraps to the last byte, which always terminates a varint.
        has_more = data[positions - 1] > 127
        pending_indices = pending_indices[has_more]
        positions = positions[has_more] - 1
        values[pending_indices] = (values[pending_indices] << 7) | (
            data[positions] & 127
        )
    return values


def delta_encode(sorted_values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Delta-encode sorted values, leaving the first value of each non-empty message unchanged."""
    deltas = np.diff(sorted_values, prepend=0)
    message_starts = sizes_to_offsets(sizes)[:-1]
    deltas[message_starts] = sorted_values[message_starts]
    return deltas


def delta_decode(deltas: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Decode the output of `delta_encode`. Any overflow in the prefix sums cancels out in the subtraction."""
    prefix_sums = sizes_to_offsets(deltas)
    return prefix_sums[1:] - np.repeat(prefix_sums[sizes_to_offsets(sizes)[:-1]], sizes)
