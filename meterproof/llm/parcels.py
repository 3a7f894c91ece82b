"""Pack numbers into one binary payload per bucket to reduce shuffle rows and bytes.

Avoid looping over buckets here: the bucket count grows with the corpus, and the per-value cost must not.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterproof.llm.batches import run_start_mask

# Deltas are varint-encoded: seven bits per byte, least significant first. The high bit is the continuation flag.
_DIGIT, _MORE = 0x7F, 0x80
_VARINT_SHIFTS = np.arange(0, 64, 7, dtype=np.uint64)


def pack(
    values: np.ndarray, buckets: np.ndarray, output_buckets: np.ndarray
) -> pa.Array:
    """Pack ``values`` into one binary payload for each bucket in ``output_buckets``.

    ``buckets`` gives the bucket of each value. Both bucket arrays must be sorted in ascending order.
    """
    offsets = (
        np.append(np.searchsorted(buckets, output_buckets), len(values))
        * values.itemsize
    )
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(output_buckets), buffers)


def unpack(payloads: pa.ChunkedArray, dtype: type[np.integer]) -> np.ndarray:
    """Return the concatenated values of all non-null payloads."""
    return np.frombuffer(b"".join(payloads.drop_null().to_numpy()), dtype)


def pack_ids(
    ids: np.ndarray, buckets: np.ndarray, output_buckets: np.ndarray
) -> pa.Array:
    """Pack 64-bit ids like ``pack``, using delta and varint encoding. Closely spaced ascending ids take one byte each."""
    deltas = np.where(run_start_mask(buckets), ids, ids - np.roll(ids, 1)).view(
        np.uint64
    )
    lengths = np.maximum(
        np.searchsorted(np.uint64(1) << _VARINT_SHIFTS, deltas, side="right"), 1
    )
    ends = np.cumsum(lengths)
    byte_indices = np.arange(lengths.sum()) - np.repeat(ends - lengths, lengths)
    encoded = (np.repeat(deltas, lengths) >> _VARINT_SHIFTS[byte_indices]).astype(
        np.uint8
    ) | _MORE
    encoded[ends - 1] &= _DIGIT
    return pack(encoded, np.repeat(buckets, lengths), output_buckets)


def unpack_ids(payloads: pa.ChunkedArray) -> np.ndarray:
    """Decode and concatenate the ids from all non-null payloads produced by ``pack_ids``."""
    encoded = unpack(payloads, np.uint8)
    starts = np.flatnonzero(np.roll(encoded < _MORE, 1))
    deltas = np.zeros(len(starts), np.int64)
    pending = np.arange(len(starts))
    for byte_index, shift in enumerate(_VARINT_SHIFTS.tolist()):
        current_bytes = encoded[starts[pending] + byte_index]
        deltas[pending] |= (current_bytes & _DIGIT).astype(np.int64) << shift
        pending = pending[current_bytes >= _MORE]
    prefix_sums = np.r_[0, np.cumsum(deltas)]
    bounds = np.searchsorted(
        starts, np.r_[0, np.cumsum(pc.binary_length(payloads.drop_null()).to_numpy())]
    )
    return prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
