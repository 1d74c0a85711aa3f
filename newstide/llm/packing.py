"""Serialisation of arrays to compressed bytes. Native Spark arrays are about three times larger in a shuffle."""

import numpy as np
import pyarrow as pa
import zstandard

from newstide.llm.arrays import to_utf8_bytes

# This byte never occurs in UTF-8.
_TERMINATOR = 0xFF
_COMPRESSION_LEVEL = 3


def pack_integers(values: np.ndarray | pa.Array) -> bytes:
    """Compress 32-bit integers, first splitting them into byte planes so that small values compress well."""
    return zstandard.compress(
        np.asarray(values, "<i4").view(np.uint8).reshape(-1, 4).T.tobytes(),
        _COMPRESSION_LEVEL,
    )


def unpack_integers(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view("<i4").ravel()


def pack_dictionary_indices(indices: np.ndarray) -> bytes:
    """Compress indices into a dictionary ordered by first use. A first use is always the next index, so store 0."""
    is_first_use = (
        indices > np.maximum.accumulate(np.append(np.int32(-1), indices))[:-1]
    )
    return pack_integers(np.where(is_first_use, 0, indices + 1))


def unpack_dictionary_indices(packed: bytes) -> np.ndarray:
    codes = unpack_integers(packed)
    first_uses = np.flatnonzero(codes == 0)
    codes[first_uses] = np.arange(1, len(first_uses) + 1)
    return codes - 1


def pack_strings(strings: pa.Array) -> bytes:
    content, lengths = to_utf8_bytes(strings)
    return zstandard.compress(
        np.insert(content, np.cumsum(lengths), _TERMINATOR), _COMPRESSION_LEVEL
    )


def unpack_strings(packed: bytes) -> pa.Array:
    content = np.frombuffer(zstandard.decompress(packed), np.uint8)
    ends = np.flatnonzero(content == _TERMINATOR)
    offsets = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(ends), pa.py_buffer(offsets), pa.py_buffer(np.delete(content, ends))
    )
