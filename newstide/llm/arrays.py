"""Task-local helpers for ragged arrays, represented as a flat NumPy array of values plus the list lengths."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def split_bounded_segments(
    split_points: np.ndarray, lengths: np.ndarray, max_len: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split lists before ``split_points``, then every ``max_len`` elements; return segment starts and lengths."""
    bounds = np.sort(np.append(split_points, lengths_to_offsets(lengths)))
    n_segments = -(-np.diff(bounds) // max_len)
    starts = np.repeat(bounds[:-1], n_segments) + max_len * concat_ranges(0, n_segments)
    return starts, np.diff(starts, append=bounds[-1])


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, lengths: np.ndarray, empty: float = 0
) -> np.ndarray:
    """Reduce each list with ``ufunc`` (e.g. sum or maximum), using ``empty`` as the result for empty lists."""
    is_nonempty = lengths > 0
    reduced = ufunc.reduceat(values, lengths_to_offsets(lengths)[:-1][is_nonempty])
    result = np.full(len(lengths), empty, reduced.dtype)
    result[is_nonempty] = reduced
    return result


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: ArrowColumn) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists))


def list_lengths(lists: ArrowColumn) -> np.ndarray:
    """Return the length of each list, treating nulls as empty."""
    return np.asarray(pc.list_value_length(lists).fill_null(0), np.int64)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the byte length of each text, treating nulls as empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, texts.offset * 4)
    return np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)
