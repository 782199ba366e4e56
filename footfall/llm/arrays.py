"""Moving between Arrow columns and flat numpy arrays inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Working arrays are many times the size of their text, and are fastest while they fit the processor's cache.
_SLICE_BYTES = 1 << 20

# The multipliers of the SplitMix64 finaliser, and the golden-ratio increment of that generator.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that every bit depends on every other."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every byte position, the number that the eight bytes from there on spell; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def flatten(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes or list elements of a column without nulls, and the offset of every row and of the end."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if pa.types.is_list(array.type):
        offsets = array.offsets.to_numpy()
        values = array.values.to_numpy(zero_copy_only=False)
    else:
        _, offsets, values = array.buffers()
        width = np.int64 if pa.types.is_large_binary(array.type) else np.int32
        offsets = np.frombuffer(
            offsets or bytes(8), width, array.offset + len(array) + 1
        )[array.offset :]
        values = np.frombuffer(values or b"", np.uint8)
    return values[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The lists that ``offsets`` cut out of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The byte strings that ``offsets`` cut out of ``data``, without a copy."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The running total before each length, and the whole."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """For every element, the number of the row that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row's whole numbers; 0 for an empty row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Ranges of these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first or differs from the one before."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def row_slices(texts: pa.Array, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Cut a binary column into runs of whole rows of about ``size`` bytes."""
    cuts = run_offsets(flatten(texts)[1][:-1] // size).tolist()
    return map(slice, cuts, cuts[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes or elements in ``column``."""
    return (
        batch[rows] for batch in batches for rows in row_slices(batch[column], size)
    )


def min_component_labels(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For the nodes 0 to ``count`` - 1, the least node that the links from ``a`` to ``b`` lead to."""
    least = np.arange(count)
    while len(a):
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(further := least[least], least):
            least = further
        apart = least[a] != least[b]
        a, b = least[a[apart]], least[b[apart]]
    return least
