"""Helpers for processing Arrow batches in bounded memory and serializing arrays compactly for shuffles."""

import ctypes
import functools
import itertools
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def releasing_memory[Batch](
    task: Callable[[Iterator[Batch]], Iterator[Batch]],
) -> Callable:
    """Wrap ``task`` so that the worker returns freed memory to the OS when the task finishes.

    Allocators retain freed memory and Spark reuses idle workers, so each worker would otherwise stay at its peak usage.
    """

    @functools.wraps(task)
    def wrapper(batches: Iterator[Batch]) -> Iterator[Batch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return wrapper


def runs(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to ``target_size``, to within one item."""
    if len(sizes):
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_size)) + 1
        )
        yield from itertools.starmap(
            slice, itertools.pairwise([0, *boundaries.tolist(), len(sizes)])
        )


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the element count of each list or the byte length of each string. Values must not be null."""
    return (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )(values).to_numpy()


def blocks(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of whole rows, each with about ``target_size`` bytes or elements in ``column``."""
    for batch in batches:
        for rows in runs(value_lengths(batch[column]), target_size):
            yield batch[rows]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def members(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group indices by label, yielding each distinct label in ascending order with its sorted indices."""
    order = np.argsort(labels, kind="stable")
    for indices in np.split(order, np.flatnonzero(run_start_mask(labels[order])))[1:]:
        yield int(labels[indices[0]]), indices


def string_bytes(strings: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all strings."""
    large_binary = strings.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [large_binary.offset, large_binary.offset + len(large_binary)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def to_binary_array(lengths: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a binary array by splitting the flat ``data`` into values of the given ``lengths``."""
    offsets = pa.array(lengths_to_offsets(lengths), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(data)]
    )


def to_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array by splitting the flat ``values`` into lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def concat_lists(counts: np.ndarray, lists: pa.ListArray) -> pa.ListArray:
    """Concatenate each group of ``counts`` consecutive lists into one list."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(counts)), lists.values
    )


class ArrayCodec:
    """Serializes a fixed sequence of arrays into one compressed value, which is far smaller to shuffle than rows."""

    def __init__(self, *dtypes: np.typing.DTypeLike) -> None:
        self._dtypes = [np.dtype(dtype) for dtype in dtypes]

    def pack(self, *arrays: np.ndarray) -> bytes:
        """Compress ``arrays``. Bytes are first grouped by significance, since the high-order bytes rarely vary."""
        byte_planes = (
            np.ascontiguousarray(array, dtype)
            .view(np.uint8)
            .reshape(-1, dtype.itemsize)
            .T.tobytes()
            for array, dtype in zip(arrays, self._dtypes, strict=True)
        )
        header = np.array([len(array) for array in arrays], "<u4").tobytes()
        return header + pa.compress(b"".join(byte_planes), "zstd", asbytes=True)

    def unpack(self, packed: bytes) -> list[np.ndarray]:
        """Deserialize the arrays written by ``pack``."""
        counts = np.frombuffer(packed, "<u4", len(self._dtypes))
        offsets = lengths_to_offsets(
            counts * [dtype.itemsize for dtype in self._dtypes]
        )
        data = np.frombuffer(
            pa.decompress(
                memoryview(packed)[counts.nbytes :], int(offsets[-1]), "zstd"
            ),
            np.uint8,
        )
        return [
            np.ascontiguousarray(data[start:end].reshape(dtype.itemsize, -1).T)
            .ravel()
            .view(dtype)
            for (start, end), dtype in zip(itertools.pairwise(offsets), self._dtypes)
        ]
