"""Conversions between Arrow columns and NumPy arrays."""

import pickle

import numpy as np
import pyarrow as pa


def values(lists: pa.ListArray) -> np.ndarray:
    """Flatten a list array into a 1-D NumPy array. Nulls become NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list."""
    return np.diff(lists.offsets.to_numpy())


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return values(lists).reshape(len(lists), -1)


def to_list_array(flat_values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``flat_values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), flat_values
    )


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays to one compressed blob. Compression is cheaper than moving raw bytes in and out of Python."""
    buffers = []
    chunks = [
        pickle.dumps(arrays, 5, buffer_callback=buffers.append),
        *(buffer.raw() for buffer in buffers),
    ]
    return pickle.dumps(
        [(len(chunk), pa.compress(chunk, "zstd", asbytes=True)) for chunk in chunks]
    )


def from_bytes(value: bytes) -> tuple[np.ndarray, ...]:
    """Deserialize ``serialize_arrays`` output from the same run, as zero-copy views of the decompressed buffers."""
    metadata, *buffers = (
        pa.decompress(chunk, size, "zstd") for size, chunk in pickle.loads(value)
    )
    return pickle.loads(metadata, buffers=buffers)
