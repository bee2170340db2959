"""Text fragments, the suffix sort's shuffle unit: runs of consecutive windows that share a minimizer (anchor)."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.batches import (
    ArrayCodec,
    string_bytes,
    value_lengths,
    lengths_to_offsets,
    ranges,
    runs,
    run_start_mask,
    to_binary_array,
)

# A fragment's partition key (anchor), source document (rank, digest), byte offset in that document, and window count.
LOCATION_DTYPE = np.dtype(
    [
        ("anchor", "u8"),
        ("rank", "i8"),
        ("digest", "i8"),
        ("start", "i4"),
        ("windows", "i4"),
    ]
)

_FRAGMENT_CODEC = ArrayCodec(LOCATION_DTYPE, np.int32, np.uint8)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_ANCHOR_BITS = 48
_HASH_BATCH_SIZE = 1 << 15
_SINGLE_WINDOW_BATCH_SIZE = 1 << 17


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each offset of ``data`` as a big-endian uint64."""
    return np.ndarray(
        len(data), ">u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


@dataclass(frozen=True)
class Fragments:
    """A batch of fragments with ``width``-byte windows. Empty text marks a duplicate of an earlier fragment."""

    places: np.ndarray
    texts: pa.Array
    width: int

    @classmethod
    def cut(cls, chunks: pa.RecordBatch, width: int) -> Self:
        """Split chunks (``rank``, ``digest``, ``start``, ``text``) into fragments. Each chunk needs a full window."""
        data = string_bytes(chunks["text"])
        offsets = lengths_to_offsets(value_lengths(chunks["text"]))
        anchors = _window_minimizers(data, width)
        is_boundary = np.append(run_start_mask(anchors), True)
        is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - width + 1] = True
        boundaries = np.flatnonzero(is_boundary)
        chunk_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] + width <= offsets[chunk_idx + 1]
        positions, window_counts, chunk_idx = (
            boundaries[:-1][in_bounds],
            np.diff(boundaries)[in_bounds],
            chunk_idx[in_bounds],
        )
        rank, digest, start = (
            chunks[name].to_numpy()[chunk_idx] for name in ("rank", "digest", "start")
        )
        locations = np.rec.fromarrays(
            [
                _hash_to_anchor_range(anchors[positions]),
                rank,
                digest,
                start + positions - offsets[chunk_idx],
                window_counts,
            ],
            LOCATION_DTYPE,
        )
        return cls(
            np.asarray(locations),
            _slice_bytes(data, positions, window_counts + width - 1),
            width,
        )

    @classmethod
    def unpack(cls, payloads: list[bytes], width: int) -> Self:
        """Deserialize several payloads and concatenate their fragments."""
        locations, lengths, data = map(
            np.concatenate, zip(*map(_FRAGMENT_CODEC.unpack, payloads))
        )
        return cls(locations, to_binary_array(lengths, data), width)

    def pack(self) -> bytes:
        """Serialize the fragments into one compressed payload."""
        return _FRAGMENT_CODEC.pack(self.places, value_lengths(self.texts), self.data())

    def take(self, indices: np.ndarray) -> Self:
        """Return the fragments at ``indices``."""
        return type(self)(
            self.places.take(indices), self.texts.take(indices), self.width
        )

    def data(self) -> np.ndarray:
        """Return the concatenated bytes of all texts."""
        return string_bytes(self.texts)

    def window_starts(self) -> np.ndarray:
        """Return the offset of each window in ``data``. The batch must not contain fragments marked as duplicates."""
        return ranges(
            lengths_to_offsets(value_lengths(self.texts))[:-1], self.places["windows"]
        )

    def sizes(self) -> np.ndarray:
        """Return each fragment's in-memory size in bytes."""
        return value_lengths(self.texts) + LOCATION_DTYPE.itemsize

    def is_copy(self) -> np.ndarray:
        """Return a mask of the fragments already marked as duplicates of an earlier one."""
        return value_lengths(self.texts) == 0

    def in_reading_order(self) -> np.ndarray:
        """Return the indices that sort the fragments by document and start offset."""
        return np.lexsort(
            (self.places["start"], self.places["digest"], self.places["rank"])
        )

    def without_copies(self) -> Self:
        """Keep the text of only the first of any identical fragments, and rehash the duplicates across all buckets.

        This limits skew: a passage shared by many documents reaches its bucket once per block, not once per document.
        """
        ordered = self.take(self.in_reading_order())
        locations = ordered.places
        is_new_location = (
            run_start_mask(locations["rank"])
            | run_start_mask(locations["digest"])
            | run_start_mask(locations["start"])
        )
        # Dictionary codes are assigned in order of first appearance.
        codes = ordered.texts.dictionary_encode().indices.to_numpy()
        is_duplicate = (
            ~run_start_mask(np.maximum.accumulate(codes)) & ~ordered.is_copy()
        )
        location_hashes = (
            locations["rank"] * (_HASH_MULTIPLIER >> 1)
            + locations["digest"]
            + locations["start"]
        ).view(np.uint64)
        locations["anchor"][is_duplicate] = _hash_to_anchor_range(
            location_hashes[is_duplicate]
        )
        return type(self)(
            locations, pc.if_else(is_duplicate, b"", ordered.texts), self.width
        ).take(np.flatnonzero(is_new_location))

    def split_anchors(self, hot_anchors: np.ndarray) -> Iterator[Self]:
        """Yield non-empty batches, splitting fragments with ``hot_anchors`` into single windows keyed by their hash."""
        is_hot = np.isin(self.places["anchor"], hot_anchors) & ~self.is_copy()
        if not is_hot.all():
            yield self.take(np.flatnonzero(~is_hot))
        hot_indices = np.flatnonzero(is_hot)
        for batch_slice in runs(
            self.places["windows"][hot_indices], _SINGLE_WINDOW_BATCH_SIZE
        ):
            yield self.take(hot_indices[batch_slice])._single_windows().without_copies()

    def _single_windows(self) -> Self:
        data, starts = self.data(), self.window_starts()
        uint64_values = sliding_uint64(data)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(0, self.width, 8):
            hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER + uint64_values[
                starts + min(offset, self.width - 8)
            ]
        locations = np.repeat(self.places, self.places["windows"])
        locations["start"] = ranges(self.places["start"], self.places["windows"])
        locations["anchor"], locations["windows"] = _hash_to_anchor_range(hashes), 1
        return type(self)(locations, _slice_bytes(data, starts, self.width), self.width)


def _window_minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Return each window's minimizer: the smallest hash among its n-grams of ``width // 4`` bytes."""
    ngram_size = width // 4
    anchors = np.empty(len(data) - width + 1, np.uint64)
    for start in range(0, len(anchors), _HASH_BATCH_SIZE):
        values = (
            data[start : start + _HASH_BATCH_SIZE + width - 1] + np.uint64(1)
        ) * _HASH_MULTIPLIER
        hashes = _sliding_reduce(
            values,
            ngram_size,
            lambda left, right, span: left * pow(_HASH_MULTIPLIER, span, 1 << 64)
            + right,
        )
        anchors[start : start + _HASH_BATCH_SIZE] = _sliding_reduce(
            hashes, width - ngram_size + 1, lambda a, b, _: np.minimum(a, b)
        )
    return anchors


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the covered span at each step."""
    span = 1
    while step := min(span, width - span):
        values = combine(values[:-step], values[step:], span)
        span += step
    return values


def _hash_to_anchor_range(values: np.ndarray) -> np.ndarray:
    """Hash values uniformly into the ``_ANCHOR_BITS``-bit anchor range."""
    values = (values ^ values >> 31) * _HASH_MULTIPLIER
    return (values ^ values >> 29) * _HASH_MULTIPLIER >> 64 - _ANCHOR_BITS


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.Array:
    buffer = data.tobytes()
    return pa.array(
        [
            buffer[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ],
        pa.binary(),
    )
