"""A Bloom filter of duplicate hashes whose false positive rate stays bounded at any row count.

All bits for a hash fall in one word of one segment, so each segment is built independently. A task tracks seen and
duplicate hashes in two bitsets and keeps only the latter, folded down to the size the duplicates need. Consecutive
segments form shards small enough to broadcast. Equal hashes map to the same shard, so shards are applied one at a time.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import ArrayCodec, members, lengths_to_offsets
from shelfcast.llm.documents import settle
from shelfcast.operators.layout import get_shuffle_partitions

BITS_PER_HASH = 6
# A task holds two arrays of this size while it builds a segment.
MAX_SEGMENT_BYTES = 16 << 20
# A segment is folded in half as long as the resulting fraction of set bits does not exceed this ratio.
_TARGET_FILL_RATIO = 0.2
_BATCHES_PER_PAYLOAD = 50
_PROBES_CODEC = ArrayCodec(np.uint64, bool)


@dataclass(frozen=True)
class BloomFilterSize:
    """Filter sizing: build with at least ``bits_per_row``, and broadcast at most ``max_bytes`` at a time.

    With the defaults, the false positive rate is under 0.3% and a shard holds 35 to 70 million distinct duplicate hashes.
    """

    bits_per_row: int = 16
    max_bytes: int = 256 << 20

    def __post_init__(self) -> None:
        if self.bits_per_row < 1 or self.max_bytes < 8:
            raise ValueError(
                f"a filter needs a bit per row and a word per shard: {self}"
            )

    def layout(self, n_rows: int, tasks: int) -> tuple[int, int]:
        """Return the number of segments for ``n_rows``, and the number of 64-bit words per segment (a power of two)."""
        total_words = max(1, n_rows * self.bits_per_row // 64)
        max_segment_words = (
            1 << (min(self.max_bytes, MAX_SEGMENT_BYTES) // 8).bit_length() - 1
        )
        n_segments = max(
            min(tasks, total_words), math.ceil(total_words / max_segment_words)
        )
        return n_segments, 1 << (math.ceil(total_words / n_segments) - 1).bit_length()


class DuplicateBloomFilter:
    """Matches all duplicate values in ``column`` of ``hashes``, with few false positives. Kept in shared storage.

    Attributes:
        shards: The number of shards that the filter is broadcast in.
        stored_bytes: The total size of all shards.
    """

    def __init__(
        self, hashes: DataFrame, column: str, size: BloomFilterSize = BloomFilterSize()
    ) -> None:
        tasks = get_shuffle_partitions(hashes)
        n_segments, n_words = size.layout(hashes.count(), tasks)
        self._segment = F.pmod(F.xxhash64(column), F.lit(n_segments)).alias("segment")
        self._probe = F.xxhash64(F.lit("probe"), column).alias("probe")

        def build_segment(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            payloads = (
                payload for batch in batches for payload in batch["seen"].to_pylist()
            )
            yield pa.record_batch(
                {
                    "segment": [key[0].as_py()],
                    "bits": [
                        _fold_bitset(
                            _build_duplicate_bitset(payloads, n_words)
                        ).tobytes()
                    ],
                }
            )

        aggregated = hashes.select(self._segment, self._probe).mapInArrow(
            _aggregate_probes, "segment long, seen binary"
        )
        partitioned = (
            aggregated.repartition(n_segments, "segment")
            if n_segments > tasks
            else aggregated
        )
        self._segments = settle(
            partitioned.groupBy("segment").applyInArrow(
                build_segment, "segment long, bits binary"
            )
        )
        size_stats = self._segments.selectExpr(
            "coalesce(max(length(bits)), 8)", "zeroifnull(sum(length(bits)))"
        )
        largest_segment_bytes, self.stored_bytes = size_stats.first()
        self._per_shard = min(size.max_bytes // largest_segment_bytes, n_segments)
        self.shards = math.ceil(n_segments / self._per_shard)
        self._shared: list[Broadcast] = []

    def shard(self) -> Column:
        """Return the zero-based index of the shard that a row's hash maps to."""
        return F.floor(self._segment / self._per_shard).cast("int")

    def may_repeat(self, shard: int = 0) -> Column:
        """Broadcast one shard and return its membership predicate, which is only valid for rows in that shard."""
        first_segment = shard * self._per_shard
        bitsets = [np.zeros(1, np.uint64)] * self._per_shard
        for row in self._segments.filter(
            F.col("segment").between(first_segment, first_segment + len(bitsets) - 1)
        ).collect():
            bitsets[row.segment - first_segment] = np.frombuffer(row.bits, np.uint64)
        offsets = lengths_to_offsets(np.array([len(bitset) for bitset in bitsets]))
        shard_bc = self._segments.sparkSession.sparkContext.broadcast(
            (offsets, np.concatenate(bitsets))
        )
        self._shared.append(shard_bc)

        @F.arrow_udf("boolean")
        def in_filter(segments: pa.Array, probe_hashes: pa.Array) -> pa.Array:
            offsets, words = shard_bc.value
            segment = segments.to_numpy() % (len(offsets) - 1)
            probes = probe_hashes.to_numpy().view(np.uint64)
            mask = _bit_mask(probes)
            return pa.array(
                words[offsets[segment] + _word_index(probes, np.diff(offsets)[segment])]
                & mask
                == mask
            )

        return in_filter(self._segment, self._probe)

    def release(self) -> None:
        """Destroy the shards broadcast so far. Their ``may_repeat`` predicates cannot be used afterwards."""
        while self._shared:
            self._shared.pop().destroy()


def _aggregate_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each group of batches into the distinct probes per segment, flagging duplicates in the group."""
    for batch_group in itertools.batched(batches, _BATCHES_PER_PAYLOAD):
        segments, probes = (
            column.to_numpy() for column in pa.Table.from_batches(batch_group).columns
        )
        payloads = {}
        for segment, indices in members(segments):
            distinct, counts = np.unique(
                probes[indices].view(np.uint64), return_counts=True
            )
            payloads[segment] = _PROBES_CODEC.pack(distinct, counts > 1)
        yield pa.record_batch(
            {"segment": list(payloads), "seen": list(payloads.values())}
        )


def _build_duplicate_bitset(payloads: Iterable[bytes], n_words: int) -> np.ndarray:
    seen, duplicates = np.zeros((2, n_words), np.uint64)
    for probes, is_duplicate in map(_PROBES_CODEC.unpack, payloads):
        word_index = _word_index(probes, n_words)
        mask = _bit_mask(probes)
        is_duplicate = is_duplicate | (seen[word_index] & mask == mask)
        np.bitwise_or.at(duplicates, word_index[is_duplicate], mask[is_duplicate])
        np.bitwise_or.at(seen, word_index, mask)
    return duplicates


def _fold_bitset(bitset: np.ndarray) -> np.ndarray:
    """Shrink a bitset by repeatedly ORing its halves. Word indices are modulo its length, so no hash is lost."""
    while len(bitset) > 1:
        folded = np.bitwise_or(*np.split(bitset, 2))
        if np.bitwise_count(folded).mean() > 64 * _TARGET_FILL_RATIO:
            break
        bitset = folded
    return bitset


def _word_index(probes: np.ndarray, n_words: np.ndarray | int) -> np.ndarray:
    return (probes >> 32).astype(np.int64) % n_words


def _bit_mask(probes: np.ndarray) -> np.ndarray:
    bits = probes * 0x9E3779B97F4A7C15 >> 28
    return np.bitwise_or.reduce(
        [np.uint64(1) << (bits >> 6 * i & 63) for i in range(BITS_PER_HASH)]
    )
