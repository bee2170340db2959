"""Exact substring deduplication using a suffix sort truncated at the minimum repeat length.

A window is the first ``min_bytes`` of a suffix. An MSD radix sort orders the suffixes to that depth, dropping
singleton groups after each pass. The remaining groups are exactly the duplicate windows.

The first digit, used as the partition key, is the window's anchor: the smallest hash of its short substrings (its
minimizer). Equal windows have the same anchor, as do most adjacent windows. Adjacent windows with the same anchor are
shuffled as a single text fragment, which keeps the shuffle under 4x the corpus size instead of 100x. Hashes are used
only for partitioning; windows are compared by their bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    blocks,
    members,
    lengths_to_offsets,
    ranges,
    runs,
    run_start_mask,
)
from shelfcast.llm.documents import settle, text_or_empty
from shelfcast.llm.fragments import Fragments, sliding_uint64
from shelfcast.operators.layout import get_shuffle_partitions

MAX_HOT_ANCHORS = 1 << 20
_MAX_ID = 2**63 - 1
_CHUNK_BYTES = 1 << 16
_BLOCK_BYTES = 3 << 20
_WINDOWS_PER_SORT = 1 << 17
_SAMPLES_PER_BUCKET = 512
_HOT_ANCHOR_SAMPLES = _SAMPLES_PER_BUCKET // 8
_PAYLOAD_SCHEMA = "bucket long, parcel binary"


@dataclass(frozen=True)
class SuffixDedupSettings:
    """Minimum repeat length and task sizing. Only ``min_bytes`` affects the result."""

    min_bytes: int = 100
    # Target size of the fragments sorted by one task.
    bucket_bytes: int = 32 << 20
    # Maximum buckets that one task writes to. More buckets take multiple shuffle rounds, which keeps payloads large.
    fan_out: int = 4096

    def __post_init__(self) -> None:
        if (
            self.min_bytes < 8
            or self.bucket_bytes < _SAMPLES_PER_BUCKET
            or self.fan_out < 2
        ):
            raise ValueError(f"not valid for the suffix sort: {self}")


def remove_repeated_passages(
    docs: DataFrame, settings: SuffixDedupSettings = SuffixDedupSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans of the UTF-8 text, and the ``kept`` bytes for each row.

    A byte is removed if it lies in a window that also occurs earlier, either in a document with a smaller id or at a
    smaller offset in the same document. Windows never cross documents, may overlap, and are compared on the original
    input. ``removed`` lists the maximal spans as ``start`` and exclusive ``end``. ``kept`` is binary because a span
    may end inside a multi-byte character.

    Texts shorter than a window are unchanged. Rows with the same id and text count as one document and get the same
    result. Different texts that share an id are ordered by their hashes.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("doc_id", F.lit(_MAX_ID)).alias("rank"),
        F.xxhash64(text_or_empty()).alias("digest"),
        text_or_empty().cast("binary").alias("text"),
    )
    repeats_df = settle(
        _find_repeated_spans(_pieces(texts_df, settings.min_bytes), settings)
    )
    repeats_by_doc_df = repeats_df.groupBy("rank", "digest").agg(
        F.collect_list(F.struct("start", "end")).alias("repeats")
    )
    return (
        texts_df.join(repeats_by_doc_df, ["rank", "digest"], "left")
        .select("doc_id", "text", "repeats")
        .mapInArrow(
            _remove_spans,
            "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
        )
    )


def find_duplicate_windows(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort the suffixes of ``data`` at ``starts`` by their first ``width`` bytes, within ascending ``groups``.

    Returns the indices into ``starts`` of the windows that have a duplicate, grouped by equal content and ascending
    within each group, and a mask marking the first of each group. Each pass sorts on a 64-bit key that packs the group
    id with as many of the next bytes as fit.
    """
    digits = sliding_uint64(data)
    indices = np.arange(len(starts))
    is_group_start = run_start_mask(groups)
    depth = 0
    while True:
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        indices = indices[~is_singleton]
        starts = starts[~is_singleton]
        is_group_start = is_group_start[~is_singleton]
        if depth == width or not len(indices):
            return indices, is_group_start
        group_ids = np.cumsum(is_group_start, dtype=np.uint64)
        step_bytes = min((64 - int(group_ids[-1]).bit_length()) // 8, width - depth)
        sort_keys = (
            group_ids << 8 * step_bytes | digits[starts + depth] >> 64 - 8 * step_bytes
        )
        order = np.argsort(sort_keys, kind="stable")
        indices = indices[order]
        starts = starts[order]
        is_group_start = run_start_mask(sort_keys[order])
        depth += step_bytes


def _pieces(texts_df: DataFrame, width: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded length, so that each window belongs to exactly one chunk."""
    last_start = F.octet_length("text") - width
    chunks = F.transform(
        F.sequence(F.lit(0), last_start, F.lit(_CHUNK_BYTES)),
        lambda offset: F.struct(
            offset.alias("start"),
            F.substring("text", offset + 1, _CHUNK_BYTES + width - 1).alias("text"),
        ),
    )
    return texts_df.select("rank", "digest", F.inline(F.when(last_start >= 0, chunks)))


def _find_repeated_spans(
    chunks_df: DataFrame, settings: SuffixDedupSettings
) -> DataFrame:
    width = settings.min_bytes
    n_buckets, hot_anchors = _plan_buckets(chunks_df, settings)
    hot_anchors_broadcast = chunks_df.sparkSession.sparkContext.broadcast(hot_anchors)
    range_sizes = [1]
    while range_sizes[0] * settings.fan_out < n_buckets:
        range_sizes.insert(0, range_sizes[0] * settings.fan_out)

    def partition_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fragments in _extract_fragments(batches, width):
            for part in fragments.split_anchors(hot_anchors_broadcast.value):
                yield _partition_fragments(
                    part,
                    n_buckets,
                    range_sizes[0],
                    sender=int(part.places["anchor"][0]),
                )

    def make_repartitioner(range_size: int):
        return lambda batches: (
            _partition_fragments(
                fragments.without_copies(), n_buckets, range_size, sender
            )
            for sender, fragments in _unpack_fragments(batches, width)
        )

    def find_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if payloads := [
            payload for batch in batches for payload in batch["parcel"].to_pylist()
        ]:
            yield from _find_bucket_repeats(Fragments.unpack(payloads, width))

    partition_id = F.col("bucket").cast("int")
    shuffled_df = chunks_df.mapInArrow(
        partition_chunks, _PAYLOAD_SCHEMA
    ).repartitionById(n_buckets, partition_id)
    for range_size in range_sizes[1:]:
        shuffled_df = shuffled_df.mapInArrow(
            make_repartitioner(range_size), _PAYLOAD_SCHEMA
        ).repartitionById(n_buckets, partition_id)
    return shuffled_df.mapInArrow(
        find_repeats, "rank long, digest long, start long, end long"
    )


def _extract_fragments(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[Fragments]:
    return (
        Fragments.cut(block, width).without_copies()
        for block in blocks(batches, "text", _BLOCK_BYTES)
    )


def _unpack_fragments(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[int, Fragments]]:
    for block in blocks(batches, "parcel", _BLOCK_BYTES):
        yield block["bucket"][0].as_py(), Fragments.unpack(
            block["parcel"].to_pylist(), width
        )


def _plan_buckets(
    chunks_df: DataFrame, settings: SuffixDedupSettings
) -> tuple[int, np.ndarray]:
    """Return the number of buckets and the hot anchors, those that would fill more than an eighth of a bucket.

    Fragments are sampled at a fixed byte interval to estimate each anchor's share of the data. An anchor outside the
    top ``MAX_HOT_ANCHORS`` accounts for under a millionth of the bytes, and is sorted without being split.
    """
    sample_interval = settings.bucket_bytes // _SAMPLES_PER_BUCKET

    def sample_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fragments in _extract_fragments(batches, settings.min_bytes):
            anchors = fragments.places["anchor"]
            ends = np.cumsum(fragments.sizes())
            sample_offsets = np.arange(
                int(anchors.sum()) % sample_interval, ends[-1], sample_interval
            )
            yield pa.record_batch(
                {
                    "anchor": anchors[
                        np.searchsorted(ends, sample_offsets, "right")
                    ].view(np.int64)
                }
            )

    counts_df = settle(
        chunks_df.mapInArrow(sample_anchors, "anchor long").groupBy("anchor").count()
    )
    n_samples = counts_df.select(F.sum("count")).first()[0] or 0
    hot_anchors = (
        counts_df.filter(F.col("count") > _HOT_ANCHOR_SAMPLES)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_ANCHORS)
        .toArrow()
    )
    return max(
        get_shuffle_partitions(chunks_df), -(-n_samples // _SAMPLES_PER_BUCKET)
    ), hot_anchors["anchor"].to_numpy().view(np.uint64)


def _partition_fragments(
    fragments: Fragments, n_buckets: int, range_size: int, sender: int
) -> pa.RecordBatch:
    """Route each fragment to the range of ``range_size`` buckets that contains its final bucket.

    ``sender`` acts as a salt that selects the bucket within the range, to spread the load.
    """
    range_starts = (
        (fragments.places["anchor"] % n_buckets).astype(np.int64)
        // range_size
        * range_size
    )
    indices_by_bucket = dict(
        members(
            range_starts
            + sender % range_size % np.minimum(range_size, n_buckets - range_starts)
        )
    )
    return pa.record_batch(
        {
            "bucket": list(indices_by_bucket),
            "parcel": [
                fragments.take(indices).pack() for indices in indices_by_bucket.values()
            ],
        }
    )


def _find_bucket_repeats(bucket: Fragments) -> Iterator[pa.RecordBatch]:
    """Yield the spans covered by the bucket's duplicate windows, excluding first occurrences."""
    duplicates = bucket.places[bucket.is_copy()]
    yield _build_span_batch(
        duplicates, duplicates["start"], duplicates["windows"], bucket.width
    )
    order = bucket.in_reading_order()
    order = order[~bucket.is_copy()[order]]
    order = order[np.argsort(bucket.places["anchor"][order], kind="stable")]
    anchor_offsets = np.append(
        np.flatnonzero(run_start_mask(bucket.places["anchor"][order])), len(order)
    )
    for anchor_slice in runs(
        np.diff(lengths_to_offsets(bucket.places["windows"][order])[anchor_offsets]),
        _WINDOWS_PER_SORT,
    ):
        yield _duplicate_window_spans(
            bucket.take(
                order[
                    anchor_offsets[anchor_slice.start] : anchor_offsets[
                        anchor_slice.stop
                    ]
                ]
            )
        )


def _duplicate_window_spans(fragments: Fragments) -> pa.RecordBatch:
    """Return spans of windows that repeat an earlier one. Input must be sorted by anchor, then by corpus order."""
    locations = fragments.places
    fragment_ids = np.repeat(np.arange(len(locations)), locations["windows"])
    starts = ranges(locations["start"], locations["windows"])
    duplicates, is_group_start = find_duplicate_windows(
        fragments.data(),
        fragments.window_starts(),
        locations["anchor"][fragment_ids],
        fragments.width,
    )
    originals = duplicates[is_group_start][np.cumsum(is_group_start) - 1]
    # Duplicate rows yield the same window of the same document twice, and neither counts as a repeat of the other.
    doc_indices = np.cumsum(
        run_start_mask(locations["rank"]) | run_start_mask(locations["digest"])
    )[fragment_ids]
    repeats = np.sort(
        duplicates[
            (doc_indices[duplicates] != doc_indices[originals])
            | (starts[duplicates] != starts[originals])
        ]
    )
    run_starts = np.flatnonzero(
        run_start_mask(repeats - np.arange(len(repeats)))
        | run_start_mask(fragment_ids[repeats])
    )
    return _build_span_batch(
        locations[fragment_ids[repeats[run_starts]]],
        starts[repeats[run_starts]],
        np.diff(run_starts, append=len(repeats)),
        fragments.width,
    )


def _build_span_batch(
    locations: np.ndarray, starts: np.ndarray, window_counts: np.ndarray, width: int
) -> pa.RecordBatch:
    columns = {
        "rank": locations["rank"],
        "digest": locations["digest"],
        "start": starts,
        "end": starts + window_counts + width - 1,
    }
    return pa.record_batch(
        {name: values.astype(np.int64) for name, values in columns.items()}
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text", _BLOCK_BYTES):
        texts, removed_spans, deduplicated_texts = block["text"].to_pylist(), [], []
        for text, repeats in zip(texts, block["repeats"]):
            starts, ends = (
                _merge_spans(repeats.values) if repeats.is_valid else ([], [])
            )
            removed_spans.append(list(zip(starts, ends)))
            deduplicated_texts.append(
                b"".join(
                    text[lo:hi] for lo, hi in zip([0, *ends], [*starts, len(text)])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": [len(text) for text in texts],
                "removed": pa.array(
                    removed_spans,
                    pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
                ),
                "kept": deduplicated_texts,
            }
        )


def _merge_spans(spans: pa.StructArray) -> tuple[list[int], list[int]]:
    """Merge overlapping or adjacent ``spans`` and return the starts and ends of the merged intervals."""
    starts, ends = (np.sort(bounds.to_numpy()) for bounds in spans.flatten())
    has_gap = starts[1:] > ends[:-1]
    return (
        starts[np.append(True, has_gap)].tolist(),
        ends[np.append(has_gap, True)].tolist(),
    )
