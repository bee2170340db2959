"""Near-duplicate detection using SimHash (Charikar, 2002) and a self-join on a binary trie of fingerprints.

To distribute the ``trie_join`` traversal across tasks, the bits are split into ``max_distance + 1`` blocks. By the
pigeonhole principle, two fingerprints within that Hamming distance agree on at least one whole block, so they fall in
the same subtrie, or cell, of the trie that tests this block first. Oversized cells are split recursively in the same
way, using the bits that vary within them. No matching pair is missed.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import releasing_memory
from shelfcast.llm.components import connected_components
from shelfcast.llm.documents import (
    KEY_COLUMNS,
    document_key,
    first_row_per_group,
    settle,
    small_batches,
    row_struct,
    text_or_empty,
    flatten_key,
)
from shelfcast.llm.trie_join import find_component_roots
from shelfcast.operators.layout import salted_join, repartition_by_keys

FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for near-duplicate matching and task sizing."""

    shingle_words: int = 4
    # Maximum Hamming distance at which two fingerprints are linked.
    max_distance: int = 4
    seed: int = 42
    # Cells with more distinct fingerprints than this are split again. Does not affect the result.
    cell_size: int = 65_536

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance <= 16
            or self.cell_size < 1
        ):
            raise ValueError(f"not valid for SimHash: {self}")


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (as a signed long) and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component, including its own; it is null only if all
    those ids are null. Texts with no words get fingerprint 0, which is matched like any other.
    """
    fingerprints_df = _compute_fingerprints(docs, settings)
    clusters_df = _cluster_fingerprints(fingerprints_df, settings)
    component_ids_df = clusters_df.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id")
    )
    labels_df = settle(
        salted_join(clusters_df, component_ids_df, ["root"], "fingerprint").select(
            "fingerprint", "component_id"
        )
    )
    return salted_join(fingerprints_df, labels_df, ["fingerprint"], "key").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each component. If several rows share that id, exactly one is kept."""
    retained_keys_df = settle(
        _cluster_fingerprints(_compute_fingerprints(docs, settings), settings)
        .groupBy("root")
        .agg(F.min("first").alias("key"))
    )
    distinct_df = first_row_per_group(
        flatten_key(docs.select(row_struct(), document_key().alias("key"))), KEY_COLUMNS
    )
    return distinct_df.join(
        flatten_key(retained_keys_df), KEY_COLUMNS, "left_semi"
    ).select("row.*")


def fingerprint(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """Return the unsigned SimHash of ``text``: the bits set in more than half of its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a
    single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, zip(*shifted_words)),
            itertools.repeat(seed),
        ),
        ">u8",
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def link_fingerprints(
    fingerprints_df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (``node``, ``other``) between distinct ``fingerprint`` values.

    The edges have the same connected components as the graph of all pairs within ``max_distance``. Each task reduces
    the pairs it finds to a spanning forest, so a dense cluster costs one edge per member per cell.
    """

    @releasing_memory
    def build_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, fingerprints in _rebatch_by_cell(batches):
            roots = find_component_roots(cells, fingerprints, settings.max_distance)
            non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
            yield pa.record_batch(
                {
                    "node": fingerprints[non_roots],
                    "other": fingerprints[roots[non_roots]],
                }
            )

    sorted_df = repartition_by_keys(
        _assign_cells(fingerprints_df, settings), "cell"
    ).sortWithinPartitions("cell", "fingerprint")
    return sorted_df.mapInArrow(build_edges, "node long, other long")


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted batches so that no cell spans a batch boundary."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        if last_cell_start := np.searchsorted(buffer[0], buffer[0, -1]):
            yield buffer[:, :last_cell_start]
            buffer = buffer[:, last_cell_start:]
    if buffer.size:
        yield buffer


def _assign_cells(fingerprints_df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Assign each ``fingerprint`` to cells of bounded size, so that every matching pair shares at least one ``cell``."""
    n_blocks = settings.max_distance + 1
    initial_masks = (
        fingerprints_df.sparkSession.range(1)
        .select(
            _build_block_masks(
                F.sequence(F.lit(0), F.lit(FINGERPRINT_BITS - 1)), n_blocks
            )
        )
        .scalar()
    )
    cells_df = _split_cells(
        fingerprints_df.select(
            F.lit(0).alias("cell"), "fingerprint", initial_masks.alias("masks")
        )
    )
    finalized_df = cells_df.limit(0)
    # A cell with fewer varying bits than blocks cannot be split, but holds at most 2**max_distance fingerprints.
    max_cell_size = max(settings.cell_size, 2**settings.max_distance)
    while not (
        oversized_df := settle(
            cells_df.groupBy("cell").count().filter(F.col("count") > max_cell_size)
        )
    ).isEmpty():
        finalized_df = finalized_df.union(
            cells_df.join(oversized_df, "cell", "left_anti")
        )
        to_split_df = settle(cells_df.join(oversized_df, "cell", "left_semi"))
        masks_df = settle(
            _varying_bits(to_split_df).select(
                "cell", _build_block_masks(F.col("bits"), n_blocks).alias("masks")
            )
        )
        cells_df = _split_cells(to_split_df.join(masks_df, "cell"))
    return finalized_df.union(cells_df)


def _varying_bits(cells_df: DataFrame) -> DataFrame:
    """Return the ``bits`` that vary within each ``cell``, with those that split it most evenly first."""
    bit_counts = F.array(
        *(F.sum(F.getbit("fingerprint", F.lit(bit))) for bit in range(FINGERPRINT_BITS))
    )
    counts_df = cells_df.groupBy("cell").agg(
        bit_counts.alias("ones"), F.count("*").alias("size")
    )
    minority_counts_sql = (
        "transform(ones, (count, bit) -> (least(count, size - count) AS rarer, bit))"
    )
    return counts_df.selectExpr(
        "cell",
        f"sort_array(filter({minority_counts_sql}, one -> one.rarer > 0), false).bit AS bits",
    )


def _build_block_masks(bits: Column, n_blocks: int) -> Column:
    """Distribute ``bits`` round-robin across ``n_blocks`` blocks and return one bitmask per block."""

    def build_mask(block: int) -> Column:
        block_bits = F.filter(bits, lambda _, index: index % n_blocks == block)
        one = F.lit(1).cast("long")
        return F.aggregate(
            block_bits,
            one - 1,
            lambda acc, bit: acc.bitwiseOR(F.call_function("shiftleft", one, bit)),
        )

    return F.array(*map(build_mask, range(n_blocks)))


def _split_cells(cells_df: DataFrame) -> DataFrame:
    """Assign each fingerprint to one subcell per entry in ``masks``, keyed by the masked bits."""
    exploded_df = cells_df.select(
        "cell", "fingerprint", F.explode("masks").alias("mask")
    )
    return exploded_df.selectExpr(
        "xxhash64(cell, mask, fingerprint & mask) AS cell", "fingerprint"
    )


def _compute_fingerprints(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    @releasing_memory
    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = (
                fingerprint(text.as_py(), settings.shingle_words, settings.seed)
                for text in batch["text"]
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "fingerprint": np.fromiter(fingerprints, np.uint64).view(np.int64),
                }
            )

    texts_df = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    with small_batches(docs.sparkSession):
        return settle(
            texts_df.mapInArrow(
                fingerprint_batches,
                texts_df.select("key").schema.add("fingerprint", "long"),
            )
        )


def _cluster_fingerprints(
    fingerprints_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest document key (``first``) and its component's ``root``."""
    distinct_df = settle(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    roots_df = connected_components(
        link_fingerprints(distinct_df, settings)
    ).withColumnRenamed("node", "fingerprint")
    return settle(
        distinct_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
