"""Aligns two tokenizations of a corpus and counts token id correspondences, e.g. for cross-tokenizer model transfer.

Token boundaries shared by both tokenizations split a text into groups. Most groups have one token on each side, so the
two arrays of token end offsets (in bytes) match along long diagonals. The alignment follows the current diagonal with a
galloping search over vectorized windows. On a mismatch, it resolves that group token by token and resumes on the new
diagonal.

An ``alignment`` is stored as little-endian 32-bit integers: for each group, its A ids followed by its B ids as ``~id``.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    blocks,
    string_bytes,
    value_lengths,
    lengths_to_offsets,
    ranges,
    releasing_memory,
    runs,
    run_start_mask,
    to_binary_array,
    to_list_array,
)
from shelfcast.llm.documents import settle, small_batches
from shelfcast.llm.tokenizer_pair import TokenizerPair
from shelfcast.sources.scratch import new_scratch_path

# Maximum number of id pairs to collect and broadcast at once (68 MB). Larger tables are looked up in multiple passes.
PAIRS_PER_PASS = 4_000_000

_TEXT_BYTES_PER_BATCH = 4 << 20
_TOKENS_PER_BATCH = 1 << 19
# Chunks of this many words are aligned in lockstep. Both tokenizers start a new token at every word boundary.
_WORDS_PER_CHUNK = 32
_INITIAL_PROBE_SIZE = 2
# If one side of a group has more tokens than this, duplicate ids are collapsed into counts before pairing.
_LARGE_SIDE_THRESHOLD = 32
_SIZE_COLUMNS = ("n_a", "n_b", "n_groups")
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")


class TokenLinks(NamedTuple):
    """Linked token ids: the document index ``row``, the A id ``a``, the B id ``b`` and the multiplicity ``times``."""

    row: np.ndarray
    a: np.ndarray
    b: np.ndarray
    times: np.ndarray


def align_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sentencepiece_file: str | None = None,
) -> DataFrame:
    """Return each document's ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups`` and ``alignment``.

    A encodes the text with a leading space, while B adds that space itself. Special tokens are never added, and their
    strings are treated as plain text. A text has no tokens if it is null, empty or invalid UTF-8, or if either tokenizer
    cannot reproduce it exactly (e.g. it contains U+2581). The result is materialized, since both counting and scoring
    read it.

    Args:
        tokenizer_file: Tokenizer A, a byte-level BPE tokenizer in JSON format.
        sentencepiece_file: Tokenizer B, a SentencePiece model without normalization.
    """
    spark = docs.sparkSession
    tokenizers = TokenizerPair(spark, tokenizer_file, sentencepiece_file)

    @releasing_memory
    def align_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizers.encoder()
        for block in blocks(batches, "text", _TEXT_BYTES_PER_BATCH):
            n_words, words = encoder.split(block["text"])
            ids_by_word = to_list_array(n_words, encoder.encode(words))
            for rows in runs(value_lengths(block["text"]), _TOKENS_PER_BATCH):
                yield pa.record_batch(
                    {"doc_id": block["doc_id"][rows]}
                    | _align_tokens(ids_by_word[rows], encoder.token_bytes)
                )

    prefixed_text = F.concat(
        F.lit(" "), F.nullif(F.try_validate_utf8("text"), F.lit(""))
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(prefixed_text, F.lit("")).cast("binary").alias("text"),
    )
    aligned = texts.mapInArrow(
        align_partition,
        "doc_id long, n_a long, n_b long, n_groups long, alignment binary",
    )
    return _materialize_alignments(aligned)


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the ``documents`` linking each ``a_id`` and ``b_id``, and flag each A id's most frequent pair as ``is_best``.

    Within a group, every A token is linked to every B token. Duplicate rows count as separate documents, and all pairs
    tied for the highest count are flagged. The result size is bounded by the vocabularies, regardless of corpus size.
    """

    @releasing_memory
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "alignment", 4 * _TOKENS_PER_BATCH):
            links = extract_links(block["alignment"])
            n_b_ids = int(links.b.max(initial=0)) + 1
            pair_doc_keys = np.sort(
                (links.a.astype(np.int64) * n_b_ids + links.b) * len(block) + links.row
            )
            pair_keys = pair_doc_keys[run_start_mask(pair_doc_keys)] // len(block)
            run_starts = np.flatnonzero(run_start_mask(pair_keys))
            a_id, b_id = np.divmod(pair_keys[run_starts], n_b_ids)
            yield pa.record_batch(
                {
                    "a_id": a_id,
                    "b_id": b_id,
                    "documents": np.diff(run_starts, append=len(pair_keys)),
                }
            )

    partial_counts = aligned.select("alignment").mapInArrow(
        count_partition, "a_id long, b_id long, documents long"
    )
    with small_batches(aligned.sparkSession):
        counts = settle(
            partial_counts.groupBy("a_id", "b_id").agg(
                F.sum("documents").alias("documents")
            )
        )
    # Safe to broadcast: one row per A id, so the size is bounded by the vocabulary.
    max_counts = F.broadcast(
        counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
    )
    return counts.join(max_counts, "a_id").selectExpr(
        "a_id", "b_id", "documents", "documents = highest AS is_best"
    )


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each document's links by their frequency in ``count_links`` of this or another corpus, without a shuffle.

    Returns:
        The rows of ``aligned``, with ``alignment`` replaced by ``groups``: its ids as a string such as ``1,2|7;3|8,9``,
        or an empty string. ``n_links`` is the number of links, ``n_best`` the number that are best for their A id, and
        ``count_sum`` the sum of their document counts. Pairs missing from ``counts`` have a document count of 0.
    """
    n_passes = max(1, math.ceil(counts.count() / PAIRS_PER_PASS))
    scored = aligned.select(
        "doc_id",
        *_SIZE_COLUMNS,
        *(F.lit(0).cast("long").alias(name) for name in _SCORE_COLUMNS),
        "alignment",
    )
    for pass_idx in range(n_passes):
        shard = counts.where(
            F.pmod(F.xxhash64("a_id", "b_id"), F.lit(n_passes)) == pass_idx
        )
        scored = _add_scores(
            _materialize_alignments(scored) if pass_idx else scored,
            shard,
            is_last=pass_idx == n_passes - 1,
        )
    return scored


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray, b_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask for each side, marking the tokens that end at the same offset as a token on the other side.

    The bounds are token indices, from the first to one past the last, at which both sides are known to start a token.
    The chunks between them advance in lockstep, one probe per iteration. One-to-one runs need no mask updates.
    """
    a_shared = np.ones(len(a_ends), bool)
    b_shared = np.ones(len(b_ends), bool)
    cursor = a_bounds[:-1]
    stop = a_bounds[1:]
    shift = (b_bounds - a_bounds)[:-1]
    width = np.full(len(a_bounds) - 1, _INITIAL_PROBE_SIZE)
    while len(active := np.flatnonzero(cursor < stop)):
        cursor = cursor[active]
        stop = stop[active]
        shift = shift[active]
        width = np.minimum(width[active], stop - cursor)
        probe_idx = ranges(cursor, width)
        chunk_idx = np.repeat(np.arange(len(cursor)), width)
        mismatches = np.flatnonzero(
            a_ends[probe_idx] != b_ends.take(probe_idx + shift[chunk_idx], mode="clip")
        )
        first_mismatches = mismatches[run_start_mask(chunk_idx[mismatches])]
        cursor, width = cursor + width, 2 * width

        misaligned = chunk_idx[first_mismatches]
        a_idx = probe_idx[first_mismatches]
        b_idx, width[misaligned] = a_idx + shift[misaligned], _INITIAL_PROBE_SIZE
        while len(misaligned):
            a_is_behind = a_ends[a_idx] < b_ends[b_idx]
            a_shared[a_idx[a_is_behind]] = b_shared[b_idx[~a_is_behind]] = False
            a_idx = a_idx + a_is_behind
            b_idx = b_idx + ~a_is_behind
            cursor[misaligned], shift[misaligned] = a_idx + 1, b_idx - a_idx
            unresolved = np.flatnonzero(a_ends[a_idx] != b_ends[b_idx])
            misaligned = misaligned[unresolved]
            a_idx = a_idx[unresolved]
            b_idx = b_idx[unresolved]
    return a_shared, b_shared


def extract_links(alignments: pa.Array) -> TokenLinks:
    """Extract the token links from serialized alignments, in document order."""
    tokens = string_bytes(alignments).view("<i4")
    side_starts = np.flatnonzero(run_start_mask(tokens < 0))
    n_groups = np.diff(
        np.searchsorted(
            side_starts[::2], lengths_to_offsets(value_lengths(alignments)) // 4
        )
    )
    sizes = np.diff(side_starts, append=len(tokens))
    counts = np.ones(len(tokens), np.int64)
    if sizes.max(initial=0) > _LARGE_SIDE_THRESHOLD:
        # A long run of one character may have no shared boundary, but it uses only a few distinct ids.
        side_idx = np.repeat(np.arange(len(side_starts)), sizes)
        unique_keys, counts = np.unique(
            side_idx << 32 | tokens.view("<u4"), return_counts=True
        )
        tokens = unique_keys.astype(np.int32)
        sizes = np.bincount(unique_keys >> 32)
        side_starts = lengths_to_offsets(sizes)[:-1]
    a_sizes, b_sizes = sizes[::2], sizes[1::2]
    fanout = b_sizes.repeat(a_sizes)
    a_idx = np.flatnonzero(tokens >= 0).repeat(fanout)
    b_idx = ranges(side_starts[1::2].repeat(a_sizes), fanout)
    row_idx = np.arange(len(alignments)).repeat(
        _segment_sums(a_sizes * b_sizes, n_groups)
    )
    return TokenLinks(
        row_idx, tokens[a_idx], ~tokens[b_idx], counts[a_idx] * counts[b_idx]
    )


def format_alignments(alignments: pa.Array) -> pa.Array:
    """Format each alignment as a string, with ``,`` between ids, ``|`` between sides and ``;`` between groups."""
    tokens = string_bytes(alignments).view("<i4")
    sizes = value_lengths(alignments) // 4
    is_b = tokens < 0
    # Each id is prefixed with one of these separators.
    separators = pa.array([",", ";", "|", ""])
    separator_idx = run_start_mask(is_b) * (1 + is_b.view(np.int8))
    separator_idx[lengths_to_offsets(sizes)[:-1][sizes > 0]] = 3
    encoded = pa.array(
        np.where(is_b, ~tokens, tokens) << 2 | separator_idx
    ).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    formatted = pc.binary_join_element_wise(
        separators.take(distinct & 3), pa.array(distinct >> 2).cast(pa.string()), ""
    )
    parts = formatted.take(encoded.indices)
    return to_binary_array(
        _segment_sums(value_lengths(parts), sizes), string_bytes(parts)
    ).view(pa.string())


def _align_tokens(
    ids_by_word: pa.ListArray, token_bytes: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Compute each document's size columns and alignment from the per-word token ids produced by ``PairEncoder``."""
    n_words, words = value_lengths(ids_by_word), ids_by_word.flatten()
    is_lossless = _segment_sums(value_lengths(words) == 0, n_words) == 0
    if not is_lossless.all():
        n_words, words = n_words * is_lossless, words.filter(
            is_lossless.repeat(n_words)
        )
    ids = words.flatten().to_numpy()
    word_starts = lengths_to_offsets(value_lengths(words))
    positions = np.flatnonzero(ids >= 0), np.flatnonzero(ids < 0)
    a_ids, b_ids = (ids[side] for side in positions)
    chunk_bounds = np.append(word_starts[::_WORDS_PER_CHUNK], len(ids))
    end_offsets = (token_bytes[side].cumsum() for side in (a_ids, b_ids))
    a_shared, b_shared = find_shared_boundaries(
        *end_offsets, *(np.searchsorted(side, chunk_bounds) for side in positions)
    )

    sizes = np.column_stack(
        [np.diff(np.flatnonzero(shared), prepend=-1) for shared in (a_shared, b_shared)]
    )
    is_b = np.tile([False, True], len(sizes)).repeat(sizes.ravel())
    grouped_ids = np.empty(len(ids), "<i4")
    grouped_ids[np.flatnonzero(~is_b)], grouped_ids[np.flatnonzero(is_b)] = a_ids, b_ids
    n_a, n_b = (
        np.diff(np.searchsorted(side, word_starts[lengths_to_offsets(n_words)]))
        for side in positions
    )
    alignment = to_binary_array(4 * (n_a + n_b), grouped_ids.view(np.uint8))
    return {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": _segment_sums(a_shared, n_a),
        "alignment": alignment,
    }


def _add_scores(scored: DataFrame, counts: DataFrame, is_last: bool) -> DataFrame:
    """Update each document's scores with the pairs in ``counts``, which must be small enough to broadcast."""
    table = counts.selectExpr(
        "shiftleft(a_id, 32) + b_id", "documents", "is_best"
    ).toArrow()
    pair_keys, doc_counts, is_best = (column.to_numpy() for column in table.columns)
    # Unknown pairs resolve to index -1, so append the default values.
    lookup = pd.Index(pair_keys), np.append(doc_counts, 0), np.append(is_best, False)
    broadcast_lookup = scored.sparkSession.sparkContext.broadcast(lookup)

    @releasing_memory
    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_index, pair_counts, pair_is_best = broadcast_lookup.value
        for block in blocks(batches, "alignment", 4 * _TOKENS_PER_BATCH):
            links = extract_links(block["alignment"])
            positions = pair_index.get_indexer(links.a.astype(np.int64) << 32 | links.b)
            links_per_row = np.diff(
                np.searchsorted(links.row, np.arange(len(block) + 1))
            )
            scores = {
                "n_links": _segment_sums(links.times, links_per_row),
                "n_best": block["n_best"].to_numpy()
                + _segment_sums(links.times * pair_is_best[positions], links_per_row),
                "count_sum": block["count_sum"].to_numpy()
                + _segment_sums(links.times * pair_counts[positions], links_per_row),
            }
            last_column = (
                {"groups": format_alignments(block["alignment"])}
                if is_last
                else {"alignment": block["alignment"]}
            )
            yield pa.record_batch(
                {name: block[name] for name in ("doc_id", *_SIZE_COLUMNS)}
                | scores
                | last_column
            )

    numeric_schema = ", ".join(
        f"{name} long" for name in ("doc_id", *_SIZE_COLUMNS, *_SCORE_COLUMNS)
    )
    return scored.mapInArrow(
        score_partition,
        f"{numeric_schema}, {'groups string' if is_last else 'alignment binary'}",
    )


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values`` with the given ``lengths``. Segments may be empty."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def _materialize_alignments(aligned: DataFrame) -> DataFrame:
    """Like ``settle``, but with zstd compression, which reduces token ids to just over one byte each."""
    spark = aligned.sparkSession
    scratch_path = new_scratch_path(spark)
    with small_batches(spark):
        aligned.write.option("parquet.block.size", 16 << 20).parquet(
            scratch_path, compression="zstd"
        )
    return spark.read.schema(aligned.schema).parquet(scratch_path)
