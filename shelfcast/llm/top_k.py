"""Exact k-nearest-neighbour search over integer vectors, pruned with segment statistics (Hwang et al., 2012).

When two vectors are split into the same segments, their squared distance within each is at least the segment length
times the sum of the squared differences of their means and of their standard deviations. More segments give a tighter
but more expensive bound, so pairs are filtered coarse to fine and only those that pass every bound are scored exactly.
Since ``2 q.c = |q|^2 + |c|^2 - distance^2``, a lower bound on the distance is also an upper bound on the inner product.

Queries and candidates are hash-partitioned into blocks of bounded size, and each task searches one candidate block for
one query block. Neither side is collected or broadcast.
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfcast.llm.documents import settle
from shelfcast.llm.embeddings import to_padded_matrix, filter_valid_vectors

# Below this squared norm, every score and distance fits in 64 bits.
MAX_SQUARED_LENGTH = 2**60
_MIN_RANK_SCORE = -(2**62)
_QUERY_TILE = 256
_FIRST_TILE = 16
_LARGEST_TILE = 1024
# Once less than this fraction of a tile's pairs remains, bounds are computed per pair instead of as a matrix product.
_SPARSE_DENSITY_THRESHOLD = 0.03
_ENTRY_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters and per-task block sizes. The block sizes do not affect the result."""

    k: int = 5
    # Rank by highest inner product or by lowest squared Euclidean distance.
    metric: Literal["inner_product", "distance"] = "inner_product"
    # Vector entries per block. A task uses about 20 bytes of memory per entry.
    query_entries: int = 1 << 20
    candidate_entries: int = 1 << 22

    def __post_init__(self) -> None:
        sizes = (self.k, self.query_entries, self.candidate_entries)
        if min(sizes) < 1 or self.metric not in ("inner_product", "distance"):
            raise ValueError(f"not a valid search: {self}")


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must hold quantized integer vectors. Ties are broken by ascending id, nulls last. Candidates with the
    query's own id are excluded, and null ids never match. Duplicate candidates are ranked separately, and duplicate
    queries each get their own results. Raises ``ValueError`` if the norms are so large that a score could overflow
    64 bits.
    """
    query_df = _with_row_ids(queries)
    candidate_df = _with_row_ids(candidates)
    (n_queries, *_), (n_candidates, *_) = stats = _vector_stats(
        query_df
    ), _vector_stats(candidate_df)
    _, dimensions, max_squared_norm = map(max, *stats)
    if max_squared_norm >= MAX_SQUARED_LENGTH:
        raise ValueError(
            "the scores of these vectors may not fit 64 bits; quantize them more coarsely"
        )
    n_query_blocks = max(1, math.ceil(n_queries * dimensions / settings.query_entries))
    min_blocks_for_parallelism = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / n_query_blocks
    )
    n_candidate_blocks = max(
        min_blocks_for_parallelism,
        math.ceil(n_candidates * dimensions / settings.candidate_entries),
    )

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        sorted_candidates = candidate_table.sort_by(
            [("vec_id", "ascending"), ("row", "ascending")]
        )
        tables = (query_table, sorted_candidates)
        matrices = (
            to_padded_matrix(table["embedding"].combine_chunks(), dimensions, np.int64)
            for table in tables
        )
        query_idx, candidate_idx, scores = search_block(
            *matrices, *_factorize_ids(*(table["vec_id"] for table in tables)), settings
        )
        query_rows = query_table.select(["row", "vec_id"]).take(query_idx)
        neighbour_ids = sorted_candidates["vec_id"].take(candidate_idx)
        return pa.table(
            {
                "row": query_rows["row"],
                "query_id": query_rows["vec_id"],
                "vec_id": neighbour_ids,
                "score": scores,
            }
        )

    block_keys = ["query_block", "candidate_block"]

    def group_by_block_pair(rows: DataFrame, *blocks: Column) -> GroupedData:
        keyed_df = rows.select(
            "*", *(block.alias(name) for block, name in zip(blocks, block_keys))
        )
        # A block pair's cost is the product of its block sizes, so Spark must not coalesce small partitions.
        return keyed_df.repartition(
            _num_partitions(rows, n_query_blocks * n_candidate_blocks), *block_keys
        ).groupBy(block_keys)

    block_pairs = group_by_block_pair(
        query_df,
        _assign_block(n_query_blocks),
        _replicate_to_blocks(n_candidate_blocks),
    ).cogroup(
        group_by_block_pair(
            candidate_df,
            _replicate_to_blocks(n_query_blocks),
            _assign_block(n_candidate_blocks),
        )
    )
    local_top_k_df = block_pairs.applyInArrow(
        search_block_pair, "row long, query_id long, vec_id long, score long"
    )
    score_order = F.asc("score") if settings.metric == "distance" else F.desc("score")
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(score_order, F.asc_nulls_last("vec_id"))
    )
    return local_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= settings.k)


def search_block(
    queries: np.ndarray,
    candidates: np.ndarray,
    query_ids: np.ndarray,
    candidate_ids: np.ndarray,
    settings: SearchSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, candidate indices and scores of the top-k matches. Ties go to the earlier candidate.

    Both metrics maximise a rank score: twice the inner product, minus the candidate's squared norm for distances.
    """
    is_distance = settings.metric == "distance"
    norm_penalty = (candidates**2).sum(axis=1) * is_distance
    levels = [
        (summarize_segments(queries, count), summarize_segments(candidates, count))
        for count in segment_counts(queries.shape[1])
    ]
    top_scores, top_indices = np.full(
        (2, len(queries), min(settings.k, max(len(candidates), 1))), _MIN_RANK_SCORE
    )
    for query_start in range(0, len(queries), _QUERY_TILE):
        rows, candidate_start = slice(query_start, query_start + _QUERY_TILE), 0
        while candidate_start < len(candidates):
            # Start with small tiles so that the pruning threshold is already tight for the large ones.
            tile = slice(
                candidate_start,
                candidate_start + min(candidate_start + _FIRST_TILE, _LARGEST_TILE),
            )
            thresholds = (top_scores[rows, -1:] + norm_penalty[tile]) / 2
            query_idx, candidate_idx = surviving_pairs(
                [(q[rows], c[tile]) for q, c in levels], thresholds
            )
            query_idx = query_idx + query_start
            candidate_idx = candidate_idx + candidate_start
            rank_scores = (
                2 * _pair_inner_products(queries, candidates, query_idx, candidate_idx)
                - norm_penalty[candidate_idx]
            )
            is_better = (rank_scores > top_scores[query_idx, -1]) & (
                query_ids[query_idx] != candidate_ids[candidate_idx]
            )
            _merge_top_k(
                top_scores,
                top_indices,
                query_idx[is_better],
                candidate_idx[is_better],
                rank_scores[is_better],
            )
            candidate_start = tile.stop
    query_idx, rank_idx = np.nonzero(top_scores > _MIN_RANK_SCORE)
    rank_scores = top_scores[query_idx, rank_idx]
    return (
        query_idx,
        top_indices[query_idx, rank_idx],
        (
            (queries**2).sum(axis=1)[query_idx] - rank_scores
            if is_distance
            else rank_scores // 2
        ),
    )


def segment_counts(dimensions: int) -> list[int]:
    """Return the segment count of each level, coarse to fine: 1, 4, 16 and so on, ending at two entries per segment."""
    finest = max(dimensions // 2, 1)
    return [
        *(4**power for power in range(dimensions.bit_length()) if 4**power < finest),
        finest,
    ]


def summarize_segments(vectors: np.ndarray, n_segments: int) -> np.ndarray:
    """Return each segment's mean and standard deviation, scaled by the square root of its length, as float32.

    A summary has the same norm as its vector, and two summaries are no farther apart than their vectors, so their
    inner product is an upper bound on that of the vectors. A final entry adds a margin that exceeds any rounding error.
    """
    dimensions = vectors.shape[1]
    values = vectors.astype(float)
    starts = np.arange(n_segments) * dimensions // n_segments
    lengths = np.diff(starts, append=dimensions)
    means = np.add.reduceat(values, starts, axis=1) / lengths
    scaled_stds = np.sqrt(
        np.add.reduceat((values - means.repeat(lengths, axis=1)) ** 2, starts, axis=1)
    )
    margin = np.linalg.norm(values, axis=1, keepdims=True) * math.sqrt(
        (dimensions + 8) * 2.0**-22
    )
    return np.hstack([means * np.sqrt(lengths), scaled_stds, margin], dtype=np.float32)


def surviving_pairs(
    levels: list[tuple[np.ndarray, np.ndarray]], needed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices whose inner product upper bound exceeds ``needed`` at all ``levels``."""
    mask = np.ones(needed.shape, bool)
    remaining_levels = iter(levels)
    for query_summaries, candidate_summaries in remaining_levels:
        mask &= query_summaries @ candidate_summaries.T > needed
        if np.count_nonzero(mask) < _SPARSE_DENSITY_THRESHOLD * mask.size:
            break
    query_idx, candidate_idx = np.nonzero(mask)
    for query_summaries, candidate_summaries in remaining_levels:
        passes_bound = (
            _pair_inner_products(
                query_summaries, candidate_summaries, query_idx, candidate_idx
            )
            > needed[query_idx, candidate_idx]
        )
        query_idx = query_idx[passes_bound]
        candidate_idx = candidate_idx[passes_bound]
    return query_idx, candidate_idx


def _pair_inner_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left_idx), left.dtype)
    batch_size = max(_ENTRY_BATCH_SIZE // left.shape[1], 1)
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(left_idx), batch_size)
    ):
        products[batch] = np.einsum(
            "ij,ij->i",
            left.take(left_idx[batch], axis=0),
            right.take(right_idx[batch], axis=0),
        )
    return products


def _merge_top_k(
    top_scores: np.ndarray,
    top_indices: np.ndarray,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    rank_scores: np.ndarray,
) -> None:
    """Merge new candidates in place into each query's descending ``top_scores`` and matching ``top_indices``."""
    updated_queries = np.unique(query_idx)
    k = top_scores.shape[1]
    query_idx = np.concatenate([updated_queries.repeat(k), query_idx])
    candidate_idx = np.append(top_indices[updated_queries], candidate_idx)
    rank_scores = np.append(top_scores[updated_queries], rank_scores)
    order = np.lexsort((candidate_idx, -rank_scores, query_idx))
    selected = order[
        np.searchsorted(query_idx[order], updated_queries)[:, None] + np.arange(k)
    ]
    top_scores[updated_queries], top_indices[updated_queries] = (
        rank_scores[selected],
        candidate_idx[selected],
    )


def _factorize_ids(
    query_ids: pa.ChunkedArray, candidate_ids: pa.ChunkedArray
) -> list[np.ndarray]:
    """Encode ids as integers that match across the two sides exactly where the ids are equal and not null."""
    distinct_ids = pc.unique(query_ids).drop_null()
    sides = ((query_ids, -1), (candidate_ids, -2))
    return [
        pc.index_in(ids, distinct_ids).fill_null(sentinel).to_numpy()
        for ids, sentinel in sides
    ]


def _with_row_ids(vectors: DataFrame) -> DataFrame:
    """Materialize the valid vectors with a unique ``row`` id, so that even duplicates spread evenly across blocks."""
    if not isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType):
        raise TypeError("the exact search needs integer vectors; quantize them first")
    return settle(
        filter_valid_vectors(vectors).withColumn("row", F.monotonically_increasing_id())
    )


def _vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    squared_norm_expr = (
        "aggregate(embedding, 0D, (so_far, entry) -> so_far + double(entry) * entry)"
    )
    return vectors.selectExpr(
        "count(*)",
        "greatest(max(size(embedding)), 1)",
        f"zeroifnull(max({squared_norm_expr}))",
    ).first()


def _num_partitions(rows: DataFrame, n_block_pairs: int) -> int:
    return min(
        4 * n_block_pairs,
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def _assign_block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")


def _replicate_to_blocks(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
