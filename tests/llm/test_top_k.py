"""Test the pruned top-k search against brute-force scoring of every pair."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import top_k
from shelfcast.llm.embeddings import quantize
from shelfcast.llm.queries import nearest_neighbour_report
from shelfcast.llm.queries_sql import TOP_INNER_PRODUCTS_SQL
from shelfcast.llm.top_k import (
    SearchSettings,
    nearest_neighbours,
    segment_counts,
    search_block,
    summarize_segments,
)
from tests.compare import assert_tables_equal, get_physical_plan, run_sql
from tests.llm.corpus import to_multiset, by_id
from tests.llm.vectors import INVALID_VECTOR_ROWS, create_vectors_df

METRICS = ("inner_product", "distance")


def brute_force_top_k(queries, candidates, search_settings):
    dimensions = max(len(vector) for _, vector in [*queries, *candidates])

    def score(*pair):
        left, right = (
            np.array([*vector, *[0] * (dimensions - len(vector))], int)
            for vector in pair
        )
        return int(
            ((left - right) ** 2).sum()
            if search_settings.metric == "distance"
            else left @ right
        )

    sign = 1 if search_settings.metric == "distance" else -1
    for query_id, query in queries:
        scored = [
            (vec_id, score(query, vector))
            for vec_id, vector in candidates
            if vec_id is None or vec_id != query_id
        ]
        neighbours = sorted(scored, key=lambda row: (sign * row[1], by_id(row)))[
            : search_settings.k
        ]
        yield from ((query_id, rank, *row) for rank, row in enumerate(neighbours, 1))


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 70),
    st.sampled_from([1, 3, 300, 10**8]),
    st.sampled_from(METRICS),
)
def test_block_search_matches_brute_force_and_upper_bounds_hold(
    seed, dimensions, max_value, metric
):
    rng = np.random.default_rng(seed)
    search_settings = SearchSettings(metric=metric)
    vectors = rng.integers(-max_value, max_value + 1, (40, dimensions))[
        rng.integers(40, size=rng.integers(1, 120))
    ]
    for num_segments in segment_counts(dimensions):
        summary = summarize_segments(vectors, num_segments)
        assert (summary @ summary.T >= vectors @ vectors.T).all()
    ids = np.arange(len(vectors))
    rows = list(enumerate(vectors.tolist()))
    actual = search_block(vectors[:6], vectors, ids[:6], ids, search_settings)
    assert list(zip(*actual)) == [
        (query_id, *rest)
        for query_id, _, *rest in brute_force_top_k(rows[:6], rows, search_settings)
    ]


@pytest.mark.parametrize("metric", METRICS)
def test_finer_levels_prune_more_and_few_pairs_need_exact_scoring(monkeypatch, metric):
    rng = np.random.default_rng(4)
    original_surviving_pairs = top_k.surviving_pairs
    pair_counts = np.zeros(4)
    vectors = rng.integers(-20, 21, (6000, 64)).cumsum(axis=1)

    def count_surviving_pairs(levels, thresholds):
        pair_counts[:] += [
            len(original_surviving_pairs(levels[: level + 1], thresholds)[0])
            for level in range(4)
        ]
        return original_surviving_pairs(levels, thresholds)

    monkeypatch.setattr(top_k, "surviving_pairs", count_surviving_pairs)
    search_block(
        vectors[:300],
        vectors,
        np.arange(300),
        np.arange(6000),
        SearchSettings(metric=metric),
    )
    assert (np.diff(pair_counts) < 0).all() and pair_counts[-1] < 0.02 * 300 * 6000


@pytest.mark.parametrize("metric", METRICS)
def test_edge_case_rows_and_duplicate_vectors_across_blocks(spark, metric):
    rng = np.random.default_rng(5)
    rows = [
        *enumerate(rng.integers(-3, 4, (120, 6)).tolist()),
        *((200 + i, [3] * 6) for i in range(70)),
    ]
    rows += [
        (None, [3] * 6),
        (None, [1, 2]),
        (7, rows[7][1]),
        (7, [3] * 6),
        (-5, []),
        (2**62, [0] * 6),
    ]
    queries = rows[::9] + rows[-6:]
    search_settings = SearchSettings(
        metric=metric, query_entries=60, candidate_entries=150
    )
    queries_df, candidates_df = (
        quantize(create_vectors_df(spark, side + INVALID_VECTOR_ROWS), 1)
        for side in (queries, rows)
    )
    actual = nearest_neighbours(queries_df, candidates_df, search_settings)
    assert to_multiset(actual) == to_multiset(
        brute_force_top_k(queries, rows, search_settings)
    )
    assert "Broadcast" not in get_physical_plan(
        actual
    ) and "Cartesian" not in get_physical_plan(actual)


def test_fewer_than_k_candidates_and_empty_input(spark):
    small_df, empty_df = (
        create_vectors_df(spark, rows, pa.int32())
        for rows in ([(1, [1, 2]), (2, [-3, 1])], [])
    )
    assert to_multiset(nearest_neighbours(small_df, small_df)) == to_multiset(
        [(1, 1, 2, -1), (2, 1, 1, -1)]
    )
    assert (
        nearest_neighbours(small_df, empty_df).collect()
        == nearest_neighbours(empty_df, small_df).collect()
        == []
    )


def test_rejects_float_vectors_and_score_overflow(spark):
    float_df = create_vectors_df(spark, [(1, [4e9, 0.5])])
    with pytest.raises(TypeError, match="quantize"):
        nearest_neighbours(float_df, float_df)
    with pytest.raises(ValueError, match="64 bits"):
        nearest_neighbours(quantize(float_df, 1), quantize(float_df, 1))


def test_report_matches_reference_sql(spark, sample_dir):
    assert_tables_equal(
        nearest_neighbour_report(spark, sample_dir),
        run_sql(sample_dir, TOP_INNER_PRODUCTS_SQL),
    )
