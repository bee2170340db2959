"""Test mixing targets against exact fractions, and check that cube sampling is balanced and unbiased."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from shelfcast.llm.cube import fly, fly_and_land, landing_design
from shelfcast.llm.mixing import (
    MixSettings,
    cyclic_source_weights,
    mix_sources,
    plan_mix,
)
from shelfcast.llm.queries import source_mix_report
from tests.compare import count_shuffles_above_scan
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, create_docs_df


def compute_exact_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets = {
        source: 1 + rank % 3 for rank, source in enumerate(sorted_sources)
    }, {}
    while weights:
        words_per_weight = Fraction(
            sizes.total() - sum(targets.values()), sum(weights.values())
        )
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        }
        targets |= capped or {
            source: weight * words_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return sizes, targets


def assert_meets_targets(plan_rows, rows):
    sizes, targets = compute_exact_targets(rows)
    assert to_multiset((p.doc_id, p.source, p.size) for p in plan_rows) == to_multiset(
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, _, source in rows
    )
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source].append(row)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
    for source, source_rows in by_source.items():
        rate = targets[source] / (sizes[source] or 1)
        assert all(
            abs(row.copies - rate) < 1 and row.copies <= 3 for row in source_rows
        )
        assert abs(
            sum(row.size * row.copies for row in source_rows) - targets[source]
        ) <= max(row.size for row in source_rows)
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 2


def test_edge_case_rows(odd_docs):
    weights = cyclic_source_weights(odd_docs)
    plan_rows = plan_mix(odd_docs, weights).collect()
    assert_meets_targets(plan_rows, EDGE_CASE_ROWS)
    mixed_df = mix_sources(odd_docs, weights)
    assert mixed_df.dtypes == odd_docs.dtypes
    assert to_multiset(mixed_df.select("doc_id", "source")) == to_multiset(
        row[:2] for row in plan_rows for _ in range(row.copies)
    )


def test_report_meets_targets_within_tolerance(spark, sample_dir, sample_rows):
    report = source_mix_report(spark, sample_dir)
    assert_meets_targets(report.collect(), sample_rows)
    for _, target, sampled_size in (
        report.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.05)


def test_block_sampling_of_skewed_source_is_independent_of_partitioning(spark):
    rows = [
        (i, "w " * (1 + i * i % 97), None, "hot" if i % 3 else f"s{i % 4}")
        for i in range(600)
    ]
    settings = MixSettings(block_size=16)
    docs = create_docs_df(spark, rows, 2)
    reordered_docs = create_docs_df(spark, reversed(rows), 7)
    weights = cyclic_source_weights(docs)
    plan_rows = plan_mix(docs, weights, settings).collect()
    assert_meets_targets(plan_rows, rows)
    assert to_multiset(plan_mix(reordered_docs, weights, settings)) == to_multiset(
        plan_rows
    )


def test_source_without_weight_is_excluded(spark):
    docs = create_docs_df(spark, [(1, "a b", None, "in"), (2, "c d", None, "out")])
    weights = spark.createDataFrame(
        [("in", 0.5), ("absent", 9.0)], "source string, weight double"
    )
    assert to_multiset(
        plan_mix(docs, weights).select("doc_id", "copies")
    ) == to_multiset([(1, 2), (2, 0)])


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.sort(rng.integers(0, 6, 30) ** 3)[::-1].astype(float)
    probs = rng.random(30)
    flights = np.array([fly(probs, sizes, rng) for _ in range(1000)])
    np.testing.assert_allclose(flights @ sizes, probs @ sizes)
    np.testing.assert_allclose(flights.sum(axis=1), probs.sum())
    assert ((flights > 0) & (flights < 1)).sum(axis=1).max() <= 2
    np.testing.assert_allclose(flights.mean(axis=0), probs, atol=0.06)


def test_landing_phase_preserves_inclusion_probabilities_and_minimizes_error():
    outcomes, outcome_probs = landing_design(np.full(4, 0.5), np.array([9.0, 6, 4, 1]))
    assert {tuple(outcome) for outcome in outcomes[outcome_probs > 1e-9]} == {
        (1, 0, 0, 1),
        (0, 1, 1, 0),
    }
    rng = np.random.default_rng(1)
    for num_docs in range(13):
        probs = rng.random(num_docs)
        outcomes, outcome_probs = landing_design(
            probs, -np.sort(-rng.integers(0, 9, num_docs) ** 3.0)
        )
        np.testing.assert_allclose(outcome_probs @ outcomes, probs, atol=1e-12)


@pytest.mark.parametrize(("documents", "usual_miss"), [(8, 0.2), (200, 0.001)])
def test_cube_sampling_preserves_inclusion_probabilities_and_approximates_target(
    documents, usual_miss
):
    rng = np.random.default_rng(2)
    probs = np.full(documents, 0.3)
    sizes = -np.sort(-rng.lognormal(5, 0.8, documents).round())
    samples = np.array([fly_and_land(probs, sizes, rng) for _ in range(400)])
    assert (
        set(samples.ravel()) == {0, 1}
        and (abs(samples.sum(axis=1) - probs.sum()) < 2).all()
    )
    # The tolerance is four standard errors of a proportion over 400 samples.
    np.testing.assert_allclose(samples.mean(axis=0), probs, atol=0.092)
    assert abs(samples @ sizes / (probs @ sizes) - 1).mean() < usual_miss


def test_texts_are_shuffled_once(spark, sample_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert (
        count_shuffles_above_scan(
            mix_sources(docs, cyclic_source_weights(docs)), "documents.parquet"
        )
        == 1
    )


def test_empty_input(no_docs):
    assert mix_sources(no_docs, cyclic_source_weights(no_docs)).collect() == []
