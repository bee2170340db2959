"""Test SimHash fingerprints, edges and connected components against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shelfcast.llm import components, simhash, trie_join
from shelfcast.llm.components import connected_components
from shelfcast.llm.queries import near_copy_report
from shelfcast.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from shelfcast.llm.trie_join import find_close_pairs, find_component_roots
from tests.compare import count_shuffles_above_scan, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    by_id,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_components(fingerprints, max_distance=4):
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, len(values)).min(axis=1)
    ):
        labels = new_labels
    return labels


def generate_fingerprint_chains(seed, num_chains, chain_length):
    """Generate chains of fingerprints whose neighbours differ by 1 to 6 bits, as a sorted int64 array."""
    rng = random.Random(seed)
    values = {0, 1 << 63, 2**64 - 1}
    for _ in range(num_chains):
        value = rng.getrandbits(64)
        for _ in range(chain_length):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            values.add(value)
    return np.sort(np.array(list(values), np.uint64).view(np.int64))


def generate_template_variants(count):
    """Simulate fingerprints of small edits to one template, with a different flip probability for each bit."""
    rng = np.random.default_rng(7)
    flips = rng.random((count, 64)) < rng.permutation(0.5 * np.exp(-np.arange(64) / 7))
    return np.unique(np.packbits(flips ^ (rng.random(64) < 0.5), axis=1).view(np.int64))


def create_fingerprints_df(spark, values):
    return spark.createDataFrame(pa.table({"fingerprint": values}))


def expected_rows(rows):
    rows = sorted(rows, key=by_id)
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return [
        (row[0], value, rows[root][0])
        for row, value, root in zip(
            rows, fingerprints, reference_components(fingerprints)
        )
    ]


def test_edge_case_rows_and_near_duplicates(spark):
    text = generate_text(20, 3000)
    rows = [
        *EDGE_CASE_ROWS,
        (21, text),
        (20, f"{text} more"),
        (22, text.replace("b", "B")),
        (23, text.replace("é", "É")),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in find_near_duplicates(docs).collect()
    ]
    assert to_multiset(actual) == to_multiset(expected_rows(rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [row[0] for row in sorted(deduplicated_df.collect(), key=by_id)] == [
        -7,
        1,
        4,
        6,
        6,
        8,
        9,
        10,
        20,
        23,
        2**62,
        None,
    ]


def test_report_matches_brute_force(spark, sample_dir, sample_rows):
    expected = (
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected_rows(sample_rows)
    )
    assert to_multiset(near_copy_report(spark, sample_dir)) == to_multiset(expected)


@pytest.mark.parametrize("budget", [0, 1, 4, 7])
def test_trie_join_finds_each_close_pair_once(budget):
    values = generate_fingerprint_chains(1, 40, 20)
    actual = [
        pair
        for batch in find_close_pairs(np.zeros_like(values), values, budget)
        for pair in zip(*batch)
    ]
    is_close = np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= budget
    assert to_multiset(actual) == to_multiset(np.argwhere(np.triu(is_close, 1)))


@pytest.mark.parametrize(
    "cell_size", [4096, 6], ids=["one cut", "crowded cells cut again"]
)
def test_cell_partitioning_preserves_connectivity(spark, configure, cell_size):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    values = generate_fingerprint_chains(2, 20, 25)
    fingerprints_df = create_fingerprints_df(spark, values)
    roots = values[reference_components(values.view(np.uint64))]
    edges = link_fingerprints(fingerprints_df, SimHashSettings(cell_size=cell_size))
    assert to_multiset(connected_components(edges)) == to_multiset(
        (value, root) for value, root in zip(values, roots) if value != root
    )


def test_connected_components_of_long_path_and_star(spark):
    path = random.Random(3).sample(range(1, 100), 99)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7, 7),
    ]
    actual = connected_components(spark.createDataFrame(edges, "node long, other long"))
    expected = dict.fromkeys(range(2, 100), 1) | dict.fromkeys(
        [*range(1001, 3000), 5000], 1000
    )
    assert dict(actual.collect()) == expected


def test_dense_cluster_components_match_brute_force(spark):
    values = generate_template_variants(2500)
    expected = reference_components(values.view(np.uint64))
    assert (
        len(set(expected)) > 1
        and (find_component_roots(np.zeros_like(values), values, 4) == expected).all()
    )
    edges = link_fingerprints(
        create_fingerprints_df(spark, values), SimHashSettings(cell_size=500)
    )
    assert to_multiset(connected_components(edges)) == to_multiset(
        pair for pair in zip(values, values[expected]) if pair[0] != pair[1]
    )


def test_dense_cluster_has_bounded_pair_count_and_replication(spark, monkeypatch):
    values = generate_template_variants(40_000)
    union_batch_sizes = []
    original_unite = trie_join.unite
    monkeypatch.setattr(
        trie_join,
        "unite",
        lambda *args: union_batch_sizes.append(len(args[1])) or original_unite(*args),
    )
    find_component_roots(np.zeros_like(values), values, 4)
    estimated_close_pairs = (
        50
        * (np.bitwise_count((values[::50, None] ^ values).view(np.uint64)) <= 4).sum()
        / 2
    )
    assert sum(union_batch_sizes) < 10 * len(values) < estimated_close_pairs / 20
    assert simhash._assign_cells(
        create_fingerprints_df(spark, values), SimHashSettings(cell_size=4096)
    ).count() < 15 * len(values)


def test_high_degree_node_triggers_skew_join(spark, nothing_is_small, monkeypatch):
    plans, original_settle = [], components.settle

    def capture_plan_and_settle(df):
        df.toArrow()
        plans.append(get_physical_plan(df))
        return original_settle(df)

    monkeypatch.setattr(components, "settle", capture_plan_and_settle)
    star_edges = spark.range(1, 30_000, numPartitions=8).selectExpr(
        "abs(xxhash64(id)) AS node", "0L AS other"
    )
    assert connected_components(star_edges).filter("root = 0").count() == 29_999
    assert any("skew=true" in plan for plan in plans)


def test_texts_are_shuffled_once(spark, sample_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated_df = drop_near_duplicates(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    assert count_shuffles_above_scan(deduplicated_df, "documents.parquet") == 1


def test_empty_input(no_docs):
    assert (
        find_near_duplicates(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )
