"""Test repeated-passage removal against a brute-force sliding-window implementation."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.fragments import Fragments
from shelfcast.llm.queries import repeated_passage_report
from shelfcast.llm.suffix_dedup import (
    SuffixDedupSettings,
    find_duplicate_windows,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    by_id,
    create_docs_df,
    generate_text,
)


def brute_force_dedup(rows, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(dict.fromkeys(row[:2] for row in rows), key=by_id):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removed_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        spans = tuple(match.span() for match in re.finditer(b"\1+", removed_mask))
        results[doc_id, text] = (
            len(data),
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removed_mask) if not is_removed
            ),
        )
    return [(row[0], *results[row[:2]]) for row in rows]


def assert_matches_brute_force(docs, rows, settings):
    actual = remove_repeated_passages(docs, settings).collect()
    assert to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), row.kept)
        for row in actual
    ) == to_multiset(brute_force_dedup(rows, settings.min_bytes))


def test_edge_case_rows(odd_docs):
    assert_matches_brute_force(odd_docs, EDGE_CASE_ROWS, SuffixDedupSettings())


def test_removes_only_repeats_of_at_least_min_bytes(spark):
    passage = generate_text(1, 60, "ab cd ef gh ij")
    rows = [
        (1, f"<{passage[:100]}>"),
        (2, f"[{passage[:99]}]"),
        (3, f"({passage[:100]})"),
        (4, passage[:50]),
    ]
    modified_df = remove_repeated_passages(
        create_docs_df(spark, [*rows, (5, passage[50:100])])
    ).filter("size(removed) > 0")
    assert modified_df.collect() == [(3, 102, [(1, 101)], b"()")]


@pytest.mark.parametrize(
    "settings",
    [
        SuffixDedupSettings(12),
        SuffixDedupSettings(100, bucket_bytes=16_000),
        SuffixDedupSettings(37, bucket_bytes=30_000, fan_out=3),
    ],
    ids=["short windows", "hot anchors", "several shuffles"],
)
def test_shared_and_periodic_passages(spark, settings):
    rng = random.Random(3)
    shared_passages = [generate_text(0, 10), generate_text(1, 50), "ab" * 90, "é" * 70]
    doc_passages = (
        [
            rng.choice([*shared_passages, generate_text(rng.randrange(10**6), 12)])
            for _ in range(4)
        ]
        for _ in range(150)
    )
    rows = [
        (rng.randrange(10**12), generate_text(i, 15).join(passages))
        for i, passages in enumerate(doc_passages)
    ]
    assert_matches_brute_force(
        create_docs_df(spark, rows + rows[:9], 4), rows + rows[:9], settings
    )


def test_report_matches_brute_force(spark, sample_dir, sample_rows):
    assert to_multiset(repeated_passage_report(spark, sample_dir)) == to_multiset(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_dedup(sample_rows, 100)
    )


def test_radix_sort_orders_duplicate_windows():
    text = bytes(random.Random(4).choices(b"ab", k=3000))
    starts = np.arange(len(text) - 14)
    duplicate_starts, is_group_start = find_duplicate_windows(
        np.frombuffer(text, np.uint8), starts, np.zeros_like(starts), 15
    )
    windows = [text[start : start + 15] for start in starts]
    expected = sorted(
        (window, start)
        for start, window in enumerate(windows)
        if windows.count(window) > 1
    )
    assert duplicate_starts.tolist() == [start for _, start in expected]
    assert is_group_start.sum() == len(dict(expected))


def test_splitting_hot_anchors_spreads_boilerplate_across_buckets():
    texts = [
        f"{generate_text(i, 14)} {generate_text(0, 12)} {generate_text(-i - 1000, 14)}".encode()
        for i in range(1, 1000)
    ]
    indices = np.arange(len(texts))
    batch = pa.record_batch(
        {"rank": indices, "digest": indices, "start": indices, "text": texts}
    )
    fragments = Fragments.cut(batch, 100)

    def max_bucket_fraction(parts):
        places = np.concatenate([part.places for part in parts])
        return (
            np.bincount((places["anchor"] % 64).astype(int), places["windows"]).max()
            / places["windows"].sum()
        )

    anchors, counts = np.unique(fragments.places["anchor"], return_counts=True)
    assert max_bucket_fraction([fragments]) > 0.1
    assert max_bucket_fraction(fragments.split_anchors(anchors[counts > 20])) < 2 / 64


def test_empty_input(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
