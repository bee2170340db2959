"""Tests for exact deduplication against an in-memory reference, and for its Bloom filter guarantees."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from shelfcast.llm.queries import exact_copy_report
from shelfcast.llm.queries_sql import EXACT_DUPLICATES_SQL
from shelfcast.llm.repeat_filter import (
    MAX_SEGMENT_BYTES,
    BloomFilterSize,
    DuplicateBloomFilter,
)
from tests.compare import assert_tables_equal, get_physical_plan, run_sql
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, by_id


def group_duplicates(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=by_id):
        groups[
            hashlib.sha256(
                re.sub("[\x20\x09-\x0d]+", " ", row[1] or "").encode()
            ).hexdigest()
        ].append(row)
    return groups


def create_skewed_hashes_df(spark, num_distinct):
    """Create ``num_distinct`` hashes, of which 2,000 are duplicated and one of those has 50,000 extra copies."""
    ids_df = (
        spark.range(num_distinct, numPartitions=5)
        .union(spark.range(2000))
        .union(spark.range(50_000).select(F.lit(7)))
    )
    return ids_df.withColumn("digest", F.sha2(F.col("id").cast("string"), 256))


FILTER_SIZES = {
    "roomy": BloomFilterSize(),
    "saturated": BloomFilterSize(bits_per_row=1),
    "sharded": BloomFilterSize(max_bytes=8),
}


@pytest.mark.parametrize("size", FILTER_SIZES.values(), ids=FILTER_SIZES)
def test_deduplicates_edge_case_rows(odd_docs, size):
    groups = group_duplicates(EDGE_CASE_ROWS)
    assert to_multiset(find_exact_duplicates(odd_docs, size)) == to_multiset(
        (row[0], rows[0][0], len(rows), i == 0, digest)
        for digest, rows in groups.items()
        for i, row in enumerate(rows)
    )
    deduplicated_df = drop_exact_duplicates(odd_docs, size)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert to_multiset(row[:4] for row in deduplicated_df.collect()) == to_multiset(
        rows[0] for rows in groups.values()
    )


def test_report_matches_reference_sql(spark, sample_dir):
    assert_tables_equal(
        exact_copy_report(spark, sample_dir), run_sql(sample_dir, EXACT_DUPLICATES_SQL)
    )


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = create_skewed_hashes_df(spark, 100_000)
    candidates = hashes.filter(DuplicateBloomFilter(hashes, "digest").may_repeat())
    true_positives, false_positives = candidates.selectExpr(
        "count_if(id < 2000)", "count_if(id >= 2000)"
    ).first()
    assert true_positives == 54_000
    assert false_positives < 0.005 * 98_000


def test_filter_over_broadcast_limit_is_sharded_without_losing_selectivity(
    spark, monkeypatch
):
    hashes = create_skewed_hashes_df(spark, 100_000)
    broadcast_sizes = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_sizes.append(value[1].nbytes) or broadcast(value),
    )
    bloom_filter = DuplicateBloomFilter(
        hashes, "digest", BloomFilterSize(max_bytes=8192)
    )
    candidate_ids = [
        row.id
        for shard in range(bloom_filter.shards)
        for row in hashes.filter(
            (bloom_filter.shard() == shard) & bloom_filter.may_repeat(shard)
        )
        .select("id")
        .collect()
    ]
    assert (
        len(broadcast_sizes) == bloom_filter.shards > 1 and max(broadcast_sizes) <= 8192
    )
    assert sum(row_id < 2000 for row_id in candidate_ids) == 54_000
    assert sum(row_id >= 2000 for row_id in candidate_ids) < 0.003 * 98_000


def test_stored_filter_size_scales_with_duplicates_not_row_count(spark):
    initial_bytes = 500_000 * BloomFilterSize().bits_per_row / 8
    assert (
        DuplicateBloomFilter(
            create_skewed_hashes_df(spark, 500_000), "digest"
        ).stored_bytes
        < initial_bytes / 30
    )


@pytest.mark.parametrize("rows", [0, 3, 10**6, 10**9, 10**11])
def test_layout_bounds_segment_size_and_preserves_bits_per_row(rows):
    segments, words = BloomFilterSize().layout(rows, tasks=200)
    assert words.bit_count() == 1 and 8 * words <= MAX_SEGMENT_BYTES
    assert 64 * segments * words >= 16 * rows


def test_unique_rows_are_not_shuffled(spark, sample_dir):
    plan = get_physical_plan(
        drop_exact_duplicates(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert plan.count("Exchange") == 1
    assert plan.index("FileScan") < plan.index("Exchange")


def test_handles_empty_input(no_docs):
    assert (
        find_exact_duplicates(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )
