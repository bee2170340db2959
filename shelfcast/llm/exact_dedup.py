"""Two-pass exact deduplication using a Bloom filter.

The first pass builds a filter of the hashes that may occur more than once. The second tests every row against it.
Only duplicate candidates are shuffled and compared; all other rows are known to be unique and skip the shuffle. A false
positive costs one extra shuffled row and never changes the result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.documents import (
    document_key,
    first_row_per_group,
    settle,
    row_struct,
    text_or_empty,
)
from shelfcast.llm.repeat_filter import BloomFilterSize, DuplicateBloomFilter
from shelfcast.operators.layout import salted_join
from shelfcast.sources.scratch import new_scratch_path, eager_shuffle_cleanup

# Matches any whitespace run except a single space, for which the replacement would be a no-op.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_hash() -> Column:
    """Return the SHA-256 of the text after collapsing each ASCII whitespace run to one space, without trimming."""
    return F.sha2(
        F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE, " "), 256
    ).alias("text_sha256")


def find_exact_duplicates(
    docs: DataFrame, filter_size: BloomFilterSize = BloomFilterSize()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Rows are grouped by ``text_hash``, so null and empty texts fall in the same group. The row with the smallest id is
    kept. If several rows share that id, exactly one of them is kept.
    """

    def flag_duplicates(unique: DataFrame, candidates: DataFrame) -> DataFrame:
        groups = candidates.groupBy("text_sha256").agg(
            F.min(F.struct("key", "row_id")).alias("first"),
            F.count("*").alias("group_size"),
        )
        flagged = salted_join(candidates, groups, ["text_sha256"], "row_id").selectExpr(
            "key.doc_id",
            "first.key.doc_id AS keep_id",
            "group_size",
            "row_id = first.row_id AS kept",
            "text_sha256",
        )
        return unique.selectExpr(
            "key.doc_id",
            "key.doc_id AS keep_id",
            "1L AS group_size",
            "true AS kept",
            "text_sha256",
        ).unionByName(flagged)

    row_id = F.monotonically_increasing_id().alias("row_id")
    hashes = settle(docs.select(document_key().alias("key"), row_id, text_hash()))
    return _resolve_duplicate_candidates(
        hashes,
        DuplicateBloomFilter(hashes, "text_sha256", filter_size),
        flag_duplicates,
    )


def drop_exact_duplicates(
    docs: DataFrame, filter_size: BloomFilterSize = BloomFilterSize()
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps. Only the texts of duplicate candidates are shuffled."""

    def deduplicate(unique: DataFrame, candidates: DataFrame) -> DataFrame:
        return unique.select("row.*").union(
            first_row_per_group(candidates, ["text_sha256"], "key").select("row.*")
        )

    bloom_filter = DuplicateBloomFilter(
        settle(docs.select(text_hash())), "text_sha256", filter_size
    )
    return _resolve_duplicate_candidates(
        docs.select(row_struct(), document_key().alias("key"), text_hash()),
        bloom_filter,
        deduplicate,
    )


def _resolve_duplicate_candidates(
    df: DataFrame,
    bloom_filter: DuplicateBloomFilter,
    resolve: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Split ``df`` into unique rows and duplicate candidates, and return ``resolve(unique, candidates)``.

    If the filter has several shards, the rows are first written out partitioned by shard, without a shuffle. Each shard
    then tests only its own rows, so total work does not grow with the shard count and no process holds more than one.
    """

    def resolve_shard(shard_df: DataFrame, shard: int) -> DataFrame:
        is_candidate = bloom_filter.may_repeat(shard)
        return resolve(shard_df.filter(~is_candidate), shard_df.filter(is_candidate))

    if bloom_filter.shards == 1:
        return resolve_shard(df, 0)
    spark = df.sparkSession
    staging_path = new_scratch_path(spark)
    output_path = new_scratch_path(spark)
    sharded = df.withColumn("shard", bloom_filter.shard())
    sharded.write.partitionBy("shard").parquet(staging_path)
    sharded = spark.read.schema(sharded.schema).parquet(staging_path)
    for shard in range(bloom_filter.shards):
        result = resolve_shard(
            sharded.filter(F.col("shard") == shard).drop("shard"), shard
        )
        with eager_shuffle_cleanup(spark):
            result.write.parquet(output_path, mode="append")
        bloom_filter.release()
    return spark.read.schema(result.schema).parquet(output_path)
