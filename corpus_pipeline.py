"""Build a tokenized training mix from raw documents: filter toxicity, deduplicate, mix sources, then tokenize.

Each stage takes a session, the previous stage's output, and the data directory. All but the last return rows of
``documents``. See ``shelfcast.llm`` for how each operator handles nulls, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.documents import read_table, settle
from shelfcast.llm.exact_dedup import drop_exact_duplicates
from shelfcast.llm.mixing import cyclic_source_weights, mix_sources
from shelfcast.llm.queries import bpe_round_trip, train_toxicity_model
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and keep rows scoring below 0.5, including duplicates."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input word count using cyclic source weights of 1, 2, 3. A row appears at most three times."""
    return mix_sources(docs, cyclic_source_weights(docs))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids, token count, and digests of the ids and decoded text for each row, including duplicates.

    Token ids are stored in ``id_bytes`` as little-endian 32-bit integers.
    """
    return bpe_round_trip(docs, keep_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("source_mixing", mixed_by_source),
    ("bpe_round_trip", tokenized),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
