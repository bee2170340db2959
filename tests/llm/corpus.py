"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None, str | None, str | None]

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "row_id",
        "salt",
        "count",
        "size",
        "score",
        "kept",
        "words",
        "ids",
        "block",
        "rank",
        "start",
    ),
    *(
        "text_sha256",
        "fingerprint",
        "copies",
        "weight",
        "toxic",
        "part",
        "owner",
        "votes",
        "a.b",
    ),
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ne di so lu ka mi to ré ßa"
) -> str:
    """Generate deterministic synthetic sentences."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", "", ",", "."]) for word in words
    )


EDGE_CASE_ROWS: list[Document] = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\x0b\x0c\r ", "en", ""),
    (4, "One", "en", "a"),
    (5, generate_text(5, 80), "en", "b"),
    (5, generate_text(5, 80), "en", "b"),
    (6, generate_text(6, 60), "fr", "b"),
    (6, generate_text(7, 60), None, "é"),
    (None, generate_text(5, 80), "en", None),
    (None, generate_text(8, 40), "fr", "B"),
    (-7, generate_text(5, 80).replace(" ", " \n"), "fr", "a"),
    (8, generate_text(9, 30_000), "en", "a"),
    (9, "x" * 70_000, "en", "b"),
    (
        10,
        "漢字かな " * 30 + "😀    a\x00b İẞ <|endoftext|>  it's 12,5\u0085\x1c \r\n",
        "ja",
        "😀",
    ),
    (2**62, "123 ... !!", "en", "a"),
]


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a multi-partition DataFrame from rows of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use internally."""
    return docs.select(
        "*",
        *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES),
        F.expr("map(1, 2) AS labels"),
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def by_id(row: tuple) -> tuple:
    """Return a sort key that orders rows by their first column, nulls last."""
    return row[0] is None, row[0] or 0
