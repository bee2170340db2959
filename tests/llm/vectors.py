"""Helpers for building small DataFrames of test vectors. All values are synthetic."""

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INVALID_VECTOR_ROWS = [
    (900, None),
    (950, [1.0, None]),
    (901, [math.nan, 1.0]),
    (902, [math.inf]),
    (903, [0.0, -math.inf]),
]
_CONFLICTING_COLUMNS = (
    "row",
    "rank",
    "score",
    "query_id",
    "whitened",
    "pos",
    "col",
    "size",
    "sender",
    "query_block",
)


def create_vectors_df(
    spark: SparkSession, rows: Iterable[tuple], element_type: pa.DataType = pa.float64()
) -> DataFrame:
    """Create a multi-partition DataFrame of ``vec_id`` and ``embedding``, plus columns that collide with operator column names."""
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in _CONFLICTING_COLUMNS})
    )
