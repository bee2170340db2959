"""Helpers for embedding tables: DataFrames with an integer ``vec_id`` and an array ``embedding``.

All operators ignore rows whose embedding is null or contains a null, NaN or infinite element. Shorter vectors are
treated as zero-padded to the length of the longest.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import value_lengths


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` (cast to long) and ``embedding`` for rows whose embedding is non-null and finite."""
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    return embeddings.select(F.col("vec_id").cast("long"), "embedding").filter(
        is_finite
    )


def quantize(embeddings: DataFrame, scale: float, offset: int = 0) -> DataFrame:
    """Return the valid vectors with each element ``x`` quantized to the long ``floor(scale * x) + offset``."""
    quantized = F.transform(
        "embedding",
        lambda x: F.try_add(F.floor(x.cast("double") * scale), F.lit(offset)),
    )
    return filter_valid_vectors(embeddings).withColumn("embedding", quantized)


def to_padded_matrix(
    vectors: pa.ListArray, dimensions: int, dtype: np.typing.DTypeLike
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``dimensions`` columns."""
    matrix = np.zeros((len(vectors), dimensions), dtype)
    matrix[np.arange(dimensions) < value_lengths(vectors)[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
