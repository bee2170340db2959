"""Whitening: a linear transform that gives embeddings zero mean and identity covariance.

The first pass sums the vectors and the second sums the outer products of the centred vectors, so a large common offset
causes no precision loss. Only these sums are shuffled. The components are then computed by ``contour``, whose cost is
independent of the row count.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.literals import collection_literal
from shelfcast.kernels.arrow import serialize_arrays
from shelfcast.llm.batches import to_list_array
from shelfcast.llm.contour import leading_eigenpairs
from shelfcast.llm.embeddings import to_padded_matrix, filter_valid_vectors
from shelfcast.operators.reduction import PARTIALS_SCHEMA, combine, reduce_and_collect

# Limits the covariance matrix, which is collected and broadcast, to 134 MB. Longer vectors raise an error.
MAX_DIMENSIONS = 4096
# Number of covariance matrix rows that are shuffled and summed as one block.
_BAND_SIZE = 64


@dataclass(frozen=True)
class Moments:
    """Row count, per-dimension ``sums`` (exact for integers) and covariance of a set of vectors."""

    rows: int
    sums: list[float]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        """The mean vector."""
        return np.array([total / self.rows for total in self.sums])


@dataclass(frozen=True)
class WhiteningModel:
    """The leading principal ``components``, one per column, with their ``variances`` in descending order."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()


def fit_whitening(embeddings: DataFrame, components: int = 32) -> WhiteningModel:
    """Fit a whitening model on all valid vectors, without deduplicating rows.

    Zero-variance directions cannot be whitened, so the model may have fewer than ``components`` components, and has
    none if there are no vectors or all are identical. Tied variances get an arbitrary orthonormal basis.
    """
    if components < 1:
        raise ValueError("whitening needs at least one component")
    moments = compute_moments(filter_valid_vectors(embeddings).select("embedding"))
    return WhiteningModel(
        moments,
        *leading_eigenpairs(embeddings.sparkSession, moments.covariance, components),
    )


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and ``whitened`` (one element per component) for each valid row.

    Elements beyond the model's dimensionality are ignored. Requires no shuffle.
    """
    mean = model.moments.mean
    projection = model.components / np.sqrt(model.variances)
    broadcast_projection = embeddings.sparkSession.sparkContext.broadcast(projection)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        projected = (
            to_padded_matrix(vectors, len(mean), float) - mean
        ) @ broadcast_projection.value
        return to_list_array(np.full(*projected.shape), projected.ravel())

    return filter_valid_vectors(embeddings).withColumn(
        "whitened", project(F.slice("embedding", 1, len(mean)))
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute deviation of the covariance of ``whitened`` from the identity, or 0 if empty."""
    covariance = compute_moments(
        whitened.selectExpr("whitened AS embedding")
    ).covariance
    return float(abs(covariance - np.eye(len(covariance))).max(initial=0))


def scaled_squared_distance(moments: Moments) -> Column:
    """Return an integer embedding's squared distance from the mean, multiplied by the squared row count.

    The result is an integer and is computed exactly. It is null on 64-bit overflow.
    """
    sums = collection_literal(moments.sums, "array<bigint>")
    row_count = F.lit(moments.rows).cast("long")
    diffs = F.zip_with(
        "embedding",
        sums,
        lambda x, total: F.try_subtract(
            F.try_multiply(row_count, F.zeroifnull(x)), total
        ),
    )
    return F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )


def compute_moments(vectors: DataFrame) -> Moments:
    """Compute the moments of the ``embedding`` column, using the population covariance. All vectors must be valid."""
    sizes = vectors.select(
        F.size("embedding").alias("size"), F.spark_partition_id().alias("sender")
    )
    row_count, dimensions, num_partitions = sizes.selectExpr(
        "count(*)", "max(size)", "max(sender) + 1"
    ).first()
    if not dimensions:
        return Moments(row_count, [], np.zeros((0, 0)))
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"a vector has {dimensions:,} entries, more than {MAX_DIMENSIONS:,}"
        )
    totals = (
        vectors.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.sum("col"))
        .collect()
    )
    sums = [total for _, total in sorted(totals)]
    mean = np.array([total / row_count for total in sums])
    bands = range(0, dimensions, _BAND_SIZE)

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((dimensions, dimensions))
        for batch in batches:
            centred = to_padded_matrix(batch["embedding"], dimensions, float) - mean
            products += centred.T @ centred
        for key, start in enumerate(bands):
            yield pa.record_batch(
                {
                    "key": [key],
                    "part": [serialize_arrays(products[start : start + _BAND_SIZE])],
                }
            )

    band_sums = reduce_and_collect(
        combine(
            vectors.mapInArrow(sum_outer_products, PARTIALS_SCHEMA),
            len(bands),
            num_partitions,
        ),
        len(bands),
    )
    return Moments(
        row_count,
        sums,
        np.vstack([band_sums[key][0] for key in range(len(bands))]) / row_count,
    )
