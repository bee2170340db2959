"""Compute the leading eigenpairs of a covariance matrix by contour integration (FEAST; Polizzi, 2009).

The integral of ``inverse(z - V)`` around a circle is the projector onto the eigenvectors whose eigenvalues lie inside.
Its quadrature approximation, one complex solve per node, filters a random subspace, from which the Rayleigh-Ritz step
extracts the eigenpairs. By Sylvester's law of inertia, the number of positive pivots of ``V - shift`` equals the number
of eigenvalues above the shift. These counts are used to place the contours in spectral gaps, size the subspaces, and
verify that no eigenpair was missed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from shelfcast.llm.batches import to_list_array

# Variance below this fraction of the trace is indistinguishable from rounding error and is treated as zero.
MIN_VARIANCE_RATIO = 1e-10
# An interval ends at the first spectral gap after this many eigenvalues, or after a tenfold drop in magnitude.
EIGENVALUES_PER_INTERVAL = 8
# Nodes on the upper semicircle. Each iteration damps components two radii from the centre by a factor of 4 ** -8.
QUADRATURE_NODES = 8
_MAX_ITERATIONS = 30
_SHIFTS_PER_DIMENSION = 128


class SpectralInterval(NamedTuple):
    """A slice of the spectrum. ``inside`` counts its eigenvalues; ``nearby`` counts those within twice the radius."""

    centre: float
    radius: float
    inside: int
    nearby: int


def leading_eigenpairs(
    spark: SparkSession, covariance: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` eigenvalues in descending order, and their unit eigenvectors as columns.

    Runs one task per interval. Zero-variance directions are omitted. Each vector's largest-magnitude entry is positive.
    """
    trace = covariance.trace()
    dimensions = len(covariance)
    if not trace > 0:
        return np.empty(0), np.empty((dimensions, 0))
    intervals = slice_spectrum(covariance / trace, count)
    broadcast_matrix = spark.sparkContext.broadcast(covariance / trace)

    def solve_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for interval_id in (
            interval_id for batch in batches for interval_id in batch["id"].to_pylist()
        ):
            values, vectors = eigenpairs_in_interval(
                broadcast_matrix.value, intervals[interval_id]
            )
            vector_array = to_list_array(
                np.full(len(values), dimensions), vectors.T.ravel()
            )
            yield pa.record_batch({"value": values, "vector": vector_array})

    interval_ids = spark.range(len(intervals), numPartitions=len(intervals))
    eigenpairs = interval_ids.mapInArrow(
        solve_intervals, "value double, vector array<double>"
    ).toArrow()
    broadcast_matrix.destroy()
    leading = eigenpairs.sort_by([("value", "descending")])[:count]
    vectors = np.array(leading["vector"].to_pylist())
    signs = np.sign(vectors[np.arange(len(vectors)), abs(vectors).argmax(axis=1)])
    return trace * leading["value"].to_numpy(), vectors.T * signs


def slice_spectrum(matrix: np.ndarray, count: int) -> list[SpectralInterval]:
    """Return intervals, in descending order, that cover the ``count`` largest eigenvalues of a matrix with trace 1.

    Boundaries lie at the midpoints of grid cells that contain no eigenvalue, so rounding error cannot move an
    eigenvalue across a boundary, and equal or nearly equal eigenvalues stay in the same interval.
    """
    counter = EigenvalueCounter(matrix)
    shifts = np.geomspace(2, MIN_VARIANCE_RATIO, _SHIFTS_PER_DIMENSION * len(matrix))
    num_above = counter.above(shifts)
    half_cell = np.sqrt(shifts[0] / shifts[1])
    clusters = np.flatnonzero(
        np.diff(np.diff(num_above) > 0, prepend=False, append=False)
    ).reshape(-1, 2)
    spans = []
    for first, last in clusters[num_above[clusters[:, 0]] < count]:
        span_start = spans[-1][0] if spans else None
        if (
            spans
            and num_above[first] - num_above[span_start] < EIGENVALUES_PER_INTERVAL
            and shifts[span_start] < 10 * shifts[last]
        ):
            spans[-1] = span_start, last
        else:
            spans.append((first, last))
    upper, lower = (shifts[np.array(spans)] * [half_cell, 1 / half_cell]).T
    centres = (upper + lower) / 2
    radii = (upper - lower) / 2
    counts = (
        counter.above(centres - radius) - counter.above(centres + radius)
        for radius in (radii, 2 * radii)
    )
    return list(map(SpectralInterval, centres, radii, *counts))


def eigenpairs_in_interval(
    matrix: np.ndarray, interval: SpectralInterval
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs in one interval. Raise ``ArithmeticError`` unless ``interval.inside`` of them converge."""
    identity = np.eye(len(matrix))
    tolerance = 1e-13 * np.linalg.norm(matrix)
    nodes = interval.radius * np.exp(
        1j * np.pi * (np.arange(QUADRATURE_NODES) + 0.5) / QUADRATURE_NODES
    )
    vectors, was_complete = (
        np.random.default_rng(0).standard_normal((len(matrix), interval.nearby)),
        False,
    )
    for _ in range(_MAX_ITERATIONS):
        # The lower semicircle contributes the complex conjugates, so only the real part remains.
        terms = (
            node
            * np.linalg.solve((interval.centre + node) * identity - matrix, vectors)
            for node in nodes
        )
        basis = np.linalg.qr(sum(terms).real / QUADRATURE_NODES).Q
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ rotation
        converged = (
            np.linalg.norm(matrix @ vectors - vectors * values, axis=0) <= tolerance
        )
        accepted = converged & (abs(values - interval.centre) < interval.radius)
        is_complete = accepted.sum() == interval.inside
        # Run one extra iteration after convergence to refine the vectors to full precision.
        if is_complete and was_complete:
            return values[accepted], vectors[:, accepted]
        was_complete = is_complete
    raise ArithmeticError(
        f"found {accepted.sum()} of the {interval.inside} eigenvalues around {interval.centre}"
    )


class EigenvalueCounter:
    """Counts a symmetric matrix's eigenvalues using Householder tridiagonalization and Sturm sequences."""

    def __init__(self, matrix: np.ndarray) -> None:
        reduced = matrix.copy()
        self._beside = np.zeros(len(reduced))
        for row in range(1, len(reduced)):
            reflector = reduced[row:, row - 1].copy()
            submatrix = reduced[row:, row:]
            self._beside[row] = norm = np.linalg.norm(reflector)
            if norm > 1e-100:
                reflector[0] += np.copysign(norm, reflector[0])
                reflector /= np.linalg.norm(reflector)
                update = submatrix @ reflector
                update -= (reflector @ update) * reflector
                submatrix -= (
                    2
                    * np.column_stack([reflector, update])
                    @ np.stack([update, reflector])
                )
        self._diagonal = reduced.diagonal().copy()

    def above(self, shifts: np.ndarray) -> np.ndarray:
        """Return the number of eigenvalues greater than each shift."""
        counts = np.zeros(len(shifts), int)
        pivots = np.ones(len(shifts))
        for diagonal, off_diagonal in zip(self._diagonal, self._beside):
            pivots = (
                diagonal
                - shifts
                - off_diagonal**2 / np.where(pivots == 0, -1e-150, pivots)
            )
            counts += pivots > 0
        return counts
