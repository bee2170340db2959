"""Flight and landing phases of the cube method for balanced sampling, applied to the documents within one task.

Sizes must be sorted in descending order. Both phases preserve each document's inclusion probability: the expected
value of their output equals the input ``chance``.
"""

import numpy as np

# The sample is balanced on expected word count and expected document count.
NUM_BALANCING_CONSTRAINTS = 2
# Documents left undecided by the last flight phase, so the landing phase has many nearly balanced samples to pick from.
LANDING_SIZE = 12
_ROUNDING_TOLERANCE = 1e-9
_MAX_PIVOTS = 1000


def fly(
    chance: np.ndarray,
    size: np.ndarray,
    random: np.random.Generator,
    leave: int = NUM_BALANCING_CONSTRAINTS,
) -> np.ndarray:
    """Run the flight phase: round all but ``leave`` probabilities to 0 or 1, preserving the balancing constraints.

    The constraints are the sum of the probabilities and their sum weighted by ``size``. Each step moves the largest
    undecided document against all others, in the null space of the constraints, until some probability reaches 0 or 1.
    Large documents are therefore decided while many others remain to offset them.
    """
    chance = chance.copy()
    while len(undecided := np.flatnonzero((chance > 0) & (chance < 1))) > leave:
        current = chance[undecided]
        direction = _flight_direction(
            size[undecided], np.minimum(current, 1 - current).clip(1e-4)
        )
        forward = _room(current, direction)
        backward = _room(current, -direction)
        updated = current + direction * (
            forward if random.random() * (forward + backward) < backward else -backward
        )
        chance[undecided] = np.where(
            abs(updated - np.rint(updated)) < _ROUNDING_TOLERANCE,
            np.rint(updated),
            updated,
        )
    return chance


def run_landing_phase(
    chance: np.ndarray, size: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Round the probabilities left by the flight phase by drawing one sample from the ``landing_design``."""
    undecided = np.flatnonzero((chance > 0) & (chance < 1))
    rounded = chance.copy()
    samples, sample_probs = landing_design(chance[undecided], size[undecided])
    rounded[undecided] = samples[random.choice(len(sample_probs), p=sample_probs)]
    return rounded


def fly_and_land(
    chance: np.ndarray, size: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Run both phases to round every inclusion probability to 0 or 1."""
    return run_landing_phase(fly(chance, size, random, LANDING_SIZE), size, random)


def landing_design(
    chance: np.ndarray, size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate samples and their probabilities, minimizing imbalance while preserving each ``chance``.

    This is a linear programme over all possible samples, solved with the simplex method. The initial basis consists of
    the samples that select the k most probable documents, and no pivot changes an inclusion probability. The cost is
    the squared error in the totals, weighted mainly towards word count.
    """
    num_docs = len(chance)
    samples = np.arange(1 << num_docs)[:, None] >> np.arange(num_docs) & 1
    word_error = (samples - chance) @ size / max(size.sum(), 1)
    count_error = abs((samples - chance).sum(axis=1))
    costs = (
        word_error**2
        + 1e-6 * count_error**2
        + 10 * (count_error > NUM_BALANCING_CONSTRAINTS - _ROUNDING_TOLERANCE)
    )
    columns = np.column_stack([samples, np.ones(len(samples))])
    targets = np.append(chance, 1)
    basis = np.append(0, np.cumsum(1 << np.argsort(-chance)))
    for pivot in range(_MAX_PIVOTS + 1):
        inverse = np.linalg.inv(columns[basis])
        sample_probs = (targets @ inverse).clip(0)
        cost_reductions = columns @ (inverse @ costs[basis]) - costs
        entering = cost_reductions.argmax()
        if cost_reductions[entering] < 1e-12 or pivot == _MAX_PIVOTS:
            break
        pivot_column = columns[entering] @ inverse
        basis[
            np.where(
                pivot_column > 1e-9, sample_probs / pivot_column.clip(1e-9), np.inf
            ).argmin()
        ] = entering
    return samples[basis], sample_probs / sample_probs.sum()


def _flight_direction(size: np.ndarray, slack: np.ndarray) -> np.ndarray:
    """Return a direction that increases the first document's probability while preserving both constraints.

    The larger half of the other documents offsets its word count, and the smaller half restores the document count.
    Each moves in proportion to its ``slack``, which allows the first to take as large a step as possible.
    """
    other_sizes = size[1:]
    weights = slack[1:] / slack[1:].sum()
    if other_sizes[0] == other_sizes[-1]:
        return (
            np.append(1, -weights)
            if size[0] == size[1]
            else np.append(0, _flight_direction(other_sizes, slack[1:]))
        )
    is_large = (other_sizes > other_sizes[np.searchsorted(weights.cumsum(), 0.5)]) | (
        other_sizes == other_sizes[0]
    )
    large_weights, small_weights = (
        weights * mask / (weights @ mask) for mask in (is_large, ~is_large)
    )
    large_coef = (size[0] - small_weights @ other_sizes) / (
        (large_weights - small_weights) @ other_sizes
    )
    return np.append(1, -large_coef * large_weights - (1 - large_coef) * small_weights)


def _room(chance: np.ndarray, direction: np.ndarray) -> float:
    """Return the maximum step along ``direction`` before a probability reaches 0 or 1."""
    return 1 / np.maximum(direction / (1 - chance), -direction / chance).max()
