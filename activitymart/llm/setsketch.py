"""SetSketch (Ertl, 2021): a mergeable set sketch with locality-sensitive registers.

Each element seeds a sequence of points with exponentially distributed spacing, and each point is
assigned to a random register. A register stores only the truncated negative logarithm of its
smallest point. The sketch of a union is therefore the register-wise maximum, and the fraction of
equal registers in two sketches approximates the Jaccard similarity of their sets.
"""

import numpy as np

REGISTERS = 256
REGISTER_TYPE = np.dtype("<u2")
# The paper's rate and base for 16-bit registers, suitable for sets of up to 10^18 elements.
_RATE, _BASE = 20, 1.001
# Approximate number of points needed to fill every register.
_POINTS_PER_DRAW = 8 * REGISTERS
# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_FACTOR = np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 mixing function."""
    values = (values ^ (values >> 30)) * _FIRST_FACTOR
    values = (values ^ (values >> 27)) * _SECOND_FACTOR
    return values ^ (values >> 31)


def sketch(elements: np.ndarray) -> np.ndarray:
    """Compute the sketch registers for a non-empty set of 64-bit hashes.

    An element's points increase monotonically, so its sampling stops once they reach the largest
    per-register minimum.
    """
    minima = np.full(REGISTERS, np.inf)
    steps = (
        np.arange(1, _POINTS_PER_DRAW // len(elements) + 2, dtype=np.uint64)
        * _INCREMENT
    )
    states = elements
    last_points = np.zeros(len(elements))
    while len(states):
        bits = mix_hash64(steps[:, None] + states)
        gaps = -np.log(((bits >> 11) + 1) / 2.0**53) / (_RATE * REGISTERS)
        points = last_points + np.cumsum(gaps, axis=0)
        np.minimum.at(
            minima, (bits % REGISTERS).astype(np.intp).ravel(), points.ravel()
        )
        is_active = points[-1] < minima.max()
        states = states[is_active] + steps[-1]
        last_points = points[-1, is_active]
    levels = np.floor(1 - np.log(minima) / np.log(_BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def band_width(threshold: float, false_negative_rate: float) -> int:
    """Return the largest LSH band width that meets ``false_negative_rate`` at ``threshold``."""
    for width in range(REGISTERS, 1, -1):
        if (1 - threshold**width) ** (REGISTERS // width) <= false_negative_rate:
            return width
    return 1


def log_likelihood(similarity, n_higher, n_lower, size_fraction) -> np.ndarray:
    """Return the log-likelihood of ``similarity``, given a comparison of two sketches.

    ``n_higher`` and ``n_lower`` count the registers where the first sketch is above and below the
    second. ``size_fraction`` is the first set's size divided by the sum of both sizes.
    """

    def exceedance_probability(difference):
        return -np.log1p(-np.maximum(difference, 1e-12) * (_BASE - 1) / _BASE) / np.log(
            _BASE
        )

    p_higher = exceedance_probability(size_fraction - (1 - size_fraction) * similarity)
    p_lower = exceedance_probability(1 - size_fraction - size_fraction * similarity)
    n_equal = REGISTERS - n_higher - n_lower
    return (
        n_higher * np.log(p_higher)
        + n_lower * np.log(p_lower)
        + n_equal * np.log1p(-p_higher - p_lower)
    )


def estimate_similarity(n_higher, n_lower, size_fraction) -> np.ndarray:
    """Return the similarity that maximises ``log_likelihood``, in closed form for a base near 1."""
    n_equal = REGISTERS - n_higher - n_lower
    product = size_fraction * (1 - size_fraction)
    linear = size_fraction**2 * (n_equal + n_lower) + (1 - size_fraction) ** 2 * (
        n_equal + n_higher
    )
    sqrt_discriminant = np.sqrt(
        np.maximum(linear**2 - 4 * REGISTERS * n_equal * product**2, 0)
    )
    return 2 * n_equal * product / np.maximum(linear + sqrt_discriminant, 1e-300)


def may_reach(
    threshold: float, n_higher, n_lower, size_fraction, false_negative_rate: float
) -> np.ndarray:
    """Return whether each pair's similarity could reach ``threshold``, given its registers.

    A pair is pruned if the set sizes alone rule that out, or if its joint estimate is below the
    threshold and a likelihood-ratio test rejects the threshold. The test prunes a pair at the
    threshold with probability below ``false_negative_rate``.
    """
    passes_size_filter = (
        np.minimum(
            size_fraction / (1 - size_fraction), (1 - size_fraction) / size_fraction
        )
        >= threshold - 1e-9
    )
    estimate = estimate_similarity(n_higher, n_lower, size_fraction)
    log_ratio = log_likelihood(threshold, n_higher, n_lower, size_fraction)
    log_ratio -= log_likelihood(estimate, n_higher, n_lower, size_fraction)
    return passes_size_filter & (
        (estimate >= threshold) | (log_ratio >= np.log(false_negative_rate))
    )
