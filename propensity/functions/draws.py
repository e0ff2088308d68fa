"""Deterministic pseudo-random draws derived from hashes of the data."""

from __future__ import annotations

import math
from itertools import accumulate, count, takewhile

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    cos,
    lit,
    log,
    shiftrightunsigned,
    sort_array,
    sqrt,
    when,
    xxhash64,
)

from propensity.functions.literals import nested_literal

_DOUBLE_BITS = 53
_MAX_TABULATED_MEAN = 64

# 98% of Poisson(1) draws are below this count.
_RARE_COUNT_THRESHOLD = 4

_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_5 = 0x27D4EB2F165667C5


def uniform_draw(purpose: str, seed: int, *values: Column | str) -> Column:
    """Return a uniform draw in [0, 1) determined by the purpose, seed and values.

    Unlike ``rand``, the result is stable across task retries and changes in row order or file
    layout. Draws for different purposes are independent, so fold assignment for the training rows
    is not biased by the split that selected those rows.
    """
    bits = draw_bits(purpose, seed, *values)
    return shiftrightunsigned(bits, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def draw_bits(purpose: str, seed: int, *values: Column | str) -> Column:
    """Return the 64-bit hash that :func:`uniform_draw` is derived from."""
    return xxhash64(lit(f"{purpose}:{seed}"), *values)


def indexed_uniform_draws(bits: np.ndarray, n_draws: int) -> np.ndarray:
    """Expand :func:`draw_bits` hashes into a matrix of uniform draws within a task.

    Row i equals :func:`uniform_draw` with i appended to the values. Each draw is the XXH64 of i's
    four bytes, seeded with ``bits``, so a single column is enough to derive all the draws.
    """
    draws = np.empty((n_draws, len(bits)))
    initial_state = bits.view(np.uint64) + (_PRIME_5 + 4)
    for i in range(n_draws):
        state = initial_state ^ (i * _PRIME_1 % 2**64)
        state = (state << 23 | state >> 41) * _PRIME_2 + _PRIME_3
        state = (state ^ state >> 33) * _PRIME_2
        state = (state ^ state >> 29) * _PRIME_3
        state = (state ^ state >> 32) >> (64 - _DOUBLE_BITS)
        np.multiply(state.view(np.int64), 2.0**-_DOUBLE_BITS, out=draws[i])
    return draws


def poisson_draw(mean: Column, draw: Column) -> Column:
    """Convert a uniform draw to a Poisson count with an integer ``mean`` of at least 1.

    This is the total bootstrap count of ``mean`` identical rows that are sampled independently.
    Small means invert a precomputed CDF. Larger means use a normal approximation with a
    Cornish-Fisher skewness correction, which matches every cumulative probability to within 0.001.
    """
    cdfs = [_poisson_cdf(rate) for rate in range(_MAX_TABULATED_MEAN + 1)]
    # Fast path: most rows are unique (mean 1) and need only a few comparisons.
    unit_count = lit(len(cdfs[1]))
    for k, cum_prob in reversed(list(enumerate(cdfs[1]))):
        unit_count = when(draw < cum_prob, k).otherwise(unit_count)
    cdf = nested_literal(cdfs, "array<array<double>>")[mean.cast("int")]
    exact = array_position(sort_array(array_append(cdf, draw)), draw) - 1
    # The draw's lower bits supply the second uniform value for the Box-Muller transform.
    normal = sqrt(-2 * log(1 - draw)) * cos(2 * math.pi * (draw * 2**26 % 1))
    approx = F.round(mean + sqrt(mean) * normal + (normal**2 - 1) / 6)
    return (
        when(mean == 1, unit_count)
        .when(mean <= _MAX_TABULATED_MEAN, exact)
        .otherwise(approx)
    )


def poisson_draw_matrix(means: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Compute :func:`poisson_draw` in NumPy for a matrix of draws with one column per mean."""
    # Fast path: most rows are unique (mean 1) and need only a few comparisons.
    cdf = _poisson_cdf(1)
    unit_counts = sum(
        (draws >= prob).view(np.uint8) for prob in cdf[:_RARE_COUNT_THRESHOLD]
    )
    tail_indices = np.flatnonzero(unit_counts == _RARE_COUNT_THRESHOLD)
    unit_counts.put(
        tail_indices, np.searchsorted(cdf, draws.take(tail_indices), "right")
    )
    counts = unit_counts.astype(np.int64)
    is_large = means > _MAX_TABULATED_MEAN
    for mean in np.unique(means[(means > 1) & ~is_large]).tolist():
        col_indices = np.flatnonzero(means == mean)
        counts[:, col_indices] = np.searchsorted(
            _poisson_cdf(mean), draws[:, col_indices]
        )
    mean, draw = means[is_large], draws[:, is_large]
    normal = np.sqrt(-2 * np.log(1 - draw)) * np.cos(2 * math.pi * (draw * 2**26 % 1))
    counts[:, is_large] = np.floor(
        mean + np.sqrt(mean) * normal + (normal**2 - 1) / 6 + 0.5
    )
    return counts


def _poisson_cdf(mean: int) -> list[float]:
    """Return the Poisson CDF at 0, 1, 2, ..., truncated once it is within 1e-12 of 1."""
    pmf = accumulate(count(1), lambda prob, k: prob * mean / k, initial=math.exp(-mean))
    return list(takewhile(lambda cum_prob: cum_prob < 1 - 1e-12, accumulate(pmf)))
