"""L-BFGS minimisation of smooth, convex, low-dimensional functions (Nocedal and Wright, 2006).

An optimizer is a generator that yields the points at which it needs the objective evaluated, so
several optimizers can share the pass over the data that each evaluation requires.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Generator, Hashable, Mapping, Sequence
from typing import NamedTuple

import numpy as np

# The objective value and gradient at a point.
Evaluation = tuple[float, np.ndarray]
# The final point and the objective history (the initial value, then one value per iteration).
OptimizationResult = tuple[np.ndarray, list[float]]
Optimizer = Generator[np.ndarray, Evaluation, OptimizationResult]

_TOLERANCE, _MIN_GRADIENT = 1e-6, 1e-8
_REMEMBERED_STEPS = 10
_IDLE_STEPS = 20
_MAX_TRIALS = 20
# Constants of the strong Wolfe conditions: sufficient decrease (c1) and curvature (c2).
_DECREASE, _FLATNESS = 1e-4, 0.9


class _LineSearchPoint(NamedTuple):
    length: float
    value: float
    slope: float
    gradient: np.ndarray


def run_optimizers(
    optimizers: Mapping[Hashable, Optimizer],
    evaluate: Callable[[Mapping[Hashable, np.ndarray]], Mapping[Hashable, Evaluation]],
) -> dict[Hashable, OptimizationResult]:
    """Run optimizers to completion, batching all active ones into each ``evaluate`` call."""
    points = {key: next(optimizer) for key, optimizer in optimizers.items()}
    results = {}
    while points:
        evaluations, points = evaluate(points), {}
        for key, evaluation in evaluations.items():
            try:
                points[key] = optimizers[key].send(evaluation)
            except StopIteration as stop:
                results[key] = stop.value
    return results


def minimize_lbfgs(point: np.ndarray, max_iter: int) -> Optimizer:
    """Run L-BFGS from ``point`` until convergence, for at most ``max_iter`` iterations."""
    value, gradient = yield point
    values, history = [value], []
    while len(values) <= max_iter and not _has_converged(values, gradient):
        direction = _compute_search_direction(gradient, history[-_REMEMBERED_STEPS:])
        start = _LineSearchPoint(0.0, values[-1], gradient @ direction, gradient)
        step_length = 1.0 if history else 1 / np.linalg.norm(direction)
        accepted = yield from _line_search(point, direction, start, step_length)
        if accepted is None:
            break
        history.append((accepted.length * direction, accepted.gradient - gradient))
        point = point + accepted.length * direction
        gradient = accepted.gradient
        values.append(accepted.value)
    return point, values


def _has_converged(values: Sequence[float], gradient: np.ndarray) -> bool:
    if np.linalg.norm(gradient) <= max(_TOLERANCE * values[-1], _MIN_GRADIENT):
        return True
    recent = values[-_IDLE_STEPS:]
    return (
        len(values) > _IDLE_STEPS and recent[0] - recent[-1] <= _TOLERANCE * values[0]
    )


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction by two-loop recursion over past steps and gradient changes."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    for step, grad_diff in history[-1:]:
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _line_search(
    point: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchPoint,
    step_length: float,
) -> Generator[np.ndarray, Evaluation, _LineSearchPoint | None]:
    """Find a step that meets the Wolfe conditions, or None if rounding error prevents progress."""
    best, bracket_end = start, None
    for _ in range(_MAX_TRIALS):
        value, gradient = yield point + step_length * direction
        trial = _LineSearchPoint(step_length, value, gradient @ direction, gradient)
        if (
            value > start.value + _DECREASE * step_length * start.slope
            or value >= best.value
        ):
            bracket_end = trial
        elif abs(trial.slope) <= _FLATNESS * abs(start.slope):
            return trial
        else:
            if trial.slope * (step_length - best.length) >= 0:
                bracket_end = best
            best = trial
        step_length = (
            _interpolate_cubic(best, bracket_end) if bracket_end else 1.5 * step_length
        )
    return None


def _interpolate_cubic(*endpoints: _LineSearchPoint) -> float:
    """Return the minimiser of the cubic interpolant, clamped to the middle 80% of the interval."""
    low, high = sorted(endpoints, key=lambda trial: trial.length)
    width = high.length - low.length
    d1 = low.slope + high.slope - 3 * (high.value - low.value) / width
    d2 = math.sqrt(max(d1**2 - low.slope * high.slope, 0))
    fraction = 1 - (high.slope + d2 - d1) / (high.slope - low.slope + 2 * d2)
    return low.length + width * (
        min(max(fraction, 0.1), 0.9) if math.isfinite(fraction) else 0.5
    )
