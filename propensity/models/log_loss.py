"""Batched logistic regression for large datasets: all fits share scans of one compact copy.

MLlib converts every row to a vector object twice per fit, then caches eight bytes per value.
Here the rows are stored once as columnar blocks, for all folds and penalties. In each iteration,
every task accumulates the loss and gradient of all fits over its blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from propensity.functions.descent import minimize_lbfgs, run_optimizers
from propensity.models.examples import TrainingSet
from propensity.operators.encoding import CodeBook
from propensity.sources.storage import scratch_folder

# Small files let Spark bound the size of each read task, even if the write partitions were skewed.
BLOCKS_PER_FILE = 16

# Maps a block's features (one row per slot), labels and weights to an array of partial sums.
_SumFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class RidgeParams(NamedTuple):
    """Hyperparameters. ``penalty`` scales half the squared L2 norm of standardised coefficients."""

    penalty: float
    fit_intercept: bool
    max_iter: int


class FitResult(NamedTuple):
    """The intercept and coefficients on the original feature scale, and the objective history."""

    terms: list[float]
    history: list[float]


def fit_batched(
    rows: DataFrame,
    parts: Sequence[tuple[Column, TrainingSet]],
    settings: Sequence[RidgeParams],
) -> list[list[FitResult]]:
    """Fit each parameter set on each training set, starting from the null model.

    Each part pairs a filter on ``rows`` with the training set it selects, which must contain both
    classes. Results are indexed by part, then by parameter set.
    """
    with scratch_folder(rows.sparkSession, "blocks") as path:
        return _fit_on_blocks(_Blocks(rows, parts, path), parts, settings)


def _fit_on_blocks(
    blocks: _Blocks,
    parts: Sequence[tuple[Column, TrainingSet]],
    settings: Sequence[RidgeParams],
) -> list[list[FitResult]]:
    problems = {}
    for part, moments in enumerate(_moments(blocks)):
        # Standardise by the sample variance so that fits stopped before convergence match MLlib.
        # Rescale the penalty so that it still corresponds to the weighted variance.
        factor = 1 - parts[part][1].concentration
        scaled = moments._replace(scales=moments.scales * math.sqrt(factor))
        for point, params in enumerate(settings):
            problems[part, point] = _LogisticObjective(
                params._replace(penalty=params.penalty * factor), scaled
            )

    def evaluate_objectives(points: Mapping[tuple[int, int], np.ndarray]) -> dict:
        by_part: dict[int, dict] = {}
        for key, point in points.items():
            by_part.setdefault(key[0], {})[key] = problems[key].terms(point)
        sums = blocks.add_up(
            {
                part: partial(_loss_sums, np.array([*terms.values()]))
                for part, terms in by_part.items()
            }
        )
        return {
            key: problems[key].objective(points[key], loss_sums)
            for part, terms in by_part.items()
            for key, loss_sums in zip(terms, sums[part], strict=True)
        }

    optimizers = {
        key: minimize_lbfgs(problem.start(), problem.settings.max_iter)
        for key, problem in problems.items()
    }
    results: list[list[FitResult]] = [[] for _ in parts]
    for key, (point, history) in sorted(
        run_optimizers(optimizers, evaluate_objectives).items()
    ):
        results[key[0]].append(FitResult(problems[key].terms(point), history))
    return results


class _Slot(NamedTuple):
    """A feature's stored column, with its category codes if it is encoded at read time."""

    column: str
    codes: Mapping[bytes, int] | None = None
    unseen: int = 0

    def values(self, block: pa.RecordBatch, rows: np.ndarray) -> np.ndarray:
        array = block[self.column]
        if self.codes is None:
            return array.to_numpy().take(rows)
        codes = [
            self.codes.get(value, self.unseen)
            for value in array.dictionary.to_numpy(False)
        ]
        return np.array(codes, float).take(array.indices.to_numpy().take(rows))


class _Blocks:
    """Columnar blocks with a weight column per training set. Strings are encoded per set on read."""

    def __init__(
        self, rows: DataFrame, parts: Sequence[tuple[Column, TrainingSet]], path: str
    ):
        columns = {"label": col(parts[0][1].examples.label).cast("tinyint")}
        self.slots: list[list[_Slot]] = []
        for part, (condition, training) in enumerate(parts):
            features = training.examples.features
            codes = training.codes
            slots = []
            inline_codes = codes.lookup.inline if isinstance(codes, CodeBook) else {}
            columns[f"weight_{part}"] = when(condition, training.weight).otherwise(0)
            for slot, name in enumerate(features.names):
                if name in features.numeric:
                    columns[f"slot_{slot}"] = col(name).cast("double")
                    slots.append(_Slot(f"slot_{slot}"))
                elif name in inline_codes:
                    columns[f"slot_{slot}"] = col(name).cast("string").cast("binary")
                    code_map = {
                        value.encode(): code
                        for value, code in inline_codes[name].items()
                    }
                    slots.append(_Slot(f"slot_{slot}", code_map, codes.sizes[name]))
                else:
                    slot_col = f"_slot_{slot}_of_{part}"
                    rows = codes.encode(rows, [name])
                    rows = rows.withColumn(
                        slot_col, col(features.encoded_names[slot]).cast("double")
                    )
                    columns[slot_col] = col(slot_col)
                    slots.append(_Slot(slot_col))
            self.slots.append(slots)
        projected_df = rows.select(
            *[column.alias(name) for name, column in columns.items()]
        )
        blocks_df = projected_df.mapInArrow(_pack_blocks, "block binary")
        blocks_df.write.option("maxRecordsPerFile", BLOCKS_PER_FILE).parquet(
            path, compression="none"
        )
        self._stored = rows.sparkSession.read.schema(blocks_df.schema).parquet(path)

    def add_up(self, sum_fns: Mapping[int, _SumFunction]) -> dict[int, np.ndarray]:
        """Aggregate all blocks in one scan, using one sum function per requested training set."""
        slots = self.slots

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = {}
            for payload in (payload for batch in batches for payload in batch["block"]):
                block = pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
                for part, sum_fn in sum_fns.items():
                    weight = block[f"weight_{part}"].to_numpy()
                    row_indices = np.flatnonzero(weight > 0)
                    features = np.stack(
                        [slot.values(block, row_indices) for slot in slots[part]]
                    )
                    label = block["label"].to_numpy().take(row_indices).astype(float)
                    block_sums = sum_fn(
                        features, label, weight.take(row_indices).astype(float)
                    )
                    totals[part] = totals.get(part, 0) + block_sums
            for part, total in totals.items():
                yield pa.record_batch({"part": [part], "total": [total.tolist()]})

        partial_sums_df = self._stored.mapInArrow(
            aggregate_partition, "part bigint, total array<array<double>>"
        )
        totals = dict.fromkeys(sum_fns, 0)
        for part, total in partial_sums_df.collect():
            totals[part] += np.array(total)
        return totals


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        block = pa.record_batch(
            list(map(_compact_column, batch.columns)), batch.schema.names
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema) as writer:
            writer.write(block)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _compact_column(column: pa.Array) -> pa.Array:
    """Dictionary-encode strings and downcast integers, which must be non-negative."""
    if pa.types.is_floating(column.type):
        return column
    if pa.types.is_integer(column.type):
        return column.cast(
            pa.from_numpy_dtype(np.min_scalar_type(column.to_numpy().max()))
        )
    encoded = column.dictionary_encode(null_encoding="encode")
    return pa.DictionaryArray.from_arrays(
        _compact_column(encoded.indices), encoded.dictionary
    )


class _Moments(NamedTuple):
    total: float
    positive: float
    means: np.ndarray
    scales: np.ndarray


def _moments(blocks: _Blocks) -> Iterator[_Moments]:
    """Yield each training set's weight totals, means and scales (1 / stddev, or 0 if constant)."""
    origins = {part: np.zeros(len(slots)) for part, slots in enumerate(blocks.slots)}
    sums = blocks.add_up(
        {part: partial(_power_sums, centres) for part, centres in origins.items()}
    )
    means = {part: first[2:] / first[0] for part, (first, _) in sums.items()}
    if not np.isfinite(list(means.values())).all():
        raise ValueError("A logistic model cannot be fitted on infinite feature values")
    sums = blocks.add_up(
        {part: partial(_power_sums, centres) for part, centres in means.items()}
    )
    for part, (first, second) in sums.items():
        offsets = first[2:] / first[0]
        variances = second[2:] / first[0]
        # Rounding error in the mean gives even a constant feature a deviation, equal in all rows.
        has_variance = variances > 2 * offsets**2
        scales = np.divide(
            1, np.sqrt(variances), out=np.zeros_like(variances), where=has_variance
        )
        yield _Moments(first[0], first[1], means[part], scales)


def _power_sums(
    centres: np.ndarray, features: np.ndarray, label: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    values = np.vstack([np.ones_like(label), label, features - centres[:, None]])
    return np.stack([values @ weight, values**2 @ weight])


def _loss_sums(
    terms: np.ndarray, features: np.ndarray, label: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Compute the weighted log loss and its gradient for each row of ``terms``."""
    margin = terms[:, 1:] @ features + terms[:, :1]
    max_prob = 1 / (1 + np.exp(-np.abs(margin)))
    loss = np.maximum(margin, 0) - margin * label - np.log(max_prob)
    residual = (0.5 + np.copysign(max_prob - 0.5, margin) - label) * weight
    return np.column_stack([loss @ weight, residual.sum(axis=1), residual @ features.T])


class _LogisticObjective(NamedTuple):
    """The objective of one fit, as a function of the intercept and standardised coefficients."""

    settings: RidgeParams
    moments: _Moments

    @property
    def centres(self) -> np.ndarray:
        return self.moments.means * self.settings.fit_intercept

    def start(self) -> np.ndarray:
        total, positive, means, _ = self.moments
        intercept = (
            math.log(positive / (total - positive))
            if self.settings.fit_intercept
            else 0.0
        )
        return np.array([intercept, *np.zeros_like(means)])

    def terms(self, point: np.ndarray) -> list[float]:
        coefficients = point[1:] * self.moments.scales
        return [float(point[0] - coefficients @ self.centres), *coefficients.tolist()]

    def objective(
        self, point: np.ndarray, loss_sums: np.ndarray
    ) -> tuple[float, np.ndarray]:
        penalty, fit_intercept, _ = self.settings
        loss, residual, *raw_grad = loss_sums / self.moments.total
        coef_grad = (
            raw_grad - residual * self.centres
        ) * self.moments.scales + penalty * point[1:]
        value = float(loss + penalty / 2 * (point[1:] @ point[1:]))
        return value, np.array([residual if fit_intercept else 0.0, *coef_grad])
