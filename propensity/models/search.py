"""Folds, parameter grids and results for grid search with cross-validation or a holdout set.

To prevent leakage, each fold fits class weights and category codes on its own training split and
is evaluated on unweighted rows. MLlib's ``CrossValidator`` would run a fit and an evaluation job
for every grid point. In :mod:`~propensity.models.tree_search` and
:mod:`~propensity.models.logistic_search`, grid points guaranteed to produce the same model share
a fit, and all grid points are evaluated in a single query.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, fields
from itertools import product
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from propensity.models.examples import Examples, TrainingSet
from propensity.models.logistic import Logistic
from propensity.models.tree import Tree
from propensity.operators.roc import Roc
from propensity.operators.sampling import FOLD, N_FOLDS, SPLIT, TEST
from propensity.sources.tables import local_table
from propensity.threads import MAX_THREADS

ModelParams = Tree | Logistic

# Columns holding the grid point index and fold index of each scored row.
GRID_POINT, FOLD_NO = "_grid_point", "_fold_no"

_SQL_TYPES = {"int": "int", "float": "double", "bool": "boolean"}
_TASKS_PER_CORE = 3


def build_param_grid(
    params_cls: Callable[..., ModelParams], **values: Sequence
) -> list[ModelParams]:
    """Build model parameters for every combination of the given values."""
    return [
        params_cls(**dict(zip(values, combo, strict=True)))
        for combo in product(*values.values())
    ]


@dataclass(frozen=True)
class Fold:
    """A training set and the held-out examples used for evaluation.

    Folds whose training sets are the ``is_training`` rows of the same ``source`` can share scans.
    """

    training: TrainingSet
    held_out: Examples
    source: Examples | None = None
    is_training: Column | None = None


def make_cv_folds(examples: Examples, n_folds: int = N_FOLDS) -> list[Fold]:
    """Build cross-validation folds, holding out each value of the ``fold`` column in turn."""
    return _build_folds(examples, FOLD, range(n_folds))


def make_holdout_fold(examples: Examples) -> Fold:
    """Build a single fold that holds out the test split of the ``data_split`` column."""
    return _build_folds(examples, SPLIT, [TEST])[0]


def max_concurrent_fits(fold: Fold) -> int:
    """Return how many fits to run concurrently, based on the number of tasks per fit.

    A fit that saturates the cluster runs alone, so only one copy of the data is cached.
    """
    examples = fold.training.examples
    n_tasks = _TASKS_PER_CORE * examples.spark.sparkContext.defaultParallelism
    return min(max(n_tasks // max(examples.n_partitions(), 1), 1), MAX_THREADS)


@dataclass(frozen=True)
class Trial:
    """Per-fold results for one grid point. A metric is None if its fold is missing a class."""

    settings: ModelParams
    n_judged: Sequence[int]
    metrics: Sequence[float | None]

    @property
    def mean(self) -> float | None:
        """The mean over the folds in which the metric is defined."""
        valid_metrics = [metric for metric in self.metrics if metric is not None]
        return fmean(valid_metrics) if valid_metrics else None


@dataclass(frozen=True)
class GridSearch:
    """Grid search results: one trial per grid point, in grid order."""

    trials: Sequence[Trial]

    @classmethod
    def judge(
        cls, curves: Roc, param_grid: Sequence[ModelParams], n_folds: int, metric: str
    ) -> GridSearch:
        """Evaluate held-out curves per grid point and fold using a :meth:`Roc.metrics` column."""
        metrics_df = curves.metrics().selectExpr(
            GRID_POINT, FOLD_NO, "tp + tn + fp + fn", metric
        )
        results = {
            (point, fold): (n, value) for point, fold, n, value in metrics_df.collect()
        }
        trials = []
        for point, params in enumerate(param_grid):
            fold_results = [
                results.get((point, fold), (0, None)) for fold in range(n_folds)
            ]
            row_counts, metrics = zip(*fold_results, strict=True)
            trials.append(Trial(params, row_counts, metrics))
        return cls(trials)

    @property
    def best(self) -> Trial:
        """The trial with the highest mean metric. Ties are broken by grid order."""
        return max(self.trials, key=lambda trial: trial.mean or 0.0)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per grid point: its parameters and ``n_judged, mean_metric, is_best``."""
        rows = [(trial, sum(trial.n_judged)) for trial in self.trials]
        return self._table(spark, rows, "n_judged bigint")

    def to_fold_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per grid point and fold.

        The parameter columns are followed by ``fold, n_judged, metric, mean_metric, is_best``.
        """
        rows = [
            (trial, fold, *result)
            for trial in self.trials
            for fold, result in enumerate(
                zip(trial.n_judged, trial.metrics, strict=True)
            )
        ]
        return self._table(spark, rows, "fold int, n_judged bigint, metric double")

    def _table(
        self, spark: SparkSession, rows: Sequence[tuple], detail_schema: str
    ) -> DataFrame:
        best = self.best
        param_columns = [
            f"{field.name} {_SQL_TYPES[field.type]}" for field in fields(best.settings)
        ]
        schema = ", ".join(
            [*param_columns, detail_schema, "mean_metric double, is_best boolean"]
        )
        output_rows = [
            (*astuple(trial.settings), *details, trial.mean, trial is best)
            for trial, *details in rows
        ]
        return local_table(spark, output_rows, schema)


def _build_folds(
    examples: Examples, column: str, holdout_values: Sequence
) -> list[Fold]:
    training_sets = TrainingSet.leaving_out(examples, column, holdout_values)
    split_col = col(column)
    return [
        Fold(
            training_sets[value],
            examples.where(split_col == value),
            examples,
            split_col != value,
        )
        for value in holdout_values
    ]
