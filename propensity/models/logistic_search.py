"""Grid search over logistic regression hyperparameters.

On large datasets without L1, all folds and grid points share each scan. Otherwise each fold is
encoded once for all of its fits, and a fit that converges within a lower iteration limit is
reused for that limit. Each held-out row is then scored by all of its fold's models in one pass.
"""

from __future__ import annotations

from collections import ChainMap, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, inline

from propensity.functions.literals import nested_literal
from propensity.models.examples import N_ROWS, TrainingSet
from propensity.models.log_loss import fit_batched
from propensity.models.logistic import Logistic, log_odds, sigmoid
from propensity.models.search import (
    FOLD_NO,
    GRID_POINT,
    Fold,
    GridSearch,
    max_concurrent_fits,
)
from propensity.models.vectors import Vectorizer
from propensity.operators.reshape import union_all
from propensity.operators.roc import Roc
from propensity.threads import run_concurrently

# Maps a grid point's index to its fitted intercept and coefficients.
_CoefficientsByGridPoint = Mapping[int, list[float]]


def search_logistic(
    folds: Sequence[Fold], settings: Sequence[Logistic], metric: str = "auc"
) -> GridSearch:
    """Cross-validate each parameter set using ``metric``, a column of :meth:`Roc.metrics`."""
    source = folds[0].source
    can_batch = source is not None and all(
        fold.source is source and params.fits_on_blocks(fold.training)
        for fold in folds
        for params in settings
    )
    coefs_by_fold = (_fit_on_blocks if can_batch else _fit_with_mllib)(folds, settings)
    scored_df = union_all(
        _score_held_out(fold, fold_no, coefs_by_fold[fold_no])
        for fold_no, fold in enumerate(folds)
    )
    curves = Roc.of(scored_df, "label", "score", [GRID_POINT, FOLD_NO], weight=N_ROWS)
    return GridSearch.judge(curves, settings, len(folds), metric)


def _fit_on_blocks(
    folds: Sequence[Fold], settings: Sequence[Logistic]
) -> dict[int, _CoefficientsByGridPoint]:
    parts = [(fold.is_training, fold.training) for fold in folds]
    results = fit_batched(
        folds[0].source.rows, parts, [params.as_ridge() for params in settings]
    )
    return {
        fold_no: dict(enumerate(fit.terms for fit in fits))
        for fold_no, fits in enumerate(results)
    }


def _fit_with_mllib(
    folds: Sequence[Fold], settings: Sequence[Logistic]
) -> dict[int, _CoefficientsByGridPoint]:
    param_groups: dict[Logistic, dict[int, Logistic]] = defaultdict(dict)
    for point, params in enumerate(settings):
        param_groups[replace(params, max_iter=0)][point] = params

    # Large folds run sequentially, so only one encoded fold is materialised at a time.
    n_fits = max_concurrent_fits(folds[0])
    n_folds = min(max(n_fits // 2, 1), len(folds))
    tasks = {
        fold_no: partial(
            _fit_fold, fold.training, list(param_groups.values()), n_fits // n_folds
        )
        for fold_no, fold in enumerate(folds)
    }
    return run_concurrently(folds[0].held_out.spark, tasks, n_folds)


def _fit_fold(
    training: TrainingSet, families: Sequence[Mapping[int, Logistic]], n_threads: int
) -> _CoefficientsByGridPoint:
    vectorizer = Vectorizer(training.examples.features, training.codes)
    instances = vectorizer.instances(training, shared=True)
    tasks = {
        group_no: partial(_fit_param_group, training, instances, members)
        for group_no, members in enumerate(families)
    }
    return ChainMap(
        *run_concurrently(training.examples.spark, tasks, n_threads).values()
    )


def _fit_param_group(
    training: TrainingSet, instances: DataFrame, members: Mapping[int, Logistic]
) -> _CoefficientsByGridPoint:
    """Fit grid points that differ only in ``max_iter``, highest first, reusing converged fits."""
    coefs, terms, n_iterations = {}, None, 0
    for point in sorted(
        members, key=lambda point: members[point].max_iter, reverse=True
    ):
        if terms is None or n_iterations > members[point].max_iter:
            model = members[point].fit_instances(training, instances)
            terms = model.terms
            n_iterations = model.n_iterations
        coefs[point] = terms
    return coefs


def _score_held_out(
    fold: Fold, fold_no: int, coefs: _CoefficientsByGridPoint
) -> DataFrame:
    features = fold.held_out.features
    models = nested_literal(
        [
            {GRID_POINT: point, FOLD_NO: fold_no, "_terms": terms}
            for point, terms in coefs.items()
        ],
        f"array<struct<{GRID_POINT}: int, {FOLD_NO}: int, _terms: array<double>>>",
    )
    term_exprs = [f"_terms[{i}]" for i in range(len(features.names) + 1)]
    encoded_df = fold.training.codes.encode(fold.held_out.rows, features.categorical)
    # The generator blocks predicate pushdown on the score, so it is computed only once.
    score = explode(array(sigmoid(log_odds(features, term_exprs))))
    return encoded_df.select("*", inline(models)).select(
        GRID_POINT,
        FOLD_NO,
        col(fold.held_out.label).alias("label"),
        score.alias("score"),
        N_ROWS,
    )
