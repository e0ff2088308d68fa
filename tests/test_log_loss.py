"""Tests that block-based logistic regression matches MLlib without using its vectors or cache."""

from __future__ import annotations

from dataclasses import replace

import pytest

from propensity.models import log_loss, logistic
from propensity.models.examples import Examples, TrainingSet
from propensity.models.logistic import Logistic
from propensity.models.logistic_search import search_logistic
from propensity.models.search import make_cv_folds, build_param_grid
from propensity.operators.encoding import Features
from propensity.operators.sampling import with_fold


@pytest.fixture(scope="module")
def examples(spark):
    """Build examples with nulls, a join-encoded column, a constant and two correlated features."""
    df = spark.range(4000, numPartitions=2).selectExpr(
        "id",
        "nullif(string(id % 5), '4') AS plan",
        "string(id % 311) AS shop",
        "id % 37 AS months",
        "1000 * months + id % 7001 - 0.5D AS spent",
        "0.1D AS fee",
        "int(pmod(hash(id), 100) < months + 5 * (id % 5)) AS label",
    )
    features = Features(("plan", "shop", "months", "spent", "fee"), ("plan", "shop"))
    return Examples.of(with_fold(df, "id", n_folds=3), features, "label")


def force_large_data_path(monkeypatch):
    monkeypatch.setattr(logistic, "MLLIB_EXAMPLES", 0)
    monkeypatch.delattr(logistic, "LogisticRegression")


def test_grid_search_shares_data_passes_across_fits(examples, monkeypatch):
    folds = make_cv_folds(examples, n_folds=3)
    param_grid = build_param_grid(Logistic, reg_param=(0.1, 0.01), max_iter=(2, 10))
    mllib_result = search_logistic(folds, param_grid)
    force_large_data_path(monkeypatch)
    passes, add_up = [], log_loss._Blocks.add_up
    monkeypatch.setattr(
        log_loss._Blocks, "add_up", lambda *args: passes.append(1) or add_up(*args)
    )
    block_result = search_logistic(folds, param_grid)
    assert len(passes) < 20
    for actual, expected in zip(block_result.trials, mllib_result.trials, strict=True):
        assert actual.n_judged == expected.n_judged
        assert actual.metrics == pytest.approx(expected.metrics, rel=1e-9)


@pytest.mark.parametrize(
    "settings", [Logistic(), Logistic(0.1, fit_intercept=False)], ids=repr
)
def test_coefficients_match_mllib_and_round_trip(
    examples, monkeypatch, tmp_path, settings
):
    training = TrainingSet.of(examples)
    mllib_model = settings.fit(training)
    force_large_data_path(monkeypatch)
    model = settings.fit(training)
    assert model.terms == pytest.approx(mllib_model.terms, rel=1e-7)
    model.save(str(tmp_path / "model"))
    assert (
        type(model).load(examples.spark, str(tmp_path / "model")).terms == model.terms
    )


@pytest.mark.parametrize("reg_param", [0.01, 2.0])
def test_objective_history_matches_mllib(spark, examples, monkeypatch, reg_param):
    training = TrainingSet.of(examples)
    settings = Logistic(reg_param, max_iter=10)
    mllib_model = settings.fit(training)
    force_large_data_path(monkeypatch)
    model = settings.fit(training)
    actual, expected = (
        dict(m.objective_history(spark).collect()) for m in (model, mllib_model)
    )
    assert actual == pytest.approx(expected, rel=1e-9)
    assert model.n_iterations == mllib_model.n_iterations


def test_bytes_per_task_are_bounded_for_large_partition(spark, examples, monkeypatch):
    training = TrainingSet.of(
        replace(examples, rows=examples.rows.coalesce(1)).only(["spent"])
    )
    settings = Logistic(0.01, max_iter=2)
    max_bytes = 16_000
    mllib_model = settings.fit(training)
    force_large_data_path(monkeypatch)
    bytes_per_task = []
    original_moments = log_loss._moments

    def moments_spy(blocks):
        sizes = blocks._stored.selectExpr(
            "spark_partition_id() AS task", "length(block) AS size"
        )
        bytes_per_task.extend(
            size for _, size in sizes.groupBy("task").sum("size").collect()
        )
        return original_moments(blocks)

    monkeypatch.setattr(log_loss, "_moments", moments_spy)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
    try:
        model = settings.fit(training)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert max(bytes_per_task) <= max_bytes < sum(bytes_per_task)
    assert model.terms == pytest.approx(mllib_model.terms, rel=1e-7)
