"""Tests for the classifiers and grid search against brute-force results on small datasets."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from propensity.models.comparison import ModelComparison
from propensity.models.examples import Examples, TrainingSet
from propensity.models.forest import Forest, FeatureImportances
from propensity.models.logistic import Logistic
from propensity.models.logistic_search import search_logistic
from propensity.models.search import make_cv_folds, build_param_grid
from propensity.models.tree import Tree
from propensity.models.tree_search import search_trees
from propensity.operators.encoding import Features
from propensity.operators.sampling import ClassCounts, oversample, with_fold
from propensity.plans.campaign import (
    ALL_FEATURES,
    SELECTED_FEATURES,
    build_examples,
    clean_policyholders,
)
from propensity.sources.tables import local_table, read_table
from tests.support import class_weights, column, pairwise_auc, collect_records


@pytest.fixture(scope="module")
def examples(spark, odd_dir):
    return build_examples(clean_policyholders(spark, odd_dir))


@pytest.fixture(scope="module")
def two_folds(examples):
    selected = examples.only([*SELECTED_FEATURES.names, "annual_premium"])
    cv_examples = replace(selected, rows=with_fold(selected.rows, "id", n_folds=2))
    return make_cv_folds(cv_examples, n_folds=2)


@pytest.fixture(scope="module")
def skewed(examples):
    """Return row-level and aggregated training sets with a third of the rows in one group."""
    selected = examples.only(SELECTED_FEATURES.names)
    hot_key_df = selected.rows.where("id % 2 = 0").withColumns(
        {"vehicle_damage": lit("No"), "previously_insured": lit("1")}
        | {"age": lit(30), "response": lit(0)}
    )
    row_level = replace(selected, rows=selected.rows.union(hot_key_df))
    return TrainingSet.of(row_level), TrainingSet.of(row_level.tallied())


def tiny_training_set(spark, rows):
    df = local_table(spark, rows, "kind string, x int, label int")
    train_df = df.withColumn("data_split", lit("train"))
    return TrainingSet.of(
        Examples.of(train_df, Features(("kind", "x"), ("kind",)), "label")
    )


def weighted_gini(rows, key_fn):
    totals = defaultdict(lambda: [0, 0])
    for row, weight in zip(rows, class_weights(rows), strict=True):
        totals[key_fn(row)][row["response"]] += weight
    return sum(2 * neg * pos / (neg + pos) for neg, pos in totals.values())


def test_decision_stump_finds_optimal_categorical_split(examples):
    rows = collect_records(examples.rows)
    levels = set(column(rows, "gender"))
    subsets = [
        set(subset)
        for size in range(len(levels))
        for subset in combinations(levels, size)
    ]
    min_gini = min(
        weighted_gini(rows, lambda row, left=left: row["gender"] in left)
        for left in subsets
    )
    stump = Tree(max_depth=1, max_bins=2).fit(
        TrainingSet.of(examples.only(["gender"]).tallied())
    )
    scored = collect_records(stump.score(examples.rows))
    assert weighted_gini(scored, lambda row: row["probability"]) == pytest.approx(
        min_gini
    )


def test_max_bins_limits_numeric_splits_despite_high_cardinality_feature(examples):
    training = TrainingSet.of(examples.only(["policy_sales_channel", "age"]).tallied())
    nodes = collect_records(
        Tree(max_depth=30, max_bins=3).fit(training).nodes(training)
    )
    assert len(set(column(nodes, "threshold")) - {None}) == 2
    assert max(len(node["left_values"] or []) for node in nodes) > 3


@pytest.mark.parametrize("fit_intercept", [False, True])
@pytest.mark.parametrize("elastic_net", [0, 0.5, 1])
def test_regularised_fit_on_skewed_aggregate_matches_row_level(
    skewed, elastic_net, fit_intercept
):
    settings = Logistic(0.02, elastic_net, fit_intercept)
    row_coefs, aggregated_coefs = (settings.fit(training).terms for training in skewed)
    assert aggregated_coefs == pytest.approx(row_coefs, rel=1e-3) and any(row_coefs[1:])


@pytest.mark.parametrize(
    "settings", [Logistic(), Tree(max_depth=3, max_bins=100)], ids=repr
)
def test_fit_on_weighted_aggregate_matches_oversampled_rows(examples, settings):
    selected = examples.only(SELECTED_FEATURES.names)
    oversampled = replace(selected, rows=oversample(selected.rows, "response"))
    weighted_probs, oversampled_probs = (
        column(
            collect_records(settings.fit(training).score(selected.rows)), "probability"
        )
        for training in (
            TrainingSet.of(selected.tallied()),
            TrainingSet.of(oversampled, oversample=False),
        )
    )
    assert weighted_probs == pytest.approx(oversampled_probs, abs=1e-4)


@pytest.mark.parametrize(
    "settings",
    [Logistic(), Tree(max_bins=8), Tree(one_hot=True), Forest(n_trees=3)],
    ids=repr,
)
def test_save_and_load_preserves_scores(spark, examples, odd_dir, tmp_path, settings):
    model = settings.fit(TrainingSet.of(examples))
    model.save(str(tmp_path / "model"))
    restored = type(model).load(spark, str(tmp_path / "model"))
    scored_df = model.score(read_table(spark, odd_dir, "new_leads"))
    probabilities = column(collect_records(scored_df), "probability")
    assert (
        column(collect_records(restored.score(scored_df)), "probability")
        == probabilities
    )
    is_complete = column(
        collect_records(scored_df.select(ALL_FEATURES.has_all_numbers().alias("x"))),
        "x",
    )
    assert [probability is not None for probability in probabilities] == is_complete


@pytest.mark.usefixtures("as_if_large")
def test_model_supports_join_based_category_encoding(spark, examples, tmp_path):
    training = TrainingSet.of(examples.only(["policy_sales_channel"]))
    assert not training.codes.lookup.inline
    model = Tree(max_depth=30).fit(training)
    model.save(str(tmp_path / "model"))
    scored = collect_records(
        type(model).load(spark, str(tmp_path / "model")).score(examples.rows)
    )
    assert weighted_gini(scored, lambda row: row["probability"]) == pytest.approx(
        weighted_gini(scored, lambda row: row["policy_sales_channel"])
    )


@pytest.mark.parametrize(
    "settings", [Logistic(), Tree(), Tree(one_hot=True), Forest()], ids=repr
)
@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([("a", 1, 0), ("b", 2, 1)], id="fewer rows than codes"),
        pytest.param([(None, 1, 0), (None, 2, 1)] * 9, id="no category"),
        pytest.param([("a", 1, 0), ("b", 2, 0)] * 9, id="only class 0"),
        pytest.param([("a", 1, 1), ("b", 2, 1)] * 9, id="only class 1"),
    ],
)
def test_fits_degenerate_training_sets(spark, rows, settings):
    training = tiny_training_set(spark, rows)
    metrics = collect_records(
        ModelComparison({"model": settings.fit(training)}, training.examples).metrics()
    )
    assert {row["data_split"]: (row["n_used"], row["accuracy"]) for row in metrics} == {
        "train": (len(rows), 1.0),
        "test": (len(rows), None),
    }


def test_empty_training_set_raises(spark):
    with pytest.raises(ValueError, match="no training rows"):
        Tree().fit(tiny_training_set(spark, [("a", None, 1), ("a", 1, 9)]))


def test_undersampling_aggregated_examples_raises(examples):
    with pytest.raises(ValueError, match="single rows"):
        examples.only(["age"]).tallied().undersampled(ClassCounts(9, 1))


@pytest.mark.parametrize(
    ("search", "settings"), [(search_trees, [Tree()]), (search_logistic, [Logistic()])]
)
def test_single_class_search_has_null_auc_but_evaluates_all_rows(
    examples, search, settings
):
    negatives = examples.only(["age"]).where(col("response") == 0)
    best = search(make_cv_folds(negatives.tallied("fold")), settings).best
    assert (best.mean, sum(best.n_judged)) == (None, negatives.rows.count())


def test_importance_threshold_is_exclusive_and_ties_keep_feature_order():
    importances = FeatureImportances({"a": 0.05, "b": 0.3, "c": 0.6, "d": 0.05})
    assert (importances.ranked, importances.selected) == (
        ["c", "b", "a", "d"],
        ["c", "b"],
    )
    assert replace(importances, threshold=0.9).model_inputs == ["c"]


def test_validation_rows_do_not_leak_into_training_folds(two_folds):
    for fold in two_folds:
        expected = TrainingSet.of(fold.training.examples)
        assert fold.training.counts == expected.counts
        assert sorted(fold.training.codes.table.collect()) == sorted(
            expected.codes.table.collect()
        )
        assert fold.training.examples.rows.join(
            fold.held_out.rows.select("id"), "id"
        ).isEmpty()


@pytest.mark.parametrize(
    ("search", "settings"),
    [
        (search_trees, build_param_grid(Tree, max_depth=(0, 2, 6), max_bins=(4, 20))),
        (
            search_logistic,
            build_param_grid(
                Logistic, reg_param=(0.01,), elastic_net=(0, 1), max_iter=(1, 99, 100)
            ),
        ),
    ],
    ids=["trees", "logistic"],
)
def test_shared_fits_match_independent_fits(two_folds, search, settings):
    result = search(two_folds, settings)
    assert [trial.settings for trial in result.trials] == settings
    assert result.best.mean == max(trial.mean for trial in result.trials)
    for trial in result.trials:
        for fold, n_evaluated, auc in zip(
            two_folds, trial.n_judged, trial.metrics, strict=True
        ):
            rows = collect_records(
                trial.settings.fit(fold.training).score(fold.held_out.rows)
            )
            expected = pairwise_auc(
                column(rows, "response"), column(rows, "probability")
            )
            assert (n_evaluated, auc) == (len(rows), pytest.approx(expected))
