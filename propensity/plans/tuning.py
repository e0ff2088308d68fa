"""Hyperparameter tuning jobs. Folds are grouped by customer, so no customer spans two folds."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from propensity.models.comparison import ModelComparison
from propensity.models.examples import Examples, TrainingSet
from propensity.models.logistic_search import search_logistic
from propensity.models.search import GridSearch, make_cv_folds, make_holdout_fold
from propensity.models.tree_search import search_trees
from propensity.operators.sampling import FOLD, SPLIT
from propensity.plans.campaign import (
    SELECTED_FEATURES,
    HOLD_OUT_GRID,
    KEY,
    LABEL,
    LOGISTIC_GRID,
    RIDGE_GRID,
    TREE_GRID,
    load_ten_feature_examples,
    load_three_feature_examples,
)


def tune_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the three-feature tree's max depth and max bins by five-fold cross-validated AUC."""
    examples = load_three_feature_examples(spark, data_dir).tallied(FOLD)
    trials_df = search_tree_grid(examples).to_table(spark)
    return trials_df.drop("one_hot").withColumnRenamed("mean_metric", "mean_auc")


def tuned_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and refit the decision tree on the training split, then score both splits."""
    examples = load_three_feature_examples(spark, data_dir)
    train_examples = examples.train.tallied(FOLD)
    best_params = search_tree_grid(train_examples).best.settings
    df = examples.rows.select(KEY, *SELECTED_FEATURES.names, LABEL, SPLIT).withColumns(
        {"max_depth": lit(best_params.max_depth), "max_bins": lit(best_params.max_bins)}
    )
    return best_params.fit(TrainingSet.of(train_examples)).score(df)


def tune_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune regularization, intercept and max iterations by five-fold balanced accuracy."""
    examples = load_three_feature_examples(spark, data_dir).tallied(FOLD)
    return _search_logistic_grid(examples).to_table(spark)


def tuned_logistic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune logistic regression on the training split and evaluate the best model on both splits."""
    examples = load_three_feature_examples(spark, data_dir).tallied(SPLIT, FOLD)
    best_params = _search_logistic_grid(examples.train).best.settings
    model = best_params.fit(TrainingSet.of(examples.train))
    metrics_df = (
        ModelComparison({"tuned": model}, examples).metrics().drop("model_name")
    )
    param_cols = [lit(value).alias(name) for name, value in asdict(best_params).items()]
    return metrics_df.select(*param_cols, "*")


def tune_logistic_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune logistic regression by AUC on one holdout set, at a fifth of the five-fold cost."""
    fold = make_holdout_fold(
        load_three_feature_examples(spark, data_dir).tallied(SPLIT)
    )
    trials_df = search_logistic([fold], HOLD_OUT_GRID).to_table(spark)
    return trials_df.select(
        "reg_param",
        "elastic_net",
        "fit_intercept",
        (col("n_judged") + fold.training.counts.total).alias("n_used"),
        "n_judged",
        col("mean_metric").alias("auc"),
        "is_best",
    )


def cross_validate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate encoding and the ten-feature logistic model together for two L2 penalties."""
    with load_ten_feature_examples(spark, data_dir).stored(FOLD) as examples:
        search = search_logistic(make_cv_folds(examples), RIDGE_GRID)
    return search.to_fold_table(spark).select(
        "reg_param",
        FOLD,
        lit(sum(search.best.n_judged)).cast("bigint").alias("n_used"),
        "n_judged",
        col("metric").alias("auc"),
        col("mean_metric").alias("mean_auc"),
        "is_best",
    )


def search_tree_grid(examples: Examples) -> GridSearch:
    """Cross-validate the decision tree parameter grid. ``examples`` must have a ``fold`` column."""
    return search_trees(make_cv_folds(examples), TREE_GRID)


def _search_logistic_grid(examples: Examples) -> GridSearch:
    return search_logistic(make_cv_folds(examples), LOGISTIC_GRID, "balanced_accuracy")
