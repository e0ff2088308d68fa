"""Model comparison experiments on a single customer-level train/test split.

Class weights, category encodings and feature selection are fitted on the training split only, and
each experiment varies one factor at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from propensity.functions.literals import nested_literal
from propensity.models.classifier import Classifier
from propensity.models.comparison import ModelComparison, score_log
from propensity.models.examples import Examples, TrainingSet
from propensity.models.forest import Forest
from propensity.models.logistic import Logistic
from propensity.models.tree import Tree
from propensity.operators.confusion import CONFUSION_CELLS, RATES, train_test_gaps
from propensity.operators.profiling import value_shares
from propensity.operators.sampling import (
    FOLD,
    SPLIT,
    TEST,
    TRAIN,
    class_balance_by_stage,
)
from propensity.plans.campaign import (
    DEEP_TREE,
    KEY,
    LABEL,
    PROFILE_COLUMNS,
    SHALLOW_TREE,
    build_examples,
    load_ten_feature_examples,
    load_three_feature_examples,
)
from propensity.plans.exports import clean_and_report, load_exports
from propensity.plans.tuning import search_tree_grid
from propensity.sources.outputs import JobOutput, job_output
from propensity.threads import run_concurrently

# Deferred fit calls to run concurrently, keyed by model name.
_FitFunctions = dict[str, Callable[[], Classifier]]

_VARIANT = "variant"
_METRICS = [*CONFUSION_CELLS, *RATES, "auc"]
_CLASSIFIERS = {"logistic": Logistic(), "forest": Forest(), "tree": DEEP_TREE}
_ONE_HOT_TREE = replace(SHALLOW_TREE, one_hot=True)


def compare_classifiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select features, then compare logistic regression, random forest and decision tree models.

    Returns train and test metrics. Also reports feature importances and the tree's test ROC curve.
    """
    with job_output(spark, output_dir, "compare_classifiers") as output:
        selection = _select_features(output, load_ten_feature_examples(spark, data_dir))
        models = run_concurrently(
            spark, _build_fit_functions(_CLASSIFIERS, selection.training)
        )
        comparison = ModelComparison(models, selection.tallied)
        output.report("tree_test_roc", comparison.curves(["tree"], TEST))
        return comparison.metrics()


def classifier_score_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score both splits with the :func:`compare_classifiers` models and write ``score_log``.

    Raw scores, probabilities and predictions use the schema that the evaluation jobs expect.
    """
    with job_output(spark, output_dir, "classifier_score_log") as output:
        selection = _select_features(output, load_ten_feature_examples(spark, data_dir))
        models = run_concurrently(
            spark, _build_fit_functions(_CLASSIFIERS, selection.training)
        )
        score_log_df = score_log(models, selection.examples.rows, [KEY, SPLIT, LABEL])
        return output.write("score_log", score_log_df)


def logistic_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare logistic regression with and without feature selection.

    Also reports feature importances and the training ROC curve of the selected-features model.
    """
    examples = load_ten_feature_examples(spark, data_dir).spread()
    with job_output(spark, output_dir, "logistic_study") as output:
        selection = _select_features(output, examples)
        training_sets = {"all": selection.all_features, "selected": selection.training}
        fit_fns = {
            name: partial(Logistic().fit, ts) for name, ts in training_sets.items()
        }
        comparison = ModelComparison(
            run_concurrently(spark, fit_fns), examples, "feature_set"
        )
        output.report("selected_training_roc", comparison.curves(["selected"], TRAIN))
    feature_names = {
        name: ",".join(sorted(ts.examples.features.names))
        for name, ts in training_sets.items()
    }
    features_col = _lookup_by_model_name("feature_set", feature_names, "string").alias(
        "features"
    )
    return comparison.metrics().select(
        "feature_set", SPLIT, features_col, "n_used", *_METRICS
    )


def compare_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline decision tree with one tuned by cross-validation."""
    examples = load_three_feature_examples(spark, data_dir).tallied(SPLIT, FOLD)
    training_set = TrainingSet.of(examples.train)
    tree_params = {
        "baseline": DEEP_TREE,
        "tuned": search_tree_grid(examples.train).best.settings,
    }
    param_maps = {name: asdict(params) for name, params in tree_params.items()}
    params_col = _lookup_by_model_name(
        _VARIANT, param_maps, "struct<max_depth: int, max_bins: int>"
    )
    metrics_df = _compute_test_metrics(
        _build_fit_functions(tree_params, training_set), examples
    ).withColumn("settings", params_col)
    return metrics_df.select(_VARIANT, "settings.*", "n_used", *_METRICS)


def compare_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare label encoding with one-hot encoding for a shallow decision tree."""
    examples = load_three_feature_examples(spark, data_dir).tallied(SPLIT)
    training_set = TrainingSet.of(examples.train)
    tree_params = {"label": SHALLOW_TREE, "one_hot": _ONE_HOT_TREE}
    return _compute_test_metrics(
        _build_fit_functions(tree_params, training_set), examples
    )


def compare_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare oversampling with undersampling for a shallow decision tree."""
    examples = load_three_feature_examples(spark, data_dir)
    aggregated = examples.tallied(SPLIT)
    weighted_set = TrainingSet.of(aggregated.train)
    undersampled_set = _undersample_training_set(examples, weighted_set)
    fit_fns = {
        "oversampled": partial(SHALLOW_TREE.fit, weighted_set),
        "undersampled": partial(SHALLOW_TREE.fit, undersampled_set),
    }
    class_counts = {
        "oversampled": weighted_set.counts.oversampled(),
        "undersampled": undersampled_set.counts,
    }
    count_pairs = {
        name: [c.n_negative, c.n_positive] for name, c in class_counts.items()
    }
    counts_col = _lookup_by_model_name(_VARIANT, count_pairs, "array<bigint>")
    return _compute_test_metrics(fit_fns, aggregated).select(
        _VARIANT,
        "n_used",
        counts_col[0].alias("fit_negative"),
        counts_col[1].alias("fit_positive"),
        *_METRICS,
    )


def response_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end study, from a directory of CSV exports to test metrics for six models.

    Three are the :func:`compare_classifiers` models. The others are decision tree variants that use
    hyperparameter tuning, one-hot encoding or undersampling. Each step writes a report.
    """
    with job_output(spark, output_dir, "response_study") as output:
        clean_df = clean_and_report(output, load_exports(output, data_dir))
        output.report("category_shares", value_shares(clean_df, PROFILE_COLUMNS, LABEL))

        selection = _select_features(output, build_examples(clean_df), keep=[FOLD])
        weighted_set = selection.training
        undersampled_set = _undersample_training_set(selection.examples, weighted_set)
        counts_by_stage = {
            "train": weighted_set.counts,
            "oversampled": weighted_set.counts.oversampled(),
            "undersampled": undersampled_set.counts,
        }
        output.report(
            "class_balance", class_balance_by_stage(spark, LABEL, counts_by_stage)
        )

        def fit_tuned_tree() -> Classifier:
            search = search_tree_grid(weighted_set.examples)
            output.report("tree_search", search.to_table(spark))
            return search.best.settings.fit(weighted_set)

        fit_fns = _build_fit_functions(_CLASSIFIERS, weighted_set) | {
            "tuned": fit_tuned_tree,
            "one_hot": partial(_ONE_HOT_TREE.fit, weighted_set),
            "undersampled": partial(SHALLOW_TREE.fit, undersampled_set),
        }
        comparison = ModelComparison(
            run_concurrently(spark, fit_fns), selection.tallied, _VARIANT
        )
        metrics_df = comparison.metrics()
        output.report("train_against_test", train_test_gaps(metrics_df, [_VARIANT]))
        output.report("tree_test_roc", comparison.curves(["tree", "tuned"], TEST))
        return _filter_test_split(metrics_df)


@dataclass(frozen=True)
class _FeatureSelection:
    """A study's datasets before and after random forest feature selection.

    ``all_features`` is the forest's training set. ``examples`` holds the unaggregated rows of both
    splits with the selected features, ``tallied`` aggregates them into row counts, and ``training``
    is the training split of ``tallied``.
    """

    all_features: TrainingSet
    examples: Examples
    tallied: Examples
    training: TrainingSet


def _select_features(
    output: JobOutput, examples: Examples, keep: Sequence[str] = ()
) -> _FeatureSelection:
    all_features = TrainingSet.of(examples.train)
    importances = Forest().fit(all_features).importances()
    output.report("importances", importances.to_table(output.spark))
    selected = examples.only(importances.model_inputs)
    aggregated = selected.tallied(SPLIT, *keep)
    return _FeatureSelection(
        all_features, selected, aggregated, TrainingSet.of(aggregated.train)
    )


def _build_fit_functions(
    params_by_model: Mapping[str, Logistic | Forest | Tree], training_set: TrainingSet
) -> _FitFunctions:
    return {
        name: partial(params.fit, training_set)
        for name, params in params_by_model.items()
    }


def _undersample_training_set(
    examples: Examples, weighted_set: TrainingSet
) -> TrainingSet:
    """Balance the training split by undersampling the majority class instead of weighting."""
    return TrainingSet.of(
        examples.train.undersampled(weighted_set.counts).tallied(), oversample=False
    )


def _compute_test_metrics(fit_fns: _FitFunctions, examples: Examples) -> DataFrame:
    models = run_concurrently(examples.spark, fit_fns)
    return _filter_test_split(ModelComparison(models, examples, _VARIANT).metrics())


def _filter_test_split(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.where(col(SPLIT) == TEST).drop(SPLIT)


def _lookup_by_model_name(
    model_col: str, values: Mapping[str, object], data_type: str
) -> Column:
    """Return a column that maps the model name in ``model_col`` to its entry in ``values``."""
    return nested_literal(dict(values), f"map<string, {data_type}>")[col(model_col)]
