"""Jobs that train, inspect and apply individual models on the cleaned campaign data.

Every fit upweights the minority class by the imbalance ratio of its training data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from propensity.functions.literals import nested_literal
from propensity.models import stages
from propensity.models.classifier import PREDICTION, PROBABILITY, RAW_PREDICTION
from propensity.models.examples import N_ROWS, TrainingSet
from propensity.models.forest import Forest
from propensity.models.logistic import Logistic
from propensity.models.tree import TreeModel
from propensity.operators.encoding import feature_array
from propensity.operators.outliers import OUTLIER_COUNT
from propensity.operators.roc import Roc
from propensity.operators.sampling import SPLIT
from propensity.plans.campaign import (
    ALL_FEATURES,
    SELECTED_FEATURES,
    COLUMNS,
    DEEP_TREE,
    KEY,
    LABEL,
    NEW_LEADS,
    NUMERIC,
    SHALLOW_TREE,
    policyholders,
    load_ten_feature_examples,
    load_three_feature_examples,
)
from propensity.sources.outputs import job_output
from propensity.sources.tables import read_table

_SHORT_RIDGE_FIT = Logistic(reg_param=0.01, max_iter=10)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten features by random forest importance and flag the selected ones."""
    training_set = TrainingSet.of(load_ten_feature_examples(spark, data_dir))
    return Forest().fit(training_set).importances().to_table(spark)


def project_selected_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each cleaned contact's feature vector from the features a random forest selects.

    Also reports the feature importances used for the selection.
    """
    training_set = TrainingSet.of(load_ten_feature_examples(spark, data_dir))
    importances = Forest().fit(training_set).importances()
    selected = ALL_FEATURES.only(importances.selected)
    with job_output(spark, output_dir, "project_selected_features") as output:
        output.report("importances", importances.to_table(spark))
        return training_set.codes.encode(
            training_set.examples.rows, selected.categorical
        ).select(
            KEY,
            LABEL,
            nested_literal(importances.selected, "array<string>").alias(
                "feature_names"
            ),
            feature_array(selected).alias("features"),
        )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on all ten features and return its coefficients."""
    training_set = TrainingSet.of(load_ten_feature_examples(spark, data_dir).spread())
    return Logistic().fit(training_set).coefficients(spark)


def logistic_objective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss history of a 10-iteration ridge fit on all features to check convergence."""
    training_set = TrainingSet.of(load_ten_feature_examples(spark, data_dir).spread())
    return _SHORT_RIDGE_FIT.fit(training_set).objective_history(spark)


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each cleaned contact's response probability with the three-feature logistic model."""
    examples = load_three_feature_examples(spark, data_dir)
    model = Logistic().fit(TrainingSet.of(examples.tallied()))
    return model.score(examples.rows.select(KEY, *SELECTED_FEATURES.names, LABEL))


def logistic_training_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-feature logistic model's ROC curve on its training data."""
    examples = load_three_feature_examples(spark, data_dir).tallied()
    scored_df = Logistic().fit(TrainingSet.of(examples)).score(examples.rows)
    model_scores_df = scored_df.withColumn("model_name", lit("logistic"))
    roc = Roc.of(model_scores_df, LABEL, PROBABILITY, ["model_name"], weight=N_ROWS)
    return roc.thinned().select("point_no", "fpr", "tpr")


def decision_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the deep three-feature decision tree on the training split and score both splits."""
    examples = load_three_feature_examples(spark, data_dir)
    model = DEEP_TREE.fit(TrainingSet.of(examples.train.tallied()))
    return model.score(
        examples.rows.select(KEY, *SELECTED_FEATURES.names, LABEL, SPLIT)
    )


def decision_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a shallow, interpretable decision tree and return its split rules and class weights."""
    training_set = TrainingSet.of(
        load_three_feature_examples(spark, data_dir).tallied()
    )
    return SHALLOW_TREE.fit(training_set).nodes(training_set)


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on all ten features of the training split and score both splits."""
    examples = load_ten_feature_examples(spark, data_dir)
    model = Forest().fit(TrainingSet.of(examples.train))
    return model.score(examples.rows.select(*COLUMNS, SPLIT))


def score_new_leads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the lead ``model``, then write one score per message to ``scored_leads``."""
    leads_df = read_table(spark, data_dir, NEW_LEADS).select(
        "message_id", KEY, *SELECTED_FEATURES.names
    )
    with job_output(spark, output_dir, "score_new_leads") as output:
        model_path = f"{output.path}/model"
        fit_lead_model(spark, data_dir).save(model_path)
        scored_df = TreeModel.load(spark, model_path).score(leads_df)
        predictions_df = scored_df.select("message_id", KEY, PROBABILITY, PREDICTION)
        return output.write(
            "scored_leads", predictions_df.dropDuplicates(["message_id"])
        )


def deploy_response_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the response pipeline, save it as ``model``, then reload it to score new leads.

    The saved model bundles the outlier bounds, category encodings, feature selection and decision
    tree, and scoring uses nothing else. Leads with an outlier are not scored.
    """
    with job_output(spark, output_dir, "deploy_response_model") as output:
        model_path = f"{output.path}/model"
        response_pipeline().fit(policyholders(spark, data_dir)).save(model_path)
    leads_df = read_table(spark, data_dir, NEW_LEADS).select(
        "message_id", KEY, *ALL_FEATURES.names
    )
    scored_df = PipelineModel.load(model_path).transform(leads_df.distinct())
    score_cols = [RAW_PREDICTION, PROBABILITY, PREDICTION]
    return scored_df.select(
        "message_id", KEY, OUTLIER_COUNT, stages.FEATURE_NAMES, *score_cols
    )


def response_pipeline() -> Pipeline:
    """Build the outlier screening, encoding, feature selection and deep decision tree pipeline."""
    return Pipeline(
        stages=[
            stages.OutlierScreen(NUMERIC),
            stages.CategoryCoder(ALL_FEATURES, LABEL),
            stages.ImportanceSelector(ALL_FEATURES, LABEL),
            stages.ResponseClassifier(DEEP_TREE, ALL_FEATURES, LABEL),
        ]
    )


def fit_lead_model(spark: SparkSession, data_dir: str) -> TreeModel:
    """Fit the lead scoring model, a deep three-feature decision tree, on all cleaned contacts."""
    examples = load_three_feature_examples(spark, data_dir)
    return DEEP_TREE.fit(TrainingSet.of(examples.tallied()))
