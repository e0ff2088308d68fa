"""Evaluation of external models from their scores in the ``model_scores`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from propensity.operators import confusion, roc
from propensity.operators.joins import left_join
from propensity.operators.reshape import unpivot_columns
from propensity.operators.roc import Roc, positive_class_score
from propensity.operators.sampling import SPLIT, TEST, TRAIN, filter_valid_labels
from propensity.plans.campaign import CHANNEL, KEY, LABEL, MODEL_SCORES, PAST_CAMPAIGN
from propensity.sources.tables import read_table

_MODEL = "model_name"
_MODEL_AND_SIDE = [_MODEL, SPLIT]


def positive_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged label with its class 1 probability, which is null for malformed arrays."""
    scores = read_table(spark, data_dir, MODEL_SCORES)
    score = positive_class_score(scores, "probability").alias("score")
    return scores.select("score_id", _MODEL, KEY, col(LABEL).alias("label"), score)


def misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every model's false positives and false negatives."""
    misclassified = confusion.filter_misclassified(
        read_table(spark, data_dir, MODEL_SCORES), LABEL, "prediction"
    )
    return misclassified.select("score_id", _MODEL, KEY, SPLIT, "error_kind")


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, sensitivity and specificity per model and split."""
    return confusion.compute_confusion_metrics(
        _read_train_test_log(spark, data_dir), LABEL, "prediction", _MODEL_AND_SIDE
    )


def overfit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's training and test metrics; a large gap indicates overfitting."""
    return confusion.train_test_gaps(confusion_metrics(spark, data_dir), [_MODEL])


def compare_scored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise on the test customers that both have scored."""
    test_scores = read_table(spark, data_dir, MODEL_SCORES).where(col(SPLIT) == TEST)
    return confusion.compare_models_pairwise(
        test_scores, _MODEL, KEY, "score_id", LABEL, "prediction"
    )


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC from its probabilities and from its raw scores.

    The two can differ because a tree's raw scores are leaf counts, which rank rows differently.
    """
    scores = _read_scored_log(spark, data_dir)
    score_columns = {
        "probability": col("score"),
        "raw": positive_class_score(scores, "raw_prediction"),
    }
    unpivoted = unpivot_columns(scores, score_columns, [*_MODEL_AND_SIDE, LABEL])
    aucs = Roc.of(unpivoted, LABEL, "value", [*_MODEL_AND_SIDE, "column_name"]).areas()
    return aucs.groupBy(*_MODEL_AND_SIDE).agg(
        *[
            expr(f"max({name}) FILTER (WHERE column_name = 'probability') AS {name}")
            for name in ("n_positive", "n_negative", "auc")
        ],
        expr("max(auc) FILTER (WHERE column_name = 'raw') AS raw_auc"),
    )


def approx_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.001, without sorting the scores."""
    return roc.approx_auc(
        _read_scored_log(spark, data_dir), LABEL, "score", _MODEL_AND_SIDE
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, with a point at every distinct score."""
    return Roc.of(
        _read_scored_log(spark, data_dir), LABEL, "score", _MODEL_AND_SIDE
    ).points()


def prediction_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve of each model's binary predictions to show its operating point."""
    predictions = confusion.filter_valid_predictions(
        _read_train_test_log(spark, data_dir), LABEL, "prediction"
    )
    return Roc.of(predictions, LABEL, "prediction", _MODEL_AND_SIDE).corners()


def roc_curve_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve and cumulative AUC, dropping redundant points."""
    return Roc.of(
        _read_scored_log(spark, data_dir), LABEL, "score", _MODEL_AND_SIDE
    ).corners()


def thinned_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each model's ROC curve to at most about 2,000 points for plotting."""
    return roc.approx_roc_points(
        _read_scored_log(spark, data_dir), LABEL, "score", _MODEL_AND_SIDE
    )


def response_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gains and lift by score decile."""
    return Roc.of(
        _read_scored_log(spark, data_dir), LABEL, "score", _MODEL_AND_SIDE
    ).gains()


def balanced_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and evaluate the threshold that balances each model's sensitivity and specificity."""
    return roc.find_balanced_thresholds(
        _read_scored_log(spark, data_dir), LABEL, "score", [_MODEL]
    )


def metrics_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC per sales channel to find where it ranks customers poorly.

    A score counts once for each of its customer's channels. Customers without a channel are
    grouped under null.
    """
    channels = (
        read_table(spark, data_dir, PAST_CAMPAIGN)
        .select(KEY, CHANNEL)
        .dropna()
        .distinct()
    )
    # Pre-aggregate duplicate scores to limit join fan-out for customers with many channels.
    score_counts = (
        _read_scored_log(spark, data_dir)
        .groupBy(KEY, *_MODEL_AND_SIDE, LABEL, "score")
        .count()
    )
    by_channel = left_join(score_counts, channels, [KEY])
    return Roc.of(
        by_channel, LABEL, "score", [*_MODEL_AND_SIDE, CHANNEL], weight="count"
    ).areas()


def _read_train_test_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_SCORES).where(col(SPLIT).isin(TRAIN, TEST))


def _read_scored_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training and test rows that have a valid label and a non-null ``score``."""
    labeled = filter_valid_labels(_read_train_test_log(spark, data_dir), LABEL)
    return labeled.withColumn(
        "score", positive_class_score(labeled, "probability")
    ).where("score IS NOT NULL")
