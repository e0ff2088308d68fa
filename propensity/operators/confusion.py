"""Binary classification metrics. Class 1 is positive, and undefined metrics are null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, when

from propensity.functions.literals import sql_name
from propensity.operators.reshape import unpivot_columns
from propensity.operators.sampling import SPLIT, TEST, TRAIN, filter_valid_labels

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "tn": (0, 0), "fp": (0, 1), "fn": (1, 0)}

_SENSITIVITY = "try_divide(tp, tp + fn)"
_SPECIFICITY = "try_divide(tn, tn + fp)"
# For 0/1 predictions, balanced accuracy equals ROC AUC.
RATES = {
    "accuracy": "try_divide(tp + tn, tp + tn + fp + fn)",
    "sensitivity": _SENSITIVITY,
    "specificity": _SPECIFICITY,
    "balanced_accuracy": f"({_SENSITIVITY} + {_SPECIFICITY}) / 2",
}


def filter_valid_predictions(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Return rows where both the label and the prediction are 0 or 1."""
    return filter_valid_labels(filter_valid_labels(df, label), prediction)


def with_rates(counts: DataFrame) -> DataFrame:
    """Add the ``RATES`` metrics, computed from the ``tp, tn, fp, fn`` columns."""
    return counts.selectExpr(
        "*", *[f"{formula} AS {name}" for name, formula in RATES.items()]
    )


def compute_confusion_metrics(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix and rates per group in one aggregation. Supports streaming."""
    label_sql = sql_name(label)
    prediction_sql = sql_name(prediction)
    count_exprs = [
        expr(
            f"count_if({label_sql} = {actual} AND {prediction_sql} = {predicted}) AS {cell}"
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return with_rates(
        filter_valid_predictions(df, label, prediction).groupBy(*by).agg(*count_exprs)
    )


def filter_misclassified(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Return misclassified rows, with ``error_kind`` set to ``fp`` or ``fn``."""
    errors = filter_valid_predictions(df, label, prediction).where(
        col(label) != col(prediction)
    )
    return errors.withColumn("error_kind", when(col(label) == 0, "fp").otherwise("fn"))


def train_test_gaps(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each metric's train-test gap from metrics per group and ``data_split``.

    Returns ``*by, metric, train_value, test_value, gap``.
    """
    rates = unpivot_columns(metrics, {name: col(name) for name in RATES}, [*by, SPLIT])
    pivoted = rates.groupBy(*by, col("column_name").alias("metric")).agg(
        expr(f"max(value) FILTER (WHERE {SPLIT} = '{TRAIN}') AS train_value"),
        expr(f"max(value) FILTER (WHERE {SPLIT} = '{TEST}') AS test_value"),
    )
    return pivoted.selectExpr("*", "train_value - test_value AS gap")


def compare_models_pairwise(
    df: DataFrame, model: str, key: str, order_by: str, label: str, prediction: str
) -> DataFrame:
    """Compare each pair of models on the keys that both have scored.

    Uses the latest row by ``order_by`` for each model and key. Returns ``<model>, rival, n_common,
    n_wins`` and the model's rates; a win is a key where the model is correct and its rival is not.

    To avoid a self-join on the key, keys with identical outcomes across all models are aggregated
    first. Model pairs are then generated once per outcome pattern, which has low cardinality.
    """
    outcome = col(label).cast("int") * 2 + col(prediction).cast("int")
    latest_outcomes = (
        filter_valid_predictions(df, label, prediction)
        .groupBy(key, col(model).alias("model"))
        .agg(max_by(outcome, order_by).alias("outcome"))
    )
    pattern_counts = (
        latest_outcomes.groupBy(key)
        .agg(expr("sort_array(collect_list(struct(model, outcome))) AS pattern"))
        .groupBy("pattern")
        .agg(count("*").alias("n"))
    )
    model_pairs = (
        pattern_counts.selectExpr("n", "pattern", "inline(pattern)")
        .selectExpr(
            "n", "model", "outcome", "inline(pattern) AS (rival, rival_outcome)"
        )
        .where("model != rival")
    )
    outcomes = {
        cell: 2 * actual + predicted
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    }
    correct = (outcomes["tp"], outcomes["tn"])
    counts = model_pairs.groupBy("model", "rival").agg(
        F.sum("n").alias("n_common"),
        expr(
            f"sum(if(outcome IN {correct} AND rival_outcome NOT IN {correct}, n, 0)) AS n_wins"
        ),
        *[
            expr(f"sum(if(outcome = {code}, n, 0)) AS {cell}")
            for cell, code in outcomes.items()
        ],
    )
    return with_rates(counts).drop(*CONFUSION_CELLS).withColumnRenamed("model", model)
