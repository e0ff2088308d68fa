"""Evaluate multiple classifiers on the same examples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, broadcast, col, expr, inline, lit, struct, when

from propensity.models.classifier import (
    PREDICTION,
    PROBABILITY,
    RAW_PREDICTION,
    Classifier,
)
from propensity.models.examples import N_ROWS, Examples
from propensity.operators.confusion import CONFUSION_CELLS, RATES
from propensity.operators.joins import left_join
from propensity.operators.reshape import unpivot_columns
from propensity.operators.roc import DECISION_THRESHOLD, Roc
from propensity.operators.sampling import SPLIT, TEST, TRAIN
from propensity.sources.tables import local_table


class ModelComparison:
    """Scores the examples with all models in one scan and derives every report from the result.

    Examples must have a ``data_split`` column and are weighted by the number of rows they
    represent, without class weights. ``model_col`` is the model name column in the reports.
    """

    def __init__(
        self,
        models: Mapping[str, Classifier],
        examples: Examples,
        model_col: str = "model_name",
    ):
        self._name = model_col
        self._expected = list(product(models, (TRAIN, TEST)))
        output_cols = {name: f"_probability_{i}" for i, name in enumerate(models)}
        df = examples.rows.where(col(SPLIT).isin(TRAIN, TEST))
        for name, output_col in output_cols.items():
            df = models[name].with_probability(df, output_col)
        unpivoted_df = unpivot_columns(df, output_cols, [SPLIT, examples.label, N_ROWS])
        scores_df = unpivoted_df.withColumnRenamed("column_name", model_col)
        self._roc = Roc.of(
            scores_df, examples.label, "value", [model_col, SPLIT], weight=N_ROWS
        )

    def metrics(self) -> DataFrame:
        """Return confusion counts, rates and ``auc`` per model and split, including empty splits.

        ``n_used`` is the total row count across both splits.
        """
        metrics_df = self._roc.metrics()
        join_keys = [self._name, SPLIT]
        expected_df = local_table(
            metrics_df.sparkSession, self._expected, "model string, side string"
        )
        # Safe to broadcast: both tables have at most two rows per model.
        joined_df = expected_df.toDF(*join_keys).join(
            broadcast(metrics_df), join_keys, "left"
        )
        filled_df = joined_df.fillna(0, list(CONFUSION_CELLS))
        n_used = expr("sum(tp + tn + fp + fn)").over(Window.partitionBy(self._name))
        return filled_df.select(
            *join_keys, n_used.alias("n_used"), *CONFUSION_CELLS, *RATES, "auc"
        )

    def curves(self, model_names: Sequence[str], split: str) -> DataFrame:
        """Return the ROC curves of the given models on one split, downsampled for plotting."""
        return self._roc.where(
            col(self._name).isin(*model_names) & (col(SPLIT) == split)
        ).thinned()


def score_log(
    models: Mapping[str, Classifier], df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``model_name, *keep_cols, raw_prediction, probability, prediction`` per row and model.

    Both arrays list class 0, then class 1. Each distinct combination of inputs is scored once, and
    the scores are joined back to the rows.
    """
    input_cols = sorted(
        {name for model in models.values() for name in model.vectorizer.inputs}
    )
    scores_df = df.select(*input_cols).distinct()
    entries = []
    for i, (name, model) in enumerate(models.items()):
        raw_score_cols = {
            f"_raw_{i}_of_{label}": col("_raw")[label] for label in (0, 1)
        }
        scores_df = (
            model.with_raw_scores(scores_df, "_raw")
            .withColumns(raw_score_cols)
            .drop("_raw")
        )
        raw = when(model.vectorizer.features.has_all_numbers(), array(*raw_score_cols))
        probabilities = model.class_probabilities(raw)
        entries.append(
            struct(
                lit(name).alias("model_name"),
                raw.alias(RAW_PREDICTION),
                probabilities.alias(PROBABILITY),
                (probabilities[1] > DECISION_THRESHOLD)
                .cast("double")
                .alias(PREDICTION),
            )
        )
    log_df = left_join(df, scores_df, input_cols).select(
        *keep_cols, inline(array(*entries))
    )
    return log_df.select(
        "model_name", *keep_cols, RAW_PREDICTION, PROBABILITY, PREDICTION
    )
