"""Base class for fitted classifiers, providing scoring of raw rows and model persistence."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, when

from propensity.models.vectors import Vectorizer
from propensity.operators.roc import DECISION_THRESHOLD

RAW_PREDICTION = "raw_prediction"
PROBABILITY = "probability"
PREDICTION = "prediction"


@dataclass(frozen=True)
class Classifier(ABC):
    """An MLlib model and the feature encoding it was trained with."""

    vectorizer: Vectorizer
    model: Model

    model_type: ClassVar[type]

    def score(self, df: DataFrame, raw: bool = False) -> DataFrame:
        """Add the class 1 ``probability`` and the 0/1 ``prediction``, replacing existing scores.

        If ``raw`` is set, they are preceded by ``raw_prediction``, the raw scores for classes 0
        and 1. Null and unseen categories are scored. All outputs are null for rows with a missing
        numeric feature.
        """
        df = df.drop(RAW_PREDICTION, PROBABILITY, PREDICTION)
        if raw:
            probability = self.class_probabilities(col(RAW_PREDICTION))[1]
            scored_df = self.with_raw_scores(df, RAW_PREDICTION).withColumn(
                PROBABILITY, probability
            )
        else:
            scored_df = self.with_probability(df, PROBABILITY)
        return scored_df.withColumn(
            PREDICTION, (col(PROBABILITY) > DECISION_THRESHOLD).cast("int")
        )

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add only the probability as a new column, so several models can share one scan."""
        return self._predict(df, output_col).select(
            *df.columns, self._if_complete(output_col)
        )

    def with_raw_scores(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add only the array of raw scores as a new column."""
        return self._predict_raw(df, output_col).select(
            *df.columns, self._if_complete(output_col)
        )

    @staticmethod
    def class_probabilities(raw: Column) -> Column:
        """Convert raw scores to an array of probabilities for classes 0 and 1."""
        return array(*[raw[label] / (raw[0] + raw[1]) for label in (0, 1)])

    def save(self, path: str) -> None:
        """Save the model and its category codes to ``path``, which must not already exist."""
        self.vectorizer.save(path)
        self.model.save(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a classifier written by :meth:`save`."""
        return cls(Vectorizer.load(spark, path), cls.model_type.load(f"{path}/model"))

    def _if_complete(self, output_col: str) -> Column:
        return when(self.vectorizer.features.has_all_numbers(), col(output_col)).alias(
            output_col
        )

    @abstractmethod
    def _predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability as ``output_col``. The result may include intermediate columns."""

    @abstractmethod
    def _predict_raw(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the raw scores as ``output_col``. The result may include intermediate columns."""
