"""Labelled training samples and probability calibration for the text classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, exp, lit

from propensity.functions.draws import uniform_draw
from propensity.llm.text import text_or_empty
from propensity.operators.joins import left_join
from propensity.sources.storage import checkpoint_reliably

_L2_PENALTY = 0.1
_NEWTON_STEPS = 50


def is_held_out(key: Column, n_folds: int) -> Column:
    """Return whether the CRC-32 of the key as a string is divisible by ``n_folds``; false if null."""
    return coalesce(crc32(key.cast("string")) % n_folds == 0, lit(False))


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``text`` and 0/1 ``label`` for a hash-based sample of up to about ``max_rows`` rows.

    Null keys, labels other than 0 and 1, and keys with conflicting labels are dropped. Rows are
    deduplicated by key, keeping the lexicographically smallest text. Null text is treated as empty.
    """
    consistent_labels = checkpoint_reliably(
        labels.where(col(key).isNotNull() & col(label).isin(0, 1))
        .groupBy(col(key).alias("key"))
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .where("label = highest")
        .select("key", col("label").cast("int"))
    )
    sampled = consistent_labels.where(
        uniform_draw("examples", 0, "key") * consistent_labels.count() < max_rows
    )
    texts = docs.select(col(key).alias("key"), text_or_empty(text).alias("text"))
    examples = left_join(texts, sampled, ["key"]).where("label IS NOT NULL")
    return checkpoint_reliably(
        examples.groupBy("key", "label").agg(F.min("text").alias("text"))
    )


@dataclass(frozen=True)
class Calibration:
    """Logistic regression that maps a few text features to the probability of label 1."""

    intercept: float
    slopes: tuple[float, ...]

    @classmethod
    def fit(cls, sample: DataFrame, features: Sequence[Column]) -> Calibration:
        """Fit on a :func:`labelled_sample`, collecting only labels and features to the driver.

        A small L2 penalty keeps the coefficients finite if the classes are separable or one is
        missing. An empty sample gives a model that always predicts 0.5.
        """
        feature_cols = [
            feature.cast("double").alias(f"x{i}") for i, feature in enumerate(features)
        ]
        labels, *columns = (
            c.to_numpy()
            for c in sample.select("label", *feature_cols).toArrow().columns
        )
        if not len(labels):
            return cls(0.0, (0.0,) * len(features))
        values = np.column_stack(columns)
        mean = values.mean(axis=0)
        std = values.std(axis=0)
        std[std < 1e-12] = 1
        design = np.column_stack([np.ones(len(labels)), (values - mean) / std])
        weights = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = (1 + np.tanh(design @ weights / 2)) / 2
            gradient = design.T @ (probs - labels) + _L2_PENALTY * weights
            hessian = (design.T * probs * (1 - probs)) @ design + _L2_PENALTY * np.eye(
                len(weights)
            )
            weights -= np.linalg.solve(hessian, gradient)
        slopes = weights[1:] / std
        return cls(float(weights[0] - slopes @ mean), tuple(slopes.tolist()))

    def probability(self, features: Sequence[Column]) -> Column:
        """Return the probability of label 1. Features must be in the order passed to :meth:`fit`."""
        terms = [
            feature * slope
            for feature, slope in zip(features, self.slopes, strict=True)
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))
