"""Logistic regression. Category codes are treated as numeric features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, exp, expr, lit

from propensity.functions.literals import sql_double, sql_name
from propensity.models.classifier import Classifier
from propensity.models.examples import TrainingSet
from propensity.models.log_loss import RidgeParams, fit_batched
from propensity.models.tree_files import load_mllib_model, build_model_metadata
from propensity.models.vectors import MLLIB_COLUMNS, VECTOR, Vectorizer
from propensity.operators.encoding import Features
from propensity.sources.tables import local_table

# MLlib is faster up to this many examples, since its iterations need no query planning.
MLLIB_EXAMPLES = 500_000


@dataclass(frozen=True)
class Logistic:
    """Logistic regression hyperparameters. The default is unregularised, with an intercept.

    The penalty is ``reg_param`` times a mix of the L1 norm (with ratio ``elastic_net``) and half
    the squared L2 norm of the standardised coefficients.
    """

    reg_param: float = 0.0
    elastic_net: float = 0.0
    fit_intercept: bool = True
    max_iter: int = 100

    def fit(self, training: TrainingSet) -> LogisticModel:
        """Fit the model by weighted maximum likelihood."""
        if self.fits_on_blocks(training):
            parts = [(lit(True), training)]
            ((result,),) = fit_batched(training.examples.rows, parts, [self.as_ridge()])
            return LogisticModel.from_terms(training, result.terms, result.history)
        vectorizer = Vectorizer(training.examples.features, training.codes)
        return self.fit_instances(training, vectorizer.instances(training))

    def fits_on_blocks(self, training: TrainingSet) -> bool:
        """Return whether :func:`fit_batched` applies: a large dataset, both classes and no L1."""
        is_smooth = self.reg_param >= 0 and not self.reg_param * self.elastic_net
        return (
            is_smooth
            and training.n_examples > MLLIB_EXAMPLES
            and bool(training.counts.ratio)
        )

    def as_ridge(self) -> RidgeParams:
        """Convert to ridge parameters for :func:`fit_batched`. Assumes there is no L1 penalty."""
        return RidgeParams(self.reg_param, self.fit_intercept, self.max_iter)

    def fit_instances(
        self, training: TrainingSet, instances: DataFrame
    ) -> LogisticModel:
        """Fit with MLlib on the training set's vectorised instances, which other fits may reuse."""
        # MLlib treats each example as one observation when standardising, which inflates the
        # variance by 1 / factor. On aggregated data, that would strengthen the regularisation.
        factor = 1 - training.concentration
        l1 = self.reg_param * self.elastic_net * math.sqrt(factor)
        l2 = self.reg_param * (1 - self.elastic_net) * factor
        estimator = LogisticRegression(
            regParam=l1 + l2,
            elasticNetParam=l1 and l1 / (l1 + l2),
            fitIntercept=self.fit_intercept,
            maxIter=self.max_iter,
            **MLLIB_COLUMNS,
        )
        vectorizer = Vectorizer(training.examples.features, training.codes)
        return LogisticModel(vectorizer, estimator.fit(instances))


@dataclass(frozen=True)
class LogisticModel(Classifier):
    """A fitted logistic model. Its raw scores are log-odds, computed without building vectors."""

    history: Sequence[float] = ()

    model_type = LogisticRegressionModel

    @classmethod
    def from_terms(
        cls, training: TrainingSet, terms: Sequence[float], history: Sequence[float]
    ) -> LogisticModel:
        """Build a model from fitted :attr:`terms` and the objective ``history`` of the fit."""
        spark = training.examples.spark
        n_slots = len(terms) - 1
        data = Row(
            numClasses=2,
            numFeatures=n_slots,
            interceptVector=Vectors.dense(terms[:1]),
            coefficientMatrix=DenseMatrix(1, n_slots, terms[1:], isTransposed=True),
            isMultinomial=False,
        )
        int_cols = {
            name: col(name).cast("int") for name in ("numClasses", "numFeatures")
        }
        tables = {"data": spark.createDataFrame([data]).withColumns(int_cols)}
        metadata = build_model_metadata(
            spark, "classification.LogisticRegressionModel", {}
        )
        model = load_mllib_model(spark, LogisticRegressionModel, metadata, tables)
        vectorizer = Vectorizer(training.examples.features, training.codes)
        return cls(vectorizer, model.setFeaturesCol(VECTOR), tuple(history))

    @property
    def terms(self) -> list[float]:
        """The intercept, followed by one coefficient per feature on the original feature scale."""
        return [self.model.intercept, *self.model.coefficients.toArray().tolist()]

    @property
    def n_iterations(self) -> int:
        """The number of training iterations. Not available for a model loaded from storage."""
        return (
            len(self.history) - 1
            if self.history
            else self.model.summary.totalIterations
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of ``term, coefficient`` for the intercept and each feature."""
        terms = zip(
            ["intercept", *self.vectorizer.features.names], self.terms, strict=True
        )
        return local_table(spark, terms, "term string, coefficient double")

    def objective_history(self, spark: SparkSession) -> DataFrame:
        """Return ``iteration, objective``: the penalised mean log loss, from the null model on."""
        history = enumerate(self.history or self.model.summary.objectiveHistory)
        return local_table(spark, history, "iteration int, objective double")

    @staticmethod
    def class_probabilities(raw: Column) -> Column:
        return array(sigmoid(raw[0]), sigmoid(raw[1]))

    def _predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        return self._encoded(rows).withColumn(output_col, sigmoid(self._log_odds()))

    def _predict_raw(self, rows: DataFrame, output_col: str) -> DataFrame:
        return self._encoded(rows).withColumn(
            output_col, array(-self._log_odds(), self._log_odds())
        )

    def _encoded(self, rows: DataFrame) -> DataFrame:
        return self.vectorizer.codes.encode(rows, self.vectorizer.features.categorical)

    def _log_odds(self) -> Column:
        return log_odds(
            self.vectorizer.features, [sql_double(term) for term in self.terms]
        )


def log_odds(features: Features, terms: Sequence[str]) -> Column:
    """Build the positive-class log-odds expression over the encoded feature columns.

    ``terms`` holds the intercept and coefficients as SQL expressions.
    """
    intercept, *coefficients = terms
    products = [
        f"{coefficient} * {sql_name(name)}"
        for coefficient, name in zip(coefficients, features.encoded_names, strict=True)
    ]
    return expr(" + ".join([intercept, *products]))


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-margin))
