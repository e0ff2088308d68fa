"""Estimators and models that can be combined with any other ``pyspark.ml.Pipeline`` stages.

Stages communicate only through columns, and a fitted ``PipelineModel`` is saved and loaded as a
unit. Supervised stages upweight the minority class. They skip rows whose label is not 0 or 1 and
rows that an earlier stage has flagged in ``outliers``.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from propensity.functions.literals import nested_literal
from propensity.models.classifier import (
    PREDICTION,
    PROBABILITY,
    RAW_PREDICTION,
    Classifier,
)
from propensity.models.examples import Examples, TrainingSet
from propensity.models.forest import MIN_IMPORTANCE, Forest, ForestModel
from propensity.models.logistic import Logistic, LogisticModel
from propensity.models.tree import Tree, TreeModel
from propensity.operators.encoding import CodeBook, Features, GivenCodes
from propensity.operators.outliers import IQR_FACTOR, OUTLIER_COUNT, Fence, Fences

FEATURE_NAMES = "feature_names"

_SELECTED = "selected"
_CLASSIFIERS = {
    model_cls.__name__: model_cls
    for model_cls in (ForestModel, LogisticModel, TreeModel)
}


class _FittedStage(Model, MLReadable, MLWritable):
    """Base class for stages that save small state as metadata and tables in a sibling directory."""

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)

    @abstractmethod
    def store(self, path: str) -> dict:
        """Write any tables to ``path`` and return the remaining state as JSON-serializable data."""

    @classmethod
    @abstractmethod
    def restore(cls, spark: SparkSession, path: str, state: dict) -> Self:
        """Load a stage saved by :meth:`store`."""


class _StageWriter(MLWriter):
    def __init__(self, stage: _FittedStage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        state = {"state": self.stage.store(f"{path}/data")}
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession, state)


class _StageReader(MLReader):
    def __init__(self, kind: type[_FittedStage]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> _FittedStage:
        state = DefaultParamsReader.loadMetadata(path, self.sparkSession)["state"]
        return self.kind.restore(self.sparkSession, f"{path}/data", state)


class OutlierScreen(Estimator):
    """Fits IQR outlier fences for the given numeric columns, using all rows."""

    def __init__(self, columns: Sequence[str], factor: float = IQR_FACTOR):
        super().__init__()
        self.columns, self.factor = columns, factor

    def _fit(self, dataset: DataFrame) -> OutlierScreenModel:
        return OutlierScreenModel(Fences.fit(dataset, self.columns, self.factor))


class OutlierScreenModel(_FittedStage):
    """Adds a ``<column>_out`` flag per column and their sum, ``outliers``. No rows are dropped."""

    def __init__(self, fences: Fences):
        super().__init__()
        self.fences = fences

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fences.flag(dataset)

    def store(self, path: str) -> dict:
        return dict(self.fences.by_column)

    @classmethod
    def restore(cls, spark: SparkSession, path: str, state: dict) -> Self:
        return cls(Fences({name: Fence(*values) for name, values in state.items()}))


class CategoryCoder(Estimator):
    """Indexes the values of each categorical feature by weighted frequency."""

    def __init__(self, features: Features, label: str):
        super().__init__()
        self.features, self.label = features, label

    def _fit(self, dataset: DataFrame) -> CategoryCoderModel:
        examples = _build_examples(dataset, self.features, self.label)
        return CategoryCoderModel(TrainingSet.of(examples).codes)


class CategoryCoderModel(_FittedStage):
    """Adds ``<column>_index`` per categorical feature; null and unseen values get the last code."""

    def __init__(self, codes: CodeBook):
        super().__init__()
        self.codes = codes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.codes.encode(dataset)

    def store(self, path: str) -> dict:
        self.codes.table.write.parquet(path)
        return {"columns": list(self.codes.sizes)}

    @classmethod
    def restore(cls, spark: SparkSession, path: str, state: dict) -> Self:
        return cls(CodeBook.from_table(spark.read.parquet(path), state["columns"]))


class ImportanceSelector(Estimator):
    """Selects encoded features by random forest importance, always keeping the top feature."""

    def __init__(
        self,
        features: Features,
        label: str,
        forest: Forest = Forest(),
        threshold: float = MIN_IMPORTANCE,
    ):
        super().__init__()
        self.features = features
        self.label = label
        self.forest = forest
        self.threshold = threshold

    def _fit(self, dataset: DataFrame) -> ImportanceSelectorModel:
        forest = self.forest.fit(
            _build_encoded_training_set(dataset, self.features, self.label)
        )
        return ImportanceSelectorModel(
            sorted(forest.importances(self.threshold).model_inputs)
        )


class ImportanceSelectorModel(_FittedStage):
    """Adds ``feature_names``, with the sorted selected features as both its value and metadata."""

    def __init__(self, selected: list[str]):
        super().__init__()
        self.selected = selected

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = dataset.withColumn(
            FEATURE_NAMES, nested_literal(self.selected, "array<string>")
        )
        return df.withMetadata(FEATURE_NAMES, {_SELECTED: self.selected})

    def store(self, path: str) -> dict:
        return {_SELECTED: self.selected}

    @classmethod
    def restore(cls, spark: SparkSession, path: str, state: dict) -> Self:
        return cls(state[_SELECTED])


class ResponseClassifier(Estimator):
    """Fits a classifier on encoded features, limited to those chosen by any upstream selector."""

    def __init__(
        self, params: Logistic | Forest | Tree, features: Features, label: str
    ):
        super().__init__()
        self.settings = params
        self.features = features
        self.label = label

    def _fit(self, dataset: DataFrame) -> ResponseClassifierModel:
        features = self.features
        if FEATURE_NAMES in dataset.columns:
            features = features.only(dataset.schema[FEATURE_NAMES].metadata[_SELECTED])
        training = _build_encoded_training_set(
            dataset, features, self.label, tally=True
        )
        return ResponseClassifierModel(self.settings.fit(training))


class ResponseClassifierModel(_FittedStage):
    """Adds ``raw_prediction``, ``probability`` and ``prediction``; null for rows with outliers."""

    def __init__(self, classifier: Classifier):
        super().__init__()
        self.classifier = classifier

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_cols = (RAW_PREDICTION, PROBABILITY, PREDICTION)
        masked_cols = {
            name: when(_is_clean(dataset), col(name)) for name in output_cols
        }
        return self.classifier.score(dataset, raw=True).withColumns(masked_cols)

    def store(self, path: str) -> dict:
        self.classifier.save(path)
        return {"kind": type(self.classifier).__name__}

    @classmethod
    def restore(cls, spark: SparkSession, path: str, state: dict) -> Self:
        return cls(_CLASSIFIERS[state["kind"]].load(spark, path))


def _is_clean(df: DataFrame) -> Column:
    return col(OUTLIER_COUNT) == 0 if OUTLIER_COUNT in df.columns else lit(True)


def _build_examples(df: DataFrame, features: Features, label: str) -> Examples:
    return Examples.of(df.where(_is_clean(df)), features, label)


def _build_encoded_training_set(
    df: DataFrame, features: Features, label: str, tally: bool = False
) -> TrainingSet:
    codes = GivenCodes.of(df, features.categorical)
    examples = _build_examples(df, features, label)
    if tally:
        examples = examples.tallied(
            *set(features.encoded_names).difference(features.names)
        )
    return TrainingSet.with_codes(examples, codes)
