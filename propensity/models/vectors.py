"""Assemble raw columns into MLlib feature vectors."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from propensity.models.cells import Cells, pack_columns
from propensity.models.examples import N_ROWS, TrainingSet
from propensity.operators.buckets import with_bucket
from propensity.operators.encoding import (
    CodeBook,
    Codes,
    Features,
    GivenCodes,
    index_name,
)
from propensity.operators.merging import aggregate_by_keys
from propensity.sources.storage import checkpoint_reliably
from propensity.sources.tables import local_table

VECTOR = "_vector"
LABEL = "_label"
WEIGHT = "_weight"
MLLIB_COLUMNS = {"featuresCol": VECTOR, "labelCol": LABEL, "weightCol": WEIGHT}


@dataclass(frozen=True)
class Vectorizer:
    """Fitted feature preprocessing, shared by training and scoring.

    A categorical feature uses one slot for its code or, if ``one_hot`` is set, one slot per known
    value. A numeric feature listed in ``cuts`` is encoded as its 1-based bin index.
    """

    features: Features
    codes: Codes
    cuts: Mapping[str, Sequence[float]] = field(default_factory=dict)
    one_hot: bool = False

    @property
    def slot_sizes(self) -> list[int]:
        """The number of codes per feature, including the null code; 0 for numeric features."""
        sizes = {name: self.codes.sizes[name] + 1 for name in self.features.categorical}
        return [sizes.get(name, 0) for name in self.features.names]

    @property
    def inputs(self) -> Sequence[str]:
        """The input columns that determine a row's feature vector."""
        is_encoded = isinstance(self.codes, GivenCodes)
        return self.features.encoded_names if is_encoded else self.features.names

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``VECTOR`` column. Missing numeric values become NaN."""
        encoded_df, slots = self.with_slots(df)
        if self.one_hot:
            nonempty_features = [
                name for name in self.features.categorical if self.codes.sizes[name]
            ]
            one_hot_cols = {
                name: f"_indicators_of_{name}" for name in nonempty_features
            }
            encoded_df = _add_indicators(encoded_df, one_hot_cols)
            slots |= one_hot_cols
        assembler = VectorAssembler(
            inputCols=[*slots.values()], outputCol=VECTOR, handleInvalid="keep"
        )
        return assembler.transform(encoded_df).select(*df.columns, VECTOR)

    def instances(self, training: TrainingSet, shared: bool = False) -> DataFrame:
        """Return the training set as ``MLLIB_COLUMNS``, materialized if shared by several fits."""
        instances_df = self.transform(_weighted_rows(training)).select(
            VECTOR, LABEL, WEIGHT
        )
        # MLlib evaluates its input several times, so checkpoint to avoid recomputing any joins.
        needs_joins = isinstance(self.codes, CodeBook) and any(
            name not in self.codes.lookup.inline for name in self.features.categorical
        )
        return (
            checkpoint_reliably(instances_df) if shared or needs_joins else instances_df
        )

    def cells(self, training: TrainingSet) -> Cells:
        """Sum ``N_ROWS`` and ``WEIGHT``, grouped by ``LABEL``, category codes and bins."""
        encoded_df, slots = self.with_slots(_weighted_rows(training))
        max_values = {
            name: self.codes.sizes[name] for name in self.features.categorical
        }
        max_values |= {name: len(cuts) + 1 for name, cuts in self.cuts.items()}
        keys, fields = pack_columns(
            {slot: max_values.get(name) for name, slot in slots.items()}
        )
        sums = [F.sum(name).alias(name) for name in (N_ROWS, WEIGHT)]
        aggregated_df = aggregate_by_keys(
            encoded_df.withColumns(keys), [*keys, LABEL], sums, training.n_examples
        )
        return Cells(aggregated_df, fields, training.n_examples)

    def save(self, path: str) -> None:
        """Save the code book, if any, as Parquet and the remaining state as single-line JSON."""
        layout = {
            "features": self.features.names,
            "categorical": self.features.categorical,
            "cuts": dict(self.cuts),
            "one_hot": self.one_hot,
        }
        if isinstance(self.codes, GivenCodes):
            layout["given_codes"] = dict(self.codes.sizes)
        else:
            self.codes.table.write.parquet(f"{path}/codes")
        layout_df = local_table(
            SparkSession.active(), [(json.dumps(layout),)], "value string"
        )
        layout_df.write.text(f"{path}/layout")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vectorizer:
        """Load a vectorizer written by :meth:`save`."""
        layout = json.loads(spark.read.text(f"{path}/layout").first().value)
        features = Features(tuple(layout["features"]), tuple(layout["categorical"]))
        if "given_codes" in layout:
            codes = GivenCodes(layout["given_codes"])
        else:
            codes = CodeBook.from_table(
                spark.read.parquet(f"{path}/codes"), features.categorical
            )
        return cls(features, codes, layout["cuts"], layout["one_hot"])

    def with_slots(self, df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Return ``df`` with code and bin columns added, and a feature-to-column mapping."""
        slots = dict(zip(self.features.names, self.features.encoded_names, strict=True))
        encoded_df = self.codes.encode(df, self.features.categorical)
        for name, cuts in self.cuts.items():
            slots[name] = f"_bin_of_{name}"
            encoded_df = _add_bin(encoded_df, name, cuts, slots[name])
        return encoded_df, slots


def _weighted_rows(training: TrainingSet) -> DataFrame:
    if not training.n_examples:
        raise ValueError(
            "There are no training rows with a 0/1 label and all numeric features"
        )
    label = col(training.examples.label).cast("double")
    weight = training.weight.cast("double")
    return training.examples.rows.withColumns({LABEL: label, WEIGHT: weight})


def _add_bin(
    df: DataFrame, column: str, cuts: Sequence[float], output_col: str
) -> DataFrame:
    """Add a 1-based bin index.

    Zero is avoided because MLlib's trees only estimate the fraction of zeros and can get it wrong.
    """
    edges = [math.nextafter(cut, math.inf) for cut in cuts]
    binned_df = with_bucket(df, column, list(filter(math.isfinite, edges)), output_col)
    return binned_df.withColumn(output_col, col(output_col) + 1)


def _add_indicators(encoded_df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
    """One-hot encode the category codes.

    The encoder reads category counts from column metadata and drops the last (null) code.
    """
    if not output_cols:
        return encoded_df
    encoder = OneHotEncoder(
        inputCols=[*map(index_name, output_cols)], outputCols=[*output_cols.values()]
    )
    return encoder.fit(encoded_df).transform(encoded_df)
