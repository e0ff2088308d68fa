"""Labelled datasets, and the class weights and category encodings computed before training."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from propensity.operators.encoding import CodeBook, Codes, Features, GivenCodes
from propensity.operators.reshape import aggregate_columns
from propensity.operators.sampling import (
    SEED,
    SPLIT,
    TEST,
    TRAIN,
    ClassCounts,
    filter_valid_labels,
    undersample,
)
from propensity.sources.storage import checkpoint_reliably, scratch_folder
from propensity.threads import run_concurrently

# Frequency weight column: the number of input rows that an example represents.
N_ROWS = "_n_rows"

_ROWS_PER_TASK = 50_000
_MAX_SPREAD = 8


@dataclass(frozen=True)
class Examples:
    """Rows with a binary label and no missing numeric features, weighted by ``N_ROWS``."""

    rows: DataFrame
    features: Features
    label: str
    is_tallied: bool = False

    @classmethod
    def of(cls, df: DataFrame, features: Features, label: str) -> Examples:
        """Build examples from rows with a valid label and numeric features, keeping all columns."""
        valid_df = filter_valid_labels(df, label).where(features.has_all_numbers())
        return cls(valid_df.withColumn(N_ROWS, lit(1)), features, label)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.rows.sparkSession

    @property
    def train(self) -> Examples:
        """The training split, according to ``data_split``."""
        return self.where(col(SPLIT) == TRAIN)

    @property
    def test(self) -> Examples:
        """The test split, according to ``data_split``."""
        return self.where(col(SPLIT) == TEST)

    def where(self, condition: Column) -> Examples:
        """Filter the examples by a condition."""
        return replace(self, rows=self.rows.where(condition))

    def only(self, names: Sequence[str]) -> Examples:
        """Return the same examples with the feature set restricted to ``names``."""
        return replace(self, features=self.features.only(names))

    def tallied(self, *extra_cols: str) -> Examples:
        """Group the examples by features, label and ``extra_cols``, summing their row counts.

        These counts are sufficient statistics for every model and metric. With a few
        low-cardinality features, one scan reduces any table to a few thousand examples, so a
        search with hundreds of fits never rereads the source.
        """
        keys = [*self.features.names, self.label, *extra_cols]
        counts_df = checkpoint_reliably(
            self.rows.groupBy(*keys).agg(F.sum(N_ROWS).alias(N_ROWS))
        )
        n_tasks = max(math.ceil(counts_df.count() / _ROWS_PER_TASK), 1)
        return replace(self, rows=counts_df.coalesce(n_tasks), is_tallied=True)

    @contextmanager
    def stored(self, *extra_cols: str) -> Iterator[Examples]:
        """Materialise the features, label, row counts and ``extra_cols`` as temporary Parquet.

        Fits read this copy from the shared scratch folder instead of rescanning the source.
        """
        df = self.rows.select(*self.features.names, self.label, N_ROWS, *extra_cols)
        with scratch_folder(self.spark, "examples") as path:
            df.write.parquet(path)
            yield replace(self, rows=self.spark.read.schema(df.schema).parquet(path))

    def spread(self) -> Examples:
        """Repartition the examples if there are too few partitions to use the available cores.

        This speeds up logistic fits on unaggregated rows without affecting the model. Tables that
        already have enough partitions are not shuffled.
        """
        n_cores = self.spark.sparkContext.defaultParallelism
        n_partitions = self.n_partitions()
        if not 0 < 2 * n_partitions <= n_cores:
            return self
        n_tasks = min(n_cores, n_partitions * _MAX_SPREAD)
        return replace(self, rows=checkpoint_reliably(self.rows.repartition(n_tasks)))

    def undersampled(self, counts: ClassCounts, seed: int = SEED) -> Examples:
        """Undersample the majority class using the given class counts."""
        if self.is_tallied:
            raise ValueError(
                "Undersampling draws single rows, so it must come before tallying"
            )
        return replace(self, rows=undersample(self.rows, self.label, counts, seed))

    def n_partitions(self) -> int:
        """Return the number of partitions of the underlying DataFrame."""
        return self.rows.rdd.getNumPartitions()


@dataclass(frozen=True)
class TrainingSet:
    """Examples with class weights and category codes computed from those examples only.

    Oversampling weights each minority-class row by ``ratio`` instead of duplicating it.
    ``concentration`` is the sum of squared normalised weights (the inverse effective sample size).
    """

    examples: Examples
    counts: ClassCounts
    n_examples: int
    copies: Column
    concentration: float
    codes: Codes

    @property
    def weight(self) -> Column:
        """The sample weight: row count times oversampling factor."""
        return col(N_ROWS) * self.copies

    @classmethod
    def of(cls, examples: Examples, oversample: bool = True) -> TrainingSet:
        """Compute class weights, then category codes by weighted frequency, in one scan."""
        return cls._from_levels(
            examples, *_count_levels_and_classes(examples), oversample
        )

    @classmethod
    def with_codes(cls, examples: Examples, codes: Codes) -> TrainingSet:
        """Compute class weights only, reusing the given category codes."""
        by_label = examples.rows.groupBy(col(examples.label).alias("label"))
        return cls._weighted(examples, by_label.agg(*_sizes()).collect(), True, codes)

    @classmethod
    def leaving_out(
        cls, examples: Examples, column: str, folds: Sequence
    ) -> dict[object, TrainingSet]:
        """Build an oversampled training set per fold, excluding rows whose ``column`` matches it.

        The statistics for all folds come from a single scan.
        """
        levels_df, class_stats = _count_levels_and_classes(examples, column)

        def hold_out(fold: object) -> TrainingSet:
            is_training = col(column) != fold
            stats = [row for row in class_stats if row[column] != fold]
            return cls._from_levels(
                examples.where(is_training), levels_df.where(is_training), stats
            )

        return run_concurrently(
            examples.spark, {fold: partial(hold_out, fold) for fold in folds}
        )

    @classmethod
    def _from_levels(
        cls,
        examples: Examples,
        levels_df: DataFrame,
        stats: Sequence[Row],
        oversample: bool = True,
    ) -> TrainingSet:
        training = cls._weighted(examples, stats, oversample, GivenCodes({}))
        freq_df = levels_df.groupBy("column_name", "value").agg(
            F.sum(training.weight).alias("n")
        )
        return replace(
            training, codes=CodeBook.from_counts(freq_df, examples.features.categorical)
        )

    @classmethod
    def _weighted(
        cls, examples: Examples, stats: Sequence[Row], oversample: bool, codes: Codes
    ) -> TrainingSet:
        counts = ClassCounts(
            *(sum(row[N_ROWS] for row in stats if row.label == k) for k in (0, 1))
        )
        weights = {
            0: 1,
            1: 1,
            counts.minority_class: (counts.ratio or 1) if oversample else 1,
        }
        total = sum(row[N_ROWS] * weights[row.label] for row in stats)
        sum_squares = sum(row.squares * weights[row.label] ** 2 for row in stats)
        n_examples = sum(row.n_examples for row in stats)
        copies = counts.copies(examples.label) if oversample else lit(1)
        return cls(
            examples,
            counts,
            n_examples,
            copies,
            sum_squares / max(total, 1) ** 2,
            codes,
        )


def _sizes() -> list[Column]:
    return [
        F.sum(N_ROWS).alias(N_ROWS),
        count("*").alias("n_examples"),
        F.sum(col(N_ROWS).cast("double") * col(N_ROWS)).alias("squares"),
    ]


def _count_levels_and_classes(
    examples: Examples, *by: str
) -> tuple[DataFrame, list[Row]]:
    """Aggregate counts by category level and class, then roll them up to class totals."""
    # Nulls are counted too, so any one column gives the totals. Use a constant if there is none.
    string_cols = {
        name: col(name).cast("string") for name in examples.features.categorical
    }
    string_cols = string_cols or {"_constant": lit(None).cast("string")}
    df = examples.rows.withColumns(string_cols)
    keys = [examples.label, *by, "value"]
    levels_df = checkpoint_reliably(
        aggregate_columns(df, list(string_cols), keys, *_sizes())
    )
    first_col_df = levels_df.where(col("column_name") == next(iter(string_cols)))
    sums = [F.sum(name).alias(name) for name in (N_ROWS, "n_examples", "squares")]
    return (
        levels_df,
        first_col_df.groupBy(col(examples.label).alias("label"), *by)
        .agg(*sums)
        .collect(),
    )
