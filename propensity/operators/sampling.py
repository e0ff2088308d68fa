"""Train/test splits, cross-validation folds and resampling for class imbalance.

All randomness comes from hashing the data, so results are stable across retries and repartitioning.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    sequence,
    when,
)

from propensity.functions.draws import uniform_draw
from propensity.functions.literals import unique_column_name
from propensity.operators.joins import shuffle_partitions
from propensity.operators.merging import aggregate_by_keys
from propensity.sources.tables import local_table

SEED = 500
TRAIN_SHARE = 0.8
N_FOLDS = 5

SPLIT, TRAIN, TEST = "data_split", "train", "test"
FOLD = "fold"

# Maximum replication factor within one task. Larger factors are distributed across tasks.
MAX_COPIES_PER_TASK = 1000


def filter_valid_labels(rows: DataFrame, label: str) -> DataFrame:
    """Keep rows labelled 0 or 1, dropping null and invalid labels."""
    return rows.where(col(label).isin(0, 1))


def with_split(
    rows: DataFrame, key: str, train_fraction: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``data_split`` (``train`` or ``test``). Rows with the same key, even null, share a split.

    The key is hashed as a string, so the split is the same for string and numeric key types.
    """
    draw = uniform_draw("split", seed, col(key).cast("string"))
    return rows.withColumn(SPLIT, when(draw < train_fraction, TRAIN).otherwise(TEST))


def with_fold(
    rows: DataFrame, key: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 0-based ``fold`` column. Rows with the same key share a fold to prevent leakage."""
    draw = uniform_draw("fold", seed, col(key).cast("string"))
    return rows.withColumn(FOLD, floor(draw * n_folds).cast("int"))


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for the negative (0) and positive (1) classes."""

    n_negative: int
    n_positive: int

    @classmethod
    def of(cls, rows: DataFrame, label: str) -> ClassCounts:
        """Count both classes in one pass."""
        label_col = col(label)
        return cls(
            *rows.agg(count_if(label_col == 0), count_if(label_col == 1)).first()
        )

    @property
    def total(self) -> int:
        """The total row count across both classes."""
        return self.n_negative + self.n_positive

    @property
    def minority_class(self) -> int:
        """The class with fewer rows; 1 on a tie."""
        return int(self.n_positive <= self.n_negative)

    @property
    def ratio(self) -> int | None:
        """The majority-to-minority ratio, rounded down; None if a class is absent."""
        n_minor, n_major = sorted([self.n_negative, self.n_positive])
        return n_major // n_minor if n_minor else None

    def copies(self, label: str) -> Column:
        """Return the class-balancing weight: ``ratio`` for minority rows, otherwise 1."""
        is_minority = col(label) == self.minority_class
        return when(is_minority, self.ratio or 1).otherwise(1).cast("bigint")

    def oversampled(self) -> ClassCounts:
        """Return the class counts after :func:`oversample`."""
        counts = [self.n_negative, self.n_positive]
        counts[self.minority_class] *= self.ratio or 1
        return ClassCounts(*counts)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame of ``minority_class, n_major, n_minor, ratio``."""
        n_minor, n_major = sorted([self.n_negative, self.n_positive])
        return local_table(
            spark,
            [(self.minority_class, n_major, n_minor, self.ratio)],
            "minority_class int, n_major bigint, n_minor bigint, ratio bigint",
        )


def class_balance_by_stage(
    spark: SparkSession, label: str, stages: Mapping[str, ClassCounts]
) -> DataFrame:
    """Return ``stage, <label>, n, pct`` for each class present in each stage."""
    records = [
        (stage, label_value, n, 100 * n / counts.total)
        for stage, counts in stages.items()
        for label_value, n in enumerate([counts.n_negative, counts.n_positive])
        if n
    ]
    balance_df = local_table(
        spark, records, "stage string, label int, n bigint, pct double"
    )
    return balance_df.withColumnRenamed("label", label)


def replicate(rows: DataFrame, n_copies: int) -> DataFrame:
    """Return exactly ``n_copies`` copies of each row.

    Large factors are applied in steps with a shuffle in between, so that replicating a few rows
    a billion times does not run in a single task.
    """
    if n_copies <= MAX_COPIES_PER_TASK:
        return _repeat(rows, lit(n_copies))
    n_batches, remainder = divmod(n_copies, MAX_COPIES_PER_TASK)
    repartitioned_df = replicate(rows, n_batches).repartition(
        shuffle_partitions(rows.sparkSession)
    )
    return replicate(repartitioned_df, MAX_COPIES_PER_TASK).unionByName(
        replicate(rows, remainder)
    )


def oversample(
    rows: DataFrame, label: str, counts: ClassCounts | None = None
) -> DataFrame:
    """Return each minority row ``ratio`` times and each majority row once; drop invalid labels.

    Pass precomputed ``counts`` to avoid a scan.
    """
    counts = counts or ClassCounts.of(rows, label)
    rows = filter_valid_labels(rows, label)
    if (counts.ratio or 1) <= MAX_COPIES_PER_TASK:
        return _repeat(rows, counts.copies(label))
    is_minority = col(label) == counts.minority_class
    return rows.where(~is_minority).unionByName(
        replicate(rows.where(is_minority), counts.ratio)
    )


def undersample(
    rows: DataFrame, label: str, counts: ClassCounts | None = None, seed: int = SEED
) -> DataFrame:
    """Keep all minority rows and sample majority rows at rate ``1 / ratio``; drop invalid labels.

    Sampling hashes every column, so do not drop the key before this step. Exact duplicates are
    grouped, and ``n / ratio`` of ``n`` duplicates are kept, with stochastic rounding. This gives
    the expected sample size even if one duplicated row dominates the class.
    """
    counts = counts or ClassCounts.of(rows, label)
    rows = filter_valid_labels(rows, label)
    if (counts.ratio or 1) == 1:
        return rows
    n_col = unique_column_name("n", rows.columns)
    n_sampled = floor(
        col(n_col) / counts.ratio + uniform_draw("sample", seed, *rows.columns)
    )
    n_copies = when(col(label) == counts.minority_class, col(n_col)).otherwise(
        n_sampled
    )
    distinct_df = aggregate_by_keys(
        rows, rows.columns, [count("*").alias(n_col)], counts.total
    )
    sampled_df = distinct_df.withColumn(n_col, n_copies)
    # Replicate each row in batches, rebalanced across tasks to avoid skew.
    n_remaining = explode(sequence(col(n_col), lit(1), lit(-MAX_COPIES_PER_TASK)))
    batches = (
        sampled_df.where(col(n_col) > 0)
        .withColumn(n_col, n_remaining)
        .hint("rebalance")
    )
    return _repeat(batches, least(n_col, lit(MAX_COPIES_PER_TASK))).drop(n_col)


def _repeat(rows: DataFrame, n_copies: Column) -> DataFrame:
    copies = explode(array_repeat(lit(True), n_copies.cast("int")))
    return rows.withColumn("_copy", copies).drop("_copy")
