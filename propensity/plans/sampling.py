"""Validation splits and class balancing for the campaign data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensity.operators import sampling
from propensity.operators.outliers import Fences
from propensity.operators.sampling import ClassCounts
from propensity.plans.campaign import (
    KEY,
    LABEL,
    NUMERIC,
    policyholders,
    load_three_feature_examples,
)
from propensity.sources.outputs import job_output


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign about 80% of customers to the training split and the rest to the test split."""
    return sampling.with_split(policyholders(spark, data_dir), KEY)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to five cross-validation folds, keeping each customer in a single fold."""
    return sampling.with_fold(policyholders(spark, data_dir).select(KEY, LABEL), KEY)


def imbalance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minority class and the integer imbalance ratio used for resampling."""
    return ClassCounts.of(policyholders(spark, data_dir), LABEL).to_table(spark)


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes by replicating every minority class row."""
    return sampling.oversample(policyholders(spark, data_dir), LABEL)


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes by keeping all minority rows and a reproducible sample of the majority."""
    return sampling.undersample(policyholders(spark, data_dir), LABEL)


def balanced_campaign_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned, oversampled data to ``balanced`` and return class balance per stage."""
    df = policyholders(spark, data_dir)
    fences = Fences.fit(df, NUMERIC)
    raw_counts = ClassCounts.of(df, LABEL)
    clean_counts = ClassCounts.of(fences.clean(df), LABEL)
    with job_output(spark, output_dir, "balanced_campaign_table") as output:
        output.report("ratio", clean_counts.to_table(spark))
        output.write(
            "balanced", sampling.oversample(fences.clean(df), LABEL, clean_counts)
        )
    counts_by_stage = {
        "raw": raw_counts,
        "clean": clean_counts,
        "balanced": clean_counts.oversampled(),
    }
    return sampling.class_balance_by_stage(spark, LABEL, counts_by_stage)


def resampling_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the clean training rows' class balance before and after each kind of resampling."""
    train = load_three_feature_examples(spark, data_dir).train
    counts = ClassCounts.of(train.rows, LABEL)
    counts_by_stage = {
        "train": counts,
        "oversampled": counts.oversampled(),
        "undersampled": ClassCounts.of(train.undersampled(counts).rows, LABEL),
    }
    return sampling.class_balance_by_stage(spark, LABEL, counts_by_stage)
