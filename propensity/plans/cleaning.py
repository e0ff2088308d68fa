"""Jobs that detect and remove outliers in the campaign data and measure the impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensity.operators import outliers
from propensity.operators.outliers import Fences
from propensity.plans.campaign import (
    CHANNEL,
    LABEL,
    NUMERIC,
    clean_policyholders,
    policyholders,
)
from propensity.sources.outputs import job_output

_RANK_ERROR = 0.001


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's outlier bounds, Q1 - 1.5 * IQR and Q3 + 1.5 * IQR."""
    return Fences.fit(policyholders(spark, data_dir), NUMERIC).to_table(spark)


def outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing or out-of-bounds numeric values, and count the flags per contact."""
    df = policyholders(spark, data_dir)
    return Fences.fit(df, NUMERIC).flag(df)


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the contacts that have an outlier in any numeric column."""
    return clean_policyholders(spark, data_dir)


def cleaning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row count and each numeric column's statistics before and after cleaning."""
    df = policyholders(spark, data_dir)
    return outliers.profile_outlier_removal(df, Fences.fit(df, NUMERIC))


def retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of rows retained after cleaning, to check that enough data remains."""
    df = policyholders(spark, data_dir)
    return outliers.retention(df, Fences.fit(df, NUMERIC))


def retention_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row and responder retention across sales channels after cleaning."""
    df = policyholders(spark, data_dir)
    return outliers.retention(df, Fences.fit(df, NUMERIC), [CHANNEL], LABEL)


def iqr_bounds_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact IQR bounds and outlier counts per sales channel, since price levels differ."""
    return outliers.fences_by_group(policyholders(spark, data_dir), NUMERIC, [CHANNEL])


def approx_outlier_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove outliers using approximate quartiles, write ``clean`` and return a removal report."""
    df = policyholders(spark, data_dir)
    bounds = Fences.fit(df, NUMERIC, relative_error=_RANK_ERROR)
    with job_output(spark, output_dir, "approx_outlier_cleaning") as output:
        output.write("clean", bounds.clean(df))
    return outliers.removal_report(df, bounds)
